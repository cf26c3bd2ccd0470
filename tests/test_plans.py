"""The mart and report plans stay JVM-side and never pair rows blindly."""

import pytest

from helpers import frame
from strata.plans import marts, reports
from strata.plans.refine import refine_entity

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


@pytest.fixture(scope="module")
def silver(spark):
    bronze = {
        "orders": frame(spark, "order_id, customer_id, order_status, order_purchase_timestamp",
                        [("o1", "c1", "delivered", "2024-01-01 10:00:00")]),
        "order_items": frame(spark, "order_id, order_item_id, product_id, price, freight_value",
                             [("o1", "1", "p1", "10.00", "1.00")]),
        "products": frame(spark, "product_id, product_category_name", [("p1", "toys")]),
        "customers": frame(spark, "customer_id, customer_unique_id, customer_city, customer_state",
                           [("c1", "u1", "Alpha", "AA")]),
    }
    return {e: refine_entity(e, df) for e, df in bronze.items()}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def builders(s):
    return {
        "sales": lambda: marts.sales_summary(s["orders"], s["order_items"]),
        "products": lambda: marts.product_performance(s["order_items"], s["products"], s["orders"]),
        "customers": lambda: marts.repeat_customers(s["customers"], s["orders"], s["order_items"]),
        "categories": lambda: reports.category_revenue(s["order_items"], s["products"], s["orders"]),
        "lifespans": lambda: reports.customer_lifespans(s["customers"], s["orders"], s["order_items"]),
        "monthly": lambda: reports.monthly_sales(s["orders"], s["order_items"]),
    }


@pytest.mark.parametrize("name", ["sales", "products", "customers", "categories", "lifespans", "monthly"])
def test_plan_has_no_python_or_cartesian_step(silver, name):
    text = plan_text(builders(silver)[name]())
    assert not [word for word in FORBIDDEN if word in text]


def test_global_rank_windows_are_partitioned(silver):
    text = plan_text(marts.product_performance(silver["order_items"], silver["products"], silver["orders"]))
    windows = [line for line in text.splitlines() if "Window [" in line]
    # A window without a partition spec prints two bracket groups instead of three.
    unpartitioned = [line for line in windows if line.count("], [") == 1]
    assert any("], [_rank_bucket#" in line for line in windows)
    # Only the per-range totals (one row per value range) are ranked as a whole.
    assert unpartitioned and all("sum(_t#" in line for line in unpartitioned)


def scan_schemas(df):
    import re

    return re.findall(r"ReadSchema: (struct<[^>]*>)", df._jdf.queryExecution().executedPlan().toString())


def test_scans_read_only_needed_columns(spark, data_root):
    from strata import jobs

    source = f"{data_root}/sf0.001"
    assert scan_schemas(jobs.price_coercion(spark, source)) == ["struct<price:string>"]
    orders = scan_schemas(jobs.null_key_counts(spark, source))
    assert "struct<order_id:string,customer_id:string,order_status:string,order_purchase_timestamp:string>" in orders
    assert all("landed_at" not in s and "source_file" not in s for s in orders)


def test_filters_reach_the_scan(spark, data_root):
    from pyspark.sql import functions as F

    from strata.plans.refine import refine_entity

    orders = spark.read.parquet(f"{data_root}/sf0.001/landed_orders.parquet").select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp"
    )
    text = refine_entity("orders", orders).filter(F.col("order_id") == "x")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_id)" in text
