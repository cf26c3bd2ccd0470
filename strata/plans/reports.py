"""Reports over the marts and the silver tables.

Trend and headline figures (``monthly_sales``, ``sales_totals``), category
and product rankings, loyalty summaries, a cross-mart reconciliation, order
counts and data-quality views of silver.  Sums are exact in cents and
rounded half-up once, at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.loyalty import lifespan_days, loyalty_segment
from ..functions.numbers import cents_to_double, divide_money, to_cents
from ..functions.times import month_label, purchase_date, utc_date
from ..operators.joins import valid_orders
from ..operators.ranking import rank_desc
from ..session import materialize
from . import marts

ORDER_DATA_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def _sales_figures(grouped) -> DataFrame:
    return grouped.agg(
        F.sum("revenue_cents").alias("revenue_cents"),
        F.sum("freight_cents").alias("freight_cents"),
        F.sum("gross_cents").alias("gross_cents"),
        F.count_distinct("order_id").alias("total_orders"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("long").alias("total_items_sold"),
    )


def _published_sales(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys,
        cents_to_double("revenue_cents").alias("total_revenue"),
        cents_to_double("freight_cents").alias("total_freight"),
        cents_to_double("gross_cents").alias("gross_revenue"),
        "total_orders",
        "total_items_sold",
        cents_to_double(divide_money("revenue_cents", "total_orders")).alias("avg_order_value"),
    )


def monthly_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue, freight, gross, orders, items and order value per purchase
    month, summed over the month's lines (not over rounded daily figures)."""
    lines = marts.sales_lines(orders, items).withColumn("order_month", month_label("order_date"))
    monthly = _sales_figures(lines.groupBy("order_month"))
    return _published_sales(monthly, ["order_month"]).orderBy(F.col("order_month").asc_nulls_first())


def sales_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The all-time headline: one row, an order counted once over all days."""
    return _published_sales(_sales_figures(marts.sales_lines(orders, items).groupBy()), [])


def category_revenue(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Products, units, orders, revenue and gross per exact category text,
    ranked by revenue (NULL revenue last, ties share a rank).

    Sums come from one row per product.  Orders are counted from their distinct
    pairs with a category, as one may hold several products of it."""
    sums = marts.product_category_totals(items, products, orders).groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("total_units_sold").alias("total_units_sold"),
        F.sum("revenue_cents").alias("revenue_cents"),
        F.sum("gross_cents").alias("gross_cents"),
    )
    sold = (
        items.select("order_id", "product_id")
        .join(valid_orders(orders).select("order_id"), "order_id", "left_semi")
        .join(marts.catalog_rows(products), "product_id")
        .select(F.col("product_category_name").alias("_category"), "order_id")
    )
    counts = sold.distinct().groupBy("_category").agg(F.count("order_id").alias("total_orders"))
    per_category = sums.join(counts, F.col("product_category_name").eqNullSafe(F.col("_category")))
    published = materialize(
        per_category.select(
            "product_category_name",
            "products",
            "total_units_sold",
            "total_orders",
            cents_to_double("revenue_cents").alias("total_revenue"),
            cents_to_double("gross_cents").alias("gross_revenue"),
        )
    )
    return rank_desc(published, "total_revenue", "category_rank").orderBy(
        "category_rank", F.col("product_category_name").asc_nulls_last()
    )


def top_selling_products(product_mart: DataFrame, top: int = 10) -> DataFrame:
    """Rows of the product mart ranked ``top`` or better overall; ties at the
    boundary are all kept."""
    return (
        product_mart.filter(F.col("overall_revenue_rank") <= top)
        .select(
            "product_id",
            "product_category_name",
            "total_units_sold",
            "total_revenue",
            "overall_revenue_rank",
        )
        .orderBy("overall_revenue_rank", "product_id", "product_category_name")
    )


def product_rank_overall(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per product over all its categories, ranked over the catalog."""
    rows_per_product = (
        products.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("product_rows"))
    )
    totals = marts.product_totals(items, orders).join(rows_per_product, "product_id", "inner")
    revenue = totals.select(
        "product_id",
        cents_to_double(F.col("revenue_cents") * F.col("product_rows")).alias("total_revenue"),
    )
    return rank_desc(materialize(revenue), "total_revenue", "revenue_rank").orderBy("revenue_rank", "product_id")


def _cents_sum(c: str):
    return F.sum(to_cents(c))


def segment_summary(customer_mart: DataFrame) -> DataFrame:
    """Rows, orders, revenue, order value and repeat share per loyalty segment."""
    grouped = customer_mart.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_rows"),
        F.sum("total_orders").cast("long").alias("total_orders"),
        _cents_sum("total_revenue").alias("revenue_cents"),
        F.avg(F.col("is_repeat_customer").cast("double")).alias("repeat_share"),
    )
    return grouped.select(
        "customer_segment",
        "customer_rows",
        "total_orders",
        cents_to_double("revenue_cents").alias("total_revenue"),
        cents_to_double(divide_money("revenue_cents", "total_orders")).alias("avg_order_value"),
        "repeat_share",
    ).orderBy("customer_segment")


def repeat_customer_rate(customer_mart: DataFrame) -> DataFrame:
    """Rows, share, orders, revenue and order value for repeat and one-time buyers."""
    grouped = customer_mart.groupBy("is_repeat_customer").agg(
        F.count(F.lit(1)).alias("customer_rows"),
        F.sum("total_orders").cast("long").alias("total_orders"),
        _cents_sum("total_revenue").alias("revenue_cents"),
    )
    # The grouped frame holds at most two rows, so a window over all of it is cheap.
    everyone = F.sum("customer_rows").over(Window.partitionBy())
    return (
        grouped.select(
            "is_repeat_customer",
            "customer_rows",
            (F.col("customer_rows") / everyone).alias("share"),
            "total_orders",
            cents_to_double("revenue_cents").alias("total_revenue"),
            cents_to_double(divide_money("revenue_cents", "total_orders")).alias("avg_order_value"),
        )
        .orderBy("is_repeat_customer")
    )


def customer_lifespans(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per person over all cities: cities, orders, first and last order date,
    lifespan and segment."""
    per_order = marts.customer_order_cents(customers, orders, items)
    people = per_order.groupBy("customer_unique_id").agg(
        F.count_distinct("customer_city").alias("cities"),
        F.count_distinct("order_id").alias("total_orders"),
        F.min("purchase_time").alias("first_time"),
        F.max("purchase_time").alias("last_time"),
    )
    first = utc_date("first_time")
    last = utc_date("last_time")
    return people.select(
        "customer_unique_id",
        "cities",
        "total_orders",
        first.alias("first_order_date"),
        last.alias("last_order_date"),
        lifespan_days(first, last).alias("customer_lifespan_days"),
        loyalty_segment("total_orders").alias("customer_segment"),
    )


def mart_reconciliation(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows, revenue and summed order counts of each mart, side by side."""

    def one(name: str, mart: DataFrame) -> DataFrame:
        totals = mart.groupBy().agg(
            F.count(F.lit(1)).alias("mart_rows"),
            _cents_sum("total_revenue").alias("revenue_cents"),
            F.sum("total_orders").cast("long").alias("total_orders"),
        )
        return totals.select(
            F.lit(name).alias("mart_name"),
            "mart_rows",
            cents_to_double("revenue_cents").alias("total_revenue"),
            "total_orders",
        )

    return (
        one("gold_sales_summary", sales)
        .unionByName(one("gold_product_performance", products))
        .unionByName(one("gold_repeat_customers", customers))
    )


def daily_order_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders, order rows and distinct buyers per purchase day over
    valid orders, whether or not their items arrived."""
    dated = valid_orders(orders).withColumn("order_date", purchase_date("order_purchase_timestamp"))
    return (
        dated.groupBy("order_date")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("order_rows"),
            F.count_distinct("customer_id").alias("buyers"),
        )
        .orderBy(F.col("order_date").asc_nulls_first())
    )


def repeated_order_keys(orders: DataFrame) -> DataFrame:
    """Order ids held by two or more rows: rows, distinct statuses, and rows
    that exactly repeat another over the seven data columns."""
    present = [c for c in ORDER_DATA_COLUMNS if c in orders.columns]
    exact = (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy(*present)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_order = exact.groupBy("order_id").agg(
        F.sum("copies").alias("order_rows"),
        F.count_distinct("order_status").alias("statuses"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_order.filter(F.col("order_rows") >= 2).select(
        "order_id",
        F.col("order_rows").cast("long").alias("order_rows"),
        "statuses",
        (F.col("order_rows") - F.col("distinct_rows")).cast("long").alias("identical_rows"),
    )


def sales_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days whose sales-mart row differs between two builds, or exists in one."""
    cols = [c for c in before.columns if c != "order_date"]
    b = before.select("order_date", F.struct(*cols).alias("_b"))
    a = after.select(F.col("order_date").alias("_date_after"), F.struct(*cols).alias("_a"))
    joined = b.join(a, b["order_date"].eqNullSafe(a["_date_after"]), "full_outer")
    day = F.when(F.col("_b").isNotNull(), F.col("order_date")).otherwise(F.col("_date_after"))
    changed = ~F.col("_b").eqNullSafe(F.col("_a"))
    return (
        joined.filter(changed)
        .select(
            day.alias("order_date"),
            F.col("_b.total_revenue").alias("revenue_before"),
            F.col("_a.total_revenue").alias("revenue_after"),
            F.col("_b.total_orders").alias("orders_before"),
            F.col("_a.total_orders").alias("orders_after"),
        )
        .orderBy(F.col("order_date").asc_nulls_first())
    )
