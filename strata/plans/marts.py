"""The three gold marts, rebuilt whole from the silver tables.

* ``sales_summary``: one row per purchase day (NULL day one row).
* ``product_performance``: one row per product and category, ranked.
* ``repeat_customers``: one row per person, city and state.

Money is exact: prices and freight become DECIMAL cents on entry
(half-up), sums stay exact, averages round half-up in whole cents, and the
published columns are DOUBLE.  Every function takes silver DataFrames and
returns a lazily planned DataFrame; ``strata.plans.gold`` publishes them.

The joins aggregate first.  Items are summed per order before they meet
orders, and per product before they meet the catalog, so the wide joins see
one row per order or product.  Repeated rows on either side still multiply
exactly as a row-level join would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.loyalty import lifespan_days, loyalty_segment, repeat_flag
from ..functions.numbers import cents_to_double, divide_money
from ..functions.times import month_label, parse_purchase_time, purchase_date, utc_date
from ..operators.joins import item_totals_by_order, order_weights, priced_items, valid_orders
from ..operators.ranking import rank_desc
from ..session import materialize as materialize_frame

SALES_COLUMNS = (
    "order_date",
    "order_month",
    "order_year",
    "total_revenue",
    "total_freight",
    "gross_revenue",
    "total_orders",
    "total_items_sold",
    "avg_order_value",
)


def sales_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Valid order rows with their items' totals: one row per valid order row
    that has items, with its purchase day."""
    heads = valid_orders(orders).select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        purchase_date("order_purchase_timestamp").alias("order_date"),
    )
    return heads.join(item_totals_by_order(items), "order_id", "inner")


def _money_columns(prefix: str = "total") -> list:
    return [
        cents_to_double("revenue_cents").alias(f"{prefix}_revenue"),
        cents_to_double("freight_cents").alias(f"{prefix}_freight"),
        cents_to_double("gross_cents").alias("gross_revenue"),
    ]


def _sales_aggregates() -> list:
    return [
        F.sum("revenue_cents").alias("revenue_cents"),
        F.sum("freight_cents").alias("freight_cents"),
        F.sum("gross_cents").alias("gross_cents"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("items").cast("long").alias("total_items_sold"),
    ]


def sales_summary(
    orders: DataFrame, items: DataFrame, sort: bool = True, lines: DataFrame | None = None
) -> DataFrame:
    """Daily revenue, freight, gross revenue, orders, items and order value,
    sorted by day with the NULL day first (``sort=False`` leaves it unsorted,
    as a table write does not keep order).  ``lines`` may pass in an already
    computed ``sales_lines`` of the same orders and items."""
    lines = sales_lines(orders, items) if lines is None else lines
    daily = lines.groupBy("order_date").agg(*_sales_aggregates())
    out = daily.select(
        "order_date",
        month_label("order_date").alias("order_month"),
        F.year("order_date").alias("order_year"),
        *_money_columns(),
        "total_orders",
        F.coalesce(F.col("total_items_sold"), F.lit(0)).cast("long").alias("total_items_sold"),
        cents_to_double(divide_money("revenue_cents", "total_orders")).alias("avg_order_value"),
    )
    return out.orderBy(F.col("order_date").asc_nulls_first()) if sort else out


PRODUCT_COLUMNS = (
    "product_id",
    "product_category_name",
    "total_units_sold",
    "total_orders",
    "total_revenue",
    "total_freight_revenue",
    "gross_revenue",
    "avg_unit_price",
    "revenue_rank_in_category",
    "overall_revenue_rank",
)


def product_totals(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product_id, over item rows of valid orders (each item row weighted
    by how many valid order rows hold its order): units, distinct orders and
    exact sums of price, freight and gross, plus the count of priced units."""
    weights = order_weights(orders)
    weighted = priced_items(items).join(weights, "order_id", "inner")
    w = F.col("order_rows")
    return weighted.groupBy("product_id").agg(
        F.sum(F.when(F.col("order_item_id").isNotNull(), w).otherwise(0)).alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("price_cents") * w).alias("revenue_cents"),
        F.sum(F.col("freight_cents") * w).alias("freight_cents"),
        F.sum(F.col("gross_cents") * w).alias("gross_cents"),
        F.sum(F.when(F.col("price_cents").isNotNull(), w).otherwise(0)).alias("priced_units"),
    )


def catalog_rows(products: DataFrame) -> DataFrame:
    """Per product_id and exact category text: how many product rows hold it."""
    return (
        products.filter(F.col("product_id").isNotNull())
        .groupBy("product_id", "product_category_name")
        .agg(F.count(F.lit(1)).alias("product_rows"))
    )


def product_category_totals(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product and category: the product totals scaled by the number of
    product rows with that category, as a row-level join counts them."""
    k = F.col("product_rows")
    joined = product_totals(items, orders).join(catalog_rows(products), "product_id", "inner")
    return joined.select(
        "product_id",
        "product_category_name",
        (F.col("units") * k).cast("long").alias("total_units_sold"),
        F.col("orders").alias("total_orders"),
        (F.col("revenue_cents") * k).alias("revenue_cents"),
        (F.col("freight_cents") * k).alias("freight_cents"),
        (F.col("gross_cents") * k).alias("gross_cents"),
        divide_money(F.col("revenue_cents"), F.col("priced_units")).alias("avg_price_cents"),
    )


def product_performance(
    items: DataFrame, products: DataFrame, orders: DataFrame, materialize: bool = True, sort: bool = True
) -> DataFrame:
    """Units, orders, revenue, freight and average price per product and
    category, ranked by rounded revenue within the category and overall;
    sorted by revenue, highest first.

    With ``materialize`` the per-product rows are checkpointed before
    ranking, so the line-level joins run once although ranking reads them
    several times.
    """
    totals = product_category_totals(items, products, orders).select(
        "product_id",
        "product_category_name",
        "total_units_sold",
        "total_orders",
        cents_to_double("revenue_cents").alias("total_revenue"),
        cents_to_double("freight_cents").alias("total_freight_revenue"),
        cents_to_double("gross_cents").alias("gross_revenue"),
        cents_to_double("avg_price_cents").alias("avg_unit_price"),
    )
    if materialize:
        totals = materialize_frame(totals)
    ranked = rank_desc(
        totals, "total_revenue", "revenue_rank_in_category", partition_by=["product_category_name"]
    )
    ranked = rank_desc(ranked, "total_revenue", "overall_revenue_rank", among=totals).select(*PRODUCT_COLUMNS)
    if not sort:
        return ranked
    return ranked.orderBy(F.col("total_revenue").desc_nulls_last(), "product_id", "product_category_name")


ORDER_TOTAL_COLUMNS = (
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "order_id",
    "purchase_time",
    "order_revenue",
    "order_freight",
    "order_gross_value",
)


def customer_order_cents(
    customers: DataFrame, orders: DataFrame, items: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Per person, city, state, order and purchase time: exact order sums.

    Each customer row meets each valid order row of its customer_id, and each
    such pair carries the sums of all items of the order.  ``lines`` may pass
    in an already computed ``sales_lines``.
    """
    people = customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    lines = sales_lines(orders, items) if lines is None else lines
    orders_with_items = lines.select(
        "customer_id",
        "order_id",
        parse_purchase_time("order_purchase_timestamp").alias("purchase_time"),
        "revenue_cents",
        "freight_cents",
        "gross_cents",
    )
    return (
        people.join(orders_with_items, "customer_id", "inner")
        .groupBy("customer_unique_id", "customer_city", "customer_state", "order_id", "purchase_time")
        .agg(
            F.sum("revenue_cents").alias("revenue_cents"),
            F.sum("freight_cents").alias("freight_cents"),
            F.sum("gross_cents").alias("gross_cents"),
        )
    )


def customer_order_totals(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """The first stage of the customer mart, published with DOUBLE money."""
    return customer_order_cents(customers, orders, items).select(
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "order_id",
        "purchase_time",
        cents_to_double("revenue_cents").alias("order_revenue"),
        cents_to_double("freight_cents").alias("order_freight"),
        cents_to_double("gross_cents").alias("order_gross_value"),
    )


CUSTOMER_COLUMNS = (
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "total_orders",
    "total_revenue",
    "total_gross_value",
    "avg_order_value",
    "avg_gross_order_value",
    "first_order_date",
    "last_order_date",
    "is_repeat_customer",
    "customer_segment",
    "customer_lifespan_days",
)


def repeat_customers(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    sort: bool = True,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Orders, spend, averages per order, first and last order, lifespan,
    repeat flag and segment per person, city and state; sorted by orders and
    then revenue, both descending."""
    per_order = customer_order_cents(customers, orders, items, lines)
    rev = F.col("revenue_cents")
    gross = F.col("gross_cents")
    people = per_order.groupBy("customer_unique_id", "customer_city", "customer_state").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum(rev).alias("revenue_cents"),
        F.sum(gross).alias("gross_cents"),
        F.count(rev).alias("revenue_n"),
        F.count(gross).alias("gross_n"),
        F.min("purchase_time").alias("first_time"),
        F.max("purchase_time").alias("last_time"),
    )
    first = utc_date("first_time")
    last = utc_date("last_time")
    out = people.select(
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "total_orders",
        cents_to_double("revenue_cents").alias("total_revenue"),
        cents_to_double("gross_cents").alias("total_gross_value"),
        cents_to_double(divide_money("revenue_cents", "revenue_n")).alias("avg_order_value"),
        cents_to_double(divide_money("gross_cents", "gross_n")).alias("avg_gross_order_value"),
        first.alias("first_order_date"),
        last.alias("last_order_date"),
        repeat_flag("total_orders").alias("is_repeat_customer"),
        loyalty_segment("total_orders").alias("customer_segment"),
        lifespan_days(first, last).alias("customer_lifespan_days"),
    )
    if not sort:
        return out
    return out.orderBy(
        F.col("total_orders").desc(),
        F.col("total_revenue").desc_nulls_last(),
        "customer_unique_id",
        "customer_city",
        "customer_state",
    )
