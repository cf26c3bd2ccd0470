"""The joins the marts start from.

All joins are inner equi-joins on one id column: NULL ids never match and a
key held by several rows on either side multiplies rows, exactly as the marts
count them.  Nothing is deduplicated.

Two forms are offered.  The *line* joins (``order_lines``, ``product_lines``,
``customer_lines``) return one row per matching pair or triple; they are the
published join datasets.  The marts instead aggregate *before* joining
(``item_totals_by_order``, ``order_weights``): items are summed per order and
repeated valid order rows become a multiplicity, so the wide joins run on one
row per order or product instead of one per line.  A multiplied row
contributes the same amount either way, so both forms give equal results,
while the second never shuffles a hot product's lines to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import column_to_cents
from ..retail import EXCLUDED_STATUSES


def is_valid_order(status: Column, purchase_time: Column) -> Column:
    """Status present and not canceled or unavailable (exact text), purchase
    time present."""
    return status.isNotNull() & ~status.isin(*EXCLUDED_STATUSES) & purchase_time.isNotNull()


def valid_orders(orders: DataFrame) -> DataFrame:
    """Orders the marts count (see ``is_valid_order``)."""
    return orders.filter(is_valid_order(F.col("order_status"), F.col("order_purchase_timestamp")))


def order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per valid order row and item row with equal order_id."""
    left = valid_orders(orders).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp"
    )
    right = items.select("order_id", "order_item_id", "product_id", "price", "freight_value")
    return left.join(right, "order_id", "inner").select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_item_id",
        "product_id",
        "price",
        "freight_value",
    )


def product_lines(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per item row, product row of equal product_id and valid order
    row of equal order_id.

    Items meet valid order ids first (a balanced join on order_id).  The
    product join that follows is where a hot product concentrates: adaptive
    execution broadcasts the catalog if its measured size allows, and otherwise
    splits the skewed partition at run time.
    """
    valid_ids = valid_orders(orders).select("order_id")
    lines = items.select(
        "order_id", "order_item_id", "product_id", "price", "freight_value"
    ).join(valid_ids, "order_id", "inner")
    catalog = products.select("product_id", "product_category_name")
    return lines.join(catalog, "product_id", "inner").select(
        "order_id",
        "order_item_id",
        "product_id",
        "product_category_name",
        "price",
        "freight_value",
    )


def customer_lines(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per customer row, valid order row of equal customer_id and item
    row of equal order_id."""
    people = customers.select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state"
    )
    sold = order_lines(orders, items).select(
        "customer_id",
        "order_id",
        "order_purchase_timestamp",
        "order_item_id",
        "price",
        "freight_value",
    )
    return people.join(sold, "customer_id", "inner").select(
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "order_id",
        "order_purchase_timestamp",
        "order_item_id",
        "price",
        "freight_value",
    )


def priced_items(items: DataFrame) -> DataFrame:
    """Item rows with exact cent columns: price, freight, and their sum when
    both are present (the gross of a line)."""
    price = column_to_cents(items, "price")
    freight = column_to_cents(items, "freight_value")
    return items.select(
        "order_id",
        "order_item_id",
        "product_id",
        price.alias("price_cents"),
        freight.alias("freight_cents"),
        (price + freight).alias("gross_cents"),
    )


def item_totals_by_order(items: DataFrame) -> DataFrame:
    """Per order_id: item rows counted, and exact sums of price, freight and gross.

    A sum over no non-NULL value is NULL, as in the marts.
    """
    return (
        priced_items(items)
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("order_item_id").alias("items"),
            F.sum("price_cents").alias("revenue_cents"),
            F.sum("freight_cents").alias("freight_cents"),
            F.sum("gross_cents").alias("gross_cents"),
        )
    )


def order_weights(orders: DataFrame) -> DataFrame:
    """Per order_id: how many valid order rows hold it (its multiplicity)."""
    return (
        valid_orders(orders)
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("order_rows"))
    )
