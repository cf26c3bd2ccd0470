"""Sold items as a fact table: every item once, with its order, buyer and product."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import cents_to_double, column_to_cents
from ..functions.text import empty_as_null, strip_spaces
from ..functions.times import parse_purchase_time
from ..retail import ENTITY_COLUMNS
from .catalog import PRODUCT_HISTORY_SQL, product_history
from .order_reports import latest_order_status
from .refine import refine_entity


def latest_rows(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The latest landed row of each key, taken whole; rows with a NULL key are left out.

    Empty text reads as NULL.  Of rows that landed together the greatest counts, compared
    column by column, NULL lowest.
    """
    known = rows.select(*[empty_as_null(c).alias(c) for c in columns], "landed_at").dropna(subset=list(keys))
    rest = [c for c in columns if c not in keys]
    latest = known.groupBy(*keys).agg(F.max(F.struct("landed_at", *rest)).alias("r"))
    return latest.select(*[c if c in keys else F.col(f"r.{c}") for c in columns])


def sales_facts(landed: Mapping[str, DataFrame]) -> DataFrame:
    """One row per sold item, each order, item and customer taken from its latest landed row.

    ``landed`` has the landed rows of each entity.  The silver rules then apply to orders and
    items.  The category is the one the product had when it was bought: for sales before its
    first version that one, without a valid purchase time the current one.  Unknown products
    and customers leave their columns NULL and drop nothing.
    """
    orders = refine_entity("orders", latest_order_status(landed["orders"])).select(
        "order_id", "customer_id", "order_status", parse_purchase_time("order_purchase_timestamp").alias("purchase_time")
    )
    items = latest_rows(landed["order_items"], ["order_id", "order_item_id"], ENTITY_COLUMNS["order_items"])
    items = refine_entity("order_items", items)
    items = items.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        *[cents_to_double(column_to_cents(items, c)).alias(c) for c in ("price", "freight_value")],
    )
    people = latest_rows(landed["customers"], ["customer_id"], ENTITY_COLUMNS["customers"]).select(
        "customer_id", strip_spaces("customer_unique_id").alias("customer_unique_id"), "customer_city", "customer_state"
    )
    # The first version also holds for all time before it.
    history = product_history(landed["products"])
    first = F.row_number().over(Window.partitionBy("product_id").orderBy("valid_from")) == 1
    versions = history.select(
        F.col("product_id").alias("_product"),
        "product_category_name",
        F.when(~first, F.col("valid_from")).alias("_from"),
        F.col("valid_to").alias("_to"),
    )
    time = F.col("purchase_time")
    begun = F.col("_from").isNull() | (time >= F.col("_from"))
    held = F.col("_to").isNull() & (time.isNull() | begun) | (begun & (time < F.col("_to")))
    sold = items.join(orders, "order_id").join(people, "customer_id", "left")
    return sold.join(versions, (F.col("product_id") == F.col("_product")) & held, "left").select(
        "order_id",
        "order_item_id",
        "order_status",
        "purchase_time",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "product_id",
        "product_category_name",
        "seller_id",
        "price",
        "freight_value",
    )


def _latest_sql(entity: str, keys: Sequence[str], first: str = "") -> str:
    """Latest landed rows in SQL; ``first`` may rank rows before their landing time does."""
    columns = ENTITY_COLUMNS[entity]
    texts = ", ".join(f"NULLIF({c}, '') AS {c}" for c in columns)
    order = first + "landed_at DESC, " + ", ".join(f"{c} DESC NULLS LAST" for c in columns if c not in keys)
    present = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return (
        f"(SELECT * FROM (SELECT {texts}, landed_at FROM landed_{entity}) WHERE {present} "
        f"QUALIFY row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) = 1)"
    )


_NUMBER = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"

SALES_FACTS_SQL = rf"""
WITH o AS (
  SELECT *, CASE WHEN regexp_full_match(order_purchase_timestamp,
                 '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?')
             AND TRY_STRPTIME(replace(substr(order_purchase_timestamp, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
            THEN TRY_STRPTIME(replace(order_purchase_timestamp, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])
            END AS purchase_time
  FROM {_latest_sql("orders", ["order_id"], "(order_status IS NOT NULL) DESC, ")}
  WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    AND order_status IN ('delivered', 'shipped', 'invoiced')),
i AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(trim(price, E' \t\n\r\f'), {_NUMBER})
           OR regexp_full_match(lower(trim(price, E' \t\n\r\f')), '[+-]?(nan|inf|infinity)')
         THEN TRY_CAST(trim(price, E' \t\n\r\f') AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(trim(freight_value, E' \t\n\r\f'), {_NUMBER})
         THEN TRY_CAST(trim(freight_value, E' \t\n\r\f') AS DOUBLE) END AS freight_value)
  FROM {_latest_sql("order_items", ["order_id", "order_item_id"])}),
c AS (SELECT * FROM {_latest_sql("customers", ["customer_id"])}),
h(product_id, category, b, c, d, e, f, g, h, valid_from, valid_to) AS ({PRODUCT_HISTORY_SQL}),
v AS (SELECT *, timezone('UTC', valid_from) AS since, timezone('UTC', valid_to) AS until,
             row_number() OVER (PARTITION BY product_id ORDER BY valid_from) AS n FROM h)
SELECT i.order_id, order_item_id, order_status, purchase_time, trim(customer_unique_id, ' '), customer_city,
       customer_state, i.product_id, category, seller_id,
       CASE WHEN isfinite(price) THEN round(price * 100) / 100 END, round(freight_value * 100) / 100
FROM i JOIN o ON i.order_id = o.order_id
LEFT JOIN c ON o.customer_id = c.customer_id
LEFT JOIN v ON i.product_id = v.product_id AND CASE WHEN purchase_time IS NULL THEN until IS NULL
  ELSE (n = 1 OR purchase_time >= since) AND (until IS NULL OR purchase_time < until) END
WHERE i.product_id IS NOT NULL AND price >= 0
"""
