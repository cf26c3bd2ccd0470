"""Profiles of raw landed rows, before any quality rule.

Each function takes landed rows as they arrive (all text, with the file a row
came from and the file's arrival time where the profile needs them) and
answers one question a data team asks before trusting a delivery: which
purchase times and prices parse, which keys are missing or padded, which
status spellings arrive, how trimming changes person ids, how late rows land,
and when each column first appeared.

Every profile is one or two aggregations over the rows; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_double
from ..functions.text import empty_as_null, is_missing, is_padded, strip_spaces
from ..functions.times import (
    parse_purchase_time,
    purchase_date,
    purchase_month,
    purchase_year,
    utc_date,
)
from ..operators.joins import is_valid_order
from ..retail import ALLOWED_STATUSES, EXCLUDED_STATUSES


def purchase_time_parse(orders: DataFrame) -> DataFrame:
    """One row per distinct purchase-time text (NULL and empty text one NULL
    row): its UTC time, date, month label and year, and how many rows hold it."""
    text = empty_as_null("order_purchase_timestamp")
    counted = orders.groupBy(text.alias("purchase_text")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        "purchase_text",
        parse_purchase_time("purchase_text").alias("purchase_time"),
        purchase_date("purchase_text").alias("order_date"),
        purchase_month("purchase_text").alias("order_month"),
        purchase_year("purchase_text").alias("order_year"),
        "rows",
    )


def price_coercion(items: DataFrame) -> DataFrame:
    """One row per distinct price text (NULL and empty one NULL row): the
    number it reads as, whether it passes ``price >= 0``, and its lines."""
    text = empty_as_null("price")
    counted = items.groupBy(text.alias("price_text")).agg(F.count(F.lit(1)).alias("lines"))
    value = parse_double("price_text")
    return counted.select(
        "price_text",
        value.alias("price_value"),
        F.coalesce(value >= 0, F.lit(False)).alias("passes"),
        "lines",
    )


def null_key_counts(frames: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per entity and profiled column: rows, rows missing the value (NULL or
    empty) and rows whose value starts or ends with a space or tab.

    One aggregation pass per entity; the per-column counters are then turned
    into rows.
    """
    parts = []
    for entity, cols in columns.items():
        df = frames[entity]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            aggs.append(F.count(F.when(is_missing(c), 1)).alias(f"_m{i}"))
            aggs.append(F.count(F.when(is_padded(c), 1)).alias(f"_p{i}"))
        totals = df.groupBy().agg(*aggs)
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"_m{i}").alias("missing_rows"),
                        F.col(f"_p{i}").alias("padded_rows"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
        parts.append(
            totals.select(F.lit(entity).alias("entity"), F.col("_rows").alias("rows"), stacked.alias("_c"))
            .select("entity", "_c.column_name", "rows", "_c.missing_rows", "_c.padded_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_status_counts(orders: DataFrame) -> DataFrame:
    """One row per exact status text (NULL and empty one NULL row): rows,
    distinct orders, and whether silver allows or the marts exclude it."""
    status = empty_as_null("order_status")
    counted = orders.groupBy(status.alias("order_status")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(empty_as_null("order_id")).alias("orders"),
    )
    s = F.col("order_status")
    return counted.select(
        "order_status",
        "rows",
        "orders",
        F.coalesce(s.isin(*ALLOWED_STATUSES), F.lit(False)).alias("allowed"),
        F.coalesce(s.isin(*EXCLUDED_STATUSES), F.lit(False)).alias("excluded"),
    )


def person_trim_effect(customers: DataFrame) -> DataFrame:
    """Distinct person ids before and after stripping spaces, and rows changed."""
    raw = empty_as_null("customer_unique_id")
    trimmed = strip_spaces(raw)
    return customers.groupBy().agg(
        F.count_distinct(raw).alias("persons_raw"),
        F.count_distinct(F.when(trimmed != "", trimmed)).alias("persons_trimmed"),
        F.count(F.when(raw != trimmed, 1)).alias("rows_changed"),
    )


def orders_late_arrivals(orders: DataFrame, landed_at: str = "landed_at") -> DataFrame:
    """Rows and distinct orders per day count between purchase and landing;
    rows without a valid purchase time form the NULL lag row."""
    lag = F.datediff(utc_date(landed_at), purchase_date(empty_as_null("order_purchase_timestamp")))
    return (
        orders.groupBy(lag.alias("lag_days"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(empty_as_null("order_id")).alias("orders"),
        )
        .orderBy(F.col("lag_days").asc_nulls_first())
    )


def landed_column_history(
    frames: Mapping[str, DataFrame],
    columns: Mapping[str, Sequence[str]],
    file_column: str = "source_file",
    landed_at: str = "landed_at",
) -> DataFrame:
    """Per entity and data column: when a file first held it, in how many
    files, and of how many.  A file holds a column when one of its rows has a
    non-NULL value there (empty text counts)."""
    parts = []
    for entity, cols in columns.items():
        per_file = frames[entity].groupBy(file_column).agg(
            F.min(landed_at).alias("_landed_at"),
            *[F.max(F.col(c).isNotNull()).alias(f"_h{i}") for i, c in enumerate(cols)],
        )
        flagged = per_file.select(
            "_landed_at",
            F.explode(
                F.array(
                    *[F.struct(F.lit(c).alias("column_name"), F.col(f"_h{i}").alias("has")) for i, c in enumerate(cols)]
                )
            ).alias("_c"),
        )
        stats = flagged.groupBy(F.col("_c.column_name").alias("column_name")).agg(
            F.min(F.when(F.col("_c.has"), F.col("_landed_at"))).alias("first_landed_at"),
            F.count(F.when(F.col("_c.has"), 1)).alias("files_with_column"),
            F.count(F.lit(1)).alias("files_total"),
        )
        parts.append(
            stats.filter(F.col("files_with_column") > 0).select(
                F.lit(entity).alias("entity"),
                "column_name",
                "first_landed_at",
                "files_with_column",
                "files_total",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def valid_landed_orders(orders: DataFrame) -> DataFrame:
    """The marts' order filter applied to unfiltered landed orders, in which empty
    text is NULL in every column, as bronze reads it; other text is unchanged."""
    rows = orders.select(*[empty_as_null(c).alias(c) for c in ORDER_COLUMNS])
    return rows.filter(is_valid_order(F.col("order_status"), F.col("order_purchase_timestamp")))


PURCHASE_TIME_PARSE_SQL = r"""
WITH t AS (SELECT NULLIF(order_purchase_timestamp, '') AS purchase_text FROM landed_orders),
g AS (SELECT purchase_text, count(*) AS rows FROM t GROUP BY purchase_text),
p AS (
  SELECT *, CASE WHEN regexp_full_match(purchase_text,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
             AND substr(purchase_text, 1, 4) <> '0000'
             AND TRY_STRPTIME(replace(substr(purchase_text, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
            THEN TRY_STRPTIME(replace(purchase_text, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])
            END AS purchase_time
  FROM g)
SELECT purchase_text, purchase_time, CAST(purchase_time AS DATE) AS order_date,
       strftime(purchase_time, '%Y-%m') AS order_month, CAST(year(purchase_time) AS INTEGER) AS order_year, rows
FROM p
"""

PRICE_COERCION_SQL = r"""
WITH g AS (SELECT NULLIF(price, '') AS price_text, count(*) AS lines FROM landed_order_items GROUP BY 1),
v AS (
  SELECT *, CASE WHEN regexp_full_match(trim(price_text, E' \t\n\r\f'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   OR regexp_full_match(lower(trim(price_text, E' \t\n\r\f')), '[+-]?(nan|inf|infinity)')
                 THEN TRY_CAST(trim(price_text, E' \t\n\r\f') AS DOUBLE) END AS price_value
  FROM g)
SELECT price_text, price_value, coalesce(price_value >= 0, false) AS passes, lines FROM v
"""

ORDER_STATUS_COUNTS_SQL = r"""
SELECT NULLIF(order_status, '') AS order_status, count(*) AS rows,
       count(DISTINCT NULLIF(order_id, '')) AS orders,
       coalesce(NULLIF(order_status, '') IN ('delivered', 'shipped', 'invoiced'), false) AS allowed,
       coalesce(NULLIF(order_status, '') IN ('canceled', 'unavailable'), false) AS excluded
FROM landed_orders GROUP BY 1
"""

PERSON_TRIM_EFFECT_SQL = r"""
SELECT count(DISTINCT NULLIF(customer_unique_id, '')) AS persons_raw,
       count(DISTINCT NULLIF(trim(NULLIF(customer_unique_id, ''), ' '), '')) AS persons_trimmed,
       count(*) FILTER (WHERE NULLIF(customer_unique_id, '') <> trim(NULLIF(customer_unique_id, ''), ' ')) AS rows_changed
FROM landed_customers
"""

ORDERS_LATE_ARRIVALS_SQL = r"""
WITH t AS (
  SELECT NULLIF(order_id, '') AS order_id, NULLIF(order_purchase_timestamp, '') AS ts,
         CAST(timezone('UTC', landed_at) AS DATE) AS landed_day
  FROM landed_orders),
d AS (
  SELECT *, CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
             AND substr(ts, 1, 4) <> '0000'
             AND TRY_STRPTIME(replace(substr(ts, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
            THEN CAST(substr(ts, 1, 10) AS DATE) END AS purchase_day
  FROM t)
SELECT CAST(date_diff('day', purchase_day, landed_day) AS INTEGER) AS lag_days, count(*) AS rows,
       count(DISTINCT order_id) AS orders
FROM d GROUP BY 1
"""

VALID_ORDERS_SQL = r"""
SELECT NULLIF(order_id, ''), NULLIF(customer_id, ''), order_status, order_purchase_timestamp,
       NULLIF(order_approved_at, ''), NULLIF(order_delivered_customer_date, ''), NULLIF(order_estimated_delivery_date, '')
FROM landed_orders
WHERE NULLIF(order_status, '') IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
  AND NULLIF(order_purchase_timestamp, '') IS NOT NULL
"""

NULL_KEY_COUNTS_SQL = r"""
WITH cols(entity, column_name) AS (VALUES
  ('orders', 'order_id'), ('orders', 'customer_id'), ('orders', 'order_purchase_timestamp'),
  ('orders', 'order_status'), ('order_items', 'order_item_id'), ('order_items', 'product_id'),
  ('order_items', 'price'), ('products', 'product_id'), ('customers', 'customer_id'),
  ('customers', 'customer_unique_id')),
v AS (
  SELECT 'orders' AS entity, k AS column_name, v FROM (
    SELECT * FROM (SELECT order_id, customer_id, order_purchase_timestamp, order_status FROM landed_orders)
    UNPIVOT INCLUDE NULLS (v FOR k IN (order_id, customer_id, order_purchase_timestamp, order_status)))
  UNION ALL
  SELECT 'order_items', k, v FROM (
    SELECT * FROM (SELECT order_item_id, product_id, price FROM landed_order_items)
    UNPIVOT INCLUDE NULLS (v FOR k IN (order_item_id, product_id, price)))
  UNION ALL
  SELECT 'products', 'product_id', product_id FROM landed_products
  UNION ALL
  SELECT 'customers', k, v FROM (
    SELECT * FROM (SELECT customer_id, customer_unique_id FROM landed_customers)
    UNPIVOT INCLUDE NULLS (v FOR k IN (customer_id, customer_unique_id))))
SELECT entity, column_name, count(*) AS rows,
       count(*) FILTER (WHERE v IS NULL OR v = '') AS missing_rows,
       count(*) FILTER (WHERE regexp_matches(v, '^[ \t]|[ \t]$')) AS padded_rows
FROM v GROUP BY entity, column_name
"""

LANDED_COLUMN_HISTORY_SQL = r"""
WITH f AS (
  SELECT 'orders' AS entity, source_file, k AS column_name, min(landed_at) AS landed_at,
         bool_or(v IS NOT NULL) AS has
  FROM (SELECT * FROM landed_orders UNPIVOT INCLUDE NULLS (v FOR k IN (
        order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
        order_delivered_customer_date, order_estimated_delivery_date)))
  GROUP BY ALL
  UNION ALL
  SELECT 'order_items', source_file, k, min(landed_at), bool_or(v IS NOT NULL)
  FROM (SELECT * FROM landed_order_items UNPIVOT INCLUDE NULLS (v FOR k IN (
        order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value)))
  GROUP BY ALL
  UNION ALL
  SELECT 'products', source_file, k, min(landed_at), bool_or(v IS NOT NULL)
  FROM (SELECT * FROM landed_products UNPIVOT INCLUDE NULLS (v FOR k IN (
        product_id, product_category_name, product_name_length, product_description_length,
        product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm)))
  GROUP BY ALL
  UNION ALL
  SELECT 'customers', source_file, k, min(landed_at), bool_or(v IS NOT NULL)
  FROM (SELECT * FROM landed_customers UNPIVOT INCLUDE NULLS (v FOR k IN (
        customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state)))
  GROUP BY ALL)
SELECT entity, column_name, min(landed_at) FILTER (WHERE has) AS first_landed_at,
       count(*) FILTER (WHERE has) AS files_with_column, count(*) AS files_total
FROM f GROUP BY entity, column_name HAVING count(*) FILTER (WHERE has) > 0
"""
