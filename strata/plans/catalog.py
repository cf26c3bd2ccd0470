"""The product catalog over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import empty_as_null
from ..retail import ENTITY_COLUMNS

ATTRIBUTES = ENTITY_COLUMNS["products"][1:]


def product_history(products: DataFrame) -> DataFrame:
    """Each version of every product, with the time it held.

    ``products`` are landed rows with ``landed_at``; empty text reads as NULL and rows without
    a product id are left out.  Of different rows that landed together, the greatest counts,
    compared column by column, NULL lowest.  Equal states in a row are one version, so landing
    a product again unchanged adds none, and returning to earlier values adds one.  ``valid_to``
    is NULL for the current version.
    """
    rows = products.select(*[empty_as_null(c).alias(c) for c in ("product_id", *ATTRIBUTES)], "landed_at")
    states = (
        rows.where("product_id IS NOT NULL").groupBy("product_id", "landed_at").agg(F.max(F.struct(*ATTRIBUTES)).alias("state"))
    )
    in_time = Window.partitionBy("product_id").orderBy("landed_at")
    first = F.row_number().over(in_time) == 1
    changed = states.withColumn("_new", first | ~F.col("state").eqNullSafe(F.lag("state").over(in_time))).where("_new")
    return changed.select(
        "product_id",
        "state.*",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_time).alias("valid_to"),
    )


PRODUCT_HISTORY_SQL = r"""
WITH r AS (
  SELECT NULLIF(product_id, '') AS product_id, landed_at, row(
           NULLIF(product_category_name, ''), NULLIF(product_name_length, ''), NULLIF(product_description_length, ''),
           NULLIF(product_photos_qty, ''), NULLIF(product_weight_g, ''), NULLIF(product_length_cm, ''),
           NULLIF(product_height_cm, ''), NULLIF(product_width_cm, '')) AS state,
         NULLIF(product_category_name, '') AS a1, NULLIF(product_name_length, '') AS a2,
         NULLIF(product_description_length, '') AS a3, NULLIF(product_photos_qty, '') AS a4,
         NULLIF(product_weight_g, '') AS a5, NULLIF(product_length_cm, '') AS a6,
         NULLIF(product_height_cm, '') AS a7, NULLIF(product_width_cm, '') AS a8
  FROM landed_products),
s AS (
  SELECT * FROM r WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, landed_at ORDER BY
    a1 DESC NULLS LAST, a2 DESC NULLS LAST, a3 DESC NULLS LAST, a4 DESC NULLS LAST,
    a5 DESC NULLS LAST, a6 DESC NULLS LAST, a7 DESC NULLS LAST, a8 DESC NULLS LAST) = 1),
v AS (
  SELECT * FROM s
  WINDOW w AS (PARTITION BY product_id ORDER BY landed_at)
  QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w)
SELECT product_id, a1, a2, a3, a4, a5, a6, a7, a8, landed_at,
       lead(landed_at) OVER (PARTITION BY product_id ORDER BY landed_at)
FROM v
"""
