"""Keys that find no partner in the marts' joins, and the layer that lost the partner."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The columns by which the marts join one silver table to another.
LINKS = (
    ("order_items", "order_id", "orders"),
    ("order_items", "product_id", "products"),
    ("orders", "customer_id", "customers"),
    ("orders", "order_id", "order_items"),
)


def _unmatched(
    silver: Mapping[str, DataFrame], bronze: Mapping[str, DataFrame], source: str, key: str, target: str
) -> DataFrame:
    wanted = silver[source].groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    refined = silver[target].select(F.col(key).alias("key_value"), F.lit(True).alias("refined"))
    landed = bronze[target].select(F.col(key).alias("key_value"), F.lit(False).alias("refined"))
    known = landed.unionByName(refined).groupBy("key_value").agg(F.max("refined").alias("refined"))
    missing = wanted.join(known, "key_value", "left").where("refined IS NOT TRUE")
    names = [F.lit(v).alias(c) for v, c in ((source, "from_entity"), (key, "key_column"), (target, "to_entity"))]
    return missing.select(*names, "key_value", "rows", F.col("refined").isNotNull().alias("landed"))


def mart_missing_keys(silver: Mapping[str, DataFrame], bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Every key of a silver table that the table it is joined to doesn't have.

    ``rows`` counts the silver rows that drop out of the marts for it.  ``landed`` tells a row
    that a silver rule refused from one that never landed.  NULL keys match nothing and are one
    row per link.
    """
    return reduce(DataFrame.unionByName, [_unmatched(silver, bronze, *link) for link in LINKS])
