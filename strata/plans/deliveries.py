"""Landing files that were delivered more than once."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import empty_as_null
from ..retail import ENTITY_COLUMNS
from ..session import materialize


def _line(entity: str) -> list[Column]:
    return [empty_as_null(c).alias(c) for c in ENTITY_COLUMNS[entity]]


def _alike(rows: DataFrame, entity: str) -> DataFrame:
    """Files whose lines have the same hashes as those of an earlier file, with that file."""
    values = _line(entity)
    # Hashing skips nulls, so their places are hashed as well.
    known = [*[c.isNull() for c in values], *values]
    hashes = [F.xxhash64(*known).alias("h1"), F.xxhash64(F.lit(1), *known).alias("h2")]
    lines = rows.select("source_file", "landed_at", *hashes).groupBy("source_file", "h1", "h2")
    lines = lines.agg(F.count(F.lit(1)).alias("times"), F.min("landed_at").alias("landed_at"))
    # Sums of two hashes name a set of lines whatever their order.
    sums = [F.sum(F.col(h).cast("decimal(38,0)")) for h in ("h1", "h2")]
    files = lines.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.sum("times").alias("rows"),
        F.count("h1").alias("lines"),
        F.struct(F.count("h1"), *sums).alias("content"),
    )
    first = F.min(F.struct("landed_at", F.length("source_file").alias("length"), "source_file")).alias("first")
    originals = files.groupBy("content").agg(first, F.count("source_file").alias("files")).where("files > 1")
    again = files.join(originals, "content").withColumn("original_file", F.col("first.source_file"))
    return again.where("source_file <> original_file").select(
        F.lit(entity).alias("entity"), "source_file", "original_file", "landed_at", "rows", F.col("lines").alias("expected")
    )


def _confirmed(rows: DataFrame, entity: str, alike: DataFrame) -> DataFrame:
    """Those of the files alike that hold the lines of their original, compared line by line."""
    again = alike.where(F.col("entity") == entity)
    lines = rows.select("source_file", F.struct(*_line(entity)).alias("line"))
    # One row per copied file, so that lines of other files aren't moved.
    copied = lines.join(F.broadcast(again.select("source_file", "original_file")), "source_file").distinct()
    originals = F.broadcast(again.select(F.col("original_file").alias("source_file")).distinct())
    held = lines.join(originals, "source_file").distinct().withColumnRenamed("source_file", "original_file")
    shared = copied.join(held, ["original_file", "line"]).groupBy("source_file").agg(F.count("line").alias("shared"))
    confirmed = again.join(shared, "source_file").where("shared = expected")
    return confirmed.select("entity", "source_file", "original_file", "landed_at", "rows")


def relanded_files(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Files that hold the same lines as an earlier file of their entity.

    ``landed`` has the landed rows of each entity with ``source_file`` and ``landed_at``.  Files
    are the same delivery when their sets of distinct lines are equal; names, arrival times,
    the order of lines and repeats play no part, and empty text reads as NULL.  The original is
    the file that landed first, then the one of the shorter name.  ``rows`` counts the copy's
    rows, which is what the marts count twice.
    """
    alike = materialize(reduce(DataFrame.unionByName, [_alike(rows, entity) for entity, rows in landed.items()]))
    return reduce(DataFrame.unionByName, [_confirmed(rows, entity, alike) for entity, rows in landed.items()])


def relanded_files_sql() -> str:
    """The same in SQL, comparing whole lists of lines."""
    parts = []
    for entity, columns in ENTITY_COLUMNS.items():
        line = ", ".join(f"NULLIF({c}, '')" for c in columns)
        parts.append(
            f"SELECT '{entity}' AS entity, source_file, min(landed_at) AS landed_at, count(*) AS rows, "
            f"list_sort(list(DISTINCT CAST(row({line}) AS VARCHAR))) AS lines FROM landed_{entity} GROUP BY source_file"
        )
    return (
        f"WITH f AS ({' UNION ALL '.join(parts)}), "
        "o AS (SELECT *, first_value(source_file) OVER (PARTITION BY entity, lines "
        "ORDER BY landed_at, length(source_file), source_file) AS original_file FROM f) "
        "SELECT entity, source_file, original_file, landed_at, rows FROM o WHERE source_file <> original_file"
    )
