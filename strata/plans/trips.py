"""Taxi trip datasets: a published snapshot and fares summed by pickup zip.

``publish_trips_snapshot`` copies the trip table unchanged into a named
table; ``fare_by_zone`` reads that table by name, so it always sums the
published copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import ensure_namespace
from ..sources.versions import replace_table

TRIP_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "fare_amount",
    "pickup_zip",
    "dropoff_zip",
)


def publish_trips_snapshot(
    spark: SparkSession, trips: DataFrame, namespace: str, location: str | None = None
) -> DataFrame:
    """Write every trip row, unchanged, to ``<namespace>.trips_snapshot``."""
    ensure_namespace(spark, namespace, location)
    name = f"{namespace}.trips_snapshot"
    replace_table(trips.select(*TRIP_COLUMNS), name)
    return spark.table(name)


def fare_totals(trips: DataFrame) -> DataFrame:
    """Unrounded fare sum per pickup zip (NULL zip one row, NULL fares skipped)."""
    return trips.groupBy("pickup_zip").agg(F.sum("fare_amount").alias("total_fare"))


def fare_by_zone(spark: SparkSession, namespace: str) -> DataFrame:
    """Read ``<namespace>.trips_snapshot`` by name, write and return
    ``<namespace>.fare_by_zone``."""
    name = f"{namespace}.fare_by_zone"
    replace_table(fare_totals(spark.table(f"{namespace}.trips_snapshot")), name)
    return spark.table(name)


TRIPS_SNAPSHOT_SQL = "SELECT * FROM taxi_trips"

FARE_BY_ZONE_SQL = "SELECT pickup_zip, sum(fare_amount) AS total_fare FROM taxi_trips GROUP BY pickup_zip"
