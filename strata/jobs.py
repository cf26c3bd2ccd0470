"""Jobs of (spark, source_dir) over tables stored as ``<source_dir>/<name>.parquet``.

These read the landed retail tables and the taxi trip table exactly as they
are, and need nothing prepared first.  Jobs that publish tables do so in a
fresh namespace under the session's shared work folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from .plans import landing_profile as profile
from .plans import catalog, deliveries, order_reports, trips
from .plans import sales_facts as facts
from .retail import ENTITIES
from .session import new_run_dir

# Columns the quality rules test, per entity.
RULE_COLUMNS = {
    "orders": ("order_id", "customer_id", "order_purchase_timestamp", "order_status"),
    "order_items": ("order_item_id", "product_id", "price"),
    "products": ("product_id",),
    "customers": ("customer_id", "customer_unique_id"),
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def landed(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    return read_table(spark, source_dir, f"landed_{entity}")


def purchase_time_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.purchase_time_parse(landed(spark, source_dir, "orders"))


def price_coercion(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.price_coercion(landed(spark, source_dir, "order_items"))


def null_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    frames = {e: landed(spark, source_dir, e) for e in RULE_COLUMNS}
    return profile.null_key_counts(frames, RULE_COLUMNS)


def order_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.order_status_counts(landed(spark, source_dir, "orders"))


def person_trim_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.person_trim_effect(landed(spark, source_dir, "customers"))


def orders_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.orders_late_arrivals(landed(spark, source_dir, "orders"))


def latest_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_reports.latest_order_status(landed(spark, source_dir, "orders"))


def delivery_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_reports.delivery_lateness(landed(spark, source_dir, "orders"))


def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.product_history(landed(spark, source_dir, "products"))


def relanded_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return deliveries.relanded_files({e: landed(spark, source_dir, e) for e in ENTITIES})


def sales_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.sales_facts({e: landed(spark, source_dir, e) for e in ENTITIES})


def landed_column_history(spark: SparkSession, source_dir: str) -> DataFrame:
    frames = {e: landed(spark, source_dir, e) for e in ENTITIES}
    columns = {e: [c for c in f.columns if c not in ("source_file", "landed_at")] for e, f in frames.items()}
    return profile.landed_column_history(frames, columns)


def valid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.valid_landed_orders(landed(spark, source_dir, "orders"))


def _namespace(spark: SparkSession, label: str) -> tuple[str, str]:
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    return name, new_run_dir(spark, name)


def trips_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    ns, location = _namespace(spark, "trips")
    return trips.publish_trips_snapshot(spark, read_table(spark, source_dir, "taxi_trips"), ns, location)


def fare_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    ns, location = _namespace(spark, "trips")
    trips.publish_trips_snapshot(spark, read_table(spark, source_dir, "taxi_trips"), ns, location)
    return trips.fare_by_zone(spark, ns)
