"""Append tables in the session catalog, stored as Parquet.

Bronze and silver tables are appended to, one partition per stream micro-batch,
so a replayed batch replaces its own partition instead of adding rows twice.
Marts, which are replaced whole, are in ``versions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch_id"


def quote(name: str) -> str:
    """Back-quote each part of a possibly qualified table name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if it is absent; harmless when it exists."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(namespace)}{where}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _has_batches(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return False
    return any(s.getPath().getName().startswith(f"{BATCH_COLUMN}=") for s in fs.listStatus(path))


def create_batch_table(spark: SparkSession, name: str, schema: StructType, location: str) -> None:
    """Create an append table partitioned by stream batch, if absent.

    When the location already holds batches (the table was written by an
    earlier process whose catalog is gone), its columns are merged from the
    existing files and its partitions are registered again, so the rows and
    columns of earlier runs stay visible.
    """
    if table_exists(spark, name):
        return
    fields = list(schema.fields)
    existing = _has_batches(spark, location)
    if existing:
        found = spark.read.option("mergeSchema", "true").parquet(location).schema
        names = {f.name for f in fields}
        fields = [f for f in found.fields if f.name != BATCH_COLUMN and f.name not in names] + fields
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote(name)} ({columns}, `{BATCH_COLUMN}` BIGINT) "
        f"USING parquet PARTITIONED BY (`{BATCH_COLUMN}`) LOCATION '{location}'"
    )
    if existing:
        spark.catalog.recoverPartitions(name)


def register_existing(spark: SparkSession, name: str, location: str) -> None:
    """Name an append table that an earlier process wrote, if this one's catalog
    doesn't know it; does nothing where there is none."""
    if not table_exists(spark, name) and _has_batches(spark, location):
        create_batch_table(spark, name, StructType([]), location)


def missing_fields(spark: SparkSession, name: str, schema: StructType) -> list:
    """Fields of ``schema`` that a table lacks; names differing in case are the same."""
    known = {f.name.lower() for f in data_schema(spark, name).fields}
    return [f for f in schema.fields if f.name.lower() not in known]


def fresh_table(spark: SparkSession, name: str) -> DataFrame:
    """A table as the catalog holds it now.

    Streams write and widen tables from their own session clones; refreshing
    drops any relation this session cached with an older schema or file list.
    """
    spark.catalog.refreshTable(name)
    return spark.table(name)


def data_schema(spark: SparkSession, name: str) -> StructType:
    """A batch table's columns without the batch partition column."""
    schema = fresh_table(spark, name).schema
    return StructType([f for f in schema.fields if f.name != BATCH_COLUMN])


def add_columns(spark: SparkSession, name: str, fields: list) -> None:
    """Widen a table by new nullable columns; earlier rows read NULL."""
    if not fields:
        return
    spec = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    spark.sql(f"ALTER TABLE {quote(name)} ADD COLUMNS ({spec})")


def overwrite_batch(df: DataFrame, name: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id`` of a batch table, replacing any
    earlier attempt of the same batch.

    ``df`` may lack columns of the table (they are NULL) but must not hold
    columns the table lacks; widen the table first with ``add_columns``.
    """
    spark = df.sparkSession
    target = data_schema(spark, name)
    present = {c.lower() for c in df.columns}
    extra = present - {f.lower() for f in target.fieldNames()}
    if extra:
        raise ValueError(f"{name} lacks columns {sorted(extra)}; add them first")
    view = f"_strata_batch_{abs(hash((name, batch_id)))}"
    from pyspark.sql import functions as F

    aligned = df.select(
        *[
            (F.col(f"`{f.name}`") if f.name.lower() in present else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in target.fields
        ]
    )
    aligned.createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {quote(name)} PARTITION (`{BATCH_COLUMN}` = {int(batch_id)}) "
            f"SELECT * FROM `{view}`"
        )
    finally:
        spark.catalog.dropTempView(view)


def write_batch(batch: DataFrame, batch_id: int, name: str, location: str) -> None:
    """Write a batch as its own partition of a table, which is created or widened as needed."""
    spark = batch.sparkSession
    if not table_exists(spark, name):
        create_batch_table(spark, name, batch.schema, location)
    add_columns(spark, name, missing_fields(spark, name, batch.schema))
    overwrite_batch(batch, name, batch_id)


def read_data(spark: SparkSession, name: str) -> DataFrame:
    """A batch table's rows without the partition column."""
    return fresh_table(spark, name).drop(BATCH_COLUMN)
