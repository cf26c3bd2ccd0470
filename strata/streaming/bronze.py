"""Bronze: incremental ingestion of landed CSV files into an append table.

The landing folder is watched as a file stream of paths only (no content is
read by the stream itself).  Spark's checkpoint records which files each
micro-batch took, so a rerun picks up only files it has not seen and a run
with no new file appends nothing.  In each micro-batch:

1. the batch's files (at most ``max_files_per_trigger``, or
   ``max_bytes_per_trigger``) are read and every
   record is bound to its own file's header
   (``strata.sources.landing.landed_rows``), so values bind by name;
2. the ingest time ``_bronze_ingest_ts``, the source file and its modification
   time are added;
3. columns seen for the first time are added to the table (older rows read
   NULL), and the rows are written as the batch's own partition, replacing
   any earlier attempt of the same batch: a batch replayed after a failure
   counts once.

If the entity has a ``misaligned_table``, lines with more or fewer fields than their header go
there as they are, instead of into bronze with shifted or missing values.

``trigger(availableNow=True)`` processes the backlog in bounded batches and
stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from ..config import BronzeEntity
from ..retail import INGEST_TS
from ..sources import tables
from ..sources.landing import MISALIGNED, SOURCE_FILE, SOURCE_TIME, landed_rows
from .checkpoints import refuse_fresh_checkpoint_over_data

# How old a landed file may be, relative to the newest file seen, and still
# be picked up.  Copies and archive extracts keep old times, down to 1970, so
# the window is longer than any file's age can be.
MAX_FILE_AGE = "73000d"

# The fixed schema of the binaryFile source; only path is selected, so file
# contents are never read by the stream.
BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def table_location(table: str, warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/{table.replace('.', '/')}"


def ingest_batch(
    batch: DataFrame, batch_id: int, spec: BronzeEntity, location: str, misaligned_location: str | None = None
) -> None:
    """Write one micro-batch of landed files into the bronze table."""
    spark = batch.sparkSession
    files = [r.path for r in batch.select("path").collect()]
    if not files:
        return
    with landed_rows(spark, files, spec.multi_line) as (rows, columns):
        if rows is None:
            return
        rows = rows.withColumn(INGEST_TS, F.current_timestamp())
        if spec.misaligned_table:
            lines = rows.where(F.col(MISALIGNED).isNotNull()).select(f"{MISALIGNED}.*", SOURCE_FILE, SOURCE_TIME, INGEST_TS)
            tables.write_batch(lines, batch_id, spec.misaligned_table, misaligned_location)
            rows = rows.where(F.col(MISALIGNED).isNull())
        rows = rows.drop(MISALIGNED)
        schema = StructType(
            [StructField(c, StringType(), True) for c in columns]
            + [StructField(INGEST_TS, TimestampType(), True), StructField(SOURCE_FILE, StringType(), True)]
            + [StructField(SOURCE_TIME, TimestampType(), True)]
        )
        if not tables.table_exists(spark, spec.target_table):
            tables.create_batch_table(spark, spec.target_table, schema, location)
        tables.add_columns(spark, spec.target_table, tables.missing_fields(spark, spec.target_table, schema))
        tables.overwrite_batch(rows, spec.target_table, batch_id)


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"
# What opening a file counts for, in bytes, when Spark deals files out to tasks.
OPEN_COST = "spark.sql.files.openCostInBytes"
LANDED_OPEN_COST = 64 * 1024


def stream_session(spark: SparkSession) -> SparkSession:
    """A session for one ingestion stream: the caller's settings, plus file
    listing by the driver, or else by one task per core, and tasks that take
    landed files by their size.

    Spark stats the files of every micro-batch, up to ``max_files_per_trigger``.
    By default it does so in a distributed job whose tasks send each file's
    status back to the driver, and for every name in the batch with a bracket,
    brace or other glob character it lists the whole batch once more.  The
    driver needs the statuses anyway and gets them itself with nothing sent.

    Landed files are mostly small.  Spark counts each as 4 MB more than it has,
    so a task would get a few files only, and every batch would run hundreds of
    tasks and leave as many small files in bronze.  With a low cost the files of
    a batch are shared out evenly over the cores, and large ones split as ever.

    The file source reads settings from the session it was created in, whenever
    it lists, so the stream gets its own session (same SparkContext and catalog)
    instead of changing the caller's.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and not session.conf.isModifiable(key):
            continue
        if key.startswith("spark.sql."):
            session.conf.set(key, value)
    session.conf.set(LISTING_PARALLELISM, str(spark.sparkContext.defaultParallelism))
    session.conf.set(LISTING_THRESHOLD, str(2**31 - 1))
    session.conf.set(OPEN_COST, str(LANDED_OPEN_COST))
    return session


def start_bronze(spark: SparkSession, spec: BronzeEntity, warehouse: str) -> StreamingQuery:
    """Start the ingestion stream of one entity; it stops once caught up."""
    locations = [table_location(t, warehouse) for t in (spec.target_table, spec.misaligned_table) if t]
    for table, location in zip((spec.target_table, spec.misaligned_table), locations):
        tables.register_existing(spark, table, location)
        refuse_fresh_checkpoint_over_data(spark, spec.checkpoint, table)
    limit = ("maxFilesPerTrigger", str(spec.max_files_per_trigger))
    if spec.max_bytes_per_trigger:
        limit = ("maxBytesPerTrigger", str(spec.max_bytes_per_trigger))
    files = (
        stream_session(spark)
        .readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option(*limit)
        .option("maxFileAge", MAX_FILE_AGE)
        .load(spec.source_path)
        .select("path", "modificationTime")
    )
    writer = (
        files.writeStream.queryName(f"ingest {spec.target_table}")
        .foreachBatch(lambda df, bid: ingest_batch(df, bid, spec, *locations))
        .option("checkpointLocation", spec.checkpoint)
        .trigger(availableNow=True)
    )
    return writer.start()
