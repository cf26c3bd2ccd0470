"""The bronze and silver layers, run from one configuration.

``run_bronze_layer`` ingests every configured entity concurrently and stops
when all have caught up; ``run_silver_layer`` checks every rule first, then
refines every entity concurrently.  Run silver only after bronze succeeded:
a bronze batch replayed after a failure rewrites its files, and a silver
stream that had already read the first attempt would read them again.

``read_new_rows`` is a stream reader with its own checkpoint: each call
returns exactly the rows appended to a table since the previous call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import LayerConfig
from ..sources import tables
from .bronze import start_bronze
from .runner import StreamOutcome, run_concurrently
from .silver import check_spec, start_silver


def _namespaces(names: list[str]) -> set[str]:
    return {n.rsplit(".", 1)[0] for n in names if "." in n}


def _ensure_namespaces(spark: SparkSession, names: list[str], warehouse: str) -> None:
    for ns in _namespaces(names):
        tables.ensure_namespace(spark, ns, f"{warehouse.rstrip('/')}/{ns}")


def _home(name: str, warehouse: str) -> tuple[str, str | None]:
    """The namespace a table is in, and the namespace's folder."""
    if "." not in name:
        return "default", None
    namespace = name.rsplit(".", 1)[0]
    return namespace, f"{warehouse.rstrip('/')}/{namespace}"


def run_bronze_layer(spark: SparkSession, config: LayerConfig, warehouse: str) -> dict[str, StreamOutcome]:
    """Ingest every configured entity at once; wait for all."""
    written = [t for e in config.bronze for t in (e.target_table, e.misaligned_table) if t]
    _ensure_namespaces(spark, written, warehouse)
    starters = {e.entity: (lambda e=e: start_bronze(spark, e, warehouse)) for e in config.bronze}
    return run_concurrently(starters)


def run_silver_layer(spark: SparkSession, config: LayerConfig, warehouse: str) -> dict[str, StreamOutcome]:
    """Check every rule set, then refine every configured entity at once."""
    written = [t for e in config.silver for t in (e.target_table, e.quarantine_table) if t]
    _ensure_namespaces(spark, written, warehouse)
    for spec in config.silver:
        # A catalog kept in memory starts empty in each process; the tables don't.
        location = f"{warehouse.rstrip('/')}/{spec.source_table.replace('.', '/')}"
        tables.ensure_namespace(spark, *_home(spec.source_table, warehouse))
        tables.register_existing(spark, spec.source_table, location)
        check_spec(spark, spec)
    starters = {e.entity: (lambda e=e: start_silver(spark, e, warehouse)) for e in config.silver}
    return run_concurrently(starters)


def read_new_rows(
    spark: SparkSession,
    source_table: str,
    checkpoint: str,
    sink_table: str,
    sink_location: str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Rows appended to ``source_table`` since this reader's previous run.

    The reader keeps its progress in ``checkpoint`` and lands what it
    receives in ``sink_table`` (one partition per micro-batch); the result is
    the rows of the micro-batches of this run.  The source schema is read at
    start, so columns added to the source since the last run are seen.
    """
    before = -1
    if tables.table_exists(spark, sink_table):
        top = tables.fresh_table(spark, sink_table).agg(F.max(tables.BATCH_COLUMN)).first()[0]
        before = -1 if top is None else int(top)

    def land(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        if not tables.table_exists(s, sink_table):
            tables.create_batch_table(s, sink_table, batch.schema, sink_location)
        tables.add_columns(s, sink_table, tables.missing_fields(s, sink_table, batch.schema))
        tables.overwrite_batch(batch, sink_table, batch_id)

    spark.catalog.refreshTable(source_table)
    appended = spark.readStream.option("maxFilesPerTrigger", str(max_files_per_trigger)).table(source_table)
    source = appended.drop(tables.BATCH_COLUMN)
    query = (
        source.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not tables.table_exists(spark, sink_table):
        return spark.createDataFrame([], source.schema)
    return tables.fresh_table(spark, sink_table).filter(F.col(tables.BATCH_COLUMN) > before).drop(tables.BATCH_COLUMN)


def last_batch(spark: SparkSession, table: str) -> int:
    """The highest micro-batch id written to a batch table (-1 when empty)."""
    if not tables.table_exists(spark, table):
        return -1
    top = tables.fresh_table(spark, table).agg(F.max(tables.BATCH_COLUMN)).first()[0]
    return -1 if top is None else int(top)


def with_run_number(df: DataFrame, run_ends: list[int]) -> DataFrame:
    """Tag batch-table rows with the run (1, 2, ...) that wrote them, given the
    last batch id after each run."""
    batch = F.col(tables.BATCH_COLUMN)
    run = F.lit(len(run_ends) + 1)
    for number in range(len(run_ends), 0, -1):
        run = F.when(batch <= run_ends[number - 1], F.lit(number)).otherwise(run)
    return df.withColumn("run", run.cast("int"))
