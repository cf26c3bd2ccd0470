"""Guards around stream checkpoints.

A stream's checkpoint is the only record of what it has already written.  A
new, empty checkpoint over a table that already holds rows would start again
from the first file or row and append everything a second time, so that
combination is refused.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..sources import tables


class CheckpointError(RuntimeError):
    """A stream would run with a checkpoint that does not match its target."""


def checkpoint_has_progress(spark: SparkSession, checkpoint: str) -> bool:
    """True when the checkpoint folder records at least one started batch."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    offsets = jvm.org.apache.hadoop.fs.Path(checkpoint.rstrip("/") + "/offsets")
    fs = offsets.getFileSystem(conf)
    if not fs.exists(offsets):
        return False
    return any(not s.getPath().getName().startswith(".") for s in fs.listStatus(offsets))


def refuse_fresh_checkpoint_over_data(spark: SparkSession, checkpoint: str, table: str) -> None:
    """Raise when ``table`` holds rows but ``checkpoint`` records no progress."""
    if checkpoint_has_progress(spark, checkpoint):
        return
    if tables.table_exists(spark, table) and tables.fresh_table(spark, table).limit(1).count() > 0:
        raise CheckpointError(
            f"{table} already holds rows but checkpoint {checkpoint} is new; "
            "restore the table's checkpoint or write to an empty table"
        )
