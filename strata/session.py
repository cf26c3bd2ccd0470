"""Session settings and the shared work folder.

Jobs write tables, checkpoints and landing copies under one shared folder:
the directory the cluster names in ``spark.checkpoint.dir`` (or the one set
on the SparkContext).  Only in local mode with neither set, as in tests, is a
private temporary folder created and registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution (runtime coalescing,
# skew-join splitting, broadcast conversion from measured sizes) and UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    # Shuffles start wide and adaptive execution merges them to ~128 MB each,
    # so one setting serves both small and very large inputs.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    # Checkpoints of intermediate tables go once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "strata",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A SparkSession with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder.

    Only in local mode, when none is set, is a private temporary folder made;
    on a cluster an unset ``spark.checkpoint.dir`` is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoints-"))
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "checkpoints and tables cannot live in a machine-local folder on a cluster"
        )
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Root for tables and stream checkpoints: beside the checkpoint folder."""
    return checkpoint_root(spark).rstrip("/") + "/strata"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name for one run of a job, under the shared work root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Checkpoint ``df`` reliably into the shared checkpoint folder, cutting its
    lineage, so several later reads do not recompute what produced it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
