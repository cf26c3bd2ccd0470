"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir

# ASCII letters and digits in lower case, every byte of a non-ASCII character as
# it is, everything else a space: after it, bytes.split() gives the words.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def utf8(text: str | None) -> bytes:
    """The UTF-8 bytes of a text; null is empty, lone surrogates become ``?``."""
    return (text or "").encode("utf-8", "replace")


def words(text: str | None) -> list[bytes]:
    """Lower-case words: runs of letters, digits and non-ASCII characters."""
    return utf8(text).translate(WORD_BYTES).split()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stash(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared work folder and read it back.

    Cuts the lineage: later steps, and retries after a lost executor, read the
    files instead of repeating what produced them.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def excerpt(text: str | Column, chars: int, pieces: int = 20) -> Column:
    """A text of at most ``chars`` characters as it is; of a longer one, so many from evenly spaced pieces."""
    text = F.col(text) if isinstance(text, str) else text
    size = chars // pieces
    step = (F.length(text) - size) / (pieces - 1)
    parts = F.transform(
        F.sequence(F.lit(0), F.lit(pieces - 1)), lambda i: F.substring(text, (i * step).cast("int") + 1, F.lit(size))
    )
    return F.when(F.length(text) <= chars, text).otherwise(F.array_join(parts, " "))


SAMPLE_PARTS = 64


def sample_per_class(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """At most ``per_class`` rows of each label, always the same ones, by hash of the key.

    Each of ``SAMPLE_PARTS`` parts of a label offers its first rows, so the task that
    chooses among them reads a bounded number.
    """
    from pyspark.sql import Window

    for group in ([label, F.pmod(F.hash(key), F.lit(SAMPLE_PARTS))], [label]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64(key), key)
        rows = rows.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_class).drop("_n")
    return rows


# Rows of a few numbers each that a broadcast may hold: some tens of megabytes.
BROADCAST_ROWS = 1_000_000


def small_or_shuffled(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if counting shows at most ``rows``; else for a plain join.

    For narrow tables that are already written out, so that the count is cheap.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
