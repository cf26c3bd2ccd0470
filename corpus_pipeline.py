"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns what is left of ``docs``; the result
is written as Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, language, line_dedup, packing, shingle_join
from strata.llm.common import read_table, stash
from strata.llm.queries import tokenizer_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that can be told: null texts and texts without letters.

    The languages are learned from the documents' own ``lang`` column.  If it names none,
    no language can be told, and every text with letters stays.
    """
    model = language.fit(docs)
    if not model.names:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    found = language.identify(docs, model, "_language")
    return found.where(F.col("_language.language") != language.UNKNOWN).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that an earlier document has; documents of nothing else go entirely."""
    columns = [F.length("text").cast("long").alias("n_chars") if c == "n_chars" else F.col(c) for c in docs.columns]
    left = line_dedup.remove_repeated_lines(docs.withColumn("_had", F.coalesce(F.length("text") > 0, F.lit(False))))
    return left.where("NOT _had OR length(text) > 0").select(*columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near copies.

    Rows that repeat an id are one document and stay or go together.
    """
    groups = shingle_join.group_similar(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    found = decontaminate.find_occurrences(docs, read_table(spark, folder, "benchmark"), "_contamination")
    return found.where(F.size("_contamination.hits") == 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
