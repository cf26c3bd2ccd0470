"""Jobs of ``(spark, folder)`` over the text tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    byte_pairs,
    decontaminate,
    html_text,
    language,
    line_dedup,
    packing,
    personal_data,
    quality,
    shingle_join,
    toxicity,
    vector_dedup,
)
from .common import fold, read_table

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in ten-word windows of benchmark items."""
    return decontaminate.contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, learned outside fold 2 of 4."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold("doc_id", 4) == 2
    network = quality.fit(docs, labels.where(~held_out))
    return quality.score(docs.select("doc_id", "text"), network, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document from its nearest labelled examples outside fold 0 of 5."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold("doc_id", 5) == 0
    return toxicity.score(docs, labels.where(~held_out)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "neighbours",
    )


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return vector_dedup.link_vectors(read_table(spark, folder, "embeddings"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.75 or more."""
    return shingle_join.group_similar(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page."""
    texts = html_text.main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_path())


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of the lines each document loses because an earlier document has them."""
    return line_dedup.repeated_lines(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language and language mixture of each document, learned outside fold 0 of 5."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    model = language.fit(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), model, "l").select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("l.language").alias("lang_pred"),
        F.col("l.share").alias("score"),
        F.col("l.languages").alias("languages"),
    )


def _span_list(spans: str) -> Column:
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(parts, ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts and digest of exact finds, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs.select("doc_id", "text"), personal_data.fit(docs), "p")
    kinds = F.transform("p.base", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_span_list("p.base").cast("binary"), 256).alias("base_sha256"),
        _span_list("p.spans").alias("spans"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    path = tokenizer_path(BYTE_TOKENIZER_FILE)
    docs = byte_pairs.encode(read_table(spark, folder, "documents").select("doc_id", "text"), path)
    return byte_pairs.decode(docs, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
