"""Benchmark decontamination with Wu-Manber multi-pattern search over words.

Every benchmark item becomes windows of ``window`` consecutive words (one shorter
window when the item has fewer).  Per window length, a shift table tells from the
last two words read how far the search may jump without missing an occurrence;
where it says zero, the bucket of windows ending in those two words is compared
word by word.  A document is read about once per ``window`` words.

Items are searched in blocks of bounded size, each sent to the executors whole, so
any number of items works in fixed memory.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stash, words

WINDOW = 10
# Bytes of benchmark text searched for in one pass over the documents.
BLOCK_BYTES = 4 * 1024 * 1024

HITS = "array<struct<start:int,end:int,items:array<string>>>"
RESULT = f"struct<n_words:bigint,hits:{HITS}>"


class PhraseIndex:
    """Shift table and suffix buckets for all runs of ``length`` words within some items.

    Words are numbers, and a run is its first place in ``text``, the items' words in a row, so
    the index takes few objects beside one shift for each pair of neighbouring words.
    """

    def __init__(self, length: int, numbers: dict[bytes, int], items: list[tuple[str | None, list[int]]]):
        self.length = length
        self.numbers = numbers
        self.pairs = length > 1
        self.names = [name for name, _ in items]
        self.text = array("i", (word for _, text in items for word in text))
        sizes = np.array([len(text) for _, text in items])
        self.begins = array("q", (np.cumsum(sizes) - sizes).tolist())
        runs = np.concatenate([begin + np.arange(size - length + 1) for begin, size in zip(self.begins, sizes, strict=True)])

        # Later ends of a run leave shorter jumps, which overwrite the longer ones.
        self.shift: dict[int, int] = {}
        for end in range(2 if self.pairs else 1, length):
            self.shift.update(dict.fromkeys(np.unique(self._keys(runs, end)).tolist(), length - end))
        # Where a run may end, a negative number names the bucket of runs with these last words.
        last = self._keys(runs, length)
        order = np.argsort(last, kind="stable")
        keys, bounds = np.unique(last[order], return_index=True)
        self.shift.update(zip(keys.tolist(), range(-1, -len(keys) - 1, -1), strict=True))
        self.runs = array("q", runs[order].tolist())
        self.bounds = array("q", [*bounds.tolist(), len(runs)])

    def _keys(self, runs: np.ndarray, end: int) -> np.ndarray:
        text = np.frombuffer(self.text, np.int32).astype(np.int64)
        key = text[runs + end - 1]
        return key + text[runs + end - 2] * len(self.numbers) if self.pairs else key

    def search(self, tokens: list[bytes]):
        """Yield (start, end, items) of every occurrence."""
        length, number, shift, base = self.length, self.numbers.get, self.shift.get, len(self.numbers)
        default = length - 1 if self.pairs else length
        last, at = len(tokens), length
        while at <= last:
            key = number(tokens[at - 1])
            if key is not None and self.pairs:
                before = number(tokens[at - 2])
                key = None if before is None else before * base + key
            jump = default if key is None else shift(key, default)
            if jump > 0:
                at += jump
                continue
            found = [number(word, -1) for word in tokens[at - length : at]]
            if -1 not in found:
                found = array("i", found)
                same = [r for r in self.runs[self.bounds[-jump - 1] : self.bounds[-jump]] if self.text[r : r + length] == found]
                if same:
                    owners = {self.names[bisect_right(self.begins, run) - 1] for run in same}
                    yield at - length, at, owners - {None}
            at += 1


def build_indexes(items: list[tuple[str | None, str | None]], window: int) -> list[PhraseIndex]:
    """One index per phrase length; items without words give none."""
    numbers: dict[bytes, int] = {}
    by_length: dict[int, list[tuple[str | None, list[int]]]] = {}
    for name, text in items:
        tokens = [numbers.setdefault(word, len(numbers)) for word in words(text)]
        if tokens:
            by_length.setdefault(min(window, len(tokens)), []).append((name, tokens))
    return [PhraseIndex(length, numbers, group) for length, group in sorted(by_length.items())]


def merge_hits(hits: list[tuple[int, int, set[str]]]) -> list[dict]:
    """Occurrences as disjoint word ranges in order, each with all its items."""
    merged: list[dict] = []
    for start, end, items in sorted(hits, key=lambda hit: hit[:2]):
        if merged and start < merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
            merged[-1]["items"].update(items)
        else:
            merged.append({"start": start, "end": end, "items": set(items)})
    return [{**hit, "items": sorted(hit["items"])} for hit in merged]


def _searcher(indexes):
    from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

    hit = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("items", pa.list_(pa.string()))])
    out = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(hit))])
    returns = StructType(
        [
            StructField("n_words", LongType()),
            StructField(
                "hits",
                ArrayType(
                    StructType(
                        [
                            StructField("start", IntegerType()),
                            StructField("end", IntegerType()),
                            StructField("items", ArrayType(StringType())),
                        ]
                    )
                ),
            ),
        ]
    )

    @F.arrow_udf(returns)
    def search(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            tokens = words(text)
            found = [hit for index in indexes.value for hit in index.search(tokens)]
            rows.append({"n_words": len(tokens), "hits": merge_hits(found)})
        return pa.array(rows, out)

    return search


def item_blocks(items: DataFrame, item_id: str, text: str, block_bytes: int):
    """The items in lists of at most about ``block_bytes`` of text each."""
    rows = items.select(F.col(item_id).cast("string").alias("i"), F.col(text).cast("string").alias("t"))
    total = rows.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    for number in range(blocks):
        part = rows if blocks == 1 else rows.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == number)
        yield [(row.i, row.t) for row in part.toLocalIterator()]


def find_occurrences(
    docs: DataFrame,
    items: DataFrame,
    output: str = "contamination",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` plus one struct column ``output``: ``n_words`` and ``hits``.

    ``hits`` are disjoint word ranges [start, end) covered by benchmark windows, with
    the items they come from.  All other columns stay as they are; a column named
    ``output`` is replaced.  Null and empty texts have no words and no hits, as do
    null and empty items; repeated items and repeated documents are each reported;
    items with a null id mark words without being named.  An empty benchmark leaves
    every document clean.
    """
    spark = docs.sparkSession
    found: Column | None = None
    state = docs.drop(output)
    for number, block in enumerate(item_blocks(items, item_id, item_text, block_bytes)):
        search = _searcher(spark.sparkContext.broadcast(build_indexes(block, window)))
        if number == 0:
            state = state.withColumn(output, search(F.col(text).cast("string")))
            continue
        # A further block: join its ranges to those found so far, then cut the lineage.
        state = state.withColumn("_more", search(F.col(text).cast("string")))
        found = F.struct(
            F.col(f"{output}.n_words").alias("n_words"),
            join_ranges(F.concat(f"{output}.hits", "_more.hits")).alias("hits"),
        )
        state = stash(state.withColumn(output, found).drop("_more"), "decontaminate")
    return state


def join_ranges(hits: Column) -> Column:
    """Overlapping word ranges of an array of hits made one."""
    empty = F.lit(None).cast(HITS)

    def add(done: Column, hit: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(
            last["start"].alias("start"),
            F.greatest(last["end"], hit["end"]).alias("end"),
            F.array_sort(F.array_union(last["items"], hit["items"])).alias("items"),
        )
        return F.when(
            (F.size(done) > 0) & (hit["start"] < last["end"]),
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined)),
        ).otherwise(F.concat(done, F.array(hit)))

    return F.aggregate(F.array_sort(hits), F.coalesce(empty, F.array().cast(HITS)), add)


def contamination_report(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: its words, how many lie in benchmark windows, and whose."""
    found = find_occurrences(docs.select("doc_id", "text"), items, "_c", window=window)
    hits = F.col("_c.hits")
    n_hit = F.aggregate(hits, F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    items_found = F.array_sort(F.array_distinct(F.flatten(F.transform(hits, lambda h: h["items"]))))
    return (
        found.select("doc_id", F.col("_c.n_words").alias("n_words"), n_hit.alias("n_hit"), items_found.alias("items"))
        .withColumn("n_items", F.size("items").cast("long"))
        .withColumn("items_sha256", F.sha2(F.array_join("items", ",").cast("binary"), 256))
        .withColumn("contaminated", F.col("n_hit") > 0)
        .select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "items")
    )
