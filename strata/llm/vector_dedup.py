"""Embedding near-duplicates found with spherical-cap filters.

A filter is a direction; it catches the vectors that lie closest to it.  The directions form
a structured random code: there are two sets of random codewords, and every sum of one of each
is a direction, so that the best of very many is found from a few products.  A vector is stored
under its best direction, vectors under one direction are compared with each other, and exact
cosines in double precision decide.

Two near vectors share their best direction with a probability that depends on their cosine
alone.  So the same is done with several independent codes, as many as bring the chance that a
link at the threshold is missed by all below one in ten thousand.  Their number hardly grows
with the number of vectors, and so neither does the data moved for each of them.  A pair
that meets in several codes counts in the first.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from .common import stash
from .links import connected_components

# Vectors stored per direction that the number of codewords aims at.
PER_FILTER = 1000
# Rows per side of one block of comparisons.
BLOCK = 2048
# Chance that a pair right at the threshold is never compared.
MISSED = 1e-4


def codes_needed(codewords: int, threshold: float, missed: float = MISSED) -> int:
    """How many codes leave a pair at the threshold apart in all of them with chance ``missed``."""
    rng = np.random.default_rng(5)
    # Products of two such vectors with random codewords are normal, and correlated by their cosine.
    first, other = rng.normal(size=(2, 20_000, codewords))
    second = threshold * first + math.sqrt(max(0.0, 1 - threshold**2)) * other
    together = np.mean(first.argmax(axis=1) == second.argmax(axis=1)) ** 2
    return 1 if together == 1 else math.ceil(math.log(missed) / math.log1p(-max(together, 1e-3)))


class CapFilters:
    """The directions for vectors of one dimension, in several codes."""

    def __init__(self, dimension: int, codewords: int, codes: int, seed: int = 11):
        rng = np.random.default_rng([seed, dimension])
        self.codewords = codewords
        self.codes = [rng.normal(size=(2, dimension, codewords)) for _ in range(codes)]

    def best(self, units: np.ndarray) -> np.ndarray:
        """The number of each vector's best direction, a column for each code."""
        places = [[(units @ side).argmax(axis=1) for side in code] for code in self.codes]
        return np.stack([a * self.codewords + b for a, b in places], axis=1).astype("<i4")


def unit(vector) -> np.ndarray | None:
    """The vector at length one, in double precision; None if it has no direction."""
    if vector is None or not len(vector) or any(v is None for v in vector):
        return None
    values = np.asarray(vector, np.float64)
    largest = np.abs(values).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    return _units(values[None, :])[0]


def _units(values: np.ndarray) -> np.ndarray:
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]


def _stack(column, kind: str) -> np.ndarray:
    """Binary values of equal length as the rows of an array."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _tree(near: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what ``near`` connects, one for each row but the first of a group."""
    links, left = [], np.ones(len(near), bool)
    for start in np.flatnonzero(near.any(axis=1)):
        reached = [start] if left[start] else []
        left[start] = False
        while reached:
            row = reached.pop()
            new = np.flatnonzero(near[row] & left)
            left[new] = False
            reached += new.tolist()
            links += [(int(start), int(x)) for x in new]
    return links


def _compare(threshold: float, kind: str):
    """Compare the vectors of one block, or those of two blocks with each other."""

    def links(table: pa.Table) -> pa.Table:
        code, i, j = (table.column(c)[0].as_py() for c in ("code", "i", "j"))
        ids, copies, block = (table.column(c).to_numpy() for c in ("id", "copies", "block"))
        units, places = _units(_stack(table.column("raw"), kind).astype(np.float64)), _stack(table.column("places"), "<i4")
        one = np.flatnonzero(block == i)
        two = one if i == j else np.flatnonzero(block == j)
        near = units[one] @ units[two].T >= threshold
        if i == j:
            # Both halves of the square alike, whatever the order in which products were added.
            near = np.triu(near, 1)
            near |= near.T
        for earlier in range(code if near.any() else 0):
            near &= places[one, earlier][:, None] != places[two, earlier][None, :]
        others = np.zeros(len(ids), np.int64)
        others[one] = near @ copies[two]
        if i == j:
            pairs = [(one[a], one[b]) for a, b in _tree(near)]
        else:
            others[two] = copies[one] @ near
            both = np.zeros((len(one) + len(two),) * 2, bool)
            both[: len(one), len(one) :] = near
            both[len(one) :, : len(one)] = near.T
            order = np.concatenate([one, two])
            pairs = [(order[a], order[b]) for a, b in _tree(both)]
        linked = np.flatnonzero(others)
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table(
            {
                "a": pa.array(np.concatenate([ids[linked], ids[a]]), pa.int64()),
                "b": pa.concat_arrays([pa.nulls(len(linked), pa.int64()), pa.array(ids[b], pa.int64())]),
                "n": pa.array(np.concatenate([others[linked], np.zeros(len(a), np.int64)]), pa.int64()),
            }
        )

    return links


def link_vectors(
    vectors: DataFrame, threshold: float = 0.95, key: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """One row per vector: the key, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their cosine is at least ``threshold``.  ``n_links`` counts the other
    vectors linked directly, copies included; ``component_id`` is the smallest key that
    links lead to; ``kept`` marks one vector per component.  Null, empty and zero vectors
    and those with null or non-finite components link with nothing, nor do vectors of
    different dimensions.  Other columns are ignored.
    """
    column_type = vectors.schema[embedding].dataType
    single = isinstance(column_type, ArrayType) and isinstance(column_type.elementType, FloatType)
    kind = "<f4" if single else "<f8"

    @F.arrow_udf("binary")
    def packed(column: pa.Array) -> pa.Array:
        rows = column.to_pylist()
        return pa.array([None if unit(v) is None else np.asarray(v, kind).tobytes() for v in rows], pa.binary())

    everything = stash(
        vectors.select(F.col(key).cast("long").alias("_key"), packed(F.col(embedding)).alias("raw")).withColumn(
            "id", F.xxhash64("raw")
        ),
        "packed-vectors",
    )
    valid = everything.where("raw IS NOT NULL")
    # Equal vectors are compared once.
    distinct = stash(valid.groupBy("id", "raw").agg(F.count("_key").alias("copies")), "distinct-vectors")
    codewords = max(1, math.ceil(math.sqrt(distinct.count() / PER_FILTER)))
    codes = codes_needed(codewords, threshold)
    cached: dict[int, CapFilters] = {}

    @F.arrow_udf("binary")
    def best(column: pa.Array) -> pa.Array:
        sizes = np.array([len(raw) for raw in column.to_pylist()])
        places = np.empty((len(column), codes), "<i4")
        for size in np.unique(sizes).tolist():
            if size not in cached:
                cached[size] = CapFilters(size // np.dtype(kind).itemsize, codewords, codes)
            rows = np.flatnonzero(sizes == size)
            places[rows] = cached[size].best(_units(_stack(column.take(pa.array(rows)), kind).astype(np.float64)))
        return pa.array([row.tobytes() for row in places], pa.binary())

    placed = stash(distinct.withColumn("places", best("raw")), "placed-vectors")

    @F.arrow_udf("array<int>")
    def numbers(column: pa.Array) -> pa.Array:
        return pa.array(list(_stack(column, "<i4")), pa.list_(pa.int32()))

    # Vectors of another dimension have other directions.
    under = [F.length("raw").alias("size"), F.posexplode(numbers("places")).alias("code", "filter")]
    where = ["size", "code", "filter"]
    # A direction with many vectors is split into blocks, each of which meets all others.
    large = placed.select(*under).groupBy(where).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK)
    large = F.broadcast(large.select(*where, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    stored = placed.select("id", "copies", "raw", "places", *under).join(large, where, "left")
    stored = stored.withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    stored = stored.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    met = stored.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    blocks = met.select(
        *where, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "copies", "raw", "places"
    ).groupBy(*where, "i", "j")
    found = stash(blocks.applyInArrow(_compare(threshold, kind), "a long, b long, n long"), "vector-links")
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    groups = connected_components(found.where("b IS NOT NULL"))

    described = (
        distinct.select("id", "copies")
        .join(counts, "id", "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select(
            "id",
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("group"),
        )
    )
    linked = valid.select("_key", "id").join(described, "id")
    first = linked.groupBy("group").agg(F.min("_key").alias("component_id"))
    alone = everything.where("raw IS NULL").select(
        "_key", F.lit(0).cast("long").alias("n_links"), F.col("_key").alias("component_id")
    )
    return (
        linked.join(first, "group")
        .select("_key", "n_links", "component_id")
        .unionByName(alone)
        .withColumn("kept", F.col("_key") == F.col("component_id"))
        .withColumnRenamed("_key", key)
    )
