"""N-gram Jaccard self-join with prefix trees.

Documents are sets of distinct word shingles, held as 64-bit hashes.

1. Documents with equal sets become one set, so copies cost nothing further.
2. Min-hash bands bring sets that may be similar into one candidate group.  A pair at
   the threshold of 0.75 shares no band with a probability of about two in a million,
   more similar ones practically never.
3. Within a candidate group, every set is first compared with one pivot set.  Sets linked
   to the pivot are connected already; only the others still have to meet all sets.
4. Those comparisons run in blocks of bounded size.  The sets of a block, their tokens in
   one global order (frequent first), are stored in a prefix tree.  A single traversal
   carries the partial overlap with every probe down the tree, so shared prefixes are
   counted once, and leaves a subtree when the tokens that remain below cannot bring any
   probe to the overlap it needs.

Every link is decided on the exact sets.  Connected components of the links give the
groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stash
from .links import connected_components

SHINGLE = 5
BANDS, ROWS = 48, 5
# Sets per block of the prefix-tree join.
BLOCK = 64

_LOWER = np.array([32 if c == 32 or 9 <= c <= 13 else c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = [np.uint64(m) for m in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]
_BAND_FACTORS = (np.random.default_rng(20).integers(0, 1 << 31, (BANDS * ROWS, 1)) * 2 + 1).astype(np.uint32)


def _mixed(values: np.ndarray, factor: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit value."""
    values = (values ^ (values >> np.uint64(31))) * _MIX[factor]
    values = (values ^ (values >> np.uint64(29))) * _MIX[factor + 1]
    return values ^ (values >> np.uint64(32))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A text of fewer
    than ``size`` words is one shingle, one without words (or null) the empty set.
    """
    column = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    nothing = np.zeros(0, np.uint64)
    if offsets[0] == offsets[-1]:
        return [nothing] * len(texts)
    data = _LOWER[np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    filled = data != 32
    starts = np.flatnonzero(filled & (edge[:-1] | np.append(True, ~filled[:-1])))
    ends = np.flatnonzero(filled & (edge[1:] | np.append(~filled[1:], True))) + 1
    if not len(starts):
        return [nothing] * len(texts)
    # A word's hash is a polynomial in its bytes, taken from one running sum.
    running = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data))))
    word = _mixed((running[ends] - running[starts]) * _powers(_INVERSE, len(data))[starts])
    bounds = np.searchsorted(starts, offsets)
    last = np.repeat(bounds[1:], np.diff(bounds))
    place = np.arange(len(word))
    shingle = np.zeros(len(word), np.uint64)
    for k in range(size):
        inside = place + k < last
        shingle[inside] = shingle[inside] * _BASE + word[place[inside] + k]
    shingle = _mixed(shingle)
    return [
        np.unique(shingle[first : max(first + 1, end - size + 1)]) if end > first else nothing
        for first, end in zip(bounds[:-1], bounds[1:], strict=True)
    ]


def signature(hashes: np.ndarray) -> tuple[int, np.ndarray]:
    """A hash that names the set, and its band keys."""
    name = int(_mixed(hashes, 2).sum(dtype=np.uint64).view(np.int64))
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 512):
        np.minimum(least, (short[start : start + 512] * _BAND_FACTORS).min(axis=1), out=least)
    bands = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T.astype(np.uint64):
        bands = _mixed(bands * _BASE + row)
    return name, bands.view(np.int64)


class TrieJoin:
    """Finds which probe sets reach a Jaccard similarity with sets stored in a prefix tree."""

    def __init__(self, stored: list[np.ndarray], probes: list[np.ndarray], percent: int):
        self.percent = percent
        sets = [*stored, *probes]
        tokens, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(tokens), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(tokens))
        split = np.split(rank[codes], np.cumsum([len(s) for s in sets])[:-1])
        kept = int((counts > 1).sum())  # tokens of one set only overlap with nothing
        ordered = [np.sort(s[s < kept]) for s in split]
        self.sizes = np.array([len(s) for s in stored], np.int64)
        self.probe_sizes = np.array([len(s) for s in probes], np.int64)
        self.has = np.zeros((kept, len(probes)), np.uint8)
        for column, tokens in enumerate(ordered[len(stored) :]):
            self.has[tokens, column] = 1
        # Sorted sequences side by side are the tree; neighbours' common prefixes are its branches.
        self.order = sorted(range(len(stored)), key=lambda i: ordered[i].astype(">u4").tobytes())
        self.paths = [ordered[i] for i in self.order]
        self.common = np.array([0] + [_common(a, b) for a, b in zip(self.paths, self.paths[1:])], np.int64)
        self.found: list[tuple[int, np.ndarray]] = []

    def search(self) -> list[tuple[int, np.ndarray]]:
        """(stored set, matching probes) for every stored set that has any."""
        waiting = [(0, len(self.paths), 0, np.zeros(self.has.shape[1], np.int64))]
        while waiting:
            first, end, depth, overlap = waiting.pop()
            alone = end - first == 1
            reach = len(self.paths[first]) if alone else int(self.common[first + 1 : end].min())
            if reach > depth:
                overlap = overlap + self.has[self.paths[first][depth:reach]].sum(axis=0, dtype=np.int64)
            own = self.sizes[self.order[first:end]]
            below = max(len(path) for path in self.paths[first:end]) - reach
            # Jaccard >= p% needs 100 I >= p (a + b - I) for an overlap I.
            needed = self.percent * (self.probe_sizes + own.min())
            possible = (100 + self.percent) * (overlap + below) >= needed
            if not possible.any():
                continue
            if alone:
                self.found.append((self.order[first], np.flatnonzero(possible)))
                continue
            cuts = [first, *(np.flatnonzero(self.common[first + 1 : end] == reach) + first + 1), end]
            waiting += [(a, b, reach, overlap) for a, b in zip(cuts, cuts[1:])]
        return self.found


def _common(a: np.ndarray, b: np.ndarray) -> int:
    size = min(len(a), len(b))
    differ = np.flatnonzero(a[:size] != b[:size])
    return int(differ[0]) if len(differ) else size


def _block_links(percent: int):
    def join(batches):
        for batch in batches:
            a, b = [], []
            for stored, probes in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                names = [s["id"] for s in stored], [s["id"] for s in probes]
                sets = [[np.frombuffer(s["set"], np.uint64) for s in side] for side in (stored, probes)]
                group: dict[int, int] = {}

                def root(x: int) -> int:
                    while group.setdefault(x, x) != x:
                        group[x] = group[group[x]]
                        x = group[x]
                    return x

                for at, matches in TrieJoin(*sets, percent).search():
                    for match in matches:
                        group[root(names[1][match])] = root(names[0][at])
                # One link per set is enough to connect what the block connects.
                links = [(x, root(x)) for x in group if root(x) != x]
                a += [x for x, _ in links]
                b += [y for _, y in links]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return join


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar sets of each candidate group.

    ``sets`` has ``id``, ``component`` (the candidate group) and ``set`` (binary).
    """
    spark = sets.sparkSession
    pivots = sets.where("id = component").select("component", F.col("set").alias("pivot"))

    @F.arrow_udf("boolean")
    def close(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pa.array(out, pa.bool_())

    tested = stash(
        sets.join(pivots, "component").select("id", "component", "set", close("set", "pivot").alias("near")), "pivots"
    )
    near = tested.where("near AND id != component").select(F.col("id").alias("a"), F.col("component").alias("b"))

    # Sets away from the pivot meet all sets of their group, block by block.
    sizes = tested.groupBy("component").agg(
        F.count("id").alias("n"), F.sum(F.when(F.col("near"), 0).otherwise(1)).alias("far")
    )
    sizes = sizes.where("far > 0").select(
        "component", F.ceil(F.col("n") / BLOCK).alias("blocks"), F.ceil(F.col("far") / BLOCK).alias("far_blocks")
    )
    placed = tested.join(sizes, "component").withColumn("h", F.xxhash64("id"))
    item = F.struct("id", "set")
    stored = placed.select(
        "component",
        F.pmod("h", "blocks").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("far_blocks") - 1)).alias("j"),
        item.alias("stored"),
        F.lit(None).cast("struct<id:bigint,set:binary>").alias("probe"),
    )
    probes = placed.where("NOT near").select(
        "component",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i"),
        F.pmod("h", "far_blocks").alias("j"),
        F.lit(None).cast("struct<id:bigint,set:binary>").alias("stored"),
        item.alias("probe"),
    )
    blocks = (
        stored.unionByName(probes)
        .groupBy("component", "i", "j")
        .agg(F.collect_list("stored").alias("stored"), F.collect_list("probe").alias("probes"))
        .where("size(stored) > 0 AND size(probes) > 0")
    )
    far = blocks.select("stored", "probes").mapInArrow(_block_links(percent), "a long, b long")
    return near.unionByName(far)


def group_similar(
    docs: DataFrame, percent: int = 75, size: int = SHINGLE, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: the key, ``n_shingles`` and ``component_id``.

    Two documents link when their sets' intersection is at least ``percent`` % of their
    union; ``component_id`` is the smallest key that links lead to.  Null, empty and
    blank texts have no shingles and link with nothing, not even each other.  Repeated
    rows are each returned; other columns are ignored.  ``key`` must be a whole number.
    """
    result = "struct<n:bigint,id:bigint,bands:array<bigint>>"

    @F.arrow_udf(result)
    def sketch(texts: pa.Array) -> pa.Array:
        sets = [s for at in range(0, len(texts), 512) for s in shingle_sets(texts.slice(at, 512), size)]
        marks = [signature(s) if len(s) else (None, np.zeros(0, np.int64)) for s in sets]
        bounds = np.append(0, np.cumsum([len(m[1]) for m in marks])).astype(np.int32)
        values = np.concatenate([m[1] for m in marks]) if marks else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays(
            [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([m[0] for m in marks], pa.int64()),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(values)),
            ],
            names=["n", "id", "bands"],
        )

    @F.arrow_udf("binary")
    def full_set(texts: pa.Array) -> pa.Array:
        sets = (s for at in range(0, len(texts), 512) for s in shingle_sets(texts.slice(at, 512), size))
        return pa.array([s.tobytes() for s in sets], pa.binary())

    whole = docs.select(F.col(key).cast("long").alias("_key"), F.col(text).cast("string").alias("_text"))
    whole = whole.withColumn("_text_hash", F.xxhash64("_text"))
    sketched = whole.select("_key", "_text_hash", sketch("_text").alias("s")).select("_key", "_text_hash", "s.*")
    sketched = stash(sketched, "shingle-sketches")

    banded = sketched.select("id", F.explode("bands").alias("band"))
    # Only bands that hold different sets matter; each set links to the band's smallest.
    shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    maybe = banded.join(shared, "band").where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    # A set has at most one such link per band; tying those ends to their smallest keeps
    # the same groups with hardly more links than sets.
    ends = maybe.groupBy("a").agg(F.array_sort(F.collect_set("b")).alias("ends"))
    tied = ends.select(F.explode(F.array_append("ends", F.col("a"))).alias("a"), F.col("ends")[0].alias("b"))
    candidates = connected_components(tied)

    # A set is read from one document that has it.  Keys may be null or stand for several
    # texts, so the text's hash must match as well.
    holder = F.min(F.struct(F.isnull("_key").alias("unnamed"), F.col("_key").alias("key"), F.col("_text_hash").alias("hash")))
    chosen = sketched.where("n > 0").groupBy("id").agg(holder.alias("holder")).join(candidates, F.col("id") == F.col("node"))
    chosen = chosen.select("id", "component", "holder.key", "holder.hash")
    sets = whole.join(chosen, (F.col("_text_hash") == F.col("hash")) & F.col("_key").eqNullSafe(F.col("key")))
    sets = sets.dropDuplicates(["id"])
    links = similar_sets(sets.select("id", "component", full_set("_text").alias("set")), percent)
    groups = connected_components(links)

    grouped = sketched.join(groups, F.col("id") == F.col("node"), "left").select(
        "_key", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("group")
    )
    full = grouped.where("n_shingles > 0")
    first = full.groupBy("group").agg(F.min("_key").alias("component_id"))
    alone = grouped.where("n_shingles = 0").select("_key", "n_shingles", F.col("_key").alias("component_id"))
    return (
        full.join(first, "group")
        .select("_key", "n_shingles", "component_id")
        .unionByName(alone)
        .withColumnRenamed("_key", key)
    )
