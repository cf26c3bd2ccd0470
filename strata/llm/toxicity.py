"""Toxicity from the nearest labelled examples by exact TF-IDF cosine.

Terms are the words that labelled toxic documents use clearly more often than clean
ones (chi-square and lift over the labelled sample); document frequencies of those
terms are counted over the whole corpus.  Each document becomes a sparse unit vector.

The labelled examples are held in a block-max inverted index: postings per term in
example order, plus each term's largest weight per block of examples.  For a query
the block maxima bound every block's best cosine; blocks are opened from the highest
bound down until no unopened block can reach the ``k``-th best found, so the
neighbours are exactly those of a full scan.  Their votes, weighted by cosine and
smoothed with the share of toxic documents, give the score; the neighbours are the
evidence.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import sample_per_class, stash, words

NEIGHBOURS = 15
BLOCK = 64
VECTOR = "struct<terms:array<int>,counts:array<int>>"
SCORED = "struct<score:double,neighbours:array<struct<doc_id:string,cosine:double,toxic:int>>>"


class BlockMaxIndex:
    """Examples as sparse unit vectors, searchable by exact cosine."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        self.size = len(vectors)
        self.blocks = -(-self.size // BLOCK)
        terms = np.concatenate([v[0] for v in vectors]) if vectors else np.zeros(0, np.int64)
        weights = np.concatenate([v[1] for v in vectors]) if vectors else np.zeros(0)
        owners = np.repeat(np.arange(self.size), [len(v[0]) for v in vectors]) if vectors else np.zeros(0, np.int64)
        order = np.lexsort((owners, terms))
        self.owners, self.weights = owners[order], weights[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.maxima = np.zeros((n_terms, self.blocks))
        np.maximum.at(self.maxima, (terms, owners // BLOCK), weights)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of highest positive cosine, ties to the earlier example."""
        none = np.zeros(0, np.int64), np.zeros(0)
        if not self.size or not len(terms):
            return none
        bounds = weights @ self.maxima[terms]
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        ids, scores = none
        opened, width = 0, 4
        while opened < len(order):
            floor = scores[-1] if len(scores) == k else 0.0
            # A margin keeps ties and rounding from closing a block too early.
            group = order[opened : opened + width]
            group = group[bounds[group] >= floor - 1e-9]
            if not len(group):
                break
            opened += width
            width *= 4
            new_ids, new_scores = self._open(group, terms, weights)
            ids, scores = np.concatenate([ids, new_ids]), np.concatenate([scores, new_scores])
            best = np.lexsort((ids, -np.round(scores, 9)))[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores

    def _open(self, group, terms, weights):
        """Exact cosines of all examples in a group of blocks."""
        wanted = np.zeros(self.blocks, bool)
        wanted[group] = True
        totals = np.zeros(self.size)
        for term, weight in zip(terms, weights, strict=True):
            part = slice(self.starts[term], self.starts[term + 1])
            owners = self.owners[part]
            inside = wanted[owners // BLOCK]
            totals[owners[inside]] += weight * self.weights[part][inside]
        ids = np.flatnonzero(totals)
        return ids, totals[ids]


def unit_vector(terms, counts, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted terms and weights (1 + log count) x idf, scaled to length one."""
    terms = np.asarray(terms, np.int64)
    weights = (1 + np.log(np.asarray(counts, np.float64))) * idf[terms]
    norm = np.sqrt((weights**2).sum())
    return terms, weights / norm if norm else weights


def telling_terms(sample: DataFrame, max_terms: int, min_chi2: float = 40.0, min_lift: float = 3.0) -> list[bytes]:
    """Words of the sample that mark toxic documents, strongest first.

    Copies of a text count once, or its rarest words would look like marks.
    """
    sample = sample.dropDuplicates(["_text", "_y"])

    @F.arrow_udf("array<binary>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(set(words(t))) for t in texts.to_pylist()], pa.list_(pa.binary()))

    totals = sample.agg(F.count("_y").alias("n"), F.coalesce(F.sum("_y"), F.lit(0)).alias("toxic")).first()
    n, toxic = totals.n, totals.toxic
    if not toxic or toxic == n:
        return []
    df, hit = F.col("df"), F.col("hit").cast("double")
    other = df - hit
    chi2 = (
        n * F.pow(hit * (n - toxic - other) - other * (toxic - hit), 2) / (df * (n - df) * float(toxic) * (n - toxic))
    )
    ranked = (
        sample.select("_y", F.explode(distinct_words("_text")).alias("term"))
        .groupBy("term")
        .agg(F.count("_y").alias("df"), F.sum("_y").alias("hit"))
        .where((df < n) & (df >= 3) & (hit / toxic >= min_lift * other / (n - toxic)))
        .withColumn("chi2", chi2)
        .where(F.col("chi2") >= min_chi2)
        .orderBy(F.desc("chi2"), "term")
        .limit(max_terms)
    )
    return [bytes(row.term) for row in ranked.select("term").collect()]


def vectorize(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Columns doc_id and ``vector``: which of ``terms`` each whole text has, and how often."""
    numbers = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    @F.arrow_udf(VECTOR)
    def count(texts: pa.Array) -> pa.Array:
        known = numbers.value
        rows = []
        for text in texts.to_pylist():
            found = sorted(Counter(known[w] for w in words(text) if w in known).items())
            rows.append({"terms": [t for t, _ in found], "counts": [c for _, c in found]})
        return pa.array(rows, pa.struct([("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]))

    return docs.select("doc_id", count(F.col("text").cast("string")).alias("vector"))


def score(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    per_class: int = 10_000,
    max_terms: int = 2_000,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """One row per document: doc_id, ``score`` (0 to 1) and its ``neighbours``.

    Examples are at most ``per_class`` documents of each label value.  A document with
    none of the telling terms, a null or an empty text has no neighbours and scores
    near zero.  Without labelled toxic rows every score is the toxic share, 0.  Repeated
    documents score alike, and other columns are ignored.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_y")).where(
        "_id IS NOT NULL AND _y IN (0, 1)"
    )
    share = known.agg(F.avg("_y")).first()[0] or 0.0
    # Bounded number of ids, so safe to broadcast.
    chosen = F.broadcast(sample_per_class(known, "_y", "_id", per_class))
    sample = docs.select(F.col("doc_id").alias("_id"), F.col("text").cast("string").alias("_text")).join(chosen, "_id")
    terms = telling_terms(sample, max_terms)
    vectors = stash(vectorize(docs, terms), "toxicity-vectors")

    n_docs = vectors.count()
    frequencies = vectors.select(F.explode("vector.terms").alias("t")).groupBy("t").count().collect()
    idf = np.zeros(len(terms))
    for row in frequencies:
        idf[row.t] = np.log(1 + n_docs / row["count"])
    rows = (
        vectors.join(chosen, F.col("doc_id") == F.col("_id"))
        .where(F.size("vector.terms") > 0)
        .select("doc_id", "vector", "_y")
        .toArrow()
        .to_pylist()
    )
    rows.sort(key=lambda r: r["doc_id"])
    index = BlockMaxIndex([unit_vector(r["vector"]["terms"], r["vector"]["counts"], idf) for r in rows], len(terms))
    examples = docs.sparkSession.sparkContext.broadcast(
        (index, idf, [str(r["doc_id"]) for r in rows], np.array([r["_y"] for r in rows], np.int64))
    )

    @F.arrow_udf(SCORED)
    def vote(column: pa.Array) -> pa.Array:
        index, idf, ids, toxic = examples.value
        out = []
        for vector in column.to_pylist():
            near, cosines = index.search(*unit_vector(vector["terms"], vector["counts"], idf), k)
            votes = float(cosines @ toxic[near]) if len(near) else 0.0
            # One neighbour's worth of the toxic share smooths the vote.
            value = (votes + share) / (float(cosines.sum()) + 1)
            evidence = [
                {"doc_id": ids[i], "cosine": float(c), "toxic": int(toxic[i])}
                for i, c in zip(near, cosines, strict=True)
            ]
            out.append({"score": value, "neighbours": evidence})
        near_type = pa.struct([("doc_id", pa.string()), ("cosine", pa.float64()), ("toxic", pa.int32())])
        return pa.array(out, pa.struct([("score", pa.float64()), ("neighbours", pa.list_(near_type))]))

    return vectors.select("doc_id", vote("vector").alias("_s")).select("doc_id", "_s.score", "_s.neighbours")
