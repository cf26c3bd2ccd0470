"""Language identification by multilingual mixture inference.

A document is taken as a mixture: each word comes from one of the document's
languages, with letter-trigram probabilities learned per language.  Expectation-
maximisation estimates the languages' shares.  The set of languages is chosen by
penalised likelihood: starting from the best single language, another one joins only
if the likelihood of the re-estimated mixture rises by more than its penalty.

The document's own language is the one of the largest share, except that a text which
switches language is filed under the one it opens in, if that holds a quarter of it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import excerpt, sample_per_class, utf8

BUCKETS = 1 << 16
UNKNOWN = "und"
OPENING_SHARE = 0.25
LETTER = regex.compile(r"\p{L}")
# ASCII letters in lower case and all non-ASCII bytes; the rest separates words.
LETTER_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
RESULT = "struct<language:string,share:double,languages:array<struct<language:string,share:double>>>"


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Trigram buckets of the text's words with a space around each, and where words start."""
    raw = b" " + b" ".join(utf8(text).translate(LETTER_BYTES).split()) + b"  "
    data = np.frombuffer(raw, np.uint8)
    wide = data.astype(np.uint32)
    grams = (wide[:-2] * 961 + wide[1:-1] * 31 + wide[2:]) & (BUCKETS - 1)
    starts = np.flatnonzero(data[:-2] == 32)
    return grams[: len(raw) - 3], starts


@dataclass
class Languages:
    names: list[str]
    log_likelihood: np.ndarray  # BUCKETS x languages

    def mixture(self, text: str | None, penalty: float, rounds: int = 12) -> list[tuple[str, float]]:
        """Chosen languages with their shares, the document's own first; empty without letters."""
        if not self.names or not text or not LETTER.search(text):
            return []
        grams, starts = trigrams(text)
        per_word = np.add.reduceat(self.log_likelihood.take(grams, axis=0), starts, axis=0)
        chosen = [int(per_word.sum(axis=0).argmax())]
        shares, total = np.ones(1), float(per_word[:, chosen[0]].sum())
        cost = penalty + np.log(len(starts))
        while len(chosen) < len(self.names):
            # Most that each further language could add, were every word free to take it.
            current = per_word[:, chosen].max(axis=1)
            gain = np.maximum(per_word - current[:, None], 0).sum(axis=0)
            gain[chosen] = 0
            extra = int(gain.argmax())
            ceiling = float(current.sum() + gain[extra])
            if ceiling - total <= cost:
                break
            trial, value = expectation_maximisation(per_word[:, [*chosen, extra]], rounds)
            if value - total <= cost:
                break
            chosen, shares, total = [*chosen, extra], trial, value
        opening = int(per_word[: max(5, len(starts) // 10), chosen].sum(axis=0).argmax())
        own = shares[opening] >= OPENING_SHARE
        order = sorted(
            range(len(chosen)), key=lambda i: (not (own and i == opening), -shares[i], self.names[chosen[i]])
        )
        return [(self.names[chosen[i]], float(shares[i])) for i in order]


def expectation_maximisation(log_likelihood: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
    """Shares of the columns' sources in a mixture, and its log-likelihood."""
    top = log_likelihood.max(axis=1)
    likelihood = np.exp(log_likelihood - top[:, None])
    shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(rounds):
        mixed = likelihood @ shares
        shares = shares * (likelihood / mixed[:, None]).mean(axis=0)
    return shares, float(np.log(likelihood @ shares + 1e-300).sum() + top.sum())


def learn(rows: list[tuple[str | None, str]]) -> Languages:
    """Trigram log-probabilities of each language from (text, language) pairs."""
    names = sorted({language for _, language in rows})
    counts = np.full((BUCKETS, len(names)), 0.05)
    column = {name: i for i, name in enumerate(names)}
    for text, language in rows:
        counts[:, column[language]] += np.bincount(trigrams(text)[0], minlength=BUCKETS)
    return Languages(names, np.log(counts / counts.sum(axis=0)) if names else counts)


def fit(docs: DataFrame, per_language: int = 500, max_chars: int = 20_000) -> Languages:
    """Learn from at most ``per_language`` documents of each non-null ``lang``.

    Of a document with more than ``max_chars`` characters, so many are taken from all over it.
    """
    known = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    known = known.where(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    # Ids first, so that only the chosen texts leave the scan; their number is bounded.
    chosen = sample_per_class(known.select("lang", "doc_id"), "lang", "doc_id", per_language)
    rows = known.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    rows = rows.withColumn("text", excerpt("text", max_chars))
    return learn([(r["text"], r["lang"]) for r in rows.select("text", "lang").toArrow().to_pylist()])


def identify(
    docs: DataFrame, model: Languages, output: str = "language", text: str = "text", penalty: float = 12.0
) -> DataFrame:
    """``docs`` plus the struct ``output``: ``language``, its ``share`` and all ``languages``.

    Null texts, texts without a letter, and any text when no language was learned are
    ``und`` with share 0.  Whole texts are read; a column named ``output`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def infer(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts.to_pylist():
            found = shared.value.mixture(value, penalty)
            language, share = found[0] if found else (UNKNOWN, 0.0)
            parts = [{"language": name, "share": part} for name, part in found]
            rows.append({"language": language, "share": min(1.0, share), "languages": parts})
        part_type = pa.struct([("language", pa.string()), ("share", pa.float64())])
        fields = [("language", pa.string()), ("share", pa.float64()), ("languages", pa.list_(part_type))]
        return pa.array(rows, pa.struct(fields))

    return docs.withColumn(output, infer(F.col(text).cast("string")))
