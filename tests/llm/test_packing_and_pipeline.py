"""Packing against its rules, and the pipeline stage by stage on small rows."""

import random
import zlib
from collections import defaultdict

import numpy as np

import corpus_pipeline
from strata.llm import language, packing
from strata.llm.queries import tokenizer_path


def _optimum(sizes, capacity):
    best = len(sizes)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(sizes):
            best = len(rooms)
            return
        for i in {room: i for i, room in enumerate(rooms)}.values():
            if rooms[i] >= sizes[at]:
                place(at + 1, [*rooms[:i], rooms[i] - sizes[at], *rooms[i + 1 :]])
        place(at + 1, [*rooms, capacity - sizes[at]])

    place(0, [])
    return best


def test_fixed_sequences_cost_nothing():
    rng = random.Random(1)
    for _ in range(150):
        sizes = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 9))), reverse=True)
        left = {s: sizes.count(s) for s in sizes}
        fixed = sum(b.count for b in packing.reduce_by_dominance(left, 20))
        rest = sorted((s for s, n in left.items() for _ in range(n)), reverse=True)
        assert fixed + _optimum(rest, 20) == _optimum(sizes, 20)


def test_pieces_fill_sequences_without_gaps(spark):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    texts = [" ".join(rng.choice(["The", "hats,", "é.", "don't", "42", "x"]) for _ in range(rng.randint(0, 90))) for _ in range(80)]
    texts += [None, "", "word " * 500]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack(docs, tokenizer_path(), capacity=64).collect()
    plain = Tokenizer.from_file(tokenizer_path())
    by_sequence = defaultdict(list)
    for r in rows:
        ids = np.array([*plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        assert r.start == 64 * r.piece and r.length == min(64, len(ids) - r.start)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack(docs.where("false"), tokenizer_path()).count() == 0


def test_ids_of_any_text_are_the_tokenizers():
    import pyarrow as pa
    from tokenizers import Tokenizer

    rng = random.Random(9)
    parts = ["the", "Hats", " ", " ", "\n", ".", ",", "…", "”", "“", "😀", "é", "\u0130", "e\u0301", "日本", "ß", "'s", "4", "-", "\u200b", "²"]
    texts = ["“the hats”.", "wait…, then", "ok 😀.", "\u0130."]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(20_000)]
    texts += ["".join(chr(rng.choice([rng.randint(1, 0x2FF), rng.randint(0x2000, 0x2BFF)])) for _ in range(5)) + rng.choice(".,") for _ in range(10_000)]
    ids, ends = packing.WordTokenizer(tokenizer_path()).encode(pa.array(texts))
    plain = Tokenizer.from_file(tokenizer_path()).encode_batch(texts, add_special_tokens=False)
    wrong = [t for t, a, b, p in zip(texts, ends, ends[1:], plain) if ids[a:b].tolist() != p.ids]
    assert not wrong, wrong[:5]


def test_stages(spark, scratch):
    rng = random.Random(3)
    pool = [a + b for a in "bdfgklmnprst" for b in ("ala", "emi", "oru", "ani")]

    def text(n=60):
        return " ".join(rng.choice(pool) for _ in range(n))

    clean, copied, passage, leaked = text(), text(), text(), text(15)
    rows = [
        (1, clean), (2, copied), (3, copied + " end"), (4, f"{text()}\n{passage}"), (5, f"{text()}\n{passage}"),
        (6, f"{text()} {leaked} {text()}"), (7, None), (8, "123 !"),
    ]
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, leaked), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, scratch).collect(), docs.schema)
        left.append({r.doc_id for r in docs.collect()})
    assert left == [{1, 2, 3, 4, 5, 6}, {1, 2, 3, 4, 5, 6}, {1, 2, 4, 5, 6}, {1, 2, 4, 5}]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert kept[1] == clean and passage in kept[4] and passage not in kept[5]
    assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, scratch).collect()} == {1, 2, 4, 5}
    empty = docs.where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, scratch).count() == 0


def test_texts_stay_without_known_languages(spark, scratch):
    rows = [(1, "some words"), (2, "été"), (3, "слова"), (4, None), (5, ""), (6, "123 !")]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, scratch).collect()} == {1, 2, 3}
    long = [(1, "the words of a long text " * 2000, "en"), (2, "les mots du texte " * 2000, "fr"), (3, "the words", None)]
    docs = spark.createDataFrame(long, "doc_id long, text string, lang string")
    assert language.fit(docs).names == ["en", "fr"]
    assert corpus_pipeline.keep_known_languages(spark, docs, scratch).count() == 3


def test_one_word_and_unspaced_texts_stay(spark, scratch):
    rows = [(1, "the words of a text", "en"), (2, "これは日本語の文章です。", "ja"), (3, "words", None), (4, "日本語の文章", None)]
    docs = spark.createDataFrame([*rows, (5, "5² ½", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, scratch).collect()} == {1, 2, 3, 4}
    found = language.identify(docs, language.fit(docs)).select("doc_id", "language.language").collect()
    assert dict(map(tuple, found)) == {1: "en", 2: "ja", 3: "en", 4: "ja", 5: "und"}
