"""Classifiers on made-up texts: held-out accuracy, and rows with nothing to read."""

import random
import re

import numpy as np

from strata.llm import language, personal_data, quality, toxicity

WORDS = {
    "aa": "tala mira sona lako pira mola tasi".split(),
    "bb": "krux drogh stelt vrunk gritz plomf".split(),
}


def _text(rng, words, n=60):
    return " ".join(rng.choice(words) for _ in range(n))


def test_language_mixture(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, WORDS[lang]), lang, 1.0) for i in range(60) for lang in WORDS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language double")
    model = language.fit(docs)
    assert model.names == ["aa", "bb"]
    mixed = _text(rng, WORDS["aa"], 80) + " " + _text(rng, WORDS["bb"], 40)
    odd = [(1, _text(rng, WORDS["bb"])), (2, mixed), (3, None), (4, ""), (5, "12 !? 34"), (6, "tala " * 200_000)]
    found = language.identify(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    got = {r.doc_id: r.language for r in found}
    assert [got[i].language for i in range(1, 7)] == ["bb", "aa", "und", "und", "und", "aa"]
    assert {p.language for p in got[2].languages} == {"aa", "bb"}
    assert abs(got[2].share - 2 / 3) < 0.05 and got[3].share == 0
    nothing = language.fit(docs.where("false"))
    assert language.identify(docs.limit(1), nothing).first().language.language == "und"


def test_quality_learns_byte_patterns(spark):
    rng = random.Random(2)
    words = WORDS["aa"]
    rows = [(i, _text(rng, words) if i % 2 else _text(rng, [w + "$$%" for w in words]), i % 2) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = quality.fit(docs.drop("quality"), docs.drop("text").where("doc_id < 160"))
    scored = quality.score(docs, network).where("doc_id >= 160").collect()
    assert np.mean([(r.quality_score > 0.5) == (r.quality == 1) for r in scored]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "tala " * 300_000)], "doc_id long, text string")
    scores = [r.quality_score for r in quality.score(odd, network).orderBy("doc_id").collect()]
    assert scores[0] == scores[1] and all(0 <= s <= 1 for s in scores)
    assert quality.score(docs, quality.fit(docs.drop("quality"), docs.where("false"))).count() == 240


def test_toxicity_neighbours(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        text = _text(rng, WORDS["aa"] + WORDS["bb"])
        rows.append((i, text + (" vilewordx nastywordy" if i % 3 == 0 else ""), int(i % 3 == 0)))
    rows += [(1000, None, 0), (1001, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = {r.doc_id: r for r in toxicity.score(docs.drop("toxic"), docs.where("doc_id < 200")).collect()}
    assert all((scored[i].score >= 0.5) == (i % 3 == 0) for i in range(200, 300))
    assert scored[1000].neighbours == [] and scored[1001].score < 0.5
    assert scored[201].neighbours[0].toxic == 1


def test_block_max_search_is_exact():
    rng = np.random.default_rng(4)
    idf = np.ones(30)

    def vector():
        terms = np.sort(rng.choice(30, rng.integers(1, 8), replace=False))
        return toxicity.unit_vector(terms, rng.integers(1, 5, len(terms)), idf)

    examples = [vector() for _ in range(700)]
    dense = np.zeros((700, 30))
    for row, (terms, weights) in enumerate(examples):
        dense[row, terms] = weights
    index = toxicity.BlockMaxIndex(examples, 30)
    for _ in range(50):
        terms, weights = vector()
        full = np.sort(dense[:, terms] @ weights)[::-1][:15]
        assert np.allclose(index.search(terms, weights, 15)[1], full[full > 0])


def test_base_spans_match_plain_patterns():
    rng = random.Random(5)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
    for _ in range(5000):
        text = "".join(rng.choice("a1.@ -+_(2é") for _ in range(rng.randint(0, 30)))
        spans = personal_data.base_spans(text)
        assert [s[1:] for s in spans if s[0] == "email"] == [m.span() for m in email.finditer(text)]
        digits = [(m.span(), sum(c.isdigit() for c in m.group())) for m in phone.finditer(text)]
        assert [s[1:] for s in spans if s[0] == "phone"] == [span for span, n in digits if 8 <= n <= 15]


def test_segments_beyond_exact_patterns(spark):
    # Invented people and numbers.
    texts = [f"write to ann{i}@mail.example.com or call +1 (98{i % 10}) 555-{1000 + i} today" for i in range(60)]
    model = personal_data.train(texts)
    rows = [(1, "call (988) 555-2485 now"), (2, "ann.lee (at) mail.example.com"), (3, "Version 2.0 of 2023-01-05"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.personal_data for r in personal_data.find_personal_data(docs, model).collect()}
    assert [(s.kind, s.start, s.end) for s in found[1].spans] == [("phone", 5, 19)]
    assert [s.kind for s in found[2].spans] == ["email"]
    assert found[3].spans == found[4].spans == found[5].spans == []


def test_segments_far_into_a_stretch_of_digits():
    # Invented people and numbers.
    texts = [f"write to ann{i}@mail.example.com or call +1 (98{i % 10}) 555-{1000 + i} today" for i in range(60)]
    model = personal_data.train(texts)
    for gap in range(2, 200):
        for kind, span in (("phone", "(988) 555-2485"), ("email", "ann.lee (at) mail.example.com")):
            text = f"7 {'word 1 and ' * 20}"[:gap].rstrip("1") + f" x {span} now"
            start = text.index(span)
            assert (kind, start, start + len(span)) in personal_data.find_spans(text, model)[1], text


def test_models_learn_from_long_texts_alone(spark):
    """Contact details are made up for the test."""
    rng = random.Random(8)
    filler = "some words without any figures in them\n"
    rows = []
    for n in range(40):
        good = n % 2
        body = "".join(rng.choice(["clear prose here. ", "more of it. "] if good else ["@@## $$ ", "%% && !! "]) for _ in range(3000))
        rows.append((n, body, good))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = quality.score(docs, quality.fit(docs, docs.drop("text"))).collect()
    assert all((r.quality_score > 0.5) == bool(r.quality) for r in scores)
    calls = [(n, filler * 200 + f"Call +1 {rng.randint(200, 999)} 555 {rng.randint(1000, 9999)} now\n" * 5 + filler * 50) for n in range(40)]
    model = personal_data.fit(spark.createDataFrame(calls, "doc_id long, text string"))
    text = "Call (988) 555-2485 now"
    assert ("phone", 5, 19) in personal_data.find_spans(text, model)[1]
