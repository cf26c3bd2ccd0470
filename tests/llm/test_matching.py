"""Joins and searches against plain versions on small rows, odd ones included."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import decontaminate, html_text, line_dedup, shingle_join, vector_dedup
from strata.llm.common import words


def _root(parents, x):
    while parents[x] != x:
        x = parents[x]
    return x


def _components(n, linked):
    parents = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = _root(parents, i), _root(parents, j)
                parents[max(a, b)] = min(a, b)
    return [_root(parents, i) for i in range(n)]


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_windows(spark, block_bytes):
    rng = random.Random(1)
    items = [(i, " ".join(rng.choice("abc") for _ in range(rng.randint(1, 9)))) for i in range(12)]
    items += [(12, None), (13, " .. "), (None, "a b c a"), (3, items[3][1])]
    docs = [(i, " ".join(rng.choice("aBc.") for _ in range(rng.randint(0, 40))), "x") for i in range(60)] + [(99, None, "x")]
    found = decontaminate.find_occurrences(
        spark.createDataFrame(docs, "doc_id long, text string, hits string"),
        spark.createDataFrame(items, "item_id long, text string"),
        window=4,
        block_bytes=block_bytes,
    ).collect()
    windows = [(i, words(t)) for i, t in items]
    windows = [(i, w[k : k + min(4, len(w))]) for i, w in windows if w for k in range(max(1, len(w) - 3))]
    assert len(found) == 61
    for row in found:
        tokens, hit, owners = words(row.text), set(), set()
        for item, window in windows:
            for at in range(len(tokens) - len(window) + 1):
                if tokens[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    owners |= {str(item)} - {"None"}
        got = row.contamination
        assert {w for h in got.hits for w in range(h.start, h.end)} == hit and row.hits == "x"
        assert sum(h.end - h.start for h in got.hits) == len(hit)
        assert {i for h in got.hits for i in h["items"]} == owners and got.n_words == len(tokens)


def test_similar_documents(spark):
    rng = random.Random(2)
    bases = [[rng.choice("abcdefghij") + str(rng.randint(0, 99)) for _ in range(40)] for _ in range(12)]
    texts = []
    for _ in range(90):
        text = list(rng.choice(bases))
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(40)] = "edit" + str(rng.randint(0, 9))
        texts.append(" ".join(text))
    texts += [None, "", " \t", "one two", "One  two", "three"]
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    got = shingle_join.group_similar(spark.createDataFrame(rows, "doc_id long, text string, component long")).collect()

    def shingles(text):
        tokens = (text or "").lower().split()
        return {tuple(tokens[k : k + 5]) for k in range(max(1, len(tokens) - 4))} if tokens else set()

    sets = [shingles(t) for t in texts]

    def linked(i, j):
        return bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])

    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(_components(len(texts), linked)))
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in enumerate(sets)}


def test_similar_documents_with_null_and_repeated_ids(spark):
    base = " ".join(f"word{i}" for i in range(100))
    copies = [f"{base} end{i}" for i in range(6)]
    names = [shingle_join.signature(s)[0] for s in shingle_join.shingle_sets(pa.array(copies))]
    copies = [text for _, text in sorted(zip(names, copies))]
    other = " ".join(f"other{i}" for i in range(100))
    for first in (None, 1):  # the id of the text that all others are compared with
        rows = [(first, copies[0]), *((i + 10, text) for i, text in enumerate(copies[1:])), (1, other), (1, other + " end"), (3, other)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        groups = shingle_join.group_similar(docs).where("doc_id >= 10").collect()
        assert [r.component_id for r in groups] == [first or 10] * 5


def test_vector_links(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(15, 16))
    rows = [(i, (centres[i % 15] + rng.normal(size=16) * rng.choice([0.0, 0.2])).tolist()) for i in range(120)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [1e300] * 16]
    rows += [(120 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    units = [vector_dedup.unit(v) for _, v in rows]

    def linked(i, j):
        return units[i] is not None and units[j] is not None and float(units[i] @ units[j]) >= 0.95

    assert [got[i].component_id for i in range(126)] == _components(126, linked)
    assert [got[i].n_links for i in range(126)] == [sum(linked(i, j) for j in range(126) if j != i) for i in range(126)]


def test_vectors_are_compared_a_bounded_number_of_times(spark, monkeypatch):
    # However many directions there are, a vector is dealt to few of them, and no link is lost.
    assert vector_dedup.codes_needed(10, 0.95) < vector_dedup.codes_needed(200, 0.95) < 40
    monkeypatch.setattr(vector_dedup, "PER_FILTER", 20)
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(300, 32))
    values = np.concatenate([centres[np.arange(900) % 300] + rng.normal(size=(900, 32)) * 0.22, centres[:1] + rng.normal(size=(100, 32)) * 0.1])
    rows = [(i, v.tolist()) for i, v in enumerate(values.astype(np.float32))]
    got = {r.vec_id: r for r in vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    units = np.stack([vector_dedup.unit(v) for _, v in rows])
    near = units @ units.T >= 0.95
    assert [got[i].n_links for i in range(1000)] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(1000)] == _components(1000, lambda i, j: near[i, j])


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_near_lines(spark):
    rng = random.Random(4)
    bases = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randint(12, 24))) for _ in range(12)]
    lines = set()
    for _ in range(130):
        line = list(rng.choice(bases))
        for _ in range(rng.randint(0, 4)):
            line[rng.randrange(len(line))] = rng.choice(["x", "yé", ""])
        lines.add("".join(line))
    lines = sorted(lines)
    frame = spark.createDataFrame([(i, x, len(x)) for i, x in enumerate(lines)], "id long, line string, size int")
    got = {r.node: r.component for r in line_dedup.near_lines(frame, 2).collect()}
    expected = _components(len(lines), lambda i, j: _edits(lines[i], lines[j]) <= 2)
    assert [got.get(i, i) for i in range(len(lines))] == expected


def test_probes_take_one_expression(spark):
    lines = spark.createDataFrame([(1, "abcdefghijkl", 12)], "id long, line string, size int")
    probes = line_dedup.probes(lines, 2, "id")
    # A plan with one hash a place would have 12: too much code for the JVM to compile.
    assert probes._jdf.queryExecution().optimizedPlan().toString().count("xxhash64(") == 1
    assert probes.distinct().count() == 12
    assert line_dedup.segments(lines, 2, "id").exceptAll(probes).count() == 0


def test_sentences_end_alike_in_ascii_and_other_lines(spark):
    rng = random.Random(8)
    lines = ["".join(rng.choice("ab.!? \t\r" + more) for _ in range(30)) for more in ("", "é…。！？\u3000") for _ in range(200)]
    frame = spark.createDataFrame([(line,) for line in lines], "line string")
    for row in frame.select("line", line_dedup.split_sentences(F.col("line")).alias("sentences")).collect():
        assert row.sentences == re.split(r"(?<=[.!?…])(?=[ \t\r])|(?<=[。！？])", row.line)


def test_repeated_lines_go(spark):
    long = "this line is long enough to be looked at by the operator"
    rows = [(1, f"a\n{long}\nb", 1), (2, f"{long}s\nb", 2), (3, long, 3), (4, None, 4), (5, "", 5), (6, f"{long}\n{long}", 6), (None, long, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, number int")
    left = line_dedup.remove_repeated_lines(docs)
    assert left.columns == docs.columns
    texts = {r.number: r.text for r in left.collect()}
    assert texts == {1: f"a\n{long}\nb", 2: "b", 3: "", 4: None, 5: "", 6: "", 7: long}
    assert line_dedup.remove_repeated_lines(docs.where("false")).count() == 0


def test_short_lines_of_many_documents_go(spark):
    rows = [(i, f"Own {i}\n\nAll rights reserved.\n--------------------\nYes.") for i in range(25)]
    rows += [(100 + i, "Only in some documents") for i in range(5)] + [(200, "Often in one text\n" * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert left[0] == rows[0][1] and left[7] == "Own 7\n\n--------------------\nYes."
    assert left[104] == "Only in some documents" and left[200] == rows[-1][1]


def test_passages_inside_long_lines_go(spark):
    rng = random.Random(6)

    def sentence(words=10):
        return " ".join("".join(rng.choice("abcdeé") for _ in range(5)) for _ in range(words)) + "."

    passage = [sentence() for _ in range(13)]  # a line of 130 words
    changed = [*passage[:6], passage[6].replace(" ", " new ", 1), *passage[7:]]
    own = [sentence() for _ in range(6)]
    single = " ".join([own[0], passage[0], own[1], passage[1], own[2]])  # no two repeated sentences in a row
    chinese = "".join(rng.choice("天地人山水火") for _ in range(120)) + "。"
    rows = [
        (1, " ".join(passage)),
        (2, "Title\n" + " ".join(changed) + "\nend"),
        (3, f"{own[3]} {' '.join(passage[2:9])}  {own[4]}"),
        (4, single),
        (5, " ".join(passage[3:8])),
        (6, chinese * 2 + "天。"),
        (7, "地。" + chinese * 2),
        (7, "地。" + chinese * 2),
        (8, None),
    ]
    left = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == {
        1: rows[0][1],
        2: f"Title\n{changed[6]}\nend",
        3: f"{own[3]}  {own[4]}",
        4: single,
        5: "",
        6: rows[5][1],  # the repeated sentence alone is too short for a passage
        7: "地。",
        8: None,
    }


def test_page_text(spark):
    page = "<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div>{}<footer>&copy;</footer></body>"
    article = "<article><h1>One &amp; two</h1><p>a <b>b</b>\n c<p>d<script>'</p>'</script><aside>no</aside></article><div id=comments>me</div>"
    rows = [(1, "http://a.example/1", page.format(article)), (2, None, None), (3, "http://a.example/2", "")]
    for i in range(4):
        body = f"<div class=story><p>Story {i} tells more than any notice</p></div><div class=legal>All the same</div>"
        rows.append((10 + i, f"http://b.example/{i}", page.format(body)))
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "One & two\na b c\nd" and got[2] == got[3] == ""
    assert got[12] == "Story 2 tells more than any notice"


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><article class='post comments-open'>{}</article>",
    "<body class='sidebar'><main class='search'><article class='social'>{}</article></main>",
    "<body><div class='share widget'><article>{}</article><div class='comments'><article>me</article></div></div>",
    "<body><div class='ad-free'>{}</div>",
])
def test_names_around_the_article_do_not_hide_it(page):
    blocks = html_text.page_blocks(page.format("<p>The story<div class='ad'>Buy</div>"))
    assert [b["text"] for b in blocks if not b["aside"]] == ["The story"]


def test_repeated_slots_inside_the_article_go(spark):
    rows = []
    for i in range(12):
        extra = f"<div class=k7>Advert {i % 3}</div><div class=k8>The same notice</div>" + f"<blockquote>Quote {i}</blockquote>" * (i % 4 == 0)
        # Every article is there twice, with other adverts.
        rows.append((i, f"http://a.example/{i}", f"<body><article><p>Story {i // 2} is long enough{extra}</article>"))
    rows += [(20 + i, "http://b.example/", "<article>One text<table><td>on all pages</table></article>") for i in range(5)]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Story 1 is long enough" and got[4] == "Story 2 is long enough\nQuote 4"
    assert {got[20 + i] for i in range(5)} == {"One text\non all pages"}


def test_credits_stay_and_open_buttons_hide_nothing(spark):
    page = (
        "<body><article><h1>Story {0}</h1><div class=byline>By {1}</div><p>What happened on day {0}.</p>"
        "<div class=box>Join our club</div><button>Share<p>More of story {0}.</p></article></body>"
    )
    rows = [(n, "http://news.test/%d" % n, page.format(n, ("Ann Lee", "Bo Li")[n % 2])) for n in range(12)]
    texts = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in texts.collect()} == {
        n: f"Story {n}\nBy {('Ann Lee', 'Bo Li')[n % 2]}\nWhat happened on day {n}.\nShare\nMore of story {n}." for n in range(12)
    }
