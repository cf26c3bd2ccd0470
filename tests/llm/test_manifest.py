"""The manifest against a tree built in plain Python."""

import random
from hashlib import sha256

import pytest

from strata.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes):
    """Levels of a tree over a list of digests, from the leaves to the root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest("".join(below[at : at + 8])) for at in range(0, len(below), 8)])
    return levels


def siblings(levels, at):
    """Siblings of the leaf at a place, from its level to the root."""
    found = []
    for level in levels[:-1]:
        first = at - at % 8
        found += [node for place, node in enumerate(level[first : first + 8], first) if place != at]
        at //= 8
    return found


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


SCHEMA = "doc_id long, lang string, text string, root string"


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 9}, {"de": 600, "en": 1, "é": 65, None: 3, "": 2}])
def test_every_proof_leads_to_the_root(spark, sizes):
    rng = random.Random(4)
    rows, number = [], 0
    for lang, count in sizes.items():
        for _ in range(count):
            number += 1
            rows.append((number, lang, rng.choice([None, "", "Ünï", f"text {number}"]), "clash"))
    leaves = {lang: [digest("".join(map(written, r[:3]))) for r in rows if r[1] == lang] for lang in sizes}
    subtrees = {lang: tree(nodes) for lang, nodes in leaves.items()}
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    whole = tree([subtrees[lang][-1][0] for lang in order])
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", manifest.leaf_hash("doc_id", "lang", "text"))
    built = manifest.build(docs, "lang", "doc_id")
    built = built.withColumn("folded", manifest.fold("leaf", "proof"))
    built = built.withColumn("other", manifest.fold(manifest.leaf_hash("text"), "proof"))
    found = built.withColumn("siblings", manifest.siblings_hash("proof")).collect()
    assert len(found) == len(rows)
    for row in found:
        at = leaves[row.lang].index(row.leaf)
        assert row.subroot == subtrees[row.lang][-1][0]
        assert row.root == row.folded == whole[-1][0] != row.other
        expected = siblings(subtrees[row.lang], at) + siblings(whole, order.index(row.lang))
        assert row.siblings == digest("".join(expected))


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, None, None, ""), (1, "en", "a", ""), (1, "en", "a", ""), (1, "en", "b", "")], SCHEMA)
    docs = docs.withColumn("leaf", manifest.leaf_hash("doc_id", "lang", "text"))
    built = manifest.build(docs, "lang", "doc_id").withColumn("folded", manifest.fold("leaf", "proof"))
    rows = built.collect()
    assert len(rows) == 4 and all(r.folded == r.root for r in rows)
    assert manifest.build(docs.limit(0), "lang", "doc_id").count() == 0
