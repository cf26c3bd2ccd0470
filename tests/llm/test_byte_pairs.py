"""Byte-pair encoding against the tokenizer's own results on whole texts."""

import os
import random

import numpy as np
import pytest

from strata.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def coder():
    return byte_pairs.BytePairs(PATH)


def ids_of(coder, text):
    return coder.encode(text).tolist()


def text_of(coder, ids):
    return coder.decode(np.array(ids, np.int64))


def expected(plain, text):
    return plain.encode(text, add_special_tokens=False).ids


def test_random_texts(plain, coder):
    rng = random.Random(1)
    alphabet = [*"abcdeéü 日本語\n\t 0123'.,!?…”’😀ß\x1c\x85​", "the ", "'re", "  ", "<|endoftext|>", "\r\n"]
    for _ in range(3000):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60)))
        assert ids_of(coder, text) == expected(plain, text), text
        assert text_of(coder, ids_of(coder, text)) == text


def test_every_kind_of_character(plain, coder):
    """Each character between letters, spaces and digits splits as in the tokenizer."""
    step = 7
    for start in range(0, 0x30000, 4096):
        chars = [chr(c) for c in range(start, start + 4096, step) if not 0xD800 <= c < 0xE000]
        text = "".join(f"a{c}b {c}1{c} !{c}." for c in chars)
        assert ids_of(coder, text) == expected(plain, text), hex(start)


def test_long_runs_are_joined_exactly(plain, coder):
    rng = random.Random(2)
    alphabets = ["ab", "abcdefghij", "aeiounrst", "日本語", "é", "0123456789", "=-_#", " ", "😀🎉", "ACGT"]
    for _ in range(150):
        run = "".join(rng.choice(rng.choice(alphabets[:3])) for _ in range(rng.randint(1, 400)))
        if rng.random() < 0.6:
            letters = rng.choice(alphabets)
            run = "".join(rng.choice(letters) for _ in range(rng.randint(1, 400)))
        assert coder.encode_run(run, piece=rng.randint(1, 40)) == expected(plain, run)


def test_incomplete_characters(coder):
    ids = ids_of(coder, "日")
    assert len(ids) > 1 and text_of(coder, ids[:1]) == "\ufffd"


def test_long_texts(plain, coder):
    rng = random.Random(3)
    word = "".join(rng.choice("abcdefghijklmnop") for _ in range(300_000))
    mixed = "".join(rng.choice(["one", "two,", " ", " ", "\n", "é", word[:400], " " * 300, "\n" * 270, "<|endoftext|>"]) for _ in range(9000))
    for text in (word, "a" * 100_000, "=" * 70_000, "ab " * 10_000, " " * 50_000 + "x", mixed):
        assert ids_of(coder, text) == expected(plain, text)


def test_tables(spark, plain):
    texts = [None, "", "Hello  world.", "Hello  world.", "<|endoftext|>", "naïve 日本"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = byte_pairs.decode(byte_pairs.encode(docs, PATH), PATH).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == [expected(plain, t or "") for t in texts]
    assert [r.decoded for r in rows] == [t or "" for t in texts]
    assert byte_pairs.encode(docs.limit(0), PATH).count() == 0
