"""Byte-pair encoding and decoding of whole texts.

A byte-level tokenizer first splits a text into runs (words, numbers, punctuation, white
space), and then merges the bytes of each run.  Runs are short in prose, but a page of base64
or of a script without spaces is one run, and merging gets slow with its length.  A long run is
therefore encoded by tree concatenation: it is cut into pieces that are encoded in parallel,
and neighbours are joined in rounds.  A join re-encodes a window around the cut, which grows
until its first and last tokens are those that the two sides have there.

That makes the join exact: a list of tokens is the encoding of its text if and only if any two
neighbours are the encoding of theirs, and every pair is left as it was or made by the window.
"""

from __future__ import annotations

import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level tokenizers split text into runs.
RUNS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Longer runs are cut into pieces of this many characters.
PIECE = 256
# Stretches that may hold a longer run: without white space but for one before it, or of
# nothing else but for one after it, which belongs to what follows.
LONG = re.compile(f"[{WHITE}]?[^{WHITE}]{{{PIECE + 1},}}|[{WHITE}]{{{PIECE + 1},}}(?![^{WHITE}])")
# Tokens on either side of a cut that are encoded again at first, and threads for a long run.
WINDOW, THREADS = 4, 4


class BytePairs:
    """Encodes and decodes texts with a byte-level tokenizer file, giving the ids its own library gives."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        letters = byte_letters()
        self.added = {token["content"]: token["id"] for token in stored["added_tokens"]}
        vocabulary = {token: number for token, number in stored["model"]["vocab"].items() if token not in self.added}
        merged = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in stored["model"]["merges"]]
        if any(vocabulary[a] >= vocabulary[b] for a, b in pairwise(merged)):
            raise ValueError(f"{path}: token ids must follow the order of the merges")
        self.bytes_of = [b""] * (max([*vocabulary.values(), *self.added.values()]) + 1)
        ranks = {bytes(letters[c] for c in token): number for token, number in vocabulary.items()}
        for raw, number in [*ranks.items(), *((name.encode(), at) for name, at in self.added.items())]:
            self.bytes_of[number] = raw
        self.merger = tiktoken.Encoding("file", pat_str=RUNS, mergeable_ranks=ranks, special_tokens={})
        self.runs = regex.compile(RUNS.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.between = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text as unsigned 32-bit numbers; a null text has none."""
        text = text or ""
        found = [np.zeros(0, np.uint32)]
        for part in self.between.split(text) if any(name in text for name in self.added) else [text]:
            if part in self.added:
                found.append(np.array([self.added[part]], np.uint32))
                continue
            done = 0
            for stretch in LONG.finditer(part):
                found.append(self.merger.encode_to_numpy(part[done : stretch.start()], disallowed_special=()))
                found += [np.array(self.encode_run(run.group()), np.uint32) for run in self.runs.finditer(stretch.group())]
                done = stretch.end()
            found.append(self.merger.encode_to_numpy(part[done:], disallowed_special=()))
        return np.concatenate(found)

    def _plain(self, texts: list[str]) -> list[list[int]]:
        if len(texts) < 2 * THREADS:
            return [self.merger.encode_ordinary(text) for text in texts]
        return self.merger.encode_ordinary_batch(texts, num_threads=THREADS)

    def encode_run(self, run: str, piece: int = PIECE) -> list[int]:
        """Ids of a run without splits, by tree concatenation."""
        pieces = [run[at : at + piece] for at in range(0, len(run), piece)]
        parts = self._plain(pieces)
        while len(parts) > 1:
            pairs = list(zip(parts[::2], parts[1::2], strict=False))
            parts = self._join(pairs) + parts[2 * len(pairs) :]
        return parts[0] if parts else []

    def _join(self, pairs: list[tuple[list[int], list[int]]]) -> list[list[int]]:
        """The encoding of each pair's joint text; the windows of all pairs are encoded together."""
        joined: list[list[int] | None] = [None] * len(pairs)
        size, open_pairs = WINDOW, range(len(pairs))
        while open_pairs:
            cuts = [self._window(*pairs[i], size) for i in open_pairs]
            texts = [
                b"".join(self.bytes_of[t] for t in pairs[i][0][a:] + pairs[i][1][:b]).decode()
                for i, (a, b) in zip(open_pairs, cuts, strict=True)
            ]
            again = []
            for i, (a, b), middle in zip(open_pairs, cuts, self._plain(texts), strict=True):
                left, right = pairs[i]
                if (a == 0 or middle[0] == left[a]) and (b == len(right) or middle[-1] == right[b - 1]):
                    joined[i] = left[:a] + middle + right[b:]
                else:
                    again.append(i)
            size, open_pairs = 2 * size, again
        return joined

    def _window(self, left: list[int], right: list[int], size: int) -> tuple[int, int]:
        """Where a window of ``size`` tokens or a few more on either side begins and ends.

        Tokens may end inside a character; the window doesn't.
        """
        a = max(0, len(left) - size)
        while a and self.bytes_of[left[a]][0] & 0xC0 == 0x80:
            a -= 1
        b = min(len(right), size)
        while b < len(right) and self.bytes_of[right[b]][0] & 0xC0 == 0x80:
            b += 1
        return a, b

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no character become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, all others for the characters from U+0100 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in set(shown)]
    return {chr(byte): byte for byte in shown} | {chr(256 + at): byte for at, byte in enumerate(hidden)}


_LOADED: dict[str, BytePairs] = {}


def byte_pairs_at(path: str) -> BytePairs:
    """The tokenizer of this process for a file, loaded once."""
    if path not in _LOADED:
        _LOADED[path] = BytePairs(path)
    return _LOADED[path]


def encode(docs: DataFrame, path: str, text: str = "text", output: str = "ids") -> DataFrame:
    """``docs`` plus the token ids of each whole text, as an array of integers.

    ``path`` names a byte-level tokenizer file on every machine.  A null or empty text has no
    ids, strings of added tokens in a text become those tokens, and no others are added.  Every
    row is treated alike, repeated ones too; a column named ``output`` is replaced.
    """

    def ids(texts: pa.Array) -> pa.Array:
        rows = [byte_pairs_at(path).encode(value) for value in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(rows).astype(np.int32) if rows else np.zeros(0, np.int32))

    return docs.withColumn(output, F.arrow_udf(ids, "array<int>")(F.col(text).cast("string")))


def decode(docs: DataFrame, path: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """``docs`` plus the text of each array of token ids; null and empty arrays give empty texts.

    Special tokens appear as they are written.  A column named ``output`` is replaced.
    """

    def texts(arrays: pa.Array) -> pa.Array:
        ids, ends = arrays.flatten().to_numpy(), np.cumsum(arrays.value_lengths().fill_null(0).to_numpy())
        decode = byte_pairs_at(path).decode
        return pa.array([decode(ids[start:end]) for start, end in pairwise([0, *ends])], pa.string())

    return docs.withColumn(output, F.arrow_udf(texts, "string")(F.col(ids)))
