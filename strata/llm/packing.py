"""Packing tokenised documents into training sequences of fixed length.

Only lengths matter for how well documents pack, so the plan is made on the histogram
of piece lengths: at most ``capacity`` numbers, however large the corpus.

1. Martello-Toth reduction: while the largest remaining piece has a small companion
   set that provably is at least as good as any other, that sequence is fixed for
   good, and the instance shrinks.
2. Best fit packs what is left, largest pieces first.

The plan says, for each length, which ranks go to which places of which sequences.
Pieces are ranked within their length in parallel and look their places up in it.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stash

CAPACITY = 2048

# ASCII letters in lower case and ASCII white space as spaces: neither changes a token.
PLAIN = np.array([32 if c in b" \t\r\n" else c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
LETTER = np.array([97 <= c <= 122 for c in range(256)])
STOP = np.array([c in b".," for c in range(256)])
# Words whose ids a worker remembers at once.
REMEMBERED = 1_200_000
# Words encoded in one call.
RUN = 200


class WordTokenizer:
    """Token ids of whole texts, for tokenizers that ignore case and white space.

    Such a tokenizer treats every white-space separated word on its own, and a full stop
    or comma that ends a word after an ASCII letter as well, so each distinct word is encoded
    once and its ids are remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, number in vocabulary.items():
            self.ends_word[number] = token.endswith("</w>")

    def _ids(self, distinct: list[bytes]) -> list[bytes]:
        """Ids of distinct words, as the bytes of unsigned 32-bit numbers.

        Words of letters only are encoded many at a time, and told apart by the tokens
        that end a word.
        """
        if len(self.known) + len(distinct) > REMEMBERED:
            self.known = {}
        letters, others = [], []
        for word in distinct:
            if word not in self.known:
                text = word.decode("utf-8")
                (letters if text.isalpha() else others).append((word, text))
        for start in range(0, len(letters), RUN):
            run = letters[start : start + RUN]
            ids = np.array(self.tokenizer.encode(" ".join(t for _, t in run), add_special_tokens=False).ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(run):
                others += run
                continue
            for (word, _), begin, end in zip(run, [0, *ends[:-1]], ends, strict=True):
                self.known[word] = ids[begin:end].tobytes()
        encoded = self.tokenizer.encode_batch([t for _, t in others], add_special_tokens=False)
        for (word, _), found in zip(others, encoded, strict=True):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        return [self.known[w] for w in distinct]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and where each text's begin (one more entry ends it).

        A null text is empty.
        """
        column = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        if offsets[0] == offsets[-1]:
            return np.zeros(0, "<u4"), np.zeros(len(texts) + 1, np.int64)
        raw = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        data = PLAIN[raw]
        # Each text is followed by a break; empty ones at the very end have none to mark.
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        filled = data != 32
        after = np.append(~filled[1:], True) | first[1:]
        before = np.concatenate([[False], LETTER[data[:-1]]]) & ~first[:-1]
        starts = filled & (first[:-1] | np.concatenate([[True], ~filled[:-1]]) | (STOP[data] & after & before))
        at = np.flatnonzero(starts)
        if not len(at):
            return np.zeros(0, "<u4"), np.zeros(len(texts) + 1, np.int64)
        packed = np.concatenate([[0], np.cumsum(filled)])
        bounds = np.append(packed[at], packed[-1]).astype(np.int64)
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(data[filled])]
        ).dictionary_encode()
        distinct = self._ids(words.dictionary.to_pylist())
        which = words.indices.to_numpy()
        sizes = np.array([len(ids) // 4 for ids in distinct], np.int64)
        pool = np.frombuffer(b"".join(distinct), "<u4")
        pool_starts = np.cumsum(sizes) - sizes
        lengths = sizes[which]
        ends = np.cumsum(lengths)
        ids = pool[np.arange(ends[-1]) + np.repeat(pool_starts[which] - ends + lengths, lengths)]
        return ids, np.append(0, ends)[np.searchsorted(at, offsets)]


_TOKENIZERS: dict[str, WordTokenizer] = {}


def tokenizer_at(path: str) -> WordTokenizer:
    """The tokenizer of this process for a file, loaded once."""
    if path not in _TOKENIZERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def cut(ids: np.ndarray, capacity: int) -> list[dict]:
    """A document's ids in pieces of at most ``capacity``."""
    return [
        {
            "piece": number,
            "start": start,
            "length": min(capacity, len(ids) - start),
            "ids_crc32": zlib.crc32(ids[start : start + capacity].tobytes()),
        }
        for number, start in enumerate(range(0, len(ids), capacity))
    ]


@dataclass
class Bins:
    """``count`` sequences alike: runs of (length, times) they hold, and the room left."""

    runs: tuple[tuple[int, int], ...]
    count: int
    room: int


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> list[Bins]:
    """Fix every sequence that dominates its alternatives, taking its pieces from ``counts``.

    For each piece, longest first, with the longest companion that still fits beside it:

    * nothing fits: it stands alone;
    * the companion fills the sequence exactly, or no two pieces fit any more: whatever
      else could stand there fits in the companion's old place;
    * at most two pieces fit: companion and longest third piece are best if the third is
      no shorter than the lesser piece of any pair can be.
    """
    sizes = sorted(size for size, n in counts.items() if n)
    fixed: list[Bins] = []

    def longest(limit: int, used: tuple[int, ...]) -> int:
        """The longest remaining piece of at most ``limit`` besides ``used``; 0 if none."""
        at = bisect_right(sizes, limit)
        while at:
            at -= 1
            if counts[sizes[at]] > used.count(sizes[at]):
                return sizes[at]
        return 0

    def shortest(number: int, used: tuple[int, ...]) -> int:
        """Total length of the ``number`` shortest pieces besides ``used``."""
        total = 0
        for size in sizes:
            take = min(number, counts[size] - used.count(size))
            total += take * size
            number -= take
            if not number:
                return total
        return total + number * (capacity + 1)

    for top in sizes[::-1]:
        while counts[top]:
            room = capacity - top
            mate = longest(room, (top,))
            group: tuple[int, ...] = ()
            if not mate:
                group = (top,)
            elif mate == room or shortest(2, (top,)) > room:
                group = (top, mate)
            elif shortest(3, (top,)) > room:
                third = longest(room - mate, (top, mate))
                if third and third >= longest(room // 2, (top,)):
                    group = (top, mate, third)
            if not group:
                break
            # Other pieces only become fewer, so the rule holds while these last.
            need = {size: group.count(size) for size in group}
            times = min(counts[size] // n for size, n in need.items())
            fixed.append(Bins(tuple(need.items()), times, room + top - sum(group)))
            for size, n in need.items():
                counts[size] -= n * times
                if not counts[size]:
                    sizes.remove(size)
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[Bins]:
    """Pack all pieces of ``counts``, longest first, each where least room remains."""
    rooms: list[int] = []
    open_bins: dict[int, list[Bins]] = {}

    def keep(runs: tuple, count: int, room: int) -> None:
        if count:
            if room not in open_bins:
                insort(rooms, room)
            open_bins.setdefault(room, []).append(Bins(runs, count, room))

    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                bins = open_bins[room].pop()
                if not open_bins[room]:
                    del open_bins[room]
                    rooms.pop(at)
            else:
                room, bins = capacity, Bins((), left, capacity)
            # The piece makes its sequence the fullest one, so the next goes there too.
            each = room // size
            full = min(bins.count, left // each)
            rest = min(left - full * each, each) if full < bins.count else 0
            keep((*bins.runs, (size, each)), full, room - each * size)
            if rest:
                keep((*bins.runs, (size, rest)), 1, room - rest * size)
            if bins.runs:
                keep(bins.runs, bins.count - full - (rest > 0), room)
            left -= full * each + rest
    return [bins for group in open_bins.values() for bins in group]


@dataclass
class Plan:
    """Where pieces go, by length and rank within the length, as sorted arrays."""

    sequences: int
    keys: np.ndarray
    first_sequence: np.ndarray
    first_offset: np.ndarray
    each: np.ndarray

    SPREAD = 1 << 48

    def places(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        keys = lengths * self.SPREAD + ranks
        at = np.searchsorted(self.keys, keys, side="right") - 1
        within = keys - self.keys[at]
        return (
            self.first_sequence[at] + within // self.each[at],
            self.first_offset[at] + within % self.each[at] * lengths,
        )


def make_plan(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Pack pieces given as a histogram of their lengths (1 to ``capacity``)."""
    left = dict(counts)
    packed = reduce_by_dominance(left, capacity)
    packed += best_fit({size: n for size, n in left.items() if n}, capacity)
    rows, used, sequences = [], dict.fromkeys(counts, 0), 0
    for bins in packed:
        offset = 0
        for size, each in bins.runs:
            rows.append((size * Plan.SPREAD + used[size], sequences, offset, each))
            used[size] += bins.count * each
            offset += size * each
        sequences += bins.count
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return Plan(sequences, *table.T)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, key: str, text: str) -> DataFrame:
    """Pieces of all documents, each ranked among those of its length in its own task."""
    id_type = docs.schema[key].dataType.simpleString()
    names = ("piece", "start", "length", "ids_crc32", "part", "rank")

    def pieces(batches):
        from pyspark import TaskContext

        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        encoder = tokenizer_at(tokenizer)
        for batch in batches:
            for begin in range(0, batch.num_rows, 1024):
                some = batch.slice(begin, 1024)
                ids, bounds = encoder.encode(some.column(1))
                owners, rows = [], []
                for owner in range(some.num_rows):
                    own = np.append(ids[bounds[owner] : bounds[owner + 1]], np.uint32(end_id))
                    for piece in cut(own, capacity):
                        owners.append(owner)
                        rows.append((*piece.values(), part, seen[piece["length"]]))
                        seen[piece["length"]] += 1
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(owners, pa.int32())), columns[0].cast(pa.int32()), *columns[1:]],
                    names=[key, *names],
                )

    schema = f"`{key}` {id_type}, piece int, start long, length long, ids_crc32 long, part long, rank long"
    return docs.select(key, F.col(text).cast("string")).mapInArrow(pieces, schema)


def pack(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = CAPACITY,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece: the key, piece, start, length, ids_crc32, sequence_id and offset.

    Each document is its token ids, then ``end_id``; a null or empty text is that one id.
    Only documents longer than ``capacity`` are cut.  Repeated rows are packed each, and
    other columns are ignored.  ``tokenizer`` is a file that every executor can read, of a
    tokenizer that ignores case and white space.
    """
    pieces = stash(tokenized_pieces(docs, tokenizer, capacity, end_id, key, text), "pieces")
    by_part = pieces.groupBy("part", "length").agg(F.count("rank").alias("n"))
    by_part = stash(by_part, "piece-lengths")
    totals = by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()
    plan = docs.sparkSession.sparkContext.broadcast(make_plan({row.length: row.n for row in totals}, capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = by_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        found = plan.value.places(lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in found], names=["sequence_id", "offset"])

    return (
        pieces.join(first, ["part", "length"])
        .withColumn("_place", place("length", F.col("first") + F.col("rank")))
        .select(key, "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset")
    )
