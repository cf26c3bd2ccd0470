"""Removal of lines that repeat, exactly or nearly, across a corpus.

Only built-in Spark functions are used.  Near repeats are found by a segment-partition
edit join: of two lines at most ``edits`` apart, one cut into ``edits`` + 1 segments has at
least one segment that stands unchanged in the other, shifted by at most ``edits``
characters.  So segments are indexed by line length, number and content; every line
probes the index with its substrings at the positions and for the lengths that such a
partner allows.  Candidates are verified with their edit distance.

Lines that share a segment are first compared with one of them only.  The full set of
pairs is then formed just where that left lines of a segment in different groups.

Long lines hold whole paragraphs, of which often only a part repeats.  What the comparison
of lines leaves is therefore compared by sentence as well: runs of sentences that all stand
elsewhere go once they are long enough for a passage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import small_or_shuffled, stash
from .links import connected_components

EDITS = 2
# Shorter lines repeat by chance.  They go only if so many documents hold the very same
# line, and twice as many for every character under ``CHANCE_CHARS`` ("Yes.", "else:").
MIN_CHARS = 40
COMMON_DOCS = 20
CHANCE_CHARS = 15
# Repeated sentences in a row make a passage from so many characters on, some 40 words.
PASSAGE_CHARS = 200
# A sentence ends before white space, which so stays with the next one, or at a full-width mark.
SENTENCE_END = r"(?<=[.!?…。！？])(?:(?=\s)|(?<=[。！？]))"
ASCII_SENTENCE_END = r"(?<=[.!?])(?=\s)"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def split_sentences(line: Column) -> Column:
    """The sentences of a line; joined again, they are the line."""
    # In ASCII lines a plainer pattern finds the same ends in less time.
    plain = F.octet_length(line) == F.length(line)
    return F.when(plain, F.split(line, ASCII_SENTENCE_END)).otherwise(F.split(line, SENTENCE_END))


def _segment_bounds(length: Column, number: Column, edits: int) -> tuple[Column, Column]:
    """Start (from 1) and size of a segment; the last ones take the odd characters."""
    short = F.floor(length / (edits + 1)).cast("int")
    first_long = edits + 1 - length % (edits + 1)
    start = number * short + F.greatest(number - first_long, F.lit(0)) + 1
    return start, short + F.when(number >= first_long, 1).otherwise(0)


def segments(lines: DataFrame, edits: int, *keep: str | Column) -> DataFrame:
    """Index entries of each line: ``key`` for its own segments, beside ``keep``."""
    keys = []
    for number in range(edits + 1):
        start, size = _segment_bounds(F.col("size"), F.lit(number), edits)
        keys.append(F.xxhash64(F.lit(number), "size", F.substring("line", start, size)))
    return lines.select(*keep, F.explode(F.array(*keys)).alias("key"))


def probes(lines: DataFrame, edits: int, *keep: str | Column) -> DataFrame:
    """Every ``key`` under which a partner no longer than the line may be indexed.

    A line that repeats itself may have a key more than once.
    """
    places = []
    for shorter in range(edits + 1):
        for number in range(edits + 1):
            # Edits left of the segment shift it by some, those right of it by the rest.
            low = max(-number, shorter - (edits - number))
            high = min(number, shorter + (edits - number))
            for shift in range(low, high + 1):
                place = {"shorter": shorter, "number": number, "shift": shift}
                places.append(F.struct(*[F.lit(value).alias(name) for name, value in place.items()]))
    # One row a place and one expression for all: a dozen of them side by side make
    # a method so long that the JVM only interprets it.
    placed = lines.withColumn("_place", F.explode(F.array(*places)))
    number, length = F.col("_place.number"), F.col("size") - F.col("_place.shorter")
    start, size = _segment_bounds(length, number, edits)
    segment = F.substring("line", start + F.col("_place.shift"), size)
    return placed.select(*keep, F.xxhash64(number, length, segment).alias("key"))


def _parities(line: Column) -> Column:
    """For the line's characters and its character pairs, hashed to 64 classes each: a bit
    per class, set if the class occurs an odd number of times."""

    def odd(items: Column) -> Column:
        bits = F.transform(items, lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(c), F.lit(64))))
        return F.aggregate(bits, F.lit(0).cast("long"), lambda done, bit: done.bitwiseXOR(bit))

    def both(chars: Column) -> Column:
        pairs = F.transform(chars, lambda c, i: F.concat(c, F.coalesce(F.get(chars, i + 1), F.lit(""))))
        return F.struct(odd(chars).alias("chars"), odd(pairs).alias("pairs"))

    return _let(F.split(line, ""), both)


def _may_be_near(a: str, b: str, edits: int) -> Column:
    """False only if the parities of two lines rule out so few edits: one edit touches at
    most two characters and four character pairs."""
    chars = F.bit_count(F.col(f"{a}.chars").bitwiseXOR(F.col(f"{b}.chars")))
    pairs = F.bit_count(F.col(f"{a}.pairs").bitwiseXOR(F.col(f"{b}.pairs")))
    return (chars <= 2 * edits) & (pairs <= 4 * edits)


def _verified(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    left = texts.select(F.col("id").alias("a"), F.col("line").alias("line_a"))
    right = texts.select(F.col("id").alias("b"), F.col("line").alias("line_b"))
    # With a limit, the distance is -1 beyond it.
    close = F.levenshtein("line_a", "line_b", edits) >= 0
    return pairs.join(left, "a").join(right, "b").where(close).select("a", "b")


def near_lines(lines: DataFrame, edits: int) -> DataFrame:
    """``node`` and ``component`` of each line id that is near another one.

    ``lines`` has ``id``, ``line`` and its ``size`` in characters.
    """
    index = segments(lines, edits, "id").groupBy("key").agg(F.min("id").alias("b"))
    first = probes(lines, edits, F.col("id").alias("a")).join(index, "key").where("a != b").select("a", "b")
    first = stash(first.distinct(), "line-candidates")
    wanted = stash(first.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "line-ids")
    texts = stash(lines.join(small_or_shuffled(wanted), "id", "left_semi").dropDuplicates(["id"]), "line-texts")
    links = stash(_verified(first, texts, edits), "line-links")
    groups = connected_components(links)

    # Lines of one segment that are in different groups so far meet each other as well.
    placed = texts.join(groups, F.col("id") == F.col("node"), "left").select(
        "id", "line", "size", F.coalesce("component", "id").alias("group"), _parities(F.col("line")).alias("odd")
    )
    placed = stash(placed, "line-groups")
    own = segments(placed, edits, F.col("id").alias("b"), F.col("group").alias("group_b"), F.col("odd").alias("odd_b"))
    other = probes(placed, edits, F.col("id").alias("a"), F.col("group").alias("group_a"), F.col("odd").alias("odd_a"))
    rest = other.join(own, (other["key"] == own["key"]) & (F.col("group_a") != F.col("group_b")) & _may_be_near("odd_a", "odd_b", edits))
    rest = rest.select("a", "b").distinct().join(first, ["a", "b"], "left_anti")
    return connected_components(links.unionByName(_verified(rest, texts, edits)))


def common_short_lines(lines: DataFrame) -> DataFrame:
    """``id`` of the short lines that too many documents hold for chance.

    ``lines`` has ``_key``, ``id``, ``size`` and ``wordy``; those without a letter, such as rules
    and brackets, give a text its structure and don't count.
    """
    needed = F.lit(COMMON_DOCS) * F.pow(F.lit(2), F.greatest(F.lit(CHANCE_CHARS) - F.col("size"), F.lit(0)))
    held = lines.where("wordy").groupBy("id", "size").agg(F.count_distinct("_key").alias("docs"))
    return held.where(F.col("docs") >= needed).select("id")


def repeated_passages(lines: DataFrame, min_chars: int) -> DataFrame:
    """``_key``, ``number`` and ``sentence`` (its place in the line, from 0) of repeated passages.

    ``lines`` has ``_key``, ``number`` and ``sentences``, an array of ``id`` and ``size``.  The first
    place of a sentence always stays, so every sentence is left somewhere.
    """
    places = lines.select("_key", "number", F.posexplode("sentences").alias("sentence", "s"))
    places = places.select("_key", "number", "sentence", "s.id", "s.size")
    place = F.struct("_key", "number", "sentence")
    counted = places.groupBy("id").agg(F.count("number").alias("n"), F.min(place).alias("first"))
    repeated = stash(counted.where("n > 1").select("id", "first"), "repeated-sentences")
    later = places.join(small_or_shuffled(repeated), "id").where(place != F.col("first"))
    later = later.dropDuplicates(["_key", "number", "sentence"])
    order = Window.partitionBy("_key", "number").orderBy("sentence")
    run = Window.partitionBy("_key", "number", "run")
    return (
        later.withColumn("run", F.col("sentence") - F.row_number().over(order))
        .withColumn("chars", F.sum("size").over(run))
        .where(F.col("chars") >= min_chars)
        .select("_key", "number", "sentence")
    )


def repeated_lines(
    docs: DataFrame,
    edits: int = EDITS,
    min_chars: int = MIN_CHARS,
    key: str = "doc_id",
    text: str = "text",
    passage_chars: int = PASSAGE_CHARS,
) -> DataFrame:
    """The key of each document that loses text, ``removed``, the numbers of its lines that go,
    and ``cut``, the ``sentences`` that go from others, by line ``number``; all from 0.

    Of all lines at most ``edits`` apart, directly or through others, the first stays: that
    of the smallest key, then the earliest in the text.  Lines are split at ``\\n``.  Those under
    ``min_chars`` characters only go if they are exactly the same in many documents.  Of the
    lines that stay, consecutive sentences go if each stands in an earlier place, too, and
    they have ``passage_chars`` characters together.
    """
    whole = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"))
    every = (
        whole.select("_key", F.posexplode(F.split("_text", "\n")).alias("number", "line"))
        .withColumn("size", F.length("line"))
        .withColumn("id", F.xxhash64("line"))
    )
    lines = every.where(F.col("size") >= min_chars)
    hashed = F.transform(
        split_sentences(F.col("line")), lambda s: F.struct(F.xxhash64(F.trim(s)).alias("id"), F.length(s).alias("size"))
    )
    # Everything but the near comparison needs hashes alone.
    known = stash(
        every.select(
            "_key",
            "number",
            "id",
            "size",
            F.when(F.col("size") < min_chars, F.col("line").rlike(r"\p{L}")).alias("wordy"),
            F.when(F.col("size") >= passage_chars, hashed).alias("sentences"),
        ),
        "line-hashes",
    )
    counted = known.where(F.col("size") >= min_chars).groupBy("id").agg(F.count("number").alias("n"), F.min("_key").alias("first"))
    repeated = stash(counted.where("n > 1").select("id", "first"), "repeated-lines")
    once = lines.join(small_or_shuffled(repeated), "id", "left").where("first IS NULL OR first = _key")
    groups = near_lines(once.select("id", "line", "size"), edits)

    affected = repeated.select("id").join(groups, F.col("id") == F.col("node"), "full").select(
        F.coalesce("id", "node").alias("id"), F.coalesce("component", "id").alias("group")
    )
    common = common_short_lines(known.where(F.col("size") < min_chars)).select("id", F.col("id").alias("group"))
    affected = stash(affected.unionByName(common), "line-classes")
    places = known.select("_key", "number", "id").join(small_or_shuffled(affected), "id")
    places = stash(places.select("_key", "number", "group"), "line-places")
    first = places.groupBy("group").agg(F.min(F.struct("_key", "number")).alias("kept"))
    gone = places.join(first, "group").where((F.col("_key") != F.col("kept._key")) | (F.col("number") != F.col("kept.number")))
    gone = stash(gone.select("_key", "number").distinct(), "lines-gone")

    long = known.where("sentences IS NOT NULL").select("_key", "number", "sentences")
    passages = repeated_passages(long.join(small_or_shuffled(gone), ["_key", "number"], "left_anti"), passage_chars)
    cut = passages.groupBy("_key", "number").agg(F.array_sort(F.collect_set("sentence")).alias("sentences"))
    cut = cut.groupBy("_key").agg(F.array_sort(F.collect_list(F.struct("number", "sentences"))).alias("cut"))
    removed = gone.groupBy("_key").agg(F.array_sort(F.collect_list("number")).alias("removed"))
    return removed.join(cut, "_key", "full").select(
        F.col("_key").alias(key),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
        F.coalesce("cut", F.array().cast("array<struct<number:int,sentences:array<int>>>")).alias("cut"),
    )


def remove_repeated_lines(
    docs: DataFrame,
    edits: int = EDITS,
    min_chars: int = MIN_CHARS,
    key: str = "doc_id",
    text: str = "text",
    passage_chars: int = PASSAGE_CHARS,
) -> DataFrame:
    """``docs`` without the lines and passages that ``repeated_lines`` finds; all columns are kept.

    Texts that lose nothing stay exactly as they are, null and empty ones too, and rows with
    a null key.  A document all of whose lines go keeps its row with an empty text.  Rows
    that repeat a key count as one document and lose the same lines.
    """
    found = stash(repeated_lines(docs, edits, min_chars, key, text, passage_chars), "removed-lines")
    found = found.select(F.col(key).alias("_removed_key"), F.col("removed").alias("_removed"), F.col("cut").alias("_cut"))

    def left(line: Column, number: Column) -> Column:
        """What stays of a line; null, which joining passes over, if nothing does."""
        cut = F.flatten(F.transform(F.filter("_cut", lambda c: c["number"] == number), lambda c: c["sentences"]))
        rest = F.filter(split_sentences(line), lambda sentence, at: ~F.array_contains(cut, at))
        shortened = _let(F.ltrim(F.array_join(rest, "")), lambda rest: F.when(rest != "", rest))
        return F.when(~F.array_contains("_removed", number), F.when(F.size(cut) == 0, line).otherwise(shortened))

    return (
        docs.join(found, F.col(key) == F.col("_removed_key"), "left")
        .withColumn(
            text,
            F.when(F.col("_removed").isNull(), F.col(text)).otherwise(F.array_join(F.transform(F.split(text, "\n"), left), "\n")),
        )
        .select(*docs.columns)
    )
