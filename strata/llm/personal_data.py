"""Personal data found by exact patterns and a semi-Markov conditional random field.

Exact patterns give the base spans: e-mail addresses, IP addresses, payment cards that
pass the Luhn test, and phone numbers with a country code.  They always stay.

People also write these things in ways no exact pattern lists (``(988) 555-2485``,
``ann (at) mail.example.com``).  Around digits and at-signs, a semi-Markov conditional
random field scores candidate segments of up to ``MAX_UNITS`` units by features of the
whole span (digit groups, separators, wrapping, checksum), and dynamic programming
picks the best-scoring set of segments that don't overlap, boundaries and kinds
together.  It learns from base spans in a bounded sample of documents and from copies
of them rewritten in looser forms.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
MAX_UNITS = 12
TRIGGER = re.compile(r"[0-9@]|[(\[{] ?at ?[)\]}]")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_UNIT = re.compile(r"[A-Za-z]+|[0-9]+|[^\sA-Za-z0-9]")
_AT = re.compile(r"@|[(\[{] ?at ?[)\]}]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = 0
    for at, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + at % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def base_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, by kind as in ``KINDS``, then by start.

    Per kind: leftmost matches that don't overlap; a match that fails its check is
    dropped.  Time is linear in the text's length.
    """
    spans: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append(("email", start, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.group().split(".")):
            spans.append(("ip", *found.span()))
    for found in _CARD.finditer(text):
        digits = _digits(found.group())
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *found.span()))
    for found in _PHONE.finditer(text):
        if 8 <= len(_digits(found.group())) <= 15:
            spans.append(("phone", *found.span()))
    return spans


def islands(text: str, taken: list[Span]) -> list[list[tuple[int, int]]]:
    """Runs of units worth a look: close to a digit or at-sign, and in no base span.

    A run ends only where no further digit or at-sign is near, so none cuts through a span.
    """
    blocked = sorted((start, end) for _, start, end in taken)
    windows: list[tuple[int, int]] = []
    for trigger in TRIGGER.finditer(text):
        begin, reach = max(0, trigger.start() - 40), min(len(text), trigger.end() + 80)
        if windows and begin <= windows[-1][1]:
            begin, _ = windows.pop()
        windows.append((begin, reach))
    runs: list[list[tuple[int, int]]] = []
    for begin, reach in windows:
        run: list[tuple[int, int]] = []
        for unit in _UNIT.finditer(text, begin, reach):
            start, end = unit.span()
            while blocked and blocked[0][1] <= start:
                blocked.pop(0)
            if blocked and blocked[0][0] < end:
                runs.append(run)
                run = []
            else:
                run.append((start, end))
        runs.append(run)
    return [run for run in runs if run and TRIGGER.search(text, run[0][0], run[-1][1])]


def features(text: str, kind: str, start: int, end: int) -> list[str] | None:
    """Features of a whole span as one kind; None when it can't be of that kind."""
    span = text[start:end]
    if "\n" in span:
        return None
    if (start and text[start - 1].isalnum()) or (end < len(text) and text[end].isalnum()):
        return None
    digits = _digits(span)
    letters = any(c.isalpha() for c in span)
    groups = "-".join(str(len(g)) for g in re.findall("[0-9]+", span))
    edge = f"{span[0] if not span[0].isalnum() else 'w'}{span[-1] if not span[-1].isalnum() else 'w'}"
    if kind == "email":
        sign = _AT.search(span)
        if not sign or not span[0].isalnum() or not span[-1].isalpha():
            return None
        name, host = span[: sign.start()].strip(), span[sign.end() :].strip()
        clean = bool(re.fullmatch(r"[\w.%+-]+", name)) and bool(re.fullmatch(r"[\w-]+(\.[\w-]+)+", host))
        return ["email", f"email clean {clean}", f"email ends {min(6, len(host.rpartition('.')[2]))}"]
    if letters or not digits or not (span[0].isdigit() or span[0] in "+(") or not span[-1].isdigit():
        return None
    if kind == "ip":
        parts = re.split(r"\[\.\]|\(\.\)|\.", span)
        valid = len(parts) == 4 and all(p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts)
        return ["ip", f"ip valid {valid}", f"ip edge {edge}"] if len(digits) >= 4 else None
    if kind == "card":
        if not 13 <= len(digits) <= 19 or not luhn(digits):
            return None
        return ["card", f"card digits {len(digits)}", f"card edge {edge}"]
    if not 8 <= len(digits) <= 15:
        return None
    shape = [f"phone groups {groups[-5:]}", f"phone single {'-' not in groups}"]
    return ["phone", f"phone digits {len(digits)}", f"phone edge {edge}", *shape]


class SegmentModel:
    """Log-linear scores of segments; a run of units is a sequence of segments and gaps."""

    def __init__(self, weights: dict[str, float] | None = None):
        self.weights = weights or {}

    def segments(self, text: str, units: list[tuple[int, int]], after: int):
        """Candidates that end before unit ``after``, as (first unit, ``after``, kind, features, score)."""
        found = []
        for first in range(max(0, after - MAX_UNITS), after):
            for kind in KINDS:
                seen = features(text, kind, units[first][0], units[after - 1][1])
                if seen:
                    found.append((first, after, kind, seen, sum(self.weights.get(f, -1.0) for f in seen)))
        return found

    def decode(self, text: str, units: list[tuple[int, int]]) -> list[Span]:
        """The best-scoring set of segments that don't overlap; gaps score zero."""
        best: list[tuple[float, tuple[int, str] | None]] = [(0.0, None)]
        for end in range(1, len(units) + 1):
            best.append((best[end - 1][0], None))
            for first, _, kind, _, value in self.segments(text, units, end):
                total = best[first][0] + value
                if total > best[end][0]:
                    best[end] = (total, (first, kind))
        spans, at = [], len(units)
        while at:
            segment = best[at][1]
            if segment:
                spans.append((segment[1], units[segment[0]][0], units[at - 1][1]))
            at = segment[0] if segment else at - 1
        return spans[::-1]

    def learn(self, text: str, units: list[tuple[int, int]], gold: set[Span], rate: float) -> None:
        """One gradient step on the log-likelihood of the true segments of a run."""
        segments = [s for after in range(1, len(units) + 1) for s in self.segments(text, units, after)]
        if not segments:
            return
        size = len(units)
        by_end, by_start = defaultdict(list), defaultdict(list)
        for segment in segments:
            by_end[segment[1]].append(segment)
            by_start[segment[0]].append(segment)
        ahead, back = [0.0] * (size + 1), [0.0] * (size + 1)
        for end in range(1, size + 1):
            ahead[end] = _log_sum([ahead[end - 1], *(ahead[s[0]] + s[4] for s in by_end[end])])
        for start in range(size - 1, -1, -1):
            back[start] = _log_sum([back[start + 1], *(back[s[1]] + s[4] for s in by_start[start])])
        for first, after, kind, seen, value in segments:
            chance = math.exp(min(0.0, ahead[first] + value + back[after] - ahead[size]))
            step = rate * (((kind, units[first][0], units[after - 1][1]) in gold) - chance)
            if abs(step) > 1e-6:
                for feature in seen:
                    self.weights[feature] = self.weights.get(feature, -1.0) + step


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def loosened(text: str, spans: list[Span]) -> tuple[str, set[Span]]:
    """The text with its e-mail and phone spans rewritten in looser forms, and where they are."""
    out, gold, done = [], set(), 0
    size = 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start < done:
            continue
        span = text[start:end]
        if kind == "phone":
            span = re.sub(r"^\+[0-9]{1,3}[ .-]", "", span)
        elif kind == "email":
            span = span.replace("@", " (at) ")
        out += [text[done:start], span]
        size += start - done
        gold.add((kind, size, size + len(span)))
        size += len(span)
        done = end
    return "".join([*out, text[done:]]), gold


def train(texts: list[str], epochs: int = 6) -> SegmentModel:
    """Learn segment scores from the base spans of some texts; none leave a cautious model."""
    model = SegmentModel()
    examples = []
    for text in texts:
        spans = base_spans(text)
        for version, gold in ((text, set(spans)), loosened(text, spans)):
            examples += [(version, run, gold) for run in islands(version, [])]
    for epoch in range(epochs):
        for text, run, gold in examples:
            model.learn(text, run, gold, 0.3 / (1 + epoch))
    return model


def fit(docs: DataFrame, sample: int = 300, max_chars: int = 5_000) -> SegmentModel:
    """Train on ``sample`` documents that hold digits or at-signs.

    Of a document with more than ``max_chars`` characters, stretches around such characters
    are taken from all over it, of about that length together.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.col("text").rlike("[0-9@]"))
    # Ids first: every task then offers a few numbers, not whole texts.
    chosen = texts.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = texts.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")
    stretches = F.regexp_extract_all("text", F.lit(r"[^\n]{0,80}[0-9@][^\n]{0,80}"), F.lit(0))
    every = F.ceil(F.size("stretches") * 100 / max_chars)
    some = F.array_join(F.filter("stretches", lambda _, at: at % every == 0), "\n")
    rows = rows.withColumn("stretches", F.when(F.length("text") > max_chars, stretches))
    rows = rows.select("doc_id", F.coalesce(some, "text").alias("text")).collect()
    return train([row.text for row in sorted(rows, key=lambda r: (str(r.doc_id), r.text))])


def find_spans(text: str | None, model: SegmentModel) -> tuple[list[Span], list[Span]]:
    """Base spans, and base plus added spans, both by kind and start."""
    if not text or not TRIGGER.search(text):
        return [], []
    base = base_spans(text)
    added = [span for run in islands(text, base) for span in model.decode(text, run)]
    return base, sorted({*base, *added}, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def find_personal_data(docs: DataFrame, model: SegmentModel, output: str = "personal_data", text: str = "text") -> DataFrame:
    """``docs`` plus the struct ``output``: arrays ``base`` and ``spans`` of (kind, start, end).

    Positions are code points, the end exclusive.  Null and empty texts have no spans; a
    column named ``output`` is replaced, all others are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.weights)
    span = "array<struct<kind:string,start:int,end:int>>"

    @F.arrow_udf(f"struct<base:{span},spans:{span}>")
    def find(texts: pa.Array) -> pa.Array:
        fields = ("kind", "start", "end")
        model = SegmentModel(shared.value)
        rows = [
            {name: [dict(zip(fields, s, strict=True)) for s in part] for name, part in zip(("base", "spans"), found, strict=True)}
            for found in (find_spans(t, model) for t in texts.to_pylist())
        ]
        each = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(rows, pa.struct([("base", each), ("spans", each)]))

    return docs.withColumn(output, find(F.col(text).cast("string")))
