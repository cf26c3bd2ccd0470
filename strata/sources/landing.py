"""Reading landed CSV files whose headers change over time.

Landing files carry a header line, and the header is the only schema: later
files may add columns, leave some out, or list them in another order.  So
``landed_rows`` splits every record into fields by position and takes each
column from the place it has in the header of the record's own file.  A column
missing from a file is NULL for that file's rows.

Only header lines, one per file, reach the driver; callers bound how many files
one call sees with ``maxFilesPerTrigger``.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCE_FILE = "_source_file"
SOURCE_TIME = "_source_modified"
# Of a line that doesn't fit its header: its text and both field counts; NULL for other lines.
MISALIGNED = "_misaligned"

# Characters Hadoop treats as glob syntax in a path; they are escaped so a
# landed file name holding them is read literally.
_GLOB_CHARS = set("[]{}*?\\")

# Every value stays text exactly as written (white space kept), and empty
# fields are NULL.
CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    # Quotes inside quoted fields are doubled; a backslash is ordinary text.
    "escape": '"',
}


def escape_glob(path: str) -> str:
    """Backslash-escape glob characters so the path names one file."""
    return "".join("\\" + ch if ch in _GLOB_CHARS else ch for ch in path)


def decoded_file_path() -> F.Column:
    """The file a row was read from, as a plain path.

    ``_metadata.file_path`` is percent-encoded but keeps ``+`` literal, so
    ``+`` is protected before decoding.
    """
    encoded = F.col("_metadata.file_path")
    return F.url_decode(F.regexp_replace(encoded, r"\+", "%2B"))


def parse_header(line: str) -> list[str]:
    """Column names of a header line (CSV quoting honoured); a column without a
    name is called ``_c`` and its position, as Spark does."""
    names = next(csv.reader([line.lstrip("\ufeff").rstrip("\r")]), [])
    return [name or f"_c{at}" for at, name in enumerate(names)]


def count_fields(line: str) -> F.Column:
    """Fields of a CSV line: commas inside quoted fields don't split it."""
    unquoted = F.regexp_replace(line, r'(^|,)"(?:[^"]++|"")*+"', "$1")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def bind_columns(headers: Sequence[Sequence[str]]) -> tuple[list[str], list[list[int | None]]]:
    """All columns in the order first seen, and for each header the position it
    has each of them at.

    Names that differ only in case are one column, as everywhere in Spark; a
    header that repeats a name gives the column its first position.
    """
    columns: dict[str, str] = {}
    for header in headers:
        for name in header:
            columns.setdefault(name.lower(), name)
    places = []
    for header in headers:
        at: dict[str, int] = {}
        for position, name in enumerate(header):
            at.setdefault(name.lower(), position)
        places.append([at.get(key) for key in columns])
    return list(columns.values()), places


@contextmanager
def landed_rows(
    spark: SparkSession, paths: Sequence[str], multi_line: bool = False
) -> Iterator[tuple[DataFrame | None, list[str]]]:
    """Rows of landed CSV files bound by header name.

    Yields the rows (None when no file has a header) and the data columns in the
    order first seen.  Beside those, a row has its file (``SOURCE_FILE``), the
    file's modification time (``SOURCE_TIME``) and, unless ``multi_line``, ``MISALIGNED``.

    The files are read as text a single time and kept (memory, then disk) for the
    duration of the block: header lines are found in that text, and every other
    line is one record.  With ``multi_line``, quoted fields may hold line breaks of any
    kind, which are kept as written; records end as the file's header line does, with a
    line feed or a carriage return and a line feed.  Such files are read a second time,
    each by one task.
    """
    files = [escape_glob(p) for p in paths]
    source = [decoded_file_path().alias(SOURCE_FILE), F.col("_metadata.file_modification_time").alias(SOURCE_TIME)]
    # Whatever ends the header line is needed to tell records from quoted line breaks.
    ends = {"lineSep": "\n"} if multi_line else {}
    lines = spark.read.options(**ends).text(files).select(
        "value", *source, F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_pos")
    )
    if not multi_line:
        lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Within a task rows keep file order and their ids grow with it.
        heads = (
            lines.filter((F.col("_start") == 0) & ~F.col("value").isin("", "\r"))
            .groupBy(SOURCE_FILE)
            .agg(F.min_by("value", "_pos").alias("header"), F.min("_pos").alias("at"))
            .orderBy(SOURCE_FILE)
            .collect()
        )
        if not heads:
            yield None, []
            return
        headers = [parse_header(head["header"]) for head in heads]
        columns, places = bind_columns(headers)
        # One row per file: bounded by the files per call.  From an Arrow table Spark takes the
        # rows as they are; from a list it would start Python workers to convert them.
        bound = spark.createDataFrame(
            pa.table(
                {
                    SOURCE_FILE: pa.array([head[SOURCE_FILE] for head in heads], pa.string()),
                    "_head_pos": pa.array([head["at"] for head in heads], pa.int64()),
                    "_places": pa.array(places, pa.list_(pa.int32())),
                    "_width": pa.array([len(header) for header in headers], pa.int32()),
                }
            )
        )
        names = [f"_f{at}" for at in range(max(map(len, headers)))]
        schema = ", ".join(f"{name} STRING" for name in names)
        if multi_line:
            reader = spark.read.options(**CSV_OPTIONS, header="true", multiLine="true").schema(schema)
            parts = []
            for end in ("\n", "\r\n"):
                alike = [escape_glob(h[SOURCE_FILE]) for h in heads if h["header"].endswith("\r") == (end == "\r\n")]
                if alike:
                    parts.append(reader.option("lineSep", end).csv(alike).select(F.array(*names).alias("_fields"), *source))
            records = reduce(DataFrame.unionByName, parts).join(F.broadcast(bound), SOURCE_FILE)
        else:
            body = lines.join(F.broadcast(bound), SOURCE_FILE).filter(
                (F.col("_pos") != F.col("_head_pos")) & (F.col("value") != "")
            )
            parsed = body.withColumn("_record", F.from_csv("value", schema, CSV_OPTIONS))
            records = parsed.withColumn("_fields", F.array(*[F.col("_record")[name] for name in names]))
        values = [F.get("_fields", F.col("_places")[at]).alias(name) for at, name in enumerate(columns)]
        extra = []
        if not multi_line:
            found = count_fields("value")
            line = F.struct(
                F.col("value").alias("line_text"), F.col("_width").alias("fields_expected"), found.alias("fields_found")
            )
            extra.append(F.when(found != F.col("_width"), line).alias(MISALIGNED))
        yield records.select(*values, SOURCE_FILE, SOURCE_TIME, *extra), columns
    finally:
        if not multi_line:
            lines.unpersist()
