"""Text helpers for raw landed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Strip leading and trailing space characters (U+0020 only).

    Tabs, non-breaking spaces and case are kept, so ``'ab '`` becomes ``'ab'``
    while ``'ab<TAB>'`` and ``'AB'`` stay distinct.
    """
    return F.trim(_col(c))


def empty_as_null(c: Column | str) -> Column:
    """NULL for empty text, the value otherwise (the CSV reading of a field)."""
    text = _col(c)
    return F.when(text != "", text)


def is_missing(c: Column | str) -> Column:
    """True when the value is NULL or empty text."""
    text = _col(c)
    return text.isNull() | (text == "")


def is_padded(c: Column | str) -> Column:
    """True when the text starts or ends with a space or a tab."""
    return _col(c).rlike(r"^[ \t]|[ \t]$")


# Cleaning steps a configuration may name, by keyword.
CLEANERS = {
    "trim": strip_spaces,
}
