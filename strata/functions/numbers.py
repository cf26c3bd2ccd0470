"""Lenient number parsing and exact money arithmetic.

Landed files carry every value as text.  Prices and freight arrive as
``129.90`` most of the time, but also as ``abc``, ``1,5``, `` 15.50 ``,
``1e2``, ``NaN`` or ``R$ 10,00``.  The functions here turn such text into
numbers with one fixed rule and keep all money in exact cents, so sums do
not depend on row order and halves round up the same way everywhere.

Everything is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Not-a-number and infinity spellings that a numeric cast accepts.
SPECIAL_PATTERN = r"(?i)^[+-]?(nan|inf|infinity)$"

# Money is held as DECIMAL(28, 2): exact cents, up to 10^26 currency units, with
# room for sums.
MONEY_TYPE = "decimal(28,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_double(c: Column | str) -> Column:
    """Read text as a DOUBLE, or NULL when it holds no number.

    Accepted: an optionally signed decimal number with an optional exponent
    (``1e2`` is 100.0) and optional surrounding white space, or NaN and
    Infinity in any case.  Anything else (``1,5``, ``12.5.1``, ``R$ 10,00``,
    ``1d``) is NULL.  A column that is already numeric is cast as is.
    """
    text = strip_whitespace(_col(c).cast("string"))
    numeric = text.rlike(DECIMAL_PATTERN) | text.rlike(SPECIAL_PATTERN)
    return F.when(numeric, text.try_cast("double"))


def to_cents(c: Column | str) -> Column:
    """Exact money in cents: a DOUBLE or text rounded half-up to two places.

    NaN, infinities, unparseable text and amounts beyond the money type are
    NULL, so they drop out of sums instead of poisoning them.
    """
    value = parse_double(c)
    return value.try_cast(MONEY_TYPE)


def column_to_cents(df, column: str) -> Column:
    """Exact cents of a column of ``df``: a numeric column is cast directly
    (NaN and infinities become NULL), a text column is parsed first."""
    from pyspark.sql.types import NumericType

    if isinstance(df.schema[column].dataType, NumericType):
        return F.col(column).try_cast(MONEY_TYPE)
    return to_cents(column)


def cents_to_double(c: Column | str) -> Column:
    """Publish an exact cent amount as DOUBLE, after rounding half-up."""
    return F.round(_col(c), 2).cast("double")


def divide_money(total: Column | str, count: Column | str) -> Column:
    """``total / count`` rounded half-up (away from zero) to cents, exactly.

    ``total`` holds exact cents.  The quotient is formed in whole cents with
    integer arithmetic, ``(2 * |cents| + n) div (2 * n)``, so a half cent
    rounds up however many values there are; a decimal division would first
    round at six places and could tip a value just below a half cent over it.
    NULL when ``count`` is 0 or NULL.
    """
    cents = (_col(total).cast("decimal(36,2)") * 100).cast("decimal(36,0)")
    n = _col(count).cast("decimal(19,0)")
    twice = (n * 2).cast("decimal(20,0)")
    whole = (F.abs(cents) * 2 + n).cast("decimal(37,0)")
    # Without its remainder the sum is a multiple, so the division is exact.
    quotient = ((whole - whole % twice).cast("decimal(37,0)") / twice).cast("decimal(36,0)")
    signed = F.when(cents < 0, -quotient).otherwise(quotient)
    return F.when(n > 0, (signed / 100).cast("decimal(38,2)"))
