"""Purchase-time parsing and UTC calendar helpers.

Purchase times land as text.  Most are ``yyyy-MM-dd HH:mm:ss``; some use a
``T`` separator or carry a ``.000000`` fraction, and some are junk, ``N/A``,
``dd/MM/yyyy HH:mm`` or impossible dates.  ``parse_purchase_time`` accepts
exactly the first three forms when they name a real calendar time, reads them
as UTC whatever the session time zone is, and gives NULL for everything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, a space or T, HH:mm:ss, then an optional fraction of 1 to 6 digits.
PURCHASE_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
)
# The parse format, with an explicit UTC offset appended to the text.
_PARSE_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_purchase_time_text(c: Column | str) -> Column:
    """True when the text has the accepted shape and a year from 0001 on."""
    text = _col(c)
    return text.rlike(PURCHASE_TIME_PATTERN) & (F.substring(text, 1, 4) != "0000")


def parse_purchase_time(c: Column | str) -> Column:
    """The text as a UTC TIMESTAMP, or NULL when it is no valid time.

    Day 30 of February, month 13, hour 24 or year 0000 are NULL, as are
    texts with padding or any other layout.
    """
    text = _col(c)
    normalized = F.concat(F.regexp_replace(text, "T", " "), F.lit("Z"))
    return F.when(
        is_purchase_time_text(text), F.try_to_timestamp(normalized, F.lit(_PARSE_FORMAT))
    )


def purchase_date(c: Column | str) -> Column:
    """UTC calendar date of a purchase-time text; NULL when it is no valid time."""
    text = _col(c)
    return F.when(
        parse_purchase_time(text).isNotNull(), F.to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    )


def purchase_month(c: Column | str) -> Column:
    """``yyyy-MM`` label of a valid purchase-time text, else NULL."""
    text = _col(c)
    return F.when(parse_purchase_time(text).isNotNull(), F.substring(text, 1, 7))


def purchase_year(c: Column | str) -> Column:
    """Calendar year of a valid purchase-time text, else NULL."""
    text = _col(c)
    return F.when(parse_purchase_time(text).isNotNull(), F.substring(text, 1, 4).cast("int"))


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a TIMESTAMP in UTC, from its epoch microseconds, so no
    time zone (and no daylight-saving fold) takes part."""
    micros = F.unix_micros(_col(ts))
    whole_days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(whole_days.cast("int"))


def month_label(d: Column | str) -> Column:
    """``yyyy-MM`` label of a DATE."""
    return F.date_format(_col(d), "yyyy-MM")
