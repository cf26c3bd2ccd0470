from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions.numbers import divide_money, parse_double, to_cents
from strata.functions.text import strip_spaces
from strata.functions.times import parse_purchase_time, purchase_date, purchase_month, purchase_year


def one(spark, expr, value, kind="string"):
    df = spark.createDataFrame([(value,)], f"v {kind}")
    return df.select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "text,expected",
    [
        ("129.90", 129.9),
        (" 15.50 ", 15.5),
        ("1e2", 100.0),
        ("-0.01", -0.01),
        ("+3", 3.0),
        (".5", 0.5),
        ("0", 0.0),
        ("1,5", None),
        ("12.5.1", None),
        ("R$ 10,00", None),
        ("abc", None),
        ("1d", None),
        ("", None),
        (None, None),
        ("Infinity", float("inf")),
    ],
)
def test_parse_double(spark, text, expected):
    assert one(spark, parse_double, text) == expected


def test_parse_double_nan(spark):
    value = one(spark, parse_double, "NaN")
    assert value != value


@pytest.mark.parametrize(
    "text,expected",
    [("1.999", Decimal("2.00")), ("0.125", Decimal("0.13")), ("NaN", None), ("Infinity", None), ("n/a", None)],
)
def test_to_cents_rounds_half_up(spark, text, expected):
    assert one(spark, to_cents, text) == expected


def test_divide_money_half_cent_rounds_up_for_many_values(spark):
    # 100.005 per value over 20,001 values: a six-place decimal quotient
    # would round first; the integer form keeps the half cent exact.
    df = spark.createDataFrame([(Decimal("2000200.05"), 20001), (Decimal("52.01"), 2), (Decimal("1.00"), 0)],
                               "t decimal(38,2), n long")
    got = [r.r for r in df.select(divide_money("t", "n").alias("r")).collect()]
    assert got == [Decimal("100.01"), Decimal("26.01"), None]


@pytest.mark.parametrize(
    "text,valid,day",
    [
        ("2024-01-01 10:00:00", True, "2024-01-01"),
        ("2024-11-26T20:35:23", True, "2024-11-26"),
        ("2024-04-14 19:44:28.000000", True, "2024-04-14"),
        ("2024-02-30 00:00:00", False, None),
        ("2024-13-01 00:00:00", False, None),
        ("0000-01-01 00:00:00", False, None),
        ("03/07/2023 12:21", False, None),
        ("junk", False, None),
        ("N/A", False, None),
        (" 2024-01-01 10:00:00", False, None),
        ("2024-01-01 10:00:00.1234567", False, None),
    ],
)
def test_purchase_time(spark, text, valid, day):
    ts = one(spark, parse_purchase_time, text)
    assert (ts is not None) == valid
    d = one(spark, purchase_date, text)
    assert (str(d) if d else None) == day
    if valid:
        assert one(spark, purchase_month, text) == day[:7]
        assert one(spark, purchase_year, text) == int(day[:4])


def test_purchase_time_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("2024-01-01 01:00:00",)], "v string")
        row = df.select(
            F.unix_timestamp(parse_purchase_time("v")).alias("epoch"), purchase_date("v").alias("d")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.epoch == 1704070800
    assert str(row.d) == "2024-01-01"


def test_strip_spaces_keeps_tabs_and_case(spark):
    assert one(spark, strip_spaces, " ab ") == "ab"
    assert one(spark, strip_spaces, "ab\t") == "ab\t"
    assert one(spark, strip_spaces, "AB") == "AB"


def test_utc_date_ignores_the_session_zone(spark):
    from strata.functions.times import utc_date

    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        # 00:30 and 23:30 UTC, one instant before 1970, and the autumn fold hour in Berlin.
        df = spark.createDataFrame([(1704069000,), (1704151800,), (-1800,), (1730597400,), (1730601000,)], "e long")
        got = [str(r.d) for r in df.select(utc_date(F.timestamp_seconds("e")).alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2024-01-01", "2024-01-01", "1969-12-31", "2024-11-03", "2024-11-03"]
