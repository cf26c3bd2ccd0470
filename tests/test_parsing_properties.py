"""The text parsers against plain-Python versions of the same rules."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.numbers import parse_double
from strata.functions.times import parse_purchase_time

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPECIAL = re.compile(r"[+-]?(nan|inf|infinity)", re.IGNORECASE)


def python_number(text):
    if text is None:
        return None
    core = text.strip(" \t\n\r\f\v")
    if NUMBER.fullmatch(core) or SPECIAL.fullmatch(core):
        return float(core)
    return None


def python_time(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?", text)
    if not m or text[:4] == "0000":
        return None
    try:
        base = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    micros = int((m.group(3) or ".0")[1:].ljust(6, "0"))
    return base.replace(microsecond=micros)


number_text = st.one_of(
    st.text(alphabet="0123456789+-.eE ,\tnaNIfity", max_size=9),
    st.sampled_from(["NaN", "Infinity", "-inf", "1e2", " 15.50 ", "1,5", "12.5.1", "R$ 10,00", "", "1d"]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(number_text, min_size=1, max_size=40))
def test_parse_double_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.d for r in df.select(parse_double("v").alias("d")).collect()]
    for text, value in zip(texts, got):
        want = python_number(text)
        if want is None or value is None:
            assert want is None and value is None, text
        elif math.isnan(want):
            assert math.isnan(value), text
        else:
            assert value == want, text


digits = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")
time_text = st.one_of(
    st.builds(
        lambda y, mo, d, sep, h, mi, s, frac: f"{y:04d}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}",
        st.integers(min_value=0, max_value=2999), digits, digits, st.sampled_from([" ", "T", "/"]),
        digits, digits, digits, st.sampled_from(["", ".0", ".000000", ".1234567", ".5"]),
    ),
    st.sampled_from(["junk", "N/A", "03/07/2023 12:21", " 2024-01-01 10:00:00", ""]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(time_text, min_size=1, max_size=40))
def test_purchase_time_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(F.date_format(parse_purchase_time("v"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).collect()
    for text, row in zip(texts, rows):
        want = python_time(text)
        got = row.t
        assert (None if want is None else want.strftime("%Y-%m-%d %H:%M:%S.%f")) == got, text


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    pairs=st.lists(
        st.tuples(st.integers(min_value=-10**12, max_value=10**12), st.integers(min_value=0, max_value=10**6)),
        min_size=1,
        max_size=40,
    )
)
def test_divide_money_equals_decimal_half_up(spark, pairs):
    from decimal import ROUND_HALF_UP, Decimal

    from strata.functions.numbers import divide_money

    rows = [(Decimal(c) / 100, n) for c, n in pairs]
    df = spark.createDataFrame(rows, "t decimal(38,2), n long")
    got = [r.q for r in df.select(divide_money("t", "n").alias("q")).collect()]
    for (total, n), value in zip(rows, got):
        want = None if n == 0 else (total / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert value == want, (total, n)
