import pytest
from pyspark.sql.types import DoubleType, StringType

from strata.config import ConfigError, load_config
from strata.operators.quality import FIRST_FAILED_RULE, apply_rules, as_rules, first_failed_rule, refine
from strata.plans.quality_report import reject_counts
from strata.retail import SILVER_RULES

from helpers import frame


def test_keyword_is_case_insensitive(spark):
    df = frame(spark, "a", [("x",), (None,)])
    assert apply_rules(df, as_rules({"a": "IS_NOT_NULL"})).count() == 1
    assert apply_rules(df, as_rules({"a": "is_not_null"})).count() == 1


def test_numeric_rule_retypes_and_keeps_nan(spark):
    df = frame(spark, "id, price", [("1", " 1.5 "), ("2", "1e2"), ("3", "1,5"), ("4", "NaN"), ("5", "-1"), ("6", "0")])
    out = apply_rules(df, as_rules({"price": "price >= 0"}))
    assert isinstance(out.schema["price"].dataType, DoubleType)
    got = {r.id: r.price for r in out.collect()}
    assert set(got) == {"1", "2", "4", "6"}
    assert got["1"] == 1.5 and got["2"] == 100.0 and got["6"] == 0.0


def test_quote_in_rule_keeps_text(spark):
    df = frame(spark, "zip", [("01234",), ("0",)])
    quoted = apply_rules(df, as_rules({"zip": "zip = '01234'"}))
    assert isinstance(quoted.schema["zip"].dataType, StringType)
    assert [r.zip for r in quoted.collect()] == ["01234"]
    numeric = apply_rules(df, as_rules({"zip": "zip > 0"}))
    assert [r.zip for r in numeric.collect()] == [1234.0]


def test_status_rule_is_exact_text(spark):
    df = frame(spark, "order_status", [("delivered",), ("Delivered",), (" shipped",), ("invoiced\t",), (None,)])
    out = apply_rules(df, as_rules({"order_status": SILVER_RULES["orders"]["order_status"]}))
    assert [r.order_status for r in out.collect()] == ["delivered"]


def test_unknown_column_is_rejected_before_running(spark):
    df = frame(spark, "a", [("x",)])
    with pytest.raises(ConfigError):
        apply_rules(df, as_rules({"b": "is_not_null"}))


def test_non_text_rule_is_rejected_in_config():
    raw = {"silver": {"e": {"source_table": "a", "target_table": "b", "checkpoint": "c",
                            "data_quality_filters": {"x": 5}}}}
    with pytest.raises(ConfigError):
        load_config(raw)


def test_cleaning_trims_before_rules(spark):
    df = frame(spark, "customer_id, customer_unique_id", [("c1", " u1 "), ("c2", "u1"), ("c3", "u1\t"), ("c4", None)])
    out = refine(df, SILVER_RULES["customers"], {"customer_unique_id": "trim"})
    assert sorted(r.customer_unique_id for r in out.collect()) == ["u1", "u1", "u1\t"]
    untrimmed = refine(df, SILVER_RULES["customers"])
    assert {r.customer_unique_id for r in untrimmed.collect()} == {" u1 ", "u1", "u1\t"}


def test_first_failed_rule_follows_order(spark):
    df = frame(spark, "order_item_id, product_id, price",
               [(None, None, "-1"), ("1", None, "5"), ("1", "p", "-1"), ("1", "p", "2")])
    tags = [r[FIRST_FAILED_RULE] for r in first_failed_rule(df, as_rules(SILVER_RULES["order_items"])).collect()]
    assert tags == [1, 2, 3, None]


def test_reject_counts_chain(spark):
    df = frame(spark, "order_item_id, product_id, price",
               [(None, None, "-1"), ("1", None, "5"), ("1", "p", "-1"), ("1", "p", "2"), ("1", "p", "2")])
    rows = reject_counts({"order_items": df}, {"order_items": SILVER_RULES["order_items"]}).collect()
    assert [(r.rule_order, r.rows_in, r.rows_removed) for r in rows] == [(1, 5, 1), (2, 4, 1), (3, 3, 1)]
