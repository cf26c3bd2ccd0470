"""Declarative data-quality rules.

A rule set is an ordered mapping from a column to a rule:

* the keyword ``is_not_null``, in any case, drops rows whose column is NULL;
* any other text is a Spark SQL predicate.  A row stays when the predicate is
  TRUE; FALSE and NULL drop it.  When the predicate holds no single quote and
  its column is text, the column is first retyped to DOUBLE (see
  ``strata.functions.numbers.parse_double``) and stays DOUBLE, so
  ``price >= 0`` compares numbers while ``status = 'x'`` compares text.

Rules apply in order and all must hold; rejected rows are discarded.  The
same functions serve batch DataFrames and streaming ones, since they only
add filters and projections to the plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..config import ConfigError
from ..functions.numbers import parse_double
from ..functions.text import CLEANERS

NOT_NULL_KEYWORD = "is_not_null"


@dataclass(frozen=True)
class Rule:
    """One configured rule, bound to its column."""

    column: str
    text: str

    @property
    def is_not_null(self) -> bool:
        return self.text.strip().lower() == NOT_NULL_KEYWORD

    def coerces(self, schema: StructType) -> bool:
        """True when applying the rule first retypes its column to DOUBLE."""
        if self.is_not_null or "'" in self.text:
            return False
        return isinstance(schema[self.column].dataType, StringType)

    def condition(self) -> Column:
        """The keep-condition: TRUE keeps the row, FALSE or NULL drops it."""
        if self.is_not_null:
            return F.col(self.column).isNotNull()
        return F.coalesce(F.expr(self.text).cast("boolean"), F.lit(False))


def as_rules(pairs: Iterable[tuple[str, str]] | dict[str, str]) -> list[Rule]:
    items = pairs.items() if isinstance(pairs, dict) else pairs
    rules = []
    for column, text in items:
        if not isinstance(text, str) or not text.strip():
            raise ConfigError(f"rule for {column!r} must be non-empty text, got {text!r}")
        rules.append(Rule(column, text))
    return rules


def check_rules(schema: StructType, rules: Sequence[Rule]) -> None:
    """Reject a rule set naming an unknown column, before anything runs."""
    names = set(schema.fieldNames())
    seen = set()
    for rule in rules:
        if rule.column not in names:
            raise ConfigError(f"rule names unknown column {rule.column!r}")
        if rule.column in seen:
            raise ConfigError(f"column {rule.column!r} has more than one rule")
        seen.add(rule.column)


def apply_cleaning(df: DataFrame, cleaning: Iterable[tuple[str, str]] | dict[str, str]) -> DataFrame:
    """Apply configured cleaning steps (such as ``trim``) to their columns."""
    items = cleaning.items() if isinstance(cleaning, dict) else cleaning
    updates = {}
    for column, step in items:
        if column not in df.columns:
            raise ConfigError(f"cleaning names unknown column {column!r}")
        fn = CLEANERS.get(step.strip().lower())
        if fn is None:
            raise ConfigError(f"unknown cleaning step {step!r} for {column!r}")
        updates[column] = fn(F.col(column))
    return df.withColumns(updates) if updates else df


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep the rows that pass every rule, in order, with coercions applied."""
    check_rules(df.schema, rules)
    for rule in rules:
        if rule.coerces(df.schema):
            df = df.withColumn(rule.column, parse_double(rule.column))
        df = df.filter(rule.condition())
    return df


def refine(
    df: DataFrame,
    rules: Sequence[Rule] | dict[str, str],
    cleaning: Iterable[tuple[str, str]] | dict[str, str] = (),
) -> DataFrame:
    """Cleaning first, then the rules: the silver refinement of a bronze frame."""
    if isinstance(rules, dict):
        rules = as_rules(rules)
    return apply_rules(apply_cleaning(df, cleaning), rules)


FIRST_FAILED_RULE = "_first_failed_rule"


def first_failed_rule(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Tag every row with the 1-based position of the first rule it fails.

    Rows passing every rule get NULL.  Each rule sees the coercions of the
    rules before it and its own, exactly as ``apply_rules`` does, so counting
    the tags gives per-rule rejections in one pass over the data.
    """
    check_rules(df.schema, rules)
    flags = []
    for position, rule in enumerate(rules, start=1):
        if rule.coerces(df.schema):
            df = df.withColumn(rule.column, parse_double(rule.column))
        flag = f"_passes_rule_{position}"
        df = df.withColumn(flag, rule.condition())
        flags.append((position, flag))
    tag = F.coalesce(*[F.when(~F.col(flag), F.lit(pos)) for pos, flag in flags]) if flags else F.lit(None)
    return df.withColumn(FIRST_FAILED_RULE, tag.cast("int")).drop(*[f for _, f in flags])


REJECTED_BY = "_rejected_by"


def split_rejected(
    df: DataFrame, rules: Sequence[Rule], cleaning: Iterable[tuple[str, str]] | dict[str, str] = ()
) -> tuple[DataFrame, DataFrame]:
    """The refined rows, and those that a rule rejects.

    Rejected rows are whole and as they were before cleaning and coercion; ``REJECTED_BY``
    names the column of the first rule they fail.
    """
    tagged = first_failed_rule(apply_cleaning(df.withColumn("_whole", F.struct(*df.columns)), cleaning), rules)
    tag = F.col(FIRST_FAILED_RULE)
    columns = F.array(*[F.lit(rule.column) for rule in rules]).cast("array<string>")
    rejected = tagged.filter(tag.isNotNull()).select("_whole.*", F.get(columns, tag - 1).alias(REJECTED_BY))
    return tagged.filter(tag.isNull()).drop("_whole", FIRST_FAILED_RULE), rejected
