"""How many rows each quality rule removes.

Rules apply in order, so a row is charged to the first rule it fails.  Each
entity is tagged and counted in one pass; the per-rule counters are then
turned into rows, and ``rows_in`` follows from the removals before each rule.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.quality import FIRST_FAILED_RULE, apply_cleaning, as_rules, first_failed_rule


def reject_counts(
    frames: Mapping[str, DataFrame],
    rules: Mapping[str, Mapping[str, str]],
    cleaning: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """One row per entity and rule: position, column, rows reaching the rule
    and rows it removes.  After the last rule, ``rows_in - rows_removed`` is
    the refined row count."""
    cleaning = cleaning or {}
    parts = []
    for entity, entity_rules in rules.items():
        ordered = as_rules(dict(entity_rules))
        df = apply_cleaning(frames[entity], cleaning.get(entity, {}))
        tagged = first_failed_rule(df, ordered)
        tag = F.col(FIRST_FAILED_RULE)
        counters = tagged.groupBy().agg(
            F.count(F.lit(1)).alias("_total"),
            *[F.count(F.when(tag == pos, 1)).alias(f"_r{pos}") for pos in range(1, len(ordered) + 1)],
        )
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(pos).alias("rule_order"),
                        F.lit(rule.column).alias("column_name"),
                        F.col(f"_r{pos}").alias("rows_removed"),
                    )
                    for pos, rule in enumerate(ordered, start=1)
                ]
            )
        )
        parts.append(
            counters.select(F.lit(entity).alias("entity"), "_total", rows.alias("_r")).select(
                "entity", "_total", "_r.rule_order", "_r.column_name", "_r.rows_removed"
            )
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    # At most a handful of rows per entity: one per configured rule.
    earlier = Window.partitionBy("entity").orderBy("rule_order").rowsBetween(Window.unboundedPreceding, -1)
    removed_before = F.coalesce(F.sum("rows_removed").over(earlier), F.lit(0))
    return stacked.select(
        "entity",
        F.col("rule_order").cast("int").alias("rule_order"),
        "column_name",
        (F.col("_total") - removed_before).cast("long").alias("rows_in"),
        F.col("rows_removed").cast("long").alias("rows_removed"),
    ).orderBy("entity", "rule_order")
