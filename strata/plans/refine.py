"""Silver refinement of one entity with the standard retail rules.

The same function refines a bronze batch DataFrame or a bronze stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators.quality import as_rules, refine
from ..retail import SILVER_CLEANING, SILVER_RULES


def refine_entity(entity: str, bronze: DataFrame, cleaning: bool = True) -> DataFrame:
    """Bronze rows of ``entity`` that pass its silver rules.

    ``cleaning=False`` skips the configured cleaning (the person-id trim).
    """
    steps = SILVER_CLEANING.get(entity, {}) if cleaning else {}
    return refine(bronze, as_rules(SILVER_RULES[entity]), steps)
