import os

import pytest

from strata.config import ConfigError, load_config
from strata.retail import SILVER_CLEANING, SILVER_RULES, default_layer_config

EXAMPLE = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "examples", "retail_layers.yml")


def test_example_matches_the_standard_rules():
    config = load_config(EXAMPLE)
    assert [e.entity for e in config.bronze] == ["orders", "order_items", "products", "customers"]
    assert config.bronze[3].max_files_per_trigger == 500
    for spec in config.silver:
        assert dict(spec.rules) == SILVER_RULES[spec.entity]
        assert dict(spec.cleaning) == SILVER_CLEANING.get(spec.entity, {})
    assert list(dict(config.silver[0].rules)) == list(SILVER_RULES["orders"])


def test_default_config_round_trips():
    config = load_config(default_layer_config("/landing", "/checkpoints", "retail"))
    assert config.silver[0].source_table == "retail.bronze_orders"


@pytest.mark.parametrize(
    "raw",
    [
        {"bronze": {"orders": {"source_path": "/a", "target_table": "t"}}},
        {"silver": {"e": {"source_table": "a", "target_table": "b", "checkpoint": "c", "data_cleaning": {"x": "upper"}}}},
        {"bronze": {"a": {"source_path": "/a", "target_table": "t", "checkpoint": "/c"},
                    "b": {"source_path": "/b", "target_table": "u", "checkpoint": "/c"}}},
        {"bronze": {"a": {"source_path": "/a", "target_table": "t", "checkpoint": "/c", "multi_line": True, "misaligned_table": "m"}}},
    ],
    ids=["missing checkpoint", "unknown cleaning", "shared checkpoint", "misaligned records of several lines"],
)
def test_bad_configs_are_rejected(raw):
    with pytest.raises(ConfigError):
        load_config(raw)
