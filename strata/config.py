"""Layer configuration: which entities to ingest and refine, and how.

A configuration is a mapping with a ``bronze`` and a ``silver`` section, one
entry per entity, as a YAML file or a plain dict::

    bronze:
      orders:
        source_path: /landing/orders/
        target_table: retail.bronze_orders
        checkpoint: /checkpoints/bronze_orders
    silver:
      orders:
        source_table: retail.bronze_orders
        target_table: retail.silver_orders
        checkpoint: /checkpoints/silver_orders
        data_cleaning:
          customer_unique_id: trim
        data_quality_filters:
          order_id: is_not_null
          order_status: "order_status IN ('delivered', 'shipped', 'invoiced')"
        quarantine_table: retail.rejected_orders

Rules keep their configured order.  Everything is checked when the config is
loaded, before any stream starts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from .functions.text import CLEANERS


class ConfigError(ValueError):
    """A configuration that cannot be run."""


@dataclass(frozen=True)
class BronzeEntity:
    """Ingest one landing folder into one bronze table."""

    entity: str
    source_path: str
    target_table: str
    checkpoint: str
    # A micro-batch takes at most so many files or, if that is set, so many bytes.
    max_files_per_trigger: int = 1000
    max_bytes_per_trigger: int | None = None
    # Whether quoted fields may hold line breaks; such files are not split.
    multi_line: bool = False
    # Where lines are kept whose field count differs from their header's; without it
    # missing fields are NULL and surplus ones are cut.
    misaligned_table: str | None = None


@dataclass(frozen=True)
class SilverEntity:
    """Refine one bronze table into one silver table through ordered rules."""

    entity: str
    source_table: str
    target_table: str
    checkpoint: str
    rules: tuple[tuple[str, str], ...] = ()
    cleaning: tuple[tuple[str, str], ...] = ()
    max_files_per_trigger: int = 1000
    # Where rejected rows are kept; without it they are discarded.
    quarantine_table: str | None = None


@dataclass(frozen=True)
class LayerConfig:
    bronze: tuple[BronzeEntity, ...] = ()
    silver: tuple[SilverEntity, ...] = ()
    extra: Mapping[str, Any] = field(default_factory=dict)


def _require(entry: Mapping[str, Any], key: str, where: str) -> str:
    value = entry.get(key)
    if not isinstance(value, str) or not value:
        raise ConfigError(f"{where}: '{key}' is required and must be text")
    return value


def _optional(entry: Mapping[str, Any], key: str, where: str) -> str | None:
    return None if entry.get(key) is None else _require(entry, key, where)


def _flag(entry: Mapping[str, Any], key: str, where: str) -> bool:
    value = entry.get(key, False)
    if not isinstance(value, bool):
        raise ConfigError(f"{where}: '{key}' must be true or false")
    return value


def _ordered_pairs(value: Any, where: str) -> tuple[tuple[str, str], ...]:
    if value is None:
        return ()
    if not isinstance(value, Mapping):
        raise ConfigError(f"{where}: expected a mapping from column to rule")
    pairs = []
    for column, rule in value.items():
        if not isinstance(column, str) or not column:
            raise ConfigError(f"{where}: column names must be text, got {column!r}")
        if not isinstance(rule, str) or not rule.strip():
            raise ConfigError(f"{where}.{column}: the rule must be non-empty text, got {rule!r}")
        pairs.append((column, rule))
    return tuple(pairs)


def parse_config(raw: Mapping[str, Any]) -> LayerConfig:
    """Build and check a LayerConfig from a mapping (parsed YAML or a dict)."""
    if not isinstance(raw, Mapping):
        raise ConfigError("the configuration must be a mapping")
    bronze = []
    for entity, entry in (raw.get("bronze") or {}).items():
        where = f"bronze.{entity}"
        if not isinstance(entry, Mapping):
            raise ConfigError(f"{where}: expected a mapping")
        if entry.get("multi_line") and entry.get("misaligned_table"):
            raise ConfigError(f"{where}: 'misaligned_table' needs files with one record a line")
        bronze.append(
            BronzeEntity(
                entity=entity,
                source_path=_require(entry, "source_path", where),
                target_table=_require(entry, "target_table", where),
                checkpoint=_require(entry, "checkpoint", where),
                max_files_per_trigger=int(entry.get("max_files_per_trigger", 1000)),
                max_bytes_per_trigger=int(entry.get("max_bytes_per_trigger") or 0) or None,
                multi_line=_flag(entry, "multi_line", where),
                misaligned_table=_optional(entry, "misaligned_table", where),
            )
        )
    silver = []
    for entity, entry in (raw.get("silver") or {}).items():
        where = f"silver.{entity}"
        if not isinstance(entry, Mapping):
            raise ConfigError(f"{where}: expected a mapping")
        cleaning = _ordered_pairs(entry.get("data_cleaning"), f"{where}.data_cleaning")
        for column, step in cleaning:
            if step.lower() not in CLEANERS:
                raise ConfigError(f"{where}.data_cleaning.{column}: unknown cleaning step {step!r}")
        silver.append(
            SilverEntity(
                entity=entity,
                source_table=_require(entry, "source_table", where),
                target_table=_require(entry, "target_table", where),
                checkpoint=_require(entry, "checkpoint", where),
                rules=_ordered_pairs(entry.get("data_quality_filters"), f"{where}.data_quality_filters"),
                cleaning=cleaning,
                max_files_per_trigger=int(entry.get("max_files_per_trigger", 1000)),
                quarantine_table=_optional(entry, "quarantine_table", where),
            )
        )
    checkpoints = [e.checkpoint for e in bronze] + [e.checkpoint for e in silver]
    if len(set(checkpoints)) != len(checkpoints):
        raise ConfigError("two streams share a checkpoint location")
    extra = {k: v for k, v in raw.items() if k not in ("bronze", "silver")}
    return LayerConfig(bronze=tuple(bronze), silver=tuple(silver), extra=extra)


def load_config(source: str | Mapping[str, Any]) -> LayerConfig:
    """Load a LayerConfig from a YAML file path or a mapping."""
    if isinstance(source, Mapping):
        return parse_config(source)
    import yaml

    with open(source, encoding="utf-8") as handle:
        return parse_config(yaml.safe_load(handle) or {})
