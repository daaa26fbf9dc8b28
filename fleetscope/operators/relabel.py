"""Relabelling of metric targets by ordered, per-job rules.

Targets have a ``job`` and a map of ``labels``. Missing or null labels are treated as empty strings,
multiple source labels are joined with ``;``, and a pattern must match the entire string.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    expr,
    isnotnull,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_zip_with,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from fleetscope.functions.columns import materialize_column
from fleetscope.functions.lists import last_per_key


def _anchor_pattern(pattern: str) -> str:
    return rf"(?s)\A(?:{pattern})\z"


def _concat_source_labels(labels: Column, names: Sequence[str]) -> Column:
    return concat_ws(";", *(coalesce(labels[name], lit("")) for name in names))


def _merge_labels(labels: Column, updates: Column) -> Column:
    return map_zip_with(labels, updates, lambda _, old, new: coalesce(new, old))


@dataclass(frozen=True)
class Keep:
    """Drop the target unless its source labels match ``regex``."""

    source_labels: Sequence[str]
    regex: str

    def apply(self, labels: Column) -> Column:
        return when(
            _concat_source_labels(labels, self.source_labels).rlike(
                _anchor_pattern(self.regex)
            ),
            labels,
        )


@dataclass(frozen=True)
class LabelMap:
    """Copy every label whose name matches ``regex`` to the name ``replacement``, overwriting any existing value."""

    regex: str
    replacement: str = "$1"

    def apply(self, labels: Column) -> Column:
        pattern = _anchor_pattern(self.regex)
        renamed_entries = transform(
            sort_array(
                map_entries(map_filter(labels, lambda name, _: name.rlike(pattern)))
            ),
            lambda label: struct(
                regexp_replace(label["key"], pattern, self.replacement).alias("key"),
                label["value"].alias("value"),
            ),
        )
        return _merge_labels(labels, map_from_entries(last_per_key(renamed_entries)))


@dataclass(frozen=True)
class Replace:
    """Set ``target_label`` to ``replacement`` if the source labels match. Supports capture groups such as ``$1``."""

    target_label: str
    replacement: str = "$1"
    source_labels: Sequence[str] = ()
    regex: str = "(.*)"

    def apply(self, labels: Column) -> Column:
        source = _concat_source_labels(labels, self.source_labels)
        pattern = _anchor_pattern(self.regex)
        update = create_map(
            lit(self.target_label), regexp_replace(source, pattern, self.replacement)
        )
        return when(source.rlike(pattern), _merge_labels(labels, update)).otherwise(
            labels
        )


@dataclass(frozen=True)
class CopyColumn:
    """Set ``target_label`` to the value of another column of the target, unless that value is null."""

    target_label: str
    column: str

    def apply(self, labels: Column) -> Column:
        update = create_map(lit(self.target_label), self.column)
        return when(isnotnull(self.column), _merge_labels(labels, update)).otherwise(
            labels
        )


Rule = Keep | LabelMap | Replace | CopyColumn
JobRules = Mapping[str, Sequence[Rule]]

_ACTIONS = {
    "keep": Keep,
    "labelmap": LabelMap,
    "replace": Replace,
    "copy_column": CopyColumn,
}


def rules_from_config(config: Mapping[str, Sequence[Mapping]]) -> JobRules:
    """Parse each job's rule list. An entry holds an ``action`` ('replace' by default) and the rule's fields."""

    def build_rule(action: str = "replace", **fields) -> Rule:
        if action not in _ACTIONS:
            raise ValueError(
                f"Unknown relabel action {action!r}; expected one of {sorted(_ACTIONS)}."
            )
        return _ACTIONS[action](**fields)

    return {
        job: [build_rule(**rule) for rule in rules] for job, rules in config.items()
    }


def relabel(targets: DataFrame, rules: JobRules) -> DataFrame:
    """Apply each job's rules in order, without a shuffle. ``labels`` is null if and only if the target is dropped."""
    labels, job = col("labels"), col("job")
    result = targets.withColumn(
        "labels",
        expr("transform_values(coalesce(labels, map()), (_, v) -> nvl(v, ''))"),
    )
    for step in range(max(map(len, rules.values()), default=0)):
        step_rules = {
            job_name: job_rules[step]
            for job_name, job_rules in rules.items()
            if step < len(job_rules)
        }
        updated = labels
        for job_name, rule in step_rules.items():
            updated = when(job == job_name, rule.apply(labels)).otherwise(updated)
        result = result.withColumn("labels", materialize_column(updated))
    return result
