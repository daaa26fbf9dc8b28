"""Reconciliation of desired resources against existing resources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, min_by

from fleetscope.operators.joins import join_skewed

NAME_JOIN_KEYS = ("model", "kind", "res_name")


def match_existing(
    desired: DataFrame, resources: DataFrame, join_keys: Sequence[str] = NAME_JOIN_KEYS
) -> DataFrame:
    """Add ``existing``, the number of matching resources, and ``existing_id``, the first listed match's ID or null."""
    matches = resources.groupBy(*join_keys).agg(
        count("*").cast("int").alias("existing"),
        min_by("resource_id", "pos").alias("existing_id"),
    )
    return join_skewed(desired, matches, join_keys, "left").fillna(0, "existing")


def find_missing_resources(
    desired: DataFrame, resources: DataFrame, join_keys: Sequence[str] = NAME_JOIN_KEYS
) -> DataFrame:
    """Return the rows of ``desired`` that have no matching resource."""
    return desired.join(
        resources.select(*join_keys).distinct(), list(join_keys), "left_anti"
    )


def flag_missing_parent(resources: DataFrame) -> DataFrame:
    """Add ``parent_missing``, true if the resource references a parent that does not exist in its model."""
    parents = resources.selectExpr(
        "model", "kind AS parent_kind", "resource_id AS parent_id", "true AS found"
    )
    return join_skewed(
        resources, parents.distinct(), ["model", "parent_kind", "parent_id"], "left"
    ).selectExpr(
        *resources.columns,
        "parent_kind IS NOT NULL AND parent_id IS NOT NULL AND found IS NULL AS parent_missing",
    )
