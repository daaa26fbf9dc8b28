"""Helpers for array columns. Null arrays are treated as empty and null elements are skipped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_position,
    coalesce,
    concat_ws,
    lit,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fleetscope.functions.columns import ColumnOrName, let


def literal_struct_array(rows: Sequence[tuple], schema: str) -> Column:
    """Build a literal array of structs with the DDL ``schema``, to inline a small lookup table and avoid a join."""
    return array(*(struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows))


def compact_or_empty(items: ColumnOrName) -> Column:
    """Remove null elements, returning an empty array if the input is null."""
    return array_compact(coalesce(items, array()))


def null_safe_contains(items: ColumnOrName, value: Column) -> Column:
    """Check whether the array contains ``value``, returning false instead of null if either is null."""
    return coalesce(array_contains(items, value), lit(False))


def first_per_key(entries: ColumnOrName, key: str = "key") -> Column:
    """Deduplicate structs by the ``key`` field, keeping first occurrences in their original order."""
    return let(
        entries,
        lambda arr: F.filter(
            arr, lambda entry, index: array_position(arr[key], entry[key]) == index + 1
        ),
    )


def last_per_key(entries: ColumnOrName, key: str = "key") -> Column:
    """Deduplicate structs by the ``key`` field, keeping last occurrences in reverse order."""
    return first_per_key(reverse(entries), key)


def join_or_null(items: ColumnOrName, separator: str = ",") -> Column:
    """Join the strings with ``separator``, or return null if the array is empty."""
    return let(items, lambda arr: when(size(arr) > 0, array_join(arr, separator)))


def format_key_value_pairs(entries: ColumnOrName, separator: str = ",") -> Column:
    """Format ``(key, value)`` structs as ``KEY=VALUE`` pairs sorted by key, or return null if there are none."""
    return join_or_null(
        transform(
            sort_array(entries),
            lambda entry: concat_ws("=", entry["key"], entry["value"]),
        ),
        separator,
    )
