"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, get, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return get(transform(array(value), body), 0)


def materialize_column(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that downstream filters and projections reuse instead of recomputing.

    During predicate pushdown, Catalyst inlines a projected expression into every filter, which
    multiplies the query cost when the expression parses documents. Generator output is never inlined.
    """
    return explode(array(value))
