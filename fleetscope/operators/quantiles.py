"""Exact order statistics for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    percentile_approx,
    when,
)

from fleetscope.operators.joins import broadcast_if_small
from fleetscope.storage import checkpoint_df

RankFunction = Callable[[Column], Column]

_SKETCH_ACCURACY = 10_000
# A margin of three times the sketch's maximum rank error ensures the bounds contain both middle values.
_MEDIAN_BRACKET_QUANTILES = [0.5 - 3 / _SKETCH_ACCURACY, 0.5 + 3 / _SKETCH_ACCURACY]


def nearest_rank(percent: int) -> RankFunction:
    """Return a function that computes the rank ``ceil(percent / 100 * n)`` for ``n`` values."""
    return lambda n: ceil(n * percent / 100)


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    ranks: Mapping[str, RankFunction],
) -> DataFrame:
    """Return the non-null value at each named rank per key. Ranks are 1-based and computed from the count.

    Rows are first aggregated into a histogram, so a task processes only a key's distinct values. This
    suits low-cardinality values, such as durations in whole seconds, regardless of the row count.
    """
    histogram = df.filter(isnotnull(value_column)).groupBy(*keys, value_column).count()
    key_window = Window.partitionBy(*keys)
    ranked = histogram.withColumns(
        {
            "reached": F.sum("count").over(key_window.orderBy(value_column)),
            "total": F.sum("count").over(key_window),
        }
    )
    cumulative_count = col("reached")
    total = col("total")
    return ranked.groupBy(*keys).agg(
        *(
            F.min(when(cumulative_count >= rank(total), col(value_column))).alias(name)
            for name, rank in ranks.items()
        )
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_column: str, name: str
) -> DataFrame:
    """Compute the exact median per key as ``name``, for groups too large to sort in one task.

    A mergeable quantile sketch bounds the median. Clamping all values to these bounds preserves the
    middle ranks and shrinks the histogram to less than 0.1% of the group size.
    """
    key_bounds = df.groupBy(*keys).agg(
        percentile_approx(
            value_column, _MEDIAN_BRACKET_QUANTILES, _SKETCH_ACCURACY
        ).alias("bracket")
    )
    bounds = col("bracket")
    with_bounds = df.join(broadcast_if_small(checkpoint_df(key_bounds)), list(keys))
    clamped = with_bounds.withColumn(
        value_column, greatest(bounds[0], least(value_column, bounds[1]))
    )
    middle_values = values_at_ranks(
        clamped,
        keys,
        value_column,
        {"low": nearest_rank(50), "high": lambda n: floor(n / 2) + 1},
    )
    return middle_values.select(*keys, expr("(low + high) / 2").alias(name))
