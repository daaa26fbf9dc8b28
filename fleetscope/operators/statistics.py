"""Summary statistics of readings, mergeable in any order and grouping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod

from fleetscope.operators.ranges import (
    TARGET_PARTITION_BYTES,
    range_partition_by_size,
    estimate_row_bytes,
    estimate_table_bytes,
)

# ``latest_at`` packs ts and seq into one number, because a struct would force sort-based aggregation.
STATISTICS_SCHEMA = """
    n bigint, min_value double, max_value double, sum_value double, latest_value double, latest_at decimal(38, 0)"""

_SINGLE_SAMPLE_EXPRS = (
    "1L AS n",
    "reading AS min_value",
    "reading AS max_value",
    "reading AS sum_value",
    "reading AS latest_value",
    f"unix_micros(ts) * {2**64} + seq AS latest_at",
)
_MERGE_EXPRS = (
    "sum(n) AS n",
    "min(min_value) AS min_value",
    "max(max_value) AS max_value",
    "sum(sum_value) AS sum_value",
    "max_by(latest_value, latest_at) AS latest_value",
    "max(latest_at) AS latest_at",
)
_SAMPLE_FRACTION = 0.001


def compute_sample_statistics(
    samples: DataFrame, keys: Sequence[str], ranges_of: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate samples and compute the ``STATISTICS_SCHEMA`` columns per key.

    The result is range partitioned by ``ranges_of``, a subset of ``keys`` that defaults to all of them.
    Duplicates share a key, so one shuffle serves both deduplication and aggregation. Samples are salted,
    and their partial aggregates shuffled again, only if a key is too large for a single task.
    """
    ranges_of = ranges_of or keys
    samples = samples.select(*keys, "seq", "ts", "reading")
    size_estimate = (
        (F.sum(estimate_row_bytes(samples)) / _SAMPLE_FRACTION)
        .cast("bigint")
        .alias("size")
    )
    key_sizes = (
        samples.sample(_SAMPLE_FRACTION, seed=0).groupBy(*ranges_of).agg(size_estimate)
    )
    total_bytes, max_key_bytes = (
        size or 0 for size in key_sizes.agg(F.sum("size"), F.max("size")).first()
    )
    if max_key_bytes <= TARGET_PARTITION_BYTES:
        return _aggregate_distinct_samples(
            range_partition_by_size(samples, ranges_of, total_bytes), keys
        )
    salted = samples.withColumn(
        "salt", pmod(F.hash("seq"), max_key_bytes // TARGET_PARTITION_BYTES + 1)
    )
    partials = _aggregate_distinct_samples(
        range_partition_by_size(salted, [*ranges_of, "salt"], total_bytes),
        [*keys, "salt"],
    )
    return combine_statistics(
        range_partition_by_size(partials, ranges_of, total_bytes), keys
    )


def _aggregate_distinct_samples(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    return combine_statistics(
        samples.distinct().selectExpr(*keys, *_SINGLE_SAMPLE_EXPRS), keys
    )


def combine_statistics(statistics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``STATISTICS_SCHEMA`` rows computed from disjoint sets of samples into one row per key."""
    return statistics.groupBy(*keys).agg(*map(expr, _MERGE_EXPRS))


def combine_stored_statistics(statistics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range partition stored statistics by key before merging them, as map-side aggregation barely reduces them."""
    return combine_statistics(
        range_partition_by_size(statistics, keys, estimate_table_bytes(statistics)),
        keys,
    )


def finalize_statistics(statistics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert ``STATISTICS_SCHEMA`` rows to the output columns, including the mean and the latest reading."""
    derived_exprs = ("sum_value / n AS mean_value", "latest_value")
    return statistics.selectExpr(
        *keys, "n", "min_value", "max_value", "sum_value", *derived_exprs
    )
