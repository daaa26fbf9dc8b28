"""Time-based rollups of metric samples for dashboards and long-term retention."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    percentile_approx,
    timestamp_seconds,
    when,
)

from fleetscope.functions.times import (
    HOUR,
    MINUTE,
    seconds_between,
    shift_timestamp,
    time_bucket_index,
    time_bucket_start,
    utc_day,
)
from fleetscope.operators.events import latest_value, deduplicate_events
from fleetscope.operators.ordered import ChunkedOrdering, with_previous
from fleetscope.operators.statistics import (
    STATISTICS_SCHEMA,
    combine_statistics,
    combine_stored_statistics,
    finalize_statistics,
    compute_sample_statistics,
)
from fleetscope.sinks.increments import iter_pending_increments
from fleetscope.sinks.merged_table import UpsertTable
from fleetscope.sinks.outputs import OutputWriter
from fleetscope.sinks.tally import IdempotentSumTable
from fleetscope.sources.metrics import (
    SCRAPE_SECONDS,
    USAGE_METRICS,
    filter_finite_samples,
    get_series_points,
)
from fleetscope.sources.tables import Source, read_table

# Each resolution is a multiple of the previous one.
RESOLUTIONS = (SCRAPE_SECONDS, 5 * MINUTE, HOUR)
STALE_AFTER_MINUTES = 5

_BUCKET_KEY = ("step_seconds", "model", "metric", "bucket_start")
_SORT_COLUMNS = ("step_seconds", "bucket_start", "model", "metric")
_ROLLUP_SCHEMA = f"step_seconds int, model string, metric string, bucket_start timestamp, {STATISTICS_SCHEMA}"
# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def _explode_resolutions(df: DataFrame, ts_col: str) -> DataFrame:
    """Explode each row into one row per resolution, adding the start of the bucket that contains ``ts_col``."""
    exploded = df.withColumn("step_seconds", explode(lit(list(RESOLUTIONS))))
    return exploded.withColumn(
        "bucket_start", time_bucket_start(ts_col, col("step_seconds"))
    )


def _compute_bucket_statistics(samples: DataFrame) -> DataFrame:
    """Compute one row of statistics per bucket at every resolution, range-partitioned by time.

    Raw samples are aggregated only at the finest resolution. Buckets within the same coarsest bucket
    share a partition, so the other resolutions need no additional shuffle.
    """
    bucket_starts = {
        "coarsest_start": time_bucket_start("ts", RESOLUTIONS[-1]),
        "finest_start": time_bucket_start("ts", RESOLUTIONS[0]),
    }
    partition_keys = ["coarsest_start", "model", "metric"]
    finest_stats = compute_sample_statistics(
        samples.withColumns(bucket_starts),
        [*partition_keys, "finest_start"],
        ranges_of=partition_keys,
    )
    return combine_statistics(
        _explode_resolutions(finest_stats, "finest_start"),
        ["coarsest_start", *_BUCKET_KEY],
    )


def metric_rollup(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    increment_count: int = 2,
) -> DataFrame:
    """Compute the count, min, max, sum, mean and latest reading per model and metric at each of ``RESOLUTIONS``.

    Files that arrived since the last run are merged into the ``rollups`` table in
    ``increment_count`` commits. The table is partitioned by resolution and day, and a late-arriving
    sample updates only its own buckets.
    """
    rollups = UpsertTable(
        spark,
        OutputWriter(spark, out_dir, "metric_rollup").path("rollups"),
        _ROLLUP_SCHEMA,
        partial(combine_stored_statistics, keys=_SORT_COLUMNS),
        layout={"resolution": col("step_seconds"), "day": utc_day("bucket_start")},
        ranged=True,
    )
    sum_table = IdempotentSumTable(spark, rollups)
    for samples, progress in iter_pending_increments(
        spark, source, "metric_samples", rollups, increment_count
    ):
        sum_table.add(
            filter_finite_samples(samples), _compute_bucket_statistics, **progress
        )
    return finalize_statistics(rollups.read(), _BUCKET_KEY)


def counter_increase(
    spark: SparkSession,
    source: Source,
    metric: str = "requests_total",
    window_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Compute a counter's increase and rate per target and window, treating any decrease as a reset to zero.

    The delta between two points is attributed to the later point's window, with no extrapolation.
    """
    samples = filter_finite_samples(read_table(spark, source, "metric_samples"), metric)
    ordering = ChunkedOrdering.by_time("target_id", order=["ts"]).sized_on(samples)
    points_with_previous = with_previous(
        get_series_points(samples).drop("metric"), ordering, ["ts", "reading"]
    )
    increase = expr(
        "sum(IF(reading < previous.reading, reading, reading - previous.reading))"
    )
    return (
        points_with_previous.filter("previous IS NOT NULL")
        .groupBy(
            "target_id", time_bucket_start("ts", window_seconds).alias("window_start")
        )
        .agg(
            increase.alias("increase"),
            expr("int(count_if(reading < previous.reading)) AS resets"),
            (increase / seconds_between(F.min("previous.ts"), F.max("ts"))).alias(
                "per_second"
            ),
        )
    )


def metric_dashboard_grid(
    spark: SparkSession, source: Source, metrics: Sequence[str] = USAGE_METRICS
) -> DataFrame:
    """Resample each target's latest readings onto a one-minute grid, with one column per metric.

    A reading is forward-filled until it is ``STALE_AFTER_MINUTES`` old, with no interpolation.
    """
    next_minute = time_bucket_index(shift_timestamp("ts", micros=-1), MINUTE) + 1
    latest_readings = (
        filter_finite_samples(read_table(spark, source, "metric_samples"), *metrics)
        .groupBy("target_id", next_minute.alias("minute"))
        .agg(
            *(
                latest_value("reading", col("metric") == metric).alias(metric)
                for metric in metrics
            )
        )
    )
    return (
        latest_readings.selectExpr(
            "*",
            f"explode(sequence(minute, minute + {STALE_AFTER_MINUTES - 1})) AS shown",
        )
        .groupBy("target_id", timestamp_seconds(col("shown") * MINUTE).alias("grid_ts"))
        .agg(
            *(
                max_by(metric, when(isnotnull(metric), col("minute"))).alias(metric)
                for metric in metrics
            )
        )
    )


def metric_percentiles(
    spark: SparkSession, source: Source, metrics: Sequence[str] = USAGE_METRICS
) -> DataFrame:
    """Estimate fleet-wide daily p50, p95 and p99 per metric with a mergeable sketch. Each is an observed reading."""
    events = deduplicate_events(
        filter_finite_samples(read_table(spark, source, "metric_samples"), *metrics),
        "ts",
        "metric",
        "reading",
    )
    return (
        events.groupBy("metric", utc_day("ts").alias("sample_day"))
        .agg(
            count("*").alias("n"),
            percentile_approx("reading", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY).alias(
                "p"
            ),
        )
        .selectExpr(
            "metric", "sample_day", "n", "p[0] AS p50", "p[1] AS p95", "p[2] AS p99"
        )
    )
