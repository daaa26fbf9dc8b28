"""Log activity metrics: line counts, sessions and active sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    date_add,
    expr,
    lag,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    year,
)

from fleetscope.functions.times import seconds_between, time_bucket_index
from fleetscope.operators.events import deduplicate_events
from fleetscope.sinks.merged_table import UpsertTable
from fleetscope.sinks.outputs import OutputWriter
from fleetscope.sources.logs import parse_log_records, parse_model_log_records
from fleetscope.sources.tables import Source, read_table
from fleetscope.storage import checkpoint_df

SESSION_GAP_SECONDS = 300
_DAYS_PER_WEEK = 7
_SOURCE_COLUMNS = ("hosts", "models")
# Theta sketches with 2**14 entries are exact up to that cardinality and have a 0.8% standard error above it.
_SKETCH_BITS = 14


def log_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count lines by model, host and level (``depth`` 3), with subtotals and a grand total (``depth`` 0)."""
    records = deduplicate_events(
        parse_log_records(read_table(spark, source, "log_lines")),
        "ts",
        "model",
        "host",
        "level",
    )
    return (
        records.rollup("model", "host", "level")
        .agg(
            expr("3 - bit_count(grouping_id()) AS depth"),
            count("*").alias("n_lines"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .select("depth", "model", "host", "level", "n_lines", "first_ts", "last_ts")
    )


def log_sessions(
    spark: SparkSession, source: Source, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each deployment's tagged lines, splitting on inactivity gaps longer than ``gap_seconds``.

    A time bucket of ``gap_seconds`` cannot span two sessions, so lines are pre-aggregated per bucket and
    only the buckets are sorted. This bounds each window partition by time range rather than log volume.
    """
    group_keys = ["controller", "model"]
    lines = deduplicate_events(
        parse_model_log_records(read_table(spark, source, "log_lines")),
        "ts",
        *group_keys,
        "host",
        "message",
    )
    host_buckets = checkpoint_df(
        lines.groupBy(
            *group_keys, time_bucket_index("ts", gap_seconds).alias("slot"), "host"
        ).agg(
            count("*").alias("n_lines"),
            F.min("ts").alias("first_ts"),
            F.max(struct("ts", "seq", "message")).alias("last"),
        )
    )
    bucket_window = Window.partitionBy(*group_keys).orderBy("slot")
    is_new_session = (
        seconds_between(lag("last_ts").over(bucket_window), "first_ts") > gap_seconds
    )
    bucket_sessions = (
        host_buckets.groupBy(*group_keys, "slot")
        .agg(F.min("first_ts").alias("first_ts"), F.max("last.ts").alias("last_ts"))
        .withColumn("after_silence", is_new_session)
        .select(
            *group_keys,
            "slot",
            (count_if("after_silence").over(bucket_window) + 1)
            .cast("int")
            .alias("session_no"),
        )
    )
    return (
        host_buckets.join(bucket_sessions, [*group_keys, "slot"])
        .groupBy(*group_keys, "session_no")
        .agg(
            expr("min(first_ts) AS started_at"),
            expr("max(last.ts) AS ended_at"),
            expr("sum(n_lines) AS n_lines"),
            expr("int(count(DISTINCT host)) AS hosts"),
            expr("max(last).message AS last_message"),
        )
    )


def _estimate_distinct_count(sketches: Column | str) -> Column:
    return theta_sketch_estimate(theta_union_agg(sketches, _SKETCH_BITS))


def _merge_daily_sketches(daily: DataFrame) -> DataFrame:
    return daily.groupBy("log_day").agg(
        *(theta_union_agg(name, _SKETCH_BITS).alias(name) for name in _SOURCE_COLUMNS)
    )


def open_daily_sketch_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of daily host and model sketches."""
    schema = "log_day date, hosts binary, models binary"
    return UpsertTable(
        spark, path, schema, _merge_daily_sketches, layout={"year": year("log_day")}
    )


def count_distinct_sources(
    spark: SparkSession, path: str, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Return one row of distinct ``hosts`` and ``models`` estimates for a date range, from the sketches at ``path``."""
    daily_sketches = (
        open_daily_sketch_table(spark, path)
        .read()
        .filter(col("log_day").between(first_day, last_day))
    )
    return daily_sketches.agg(
        *(_estimate_distinct_count(name).alias(name) for name in _SOURCE_COLUMNS)
    )


def active_log_sources(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct hosts and deployments that logged on each day and in its trailing 7-day window.

    Lines are merged into ``daily_sources``, which holds two sketches per day, and ``estimates`` covers all
    stored days. A run therefore needs only new lines, and reprocessing lines is idempotent.
    """

    def build_sketch(name: str) -> Column:
        # Sketches ignore empty strings, which are valid names here, so prefix every value.
        return theta_sketch_agg(concat(lit(":"), name), _SKETCH_BITS)

    records = parse_log_records(read_table(spark, source, "log_lines"))
    writer = OutputWriter(spark, out_dir, "active_log_sources")
    sketch_table = open_daily_sketch_table(spark, writer.path("daily_sources"))
    sketch_table.merge(
        records.groupBy("log_day").agg(
            build_sketch("host").alias("hosts"), build_sketch("model").alias("models")
        )
    )
    is_same_day = col("days_later") == 0
    estimates = (
        sketch_table.read()
        .selectExpr("*", f"explode(sequence(0, {_DAYS_PER_WEEK - 1})) AS days_later")
        .groupBy(date_add("log_day", "days_later").alias("log_day"))
        .agg(
            bool_or(is_same_day).alias("has_lines"),
            *(
                _estimate_distinct_count(when(is_same_day, col(name))).alias(
                    f"{name}_day"
                )
                for name in _SOURCE_COLUMNS
            ),
            *(
                _estimate_distinct_count(name).alias(f"{name}_week")
                for name in _SOURCE_COLUMNS
            ),
        )
        .filter("has_lines")
        .drop("has_lines")
    )
    return writer.table("estimates", estimates)
