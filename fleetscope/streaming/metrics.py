"""Streaming jobs over metric samples."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from fleetscope.functions.times import (
    HOUR,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
    utc_day,
)
from fleetscope.operators.events import latest
from fleetscope.operators.joins import broadcast_if_small, with_exists_flag
from fleetscope.operators.ordered import ChunkedOrdering
from fleetscope.operators.relabel import JobRules, relabel
from fleetscope.operators.statistics import (
    STATISTICS_SCHEMA,
    combine_stored_statistics,
    finalize_statistics,
    compute_sample_statistics,
)
from fleetscope.plans.metrics.targets import CLUSTER_RULES
from fleetscope.sinks.event_store import EventStore
from fleetscope.sinks.merged_table import UpsertTable
from fleetscope.sinks.outputs import OutputWriter, run_concurrently
from fleetscope.sinks.tally import IdempotentSumTable
from fleetscope.sources.metrics import CPU, SCRAPE_SECONDS, filter_finite_samples
from fleetscope.sources.tables import Source, read_table
from fleetscope.storage import checkpoint_df
from fleetscope.streaming.runner import StreamRunner

# An alert fires when readings exceed ALERT_PERCENT for ALERT_SECONDS with no gap longer than ALERT_GAP_SECONDS.
ALERT_PERCENT = 90
ALERT_SECONDS = 300
ALERT_GAP_SECONDS = 120

_WINDOW_KEY = ("model", "job", "zone", "metric", "window_start")
_SORT_COLUMNS = ("window_start", "model", "job", "zone", "metric")
_TARGET_HOUR_KEY = ["target_id", "hour"]
_SEGMENT_SCHEMA = """
    high boolean, first_ts timestamp, last_ts timestamp, points bigint, peak double,
    opening array<timestamp>, opens_chunk boolean, closes_chunk boolean"""
_ALERT_SCHEMA = "target_id bigint, started_at timestamp, fired_at timestamp, last_high_at timestamp, points int, peak double"


def stream_metric_windows(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    every: str | None = None,
    rules: JobRules = CLUSTER_RULES,
) -> DataFrame:
    """Maintain sample statistics per model, job, zone, metric and 30-second window in the ``windows`` table.

    Job and zone come from the targets after relabelling with ``rules``; samples from dropped or unknown
    targets are excluded. Each batch's statistics are merged incrementally, so a late sample updates its window.
    """
    outputs = OutputWriter(spark, out_dir, "stream_metric_windows")
    runner = StreamRunner(spark, source, outputs, every)
    combine = partial(combine_stored_statistics, keys=_SORT_COLUMNS)
    windows_table = UpsertTable(
        spark,
        outputs.path("windows"),
        f"model string, job string, zone string, metric string, window_start timestamp, {STATISTICS_SCHEMA}",
        combine,
        layout={"day": utc_day("window_start")},
        ranged=True,
    )
    sum_table = IdempotentSumTable(spark, windows_table)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Reload targets for every batch because they change over time. The scrape endpoint is not needed here.
        targets = read_table(spark, source, "scrape_targets").withColumn(
            "endpoint", lit(None).cast("string")
        )
        batch_targets = targets.join(
            batch_df.select("target_id").distinct(), "target_id", "left_semi"
        )
        active_targets = relabel(batch_targets, rules).filter("labels IS NOT NULL")
        target_lookup = broadcast_if_small(
            checkpoint_df(
                active_targets.selectExpr(
                    "target_id", "job", "nvl(labels['zone'], '') AS zone"
                )
            )
        )
        sum_table.add(
            batch_df,
            lambda df: compute_sample_statistics(
                df.join(target_lookup, "target_id"), _SORT_COLUMNS
            ),
        )

    samples = filter_finite_samples(runner.read("metric_samples"))
    runner.run_batches(
        samples.withColumn("window_start", time_bucket_start("ts", SCRAPE_SECONDS)),
        process_batch,
    )
    return finalize_statistics(windows_table.read(), _WINDOW_KEY)


def _build_segments(samples: DataFrame) -> DataFrame:
    """Split each chunk of a target's ``hour`` into segments at threshold crossings and gaps.

    ``opening`` holds the earliest timestamps of an above-threshold segment. These are sufficient: whichever
    episode the segment is merged into, the alert fires either at one of them or in another segment.
    """
    points = samples.groupBy("target_id", "hour", "ts").agg(
        max_by("reading", "seq").alias("reading")
    )
    ordering = ChunkedOrdering.by_time("target_id", "hour", order=["ts"]).sized_on(
        samples
    )
    chunk_window = ordering.inside_chunk()
    is_after_gap = (
        seconds_between(lag("ts").over(chunk_window), "ts") > ALERT_GAP_SECONDS
    )
    flagged_points = (
        ordering.chunked(points.withColumn("high", col("reading") > ALERT_PERCENT))
        .withColumn(
            "breaks", (lag("high").over(chunk_window) != col("high")) | is_after_gap
        )
        .withColumn("closes_chunk", lead("ts").over(chunk_window).isNull())
        .withColumn(
            "first_ts",
            F.max(expr("IF(breaks IS NOT FALSE, ts, NULL)")).over(chunk_window),
        )
    )
    can_fire = col("high") & (
        seconds_between("first_ts", "ts") <= ALERT_SECONDS + ALERT_GAP_SECONDS
    )
    return flagged_points.groupBy(
        "target_id", "hour", "_chunk", "high", "first_ts"
    ).agg(
        F.max("ts").alias("last_ts"),
        count("*").alias("points"),
        F.max("reading").alias("peak"),
        collect_list(when(can_fire, col("ts"))).alias("opening"),
        bool_or(isnull("breaks")).alias("opens_chunk"),
        bool_or("closes_chunk").alias("closes_chunk"),
    )


def _build_hourly_summaries(segments: DataFrame) -> DataFrame:
    """Collect, per target and hour, the segments that are long enough to alert or touch a chunk boundary.

    ``pieces`` is null if none of those segments is above the threshold.
    """
    is_sustained = col("high") & (
        seconds_between("first_ts", "last_ts") >= ALERT_SECONDS
    )
    segment_struct = struct(*segments.drop("target_id", "hour", "_chunk").columns)
    return (
        segments.filter(is_sustained | expr("opens_chunk OR closes_chunk"))
        .groupBy("target_id", "hour")
        .agg(when(bool_or("high"), collect_list(segment_struct)).alias("pieces"))
    )


def _detect_alerts(hourly_summaries: DataFrame) -> DataFrame:
    """Merge above-threshold segments across chunk boundaries into episodes and return those long enough to alert."""
    target_window = Window.partitionBy("target_id").orderBy("first_ts")
    continues_episode = (
        col("opens_chunk")
        & lag(expr("high AND closes_chunk")).over(target_window)
        & (
            seconds_between(lag("last_ts").over(target_window), "first_ts")
            <= ALERT_GAP_SECONDS
        )
    )
    firing_times = F.filter(
        "opening", lambda ts: seconds_between("started_at", ts) >= ALERT_SECONDS
    )
    return (
        hourly_summaries.select("target_id", inline("pieces"))
        .withColumn(
            "starts_at", when(continues_episode, None).otherwise(col("first_ts"))
        )
        .withColumn("started_at", F.max("starts_at").over(target_window))
        .filter("high")
        .groupBy("target_id", "started_at")
        .agg(
            F.min(array_min(firing_times)).alias("fired_at"),
            F.max("last_ts").alias("last_high_at"),
            F.sum("points").cast("int").alias("points"),
            F.max("peak").alias("peak"),
        )
        .filter("fired_at IS NOT NULL")
    )


def _get_latest_alerts(rows: DataFrame) -> DataFrame:
    """Return each target's alerts from its latest batch. A row with a null ``started_at`` is only a batch marker."""
    latest_batch_id = F.max("batch_id").over(Window.partitionBy("target_id"))
    return rows.withColumn("newest", latest_batch_id).filter("batch_id = newest")


def stream_metric_alerts(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the ``alerts`` table of episodes in which a target's CPU stayed above 90 percent for five minutes.

    A late sample can extend, merge or split episodes, so each batch recomputes the summaries of the
    affected target hours, then rebuilds each affected target's alerts from its hourly summaries.
    """
    outputs = OutputWriter(spark, out_dir, "stream_metric_alerts")
    runner = StreamRunner(spark, source, outputs, every)
    sample_schema = (
        "seq bigint, ts timestamp, hour bigint, target_id bigint, reading double"
    )
    sample_store = EventStore(
        spark, outputs.path("samples"), sample_schema, ["hour"], sort_by="target_id"
    )
    hours_table = UpsertTable(
        spark,
        outputs.path("hours"),
        f"target_id bigint, hour bigint, pieces array<struct<{_SEGMENT_SCHEMA}>>, batch_id bigint",
        partial(latest, keys=_TARGET_HOUR_KEY, order=["batch_id"]),
    )
    alerts_table = UpsertTable(
        spark,
        outputs.path("alerts"),
        f"{_ALERT_SCHEMA}, batch_id bigint",
        _get_latest_alerts,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= alerts_table.progress.get("batch_id", -1):
            return
        batch_id_col = lit(batch_id).cast("bigint")
        _, batch_keys = run_concurrently(
            spark,
            lambda: sample_store.append(batch_df),
            lambda: checkpoint_df(batch_df.select(_TARGET_HOUR_KEY).distinct()),
        )
        affected_samples = sample_store.near(batch_keys, "target_id").join(
            broadcast_if_small(batch_keys), _TARGET_HOUR_KEY
        )
        # To keep the table small, store a null summary only when it overwrites an existing one.
        summaries = with_exists_flag(
            _build_hourly_summaries(_build_segments(affected_samples)),
            hours_table.read(),
            _TARGET_HOUR_KEY,
            "is_stored",
        )
        hours_table.merge(
            summaries.filter("is_stored OR pieces IS NOT NULL").withColumn(
                "batch_id", batch_id_col
            )
        )

        history = hours_table.read().join(
            batch_keys.select("target_id").distinct(), "target_id", "left_semi"
        )
        alert_updates = _detect_alerts(history).unionByName(
            history.select("target_id").distinct(), allowMissingColumns=True
        )
        alerts_table.merge(
            alert_updates.withColumn("batch_id", batch_id_col), batch_id=batch_id
        )

    cpu_samples = filter_finite_samples(runner.read("metric_samples"), CPU).drop(
        "model", "metric"
    )
    runner.run_batches(
        cpu_samples.withColumn("hour", time_bucket_index("ts", HOUR)), process_batch
    )
    return alerts_table.read().filter("started_at IS NOT NULL").drop("batch_id")
