"""Streaming jobs for log data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, sequence, window

from fleetscope.functions.times import (
    HOUR,
    MINUTE,
    shift_timestamp,
    time_bucket_index,
    time_bucket_start,
    utc_day,
)
from fleetscope.operators.events import latest
from fleetscope.operators.joins import broadcast_if_small, join_skewed
from fleetscope.operators.ordered import ChunkedOrdering
from fleetscope.operators.spans import aggregate_span_events
from fleetscope.plans.logs.store import open_log_store
from fleetscope.sinks.event_store import EventStore
from fleetscope.sinks.merged_table import UpsertTable
from fleetscope.sinks.outputs import OutputWriter, run_concurrently
from fleetscope.sinks.tally import IdempotentSumTable
from fleetscope.sources.actions import filter_failed_results
from fleetscope.sources.logs import (
    parse_log_records,
    is_error_message,
    parse_model_log_records,
)
from fleetscope.sources.tables import Source
from fleetscope.storage import checkpoint_df
from fleetscope.streaming.runner import StreamRunner

BURST_LINES = 50
BURST_MINUTES = 5
LOOK_BACK_SECONDS = 120

_COUNT_FIELDS = "n_lines bigint, container_lines bigint"
_MATCHES_SCHEMA = """
    seq bigint, ts timestamp, model string, command string, n_lines bigint, last_line_seq bigint, last_message string"""


def stream_log_fanin(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Union and deduplicate the system and container log streams into ``store``, and return a summary of it.

    The store uses the same layout as ``log_store_load``. Late-arriving lines go to their event date's
    partition, and lines in an unrecognised format are kept with ``parsed`` set to false.
    """
    outputs = OutputWriter(spark, out_dir, "stream_log_fanin")
    runner = StreamRunner(spark, source, outputs, every)
    store = open_log_store(spark, outputs.path("store"))
    system_df = runner.read("log_lines").filter("origin = 'system'")
    container_df = runner.read("log_lines").filter("origin != 'system'")
    runner.run_batches(
        parse_log_records(system_df.unionByName(container_df)),
        lambda batch_df, _: store.append(batch_df),
    )

    summary_exprs = (
        "count(*) AS n_lines",
        "count(DISTINCT host) AS hosts",
        "count(DISTINCT model) AS models",
        "sum(nvl(length(message), 0)) AS message_chars",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
    )
    return (
        store.read()
        .groupBy("log_day", "origin", "level")
        .agg(*map(expr, summary_exprs))
    )


def _sum_counts(counts: DataFrame, time: str) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("n_lines", "container_lines"))
    return counts.groupBy("host", time).agg(*sum_exprs)


def _to_line_counts(lines: DataFrame) -> DataFrame:
    return lines.distinct().selectExpr(
        "*", "1L AS n_lines", "bigint(origin = 'container') AS container_lines"
    )


def _explode_sliding_windows(df: DataFrame) -> DataFrame:
    """Repeat each row once per sliding window that contains its ``minute``."""
    return df.withColumn(
        "window_start",
        window("minute", f"{BURST_MINUTES} minutes", "1 minute")["start"],
    )


def stream_log_bursts(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    every: str | None = None,
    min_lines: int = BURST_LINES,
) -> DataFrame:
    """Find five-minute sliding windows in which a host logged at least ``min_lines`` lines; upsert into ``bursts``.

    Each new line increments its host's per-minute count. Windows affected by the micro-batch are then
    recomputed from those counts, so the cost of updating a window does not depend on its log volume.
    """
    outputs = OutputWriter(spark, out_dir, "stream_log_bursts")
    runner = StreamRunner(spark, source, outputs, every)
    minute_counts_table = UpsertTable(
        spark,
        outputs.path("minutes"),
        f"host string, minute timestamp, {_COUNT_FIELDS}",
        partial(_sum_counts, time="minute"),
        layout={"hour": time_bucket_index("minute", HOUR)},
    )
    sum_table = IdempotentSumTable(spark, minute_counts_table)
    # Counts only increase, so the row with the highest count is the latest.
    bursts_table = UpsertTable(
        spark,
        outputs.path("bursts"),
        f"host string, window_start timestamp, {_COUNT_FIELDS}",
        partial(latest, keys=["host", "window_start"], order=["n_lines"]),
        layout={"day": utc_day("window_start")},
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        sum_table.add(batch_df, _to_line_counts)
        windows_df = checkpoint_df(
            _explode_sliding_windows(batch_df.select("host", "minute").distinct())
            .drop("minute")
            .distinct()
        )
        window_bounds = array(
            "window_start",
            shift_timestamp("window_start", (BURST_MINUTES - 1) * MINUTE),
        )
        candidate_counts_df = _explode_sliding_windows(
            minute_counts_table.read(
                near=windows_df.select(explode(window_bounds).alias("minute"))
            )
        )
        affected_counts_df = candidate_counts_df.join(
            broadcast_if_small(windows_df), ["host", "window_start"], "left_semi"
        )
        bursts_table.merge(
            _sum_counts(affected_counts_df, "window_start").filter(
                col("n_lines") >= min_lines
            )
        )

    host_logs_df = runner.read("log_lines").filter("host IS NOT NULL").drop("line")
    runner.run_batches(
        host_logs_df.withColumn("minute", time_bucket_start("ts", MINUTE)),
        process_batch,
    )
    return bursts_table.read()


def stream_failure_logs(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    every: str | None = None,
    seconds: int = LOOK_BACK_SECONDS,
) -> DataFrame:
    """Join each failed command to its model's log line count and last log line in the preceding ``seconds``.

    Both streams are persisted in hourly partitions. Each micro-batch recomputes only its own failures and those
    its log lines may affect, so either side can arrive first. Results are upserted into ``matches``.
    """
    outputs = OutputWriter(spark, out_dir, "stream_failure_logs")
    runner = StreamRunner(spark, source, outputs, every)
    event_fields = "seq bigint, ts timestamp, hour bigint, model string"
    failure_store = EventStore(
        spark,
        outputs.path("failures"),
        f"{event_fields}, command string",
        ["hour"],
        sort_by="model",
    )
    log_store = EventStore(
        spark,
        outputs.path("lines"),
        f"{event_fields}, message string",
        ["hour"],
        sort_by="model",
    )
    # A failure's line count only increases, so the row with the highest count is the latest.
    matches_table = UpsertTable(
        spark,
        outputs.path("matches"),
        _MATCHES_SCHEMA,
        partial(latest, keys=["seq"], order=["n_lines"]),
        layout={"day": utc_day("ts")},
    )
    event_bucket = time_bucket_start("ts", seconds)

    def get_time_buckets(events_df: DataFrame, offset_seconds: int) -> DataFrame:
        """Return each model's time buckets that contain an event, plus those buckets shifted by ``offset_seconds``."""
        bucket_starts = array(
            event_bucket, shift_timestamp(event_bucket, offset_seconds)
        )
        return events_df.select(
            "model", explode(bucket_starts).alias("slot")
        ).distinct()

    def read_bucket_events(store: EventStore, buckets_df: DataFrame) -> DataFrame:
        hours = explode(
            sequence(
                time_bucket_index("slot", HOUR),
                time_bucket_index(shift_timestamp("slot", seconds - 1), HOUR),
            )
        )
        stored_df = store.near(
            buckets_df.withColumn("hour", hours), "model"
        ).withColumn("slot", event_bucket)
        return join_skewed(
            stored_df, broadcast_if_small(buckets_df), ["model", "slot"]
        ).drop("slot", "hour")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        *_, affected_buckets_df = run_concurrently(
            spark,
            lambda: failure_store.append(batch_df.filter("is_failure")),
            lambda: log_store.append(batch_df.filter("NOT is_failure")),
            lambda: checkpoint_df(get_time_buckets(batch_df, seconds)),
        )
        affected_failures_df = checkpoint_df(
            read_bucket_events(failure_store, affected_buckets_df)
        )
        spans_df = affected_failures_df.withColumns(
            {"span_start": shift_timestamp("ts", -seconds), "span_end": col("ts")}
        )
        candidate_logs_df = checkpoint_df(
            read_bucket_events(
                log_store, get_time_buckets(affected_failures_df, -seconds)
            )
        )
        totals_df = aggregate_span_events(
            spans_df,
            candidate_logs_df,
            ChunkedOrdering.by_time("model").sized_on(candidate_logs_df),
        )
        last_line_exprs = (
            "last_event.seq AS last_line_seq",
            "last_event.message AS last_message",
        )
        matches_table.merge(
            totals_df.filter("n_events > 0").selectExpr(
                *affected_failures_df.columns, "n_events AS n_lines", *last_line_exprs
            )
        )

    failures_df = filter_failed_results(runner.read("action_results"))
    model_logs_df = parse_model_log_records(runner.read("log_lines"))
    combined_df = failures_df.selectExpr(
        "seq", "ts", "model", "command", "true AS is_failure"
    ).unionByName(
        model_logs_df.selectExpr(
            "seq", "ts", "model", "message", "false AS is_failure"
        ),
        allowMissingColumns=True,
    )
    runner.run_batches(
        combined_df.withColumn("hour", time_bucket_index("ts", HOUR)), process_batch
    )
    return matches_table.read().drop("ts")


def stream_error_rates(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute the log error rate per model and five-minute window, storing the counts in ``error_rates``.

    Each micro-batch adds only its own counts, so a line updates its window no matter how late it arrives.
    """
    outputs = OutputWriter(spark, out_dir, "stream_error_rates")
    runner = StreamRunner(spark, source, outputs, every)
    sum_exprs = [F.sum(name).alias(name) for name in ("n_lines", "trouble_lines")]
    rates_table = UpsertTable(
        spark,
        outputs.path("error_rates"),
        "model string, window_start timestamp, n_lines bigint, trouble_lines bigint",
        lambda counts: counts.groupBy("model", "window_start").agg(*sum_exprs),
        layout={"day": utc_day("window_start")},
    )
    sum_table = IdempotentSumTable(spark, rates_table)
    line_counts_df = parse_model_log_records(runner.read("log_lines")).select(
        "seq",
        "ts",
        "model",
        time_bucket_start("ts", 5 * MINUTE).alias("window_start"),
        lit(1).cast("bigint").alias("n_lines"),
        is_error_message("message").cast("bigint").alias("trouble_lines"),
    )
    runner.run_batches(
        line_counts_df,
        lambda batch_df, _: sum_table.add(
            batch_df, lambda new_lines: new_lines.distinct()
        ),
    )
    return rates_table.read().withColumn(
        "trouble_share", expr("trouble_lines / n_lines")
    )
