"""Data quality checks for event feeds: duplicates, late events and missing telemetry."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, isnull, lit, shiftright

from fleetscope.functions.times import HOUR, seconds_between, utc_day
from fleetscope.operators.ordered import ChunkedOrdering, with_running_aggregates
from fleetscope.sources.logs import parse_model_log_records
from fleetscope.sources.status import filter_readable_docs
from fleetscope.sources.tables import Source, read_table, read_tables

FEEDS = ("status_docs", "log_lines", "metric_samples")
LATE_THRESHOLD_SECONDS = 120
# Each chunk spans 2**22 sequence numbers, which caps it at about four million events.
_CHUNK_BITS = 22


def feed_quality_audit(
    spark: SparkSession,
    source: Source,
    feeds: Sequence[str] = FEEDS,
    late_seconds: int = LATE_THRESHOLD_SECONDS,
) -> DataFrame:
    """Report duplicate deliveries and late events per feed and day, to help choose a streaming watermark delay.

    An event's lag is how far its timestamp trails the maximum event time seen when it arrived.
    """
    deliveries = reduce(
        DataFrame.unionByName,
        (
            read_table(spark, source, feed).select(lit(feed).alias("feed"), "seq", "ts")
            for feed in feeds
        ),
    )
    events = deliveries.groupBy("feed", "seq", "ts").count()
    arrival_ordering = ChunkedOrdering(
        ["feed"], ["seq"], shiftright("seq", _CHUNK_BITS)
    ).sized_on(deliveries)
    lag_seconds = seconds_between("ts", "newest_ts")
    return (
        with_running_aggregates(
            events.withColumn("newest_ts", col("ts")), arrival_ordering, newest_ts=F.max
        )
        .groupBy("feed", utc_day("ts").alias("event_day"))
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_events"),
            count_if(lag_seconds > late_seconds).alias("late_events"),
            floor(F.max(lag_seconds)).alias("max_lag_seconds"),
        )
    )


def telemetry_gaps(
    spark: SparkSession, source: Source, silent_seconds: int = HOUR
) -> DataFrame:
    """Find deployments that respond to status polls but whose 'logs' or 'metrics' feed is missing or stale.

    A feed is stale if its latest event is more than ``silent_seconds`` before the model's last readable poll.
    """
    status_docs, log_lines, samples = read_tables(
        spark, source, "status_docs", "log_lines", "metric_samples"
    )

    def get_last_seen(events: DataFrame, alias: str) -> DataFrame:
        return events.groupBy("model").agg(F.max("ts").alias(alias))

    return (
        get_last_seen(filter_readable_docs(status_docs), "polled_at")
        .join(
            get_last_seen(parse_model_log_records(log_lines), "logs"), "model", "left"
        )
        .join(get_last_seen(samples, "metrics"), "model", "left")
        .unpivot(["model", "polled_at"], ["logs", "metrics"], "feed", "last_heard_at")
        .filter(
            isnull("last_heard_at")
            | (seconds_between("last_heard_at", "polled_at") > silent_seconds)
        )
    )
