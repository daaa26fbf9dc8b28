"""Enrich failures with the surrounding log activity and unit status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)

from fleetscope.functions.times import shift_timestamp, time_bucket_index
from fleetscope.operators.events import deduplicate_events
from fleetscope.operators.joins import broadcast_if_small
from fleetscope.operators.ordered import ChunkedOrdering, as_of_join, with_previous
from fleetscope.operators.spans import aggregate_span_events
from fleetscope.sources.actions import filter_failed_results
from fleetscope.sources.logs import parse_model_log_records
from fleetscope.sources.status import (
    extract_app_name,
    failing_apps,
    parse_readable_docs,
    get_poll_ordering,
    filter_readable_docs,
    explode_units,
    parse_workload_history,
)
from fleetscope.sources.tables import Source, read_tables
from fleetscope.storage import checkpoint_df

CONTEXT_SECONDS = 300
_NUM_SALT_BUCKETS = 32


def find_error_onsets(status_docs: DataFrame) -> DataFrame:
    """Return ``(seq, app, model, ts)`` for each poll where an app goes from no units in error to at least one."""
    polls = deduplicate_events(
        parse_workload_history(status_docs),
        "ts",
        "model",
        failing_apps().alias("failing"),
    )
    return with_previous(polls, get_poll_ordering(status_docs), ["failing"]).selectExpr(
        "seq",
        "explode(array_except(failing, nvl(previous.failing, array()))) AS app",
        "model",
        "ts",
    )


def incident_log_context(
    spark: SparkSession, source: Source, seconds: int = CONTEXT_SECONDS
) -> DataFrame:
    """Summarise the model's log activity within ``seconds`` before and after each app error onset.

    Returns the line counts before and after, the number that mention the app, and the last message before.
    """
    status_docs, log_lines = read_tables(spark, source, "status_docs", "log_lines")
    incidents = checkpoint_df(find_error_onsets(status_docs))

    # Each line is counted once for its model (null topic) and once for each incident app it mentions.
    time_bucket = time_bucket_index("ts", seconds)
    apps_by_bucket = (
        incidents.withColumn(
            "slot", explode(sequence(time_bucket - 1, time_bucket + 1))
        )
        .groupBy("model", "slot")
        .agg(collect_set("app").alias("apps"))
    )
    logs = parse_model_log_records(log_lines).select(
        "seq", "ts", "model", "message", time_bucket.alias("slot")
    )
    candidate_logs = logs.join(
        broadcast_if_small(apps_by_bucket.drop("apps")), ["model", "slot"], "left_semi"
    )
    # Matching lines against many apps is expensive, so salt skewed buckets first. Hashing seq co-locates duplicates.
    salted_keys = ["model", "slot", "salt"]
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted_logs = (
        candidate_logs.withColumn("salt", pmod(F.hash("seq"), _NUM_SALT_BUCKETS))
        .repartition(num_partitions, *salted_keys)
        .distinct()
    )
    salted_apps = apps_by_bucket.withColumn(
        "salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    )
    topics = expr(
        "explode(array_append(filter(apps, app -> contains(message, app)), NULL)) AS topic"
    )
    topic_logs = checkpoint_df(
        salted_logs.join(salted_apps, salted_keys).select(
            "seq", "ts", "model", "message", topics
        )
    )

    def build_span(name: str, topic: Column, start: Column, end: Column) -> Column:
        return struct(lit(name), topic, start, end).cast(
            "struct<a: string, b: string, c: timestamp, d: timestamp>"
        )

    window_start = shift_timestamp("ts", -seconds)
    onset_ts = col("ts")
    window_end = shift_timestamp("ts", seconds)
    spans = array(
        build_span("before", lit(None), window_start, onset_ts),
        build_span("after", lit(None), shift_timestamp("ts", micros=1), window_end),
        build_span("mentions", col("app"), window_start, window_end),
    )
    incident_spans = incidents.select(
        "*", inline(spans).alias("part", "topic", "span_start", "span_end")
    )
    return (
        aggregate_span_events(
            incident_spans,
            topic_logs,
            ChunkedOrdering.by_time("model", "topic").sized_on(topic_logs),
        )
        .groupBy(*incidents.columns)
        .agg(
            expr("max(n_events) FILTER (WHERE part = 'before') AS lines_before"),
            expr("max(n_events) FILTER (WHERE part = 'after') AS lines_after"),
            expr("max(n_events) FILTER (WHERE part = 'mentions') AS app_mentions"),
            expr(
                "max(last_event.message) FILTER (WHERE part = 'before') AS last_message"
            ),
        )
    )


def failed_action_context(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each failed unit command with the unit's state from the latest readable status document at that time.

    The as-of join carries sequence numbers instead of payloads, and only the matched documents are parsed.
    """
    status_docs, results = read_tables(spark, source, "status_docs", "action_results")
    failures = deduplicate_events(
        filter_failed_results(results).filter("unit IS NOT NULL"),
        "ts",
        "model",
        "unit",
        "command",
    )
    polls = checkpoint_df(
        deduplicate_events(filter_readable_docs(status_docs), "ts", "model")
    )
    ordering = ChunkedOrdering.by_time("model").sized_on(
        polls.unionByName(failures, allowMissingColumns=True)
    )
    failures_with_poll = checkpoint_df(
        as_of_join(failures, polls, ordering, "poll").withColumns(
            {
                "status_seq": col("poll.seq"),
                "status_ts": col("poll.ts"),
                "app": extract_app_name("unit"),
            }
        )
    )
    matched_seqs = broadcast_if_small(
        failures_with_poll.selectExpr("status_seq AS seq").distinct()
    )
    unit_states = explode_units(
        parse_readable_docs(
            status_docs.join(matched_seqs, "seq", "left_semi").distinct()
        )
    )
    state_cols = ["workload_status", "agent_status", "machine"]
    return failures_with_poll.join(
        unit_states.selectExpr("seq AS status_seq", "app", "unit", *state_cols),
        ["status_seq", "app", "unit"],
        "left",
    ).select("seq", "model", "unit", "command", "status_ts", *state_cols)
