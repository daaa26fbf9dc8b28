"""Chronological event timeline for each deployment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, explode, expr, lit

from fleetscope.operators.events import deduplicate_events
from fleetscope.operators.ordered import ChunkedOrdering, with_previous, with_row_number
from fleetscope.sinks.outputs import OutputWriter
from fleetscope.sources.actions import filter_failed_results
from fleetscope.sources.status import (
    failing_apps,
    get_poll_ordering,
    parse_workload_history,
)
from fleetscope.sources.tables import Source, read_tables
from fleetscope.storage import checkpoint_df

# Listed in tie-break order for events with the same timestamp.
EVENT_KINDS = ["created", "step_result", "command_failed", "error_began", "error_ended"]


def find_error_transitions(status_docs: DataFrame) -> DataFrame:
    """Return ``(model, ts, seq, event_kind, app)`` for each app that enters or leaves the error state.

    Consecutive polls are compared. An app is in error if any of its units is.
    """
    polls = deduplicate_events(
        parse_workload_history(status_docs),
        "ts",
        "model",
        failing_apps().alias("failing"),
    )
    stack_args = "'error_began', array_except(failing, before), 'error_ended', array_except(before, failing)"
    return (
        with_previous(polls, get_poll_ordering(status_docs), ["failing"])
        .withColumn("before", expr("nvl(previous.failing, array())"))
        .selectExpr(
            "model", "ts", "seq", f"stack(2, {stack_args}) AS (event_kind, apps)"
        )
        .withColumn("app", explode("apps"))
        .drop("apps")
    )


def deployment_timeline(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Build a numbered event timeline per model: creation, step results, failed commands and app error transitions.

    Writes ``timeline``. A late-arriving event renumbers subsequent events, so each run overwrites the table.
    """
    deployments, kv_log, results, status_docs = read_tables(
        spark, source, "deployments", "kv_log", "action_results", "status_docs"
    )
    step_results = kv_log.filter("op = 'set' AND endswith(state_key, '.result')")
    event_dfs = (
        deployments.selectExpr(
            "model", "created_at", "'created'", "bigint(NULL)", "recipe", "cloud"
        ),
        step_results.selectExpr(
            "model", "ts", "'step_result'", "seq", "state_key", "state_value"
        ).distinct(),
        filter_failed_results(results)
        .selectExpr("model", "ts", "'command_failed'", "seq", "command", "unit")
        .distinct(),
        find_error_transitions(status_docs).selectExpr(
            "model", "ts", "event_kind", "seq", "app", "string(NULL)"
        ),
    )
    columns = ["ts", "event_kind", "seq", "subject", "detail"]
    events = reduce(DataFrame.union, event_dfs).toDF("model", *columns)
    events = checkpoint_df(
        events.withColumn(
            "kind_no", array_position(lit(EVENT_KINDS), col("event_kind"))
        )
    )
    ordering = ChunkedOrdering.by_time(
        "model", order=("ts", "kind_no", "seq", "subject")
    ).sized_on(events)
    timeline = with_row_number(events, ordering, "event_no").select(
        "model", "event_no", *columns
    )
    return OutputWriter(spark, out_dir, "deployment_timeline").table(
        "timeline", timeline
    )
