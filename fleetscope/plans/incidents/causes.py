"""Root cause ranking for failed deployments.

Every source is first aggregated into *signals*: ``(model, suspect_kind, suspect, sign, events, first_seen)``.
``suspect`` is the candidate cause: an app, a machine, a workstation command, a metric or the request itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    row_number,
    split,
    when,
)

from fleetscope.operators.events import deduplicate_events
from fleetscope.plans.incidents.context import find_error_onsets
from fleetscope.plans.topology.conformance import detect_drift, find_resource_shortfalls
from fleetscope.plans.topology.overlays import apply_overlays, vetted_requests
from fleetscope.sinks.outputs import OutputWriter, run_concurrently
from fleetscope.sources.actions import filter_failed_results
from fleetscope.sources.bundles import app_links
from fleetscope.sources.logs import is_error_message, parse_model_log_records
from fleetscope.sources.metrics import USAGE_METRICS, filter_finite_samples
from fleetscope.sources.status import (
    explode_apps,
    get_current_status,
    explode_machines,
    explode_units,
)
from fleetscope.sources.tables import Source, read_table, read_tables
from fleetscope.storage import checkpoint_df

SATURATED_PERCENT = 90
_NAME_SEPARATOR_PATTERN = r"[^\p{L}\p{N}_-]+"

# Base weight of each signal as evidence of a cause, before scaling by its fleet-wide lift.
SIGNAL_WEIGHTS = {
    "refused": 4.0,
    "in_error": 3.0,
    "machine_not_started": 2.5,
    "app_missing": 2.5,
    "undersized": 1.5,
    "fell_into_error": 1.5,
    "not_active": 1.0,
    "command_failed": 1.0,
    "saturated": 1.0,
    "target_down": 0.75,
    "log_errors": 0.5,
}
# Fractional score bonuses for each unhealthy related app and for having the model's earliest signal.
_NEIGHBOUR_BONUS = 0.25
_EARLIEST_SIGNAL_BONUS = 0.5


def _aggregate_signals(
    df: DataFrame,
    suspect_kind_expr: str,
    suspect_expr: str,
    signal_expr: str,
    timed: bool = True,
) -> DataFrame:
    """Aggregate rows into signal counts. The ``*_expr`` arguments are SQL expressions evaluated against ``df``."""
    group_exprs = (
        f"{suspect_kind_expr} AS suspect_kind",
        f"{suspect_expr} AS suspect",
        f"{signal_expr} AS sign",
    )
    return df.groupBy("model", *map(expr, group_exprs)).agg(
        count("*").alias("events"),
        F.min("ts" if timed else lit(None).cast("timestamp")).alias("first_seen"),
    )


def _get_state_signals(
    requests: DataFrame, topologies: DataFrame, status: DataFrame
) -> list[DataFrame]:
    """Extract signals from the requests, the current status and its drift from the planned topology."""
    rejected_requests = requests.join(topologies, "model", "left").filter(
        "refusal IS NOT NULL OR apps IS NULL"
    )
    inactive_units = explode_units(status).filter(
        "workload_status IS DISTINCT FROM 'active'"
    )
    unstarted_machines = explode_machines(status).filter(
        "agent_status IS DISTINCT FROM 'started'"
    )
    return [
        _aggregate_signals(
            rejected_requests,
            "'request'",
            "nvl(refusal, 'bad_bundle')",
            "'refused'",
            timed=False,
        ),
        _aggregate_signals(
            inactive_units,
            "'app'",
            "app",
            "IF(workload_status = 'error', 'in_error', 'not_active')",
            timed=False,
        ),
        _aggregate_signals(
            unstarted_machines,
            "'machine'",
            "machine",
            "'machine_not_started'",
            timed=False,
        ),
        _aggregate_signals(
            detect_drift(topologies, status).filter("drift = 'missing'"),
            "'app'",
            "app",
            "'app_missing'",
            timed=False,
        ),
        _aggregate_signals(
            find_resource_shortfalls(topologies, status),
            "'app'",
            "app",
            "'undersized'",
            timed=False,
        ),
    ]


def _get_event_signals(
    spark: SparkSession, source: Source, status: DataFrame
) -> list[DataFrame]:
    """Extract signals from the status history, command results, logs and metrics."""
    status_docs, results, log_lines, samples = read_tables(
        spark, source, "status_docs", "action_results", "log_lines", "metric_samples"
    )
    failures = deduplicate_events(
        filter_failed_results(results), "ts", "model", "unit", "command"
    )
    error_logs = parse_model_log_records(log_lines).filter(is_error_message("message"))
    app_error_logs = (
        deduplicate_events(error_logs, "ts", "model", "message")
        .withColumn(
            "app", explode(array_distinct(split("message", _NAME_SEPARATOR_PATTERN)))
        )
        .join(explode_apps(status).select("model", "app"), ["model", "app"])
    )
    is_saturated = col("metric").isin(*USAGE_METRICS) & (
        col("reading") > SATURATED_PERCENT
    )
    unhealthy_samples = deduplicate_events(
        filter_finite_samples(samples).filter(
            is_saturated | expr("metric = 'up' AND reading = 0")
        ),
        "ts",
        "model",
        "metric",
    )
    return [
        _aggregate_signals(
            find_error_onsets(status_docs), "'app'", "app", "'fell_into_error'"
        ),
        _aggregate_signals(
            failures,
            "IF(unit IS NULL, 'command', 'app')",
            "nvl(substring_index(unit, '/', 1), command)",
            "'command_failed'",
        ),
        _aggregate_signals(app_error_logs, "'app'", "app", "'log_errors'"),
        _aggregate_signals(
            unhealthy_samples,
            "'metric'",
            "metric",
            "IF(metric = 'up', 'target_down', 'saturated')",
        ),
    ]


def compute_signal_lifts(signals: DataFrame, deployments: DataFrame) -> DataFrame:
    """Return ``(sign, lift)``: the ratio of each signal's Laplace-smoothed rate in failed vs. successful deployments."""
    labelled_deployments = deployments.filter("failed IS NOT NULL").select(
        "model", "failed"
    )

    def smoothed_rate(outcome: Column) -> Column:
        return (count_if(outcome) + 1) / (
            F.max(labelled_deployments.agg(count_if(outcome)).scalar()) + 2
        )

    labelled_signals = (
        signals.select("model", "sign").distinct().join(labelled_deployments, "model")
    )
    return labelled_signals.groupBy("sign").agg(
        (smoothed_rate(col("failed")) / smoothed_rate(~col("failed"))).alias("lift")
    )


def rank_root_causes(
    signals: DataFrame, lifts: DataFrame, topologies: DataFrame
) -> DataFrame:
    """Rank each model's candidate causes by descending ``score``, normalised to sum to 1 per model."""
    weight = map_from_arrays(
        lit(list(SIGNAL_WEIGHTS)), lit(list(SIGNAL_WEIGHTS.values()))
    )[col("sign")]
    candidates = (
        signals.join(lifts, "sign")
        .groupBy("model", "suspect_kind", "suspect")
        .agg(
            F.sum(weight * expr("lift * (1 + log10(events))")).alias("strength"),
            F.min("first_seen").alias("first_seen"),
            expr(
                "array_join(sort_array(collect_list(sign || '=' || events)), ',') AS evidence"
            ),
        )
    )
    links = topologies.select(
        "model", explode(array_distinct(app_links())).alias("link")
    )
    unhealthy_apps = signals.filter("sign IN ('in_error', 'not_active')").selectExpr(
        "model", "suspect AS neighbour"
    )
    unhealthy_neighbour_counts = (
        links.selectExpr(
            "model",
            "'app' AS suspect_kind",
            "link[0] AS suspect",
            "link[1] AS neighbour",
        )
        .filter("suspect != neighbour")
        .join(unhealthy_apps, ["model", "neighbour"], "left_semi")
        .groupBy("model", "suspect_kind", "suspect")
        .agg(count("*").alias("ailing_neighbours"))
    )
    # Window partitions are bounded by a model's apps, machines, commands and metrics, regardless of event volume.
    model_window = Window.partitionBy("model")
    is_earliest = col("first_seen") == F.min("first_seen").over(model_window)
    bonus = when(is_earliest, _EARLIEST_SIGNAL_BONUS).otherwise(
        0
    ) + _NEIGHBOUR_BONUS * expr("nvl(ailing_neighbours, 0)")
    return (
        candidates.join(
            unhealthy_neighbour_counts, ["model", "suspect_kind", "suspect"], "left"
        )
        .withColumn("strength", col("strength") * (1 + bonus))
        .withColumn(
            "score", F.round(col("strength") / F.sum("strength").over(model_window), 6)
        )
        .withColumn(
            "cause_rank",
            row_number().over(
                model_window.orderBy(desc("score"), "suspect_kind", "suspect")
            ),
        )
        .select(
            "model",
            "cause_rank",
            "suspect_kind",
            "suspect",
            "score",
            "first_seen",
            "evidence",
        )
    )


def incident_cause_ranking(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Rank the candidate causes of every deployment marked as failed, most likely first, with their evidence.

    A signal is scored by its weight, event count and fleet-wide lift (failed vs. successful
    deployments), so noise common to all deployments contributes little. The candidate with the earliest
    signal and apps with unhealthy neighbours get a bonus. A deployment with no signals gets one row
    of kind 'unknown'. Writes ``causes`` and ``sign_lifts``.
    """
    deployments, recipes, bundle_docs = read_tables(
        spark, source, "deployments", "recipes", "bundle_docs"
    )
    requests = checkpoint_df(vetted_requests(deployments, recipes))
    topologies, status = run_concurrently(
        spark,
        lambda: checkpoint_df(apply_overlays(requests, bundle_docs)),
        lambda: checkpoint_df(
            get_current_status(read_table(spark, source, "status_docs"))
        ),
    )
    signal_dfs = [
        *_get_state_signals(requests, topologies, status),
        *_get_event_signals(spark, source, status),
    ]
    signals = checkpoint_df(reduce(DataFrame.unionByName, signal_dfs))
    writer = OutputWriter(spark, out_dir, "incident_cause_ranking")
    lifts = writer.table("sign_lifts", compute_signal_lifts(signals, deployments))

    failed_models = deployments.filter("failed").select("model")
    ranked_causes = rank_root_causes(
        signals.join(failed_models, "model"),
        lifts,
        topologies.join(failed_models, "model"),
    )
    unknown_cause_defaults = {
        "cause_rank": 1,
        "suspect_kind": "unknown",
        "suspect": "",
        "score": 1.0,
        "evidence": "",
    }
    return writer.table(
        "causes",
        failed_models.join(ranked_causes, "model", "left").fillna(
            unknown_cause_defaults
        ),
    )
