"""Jobs that analyse the results of commands run on units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from fleetscope.functions.columns import materialize_column
from fleetscope.functions.text import WHITESPACE, find_first_matching_line
from fleetscope.operators.events import deduplicate_events
from fleetscope.operators.joins import join_skewed
from fleetscope.operators.waits import compute_retry_outcome
from fleetscope.sources.actions import INSTALL_COMMANDS, get_latest_outputs
from fleetscope.sources.catalog import build_model_profiles
from fleetscope.sources.status import extract_app_name
from fleetscope.sources.tables import Source, read_table, read_tables
from fleetscope.storage import checkpoint_df

_NAMESERVER_PATTERN = r"\Anameserver[ \t]+([^ \t\r\n]*)"

_INIT, _WAIT = INSTALL_COMMANDS
# The installer's maximum retries per stage, for normal installs and forced reinstalls.
RETRY_LIMITS = {_INIT: 5, _WAIT: 10}
FORCED_RETRY_LIMITS = {_INIT: 30, _WAIT: 120}


def unit_leaders(spark: SparkSession, source: Source) -> DataFrame:
    """List each app's units whose latest ``is-leader`` output is 'True'. Zero or multiple leaders indicate a fault."""
    latest_outputs = get_latest_outputs(
        read_table(spark, source, "action_results"), "is-leader"
    )
    leader = when(btrim("stdout", lit(WHITESPACE)) == "True", col("unit"))
    return latest_outputs.groupBy("model", extract_app_name("unit").alias("app")).agg(
        count("*").cast("int").alias("asked"),
        count(leader).cast("int").alias("leader_count"),
        array_join(sort_array(collect_list(leader)), ",").alias("leaders"),
    )


def first_nameserver(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the first nameserver and its line number from each unit's latest resolver configuration."""
    return (
        get_latest_outputs(
            read_table(spark, source, "action_results"), "resolver-config"
        )
        .withColumn(
            "found",
            materialize_column(find_first_matching_line("stdout", _NAMESERVER_PATTERN)),
        )
        .filter("found IS NOT NULL")
        .selectExpr("model", "unit", "found.capture AS nameserver", "found.line_no")
    )


def _get_install_attempts(action_results: DataFrame) -> DataFrame:
    installs = action_results.filter(
        col("command").isin(*INSTALL_COMMANDS) & isnotnull("session_id")
    )
    return deduplicate_events(
        installs,
        "ts",
        "model",
        "session_id",
        "command",
        expr("exit_code <=> 0 AS succeeded"),
    )


def package_install_outcome(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each session's package manager install as 'succeeded', 'exhausted' (out of retries) or 'pending'.

    The install sets up the server, then waits for its pod; the second stage counts only once the
    first has succeeded. Deployments that requested a forced reinstall have higher retry limits.
    """
    results, deployments, recipes = read_tables(
        spark, source, "action_results", "deployments", "recipes"
    )
    reinstall_flags = build_model_profiles(
        deployments.select("model", "recipe", "addons", "answers"), recipes
    ).selectExpr("model", "answers['FORCE_REINSTALL'] = 'true' AS forced")
    limit_exprs = [
        when(
            col("command") == command,
            when(col("forced"), FORCED_RETRY_LIMITS[command]).otherwise(default_limit),
        )
        for command, default_limit in RETRY_LIMITS.items()
    ]
    attempts = join_skewed(
        _get_install_attempts(results), reinstall_flags, ["model"], "left"
    )
    attempts = attempts.withColumn("retries", coalesce(*limit_exprs))
    stage_outcomes = compute_retry_outcome(
        attempts, ["model", "session_id", "command"], max(FORCED_RETRY_LIMITS.values())
    )
    outcome_struct = struct("outcome", "attempts", "decided_at")
    sessions = stage_outcomes.groupBy("model", "session_id").agg(
        F.max(when(col("command") == _INIT, outcome_struct)).alias("init"),
        F.max(when(col("command") == _WAIT, outcome_struct)).alias("wait"),
    )
    return sessions.withColumn(
        "set_up", expr("init.outcome <=> 'succeeded'")
    ).selectExpr(
        "model",
        "session_id",
        f"IF(set_up, '{_WAIT}', '{_INIT}') AS stage",
        "nvl(IF(set_up, wait.outcome, init.outcome), 'pending') AS outcome",
        "nvl(init.attempts, 0) AS init_attempts",
        "IF(set_up, nvl(wait.attempts, 0), 0) AS wait_attempts",
        "IF(set_up, wait.decided_at, init.decided_at) AS decided_at",
    )


def retry_budget(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the distribution of retries needed per install stage, for tuning retry limits.

    For each command and ``retries`` value, returns the number of ``sessions`` that first succeeded after
    exactly that many retries and the cumulative share of all sessions that would succeed within that limit.
    """
    stage_keys = ["model", "session_id", "command"]
    attempts = checkpoint_df(
        _get_install_attempts(read_table(spark, source, "action_results"))
    )
    first_successes = attempts.groupBy(*stage_keys).agg(
        expr("min(struct(ts, seq)) FILTER (WHERE succeeded) AS success")
    )
    retry_histogram = (
        join_skewed(attempts, first_successes, stage_keys)
        .groupBy(*stage_keys)
        .agg(expr("sum(int(struct(ts, seq) < success)) AS retries"))
        .groupBy("command", "retries")
        .agg(count("*").alias("sessions"))
    )
    command_window = Window.partitionBy("command")
    cumulative_sessions = F.sum("sessions").over(
        command_window.orderBy(asc_nulls_last("retries"))
    )
    return retry_histogram.withColumn(
        "success_share", cumulative_sessions / F.sum("sessions").over(command_window)
    ).dropna()
