"""Installer state: string values stored under keys such as ``deploy.RECIPE.KEY`` and ``deploy.RECIPE.STEP.KEY``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lag,
    lead,
    left,
    length,
    lit,
    regexp_extract,
    when,
)

from fleetscope.functions.text import null_if_empty
from fleetscope.functions.times import whole_seconds_between
from fleetscope.operators.events import latest, deduplicate_events
from fleetscope.operators.ordered import ChunkedOrdering, as_of_join
from fleetscope.sinks.increments import iter_pending_increments
from fleetscope.sinks.merged_table import UpsertTable
from fleetscope.sinks.outputs import OutputWriter
from fleetscope.sources.tables import Source, read_table, read_tables

_STATE_KEY_COLUMNS = ("model", "state_key")
_STEP_PATTERN = r"[0-9]{2}_[^.]*"
_KEY_PARTS_PATTERN = rf"(?s)\Adeploy\.([^.]+)\.(?=.)(?:({_STEP_PATTERN})\.)?(.*)\z"
_STEP_RESULT_PATTERN = rf"(?s)\Adeploy\.(.*)\.({_STEP_PATTERN})\.after-deploy\.result\z"
_RESULT_SUFFIX = ".result"
_STATE_SCHEMA = """
    model string, state_key string, recipe string, step string, short_key string,
    state_value string, ts timestamp, seq bigint"""


def _select_writes(kv_log: DataFrame) -> DataFrame:
    return kv_log.filter("op = 'set' AND state_key IS NOT NULL").select(
        *_STATE_KEY_COLUMNS, "state_value", "ts", "seq"
    )


def _build_current_state(writes: DataFrame) -> DataFrame:
    """Return the latest write per key with the parsed key components, which are null for malformed keys."""
    recipe, step, short_key = (
        regexp_extract("state_key", _KEY_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return latest(
        writes.select(*_STATE_KEY_COLUMNS, "state_value", "ts", "seq"),
        _STATE_KEY_COLUMNS,
    ).withColumns(
        {
            "recipe": null_if_empty(recipe),
            "step": null_if_empty(step),
            "short_key": when(recipe != "", short_key),
        }
    )


def get_latest_writes(kv_log: DataFrame) -> DataFrame:
    """Return each key's latest write directly from the log, even if its value is null."""
    return _build_current_state(_select_writes(kv_log))


def state_store_upsert(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    increment_count: int = 3,
) -> DataFrame:
    """Incrementally upsert the log into the ``state`` table and return the table.

    Files that arrived since the last run are merged in ``increment_count`` commits, each recording
    its progress. A late-arriving write never overwrites a newer value.
    """
    path = OutputWriter(spark, out_dir, "state_store_upsert").path("state")
    state_table = UpsertTable(spark, path, _STATE_SCHEMA, _build_current_state)
    for increment, progress in iter_pending_increments(
        spark, source, "kv_log", state_table, increment_count
    ):
        state_table.merge(_select_writes(increment), **progress)
    return state_table.read()


def kv_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each read to the latest value written at or before its timestamp, or its fallback if there is none."""
    kv_log = read_table(spark, source, "kv_log")
    reads = deduplicate_events(
        kv_log.filter("op = 'get'"), "ts", *_STATE_KEY_COLUMNS, "fallback"
    )
    writes = _select_writes(kv_log).distinct()
    return as_of_join(
        reads,
        writes,
        ChunkedOrdering.by_time(*_STATE_KEY_COLUMNS).sized_on(kv_log),
        "write",
    ).selectExpr(
        "seq",
        *_STATE_KEY_COLUMNS,
        "IF(write IS NULL, fallback, write.state_value) AS read_value",
        "write.seq AS write_seq",
    )


def step_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count deployments that finished or stopped at each installer step, with step durations, per recipe.

    A step is finished when its result is first written; reruns are ignored.
    """
    kv_log, deployments = read_tables(spark, source, "kv_log", "deployments")
    completions = (
        _select_writes(kv_log)
        .filter(col("state_key").rlike(_STEP_RESULT_PATTERN))
        .groupBy(*_STATE_KEY_COLUMNS)
        .agg(F.min("ts").alias("finished_at"))
        .withColumn("recipe", regexp_extract("state_key", _STEP_RESULT_PATTERN, 1))
        .withColumn("step", regexp_extract("state_key", _STEP_RESULT_PATTERN, 2))
        .join(deployments.select("model", "recipe", "created_at"), ["model", "recipe"])
    )
    step_window = Window.partitionBy("model", "recipe").orderBy("step")
    started_at = coalesce(lag("finished_at").over(step_window), "created_at")
    steps = completions.withColumns(
        {
            "seconds": greatest(
                whole_seconds_between(started_at, "finished_at"), lit(0)
            ),
            "is_last": lead("step").over(step_window).isNull(),
        }
    )
    return (
        steps.groupBy("recipe", "step")
        .agg(
            count("*").alias("finished"),
            count_if("is_last").alias("stopped_here"),
            avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
        .join(deployments.groupBy("recipe").count(), "recipe")
        .withColumn("finish_rate", col("finished") / col("count"))
        .select(
            "recipe",
            "step",
            "finished",
            "stopped_here",
            "finish_rate",
            "mean_seconds",
            "max_seconds",
        )
    )


def step_results(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest result, as shown to the owner, and the run count for each phase of each installer step."""
    results = _select_writes(read_table(spark, source, "kv_log")).filter(
        col("state_key").endswith(_RESULT_SUFFIX)
    )
    run_counts = results.groupBy(*_STATE_KEY_COLUMNS).agg(
        count_distinct("seq").alias("runs")
    )
    return (
        _build_current_state(results)
        .filter(isnotnull("step") & col("short_key").endswith(_RESULT_SUFFIX))
        .join(run_counts, list(_STATE_KEY_COLUMNS))
        .withColumn(
            "phase", left("short_key", length("short_key") - len(_RESULT_SUFFIX))
        )
        .selectExpr(
            "model",
            "recipe",
            "step",
            "phase",
            "state_value AS result",
            "ts AS reported_at",
            "runs",
        )
    )
