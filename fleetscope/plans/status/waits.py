"""How long deployments took to come up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, map_keys, posexplode

from fleetscope.functions.times import whole_seconds_between
from fleetscope.operators.events import latest
from fleetscope.operators.joins import join_skewed
from fleetscope.operators.quantiles import nearest_rank, values_at_ranks
from fleetscope.operators.waits import compute_sequential_wait
from fleetscope.sources.catalog import required_apps
from fleetscope.sources.status import (
    apps_with_lead_unit_state,
    parse_machine_history,
    machines_in_state,
    get_poll_ordering,
    parse_workload_history,
)
from fleetscope.sources.tables import Source, read_table, read_tables
from fleetscope.storage import checkpoint_df


def time_to_ready(spark: SparkSession, source: Source) -> DataFrame:
    """When an installer that waits for unit 0 of each required app in turn would have passed each one.

    An app that was active only before its turn does not pass, and holds up all later ones.
    """
    status_docs, deployments, recipes = read_tables(
        spark, source, "status_docs", "deployments", "recipes"
    )
    awaited = required_apps(deployments, recipes).select(
        "model", "created_at", posexplode("required_apps").alias("pos", "app")
    )
    active = parse_workload_history(status_docs).select(
        "model", "ts", explode(apps_with_lead_unit_state("active")).alias("app")
    )
    passed = compute_sequential_wait(
        active.join(awaited, ["model", "app"]), get_poll_ordering(status_docs)
    )
    return awaited.join(passed, ["model", "pos"], "left").select(
        "model",
        "pos",
        "app",
        "passed_at",
        whole_seconds_between("created_at", "passed_at").alias("seconds_after_start"),
    )


def machine_start_wait(spark: SparkSession, source: Source) -> DataFrame:
    """When each current machine first started, and when a wait for all of them in turn would have passed it."""
    history = parse_machine_history(read_table(spark, source, "status_docs"))
    polls = checkpoint_df(
        history.select(
            "seq",
            "ts",
            "model",
            map_keys("machines").alias("listed"),
            machines_in_state("started").alias("started"),
        )
    )
    awaited = latest(polls.drop("started"), ["model"]).select(
        "model", posexplode("listed").alias("pos", "machine")
    )
    started = polls.select("model", "ts", explode("started").alias("machine"))
    passed = compute_sequential_wait(
        started.join(awaited, ["model", "machine"]), get_poll_ordering(polls)
    )
    return awaited.join(passed, ["model", "pos"], "left").selectExpr(
        "model", "machine", "pos", "first_seen AS first_started", "passed_at"
    )


def ready_time_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Per recipe and cloud, how many deployments ever became ready, and exact percentiles of how long that took.

    A deployment is ready at the first poll in which unit 0 of every required app is active at once.
    """
    status_docs, deployments, recipes = read_tables(
        spark, source, "status_docs", "deployments", "recipes"
    )
    history = parse_workload_history(status_docs).withColumn(
        "active", apps_with_lead_unit_state("active")
    )
    states = history.groupBy("model", "active").agg(F.min("ts").alias("ts"))
    awaited = required_apps(deployments, recipes).fillna("", "cloud")
    ready = (
        join_skewed(states, awaited, ["model"])
        .filter("size(array_except(required_apps, active)) = 0")
        .groupBy("model")
        .agg(F.min(whole_seconds_between("created_at", "ts")).alias("seconds"))
    )
    waits = checkpoint_df(
        awaited.join(ready, "model", "left").select("recipe", "cloud", "seconds")
    )
    keys = ["recipe", "cloud"]
    counts = waits.groupBy(*keys).agg(
        count("*").alias("n_deployments"), count("seconds").alias("n_ready")
    )
    ranks = {f"p{percent}_seconds": nearest_rank(percent) for percent in (50, 90, 99)}
    return counts.join(values_at_ranks(waits, keys, "seconds", ranks), keys, "left")
