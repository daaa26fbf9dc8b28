"""Conformance checks comparing each deployment's desired topology with its observed state."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    create_map,
    explode,
    expr,
    lit,
    map_keys,
)

from fleetscope.functions.hardware import parse_capacities
from fleetscope.plans.topology.overlays import read_topologies
from fleetscope.sources.bundles import app_links
from fleetscope.sources.status import (
    get_current_status,
    extract_host_machine,
    explode_machines,
    explode_units,
)
from fleetscope.sources.tables import Source, read_table

# Apps that collect logs and metrics from their related apps.
COLLECTORS = {
    "log_collectors": ("logrelay", "logshipper"),
    "metric_collectors": ("gaugeagent", "probeagent"),
}

_PLANNED_VS_OBSERVED_EXPR = """
    map_zip_with(
        transform_values(apps, (_, app) -> map('units', string(nvl(app.num_units, 0)), 'charm', app.charm)),
        transform_values(nvl(applications, map()), (_, app) ->
            map('units', string(size(nvl(app.units, map()))), 'charm', app.charm)),
        (_, planned, observed) -> named_struct('planned', planned, 'observed', observed))"""
_DRIFT_KINDS_EXPR = """
    CASE WHEN observed IS NULL THEN array('missing')
         WHEN planned IS NULL THEN array('unexpected')
         ELSE filter(map_keys(planned), aspect -> planned[aspect] IS DISTINCT FROM observed[aspect]) END"""


def detect_drift(topologies: DataFrame, status: DataFrame) -> DataFrame:
    """Find apps that are 'missing' or 'unexpected', or whose 'units' or 'charm' differ from the desired topology."""
    return (
        topologies.select("model", "apps")
        .join(status, "model")
        .selectExpr("model", f"explode({_PLANNED_VS_OBSERVED_EXPR}) AS (app, sides)")
        .select("model", "app", "sides.*")
        .selectExpr("*", f"explode({_DRIFT_KINDS_EXPR}) AS drift")
        .selectExpr(
            "model",
            "app",
            "drift",
            "planned[drift] AS planned",
            "observed[drift] AS observed",
        )
    )


def topology_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report drift between each deployment's current status and its effective topology."""
    return detect_drift(
        read_topologies(spark, source),
        get_current_status(read_table(spark, source, "status_docs")),
    )


def _parse_capacity_map(column_name: str) -> Column:
    return create_map(
        *(
            part
            for name, value in parse_capacities(column_name).items()
            for part in (lit(name), value)
        )
    )


def find_resource_shortfalls(topologies: DataFrame, status: DataFrame) -> DataFrame:
    """Return one row per unit and resource where the host machine's capacity is below the app's constraints."""
    requirements = (
        topologies.selectExpr("model", "explode(apps) AS (app, content)")
        .filter("content.constraints IS NOT NULL")
        .select(
            "model", "app", _parse_capacity_map("content.constraints").alias("needs")
        )
    )
    hosts = explode_machines(status).select(
        "model", "machine", _parse_capacity_map("hardware").alias("has")
    )
    return (
        explode_units(status)
        .withColumn("machine", extract_host_machine("machine"))
        .join(requirements, ["model", "app"])
        .join(hosts, ["model", "machine"])
        .selectExpr("*", "explode(needs) AS (resource_name, needed)")
        .selectExpr(
            "model",
            "app",
            "unit",
            "resource_name",
            "machine",
            "needed",
            "has[resource_name] AS actual",
        )
        .filter("actual < needed")
    )


def constraint_shortfall(spark: SparkSession, source: Source) -> DataFrame:
    """Report units on machines with fewer cores, less memory or less disk than their app's constraints require."""
    return find_resource_shortfalls(
        read_topologies(spark, source),
        get_current_status(read_table(spark, source, "status_docs")),
    )


def collector_coverage(
    spark: SparkSession,
    source: Source,
    collectors: Mapping[str, Sequence[str]] = COLLECTORS,
) -> DataFrame:
    """List the collectors of each type that are directly related to each running unit's app."""
    all_collectors = [name for names in collectors.values() for name in names]
    collector_links = read_topologies(spark, source).select(
        "model",
        F.filter(app_links(), lambda link: link[1].isin(all_collectors)).alias(
            "wiring"
        ),
    )
    related_collectors = expr(
        "transform(filter(wiring, link -> link[0] = app), link -> link[1])"
    )
    return (
        get_current_status(read_table(spark, source, "status_docs"))
        .join(collector_links, "model")
        .selectExpr("model", "wiring", "explode(applications) AS (app, content)")
        .withColumns(
            {
                collector_type: array_join(
                    array_intersect(lit(sorted(names)), related_collectors), ","
                )
                for collector_type, names in collectors.items()
            }
        )
        .select(
            "model",
            "app",
            explode(map_keys("content.units")).alias("unit"),
            *collectors,
        )
    )
