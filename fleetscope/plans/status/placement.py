"""Machine placement and aggregate fleet capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct, transform

from fleetscope.functions.hardware import parse_capacities, extract_hardware_value, zone
from fleetscope.sources.status import (
    parse_app_history,
    get_current_status,
    extract_host_machine,
    explode_machines,
    explode_units,
)
from fleetscope.sources.tables import Source, read_table, read_tables


def summarise_zones(status: DataFrame) -> DataFrame:
    """Return each document's distinct availability zones and the number of machines without a zone."""
    machine_zones = transform(
        expr("coalesce(map_values(machines).hardware, array())"), zone
    )
    return (
        status.select("model", machine_zones.alias("of_machines"))
        .withColumn(
            "in_use", expr("sort_array(array_distinct(array_compact(of_machines)))")
        )
        .selectExpr(
            "model",
            "size(in_use) AS zone_count",
            "array_join(in_use, ', ') AS zones",
            "get(in_use, 0) AS first_zone",
            "size(filter(of_machines, name -> name IS NULL)) AS unzoned",
        )
    )


def model_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Return the availability zones of each model's machines, regardless of machine state."""
    return summarise_zones(get_current_status(read_table(spark, source, "status_docs")))


def zone_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Count the units that each multi-unit app would lose in a worst-case single-zone outage."""
    status = get_current_status(read_table(spark, source, "status_docs"))
    hosts = explode_machines(status).select(
        "model", "machine", zone("hardware").alias("zone")
    )
    per_zone = (
        explode_units(status)
        .withColumn("machine", extract_host_machine("machine"))
        .join(hosts, ["model", "machine"], "left")
        .groupBy("model", "app", "zone")
        .agg(expr("int(count(*)) AS held"))
    )
    per_app = per_zone.groupBy("model", "app").agg(
        expr("int(sum(held)) AS units"),
        expr("max(IF(zone IS NULL, held, 0)) AS unzoned"),
        expr("int(count(zone)) AS zone_count"),
        expr(
            "min_by(zone, struct(-held, zone)) FILTER (WHERE zone IS NOT NULL) AS top_zone"
        ),
        expr("max(IF(zone IS NULL, 0, held)) AS top_units"),
    )
    return per_app.filter("units >= 2").withColumn(
        "single_zone", expr("top_units = units")
    )


def fleet_capacity_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate started machines, models, cores and memory in a cube over cloud, region and architecture.

    ``left_out`` is the grouping ID (cloud = 4, region = 2, arch = 1), which distinguishes subtotals from real nulls.
    """
    status_docs, deployments = read_tables(spark, source, "status_docs", "deployments")
    capacities = parse_capacities("hardware")
    per_model = (
        explode_machines(get_current_status(status_docs))
        .filter("agent_status = 'started'")
        .groupBy("model", extract_hardware_value("hardware", "arch").alias("arch"))
        .agg(
            count("*").alias("machines"),
            F.sum(capacities["cores"]).alias("cores"),
            F.sum(capacities["mem"]).alias("mem_mb"),
        )
    )
    return (
        per_model.join(deployments.select("model", "cloud", "region"), "model", "left")
        .cube("cloud", "region", "arch")
        .agg(
            expr("int(grouping_id()) AS left_out"),
            expr("sum(machines) AS machines"),
            expr("count(DISTINCT model) AS models"),
            expr("nvl(sum(cores), 0) AS cores"),
            expr("nvl(sum(mem_mb), 0) AS mem_mb"),
        )
        .select(
            "left_out",
            "cloud",
            "region",
            "arch",
            "machines",
            "models",
            "cores",
            "mem_mb",
        )
    )


def idle_machines(spark: SparkSession, source: Source) -> DataFrame:
    """Find reclaimable capacity: started machines that host no units, directly or in a container.

    ``last_used_at`` is the timestamp of the last poll that showed a unit on the machine, or null if none did.
    """
    status_docs = read_table(spark, source, "status_docs")
    last_usage = (
        explode_units(parse_app_history(status_docs))
        .groupBy("model", extract_host_machine("machine").alias("machine"))
        .agg(F.max(struct("ts", "seq")).alias("last_use"))
    )
    capacities = parse_capacities("hardware")
    return (
        explode_machines(get_current_status(status_docs))
        .filter("agent_status = 'started'")
        .join(last_usage, ["model", "machine"], "left")
        .filter("last_use.seq IS DISTINCT FROM seq")
        .withColumns({"cores": capacities["cores"], "mem_mb": capacities["mem"]})
        .selectExpr(
            "model", "machine", "cores", "mem_mb", "last_use.ts AS last_used_at"
        )
    )
