"""Current fleet state, derived from each model's latest readable status document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    first,
    lit,
    regexp_extract,
    regexp_replace,
    row_number,
    when,
)

from fleetscope.functions.hardware import (
    canonical_hardware,
    parse_capacities,
    extract_hardware_value,
    zone,
)
from fleetscope.sources.actions import resolve_internal_addresses
from fleetscope.sources.status import (
    extract_app_name,
    explode_apps,
    get_current_status,
    get_first_units,
    explode_machines,
    explode_units,
)
from fleetscope.sources.tables import Source, read_table, read_tables

_UNIT_NUMBER_PATTERN = r"/([0-9]{1,9})\z"
_REVISION_PATTERN = r"-([0-9]{1,9})\z"
_UNPINNED_REVISION = -1


def status_units(spark: SparkSession, source: Source) -> DataFrame:
    """Return each current unit's number, document position, workload and agent statuses, machine and address."""
    return explode_units(
        get_current_status(read_table(spark, source, "status_docs"))
    ).select(
        "model",
        "app",
        "unit",
        regexp_extract("unit", _UNIT_NUMBER_PATTERN, 1)
        .try_cast("int")
        .alias("unit_no"),
        "pos",
        "workload_status",
        "agent_status",
        "machine",
        "public_address",
        "ts",
    )


def status_machines(spark: SparkSession, source: Source) -> DataFrame:
    """Return each current machine with its hardware string parsed; missing or malformed values are null."""
    capacities = parse_capacities("hardware")
    return explode_machines(
        get_current_status(read_table(spark, source, "status_docs"))
    ).select(
        "model",
        "machine",
        "agent_status",
        canonical_hardware("hardware").alias("hardware"),
        extract_hardware_value("hardware", "arch").alias("arch"),
        capacities["cores"].alias("cores"),
        capacities["mem"].alias("mem_mb"),
        capacities["root-disk"].alias("disk_mb"),
        zone("hardware").alias("zone"),
    )


def look_up_units(requested_units: DataFrame, status: DataFrame) -> DataFrame:
    """Look up the unit and machine status for each requested ``(model, unit)``; unmatched fields are null."""
    units = explode_units(status).withColumn("listed", lit(True))
    machines = explode_machines(status).selectExpr(
        "model", "machine", "agent_status AS machine_status"
    )
    return (
        requested_units.withColumn("app", extract_app_name("unit"))
        .join(units, ["model", "app", "unit"], "left")
        .join(machines, ["model", "machine"], "left")
        .select(
            "model",
            "unit",
            "listed",
            "workload_status",
            "agent_status",
            "machine",
            "machine_status",
        )
        .fillna(False, "listed")
    )


def unit_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current status of every unit that has ever been sent a command."""
    results, status_docs = read_tables(spark, source, "action_results", "status_docs")
    requested_units = (
        results.filter("unit IS NOT NULL").select("model", "unit").distinct()
    )
    return look_up_units(requested_units, get_current_status(status_docs))


def application_units(spark: SparkSession, source: Source) -> DataFrame:
    """Return each app's unit count and unit names, sorted lexicographically (``a/10`` before ``a/2``)."""
    return explode_apps(
        get_current_status(read_table(spark, source, "status_docs"))
    ).selectExpr(
        "model",
        "app",
        "unit_count",
        "concat_ws(',', sort_array(map_keys(units))) AS unit_names",
    )


def app_address(spark: SparkSession, source: Source) -> DataFrame:
    """Return each app's public address (from its first listed unit) and internal address (reported by unit 0)."""
    results, status_docs = read_tables(spark, source, "action_results", "status_docs")
    apps = get_first_units(get_current_status(status_docs)).selectExpr(
        "model", "app", "unit AS first_unit", "public_address", "app || '/0' AS unit"
    )
    internal_addresses = resolve_internal_addresses(
        results.filter(col("unit").endswith("/0"))
    )
    return apps.join(internal_addresses, ["model", "unit"], "left").drop("unit")


def package_revision_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Return usage counts per package revision and the number of newer revisions in use across the fleet.

    Apps whose package is not pinned to a revision are grouped under revision -1.
    """
    apps = explode_apps(
        get_current_status(read_table(spark, source, "status_docs"))
    ).filter("charm IS NOT NULL")
    revisions = apps.groupBy(
        regexp_replace("charm", _REVISION_PATTERN, "").alias("package"),
        coalesce(
            regexp_extract("charm", _REVISION_PATTERN, 1).try_cast("int"),
            lit(_UNPINNED_REVISION),
        ).alias("revision"),
    ).agg(
        count("*").alias("apps"),
        count_distinct("model").alias("models"),
        F.sum("unit_count").alias("units"),
    )
    revision_window = Window.partitionBy("package").orderBy(desc("revision"))
    return revisions.withColumns(
        {
            "newest_revision": first("revision").over(revision_window),
            "newer_in_use": when(
                col("revision") != _UNPINNED_REVISION,
                row_number().over(revision_window) - 1,
            ),
        }
    )
