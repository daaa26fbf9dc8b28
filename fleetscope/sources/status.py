"""Status documents: one JSON snapshot of a model's machines, apps and units per poll.

A document is *readable* if its entire text is a single JSON object whose ``applications`` field is an object.
A model's *current status* is its latest readable document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    expr,
    from_json,
    inline,
    map_filter,
    map_keys,
    sort_array,
    substring_index,
    transform_values,
    when,
)

from fleetscope.functions.columns import ColumnOrName, materialize_column, let
from fleetscope.functions.json_text import parse_json_strict
from fleetscope.operators.events import latest
from fleetscope.operators.ordered import ChunkedOrdering

# JSON fields that hold the workload status and the agent status.
_WORKLOAD_STATUS_FIELD = "`workload-status`"
_AGENT_STATUS_FIELD = "`juju-status`"

_STATE_TYPE = "struct<current: string>"
_UNIT_TYPE = f"struct<{_WORKLOAD_STATUS_FIELD}: {_STATE_TYPE}, {_AGENT_STATUS_FIELD}: {_STATE_TYPE}, machine: string, `public-address`: string>"
_MACHINES_SCHEMA = f"machines: map<string, struct<{_AGENT_STATUS_FIELD}: {_STATE_TYPE}, hardware: string>>"
_APPS_SCHEMA = f"applications: map<string, struct<charm: string, units: map<string, {_UNIT_TYPE}>>>"
_WORKLOADS_SCHEMA = f"applications: map<string, struct<units: map<string, struct<{_WORKLOAD_STATUS_FIELD}: {_STATE_TYPE}>>>>"
_EMPTY_APPS_SCHEMA = "applications: struct<>"

# Approximate size of a large model's document, measured in typical rows.
_ROWS_PER_DOCUMENT = 100


def is_readable() -> Column:
    """Check whether the ``doc`` column is readable. Validates the syntax without materializing the content."""
    return parse_json_strict("doc", f"struct<{_EMPTY_APPS_SCHEMA}>")[
        "applications"
    ].isNotNull()


def parse_readable_docs(readable_docs: DataFrame) -> DataFrame:
    """Parse documents already known to be readable into ``(seq, ts, model, machines, applications)``."""
    content = from_json("doc", f"struct<{_MACHINES_SCHEMA}, {_APPS_SCHEMA}>")
    return readable_docs.select("seq", "ts", "model", inline(array(content)))


def filter_readable_docs(status_docs: DataFrame) -> DataFrame:
    """Return the rows with a readable document, leaving ``doc`` unparsed."""
    return (
        status_docs.withColumn("readable", materialize_column(is_readable()))
        .filter("readable")
        .drop("readable")
    )


def get_current_status(status_docs: DataFrame) -> DataFrame:
    """Parse the latest readable document per model. Other documents are only checked for syntax."""
    # Joins would infer this null filter on one side only. Applying it explicitly keeps all uses of
    # this plan identical, so they share a single scan.
    return parse_readable_docs(
        latest(filter_readable_docs(status_docs.filter("model IS NOT NULL")), ["model"])
    )


def parse_app_history(status_docs: DataFrame) -> DataFrame:
    """Return ``(seq, ts, model, applications)`` for every readable document, including duplicates."""
    return _parse_history(status_docs, f"struct<{_APPS_SCHEMA}>")


def parse_workload_history(status_docs: DataFrame) -> DataFrame:
    """Parse only each unit's workload status, as a cheaper alternative to ``parse_app_history``."""
    return _parse_history(status_docs, f"struct<{_WORKLOADS_SCHEMA}>")


def parse_machine_history(status_docs: DataFrame) -> DataFrame:
    """Return ``(seq, ts, model, machines)`` for every readable document, including duplicates."""
    return _parse_history(
        status_docs, f"struct<{_MACHINES_SCHEMA}, {_EMPTY_APPS_SCHEMA}>"
    ).drop("applications")


def parse_full_history(status_docs: DataFrame) -> DataFrame:
    """Return ``(seq, ts, model, machines, applications)`` for every readable document, including duplicates."""
    return _parse_history(status_docs, f"struct<{_MACHINES_SCHEMA}, {_APPS_SCHEMA}>")


def _parse_history(status_docs: DataFrame, schema: str) -> DataFrame:
    # Strict parsing also fails on a field type mismatch. Such documents are still readable, so parse them permissively.
    fallback = when(is_readable(), from_json("doc", schema))
    content = let(
        parse_json_strict("doc", schema),
        lambda parsed: when(parsed["applications"].isNotNull(), parsed).otherwise(
            fallback
        ),
    )
    return (
        status_docs.select(
            "seq", "ts", "model", materialize_column(content).alias("content")
        )
        .filter("content IS NOT NULL")
        .select("seq", "ts", "model", "content.*")
    )


def get_poll_ordering(status_docs: DataFrame, *extra_keys: str) -> ChunkedOrdering:
    """Return a time ordering partitioned by model and any ``extra_keys``, such as app or unit."""
    return ChunkedOrdering.by_time("model", *extra_keys).sized_on(
        status_docs, rows_each=_ROWS_PER_DOCUMENT
    )


def explode_apps(status_df: DataFrame) -> DataFrame:
    """Return one row per document and app, with ``charm``, the ``units`` map and ``unit_count``."""
    return status_df.selectExpr(
        "seq", "ts", "model", "explode(applications) AS (app, content)"
    ).selectExpr(
        "seq",
        "ts",
        "model",
        "app",
        "content.*",
        "nvl(array_size(map_keys(content.units)), 0) AS unit_count",
    )


def explode_units(status_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per document and unit; ``pos`` is the unit's index within its app, in document order.

    With ``keep_empty``, an app or document without units produces one row with a null unit.
    """
    outer_suffix = "_outer" if keep_empty else ""
    units_df = status_df.selectExpr(
        "seq", "ts", "model", f"explode{outer_suffix}(applications) AS (app, listing)"
    ).selectExpr(
        "* EXCEPT (listing)",
        f"posexplode{outer_suffix}(listing.units) AS (pos, unit, content)",
    )
    return units_df.selectExpr(
        "* EXCEPT (content)",
        f"content.{_WORKLOAD_STATUS_FIELD}.current AS workload_status",
        f"content.{_AGENT_STATUS_FIELD}.current AS agent_status",
        "content.machine",
        "content.`public-address` AS public_address",
    )


def explode_workloads(status_df: DataFrame) -> DataFrame:
    """Return ``(seq, ts, model, app, unit, workload_status)`` for each document and unit.

    This subset of the ``explode_units`` columns is available from ``parse_workload_history``.
    """
    return (
        status_df.selectExpr(
            "seq", "ts", "model", "explode(applications) AS (app, listing)"
        )
        .selectExpr("* EXCEPT (listing)", "explode(listing.units) AS (unit, content)")
        .selectExpr(
            "* EXCEPT (content)",
            f"content.{_WORKLOAD_STATUS_FIELD}.current AS workload_status",
        )
    )


def explode_machines(status_df: DataFrame) -> DataFrame:
    """Return one row per document and machine; ``pos`` is the machine's index in document order."""
    return status_df.selectExpr(
        "seq", "ts", "model", "posexplode(machines) AS (pos, machine, content)"
    ).selectExpr(
        "* EXCEPT (content)",
        f"content.{_AGENT_STATUS_FIELD}.current AS agent_status",
        "content.hardware",
    )


def get_first_units(status_df: DataFrame) -> DataFrame:
    """Return ``(model, app, unit, public_address)`` for each app's first listed unit, regardless of unit number."""
    return (
        explode_units(status_df)
        .filter("pos = 0")
        .select("model", "app", "unit", "public_address")
    )


def workload_statuses_by_app() -> Column:
    """Map each app in a parsed document to the workload statuses of its units."""
    return expr(
        f"transform_values(applications, (_, app) -> map_values(app.units).{_WORKLOAD_STATUS_FIELD}.current)"
    )


def failing_apps() -> Column:
    """Return the apps in a parsed document that have a unit in the error state."""
    return map_keys(
        map_filter(
            workload_statuses_by_app(),
            lambda _, statuses: array_contains(statuses, "error"),
        )
    )


def apps_with_lead_unit_state(state: str) -> Column:
    """Return the sorted apps in a parsed document whose unit 0 has the workload status ``state``."""
    lead_status = expr(
        f"transform_values(applications, (name, app) -> app.units[name || '/0'].{_WORKLOAD_STATUS_FIELD}.current)"
    )
    return sort_array(
        map_keys(map_filter(lead_status, lambda _, status: status == state))
    )


def machines_in_state(state: str) -> Column:
    """Return the machines in a parsed document whose agent status is ``state``."""
    agent_status = expr(
        f"transform_values(machines, (_, machine) -> machine.{_AGENT_STATUS_FIELD}.current)"
    )
    return map_keys(map_filter(agent_status, lambda _, status: status == state))


def machine_hardware_in_state(state: str) -> Column:
    """Map each machine whose agent status is ``state`` to its hardware."""
    matching_machines = map_filter(
        "machines",
        lambda _, machine: machine[_AGENT_STATUS_FIELD.strip("`")]["current"] == state,
    )
    return transform_values(matching_machines, lambda _, machine: machine["hardware"])


def extract_app_name(unit: ColumnOrName) -> Column:
    """Extract the app name from a unit name such as ``worker/3``."""
    return substring_index(unit, "/", 1)


def extract_host_machine(machine: ColumnOrName) -> Column:
    """Extract the host machine from a container id such as ``3/lxd/7``. Plain machine ids are unchanged."""
    return substring_index(machine, "/", 1)
