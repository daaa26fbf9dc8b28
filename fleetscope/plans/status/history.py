"""Unit changes between consecutive status polls. Unreadable documents are skipped without interrupting the history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    expr,
    forall,
    map_entries,
    map_filter,
    map_zip_with,
    size,
    struct,
    transform_values,
)

from fleetscope.functions.times import DAY, whole_seconds_between
from fleetscope.operators.events import deduplicate_events, deduplicate_events_with_maps
from fleetscope.operators.ordered import collapse_runs, with_next, with_previous
from fleetscope.operators.quantiles import nearest_rank, values_at_ranks
from fleetscope.sources.status import (
    parse_app_history,
    get_poll_ordering,
    parse_workload_history,
    explode_workloads,
    workload_statuses_by_app,
)
from fleetscope.sources.tables import Source, read_table, read_tables
from fleetscope.storage import checkpoint_df

_UNIT_PLACEMENTS_EXPR = """
    transform_values(applications, (_, app) -> transform_values(app.units, (_, unit) ->
        named_struct('machine', unit.machine, 'address', unit.`public-address`)))"""
_CHANGES_EXPR = """
    CASE WHEN before IS NULL THEN array(struct('added', string(NULL), string(NULL)))
         WHEN after IS NULL THEN array(struct('removed', string(NULL), string(NULL)))
         ELSE filter(array(struct('machine', string(before.machine), string(after.machine)),
                           struct('address', string(before.address), string(after.address))),
                     change -> change.col2 IS DISTINCT FROM change.col3)
    END"""


def compute_unit_state_runs(
    status_docs: DataFrame, state_expr: Column, column_name: str
) -> DataFrame:
    """Collapse each unit's history into runs of constant ``state_expr``, an expression over ``workload_status``."""
    observations = explode_workloads(parse_workload_history(status_docs)).withColumn(
        column_name, state_expr
    )
    return collapse_runs(
        observations, get_poll_ordering(status_docs, "app", "unit"), column_name
    )


def unit_status_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per run of consecutive polls in which a unit had the same workload status."""
    return compute_unit_state_runs(
        read_table(spark, source, "status_docs"),
        col("workload_status"),
        "workload_status",
    )


def error_recovery_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute unit error incident counts and recovery times per recipe and app.

    An incident ends at the unit's next poll with a different status. Open incidents have no duration.
    For an even count, the median is the lower of the two middle values.
    """
    status_docs, deployments = read_tables(spark, source, "status_docs", "deployments")
    incidents = checkpoint_df(
        compute_unit_state_runs(
            status_docs, expr("workload_status <=> 'error'"), "in_error"
        )
        .filter("in_error")
        .join(deployments.select("model", "recipe"), "model", "left")
        .select(
            "model",
            "recipe",
            "app",
            whole_seconds_between("first_ts", "next_ts").alias("seconds"),
        )
        .fillna("", "recipe")
    )
    keys = ["recipe", "app"]
    totals = incidents.groupBy(*keys).agg(
        expr("count(*) AS incidents"),
        expr("count_if(seconds IS NULL) AS open_incidents"),
        expr("count(DISTINCT model) AS models"),
        expr("avg(seconds) AS mean_seconds"),
        expr("max(seconds) AS max_seconds"),
    )
    medians = values_at_ranks(
        incidents, keys, "seconds", {"median_seconds": nearest_rank(50)}
    )
    return totals.join(medians, keys, "left").select(
        *keys,
        "incidents",
        "open_incidents",
        "models",
        "mean_seconds",
        "median_seconds",
        "max_seconds",
    )


def _diff_maps(before: Column, after: Column) -> Column:
    """Map each key whose value changed to a ``(before, after)`` struct. A null map is treated as empty."""
    paired = map_zip_with(
        coalesce(before, create_map()),
        coalesce(after, create_map()),
        lambda _, old, new: struct(old.alias("before"), new.alias("after")),
    )
    return map_filter(paired, lambda _, pair: ~pair["before"].eqNullSafe(pair["after"]))


def status_change_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Diff consecutive snapshots into a feed of unit changes: 'added', 'removed', 'machine' or 'address'.

    Each document is compared with the previous one in a single row, so unchanged units are never exploded.
    """
    status_docs = read_table(spark, source, "status_docs")
    snapshots = deduplicate_events_with_maps(
        parse_app_history(status_docs).selectExpr(
            "seq", "ts", "model", f"{_UNIT_PLACEMENTS_EXPR} AS places"
        )
    )
    changed_units = map_zip_with(
        expr("coalesce(previous.places, map())"),
        expr("coalesce(places, map())"),
        lambda _, before, after: _diff_maps(before, after),
    )
    return (
        with_previous(snapshots, get_poll_ordering(status_docs), ["places"])
        .select("seq", "model", "ts", explode(changed_units).alias("app", "units"))
        .select("seq", "model", "ts", "app", explode("units").alias("unit", "pair"))
        .select("*", "pair.*")
        .selectExpr(
            "*", f"inline({_CHANGES_EXPR}) AS (change_kind, old_value, new_value)"
        )
        .select(
            "seq", "app", "unit", "change_kind", "model", "ts", "old_value", "new_value"
        )
    )


def app_availability(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraction of observed time in which all of an app's units were active, per UTC day.

    A document is valid until the model's next one, regardless of the gap; the last one has zero duration.
    """
    apps_with_units = map_filter(
        workload_statuses_by_app(), lambda _, states: size(states) > 0
    )
    all_active = transform_values(
        apps_with_units,
        lambda _, states: forall(states, lambda s: s.eqNullSafe("active")),
    )
    status_docs = read_table(spark, source, "status_docs")
    polls = deduplicate_events(
        parse_workload_history(status_docs),
        "ts",
        "model",
        map_entries(all_active).alias("apps"),
    )
    return (
        with_next(polls, get_poll_ordering(status_docs), ["ts"])
        .selectExpr(
            "model",
            "apps",
            "unix_seconds(ts) AS since",
            "unix_seconds(next.ts) AS until",
        )
        .filter("until > since")
        .selectExpr(
            "*",
            f"explode(sequence(floor(since / {DAY}), floor((until - 1) / {DAY}))) AS day",
        )
        .selectExpr(
            "model",
            "date_from_unix_date(int(day)) AS status_day",
            f"least(until, (day + 1) * {DAY}) - greatest(since, day * {DAY}) AS seconds",
            "inline(apps) AS (app, active)",
        )
        .groupBy("model", "app", "status_day")
        .agg(
            expr("sum(seconds) AS observed_seconds"),
            expr("sum(IF(active, seconds, 0)) AS active_seconds"),
        )
        .withColumn("availability", expr("active_seconds / observed_seconds"))
    )
