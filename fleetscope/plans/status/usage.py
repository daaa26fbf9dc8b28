"""Machine usage metering and allocation to apps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    bool_or,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    map_entries,
    map_values,
    sort_array,
    struct,
    transform,
    unix_seconds,
)

from fleetscope.functions.hardware import parse_capacities
from fleetscope.functions.times import DAY, HOUR
from fleetscope.operators.events import deduplicate_events
from fleetscope.operators.ordered import with_next
from fleetscope.sinks.outputs import OutputWriter
from fleetscope.sources.status import (
    parse_full_history,
    machine_hardware_in_state,
    extract_host_machine,
    get_poll_ordering,
)
from fleetscope.sources.tables import Source, read_table

_PLACEMENT_TYPE = (
    "struct<machine: string, is_unit: boolean, app: string, hardware: string>"
)


def _layout() -> Column:
    """Build a sorted ``_PLACEMENT_TYPE`` array of a parsed document's started machines and its units by host machine."""

    def build_placement(*fields: Column | bool | None) -> Column:
        return struct(*map(lit, fields)).cast(_PLACEMENT_TYPE)

    def build_unit_placements(app: Column) -> Column:
        machines = map_values(app["value"]["units"])["machine"]
        return transform(
            machines,
            lambda machine: build_placement(
                extract_host_machine(machine), True, app["key"], None
            ),
        )

    started_machines = map_entries(machine_hardware_in_state("started"))
    machine_placements = transform(
        started_machines,
        lambda machine: build_placement(machine["key"], False, None, machine["value"]),
    )
    placement_arrays = array_append(
        transform(map_entries("applications"), build_unit_placements),
        machine_placements,
    )
    return sort_array(flatten(array_compact(placement_arrays)))


def _compute_daily_layout_durations(status_docs: DataFrame) -> DataFrame:
    """Sum each layout's daily duration as ``(model, day, layout, seconds, seq)``. Most polls repeat the previous layout."""
    polls = deduplicate_events(
        parse_full_history(status_docs), "ts", "model", _layout().alias("layout")
    )
    return (
        with_next(polls, get_poll_ordering(status_docs), ["ts"])
        .withColumns({"since": unix_seconds("ts"), "until": unix_seconds("next.ts")})
        .filter("until > since")
        .withColumn(
            "day",
            expr(
                f"explode(sequence(floor(since / {DAY}), floor((until - 1) / {DAY})))"
            ),
        )
        .groupBy("model", "day", "layout")
        .agg(
            expr(
                f"sum(least(until, (day + 1) * {DAY}) - greatest(since, day * {DAY})) AS seconds"
            ),
            F.min("seq").alias("seq"),
        )
    )


def machine_usage_ledger(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Allocate the machine, core and memory hours of started machines per model, app and UTC day.

    A poll is valid until the model's next readable one, in whole seconds. A machine's time is split
    evenly among its units, including those in containers; idle machine time is allocated to a null app.
    Writes ``ledger`` partitioned by day, overwriting it on each run.
    """
    machine_window = Window.partitionBy("seq", "day", "machine")
    placements = (
        _compute_daily_layout_durations(read_table(spark, source, "status_docs"))
        .select("*", inline("layout"))
        .drop("layout")
    )
    allocations = placements.withColumns(
        {
            "units": count_if("is_unit").over(machine_window),
            "is_started": bool_or(~col("is_unit")).over(machine_window),
            "hardware": F.max("hardware").over(machine_window),
        }
    ).filter("is_started AND (is_unit OR units = 0)")
    hours = col("seconds") / HOUR / greatest("units", lit(1))
    capacities = parse_capacities("hardware")
    ledger = allocations.groupBy(
        "model", "app", date_from_unix_date(col("day").cast("int")).alias("usage_day")
    ).agg(
        F.sum(hours).alias("machine_hours"),
        F.sum(hours * coalesce(capacities["cores"], lit(0))).alias("core_hours"),
        F.sum(hours * coalesce(capacities["mem"], lit(0))).alias("mem_mb_hours"),
    )
    return OutputWriter(spark, out_dir, "machine_usage_ledger").table(
        "ledger", ledger, folders_by=["usage_day"]
    )
