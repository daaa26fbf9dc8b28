"""Rollout plans for an effective topology: resolved app options and unit placements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    expr,
    get,
    isnull,
    lit,
    map_keys,
    row_number,
    split,
    when,
)

from fleetscope.functions.lists import null_safe_contains
from fleetscope.plans.topology.overlays import read_topologies
from fleetscope.sinks.outputs import OutputWriter
from fleetscope.sources.bundles import placement_machine
from fleetscope.sources.catalog import build_model_profiles
from fleetscope.sources.tables import Source, read_tables
from fleetscope.storage import checkpoint_df

_OPTION_KEY = ["model", "app", "option_name"]
_UNITS_PER_BLOCK = 100_000


def _validate_user_options(
    deployments: DataFrame, recipes: DataFrame, topologies: DataFrame
) -> DataFrame:
    """Return one row per user-supplied option with its rejection ``reason``, which is null for valid options."""
    requests = deployments.select("model", "recipe", "addons", "answers", "app_options")
    reason = (
        when(isnull("app_names"), "no_topology")
        .when(isnull("option_name"), "no_dot")
        .when(~null_safe_contains("allowed_options", col("option_key")), "not_allowed")
        .when(isnull("user_value"), "no_value")
        .when(~null_safe_contains("app_names", col("app")), "unknown_app")
    )
    key_parts = split("option_key", r"\.", 2)
    return (
        build_model_profiles(requests, recipes, "allowed_options")
        .join(
            topologies.select("model", map_keys("apps").alias("app_names")),
            "model",
            "left",
        )
        .select("*", explode("app_options").alias("option_key", "user_value"))
        .withColumns({"app": key_parts[0], "option_name": get(key_parts, 1)})
        .select(*_OPTION_KEY, "option_key", "user_value", reason.alias("reason"))
    )


def effective_app_options(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Resolve the effective value of each app option and whether the 'user' or the 'topology' set it.

    A user's ``APP.OPTION`` applies if the catalog allows it, it has a value, and the topology has that
    app. Writes ``options`` and ``refused_options``. The latter includes the rejection reason but omits
    the values, which may contain secrets.
    """
    topologies = checkpoint_df(read_topologies(spark, source).select("model", "apps"))
    user_options = checkpoint_df(
        _validate_user_options(
            *read_tables(spark, source, "deployments", "recipes"), topologies
        )
    )
    options_sql = "map_zip_with(content.options, content.option_files, (_, one, its) -> struct(one AS value, its AS file))"
    topology_options = topologies.selectExpr(
        "model", "explode(apps) AS (app, content)"
    ).selectExpr("model", "app", f"explode({options_sql}) AS (option_name, planned)")
    options = topology_options.join(
        user_options.filter("reason IS NULL"), _OPTION_KEY, "full"
    ).selectExpr(
        *_OPTION_KEY,
        "nvl(user_value, planned.value) AS option_value",
        "nvl2(user_value, 'user', 'topology') AS set_by",
        "planned.value AS topology_value",
        "planned.file AS topology_file",
    )
    rejected = user_options.filter("reason IS NOT NULL").select(
        "model", "option_key", "reason"
    )
    return OutputWriter(spark, out_dir, "effective_app_options").tables(
        options=options, refused_options=rejected
    )["options"]


def _expand_placed_units(apps: DataFrame, machines: DataFrame) -> DataFrame:
    """Return one row per unit that has an entry in its app's placements."""
    target = when(isnull("is_listed"), "unknown_machine").when(
        col("placement").contains(":"), "container"
    )
    machine_window = Window.partitionBy("model", "machine", "target").orderBy(
        "app", "unit_no"
    )
    return (
        apps.selectExpr(
            "model",
            "app",
            "num_units",
            "posexplode(placements) AS (unit_no, placement)",
        )
        .filter("unit_no < num_units")
        .withColumn("machine", placement_machine("placement"))
        .join(machines.withColumn("is_listed", lit(True)), ["model", "machine"], "left")
        .withColumn("target", target.otherwise("machine"))
        .withColumn(
            "slot_no",
            when(col("target") == "container", row_number().over(machine_window) - 1),
        )
        .select(
            "model",
            "app",
            "unit_no",
            "placement",
            "machine",
            "target",
            "slot_no",
            "series",
        )
    )


def _expand_unplaced_units(apps: DataFrame) -> DataFrame:
    """Return one row per unit without an explicit placement.

    Unit counts can be very large, so rows are generated in blocks and numbered without a sort.
    """
    unplaced_count = col("num_units") - col("placed")
    return (
        apps.withColumn("placed", coalesce(array_size("placements"), lit(0)))
        .filter(unplaced_count > 0)
        .withColumn(
            "shift",
            F.sum(unplaced_count).over(Window.partitionBy("model").orderBy("app"))
            - col("num_units"),
        )
        .selectExpr(
            "model",
            "app",
            "num_units",
            "shift",
            f"explode(sequence(placed, num_units - 1, {_UNITS_PER_BLOCK})) AS block",
        )
        .repartition(
            int(apps.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "model",
            "block",
        )
        .withColumn(
            "unit_no",
            expr(
                f"explode(sequence(block, least(block + {_UNITS_PER_BLOCK}, num_units) - 1))"
            ),
        )
        .selectExpr(
            "model",
            "app",
            "unit_no",
            "'new_machine' AS target",
            "try_cast(shift + unit_no AS int) AS slot_no",
        )
    )


def unit_placement_plan(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Assign each planned unit to a listed 'machine', a 'container' on one, a 'new_machine' or an 'unknown_machine'.

    Unit n uses entry n of its app's placements, or a new machine if there is no such entry. ``slot_no`` indexes
    new machines within a model and containers within a machine. Writes ``placements`` and ``misplaced_units``.
    """
    topologies = checkpoint_df(read_topologies(spark, source).drop("relations"))
    apps = topologies.selectExpr("model", "explode(apps) AS (app, content)").select(
        "model", "app", "content.num_units", "content.placements"
    )
    machines = topologies.selectExpr("model", "explode(machines) AS (machine, series)")
    units = _expand_placed_units(apps, machines).unionByName(
        _expand_unplaced_units(apps), allowMissingColumns=True
    )
    writer = OutputWriter(spark, out_dir, "unit_placement_plan")
    plan = writer.table("placements", units)
    writer.table(
        "misplaced_units",
        plan.filter("target = 'unknown_machine'").drop("target", "slot_no", "series"),
    )
    return plan
