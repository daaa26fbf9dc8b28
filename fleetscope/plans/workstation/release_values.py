"""Jobs that resolve the effective settings of a release upgrade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    count_if,
    expr,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    struct,
    transform,
    when,
)

from fleetscope.functions.yaml_text import (
    PATH_SPECIAL_CHARS_PATTERN,
    assignments_to_yaml,
    yaml_to_assignments,
)
from fleetscope.operators.events import latest
from fleetscope.sinks.outputs import OutputWriter
from fleetscope.sources.tables import Source, read_table
from fleetscope.storage import checkpoint_df

# A release's values files, from lowest to highest precedence.
OLD_VALUES, NEW_VALUES, OVERRIDES = LAYERS = [
    "values-old.yaml",
    "values-new.yaml",
    "values.set",
]

_RELEASE_KEY = ("host", "model")
_OVERRIDE_ASSIGNMENTS = """
    transform(filter(transform(split(body, ','), item -> split(item, '=', 2)), halves -> size(halves) = 2),
              halves -> named_struct('keys', split(halves[0], '[.]'),
                                     'value', to_json(halves[1]::variant),
                                     'scalars', array(named_struct('suffix', '', 'text', halves[1]))))"""


def parse_value_layers(config_files: DataFrame) -> DataFrame:
    """Parse each release's latest values files into ``assignments`` arrays, setting ``reason`` for unreadable files."""
    values_files = config_files.filter(
        isnotnull("model") & col("file_name").isin(LAYERS)
    )
    is_yaml = col("file_name") != OVERRIDES
    parsed_yaml = yaml_to_assignments(when(is_yaml, col("body")))
    return latest(values_files, [*_RELEASE_KEY, "file_name"]).select(
        "seq",
        *_RELEASE_KEY,
        col("file_name").alias("layer"),
        when(is_yaml, parsed_yaml["assignments"])
        .otherwise(expr(_OVERRIDE_ASSIGNMENTS))
        .alias("assignments"),
        when(is_yaml | isnull("body"), parsed_yaml["reason"]).alias("reason"),
    )


def resolve_effective_assignments(layers: DataFrame) -> DataFrame:
    """Return one row per assignment that is not overridden by a later one.

    An assignment implies a mapping at each parent path and sets a value at its own path, unless it
    assigns an empty mapping. Mappings merge, so a mapping is overridden only by a later value at the
    same path, while a value is overridden by any later value or mapping at that path.
    """
    path_prefixes = (
        layers.select(
            *_RELEASE_KEY, "layer", posexplode("assignments").alias("pos", "assignment")
        )
        .withColumn("turn", struct(array_position(lit(LAYERS), col("layer")), "pos"))
        .selectExpr("*", "explode(sequence(1, size(assignment.keys))) AS depth")
        .selectExpr(
            "*",
            "slice(assignment.keys, 1, depth) AS place",
            "depth = size(assignment.keys) AND assignment.value != '{}' AS sets_value",
        )
    )
    # A release has at most three files, so one shuffle by release serves both the window and the aggregation.
    path_window = Window.partitionBy(*_RELEASE_KEY, "place")
    max_order = F.max("turn").over(path_window)
    max_value_order = F.max(expr("IF(sets_value, turn, NULL)")).over(path_window)
    return (
        path_prefixes.repartition(*_RELEASE_KEY)
        .withColumn(
            "lost",
            when(col("sets_value"), max_order).otherwise(max_value_order) > col("turn"),
        )
        .groupBy(*_RELEASE_KEY, "layer", "turn")
        .agg(first("assignment").alias("assignment"), count_if("lost").alias("losses"))
        .filter("losses = 0")
        .select(*_RELEASE_KEY, "layer", "assignment.*")
    )


def _flatten_assignments(assignments: DataFrame) -> DataFrame:
    """Explode assignments into one row per scalar, keyed by its dotted path."""
    path = array_join(
        transform(
            "keys", lambda key: regexp_replace(key, PATH_SPECIAL_CHARS_PATTERN, r"\\$0")
        ),
        ".",
    )
    return assignments.select("*", path.alias("path"), inline("scalars")).selectExpr(
        *_RELEASE_KEY, "path || suffix AS setting_path", "text AS setting", "layer"
    )


def release_values_merge(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Merge each release's old values, new values and overrides, returning each scalar setting and its source layer.

    Mappings merge key by key; any other value, including a list, is replaced entirely. In a path, any
    dot, opening bracket or backslash within a key is escaped with a backslash. Writes
    ``merged_values`` (YAML text) and ``unreadable_layers``.
    """
    layers = checkpoint_df(
        parse_value_layers(read_table(spark, source, "config_files"))
    )
    effective_assignments = checkpoint_df(resolve_effective_assignments(layers))
    merged = (
        effective_assignments.unionByName(
            layers.select(*_RELEASE_KEY), allowMissingColumns=True
        )
        .groupBy(*_RELEASE_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(keys, value)) FILTER (WHERE keys IS NOT NULL)) AS assignments"
            )
        )
    )
    OutputWriter(spark, out_dir, "release_values_merge").tables(
        merged_values=merged.select(
            *_RELEASE_KEY, assignments_to_yaml("assignments").alias("body")
        ),
        unreadable_layers=layers.filter("reason IS NOT NULL").drop("assignments"),
    )
    return _flatten_assignments(effective_assignments)


def release_upgrade_diff(spark: SparkSession, source: Source) -> DataFrame:
    """List the settings 'added', 'changed' or 'dropped' by each upgrade, for review before it is applied."""
    layers = checkpoint_df(
        parse_value_layers(read_table(spark, source, "config_files"))
    )
    old_assignments = layers.filter(col("layer") == OLD_VALUES).select(
        *_RELEASE_KEY, "layer", inline("assignments")
    )
    join_keys = [*_RELEASE_KEY, "setting_path"]
    before = _flatten_assignments(old_assignments).selectExpr(
        *join_keys, "setting AS old_setting"
    )
    after = _flatten_assignments(resolve_effective_assignments(layers)).selectExpr(
        *join_keys, "setting AS new_setting"
    )
    change_type = (
        when(isnull("old_setting"), "added")
        .when(isnull("new_setting"), "dropped")
        .otherwise("changed")
    )
    diff = before.join(after, join_keys, "full").filter(
        "old_setting IS DISTINCT FROM new_setting"
    )
    return diff.select(
        *join_keys, change_type.alias("change"), "old_setting", "new_setting"
    )
