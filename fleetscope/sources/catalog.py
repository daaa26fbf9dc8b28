"""Helpers for enriching deployments from the recipe catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    expr,
    inline,
    map_from_entries,
    size,
    struct,
)

from fleetscope.functions.columns import ColumnOrName, materialize_column
from fleetscope.functions.lists import (
    compact_or_empty,
    first_per_key,
    null_safe_contains,
)

# Deduplication keys for catalog lists. The first entry per key is kept; entries with a null or empty key are dropped.
_DEDUP_KEY_BY_LIST = {"input_specs": "input_key", "templates": "file_name"}


def build_model_profiles(
    deployments: DataFrame, recipes: DataFrame, *list_names: str
) -> DataFrame:
    """Enrich deployments with ``input_specs`` and the catalog lists in ``list_names`` from their recipe and add-ons.

    Each list contains the recipe's entries followed by the add-ons'; unknown recipes and add-ons are ignored.
    ``answers`` is replaced with the effective answers: for each spec, the supplied value or else its fallback.
    The catalog does not grow with the fleet, so it is passed as one map in a scalar subquery to avoid
    shuffling the deployments.
    """
    list_names = ("input_specs", *list_names)
    catalog = recipes.agg(
        map_from_entries(collect_list(struct("recipe", struct(*list_names))))
    ).scalar()
    catalog_entries = expr(
        "transform(concat(array(recipe), coalesce(addons, array())), name -> catalog[name])"
    )
    enriched = deployments.withColumn("catalog", catalog).withColumn(
        "parts", materialize_column(catalog_entries)
    )
    profiles = enriched.select(
        *deployments.columns,
        inline(
            array(
                struct(
                    *(_concat_catalog_lists(name).alias(name) for name in list_names)
                )
            )
        ),
    )
    answers_sql = "transform(input_specs, spec -> coalesce(answers[spec.input_key], spec.fallback))"
    return profiles.withColumn(
        "answers", expr(f"map_from_arrays(input_specs.input_key, {answers_sql})")
    )


def _concat_catalog_lists(list_name: str) -> Column:
    entries = expr(f"array_compact(flatten(array_compact(parts.{list_name})))")
    if list_name not in _DEDUP_KEY_BY_LIST:
        return entries
    dedup_key = _DEDUP_KEY_BY_LIST[list_name]
    return first_per_key(
        F.filter(entries, lambda entry: entry[dedup_key] != ""), dedup_key
    )


def required_apps(deployments: DataFrame, recipes: DataFrame) -> DataFrame:
    """Add ``required_apps``, the apps that determine readiness, dropping deployments with an unknown recipe."""
    return deployments.join(
        recipes.select(
            "recipe", compact_or_empty("required_apps").alias("required_apps")
        ),
        "recipe",
    )


def filter_by_addon(deployments: DataFrame, addon: str) -> DataFrame:
    """Return the deployments that include the add-on."""
    return deployments.filter(array_contains("addons", addon))


def get_template_body(file_name: str) -> Column:
    """Look up a profile's template body by file name; null if there is no match."""
    return map_from_entries("templates")[file_name]


def answer_matches(entry: Column) -> Column:
    """Check whether a link or overlay rule applies to a profile: it has no input key, or the answer equals its value."""
    input_key = entry["input_key"]
    return input_key.isNull() | (col("answers")[input_key] == entry["input_value"])


def allows_cloud(clouds: ColumnOrName) -> Column:
    """Check whether a catalog entry's ``clouds`` list contains the row's ``cloud``. An empty list allows any cloud."""
    return (size(compact_or_empty(clouds)) == 0) | null_safe_contains(
        clouds, col("cloud")
    )
