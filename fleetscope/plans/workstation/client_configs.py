"""Jobs for client configs: the users, clusters and contexts a workstation uses to connect to its deployments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    least,
    lit,
    size,
    struct,
    substring,
    to_json,
    try_variant_get,
    when,
)

from fleetscope.functions.lists import format_key_value_pairs
from fleetscope.functions.times import utc_text
from fleetscope.functions.yaml_text import json_to_yaml
from fleetscope.operators.events import latest, latest_value
from fleetscope.operators.joins import join_skewed
from fleetscope.operators.ordered import ChunkedOrdering, with_row_number
from fleetscope.sinks.outputs import OutputWriter
from fleetscope.sources.tables import Source, read_table
from fleetscope.sources.yaml_files import with_yaml_content
from fleetscope.storage import checkpoint_df

BACKUP_PREFIX = "config.backup."
MAX_BACKUPS = 10

# Maps each config section to the field that holds its entries' settings.
_SECTIONS = {"users": "user", "clusters": "cluster", "contexts": "context"}
# Fetched configs take precedence over the existing config, and later fetches over earlier ones.
_LAYER_PRECEDENCE = "model IS NOT NULL, ts, seq"
_RENAMED_CONTEXT_SETTINGS = """
    map_concat(map_filter(settings, (key, _) -> key NOT IN ('cluster', 'user')),
               map('cluster', model::variant, 'user', model::variant))"""
_SCALAR_SETTINGS = """
    transform(filter(map_entries(settings), setting -> schema_of_variant(setting.value) = 'STRING'),
              setting -> named_struct('key', setting.key, 'value', string(setting.value)))"""


def _extract_named_entries(section: str) -> Column:
    """Extract a section's entries as ``(name, settings)`` structs, skipping unnamed entries."""
    settings_field = _SECTIONS[section]
    section_schema = (
        f"array<struct<name: string, {settings_field}: map<string, variant>>>"
    )
    entries_sql = (
        f"nvl(try_variant_get(content, '$.{section}', '{section_schema}'), array())"
    )
    return expr(
        f"""transform(filter({entries_sql}, entry -> entry.name != ''),
                      entry -> named_struct('name', entry.name, 'settings', nvl(entry.{settings_field}, map())))"""
    )


def parse_config_layers(config_files: DataFrame) -> DataFrame:
    """Parse each host's latest config and latest fetched config per model, setting ``reason`` for invalid ones."""
    candidates = config_files.filter(
        "(file_name = 'config' AND model IS NULL) OR (file_name = 'config.new' AND model IS NOT NULL)"
    )
    parsed = (
        with_yaml_content(latest(candidates, ["host", "model"]))
        .withColumn(
            "own_context", try_variant_get("content", "$['current-context']", "string")
        )
        .withColumns(
            {section: _extract_named_entries(section) for section in _SECTIONS}
        )
    )
    is_incomplete = isnotnull("model") & (least(*map(size, _SECTIONS)) == 0)
    return parsed.withColumn(
        "reason", coalesce("reason", when(is_incomplete, "incomplete"))
    ).drop("content")


def merge_config_entries(layers: DataFrame) -> DataFrame:
    """Merge config layers, keeping the highest-precedence entry per host, section and name.

    Before merging, each fetched config's first user, cluster and context are renamed after its model,
    and that context is updated to reference the other two. Entries from higher-precedence layers
    replace others entirely. Within a file, the first entry takes precedence.
    """
    section_pairs_sql = ", ".join(f"'{section}', {section}" for section in _SECTIONS)
    entries = (
        layers.selectExpr(
            "host",
            "model",
            "ts",
            "seq",
            f"explode(map({section_pairs_sql})) AS (section, entries)",
        )
        .selectExpr("* EXCEPT (entries)", "posexplode(entries) AS (pos, entry)")
        .selectExpr(
            "* EXCEPT (entry)", "entry.*", "model IS NOT NULL AND pos = 0 AS renamed"
        )
        .withColumn(
            "settings",
            expr(
                f"IF(renamed AND section = 'contexts', {_RENAMED_CONTEXT_SETTINGS}, settings)"
            ),
        )
    )
    return (
        entries.groupBy(
            "host", "section", expr("IF(renamed, model, name) AS entry_name")
        )
        .agg(
            expr(
                f"max_by(struct(settings, model AS from_model), struct({_LAYER_PRECEDENCE}, -pos)) AS winner"
            )
        )
        .select("host", "section", "entry_name", "winner.*")
    )


def _summarise_hosts(layers: DataFrame) -> DataFrame:
    """Compute each host's post-merge ``current_context``, latest fetch time and entry count."""
    return layers.groupBy("host").agg(
        expr(
            f"max_by(nvl(model, own_context), struct({_LAYER_PRECEDENCE})) AS current_context"
        ),
        expr("max(ts) FILTER (WHERE model IS NOT NULL) AS fetched_at"),
        F.sum(sum(map(size, _SECTIONS))).alias("entry_count"),
    )


def _render_config_documents(hosts: DataFrame, entries: DataFrame) -> DataFrame:
    """Render each host's merged config as a YAML document, returning ``(host, body)``."""
    section_aggs = (
        f"""array_sort(
                collect_list(named_struct('name', entry_name, '{settings_field}', settings))
                    FILTER (WHERE section = '{section}'),
                (one, other) -> IF(one.name < other.name, -1, 1)) AS {section}"""
        for section, settings_field in _SECTIONS.items()
    )
    empty_hosts = hosts.filter("entry_count = 0").select("host")
    document = struct(col("current_context").alias("current-context"), *_SECTIONS)
    return (
        join_skewed(
            entries.unionByName(empty_hosts, allowMissingColumns=True), hosts, ["host"]
        )
        .groupBy("host", "current_context")
        .agg(*map(expr, section_aggs))
        .select(
            "host",
            json_to_yaml(to_json(document, {"ignoreNullFields": "true"})).alias("body"),
        )
    )


def client_config_merge(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Merge configs fetched from deployments into each workstation's config and make the latest context current.

    Writes ``merged_configs`` (one YAML document per host), ``backups`` of the replaced configs (named
    with the latest fetch timestamp) and ``rejected_configs``.
    """
    layers = checkpoint_df(
        parse_config_layers(read_table(spark, source, "config_files"))
    )
    valid_layers = layers.filter("reason IS NULL")
    entries = merge_config_entries(valid_layers)
    hosts = _summarise_hosts(valid_layers)
    backups = (
        layers.filter("model IS NULL")
        .join(hosts.filter("fetched_at IS NOT NULL"), "host")
        .select(
            "host",
            concat(lit(BACKUP_PREFIX), utc_text("fetched_at")).alias("file_name"),
            "body",
        )
    )
    OutputWriter(spark, out_dir, "client_config_merge").tables(
        merged_configs=_render_config_documents(hosts, entries),
        backups=backups,
        rejected_configs=layers.filter("reason IS NOT NULL").select(
            "seq", "host", "model", "file_name", "reason"
        ),
    )
    return join_skewed(entries, hosts, ["host"]).select(
        "host",
        "section",
        "entry_name",
        coalesce(format_key_value_pairs(expr(_SCALAR_SETTINGS)), lit("")).alias(
            "settings"
        ),
        "from_model",
        "current_context",
    )


def client_config_lint(spark: SparkSession, source: Source) -> DataFrame:
    """Find dangling references and unused entries in each workstation's merged config.

    An entry is 'missing' if a context or the current-context setting references it but it does not
    exist. A user or cluster is 'unused' if no context references it, so its credential could be revoked.
    """
    layers = checkpoint_df(
        parse_config_layers(read_table(spark, source, "config_files"))
        .filter("reason IS NULL")
        .drop("body")
    )
    entries = merge_config_entries(layers)
    refs_sql = "stack(2, 'users', string(settings['user']), 'clusters', string(settings['cluster']))"
    user_cluster_refs = entries.filter("section = 'contexts'").selectExpr(
        "host", f"{refs_sql} AS (section, entry_name)"
    )
    context_refs = _summarise_hosts(layers).selectExpr(
        "host", "'contexts' AS section", "current_context AS entry_name"
    )
    references = user_cluster_refs.unionByName(context_refs).dropna().distinct()
    return (
        entries.join(
            references.withColumn("is_named", lit(True)), references.columns, "full"
        )
        .filter("settings IS NULL OR (is_named IS NULL AND section != 'contexts')")
        .selectExpr(*references.columns, "IF(is_named, 'missing', 'unused') AS problem")
    )


def retention_purge(
    spark: SparkSession, source: Source, keep: int = MAX_BACKUPS
) -> DataFrame:
    """List the config backups to delete, retaining the last ``keep`` per workstation in file name order."""
    backup_files = read_table(spark, source, "config_files").filter(
        col("file_name").startswith(BACKUP_PREFIX)
    )
    backups = (
        backup_files.withColumn(
            "size_bytes", expr("bigint(nvl(octet_length(body), 0))")
        )
        .groupBy("host", "file_name")
        .agg(latest_value("size_bytes").alias("size_bytes"))
    )
    # File names end in a timestamp, so this prefix groups them by hour. Ranking still uses the full name.
    hour_prefix = substring("file_name", 1, len(f"{BACKUP_PREFIX}YYYY-MM-DDThh"))
    newest_first = ChunkedOrdering(
        ["host"], ["file_name"], hour_prefix, descending=True
    ).sized_on(backup_files)
    return (
        with_row_number(backups, newest_first, "age_rank")
        .filter(col("age_rank") > keep)
        .selectExpr("host", "file_name", "int(age_rank) AS age_rank", "size_bytes")
    )
