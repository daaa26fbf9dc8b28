"""Central log store, log search and secret redaction."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    isnotnull,
    lit,
    regexp_extract_all,
    size,
    transform,
    when,
)

from fleetscope.functions.columns import materialize_column
from fleetscope.functions.text import without_colours
from fleetscope.operators.events import deduplicate_events
from fleetscope.operators.joins import semi_join_skewed
from fleetscope.sinks.event_store import EventStore
from fleetscope.sinks.outputs import OutputWriter
from fleetscope.sources.catalog import build_model_profiles
from fleetscope.sources.logs import (
    IGNORED_ERROR_PATTERN,
    RECORD_SCHEMA,
    ERROR_PATTERN,
    parse_log_records,
)
from fleetscope.sources.tables import Source, read_table, read_tables

MASK = "***"

_TOKEN_DELIMITERS = r""" \t\r\n=,'\""""
_TOKEN_PATTERN = f"[^{_TOKEN_DELIMITERS}]+"


def open_log_store(spark: SparkSession, path: str) -> EventStore:
    """Open the log store at ``path``, partitioned by day and level."""
    return EventStore(spark, path, RECORD_SCHEMA, ["log_day", "level"])


def read_log_store(
    spark: SparkSession,
    path: str,
    days: Iterable[dt.date] | None = None,
    levels: Iterable[str] | None = None,
) -> DataFrame:
    """Read stored records, optionally filtered by day and level. Other partitions are pruned."""
    records = open_log_store(spark, path).read(days)
    return records if levels is None else records.filter(col("level").isin(*levels))


def parsed_log_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated, typed log records for use without a store. Unparseable lines are kept and flagged."""
    return parse_log_records(read_table(spark, source, "log_lines").distinct())


def log_store_load(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Parse the log lines, load them into ``store`` and return all stored records.

    Only the affected day partitions are rewritten, so reloading a full day or just its late-arriving
    lines does not create duplicates.
    """
    writer = OutputWriter(spark, out_dir, "log_store_load")
    writer.quarantine(source, "log_lines")
    path = writer.path("store")
    open_log_store(spark, path).reload(
        parse_log_records(read_table(spark, source, "log_lines"))
    )
    return read_log_store(spark, path)


def log_search(
    spark: SparkSession,
    source: Source,
    wanted: str = ERROR_PATTERN,
    unwanted: str | None = IGNORED_ERROR_PATTERN,
    ignore_case: bool = True,
) -> DataFrame:
    """Return the lines that match the regex ``wanted`` but not ``unwanted``, with all matched substrings.

    Colour codes are stripped first. ``ignore_case`` applies only to ASCII letters.
    """
    flags = "(?i)" if ignore_case else ""
    matched_lines = (
        read_table(spark, source, "log_lines")
        .withColumn("text", without_colours("line"))
        .withColumn(
            "matches",
            materialize_column(regexp_extract_all("text", lit(flags + wanted), 0)),
        )
        .filter("size(matches) > 0")
    )
    if unwanted:
        matched_lines = matched_lines.filter(~col("text").rlike(flags + unwanted))
    return deduplicate_events(
        matched_lines,
        "ts",
        "host",
        size("matches").alias("hits"),
        array_join("matches", ",").alias("matched"),
    )


def extract_secrets(deployments: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return the distinct non-empty values of password inputs as a ``token`` column."""
    return (
        build_model_profiles(
            deployments.select("model", "recipe", "addons", "answers"), recipes
        )
        .select("answers", inline("input_specs"))
        .filter("input_type = 'password'")
        .selectExpr("answers[input_key] AS token")
        .filter("token != ''")
        .distinct()
    )


def _is_leaked(piece: Column) -> Column:
    return array_contains("leaked", piece)


def log_secret_redaction(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Mask tokens that exactly match any deployment's password and return the affected lines.

    Secrets are only joined as data, so they never appear in query plans, logs or error messages.
    Writes ``masked_lines``: all lines, deduplicated, with colour codes stripped and secrets masked.
    """
    log_lines, deployments, recipes = read_tables(
        spark, source, "log_lines", "deployments", "recipes"
    )
    cleaned_lines = log_lines.withColumn("line", without_colours("line"))
    tokens = cleaned_lines.select(
        "seq",
        explode(regexp_extract_all("line", lit(_TOKEN_PATTERN), 0)).alias("token"),
    )
    leaks = (
        semi_join_skewed(
            tokens, extract_secrets(deployments, recipes), "token", spread_by="seq"
        )
        .groupBy("seq")
        .agg(collect_set("token").alias("leaked"))
    )
    line_tokens = when(
        isnotnull("leaked"),
        regexp_extract_all("line", lit(f"{_TOKEN_PATTERN}|[{_TOKEN_DELIMITERS}]+"), 0),
    )
    masked_text = array_join(
        transform(
            line_tokens, lambda piece: when(_is_leaked(piece), MASK).otherwise(piece)
        ),
        "",
    )
    masked_lines = (
        cleaned_lines.dropDuplicates(["seq"])
        .join(leaks, "seq", "left")
        .withColumns(
            {
                "leaks": array_size(F.filter(line_tokens, _is_leaked)),
                "line": coalesce(masked_text, "line"),
            }
        )
        .fillna(0, "leaks")
        .drop("leaked")
    )
    stored_lines = OutputWriter(spark, out_dir, "log_secret_redaction").table(
        "masked_lines", masked_lines
    )
    return stored_lines.filter("leaks > 0").selectExpr(
        "seq", "ts", "host", "leaks", "line AS masked_line"
    )
