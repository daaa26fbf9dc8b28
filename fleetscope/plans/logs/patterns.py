"""Frequent pattern detection and template mining for log messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    bool_or,
    col,
    count,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fleetscope.operators.events import deduplicate_events
from fleetscope.operators.joins import broadcast_if_small, join_skewed
from fleetscope.sinks.outputs import OutputWriter
from fleetscope.sources.logs import parse_log_records
from fleetscope.sources.tables import Source, read_table
from fleetscope.storage import checkpoint_df, materialise_as_parquet

WILDCARD = "<*>"

_DELIMITERS = r""" \t\r\n=,:;'"()\[\]"""
_WORD_PATTERN = f"[^{_DELIMITERS}]+"
_WORD_WITH_DIGIT_PATTERN = (
    f"(?<![^{_DELIMITERS}])[^{_DELIMITERS}0-9]*+[0-9][^{_DELIMITERS}]*"
)


def frequent_log_patterns(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Return exact counts of the patterns that each account for at least ``min_share`` of the log.

    A pattern is a message with its numbers replaced by '#'.
    """
    records = parse_log_records(
        read_table(spark, source, "log_lines").filter("line IS NOT NULL")
    )
    patterns = deduplicate_events(
        records, regexp_replace("message", "[0-9]+", "#").alias("pattern")
    )
    counts = patterns.groupBy("pattern").agg(count("*").alias("n_lines"))
    return counts.filter(
        col("n_lines") / counts.agg(F.sum("n_lines")).scalar() >= min_share
    )


def _extract_words(text_col: str) -> Column:
    return regexp_extract_all(text_col, lit(_WORD_PATTERN), 0)


def _tokenize_template() -> Column:
    """Split the ``template`` column into word and delimiter tokens."""
    return regexp_extract_all("template", lit(f"{_WORD_PATTERN}|[{_DELIMITERS}]+"), 0)


def _is_constant_token(piece: Column) -> Column:
    return piece.rlike(_WORD_PATTERN) & (piece != WILDCARD)


def _build_word_contexts(templates: DataFrame) -> DataFrame:
    """Return ``(template_id, word, context, constants)`` for each distinct word per template, including wildcards.

    A word's *context* is its template with that word replaced by a wildcard. A template is hashed as the
    XOR of its token hashes, so each context hash can be derived without building the context string.
    """
    return (
        templates.select(
            xxhash64("template").alias("template_id"),
            _tokenize_template().alias("pieces"),
        )
        .withColumn(
            "constants", size(array_distinct(F.filter("pieces", _is_constant_token)))
        )
        .withColumn(
            "whole",
            expr(
                "aggregate(transform(pieces, (p, at) -> xxhash64(at, p)), 0L, (x, h) -> x ^ h)"
            ),
        )
        .select(
            "template_id",
            "constants",
            "whole",
            posexplode("pieces").alias("at", "word"),
        )
        .filter(col("word").rlike(_WORD_PATTERN))
        .groupBy("template_id", "constants", "whole", "word")
        .agg(
            expr(
                f"whole ^ bit_xor(xxhash64(at, word) ^ xxhash64(at, '{WILDCARD}')) AS context"
            )
        )
    )


def _find_variable_words(shapes: DataFrame, min_variety: int) -> DataFrame:
    """Return ``(template_id, words)`` with the words that vary across otherwise identical templates."""
    word_contexts = checkpoint_df(
        _build_word_contexts(shapes.select("template").distinct())
    )
    variable_contexts = (
        word_contexts.groupBy("context")
        .agg(
            count("*").alias("variety"),
            bool_or(col("word") == WILDCARD).alias("is_template"),
        )
        .filter((col("variety") >= min_variety) | expr("is_template AND variety > 1"))
    )
    return (
        join_skewed(
            word_contexts.filter((col("word") != WILDCARD) & (col("constants") > 1)),
            variable_contexts,
            ["context"],
        )
        .groupBy("template_id", "constants")
        .agg(
            expr(
                "sort_array(collect_list(struct(variety, context, word)), false).word AS by_variety"
            )
        )
        .selectExpr("template_id", "slice(by_variety, 1, constants - 1) AS words")
    )


def _generalise_templates(shapes: DataFrame, variable_words: DataFrame) -> DataFrame:
    masked_tokens = transform(
        _tokenize_template(),
        lambda piece: when(array_contains("words", piece), WILDCARD).otherwise(piece),
    )
    return (
        shapes.withColumn("template_id", xxhash64("template"))
        .join(variable_words, "template_id", "left")
        .select("shape", "n_lines", array_join(masked_tokens, "").alias("template"))
    )


def log_template_mining(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    min_variety: int = 4,
) -> DataFrame:
    """Assign every log line to a learned template such as ``polling <*>: not settled``, with its ``fields`` as JSON.

    Words containing a digit are replaced by wildcards first, which reduces the log to its distinct shapes.
    A word also becomes a wildcard if otherwise identical templates have a wildcard or at least
    ``min_variety`` distinct words in its position. This repeats until no template changes. A template's
    only remaining constant word is never replaced.

    Multiline messages, such as stack traces, are mined line by line: the first line determines the template,
    and ``continuation`` lists the templates and fields of the rest. Substituting the fields for the wildcards
    reconstructs the exact message. Null messages are treated as empty. Writes ``assignments``, and
    ``templates`` with their line counts.
    """
    records = parse_log_records(read_table(spark, source, "log_lines")).fillna(
        "", "message"
    )
    lines = checkpoint_df(
        deduplicate_events(records, "message")
        .select("seq", posexplode(split("message", "\n")).alias("line_no", "text"))
        .withColumn("shape", regexp_replace("text", _WORD_WITH_DIGIT_PATTERN, WILDCARD))
    )
    shapes = (
        lines.groupBy("shape")
        .agg(count("*").alias("n_lines"))
        .withColumn("template", col("shape"))
    )
    shapes = checkpoint_df(shapes)
    while not (
        variable_words := checkpoint_df(_find_variable_words(shapes, min_variety))
    ).isEmpty():
        shapes = materialise_as_parquet(_generalise_templates(shapes, variable_words))
    shapes = shapes.withColumn("template_id", xxhash64("template"))
    templates = shapes.groupBy("template_id", "template").agg(
        F.sum("n_lines").alias("n_lines")
    )

    fields = zip_with(
        _extract_words("template"),
        _extract_words("text"),
        lambda template_word, word: when(template_word == WILDCARD, word),
    )
    assigned_lines = lines.join(broadcast_if_small(shapes), "shape").withColumn(
        "fields", array_compact(fields)
    )
    continuations = (
        assigned_lines.filter("line_no > 0")
        .groupBy("seq")
        .agg(
            expr(
                "to_json(sort_array(collect_list(struct(line_no, template_id, fields)))) AS continuation"
            )
        )
    )
    assignments = (
        assigned_lines.filter("line_no = 0")
        .selectExpr("seq", "template_id", "template", "to_json(fields) AS fields")
        .join(continuations, "seq", "left")
    )
    writer = OutputWriter(spark, out_dir, "log_template_mining")
    return writer.tables(assignments=assignments, templates=templates)["assignments"]
