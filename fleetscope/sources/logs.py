"""Parsers for collected log lines.

After colour codes are stripped, a line has one of three formats:

* *tagged*: ``deploy/RECIPE: [DEBUG|INFO] (CONTROLLER:MODEL) MESSAGE``, the only format that includes a model;
* *plain*: ``[info] MESSAGE`` or ``[test] MESSAGE``;
* anything else, in which case the entire line becomes the message, with level OTHER.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, regexp_extract

from fleetscope.functions.columns import ColumnOrName, as_column, materialize_column
from fleetscope.functions.text import without_colours
from fleetscope.functions.times import utc_day

RECORD_SCHEMA = """
    seq bigint, ts timestamp, log_day date, host string, origin string, level string,
    recipe string, controller string, model string, message string, parsed boolean"""

# A line counts as an error if it matches ERROR_PATTERN but not IGNORED_ERROR_PATTERN.
ERROR_PATTERN = "error|fail(ed|ure)?|timeout"
IGNORED_ERROR_PATTERN = "ignored"

_NAME_PATTERN = r"[^ \t\r\n:()]++"
_PREFIX_PATTERN = rf"\A(?:deploy/{_NAME_PATTERN}: \[(?:DEBUG|INFO)\] \({_NAME_PATTERN}:{_NAME_PATTERN}\)|\[info\]|\[test\]) "


def parse_log_records(log_lines: DataFrame) -> DataFrame:
    """Parse each input line into a ``RECORD_SCHEMA`` record. Supports batch and streaming DataFrames."""
    # Extract the prefix with a single regex, then split it on delimiters that cannot appear in names.
    prefixed_df = (
        log_lines.withColumns(
            {"text": without_colours("line"), "log_day": utc_day("ts")}
        )
        .withColumn(
            "prefix",
            materialize_column(
                coalesce(regexp_extract("text", _PREFIX_PATTERN, 0), lit(""))
            ),
        )
        .withColumn(
            "tag", expr("IF(startswith(prefix, 'deploy/'), substr(prefix, 8), NULL)")
        )
    )
    return prefixed_df.selectExpr(
        "seq",
        "ts",
        "log_day",
        "host",
        "origin",
        """CASE WHEN prefix = '' THEN 'OTHER' WHEN prefix = '[test] ' THEN 'TEST'
                WHEN contains(prefix, ' [DEBUG] ') THEN 'DEBUG' ELSE 'INFO' END AS level""",
        "substring_index(tag, ':', 1) AS recipe",
        "substring_index(substring_index(tag, '(', -1), ':', 1) AS controller",
        "substring_index(substring_index(tag, ':', -1), ')', 1) AS model",
        "substr(text, length(prefix) + 1) AS message",
        "prefix != '' AS parsed",
    )


def parse_model_log_records(log_lines: DataFrame) -> DataFrame:
    """Parse log lines and keep only the records that have a model."""
    return parse_log_records(log_lines).filter("model IS NOT NULL")


def is_error_message(message: ColumnOrName) -> Column:
    """Check whether a message matches ``ERROR_PATTERN`` but not ``IGNORED_ERROR_PATTERN``, ignoring case."""
    message = as_column(message)
    return message.rlike(f"(?i){ERROR_PATTERN}") & ~message.rlike(
        f"(?i){IGNORED_ERROR_PATTERN}"
    )
