"""Helpers for string columns. Comparisons are exact, digits are ASCII 0-9, and lines end with LF or CRLF."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_position,
    base64,
    concat_ws,
    get,
    lit,
    map_keys,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from fleetscope.functions.columns import ColumnOrName, as_column, let

WHITESPACE = " \t\r\n"
LINE_END_PATTERN = r"\r?\n"
_ANSI_ESCAPE = "\x1b"
_ANSI_COLOUR_PATTERN = r"\x1b\[[0-9;]*m"
_NEVER_MATCH_PATTERN = "(?!)"


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return when(text != "", text)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_lines(text: ColumnOrName) -> Column:
    """Split the text into lines, dropping the line endings."""
    return split(text, LINE_END_PATTERN)


def first_line(text: ColumnOrName) -> Column:
    """Return the first line of the text without trimming whitespace."""
    return get(split(text, LINE_END_PATTERN, 2), 0)


def find_first_matching_line(text: ColumnOrName, pattern: str) -> Column:
    """Return ``(line_no, capture)`` for the first line matching ``pattern`` (1-based), or null if none matches."""

    def search(lines: Column) -> Column:
        line_no = array_position(
            transform(lines, lambda line: line.rlike(pattern)), True
        ).cast("int")
        capture = regexp_extract(get(lines, line_no - 1), pattern, 1)
        return when(
            line_no > 0, struct(line_no.alias("line_no"), capture.alias("capture"))
        )

    return let(split_lines(text), search)


def without_colours(text: ColumnOrName) -> Column:
    """Strip ANSI colour codes in a single pass."""
    text = as_column(text)
    return when(
        text.contains(_ANSI_ESCAPE), regexp_replace(text, _ANSI_COLOUR_PATTERN, "")
    ).otherwise(text)


def remove_double_quotes(text: ColumnOrName) -> Column:
    """Remove all double quotes from the text."""
    return replace(text, lit('"'))


def parse_unsigned_int(text: ColumnOrName) -> Column:
    """Parse a string of 1 to 9 digits as an integer, returning null for any other input."""
    return regexp_substr(text, lit(r"\A[0-9]{1,9}\z")).cast("int")


def base64_text(text: ColumnOrName) -> Column:
    """Encode the text's UTF-8 bytes as standard padded base64 without line breaks."""
    return replace(base64(as_column(text).cast("binary")), lit("\r\n"))


def fill_placeholders(template: ColumnOrName, replacements: ColumnOrName) -> Column:
    """Replace each placeholder in ``template`` with its value from the ``replacements`` map.

    Substitution is a single left-to-right pass that matches the longest key at each position, so
    values that look like placeholders or regular expressions are inserted literally.
    """
    replacements = as_column(replacements)
    # Sort descending so each key precedes its prefixes, since regex alternation takes the first match.
    escaped_keys = transform(
        sort_array(map_keys(replacements), asc=False),
        lambda key: regexp_replace(key, r"\p{Punct}", r"\\$0"),
    )

    def substitute(pattern: Column) -> Column:
        segments = zip_with(
            split(template, pattern),
            regexp_extract_all(template, pattern, 0),
            lambda literal, key: concat_ws("", literal, replacements[key]),
        )
        return array_join(segments, "")

    return let(concat_ws("|", escaped_keys, lit(_NEVER_MATCH_PATTERN)), substitute)
