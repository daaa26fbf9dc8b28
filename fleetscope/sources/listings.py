"""Parsers for cloud resource listings in three formats.

* ``json``: an array of objects;
* ``csv``: a header line and data lines, with optional double quotes around cells;
* ``table``: pipe-delimited lines, the first of which is the header.

A listing is *readable* if it is a single JSON array or its header has an id column. Each listing is a full
snapshot of one resource kind, so a model's *current inventory* is the latest readable listing of each kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    get,
    lit,
    map_keys,
    map_values,
    posexplode,
    posexplode_outer,
    transform,
    when,
)

from fleetscope.functions.columns import let
from fleetscope.functions.json_text import parse_json_strict
from fleetscope.functions.lists import null_safe_contains
from fleetscope.functions.text import LINE_END_PATTERN, ascii_lower
from fleetscope.operators.events import latest, split_latest_and_rejected

# Maps lowercase listing column names to resource column names.
_COLUMN_MAPPING = {
    "id": "resource_id",
    "name": "res_name",
    "parent_kind": "parent_kind",
    "parent_id": "parent_id",
    "detail": "detail",
}
_CSV_CELL_PATTERN = '("(?:[^"]++|"")*+"|[^,]*),'
_TABLE_CELL_PATTERN = "[|]([^|]*)(?=[|])"

# The header and data lines of a csv or table listing.
_TEXT_LINES = rf"""
    filter(split(body, r'{LINE_END_PATTERN}'),
           line -> CASE layout WHEN 'csv' THEN line != '' WHEN 'table' THEN startswith(line, '|') END)"""
_LINE_CELLS = f"""
    CASE layout
        WHEN 'table' THEN transform(regexp_extract_all(line, '{_TABLE_CELL_PATTERN}'), cell -> trim(cell))
        WHEN 'csv' THEN transform(regexp_extract_all(line || ',', '{_CSV_CELL_PATTERN}'), cell ->
            IF(cell LIKE '"%"', replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell))
    END"""
_JSON_OBJECTS = "transform(from_json(body, 'array<string>'), item -> from_json(item, 'map<string, string>'))"


def _select_known_cells(column_names: Column, cells: Column) -> Column:
    """Select cells in ``_COLUMN_MAPPING`` order, given lowercase column names. Missing columns yield null."""
    return transform(
        lit(list(_COLUMN_MAPPING)),
        lambda column: get(cells, array_position(column_names, column).cast("int") - 1),
    )


def _parse_header() -> Column:
    """Return the lowercase column names of a csv or table listing."""
    return transform(
        expr(f"get(transform(slice({_TEXT_LINES}, 1, 1), line -> {_LINE_CELLS}), 0)"),
        ascii_lower,
    )


def _parse_entries() -> Column:
    """Parse each entry of a readable listing into an array of cells in ``_COLUMN_MAPPING`` order."""
    json_entries = transform(
        expr(_JSON_OBJECTS),
        lambda fields: let(
            transform(map_keys(fields), ascii_lower),
            lambda names: _select_known_cells(names, map_values(fields)),
        ),
    )
    data_rows = expr(
        f"transform(filter({_TEXT_LINES}, (_, at) -> at > 0), line -> {_LINE_CELLS})"
    )
    text_entries = let(
        _parse_header(),
        lambda names: transform(
            data_rows, lambda cells: _select_known_cells(names, cells)
        ),
    )
    return when(col("layout") == "json", json_entries).otherwise(text_entries)


def is_readable() -> Column:
    """Check whether the listing in the ``layout`` and ``body`` columns is readable."""
    is_array = parse_json_strict("body", "array<string>").isNotNull()
    return when(col("layout") == "json", is_array).otherwise(
        null_safe_contains(_parse_header(), lit("id"))
    )


def explode_resources(
    readable_listings: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Return one row per entry that has an id, with a zero-based index in ``pos``. Empty cells become null.

    With ``keep_empty``, a listing without resources produces one row with a null id.
    """
    explode = posexplode_outer if keep_empty else posexplode
    entries_with_id = F.filter(_parse_entries(), lambda cells: cells[0] != "")
    exploded_df = readable_listings.select(
        "seq", "model", "kind", "ts", explode(entries_with_id).alias("pos", "cells")
    )
    value_exprs = (
        f"nullif(cells[{index}], '') AS {name}"
        for index, name in enumerate(_COLUMN_MAPPING.values())
    )
    return exploded_df.selectExpr("seq", "pos", "model", "kind", "ts", *value_exprs)


def _filter_by_kinds(listings: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    return listings.filter(col("kind").isin(*kinds)) if kinds else listings


def get_current_listings(listings: DataFrame, *kinds: str) -> DataFrame:
    """Return the latest readable listing per model and kind, optionally filtered to ``kinds``."""
    return latest(
        _filter_by_kinds(listings, kinds).filter(is_readable()), ["model", "kind"]
    )


def get_current_and_unreadable_listings(
    listings: DataFrame, *kinds: str
) -> tuple[DataFrame, DataFrame]:
    """Return the current listings and the unreadable listings of the same kinds, using a single scan."""
    return split_latest_and_rejected(
        _filter_by_kinds(listings, kinds), ["model", "kind"], is_readable()
    )


def get_current_inventory(listings: DataFrame, *kinds: str) -> DataFrame:
    """Return one row per resource in the listings from ``get_current_listings``."""
    return explode_resources(get_current_listings(listings, *kinds))
