"""Strict JSON parsing."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, map_keys, size, when

from fleetscope.functions.columns import ColumnOrName, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"


def parse_json_strict(text: ColumnOrName, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless the entire string is exactly one such JSON value.

    On its own, ``from_json`` ignores trailing content and returns partial results for malformed input.
    Wrapping the text in an envelope detects both in one pass. Input that escapes its enclosing array
    adds a key to the envelope, and cannot close the envelope without knowing the random sentinel key.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL_KEY}":{{"":['), text, lit(f'],"{_SENTINEL_KEY}":[]}}}}')
    )
    parsed = from_json(
        envelope,
        f"{_SENTINEL_KEY} map<string, array<{data_type}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(record: Column) -> Column:
        is_valid = (
            map_keys(record[_SENTINEL_KEY]) == lit(["", _SENTINEL_KEY])
        ) & record["corrupt"].isNull()
        payload = record[_SENTINEL_KEY][""]
        return when(is_valid & (size(payload) == 1), get(payload, 0))

    return let(parsed, unwrap)
