"""Parse hardware specs and constraints: space-separated ``KEY=VALUE`` pairs, keeping the last value per key."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from fleetscope.functions.columns import ColumnOrName
from fleetscope.functions.lists import last_per_key, format_key_value_pairs
from fleetscope.functions.text import null_if_empty, parse_unsigned_int

# A megabyte is 2**-20 of the largest unit, so digits past the 20th decimal place cannot affect the floored result.
_SIZE_PATTERN = r"\A([0-9]{1,9}(?:\.[0-9]{1,20})?)(?:(?<=\.[0-9]{20})[0-9]+)?[MGT]?\z"


def extract_hardware_value(text: ColumnOrName, key: str) -> Column:
    """Return the last value for ``key``, which may be empty, or null if the key is missing."""
    values = regexp_extract_all(text, lit(rf"(?:\A| ){re.escape(key)}=([^ ]*)"), 1)
    return try_element_at(values, lit(-1))


def megabytes(size: Column) -> Column:
    """Convert a size such as ``512``, ``512M``, ``7.5G`` or ``2T`` to whole megabytes, or null if invalid."""
    amount = regexp_extract(size, _SIZE_PATTERN, 1).try_cast("decimal(29,20)")
    multiplier = (
        when(size.endswith("G"), 1024)
        .when(size.endswith("T"), 1024 * 1024)
        .otherwise(1)
    )
    return floor(amount * multiplier.cast("decimal(7,0)")).cast("bigint")


def parse_capacities(text: ColumnOrName) -> dict[str, Column]:
    """Return columns for cores, memory (MB) and disk (MB), keyed by their names in the hardware spec."""
    return {
        "cores": parse_unsigned_int(extract_hardware_value(text, "cores")),
        "mem": megabytes(extract_hardware_value(text, "mem")),
        "root-disk": megabytes(extract_hardware_value(text, "root-disk")),
    }


def zone(text: ColumnOrName) -> Column:
    """Return the availability zone, or null if it is missing or empty."""
    return null_if_empty(extract_hardware_value(text, "availability-zone"))


def canonical_hardware(text: ColumnOrName) -> Column:
    """Normalize a hardware spec to the last pair per key, sorted by key. Return null if it has no pairs."""
    items = F.filter(split(text, " "), lambda item: item.contains("="))
    pairs = transform(items, lambda item: split(item, "=", 2))
    entries = transform(
        pairs, lambda pair: struct(pair[0].alias("key"), pair[1].alias("value"))
    )
    return format_key_value_pairs(last_per_key(entries), " ")
