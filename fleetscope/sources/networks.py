"""Network request parsing and validation. A *current request* is the latest one per model and network name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, get, regexp_extract, transform

from fleetscope.functions.addresses import (
    address_number,
    cidr_block_size,
    cidr_block_start,
)
from fleetscope.functions.columns import materialize_column
from fleetscope.operators.events import latest

_CIDR_PATTERN = r"\A([^/]*)/([1-9]|[12][0-9]|30)\z"
_RANGE_PATTERN = r"\A([^:]*):([^:]*)\z"
_OPTIONAL_TEXT_COLUMNS = ["network_type", "gateway", "floating_range", "dns", "router"]
_VALIDATION_ERROR_EXPR = """
    CASE WHEN first_address IS NULL THEN 'bad_cidr'
         WHEN gateway IS NOT NULL AND (gateway_address BETWEEN first_address AND last_address) IS NOT TRUE
              THEN 'bad_gateway'
         WHEN floating_range IS NOT NULL
              AND (first_address <= range_start AND range_start <= range_end AND range_end <= last_address) IS NOT TRUE
              THEN 'bad_range'
    END"""


def get_current_requests(subnet_requests: DataFrame) -> DataFrame:
    """Return the current requests with empty optional strings as null, numeric addresses and a validation result.

    Adds ``prefix_length``, ``block_size``, ``first_address`` and ``last_address`` (host bits are
    ignored), ``gateway_address``, ``range_start`` and ``range_end``. ``problem`` is null for a valid
    request, otherwise the first of 'bad_cidr', 'bad_gateway' and 'bad_range' that applies.
    """
    latest_df = latest(
        subnet_requests.filter("net_name != '' AND model IS NOT NULL"),
        ["model", "net_name"],
    )
    address_strings = array(
        regexp_extract("cidr", _CIDR_PATTERN, 1),
        "gateway",
        regexp_extract("floating_range", _RANGE_PATTERN, 1),
        regexp_extract("floating_range", _RANGE_PATTERN, 2),
    )
    parsed_df = (
        latest_df.replace("", None, _OPTIONAL_TEXT_COLUMNS)
        .withColumn(
            "prefix_length", regexp_extract("cidr", _CIDR_PATTERN, 2).try_cast("int")
        )
        .withColumn("block_size", cidr_block_size("prefix_length"))
        .withColumn(
            "numbers", materialize_column(transform(address_strings, address_number))
        )
        .withColumn("first_address", cidr_block_start(get("numbers", 0), "block_size"))
    )
    return parsed_df.selectExpr(
        "* EXCEPT (numbers)",
        "first_address + block_size - 1 AS last_address",
        "numbers[1] AS gateway_address",
        "numbers[2] AS range_start",
        "numbers[3] AS range_end",
    ).withColumn("problem", expr(_VALIDATION_ERROR_EXPR))


def get_valid_requests(subnet_requests: DataFrame) -> DataFrame:
    """Return the current requests that pass validation."""
    return get_current_requests(subnet_requests).filter("problem IS NULL")
