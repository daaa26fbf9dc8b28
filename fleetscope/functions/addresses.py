"""IPv4 address conversion and CIDR arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    shiftright,
    split,
    when,
)

from fleetscope.functions.columns import ColumnOrName, as_column

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"


def address_number(text: ColumnOrName) -> Column:
    """Convert a dotted-decimal IPv4 address to an integer, or null if it is invalid or has leading zeros."""
    text = as_column(text)
    octets = when(text.rlike(_IPV4_PATTERN), split(text, r"\.")).cast("array<bigint>")
    return aggregate(
        octets, lit(0).cast("bigint"), lambda acc, octet: acc * 256 + octet
    )


def int_to_ipv4(address: ColumnOrName) -> Column:
    """Convert an integer address to dotted-decimal notation, preserving nulls."""
    address = as_column(address)
    octets = [
        shiftright(address, bits).bitwiseAND(255).cast("string")
        for bits in (24, 16, 8, 0)
    ]
    return when(address.isNotNull(), concat_ws(".", *octets))


def cidr_block_size(prefix_length: ColumnOrName) -> Column:
    """Return the number of addresses in a CIDR block with the given prefix length."""
    return F.pow(2, 32 - as_column(prefix_length)).cast("bigint")


def cidr_block_start(address: ColumnOrName, size: ColumnOrName) -> Column:
    """Return the network address of the CIDR block of ``size`` addresses that contains ``address``."""
    return as_column(address) - pmod(address, size)
