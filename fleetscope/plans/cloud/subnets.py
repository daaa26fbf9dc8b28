"""IP address planning for requested networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    collect_set,
    concat_ws,
    expr,
    isnull,
    row_number,
    shiftright,
    struct,
    when,
)

from fleetscope.functions.addresses import (
    address_number,
    int_to_ipv4,
    cidr_block_size,
    cidr_block_start,
)
from fleetscope.operators.joins import join_skewed
from fleetscope.operators.ordered import ChunkedOrdering, as_of_join
from fleetscope.sources.listings import get_current_inventory
from fleetscope.sources.networks import get_current_requests, get_valid_requests
from fleetscope.sources.tables import Source, read_table, read_tables
from fleetscope.storage import checkpoint_df

DEFAULT_NETWORK_TYPE = "gre"
# The provider segment ID and physical network for each network type.
_SEGMENT_ID = """
    IF(is_external,
       CASE network_type WHEN 'vxlan' THEN 1234 WHEN 'flat' THEN NULL ELSE 2 END,
       CASE network_type WHEN 'vxlan' THEN 1233 ELSE 5 END)"""
_PHYSICAL_NETWORK = "IF(network_type = 'vlan' OR (is_external AND network_type = 'flat'), 'physnet1', NULL)"

_ADDRESS_CHUNK_BITS = 12


def with_subnet_settings(requests: DataFrame) -> DataFrame:
    """Add a ``settings`` struct with the full subnet specification, or null for invalid requests."""
    settings = struct(
        expr("net_name || '_subnet' AS subnet_name"),
        concat_ws("/", int_to_ipv4("first_address"), "prefix_length").alias("block"),
        int_to_ipv4(expr("nvl(gateway_address, first_address + 1)")).alias("gateway"),
        int_to_ipv4(expr("nvl(range_start, first_address + 2)")).alias("pool_start"),
        int_to_ipv4(expr("nvl(range_end, last_address - 1)")).alias("pool_end"),
        expr("NOT is_external AND nvl(dhcp, true) AS dhcp"),
        expr("IF(is_external, NULL, dns) AS dns_servers"),
        expr("NOT is_external AND nvl(is_shared, false) AS is_shared"),
        expr(f"nvl(network_type, '{DEFAULT_NETWORK_TYPE}') AS network_type"),
        expr(f"{_SEGMENT_ID} AS segment_id"),
        expr(f"{_PHYSICAL_NETWORK} AS physical_network"),
    )
    return requests.withColumn("settings", when(isnull("problem"), settings))


def subnet_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each current request's gateway, address pool, DHCP, DNS and segment, or report its ``problem``."""
    requests = get_current_requests(read_table(spark, source, "subnet_requests"))
    return with_subnet_settings(requests).select(
        "model", "net_name", "problem", "settings.*"
    )


def subnet_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of valid requests within a deployment whose CIDR blocks overlap.

    Two CIDR blocks overlap only if one contains the other, so each block looks up its supernet at
    every prefix length the model uses. This equi-join never generates non-overlapping pairs.
    """
    blocks = checkpoint_df(
        get_valid_requests(read_table(spark, source, "subnet_requests")).select(
            "model", "net_name", "first_address", "prefix_length", "block_size"
        )
    )
    prefix_lengths = blocks.groupBy("model").agg(
        collect_set("prefix_length").alias("lengths")
    )
    keyed_blocks = (
        join_skewed(blocks, prefix_lengths, ["model"])
        .selectExpr(
            "*",
            "explode(filter(lengths, length -> length <= prefix_length)) AS holder_length",
        )
        .withColumn(
            "holder_start",
            cidr_block_start("first_address", cidr_block_size("holder_length")),
        )
    )
    supernets = blocks.selectExpr(
        "model",
        "net_name AS holder",
        "first_address AS holder_start",
        "prefix_length AS holder_length",
    )
    return (
        keyed_blocks.join(supernets, ["model", "holder_start", "holder_length"])
        .filter("holder_length < prefix_length OR holder < net_name")
        .selectExpr(
            "model",
            "least(holder, net_name) AS net_a",
            "greatest(holder, net_name) AS net_b",
            """CASE WHEN holder_length = prefix_length THEN 'same'
                    WHEN holder < net_name THEN 'a_holds_b' ELSE 'b_holds_a' END AS overlap""",
            "block_size AS shared_addresses",
        )
    )


def _get_used_addresses(listings: DataFrame) -> DataFrame:
    """Return each model's floating IPs with a running count (``count_up_to``) and the ``next_free`` address."""
    # A model's addresses all come from a single listing row, which bounds the size of each window partition.
    address_window = Window.partitionBy("model").orderBy("address")
    return (
        get_current_inventory(listings, "floating_ip")
        .select("model", address_number("detail").alias("address"))
        .repartition("model")
        .dropna()
        .distinct()
        .withColumn("count_up_to", row_number().over(address_window))
        .withColumn(
            "next_free",
            expr("max(address) OVER (PARTITION BY model, address - count_up_to) + 1"),
        )
    )


def floating_pool_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the usage and lowest free address of each external network's floating IP range.

    Usage is the difference between the running counts at the two range endpoints, which avoids a
    range join against the addresses.
    """
    subnet_requests, listings = read_tables(
        spark, source, "subnet_requests", "listings"
    )
    pool_cols = ["model", "net_name", "range_start", "range_end"]
    range_endpoints = (
        get_valid_requests(subnet_requests)
        .filter("is_external AND floating_range IS NOT NULL")
        .selectExpr(
            *pool_cols,
            "stack(2, range_start, true, range_end, false) AS (address, is_start)",
        )
    )
    ordering = ChunkedOrdering(
        ["model"], ["address"], shiftright("address", _ADDRESS_CHUNK_BITS)
    )
    is_start_used = "is_start AND below.address <=> range_start"
    return (
        as_of_join(
            checkpoint_df(range_endpoints),
            checkpoint_df(_get_used_addresses(listings)),
            ordering,
            "below",
        )
        .groupBy(*pool_cols)
        .agg(
            expr(
                f"sum(IF(is_start, -1, 1) * nvl(below.count_up_to, 0)) + count_if({is_start_used}) AS used"
            ),
            expr(
                f"max(IF({is_start_used}, below.next_free, range_start)) AS lowest_free"
            ),
        )
        .withColumn("pool_size", expr("range_end - range_start + 1"))
        .select(
            "model",
            "net_name",
            "pool_size",
            "used",
            expr("pool_size - used AS unused"),
            int_to_ipv4(expr("IF(lowest_free <= range_end, lowest_free, NULL)")).alias(
                "first_unused"
            ),
        )
    )
