"""Idempotent get-or-create plans for requested networks: replanning after a plan is applied creates nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from fleetscope.operators.joins import join_skewed
from fleetscope.operators.reconcile import match_existing
from fleetscope.plans.cloud.subnets import with_subnet_settings
from fleetscope.sinks.outputs import OutputWriter
from fleetscope.sources.listings import (
    get_current_and_unreadable_listings,
    explode_resources,
)
from fleetscope.sources.networks import get_current_requests
from fleetscope.sources.tables import Source, read_tables
from fleetscope.storage import checkpoint_df

PROVIDER_ROUTER = "provider-router"
# Device owners of the ports that attach a router to an external network and to a tenant network.
GATEWAY_PORT = "network:router_gateway"
INTERFACE_PORT = "network:router_interface"

# Plan steps for one request, as (item, res_name, decision, existing_id). Steps with a null decision are dropped.
_NETWORK_AND_SUBNET = """
    'network', net_name, IF(network_id IS NULL, 'create', 'reuse'), network_id,
    'subnet', settings.subnet_name, IF(subnet_id IS NULL, 'create', 'reuse'), subnet_id"""
_EXTERNAL_STEPS = f"""{_NETWORK_AND_SUBNET},
    'router', router, IF(router_id IS NULL AND net_name = first_external, 'create', 'reuse'), router_id,
    'gateway', NULL, IF(port_id IS NULL, 'create', 'reuse'), port_id"""
_TENANT_STEPS = f"""{_NETWORK_AND_SUBNET},
    'dns', settings.subnet_name, IF(dns IS NULL, NULL, 'update'), subnet_id,
    'interface', router,
        CASE WHEN router IS NULL THEN NULL WHEN NOT has_router THEN 'fail'
             WHEN port_id IS NULL THEN 'create' ELSE 'reuse' END,
        IF(has_router, port_id, NULL)"""


def _with_existing_resource_ids(
    requests: DataFrame, inventory: DataFrame, port_owner: str
) -> DataFrame:
    """Add the IDs of each request's existing network, subnet, router and router port, or null if missing."""
    for kind, name_col in (
        ("network", "net_name"),
        ("subnet", "settings.subnet_name"),
        ("router", "router"),
    ):
        keyed_requests = requests.withColumn("res_name", col(name_col))
        matched = match_existing(
            keyed_requests, inventory.filter(col("kind") == kind), ["model", "res_name"]
        )
        requests = matched.select(
            *requests.columns, col("existing_id").alias(f"{kind}_id")
        )
    ports = inventory.filter((col("kind") == "port") & (col("detail") == port_owner))
    matched = match_existing(
        requests,
        ports.withColumnRenamed("parent_id", "network_id"),
        ["model", "network_id"],
    )
    return matched.withColumnRenamed("existing_id", "port_id")


def _write_plan(
    spark: SparkSession, source: Source, writer: OutputWriter, external: bool
) -> DataFrame:
    """Write the external or tenant network plan, invalid requests and unreadable listings; return the plan."""
    subnet_requests, listings = read_tables(
        spark, source, "subnet_requests", "listings"
    )
    requests = checkpoint_df(
        with_subnet_settings(get_current_requests(subnet_requests))
    )
    current_listings, unreadable_listings = get_current_and_unreadable_listings(
        listings, "network", "subnet", "router", "port"
    )

    # A model's first external request creates the provider router, so tenant requests can assume it exists.
    valid_external = requests.filter("is_external AND problem IS NULL")
    first_external_networks = valid_external.groupBy("model").agg(
        F.min("net_name").alias("first_external")
    )
    selected_requests = requests.filter(col("is_external") == external)
    valid_requests = join_skewed(
        selected_requests.filter("problem IS NULL"),
        first_external_networks,
        ["model"],
        "left",
    )
    if external:
        valid_requests = valid_requests.withColumn("router", lit(PROVIDER_ROUTER))
    steps, port_owner = (
        (_EXTERNAL_STEPS, GATEWAY_PORT) if external else (_TENANT_STEPS, INTERFACE_PORT)
    )
    has_router = f"router_id IS NOT NULL OR (router = '{PROVIDER_ROUTER}' AND first_external IS NOT NULL)"
    plan = (
        _with_existing_resource_ids(
            valid_requests,
            checkpoint_df(explode_resources(current_listings)),
            port_owner,
        )
        .withColumn("has_router", expr(has_router))
        .selectExpr(
            "model",
            "net_name",
            f"stack(4, {steps}) AS (item, res_name, decision, existing_id)",
            "settings",
        )
        .filter("decision IS NOT NULL")
        .withColumn(
            "settings", expr("IF(decision IN ('create', 'update'), settings, NULL)")
        )
    )
    invalid_requests = selected_requests.filter("problem IS NOT NULL").select(
        *subnet_requests.columns, "problem"
    )
    return writer.tables(
        plan=plan,
        invalid_requests=invalid_requests,
        unreadable_listings=unreadable_listings,
    )["plan"].drop("settings")


def external_network_setup(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Plan whether to 'create' or 'reuse' each external request's network, subnet, provider router and gateway.

    A missing router is created once per model. Writes ``plan`` (including the subnet settings for
    each resource to create), ``invalid_requests`` and ``unreadable_listings``.
    """
    return _write_plan(
        spark,
        source,
        OutputWriter(spark, out_dir, "external_network_setup"),
        external=True,
    )


def tenant_network_setup(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Plan the network, subnet, DNS servers and router interface for each tenant request.

    An interface to a router that does not exist is marked 'fail'. Writes the same tables as
    ``external_network_setup``, plus ``missing_routers``.
    """
    writer = OutputWriter(spark, out_dir, "tenant_network_setup")
    plan = _write_plan(spark, source, writer, external=False)
    missing_routers = plan.filter("decision = 'fail'").selectExpr(
        "model", "net_name", "res_name AS router"
    )
    writer.table("missing_routers", missing_routers)
    return plan
