"""Resource inventory built from listings: flattened rows, parent-child hierarchy and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by

from fleetscope.functions.times import utc_day
from fleetscope.operators.graph import find_forest_roots
from fleetscope.operators.joins import with_exists_flag
from fleetscope.operators.ordered import ChunkedOrdering, with_next
from fleetscope.operators.reconcile import flag_missing_parent
from fleetscope.sinks.event_store import EventStore
from fleetscope.sinks.increments import iter_pending_increments
from fleetscope.sinks.merged_table import UpsertTable
from fleetscope.sinks.outputs import OutputWriter
from fleetscope.sources.listings import (
    get_current_inventory,
    get_current_listings,
    is_readable,
    explode_resources,
)
from fleetscope.sources.schemas import SCHEMAS
from fleetscope.sources.tables import Source, read_table
from fleetscope.storage import checkpoint_df

_RESOURCE_KEY = ("model", "kind", "resource_id")

# The stored inventory also has one marker row (null resource_id) per listing. Markers are needed to
# order late-arriving listings, and share the table with the resources so both are committed atomically.
_INVENTORY_SCHEMA = """
    model string, kind string, resource_id string, res_name string, detail string,
    first_seen timestamp, last_seen timestamp, last_seq bigint, pos int"""


def listing_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten every readable listing into resource rows, normalised across capture formats."""
    return explode_resources(
        read_table(spark, source, "listings").distinct().filter(is_readable())
    )


def dangling_refs(spark: SparkSession, source: Source) -> DataFrame:
    """Find current resources with a missing parent; ``parent_listed`` flags whether the parent's kind was listed."""
    listings = checkpoint_df(
        get_current_listings(read_table(spark, source, "listings"))
    )
    columns = [*_RESOURCE_KEY, "parent_kind", "parent_id"]
    dangling = (
        flag_missing_parent(explode_resources(listings))
        .filter("parent_missing")
        .select(columns)
        .distinct()
    )
    listed_kinds = listings.selectExpr("model", "kind AS parent_kind")
    flagged = with_exists_flag(
        dangling, listed_kinds, ["model", "parent_kind"], "parent_listed"
    )
    return flagged.select(*columns, "parent_listed")


def resource_ancestry(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each current resource's root. Ascending ``depth`` is a safe creation order; reverse it to delete.

    ``lineage`` is 'rooted', 'orphaned' (the root references a missing parent) or 'cyclic' (there is no root).
    """
    resources = checkpoint_df(
        get_current_inventory(read_table(spark, source, "listings"))
        .groupBy(*_RESOURCE_KEY)
        .agg(
            min_by("parent_kind", "pos").alias("parent_kind"),
            min_by("parent_id", "pos").alias("parent_id"),
        )
    )
    nodes = checkpoint_df(
        flag_missing_parent(resources).selectExpr(
            *_RESOURCE_KEY,
            "to_json(array(kind, resource_id)) AS node",
            "to_json(array(parent_kind, parent_id)) AS parent",
            "parent_missing",
            "parent_missing OR parent_kind IS NULL OR parent_id IS NULL AS is_origin",
        )
    )
    # Traversing down from the roots reaches exactly the resources whose ancestry has no cycle.
    edges = nodes.filter("NOT is_origin").selectExpr(
        "model", "parent AS node", "node AS peer", "is_origin"
    )
    reachable_nodes = find_forest_roots(
        nodes.unionByName(edges, allowMissingColumns=True), "model"
    )
    roots = nodes.filter("is_origin").selectExpr(
        "model",
        "node AS origin",
        "IF(parent_missing, 'orphaned', 'rooted') AS lineage",
        "kind AS top_kind",
        "resource_id AS top_id",
    )
    return nodes.join(
        reachable_nodes.join(roots, ["model", "origin"]), ["model", "node"], "left"
    ).selectExpr(
        *_RESOURCE_KEY,
        "nvl(lineage, 'cyclic') AS lineage",
        "top_kind",
        "top_id",
        "hops AS depth",
    )


def _to_inventory_rows(listings: DataFrame) -> DataFrame:
    """Convert readable listings to inventory rows: one per resource, plus one marker row per listing."""
    resource_ids = expr(
        "explode(IF(pos = 0, array(resource_id, NULL), array(resource_id)))"
    )
    rows = explode_resources(
        listings.filter(is_readable()), keep_empty=True
    ).withColumn("resource_id", resource_ids)
    return rows.selectExpr(
        *_RESOURCE_KEY,
        "res_name",
        "detail",
        "ts AS first_seen",
        "ts AS last_seen",
        "seq AS last_seq",
        "pos",
    )


def _merge_inventory_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate to one row per resource or listing marker, keeping the earliest ``first_seen`` and latest values."""
    return (
        rows.groupBy(*_RESOURCE_KEY, expr("IF(resource_id IS NULL, last_seq, NULL)"))
        .agg(
            F.min("first_seen").alias("first_seen"),
            expr(
                "max(struct(last_seen, last_seq, -pos AS earliest_entry, pos, res_name, detail)) AS last"
            ),
        )
        .select(*_RESOURCE_KEY, "first_seen", "last.*")
    )


def read_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Read the inventory at ``path``, taking ``deleted_at`` from the first listing after a resource was last seen."""
    inventory = checkpoint_df(
        UpsertTable(spark, path, _INVENTORY_SCHEMA, _merge_inventory_rows).read()
    )
    listing_markers = inventory.filter("resource_id IS NULL")
    ordering = ChunkedOrdering.by_time(
        "model", "kind", order=("last_seen", "last_seq")
    ).sized_on(listing_markers)
    markers_with_next = with_next(listing_markers, ordering, ["last_seen"])
    deletions = markers_with_next.selectExpr("last_seq", "next.last_seen AS deleted_at")
    return (
        inventory.filter("resource_id IS NOT NULL")
        .join(deletions, "last_seq", "left")
        .drop("last_seq", "pos")
    )


def resource_inventory_sync(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    increment_count: int = 3,
) -> DataFrame:
    """Incrementally upsert every listed resource into ``inventory``, tracking when it appeared and was deleted.

    Files that arrived since the last run are merged in ``increment_count`` commits. A resource
    that reappears is no longer marked as deleted. Unreadable listings never cause deletions and
    are quarantined in ``unreadable_listings``.
    """
    writer = OutputWriter(spark, out_dir, "resource_inventory_sync")
    inventory = UpsertTable(
        spark, writer.path("inventory"), _INVENTORY_SCHEMA, _merge_inventory_rows
    )
    quarantine = EventStore(
        spark,
        writer.path("unreadable_listings"),
        f"{SCHEMAS['listings']}, day date",
        ["day"],
    )
    for increment, progress in iter_pending_increments(
        spark, source, "listings", inventory, increment_count
    ):
        quarantine.append(
            increment.filter(~is_readable()).withColumn("day", utc_day("ts"))
        )
        inventory.merge(_to_inventory_rows(increment), **progress)
    return read_inventory(spark, inventory.path)
