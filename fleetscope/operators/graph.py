"""Graph search over many independent graphs at once, one graph per key value.

A graph is represented as rows ``(key, node, peer, is_origin)``. A row with a null peer declares a node;
any other row is a directed edge from ``node`` to ``peer``, ignored unless both endpoints are declared.

Nearly all graphs are tiny, so each is searched within one task after a single shuffle, regardless
of depth. Graphs with more than ``max_task_rows`` rows fall back to iterative joins.
"""

import heapq
import sys
from collections import defaultdict
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, inline, lit, struct

from fleetscope.storage import checkpoint_df

# Pickle the local search code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ROWS_PER_TASK = 200_000


def find_nearest_origin(
    graphs: DataFrame, key: str, max_task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return ``(key, node, hops, origin)`` for each node reachable from an origin; ties go to the smallest origin."""
    return _compute_min_labels(
        graphs, key, 1, partial(_propagate_labels, edge_cost=1), max_task_rows
    )


def find_forest_roots(
    graphs: DataFrame, key: str, max_task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Like ``find_nearest_origin``, for forests: origins have no incoming edges and other nodes at most one.

    This allows large graphs to be processed in log(depth) iterations instead of one per level.
    """
    return _compute_min_labels(
        graphs, key, 1, _find_roots_by_pointer_jumping, max_task_rows
    )


def connected_components(
    graphs: DataFrame, key: str, max_task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return ``(key, node, component)``, where each component is identified by its smallest node.

    Each edge must be provided in both directions.
    """
    seeded_graphs = graphs.withColumn("is_origin", lit(True))
    labels = _compute_min_labels(
        seeded_graphs, key, 0, partial(_propagate_labels, edge_cost=0), max_task_rows
    )
    return labels.select(key, "node", col("origin").alias("component"))


def _compute_min_labels(
    graphs: DataFrame,
    key: str,
    edge_cost: int,
    distributed_search: Callable[[DataFrame, str], DataFrame],
    max_task_rows: int,
) -> DataFrame:
    """Compute the minimum ``(hops, origin)`` label of each reachable node, where each edge adds ``edge_cost`` hops."""
    graphs = checkpoint_df(graphs.select(key, "node", "peer", "is_origin"))
    large_keys = graphs.groupBy(key).count().filter(col("count") > max_task_rows)
    if large_keys.isEmpty():
        return _search_locally(graphs, key, edge_cost)
    local_results = _search_locally(
        graphs.join(large_keys, key, "left_anti"), key, edge_cost
    )
    return local_results.unionByName(
        distributed_search(graphs.join(large_keys, key, "left_semi"), key)
    )


def _best_first_search(
    nodes: list, peers: list, origin_flags: list, edge_cost: int
) -> list[tuple]:
    """Run a best-first search on one graph and return ``(node, hops, origin)`` for each reachable node."""
    unvisited = set()
    neighbours = defaultdict(list)
    queue = []
    for node, peer, is_origin in zip(nodes, peers, origin_flags):
        if peer is not None:
            neighbours[node].append(peer)
            continue
        unvisited.add(node)
        if is_origin:
            heapq.heappush(queue, (0, node, node))
    labels = []
    while queue:
        hops, origin, node = heapq.heappop(queue)
        if node in unvisited:
            unvisited.remove(node)
            labels.append((node, hops, origin))
            for peer in unvisited.intersection(neighbours[node]):
                heapq.heappush(queue, (hops + edge_cost, origin, peer))
    return labels


def _search_locally(graphs: DataFrame, key: str, edge_cost: int) -> DataFrame:
    @arrow_udf("array<struct<node: string, hops: int, origin: string>>")
    def search(nodes: pa.Array, peers: pa.Array, origin_flags: pa.Array) -> pa.Array:
        labels = [
            _best_first_search(*graph, edge_cost)
            for graph in zip(
                nodes.to_pylist(), peers.to_pylist(), origin_flags.to_pylist()
            )
        ]
        return pa.array(
            labels,
            pa.list_(
                pa.struct(
                    {"node": pa.string(), "hops": pa.int32(), "origin": pa.string()}
                )
            ),
        )

    grouped = graphs.groupBy(key).agg(
        collect_list(struct("node", "peer", "is_origin")).alias("graph")
    )
    return grouped.select(
        key, inline(search("graph.node", "graph.peer", "graph.is_origin"))
    )


def _drop_dangling_edges(graphs: DataFrame, key: str) -> DataFrame:
    declared_nodes = graphs.filter("peer IS NULL").selectExpr(key, "node AS peer")
    return graphs.join(declared_nodes, [key, "peer"], "left_semi")


def _init_origin_labels(graphs: DataFrame, key: str) -> DataFrame:
    return (
        graphs.filter("peer IS NULL AND is_origin")
        .selectExpr(key, "node", "0 AS hops", "node AS origin")
        .distinct()
    )


def _find_roots_by_pointer_jumping(graphs: DataFrame, key: str) -> DataFrame:
    """Double the span of each ancestor pointer per iteration, until no more nodes resolve to an origin."""
    parents = _drop_dangling_edges(graphs, key).selectExpr(
        key, "peer AS node", "1 AS hops", "node AS origin"
    )
    labels = checkpoint_df(
        _init_origin_labels(graphs, key)
        .unionByName(parents)
        .withColumn("arrived", col("hops") == 0)
    )
    prev_resolved_count = 0
    while (resolved_count := labels.filter("arrived").count()) > prev_resolved_count:
        prev_resolved_count = resolved_count
        ancestors = labels.selectExpr(
            key, "node AS origin", "struct(hops, origin, arrived) AS up"
        )
        updated_labels = (
            labels.filter("NOT arrived")
            .join(ancestors, [key, "origin"])
            .selectExpr(
                key, "node", "hops + up.hops AS hops", "up.origin", "up.arrived"
            )
        )
        labels = checkpoint_df(labels.filter("arrived").unionByName(updated_labels))
    return labels.filter("arrived").drop("arrived")


def _propagate_labels(graphs: DataFrame, key: str, edge_cost: int) -> DataFrame:
    """Propagate improved labels along the edges until convergence."""
    edges = checkpoint_df(_drop_dangling_edges(graphs, key))
    labels = checkpoint_df(
        _init_origin_labels(graphs, key).withColumn("improved", lit(True))
    )
    while not (frontier := labels.filter("improved")).isEmpty():
        messages = frontier.join(edges, [key, "node"]).selectExpr(
            key, "peer AS node", f"hops + {edge_cost} AS hops", "origin", "improved"
        )
        if edge_cost == 0:
            messages = messages.unionByName(
                _build_shortcut_messages(labels, messages, key)
            )
        # Ties keep the existing label because improved=false sorts first.
        min_label = F.min(struct("hops", "origin", "improved")).alias("best")
        candidates = labels.withColumn("improved", lit(False)).unionByName(messages)
        labels = checkpoint_df(
            candidates.groupBy(key, "node").agg(min_label).select(key, "node", "best.*")
        )
    return labels.drop("improved")


def _build_shortcut_messages(
    labels: DataFrame, messages: DataFrame, key: str
) -> DataFrame:
    """Build shortcut messages within a component, so long chains converge in about log(length) iterations.

    Each node forwards its incoming messages to its current origin and receives that origin's label.
    """
    origins = labels.selectExpr(key, "node", "origin AS via")
    forwarded = messages.join(origins, [key, "node"]).selectExpr(
        key, "via AS node", "hops", "origin", "improved"
    )
    inherited = origins.join(labels.withColumnRenamed("node", "via"), [key, "via"])
    return forwarded.unionByName(
        inherited.selectExpr(key, "node", "hops", "origin", "true AS improved")
    )
