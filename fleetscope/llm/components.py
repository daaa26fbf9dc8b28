"""Connected components of a single large graph, computed by iterative contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, when, xxhash64

from fleetscope.llm.tables import materialize_table


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for each node in the ``(one, other)`` edges; connected nodes share a label.

    Each iteration draws a new random order and merges every node into the first-ranked of itself and its
    neighbours. This shrinks even a path graph by a constant factor, so about log(nodes) iterations suffice.
    A high-degree node's neighbours are partially aggregated before each shuffle, and its skewed joins can be split.
    """
    edges = materialize_table(
        edges.filter("one != other").select("one", "other"), "links"
    )
    mappings = []
    while not edges.isEmpty():
        adjacency = edges.toDF("node", "peer").unionByName(edges.toDF("peer", "node"))
        node_rank, peer_rank = (
            xxhash64(endpoint, lit(len(mappings))) for endpoint in ("node", "peer")
        )
        label = when(F.min(peer_rank) < node_rank, min_by("peer", peer_rank)).otherwise(
            col("node")
        )
        mapping = materialize_table(
            adjacency.groupBy("node").agg(label.alias("label")), "merges"
        )
        for endpoint in ("one", "other"):
            edges = (
                edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
                .drop(endpoint)
                .withColumnRenamed("label", endpoint)
            )
        remaining = edges.filter("one != other").selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other"
        )
        edges = materialize_table(remaining.distinct(), "links")
        mappings.append(mapping)

    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        final_labels = labels.toDF("label", "last")
        labels = mapping.join(final_labels, "label", "left").select(
            "node", coalesce("last", "label").alias("label")
        )
    return materialize_table(labels, "components")
