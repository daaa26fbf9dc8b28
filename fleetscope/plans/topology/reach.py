"""Graph analysis of app topologies: connected components and failure blast radius."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    count,
    desc,
    inline,
    lit,
    map_keys,
    rank,
    struct,
    transform,
)

from fleetscope.operators.graph import connected_components, find_nearest_origin
from fleetscope.plans.topology.overlays import effective_topologies, read_topologies
from fleetscope.sources.bundles import app_links
from fleetscope.sources.status import explode_apps, get_current_status, failing_apps
from fleetscope.sources.tables import Source, read_tables
from fleetscope.storage import checkpoint_df


def build_app_graphs(topologies: DataFrame, origins: Column) -> DataFrame:
    """Build an undirected app graph per topology for ``operators.graph``; ``origins`` is an array of app names."""

    def build_graph_row(node: Column, peer: Column, is_origin: Column) -> Column:
        return struct(
            node.alias("node"), peer.alias("peer"), is_origin.alias("is_origin")
        )

    nodes = transform(
        map_keys("apps"),
        lambda app: build_graph_row(app, lit(None), array_contains(origins, app)),
    )
    edges = transform(
        app_links(), lambda link: build_graph_row(link[0], link[1], lit(False))
    )
    return topologies.select("model", inline(concat(nodes, edges)))


def topology_components(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each app to its connected component, identified by the component's smallest app name.

    Components other than the model's main (largest) one are isolated subgraphs, often caused by an overlay.
    """
    components = connected_components(
        build_app_graphs(read_topologies(spark, source), array()), "model"
    )
    # A model's apps come from a single merged bundle row, which bounds the size of these window partitions.
    model_window = Window.partitionBy("model")
    return (
        components.withColumn(
            "component_size",
            count("*").over(Window.partitionBy("model", "component")).cast("int"),
        )
        .withColumn(
            "is_main",
            rank().over(model_window.orderBy(desc("component_size"), "component")) == 1,
        )
        .withColumnRenamed("node", "app")
    )


def error_blast_radius(spark: SparkSession, source: Source) -> DataFrame:
    """Find apps reachable through relations from a currently failing app, with the hop count to the nearest one."""
    status_docs, deployments, recipes, bundle_docs = read_tables(
        spark, source, "status_docs", "deployments", "recipes", "bundle_docs"
    )
    failing_models = checkpoint_df(
        get_current_status(status_docs)
        .drop("machines")
        .withColumn("failing", failing_apps())
        .filter("size(failing) > 0")
    )
    topologies = effective_topologies(
        deployments.join(failing_models, "model", "left_semi"), recipes, bundle_docs
    )
    graphs = build_app_graphs(
        topologies.join(failing_models.select("model", "failing"), "model"),
        col("failing"),
    )
    return (
        find_nearest_origin(graphs, "model")
        .withColumnRenamed("node", "app")
        .join(explode_apps(failing_models), ["model", "app"], "left")
        .selectExpr(
            "model",
            "app",
            "hops",
            "origin AS nearest_source",
            "nvl(unit_count, 0) AS units",
        )
    )
