"""Graph algorithms built from iterative joins and aggregations, checkpointed after every iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from pitchworks.operators.joins import broadcast_if_small, lookup
from pitchworks.session import checkpoint, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` (the smallest reachable node) for undirected edges `a`, `b`.

    The smallest node of each component has no row, so left join the result and coalesce with the
    node itself. Uses the large-star/small-star algorithm (Kiveris et al., 2014). The number of
    iterations is logarithmic in the longest path length, and the edge count never grows.
    """
    links = edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("component")
    )
    links = checkpoint(links.distinct())
    while True:
        links = checkpoint(_link_to_min_target(_shortcut_links(links)))
        if links.filter("moved").isEmpty():
            return links.drop("moved")


def _shortcut_links(links: DataFrame) -> DataFrame:
    """Redirect each link to the smallest node that its target links to, if any."""
    with_next_hop = lookup(
        links, links, {"component": "node"}, smallest=F.min("component")
    )
    return with_next_hop.select(
        "node",
        coalesce("smallest", "component").alias("component"),
        isnotnull("smallest").alias("moved"),
    )


def _link_to_min_target(links: DataFrame) -> DataFrame:
    """Keep each node's link to its smallest target, and link its other targets to that target too."""
    is_non_min_target = col("component") != col("smallest")
    return (
        lookup(links, links, ["node"], smallest=F.min("component"))
        .select(
            when(is_non_min_target, col("component"))
            .otherwise(col("node"))
            .alias("node"),
            col("smallest").alias("component"),
            (col("moved") | is_non_min_target).alias("moved"),
        )
        .groupBy("node", "component")
        .agg(bool_or("moved").alias("moved"))
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return `node` and its PageRank `score` for distinct `nodes` and edges `source`, `target`, `weight`.

    The score of a dangling node (no outgoing edges) is redistributed over all nodes, so scores sum to 1.
    """
    normalised_edges = lookup(
        edges, edges, ["source"], outgoing=F.sum("weight")
    ).select(
        col("source").alias("node"),
        "target",
        (col("weight") / col("outgoing")).alias("share"),
    )
    # Zero-weight self-loops keep nodes with no incoming edges from being dropped between iterations.
    self_loops = nodes.select(
        "node", col("node").alias("target"), lit(0.0).alias("share")
    )
    links = checkpoint(normalised_edges.unionByName(self_loops))
    num_nodes = nodes.count()
    scores = nodes.select("node", lit(1 / max(num_nodes, 1)).alias("score"))
    for _ in range(iterations if num_nodes else 0):
        observation = Observation()
        contributions = stored(
            links.join(broadcast_if_small(scores, num_nodes), "node")
            .groupBy("target")
            .agg((F.sum(col("share") * col("score")) * damping).alias("received"))
            .observe(observation, F.sum("received").alias("sum"))
        )
        teleport_mass = 1 - observation.get["sum"]
        scores = contributions.select(
            col("target").alias("node"),
            (col("received") + teleport_mass / num_nodes).alias("score"),
        )
    return scores
