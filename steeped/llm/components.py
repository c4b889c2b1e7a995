"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steeped.session import materialize


def _compress(parents: DataFrame) -> DataFrame:
    """Let every node of a forest of (node, parent) point at its root, halving paths until none is left."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        parents = materialize(
            parents.join(up, "parent", "left").select(
                "node",
                F.coalesce("above", "parent").alias("parent"),
                F.col("above").isNotNull().alias("moved"),
            ),
            "paths",
        )
        if parents.where("moved").isEmpty():
            return parents.select("node", "parent")
        parents = parents.select("node", "parent")


def connected(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (columns ``a`` and ``b``, bigint) with its component's smallest node.

    Every round hooks each node to its smallest neighbour, follows the hooks to
    their roots and replaces the links by links between roots.  A component's
    nodes halve at least in each round, whatever the shape of the graph, and
    hubs are reduced by partial aggregation.  Returns ``node`` and
    ``component``; links with a null end are ignored, and nodes that have no
    link are not in the result.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        roots = _compress(materialize(hooks.where("parent < node"), "hooks"))
        if labels is None:
            nodes = both.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
        else:
            nodes = labels
        to = roots.select(F.col("node").alias("component"), F.col("parent").alias("root"))
        labels = materialize(
            nodes.join(to, "component", "left").select("node", F.coalesce("root", "component").alias("component")),
            "labels",
        )
        a = roots.select(F.col("node").alias("a"), F.col("parent").alias("root_a"))
        b = roots.select(F.col("node").alias("b"), F.col("parent").alias("root_b"))
        links = materialize(
            links.join(a, "a", "left")
            .join(b, "b", "left")
            .select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b"))
            .where("a <> b")
            .distinct(),
            "links",
        )
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
