"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sorthouse.llm.documents import lookup_join
from sorthouse.sources.scratch import Materializer


def connected_components(
    input_edges: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return (node, root) for every non-root node, where root is its component's smallest node.

    ``input_edges`` has two columns, one per endpoint. In each iteration a node keeps only the edge
    to its smallest neighbour and reconnects its other smaller neighbours to that one, followed by
    one round of pointer jumping. Paths shrink geometrically until every component is a star.
    """
    node = F.col("node")
    root = F.col("root")
    min_neighbour = F.col("best")
    endpoints = F.greatest(*input_edges.columns).alias("node"), F.least(
        *input_edges.columns
    ).alias("root")
    edges = input_edges.select(*endpoints).filter(node != root)
    while True:
        min_by_node = edges.groupBy("node").agg(F.min(root).alias("best"))
        rewired_edges = lookup_join(edges, min_by_node, ["node"]).select(
            F.when(root == min_neighbour, node).otherwise(root).alias("node"),
            min_neighbour.alias("root"),
            (root != min_neighbour).alias("moved"),
        )
        next_edges = materializer(
            lookup_join(rewired_edges, min_by_node.toDF("root", "best"), ["root"])
            .groupBy("node", F.coalesce(min_neighbour, root).alias("root"))
            .agg(F.bool_or(F.col("moved") | min_neighbour.isNotNull()).alias("moved"))
        )
        edges = next_edges.drop("moved")
        if next_edges.filter("moved").count() == 0:
            return edges
