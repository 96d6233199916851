"""Connected components of an edge table, label by label, without leaving the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rtspark.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: ``(node, component)``.

    ``edges`` holds two columns of the same type. Every pass takes the smallest label
    among a node's neighbours and then the label of that label, so that long chains
    shrink by half or more each time. A node with very many edges only adds to the
    map-side minimum. Nodes without edges are not returned.
    """
    a, b = edges.columns
    arcs = written(edges.select(F.col(a).alias("node"), F.col(b).alias("other"))
                   .union(edges.select(b, a)).where("node <> other").distinct(), "arcs")
    labels = written(arcs.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        near = (arcs.join(labels.select(F.col("node").alias("other"), "component"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        step = (labels.join(near, "node")
                .select("node", F.col("component").alias("old"), F.least("component", "near").alias("next")))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("far"))
        moved = written(step.join(jump, "next")
                        .select("node", "old", F.least("next", "far").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
