"""Connected components of an edge table, computed by label propagation.

Each round gives every node the smallest label among itself and its
neighbours, then lets every node jump to the label of its label (pointer
jumping), so long chains converge in few rounds.  Rounds stop when no label
changes; each round's labels are checkpointed to cut the lineage.  Written labels
take far less room than in memory, so they are joined by a shuffle, not broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotables.session import stored_once


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst`` (undirected),
    all of one orderable type.  Returns (node, component).
    """
    pair = F.explode(
        F.array(
            F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
            F.struct(F.col("dst").alias("a"), F.col("src").alias("b")),
        )
    )
    both = stored_once(
        edges.filter(F.col("src") != F.col("dst"))
        .select(pair.alias("e"))
        .select(F.col("e.a").alias("src"), F.col("e.b").alias("dst"))
        .distinct()
    )
    labels = stored_once(nodes.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        from_neighbours = both.join(labels.hint("merge"), both.src == labels.node).select(
            F.col("dst").alias("node"), "label"
        )
        spread = labels.unionByName(from_neighbours).groupBy("node").agg(
            F.min("label").alias("label")
        )
        jumped = (
            spread.alias("a")
            .join(spread.alias("b").hint("merge"), F.col("a.label") == F.col("b.node"), "left")
            .select(
                F.col("a.node").alias("node"),
                F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias(
                    "label"
                ),
            )
        )
        jumped = stored_once(jumped)
        changed = (
            jumped.alias("n")
            .join(labels.alias("o").hint("merge"), "node")
            .filter(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
