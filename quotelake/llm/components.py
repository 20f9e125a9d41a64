"""Connected components of a graph held in tables, by alternating joins and minima.

Every step is a hash aggregate or an equi-join, so a component with a third of all nodes is
reduced in every task before it is shuffled; no node's neighbours are ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of ``edges`` (a, b; undirected): (node, root).

    Each round lets every node take the smallest label among its neighbours, then the label of
    that label (pointer jumping), which halves the distance to the root. The rounds end when no
    label changes. Nodes without an edge are not in the result.
    """
    both = staged(edges.filter("a <> b").select("a", "b").union(edges.filter("a <> b").select("b", "a")).distinct(), "edges")
    labels = staged(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")),
                    "labels")
    while True:
        # a label that a neighbour offers also reaches the node's current root, so whole trees move together
        offered = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("root").alias("offer"))
                   .join(labels.withColumnRenamed("node", "a"), "a"))
        moves = (offered.select(F.explode(F.array("a", "root")).alias("node"), "offer")
                 .groupBy("node").agg(F.min("offer").alias("offer")))
        hooked = labels.join(moves, "node").select("node", F.col("root").alias("old"), F.least("root", "offer").alias("root"))
        parents = hooked.select(F.col("node").alias("parent"), F.col("root").alias("grandparent"))
        labels = staged(hooked.join(parents, F.col("root") == F.col("parent"))
                        .select("node", F.least("root", "grandparent").alias("root"), "old"), "labels")
        if labels.filter("root <> old").isEmpty():
            return labels.select("node", "root")
        labels = labels.select("node", "root")
