"""Connected components of a graph held as an edge DataFrame.

Every node starts labelled with its own id. In each pass a node's smallest
neighbouring label is offered both to the node and to the node it is labelled
with, and every node then takes the label of its label. Labels only decrease,
and whole labelled groups move at once, so the number of passes grows with the
logarithm of the longest path rather than with its length. The loop stops when
a pass changes nothing; each component ends labelled with its smallest node id.
Every pass is one Spark job of a few joins, which counts the changed labels while
it writes them to the shared folder, so lineage stays short and a lost executor
recomputes at most one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from supplylens.session import stored


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node of ``nodes(node)`` with the smallest node id of its component.

    ``edges(src, dst)`` are undirected. Returns ``(node, component)``.
    """
    both = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    both = stored(both, "edges")
    labels = stored(nodes.select("node").distinct().select("node", F.col("node").alias("label")), "labels")
    label_type = labels.schema["label"].dataType
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("dst"), F.col("label").alias("offer")), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("offer").alias("offer"))
        )
        # One row per node and one per offer to the node it is labelled with,
        # reduced to the smallest label in one aggregation; the old label rides
        # along to spot changes.
        seen = labels.join(near, "node", "left").select(
            F.explode(
                F.array(
                    F.struct("node", F.least("label", "offer").alias("label"), F.col("label").alias("before")),
                    F.struct(
                        F.col("label").alias("node"),
                        F.least("label", "offer").alias("label"),
                        F.lit(None).cast(label_type).alias("before"),
                    ),
                )
            ).alias("row")
        )
        spread = (
            seen.select("row.*").groupBy("node").agg(F.min("label").alias("label"), F.max("before").alias("before"))
        )
        # Pointer jumping: adopt the label of one's label.
        hops = spread.select(F.col("node").alias("hop"), F.col("label").alias("hop_label"))
        changes = Observation()
        jumped = (
            spread.join(hops, spread["label"] == hops["hop"], "left")
            .select("node", F.least("label", "hop_label").alias("label"), "before")
            .observe(changes, F.count_if(F.col("label") != F.col("before")).alias("labels"))
        )
        labels = stored(jumped.select("node", "label"), "labels")
        if not changes.get.get("labels"):
            return labels.select("node", F.col("label").alias("component"))
