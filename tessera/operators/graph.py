"""Connected components of an undirected graph given as an edge table.

Min-label propagation with pointer jumping: every vertex starts labelled with
itself, takes the smallest label among its neighbours, then jumps to its
label's label. Each round is two joins and a group-by; rounds stop when no
label changes. Labels are checkpointed to the shared checkpoint folder every
round, so the plan stays short and a lost executor only costs the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def connected_components(edges: DataFrame, src: str, dst: str, max_rounds: int = 100) -> DataFrame:
    """``vertex, component`` where ``component`` is the smallest vertex of the
    vertex's connected component. Raises if ``max_rounds`` is not enough."""
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    undirected = (
        pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
        .where(F.col("a") != F.col("b"))
    )
    links = undirected.union(undirected.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    vertices = pairs.select(F.col("a").alias("v")).union(pairs.select(F.col("b").alias("v"))).distinct()
    labels = vertices.select("v", F.col("v").alias("label")).checkpoint()

    for _ in range(max_rounds):
        offered = (
            links.join(labels, links["a"] == labels["v"])
            .select(F.col("b").alias("v"), F.col("label"))
            .groupBy("v")
            .agg(F.min("label").alias("offer"))
        )
        stepped = labels.join(offered, "v", "left").select(
            "v",
            F.col("label").alias("old"),
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
        )
        parent = stepped.select(F.col("v").alias("p"), F.col("label").alias("plabel"))
        jumped = stepped.join(parent, stepped["label"] == parent["p"], "left").select(
            "v", "old", F.least(F.col("label"), F.coalesce(F.col("plabel"), F.col("label"))).alias("label")
        ).checkpoint()
        settled = jumped.where(F.col("label") != F.col("old")).isEmpty()
        labels = jumped.drop("old")
        if settled:
            return labels.select(F.col("v").alias("vertex"), F.col("label").alias("component"))
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
