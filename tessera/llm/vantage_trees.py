"""Nearest neighbours by vantage-point trees, one per shard of the vectors.

A tree splits its vectors at the median distance from a vantage point. By the
triangle inequality a subtree cannot hold anything nearer than the distance from the
query to its ring; it is skipped when ``factor`` times that bound exceeds the worst
neighbour so far. Factor 1 is exact; a larger factor skips more and may miss some.

Trees are built once per shard and travel as rows; queries travel in blocks, each
block to every shard. Neither side is ever held whole by one task.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import materialized

SHARD_VECTORS = 20_000
BLOCK_QUERIES = 2_000
LEAF = 256
FACTOR = 2.0

Node = tuple  # (rows,) for a leaf, else (vantage vector, ((nearest, farthest, node), (nearest, farthest, node)))


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Euclidean distances of every query to every vector, from their differences."""
    out = np.empty((len(queries), len(vectors)))
    for k, query in enumerate(queries):
        gap = vectors - query
        out[k] = np.sqrt(np.einsum("ij,ij->i", gap, gap))
    return out


def build(vectors: np.ndarray, rows: np.ndarray) -> Node:
    """A tree over ``vectors[rows]``. Halves are cut by rank, so equal distances do not
    unbalance it."""
    if len(rows) <= LEAF:
        return (rows,)
    vantage = vectors[rows[0]]
    away = distances(vantage[None], vectors[rows])[0]
    order = np.argsort(away, kind="stable")
    halves = []
    for part in (order[: len(order) // 2], order[len(order) // 2 :]):
        halves.append((away[part[0]], away[part[-1]], build(vectors, rows[part])))
    return vantage, tuple(halves)


class Search:
    """The ``k`` nearest vectors of a block of queries, over one or more trees."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float):
        self.ids, self.queries, self.k, self.factor = ids, queries, k, factor
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.scores = np.full((len(ids), k), np.inf)

    def visit(self, node: Node, names: np.ndarray, vectors: np.ndarray, at: np.ndarray) -> None:
        if len(node) == 1:
            near = distances(self.queries[at], vectors[node[0]])
            near[self.ids[at][:, None] == names[node[0]]] = np.inf
            scores = np.hstack([self.scores[at], near])
            found = np.hstack([self.found[at], np.broadcast_to(names[node[0]], near.shape)])
            best = np.lexsort((found, scores), axis=1)[:, : self.k]
            self.scores[at] = np.take_along_axis(scores, best, 1)
            self.found[at] = np.take_along_axis(found, best, 1)
            return
        vantage, halves = node
        away = distances(vantage[None], self.queries[at])[0]
        inner = away <= (halves[0][1] + halves[1][0]) / 2
        # Each query enters its own half first, so that the other half meets a tighter bound.
        for own_half in (True, False):
            for side, (nearest, farthest, child) in enumerate(halves):
                chosen = inner == ((side == 0) == own_half)
                bound = np.maximum(np.maximum(nearest - away, away - farthest), 0)
                chosen &= self.factor * bound <= self.scores[at, -1] * (1 + 1e-12)
                if chosen.any():
                    self.visit(child, names, vectors, at[chosen])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = FACTOR) -> DataFrame:
    """For every row of ``queries`` the ``k`` nearest rows of ``vectors`` (both ``vec_id,
    embedding``; other columns are ignored) with another id: ``query_id, rank`` (from 1),
    ``vec_id, score`` (Euclidean distance in double precision), ties to the smaller id.

    Rows without an id and vectors that are null, empty, zero or hold null, NaN or
    infinite components take no part, nor do those of another length than most. Repeated
    rows count once; of queries that share an id, the smallest vector counts. With fewer
    than ``k`` candidates all are returned; an empty table gives no rows."""

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        some = F.exists("embedding", lambda x: x != 0)
        kept = df.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & some)
        return kept.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("embedding"))

    # Of equal vectors only the first k and the query itself can be among the nearest.
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    index = usable(vectors).withColumn("copy", F.dense_rank().over(equal)).where(F.col("copy") <= k + 1)
    index = index.withColumn("again", F.row_number().over(Window.partitionBy("embedding", "copy").orderBy("vec_id"))).where("again = 1")
    index = materialized(index.select("vec_id", "embedding"), "vantage-trees")
    length = index.agg(F.mode(F.size("embedding"), True)).first()[0] or 0
    index = index.where(F.size("embedding") == length)
    asked = usable(queries).where(F.size("embedding") == length).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    asked = materialized(asked, "vantage-trees")
    shards = -(-index.count() // SHARD_VECTORS)
    blocks = -(-asked.count() // BLOCK_QUERIES)

    def packed(name: str, trees: bool):
        def pack(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("vec_id")
            ids, values = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy())
            tree = build(values, np.arange(len(ids))) if trees else None
            return pd.DataFrame({name: [rows["part"].iloc[0]], f"{name}_data": [pickle.dumps((ids, values, tree))]})

        return pack

    def dealt(df: DataFrame, name: str, parts: int) -> DataFrame:
        keyed = df.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(max(parts, 1))))
        return keyed.groupBy("part").applyInPandas(packed(name, name == "shard"), f"{name} bigint, {name}_data binary")

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loaded, (names, values, tree) = None, (None, None, None)
        for batch in batches:
            for shard, tree_data, block_data in zip(batch["shard"], batch["shard_data"], batch["block_data"], strict=True):
                if shard != loaded:
                    loaded, (names, values, tree) = shard, pickle.loads(tree_data)
                ids, points, _ = pickle.loads(block_data)
                task = Search(ids, points, k, factor)
                task.visit(tree, names, values, np.arange(len(ids)))
                there = np.isfinite(task.scores)
                yield pd.DataFrame(
                    {"query_id": np.repeat(ids, there.sum(axis=1)), "vec_id": task.found[there], "score": task.scores[there]}
                )

    sent = dealt(asked, "block", blocks).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max(shards - 1, 0)))))
    met = sent.withColumn("shard", F.col("shard").cast("bigint")).join(dealt(index, "shard", shards), "shard")
    found = met.select("shard", "shard_data", "block_data").mapInPandas(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
