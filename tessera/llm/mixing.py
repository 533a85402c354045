"""Mixing sources to target weights by balanced sampling (the cube method).

Each source has a target number of words. Dividing it by the source's size gives
every document of the source the same expected number of copies: a whole part that
is always taken, and a fraction that is drawn. The draw moves the fractions of a
group of documents through the null space of two totals, words and documents, until
all but two are 0 or 1, so both totals stay as they were. Groups hold a bounded
number of documents; the few undecided ones meet again in the next round, until each
source has one group, whose last two are rounded to the nearest total.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import broadcast_if_small, materialized

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
GROUP = 4096
SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; none for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    Sources in order of their names (null last) take ``weights`` in turn and share the
    total size by weight, up to ``most`` times their own size; what is above goes to the
    others by weight. That division is ``min(most * size, level * weight)`` with one
    common level: the largest of those that follow from capping the first sources in
    order of size per weight."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(onward)
    return weighed.withColumn("level", level).select(
        "source",
        "source_size",
        F.least(
            (most * F.col("source_size")).cast("double"), F.max("level").over(everything) * F.col("weight")
        ).alias("target"),
    )


def flight(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Moves inclusion chances to 0 or 1 with their number and their size-weighted
    total unchanged, until at most two are left in between."""
    chances = chances.copy()
    waiting = iter(np.flatnonzero((chances > 0) & (chances < 1)).tolist())
    three: list[int] = []
    while True:
        while len(three) < 3:
            unit = next(waiting, None)
            if unit is None:
                return chances
            three.append(unit)
        a, b, c = (float(sizes[k]) for k in three)
        # Orthogonal to (1, 1, 1) and to the sizes; of equal sizes, two are traded.
        move = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
        values = [float(chances[k]) for k in three]
        steps = [((1 - v) / m if m > 0 else -v / m) for v, m in zip(values, move, strict=True) if m]
        step = min(steps)
        kept = []
        for k, v, m in zip(three, values, move, strict=True):
            v += step * m
            chances[k] = v = 0.0 if v < 1e-9 else 1.0 if v > 1 - 1e-9 else v
            if 0 < v < 1:
                kept.append(k)
        three = kept


def landing(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Decides the last units, at most two, so that the total size stays nearest."""
    left = np.flatnonzero((chances > 0) & (chances < 1))
    options = [np.array([n >> k & 1 for k in range(len(left))], float) for n in range(2 ** len(left))]
    best = min(options, key=lambda x: abs(((x - chances[left]) * sizes[left]).sum()))
    chances = chances.copy()
    chances[left] = best
    return chances


def draw(units: pd.DataFrame) -> pd.DataFrame:
    """One group's flight, and its landing where it is the last of its source. Large
    units are decided first, so that little is left to round. The order depends on sizes
    and ids alone, so reruns agree."""
    units = units.sort_values(["size", "order", "unit"], ascending=[False, True, True]).reset_index(drop=True)
    sizes = units["size"].to_numpy()
    chances = flight(units["chance"].to_numpy(), sizes)
    if units["groups"].iloc[0] == 1:
        chances = landing(chances, sizes)
    return units.assign(chance=chances)


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often a mix takes each row of ``docs`` (``doc_id, text, source``; other
    columns are ignored): ``doc_id, size`` (words), ``source_size, target`` (of its
    source), ``copies`` (0 to ``most``) and ``taken`` (words times copies).

    Null texts have no words and are not taken beyond their source's share of documents;
    documents without a source form one of their own, the last. Repeated rows are drawn
    one by one, rows without an id too. An empty table gives no rows."""
    sized = materialized(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing")
    targets = source_targets(sized, weights, most)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sized.join(
        targets.select(F.col("source").alias("s"), "source_size", "target"), F.col("source").eqNullSafe(F.col("s"))
    ).drop("s")
    rows = rows.withColumn("expected", F.least(expected, F.lit(float(most)))).select(
        F.col("doc_id").alias("unit"),
        "source",
        "size",
        "source_size",
        "target",
        F.floor("expected").alias("always"),
        (F.col("expected") - F.floor("expected")).alias("chance"),
        F.xxhash64("doc_id").alias("order"),
    )
    decided, undecided = [], rows
    while True:
        counts = undecided.groupBy(F.col("source").alias("s")).agg(F.ceil(F.count("*") / GROUP).alias("groups"))
        grouped = undecided.join(counts, F.col("source").eqNullSafe(F.col("s"))).drop("s")
        grouped = grouped.withColumn("group", F.pmod(F.shiftright("order", 7), F.col("groups")))
        drawn = materialized(grouped.groupBy("source", "group").applyInPandas(draw, grouped.schema), "mixing")
        drawn = drawn.drop("groups", "group")
        settled = F.col("chance").isin(0.0, 1.0)
        decided.append(drawn.where(settled))
        undecided = drawn.where(~settled)
        if undecided.isEmpty():
            break
    result = decided[0]
    for part in decided[1:]:
        result = result.unionByName(part)
    copies = (F.col("always") + F.col("chance")).cast("int")
    return result.select(
        F.col("unit").alias("doc_id"), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it. Rows that share an
    id are repeated alike, as often as one of them is taken at most; rows without an id
    have nothing to be found by and stay once."""
    copies = mix(docs.where("doc_id IS NOT NULL")).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    taken = docs.join(broadcast_if_small(copies.where("_copies > 0")), "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return taken.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix with weights 5, 2, 1 takes of every document."""
    return mix(spark.read.parquet(f"{tables}/documents.parquet")).drop("copies")
