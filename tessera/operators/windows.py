"""Ranking, top-k per group and longest runs (gaps and islands).

``longest_run`` splits every group into ordered segments so that a hot group
(one key holding a large share of the rows) is sorted and scanned by many
tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def _cols(names: str | Iterable[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def rank_in_group(df: DataFrame, keys: str | Iterable[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..n within each group in ``order``; ties get different numbers."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_per_group(df: DataFrame, keys: str | Iterable[str], order: list[Column], k: int = 1) -> DataFrame:
    """The best ``k`` rows of each group. The row-number filter is planned as a
    group limit applied before and after the shuffle, so a hot group sends at
    most ``k`` rows per task across the network."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= k).drop("__rn")


def longest_run(
    df: DataFrame,
    keys: str | Iterable[str],
    segment: str,
    order: list[str],
    flag: Column,
    name: str = "longest_run",
) -> DataFrame:
    """Length of the longest run of consecutive rows where ``flag`` is true, per
    group of ``keys``. Rows are ordered by ``segment`` and then by the ``order``
    columns, ascending; groups
    whose flag is never true are absent.

    Each row's position in its group is (rows in earlier segments) + (position
    inside its segment), and likewise for the flagged rows. For a flagged row,
    position minus flagged-position is constant along a run and changes at every
    unflagged row, so it identifies the run. Only the per-segment totals (one
    row per key and segment) are scanned per key; the full rows are ordered
    within (key, segment) partitions.
    """
    keys = _cols(keys)
    f = F.coalesce(flag, F.lit(False)).cast("long")
    rows = df.select(*keys, segment, *order, f.alias("__f"))

    in_segment = Window.partitionBy(*keys, segment).orderBy(*order)
    positioned = rows.select(
        *keys,
        segment,
        "__f",
        (F.row_number().over(in_segment) - 1).alias("__pos"),
        (F.sum("__f").over(in_segment.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("__f")).alias("__fpos"),
    ).where(F.col("__f") == 1)

    per_segment = rows.groupBy(*keys, segment).agg(F.count(F.lit(1)).alias("__n"), F.sum("__f").alias("__nf"))
    before = Window.partitionBy(*keys).orderBy(segment).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_segment.select(
        *keys,
        segment,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__base"),
        F.coalesce(F.sum("__nf").over(before), F.lit(0)).alias("__fbase"),
    )

    runs = (
        positioned.join(offsets, [*keys, segment], "inner")
        .select(*keys, ((F.col("__base") + F.col("__pos")) - (F.col("__fbase") + F.col("__fpos"))).alias("__run"))
        .groupBy(*keys, "__run")
        .agg(F.count(F.lit(1)).alias("__len"))
    )
    return runs.groupBy(*keys).agg(F.max("__len").alias(name))


def ranked_with_sum(df: DataFrame, order: list[Column], value: str) -> DataFrame:
    """``df`` with ``rank`` (from 1, in ``order``), ``before`` (the sum of ``value`` over the
    ranks before) and ``total`` (over all rows). ``order`` must not leave ties.

    Rows are cut into slices by range and stored; a slice adds the count and sum of those
    before it to its own. So no task sorts the table, and only one row a slice is scanned
    in order."""
    checkpoint_root(df.sparkSession)
    sliced = df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    slices = sliced.groupBy("_slice").agg(F.count("*").alias("_n"), F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(
        "_slice",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rank"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_sum").over(Window.partitionBy()).alias("total"),
    )
    within = Window.partitionBy("_slice").orderBy(*order)
    inside = F.coalesce(F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = sliced.withColumns({"_at": F.row_number().over(within), "_inside": inside})
    # As many rows as the shuffle has partitions.
    return placed.join(F.broadcast(starts), "_slice").select(
        *df.columns, (F.col("_rank") + F.col("_at")).alias("rank"), (F.col("_before") + F.col("_inside")).alias("before"), "total"
    )


def one_per_key(df: DataFrame, keys: str | Iterable[str], order: list[Column] | None = None) -> DataFrame:
    """One row per key: the first in ``order``, or any row when no order is
    given (for exact copies). Planned as a group limit of 1 both before and
    after the shuffle, so a key repeated many times sends one row per task,
    and the sort replaces the sort-based aggregate that dropping duplicates on
    a subset of string columns needs."""
    return top_per_group(df, keys, order or [F.lit(1)], 1)
