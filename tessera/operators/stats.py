"""Distribution summaries: equal-width histogram and Gaussian kernel density.

Global figures (count, minimum, maximum, deviation) are scalar subqueries:
Spark computes them in one aggregation job, merges them into one scan, and
inlines the values; no row ever travels to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """``bin, lo, hi, n`` for ``bins`` equal-width bins from the minimum to the
    maximum of non-NULL ``value``. The maximum falls in the last bin; empty bins
    are kept with ``n = 0``; when minimum equals maximum there is one bin holding
    every value; no rows when there is no value."""
    spark = df.sparkSession
    vals = df.select(F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    lo_all = vals.agg(F.min("x")).scalar()
    hi_all = vals.agg(F.max("x")).scalar()
    width = (hi_all - lo_all) / F.lit(float(bins))
    bin_of = F.when(hi_all == lo_all, F.lit(1)).otherwise(
        F.least(F.floor((F.col("x") - lo_all) / width) + F.lit(1), F.lit(bins))
    ).cast("int")
    counts = vals.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = (
        spark.range(1, bins + 1)
        .select(F.col("id").cast("int").alias("bin"))
        .where(lo_all.isNotNull() & ((hi_all > lo_all) | (F.col("bin") == 1)))
    )
    single = hi_all == lo_all
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            F.when(single, lo_all).otherwise(lo_all + (F.col("bin") - 1) * width).alias("lo"),
            F.when(single, hi_all).otherwise(lo_all + F.col("bin") * width).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
        .orderBy("bin")
    )


def kde_density(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """``point, x, density``: Gaussian kernel density of non-NULL ``value`` at
    ``points`` evenly spaced positions from minimum to maximum, with Scott's
    bandwidth ``h = s * n^(-1/5)`` (``s`` the sample deviation). No rows when
    fewer than two values or zero deviation.

    Work is spread over distinct values: each task counts its values, and each
    distinct value contributes to the grid points within 40 bandwidths of it.
    Beyond that the normal density underflows to exactly 0.0 in double
    precision, so skipping those points leaves every sum unchanged."""
    spark = df.sparkSession
    vals = df.select(F.col(value).cast("double").alias("a")).where(F.col("a").isNotNull())
    n = vals.agg(F.count(F.lit(1))).scalar()
    s = vals.agg(F.stddev_samp("a")).scalar()
    lo = vals.agg(F.min("a")).scalar()
    hi = vals.agg(F.max("a")).scalar()
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    step = (hi - lo) / F.lit(float(points - 1))
    reach = F.lit(40.0) * h

    distinct = vals.groupBy("a").agg(F.count(F.lit(1)).alias("c"))
    first = F.greatest(F.lit(0), F.ceil((F.col("a") - reach - lo) / step)).cast("int")
    last = F.least(F.lit(points - 1), F.floor((F.col("a") + reach - lo) / step)).cast("int")
    contributions = (
        distinct.where((n >= 2) & (s > 0))
        .select("a", "c", F.explode(F.sequence(first, last)).alias("point"))
        .select(
            "point",
            (F.col("c") * F.exp(F.lit(-0.5) * F.pow((lo + F.col("point") * step - F.col("a")) / h, 2))).alias("k"),
        )
        .groupBy("point")
        .agg(F.sum("k").alias("k"))
    )
    grid = spark.range(points).select(F.col("id").cast("int").alias("point")).where((n >= 2) & (s > 0))
    norm = n.cast("double") * h * F.lit(math.sqrt(2.0 * math.pi))
    return (
        grid.join(F.broadcast(contributions), "point", "left")
        .select(
            "point",
            (lo + F.col("point") * step).alias("x"),
            (F.coalesce(F.col("k"), F.lit(0.0)) / norm).alias("density"),
        )
        .orderBy("point")
    )
