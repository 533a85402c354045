"""Projections, filters, joins, aggregates, sorts and unions.

Predicates and expressions are Spark ``Column``s, so Catalyst can push filters
into the scan, prune columns and pick join strategies.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: str | Iterable[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def project(df: DataFrame, include: Iterable[str] | None = None, exclude: Iterable[str] | None = None) -> DataFrame:
    """Keep the ``include`` fields or drop the ``exclude`` fields (one list, not both)."""
    if include is not None and exclude is not None:
        raise ValueError("give either include or exclude, not both")
    if include is not None:
        return df.select(*_cols(include))
    return df.drop(*_cols(exclude or []))


def derive_columns(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace computed columns; every expression sees the input row."""
    return df.withColumns(exprs)


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Rows whose fields equal the given constants (a NULL field never matches)."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def filter_compare(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where a comparison (``>``, ``>=``, ``<``, ``!=``, against a constant
    or another column) is true; a NULL operand never matches."""
    return df.where(predicate)


def filter_all(df: DataFrame, *predicates: Column) -> DataFrame:
    """Rows satisfying every predicate; a NULL predicate does not match."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p
    return df.where(cond)


def filter_regex(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Unanchored, case-sensitive regular-expression match; NULL never matches."""
    return df.where(F.col(col).rlike(pattern))


def find_one(df: DataFrame, predicate: Column, id_col: str = "_id") -> DataFrame:
    """The matching row with the smallest ``id_col``: one row, or none."""
    return df.where(predicate).orderBy(F.col(id_col).asc()).limit(1)


def count_where(df: DataFrame, predicate: Column | None = None, name: str = "n") -> DataFrame:
    """One row counting all rows, or the rows where ``predicate`` is true; 0 on empty input."""
    rows = df if predicate is None else df.where(predicate)
    return rows.agg(F.count(F.lit(1)).alias(name))


def group_stats(df: DataFrame, keys: str | Iterable[str], value: str, prefix: str = "") -> DataFrame:
    """Sum, average, maximum and minimum of non-NULL ``value`` and the row count per group."""
    v = F.col(value)
    return df.groupBy(*_cols(keys)).agg(
        F.sum(v).alias(f"{prefix}total"),
        F.avg(v).alias(f"{prefix}average"),
        F.max(v).alias(f"{prefix}max"),
        F.min(v).alias(f"{prefix}min"),
        F.count(F.lit(1)).alias(f"{prefix}count"),
    )


def group_collect(df: DataFrame, keys: str | Iterable[str], value: str, order: str, name: str | None = None) -> DataFrame:
    """Gather each group's ``value``s into an array ordered by ``order``, duplicates
    and NULLs kept. The array is the result, so each group's values must fit in
    one task's memory; partial aggregation still runs before the shuffle."""
    gathered = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return df.groupBy(*_cols(keys)).agg(F.transform(gathered, lambda s: s["v"]).alias(name or value))


def top_groups(df: DataFrame, predicate: Column | None, key: str, k: int, name: str = "count") -> DataFrame:
    """Filter, count rows per ``key`` and keep the ``k`` largest counts; ties by
    key ascending with NULL first."""
    rows = df if predicate is None else df.where(predicate)
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return counts.orderBy(F.col(name).desc(), F.col(key).asc_nulls_first()).limit(k)


def sort_rows(df: DataFrame, *order: Column | str) -> DataFrame:
    """Global sort (range-partitioned, so no task sees all rows)."""
    return df.orderBy(*order)


def top_k(df: DataFrame, k: int, *order: Column | str) -> DataFrame:
    """The first ``k`` rows in ``order``. Planned as a per-task top-k followed by
    a final merge of at most ``k`` rows per task."""
    return df.orderBy(*order).limit(k)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column position; the first input names the columns."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.union(df)
    return out


def join_inner(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Equi-join; the key columns appear once, first, and unmatched rows drop.
    Spark chooses broadcast or sort-merge from sizes, and adaptive execution
    splits skewed keys."""
    return left.join(right, on=on, how="inner")


def join_lookup(
    left: DataFrame,
    right: DataFrame,
    local: str,
    foreign: str,
    as_: str,
    fields: Iterable[str],
    order: str,
) -> DataFrame:
    """Attach the matching ``right`` rows to each ``left`` row as an array of
    structs of ``fields`` ordered by ``order``; ``[]`` when none match.

    The children are grouped once per key (with map-side partial aggregation)
    and joined to the parents with an ordinary equi-join, so each parent row
    meets its array once."""
    fields = list(fields)
    ordered = F.sort_array(
        F.collect_list(F.struct(F.col(order).alias("__o"), *[F.col(f) for f in fields]))
    )
    children = (
        right.where(F.col(foreign).isNotNull())
        .groupBy(F.col(foreign).alias("__k"))
        .agg(F.transform(ordered, lambda s: F.struct(*[s[f].alias(f) for f in fields])).alias(as_))
    )
    joined = left.join(children, left[local] == children["__k"], "left").drop("__k")
    element = children.schema[as_].dataType
    return joined.withColumn(as_, F.coalesce(F.col(as_), F.array().cast(element)))


def lookup(many: DataFrame, one: DataFrame, on: str | list[str], spread: str, how: str = "left", parts: int = 64) -> DataFrame:
    """``many`` joined to ``one``, which has at most one row per key, where some keys may hold
    a large share of all rows. Rows of a key with more than one in ``parts`` of them are dealt
    over ``parts`` tasks by a hash of column ``spread``, and that key's row of ``one`` is
    copied to each. ``many`` is read three times, so pass a stored table."""
    keys = _cols(on)
    limit = many.count() / parts
    # Fewer than ``parts`` rows, whatever the data are.
    hot = F.broadcast(many.groupBy(*keys).agg(F.count("*").alias("_rows")).where(F.col("_rows") > limit))
    dealt = many.join(hot, keys, "left").withColumn(
        "_part", F.when(F.col("_rows").isNull(), 0).otherwise(F.pmod(F.xxhash64(spread), F.lit(parts)))
    )
    copies = F.when(F.col("_rows").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(parts - 1)))
    copied = one.join(hot, keys, "left").withColumn("_part", F.explode(copies.cast("array<bigint>")))
    return dealt.drop("_rows").join(copied.drop("_rows"), [*keys, "_part"], how).drop("_part")


def join_id_array(
    left: DataFrame,
    ids_col: str,
    right: DataFrame,
    key: str,
    left_keep: Iterable[str] = (),
) -> DataFrame:
    """Resolve an array of ids: one row per array element whose id matches a
    ``right`` row, with its 0-based position ``pos``. Exploding first turns the
    many-to-many relation into an equi-join instead of a nested-loop scan."""
    exploded = left.select(*left_keep, F.posexplode(ids_col).alias("pos", "__id")).where(F.col("__id").isNotNull())
    return exploded.join(right, exploded["__id"] == right[key], "inner").drop("__id")



def spelling_variants(df: DataFrame, col: str, name: str = "value") -> DataFrame:
    """Values stored in more than one spelling: ``canonical`` (trimmed,
    lower-cased), each stored ``variant`` and its row count ``n``, for every
    canonical form with at least two variants. One partially aggregated
    group-by on (canonical, variant), then a small window over the variants."""
    canonical = F.lower(F.trim(F.col(col)))
    counts = (
        df.where(F.col(col).isNotNull())
        .groupBy(canonical.alias("canonical"), F.col(col).alias("variant"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_canonical = Window.partitionBy("canonical")
    return (
        counts.withColumn("__variants", F.count(F.lit(1)).over(per_canonical))
        .where(F.col("__variants") > 1)
        .drop("__variants")
    )
