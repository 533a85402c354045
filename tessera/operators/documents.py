"""Document-collection operations as pure functions from one snapshot to the next.

A collection is a DataFrame with an id column. "First" always means the
matching document with the smallest id, found by a scalar subquery that Spark
evaluates once; the rewrite is then a single map over the collection, with no
join and no shuffle. NULL and absent fields are the same.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def insert_docs(df: DataFrame, new: DataFrame) -> DataFrame:
    """Append documents whose fields may differ from each other and from the
    collection: a field a document lacks is NULL; fields the collection has keep
    its types; fields only new documents have are added at the end."""
    aligned = new.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields if f.name in new.columns],
        *[F.col(c) for c in new.columns if c not in df.columns],
    )
    return df.unionByName(aligned, allowMissingColumns=True)


def first_match_id(df: DataFrame, predicate: Column, id_col: str = "_id") -> Column:
    """Scalar: the smallest ``id_col`` among rows matching ``predicate`` (NULL if none)."""
    return df.where(predicate).agg(F.min(id_col)).scalar()


def _is_first(df: DataFrame, predicate: Column, id_col: str) -> Column:
    return F.coalesce(F.col(id_col) == first_match_id(df, predicate, id_col), F.lit(False))


def update_one(df: DataFrame, predicate: Column, assignments: dict[str, Column], id_col: str = "_id") -> DataFrame:
    """Set fields on the first matching document only; no match changes nothing."""
    target = _is_first(df, predicate, id_col)
    return df.withColumns({name: F.when(target, expr).otherwise(F.col(name)) for name, expr in assignments.items()})


def update_many(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set fields on every matching document. All assignments see the old row."""
    match = F.coalesce(predicate, F.lit(False))
    return df.withColumns(
        {
            name: F.when(match, expr).otherwise(F.col(name) if name in df.columns else F.lit(None))
            for name, expr in assignments.items()
        }
    )


def increment_field(df: DataFrame, predicate: Column, field: str, by: int = 1, id_col: str = "_id") -> DataFrame:
    """Add ``by`` to ``field`` of the first match; an absent value counts as 0."""
    dtype = df.schema[field].dataType
    return update_one(df, predicate, {field: (F.coalesce(F.col(field), F.lit(0)) + F.lit(by)).cast(dtype)}, id_col)


def push_value(df: DataFrame, predicate: Column, field: str, value, id_col: str = "_id") -> DataFrame:
    """Append ``value`` to the array ``field`` of the first match, creating the
    array when absent; an existing equal value is appended again."""
    dtype = df.schema[field].dataType
    if not isinstance(dtype, ArrayType):
        raise TypeError(f"{field} is not an array column")
    grown = F.array_append(F.coalesce(F.col(field), F.array().cast(dtype)), F.lit(value).cast(dtype.elementType))
    return update_one(df, predicate, {field: grown}, id_col)


def delete_one(df: DataFrame, predicate: Column, id_col: str = "_id") -> DataFrame:
    """Remove the first matching document only."""
    return df.where(~_is_first(df, predicate, id_col))


def delete_many(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Remove every matching document, or all documents when no predicate is
    given. Documents where the predicate is NULL (field absent) stay."""
    if predicate is None:
        return df.where(F.lit(False))
    return df.where(~F.coalesce(predicate, F.lit(False)))


def changes_between(old: DataFrame, new: DataFrame, id_col: str = "_id") -> DataFrame:
    """One row per document that differs between two versions of a collection with unique
    ids: its id, ``change`` (``insert``, ``update`` or ``delete``), ``changed`` (the fields
    that an update touches, in column order) and the new version's fields.

    Two NULLs are equal, also inside arrays. Both versions are shuffled by id once, and
    only documents that differ go on."""
    fields = [c for c in new.columns if c != id_col]
    before = old.select(id_col, F.struct(*fields).alias("_old"))
    after = new.select(id_col, F.struct(*fields).alias("_new"))
    both = before.join(after, id_col, "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
    change = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update")
    differing = F.array_compact(F.array(*(F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in fields)))
    return both.withColumn("change", change).select(
        id_col, "change", F.when(F.col("change") == "update", differing).alias("changed"), *(F.col(f"_new.{c}").alias(c) for c in fields)
    )


def apply_changes(old: DataFrame, changes: DataFrame, id_col: str = "_id") -> DataFrame:
    """The version of a collection that ``changes_between`` led to from ``old``."""
    kept = old.join(changes.select(id_col), id_col, "left_anti")
    return kept.unionByName(changes.where("change <> 'delete'").select(*old.columns))


def unwind(df: DataFrame, array_col: str, keep: list[str], pos: str = "pos", element: str = "element") -> DataFrame:
    """One row per array element with its 0-based position; NULL and empty arrays give no rows."""
    return df.select(*keep, F.posexplode(array_col).alias(pos, element))


def facet_counts(df: DataFrame, scalar_facets: dict[str, Column], array_facets: dict[str, Column] | None = None) -> DataFrame:
    """Several summaries of one collection in a single pass: ``facet, value, n``.

    Each scalar facet counts documents per value (NULL is its own value); each
    array facet counts occurrences of elements across all arrays. Every row is
    turned into its tagged facet entries and counted in one aggregation, so the
    collection is scanned once and shuffled once."""
    def entry(name: str, v: Column) -> Column:
        return F.struct(F.lit(name).alias("facet"), v.cast("string").alias("value"))

    def tagger(name: str):
        return lambda v: entry(name, v)

    parts = [F.array(entry(name, c)) for name, c in scalar_facets.items()]
    for name, arr in (array_facets or {}).items():
        parts.append(F.transform(F.coalesce(arr, F.array()), tagger(name)))
    entries = df.select(F.inline(F.concat(*parts) if len(parts) > 1 else parts[0]))
    return entries.groupBy("facet", "value").agg(F.count(F.lit(1)).alias("n"))


def unique_violations(df: DataFrame, key: str, id_col: str = "_id") -> DataFrame:
    """Documents that would break a unique index on ``key``: every document but
    the keeper (smallest id) of each repeated non-NULL key, with the keeper's id.

    Keepers come from a partially aggregated group-by, so a hot key costs one
    small row per task before the shuffle rather than a sorted window."""
    keepers = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(id_col).alias("keeper_id"), F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .drop("__n")
    )
    return (
        df.select(id_col, key)
        .join(keepers, key, "inner")
        .where(F.col(id_col) != F.col("keeper_id"))
        .select(id_col, key, "keeper_id")
    )


def expire_rows(df: DataFrame, ts: str, ttl: timedelta, as_of: datetime) -> DataFrame:
    """Retention: keep rows with ``ts`` at or after ``as_of - ttl``, and rows with
    a NULL ``ts``. The clock is a parameter, never the current time."""
    cutoff = as_of - ttl
    return df.where(F.col(ts).isNull() | (F.col(ts) >= F.lit(cutoff)))


def facets(df: DataFrame, **branches: Column) -> DataFrame:
    """``facet_counts`` with each named branch classified by its type: an array
    branch counts its elements, any other branch counts documents per value."""
    scalars, arrays = {}, {}
    for name, c in branches.items():
        dtype = df.select(c.alias("__c")).schema["__c"].dataType
        (arrays if isinstance(dtype, ArrayType) else scalars)[name] = c
    return facet_counts(df, scalars, arrays)
