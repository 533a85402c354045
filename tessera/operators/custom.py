"""Escape hatches for a caller's own map and reduce logic.

* ``flat_map``: the caller's Python function from one row to zero or more rows,
  run over Arrow batches with ``mapInArrow``.
* ``reduce_by_key``: the caller's associative reducer, run by Spark's ``reduceByKey``
  inside every task first and then once more per key after the shuffle.
* ``script_map_reduce``: the caller's mapper and reducer commands over
  tab-separated lines, through Spark SQL's ``TRANSFORM ... USING`` with the
  mapper output clustered by key before the reducer, as a streaming map-reduce
  job expects. The commands must exist on every executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows per batch that leave a task.
BATCH_ROWS = 10_000


def _batches(rows: Iterable[tuple], schema: StructType) -> Iterator[pa.RecordBatch]:
    arrow = to_arrow_schema(schema)
    rows = iter(rows)
    while chunk := list(islice(rows, BATCH_ROWS)):
        columns = [pa.array(column, field.type) for column, field in zip(zip(*chunk), arrow)]
        yield pa.RecordBatch.from_arrays(columns, schema=arrow)


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to every row (as a dict; NULL is ``None``, integers stay
    exact) and emit the tuples it yields."""
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((out for batch in batches for row in batch.to_pylist() for out in fn(row)), out_schema)

    return df.mapInArrow(run, out_schema)


def reduce_by_key(
    df: DataFrame, key: str, value: str, fn: Callable, schema: StructType | str, partitions: int | None = None
) -> DataFrame:
    """Fold ``value`` per ``key`` with the associative and commutative ``fn(a, b)``. Spark
    folds within each task first, so a hot key is shuffled as one partial value per task.
    NULL keys are one group."""
    pairs = df.select(key, value).rdd.map(tuple).reduceByKey(fn, partitions)
    return df.sparkSession.createDataFrame(pairs, schema, verifySchema=False)


# Rows exchanged with the commands: tab-separated fields, one line per row.
TAB_ROWS = "ROW FORMAT DELIMITED FIELDS TERMINATED BY '\\t' LINES TERMINATED BY '\\n'"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def script_map_reduce(df: DataFrame, col: str, mapper: str, reducer: str) -> DataFrame:
    """Run ``mapper`` over the lines of ``col`` and ``reducer`` over the mapper's
    ``key<TAB>value`` output clustered by key. Returns ``key, value`` strings."""
    spark = df.sparkSession
    tag = uuid.uuid4().hex
    lines, mapped = f"script_lines_{tag}", f"script_mapped_{tag}"
    df.select(F.col(col).alias("line")).createOrReplaceTempView(lines)
    spark.sql(
        f"SELECT TRANSFORM(line) {TAB_ROWS} USING {_sql_string(mapper)} AS (key STRING, value STRING) {TAB_ROWS} "
        f"FROM {lines}"
    ).createOrReplaceTempView(mapped)
    return spark.sql(
        f"SELECT TRANSFORM(key, value) {TAB_ROWS} USING {_sql_string(reducer)} AS (key STRING, value STRING) {TAB_ROWS} "
        f"FROM (SELECT key, value FROM {mapped} CLUSTER BY key)"
    )
