"""Intermediate tables of multi-pass operators, and how their rows reach memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tessera.session import run_folder

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def materialized(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read
    back: later passes neither recompute it nor depend on the executors that made it."""
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(df: DataFrame, size: str = "4m") -> DataFrame:
    """``df``, after telling its session to hand Python workers at most ``size`` of rows
    at a time. Executor and worker each hold whole batches, and Spark's 64 MB of texts
    would take several times that. A limit that the session already has stays."""
    conf = df.sparkSession.conf
    if BATCH_BYTES not in conf.getAll:
        conf.set(BATCH_BYTES, size)
    return df


def broadcast_if_small(df: DataFrame, rows: int = 500_000, elements: int = 4_000_000) -> DataFrame:
    """``df``, a table of numbers, marked for broadcast if it has at most ``rows`` rows and
    ``elements`` elements in its arrays, some 64 MB, so that texts joined to it stay where
    they are. Beyond that both sides are shuffled."""
    arrays = [F.size(f.name).cast("bigint") for f in df.schema if isinstance(f.dataType, ArrayType)]
    n, held = df.agg(F.count("*"), F.coalesce(F.sum(sum(arrays, F.lit(0))), F.lit(0))).first()
    return F.broadcast(df) if n <= rows and held <= elements else df
