"""Running streams into files and reading back their current result.

* ``append_to_files``: append every micro-batch to a Parquet (or other file)
  folder; the file sink's own log in the checkpoint makes it exactly-once.
* ``write_changelog`` / ``current_rows``: a stateful aggregation in ``update``
  mode writes each batch's changed rows to ``changes/batch=<id>``; the current
  table is the latest row per key. Re-running a batch id overwrites its folder,
  so replays after a failure are idempotent.
* ``write_batch_partials`` / ``merged_partials``: stateless per-batch partial
  aggregates, one folder per batch id, merged by key on read.
* ``write_snapshots`` / ``latest_snapshot``: ``complete`` mode, for
  aggregations that support no other mode without a watermark.
* ``fan_out``: one read of each micro-batch feeds several sinks.
* ``publish``: rows as message-log records, to Kafka when given servers, else
  to a folder with the Kafka-source columns.

Each runner starts the query, waits for it and returns. ``trigger`` defaults
to ``availableNow`` (process what is there, then stop); a long-running service
passes ``{"processingTime": "5 seconds"}`` and manages the returned query.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.sources.sinks import path_exists

AVAILABLE_NOW = {"availableNow": True}


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _run(writer, trigger: dict | None, wait: bool, spark: SparkSession | None = None, partitions: int | None = None) -> StreamingQuery:
    """Start ``writer``; with ``partitions``, the session's shuffle partition
    count is set to it only while the query starts (the query keeps its own
    copy of the session settings)."""
    writer = writer.trigger(**(trigger or AVAILABLE_NOW))
    if spark is None or partitions is None:
        query = writer.start()
    else:
        before = spark.conf.get(SHUFFLE_PARTITIONS)
        spark.conf.set(SHUFFLE_PARTITIONS, str(partitions))
        try:
            query = writer.start()
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS, before)
    if wait:
        query.awaitTermination()
    return query


def append_to_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Append every micro-batch to a file folder (exactly once through the
    file sink's commit log)."""
    spark = df.sparkSession
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint).option("path", path)
    return _run(writer, trigger, wait)


def _overwrite_batch(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch={batch_id}")

    return write


def write_changelog(
    agg: DataFrame,
    path: str,
    checkpoint: str,
    mode: str = "update",
    trigger: dict | None = None,
    wait: bool = True,
    partitions: int | None = None,
) -> StreamingQuery:
    """Stream an aggregation's emitted rows into ``path/batch=<id>`` folders.
    ``partitions`` sets the state partition count of a new stream (default:
    the session's ``spark.sql.shuffle.partitions``)."""
    spark = agg.sparkSession
    writer = agg.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(_overwrite_batch(path))
    return _run(writer, trigger, wait, spark, partitions)


def current_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest emitted row per key across the batch folders of a changelog."""
    log = spark.read.parquet(path)
    ordered = [c for c in log.columns if c != "batch"]
    values = [c for c in ordered if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("__v"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"__v.{c}").alias(c) for c in ordered])


def write_batch_partials(
    lines: DataFrame,
    partial: Callable[[DataFrame], DataFrame],
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    wait: bool = True,
    by: str | None = None,
) -> StreamingQuery:
    """Apply ``partial`` to each micro-batch and save its result to its own
    ``path/batch=<id>`` folder; empty batches write nothing. With ``by``, every value
    of that column gets a folder with the batches' parts in it, ``path/<by>=<value>/batch=<id>``.
    A replayed batch replaces what it wrote before and nothing else."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        if by is None:
            partial(batch).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
            return
        parts = partial(batch).withColumn("batch", F.lit(batch_id)).repartition(by)
        writer = parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(by, "batch").parquet(path)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(writer, trigger, wait)


def read_partials(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of every batch folder; none, with ``schema``, if no batch wrote any."""
    return spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def merged_partials(spark: SparkSession, path: str, keys: list[str], sums: list[str], schema: StructType | None = None) -> DataFrame:
    """Sum the ``sums`` columns of every batch folder per key. With ``schema``, that
    of the partial results, a stream that wrote nothing gives no rows."""
    parts = spark.read.parquet(path) if schema is None else read_partials(spark, path, schema)
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def write_snapshots(
    agg: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, wait: bool = True, partitions: int | None = None
) -> StreamingQuery:
    """Stream a ``complete``-mode aggregation: each batch saves the whole result."""
    return write_changelog(agg, path, checkpoint, "complete", trigger, wait, partitions)


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    snaps = spark.read.parquet(path)
    return snaps.where(F.col("batch") == snaps.agg(F.max("batch")).scalar()).drop("batch")


def fan_out(
    df: DataFrame, sinks: list[Callable[[DataFrame, int], None]], checkpoint: str, trigger: dict | None = None, wait: bool = True
) -> StreamingQuery:
    """Feed every micro-batch to each sink in turn, reading it once: the batch
    is cached for the duration of the calls."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()

    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(writer, trigger, wait)


def console_sink(rows: int | None = None) -> Callable[[DataFrame, int], None]:
    """Print every row of each micro-batch, or its first ``rows``, one JSON object a line.
    Rows reach the console partition by partition, in compressed blocks of lines."""

    def packed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"lines": [zlib.compress("\n".join(batch["line"]).encode())]})

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"-------------------------------------------\nBatch: {batch_id}\n-------------------------------------------")
        shown = batch if rows is None else batch.limit(rows)
        lines = shown.select(F.to_json(F.struct("*")).alias("line"))
        for block in lines.mapInPandas(packed, "lines binary").toLocalIterator():
            print(zlib.decompress(block[0]).decode())

    return show


def folder_sink(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """Save each micro-batch to ``path/batch=<id>`` (idempotent on replay)."""
    return _overwrite_batch(path, fmt)


def as_records(df: DataFrame, key, value, timestamp=None, topic: str | None = None) -> DataFrame:
    """Rows as message-log records: binary ``key`` and ``value``; a string
    column or expression is encoded as UTF-8."""

    def binary(c):
        c = F.col(c) if isinstance(c, str) else c
        return c.cast("binary")

    cols = [binary(key).alias("key"), binary(value).alias("value")]
    if timestamp is not None:
        cols.append((F.col(timestamp) if isinstance(timestamp, str) else timestamp).alias("timestamp"))
    if topic is not None:
        cols.append(F.lit(topic).alias("topic"))
    return df.select(*cols)


def publish(
    records: DataFrame,
    topic: str,
    checkpoint: str,
    folder: str | None = None,
    mode: str = "append",
    trigger: dict | None = None,
    wait: bool = True,
    **kafka_options,
) -> StreamingQuery:
    """Publish ``key, value`` records to ``topic``: through Spark's Kafka sink
    when ``kafka.bootstrap.servers`` is given, otherwise into ``folder`` as a
    file-backed log with a ``topic`` column. An append-mode log goes through the
    file sink, whose commit log lets a file stream downstream read each record
    exactly once; other modes save one folder per batch."""
    if kafka_options:
        writer = (
            records.writeStream.format("kafka").outputMode(mode).option("topic", topic)
            .option("checkpointLocation", checkpoint).options(**kafka_options)
        )
        return _run(writer, trigger, wait)
    if folder is None:
        raise ValueError("give kafka.bootstrap.servers or a folder for the topic")
    tagged = records.withColumn("topic", F.lit(topic))
    if mode == "append":
        return append_to_files(tagged, folder, checkpoint, trigger=trigger, wait=wait)
    writer = tagged.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(_overwrite_batch(folder))
    return _run(writer, trigger, wait)
