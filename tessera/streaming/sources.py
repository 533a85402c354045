"""Stream sources: files of a named table, text lines, CSV and a message log.

A file stream watches a folder; to replay one table file, the stream points at
the table's folder with a file-name filter (a file stream cannot point at a
single file). A message-log topic is read with Spark's Kafka source where its
package is installed; the same records can also be replayed from files with
the Kafka-source columns ``topic, partition, offset, timestamp, key, value``.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sources.sinks import is_folder
from tessera.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet data of table ``name`` under ``root`` with its declared
    schema: the files of folder ``<root>/<name>.parquet``, or that single file
    (a file stream watches folders, so a single file is picked out of ``root``
    by name)."""
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def stream_files(
    spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet", max_files_per_trigger: int | None = None, **options
) -> DataFrame:
    """New files under ``path`` in any file format, read under a declared schema."""
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def stream_csv(spark: SparkSession, path: str, schema: StructType | str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New header CSV files under ``path``, read under a declared schema."""
    return stream_files(spark, path, schema, "csv", max_files_per_trigger, header=True)


def stream_lines(spark: SparkSession, fmt: str = "text", **options) -> DataFrame:
    """Unbounded text lines: ``format='text'`` with ``path`` watches a folder;
    ``format='socket'`` with ``host`` and ``port`` reads a TCP server (no
    fault-tolerance guarantees). Each row is stamped with its arrival time."""
    lines = spark.readStream.format(fmt).options(**options).load()
    return lines.withColumn("arrived_at", F.current_timestamp())


def topic_records(spark: SparkSession, topic: str, starting_offsets: str = "earliest", **kafka_options) -> DataFrame:
    """Records of a message-log topic through Spark's Kafka source, from the
    start by default. Needs the Kafka source package and
    ``kafka.bootstrap.servers`` in ``kafka_options``."""
    return (
        spark.readStream.format("kafka")
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .options(**kafka_options)
        .load()
    )
