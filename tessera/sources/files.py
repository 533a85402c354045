"""Readers for text, CSV, JSON and document collections, and a file inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: ``value STRING``."""
    return spark.read.text(path)


#: Stands for a field that a CSV file leaves out. Spark writes NULL that way, and an empty text as "".
ABSENT = "\0absent\0"


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None, header: bool = True, multi_line: bool = True
) -> DataFrame:
    """Header CSV. A field left out is NULL, one with ``""`` an empty text. Values may hold
    line breaks unless ``multi_line`` is off; large files are then read by many tasks. With ``schema`` nothing is inferred; without it types are inferred
    from the values (one extra pass over the data, so prefer a schema at scale)."""
    reader = (
        spark.read.option("header", header)
        .option("multiLine", multi_line)
        .option("nullValue", ABSENT)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def scan_json_array(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Files that each hold one JSON array of documents, one row per document.

    A whole file is parsed by one task, so parallelism comes from the number of
    files; split very large exports into JSON lines instead."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One JSON document per line, read under a declared schema (no inference)."""
    return spark.read.schema(schema).json(path)


def scan_collection(spark: SparkSession, fmt: str, schema: StructType | None = None, **options) -> DataFrame:
    """A document collection through any registered source format.

    ``json`` and ``parquet`` work out of the box; a document-database connector
    is used the same way once its package is on the classpath, with the
    connection string passed by the caller in ``options``."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load()


def file_inventory(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Every file under ``root`` (recursively) matching ``glob``:
    ``path, folder, name, size, modified``. File contents are never read: the
    binary-file source only lists metadata when ``content`` is not selected."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .load(root)
        .select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"))
    )
    return files.select(
        "path",
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("name"),
        "size",
        "modified",
    )


def bytes_per_folder(inventory: DataFrame) -> DataFrame:
    """Total bytes and file count per folder of a ``file_inventory`` result."""
    return inventory.groupBy("folder").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("files")
    )


def table_from_rows(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """A small table from literal rows, such as a lookup dimension."""
    return spark.createDataFrame(rows, schema)


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword and run
    ``sql`` against them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
