"""Writers: CSV, Parquet, word-tab-count text, write-if-absent, collection refresh.

Every writer that replaces output first checks that the target does not
overlap the files the DataFrame reads: overwriting a path while reading it
deletes the input before it is read.
"""

from __future__ import annotations

import os
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# ISO-8601 with microseconds and offset, so timestamps survive a JSON round trip.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _place(url: str) -> tuple[str, str]:
    """Storage and decoded path of a qualified URL."""
    parsed = urlparse(url)
    return f"{parsed.scheme}://{parsed.netloc}", unquote(parsed.path).rstrip("/")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a URL of the storage that Spark would use for it, so that a path
    without a scheme is looked for on the default file system."""
    jvm, context = spark._jvm, spark.sparkContext
    target = jvm.org.apache.hadoop.fs.Path(path)
    conf = context._jsc.hadoopConfiguration()
    default = jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(conf)
    root = jvm.org.apache.hadoop.fs.Path("file:///" + os.getcwd() if default.getScheme() == "file" else "/user")
    return target.makeQualified(default, root).toUri().toString()


def check_disjoint(path: str, *inputs: DataFrame) -> None:
    """Raise ``ValueError`` when ``path`` equals, contains or lies inside any
    file read by ``inputs``."""
    for df in inputs:
        store, target = _place(qualified(df.sparkSession, path))
        for source in df.inputFiles():
            source_store, file = _place(source)
            if store == source_store and (f"{file}/".startswith(f"{target}/") or target.startswith(f"{file}/")):
                raise ValueError(f"output path {path!r} overlaps input file {source!r}")


def sink_csv(df: DataFrame, path: str, header: bool = False) -> str:
    """Replace the CSV folder at ``path`` with ``df``; no header unless asked."""
    check_disjoint(path, df)
    (
        df.write.mode("overwrite")
        .option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def sink_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the whole Parquet folder at ``path`` with ``df``, optionally partitioned."""
    check_disjoint(path, df)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def sink_text_pairs(df: DataFrame, key: str, value: str, path: str) -> str:
    """Write ``key<TAB>value`` lines sorted by key; fails if ``path`` exists.

    The sort is a range-partitioned global sort, so part files are in key order
    and each is sorted within; no single task sees all rows."""
    check_disjoint(path, df)
    lines = df.orderBy(key).select(
        F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value")
    )
    lines.write.mode("errorifexists").text(path)
    return path


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    hpath, fs = _hadoop_path(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, on any file system Spark can reach."""
    hpath, fs = _hadoop_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def sink_if_absent(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Write ``df`` only when nothing exists at ``path`` yet; returns whether it
    wrote. A complete earlier write (with its ``_SUCCESS`` marker) is left as
    it is; a folder without the marker is an interrupted write and raises,
    rather than being taken for a finished snapshot."""
    spark = df.sparkSession
    if path_exists(spark, path):
        if path_exists(spark, path.rstrip("/") + "/_SUCCESS"):
            return False
        raise RuntimeError(f"{path} exists but holds no completed write; inspect it before writing again")
    df.write.mode("errorifexists").format(fmt).save(path)
    return True


def json_lines_export(df: DataFrame, path: str) -> str:
    """Export ``df`` as one JSON document per line (NULL fields are written as
    ``null`` so that absent and NULL read back the same)."""
    check_disjoint(path, df)
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", False)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .json(path)
    )
    return path


def json_lines_import(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Import documents exported by ``json_lines_export`` under a declared schema."""
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .json(path)
    )


def replace_collection(df: DataFrame, target: str, fmt: str = "parquet") -> int:
    """Empty the collection at ``target``, load ``df`` into it and return the
    number of documents it then holds (0 for empty input)."""
    check_disjoint(target, df)
    df.write.mode("overwrite").format(fmt).save(target)
    return df.sparkSession.read.format(fmt).load(target).count()


def json_lines_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Export ``df`` as JSON lines to ``path`` and import it back under its own schema."""
    json_lines_export(df, path)
    return json_lines_import(df.sparkSession, path, df.schema)
