"""Imports of delivered CSV and JSON files into typed tables, without loss."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_folder
from tessera.sources.files import ABSENT
from tessera.sources.sinks import JSON_TIMESTAMP_FORMAT
from tessera.sources.tables import MATCHES, TRANSACTIONS

log = logging.getLogger(__name__)

JSON_OPTIONS = {"timestampFormat": JSON_TIMESTAMP_FORMAT}


def import_transactions(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Imports files that each hold one JSON array of transactions into a Parquet table and
    logs how many documents there were, counted while writing. Fields that a document
    lacks are NULL. One task parses one file."""
    target = f"{out or run_folder(spark, 'transactions_json_import')}/transactions"
    seen = Observation("import")
    documents = spark.read.schema(TRANSACTIONS).options(**JSON_OPTIONS).option("multiLine", True).option("mode", "FAILFAST").json(path)
    documents.observe(seen, F.count(F.lit(1)).alias("documents")).write.parquet(target)
    log.info("imported %d documents from %s", seen.get["documents"], path)
    return spark.read.schema(TRANSACTIONS).parquet(target)


def import_matches(spark: SparkSession, path: str) -> DataFrame:
    """Matches from CSV files with a header line. A field with nothing in it is NULL, one with
    ``""`` an empty text; quotes inside a value are doubled, and values may hold line breaks.
    Reading fails if a file's header has other names or another order."""
    reader = spark.read.schema(MATCHES).option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
    reader = reader.option("multiLine", True).option("escape", '"').option("nullValue", ABSENT).option("emptyValue", "")
    return reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
