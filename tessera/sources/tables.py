"""Declared schemas of the raw tables and a reader that applies them.

Tables are read with their declared schema rather than an inferred one, so a
job never scans data just to learn types and a drifting file fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MATCHES = _schema(
    ("match_id", LongType()),
    ("date", DateType()),
    ("home_team", StringType()),
    ("away_team", StringType()),
    ("home_score", IntegerType()),
    ("away_score", IntegerType()),
    ("tournament", StringType()),
    ("city", StringType()),
    ("country", StringType()),
    ("neutral", BooleanType()),
)

TRANSACTIONS = _schema(
    ("transaction_id", StringType()),
    ("sender_account_id", StringType()),
    ("receiver_account_id", StringType()),
    ("amount", DoubleType()),
    ("type", StringType()),
    ("ts", TimestampType()),
    ("status", StringType()),
    ("fraud_flag", StringType()),
    ("geolocation", StringType()),
    ("device", StringType()),
    ("network_slice_id", StringType()),
    ("latency_ms", IntegerType()),
    ("slice_bandwidth_mbps", IntegerType()),
    ("pin_code", StringType()),
)

ACCOUNTS = _schema(
    ("account_id", StringType()),
    ("holder_name", StringType()),
    ("city", StringType()),
    ("balance", DoubleType()),
    ("opened_at", TimestampType()),
)

TEXT_LINES = _schema(
    ("line_id", LongType()),
    ("file", StringType()),
    ("line_no", IntegerType()),
    ("value", StringType()),
)

WORD_PAIRS = _schema(("value", StringType()))

STREAM_LINES = _schema(
    ("arrived_at", TimestampType()),
    ("event_time", TimestampType()),
    ("value", StringType()),
)

TOPIC_RECORDS = _schema(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("received_at", TimestampType()),
)

ADDRESS = StructType([StructField("street", StringType(), True), StructField("city", StringType(), True)])

USERS = _schema(
    ("_id", StringType()),
    ("name", StringType()),
    ("email", StringType()),
    ("age", IntegerType()),
    ("city", StringType()),
    ("status", StringType()),
    ("created_at", TimestampType()),
    ("hobbies", ArrayType(StringType(), True)),
    ("addresses", ArrayType(ADDRESS, True)),
    ("wishlist", ArrayType(LongType(), True)),
)

PRODUCTS = _schema(
    ("_id", LongType()),
    ("name", StringType()),
    ("category", StringType()),
    ("price", DoubleType()),
    ("stock", IntegerType()),
)

PRODUCT_SALES = _schema(
    ("sale_id", LongType()),
    ("date", DateType()),
    ("product_id", LongType()),
    ("product", StringType()),
    ("amount", IntegerType()),
    ("region", StringType()),
)

EMPLOYEES = _schema(
    ("emp_id", LongType()),
    ("name", StringType()),
    ("age", IntegerType()),
    ("salary", IntegerType()),
    ("department", StringType()),
    ("dept_id", IntegerType()),
)

DEPARTMENTS = _schema(
    ("dept_id", IntegerType()),
    ("dept_name", StringType()),
    ("location", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "matches": MATCHES,
    "transactions": TRANSACTIONS,
    "accounts": ACCOUNTS,
    "text_lines": TEXT_LINES,
    "word_pairs": WORD_PAIRS,
    "stream_lines": STREAM_LINES,
    "topic_records": TOPIC_RECORDS,
    "users": USERS,
    "products": PRODUCTS,
    "product_sales": PRODUCT_SALES,
    "employees": EMPLOYEES,
    "departments": DEPARTMENTS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: one Parquet file or folder per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
