"""Bank activity per day and city, kept current while transactions stream in.

Redelivered transactions are dropped by the stream's state, which knows every id so far: a
copy can come at any time. Each micro-batch adds a folder of partial sums to the dashboard
table, and reading adds them up, so that a batch costs the same however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import exact_sum
from tessera.operators.windows import one_per_key
from tessera.session import run_folder
from tessera.sources.tables import read_table
from tessera.streaming import sinks
from tessera.streaming.sources import stream_table

COUNTS = ["transactions", "failed", "flagged"]


def city_activity(t: DataFrame, accounts: DataFrame) -> DataFrame:
    """``day, city, transactions, failed, flagged, amount`` of transactions without copies.
    ``city`` is the sender's, or NULL. Rows are summed per sender and day before the join,
    so a busy sender brings one row a day to it."""
    paid = (F.col("status") == "Success") & (F.abs("amount") < float("inf"))
    per_sender = t.groupBy(F.to_date("ts").alias("day"), F.col("sender_account_id").alias("account_id")).agg(
        F.count("*").alias("transactions"),
        F.count_if(F.col("status") == "Failed").alias("failed"),
        F.count_if(F.col("fraud_flag") == "True").alias("flagged"),
        exact_sum(F.when(paid, F.col("amount"))).alias("amount"),
    )
    cities = one_per_key(accounts.select("account_id", "city"), "account_id")
    return added_up(per_sender.join(cities, "account_id", "left"))


def added_up(parts: DataFrame) -> DataFrame:
    """Partial sums put together per day and city."""
    return parts.groupBy("day", "city").agg(*(F.sum(c).alias(c) for c in COUNTS), exact_sum("amount").alias("amount"))


def city_dashboard_to(transactions: DataFrame, accounts: DataFrame, base: str, trigger: dict | None = None) -> DataFrame:
    """Follow a stream of transactions and return the dashboard so far; amounts are rounded
    to the cent. Running again with the same ``base`` goes on where the stream stopped."""
    new = transactions.select("transaction_id", "sender_account_id", "ts", "status", "fraud_flag", "amount").dropDuplicates(["transaction_id"])
    sinks.write_batch_partials(new, lambda batch: city_activity(batch, accounts), f"{base}/dashboard", f"{base}/checkpoint", trigger)
    parts = sinks.read_partials(accounts.sparkSession, f"{base}/dashboard", city_activity(new, accounts).schema)
    return added_up(parts).withColumn("amount", F.round(F.coalesce("amount", F.lit(0.0)), 2))


def stream_city_dashboard(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Activity, failures, fraud flags and money moved per day and city."""
    base = out or run_folder(spark, "stream_city_dashboard")
    return city_dashboard_to(stream_table(spark, root, "transactions"), read_table(spark, root, "accounts"), base)


STREAM_CITY_DASHBOARD_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, sender_account_id, ts, status, fraud_flag, amount FROM transactions)
SELECT CAST(t.ts AS DATE) AS "day", a.city, count(*) AS transactions, count(*) FILTER (t.status = 'Failed') AS failed,
       count(*) FILTER (t.fraud_flag = 'True') AS flagged,
       coalesce(CAST(round(sum(CAST(t.amount AS DECIMAL(38,6))) FILTER (t.status = 'Success' AND isfinite(t.amount)), 2) AS DOUBLE), 0) AS amount
FROM t LEFT JOIN accounts a ON a.account_id = t.sender_account_id GROUP BY ALL"""
