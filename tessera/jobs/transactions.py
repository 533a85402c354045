"""Transaction analytics jobs over ``transactions`` and ``accounts``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import transactions as plan
from tessera.session import run_folder
from tessera.sources.sinks import sink_parquet
from tessera.sources.tables import TRANSACTIONS, read_table, table_path

log = logging.getLogger(__name__)


def _t(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "transactions")


def tx_above(spark: SparkSession, root: str) -> DataFrame:
    return plan.tx_above(_t(spark, root))


def tx_largest(spark: SparkSession, root: str) -> DataFrame:
    return plan.tx_largest(_t(spark, root))


def tx_total_by_type(spark: SparkSession, root: str) -> DataFrame:
    return plan.tx_total_by_type(_t(spark, root))


def tx_avg_by_type(spark: SparkSession, root: str) -> DataFrame:
    return plan.tx_avg_by_type(_t(spark, root))


def tx_summary_by_type(spark: SparkSession, root: str) -> DataFrame:
    return plan.tx_summary_by_type(_t(spark, root))


def tx_count_by_status(spark: SparkSession, root: str) -> DataFrame:
    return plan.tx_count_by_status(_t(spark, root))


def tx_frequent_senders(spark: SparkSession, root: str) -> DataFrame:
    return plan.tx_frequent_senders(_t(spark, root))


def tx_top_senders(spark: SparkSession, root: str) -> DataFrame:
    return plan.tx_top_senders(_t(spark, root))


def tx_latency_by_slice(spark: SparkSession, root: str) -> DataFrame:
    return plan.tx_latency_by_slice(_t(spark, root))


def tx_failed(spark: SparkSession, root: str) -> DataFrame:
    return plan.tx_failed(_t(spark, root))


def tx_failed_by_device(spark: SparkSession, root: str) -> DataFrame:
    return plan.tx_failed_by_device(_t(spark, root))


def tx_suspicious(spark: SparkSession, root: str) -> DataFrame:
    return plan.tx_suspicious(_t(spark, root))


def tx_count_between(spark: SparkSession, root: str) -> DataFrame:
    return plan.tx_count_between(_t(spark, root))


def tx_kpis(spark: SparkSession, root: str) -> DataFrame:
    return plan.tx_kpis(_t(spark, root))


def tx_amount_histogram(spark: SparkSession, root: str) -> DataFrame:
    return plan.tx_amount_histogram(_t(spark, root))


def tx_amount_density(spark: SparkSession, root: str) -> DataFrame:
    return plan.tx_amount_density(_t(spark, root))


def tx_success_total_by_type(spark: SparkSession, root: str) -> DataFrame:
    return plan.tx_success_total_by_type(_t(spark, root))


def sender_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    return plan.sender_failure_rates(_t(spark, root))


def daily_fraud_summary(spark: SparkSession, root: str) -> DataFrame:
    return plan.daily_fraud_summary(_t(spark, root))


def transactions_with_holders(spark: SparkSession, root: str) -> DataFrame:
    return plan.transactions_with_holders(_t(spark, root), read_table(spark, root, "accounts"))


def transactions_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Import raw transactions under the declared schema into a typed,
    de-duplicated Parquet table plus a quarantine table; logs both counts and
    returns the accepted table as written."""
    raw = spark.read.schema(TRANSACTIONS).parquet(table_path(root, "transactions"))
    report = plan.ingest_transactions_to(raw, out or run_folder(spark, "transactions_ingest"))
    log.info("transactions ingest: %d accepted, %d quarantined", report.accepted, report.quarantined)
    return spark.read.parquet(report.accepted_path)


def expire_old_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the rows kept by the 90-day retention rule as a new snapshot."""
    target = out or run_folder(spark, "expire_old_transactions") + "/transactions"
    sink_parquet(plan.expire_old_transactions(_t(spark, root)), target)
    return spark.read.parquet(target)


def apply_transfers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply successful transfers to balances; write the rejected transfers
    (with a reason) and the new balances as new snapshots, never in place. The
    checked transfers are written first, so both come from one pass over the input."""
    accounts = read_table(spark, root, "accounts")
    base = out or run_folder(spark, "apply_transfers")
    sink_parquet(plan.checked_transfers(accounts, _t(spark, root)), f"{base}/checked_transfers")
    balances, rejected = plan.apply_transfers(accounts, spark.read.parquet(f"{base}/checked_transfers"))
    sink_parquet(rejected, f"{base}/rejected_transfers")
    sink_parquet(balances, f"{base}/balances")
    return spark.read.parquet(f"{base}/balances")


def account_activity(spark: SparkSession, root: str) -> DataFrame:
    return plan.account_activity(_t(spark, root), read_table(spark, root, "accounts"))


def transaction_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    return plan.transaction_redeliveries(_t(spark, root))


def transaction_type_variants(spark: SparkSession, root: str) -> DataFrame:
    return plan.transaction_type_variants(_t(spark, root))
