import pytest
from pyspark.sql import functions as F

from tessera.jobs import transactions as jobs
from tessera.plans import transactions as plan
from tests.oracle import assert_same, duck

CASES = {
    "tx_above": plan.TX_ABOVE_SQL,
    "tx_largest": plan.TX_LARGEST_SQL,
    "tx_total_by_type": plan.TX_TOTAL_BY_TYPE_SQL,
    "tx_avg_by_type": plan.TX_AVG_BY_TYPE_SQL,
    "tx_summary_by_type": plan.TX_SUMMARY_BY_TYPE_SQL,
    "tx_count_by_status": plan.TX_COUNT_BY_STATUS_SQL,
    "tx_frequent_senders": plan.TX_FREQUENT_SENDERS_SQL,
    "tx_top_senders": plan.TX_TOP_SENDERS_SQL,
    "tx_latency_by_slice": plan.TX_LATENCY_BY_SLICE_SQL,
    "tx_failed": plan.TX_FAILED_SQL,
    "tx_failed_by_device": plan.TX_FAILED_BY_DEVICE_SQL,
    "tx_suspicious": plan.TX_SUSPICIOUS_SQL,
    "tx_count_between": plan.TX_COUNT_BETWEEN_SQL,
    "tx_kpis": plan.TX_KPIS_SQL,
    "tx_amount_histogram": plan.TX_AMOUNT_HISTOGRAM_SQL,
    "tx_amount_density": plan.TX_AMOUNT_DENSITY_SQL,
    "tx_success_total_by_type": plan.TX_SUCCESS_TOTAL_BY_TYPE_SQL,
    "sender_failure_rates": plan.SENDER_FAILURE_RATES_SQL,
    "daily_fraud_summary": plan.DAILY_FRAUD_SUMMARY_SQL,
    "transactions_with_holders": plan.TRANSACTIONS_WITH_HOLDERS_SQL,
    "transactions_ingest": plan.TRANSACTIONS_INGEST_SQL,
    "expire_old_transactions": plan.EXPIRE_OLD_TRANSACTIONS_SQL,
    "apply_transfers": plan.APPLY_TRANSFERS_SQL,
    "account_activity": plan.ACCOUNT_ACTIVITY_SQL,
    "transaction_redeliveries": plan.TRANSACTION_REDELIVERIES_SQL,
    "transaction_type_variants": plan.TRANSACTION_TYPE_VARIANTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["root_small", "root_odd"])
def test_transaction_query_equals_sql(spark, request, name, scale):
    root = request.getfixturevalue(scale)
    assert_same(getattr(jobs, name)(spark, root), root, CASES[name])


def test_histogram_counts_every_amount(spark, root_small):
    hist = jobs.tx_amount_histogram(spark, root_small)
    total = hist.agg(F.sum("n")).first()[0]
    want = duck(root_small).execute("SELECT count(amount) FROM transactions").fetchone()[0]
    assert total == want and hist.count() == 30


def test_histogram_single_value_and_empty(spark):
    one = spark.createDataFrame([(5.0,), (5.0,), (None,)], "amount double")
    rows = plan.tx_amount_histogram(one).collect()
    assert [(r.bin, r.lo, r.hi, r.n) for r in rows] == [(1, 5.0, 5.0, 2)]
    empty = spark.createDataFrame([(None,)], "amount double")
    assert plan.tx_amount_histogram(empty).count() == 0


def test_density_integrates_to_one(spark, root_small):
    rows = jobs.tx_amount_density(spark, root_small).orderBy("point").collect()
    assert len(rows) == 200 and all(r.density >= 0 for r in rows)
    step = rows[1].x - rows[0].x
    area = sum(r.density for r in rows) * step
    assert 0.9 < area < 1.01


def test_transfers_conserve_total(spark, root_odd):
    bal = jobs.apply_transfers(spark, root_odd)
    got = bal.agg(F.sum("balance")).first()[0]
    want = duck(root_odd).execute("SELECT sum(coalesce(balance, 0)) FROM accounts").fetchone()[0]
    assert abs(got - want) < 1e-3


def test_transfer_rejections_have_reasons(spark):
    # Made-up accounts and transfers for the test.
    accounts = spark.createDataFrame([("A", 10.0), ("B", None)], "account_id string, balance double")
    tx = spark.createDataFrame(
        [
            ("T1", "A", "B", 5.0, "Transfer", "Success"),
            ("T1", "A", "B", 5.0, "Transfer", "Success"),
            ("T2", "A", "Z", 1.0, "Transfer", "Success"),
            ("T3", None, "B", 1.0, "Transfer", "Success"),
            ("T4", "A", "A", 3.0, "Transfer", "Success"),
            ("T5", "A", "B", 9.0, "transfer", "Success"),
        ],
        "transaction_id string, sender_account_id string, receiver_account_id string, amount double, type string, status string",
    )
    balances, rejected = plan.apply_transfers(accounts, plan.checked_transfers(accounts, tx))
    assert {r.account_id: r.balance for r in balances.collect()} == {"A": 5.0, "B": 5.0}
    assert {(r.transaction_id, r.reason) for r in rejected.collect()} == {("T2", "unknown receiver"), ("T3", "missing sender")}
