"""Bank transaction analytics: listings, totals, failure and fraud indicators,
amount distributions, ingestion, retention and balance transfers.

Text fields compare exactly as stored ('transfer' and 'Transfer' are different
types). Re-delivered copies count as separate rows except where a job
de-duplicates by ``transaction_id``. Per-account aggregations are partially
aggregated before the shuffle, so the hot sender accounts cost one row per
task; joins to ``accounts`` let adaptive execution split the hot keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalars import exact_avg, exact_sum, money, text_flag
from tessera.operators.documents import expire_rows
from tessera.operators.relational import spelling_variants
from tessera.operators.stats import histogram, kde_density
from tessera.operators.windows import one_per_key
from tessera.sources.sinks import sink_parquet

LISTING = ["transaction_id", "sender_account_id", "receiver_account_id", "amount", "type", "ts", "status", "fraud_flag"]

FAILED = "Failed"
SUCCESS = "Success"
FRAUD = "True"


def _n() -> Column:
    return F.count(F.lit(1))


def tx_above(t: DataFrame, amount: float = 1000) -> DataFrame:
    """Transactions with an amount strictly above ``amount``."""
    return t.where(F.col("amount") > amount).select(*LISTING)


def tx_largest(t: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest transactions, ties by id."""
    return t.where(F.col("amount").isNotNull()).orderBy(F.col("amount").desc(), "transaction_id").limit(k).select(*LISTING)


def tx_total_by_type(t: DataFrame, status: str | None = None) -> DataFrame:
    """Total amount per type; ``status`` keeps only rows with that status."""
    rows = t if status is None else t.where(F.col("status") == status)
    return rows.groupBy("type").agg(exact_sum("amount").alias("total"))


def tx_success_total_by_type(t: DataFrame) -> DataFrame:
    """Total amount and count of successful transactions per type."""
    return t.where(F.col("status") == SUCCESS).groupBy("type").agg(exact_sum("amount").alias("total_amount"), _n().alias("n"))


def tx_avg_by_type(t: DataFrame) -> DataFrame:
    """Average amount per type."""
    return t.groupBy("type").agg(exact_avg("amount").alias("avg_amount"))


def tx_summary_by_type(t: DataFrame) -> DataFrame:
    """Total, count and average amount per type, largest total first."""
    return (
        t.groupBy("type")
        .agg(exact_sum("amount").alias("total"), _n().alias("count"), exact_avg("amount").alias("avg"))
        .orderBy(F.col("total").desc_nulls_last(), "type")
    )


def tx_count_by_status(t: DataFrame) -> DataFrame:
    """Transactions per status (NULL its own group)."""
    return t.groupBy("status").agg(_n().alias("total"))


def tx_frequent_senders(t: DataFrame, over: int = 5) -> DataFrame:
    """Senders with more than ``over`` transactions."""
    return t.groupBy("sender_account_id").agg(_n().alias("n_transactions")).where(F.col("n_transactions") > over)


def tx_top_senders(t: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` senders that sent the most money."""
    totals = t.groupBy("sender_account_id").agg(exact_sum("amount").alias("total_sent"))
    return totals.orderBy(F.col("total_sent").desc_nulls_last(), "sender_account_id").limit(k)


def tx_latency_by_slice(t: DataFrame) -> DataFrame:
    """Average network latency per network slice."""
    return t.groupBy("network_slice_id").agg(F.avg("latency_ms").alias("avg_latency"))


def tx_failed(t: DataFrame) -> DataFrame:
    """Failed transactions."""
    return t.where(F.col("status") == FAILED).select(*LISTING)


def tx_failed_by_device(t: DataFrame) -> DataFrame:
    """Failed transactions per device."""
    return t.where(F.col("status") == FAILED).groupBy("device").agg(_n().alias("total_failed"))


def tx_suspicious(t: DataFrame, over: float | None = 1000) -> DataFrame:
    """Rows flagged as fraud (flag exactly 'True') and above ``over``; with
    ``over=None`` every flagged row."""
    cond = F.col("fraud_flag") == FRAUD
    if over is not None:
        cond = cond & (F.col("amount") > over)
    return t.where(cond).select(*LISTING)


def tx_count_between(t: DataFrame, lo: float = 100, hi: float = 200) -> DataFrame:
    """Transactions with ``lo <= amount <= hi``."""
    return t.agg(F.count_if(F.col("amount").between(lo, hi)).alias("n"))


def tx_kpis(t: DataFrame) -> DataFrame:
    """One row: count, total amount, failure rate in percent and fraud count."""
    total = _n()
    return t.agg(
        total.alias("total_transactions"),
        exact_sum("amount").alias("total_amount"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col("status") == FAILED), F.when(total > 0, total)).alias("failure_rate_pct"),
        F.count_if(F.col("fraud_flag") == FRAUD).alias("fraud_count"),
    )


def sender_failure_rates(t: DataFrame) -> DataFrame:
    """Per sender: transactions, failures and failure rate in percent."""
    return t.groupBy("sender_account_id").agg(
        _n().alias("n"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        (F.lit(100.0) * F.count_if(F.col("status") == FAILED) / _n()).alias("failure_rate_pct"),
    )


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of an instant, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def daily_fraud_summary(t: DataFrame) -> DataFrame:
    """Per UTC day: transactions, flagged transactions and flagged amount."""
    flagged = F.col("fraud_flag") == FRAUD
    return (
        t.groupBy(utc_day("ts").alias("day"))
        .agg(_n().alias("n"), F.count_if(flagged).alias("flagged"), exact_sum(F.when(flagged, F.col("amount"))).alias("flagged_amount"))
    )


def tx_amount_histogram(t: DataFrame, bins: int = 30) -> DataFrame:
    """Amounts in ``bins`` equal-width bins from minimum to maximum."""
    return histogram(t, "amount", bins)


def tx_amount_density(t: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of amounts at ``points`` positions."""
    return kde_density(t, "amount", points)


def transactions_with_holders(t: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every transaction with the holder and city of its sender and receiver
    accounts (NULL when unknown). Two left joins; no transaction is dropped."""
    senders = accounts.select(
        F.col("account_id").alias("sender_account_id"),
        F.col("holder_name").alias("sender_holder"),
        F.col("city").alias("sender_city"),
    )
    receivers = accounts.select(
        F.col("account_id").alias("receiver_account_id"),
        F.col("holder_name").alias("receiver_holder"),
        F.col("city").alias("receiver_city"),
    )
    return (
        t.select("transaction_id", "sender_account_id", "receiver_account_id", "amount", "ts")
        .join(senders, "sender_account_id", "left")
        .join(receivers, "receiver_account_id", "left")
        .select(
            "transaction_id", "sender_account_id", "sender_holder", "sender_city",
            "receiver_account_id", "receiver_holder", "receiver_city", "amount", "ts",
        )
    )


def parse_geolocation(geo: Column | str) -> tuple[Column, Column]:
    """Latitude and longitude from ``'<lat> N, <lon> E'``: the text before the
    first ``' N, '`` and the text after it up to a final ``' E'``, each a
    number; both NULL when the value lacks that form. Plain position and
    substring functions, no regular expression per row."""
    g = F.col(geo) if isinstance(geo, str) else geo
    cut = F.instr(g, " N, ")
    rest = F.substr(g, cut + F.lit(4))
    lat = F.substr(g, F.lit(1), cut - F.lit(1)).try_cast("double")
    lon = F.substr(rest, F.lit(1), F.length(rest) - F.lit(2)).try_cast("double")
    ok = (cut > 0) & rest.endswith(" E") & lat.isNotNull() & lon.isNotNull()
    return F.when(ok, lat), F.when(ok, lon)


def typed_transactions(t: DataFrame) -> DataFrame:
    """The typed form of accepted rows: cents as DECIMAL(18,2), the text fraud
    flag as a boolean, the location split into two numbers."""
    lat, lon = parse_geolocation("geolocation")
    return t.select(
        "transaction_id", "sender_account_id", "receiver_account_id",
        money("amount").alias("amount"), "type", "ts", "status",
        text_flag("fraud_flag").alias("is_fraud"),
        lat.alias("latitude"), lon.alias("longitude"),
        "device", "network_slice_id", "latency_ms", "slice_bandwidth_mbps",
    )


def accepted_amount() -> Column:
    """Rows with a usable amount: non-NULL and not negative."""
    return F.col("amount").isNotNull() & (F.col("amount") >= 0)


def ingest_transactions(t: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw transactions into (accepted, quarantine). Accepted rows have a
    usable amount (non-NULL, not negative), one per ``transaction_id``;
    quarantine holds every rejected input row unchanged."""
    ok = accepted_amount()
    accepted = typed_transactions(one_per_key(t.where(ok), "transaction_id"))
    quarantine = t.where(~F.coalesce(ok, F.lit(False)))
    return accepted, quarantine


@dataclass
class IngestReport:
    accepted_path: str
    quarantine_path: str
    accepted: int
    quarantined: int


def ingest_transactions_to(t: DataFrame, out: str) -> IngestReport:
    """Write accepted rows and the quarantine as two Parquet tables under ``out``
    and report their row counts."""
    accepted, quarantine = ingest_transactions(t)
    spark = t.sparkSession
    accepted_path, quarantine_path = f"{out}/transactions", f"{out}/quarantine"
    # De-duplication already hash-partitions by id; sorting inside each file
    # gives Parquet row groups tight id ranges, so lookups by id skip the rest.
    sink_parquet(accepted.sortWithinPartitions("transaction_id"), accepted_path)
    sink_parquet(quarantine, quarantine_path)
    return IngestReport(
        accepted_path,
        quarantine_path,
        spark.read.parquet(accepted_path).count(),
        spark.read.parquet(quarantine_path).count(),
    )


RETENTION_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)
RETENTION_TTL = timedelta(days=90)


def expire_old_transactions(t: DataFrame, as_of: datetime = RETENTION_AS_OF, ttl: timedelta = RETENTION_TTL) -> DataFrame:
    """Transactions kept by a retention rule of ``ttl`` before ``as_of``."""
    return expire_rows(t, "ts", ttl, as_of).select(*LISTING)


def checked_transfers(accounts: DataFrame, t: DataFrame) -> DataFrame:
    """Successful positive transfers, each ``transaction_id`` once, with the ``reason``
    to reject them, NULL for those that apply. A transfer naming a NULL or unknown
    sender or receiver is rejected."""
    transfers = (
        t.where((F.col("type") == "Transfer") & (F.col("status") == SUCCESS) & (F.col("amount") > 0))
        .select("transaction_id", "sender_account_id", "receiver_account_id", "amount")
    )
    transfers = one_per_key(transfers, "transaction_id")
    known = accounts.select("account_id").where(F.col("account_id").isNotNull())
    checked = (
        transfers.join(known.select(F.col("account_id").alias("sender_account_id"), F.lit(True).alias("__s")), "sender_account_id", "left")
        .join(known.select(F.col("account_id").alias("receiver_account_id"), F.lit(True).alias("__r")), "receiver_account_id", "left")
    )
    reason = (
        F.when(F.col("sender_account_id").isNull(), F.lit("missing sender"))
        .when(F.col("__s").isNull(), F.lit("unknown sender"))
        .when(F.col("receiver_account_id").isNull(), F.lit("missing receiver"))
        .when(F.col("__r").isNull(), F.lit("unknown receiver"))
    )
    cols = ["transaction_id", "sender_account_id", "receiver_account_id", "amount"]
    return checked.select(*cols, reason.alias("reason"))


def apply_transfers(accounts: DataFrame, checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new balances, rejected transfers) from ``checked_transfers``. Each applied
    transfer becomes a debit leg and a credit leg; legs are summed per account in cents
    (exact decimal) and added to the stored balance (NULL as 0). The total is conserved."""
    cents = money("amount")
    legs = checked.where(F.col("reason").isNull()).select(
        F.inline(
            F.array(
                F.struct(F.col("sender_account_id").alias("account_id"), (-cents).alias("delta")),
                F.struct(F.col("receiver_account_id").alias("account_id"), cents.alias("delta")),
            )
        )
    )
    deltas = legs.groupBy("account_id").agg(F.sum("delta").alias("delta"))
    balances = accounts.select("account_id", "balance").join(deltas, "account_id", "left").select(
        "account_id",
        (F.coalesce(F.col("balance"), F.lit(0.0)) + F.coalesce(F.col("delta").cast("double"), F.lit(0.0))).alias("balance"),
    )
    return balances, checked.where(F.col("reason").isNotNull())


def account_activity(t: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account: transactions sent and received, amounts out and in, and
    first and last activity. Each transaction becomes a sending and a
    receiving leg in one generator, so both directions are counted in one
    partially aggregated group-by; accounts without activity show zeros."""
    legs = t.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("sender_account_id").alias("account_id"), F.lit(1).alias("sent"), F.lit(0).alias("received"),
                    F.col("amount").alias("out_amount"), F.lit(None).cast("double").alias("in_amount"), F.col("ts").alias("ts"),
                ),
                F.struct(
                    F.col("receiver_account_id").alias("account_id"), F.lit(0).alias("sent"), F.lit(1).alias("received"),
                    F.lit(None).cast("double").alias("out_amount"), F.col("amount").alias("in_amount"), F.col("ts").alias("ts"),
                ),
            )
        )
    ).where(F.col("account_id").isNotNull())
    per_account = legs.groupBy("account_id").agg(
        F.sum("sent").cast("long").alias("n_sent"),
        F.sum("received").cast("long").alias("n_received"),
        exact_sum("out_amount").alias("amount_sent"),
        exact_sum("in_amount").alias("amount_received"),
        F.min("ts").alias("first_activity"),
        F.max("ts").alias("last_activity"),
    )
    return accounts.select("account_id", "holder_name").join(per_account, "account_id", "left").select(
        "account_id", "holder_name",
        F.coalesce(F.col("n_sent"), F.lit(0)).alias("n_sent"),
        F.coalesce(F.col("n_received"), F.lit(0)).alias("n_received"),
        "amount_sent", "amount_received", "first_activity", "last_activity",
    )


def transaction_type_variants(t: DataFrame) -> DataFrame:
    """Transaction types stored in more than one spelling (case or
    surrounding spaces), with the rows of each spelling."""
    return spelling_variants(t, "type")


def transaction_redeliveries(t: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once, with their number of copies."""
    return t.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


# Exact money sum and mean, as computed by ``exact_sum`` and ``exact_avg``.
_XSUM = "CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE)"
_XAVG = f"({_XSUM} / count(amount))"

LISTING_SQL = "transaction_id, sender_account_id, receiver_account_id, amount, type, ts, status, fraud_flag"

# Reference SQL (DuckDB dialect) stating what each analysis returns.

TX_ABOVE_SQL = f"SELECT {LISTING_SQL} FROM transactions WHERE amount > 1000"

TX_LARGEST_SQL = f"""
SELECT {LISTING_SQL} FROM transactions WHERE amount IS NOT NULL ORDER BY amount DESC, transaction_id LIMIT 5
"""

TX_TOTAL_BY_TYPE_SQL = f"SELECT type, {_XSUM} AS total FROM transactions GROUP BY type"

TX_SUCCESS_TOTAL_BY_TYPE_SQL = f"""
SELECT type, {_XSUM} AS total_amount, count(*) AS n FROM transactions WHERE status = 'Success' GROUP BY type
"""

TX_AVG_BY_TYPE_SQL = f"SELECT type, {_XAVG} AS avg_amount FROM transactions GROUP BY type"

TX_SUMMARY_BY_TYPE_SQL = f"""
SELECT type, {_XSUM} AS total, count(*) AS count, {_XAVG} AS avg FROM transactions GROUP BY type
"""

TX_COUNT_BY_STATUS_SQL = "SELECT status, count(*) AS total FROM transactions GROUP BY status"

TX_FREQUENT_SENDERS_SQL = """
SELECT sender_account_id, count(*) AS n_transactions FROM transactions GROUP BY 1 HAVING count(*) > 5
"""

TX_TOP_SENDERS_SQL = f"""
SELECT sender_account_id, {_XSUM} AS total_sent FROM transactions GROUP BY 1
ORDER BY total_sent DESC NULLS LAST, sender_account_id LIMIT 5
"""

TX_LATENCY_BY_SLICE_SQL = "SELECT network_slice_id, avg(latency_ms) AS avg_latency FROM transactions GROUP BY 1"

TX_FAILED_SQL = f"SELECT {LISTING_SQL} FROM transactions WHERE status = 'Failed'"

TX_FAILED_BY_DEVICE_SQL = """
SELECT device, count(*) AS total_failed FROM transactions WHERE status = 'Failed' GROUP BY device
"""

TX_SUSPICIOUS_SQL = f"SELECT {LISTING_SQL} FROM transactions WHERE fraud_flag = 'True' AND amount > 1000"

TX_COUNT_BETWEEN_SQL = "SELECT count(*) FILTER (WHERE amount BETWEEN 100 AND 200) AS n FROM transactions"

TX_KPIS_SQL = f"""
SELECT count(*) AS total_transactions, {_XSUM} AS total_amount,
       CASE WHEN count(*) > 0 THEN CAST(100 AS DOUBLE) * count(*) FILTER (WHERE status = 'Failed') / count(*) END AS failure_rate_pct,
       count(*) FILTER (WHERE fraud_flag = 'True') AS fraud_count
FROM transactions
"""

SENDER_FAILURE_RATES_SQL = """
SELECT sender_account_id, count(*) AS n, count(*) FILTER (WHERE status = 'Failed') AS failed,
       CAST(100 AS DOUBLE) * count(*) FILTER (WHERE status = 'Failed') / count(*) AS failure_rate_pct
FROM transactions GROUP BY 1
"""

DAILY_FRAUD_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE fraud_flag = 'True') AS flagged,
       CAST(sum(CAST(amount AS DECIMAL(38,6))) FILTER (WHERE fraud_flag = 'True') AS DOUBLE) AS flagged_amount
FROM transactions GROUP BY 1
"""

TX_AMOUNT_HISTOGRAM_SQL = """
WITH v AS (SELECT amount AS x FROM transactions WHERE amount IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30.0 AS w FROM v),
b AS (SELECT CAST(CASE WHEN s.hi = s.lo THEN 1 ELSE least(floor((v.x - s.lo) / s.w) + 1, 30) END AS INT) AS bin
      FROM v, s),
g AS (SELECT CAST(i AS INT) AS bin FROM range(1, 31) t(i), s
      WHERE s.lo IS NOT NULL AND (s.hi > s.lo OR i = 1))
SELECT g.bin,
       CASE WHEN s.hi = s.lo THEN s.lo ELSE s.lo + (g.bin - 1) * s.w END AS lo,
       CASE WHEN s.hi = s.lo THEN s.hi ELSE s.lo + g.bin * s.w END AS hi,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS n
FROM g, s
"""

TX_AMOUNT_DENSITY_SQL = """
WITH v AS (SELECT amount AS a FROM transactions WHERE amount IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(a) AS sd, min(a) AS lo, max(a) AS hi FROM v),
p AS (SELECT s.*, sd * pow(n, -0.2) AS h, (hi - lo) / 199.0 AS step FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(i AS INT) AS point, p.lo + i * p.step AS x FROM range(0, 200) t(i), p)
SELECT g.point, g.x,
       sum(exp(-0.5 * pow((g.x - v.a) / p.h, 2))) / (p.n * p.h * sqrt(2 * pi())) AS density
FROM g, p, v GROUP BY g.point, g.x, p.n, p.h
"""

TRANSACTIONS_WITH_HOLDERS_SQL = """
SELECT t.transaction_id, t.sender_account_id, s.holder_name AS sender_holder, s.city AS sender_city,
       t.receiver_account_id, r.holder_name AS receiver_holder, r.city AS receiver_city, t.amount, t.ts
FROM transactions t
LEFT JOIN accounts s ON s.account_id = t.sender_account_id
LEFT JOIN accounts r ON r.account_id = t.receiver_account_id
"""

TRANSACTIONS_INGEST_SQL = """
SELECT DISTINCT transaction_id, sender_account_id, receiver_account_id,
       CAST(amount AS DECIMAL(18,2)) AS amount, type, ts, status,
       CASE fraud_flag WHEN 'True' THEN TRUE WHEN 'False' THEN FALSE END AS is_fraud,
       CASE WHEN regexp_matches(geolocation, '^(.*?) N, (.*) E$')
             AND TRY_CAST(regexp_extract(geolocation, '^(.*?) N, (.*) E$', 1) AS DOUBLE) IS NOT NULL
             AND TRY_CAST(regexp_extract(geolocation, '^(.*?) N, (.*) E$', 2) AS DOUBLE) IS NOT NULL
            THEN TRY_CAST(regexp_extract(geolocation, '^(.*?) N, (.*) E$', 1) AS DOUBLE) END AS latitude,
       CASE WHEN regexp_matches(geolocation, '^(.*?) N, (.*) E$')
             AND TRY_CAST(regexp_extract(geolocation, '^(.*?) N, (.*) E$', 1) AS DOUBLE) IS NOT NULL
             AND TRY_CAST(regexp_extract(geolocation, '^(.*?) N, (.*) E$', 2) AS DOUBLE) IS NOT NULL
            THEN TRY_CAST(regexp_extract(geolocation, '^(.*?) N, (.*) E$', 2) AS DOUBLE) END AS longitude,
       device, network_slice_id, latency_ms, slice_bandwidth_mbps
FROM transactions WHERE amount IS NOT NULL AND amount >= 0
"""

EXPIRE_OLD_TRANSACTIONS_SQL = f"""
SELECT {LISTING_SQL} FROM transactions
WHERE ts IS NULL OR ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 90 DAYS
"""

APPLY_TRANSFERS_SQL = """
WITH tr AS (
  SELECT DISTINCT transaction_id, sender_account_id, receiver_account_id, CAST(amount AS DECIMAL(18,2)) AS amount
  FROM transactions WHERE type = 'Transfer' AND status = 'Success' AND amount > 0
), ok AS (
  SELECT * FROM tr
  WHERE sender_account_id IN (SELECT account_id FROM accounts)
    AND receiver_account_id IN (SELECT account_id FROM accounts)
), legs AS (
  SELECT sender_account_id AS account_id, -amount AS delta FROM ok
  UNION ALL SELECT receiver_account_id, amount FROM ok
), d AS (SELECT account_id, sum(delta) AS delta FROM legs GROUP BY 1)
SELECT a.account_id, coalesce(a.balance, 0.0) + coalesce(CAST(d.delta AS DOUBLE), 0.0) AS balance
FROM accounts a LEFT JOIN d ON a.account_id = d.account_id
"""

ACCOUNT_ACTIVITY_SQL = """
WITH legs AS (
  SELECT sender_account_id AS account_id, 1 AS sent, 0 AS received, amount AS out_amount, NULL::DOUBLE AS in_amount, ts
  FROM transactions WHERE sender_account_id IS NOT NULL
  UNION ALL
  SELECT receiver_account_id, 0, 1, NULL::DOUBLE, amount, ts FROM transactions WHERE receiver_account_id IS NOT NULL
), p AS (
  SELECT account_id, CAST(sum(sent) AS BIGINT) AS n_sent, CAST(sum(received) AS BIGINT) AS n_received,
         CAST(sum(CAST(out_amount AS DECIMAL(38,6))) AS DOUBLE) AS amount_sent,
         CAST(sum(CAST(in_amount AS DECIMAL(38,6))) AS DOUBLE) AS amount_received, min(ts) AS first_activity, max(ts) AS last_activity
  FROM legs GROUP BY account_id
)
SELECT a.account_id, a.holder_name, coalesce(p.n_sent, 0) AS n_sent, coalesce(p.n_received, 0) AS n_received,
       p.amount_sent, p.amount_received, p.first_activity, p.last_activity
FROM accounts a LEFT JOIN p ON a.account_id = p.account_id
"""

TRANSACTION_REDELIVERIES_SQL = """
SELECT transaction_id, count(*) AS copies FROM transactions GROUP BY transaction_id HAVING count(*) > 1
"""

TRANSACTION_TYPE_VARIANTS_SQL = """
SELECT canonical, variant, n FROM (
  SELECT lower(trim(type)) AS canonical, type AS variant, count(*) AS n,
         count(*) OVER (PARTITION BY lower(trim(type))) AS k
  FROM transactions WHERE type IS NOT NULL GROUP BY 1, 2
) WHERE k > 1
"""
