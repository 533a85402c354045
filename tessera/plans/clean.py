"""A clean match table beside the delivered one, and monthly account statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.scalars import exact_sum
from tessera.operators.windows import one_per_key
from tessera.session import run_folder
from tessera.sources.sinks import sink_parquet
from tessera.sources.tables import read_table


def stripped(name: Column | str) -> Column:
    """Text without Unicode white space at both ends."""
    return F.regexp_replace(name, r"(?U)^\s+|\s+\z", "")


def clean_matches(m: DataFrame) -> DataFrame:
    """Each ``match_id`` once, and each team under one spelling: names that are equal but for
    case and surrounding white space take the most frequent of their spellings, the smallest
    one of equals. All other columns stay as they are."""
    once = one_per_key(m, "match_id").withColumns({c: stripped(c) for c in ("home_team", "away_team")})
    spelled = once.select(F.explode(F.array("home_team", "away_team")).alias("name")).groupBy("name").agg(F.count("*").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("n"), "name"))["name"]
    chosen = spelled.groupBy(F.lower("name").alias("team")).agg(best.alias("best"))
    for side in ("home_team", "away_team"):
        once = once.join(chosen.toDF("_team", "_best"), F.lower(side) == F.col("_team"), "left").withColumn(side, F.coalesce("_best", side)).drop("_team", "_best")
    return once.select(*m.columns)


def monthly_statements(accounts: DataFrame, t: DataFrame) -> DataFrame:
    """Per account and month with transfers: opening balance, money received and sent, closing
    balance. Transfers are summed per account and month before any order is needed, so a
    statement is worked out on one row a month."""
    valid = "type = 'Transfer' AND status = 'Success' AND amount > 0 AND amount < double('Infinity')"
    moves = one_per_key(t.where(valid).select("transaction_id", "sender_account_id", "receiver_account_id", "amount", "ts"), "transaction_id")
    known = accounts.select("account_id")
    for side in ("sender_account_id", "receiver_account_id"):
        moves = moves.join(known.withColumnRenamed("account_id", side), side, "left_semi")
    zero = F.lit(0.0)
    legs = moves.select(
        F.trunc("ts", "month").alias("month"),
        F.inline(
            F.array(
                F.struct(F.col("sender_account_id").alias("account_id"), zero.alias("credit"), F.col("amount").alias("debit")),
                F.struct(F.col("receiver_account_id").alias("account_id"), F.col("amount").alias("credit"), zero.alias("debit")),
            )
        ),
    )
    months = legs.groupBy("account_id", "month").agg(exact_sum("credit").alias("credits"), exact_sum("debit").alias("debits"))
    order = Window.partitionBy("account_id").orderBy("month")
    balance = F.coalesce("balance", zero)
    closed = months.join(accounts.select("account_id", "balance"), "account_id").withColumn(
        "closing", F.round(balance + F.sum(F.col("credits") - F.col("debits")).over(order), 2)
    )
    opening = F.coalesce(F.lag("closing").over(order), F.round(balance, 2))
    return closed.select(
        "account_id", "month", opening.alias("opening"), F.round("credits", 2).alias("credits"), F.round("debits", 2).alias("debits"), "closing"
    )


def match_table_clean(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publishes the clean match table as a new version; the delivered table stays as it is."""
    target = f"{out or run_folder(spark, 'match_table_clean')}/matches"
    return spark.read.parquet(sink_parquet(clean_matches(read_table(spark, root, "matches")), target))


def account_monthly_statements(spark: SparkSession, root: str) -> DataFrame:
    """The monthly statements of all accounts with transfers."""
    return monthly_statements(read_table(spark, root, "accounts"), read_table(spark, root, "transactions"))


MATCH_TABLE_CLEAN_SQL = """
WITH m AS (
  SELECT DISTINCT * REPLACE (
    trim(home_team, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS home_team,
    trim(away_team, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS away_team) FROM matches),
s AS (SELECT t, count(*) n FROM (SELECT home_team t FROM m UNION ALL SELECT away_team FROM m) GROUP BY t),
b AS (SELECT lower(t) l, first(t ORDER BY n DESC, t) t FROM s GROUP BY l)
SELECT m.* REPLACE (h.t AS home_team, a.t AS away_team) FROM m JOIN b h ON lower(home_team) = h.l JOIN b a ON lower(away_team) = a.l"""

ACCOUNT_MONTHLY_STATEMENTS_SQL = """
WITH t AS (
  SELECT DISTINCT transaction_id, sender_account_id s, receiver_account_id r, amount::DECIMAL(18, 2) a, date_trunc('month', ts)::DATE m FROM transactions
  WHERE type = 'Transfer' AND status = 'Success' AND amount > 0 AND isfinite(amount)
    AND sender_account_id IN (SELECT account_id FROM accounts) AND receiver_account_id IN (SELECT account_id FROM accounts)),
l AS (SELECT s id, m, 0 c, a d FROM t UNION ALL SELECT r, m, a, 0 FROM t),
g AS (SELECT id, m, sum(c) c, sum(d) d FROM l GROUP BY ALL),
k AS (
  SELECT id, m, c, d, coalesce(balance, 0)::DECIMAL(18, 2) + sum(c - d) OVER (PARTITION BY id ORDER BY m) e FROM g JOIN accounts ON account_id = id)
SELECT id account_id, m "month", (e - c + d)::DOUBLE opening, c::DOUBLE credits, d::DOUBLE debits, e::DOUBLE closing FROM k"""
