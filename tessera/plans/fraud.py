"""Fraud checks that follow money or a person from one transaction to the next.

A transaction counts once, however often it was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.windows import one_per_key
from tessera.plans.transactions import parse_geolocation
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

RING_HOURS = 720
EARTH_RADIUS_KM = 6371.0


def transfer_rings(t: DataFrame, hours: int = RING_HOURS) -> DataFrame:
    """Three successful transfers that take money through three accounts back to the first,
    each later than the one before and all within ``hours``.

    The two transfers at the ring's quietest account, the one with the fewest transfers, are
    joined first, and the third is looked up by both of its accounts. Pairs of transfers are
    thus never formed at a busy account unless all accounts of the ring are busy, and then
    only within neighbouring stretches of time."""
    checkpoint_root(t.sparkSession)
    valid = (F.col("type") == "Transfer") & (F.col("status") == "Success") & (F.col("sender_account_id") != F.col("receiver_account_id"))
    moves = one_per_key(t.where(valid).select("transaction_id", "sender_account_id", "receiver_account_id", "ts"), "transaction_id")
    moves = moves.toDF("id", "src", "dst", "ts")
    busy = moves.select(F.explode(F.array("src", "dst")).alias("account")).groupBy("account").agg(F.count("*").alias("n"))
    busy = busy.select("account", F.struct("n", "account").alias("rank"))
    ranked = moves.join(busy.toDF("src", "src_rank"), "src").join(busy.toDF("dst", "dst_rank"), "dst").checkpoint()

    stretch = F.floor(F.unix_seconds("ts") / (hours * 3600))
    into = ranked.where("src_rank > dst_rank").select(
        F.col("dst").alias("quiet"), F.col("src").alias("before"), F.struct("ts", "id", "src").alias("x"),
        F.explode(F.sequence(stretch - 1, stretch + 1)).alias("stretch"),
    )
    out_of = ranked.where("dst_rank > src_rank").select(
        F.col("src").alias("quiet"), F.col("dst").alias("after"), F.struct("ts", "id", "src").alias("y"), stretch.alias("stretch")
    )
    apart = F.abs(F.unix_micros("x.ts") - F.unix_micros("y.ts")) <= hours * 3_600_000_000
    pairs = into.join(out_of, ["quiet", "stretch"]).where((F.col("before") != F.col("after")) & apart)
    closing = ranked.select(F.col("src").alias("after"), F.col("dst").alias("before"), F.struct("ts", "id", "src").alias("z"))
    rings = pairs.join(closing, ["after", "before"])
    # x, y and z follow each other around the ring; the earliest is where it starts.
    start = F.when(F.expr("x.ts < y.ts AND y.ts < z.ts"), F.array("x", "y", "z")).when(
        F.expr("y.ts < z.ts AND z.ts < x.ts"), F.array("y", "z", "x")
    ).when(F.expr("z.ts < x.ts AND x.ts < y.ts"), F.array("z", "x", "y"))
    found = rings.select(start.alias("r")).where("r IS NOT NULL").selectExpr("r[0] AS a", "r[1] AS b", "r[2] AS c")
    return found.where(F.unix_micros("c.ts") - F.unix_micros("a.ts") <= hours * 3_600_000_000).selectExpr(
        "a.id AS first_id", "b.id AS second_id", "c.id AS third_id",
        "a.src AS account_a", "b.src AS account_b", "c.src AS account_c", "a.ts AS started_at", "c.ts AS ended_at",
    )


def impossible_journeys(t: DataFrame, km_per_hour: float = 1000.0) -> DataFrame:
    """Transactions of a sender too far from the one before for the time between them.

    Rows are put in order per sender and day. A day's first transaction is compared with
    the last one of the sender's previous active day, taken from one row per sender and day,
    so a busy sender's history is never sorted in one task."""
    lat, lon = parse_geolocation("geolocation")
    placed = one_per_key(t.select("transaction_id", "sender_account_id", "ts", "geolocation"), "transaction_id").select(
        "sender_account_id", F.to_date("ts").alias("day"), F.struct("ts", "transaction_id", lat.alias("lat"), lon.alias("lon")).alias("here")
    )
    placed = placed.where("here.lat BETWEEN -90 AND 90 AND here.lon BETWEEN -180 AND 180")
    within = Window.partitionBy("sender_account_id", "day").orderBy("here.ts", "here.transaction_id")
    same_day = placed.select("sender_account_id", "here", F.lag("here").over(within).alias("there"))
    days = placed.groupBy("sender_account_id", "day").agg(F.min("here").alias("here"), F.max("here").alias("last"))
    next_day = days.select("sender_account_id", "here", F.lag("last").over(Window.partitionBy("sender_account_id").orderBy("day")).alias("there"))
    steps = same_day.union(next_day).where("there IS NOT NULL")
    half = F.expr(
        "pow(sin(radians(here.lat - there.lat) / 2), 2)"
        " + cos(radians(here.lat)) * cos(radians(there.lat)) * pow(sin(radians(here.lon - there.lon) / 2), 2)"
    )
    measured = steps.select(
        F.col("here.transaction_id").alias("transaction_id"),
        F.col("there.transaction_id").alias("previous_id"),
        "sender_account_id",
        (2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).alias("distance_km"),
        ((F.unix_micros("here.ts") - F.unix_micros("there.ts")) / 1e6).alias("elapsed_s"),
    )
    return measured.where(F.col("distance_km") > F.col("elapsed_s") * (km_per_hour / 3600))


def circular_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Money that returns to its first account through two others within 30 days."""
    return transfer_rings(read_table(spark, root, "transactions"))


def impossible_travel(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that would need travel at more than 1,000 km per hour."""
    return impossible_journeys(read_table(spark, root, "transactions"))


CIRCULAR_TRANSFERS_SQL = """
WITH m AS (
  SELECT DISTINCT transaction_id id, sender_account_id s, receiver_account_id r, ts FROM transactions
  WHERE type = 'Transfer' AND status = 'Success' AND receiver_account_id IS NOT NULL)
SELECT a.id first_id, b.id second_id, c.id third_id, a.s account_a, b.s account_b, c.s account_c, a.ts started_at, c.ts ended_at
FROM m a JOIN m b ON a.r = b.s AND a.ts < b.ts JOIN m c ON b.r = c.s AND c.r = a.s AND b.ts < c.ts
WHERE a.s <> b.s AND b.s <> c.s AND a.s <> c.s AND c.ts <= a.ts + INTERVAL 720 HOUR"""

IMPOSSIBLE_TRAVEL_SQL = r"""
WITH g AS (
  SELECT DISTINCT transaction_id, sender_account_id, ts,
    TRY_CAST(regexp_extract(geolocation, '^(-?[0-9.]+) N, (-?[0-9.]+) E$', 1) AS DOUBLE) lat,
    TRY_CAST(regexp_extract(geolocation, '^(-?[0-9.]+) N, (-?[0-9.]+) E$', 2) AS DOUBLE) lon FROM transactions),
p AS (
  SELECT *, lag(transaction_id) OVER w previous_id, lag(lat) OVER w lat0, lag(lon) OVER w lon0, lag(ts) OVER w ts0
  FROM g WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  WINDOW w AS (PARTITION BY sender_account_id ORDER BY ts, transaction_id)),
d AS (
  SELECT transaction_id, previous_id, sender_account_id,
    2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - lat0) / 2), 2)
      + cos(radians(lat)) * cos(radians(lat0)) * pow(sin(radians(lon - lon0) / 2), 2)))) distance_km,
    (epoch_us(ts) - epoch_us(ts0)) / 1e6 elapsed_s
  FROM p WHERE previous_id IS NOT NULL)
SELECT * FROM d WHERE distance_km > elapsed_s * 1000 / 3600"""
