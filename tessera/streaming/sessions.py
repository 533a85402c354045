"""Sessions of users on an event log, right whatever order events arrive in.

A session ends with a logout or before an hour of silence. A late logout splits a session
and a late event joins two, so the state must know single events. It holds them per user
and hour: a user with a large share of all events is spread over as many groups as hours,
and a late event touches one of them. Each changed hour is sent again with all of its
stretches, cut after logouts. Sessions that reach over the hour are put together on read,
from the first and last stretch of every hour.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.session import run_folder
from tessera.streaming import sinks
from tessera.streaming.sources import stream_table

HOUR_US = 3_600_000_000
LOGOUT = "logout"
#: Events of one user and hour as parallel arrays, in order; times are microseconds since 1970.
STATE = "times array<bigint>, partitions array<bigint>, offsets array<bigint>, logouts array<bigint>"
STRETCHES = "user string, hour bigint, starts array<bigint>, ends array<bigint>, counts array<bigint>, logouts array<bigint>"


def audit_events(records: DataFrame) -> DataFrame:
    """``user, action, timestamp, partition, offset`` of the log records whose value is a JSON
    object with text in both fields."""
    text = F.col("value").cast("string")
    parsed = records.withColumn("_json", F.when(F.is_valid_utf8(text), F.try_parse_json(text)))

    def field(name: str) -> Column:
        return F.expr(f"CASE WHEN schema_of_variant(variant_get(_json, '$.{name}')) = 'STRING' THEN variant_get(_json, '$.{name}', 'string') END")

    events = parsed.select(field("user").alias("user"), field("action").alias("action"), "timestamp", "partition", "offset")
    return events.where("user IS NOT NULL AND action IS NOT NULL")


def hourly_stretches(events: DataFrame, watermark: str | None = None) -> DataFrame:
    """Per user and hour with new events, its stretches so far: start, end, number of events and
    whether a logout ended it. State is kept for good unless ``watermark`` says how late
    events can be; then hours that the watermark has passed are dropped."""

    def step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        known = list(zip(*state.get, strict=True)) if state.exists else []
        new = [row for f in frames for row in zip(f["us"].tolist(), f["partition"].tolist(), f["offset"].tolist(), f["out"].tolist(), strict=True)]
        events = sorted([*known, *new])
        state.update(tuple(list(column) for column in zip(*events, strict=True)))
        if watermark:
            state.setTimeoutTimestamp(max((int(key[1]) + 1) * HOUR_US // 1000, state.getCurrentWatermarkMs() + 1))
        cuts = [0, *(k + 1 for k, event in enumerate(events) if event[3]), len(events)]
        runs = [events[a:b] for a, b in zip(cuts, cuts[1:], strict=False) if a < b]
        row = (*key, [r[0][0] for r in runs], [r[-1][0] for r in runs], [len(r) for r in runs], [r[-1][3] for r in runs])
        yield pd.DataFrame([row], columns=[c.split()[0] for c in STRETCHES.split(", ")])

    if watermark:
        events = events.withWatermark("timestamp", watermark)
    us = F.unix_micros("timestamp")
    hourly = events.select(
        "timestamp", "user", F.floor(us / HOUR_US).alias("hour"), us.alias("us"), F.col("partition").cast("bigint"), F.col("offset").cast("bigint"),
        (F.col("action") == LOGOUT).cast("bigint").alias("out"),
    )
    timeout = GroupStateTimeout.EventTimeTimeout if watermark else GroupStateTimeout.NoTimeout
    return hourly.groupBy("user", "hour").applyInPandasWithState(step, STRETCHES, STATE, "update", timeout)


def joined_sessions(hours: DataFrame) -> DataFrame:
    """``user, session_start, session_end, actions, logged_out`` from the current stretches.
    Only the first and last stretch of an hour can go on in another one, so a user's order is
    worked out on two rows an hour."""
    fields = "arrays_zip(starts, ends, counts, logouts)"
    each = hours.select("user", "hour", F.size("starts").alias("n"), F.expr(f"posexplode({fields}) AS (at, s)")).select(
        "user", "hour", "at", "n", F.expr("s.starts AS start"), F.expr("s.ends AS end"), F.expr("s.counts AS actions"), F.expr("s.logouts = 1 AS out")
    )
    edge = (F.col("at") == 0) | (F.col("at") == F.col("n") - 1)
    order = Window.partitionBy("user").orderBy("hour", "at")
    new = F.coalesce(F.lag("out").over(order) | (F.col("start") - F.lag("end").over(order) > HOUR_US), F.lit(True))
    numbered = each.where(edge).withColumn("new", new.cast("int")).withColumn("number", F.sum("new").over(order))
    across = numbered.groupBy("user", "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("actions").alias("actions"), F.max_by("out", F.struct("hour", "at")).alias("out")
    )
    columns = ["user", "start", "end", "actions", "out"]
    sessions = across.select(*columns).union(each.where(~edge).select(*columns))
    return sessions.select(
        "user", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"), "actions", F.col("out").alias("logged_out")
    )


def user_sessions_to(records: DataFrame, base: str, watermark: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Follow the sessions of a stream of log records; returns the sessions so far. Running
    again with the same ``base`` goes on where the stream stopped."""
    spark = records.sparkSession
    sinks.write_changelog(hourly_stretches(audit_events(records), watermark), f"{base}/hours", f"{base}/checkpoint", trigger=trigger)
    return joined_sessions(sinks.current_rows(spark, f"{base}/hours", ["user", "hour"]))


def stream_user_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every user's sessions on the audit log."""
    records = stream_table(spark, root, "topic_records").where("topic = 'audit-log'")
    return user_sessions_to(records, out or run_folder(spark, "stream_user_sessions"))


STREAM_USER_SESSIONS_SQL = """
WITH j AS (SELECT "timestamp" ts, "partition" p, "offset" o, decode(value) v FROM topic_records WHERE topic = 'audit-log'),
e AS (
  SELECT ts, p, o, v ->> '$.user' u, v ->> '$.action' a FROM j
  WHERE json_valid(v) AND json_type(v, '$.user') = 'VARCHAR' AND json_type(v, '$.action') = 'VARCHAR'),
n AS (
  SELECT *, CASE WHEN lag(a) OVER w = 'logout' OR ts > lag(ts) OVER w + INTERVAL 1 HOUR OR lag(ts) OVER w IS NULL THEN 1 ELSE 0 END f
  FROM e WINDOW w AS (PARTITION BY u ORDER BY ts, p, o)),
s AS (SELECT *, sum(f) OVER (PARTITION BY u ORDER BY ts, p, o) k FROM n)
SELECT u "user", min(ts) session_start, max(ts) session_end, count(*) actions, max(CASE WHEN a = 'logout' THEN 1 ELSE 0 END) = 1 logged_out
FROM s GROUP BY u, k"""
