"""Sessions over several micro-batches, with late events and a restart."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from tessera.sources.tables import SCHEMAS
from tessera.streaming import sessions
from tessera.streaming.sources import stream_files
from tests.oracle import assert_same


@pytest.mark.parametrize("root", ["root_small", "root_odd"])
def test_matches_sql(spark, request, root):
    root = request.getfixturevalue(root)
    assert_same(sessions.stream_user_sessions(spark, root), root, sessions.STREAM_USER_SESSIONS_SQL)


def one_by_one(events):
    """Sessions of all events put in order first."""
    found, last = [], {}
    for ts, partition, offset, user, action in sorted(events):
        open_one = last.get(user)
        if open_one is None or open_one[4] or ts - open_one[2] > timedelta(hours=1):
            open_one = last[user] = [user, ts, ts, 0, False]
            found.append(open_one)
        open_one[2], open_one[3], open_one[4] = ts, open_one[3] + 1, action == "logout"
    return sorted(map(tuple, found))


def test_late_events_and_a_restart(spark, scratch_dir):
    """Made-up events in random order, in three runs of several batches each."""
    rng = random.Random(9)
    start = datetime(2024, 3, 1, tzinfo=timezone.utc)
    events = [
        (start + timedelta(minutes=rng.choice([0, 7, 60, 61, 119, 120, 180, 240, 241, 400]) + rng.choice([0, 0, 5])), i % 3, i, rng.choice("abc"), rng.choice(["read", "edit", "logout"]))
        for i in range(150)
    ]
    records = [("audit-log", p, o, ts, None, f'{{"user":"{u}","action":"{a}"}}'.encode(), ts) for ts, p, o, u, a in events]
    records += [("audit-log", 9, i, start, None, v, start) for i, v in enumerate([b'{"user":5,"action":"x"}', b"[1]", b"no", b"\xff", b'{"user":"a"}', b'{"user":"a","action":null}'])]
    rng.shuffle(records)
    schema = SCHEMAS["topic_records"]
    for part in range(3):
        for k in range(2):
            chunk = records[part * 52 + k * 26 :][:26]
            spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = stream_files(spark, f"{scratch_dir}/in", schema, max_files_per_trigger=1)
        result = sessions.user_sessions_to(stream, f"{scratch_dir}/out")
    got = sorted((r.user, r.session_start.replace(tzinfo=timezone.utc), r.session_end.replace(tzinfo=timezone.utc), r.actions, r.logged_out) for r in result.collect())
    assert got == one_by_one(events)


def test_watermark_drops_old_hours(spark, scratch_dir):
    """With a bound on lateness the result is the same while events keep to it."""
    start = datetime(2024, 3, 1, tzinfo=timezone.utc)
    schema = SCHEMAS["topic_records"]
    for k in range(4):
        ts = start + timedelta(hours=3 * k)
        spark.createDataFrame([("audit-log", 0, k, ts, None, b'{"user":"a","action":"read"}', ts)], schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = stream_files(spark, f"{scratch_dir}/in", schema, max_files_per_trigger=1)
        result = sessions.user_sessions_to(stream, f"{scratch_dir}/out", watermark="1 hour")
    assert result.count() == 4
