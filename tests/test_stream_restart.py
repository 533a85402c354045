"""Streams over several micro-batches and across a stop and restart: the final
result must equal the batch SQL over the whole input."""

import os

import pyarrow.parquet as pq
import pytest

from tessera.sources.tables import STREAM_LINES
from tessera.streaming import jobs
from tessera.streaming.sources import stream_csv, stream_files
from tests.oracle import assert_same

ONE_FILE_PER_TRIGGER = 1


def split_lines(root: str, folder: str, parts: int = 3) -> list[str]:
    table = pq.read_table(os.path.join(root, "stream_lines.parquet"))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture()
def staged(root_odd, scratch_dir):
    """Three input files; the third is held back until the restart."""
    src = os.path.join(scratch_dir, "src")
    hold = os.path.join(scratch_dir, "hold")
    os.makedirs(src)
    os.makedirs(hold)
    paths = split_lines(root_odd, hold)
    for p in paths[:2]:
        os.rename(p, os.path.join(src, os.path.basename(p)))
    return src, paths[2], scratch_dir


def _release(staged):
    src, held, _ = staged
    os.rename(held, os.path.join(src, os.path.basename(held)))


def _source(spark, src):
    return stream_files(spark, src, STREAM_LINES, max_files_per_trigger=ONE_FILE_PER_TRIGGER)


def test_ingest_resumes_without_loss_or_repeat(spark, staged, root_odd):
    src, _, base = staged
    data = jobs.ingest_lines(_source(spark, src), base + "/out")
    first = spark.read.parquet(data).count()
    _release(staged)
    jobs.ingest_lines(_source(spark, src), base + "/out")
    assert first < spark.read.parquet(data).count()
    assert_same(spark.read.parquet(data), root_odd, jobs.STREAM_LINES_SQL)


@pytest.mark.parametrize("mode", ["update", "complete"])
def test_running_counts_across_restart(spark, staged, root_odd, mode):
    src, _, base = staged
    jobs.running_word_counts_to(_source(spark, src), base + "/out", mode)
    _release(staged)
    result = jobs.running_word_counts_to(_source(spark, src), base + "/out", mode)
    assert_same(result, root_odd, jobs.STREAM_RUNNING_WORDCOUNT_SQL)


def test_batch_counts_across_triggers(spark, staged, root_odd):
    src, _, base = staged
    _release(staged)
    result = jobs.batch_word_counts_to(_source(spark, src), base + "/out")
    folders = [d for d in os.listdir(base + "/out/batches") if d.startswith("batch=")]
    assert len(folders) == 3
    assert_same(result, root_odd, jobs.STREAM_BATCH_WORDCOUNT_SQL)


def test_each_interval_has_a_folder(spark, staged, root_odd):
    src, _, base = staged
    jobs.interval_word_counts_to(_source(spark, src), base + "/out")
    _release(staged)
    result = jobs.interval_word_counts_to(_source(spark, src), base + "/out")
    folders = [d for d in os.listdir(base + "/out/batches") if d.startswith("interval=")]
    assert len(folders) == result.select("batch_start").distinct().count()
    assert_same(result, root_odd, jobs.STREAM_BATCH_WORDCOUNT_SQL)


@pytest.mark.parametrize("job", [jobs.stream_batch_wordcount, jobs.stream_batches_to_folders, jobs.stream_word_length_stats])
def test_empty_stream_gives_no_rows(spark, root_odd, scratch_dir, job):
    table = pq.read_table(os.path.join(root_odd, "stream_lines.parquet"))
    pq.write_table(table.slice(0, 0), os.path.join(scratch_dir, "stream_lines.parquet"))
    assert job(spark, str(scratch_dir), os.path.join(scratch_dir, "out")).collect() == []


def test_sessions_across_restart(spark, staged, root_odd):
    src, _, base = staged
    jobs.word_sessions_to(_source(spark, src), base + "/out")
    _release(staged)
    result = jobs.word_sessions_to(_source(spark, src), base + "/out")
    assert_same(result, root_odd, jobs.STREAM_WORD_COUNTS_WITH_TIMEOUT_SQL)


def test_relay_restart_keeps_every_line_once(spark, staged, root_odd):
    src, _, base = staged
    jobs.relay_lines(_source(spark, src), base + "/out")
    _release(staged)
    result = jobs.relay_lines(_source(spark, src), base + "/out")
    assert_same(result, root_odd, jobs.STREAM_RELAY_SQL)


def test_csv_stream_under_declared_schema(spark, scratch_dir, root_odd):
    csv_dir = os.path.join(scratch_dir, "csv")
    lines = spark.read.schema(STREAM_LINES).parquet(os.path.join(root_odd, "stream_lines.parquet"))
    lines.write.option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(csv_dir)
    source = stream_csv(spark, csv_dir, STREAM_LINES, max_files_per_trigger=ONE_FILE_PER_TRIGGER)
    data = jobs.ingest_lines(source, scratch_dir + "/out")
    got = spark.read.parquet(data)
    assert got.count() == lines.count()
    assert got.schema == STREAM_LINES


def test_keyed_state_runs_equal_sessions_in_one_batch(spark, root_odd, scratch_dir):
    from tessera.streaming.sources import stream_table

    result = jobs.word_runs_with_state_to(stream_table(spark, root_odd, "stream_lines"), scratch_dir + "/out")
    assert_same(result, root_odd, jobs.STREAM_WORD_COUNTS_WITH_TIMEOUT_SQL)


def keyed_runs(spark, folder, batches, watermark):
    """The final runs after reading each of ``batches`` in a trigger of its own."""
    from datetime import datetime, timezone

    import pyarrow as pa

    from tessera.streaming.state import keyed_running_counts

    src = os.path.join(folder, "events")
    os.makedirs(src)
    schema = pa.schema([("word", pa.string()), ("event_time", pa.timestamp("us", tz="UTC"))])
    for i, rows in enumerate(batches):
        times = [datetime(2024, 3, 1, *r[1:], tzinfo=timezone.utc) for r in rows]
        path = os.path.join(src, f"part-{i}.parquet")
        pq.write_table(pa.table({"word": [r[0] for r in rows], "event_time": times}, schema=schema), path)
        os.utime(path, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))
    events = stream_files(spark, src, "word string, event_time timestamp", max_files_per_trigger=1)
    runs = keyed_running_counts(events, "word", "event_time", timeout_seconds=3600, watermark=watermark)
    result = jobs._cumulative(spark, runs, ["word", "session_start"], folder + "/out").where("count > 0")
    return {
        (r.word, f"{r.session_start:%H:%M}", f"{r.session_end:%H:%M}", r["count"]) for r in result.collect()
    }


def test_keyed_state_times_out_across_triggers(spark, scratch_dir):
    """The third trigger moves the watermark past the first run of 'a', which must
    then be closed and a new run started."""
    batches = [[("a", 8), ("a", 8, 30), ("b", 8, 10)], [("a", 9, 20), ("b", 11)], [("c", 14), ("a", 14, 5)]]
    assert keyed_runs(spark, scratch_dir, batches, "1 hour") == {
        ("a", "08:00", "09:20", 3),
        ("a", "14:05", "14:05", 1),
        ("b", "08:10", "08:10", 1),
        ("b", "11:00", "11:00", 1),
        ("c", "14:00", "14:00", 1),
    }


def test_keyed_state_takes_late_events_in_any_order(spark, scratch_dir):
    """Late events open a run before the others, extend one backwards and join two."""
    batches = [[("a", 12), ("b", 12)], [("a", 11, 30), ("b", 10, 30)], [("a", 10, 5), ("b", 11, 15)]]
    assert keyed_runs(spark, scratch_dir, batches, "3 hours") == {
        ("a", "10:05", "10:05", 1),
        ("a", "11:30", "12:00", 2),
        ("b", "10:30", "12:00", 3),
    }


def test_text_folder_lines_are_stamped_and_tokenized(spark, scratch_dir):
    from tessera.streaming import transforms as tr
    from tessera.streaming.sources import stream_lines

    src = os.path.join(scratch_dir, "text")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write("spark streaming\nbig  data\n")
    lines = stream_lines(spark, "text", path=src)
    out = jobs.ingest_lines(tr.upper_tokens(lines), scratch_dir + "/out")
    got = sorted(r.word for r in spark.read.parquet(out).collect())
    assert got == ["BIG", "DATA", "SPARK", "STREAMING"]
    assert spark.read.parquet(out).where("arrived_at IS NULL").count() == 0


def test_watermarked_windows_close_once_and_drop_too_late_rows(spark, scratch_dir):
    """Append mode with a watermark: each closed window is written once, the
    open window is not written, and a row arriving after the watermark has
    passed its window is ignored (made-up lines for the test)."""
    from datetime import datetime, timezone

    import pyarrow as pa

    from tessera.streaming import sinks
    from tessera.streaming import transforms as tr

    src = os.path.join(scratch_dir, "lines")
    os.makedirs(src)

    def at(m, s=0):
        return datetime(2024, 3, 1, 8, m, s, tzinfo=timezone.utc)

    files = [
        [(at(0, 1), "x y"), (at(0, 12), "x")],
        [(at(5, 0), "z")],
        [(at(10, 0), "w")],
        [(at(0, 3), "late")],
    ]
    schema = pa.schema([("event_time", pa.timestamp("us", tz="UTC")), ("value", pa.string())])
    for i, rows in enumerate(files):
        path = os.path.join(src, f"part-{i}.parquet")
        pq.write_table(pa.table({"event_time": [r[0] for r in rows], "value": [r[1] for r in rows]}, schema=schema), path)
        os.utime(path, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))
    lines = stream_files(spark, src, "event_time timestamp, value string", max_files_per_trigger=1)
    counts = tr.windowed_word_counts(lines, "10 seconds", watermark="1 minute")
    sinks.append_to_files(counts, scratch_dir + "/windows", scratch_dir + "/ck")
    got = sorted((r.window_start.minute, r.window_start.second, r.word, r["count"]) for r in spark.read.parquet(scratch_dir + "/windows").collect())
    assert got == [(0, 0, "x", 1), (0, 0, "y", 1), (0, 10, "x", 1), (5, 0, "z", 1)]


def test_table_stored_as_folder_streams(spark, root_odd, scratch_dir):
    from tessera.streaming.sources import stream_table

    tables = os.path.join(scratch_dir, "tables")
    spark.read.parquet(os.path.join(root_odd, "stream_lines.parquet")).repartition(3).write.parquet(
        os.path.join(tables, "stream_lines.parquet")
    )
    data = jobs.ingest_lines(stream_table(spark, tables, "stream_lines", max_files_per_trigger=1), scratch_dir + "/out")
    assert_same(spark.read.parquet(data), root_odd, jobs.STREAM_LINES_SQL)


def test_changelog_values_never_exceed_final_counts(spark, root_odd, scratch_dir):
    from pyspark.sql import functions as F

    from tessera.sources.tables import TOPIC_RECORDS

    table = pq.read_table(os.path.join(root_odd, "topic_records.parquet"))
    src = os.path.join(scratch_dir, "topic")
    os.makedirs(src)
    size = -(-table.num_rows // 3)
    for i in range(3):
        path = os.path.join(src, f"part-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + 10 * i,) * 2)
    records = stream_files(spark, src, TOPIC_RECORDS, max_files_per_trigger=1).where(F.col("topic") == "text-input")
    final = jobs.wordcount_changelog_to(records, scratch_dir + "/out")
    assert_same(final, root_odd, jobs.STREAM_WORDCOUNT_CHANGELOG_SQL)
    published = spark.read.parquet(scratch_dir + "/out/topic")
    assert published.select("batch").distinct().count() == 3
    joined = published.join(final.withColumnRenamed("value", "final"), "key")
    assert joined.where(F.col("value").cast("long") > F.col("final").cast("long")).count() == 0
