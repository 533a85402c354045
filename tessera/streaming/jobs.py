"""Streaming jobs over replayable tables: each reads its table as a stream,
runs until the available input is processed, and returns its final result
read back from what the stream wrote.

Files live under ``out`` (default: a fresh folder under the shared checkpoint
folder), with each stream's checkpoint beside its output, so running a job
again on the same ``out`` resumes where it stopped instead of starting over.
Message-log topics are replayed from files with the Kafka-source columns; the
same transforms run unchanged on ``sources.topic_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType, TimestampType

from tessera.session import run_folder
from tessera.sources.files import ABSENT
from tessera.sources.sinks import JSON_TIMESTAMP_FORMAT
from tessera.sources.tables import STREAM_LINES
from tessera.streaming import sinks
from tessera.streaming import transforms as tr
from tessera.streaming.sources import stream_files, stream_table


def _base(spark: SparkSession, name: str, out: str | None) -> str:
    return out or run_folder(spark, name)


def _lines(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, root, "stream_lines", max_files_per_trigger)


def _topic(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    records = stream_table(spark, root, "topic_records")
    return records if topic is None else records.where(F.col("topic") == topic)


def ingest_lines(lines: DataFrame, base: str, trigger: dict | None = None) -> str:
    """Append timestamped lines to ``base/data``; progress is kept in
    ``base/checkpoint`` so a restart resumes without loss or repeats."""
    sinks.append_to_files(lines, f"{base}/data", f"{base}/checkpoint", trigger=trigger)
    return f"{base}/data"


#: Bytes of new files that one micro-batch takes.
BATCH_BYTES = 256 * 1024**2


def ingest_csv_lines(spark: SparkSession, path: str, base: str) -> DataFrame:
    """Append the lines of new CSV files under ``path`` to ``base/data`` and return all lines
    there. Files have a header, times with microseconds, and doubled quotes inside values.
    Waiting files are taken together, oldest first, up to ``BATCH_BYTES`` a micro-batch."""
    options = {"header": True, "multiLine": True, "escape": '"', "nullValue": ABSENT, "emptyValue": "", "timestampFormat": JSON_TIMESTAMP_FORMAT}
    data = ingest_lines(stream_files(spark, path, STREAM_LINES, "csv", maxBytesPerTrigger=BATCH_BYTES, **options), base)
    return spark.read.schema(STREAM_LINES).parquet(data)


def stream_csv_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = _base(spark, "stream_csv_ingest", out)
    data = ingest_lines(_lines(spark, root), base)
    return spark.read.schema(STREAM_LINES).parquet(data)


def stream_upper_tokens(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = _base(spark, "stream_upper_tokens", out)
    sinks.append_to_files(tr.upper_tokens(_lines(spark, root)), f"{base}/data", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/data")


def batch_word_counts_to(lines: DataFrame, base: str, trigger: dict | None = None) -> DataFrame:
    """Word counts within each 5-second arrival interval. Each micro-batch is
    counted on its own (no state store) and saved as partial counts in a
    folder per batch id; reading sums the partials of an interval that spans
    two triggers."""
    sinks.write_batch_partials(lines, tr.batch_word_counts, f"{base}/batches", f"{base}/checkpoint", trigger)
    schema = tr.batch_word_counts(lines).schema
    return sinks.merged_partials(lines.sparkSession, f"{base}/batches", ["batch_start", "word"], ["count"], schema=schema)


def interval_word_counts_to(lines: DataFrame, base: str, trigger: dict | None = None) -> DataFrame:
    """Per-interval word counts with a folder for each 5-second interval, named by its
    start in Unix seconds. An interval cut by two triggers has a part from each, and
    reading sums them."""

    def counts(batch: DataFrame) -> DataFrame:
        return tr.batch_word_counts(batch).withColumn("interval", F.unix_seconds("batch_start"))

    sinks.write_batch_partials(lines, counts, f"{base}/batches", f"{base}/checkpoint", trigger, by="interval")
    return sinks.merged_partials(lines.sparkSession, f"{base}/batches", ["batch_start", "word"], ["count"], schema=counts(lines).schema)


def stream_batch_wordcount(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return batch_word_counts_to(_lines(spark, root), _base(spark, "stream_batch_wordcount", out))


def stream_batches_to_folders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save the word counts of each 5-second interval with lines to a folder of its own,
    named by the interval's start (a replay overwrites it); returns the union of the folders."""
    return interval_word_counts_to(_lines(spark, root), _base(spark, "stream_batches_to_folders", out))


def stream_word_length_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = _base(spark, "stream_word_length_stats", out)
    lines = _lines(spark, root)
    sinks.write_batch_partials(lines, tr.batch_length_moments, f"{base}/batches", f"{base}/checkpoint")
    return tr.length_stats_from_moments(sinks.read_partials(spark, f"{base}/batches", tr.batch_length_moments(lines).schema))


def _cumulative(spark: SparkSession, agg: DataFrame, keys: list[str], base: str, mode: str = "update", trigger: dict | None = None) -> DataFrame:
    sinks.write_changelog(agg, f"{base}/changes", f"{base}/checkpoint", mode, trigger)
    return sinks.current_rows(spark, f"{base}/changes", keys)


def running_word_counts_to(lines: DataFrame, base: str, mode: str = "update", trigger: dict | None = None) -> DataFrame:
    """Cumulative word counts; ``mode='complete'`` re-emits every word each
    batch, ``'update'`` only the changed ones; the final table is the same."""
    agg = tr.running_word_counts(tr.words(lines))
    return _cumulative(lines.sparkSession, agg, ["word"], base, mode, trigger)


def stream_running_wordcount(spark: SparkSession, root: str, out: str | None = None, mode: str = "update") -> DataFrame:
    return running_word_counts_to(_lines(spark, root), _base(spark, "stream_running_wordcount", out), mode)


def stream_stopword_filtered_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = _base(spark, "stream_stopword_filtered_counts", out)
    tokens = tr.without_stop_words(tr.words(_lines(spark, root), mode="single_space_nonempty"))
    return _cumulative(spark, tr.running_word_counts(tokens), ["word"], base)


def stream_long_word_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = _base(spark, "stream_long_word_counts", out)
    tokens = tr.long_words(tr.words(_lines(spark, root)), 3)
    return _cumulative(spark, tr.running_word_counts(tokens), ["word"], base)


def stream_tumbling_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = _base(spark, "stream_tumbling_count", out)
    agg = tr.windowed_word_counts(_lines(spark, root), "10 seconds")
    return _cumulative(spark, agg, ["window_start", "word"], base)


def stream_sliding_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = _base(spark, "stream_sliding_count", out)
    agg = tr.windowed_word_counts(_lines(spark, root), "10 seconds", "5 seconds")
    return _cumulative(spark, agg, ["window_start", "word"], base)


def stream_sliding_count_long(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = _base(spark, "stream_sliding_count_long", out)
    agg = tr.windowed_word_counts(_lines(spark, root), "30 seconds", "10 seconds", keep_empty=False)
    return _cumulative(spark, agg, ["window_start", "word"], base)


def stream_amount_stats_per_second(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = _base(spark, "stream_amount_stats_per_second", out)
    agg = tr.amount_stats_per_window(stream_table(spark, root, "transactions"))
    return _cumulative(spark, agg, ["window_start"], base)


def stream_delivery_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = _base(spark, "stream_delivery_metrics", out)
    return _cumulative(spark, tr.delivery_metrics(_topic(spark, root)), ["window_start"], base)


def stream_word_counts_with_timeout(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running count per word that restarts after an hour without the word
    (event-time session windows). Without a watermark every late row still
    joins its run, which needs ``complete`` mode; pass a watermark to
    ``transforms.word_sessions`` to bound state in a long-running service."""
    return word_sessions_to(_lines(spark, root), _base(spark, "stream_word_counts_with_timeout", out))


def word_sessions_to(lines: DataFrame, base: str, trigger: dict | None = None) -> DataFrame:
    sinks.write_snapshots(tr.word_sessions(lines), f"{base}/snapshots", f"{base}/checkpoint", trigger)
    return sinks.latest_snapshot(lines.sparkSession, f"{base}/snapshots")


def word_runs_with_state_to(lines: DataFrame, base: str, trigger: dict | None = None) -> DataFrame:
    """The same runs as ``word_sessions_to``, kept as user-defined keyed state
    with an event-time timeout (see ``tessera.streaming.state``)."""
    from tessera.streaming.state import keyed_running_counts

    word_rows = tr.words(lines.where(F.col("event_time").isNotNull()), mode="single_space_nonempty", keep=["event_time"])
    runs = keyed_running_counts(word_rows, "word", "event_time")
    latest = _cumulative(lines.sparkSession, runs, ["word", "session_start"], base, "update", trigger)
    return latest.where("count > 0")


def stream_records_to_collection(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append audit-log records, decoded into documents, to a collection folder,
    one idempotent write per micro-batch."""
    base = _base(spark, "stream_records_to_collection", out)
    docs = tr.audit_documents(_topic(spark, root, "audit-log"))
    sinks.fan_out(docs, [sinks.folder_sink(f"{base}/collection")], f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/collection").drop("batch")


def stream_fan_out(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Show each micro-batch on the console and append it to a folder, reading
    the batch once for both."""
    base = _base(spark, "stream_fan_out", out)
    sinks.fan_out(_lines(spark, root), [sinks.console_sink(), sinks.folder_sink(f"{base}/files")], f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/files").select(*STREAM_LINES.fieldNames())


def topic_consume_filtered(spark: SparkSession, root: str, out: str | None = None, needle: str = '"action":"delete"') -> DataFrame:
    base = _base(spark, "topic_consume_filtered", out)
    kept = tr.consume(_topic(spark, root, "audit-log"), F.col("value").contains(needle))
    sinks.append_to_files(kept.select("partition", "offset", "key", "value"), f"{base}/data", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/data")


def publish_lines_to_topic(spark: SparkSession, root: str, out: str | None = None, topic: str = "lines") -> DataFrame:
    """Publish every line as a record (no key, UTF-8 value, arrival time as
    the record time) and return the topic's records."""
    base = _base(spark, "publish_lines_to_topic", out)
    records = sinks.as_records(_lines(spark, root), F.lit(None).cast("string"), "value", "arrived_at")
    sinks.publish(records, topic, f"{base}/checkpoint", folder=f"{base}/topic")
    return spark.read.parquet(f"{base}/topic").select("key", "value", "timestamp")


TOPIC_LOG = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("timestamp", TimestampType()),
        StructField("topic", StringType()),
    ]
)


def stream_relay(spark: SparkSession, root: str, out: str | None = None, topic: str = "lines") -> DataFrame:
    """Files to topic, then topic to files: two chained streams, each with its
    own checkpoint. The second reads the first's committed output only, so
    restarting either one neither loses nor repeats a line."""
    return relay_lines(_lines(spark, root), _base(spark, "stream_relay", out), topic)


def relay_lines(lines: DataFrame, base: str, topic: str = "lines", trigger: dict | None = None) -> DataFrame:
    spark = lines.sparkSession
    records = sinks.as_records(lines, F.lit(None).cast("string"), "value", "arrived_at")
    sinks.publish(records, topic, f"{base}/to_topic_checkpoint", folder=f"{base}/topic", trigger=trigger)
    relayed = stream_files(spark, f"{base}/topic", TOPIC_LOG).select(F.col("value").cast("string").alias("value"))
    sinks.append_to_files(relayed, f"{base}/files", f"{base}/to_files_checkpoint", trigger=trigger)
    return spark.read.parquet(f"{base}/files")


def stream_wordcount_changelog(spark: SparkSession, root: str, out: str | None = None, topic: str = "word-counts") -> DataFrame:
    """Topic to topic: normalized words counted cumulatively; every changed
    count is published keyed by word. Returns the last record per key."""
    base = _base(spark, "stream_wordcount_changelog", out)
    return wordcount_changelog_to(_topic(spark, root, "text-input"), base, topic)


def wordcount_changelog_to(records: DataFrame, base: str, topic: str = "word-counts", trigger: dict | None = None) -> DataFrame:
    """Count normalized words of ``records`` cumulatively and publish every
    changed count to ``topic`` (a folder under ``base`` unless Kafka is used);
    returns the last record published per key."""
    counts = tr.running_word_counts(tr.normalized_topic_words(records))
    sinks.publish(tr.changelog_records(counts), topic, f"{base}/checkpoint", folder=f"{base}/topic", mode="update", trigger=trigger)
    return sinks.current_rows(records.sparkSession, f"{base}/topic", ["key"]).select("key", "value")


# Reference SQL (DuckDB dialect) for the final result of each stream, stated
# as a batch computation over the whole input.

_TOKENS = "unnest(string_split(value, ' '))"

STREAM_LINES_SQL = "SELECT arrived_at, event_time, value FROM stream_lines"

STREAM_UPPER_TOKENS_SQL = f"""
SELECT arrived_at, upper(w) AS word FROM (SELECT arrived_at, {_TOKENS} AS w FROM stream_lines) WHERE w <> ''
"""

STREAM_BATCH_WORDCOUNT_SQL = f"""
SELECT make_timestamp(epoch_us(arrived_at) - epoch_us(arrived_at) % 5000000) AS batch_start, w AS word, count(*) AS count
FROM (SELECT arrived_at, {_TOKENS} AS w FROM stream_lines) GROUP BY 1, 2
"""

STREAM_WORD_LENGTH_STATS_SQL = f"""
SELECT batch_start, n, CAST(s1 AS DOUBLE) / n AS mean,
       sqrt(greatest(CAST(n * s2 - s1 * s1 AS DOUBLE) / (CAST(n AS DOUBLE) * CAST(n AS DOUBLE)), 0)) AS stdev,
       max_len, min_len
FROM (SELECT make_timestamp(epoch_us(arrived_at) - epoch_us(arrived_at) % 5000000) AS batch_start,
             count(*) AS n, sum(length(w)) AS s1, sum(length(w) * length(w)) AS s2,
             CAST(max(length(w)) AS INT) AS max_len, CAST(min(length(w)) AS INT) AS min_len
      FROM (SELECT arrived_at, {_TOKENS} AS w FROM stream_lines) GROUP BY 1)
"""

STREAM_RUNNING_WORDCOUNT_SQL = f"SELECT w AS word, count(*) AS count FROM (SELECT {_TOKENS} AS w FROM stream_lines) GROUP BY 1"

STREAM_STOPWORD_FILTERED_COUNTS_SQL = f"""
SELECT w AS word, count(*) AS count FROM (SELECT {_TOKENS} AS w FROM stream_lines)
WHERE w <> '' AND lower(w) NOT IN ('the', 'a', 'an', 'and', 'or', 'is', 'are') GROUP BY 1
"""

STREAM_LONG_WORD_COUNTS_SQL = f"""
SELECT w AS word, count(*) AS count FROM (SELECT {_TOKENS} AS w FROM stream_lines) WHERE length(w) >= 3 GROUP BY 1
"""


def _window_sql(size_s: int, slide_s: int, keep_empty: bool) -> str:
    us, step = size_s * 1_000_000, slide_s * 1_000_000
    empty = "" if keep_empty else "AND w <> ''"
    return f"""
SELECT make_timestamp(s) AS window_start, make_timestamp(s + {us}) AS window_end, w AS word, count(*) AS count
FROM (SELECT w, (epoch_us(event_time) - epoch_us(event_time) % {step}) - k * {step} AS s
      FROM (SELECT event_time, {_TOKENS} AS w FROM stream_lines WHERE event_time IS NOT NULL),
           range(0, {size_s // slide_s}) r(k)
      WHERE TRUE {empty})
GROUP BY s, w
"""


STREAM_TUMBLING_COUNT_SQL = _window_sql(10, 10, True)
STREAM_SLIDING_COUNT_SQL = _window_sql(10, 5, True)
STREAM_SLIDING_COUNT_LONG_SQL = _window_sql(30, 10, False)

STREAM_AMOUNT_STATS_PER_SECOND_SQL = """
SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 1000000) AS window_start, count(*) AS n,
       CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total,
       CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) / count(amount) AS avg,
       max(amount) AS max_amount, min(amount) AS min_amount
FROM transactions GROUP BY 1
"""

STREAM_DELIVERY_METRICS_SQL = """
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 60000000) AS window_end, count(*) AS n,
       CAST(sum(d) AS DOUBLE) / count(*) / 1000.0 AS avg_delay_ms, max(d) / 1000.0 AS max_delay_ms
FROM (SELECT epoch_us("timestamp") - epoch_us("timestamp") % 60000000 AS s,
             epoch_us(received_at) - epoch_us("timestamp") AS d FROM topic_records)
GROUP BY s
"""

STREAM_WORD_COUNTS_WITH_TIMEOUT_SQL = f"""
WITH t AS (SELECT w AS word, event_time FROM (SELECT event_time, {_TOKENS} AS w FROM stream_lines WHERE event_time IS NOT NULL) WHERE w <> ''),
g AS (SELECT word, event_time,
             CASE WHEN event_time - lag(event_time) OVER (PARTITION BY word ORDER BY event_time) > INTERVAL 1 HOUR THEN 1 ELSE 0 END AS brk
      FROM t),
s AS (SELECT word, event_time, sum(brk) OVER (PARTITION BY word ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS run FROM g)
SELECT word, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS count FROM s GROUP BY word, run
"""

STREAM_RECORDS_TO_COLLECTION_SQL = """
WITH r AS (SELECT topic, "partition", "offset", "timestamp", decode(value) AS v FROM topic_records WHERE topic = 'audit-log'),
j AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM r)
SELECT topic, "partition", "offset", "timestamp",
       CASE WHEN json_type(o, '$.user') = 'VARCHAR' THEN json_extract_string(o, '$.user') END AS "user",
       CASE WHEN json_type(o, '$.action') = 'VARCHAR' THEN json_extract_string(o, '$.action') END AS action,
       CASE WHEN json_type(o, '$.ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(o, '$.ms') AS INT) END AS ms
FROM j
"""

TOPIC_CONSUME_FILTERED_SQL = """
SELECT "partition", "offset", decode(key) AS key, decode(value) AS value FROM topic_records
WHERE topic = 'audit-log' AND contains(decode(value), '"action":"delete"')
"""

PUBLISH_LINES_TO_TOPIC_SQL = "SELECT CAST(NULL AS BLOB) AS key, encode(value) AS value, arrived_at AS timestamp FROM stream_lines"

STREAM_RELAY_SQL = "SELECT value FROM stream_lines"

STREAM_WORDCOUNT_CHANGELOG_SQL = """
SELECT w AS key, CAST(count(*) AS VARCHAR) AS value
FROM (SELECT unnest(regexp_extract_all(lower(decode(value)), '[a-z0-9_]+')) AS w FROM topic_records WHERE topic = 'text-input')
GROUP BY w
"""
