"""Stream-safe transforms: tokens, per-batch and windowed word counts, running
counts, word-length and amount statistics, session counts, delivery metrics,
and decoding of message-log records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalars import exact_avg, exact_sum
from tessera.functions.tokenizers import is_stop_word, tokens


def interval_start(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long interval, aligned to the Unix epoch, holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    size = F.lit(seconds * 1_000_000)
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def words(lines: DataFrame, col: str = "value", mode: str = "single_space", keep: list[str] | None = None) -> DataFrame:
    """One row per token of ``col`` (``word``), carrying the ``keep`` columns."""
    return lines.select(*(keep or []), F.explode(tokens(col, mode)).alias("word"))


def upper_tokens(lines: DataFrame) -> DataFrame:
    """Non-empty single-space tokens, upper-cased, with their line's arrival time."""
    return words(lines, mode="single_space_nonempty", keep=["arrived_at"]).select(
        "arrived_at", F.upper("word").alias("word")
    )


def batch_word_counts(lines: DataFrame, arrival: str = "arrived_at", seconds: int = 5) -> DataFrame:
    """Word counts per arrival interval (the micro-batch), single-space tokens
    with empty ones counted as ''. Use inside ``foreachBatch``."""
    tok = words(lines, keep=[interval_start(arrival, seconds).alias("batch_start")])
    return tok.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count"))


def batch_length_moments(lines: DataFrame, arrival: str = "arrived_at", seconds: int = 5) -> DataFrame:
    """Per arrival interval: token count, sum and sum of squares of token
    lengths (code points, empty tokens as 0), and the extreme lengths. The
    moments are exact integers, so partial results from different tasks or
    batches merge exactly."""
    tok = words(lines, keep=[interval_start(arrival, seconds).alias("batch_start")])
    length = F.char_length("word").cast("long")
    return tok.groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(length).alias("s1"),
        F.sum(length * length).alias("s2"),
        F.max(length).cast("int").alias("max_len"),
        F.min(length).cast("int").alias("min_len"),
    )


def length_stats_from_moments(moments: DataFrame) -> DataFrame:
    """Merge partial moments per ``batch_start`` into ``n, mean, stdev, max_len,
    min_len`` (population standard deviation)."""
    merged = moments.groupBy("batch_start").agg(
        F.sum("n").alias("n"),
        F.sum("s1").cast("decimal(38,0)").alias("s1"),
        F.sum("s2").cast("decimal(38,0)").alias("s2"),
        F.max("max_len").alias("max_len"),
        F.min("min_len").alias("min_len"),
    )
    n = F.col("n").cast("decimal(38,0)")
    var = ((n * F.col("s2") - F.col("s1") * F.col("s1")).cast("double")) / (F.col("n").cast("double") * F.col("n").cast("double"))
    return merged.select(
        "batch_start",
        "n",
        (F.col("s1").cast("double") / F.col("n")).alias("mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("stdev"),
        "max_len",
        "min_len",
    )


def running_word_counts(word_rows: DataFrame) -> DataFrame:
    """Cumulative count per word (stateful in a stream)."""
    return word_rows.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def without_stop_words(word_rows: DataFrame) -> DataFrame:
    return word_rows.where(~is_stop_word("word"))


def long_words(word_rows: DataFrame, min_len: int = 3) -> DataFrame:
    return word_rows.where(F.char_length("word") >= min_len)


def windowed_counts(
    df: DataFrame,
    ts: str,
    keys: list[str],
    size: str,
    slide: str | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Rows per event-time window and key: tumbling windows of ``size``, or
    sliding ones every ``slide``, aligned to the epoch. Rows with NULL time fall
    in no window. With a ``watermark`` the state of windows the watermark has
    passed is dropped (append mode writes each such window once), and rows
    older than the watermark may be ignored; rows within it always count.
    Without a watermark every late row counts and state is never dropped."""
    src = df.withWatermark(ts, watermark) if watermark else df
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (
        src.where(F.col(ts).isNotNull())
        .groupBy(win.alias("w"), *keys)
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "count")
    )


def windowed_word_counts(
    lines: DataFrame,
    size: str,
    slide: str | None = None,
    ts: str = "event_time",
    keep_empty: bool = True,
    watermark: str | None = None,
) -> DataFrame:
    """Word counts per event-time window (single-space tokens; empty tokens
    counted as '' unless ``keep_empty`` is false)."""
    src = lines.withWatermark(ts, watermark) if watermark else lines
    mode = "single_space" if keep_empty else "single_space_nonempty"
    tok = words(src.where(F.col(ts).isNotNull()), mode=mode, keep=[ts])
    return windowed_counts(tok, ts, ["word"], size, slide)


def window_value_stats(df: DataFrame, ts: str, value: str, size: str = "1 second", watermark: str | None = None) -> DataFrame:
    """Per event-time window: rows, and total, average, maximum and minimum of
    the non-NULL ``value``s."""
    src = df.withWatermark(ts, watermark) if watermark else df
    return src.groupBy(F.window(ts, size).alias("w")).agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum(value).alias("total"),
        exact_avg(value).alias("avg"),
        F.max(value).alias(f"max_{value}"),
        F.min(value).alias(f"min_{value}"),
    ).select(F.col("w.start").alias("window_start"), "n", "total", "avg", f"max_{value}", f"min_{value}")


def amount_stats_per_window(t: DataFrame, size: str = "1 second", ts: str = "ts", watermark: str | None = None) -> DataFrame:
    return window_value_stats(t, ts, "amount", size, watermark)


def word_sessions(lines: DataFrame, gap: str = "1 hour", ts: str = "event_time", watermark: str | None = None) -> DataFrame:
    """Per word, runs of occurrences with no gap longer than ``gap``: the run's
    first and last event time and its count. A word reappearing after the gap
    starts counting from 0 again."""
    src = lines.withWatermark(ts, watermark) if watermark else lines
    tok = words(src.where(F.col(ts).isNotNull()), mode="single_space_nonempty", keep=[ts])
    return tok.groupBy(F.session_window(ts, gap).alias("s"), "word").agg(
        F.min(ts).alias("session_start"), F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("count")
    ).select("word", "session_start", "session_end", "count")


def delivery_metrics(records: DataFrame, size: str = "1 minute", watermark: str | None = None) -> DataFrame:
    """Records per window of producer time, and the producer-to-consumer delay
    in milliseconds (average and maximum), from exact microsecond sums."""
    src = records.withWatermark("timestamp", watermark) if watermark else records
    delay_us = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("timestamp"))
    return src.groupBy(F.window("timestamp", size).alias("w")).agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum(delay_us).cast("double") / F.count(F.lit(1)) / F.lit(1000.0)).alias("avg_delay_ms"),
        (F.max(delay_us) / F.lit(1000.0)).alias("max_delay_ms"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n", "avg_delay_ms", "max_delay_ms")


def decode_records(records: DataFrame) -> DataFrame:
    """Message-log records with key and value decoded from UTF-8."""
    return records.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    )


def consume(records: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Decoded records, optionally only those matching ``predicate`` (which may
    refer to the decoded ``key`` and ``value``)."""
    decoded = decode_records(records)
    return decoded if predicate is None else decoded.where(predicate)


def _typed_field(doc: Column, field: str, kind: str, cast: str) -> Column:
    """Field ``field`` of a JSON object as ``cast``, only when its JSON type is ``kind``."""
    part = F.variant_get(doc, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(part) == F.lit(kind), F.try_variant_get(doc, f"$.{field}", cast))


def audit_documents(records: DataFrame) -> DataFrame:
    """Audit records as documents: ``user`` and ``action`` strings and ``ms``
    integer from the JSON object in the value; a field is NULL when absent, of
    another JSON type, or when the value is not a JSON object."""
    doc = F.try_parse_json(F.col("value").cast("string"))
    obj = F.when(F.schema_of_variant(doc).startswith("OBJECT"), doc)
    return records.select(
        "topic", "partition", "offset", "timestamp",
        _typed_field(obj, "user", "STRING", "string").alias("user"),
        _typed_field(obj, "action", "STRING", "string").alias("action"),
        _typed_field(obj, "ms", "BIGINT", "int").alias("ms"),
    )


def changelog_records(counts: DataFrame) -> DataFrame:
    """Cumulative counts as message-log records: the word as key, the count as
    decimal text as value."""
    return counts.select(F.col("word").alias("key"), F.col("count").cast("string").alias("value"))


def normalized_topic_words(records: DataFrame) -> DataFrame:
    text = F.col("value").cast("string")
    return records.select(F.explode(tokens(text, "normalized")).alias("word"))
