import os

import pytest

from tessera.sources.sinks import JSON_TIMESTAMP_FORMAT
from tessera.streaming import jobs, sinks
from tests.oracle import assert_same

CASES = {
    "stream_csv_ingest": jobs.STREAM_LINES_SQL,
    "stream_upper_tokens": jobs.STREAM_UPPER_TOKENS_SQL,
    "stream_batch_wordcount": jobs.STREAM_BATCH_WORDCOUNT_SQL,
    "stream_batches_to_folders": jobs.STREAM_BATCH_WORDCOUNT_SQL,
    "stream_word_length_stats": jobs.STREAM_WORD_LENGTH_STATS_SQL,
    "stream_running_wordcount": jobs.STREAM_RUNNING_WORDCOUNT_SQL,
    "stream_stopword_filtered_counts": jobs.STREAM_STOPWORD_FILTERED_COUNTS_SQL,
    "stream_long_word_counts": jobs.STREAM_LONG_WORD_COUNTS_SQL,
    "stream_tumbling_count": jobs.STREAM_TUMBLING_COUNT_SQL,
    "stream_sliding_count": jobs.STREAM_SLIDING_COUNT_SQL,
    "stream_sliding_count_long": jobs.STREAM_SLIDING_COUNT_LONG_SQL,
    "stream_amount_stats_per_second": jobs.STREAM_AMOUNT_STATS_PER_SECOND_SQL,
    "stream_delivery_metrics": jobs.STREAM_DELIVERY_METRICS_SQL,
    "stream_word_counts_with_timeout": jobs.STREAM_WORD_COUNTS_WITH_TIMEOUT_SQL,
    "stream_records_to_collection": jobs.STREAM_RECORDS_TO_COLLECTION_SQL,
    "stream_fan_out": jobs.STREAM_LINES_SQL,
    "topic_consume_filtered": jobs.TOPIC_CONSUME_FILTERED_SQL,
    "publish_lines_to_topic": jobs.PUBLISH_LINES_TO_TOPIC_SQL,
    "stream_relay": jobs.STREAM_RELAY_SQL,
    "stream_wordcount_changelog": jobs.STREAM_WORDCOUNT_CHANGELOG_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["root_small", "root_odd"])
def test_stream_final_result_equals_sql(spark, request, name, scale):
    root = request.getfixturevalue(scale)
    assert_same(getattr(jobs, name)(spark, root), root, CASES[name])


def test_console_prints_every_row_from_compressed_lines(spark, capsys, monkeypatch):
    batch = spark.range(3000).selectExpr("id", "concat('line\n é ', id % 7) AS value")
    expected = [f'{{"id":{i},"value":"line\\n é {i % 7}"}}' for i in range(3000)]
    received, iterate = [], type(batch).toLocalIterator

    def counted(df, *args):
        for row in iterate(df, *args):
            received.append(len(row[0]))
            yield row

    monkeypatch.setattr(type(batch), "toLocalIterator", counted)
    sinks.console_sink()(batch, 5)
    printed = capsys.readouterr().out
    assert printed.splitlines()[3:] == expected and "Batch: 5" in printed
    assert sum(received) < len(printed) / 3


def test_waiting_csv_files_are_ingested_together(spark, scratch_dir):
    lines = spark.range(60).selectExpr("timestamp_seconds(id) AS arrived_at", "timestamp_seconds(id) AS event_time", "string(id) AS value")
    lines.repartition(6).write.option("header", True).option("timestampFormat", JSON_TIMESTAMP_FORMAT).csv(f"{scratch_dir}/in")
    for _ in range(2):
        rows = jobs.ingest_csv_lines(spark, f"{scratch_dir}/in", scratch_dir)
        assert sorted(rows.collect()) == lines.collect()
    assert len([f for f in os.listdir(f"{scratch_dir}/checkpoint/commits") if f.isdigit()]) == 1
