"""Word-count and text jobs over ``text_lines`` and ``word_pairs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, StringType

from tessera.operators.custom import flat_map, reduce_by_key, script_map_reduce
from tessera.plans import text as plan
from tessera.session import run_folder
from tessera.sources.files import scan_csv
from tessera.sources.sinks import sink_csv, sink_text_pairs
from tessera.sources.tables import read_table

WORD_COUNT = StructType([StructField("word", StringType()), StructField("count", LongType())])


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def wordcount_whitespace(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Classic word count written as ``word<TAB>count`` text sorted by word;
    refuses to write over an existing folder. Returns the written lines parsed
    back into ``word, count``."""
    counts = plan.wordcount_whitespace(_lines(spark, root))
    target = out or run_folder(spark, "wordcount_whitespace") + "/counts"
    sink_text_pairs(counts, "word", "count", target)
    written = spark.read.text(target)
    # (?s) lets the word hold any character, line separators such as U+2028
    # included; \z anchors at the true end of the line.
    line = r"(?s)^(.*)\t([0-9]+)\z"
    return written.select(
        F.regexp_extract("value", line, 1).alias("word"),
        F.regexp_extract("value", line, 2).cast("long").alias("count"),
    )


def wordcount_unicode_space(spark: SparkSession, root: str) -> DataFrame:
    return plan.wordcount_unicode_space(_lines(spark, root))


def wordcount_single_space(spark: SparkSession, root: str) -> DataFrame:
    return plan.wordcount_single_space(_lines(spark, root))


def wordcount_normalized(spark: SparkSession, root: str) -> DataFrame:
    return plan.wordcount_normalized(_lines(spark, root))


def top_words(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The twenty most frequent words, written as header-less CSV (replacing
    earlier output at ``out``) and returned as written."""
    result = plan.top_words(_lines(spark, root))
    target = out or run_folder(spark, "top_words") + "/top_words"
    sink_csv(result.coalesce(1), target, header=False)
    return scan_csv(spark, target, schema=WORD_COUNT, header=False)


def sum_text_pairs(spark: SparkSession, root: str) -> DataFrame:
    return plan.sum_text_pairs(read_table(spark, root, "word_pairs"))


def term_index(spark: SparkSession, root: str) -> DataFrame:
    return plan.term_index(_lines(spark, root))


def file_keywords(spark: SparkSession, root: str) -> DataFrame:
    return plan.file_keywords(_lines(spark, root))


def _split_words(row: dict):
    for word in row["value"].split():
        yield (word, 1)


def _add(a: int, b: int) -> int:
    return a + b


def custom_map_reduce(spark: SparkSession, root: str) -> DataFrame:
    """A word count written as caller-supplied Python map and reduce functions:
    the mapper splits each line on whitespace and emits ``(word, 1)``; the
    reducer adds. The reducer also runs as a combiner inside every task."""
    pairs = flat_map(_lines(spark, root).select("value"), _split_words, "word string, one long")
    return reduce_by_key(pairs, "word", "one", _add, WORD_COUNT)


# Mapper and reducer programs of the scripted word count, run as commands on
# the executors. The mapper emits "word<TAB>1" for every whitespace-separated
# token (Python's str.split rule); the reducer receives the mapper output
# grouped and sorted by word and emits one "word<TAB>total" line per word.
WORD_MAPPER = """{python} -c "
import sys
out = sys.stdout.buffer
for raw in sys.stdin.buffer:
    for word in raw.rstrip(b'\\n').decode('utf-8').split():
        out.write((word + '\\t1\\n').encode('utf-8'))
"
"""

SUM_REDUCER = """{python} -c "
import sys
out = sys.stdout.buffer
current, total = None, 0
for raw in sys.stdin.buffer:
    key, _, value = raw.rstrip(b'\\n').decode('utf-8').partition('\\t')
    if key != current:
        if current is not None:
            out.write((current + '\\t' + str(total) + '\\n').encode('utf-8'))
        current, total = key, 0
    total += int(value)
if current is not None:
    out.write((current + '\\t' + str(total) + '\\n').encode('utf-8'))
"
"""


def script_word_count(spark: SparkSession, root: str, python: str = "python3") -> DataFrame:
    """Word count run as a streaming map-reduce job: the lines go through a
    mapper command, the mapper output is clustered by word, and a reducer
    command sums each word's counts. ``python`` names the interpreter on the
    executors."""
    pairs = script_map_reduce(
        _lines(spark, root), "value", WORD_MAPPER.format(python=python), SUM_REDUCER.format(python=python)
    )
    return pairs.select(F.col("key").alias("word"), F.col("value").cast("long").alias("count"))
