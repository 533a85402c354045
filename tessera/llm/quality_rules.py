"""Quality rules: a table of thresholds compiled into one projection.

``RULES`` names a measure and the range it must lie in; a measure is a column
expression over counts that one pass over each text yields. Everything runs as
built-in expressions in one stage without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.mixing import SPACE

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in that is was for with as it on be by at this are or from "
    "der die und das den von zu mit sich des auf ist im dem nicht ein eine als auch "
    "le la les et de du des un une que dans pour est par sur au il pas plus "
    "el los las y en por con una su para lo como del se no es"
).split()
LONGEST_STOP_WORD = max(len(w.encode()) for w in STOP_WORDS)

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

#: measure: (expression over the counts, least, most); None is no bound.
RULES: dict[str, tuple[str, float | None, float | None]] = {
    "words": ("n_words", 50, None),
    "mean_word_length": ("try_divide(word_chars, n_words)", 2, 15),
    "symbols_per_char": ("try_divide(n_symbols, word_chars)", None, 0.04),
    "marks_per_word": ("try_divide(n_marks, n_words)", None, 0.5),
    "stop_word_share": ("try_divide(n_stop_words, n_words)", 0.02, None),
    "duplicate_line_share": ("try_divide(n_dup_lines, n_lines)", None, 0.5),
    "repeated_word_share": ("try_divide(n_repeat_words, n_words)", None, 0.5),
}


def passes(rules: dict[str, tuple[str, float | None, float | None]]) -> Column:
    """True where every rule's measure lies in its range; a measure without a value does not."""
    tests = []
    for measure, least, most in rules.values():
        if least is not None:
            tests.append(F.expr(measure) >= least)
        if most is not None:
            tests.append(F.expr(measure) <= most)
    return F.coalesce(reduce(Column.__and__, tests, F.lit(True)), F.lit(False))


def text_counts(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id``, the counts that rules are written in, and ``more`` columns over ``docs``. Words are runs of characters
    other than ASCII white space; a null text has none and counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        "doc_id",
        text.alias("t"),
        F.array_remove(F.split(text, SPACE), "").alias("w"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.struct(*more, F.lit(0).alias("none")).alias("more"),
    )
    # Neighbours are brought together by shifted copies: a lambda that looked up a whole array would be run per word.
    def shifted(array: str, n: int) -> Column:
        return F.slice(array, n + 1, F.greatest(F.size(array), F.lit(0)))

    hashed = split.withColumn("h", F.transform("w", lambda word: F.xxhash64(word)))
    pairs = F.zip_with("h", shifted("h", 1), lambda a, b: F.xxhash64(a, b))
    triples = F.zip_with(pairs, shifted("h", 2), lambda ab, c: F.xxhash64(ab, c))
    tripled = hashed.withColumn("triples", F.slice(triples, 1, F.greatest(F.size("h") - 2, F.lit(0))))
    # Most texts repeat no window; only the others are sorted.
    numbered = F.transform("triples", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    repeats = F.size(F.array_distinct("triples")) < F.size("triples")
    none = F.array().cast("array<struct<h:bigint,i:int>>")
    windows = tripled.withColumn("windows", F.when(repeats, F.sort_array(numbered)).otherwise(none))
    # Sorted, equal windows are neighbours.
    nexts = F.zip_with(
        "windows", shifted("windows", 1), lambda x, y: F.struct(x["i"].alias("i"), x["h"].alias("h"), y["h"].alias("n"))
    )
    before = F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), "windows")
    places = F.zip_with(nexts, before, lambda x, y: F.when((x["h"] == x["n"]) | (x["h"] == y["h"]), x["i"]))
    repeated = windows.withColumn("repeated", F.sort_array(F.filter(places, lambda i: i.isNotNull())))
    # A repeated window adds the words up to the next one, three at most.
    steps = F.zip_with("repeated", shifted("repeated", 1), lambda i, j: F.coalesce(F.least(j - i, F.lit(3)), F.lit(3)))
    covered = F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, n: total + n)

    def found(pattern: str) -> Column:
        return (F.length("t") - F.length(F.regexp_replace("t", pattern, ""))).cast("bigint")

    return repeated.select(
        "doc_id",
        F.size("w").cast("bigint").alias("n_words"),
        F.length(F.concat_ws("", "w")).cast("bigint").alias("word_chars"),
        found(r"[#*$%&|<>]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        found(r"[!?=_~^{}\[\]\\]+").alias("n_marks"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size(F.filter("w", lambda word: (F.octet_length(word) <= LONGEST_STOP_WORD) & F.lower(word).isin(STOP_WORDS))).cast("bigint").alias("n_stop_words"),
        "more.*",
    ).drop("none")


def judge(docs: DataFrame, rules: dict[str, tuple[str, float | None, float | None]] | None = None) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``; other columns are ignored) with its
    counts, ``base_failed`` (fewer than 50 words, or over half of them in repeated
    three-word windows) and ``kept``: whether it passes the base rules and ``rules``.
    Null and empty texts fail; an empty table gives no rows."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counts = text_counts(docs).withColumn("base_failed", failed)
    return counts.withColumn("kept", ~F.col("base_failed") & passes(RULES if rules is None else rules))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
