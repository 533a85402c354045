"""Word counts, reducer-style pair sums and a keyword index.

Tokenizing is a generator (``explode``) feeding a partially aggregated
group-by: every task pre-sums its own words before the shuffle, which is the
combiner step of a classic map-reduce word count and keeps frequent words from
flooding one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalars import lenient_long
from tessera.functions.tokenizers import is_stop_word, tokens
from tessera.operators.windows import rank_in_group


def explode_tokens(df: DataFrame, col: str, mode: str, keep: list[str] | None = None, name: str = "word") -> DataFrame:
    """One row per token occurrence of ``col`` under tokenizer ``mode``."""
    return df.select(*(keep or []), F.explode(tokens(col, mode)).alias(name))


def word_count(df: DataFrame, col: str = "value", mode: str = "whitespace") -> DataFrame:
    """``word, count`` over every token of ``col``."""
    return explode_tokens(df, col, mode).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(df: DataFrame, col: str = "value", k: int = 20) -> DataFrame:
    """The ``k`` most frequent single-space tokens (empty ones dropped), ties by word."""
    counts = word_count(df, col, "single_space_nonempty")
    return counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)


def drop_stopwords(words: DataFrame, col: str = "word") -> DataFrame:
    """Drop English stop words, ignoring case; the rest keep their case. Works on
    batch and streaming DataFrames alike."""
    return words.where(~is_stop_word(col))


def drop_short_words(words: DataFrame, col: str = "word", min_len: int = 3) -> DataFrame:
    """Keep words of at least ``min_len`` characters (Unicode code points)."""
    return words.where(F.char_length(col) >= min_len)


def split_pair_lines(df: DataFrame, col: str = "value") -> DataFrame:
    """Parse ``key<TAB>count`` lines: the key is the text before the first tab;
    the rest must be an integer, optionally signed and space-padded. Lines
    without a tab or with any other rest are dropped."""
    line = F.col(col)
    tab = F.instr(line, "\t")
    rest = F.expr(f"substr(`{col}`, instr(`{col}`, '\\t') + 1)")
    return df.select(F.substring_index(line, "\t", 1).alias("word"), tab.alias("__tab"), lenient_long(rest).alias("n")).where(
        (F.col("__tab") > 0) & F.col("n").isNotNull()
    ).drop("__tab")


def sum_text_pairs(df: DataFrame, col: str = "value") -> DataFrame:
    """Reducer step of a word count: sum the valid counts per key."""
    return split_pair_lines(df, col).groupBy("word").agg(F.sum("n").alias("count"))


def term_index(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``term, <id_col>, tf``: how often each normalized term occurs in each row.
    Looking a term up is a filter (or semi-join) on ``term``.

    Terms are counted inside their row, so nothing is shuffled: in the sorted tokens, a
    term's count is its last place less the last place of the term before it."""
    places = F.transform("terms", lambda term, i: F.struct(term.alias("term"), (i + 1).alias("end")))
    following = F.slice("terms", F.lit(2), F.size("terms"))
    last = F.zip_with(places, following, lambda x, term: F.when(term.isNull() | (term != x["term"]), x))
    ends = F.concat(F.array(F.lit(0)), F.col("last.end"))
    counted = F.zip_with("last", ends, lambda x, start: F.struct(x["term"].alias("term"), (x["end"] - start).cast("bigint").alias("tf")))
    return (
        df.select(F.col(id_col), F.sort_array(tokens(text_col, "normalized")).alias("terms"))
        .select(id_col, F.filter(last, lambda x: x.isNotNull()).alias("last"))
        .select(id_col, F.inline(counted))
        .where(F.col("term").isNotNull())
        .select("term", id_col, "tf")
    )


def distinctive_terms(df: DataFrame, group: str, text_col: str, k: int = 10) -> DataFrame:
    """The ``k`` normalized terms of every ``group`` with the highest ``score``: occurrences
    there (``tf``) times the logarithm of all groups over those that have the term (``groups``).

    Terms are counted per group first. One that every group has scores 0 and is left out
    before the join, so the most frequent words never meet in one task."""
    counts = explode_tokens(df, text_col, "normalized", [group], "term").groupBy(group, "term").agg(F.count("*").alias("tf"))
    spread = counts.groupBy("term").agg(F.count("*").alias("groups"))
    rarer = spread.withColumn("_all", df.agg(F.count_distinct(group)).scalar()).where("groups < _all")
    score = F.round(F.col("tf") * F.log(F.col("_all") / F.col("groups")), 6)
    scored = counts.join(rarer, "term").select(group, "term", "tf", "groups", score.alias("score")).where("score > 0")
    ranked = rank_in_group(scored, group, [F.col("score").desc(), F.col("term").asc()])
    return ranked.where(F.col("rank") <= k).select(group, "rank", "term", "tf", "groups", "score")


def lookup_terms(index: DataFrame, terms: DataFrame, term_col: str = "term") -> DataFrame:
    """Index rows for the given terms (a left-semi join, never a scan per term)."""
    return index.join(terms.select(F.col(term_col).alias("term")), "term", "left_semi")
