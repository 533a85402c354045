"""Groups rare spellings of words under the frequent word they differ from by one letter.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Near words are found through pivotal grams:

1. A word's gram prefix is its three rarest bigrams, with all that tie with the third.
2. Its pivots are the two bigrams of that prefix that do not overlap and are the rarest
   together, chosen by dynamic programming. One edit spoils one of them at most.
3. Of two near words, take the one whose prefix ends at the rarer bigram: one of its
   pivots is in the other's prefix. The text on one side of that bigram is the same in
   both, so the bigram stands at the same place counted from that side.
4. Words made of common syllables still share most bigrams and places. The key of a
   pivot therefore holds the rest of the word as well, once for every letter that the edit
   may have touched, without that letter. What meets is then verified.

A key is shared by a few spellings only, however large the vocabulary is, so the join has
no hot keys. Texts are read once; everything after works on distinct words. Keys of words
beyond ``LONGEST`` letters would be as many as their letters and as long: those words meet
by their first and last letters instead, of which one edit leaves either as they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import materialized

SHORTEST, LONGEST = 7, 100
#: How many times as frequent as a word its form must be.
RATIO = 10
#: One in so many pairs of document and word loses a letter before counting.
THINNED = 31
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame) -> DataFrame:
    """``word, n`` of the words of at least ``SHORTEST`` letters that occur twice or more.

    A word is a run of Latin letters in small letters. Where ``THINNED`` divides the CRC of
    ``<doc_id>:<word>``, the letter that the CRC points at is left out, as a slip of the pen
    would. Without an id, words stay as they are."""
    text = F.translate("text", CAPITALS, SMALL)
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(f"[a-zÀ-ÿ]{{{SHORTEST},}}+"), F.lit(0))).alias("run"))
    code = runs.select("run", F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), "run")).alias("code"))
    dropped = F.expr("concat(left(run, int(code % length(run))), substr(run, int(code % length(run)) + 2))")
    words = code.select(F.when(F.col("code") % THINNED == 0, dropped).otherwise(F.col("run")).alias("word"))
    return words.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n")).where("n >= 2")


def disjoint_pair(grams: list[tuple[int, int]]) -> tuple[int, int]:
    """Positions of the two bigrams that do not overlap and have the smallest total
    frequency. ``grams`` are ``(position, frequency)``, by position."""
    # best[k][c]: the cheapest choice of c bigrams among the first k.
    nothing = (float("inf"), ())
    best = [[(0, ()), nothing, nothing]]
    for k, (at, frequency) in enumerate(grams):
        before = k
        while before and grams[before - 1][0] > at - 2:
            before -= 1
        row = list(best[k])
        for chosen in (1, 2):
            cost, places = best[before][chosen - 1]
            row[chosen] = min(row[chosen], (cost + frequency, (*places, at)))
        best.append(row)
    return best[-1][2][1]


def with_pivots(words: DataFrame, frequencies: dict[str, int]) -> DataFrame:
    """Adds ``prefix`` and ``pivots`` (positions, from 0, of bigrams) and ``last``, the place of
    the prefix's last bigram among all bigrams, rarest first."""
    order = {gram: k for k, gram in enumerate(sorted(frequencies, key=lambda g: (frequencies[g], g)))}

    def marked(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prefixes, pivots, lasts = [], [], []
            for word in batch["word"]:
                ranks = [order[word[k : k + 2]] for k in range(len(word) - 1)]
                last = sorted(ranks)[2]
                prefix = [k for k, rank in enumerate(ranks) if rank <= last]
                prefixes.append(prefix)
                pivots.append(disjoint_pair([(k, frequencies[word[k : k + 2]]) for k in prefix]))
                lasts.append(last)
            yield batch.assign(prefix=prefixes, pivots=pivots, last=lasts)

    return words.mapInPandas(marked, "word string, n bigint, prefix array<int>, pivots array<int>, last int")


def without_letter(anchors: DataFrame) -> DataFrame:
    """``key, word, n, last`` for ``anchors`` with ``word, n, last, at`` (a bigram's place),
    ``side`` (0 if the text before it is whole, 1 if the text after it is) and the positions
    ``low`` to ``high`` (exclusive) of letters to leave out, one for each key. The whole
    word has a key too."""
    letters = F.when(F.col("high") > F.col("low"), F.sequence("low", F.col("high") - 1)).otherwise(F.array().cast("array<int>"))
    each = anchors.select("word", "n", "last", "side", "at", F.explode(F.array_append(letters, F.length("word"))).alias("i"))
    place = F.when(F.col("side") == 0, F.col("at")).otherwise(F.length("word") - F.col("at"))
    rest = F.expr("concat(left(word, i), substr(word, i + 2))")
    return each.select(F.xxhash64("side", place, rest).alias("key"), "word", "n", "last")


def both_sides(words: DataFrame, whole_before: str, whole_after: str, low: str, high: str) -> DataFrame:
    """``without_letter`` for bigrams before the edit and bigrams after it: arrays of their
    positions, the first letter edited after the former and the end of those before the latter."""
    anchors = words.select("word", "n", "last", F.explode(F.expr(
        f"concat(transform({whole_before}, at -> struct(0 AS side, at, {low} AS low, length(word) AS high)),"
        f" transform({whole_after}, at -> struct(1 AS side, at, 0 AS low, {high} AS high)))"
    )).alias("a"))
    return without_letter(anchors.select("word", "n", "last", "a.*"))


def near_words(words: DataFrame) -> DataFrame:
    """``a, a_n, b, b_n``: every two words of ``words`` (``word, n``) that are near, once."""
    usual = words.where(F.length("word") <= LONGEST + 1)
    grams = usual.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), k -> substr(word, k, 2))")).alias("gram"))
    # Two of 90 letters: 8100 rows at most.
    frequencies = {r.gram: r.n for r in grams.groupBy("gram").agg(F.count("*").alias("n")).collect()}
    marked = materialized(with_pivots(usual, frequencies), "spelling-variants")
    # An edit from the second pivot on leaves the first one whole, any other leaves the second.
    pivots = both_sides(marked, "array(pivots[0])", "array(pivots[1])", "pivots[1]", "pivots[1]")
    prefixes = both_sides(marked, "prefix", "prefix", "at + 2", "at")
    met = pivots.toDF("key", "other", "other_n", "other_last").join(prefixes, "key").where("other_last <= last")

    ends = F.explode(F.array(F.concat(F.lit("<"), F.left("word", F.lit(LONGEST // 2))), F.concat(F.lit(">"), F.right("word", F.lit(LONGEST // 2)))))
    long = words.where(F.length("word") > LONGEST).select(ends.alias("key"), "word", "n")
    met_long = long.toDF("key", "other", "other_n").join(long, "key")

    columns = ["other", "other_n", "word", "n"]
    close = met.select(*columns).union(met_long.select(*columns)).where("other <> word AND levenshtein(other, word, 1) = 1")
    first = F.col("other") < F.col("word")
    pairs = close.select(
        F.least("other", "word").alias("a"),
        F.when(first, F.col("other_n")).otherwise(F.col("n")).alias("a_n"),
        F.greatest("other", "word").alias("b"),
        F.when(first, F.col("n")).otherwise(F.col("other_n")).alias("b_n"),
    )
    return pairs.distinct()


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms`` (``word, form``), following forms to the last. Every form
    is ``RATIO`` times as frequent as its word, so paths are short."""
    paths = materialized(forms.select("word", F.col("form").alias("root")), "spelling-variants")
    while True:
        onward = paths.toDF("root", "next")
        longer = paths.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        longer = materialized(longer, "spelling-variants")
        paths = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return paths


def spelling_variants(docs: DataFrame) -> DataFrame:
    """One row per word of ``docs`` (``doc_id, text``; other columns are ignored), as
    ``letter_runs`` counts them: ``word, form, root`` and ``n, n_near, form_n``.

    ``form`` is the most frequent near word, of equals the smallest, if it occurs at least
    ``RATIO`` times as often as the word, else null. ``root`` is where forms lead to in the
    end: the word itself if it has none. Null and empty texts have no words; rows that share
    an id count as documents of their own; an empty table gives no rows."""
    words = materialized(letter_runs(docs), "spelling-variants")
    pairs = materialized(near_words(words), "spelling-variants")
    sides = pairs.union(pairs.select("b", "b_n", "a", "a_n")).toDF("word", "n", "near", "near_n")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = sides.groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-F.col("best.less")).alias("form_n"), "best.form")
    is_form = F.col("form_n") >= RATIO * F.col("n")
    formed = materialized(
        found.select("word", "n", "n_near", F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")),
        "spelling-variants",
    )
    last = roots(formed.where("form IS NOT NULL"))
    return formed.join(last, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """Every repeated word of all documents with its usual spelling."""
    return spelling_variants(spark.read.parquet(f"{tables}/documents.parquet"))
