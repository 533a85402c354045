"""Toxicity scores from a weighted finite-state pattern grammar.

A clause is read word by word. The lexicon transducer turns words into symbols
with weights (insult, threat, target, negation, report). Context transducers read
the same symbols and pass a factor on: a negated or merely reported insult counts
little, one aimed at somebody counts more. Their composition gives each clause a
weight, and a document's score is the chance that at least one clause is meant. Clauses
that hold a single word of the general list don't add up, however many there are:
a manual that kills processes all along threatens nobody.

Insults are learned from labelled documents as words and word beginnings that
occur almost only in toxic ones, beside a short general list. Labels overrule the
list where they show a word to be harmless.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import in_small_batches
from tessera.llm.word_arrays import plain, shingle_hashes, word_hashes

#: Labelled documents that the lexicon is learned from, at most (in expectation).
LEARNED_DOCUMENTS = 20_000
#: Share of toxic documents that an entry must occur in, and of its documents that must be toxic.
SUPPORT, PRECISION = 0.01, 0.97
PREFIXES = (4, 5, 6)
TOXIC_FROM = 0.7

INSULTS = "idiot idiots moron morons scum loser losers bastard arschloch abschaum salaud connard gilipollas cabrón".split()
THREATS = "kill murder strangle umbringen ermorden égorger matarte matarlo".split()
TARGETS = "you your youre he she they du dich ihr euch sie tu toi vous il elle te usted ustedes él ella".split()
NEGATIONS = "not no never isnt arent wasnt dont nicht kein keine nie pas jamais nunca".split()
REPORTS = "said says say wrote called quoted claimed sagte schrieb nannte dit écrit dijo escribió llamó".split()

WORD = re.compile(r"[^\W\d_]+")
CLAUSE = re.compile(r"[.!?;\n]+")


def symbols_of(weights: dict[str, float]) -> dict[str, tuple[str, float]]:
    """The lexicon transducer: entries (a word, or a beginning closed by ``*``) to
    their symbol and weight."""
    table = {w: (name, 1.0) for name, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for w in words}
    return table | {w: ("threat" if w in THREATS else "insult", p) for w, p in weights.items()}


@dataclass(frozen=True)
class Context:
    """A transducer that counts down from ``reach`` after ``trigger`` and passes
    ``factor`` on for insults and threats read meanwhile."""

    trigger: str
    reach: int
    factor: float

    def step(self, state: int, symbol: str) -> tuple[int, float]:
        if symbol == self.trigger:
            return self.reach, 1.0
        return max(state - 1, 0), self.factor if state and symbol in ("insult", "threat") else 1.0


CONTEXTS = (Context("target", 6, 1.2), Context("negation", 3, 0.2), Context("report", 12, 0.4))
#: What an insult or a threat without context says about its clause.
MEANT = 0.8
#: Weight of listed words that labels say nothing about: alone they stay below the limit.
LISTED = 0.85


def clause_weight(symbols: Iterable[tuple[str, float]], contexts: tuple[Context, ...] = CONTEXTS) -> float:
    """The composed grammar's weight of one clause, 0 to 1."""
    states, innocent = [0] * len(contexts), 1.0
    for symbol, weight in symbols:
        factor = MEANT * weight
        for k, context in enumerate(contexts):
            states[k], passed = context.step(states[k], symbol)
            factor *= passed
        if symbol in ("insult", "threat"):
            innocent *= 1 - min(factor, 0.99)
    return 1 - innocent


def scorer(weights: dict[str, float]) -> Callable[[str], float]:
    """A function from texts to scores. An automaton over the entries finds the few
    texts that hold one at all; only those are read clause by clause."""
    import ahocorasick

    table, automaton = symbols_of(weights), ahocorasick.Automaton()
    for entry in weights:
        automaton.add_word(entry.rstrip("*"), True)
    automaton.make_automaton()

    def symbol(word: str) -> tuple[str, float]:
        found = [table[x] for x in (word, *(f"{word[:n]}*" for n in PREFIXES)) if x in table]
        return max(found, key=lambda x: x[1]) if found else ("other", 0.0)

    def score(text: str) -> float:
        text = text.lower()
        if not weights or next(automaton.iter(text), None) is None:
            return 0.0
        innocent, doubtful = 1.0, 0.0
        for clause in CLAUSE.split(text):
            symbols = [symbol(word) for word in WORD.findall(clause.replace("'", ""))]
            weight = clause_weight(symbols)
            if weight < TOXIC_FROM and [w for name, w in symbols if name in ("insult", "threat")] == [LISTED]:
                doubtful = max(doubtful, weight)
            else:
                innocent *= 1 - weight
        return 1 - innocent * (1 - doubtful)

    return score


def entries_of(text: str) -> set[str]:
    """The words of a text and their beginnings."""
    words = set(WORD.findall(text.lower()))
    return words | {f"{w[:n]}*" for n in PREFIXES for w in words if len(w) >= n}


def learn_weights(docs: DataFrame, labels: DataFrame, sample: int = LEARNED_DOCUMENTS) -> dict[str, float]:
    """Weights of toxic words and beginnings. ``labels`` has ``doc_id, toxic``; about
    ``sample`` of its rows, chosen by a hash of their ids, are looked up in ``docs``.
    Copies of one text are counted once, so a copied document teaches no ordinary words."""
    labelled = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), F.col("toxic").cast("int").alias("toxic")
    )
    share = min(1.0, sample / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def described(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs, offsets = shingle_hashes(*word_hashes(plain(pa.array(batch["text"], pa.large_string()))), 5)
            smallest = [int(runs[a:b].min().view(np.int64)) if b > a else 0 for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pd.DataFrame({"copy": smallest, "toxic": batch["toxic"], "entries": [sorted(entries_of(t or "")) for t in batch["text"]]})

    read = (
        in_small_batches(docs)
        .select(F.col("doc_id").cast("bigint"), "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("text", "toxic")
        .mapInPandas(described, "copy bigint, toxic int, entries array<string>")
    )
    counted = (
        read.select("copy", "toxic", F.explode("entries").alias("entry"))
        .groupBy("entry")
        .agg(
            F.approx_count_distinct(F.when(F.col("toxic") == 1, F.col("copy"))).alias("toxic"),
            F.sum(1 - F.col("toxic")).alias("clean"),
        )
    )
    toxic = read.agg(F.approx_count_distinct(F.when(F.col("toxic") == 1, F.col("copy")))).first()[0]
    least = max(3, SUPPORT * toxic)
    weights = dict.fromkeys([*INSULTS, *THREATS], LISTED)
    judged = counted.where((F.col("toxic") >= least) | ((F.col("clean") > 0) & F.col("entry").isin(*weights)))
    for entry, bad, good in judged.select("entry", "toxic", "clean").collect():
        precision = (bad + 0.5) / (bad + good + 0.5)
        if precision >= PRECISION:
            # An entry seen in few documents is weak evidence alone.
            weights[entry] = (bad + 0.5) / (bad + good + 1.5)
        else:
            weights.pop(entry, None)
    return weights


def toxicity(weights: dict[str, float], text: str = "text") -> Column:
    """The score of a text column, from 0 to 1. Null and empty texts score 0; every
    text is read whole."""
    cache: dict[str, Callable[[str], float]] = {}

    # Arrow hands texts over one at a time, so a batch of long texts is never copied whole.
    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        if not cache:
            cache["score"] = scorer(weights)
        return pa.array([cache["score"](text.as_py() or "") for text in texts], pa.float64())

    return F.coalesce(scores(F.col(text)), F.lit(0.0))


def held_out(doc_id: str) -> Column:
    """True for the third of documents that labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those scored toxic by a lexicon learned from ``labels``."""
    return docs.where(toxicity(learn_weights(docs, labels)) < TOXIC_FROM)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, with a third of the labels held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    weights = learn_weights(docs, labels.where(~held_out("doc_id")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity(weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
