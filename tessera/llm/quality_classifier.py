"""Document quality by co-training two classifiers on separate views.

The content view sees the text (symbols, function words, repeats, lines, word lengths); the
page view sees only what is known about it: language, source and length. Both start from
labelled documents. In each round every classifier rates all unlabelled documents, and
the other one learns from those that it is surest of. The log-odds of both are then weighed
against each other on labelled documents kept apart.

Rates, confidence limits and scores come from all documents. Only the fit of the weights
runs on bounded samples of labelled and of newly labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.quality_rules import text_counts
from tessera.llm.storage import broadcast_if_small, materialized

#: Documents that a fit uses at most (in expectation): with a label, and with one from the other view.
LABELLED, PSEUDO = 10_000, 5_000
ROUNDS = 3
#: Share of the unlabelled documents that a classifier labels in the first round; later ones add as much.
SHARE = 0.05
#: Labelled documents that a language's or source's rate counts for, besides its own.
PRIOR = 10

CONTENT = {
    "symbols": "sqrt(n_symbols / greatest(word_chars, 1))",
    "marks": "sqrt(n_marks / greatest(n_words, 1))",
    "stop_words": "n_stop_words / greatest(n_words, 1)",
    "repeated": "n_repeat_words / greatest(n_words, 1)",
    "words": "ln(1 + n_words)",
    "lines": "ln(1 + n_lines)",
    "line_length": "ln(1 + n_words / greatest(n_lines, 1))",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
}
KNOWN_ABOUT = ("lang", "source")
PAGE = ["lang_rate", "source_rate", "length"]


@dataclass
class Logistic:
    """A regularised logistic regression on standardised features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> Logistic:
        centre, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-6)
        design = np.column_stack([np.ones(len(x)), (x - centre) / scale])
        weights, ridge = np.zeros(design.shape[1]), np.diag([1e-6, *[penalty] * x.shape[1]])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
            curvature = (design * (p * (1 - p))[:, None]).T @ design + ridge
            step = np.linalg.solve(curvature, design.T @ (y - p) - ridge @ weights)
            weights += step
            if np.abs(step).max() < 1e-6:
                break
        return cls(centre, scale, weights)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.weights[0] + ((x - self.centre) / self.scale) @ self.weights[1:]

    def column(self, features: list[Column]) -> Column:
        """``log_odds`` as a column expression."""
        terms = [
            (f - float(c)) / float(s) * float(w)
            for f, c, s, w in zip(features, self.centre, self.scale, self.weights[1:], strict=True)
        ]
        return sum(terms, F.lit(float(self.weights[0])))


def features(docs: DataFrame) -> DataFrame:
    """``doc_id``, the content view's features, ``lang``, ``source`` and ``length``; null texts count as
    empty. Columns that ``docs`` lacks are null."""
    capitals = F.length(F.regexp_replace(F.coalesce("text", F.lit("")), r"[^\p{Lu}]+", "")).alias("n_capitals")
    about = [(F.col(c) if c in docs.columns else F.lit(None)).cast("string").alias(f"_{c}") for c in KNOWN_ABOUT]
    counts = text_counts(docs, capitals, F.length(F.coalesce("text", F.lit(""))).alias("n_text"), *about)
    named = [F.col(f"_{c}").alias(c) for c in KNOWN_ABOUT]
    return counts.select("doc_id", *(F.expr(e).cast("double").alias(n) for n, e in CONTENT.items()), F.log1p("n_text").alias("length"), *named)


def with_rates(scored: DataFrame, overall: float) -> DataFrame:
    """Adds, for language and source, the share of good ones among its labelled documents,
    drawn towards the ``overall`` share where there are few."""
    for name in KNOWN_ABOUT:
        labelled = scored.where(F.col("quality").isNotNull()).groupBy(name)
        rates = labelled.agg(((F.sum("quality") + PRIOR * overall) / (F.count("*") + PRIOR)).alias(f"{name}_rate"))
        rates = materialized(rates.where(F.col(name).isNotNull()), "quality-classifier")
        scored = scored.join(broadcast_if_small(rates), name, "left").na.fill(overall, [f"{name}_rate"])
    return scored


def sample(df: DataFrame, rows: int, seed: int) -> pd.DataFrame:
    """About ``rows`` of ``df`` at most, chosen by a hash of their ids."""
    share = min(1.0, rows / max(1, df.count()))
    chosen = df.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000))
    return chosen.orderBy("doc_id").toPandas()


def held_apart(quality: np.ndarray) -> np.ndarray:
    """Marks every fifth document of each class, or all where a class has fewer than five."""
    kept = np.zeros(len(quality), bool)
    for label in (0, 1):
        kept[np.flatnonzero(quality == label)[::5]] = True
    return kept if min(np.bincount(quality.astype(int), minlength=2)) >= 5 else np.ones(len(quality), bool)


def co_train(table: DataFrame, labelled: pd.DataFrame, rounds: int = ROUNDS) -> Column:
    """Log-odds of good quality as a column of ``table``. ``labelled``, a sample of its
    rows with a ``quality``, has both classes."""
    held = held_apart(labelled["quality"].to_numpy())
    train = labelled if held.all() else labelled[~held]
    views = [list(CONTENT), PAGE]
    models = [Logistic.fit(train[v].to_numpy(), train["quality"].to_numpy(float)) for v in views]
    unlabelled = table.where("quality IS NULL")
    good = float(train["quality"].mean())
    for k in range(1, rounds + 1):
        rated = unlabelled.select("*", *(m.column([F.col(f) for f in v]).alias(f"odds_{i}") for i, (m, v) in enumerate(zip(models, views, strict=True))))
        # In the proportion of the labels, so that neither class crowds out the other.
        ends = [k * SHARE * (1 - good), 1 - k * SHARE * good]
        limits = rated.agg(*(F.percentile_approx(f"odds_{i}", ends, 1000) for i in range(2))).first()
        if limits[0] is None:
            break
        for teacher, pupil in ((0, 1), (1, 0)):
            odds = F.col(f"odds_{teacher}")
            # Only documents that the teacher itself puts on that side.
            label = F.when((odds <= limits[teacher][0]) & (odds < 0), 0.0).when((odds >= limits[teacher][1]) & (odds > 0), 1.0)
            taught = sample(rated.select("doc_id", *views[pupil], label.alias("label")).where("label IS NOT NULL"), PSEUDO, k)
            x = np.vstack([train[views[pupil]].to_numpy(), taught[views[pupil]].to_numpy().reshape(-1, len(views[pupil]))])
            models[pupil] = Logistic.fit(x, np.concatenate([train["quality"].to_numpy(float), taught["label"].to_numpy(float)]))
    odds = np.column_stack([m.log_odds(labelled.loc[held, v].to_numpy()) for m, v in zip(models, views, strict=True)])
    weighed = Logistic.fit(odds, labelled.loc[held, "quality"].to_numpy(float))
    return weighed.column([m.column([F.col(f) for f in v]) for m, v in zip(models, views, strict=True)])


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``, and ``lang, source`` if there; other columns
    are ignored): ``doc_id, score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on).

    ``labels`` has ``doc_id, quality``; rows with a null are ignored, and of rows that share an
    id one counts. Where labelled documents of one class are missing, every document gets the
    share of good ones among the labelled, drawn towards one half. An empty table gives no rows."""
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    scored = materialized(features(docs).join(known, "doc_id", "left"), "quality-classifier")
    good, rows = scored.agg(F.coalesce(F.sum("quality"), F.lit(0)), F.count("quality")).first()
    odds = None
    if 0 < good < rows:
        table = materialized(with_rates(scored, good / rows), "quality-classifier")
        labelled = sample(table.where("quality IS NOT NULL"), LABELLED, 0)
        if labelled["quality"].nunique() == 2:
            scored, odds = table, co_train(table, labelled)
    score = F.lit((good + 1) / (rows + 2)) if odds is None else 1 / (1 + F.exp(-odds))
    return scored.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from ``labels``."""
    return score_quality(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
