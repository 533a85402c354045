"""Match outcome prediction from past results.

Features are point-in-time: for a match on day d, each side's record counts
only matches strictly before d. Records are first aggregated to one row per
(team, day) and accumulated over days, so no window ever runs over a team's
raw matches and a team with a large share of all matches is not one task.
A multinomial logistic regression (Spark ML, trained in parallel) learns the
three outcomes from the two sides' records, trained on matches before
``holdout_from_year`` and evaluated on the rest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.plans.matches import team_rows
from tessera.session import checkpoint_root

OUTCOMES = ["home_win", "draw", "away_win"]
FORM = ["played", "wins", "draws", "losses", "goals_for", "goals_against"]


def team_form(m: DataFrame) -> DataFrame:
    """``team, date`` and the team's totals over all matches before that date."""
    rows = team_rows(m)
    both = F.col("scored").isNotNull() & F.col("conceded").isNotNull()
    daily = rows.groupBy("team", "date").agg(
        F.count_if(both).alias("played"),
        F.count_if(F.col("scored") > F.col("conceded")).alias("wins"),
        F.count_if(F.col("scored") == F.col("conceded")).alias("draws"),
        F.count_if(F.col("scored") < F.col("conceded")).alias("losses"),
        F.coalesce(F.sum(F.when(both, F.col("scored"))), F.lit(0)).alias("goals_for"),
        F.coalesce(F.sum(F.when(both, F.col("conceded"))), F.lit(0)).alias("goals_against"),
    )
    before = Window.partitionBy("team").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select("team", "date", *[F.coalesce(F.sum(c).over(before), F.lit(0)).cast("long").alias(c) for c in FORM])


def _rates(prefix: str) -> list:
    played = F.greatest(F.col(f"{prefix}played"), F.lit(1)).cast("double")
    return [
        F.log1p(F.col(f"{prefix}played").cast("double")).alias(f"{prefix}log_played"),
        (F.col(f"{prefix}wins") / played).alias(f"{prefix}win_rate"),
        (F.col(f"{prefix}draws") / played).alias(f"{prefix}draw_rate"),
        (F.col(f"{prefix}goals_for") / played).alias(f"{prefix}gf_rate"),
        (F.col(f"{prefix}goals_against") / played).alias(f"{prefix}ga_rate"),
    ]


FEATURES = [
    f"{side}{name}" for side in ("h_", "a_") for name in ("log_played", "win_rate", "draw_rate", "gf_rate", "ga_rate")
] + ["neutral_x"]


def match_features(m: DataFrame) -> DataFrame:
    """Every match with both sides' prior records as rates, and its outcome
    (``label`` 0, 1, 2 for home win, draw, away win; NULL if a score is NULL)."""
    form = team_form(m)
    home = form.select(F.col("team").alias("home_team"), "date", *[F.col(c).alias(f"h_{c}") for c in FORM])
    away = form.select(F.col("team").alias("away_team"), "date", *[F.col(c).alias(f"a_{c}") for c in FORM])
    label = (
        F.when(F.col("home_score") > F.col("away_score"), 0.0)
        .when(F.col("home_score") == F.col("away_score"), 1.0)
        .when(F.col("home_score") < F.col("away_score"), 2.0)
    )
    joined = m.join(home, ["home_team", "date"], "left").join(away, ["away_team", "date"], "left")
    return joined.select(
        "match_id", "date", "home_team", "away_team", "home_score", "away_score",
        *_rates("h_"), *_rates("a_"),
        F.col("neutral").cast("double").alias("neutral_x"),
        label.alias("label"),
    ).fillna(0.0, subset=FEATURES)


def predict_outcomes(m: DataFrame, holdout_from_year: int = 2015, max_iter: int = 50) -> DataFrame:
    """``match_id, date, home_team, away_team, split, actual, predicted,
    p_home_win, p_draw, p_away_win`` for every match; the model is fitted on
    labelled matches before ``holdout_from_year``."""
    checkpoint_root(m.sparkSession)
    # The features feed the scaler fit, the model fit and the scoring; they are
    # written once to the shared checkpoint folder instead of being recomputed
    # (joins and windows) for each pass, which also cuts the lineage.
    feats = (
        match_features(m)
        .withColumn("split", F.when(F.year("date") < holdout_from_year, F.lit("train")).otherwise(F.lit("test")))
        .checkpoint()
    )
    train = feats.where((F.col("split") == "train") & F.col("label").isNotNull())
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(family="multinomial", maxIter=max_iter, regParam=0.001),
        ]
    )
    model = pipeline.fit(train)
    names = F.array(*[F.lit(o) for o in OUTCOMES])
    scored = model.transform(feats).withColumn("p", vector_to_array("probability"))
    return scored.select(
        "match_id", "date", "home_team", "away_team", "split",
        F.when(F.col("label").isNotNull(), names[F.col("label").cast("int")]).alias("actual"),
        names[F.col("prediction").cast("int")].alias("predicted"),
        F.col("p")[0].alias("p_home_win"),
        F.col("p")[1].alias("p_draw"),
        F.col("p")[2].alias("p_away_win"),
    )


def accuracy_by_split(predictions: DataFrame) -> DataFrame:
    """Per split: share of labelled matches predicted right, the share of the
    most frequent outcome as a baseline, and the mean log loss (a uniform
    guess scores ln 3)."""
    labelled = predictions.where(F.col("actual").isNotNull())
    p_actual = (
        F.when(F.col("actual") == "home_win", F.col("p_home_win"))
        .when(F.col("actual") == "draw", F.col("p_draw"))
        .otherwise(F.col("p_away_win"))
    )
    per_outcome = labelled.groupBy("split", "actual").agg(F.count(F.lit(1)).alias("k"))
    baseline = per_outcome.groupBy("split").agg((F.max("k") / F.sum("k")).alias("baseline"))
    acc = labelled.groupBy("split").agg(
        F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.greatest(p_actual, F.lit(1e-15)))).alias("log_loss"),
    )
    return acc.join(baseline, "split")


TEAM_FORM_SQL = """
WITH t AS (
  SELECT home_team AS team, date, home_score AS scored, away_score AS conceded FROM matches
  UNION ALL SELECT away_team, date, away_score, home_score FROM matches
), d AS (
  SELECT team, date,
         count(*) FILTER (WHERE scored IS NOT NULL AND conceded IS NOT NULL) AS played,
         count(*) FILTER (WHERE scored > conceded) AS wins,
         count(*) FILTER (WHERE scored = conceded) AS draws,
         count(*) FILTER (WHERE scored < conceded) AS losses,
         coalesce(sum(scored) FILTER (WHERE scored IS NOT NULL AND conceded IS NOT NULL), 0) AS goals_for,
         coalesce(sum(conceded) FILTER (WHERE scored IS NOT NULL AND conceded IS NOT NULL), 0) AS goals_against
  FROM t GROUP BY team, date
)
SELECT team, date,
  CAST(coalesce(sum(played) OVER w, 0) AS BIGINT) AS played,
  CAST(coalesce(sum(wins) OVER w, 0) AS BIGINT) AS wins,
  CAST(coalesce(sum(draws) OVER w, 0) AS BIGINT) AS draws,
  CAST(coalesce(sum(losses) OVER w, 0) AS BIGINT) AS losses,
  CAST(coalesce(sum(goals_for) OVER w, 0) AS BIGINT) AS goals_for,
  CAST(coalesce(sum(goals_against) OVER w, 0) AS BIGINT) AS goals_against
FROM d
WINDOW w AS (PARTITION BY team ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
