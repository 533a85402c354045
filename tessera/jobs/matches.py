"""Match analytics jobs over the ``matches`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import matches as plan
from tessera.session import run_folder
from tessera.sources.sinks import sink_parquet
from tessera.sources.tables import MATCHES, read_table, table_path


def _m(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "matches")


def match_results_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load raw match results under the declared schema (nothing inferred),
    publish them as a Parquet table, and register that table as ``matches``."""
    raw = spark.read.schema(MATCHES).parquet(table_path(root, "matches"))
    target = out or run_folder(spark, "match_results") + "/matches"
    sink_parquet(raw, target)
    published = spark.read.schema(MATCHES).parquet(target)
    published.createOrReplaceTempView("matches")
    return spark.table("matches")


def team_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return plan.team_name_variants(_m(spark, root))


def team_perspective_rows(spark: SparkSession, root: str) -> DataFrame:
    return plan.team_perspective_rows(_m(spark, root))


def match_count(spark: SparkSession, root: str) -> DataFrame:
    return plan.match_count(_m(spark, root))


def match_year_range(spark: SparkSession, root: str) -> DataFrame:
    return plan.match_year_range(_m(spark, root))


def top_tournaments(spark: SparkSession, root: str) -> DataFrame:
    return plan.top_tournaments(_m(spark, root))


def neutral_match_count(spark: SparkSession, root: str) -> DataFrame:
    return plan.neutral_match_count(_m(spark, root))


def top_host_countries(spark: SparkSession, root: str) -> DataFrame:
    return plan.top_host_countries(_m(spark, root))


def draw_count(spark: SparkSession, root: str) -> DataFrame:
    return plan.draw_count(_m(spark, root))


def high_scoring_matches(spark: SparkSession, root: str) -> DataFrame:
    return plan.high_scoring_matches(_m(spark, root))


def matches_per_team(spark: SparkSession, root: str) -> DataFrame:
    return plan.matches_per_team(_m(spark, root))


def top_scoring_teams(spark: SparkSession, root: str) -> DataFrame:
    return plan.top_scoring_teams(_m(spark, root))


def avg_goals_per_decade(spark: SparkSession, root: str) -> DataFrame:
    return plan.avg_goals_per_decade(_m(spark, root))


def matches_per_tournament_year(spark: SparkSession, root: str) -> DataFrame:
    return plan.matches_per_tournament_year(_m(spark, root))


def home_wins(spark: SparkSession, root: str) -> DataFrame:
    return plan.home_wins(_m(spark, root))


def team_record(spark: SparkSession, root: str) -> DataFrame:
    return plan.team_record(_m(spark, root))


def avg_goals_by_venue(spark: SparkSession, root: str) -> DataFrame:
    return plan.avg_goals_by_venue(_m(spark, root))


def biggest_margins(spark: SparkSession, root: str) -> DataFrame:
    return plan.biggest_margins(_m(spark, root))


def goal_difference(spark: SparkSession, root: str) -> DataFrame:
    return plan.goal_difference(_m(spark, root))


def yearly_win_ranking(spark: SparkSession, root: str) -> DataFrame:
    return plan.yearly_win_ranking(_m(spark, root))


def matches_per_decade(spark: SparkSession, root: str) -> DataFrame:
    return plan.matches_per_decade(_m(spark, root))


def unbeaten_teams(spark: SparkSession, root: str) -> DataFrame:
    return plan.unbeaten_teams(_m(spark, root))


def longest_win_streak(spark: SparkSession, root: str) -> DataFrame:
    return plan.longest_win_streak(_m(spark, root))


def tournament_top_team(spark: SparkSession, root: str) -> DataFrame:
    return plan.tournament_top_team(_m(spark, root))


def home_away_wins(spark: SparkSession, root: str) -> DataFrame:
    return plan.home_away_wins(_m(spark, root))


def matches_per_year(spark: SparkSession, root: str) -> DataFrame:
    return plan.matches_per_year(_m(spark, root))


def avg_goals_per_tournament(spark: SparkSession, root: str) -> DataFrame:
    return plan.avg_goals_per_tournament(_m(spark, root))


def team_yearly_standings(spark: SparkSession, root: str) -> DataFrame:
    return plan.team_yearly_standings(_m(spark, root))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return plan.head_to_head(_m(spark, root))


def team_graph_components(spark: SparkSession, root: str) -> DataFrame:
    return plan.team_graph_components(_m(spark, root))


def match_outcome_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Predicted outcome and class probabilities for every match, from a model
    trained on earlier years (see ``tessera.plans.prediction``)."""
    from tessera.plans.prediction import predict_outcomes

    return predict_outcomes(_m(spark, root))


def team_form_table(spark: SparkSession, root: str) -> DataFrame:
    """Each team's record over all matches before each day it played."""
    from tessera.plans.prediction import team_form

    return team_form(_m(spark, root))


def match_outcome_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per split (train, test): the outcome model's accuracy, the share of the
    most frequent outcome as a baseline, and its mean log loss."""
    from tessera.plans.prediction import accuracy_by_split, predict_outcomes

    return accuracy_by_split(predict_outcomes(_m(spark, root)))
