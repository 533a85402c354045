import math
from datetime import date

from pyspark.sql import functions as F

import pytest

from tessera.jobs.matches import match_outcome_prediction, team_form_table
from tessera.plans.prediction import TEAM_FORM_SQL, accuracy_by_split, team_form
from tests.oracle import assert_same


def test_team_form_counts_only_earlier_days(spark):
    rows = [
        (1, date(2000, 1, 1), "A", "B", 2, 0),
        (2, date(2000, 1, 1), "A", "C", 1, 1),
        (3, date(2000, 2, 1), "B", "A", 3, 1),
        (4, date(2000, 3, 1), "A", "B", None, None),
        (5, date(2000, 4, 1), "C", "A", 0, 0),
    ]
    m = spark.createDataFrame(rows, "match_id long, date date, home_team string, away_team string, home_score int, away_score int")
    m = m.withColumn("tournament", F.lit("T"))
    form = {(r.team, r.date): r for r in team_form(m).collect()}
    first = form[("A", date(2000, 1, 1))]
    assert (first.played, first.wins) == (0, 0)
    feb = form[("A", date(2000, 2, 1))]
    assert (feb.played, feb.wins, feb.draws, feb.goals_for, feb.goals_against) == (2, 1, 1, 3, 1)
    apr = form[("A", date(2000, 4, 1))]
    assert (apr.played, apr.losses) == (3, 1)


def test_prediction_on_held_out_years(spark, root_small):
    preds = match_outcome_prediction(spark, root_small)
    n = spark.read.parquet(root_small + "/matches.parquet").count()
    assert preds.count() == n
    sums = preds.select((F.col("p_home_win") + F.col("p_draw") + F.col("p_away_win")).alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)
    test = {r.split: r for r in accuracy_by_split(preds).collect()}["test"]
    assert test.accuracy >= test.baseline - 0.03
    assert test.log_loss < math.log(3)


@pytest.mark.parametrize("scale", ["root_small", "root_odd"])
def test_team_form_table_equals_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same(team_form_table(spark, root), root, TEAM_FORM_SQL)


def test_accuracy_report(spark, root_odd):
    from tessera.jobs.matches import match_outcome_accuracy

    rows = {r.split: r for r in match_outcome_accuracy(spark, root_odd).collect()}
    assert set(rows) == {"train", "test"}
    for r in rows.values():
        assert 0 <= r.accuracy <= 1 and 0 < r.baseline <= 1 and r.log_loss > 0
