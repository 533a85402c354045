"""The clean match table and monthly statements against SQL, and on their own output."""

from datetime import date

import pytest

from tessera.plans import clean
from tests.oracle import assert_same


@pytest.mark.parametrize("root", ["root_small", "root_odd"])
def test_jobs_match_sql(spark, request, root):
    root = request.getfixturevalue(root)
    assert_same(clean.match_table_clean(spark, root), root, clean.MATCH_TABLE_CLEAN_SQL)
    assert_same(clean.account_monthly_statements(spark, root), root, clean.ACCOUNT_MONTHLY_STATEMENTS_SQL)


def test_clean_table_stays_as_it_is(spark):
    """Made-up spellings: white space of several kinds, case, ties."""
    names = [("Ärzte　", "  x"), ("ÄRZTE", "X"), ("ärzte", "\tX "), ("Ärzte", "y z"), ("arzte", "Y Z"), ("b", "y  z")]
    rows = [(i, date(1890, 1, i + 1), *pair, None, 1) for i, pair in enumerate(names)]
    m = spark.createDataFrame(rows + rows[:2], "match_id bigint, date date, home_team string, away_team string, home_score int, away_score int")
    once = sorted(clean.clean_matches(m).collect())
    assert [(r.home_team, r.away_team) for r in once] == [("Ärzte", "X"), ("Ärzte", "X"), ("Ärzte", "X"), ("Ärzte", "Y Z"), ("arzte", "Y Z"), ("b", "y  z")]
    again = clean.clean_matches(spark.createDataFrame(once, m.schema))
    assert sorted(again.collect()) == once
