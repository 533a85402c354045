"""Small hand-built tables with the awkward cases: NULL scores, ties, decade
boundaries, teams that never win, boundary amounts and empty input."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tessera.plans import matches as mp
from tessera.plans import transactions as tp
from tessera.sources.tables import MATCHES, TRANSACTIONS


@pytest.fixture()
def games(spark):
    rows = [
        (1, date(1879, 12, 31), "A", "B", 2, 0, "Cup", None, "X", False),
        (2, date(1880, 1, 1), "A", "C", 1, 1, "Cup", "c", "X", True),
        (3, date(1880, 1, 1), "B", "A", 0, 3, "Cup", "c", "Y", False),
        (3, date(1880, 1, 1), "B", "A", 0, 3, "Cup", "c", "Y", False),
        (4, date(1880, 5, 1), "C", "B", None, None, "Draws", "c", "Y", False),
        (5, date(1880, 6, 1), "C", "B", 1, 1, "Draws", "c", "Z", True),
        (6, date(1881, 1, 1), "A ", "D", 0, 2, "Cup", "d", "Z", False),
        (7, date(1881, 2, 1), "A", "B", 4, None, "Cup", "d", "Z", False),
        (8, date(1881, 3, 1), "A", "B", 1, 0, "Cup", "d", "Z", False),
    ]
    return spark.createDataFrame(rows, MATCHES)


def test_decades_are_true_decades(games):
    got = {r.decade: r.nb_matches for r in mp.matches_per_decade(games).collect()}
    assert got == {1870: 1, 1880: 8}
    by_year = {r.decade: r.nb_matches for r in mp.matches_per_decade(games, years=1).collect()}
    assert by_year == {1879: 1, 1880: 5, 1881: 3}


def test_null_scores_and_spellings(games):
    rec = {r.team: (r.wins, r.draws, r.losses) for r in mp.team_record(games).collect()}
    assert rec["A"] == (4, 1, 0)
    assert rec["A "] == (0, 0, 1)
    assert rec["B"] == (0, 1, 4)
    unbeaten = {(r.team, r.year) for r in mp.unbeaten_teams(games).collect()}
    assert ("C", 1880) in unbeaten and ("B", 1880) not in unbeaten


def test_streaks_repeated_rows_and_never_winning(games):
    streak = {r.team: r.longest_win_streak for r in mp.longest_win_streak(games).collect()}
    # A: win, draw, win, win (repeated row), then NULL score breaks, then win
    assert streak == {"A": 2, "D": 1}


def test_tournament_ties_and_draw_only(games):
    top = {r.tournament: (r.team, r.wins) for r in mp.tournament_top_team(games).collect()}
    assert top == {"Cup": ("A", 4)}


def test_home_away_zeros_kept(games):
    got = {r.team: (r.home_wins, r.away_wins) for r in mp.home_away_wins(games).collect()}
    assert got["D"] == (0, 1) and got["C"] == (0, 0)


def test_head_to_head_pairs(games):
    got = {(r.team_a, r.team_b): tuple(r)[2:] for r in mp.head_to_head(games).collect()}
    assert got[("A", "B")] == (5, 4, 0, 0)


def _tx(spark, rows):
    # Made-up transactions for the test; only sender, amount, status and flag vary.
    base = ("S", "R", "Transfer", datetime(2024, 1, 1, tzinfo=timezone.utc), "Success", "False", "1.0 N, 2.0 E", "Mobile", "Slice1", 5, 10, "0000")
    full = []
    for i, (sender, amount, status, flag) in enumerate(rows):
        r = list(base)
        full.append((f"TXN{i}", sender, r[1], amount, r[2], r[3], status, flag, *r[6:]))
    return spark.createDataFrame(full, TRANSACTIONS)


def test_boundary_amounts(spark):
    t = _tx(spark, [("a", 100.0, "Success", "True"), ("a", 200.0, "Failed", "true"), ("a", 1000.0, "Success", "True"),
                    ("a", 1000.01, "Success", "True"), ("a", None, None, None), ("b", 99.99, "Success", "False")])
    assert tp.tx_count_between(t).first().n == 2
    assert [r.amount for r in tp.tx_above(t).collect()] == [1000.01]
    assert [r.amount for r in tp.tx_suspicious(t).collect()] == [1000.01]
    assert tp.tx_frequent_senders(t, over=4).collect()[0].sender_account_id == "a"
    assert tp.tx_frequent_senders(t, over=5).count() == 0
    k = tp.tx_kpis(t).first()
    assert (k.total_transactions, k.fraud_count) == (6, 3) and abs(k.failure_rate_pct - 100 / 6) < 1e-12


def test_empty_input(spark):
    t = spark.createDataFrame([], TRANSACTIONS)
    k = tp.tx_kpis(t).first()
    assert (k.total_transactions, k.total_amount, k.failure_rate_pct, k.fraud_count) == (0, None, None, 0)
    assert tp.tx_amount_histogram(t).count() == 0
    assert tp.tx_amount_density(t).count() == 0
    m = spark.createDataFrame([], MATCHES)
    assert mp.match_count(m).first().total_matches == 0
    assert tuple(mp.match_year_range(m).first()) == (None, None)


def test_density_needs_spread(spark):
    same = _tx(spark, [("a", 5.0, "Success", "False"), ("a", 5.0, "Success", "False")])
    assert tp.tx_amount_density(same).count() == 0
    one = _tx(spark, [("a", 5.0, "Success", "False")])
    assert tp.tx_amount_density(one).count() == 0


@pytest.mark.parametrize(
    "geo, want",
    [
        ("26.5196 N, 91.1622 E", (26.5196, 91.1622)),
        ("-59.5827 N, -135.3920 E", (-59.5827, -135.392)),
        ("1 N, 2 N, 3 E", (None, None)),
        ("1 N, E", (None, None)),
        ("1 N 2 E", (None, None)),
        ("x N, 2 E", (None, None)),
        (None, (None, None)),
    ],
)
def test_geolocation_parse(spark, geo, want):
    lat, lon = tp.parse_geolocation("g")
    row = spark.createDataFrame([(geo,)], "g string").select(lat.alias("a"), lon.alias("b")).first()
    assert (row.a, row.b) == want


def test_yearly_ranking_home_only_or_both_sides(games):
    home = {(r.year, r.team): (r.wins, r["rank"]) for r in mp.yearly_win_ranking(games).collect()}
    assert home == {(1879, "A"): (1, 1), (1881, "A"): (1, 1)}
    both = {(r.year, r.team): (r.wins, r["rank"]) for r in mp.yearly_win_ranking(games, side="both").collect()}
    assert both[(1880, "A")] == (2, 1) and both[(1881, "A")] == (1, 1) and both[(1881, "D")] == (1, 2)
    with pytest.raises(ValueError):
        mp.yearly_win_ranking(games, side="away")


def test_unbeaten_for_one_year(games):
    # B lost match 8; "A " (trailing space) lost match 6; the NULL score of match 7 is no loss.
    assert {(r.team, r.year) for r in mp.unbeaten_teams(games, year=1881).collect()} == {("A", 1881), ("D", 1881)}
