"""Fraud checks, ratings and recommendations against SQL and brute force."""

import random
from datetime import datetime, timedelta, timezone
from itertools import permutations

import numpy as np
import pytest

from tessera.plans import fraud, ratings
from tests.oracle import assert_same


@pytest.mark.parametrize("root", ["root_small", "root_odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (fraud.circular_transfers, fraud.CIRCULAR_TRANSFERS_SQL),
        (fraud.impossible_travel, fraud.IMPOSSIBLE_TRAVEL_SQL),
        (ratings.product_recommendations, ratings.PRODUCT_RECOMMENDATIONS_SQL),
    ],
)
def test_jobs_match_sql(spark, request, root, job, sql):
    root = request.getfixturevalue(root)
    assert_same(job(spark, root), root, sql)


def test_rings_match_brute_force(spark):
    """Few accounts, one of them very busy, times that tie and lie near the limit."""
    rng = random.Random(2)
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    accounts = ["hot"] * 6 + list("abcdef")
    moves = [(f"t{i}", rng.choice(accounts), rng.choice(accounts), start + timedelta(hours=rng.choice([0, 1, 719, 720, 721, 900]))) for i in range(120)]
    expected = {
        (x[0], y[0], z[0])
        for x, y, z in permutations(moves, 3)
        if x[2] == y[1] and y[2] == z[1] and z[2] == x[1] and len({x[1], y[1], z[1]}) == 3
        and x[3] < y[3] < z[3] <= x[3] + timedelta(hours=720)
    }
    rows = [(*m, "Transfer", "Success") for m in moves] + [(*moves[0], "Transfer", "Success"), (*moves[1][:3], start, "Transfer", None)]
    t = spark.createDataFrame(rows[:-1], "transaction_id string, sender_account_id string, receiver_account_id string, ts timestamp, type string, status string")
    found = [tuple(r)[:3] for r in fraud.transfer_rings(t).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected


@pytest.mark.parametrize("root", ["root_small", "root_odd"])
def test_team_scores_solve_the_equations(spark, request, root):
    """Compared with a direct solution of the linear equations."""
    root = request.getfixturevalue(root)
    rows = {r.team: r for r in ratings.team_strength_ranking(spark, root).collect()}
    matches = spark.read.parquet(f"{root}/matches.parquet").collect()
    names = sorted({t for m in matches for t in (m.home_team, m.away_team)})
    at = {t: k for k, t in enumerate(names)}
    links = np.zeros((len(names), len(names)))
    for m in matches:
        if None not in (m.home_score, m.away_score) and m.home_score != m.away_score and m.home_team != m.away_team:
            winner, loser = (m.home_team, m.away_team) if m.home_score > m.away_score else (m.away_team, m.home_team)
            links[at[winner], at[loser]] += 1
    out = links.sum(axis=0)
    shares = np.where(out > 0, links / np.maximum(out, 1), 1 / len(names))
    solution = np.linalg.solve(np.eye(len(names)) - 0.85 * shares, np.full(len(names), 0.15 / len(names)))
    assert sorted(rows) == names
    assert np.allclose([rows[t].score for t in names], solution, rtol=1e-6, atol=0)
    assert [rows[t].wins for t in names] == links.sum(axis=1).tolist() and [rows[t].losses for t in names] == out.tolist()


def test_no_matches_give_no_scores(spark):
    assert ratings.team_strength(spark.createDataFrame([], "home_team string, away_team string, home_score int, away_score int")).count() == 0


def test_long_wishlists_are_cut(spark, monkeypatch):
    """A user who wishes for everything counts once for each pair of products."""
    monkeypatch.setattr(ratings, "WISHES", 3)
    users = spark.createDataFrame([("u", list(range(20)) + [3, None, 99]), ("v", [4, 7]), ("w", None), ("x", [])], "_id string, wishlist array<bigint>")
    products = spark.createDataFrame([(i, f"p{i}") for i in range(20)], "_id bigint, name string")
    found = {(r.product_id, r["rank"]): (r.recommended_id, r.users) for r in ratings.wished_together(users, products).collect()}
    assert len(found) == 100
    assert found[4, 1] == (7, 2) and found[4, 2] == (0, 1) and found[0, 1] == (1, 1)
