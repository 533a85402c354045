import pytest

from tessera.jobs import matches as jobs
from tessera.plans import matches as plan
from tests.oracle import assert_same

CASES = {
    "match_count": plan.MATCH_COUNT_SQL,
    "match_year_range": plan.MATCH_YEAR_RANGE_SQL,
    "top_tournaments": plan.TOP_TOURNAMENTS_SQL,
    "neutral_match_count": plan.NEUTRAL_MATCH_COUNT_SQL,
    "top_host_countries": plan.TOP_HOST_COUNTRIES_SQL,
    "draw_count": plan.DRAW_COUNT_SQL,
    "high_scoring_matches": plan.HIGH_SCORING_MATCHES_SQL,
    "matches_per_team": plan.MATCHES_PER_TEAM_SQL,
    "top_scoring_teams": plan.TOP_SCORING_TEAMS_SQL,
    "avg_goals_per_decade": plan.AVG_GOALS_PER_DECADE_SQL,
    "matches_per_tournament_year": plan.MATCHES_PER_TOURNAMENT_YEAR_SQL,
    "home_wins": plan.HOME_WINS_SQL,
    "team_record": plan.TEAM_RECORD_SQL,
    "avg_goals_by_venue": plan.AVG_GOALS_BY_VENUE_SQL,
    "biggest_margins": plan.BIGGEST_MARGINS_SQL,
    "goal_difference": plan.GOAL_DIFFERENCE_SQL,
    "yearly_win_ranking": plan.YEARLY_WIN_RANKING_SQL,
    "matches_per_decade": plan.MATCHES_PER_DECADE_SQL,
    "unbeaten_teams": plan.UNBEATEN_TEAMS_SQL,
    "longest_win_streak": plan.LONGEST_WIN_STREAK_SQL,
    "tournament_top_team": plan.TOURNAMENT_TOP_TEAM_SQL,
    "home_away_wins": plan.HOME_AWAY_WINS_SQL,
    "matches_per_year": plan.MATCHES_PER_YEAR_SQL,
    "avg_goals_per_tournament": plan.AVG_GOALS_PER_TOURNAMENT_SQL,
    "team_yearly_standings": plan.TEAM_YEARLY_STANDINGS_SQL,
    "head_to_head": plan.HEAD_TO_HEAD_SQL,
    "team_perspective_rows": plan.TEAM_PERSPECTIVE_ROWS_SQL,
    "team_graph_components": plan.TEAM_GRAPH_COMPONENTS_SQL,
    "team_name_variants": plan.TEAM_NAME_VARIANTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["root_small", "root_odd"])
def test_match_query_equals_sql(spark, request, name, scale):
    root = request.getfixturevalue(scale)
    assert_same(getattr(jobs, name)(spark, root), root, CASES[name])
