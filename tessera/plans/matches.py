"""Football match analytics: counts, standings, rankings and streaks.

Most team questions start from ``team_rows``: each match becomes one row per
side, built by one generator over a single scan of the match table (not a
union of two scans). Team names compare exactly as stored; repeated input rows
count again; a NULL score makes a row neither a win, a draw nor a loss.
Rankings always break ties by name or id, ascending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalars import decade
from tessera.operators.graph import connected_components
from tessera.operators.relational import spelling_variants
from tessera.operators.windows import longest_run, rank_in_group

MATCH_COLUMNS = ["match_id", "date", "home_team", "away_team", "home_score", "away_score"]


def team_rows(m: DataFrame) -> DataFrame:
    """``match_id, date, tournament, team, opponent, scored, conceded, is_home``:
    two rows per match, home side first."""
    home = F.struct(
        F.col("home_team").alias("team"),
        F.col("away_team").alias("opponent"),
        F.col("home_score").alias("scored"),
        F.col("away_score").alias("conceded"),
        F.lit(True).alias("is_home"),
    )
    away = F.struct(
        F.col("away_team").alias("team"),
        F.col("home_team").alias("opponent"),
        F.col("away_score").alias("scored"),
        F.col("home_score").alias("conceded"),
        F.lit(False).alias("is_home"),
    )
    return m.select("match_id", "date", "tournament", F.inline(F.array(home, away)))


def won() -> Column:
    """A team row that is a win (NULL when a score is NULL)."""
    return F.col("scored") > F.col("conceded")


def drew() -> Column:
    """A team row that is a draw (NULL when a score is NULL)."""
    return F.col("scored") == F.col("conceded")


def lost() -> Column:
    """A team row that is a loss (NULL when a score is NULL)."""
    return F.col("scored") < F.col("conceded")


def total_goals() -> Column:
    """Goals in a match (NULL when a score is NULL)."""
    return F.col("home_score") + F.col("away_score")


def match_count(m: DataFrame) -> DataFrame:
    """Number of match rows, repeated rows included."""
    return m.agg(F.count(F.lit(1)).alias("total_matches"))


def match_year_range(m: DataFrame) -> DataFrame:
    """First and last calendar year with a match."""
    return m.agg(F.min(F.year("date")).alias("first_year"), F.max(F.year("date")).alias("last_year"))


def count_per(m: DataFrame, key: Column | str, name: str) -> DataFrame:
    """Rows per value of ``key``."""
    return m.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def top_tournaments(m: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tournaments with the most matches, ties by name."""
    counts = count_per(m, "tournament", "nb_matches")
    return counts.orderBy(F.col("nb_matches").desc(), F.col("tournament").asc()).limit(k)


def top_host_countries(m: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` host countries with the most matches, ties by name."""
    counts = count_per(m, "country", "nb_matches")
    return counts.orderBy(F.col("nb_matches").desc(), F.col("country").asc()).limit(k)


def neutral_match_count(m: DataFrame) -> DataFrame:
    """Matches played on neutral ground."""
    return m.agg(F.count_if(F.col("neutral")).alias("neutral_matches"))


def draw_count(m: DataFrame) -> DataFrame:
    """Matches with equal, non-NULL scores."""
    return m.agg(F.count_if(F.col("home_score") == F.col("away_score")).alias("draws"))


def high_scoring_matches(m: DataFrame, over: int = 6) -> DataFrame:
    """Matches with more than ``over`` goals, highest total first."""
    return (
        m.select(*MATCH_COLUMNS, total_goals().alias("total_goals"))
        .where(F.col("total_goals") > over)
        .orderBy(F.col("total_goals").desc(), "date", "match_id")
    )


def matches_per_team(m: DataFrame) -> DataFrame:
    """Matches per team, home and away together, most first."""
    return count_per(team_rows(m), "team", "total_matches").orderBy(F.col("total_matches").desc(), "team")


def top_scoring_teams(m: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` teams with the most goals scored."""
    totals = team_rows(m).groupBy("team").agg(F.sum("scored").alias("total_goals"))
    return totals.orderBy(F.col("total_goals").desc_nulls_last(), F.col("team").asc()).limit(k)


def avg_goals_per_decade(m: DataFrame, years: int = 10) -> DataFrame:
    """Average goals per match per calendar decade (``years`` sets the bucket width)."""
    return m.groupBy(decade("date", years).alias("decade")).agg(F.avg(total_goals()).alias("avg_goals")).orderBy("decade")


def matches_per_decade(m: DataFrame, years: int = 10) -> DataFrame:
    """Matches per calendar decade (``years`` sets the bucket width)."""
    return count_per(m, decade("date", years).alias("decade"), "nb_matches").orderBy("decade")


def matches_per_year(m: DataFrame) -> DataFrame:
    """Matches per calendar year."""
    return count_per(m, F.year("date").alias("year"), "count").orderBy("year")


def matches_per_tournament_year(m: DataFrame) -> DataFrame:
    """Matches per tournament and calendar year."""
    return (
        m.groupBy("tournament", F.year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("nb_matches"))
        .orderBy("tournament", "year")
    )


def home_wins(m: DataFrame, k: int | None = None) -> DataFrame:
    """Home wins per home team; teams without one are absent. ``k`` keeps the top k."""
    counts = (
        m.where(F.col("home_score") > F.col("away_score"))
        .groupBy(F.col("home_team").alias("team"))
        .agg(F.count(F.lit(1)).alias("home_wins"))
        .orderBy(F.col("home_wins").desc(), "team")
    )
    return counts.limit(k) if k is not None else counts


def team_record(m: DataFrame) -> DataFrame:
    """Wins, draws and losses per team, most wins first; NULL scores count as none."""
    return (
        team_rows(m)
        .groupBy("team")
        .agg(F.count_if(won()).alias("wins"), F.count_if(drew()).alias("draws"), F.count_if(lost()).alias("losses"))
        .orderBy(F.col("wins").desc(), "team")
    )


def avg_goals_by_venue(m: DataFrame) -> DataFrame:
    """Average goals per match on neutral and non-neutral ground."""
    return m.groupBy("neutral").agg(F.avg(total_goals()).alias("avg_goals"))


def avg_goals_per_tournament(m: DataFrame) -> DataFrame:
    """Average goals per match in each tournament, highest first."""
    return (
        m.groupBy("tournament")
        .agg(F.avg(total_goals()).alias("avg_goals"))
        .orderBy(F.col("avg_goals").desc_nulls_last(), "tournament")
    )


def biggest_margins(m: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` matches with the largest goal difference."""
    return (
        m.select(*MATCH_COLUMNS, F.abs(F.col("home_score") - F.col("away_score")).alias("goal_diff"))
        .where(F.col("goal_diff").isNotNull())
        .orderBy(F.col("goal_diff").desc(), "date", "match_id")
        .limit(k)
    )


def goal_difference(m: DataFrame) -> DataFrame:
    """Goals scored minus goals conceded per team, over rows with both scores."""
    both = F.col("scored").isNotNull() & F.col("conceded").isNotNull()
    return (
        team_rows(m)
        .groupBy("team")
        .agg((F.sum(F.when(both, F.col("scored"))) - F.sum(F.when(both, F.col("conceded")))).alias("goal_average"))
    )


def yearly_win_ranking(m: DataFrame, side: str = "home") -> DataFrame:
    """Per year, teams ranked by wins (``side='home'`` counts home wins only;
    ``side='both'`` counts wins home and away). The ranking window runs over one
    aggregated row per (year, team), never over raw matches."""
    if side == "home":
        wins = m.where(F.col("home_score") > F.col("away_score")).select(F.year("date").alias("year"), F.col("home_team").alias("team"))
    elif side == "both":
        wins = team_rows(m).where(won()).select(F.year("date").alias("year"), "team")
    else:
        raise ValueError("side must be 'home' or 'both'")
    counts = wins.groupBy("year", "team").agg(F.count(F.lit(1)).alias("wins"))
    return rank_in_group(counts, "year", [F.col("wins").desc(), F.col("team").asc()])


def unbeaten_teams(m: DataFrame, year: int | None = None) -> DataFrame:
    """(team, year) pairs without a loss; ``year`` restricts to one year."""
    rows = team_rows(m).withColumn("year", F.year("date"))
    if year is not None:
        rows = rows.where(F.col("year") == year)
    return (
        rows.groupBy("team", "year")
        .agg(F.count_if(lost()).alias("__losses"))
        .where(F.col("__losses") == 0)
        .select("team", "year")
    )


def longest_win_streak(m: DataFrame) -> DataFrame:
    """Longest run of consecutive wins per team, rows ordered by date then match
    id (home side first within a match). Work is split by (team, date), so a
    team with a large share of all matches does not land in one task."""
    rows = team_rows(m).withColumn("__away", ~F.col("is_home"))
    return longest_run(rows, "team", "date", ["match_id", "__away"], won(), "longest_win_streak")


def tournament_top_team(m: DataFrame) -> DataFrame:
    """Per tournament, the team with most wins, ties by team ascending. The pick
    is a minimum over (-wins, team) structs: a partially aggregated group-by, so
    a tournament with most of the rows still reduces map-side."""
    wins = team_rows(m).where(won()).groupBy("tournament", "team").agg(F.count(F.lit(1)).alias("wins"))
    best = wins.groupBy("tournament").agg(F.min(F.struct((-F.col("wins")).alias("neg"), F.col("team"))).alias("b"))
    return best.select("tournament", F.col("b.team").alias("team"), (-F.col("b.neg")).alias("wins"))


def home_away_wins(m: DataFrame) -> DataFrame:
    """Home wins and away wins per team, zeros kept."""
    return (
        team_rows(m)
        .groupBy("team")
        .agg(
            F.count_if(F.col("is_home") & won()).alias("home_wins"),
            F.count_if(~F.col("is_home") & won()).alias("away_wins"),
        )
    )


def team_yearly_standings(m: DataFrame) -> DataFrame:
    """Season table per year and team: matches, results and goals."""
    both = F.col("scored").isNotNull() & F.col("conceded").isNotNull()
    return (
        team_rows(m)
        .groupBy(F.year("date").alias("year"), "team")
        .agg(
            F.count(F.lit(1)).alias("played"),
            F.count_if(won()).alias("wins"),
            F.count_if(drew()).alias("draws"),
            F.count_if(lost()).alias("losses"),
            F.coalesce(F.sum(F.when(both, F.col("scored"))), F.lit(0)).cast("long").alias("goals_for"),
            F.coalesce(F.sum(F.when(both, F.col("conceded"))), F.lit(0)).cast("long").alias("goals_against"),
        )
    )


def head_to_head(m: DataFrame) -> DataFrame:
    """Record between every pair of teams that met, the pair named in binary
    order. Aggregated straight from the match rows, one row per match."""
    a = F.least("home_team", "away_team")
    b = F.greatest("home_team", "away_team")
    winner = F.when(F.col("home_score") > F.col("away_score"), F.col("home_team")).when(
        F.col("away_score") > F.col("home_score"), F.col("away_team")
    )
    return (
        m.select(a.alias("team_a"), b.alias("team_b"), winner.alias("__w"), (F.col("home_score") == F.col("away_score")).alias("__d"))
        .groupBy("team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col("__w") == F.col("team_a")).alias("a_wins"),
            F.count_if((F.col("__w") == F.col("team_b")) & (F.col("team_a") != F.col("team_b"))).alias("b_wins"),
            F.count_if(F.col("__d")).alias("draws"),
        )
    )


def team_name_variants(m: DataFrame) -> DataFrame:
    """Team names stored in more than one spelling (case or surrounding
    spaces), with the team rows of each spelling."""
    return spelling_variants(team_rows(m), "team")


def team_perspective_rows(m: DataFrame) -> DataFrame:
    """Two rows per match, one from each team's side."""
    return team_rows(m)


def team_graph_components(m: DataFrame) -> DataFrame:
    """Each team with the smallest team name of its connected group in the
    who-played-whom graph."""
    comps = connected_components(m, "home_team", "away_team")
    return comps.select(F.col("vertex").alias("team"), "component")


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what each analysis returns; the tests compare the DataFrame results
# with these.

TEAM_ROWS_SQL = """
SELECT match_id, date, tournament, home_team AS team, away_team AS opponent,
       home_score AS scored, away_score AS conceded, TRUE AS is_home
FROM matches
UNION ALL
SELECT match_id, date, tournament, away_team, home_team, away_score, home_score, FALSE
FROM matches
"""

MATCH_COUNT_SQL = "SELECT count(*) AS total_matches FROM matches"

MATCH_YEAR_RANGE_SQL = """
SELECT CAST(min(year(date)) AS INT) AS first_year, CAST(max(year(date)) AS INT) AS last_year FROM matches
"""

TOP_TOURNAMENTS_SQL = """
SELECT tournament, count(*) AS nb_matches FROM matches GROUP BY tournament
ORDER BY nb_matches DESC, tournament ASC LIMIT 10
"""

NEUTRAL_MATCH_COUNT_SQL = "SELECT count(*) FILTER (WHERE neutral) AS neutral_matches FROM matches"

TOP_HOST_COUNTRIES_SQL = """
SELECT country, count(*) AS nb_matches FROM matches GROUP BY country
ORDER BY nb_matches DESC, country ASC LIMIT 10
"""

DRAW_COUNT_SQL = "SELECT count(*) FILTER (WHERE home_score = away_score) AS draws FROM matches"

HIGH_SCORING_MATCHES_SQL = """
SELECT match_id, date, home_team, away_team, home_score, away_score,
       home_score + away_score AS total_goals
FROM matches WHERE home_score + away_score > 6
ORDER BY total_goals DESC, date, match_id
"""

MATCHES_PER_TEAM_SQL = f"""
SELECT team, count(*) AS total_matches FROM ({TEAM_ROWS_SQL}) GROUP BY team
"""

TOP_SCORING_TEAMS_SQL = f"""
SELECT team, CAST(sum(scored) AS BIGINT) AS total_goals FROM ({TEAM_ROWS_SQL}) GROUP BY team
ORDER BY total_goals DESC NULLS LAST, team ASC LIMIT 10
"""

AVG_GOALS_PER_DECADE_SQL = """
SELECT CAST(year(date) - year(date) % 10 AS INT) AS decade, avg(home_score + away_score) AS avg_goals
FROM matches GROUP BY 1
"""

MATCHES_PER_TOURNAMENT_YEAR_SQL = """
SELECT tournament, CAST(year(date) AS INT) AS year, count(*) AS nb_matches FROM matches GROUP BY 1, 2
"""

HOME_WINS_SQL = """
SELECT home_team AS team, count(*) AS home_wins FROM matches WHERE home_score > away_score GROUP BY 1
"""

TEAM_RECORD_SQL = f"""
SELECT team,
       count(*) FILTER (WHERE scored > conceded) AS wins,
       count(*) FILTER (WHERE scored = conceded) AS draws,
       count(*) FILTER (WHERE scored < conceded) AS losses
FROM ({TEAM_ROWS_SQL}) GROUP BY team
"""

AVG_GOALS_BY_VENUE_SQL = "SELECT neutral, avg(home_score + away_score) AS avg_goals FROM matches GROUP BY neutral"

BIGGEST_MARGINS_SQL = """
SELECT match_id, date, home_team, away_team, home_score, away_score,
       CAST(abs(home_score - away_score) AS INT) AS goal_diff
FROM matches WHERE home_score IS NOT NULL AND away_score IS NOT NULL
ORDER BY goal_diff DESC, date, match_id LIMIT 5
"""

GOAL_DIFFERENCE_SQL = f"""
SELECT team,
       CAST(sum(scored) FILTER (WHERE scored IS NOT NULL AND conceded IS NOT NULL)
          - sum(conceded) FILTER (WHERE scored IS NOT NULL AND conceded IS NOT NULL) AS BIGINT) AS goal_average
FROM ({TEAM_ROWS_SQL}) GROUP BY team
"""

YEARLY_WIN_RANKING_SQL = """
SELECT year, team, wins, CAST(row_number() OVER (PARTITION BY year ORDER BY wins DESC, team ASC) AS INT) AS rank
FROM (SELECT CAST(year(date) AS INT) AS year, home_team AS team, count(*) AS wins
      FROM matches WHERE home_score > away_score GROUP BY 1, 2)
"""

MATCHES_PER_DECADE_SQL = """
SELECT CAST(year(date) - year(date) % 10 AS INT) AS decade, count(*) AS nb_matches FROM matches GROUP BY 1
"""

UNBEATEN_TEAMS_SQL = f"""
SELECT team, CAST(year(date) AS INT) AS year FROM ({TEAM_ROWS_SQL})
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE scored < conceded) = 0
"""

LONGEST_WIN_STREAK_SQL = f"""
WITH t AS (
  SELECT team, date, match_id, is_home, coalesce(scored > conceded, FALSE) AS w FROM ({TEAM_ROWS_SQL})
), g AS (
  SELECT team, w,
         sum(CASE WHEN w THEN 0 ELSE 1 END) OVER (
           PARTITION BY team ORDER BY date, match_id, is_home DESC
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM t
)
SELECT team, max(n) AS longest_win_streak
FROM (SELECT team, grp, count(*) AS n FROM g WHERE w GROUP BY team, grp) GROUP BY team
"""

TOURNAMENT_TOP_TEAM_SQL = f"""
SELECT tournament, team, wins FROM (
  SELECT tournament, team, wins,
         row_number() OVER (PARTITION BY tournament ORDER BY wins DESC, team ASC) AS rn
  FROM (SELECT tournament, team, count(*) AS wins FROM ({TEAM_ROWS_SQL})
        WHERE scored > conceded GROUP BY 1, 2)
) WHERE rn = 1
"""

HOME_AWAY_WINS_SQL = f"""
SELECT team,
       count(*) FILTER (WHERE is_home AND scored > conceded) AS home_wins,
       count(*) FILTER (WHERE NOT is_home AND scored > conceded) AS away_wins
FROM ({TEAM_ROWS_SQL}) GROUP BY team
"""

MATCHES_PER_YEAR_SQL = "SELECT CAST(year(date) AS INT) AS year, count(*) AS count FROM matches GROUP BY 1"

AVG_GOALS_PER_TOURNAMENT_SQL = """
SELECT tournament, avg(home_score + away_score) AS avg_goals FROM matches GROUP BY tournament
"""

TEAM_YEARLY_STANDINGS_SQL = f"""
SELECT CAST(year(date) AS INT) AS year, team,
       count(*) AS played,
       count(*) FILTER (WHERE scored > conceded) AS wins,
       count(*) FILTER (WHERE scored = conceded) AS draws,
       count(*) FILTER (WHERE scored < conceded) AS losses,
       CAST(coalesce(sum(scored) FILTER (WHERE scored IS NOT NULL AND conceded IS NOT NULL), 0) AS BIGINT) AS goals_for,
       CAST(coalesce(sum(conceded) FILTER (WHERE scored IS NOT NULL AND conceded IS NOT NULL), 0) AS BIGINT) AS goals_against
FROM ({TEAM_ROWS_SQL}) GROUP BY 1, 2
"""

HEAD_TO_HEAD_SQL = """
SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
       count(*) AS matches,
       count(*) FILTER (WHERE (home_score > away_score AND home_team = least(home_team, away_team))
                           OR (away_score > home_score AND away_team = least(home_team, away_team))) AS a_wins,
       count(*) FILTER (WHERE home_team <> away_team AND (
                              (home_score > away_score AND home_team = greatest(home_team, away_team))
                           OR (away_score > home_score AND away_team = greatest(home_team, away_team)))) AS b_wins,
       count(*) FILTER (WHERE home_score = away_score) AS draws
FROM matches GROUP BY 1, 2
"""

TEAM_PERSPECTIVE_ROWS_SQL = TEAM_ROWS_SQL

TEAM_GRAPH_COMPONENTS_SQL = """
WITH RECURSIVE edges AS (
  SELECT home_team AS a, away_team AS b FROM matches
  UNION SELECT away_team, home_team FROM matches
), reach(team, other) AS (
  SELECT a, a FROM edges
  UNION
  SELECT r.team, e.b FROM reach r JOIN edges e ON r.other = e.a
)
SELECT team, min(other) AS component FROM reach GROUP BY team
"""

TEAM_NAME_VARIANTS_SQL = f"""
SELECT canonical, variant, n FROM (
  SELECT lower(trim(team)) AS canonical, team AS variant, count(*) AS n,
         count(*) OVER (PARTITION BY lower(trim(team))) AS k
  FROM ({TEAM_ROWS_SQL}) WHERE team IS NOT NULL GROUP BY 1, 2
) WHERE k > 1
"""
