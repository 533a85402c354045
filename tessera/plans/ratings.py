"""Ratings and recommendations from who beat whom and who wished for what."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.windows import rank_in_group
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

#: Share of a score that is passed on from beaten teams.
DAMPING = 0.85
#: Wished products of one user that a task pairs with all others of that user.
WISHES = 1000


def team_strength(m: DataFrame, precision: float = 1e-7, max_rounds: int = 300) -> DataFrame:
    """``team, score, wins, losses``: every loser passes its score on to those who beat it,
    in proportion to their wins over it; a part of all scores, and those of unbeaten teams,
    is shared out equally. Scores sum to 1.

    Matches are counted per pair of teams first, so rounds work on teams and pairs, however
    many matches there are. Rounds end when the scores are surely within ``precision``
    (relative) of the solution."""
    checkpoint_root(m.sparkSession)
    decided = m.where("home_score <> away_score AND home_team <> away_team")
    home_won = F.col("home_score") > F.col("away_score")
    beaten = decided.select(
        F.when(home_won, F.col("away_team")).otherwise(F.col("home_team")).alias("loser"),
        F.when(home_won, F.col("home_team")).otherwise(F.col("away_team")).alias("winner"),
    )
    pairs = beaten.groupBy("loser", "winner").agg(F.count("*").alias("n")).checkpoint()
    wins = pairs.groupBy(F.col("winner").alias("team")).agg(F.sum("n").alias("wins"))
    losses = pairs.groupBy(F.col("loser").alias("team")).agg(F.sum("n").alias("losses"))
    teams = m.select(F.explode(F.array("home_team", "away_team")).alias("team")).where("team IS NOT NULL").distinct()
    records = teams.join(wins, "team", "left").join(losses, "team", "left").na.fill(0).checkpoint()
    passed = pairs.join(losses.toDF("loser", "losses"), "loser").select("loser", "winner", (F.col("n") / F.col("losses")).alias("share")).checkpoint()
    n = records.count()
    scores = records.select("team", F.lit(1.0 / max(n, 1)).alias("score"))
    if n == 0:
        return records.select("team", F.lit(0.0).alias("score"), "wins", "losses")
    for _ in range(max_rounds):
        won = passed.join(scores.toDF("loser", "score"), "loser").groupBy(F.col("winner").alias("team")).agg(F.sum(F.expr("score * share")).alias("won"))
        stepped = scores.join(won, "team", "left").na.fill(0.0, ["won"]).checkpoint()
        # What is not passed on belongs to teams that nobody has beaten.
        kept = 1 - stepped.agg(F.sum("won")).first()[0]
        renewed = F.lit((1 - DAMPING + DAMPING * kept) / n) + F.col("won") * DAMPING
        change = stepped.agg(F.sum(F.abs(renewed - F.col("score")))).first()[0]
        scores = stepped.select("team", renewed.alias("score"))
        # All later changes together are at most this one times DAMPING / (1 - DAMPING), and no score is below (1 - DAMPING) / n.
        if change * DAMPING / (1 - DAMPING) <= precision * (1 - DAMPING) / n:
            return records.join(scores, "team").select("team", "score", "wins", "losses")
    raise RuntimeError(f"team scores did not converge in {max_rounds} rounds")


def wished_together(users: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """For every product the ``k`` others that most users wish for as well.

    A user's wishes are paired by a join on the user. A long list is cut into parts, and each
    part meets the whole list in a task of its own. Pairs are counted before the shuffle."""
    parts = F.ceil(F.size("wishlist") / WISHES)
    wishes = users.where("wishlist IS NOT NULL").select("_id", parts.alias("parts"), F.explode(F.array_distinct("wishlist")).alias("product_id"))
    known = wishes.join(products.select(F.col("_id").alias("product_id")), "product_id", "left_semi")
    ones = known.select("_id", F.pmod(F.xxhash64("product_id"), "parts").alias("part"), "product_id")
    others = known.select("_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), F.col("product_id").alias("recommended_id"))
    pairs = ones.join(others, ["_id", "part"]).where("product_id <> recommended_id")
    counted = pairs.groupBy("product_id", "recommended_id").agg(F.count("*").alias("users"))
    best = rank_in_group(counted, "product_id", [F.desc("users"), F.col("recommended_id")]).where(F.col("rank") <= k)
    names = products.select(F.col("_id").alias("recommended_id"), F.col("name").alias("recommended_name"))
    return best.join(names, "recommended_id").select("product_id", "rank", "recommended_id", "recommended_name", "users")


def team_strength_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Teams rated by whom they beat."""
    return team_strength(read_table(spark, root, "matches"))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The five products most often wished for along with each product."""
    return wished_together(read_table(spark, root, "users"), read_table(spark, root, "products"))


PRODUCT_RECOMMENDATIONS_SQL = """
WITH w AS (SELECT DISTINCT _id u, unnest(wishlist) p FROM users),
v AS (SELECT u, p FROM w WHERE p IN (SELECT _id FROM products)),
c AS (SELECT a.p, b.p q, count(*) n FROM v a JOIN v b ON a.u = b.u AND a.p <> b.p GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY n DESC, q) k FROM c)
SELECT p product_id, k "rank", q recommended_id, name recommended_name, n users FROM r JOIN products ON _id = q WHERE k <= 5"""
