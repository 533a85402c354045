"""Laws every result must satisfy, checked on the table copy with nulls,
repeated rows and repeated keys."""

import pytest
from pyspark.sql import functions as F

from tessera.jobs import collections, commerce, matches, text, transactions
from tessera.sources.tables import read_table


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_match_laws(spark, root_odd):
    rows = read_table(spark, root_odd, "matches").count()
    rec = matches.team_record(spark, root_odd)
    assert total(rec, "wins") == total(rec, "losses")
    assert total(rec, "draws") % 2 == 0
    assert total(matches.goal_difference(spark, root_odd), "goal_average") == 0
    assert total(matches.matches_per_team(spark, root_odd), "total_matches") == 2 * rows
    assert total(matches.matches_per_decade(spark, root_odd), "nb_matches") == rows
    assert matches.team_perspective_rows(spark, root_odd).count() == 2 * rows
    standings = matches.team_yearly_standings(spark, root_odd)
    assert standings.where(F.col("wins") + F.col("draws") + F.col("losses") > F.col("played")).count() == 0
    per_year = standings.groupBy("year").agg(F.sum("wins").alias("w"), F.sum("losses").alias("l"))
    assert per_year.where(F.col("w") != F.col("l")).count() == 0
    h2h = matches.head_to_head(spark, root_odd)
    assert h2h.where(F.col("a_wins") + F.col("b_wins") + F.col("draws") > F.col("matches")).count() == 0
    comps = matches.team_graph_components(spark, root_odd)
    edges = read_table(spark, root_odd, "matches").select("home_team", "away_team")
    home = comps.select(F.col("team").alias("home_team"), F.col("component").alias("ch"))
    away = comps.select(F.col("team").alias("away_team"), F.col("component").alias("ca"))
    assert edges.join(home, "home_team").join(away, "away_team").where(F.col("ch") != F.col("ca")).count() == 0


def test_transaction_laws(spark, root_odd):
    t = read_table(spark, root_odd, "transactions")
    rows = t.count()
    assert total(transactions.tx_count_by_status(spark, root_odd), "total") == rows
    failed = t.where(F.col("status") == "Failed").count()
    assert total(transactions.sender_failure_rates(spark, root_odd), "failed") == failed
    assert transactions.transactions_with_holders(spark, root_odd).count() == rows
    ingested = transactions.transactions_ingest(spark, root_odd)
    assert ingested.count() == ingested.select("transaction_id").distinct().count()
    assert total(transactions.tx_amount_histogram(spark, root_odd), "n") == t.where(F.col("amount").isNotNull()).count()


def test_text_laws(spark, root_odd):
    lines = read_table(spark, root_odd, "text_lines")
    spaces = total(lines.select((F.length("value") - F.length(F.regexp_replace("value", " ", ""))).alias("s")), "s")
    assert total(text.wordcount_single_space(spark, root_odd), "count") == lines.count() + spaces
    normalized = text.wordcount_normalized(spark, root_odd)
    assert normalized.where(~F.col("word").rlike("^[a-z0-9_]+$")).count() == 0
    index = text.term_index(spark, root_odd).groupBy("term").agg(F.sum("tf").alias("n"))
    joined = index.join(normalized, index.term == normalized.word, "full")
    assert joined.where(F.col("n").isNull() | F.col("count").isNull() | (F.col("n") != F.col("count"))).count() == 0


def test_collection_laws(spark, root_odd):
    users = read_table(spark, root_odd, "users")
    n = users.count()
    assert collections.users_insert_docs(spark, root_odd).count() == n + 3
    assert n - 1 <= collections.user_delete_one(spark, root_odd).count() <= n
    unwound = collections.users_unwind_addresses(spark, root_odd).count()
    assert unwound == total(users.select(F.coalesce(F.size("addresses"), F.lit(0)).alias("k")).where("k > 0"), "k")
    names = commerce.category_product_names(spark, root_odd)
    assert total(names.select(F.size("names").alias("k")), "k") == read_table(spark, root_odd, "products").count()


@pytest.mark.parametrize("job", [matches.longest_win_streak, matches.tournament_top_team, transactions.tx_top_senders, text.top_words])
def test_results_do_not_depend_on_partitioning(spark, root_odd, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "37"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(map(tuple, job(spark, root_odd).collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
