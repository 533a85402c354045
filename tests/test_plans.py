"""Plan shapes that matter at scale, read from ``explain()``."""

import re

import pytest
from pyspark.sql import functions as F

from tessera.functions.tokenizers import tokens
from tessera.jobs import collections, commerce, matches, text, transactions
from tessera.plans import matches as match_plan
from tessera.sources.tables import read_table

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def plan_of(df, capsys, mode="formatted"):
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


def test_team_rows_scan_matches_once_and_prunes(spark, root_small, capsys):
    plan = plan_of(match_plan.team_record(read_table(spark, root_small, "matches")), capsys)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "tournament" not in read and "city" not in read
    assert "partial_count" in plan


def test_filters_reach_the_scan(spark, root_small, capsys):
    plan = plan_of(transactions.tx_suspicious(spark, root_small), capsys)
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "EqualTo(fraud_flag,True)" in pushed and "GreaterThan(amount,1000.0)" in pushed


@pytest.mark.parametrize(
    "job",
    [
        matches.longest_win_streak,
        matches.tournament_top_team,
        matches.team_yearly_standings,
        transactions.transactions_with_holders,
        transactions.tx_amount_density,
        transactions.apply_transfers,
        text.wordcount_normalized,
        text.term_index,
        collections.user_facets,
        collections.duplicate_emails,
        collections.user_update_one,
        commerce.sales_by_category_region,
    ],
    ids=lambda f: f.__name__,
)
def test_core_queries_run_no_python(spark, root_small, capsys, job):
    plan = plan_of(job(spark, root_small), capsys, "extended")
    assert not PYTHON_NODES.search(plan)


def test_statistics_share_one_global_aggregate(spark, root_small, capsys):
    plan = plan_of(transactions.tx_amount_density(spark, root_small), capsys)
    assert "mergedValue" in plan


def test_tournament_pick_is_an_aggregate_not_a_window(spark, root_small, capsys):
    plan = plan_of(matches.tournament_top_team(spark, root_small), capsys)
    assert "Window" not in plan


def test_streak_windows_are_partitioned(spark, root_small, capsys):
    plan = plan_of(matches.longest_win_streak(spark, root_small), capsys)
    assert "SinglePartition" not in plan


def test_tokenizers_stay_in_codegen(spark, capsys):
    df = spark.createDataFrame([("a b",)], "value string")
    plan = plan_of(df.select(F.explode(tokens("value", "unicode_space"))), capsys)
    assert not PYTHON_NODES.search(plan)


def test_unicode_normalized_tokens_keep_accents(spark):
    df = spark.createDataFrame([("Café au-lait_2",)], "value string")
    assert df.select(tokens("value", "normalized_unicode").alias("t")).first().t == ["café", "au", "lait_2"]


def test_no_job_runs_python_except_user_functions(spark, root_odd, capsys):
    from tessera.cli import available_jobs

    user_python = {"custom_map_reduce"}
    offenders = []
    for name, job in sorted(available_jobs().items()):
        if name in user_python:
            continue
        plan = plan_of(job(spark, root_odd), capsys, "extended")
        if PYTHON_NODES.search(plan):
            offenders.append(name)
    assert offenders == []
