import pytest

from tessera.functions.tokenizers import tokens
from tessera.jobs import text as jobs
from tessera.operators import text as ops
from tessera.plans import text as plan
from tests.oracle import assert_same

CASES = {
    "wordcount_whitespace": plan.WORDCOUNT_WHITESPACE_SQL,
    "wordcount_unicode_space": plan.WORDCOUNT_UNICODE_SPACE_SQL,
    "wordcount_single_space": plan.WORDCOUNT_SINGLE_SPACE_SQL,
    "wordcount_normalized": plan.WORDCOUNT_NORMALIZED_SQL,
    "top_words": plan.TOP_WORDS_SQL,
    "sum_text_pairs": plan.SUM_TEXT_PAIRS_SQL,
    "term_index": plan.TERM_INDEX_SQL,
    "custom_map_reduce": plan.WORDCOUNT_UNICODE_SPACE_SQL,
    "script_word_count": plan.WORDCOUNT_UNICODE_SPACE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["root_small", "root_odd"])
def test_text_query_equals_sql(spark, request, name, scale):
    root = request.getfixturevalue(scale)
    assert_same(getattr(jobs, name)(spark, root), root, CASES[name])


# A line with two spaces, a tab and a no-break space.
LINE = "Thé,  ok\tgo\u00a0on"

EXPECTED = {
    "whitespace": ["Thé,", "ok", "go\u00a0on"],
    "unicode_space": ["Thé,", "ok", "go", "on"],
    "single_space": ["Thé,", "", "ok\tgo\u00a0on"],
    "single_space_nonempty": ["Thé,", "ok\tgo\u00a0on"],
    "normalized": ["th", "ok", "go", "on"],
}


@pytest.mark.parametrize("mode", sorted(EXPECTED))
def test_tokenizer_modes(spark, mode):
    df = spark.createDataFrame([(LINE,)], "value string")
    assert df.select(tokens("value", mode).alias("t")).first().t == EXPECTED[mode]


def test_single_space_edge_lines(spark):
    df = spark.createDataFrame([("",), (" a ",), ("x\r",)], "value string")
    got = [r.t for r in df.select(tokens("value", "single_space").alias("t")).collect()]
    assert got == [[""], ["", "a", ""], ["x\r"]]


def test_pair_lines_skip_malformed(spark):
    from tessera.operators.text import sum_text_pairs

    rows = ["a\t1", "a\t2", "a\t 3 ", "b\t2.5", "c", "d\t", "e\t2\textra", "\t4", "A\t-1", "f\tx2", "g\t+5", "h\t7\r", "i\t8\n"]
    df = spark.createDataFrame([(r,) for r in rows], "value string")
    got = {r.word: r["count"] for r in sum_text_pairs(df).collect()}
    assert got == {"a": 6, "": 4, "A": -1, "g": 5}


def test_wordcount_refuses_existing_output(spark, root_odd, scratch_dir):
    target = scratch_dir + "/counts"
    jobs.wordcount_whitespace(spark, root_odd, out=target)
    with pytest.raises(Exception):
        jobs.wordcount_whitespace(spark, root_odd, out=target)


def test_text_output_refuses_input_overlap(spark, root_odd):
    with pytest.raises(ValueError):
        jobs.top_words(spark, root_odd, out=root_odd + "/text_lines.parquet")


def test_top_words_replaces_earlier_output(spark, root_odd, scratch_dir):
    target = scratch_dir + "/top"
    jobs.top_words(spark, root_odd, out=target)
    assert jobs.top_words(spark, root_odd, out=target).count() == 20


def test_written_pairs_keep_unusual_characters(spark, scratch_dir):
    import os

    from tessera.jobs.text import wordcount_whitespace

    tables = os.path.join(scratch_dir, "tables")
    # Made-up lines with a line separator and a next-line character inside words.
    lines = spark.createDataFrame([(1, "f", 1, "a\u2028b c\u0085d a\u2028b")], "line_id long, file string, line_no int, value string")
    lines.write.parquet(os.path.join(tables, "text_lines.parquet"))
    got = {r.word: r["count"] for r in wordcount_whitespace(spark, tables, out=scratch_dir + "/out").collect()}
    assert got == {"a\u2028b": 2, "c\u0085d": 1}


def test_term_index_counts_inside_rows(spark):
    lines = spark.createDataFrame([(1, "b a B c"), (2, ""), (3, None), (4, "a")], "line_id bigint, value string")
    index = ops.term_index(lines, "line_id", "value")
    assert sorted(index.collect()) == [("a", 1, 1), ("a", 4, 1), ("b", 1, 2), ("c", 1, 1)]
    assert "Exchange" not in index._jdf.queryExecution().executedPlan().toString()
