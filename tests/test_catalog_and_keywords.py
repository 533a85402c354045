"""Product classes, file keywords, version differences and the city dashboard."""

import pyarrow.parquet as pq
import pytest

from tessera.jobs import commerce, text
from tessera.operators.documents import apply_changes, changes_between
from tessera.operators.windows import ranked_with_sum
from tessera.plans import commerce as commerce_plan
from tessera.plans import text as text_plan
from tessera.sources.tables import TRANSACTIONS, read_table
from tessera.streaming import dashboard
from tessera.streaming.sources import stream_files
from tests.oracle import assert_same


@pytest.mark.parametrize("root", ["root_small", "root_odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (commerce.product_abc_classes, commerce_plan.PRODUCT_ABC_CLASSES_SQL),
        (text.file_keywords, text_plan.FILE_KEYWORDS_SQL),
        (dashboard.stream_city_dashboard, dashboard.STREAM_CITY_DASHBOARD_SQL),
    ],
)
def test_jobs_match_sql(spark, request, root, job, sql):
    root = request.getfixturevalue(root)
    assert_same(job(spark, root), root, sql)


def test_classes_at_their_limits(spark):
    """The product that starts exactly at 80 % is B, the one at 95 % is C."""
    sales = spark.createDataFrame([(1, 7, 80), (1, 7, 80), (2, 8, 15), (3, 9, 5), (4, 9, None), (5, 6, -3)], "sale_id bigint, product_id bigint, amount int")
    rows = {r.product_id: (r["rank"], r["class"], r.cumulative_share) for r in commerce_plan.product_abc_classes(sales).collect()}
    assert rows == {7: (1, "A", 0.8), 8: (2, "B", 0.95), 9: (3, "C", 1.0)}
    assert commerce_plan.product_abc_classes(sales.where("false")).count() == 0


def test_ranks_over_slices(spark):
    """Many rows with one value spread over slices like others."""
    df = spark.range(5000).selectExpr("id", "IF(id % 3 = 0, 7, id % 11) AS v").repartition(5)
    found = ranked_with_sum(df, [df["v"].desc(), df["id"].asc()], "v").collect()
    before, ordered = 0, sorted(((r.id, r.v) for r in df.collect()), key=lambda x: (-x[1], x[0]))
    by_rank = {r["rank"]: (r.id, r.v, r.before) for r in found}
    for k, (i, v) in enumerate(ordered, 1):
        assert by_rank[k] == (i, v, before)
        before += v
    assert {r.total for r in found} == {before} and len(by_rank) == 5000


def test_changes_lead_from_one_version_to_the_next(spark):
    schema = "_id string, age int, tags array<string>"
    old = spark.createDataFrame([("a", 1, ["x", None]), ("b", None, None), ("c", 3, []), ("d", 4, ["y", "z"])], schema)
    new = spark.createDataFrame([("a", 1, ["x", None]), ("b", None, []), ("d", 5, ["z", "y"]), ("e", None, None)], schema)
    changes = changes_between(old, new)
    assert {(r._id, r.change, tuple(r.changed or ())) for r in changes.collect()} == {
        ("b", "update", ("tags",)), ("c", "delete", ()), ("d", "update", ("age", "tags")), ("e", "insert", ())
    }
    assert sorted(map(str, apply_changes(old, changes).collect())) == sorted(map(str, new.collect()))


def test_dashboard_resumes_and_counts_late_copies_once(spark, root_odd, scratch_dir):
    """Files come one by one; the first comes again under another name after a restart."""
    table = pq.read_table(f"{root_odd}/transactions.parquet")
    half = table.num_rows // 2
    source = f"{scratch_dir}/in"
    spark.range(0).write.parquet(source)
    accounts = read_table(spark, root_odd, "accounts")

    def run():
        return dashboard.city_dashboard_to(stream_files(spark, source, TRANSACTIONS, max_files_per_trigger=1, pathGlobFilter="t*.parquet"), accounts, f"{scratch_dir}/out")

    assert run().count() == 0
    pq.write_table(table.slice(0, half), f"{source}/t1.parquet")
    assert run().count() > 0
    pq.write_table(table.slice(half), f"{source}/t2.parquet")
    pq.write_table(table.slice(0, half), f"{source}/t3.parquet")
    assert_same(run(), root_odd, dashboard.STREAM_CITY_DASHBOARD_SQL)
