import json
import os
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tessera.functions import scalars
from tessera.operators import custom, relational as rel, windows
from tessera.operators.graph import connected_components
from tessera.sources import files, sinks


def test_text_csv_and_json_readers(spark, scratch_dir):
    with open(f"{scratch_dir}/a.txt", "w") as f:
        f.write("one line\nsecond  line\n")
    assert [r.value for r in files.scan_text(spark, f"{scratch_dir}/a.txt").collect()] == ["one line", "second  line"]

    with open(f"{scratch_dir}/s.csv", "w") as f:
        f.write("name,age\nann,31\nbo,\n")
    inferred = files.scan_csv(spark, f"{scratch_dir}/s.csv")
    assert dict(inferred.dtypes) == {"name": "string", "age": "int"}
    declared = files.scan_csv(spark, f"{scratch_dir}/s.csv", schema="name string, age long")
    assert [tuple(r) for r in declared.collect()] == [("ann", 31), ("bo", None)]

    os.makedirs(f"{scratch_dir}/docs")
    for i in range(2):
        with open(f"{scratch_dir}/docs/{i}.json", "w") as f:
            json.dump([{"_id": f"{i}a", "tags": ["x"]}, {"_id": f"{i}b"}], f)
    docs = files.scan_json_array(spark, f"{scratch_dir}/docs")
    assert sorted(r["_id"] for r in docs.collect()) == ["0a", "0b", "1a", "1b"]
    coll = files.scan_collection(spark, "json", multiLine=True, path=f"{scratch_dir}/docs")
    assert coll.count() == 4


def test_sql_over_views_and_rows(spark):
    people = files.table_from_rows(spark, [(1, "ann", 31), (2, "bo", 17)], "id long, name string, age long")
    out = files.sql_over_views(spark, "SELECT name FROM p WHERE age > 18", p=people)
    assert [r.name for r in out.collect()] == ["ann"]


def test_sinks_refuse_overlap_and_write_if_absent(spark, scratch_dir):
    df = spark.range(3)
    sinks.sink_parquet(df, f"{scratch_dir}/t")
    back = spark.read.parquet(f"{scratch_dir}/t")
    with pytest.raises(ValueError):
        sinks.sink_parquet(back, f"{scratch_dir}/t")
    with pytest.raises(ValueError):
        sinks.sink_csv(back, scratch_dir)
    sinks.sink_if_absent(spark.range(5), f"{scratch_dir}/t")
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 3
    assert sinks.replace_collection(spark.range(0), f"{scratch_dir}/c") == 0


@pytest.fixture()
def items(spark):
    return spark.createDataFrame(
        [(1, "a", 10.0, 3), (2, "a", None, 0), (3, "b", 5.0, 2), (4, None, 7.0, None)],
        "_id long, cat string, price double, stock int",
    )


def test_projection_and_filters(items):
    assert rel.project(items, include=["_id"]).columns == ["_id"]
    assert rel.project(items, exclude=["stock"]).columns == ["_id", "cat", "price"]
    with pytest.raises(ValueError):
        rel.project(items, include=["_id"], exclude=["cat"])
    assert rel.filter_equals(items, cat="a").count() == 2
    assert rel.filter_all(items, F.col("stock") > 0, F.col("cat") == "a").count() == 1
    assert rel.filter_regex(items, "cat", "^b").count() == 1
    assert [r._id for r in rel.find_one(items, F.col("price") > 6).collect()] == [1]
    assert rel.find_one(items, F.col("price") > 100).count() == 0
    assert rel.count_where(items.limit(0)).first().n == 0
    assert rel.derive_columns(items, value=F.col("price") * F.col("stock")).where("_id = 1").first().value == 30.0


def test_group_operators(items):
    stats = {r.cat: r for r in rel.group_stats(items, "cat", "price").collect()}
    assert (stats["a"]["total"], stats["a"]["count"], stats["a"]["min"]) == (10.0, 2, 10.0)
    gathered = {r.cat: r.price for r in rel.group_collect(items, "cat", "price", "_id").collect()}
    assert gathered["a"] == [10.0, None]
    top = [(r.cat, r["count"]) for r in rel.top_groups(items, None, "cat", 2).collect()]
    assert top == [("a", 2), (None, 1)]
    assert [r._id for r in rel.top_k(items, 2, F.col("price").desc_nulls_last()).collect()] == [1, 4]


def test_joins(spark, items):
    cats = spark.createDataFrame([("a", "Alpha"), ("c", "Gamma")], "cat string, label string")
    joined = rel.join_inner(items, cats, "cat")
    assert joined.columns[0] == "cat" and joined.count() == 2
    embedded = {r.label: r.items for r in rel.join_lookup(cats, items, "cat", "cat", "items", ["_id"], "_id").collect()}
    assert [x._id for x in embedded["Alpha"]] == [1, 2] and embedded["Gamma"] == []
    carts = spark.createDataFrame([("u", [3, 9, 3]), ("v", None)], "uid string, ids array<long>")
    resolved = rel.join_id_array(carts, "ids", items, "_id", left_keep=["uid"]).select("uid", "pos", "_id").collect()
    assert sorted(map(tuple, resolved)) == [("u", 0, 3), ("u", 2, 3)]
    assert rel.union_all(items, items).count() == 8


def test_rank_and_top_per_group(items):
    ranked = {r._id: r["rank"] for r in windows.rank_in_group(items, "cat", [F.col("_id").desc()]).collect()}
    assert ranked[2] == 1 and ranked[1] == 2
    best = windows.top_per_group(items, "cat", [F.col("price").desc_nulls_last(), F.col("_id")], 1)
    assert {r.cat: r._id for r in best.collect()} == {"a": 1, "b": 3, None: 4}


def _longest(flags):
    best = cur = 0
    for f in flags:
        cur = cur + 1 if f else 0
        best = max(best, cur)
    return best


def test_longest_run_equals_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for key in ["hot"] * 400 + ["k1"] * 30 + ["k2"] * 5:
        rows.append((key, rng.randrange(40), rng.randrange(1000), rng.random() < 0.6))
    df = spark.createDataFrame(rows, "k string, seg int, o int, flag boolean")
    got = {r.k: r.longest_run for r in windows.longest_run(df, "k", "seg", ["o"], F.col("flag")).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2], not r[3]))
        # ties on (seg, o) with different flags have no defined order; compare on tie-free data only
        if len({(r[1], r[2]) for r in ordered}) == len(ordered):
            want[key] = _longest([r[3] for r in ordered])
    for key, n in want.items():
        assert got.get(key, 0) == n


def test_scalars(spark):
    df = spark.createDataFrame(
        [(date(1879, 5, 1), " +42 ", "True"), (date(1880, 1, 1), "2.5", "true"), (date(2022, 12, 31), "x", None)],
        "d date, t string, f string",
    )
    rows = df.select(
        scalars.decade("d").alias("dec"), scalars.lenient_long("t").alias("n"), scalars.text_flag("f").alias("b")
    ).collect()
    assert [tuple(r) for r in rows] == [(1870, 42, True), (1880, None, None), (2020, None, None)]


def test_flat_map_and_reduce_by_key_with_hot_key(spark):
    lines = spark.createDataFrame([("hot " * 50 + "cold",)] * 40 + [("x y",)], "value string").repartition(6)
    pairs = custom.flat_map(lines, lambda r: ((w, 1) for w in r["value"].split()), "word string, n long")
    out = {r.word: r.n for r in custom.reduce_by_key(pairs, "word", "n", lambda a, b: a + b, "word string, n long").collect()}
    assert out == {"hot": 2000, "cold": 40, "x": 1, "y": 1}


def test_script_map_reduce(spark):
    lines = spark.createDataFrame([("a b a",), ("b c",), ("",)], "value string")
    mapper = "tr ' ' '\\n' | awk 'NF{print $0\"\\t1\"}'"
    reducer = "awk -F'\\t' '{s[$1]+=$2} END{for(k in s) print k\"\\t\"s[k]}'"
    got = {r.key: int(r.value) for r in custom.script_map_reduce(lines, "value", mapper, reducer).collect()}
    assert got == {"a": 2, "b": 2, "c": 1}


def test_connected_components_equal_union_find(spark):
    rng = random.Random(3)
    edges = [(f"t{rng.randrange(60)}", f"t{rng.randrange(60)}") for _ in range(45)] + [("z1", "z2"), ("z2", "z3")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    want = {v: min(group) for group in members.values() for v in group}
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.vertex: r.component for r in connected_components(df, "a", "b").collect()}
    assert got == want


def test_write_if_absent_refuses_an_interrupted_write(spark, scratch_dir):
    import os

    target = f"{scratch_dir}/snap"
    assert sinks.sink_if_absent(spark.range(2), target) is True
    assert sinks.sink_if_absent(spark.range(9), target) is False
    assert spark.read.parquet(target).count() == 2
    os.makedirs(f"{scratch_dir}/broken/_temporary")
    with pytest.raises(RuntimeError):
        sinks.sink_if_absent(spark.range(2), f"{scratch_dir}/broken")


def test_checkpoint_root_reads_the_session_setting(spark):
    from tessera.session import checkpoint_root, run_folder

    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root + "/")


def test_user_functions_see_exact_values(spark):
    """NULL integers arrive as None and large integers unrounded."""
    big = 2**53 + 1
    df = spark.createDataFrame([(None, 1), (None, 2), (big, 3), (big - 1, 4), (None, None)], "k bigint, v bigint")
    seen = custom.flat_map(df, lambda row: [(row["k"], row["v"])], "k bigint, v bigint").collect()
    assert sorted(map(str, map(tuple, seen))) == sorted(map(str, map(tuple, df.collect())))
    summed = custom.reduce_by_key(df.where("v IS NOT NULL").repartition(4), "k", "v", lambda a, b: a + b, "k bigint, v bigint")
    assert {(r.k, r.v) for r in summed.collect()} == {(None, 3), (big, 3), (big - 1, 4)}


def test_reducer_sums_many_values_of_few_keys(spark):
    df = spark.range(200).selectExpr("id % 10 AS k", "id AS v")
    summed = custom.reduce_by_key(df, "k", "v", lambda a, b: a + b, "k bigint, v bigint")
    assert {r.k: r.v for r in summed.collect()} == {k: sum(range(k, 200, 10)) for k in range(10)}


@pytest.mark.parametrize("folder", ["with space", "été", "plain"])
def test_writers_refuse_their_input_folder(spark, scratch_dir, folder):
    source = f"{scratch_dir}/{folder}/t"
    sinks.sink_parquet(spark.range(3), source)
    back = spark.read.parquet(source)
    for target in (source, f"{scratch_dir}/{folder}", scratch_dir, f"file:{source}"):
        with pytest.raises(ValueError, match="overlaps"):
            sinks.sink_csv(back, target)
    sinks.sink_csv(back, f"{source}-copy")
    assert back.count() == 3


def test_paths_without_a_scheme_are_on_the_default_storage(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    try:
        conf.set("fs.defaultFS", "hdfs://names:8020")
        assert sinks.qualified(spark, "/data/a b") == "hdfs://names:8020/data/a%20b"
    finally:
        conf.set("fs.defaultFS", before or "file:///")


def test_replacing_a_partitioned_table_leaves_no_old_partition(spark, scratch_dir):
    for k in (1, 2):
        sinks.sink_parquet(spark.range(2).selectExpr("id", f"{k} AS k"), f"{scratch_dir}/p", partition_by=["k"])
    assert {r.k for r in spark.read.parquet(f"{scratch_dir}/p").collect()} == {2}


def test_lookup_spreads_frequent_keys(spark):
    """A key with most rows reaches many tasks; every row still meets its match once."""
    many = spark.range(5000).select(F.when(F.col("id") % 10 > 0, F.lit(7)).otherwise(F.col("id")).alias("k"), "id")
    one = spark.createDataFrame([(7, "hot"), (10, "ten"), (99, "unused")], "k bigint, name string")
    joined = rel.lookup(many, one, "k", spread="id")
    assert joined.columns == ["k", "id", "name"]
    assert {tuple(r) for r in joined.groupBy("name").count().collect()} == {("hot", 4500), ("ten", 1), (None, 499)}
    assert rel.lookup(many, one, "k", spread="id", how="inner").count() == 4501
