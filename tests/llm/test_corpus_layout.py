"""Repeated passages, source mixing, shards, neighbours and the whole pipeline."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import hilbert_shards, mixing, repeated_passages, vantage_trees


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def planted(seed=5):
    """Invented documents of which every third holds a passage of 60 words, some with edits."""
    rng = random.Random(seed)
    passage, rows = words(rng, 60), []
    for i in range(30):
        text = words(rng, 200)
        if i % 3 == 0:
            copy = list(passage)
            if i % 2:
                copy[30] = "edited"
            text[50:50] = copy
        rows.append((i, " ".join(text)))
    return rows, " ".join(passage)


def test_passages_are_found_whole(spark):
    rows, _ = planted()
    docs = spark.createDataFrame([*rows, (90, None), (91, ""), (None, rows[0][1])], "doc_id bigint, text string")
    found = repeated_passages.repeated_passages(docs).collect()
    assert {r.doc_id: (r.start, r.length) for r in found} == {i: (50, 60) for i in range(3, 30, 3)}
    assert all(r.source_doc_id < r.doc_id and r.similarity >= 0.8 for r in found)


def test_short_quotes_hide_no_passage(spark):
    """The first document quotes 49 words of a passage that two later ones share whole."""
    rng, rows = random.Random(3), []
    for i in range(0, 120, 3):
        passage = words(rng, 51)
        for k, part in enumerate((passage[1:50], passage, passage)):
            rows.append((i + k, " ".join([*words(rng, 40), *part, *words(rng, 40)])))
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    whole = {(r.doc_id, r.source_doc_id) for r in found if (r.start, r.length) == (40, 51)}
    assert whole == {(i + 2, i + 1) for i in range(0, 120, 3)}


def test_passages_that_overlap_are_cut_whole(spark):
    """The earlier document has a long section twice, the second time with more words after it."""
    rng = random.Random(4)
    section, more, own = words(rng, 200), words(rng, 100), words(rng, 30)
    edited = [w if i % 12 else "edited" for i, w in enumerate(more)]
    source = " ".join([*section, *words(rng, 2000), *section, *more])
    rows = [(0, source), (1, " ".join(section + more + own)), (2, " ".join(section + edited[:90] + own)), (3, " ".join(["again"] * 300)), (4, " ".join(["again"] * 400))]
    kept = {r.doc_id: r.text for r in repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert kept == {0: source, 1: " ".join(own), 2: " ".join(own), 3: rows[3][1]}


def test_one_copy_of_a_passage_stays(spark):
    rows, passage = planted()
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows] + [(90, None, 0), (91, "", 0)], "doc_id bigint, text string, n_chars bigint")
    kept = {r.doc_id: r for r in repeated_passages.without_repeats(docs).collect()}
    assert len(kept) == len(rows) + 2 and kept[0].text == rows[0][1]
    assert [i for i, r in kept.items() if r.text and passage in r.text] == [0]
    assert all(len(r.text.split()) == 200 and r.n_chars == len(r.text) for i, r in kept.items() if 0 < i < 30)


def test_rows_that_share_an_id_keep_their_own_words(spark):
    rng = random.Random(6)
    passage, first, second = words(rng, 60), words(rng, 90), words(rng, 150)
    rows = [(1, " ".join(passage + words(rng, 20))), (2, " ".join(first + passage)), (2, " ".join(second)), (2, None)]
    kept = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, (r.text or "").split()) for r in kept) == sorted([(1, rows[0][1].split()), (2, first), (2, second), (2, [])])


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(words(rng, rng.randrange(1, 60))), rng.choice(["a", "b", "c", "c", "c", None])) for i in range(3000)]
    rows += [(5000, None, "a"), (5001, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.mix(docs).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    assert found and sorted(found) == sorted(mixing.mix(docs.repartition(7)).collect())
    source, taken, target = dict((r[0], r[2]) for r in rows), Counter(), {}
    for r in found:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
    assert sum(target.values()) == pytest.approx(sum(r.size for r in found))
    assert all(abs(taken[s] - t) <= 60 for s, t in target.items())


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490)], "source string, size bigint")
    assert {r.source: round(r.target, 6) for r in mixing.source_targets(sizes).collect()} == {"a": 30, "b": 646.666667, "c": 323.333333}


@pytest.mark.parametrize("rows", [0, 1, 10, 1000])
def test_shards_have_equal_counts(spark, rows):
    docs = spark.range(rows).selectExpr("id AS doc_id", "repeat('x', id % 50) AS text", "IF(id % 3 = 0, NULL, 'en') AS lang", "'s' AS source")
    found = hilbert_shards.shard(docs).collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == rows and all(abs(n - rows / 24) < 1 for n in sizes.values())
    assert sorted((r.shard, r.slot) for r in found) == [(s, k) for s in sorted(sizes) for k in range(sizes[s])]


def test_readers_can_skip_shards(spark):
    """Sources that differ only after a long common beginning; odd rows and a column of a result's name."""
    docs = spark.range(4800).selectExpr(
        "IF(id % 97 = 0, NULL, id) AS doc_id", "IF(id % 89 = 0, NULL, repeat('x', id % 60)) AS text", "IF(id % 2 = 0, 'de', 'en') AS lang",
        "IF(id % 83 = 0, NULL, concat('https://www.example.org/', id % 12)) AS source", "id AS shard",
    )
    docs = docs.union(docs.where("shard < 48"))
    assert hilbert_shards.shard(docs).count() == docs.count()
    placed = hilbert_shards.shard(docs).where("doc_id IS NOT NULL").select("doc_id", F.col("shard").alias("at"))
    held = docs.join(placed, "doc_id").where("source IS NOT NULL").groupBy("at").agg(F.min("source").alias("low"), F.max("source").alias("high")).collect()
    sources = [r.source for r in docs.select("source").distinct().collect() if r.source]
    read = [sum(r.low <= s <= r.high for r in held) for s in sources]
    assert len(sources) == 12 and sum(read) / len(read) <= 12


def test_neighbouring_cells_follow_each_other():
    cells = sorted((hilbert_shards.hilbert_index((a, b, c), 2), (a, b, c)) for a in range(4) for b in range(4) for c in range(4))
    assert [k for k, _ in cells] == list(range(64))
    assert all(sum(abs(x - y) for x, y in zip(p, q)) == 1 for (_, p), (_, q) in zip(cells, cells[1:]))


def test_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vantage_trees, "SHARD_VECTORS", 300)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1000, 8)).round(2)
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (None, [1.0] * 8), (2003, [None] * 8), (2100, [1.0] * 3), (2004, [])]
    odd += [rows[1], rows[1], rows[200]]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = vantage_trees.nearest(df, df.where("vec_id % 100 = 0"), factor=1.0).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 1000, 100):
        away = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        away[q] = np.inf
        expected += [(q, k + 1, int(i)) for k, i in enumerate(np.lexsort((np.arange(1000), away))[:10])]
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == expected


def test_default_factor_finds_nearly_all(spark, monkeypatch):
    monkeypatch.setattr(vantage_trees, "SHARD_VECTORS", 1000)
    vectors = np.random.default_rng(3).normal(size=(3000, 4))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in vantage_trees.nearest(df, df.where("vec_id % 100 = 0")).collect()}
    exact = set()
    for q in range(0, 3000, 100):
        away = ((vectors - vectors[q]) ** 2).sum(axis=1)
        exact |= {(q, int(i)) for i in np.argsort(away)[1:11]}
    assert len(found & exact) >= 0.9 * len(exact)


def test_pipeline_keeps_columns_and_packs(spark, root_small):
    docs = spark.read.parquet(f"{root_small}/documents.parquet")
    packed = corpus_pipeline.run(spark, root_small)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
