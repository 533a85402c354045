import random

import pytest

from tessera.llm import near_duplicates as nd


def runs(text):
    words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, threshold=0.8):
    """Links and smallest connected id per document, by comparing all pairs."""
    sets = {i: runs(t) for i, t in rows}
    links, root = dict.fromkeys(sets, 0), {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                old, new = sorted((root[a], root[b]), reverse=True)
                root = {k: new if v == old else v for k, v in root.items()}
    return {i: (root[i], links[i]) for i in sets}


def made_up_documents():
    """Invented texts: copies, chains of edited copies, short and empty texts."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(30):
        text = [rng.choice(words) for _ in range(120)]
        for _ in range(rng.choice([1, 1, 2, 6])):
            rows.append(" ".join(text))
            text[rng.randrange(120)] = rng.choice(words)
    rows += ["", None, " \n", "one two", "one  two", "one two three", "x " * 3000, "x " * 3000]
    return list(enumerate(rows))


def found(spark, rows):
    docs = spark.createDataFrame([(i, t, -1) for i, t in rows], "doc_id bigint, text string, links int")
    return nd.near_duplicates(docs.repartition(3)).collect()


def test_matches_brute_force(spark):
    rows = made_up_documents()
    assert {r.doc_id: (r.class_id, r.links) for r in found(spark, rows)} == brute_force(rows)


def test_blocks_give_the_same_links(spark, monkeypatch):
    """Groups cut into many blocks find every link once."""
    monkeypatch.setattr(nd, "BLOCK_TEXTS", 2)
    rows = made_up_documents()
    assert {r.doc_id: (r.class_id, r.links) for r in found(spark, rows)} == brute_force(rows)


def test_missing_and_repeated_ids(spark):
    text = "a b c d e f g"
    rows = found(spark, [(4, text), (4, text), (None, text), (None, "p q"), (7, "z")])
    assert sorted((r.doc_id or 0, r.class_id or 0) for r in rows) == [(0, 0), (0, 4), (4, 4), (4, 4), (7, 7)]
    assert found(spark, []) == []


def test_one_of_each_class_stays(spark):
    text = "a b c d e f g"
    rows = [(4, text, "s"), (4, text, "s"), (9, text, "t"), (None, text, "u"), (None, "p q", None), (7, None, "t"), (8, "", "t")]
    kept = nd.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect() if r.text) == [(0, text), (0, "p q"), (4, text)]
    assert kept.count() == 5 and kept.columns == ["doc_id", "text", "source"]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_prefix_reaches_the_recall(threshold):
    n = nd.prefix_length(threshold, 0.999)
    assert n == 1 or 1 - (1 - threshold**n) ** nd.TREES >= 0.999
