import random
import re

import numpy as np
import pandas as pd
import pytest

from tessera.llm import odd_sketches

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows):
    """Set size, smallest connected id and verdict of every document, from all pairs."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(SMALL))
        sets[i] = set(zip(words, words[1:], strict=False)) or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {(i, len(sets[i]), root[i], root[i] == i) for i in sets}


def found(spark, rows):
    docs = spark.createDataFrame([(i, t, -1) for i, t in rows], "doc_id bigint, text string, n_shingles int")
    return [tuple(r) for r in odd_sketches.near_duplicates(docs.repartition(3)).collect()]


def made_up_documents():
    """Invented texts: copies, chains of copies edited again and again, pages that share a
    part just too small to link them, short and empty texts."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        text = rng.choices(words, k=90)
        for _ in range(rng.choice([1, 2, 12])):
            texts.append(" ".join(text))
            for _ in range(4):
                text[rng.randrange(90)] = rng.choice(words)
    shared = rng.choices(words, k=85)
    texts += [" ".join(shared + rng.choices(words, k=rng.randrange(6, 16))) for _ in range(30)]
    texts += ["", None, " \n", "One", "one", "one two", "ONE  two", "é É", "é é", "x " * 3000, "x " * 2000]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("block", "offers"), [(2000, 32), (3, 2)])
def test_matches_brute_force(spark, monkeypatch, block, offers):
    """Also when buckets are cut into tiny blocks and members offer few partners at a time."""
    monkeypatch.setattr(odd_sketches, "BLOCK", block)
    monkeypatch.setattr(odd_sketches, "OFFERS", offers)
    rows = made_up_documents()
    got = found(spark, rows)
    assert len(got) == len(rows)
    assert set(got) == brute_force(rows)


def test_no_pairs_are_written_for_texts_below_the_threshold(spark, monkeypatch):
    """Invented texts that are all almost similar enough, and others that are like no text: pairs are
    compared where the texts meet, and the other texts stay where they are."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(5000)]
    shared = rng.choices(words, k=88)
    rows = list(enumerate([" ".join(shared + rng.choices(words, k=12)) for _ in range(60)] + [" ".join(rng.choices(words, k=100)) for _ in range(200)]))
    written, store = [], odd_sketches.materialized

    def counted(df, name):
        stored = store(df, name)
        if {"other", "text"} & set(stored.columns):
            written.append(stored.count())
        return stored

    monkeypatch.setattr(odd_sketches, "materialized", counted)
    assert set(found(spark, rows)) == brute_force(rows)
    assert max(written) < 60 * 59 / 2 / 4


def test_missing_and_repeated_ids(spark):
    text = "a b c d"
    rows = found(spark, [(4, text), (4, text), (None, text), (None, None), (7, text), (8, "z")])
    assert sorted(rows, key=str) == sorted(
        [(4, 3, 4, True), (4, 3, 4, True), (None, 3, None, True), (None, 0, None, True), (7, 3, 4, False), (8, 1, 8, True)], key=str
    )
    assert found(spark, []) == []


def test_versions_without_words_join_nothing():
    """Rows made up for the test: id 2 has two versions, one of them blank."""
    rows = [(1, "a b c", 1), (2, " ", 2), (2, "A b c", 2), (3, "x", 3), (4, None, 4), (5, "a b c", 1)]
    members = pd.DataFrame(rows, columns=["doc_id", "text", "component"]).assign(block=0, low=0, high=0, buckets=[[7, 8]] * len(rows))
    links = odd_sketches.joining_links(members, 0.8)
    assert links.to_numpy().tolist() == [[2, 1]]


@pytest.mark.parametrize("size", [20, 300, 5000])
def test_sketches_tell_similar_sets(size):
    """Sets at the threshold stay within the bound; large sets far below it do not."""
    rng = np.random.default_rng(size)

    def differing(common):
        hashes = rng.integers(0, 2**64, 2 * size - common, dtype=np.uint64)
        pair = [np.sort(hashes[:size]), np.sort(hashes[size - common :])]
        (a, x), (b, y) = (odd_sketches.odd_sketches(s, np.zeros(size, np.int64), 1) for s in pair)
        limit = odd_sketches.most_bits(2 * size, a[0] + b[0], 0.8, np.exp, np.sqrt)
        return np.bitwise_count((x ^ y).view(np.uint64)).sum() - limit

    at_threshold = -(-size * 8 // 9)
    assert max(differing(at_threshold) for _ in range(50)) <= 0
    if size > 20:
        assert min(differing(size // 2) for _ in range(50)) > 0
