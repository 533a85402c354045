import math
import random
import re
from collections import Counter

import pytest

from tessera.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(SMALL) for t in TERM.findall(text or "")]


def brute_force(docs, items, k):
    """Scores of all documents for every item, computed one by one."""
    counted = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    total = sum(c.total() for _, c in counted)
    having = Counter(t for _, c in counted for t in c)
    rows = []
    for item_id, text in items:
        if item_id is None:
            continue
        scores = []
        for i, c in counted:
            m = 25 + 75 * c.total() * len(counted) // total
            score = 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * having[t] + 1)))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scores.append((-score, i))
        rows += [(item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def found(spark, docs, items, k=10):
    docs = spark.createDataFrame([(i, t, -1) for i, t in docs], "doc_id bigint, text string, score int")
    items = spark.createDataFrame([(i, t, -1) for i, t in items], "item_id bigint, text string, doc_id int")
    return sorted(tuple(r) for r in lexical_search.search(docs.repartition(3), items, k).collect())


def made_up_table(n):
    """Invented texts over a skewed vocabulary, with repeats, and queries taken from them."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "ça", "X1", "𝄞"]
    weights = [1 / (k + 1) for k in range(len(words))]
    docs = [(i, rng.choice([" ", "-", "\0"]).join(rng.choices(words, weights, k=rng.choice([3, 20, 60])))) for i in range(n)]
    docs += [(n + i, docs[i][1]) for i in range(20)]
    return docs, [(i, " ".join(rng.choices(words, k=8))) for i in range(25)] + [(90, docs[3][1])]


@pytest.mark.parametrize("sizes", [{}, {"CHUNK": 300, "BLOCK": 2, "WORTHWHILE": 1, "SEEDS": 30}, {"QUERY_CHARS": 300}])
def test_matches_brute_force(spark, monkeypatch, sizes):
    """With one index a task, with many small blocks, and with queries searched in parts."""
    for name, size in sizes.items():
        monkeypatch.setattr(lexical_search, name, size)
    docs, items = made_up_table(400)
    assert found(spark, docs, items) == brute_force(docs, items, 10)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "?! --"), (None, "apple pie"), (4, "Apple"), (5, "apple"), (5, "apple"), (6, "pear " * 50_000)]
    items = [(1, "APPLE"), (2, "pear apple pear"), (3, None), (4, ""), (5, "unknown"), (None, "apple")]
    assert found(spark, docs, items) == brute_force(docs, items, 10)
    assert found(spark, [], items) == []
    assert found(spark, docs, []) == []
