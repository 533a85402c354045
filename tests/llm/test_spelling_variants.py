import random
import re
import zlib
from collections import Counter

from tessera.llm.spelling_variants import LONGEST, disjoint_pair, spelling_variants

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def brute_force(rows):
    """Every word compared with every other one."""
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(SMALL)
            code = zlib.crc32(f"{doc_id}:{run}".encode()) if doc_id is not None else 1
            if code % 31 == 0:
                run = run[: code % len(run)] + run[code % len(run) + 1 :]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    found, form = {}, {}
    for word, n in counts.items():
        others = sorted((-m, w) for w, m in counts.items() if near(w, word))
        if others and -others[0][0] >= 10 * n:
            form[word] = others[0][1]
        found[word] = (n, len(others))
    rows = set()
    for word, (n, n_near) in found.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, n_near, counts.get(form.get(word))))
    return rows


def check(spark, rows):
    docs = spark.createDataFrame([(i, t, -1) for i, t in rows], "doc_id bigint, text string, n int")
    got = [tuple(r) for r in spelling_variants(docs.repartition(3)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows)
    return got


def test_matches_brute_force(spark):
    """Invented words of few syllables, so that many of them are near each other."""
    rng = random.Random(5)
    parts = ["an", "na", "Ér", "ére", "tion", "th", "aa", "ÿ", "o"]
    words = ["".join(rng.choices(parts, k=rng.choice([3, 4, 5]))) for _ in range(150)]
    rows = [(i, "-".join(rng.choices(words, weights=[1 / (k + 1) ** 1.5 for k in range(150)], k=200))) for i in range(60)]
    got = check(spark, rows)
    assert any(form for _, form, *_ in got) and max(n for *_, n, _ in got) >= 3


def test_forms_lead_to_the_last_one(spark):
    text = " ".join(["lettersx"] * 2 + ["letters"] * 25 + ["letterz"] * 300)
    assert {(r[0], r[1], r[2]) for r in check(spark, [(None, text)])} == {
        ("lettersx", "letters", "letterz"),
        ("letters", "letterz", "letterz"),
        ("letterz", None, "letterz"),
    }


def test_odd_rows(spark):
    """Nulls, empty texts, repeated ids, words of one letter over and over, and very long words."""
    rng = random.Random(6)
    long = "".join(rng.choices("abcdefgh", k=20_000))
    at_limit = long[:LONGEST]
    words = [long, long[:9000] + long[9001:], "a" * 30, "a" * 31, at_limit, at_limit + "x", at_limit + "xy", long[1:]]
    rows = [(1, None), (2, ""), (3, "…"), (None, " ".join(words)), (None, " ".join(words)), (7, "Ångström\nångström"), (7, "ÅNGSTRöM")]
    assert len(check(spark, rows)) == 9
    assert check(spark, []) == []


def test_pivots_are_the_rarest_that_do_not_overlap():
    assert disjoint_pair([(0, 5), (1, 1), (2, 4), (5, 9)]) == (0, 2)
    assert disjoint_pair([(0, 50), (1, 1), (2, 40), (5, 9)]) == (1, 5)
