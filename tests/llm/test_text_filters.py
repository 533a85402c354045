"""Quality rules, licence notices, toxicity and the quality classifier."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm import licenses, quality_classifier, quality_rules, toxicity

ODD = ["", None, " \n\t", "one two", "a b c a b c", "a a a a a", "x\n\nx\n y\nx", "#1 $2 a|b c", "é " * 3000]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, i, True) for i, t in enumerate(texts)], "doc_id bigint, text string, n_words int, kept boolean")


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_match_brute_force(spark, root_small):
    texts = ODD + [r.text for r in spark.read.parquet(f"{root_small}/documents.parquet").collect()]
    for row in quality_rules.judge(documents(spark, texts)).collect():
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert found == counts(texts[row.doc_id])
        assert row.base_failed == (found[0] < 50 or 100 * found[4] > 50 * found[0])
        assert not (row.base_failed and row.kept)


def test_rules_agree_with_labels(spark, root_small):
    judged = quality_rules.judge(spark.read.parquet(f"{root_small}/documents.parquet")).where("NOT base_failed")
    labelled = judged.join(spark.read.parquet(f"{root_small}/labels.parquet"), "doc_id")
    assert labelled.where(F.col("kept").cast("int") != F.col("quality")).count() <= 0.02 * labelled.count()


def test_license_notices(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    texts = [*ODD, f"words here\n{notice}\nmore words", notice.upper(), "Released under the MIT License", "Released on the moon"]
    rows = licenses.license_notices(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [(9, "Apache-2.0"), (10, "Apache-2.0"), (11, "MIT")]
    assert licenses.license_notices(documents(spark, [])).collect() == []


def test_whole_and_enclosed_license_notices(spark):
    grant = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    notice = "Licensed under the Apache License, Version 2.0"
    texts = [
        f"MIT License\n\nCopyright (c) 2020 The Example Authors\n\n{grant}\n\nThe above copyright notice shall be included.",
        grant.replace("\n", " "),
        f"Copyright 2020 The Example Authors. All rights reserved. {notice}. More words of the same line follow here.",
        f"{notice}. Some words of the text between them, and more of these. Released under the MIT License.",
    ]
    rows = licenses.license_notices(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [(0, "MIT"), (1, "MIT"), (2, "Apache-2.0"), (3, "Apache-2.0"), (3, "MIT")]
    passages = {(r.doc_id, r.license): r.passage for r in rows}
    assert passages[0, "MIT"].rstrip(":") == grant.rstrip(":") and passages[2, "Apache-2.0"].rstrip(".") == notice


def test_every_notice_is_told_apart(spark):
    """Each template inside other words, wrapped over lines, gives its own licence and no other."""
    texts = [f"Some words before. {text.replace(' the ', chr(10) + 'the ')}\n\nOther words after it." for _, text in licenses.TEMPLATES]
    found = {}
    for r in licenses.license_notices(documents(spark, texts)).collect():
        found.setdefault(r.doc_id, []).append(r.license)
    assert found == {i: [name] for i, (name, _) in enumerate(licenses.TEMPLATES)}


def test_context_changes_a_clause():
    """Invented sentences; the lexicon holds one insult."""
    score = toxicity.scorer({"idiot": 1.0})
    assert score("You are an idiot.") > score("An idiot.") >= toxicity.TOXIC_FROM
    assert score("You are not an idiot.") < 0.5 > score("Somebody said idiot.")
    assert score("") == score("Nothing here.") == 0


def test_lone_listed_words_reject_nothing():
    """Invented sentences; the lexicon is the built-in list, of which labels have shown nothing."""
    score = toxicity.scorer(dict.fromkeys([*toxicity.INSULTS, *toxicity.THREATS], toxicity.LISTED))
    manual = "How to kill the process on port 80. The team are sore losers."
    assert 0 < score(manual) < toxicity.TOXIC_FROM
    assert score(manual * 1000) == score(manual)
    assert score("You are an idiot.") >= toxicity.TOXIC_FROM and score("Scum and bastard!") >= toxicity.TOXIC_FROM


def test_toxicity_on_held_out_labels(spark, root_small):
    large = os.path.join(os.path.dirname(root_small), "sf0.1")
    labels = spark.read.parquet(f"{large}/labels.parquet")
    scored = toxicity.document_toxicity(spark, large).join(labels, "doc_id").where("held_out AND toxic IS NOT NULL")
    right = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert right[1, 1] >= 0.9 * (right[1, 1] + right.get((1, 0), 0))
    assert right.get((0, 1), 0) <= 0.01 * right[0, 0]


def test_odd_texts_are_not_toxic(spark):
    labels = spark.createDataFrame([(3, 1), (None, 1), (4, None)], "doc_id bigint, toxic int")
    docs = documents(spark, ODD)
    assert toxicity.without_toxic(docs, labels).columns == docs.columns
    assert toxicity.without_toxic(docs, labels).count() == len(ODD)


def test_classifier_on_held_out_labels(spark, root_small):
    """Learned from half of the labels, right on the other half."""
    docs = spark.read.parquet(f"{root_small}/documents.parquet")
    labels = spark.read.parquet(f"{root_small}/labels.parquet")
    scored = quality_classifier.score_quality(docs, labels.where("doc_id % 2 = 0"))
    held_out = scored.join(labels.where("doc_id % 2 = 1"), "doc_id")
    assert scored.count() == docs.count()
    assert held_out.where("predicted = quality").count() >= 0.9 * held_out.count()


def test_classifier_learns_from_the_source(spark):
    """Texts are alike here, so that only the source tells good ones from others."""
    rows = [(i, "some words of a text", "en", "good" if i % 3 else "poor", i) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, quality int")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 4)], "doc_id bigint, quality int")
    found = {r.doc_id: r.predicted for r in quality_classifier.score_quality(docs, labels).collect()}
    assert found == {i: int(i % 3 > 0) for i in range(300)}


@pytest.mark.parametrize(("known", "score"), [([], 1 / 2), ([(3, 1)], 2 / 3), ([(3, 0), (4, 0), (5, None), (99, 1)], 1 / 4)])
def test_classifier_without_both_classes(spark, known, score):
    """Every document gets the share of good labels, drawn towards one half."""
    labels = spark.createDataFrame(known, "doc_id bigint, quality int")
    rows = quality_classifier.score_quality(documents(spark, ODD), labels).collect()
    assert [r.doc_id for r in sorted(rows)] == list(range(len(ODD)))
    assert {round(r.score, 6) for r in rows} == {round(score, 6)}
    assert quality_classifier.score_quality(documents(spark, []), labels).collect() == []


def test_classifier_with_few_labels(spark):
    """One document of each class is enough; nulls and repeated ids have a score too."""
    docs = spark.createDataFrame([(1, "a b"), (1, None), (None, "x"), (2, "# $ %"), (3, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0)], "doc_id bigint, quality int")
    rows = quality_classifier.score_quality(docs, labels).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
