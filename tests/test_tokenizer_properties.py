"""The tokenizers agree with plain-Python statements of their rules on random
lines mixing letters, accents, digits, punctuation and several kinds of space."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.tokenizers import tokens

ALPHABET = list("abcXYZ019_,.'-éÉç") + [" ", " ", "\t", "\r", "\u00a0", " ", "\x0b", "\x1c"]

lines = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=25)

RULES = {
    "whitespace": lambda s: re.findall(r"[^ \t\n\r\f]+", s),
    "unicode_space": lambda s: s.split(),
    "single_space": lambda s: s.split(" "),
    "single_space_nonempty": lambda s: [t for t in s.split(" ") if t],
    "normalized": lambda s: re.findall(r"[a-z0-9_]+", s.lower()),
}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=lines)
def test_tokenizers_match_their_rules(spark, batch):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "i int, value string")
    cols = [tokens("value", mode).alias(mode) for mode in RULES]
    rows = df.select("i", *cols).orderBy("i").collect()
    for row in rows:
        line = batch[row.i]
        for mode, rule in RULES.items():
            assert row[mode] == rule(line), (mode, repr(line))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=lines)
def test_word_counts_sum_to_token_counts(spark, batch):
    from tessera.operators.text import word_count

    df = spark.createDataFrame([(s,) for s in batch], "value string")
    for mode, rule in RULES.items():
        total = word_count(df, "value", mode).agg(F.sum("count")).first()[0] or 0
        assert total == sum(len(rule(s)) for s in batch)
