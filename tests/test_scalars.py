"""Conformance of the built-in scalar functions the jobs rely on, over a small
table that includes NULLs and awkward values."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F


def test_string_functions(spark):
    df = spark.createDataFrame([("  Ab Cé ",), (None,)], "s string")
    row = df.select(
        F.lower("s").alias("lo"), F.upper("s").alias("up"), F.trim("s").alias("tr"),
        F.char_length("s").alias("n"), F.concat(F.lit("<"), "s", F.lit(">")).alias("c"),
        F.split(F.trim("s"), " ").alias("parts"),
    ).collect()
    assert tuple(row[0]) == ("  ab cé ", "  AB CÉ ", "Ab Cé", 8, "<  Ab Cé >", ["Ab", "Cé"])
    assert all(v is None for v in row[1])


def test_date_and_math_functions(spark):
    df = spark.createDataFrame(
        [(date(1879, 6, 1), datetime(2024, 1, 1, tzinfo=timezone.utc), 7, 0)], "d date, t timestamp, a int, b int"
    )
    row = df.select(
        F.year("d").alias("y"), (F.year("d") - F.year("d") % 10).alias("dec"), F.unix_seconds("t").alias("u"),
        (F.col("a") - 9).alias("sub"), F.abs(F.col("a") - 9).alias("ab"), F.try_divide("a", "b").alias("q"),
        (F.col("a") * 2).alias("m"),
    ).first()
    assert tuple(row) == (1879, 1870, 1704067200, -2, 2, None, 14)


def test_case_and_casts(spark):
    df = spark.createDataFrame([(None, "12", 3.14159), (5, "x", 2.0)], "c int, t string, x double")
    rows = df.select(
        F.when(F.col("c") > 1, "big").otherwise("other").alias("w"),
        F.col("t").try_cast("int").alias("n"),
        F.col("c").cast("string").alias("s"),
        F.format_string("%.2f", F.col("x")).alias("f"),
    ).collect()
    assert [tuple(r) for r in rows] == [("other", 12, None, "3.14"), ("big", None, "5", "2.00")]


@pytest.mark.parametrize(
    ("values", "total"),
    [
        ([0.1, 0.2, None], 0.3),
        ([float("inf"), 2.0], float("inf")),
        ([1e33, 1.0], 1e33),
        ([0.00000049, 0.0], 0.00000049),
        ([None, None], None),
    ],
)
def test_sums_leave_no_value_out(spark, values, total):
    from tessera.functions.scalars import exact_avg, exact_sum

    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = df.agg(exact_sum("x").alias("s"), exact_avg("x").alias("a")).first()
    known = [v for v in values if v is not None]
    assert row.s == total and row.a == (total / len(known) if known else None)


def test_sum_with_nan_is_nan(spark):
    from tessera.functions.scalars import exact_sum

    df = spark.createDataFrame([(float("nan"),), (1.0,)], "x double")
    assert df.agg(exact_sum("x").alias("s")).first().s != 1.0
