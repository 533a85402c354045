"""Shards cut from a Hilbert curve through several metadata dimensions.

Documents are ordered along the curve by source, language and size and cut into
runs of equal row counts, so each shard covers a compact box of all dimensions and
readers can skip files by their minima and maxima. Every step is a DataFrame
operation; only rows per curve cell are ever summed up in order, never documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import materialized
from tessera.operators.windows import ranked_with_sum

BITS = 4
DIMENSIONS = ("source", "lang", "size")
#: Parts that each cell is numbered in, at least, and rows a part has if one cell holds them
#: all, so that a cell with many rows is shared by many tasks.
PARTS, PART_ROWS = 64, 1_000_000


def hilbert_index(point: tuple[int, ...], bits: int) -> int:
    """Place of a grid point on the Hilbert curve that fills the grid."""
    x, top = list(point), 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(len(x)):
            if x[i] & q:
                x[0] ^= q - 1
            else:
                swap = (x[0] ^ x[i]) & (q - 1)
                x[0] ^= swap
                x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, q = 0, top
    while q > 1:
        if x[-1] & q:
            flip ^= q - 1
        q >>= 1
    x = [v ^ flip for v in x]
    return sum((v >> b & 1) << (b * len(x) + len(x) - 1 - i) for i, v in enumerate(x) for b in range(bits))


def curve() -> str:
    """The curve index of every cell as three hexadecimal digits, in cell order."""
    side = range(1 << BITS)
    return "".join(f"{hilbert_index((a, b, c), BITS):03x}" for a in side for b in side for c in side)


def steps(rows: DataFrame, name: str) -> Column:
    """The place of column ``name`` on its side of the grid: how many sixteenths of all rows
    have a smaller value. Whole values are compared, so long common beginnings do no harm;
    null comes first. Only the least value of each step reaches the driver."""
    values = rows.where(F.col(name).isNotNull()).groupBy(name).agg(F.count("*").alias("n"))
    placed = ranked_with_sum(values, [F.col(name).asc()], "n").withColumn("step", F.expr(f"before * {1 << BITS} div total"))
    place, last = F.lit(0), 0
    for step, least in placed.groupBy("step").agg(F.min(name)).orderBy("step").collect():
        place += F.when(F.col(name) >= F.lit(least), step - last).otherwise(0)
        last = step
    return place


def shard(docs: DataFrame, shards: int = 24) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text, lang, source``; other columns are
    ignored): ``doc_id, size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``hilbert`` (its cell on the curve), ``shard`` and ``slot`` (its place there).
    Row counts of shards differ by one at most. A null text counts as empty; missing
    metadata sort first; rows without an id are placed like others; an empty table
    gives no rows."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialized(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            "source",
            "lang",
        ),
        "hilbert-shards",
    )
    cell = F.lit(0)
    for name in DIMENSIONS:
        cell = cell * (1 << BITS) + steps(rows, name)
    index = F.conv(F.substring(F.lit(curve()), (cell * 3 + 1).cast("int"), F.lit(3)), 16, 10).cast("int")
    part = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(max(PARTS, rows.count() // PART_ROWS)))
    celled = rows.select("doc_id", "size", "text_crc32", index.alias("hilbert"), part.alias("part"))

    counts = celled.groupBy("hilbert", "part").agg(F.count("*").alias("n"))
    cells = counts.groupBy("hilbert").agg(F.sum("n").alias("n"))
    earlier = (Window.unboundedPreceding, -1)
    cells = cells.select(
        "hilbert",
        F.coalesce(F.sum("n").over(Window.orderBy("hilbert").rowsBetween(*earlier)), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    within = Window.partitionBy("hilbert").orderBy("part").rowsBetween(*earlier)
    starts = counts.withColumn("inside", F.coalesce(F.sum("n").over(within), F.lit(0))).join(cells, "hilbert")
    starts = starts.select("hilbert", "part", (F.col("before") + F.col("inside")).alias("start"), "total")

    number = F.row_number().over(Window.partitionBy("hilbert", "part").orderBy("doc_id", "text_crc32")) - 1
    ranked = celled.withColumn("number", number).join(starts, ["hilbert", "part"])
    ranked = ranked.withColumn("rank", F.col("start") + F.col("number"))
    ranked = ranked.withColumn("shard", F.expr(f"rank * {shards} div total").cast("int"))
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return ranked.select("doc_id", "size", "text_crc32", "hilbert", "shard", (F.col("rank") - first).alias("slot"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard and slot, with equal row counts per shard."""
    return shard(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "hilbert",
    )
