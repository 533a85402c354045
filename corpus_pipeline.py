"""From raw documents to packed training sequences, in five stages.

Every stage works on all documents that the one before kept. ``run`` writes each
result to the shared checkpoint folder, so that a later stage reads a table instead
of computing its inputs again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.mixing import mixed_documents
from tessera.llm.near_duplicates import keep_one_of_each
from tessera.llm.packing import piece_checksums
from tessera.llm.repeated_passages import without_repeats
from tessera.llm.storage import materialized
from tessera.llm.toxicity import without_toxic

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def reject_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that a lexicon learned from ``labels`` does not find toxic."""
    return without_toxic(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of tokenized documents, with their places in sequences of 4096 tokens."""
    return piece_checksums(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies ``STAGES`` in order to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, tables), f"corpus-{name}")
    return docs
