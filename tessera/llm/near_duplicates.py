"""Near-duplicate documents: a Jaccard join on runs of five words.

Candidates come from a MinHash LSH forest. Each tree labels a text with a
sequence of minimum hashes; texts under one node of the label trie share a
prefix. The prefix is shortened until the chance that two texts at the threshold
meet in some tree reaches the target recall (``prefix_length``). Every candidate
is then verified on its exact sets of word runs.

What keeps hot groups apart:

* Texts with equal words are one class, verified once however many copies exist.
* A trie node links its texts to its smallest one, so ``n`` texts under a node
  give ``n - 1`` rows, not all pairs. Connected nodes form a candidate group.
* A large candidate group is cut into blocks of bounded size and every pair of
  blocks is verified by a task of its own. Links are counted where they are
  found; pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import broadcast_if_small, in_small_batches, materialized
from tessera.llm.word_arrays import mixed, plain, shingle_hashes, slices, word_hashes
from tessera.operators.graph import connected_components

RUN = 5
TREES = 20
LONGEST_PREFIX = 12
#: Words and texts that one task verifies against each other at a time.
BLOCK_WORDS = 500_000
BLOCK_TEXTS = 2_000


def prefix_length(threshold: float, recall: float, trees: int = TREES, longest: int = LONGEST_PREFIX) -> int:
    """The longest label prefix under which two texts of similarity ``threshold``
    meet in at least one tree with probability ``recall``."""
    for length in range(longest, 1, -1):
        if 1 - (1 - threshold**length) ** trees >= recall:
            return length
    return 1


def signatures(docs: DataFrame, prefix: int) -> DataFrame:
    """Per row: ``doc_id``, ``words``, two 64-bit digests of its word sequence and
    the key of its trie node in each tree. Rows without words are left out."""
    rng = np.random.default_rng(11)
    factors = (rng.integers(0, 2**31, (TREES, prefix)) * 2 + 1).astype(np.uint32)
    shifts = rng.integers(0, 2**32, (TREES, prefix)).astype(np.uint32)

    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n, texts in slices(batch.column(1)):
                words, offsets = word_hashes(texts)
                counts = np.diff(offsets)
                full = np.flatnonzero(counts)
                if not len(full):
                    continue
                places = np.arange(len(words), dtype=np.uint64) - np.repeat(offsets[:-1], counts).astype(np.uint64)
                placed = mixed(words + places * np.uint64(0xD6E8FEB86659FD93))
                runs, run_offsets = shingle_hashes(words, offsets, RUN)
                short = (runs >> np.uint64(32)).astype(np.uint32)
                at = run_offsets[:-1][full]
                keys = np.empty((len(full), TREES), np.int64)
                for tree in range(TREES):
                    key = np.full(len(full), tree + 1, np.uint64)
                    for a, b in zip(factors[tree], shifts[tree], strict=True):
                        key = mixed(key * np.uint64(31) + np.minimum.reduceat(short * a + b, at))
                    keys[:, tree] = key.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, n).take(pa.array(full)),
                        pa.array(counts[full], pa.int64()),
                        pa.array(np.add.reduceat(placed, offsets[:-1][full]).view(np.int64)),
                        pa.array(np.add.reduceat(mixed(placed), offsets[:-1][full]).view(np.int64)),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(len(full) + 1, dtype=np.int32) * TREES), pa.array(keys.ravel())
                        ),
                    ],
                    names=["doc_id", "words", "digest", "digest2", "nodes"],
                )

    schema = "doc_id bigint, words bigint, digest bigint, digest2 bigint, nodes array<bigint>"
    return in_small_batches(docs).select(F.col("doc_id").cast("bigint"), "text").mapInArrow(signed, schema)


def verify(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Exact similarities inside a task's candidate groups: per text, the number of
    documents it is linked to and the smallest text it is connected with here."""
    found = []
    for _, texts in group.groupby("component", sort=False):
        if len(texts) < 2:
            continue
        words, offsets = word_hashes(plain(pa.array(texts["text"], pa.large_string())))
        runs, offsets = shingle_hashes(words, offsets, RUN)
        sets = [np.unique(runs[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        sizes = np.array([len(x) for x in sets])
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        begins = np.cumsum(sizes) - sizes
        ids, copies, blocks = (texts[c].to_numpy() for c in ("doc_id", "copies", "block"))
        across = bool((texts["low"] != texts["high"]).iloc[0])
        root = ids.copy()
        links = np.zeros(len(ids), np.int64)
        marks = np.zeros(codes.max() + 1, np.int64)
        for k in range(len(ids)):
            own = codes[begins[k] : begins[k] + sizes[k]]
            marks[own] = 1
            common = np.add.reduceat(marks[codes], begins)
            marks[own] = 0
            near = (common >= threshold * (sizes + sizes[k] - common)) & (ids != ids[k])
            if across:
                near &= blocks != blocks[k]
            if near.any():
                links[k] = copies[near].sum()
                joined = np.isin(root, np.append(root[near], root[k]))
                root[joined] = root[joined].min()
        kept = links > 0
        found.append(pd.DataFrame({"doc_id": ids[kept], "links": links[kept], "root": root[kept]}))
    return pd.concat(found) if found else pd.DataFrame({"doc_id": [], "links": [], "root": []}, dtype="int64")


def candidate_groups(texts: DataFrame) -> DataFrame:
    """``doc_id, component`` of the texts that share a trie node with another one,
    where nodes that share a text belong to one group."""
    under = texts.select("doc_id", F.explode("nodes").alias("node"))
    heads = under.groupBy("node").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head < last")
    edges = under.join(heads, "node").where("doc_id > head").select("doc_id", "head").distinct()
    return connected_components(edges, "doc_id", "head").select(F.col("vertex").alias("doc_id"), "component")


def task_groups(members: DataFrame) -> DataFrame:
    """Deals candidate groups (``doc_id, component, words, copies``) to tasks: small
    groups share a task, and a large one is cut into blocks that meet pairwise.
    Adds ``bin, low, high, block``; a text appears once per task it takes part in."""
    size = members.groupBy("component").agg(F.sum("words").alias("w"), F.count("*").alias("n"))
    size = size.select(
        "component", "w", F.ceil(F.greatest(F.col("w") / BLOCK_WORDS, F.col("n") / BLOCK_TEXTS)).alias("blocks")
    )
    bins = (size.where("blocks = 1").agg(F.sum("w")).first()[0] or 0) // BLOCK_WORDS + 1
    dealt = members.join(size, "component").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).select(
        "doc_id",
        "component",
        "copies",
        "block",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(-1 - F.col("component")).alias("bin"),
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    )


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``; other columns are ignored):
    ``doc_id``, ``class_id`` (the smallest id connected with it through links),
    ``text_id`` (the smallest id with the same words) and ``links``, the number of
    documents at least ``threshold`` similar to it, copies included.

    Similarity is the Jaccard coefficient of the sets of five-word runs; a text with
    fewer words is one run. A null text, or one without words, has no links and is its
    own class. Rows that share an id count as versions of one document. Rows without
    an id get the class of the identified texts they equal, else null. An empty table
    gives no rows."""
    signed = materialized(signatures(docs, prefix_length(threshold, recall)), "near-duplicates")
    same = ["digest", "digest2"]
    classes = materialized(
        signed.groupBy(*same).agg(F.min("doc_id").alias("text_id"), F.count("*").alias("copies")), "near-duplicates"
    )
    texts = (
        signed.join(classes, same)
        .where("doc_id = text_id")
        .withColumn("version", F.row_number().over(Window.partitionBy("doc_id", *same).orderBy("words")))
        .where("version = 1")
    )
    members = texts.select("doc_id", "words", "copies").join(candidate_groups(texts), "doc_id")
    groups = materialized(task_groups(materialized(members, "near-duplicates")), "near-duplicates")
    verified = materialized(
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .join(broadcast_if_small(groups), "doc_id")
        .groupBy("bin", "low", "high")
        .applyInPandas(lambda group: verify(group, threshold), "doc_id bigint, links bigint, root bigint"),
        "near-duplicates",
    )
    connected = connected_components(verified, "doc_id", "root")
    links = verified.groupBy(F.col("doc_id").alias("text_id")).agg(F.sum("links").alias("links"))
    described = (
        classes.join(links, "text_id", "left")
        .join(connected.withColumnRenamed("vertex", "text_id"), "text_id", "left")
        .select(
            *same,
            "text_id",
            F.coalesce("component", "text_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    with_words = signed.join(described, same).select("doc_id", "class_id", "text_id", "links")
    wordless = docs.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))).select(
        F.col("doc_id").cast("bigint"),
        F.col("doc_id").cast("bigint").alias("class_id"),
        F.col("doc_id").cast("bigint").alias("text_id"),
        F.lit(0).cast("bigint").alias("links"),
    )
    return with_words.unionByName(wordless)


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate class, stored once.
    Rows without an id cannot be told apart and stay."""
    found = near_duplicates(docs, threshold).where("doc_id IS NOT NULL").groupBy("doc_id")
    marked = found.agg(F.max(F.expr("doc_id <> class_id")).alias("_drop"), F.count("*").alias("_rows"))
    marked = materialized(marked.where("_drop OR _rows > 1"), "near-duplicates")
    alone = docs.join(broadcast_if_small(marked), "doc_id", "left_anti")
    repeated = docs.join(broadcast_if_small(marked.where("NOT _drop")), "doc_id")
    version = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    first = repeated.withColumn("_version", version).where("_version = 1")
    return alone.select(*docs.columns).unionByName(first.select(*docs.columns))


def document_links(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
