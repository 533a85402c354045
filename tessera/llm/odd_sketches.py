"""Near duplicates by two-word runs, found by MinHash bands and sifted by odd sketches.

A text's set holds its distinct runs of two words. Texts are linked if their sets have a
Jaccard similarity of at least the threshold; links connect them into components.

1. Texts with equal sets are one class, represented by its smallest id.
2. Classes that agree in all minima of a band share a bucket. Buckets with the same members
   are looked at once.
3. A class's odd sketch is a bitmap of parities: of each of ``BINS`` parts of the hash range the
   smallest hash flips one bit. The bits in which two sketches differ tell how many of these
   minima differ, the more precisely the more similar the sets are. Pairs that differ too much
   are dropped before any text is read; the margin is four standard deviations.
4. All pairs left are verified on their full sets.

In a bucket of many copies nearly everything is linked to its first member, so that pairs
with it come first, one for each member. Only buckets that these links do not connect are
compared pair by pair, and only across components. Their texts meet in one task, in blocks of
bounded size where there are many. There sketches sift the pairs and full sets verify those left
at once, so that no link between components is lost and pairs are never written out.
Only texts that share a bucket with others are moved between tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import broadcast_if_small, in_small_batches, materialized
from tessera.llm.word_arrays import SMALL_LETTERS, mixed, plain, shingle_hashes, slices, translated, word_hashes
from tessera.operators.graph import connected_components
from tessera.operators.relational import lookup

RUN = 2
BANDS, ROWS = 30, 5
#: Samples of an odd sketch and its bits.
BINS, BITS = 4096, 4096
#: Members of a block and bytes of their texts, on average; one task compares at most two blocks with each other.
BLOCK, BLOCK_BYTES = 2_000, 8_000_000
#: With so many partners a member's full set is compared at first, and with so many times more after each look.
OFFERS = 4

SKETCHED = "doc_id bigint, n_shingles bigint, digest bigint, digest2 bigint, bands array<bigint>, samples int, sketch array<bigint>"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of each text (from ``plain``), rising, and their offsets."""
    runs, offsets = shingle_hashes(*word_hashes(translated(texts, SMALL_LETTERS)), RUN)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    return runs[new], np.searchsorted(text[new], np.arange(len(offsets)))


def odd_sketches(sets: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of samples and sketch of each of ``n`` texts; ``sets`` rise within a text."""
    part = text * BINS + (sets >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    sampled = np.append(True, part[1:] != part[:-1])
    bit = (mixed(sets[sampled]) % np.uint64(BITS)).astype(np.int64)
    flipped, times = np.unique(text[sampled] * BITS + bit, return_counts=True)
    flipped = flipped[times % 2 == 1]
    sketch = np.zeros(n * BITS // 64, np.uint64)
    np.bitwise_or.at(sketch, flipped // 64, np.uint64(1) << (flipped % 64).astype(np.uint64))
    return np.bincount(text[sampled], minlength=n), sketch.view(np.int64).reshape(n, BITS // 64)


def sketched(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the size and two digests of its set, the keys of its
    bands, and its odd sketch. Texts without words have a size of 0 and no bands."""
    rng = np.random.default_rng(12)
    factors = (rng.integers(0, 2**31, (BANDS, ROWS)) * 2 + 1).astype(np.uint32)
    shifts = rng.integers(0, 2**32, (BANDS, ROWS)).astype(np.uint32)

    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n, texts in slices(batch.column(1)):
                sets, offsets = shingle_sets(texts)
                sizes = np.diff(offsets)
                full = np.flatnonzero(sizes)
                at = offsets[:-1][full]
                digests, samples = np.zeros((2, n), np.int64), np.zeros(n, np.int64)
                keys, sketch = np.zeros((len(full), BANDS), np.int64), np.zeros((n, BITS // 64), np.int64)
                if len(full):
                    digests[:, full] = [np.add.reduceat(mixed(sets + np.uint64(k)), at).view(np.int64) for k in (1, 2)]
                    samples, sketch = odd_sketches(sets, np.repeat(np.arange(n), sizes), n)
                    short = (sets >> np.uint64(8)).astype(np.uint32)
                    for band in range(BANDS):
                        key = np.full(len(full), band + 1, np.uint64)
                        for a, b in zip(factors[band], shifts[band], strict=True):
                            key = mixed(key * np.uint64(31) + np.minimum.reduceat(short * a + b, at))
                        keys[:, band] = key.view(np.int64)
                ends = np.append(0, np.cumsum(np.where(sizes > 0, BANDS, 0)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, n),
                        pa.array(sizes, pa.int64()),
                        *map(pa.array, digests),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel())),
                        pa.array(samples, pa.int32()),
                        pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * (BITS // 64), pa.int32()), pa.array(sketch.ravel())),
                    ],
                    names=[c.split()[0] for c in SKETCHED.split(", ")],
                )

    return in_small_batches(docs).select(F.col("doc_id").cast("bigint"), "text").mapInArrow(signed, SKETCHED)


def most_bits(sizes: Any, samples: Any, threshold: float, exp: Callable, sqrt: Callable) -> Any:
    """In how many bits the sketches of two sets as similar as ``threshold`` can differ,
    given the sums of their sizes and of their samples, as arrays or as columns."""
    # Of the runs in either set, those that are the smallest of a bin, and how many of these only one set has.
    union = sizes / (1 + threshold)
    # Where chance put more runs than usual into one bin, it did so for both sets and for their union.
    filled = (1 - exp(union / -BINS)) / (1 - exp(sizes / (-2 * BINS))) * samples / 2
    differ = samples - filled * (2 * threshold)
    # Bins sample the runs without putting them back; bits that are flipped twice add to the variance.
    variance = (1 - filled / union) * filled * (4 * threshold * (1 - threshold)) + differ * differ * (4.5 / BITS) + 1
    return (1 - exp((differ + sqrt(variance) * 4) * (-2 / BITS))) * (BITS / 2) + 2


def similar(common: Any, sizes: Any, threshold: float) -> Any:
    """Whether sets that share ``common`` runs and have ``sizes`` runs together are similar enough."""
    return (common > 0) & (common >= threshold * (sizes - common) - 1e-9)


def linked(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The rows of ``pairs`` (``doc_id, other``) whose full sets are similar enough."""

    def verified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, last = [], None
            others = batch.column("other").to_pylist()
            for k in range(len(batch)):
                own = shingle_sets(plain(batch.column("text").slice(k, 1)))[0]
                if others[k] != last:
                    other, last = shingle_sets(plain(batch.column("other_text").slice(k, 1)))[0], others[k]
                common = len(own) + len(other) - len(np.union1d(own, other))
                kept.append(similar(common, len(own) + len(other), threshold))
            yield batch.select(["doc_id", "other"]).filter(pa.array(kept, pa.bool_()))

    own = materialized(pairs.join(texts, "doc_id"), "odd-sketches")
    both = lookup(own, texts.toDF("other", "other_text"), "other", spread="doc_id", how="inner")
    return materialized(both.select("doc_id", "other", "text", "other_text").mapInArrow(verified, "doc_id bigint, other bigint"), "odd-sketches")


def joining_links(members: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links (``doc_id, other``) that join the components of a task's ``members`` wherever two
    members of a bucket are similar enough. Pairs that are joined already are left out."""
    members = members.sort_values("doc_id")
    ids, block = members["doc_id"].to_numpy(), members["block"].to_numpy()
    component = members["component"].to_numpy().copy()
    across = members["low"].iloc[0] != members["high"].iloc[0]
    sets, sizes, samples, sketches = [], [], [], []
    for _, n, texts in slices(pa.array(members["text"], pa.large_string())):
        runs, offsets = shingle_sets(texts)
        sampled, sketch = odd_sketches(runs, np.repeat(np.arange(n), np.diff(offsets)), n)
        sets += np.split(runs, offsets[1:-1])
        sizes.append(np.diff(offsets))
        samples.append(sampled)
        sketches.append(sketch.view(np.uint64))
    sizes, samples, sketches = map(np.concatenate, (sizes, samples, sketches))
    member = np.repeat(np.arange(len(ids)), members["buckets"].str.len())
    positions = pd.Series(member).groupby(np.concatenate(members["buckets"].to_numpy())).indices
    sharing = {bucket: member[at] for bucket, at in positions.items()}
    links = []
    for k in np.flatnonzero(sizes):
        own, met = sets[k], np.zeros(len(ids), bool)
        for bucket in members["buckets"].iat[k]:
            met[sharing[bucket]] = True
        met[k:] = False
        if across:
            met &= block != block[k]
        partners = np.flatnonzero(met & (component != component[k]))
        bits = np.bitwise_count(sketches[partners] ^ sketches[k]).sum(axis=1, dtype=np.int64)
        close = bits <= most_bits(sizes[partners] + sizes[k], samples[partners] + samples[k], threshold, np.exp, np.sqrt)
        partners, some = partners[close][np.argsort(bits[close], kind="stable")], OFFERS
        while len(partners):
            # The most similar first: once they are joined, most others need no look.
            tried, partners = partners[:some], partners[some:]
            runs = np.concatenate([sets[p] for p in tried])
            held = np.append(0, np.cumsum(own[np.minimum(np.searchsorted(own, runs), len(own) - 1)] == runs))
            ends = np.cumsum(sizes[tried])
            for p in tried[similar(held[ends] - held[ends - sizes[tried]], sizes[tried] + sizes[k], threshold)]:
                if component[p] != component[k]:
                    links.append((ids[k], ids[p]))
                    component[component == component[p]] = component[k]
            partners, some = partners[component[partners] != component[k]], some * OFFERS
    return pd.DataFrame(links, columns=["doc_id", "other"], dtype="int64")


def bucket_table(classes: DataFrame) -> DataFrame:
    """``doc_id, bucket, head`` of the classes in a bucket with others; ``head`` is its smallest id."""
    banded = classes.select("doc_id", F.explode("bands").alias("bucket"))
    mark = F.xxhash64("doc_id")
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("head"), F.max("doc_id").alias("last"), F.count("*").alias("n"), F.bit_xor(mark).alias("members")
    )
    distinct = buckets.where("head < last").groupBy("head", "last", "n", "members").agg(F.min("bucket").alias("bucket"))
    shared = materialized(distinct.select("bucket", "head"), "odd-sketches")
    return banded.join(broadcast_if_small(shared), "bucket").select("doc_id", "bucket", "head")


def unsettled(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """The members of buckets that have more than one component and pairs without the head: for each
    ``head, doc_id`` its ``component`` and the ``buckets`` with that head."""
    known = buckets.join(components.toDF("doc_id", "component"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    apart = known.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("a"), F.max("component").alias("b"))
    members = known.join(apart.where("n > 2 AND a < b").select("bucket"), "bucket")
    return members.groupBy("head", "doc_id").agg(F.first("component").alias("component"), F.collect_list("bucket").alias("buckets"))


def dealt(members: DataFrame) -> DataFrame:
    """Deals the buckets of each head to tasks: small ones share a task, large ones are cut into
    blocks that meet pairwise. Adds ``task, low, high, block``."""
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum(F.octet_length("text")) / BLOCK_BYTES))
    tasks = members.agg(blocks).first()[0] * 4 + 1
    # At most one row for each block of texts.
    large = F.broadcast(members.groupBy("head").agg(blocks.alias("blocks")).where("blocks > 1"))
    cut = members.join(large, "head", "left").withColumn("block", F.coalesce(F.pmod(F.xxhash64("doc_id"), "blocks"), F.lit(0)))
    met = cut.withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("blocks", F.lit(1)) - 1)))
    task = F.when(F.col("blocks").isNull(), F.pmod(F.xxhash64("head"), F.lit(tasks))).otherwise(F.col("head"))
    return met.select("*", task.alias("task"), F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))


def near_duplicate_links(docs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """``vertex, component`` of all classes that are linked with another one."""
    buckets = materialized(bucket_table(classes), "odd-sketches")
    sharing = broadcast_if_small(materialized(buckets.select("doc_id").distinct(), "odd-sketches"))
    texts = materialized(in_small_batches(docs).select(F.col("doc_id").cast("bigint"), "text").join(sharing, "doc_id", "left_semi"), "odd-sketches")
    sketches = classes.select("doc_id", "n_shingles", "samples", "sketch").join(sharing, "doc_id", "left_semi")
    heads = sketches.toDF("head", "head_size", "head_samples", "head_sketch")
    own = materialized(buckets.where("doc_id <> head").select("doc_id", "head").distinct().join(sketches, "doc_id"), "odd-sketches")
    with_head = lookup(own, heads, "head", spread="doc_id", how="inner")
    bits = F.expr("aggregate(zip_with(sketch, head_sketch, (a, b) -> bit_count(a ^ b)), 0, (sum, n) -> sum + n)")
    limit = most_bits(F.col("n_shingles") + F.col("head_size"), F.col("samples") + F.col("head_samples"), threshold, F.exp, F.sqrt)
    tried = materialized(with_head.where(bits <= limit).select("doc_id", F.col("head").alias("other")), "odd-sketches")
    links = linked(tried, texts, threshold)
    components = connected_components(links, "doc_id", "other")
    members = materialized(unsettled(buckets, components).join(texts, "doc_id"), "odd-sketches")
    groups = dealt(members).groupBy("task", "low", "high")
    found = materialized(groups.applyInPandas(lambda group: joining_links(group, threshold), "doc_id bigint, other bigint"), "odd-sketches")
    return components if found.isEmpty() else connected_components(links.union(found), "doc_id", "other")


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``; other columns are ignored): ``doc_id``,
    ``n_shingles`` (distinct two-word runs, A-Z in small letters; a single word is one run),
    ``component_id`` (the smallest id it is connected with through links) and ``kept``,
    whether that is its own.

    Null texts and those without words have no runs and no links. Rows that share an id count
    as versions of one document. Rows without an id are linked with nothing, have no component
    and are kept. An empty table gives no rows."""
    signed = materialized(sketched(docs), "odd-sketches")
    same = ["digest", "digest2"]
    identified = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    groups = materialized(identified.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "odd-sketches")
    firsts = identified.join(groups.withColumnRenamed("first", "doc_id"), ["doc_id", *same], "left_semi")
    components = near_duplicate_links(docs, materialized(firsts.dropDuplicates(["doc_id", *same]), "odd-sketches"), threshold)
    linked_groups = groups.join(components.toDF("first", "component"), "first", "left").where("copies > 1 OR component IS NOT NULL")
    found = lookup(signed, linked_groups.select(*same, F.coalesce("component", "first").alias("component")), same, spread="doc_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    rows = found.select("doc_id", "n_shingles", component.alias("component_id"))
    return rows.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
