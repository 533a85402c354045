"""Ranked word search over all documents with an index of geometric blocks.

Each query (an item's text) gets the documents with the highest BM25 scores, in integers
so that every run and every engine agrees. A document's score is a sum of impacts, one for
each term it shares with the query.

1. Documents are read once and kept as sparse vectors over the terms that queries have.
2. A few documents are scored for every query. The score of the last one that would be
   returned is a threshold that the full search starts from.
3. Every task indexes the vectors it reads, some thousand documents at a time. A term's
   posting list is clustered: each document goes to the block of the most similar of some
   representatives. A block's summary is the largest impact of each term over its documents.
4. A query adds up its terms in a block's summary. No document of the block can score more,
   so a block is skipped if, and only if, that sum is below the threshold. The documents of
   all others are scored, and the threshold rises. Terms that together cannot reach the
   threshold need no posting lists: a result must have another term as well.

Results are exact. The tasks' best documents are merged by a window per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import in_small_batches, materialized
from tessera.llm.word_arrays import SMALL_LETTERS, plain, slices, translated, word_hashes

#: Text of queries that are searched for together, in characters.
QUERY_CHARS = 1_000_000
#: Documents that thresholds come from: at least so many and this share of all.
SEEDS, SEED_SHARE = 2_000, 1 / 256
#: Postings that a task indexes at a time, and clusters of their documents.
CHUNK, CLUSTERS = 4_000_000, 16
#: Documents of a posting list, and queries that need it, from which on it gets summaries.
BLOCK, WORTHWHILE = 64, 3

# A term is a run of digits, letters and characters beyond ASCII.
_BYTES = np.arange(256)
_IS_TERM = (_BYTES >= 128) | np.isin(_BYTES, [*range(48, 58), *range(65, 91), *range(97, 123)])
TERM_BYTES = np.where(_IS_TERM, SMALL_LETTERS, 32).astype(np.uint8)


def term_counts(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text (from ``plain``) with repeats, and for those in ``vocabulary``
    (sorted hashes): the text's number, the term's place in it and its occurrences."""
    words, offsets = word_hashes(translated(texts, TERM_BYTES))
    lengths = np.diff(offsets)
    if not len(words) or not len(vocabulary):
        return lengths, *np.zeros((3, 0), np.int64)
    place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    known = vocabulary[place] == words
    text = np.repeat(np.arange(len(lengths)), lengths)
    pairs, times = np.unique(text[known] * len(vocabulary) + place[known], return_counts=True)
    return lengths, pairs // len(vocabulary), pairs % len(vocabulary), times


@dataclass
class Queries:
    """Texts to search for: sorted hashes of their terms, and each one's terms and repeats."""

    ids: list[int]
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    times: list[np.ndarray]

    @classmethod
    def of(cls, ids: list[int], texts: list[str]) -> Queries:
        column = plain(pa.array(texts, pa.large_string()))
        vocabulary = np.unique(word_hashes(translated(column, TERM_BYTES))[0])
        _, text, term, times = term_counts(column, vocabulary)
        edges = np.searchsorted(text, np.arange(1, len(ids)))
        return cls(ids, vocabulary, np.split(term, edges), np.split(times, edges))


@dataclass
class Vectors:
    """Documents as rows of a sparse matrix of impacts; no row is empty."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray

    def places(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the entries of ``rows`` are, and where each row starts among them."""
        lengths = self.starts[rows + 1] - self.starts[rows]
        begins = np.cumsum(lengths) - lengths
        return np.arange(lengths.sum()) + np.repeat(self.starts[rows] - begins, lengths), begins

    def products(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The sum of every row's impacts, each times its term's row of ``weights``."""
        if not len(rows):
            return np.zeros(0, np.int64)
        at, begins = self.places(rows)
        impacts = self.impacts[at]
        return np.add.reduceat((impacts if weights.ndim == 1 else impacts[:, None]) * weights[self.terms[at]], begins)


class Index:
    """Posting lists over ``vectors``, whose documents are clustered by similarity."""

    def __init__(self, vectors: Vectors, n_terms: int):
        self.vectors, self.n_terms = vectors, n_terms
        order = np.argsort(vectors.terms, kind="stable")
        self.documents = np.repeat(np.arange(len(vectors.ids)), np.diff(vectors.starts))[order]
        self.lists = np.searchsorted(vectors.terms[order], np.arange(n_terms + 1))
        self.highest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.highest, vectors.terms, vectors.impacts)
        self.cluster = self.clusters()

    def clusters(self) -> np.ndarray:
        """For each document, the most similar of some representatives."""
        rows = np.arange(len(self.vectors.ids))
        chosen = rows[:: -(-len(rows) // CLUSTERS)]
        weights = np.zeros((self.n_terms, len(chosen)), np.float32)
        for k, row in enumerate(chosen):
            at = slice(self.vectors.starts[row], self.vectors.starts[row + 1])
            impacts = self.vectors.impacts[at].astype(np.float32)
            weights[self.vectors.terms[at], k] = impacts / max(np.linalg.norm(impacts), 1)
        return np.concatenate([self.vectors.products(part, weights).argmax(axis=1) for part in np.array_split(rows, -(-len(rows) // 512))])

    def blocks(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each document of a posting list, and the blocks' summaries: the largest
        impact of every term."""
        known, block = np.unique(self.cluster[rows], return_inverse=True)
        at, _ = self.vectors.places(rows)
        entry = np.repeat(block, np.diff(self.vectors.starts)[rows]) * self.n_terms + self.vectors.terms[at]
        summaries = np.zeros(len(known) * self.n_terms, np.int64)
        np.maximum.at(summaries, entry, self.vectors.impacts[at])
        return block, summaries.reshape(len(known), self.n_terms)

    def candidates(self, queries: Queries, thresholds: np.ndarray) -> np.ndarray:
        """Which documents (columns) may reach the threshold of which query (rows)."""
        asking: dict[int, list[int]] = {}
        for q, (terms, times) in enumerate(zip(queries.terms, queries.times, strict=True)):
            reach = times * self.highest[terms]
            order = np.argsort(reach)
            for term in terms[order][(np.cumsum(reach[order]) >= thresholds[q]) & (reach[order] > 0)].tolist():
                asking.setdefault(term, []).append(q)
        found = np.zeros((len(queries.ids), len(self.vectors.ids)), bool)
        for term, asked in asking.items():
            rows = self.documents[self.lists[term] : self.lists[term + 1]]
            if len(asked) < WORTHWHILE or len(rows) < BLOCK:
                # Its documents are as quickly scored as summed up.
                for q in asked:
                    found[q, rows] = True
                continue
            block, summaries = self.blocks(rows)
            for q in asked:
                bounds = summaries[:, queries.terms[q]] @ queries.times[q]
                found[q, rows[(bounds >= thresholds[q])[block]]] = True
        return found


def document_terms(docs: DataFrame, queries: Queries) -> DataFrame:
    """``doc_id, n`` (terms with repeats, at least 1) and the query terms of every document:
    ``terms`` (places in the queries' vocabulary) and ``times``."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n, texts in slices(batch.column(1)):
                lengths, text, term, times = term_counts(texts, queries.vocabulary)
                full = np.flatnonzero(lengths)
                ends = pa.array(np.append(np.searchsorted(text, full), len(text)), pa.int32())
                arrays = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (term, times)]
                ids = batch.column(0).slice(start, n).take(pa.array(full))
                yield pa.RecordBatch.from_arrays([ids, pa.array(lengths[full], pa.int64()), *arrays], names=["doc_id", "n", "terms", "times"])

    rows = in_small_batches(docs).where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(counted, "doc_id bigint, n bigint, terms array<int>, times array<int>")


def best_documents(vectors: DataFrame, queries: Queries, weights: np.ndarray, totals: tuple[int, int], k: int, thresholds: np.ndarray, indexed: bool) -> DataFrame:
    """``item, doc_id, score``: for each query (by number) the ``k`` best documents of every
    task that reach its threshold. ``totals`` are the number of documents and of all their
    terms. Without an index every document is scored."""
    n_documents, n_terms = totals

    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Vectors]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch.column(2).flatten())
            if size >= CHUNK:
                yield read(pa.Table.from_batches(waiting))
                waiting, size = [], 0
        if size:
            yield read(pa.Table.from_batches(waiting))

    def read(table: pa.Table) -> Vectors:
        ids, n, terms, times = (table.column(c).combine_chunks() for c in range(4))
        lengths = np.diff(terms.offsets.to_numpy())
        times = times.flatten().to_numpy().astype(np.int64)
        terms = terms.flatten().to_numpy().astype(np.int64)
        norm = np.repeat(25 + 75 * n.to_numpy() * n_documents // n_terms, lengths)
        full = lengths > 0
        return Vectors(
            ids.to_numpy()[full],
            np.append(0, np.cumsum(lengths[full])),
            terms,
            weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * norm)),
        )

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((2, 0), np.int64) for _ in queries.ids]
        limits = thresholds.copy()
        wanted = np.zeros(len(queries.vocabulary), np.int64)
        for vectors in chunks(batches):
            near = Index(vectors, len(wanted)).candidates(queries, limits) if indexed else None
            for q, (terms, times) in enumerate(zip(queries.terms, queries.times, strict=True)):
                wanted[terms] = times
                rows = np.arange(len(vectors.ids)) if near is None else np.flatnonzero(near[q])
                scores = vectors.products(rows, wanted)
                wanted[terms] = 0
                kept = (scores > 0) & (scores >= limits[q])
                found = np.concatenate([best[q], [vectors.ids[rows[kept]], scores[kept]]], axis=1)
                best[q] = found[:, np.lexsort((found[0], -found[1]))[:k]]
                if best[q].shape[1] == k:
                    limits[q] = max(limits[q], best[q][1, -1])
        found = np.concatenate(best, axis=1) if best else np.zeros((2, 0), np.int64)
        item = np.repeat(np.arange(len(best)), [b.shape[1] for b in best])
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), pa.array(found[0]), pa.array(found[1])], names=["item", "doc_id", "score"])

    return vectors.mapInArrow(searched, "item bigint, doc_id bigint, score bigint")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of every item, numbered by ``rank``."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_together(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """``item_id, rank, doc_id, score`` for queries that fit into one task's memory."""
    spark = docs.sparkSession
    vectors = materialized(document_terms(docs, queries), "lexical-search")
    totals = vectors.agg(F.count("*"), F.sum("n")).first()
    documents = np.zeros(len(queries.vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*")).collect():
        documents[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * int(n) + 1))) for n in documents], np.int64)
    thresholds = np.zeros(len(queries.ids), np.int64)
    share = min(1.0, max(SEEDS / max(totals[0], 1), SEED_SHARE))
    seeds = vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    for item, score in ranked(best_documents(seeds, queries, weights, totals, k, thresholds, False), k).where(F.col("rank") == k).select("item", "score").collect():
        thresholds[item] = score
    found = ranked(best_documents(vectors, queries, weights, totals, k, thresholds, True), k)
    names = spark.createDataFrame(list(enumerate(queries.ids)), "item bigint, item_id bigint")
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs`` (``doc_id, text``) with the highest scores above 0 for
    every row of ``items`` (``item_id, text``): ``item_id, rank, doc_id, score``, best first,
    equal scores by id. Other columns are ignored.

    Documents without an id take no part, nor do those without a term. Rows that share an
    id are documents of their own. Items without an id, a text or a known term get no rows; items that
    share an id are ranked each for themselves. Empty tables give no rows."""
    asked = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("bigint"), "text")
    parts = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS + 1
    results = []
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        results.append(search_together(docs, Queries.of([r.item_id for r in rows], [r.text for r in rows]), k))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def documents_for_items(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best documents for every ``benchmark`` item."""
    return search(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
