"""Passages that repeat across documents, exactly or with small edits.

1. Seeds: of every ``WINDOW`` neighbouring five-word runs of a text, the one with
   the smallest hash. Texts that share ``WINDOW + 4`` words in a row share a seed,
   so a fraction of all runs stands for all of them. Two seeds in a row make a key,
   which 50 shared words always contain and a common short line does not.
2. Each key is joined to the first document that has it (the smallest id). A passage
   found in ``n`` documents gives ``n - 1`` rows per key, not all pairs.
3. That document may hold no more than a short quote around the key. So every stretch of
   as many words as a passage needs is joined to its first document as well, which surely
   has all of it. Only stretches whose anchor, their five-word run with the smallest hash,
   is in several documents can repeat; the others are left out before the join.
4. The keys that two such documents share are chained: a Fenwick tree over the positions in
   the earlier document finds the best predecessor of each match, both positions
   rising, with a cost for every word skipped.
5. Chains are aligned word by word between and around their seeds. Passages with
   enough words and enough of them equal are returned.
6. Stretches that the earlier document has as they are, but no chain reached, are added,
   wherever in that document they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import broadcast_if_small, in_small_batches, materialized
from tessera.llm.word_arrays import mixed, plain, shingle_hashes, slices, stretch_hashes, word_hashes

RUN = 5
WINDOW = 16
#: Cost of a skipped word, in matched words, and the longest stretch between two seeds of a passage.
GAP_COST = 0.1
LONGEST_GAP = 40
WORD = re.compile(r"[^ \t-\r]+")
#: ``text_hash`` tells rows that share an id apart.
PASSAGES = (
    "doc_id bigint, text_hash bigint, start bigint, length bigint, source_doc_id bigint, source_start bigint, source_length bigint, similarity double"
)


def seeds_of(runs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions in ``runs`` of each text's seeds."""
    counts = np.diff(offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    smallest, width = runs.copy(), 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        smallest[:-step] = np.minimum(smallest[:-step], smallest[step:])
        width += step
    # Windows that reach over a text's end would mix texts; a short text's only window is its whole.
    last = np.repeat(offsets[1:] - WINDOW, counts)
    whole = np.arange(len(runs)) <= last
    lowest = np.zeros(len(runs), bool)
    for k in range(WINDOW):
        at = np.flatnonzero(whole[: len(runs) - k])
        lowest[at[runs[at + k] == smallest[at]] + k] = True
    short = np.flatnonzero((counts > 0) & (counts < WINDOW))
    if len(short):
        lows = np.minimum.reduceat(runs, offsets[:-1][counts > 0])
        low = np.zeros(len(counts), np.uint64)
        low[counts > 0] = lows
        lowest |= np.isin(text, short) & (runs == low[text])
    chosen = np.flatnonzero(lowest)
    # Where words repeat over and over, the same run is smallest again and again; its first two places stand for all.
    as_before = np.zeros(len(chosen), bool)
    as_before[1:] = (runs[chosen[1:]] == runs[chosen[:-1]]) & (text[chosen[1:]] == text[chosen[:-1]]) & (np.diff(chosen) < WINDOW)
    again = as_before.copy()
    again[1:] &= as_before[:-1]
    return chosen[~again]


def keys_of(runs: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of every text, each made of a seed and the next one (an only seed goes
    with itself), and the positions of their first seeds in ``runs``."""
    chosen = seeds_of(runs, offsets)
    text = np.searchsorted(offsets, chosen, side="right")
    following = np.append(text[1:], -1) == text
    only = ~following & (np.append(-1, text[:-1]) != text)
    after = np.where(following, np.append(chosen[1:], 0), chosen)
    kept = following | only
    return mixed(runs[chosen] * np.uint64(31) + runs[after])[kept], chosen[kept]


def key_table(docs: DataFrame) -> DataFrame:
    """``doc_id, key`` of every text."""

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n, texts in slices(batch.column(1)):
                runs, offsets = shingle_hashes(*word_hashes(texts), RUN)
                if len(runs):
                    keys, at = keys_of(runs, offsets)
                    text = np.searchsorted(offsets, at, side="right") - 1
                    ids = batch.column(0).slice(start, n).take(pa.array(text))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(keys.view(np.int64))], names=["doc_id", "key"])

    return docs.select("doc_id", "text").mapInArrow(keyed, "doc_id bigint, key bigint")


def stretches_of(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every stretch of ``size`` words inside one text: the text's number, the hash and the anchor."""
    run, width = min(RUN, size), 1
    anchors = stretch_hashes(words, run)
    while width < size - run + 1:
        step = min(width, size - run + 1 - width)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width += step
    hashes = stretch_hashes(words, size)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(hashes)]
    inside = np.arange(len(hashes)) + size <= offsets[1:][text]
    return text[inside], hashes[inside], anchors[: len(hashes)][inside]


def stretch_pairs(texts: DataFrame, size: int) -> DataFrame:
    """``doc_id, source_doc_id`` of every document and the first ones that have some
    ``size`` words in a row of it."""

    def once(ids: pa.Array, text: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((keys, text))
        text, keys = text[order], keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
        return pa.RecordBatch.from_arrays([ids.take(pa.array(text[new])), pa.array(keys[new].view(np.int64))], names=["doc_id", "key"])

    def anchored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n, part in slices(batch.column(1)):
                text, _, anchors = stretches_of(*word_hashes(part), size)
                changed = np.ones(len(anchors), bool)
                changed[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
                yield once(batch.column(0).slice(start, n), text[changed], anchors[changed])

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n, part in slices(batch.column(1)):
                text, hashes, anchors = stretches_of(*word_hashes(part), size)
                shared = batch.column(2).slice(start, n).flatten().to_numpy().view(np.uint64)
                kept = np.isin(anchors, shared)
                yield once(batch.column(0).slice(start, n), text[kept], hashes[kept])

    anchors = materialized(texts.mapInArrow(anchored, "doc_id bigint, key bigint"), "repeated-passages")
    shared = with_first(anchors).groupBy("doc_id").agg(F.collect_set("key").alias("anchors"))
    shared = materialized(shared, "repeated-passages")
    candidates = texts.join(broadcast_if_small(shared), "doc_id").select("doc_id", "text", "anchors")
    stretches = materialized(candidates.mapInArrow(hashed, "doc_id bigint, key bigint"), "repeated-passages")
    return with_first(stretches).where("doc_id > source_doc_id").select("doc_id", "source_doc_id")


def with_first(keys: DataFrame) -> DataFrame:
    """The rows of ``keys`` (``doc_id, key``) whose key several documents have, with the first of these."""
    first = keys.groupBy("key").agg(F.min("doc_id").alias("source_doc_id"), F.max("doc_id").alias("last"))
    return keys.join(first.where("source_doc_id < last"), "key")


def shared_keys(text: np.ndarray, source: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the keys that two texts, given as word hashes, have in common: each
    place in ``text`` with the first one in ``source`` and, where that has the key again,
    with those that follow on from the matches before and after it."""
    (keys, at), (source_keys, source_at) = (
        keys_of(*shingle_hashes(words, np.array([0, len(words)]), RUN)) for words in (text, source)
    )
    known, first, times = np.unique(source_keys, return_index=True, return_counts=True)
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    found = known[place] == keys
    at, place = at[found], place[found]
    matches = [(at, source_at[first[place]])]
    if len(at) and times[place].max() > 1:
        by_key = source_at[np.argsort(source_keys, kind="stable")]
        ends = np.cumsum(times)
        places = [by_key[ends[k] - times[k] : ends[k]] for k in place.tolist()]
        after, before = np.zeros((2, len(at)), np.int64)
        last = -1
        for k, all_places in enumerate(places):
            next_one = int(np.searchsorted(all_places, last, side="right"))
            after[k] = last = int(all_places[next_one % len(all_places)])
        last = len(source)
        for k in range(len(places) - 1, -1, -1):
            before[k] = last = int(places[k][int(np.searchsorted(places[k], last)) - 1])
        matches += [(at, after), (at, before)]
    both = np.unique(np.concatenate([np.stack(m, axis=1) for m in matches]), axis=0)
    return both[:, 0], both[:, 1]


def equal_stretches(a: np.ndarray, b: np.ndarray, size: int, covered: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(start, source start, length)`` of passages of ``a`` that ``b`` has word for
    word. Together with the words already ``covered`` they hold every stretch of ``size``
    words that both have."""
    here, there = stretch_hashes(a, size), stretch_hashes(b, size)
    if not len(here) or not len(there):
        return
    missing = np.concatenate([[0], np.cumsum(~covered)])
    at = np.flatnonzero(missing[size:] > missing[:-size])
    known, first = np.unique(there, return_index=True)
    place = np.minimum(np.searchsorted(known, here[at]), len(known) - 1)
    found = known[place] == here[at]
    at, source = at[found], first[place[found]]
    k = 0
    while k < len(at):
        start, source_start = int(at[k]), int(source[k])
        length = equal_words(a[start:], b[source_start:])
        yield start, source_start, length
        k = int(np.searchsorted(at, start + length - size, side="right"))


def chains(at: np.ndarray, source: np.ndarray) -> list[list[int]]:
    """Collinear chains of matches ``(at, source)``, best first, each match in one
    chain at most. A match is worth ``RUN`` words; each word skipped between two
    matches, in either document, costs ``GAP_COST``."""
    order = np.lexsort((source, at))
    ranks = np.unique(source, return_inverse=True)[1] + 1
    tree: list[tuple[float, int]] = [(0.0, -1)] * (int(ranks.max()) + 1)
    score, before = [0.0] * len(at), [-1] * len(at)
    waiting: list[int] = []
    for k in order.tolist():
        if waiting and at[waiting[0]] < at[k]:
            for done in waiting:
                # Seen from any later match, the skipped words differ only by this match's own place.
                entry = (score[done] + GAP_COST * int(at[done] + source[done]), done)
                node = int(ranks[done])
                while node < len(tree):
                    tree[node] = max(tree[node], entry)
                    node += node & -node
            waiting = []
        best, node = (0.0, -1), int(ranks[k]) - 1
        while node:
            best = max(best, tree[node])
            node -= node & -node
        gain = best[0] - GAP_COST * int(at[k] + source[k])
        score[k] = RUN + max(0.0, gain)
        before[k] = best[1] if gain > 0 else -1
        waiting.append(k)
    found, used = [], [False] * len(at)
    for end in sorted(range(len(at)), key=score.__getitem__, reverse=True):
        chain = []
        while end >= 0 and not used[end]:
            used[end] = True
            chain.append(end)
            end = before[end]
        if chain:
            found.append(chain[::-1])
    return found


def equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` have in common from their start."""
    longest = min(len(a), len(b))
    for n in (min(longest, 64), longest):
        differ = a[:n] != b[:n]
        if differ.any():
            return int(differ.argmax())
    return longest


def stretched(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Aligns ``a`` and ``b`` from their start over single changed, added or dropped
    words, each followed by a run of equal words. Returns the words taken of both and
    how many are equal."""
    i = j = same = 0
    while True:
        run = equal_words(a[i:], b[j:])
        i, j, same = i + run, j + run, same + run
        for di, dj in ((1, 1), (1, 0), (0, 1)):
            if equal_words(a[i + di : i + di + RUN], b[j + dj : j + dj + RUN]) == RUN:
                i, j = i + di, j + dj
                break
        else:
            return i, j, same


def aligned(a: np.ndarray, b: np.ndarray, at: np.ndarray, source: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Passages ``(start, end, source start, source end, equal words)`` along one
    chain of matches between the word sequences ``a`` and ``b``. From each match the
    words are aligned as far as they agree; the next match bridges what stops that."""
    start = end = source_start = source_end = same = 0
    for p, q in zip(at.tolist(), source.tolist(), strict=True):
        if same and (p < end or q < source_end):
            continue
        if same and max(p - end, q - source_end) <= LONGEST_GAP:
            same += equal_words(a[end:p][::-1], b[source_end:q][::-1])
        else:
            if same:
                yield start, end, source_start, source_end, same
            back, source_back, same = stretched(a[end:p][::-1], b[source_end:q][::-1])
            start, source_start = p - back, q - source_back
        more, source_more, equal = stretched(a[p:], b[q:])
        end, source_end, same = p + more, q + source_more, same + equal
    if same:
        yield start, end, source_start, source_end, same


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of ``docs`` (``doc_id, text``; other columns are ignored) that an
    earlier document, one with a smaller id, also has.

    Returns ``doc_id, start, length`` (in words), ``source_doc_id, source_start,
    source_length`` and ``similarity``, the equal words as a share of the longer side.
    Passages have at least ``min_words`` words on both sides; those of one document can
    overlap, but none lies wholly in words of those before it. Null and empty texts and
    rows without an id take no part; rows that share an id are compared with earlier ids one
    by one, not with each other; an empty table gives no rows."""
    return hashed_passages(docs, min_words, similarity).drop("text_hash")


def hashed_passages(docs: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """The rows of ``repeated_passages`` with the ``xxhash64`` of the text they stand in."""
    texts = in_small_batches(docs).where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")
    keys = materialized(key_table(texts), "repeated-passages")
    by_key = with_first(keys).where("doc_id > source_doc_id").select("doc_id", "source_doc_id")
    pairs = materialized(by_key.union(stretch_pairs(texts, min_words)).distinct(), "repeated-passages")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes, others = (batch.column(c).to_numpy() for c in ("doc_id", "text_hash", "source_doc_id"))
            texts, sources = plain(batch.column("text")), plain(batch.column("source_text"))
            rows = []
            for k in range(len(ids)):
                a, b = word_hashes(texts.slice(k, 1))[0], word_hashes(sources.slice(k, 1))[0]
                if min(len(a), len(b)) < min_words:
                    continue
                at, source = shared_keys(a, b)
                covered = np.zeros(len(a), bool)
                for chain in chains(at, source) if len(at) else []:
                    if covered[at[chain[0]] : at[chain[-1]] + RUN].all():
                        continue
                    for start, end, source_start, source_end, same in aligned(a, b, at[chain], source[chain]):
                        share = same / max(end - start, source_end - source_start, 1)
                        enough = min(end - start, source_end - source_start) >= min_words and share >= similarity
                        if enough and not covered[start:end].all():
                            covered[start:end] = True
                            rows.append((ids[k], hashes[k], start, end - start, others[k], source_start, source_end - source_start, share))
                for start, source_start, length in equal_stretches(a, b, min_words, covered):
                    rows.append((ids[k], hashes[k], start, length, others[k], source_start, length, 1.0))
            names = [x.split()[0] for x in PASSAGES.split(", ")]
            columns = list(zip(*rows, strict=True)) or [[]] * len(names)
            kinds = [pa.int64()] * 7 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)

    sources = texts.select(F.col("doc_id").alias("source_doc_id"), F.col("text").alias("source_text"))
    later = texts.join(broadcast_if_small(pairs), "doc_id")
    earlier = sources.join(broadcast_if_small(pairs.select("source_doc_id").distinct()), "source_doc_id")
    both = later.join(earlier, "source_doc_id").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "source_doc_id", "text", "source_text"
    )
    return both.mapInArrow(read, PASSAGES)


def without_repeats(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """``docs`` with repeated passages cut out of all documents but the earliest.
    ``n_chars`` follows the new text. Documents without a word left are dropped; those
    that had none before stay. A row loses only words of its own text that repeat, even if
    others share its id."""
    found = hashed_passages(docs, min_words, similarity).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    spans = materialized(found.agg(F.collect_list(F.struct("start", "length")).alias("_spans")), "repeated-passages")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)

    # Spark would repeat a deterministic function in the filter and in n_chars, each with workers of its own.
    cut_once = cut.asNondeterministic()
    own = (F.col("doc_id").cast("bigint") == F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    joined = docs.join(broadcast_if_small(spans), own, "left")
    touched = joined.where("_spans IS NOT NULL").withColumn("text", cut_once("text", "_spans")).where(F.col("text") != "")
    if "n_chars" in docs.columns:
        touched = touched.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined.where("_spans IS NULL").select(*docs.columns).unionByName(touched.select(*docs.columns))


def without(text: str, spans: Iterable) -> str:
    """``text`` without the words in ``spans`` and the white space after them; empty
    if no word is left."""
    words = [m.span() for m in WORD.finditer(text)]
    drop = np.zeros(len(words), bool)
    for span in spans:
        drop[span["start"] : span["start"] + span["length"]] = True
    if drop.all():
        return ""
    starts = [s for s, _ in words] + [len(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], drop, [False]]).astype(int)))
    kept, at = [], 0
    for begin, end in zip(edges[::2], edges[1::2], strict=True):
        kept.append(text[at : starts[begin]])
        at = starts[end]
    return "".join([*kept, text[at:]])


def passages_across_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document also has."""
    return repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
