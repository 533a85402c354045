"""Packing tokenized documents into fixed windows.

Every document is a run of token ids closed by an end id. Full windows are cut
off first; the rests are packed so that few of them need a cut. Each task packs
its own documents chunk by chunk, in memory bounded by ``CHUNK_TOKENS``, so
there is no shuffle and no group that could grow with the data:

1. Rests are counted by length class (a 64th of the window, rounded up).
2. All combinations of at most ``DEPTH`` classes that fill the window are
   enumerated, and non-negative least squares finds how often to use each so
   that their total meets the histogram.
3. The counts are rounded down, less a share held back to fill gaps, and carried
   out with whole rests.
4. What is left over is packed greedily: it fills the small gaps of those
   windows, then further windows, and is cut wherever a window ends.

Only the last window of a chunk and gaps under ``MIN_PIECE`` tokens are padded.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import in_small_batches
from tessera.llm.word_arrays import slices

CHUNK_TOKENS = 2_000_000
#: Text that is tokenized at a time, or a single longer one.
TEXT_BYTES = 2_000_000
CLASSES = 64
DEPTH = 5
MIN_PIECE = 16
#: Distinct words whose ids a worker keeps (the memo starts afresh beyond it), and how many are encoded at a time.
MEMO_WORDS, ENCODED_WORDS = 1_000_000, 10_000
#: Parts words from the punctuation that ends them, so that the memo needs each word once. The letter left out
#: turns into two characters in lower case, and the second one stays with the punctuation.
WORD_END = (r"""([^\PLİ])([.,;:!?'")*#$%&])""", r"\1 \2")
PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class WordIds:
    """Ids of white-space separated words by a tokenizer that neither joins words
    across ASCII white space nor letters with the punctuation after them.

    The memo is three flat arrays: words, their ids one after another, and the offsets
    of each word's ids. Its first entry is the end of a text."""

    def __init__(self, path: str, end_id: int):
        # Spark runs a task on every core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.end_id = end_id
        upper, lower = self.tokenizer.encode_batch_fast(["AZ", "az"], add_special_tokens=False)
        self.folds_case = upper.ids == lower.ids
        self.clear()

    def clear(self) -> None:
        self.words = pa.array([None], pa.large_string())
        self.ids, self.offsets = np.array([self.end_id], "<u4"), np.array([0, 1])

    def places(self, distinct: pa.Array) -> np.ndarray:
        """Where the memo has each of the ``distinct`` words, after adding new ones."""
        known = pc.index_in(distinct, value_set=self.words)
        if len(self.words) + known.null_count > MEMO_WORDS:
            self.clear()
            known = pa.nulls(len(distinct), pa.int32())
        new = distinct.filter(known.is_null())
        found = known.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        found[known.is_null().to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(len(new))
        for k in range(0, len(new), ENCODED_WORDS):
            words = new.slice(k, ENCODED_WORDS).to_pylist()
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            self.offsets = np.append(self.offsets, self.offsets[-1] + np.cumsum([len(x) for x in ids]))
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), "<u4"))
        self.words = pa.concat_arrays([self.words, new])
        return found

    def of(self, column: pa.Array) -> list[np.ndarray]:
        """The ids of every text of a column, each closed by the end id."""
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(column, *WORD_END))
        ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary
        if self.folds_case:
            letters = pc.and_(pc.string_is_ascii(distinct), pc.utf8_is_alpha(distinct))
            folded = pc.if_else(letters, pc.ascii_lower(distinct), distinct).dictionary_encode()
            places = self.places(folded.dictionary)[folded.indices.to_numpy()]
        else:
            places = self.places(distinct)
        placed = np.insert(places[coded.indices.to_numpy()], ends, 0)
        each = np.diff(self.offsets)[placed]
        stops = np.cumsum(each)
        ids = self.ids[np.arange(stops[-1]) + np.repeat(self.offsets[placed] - stops + each, each)]
        return np.split(ids, stops[ends + np.arange(len(ends))][:-1])


@lru_cache(maxsize=1)
def word_ids(path: str, end_id: int) -> WordIds:
    """The memo of this worker process, which outlives a task."""
    return WordIds(path, end_id)


@lru_cache
def combinations(total: int = CLASSES, depth: int = DEPTH) -> np.ndarray:
    """Every multiset of at most ``depth`` length classes that adds up to ``total``,
    as counts per class (one row per combination)."""

    def parts(rest: int, most: int, left: int) -> Iterator[list[int]]:
        if rest == 0:
            yield []
        elif left:
            for part in range(min(rest, most), 0, -1):
                if part * left < rest:
                    break
                for others in parts(rest - part, part, left - 1):
                    yield [part, *others]

    rows = [np.bincount(x, minlength=total + 1) for x in parts(total, total, depth)]
    return np.array(rows, np.int64)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 300) -> np.ndarray:
    """``x >= 0`` that brings ``a @ x`` near ``b``: the active-set method, which adds
    the column with the steepest descent and drops columns that would turn negative."""
    x = np.zeros(a.shape[1])
    active: list[int] = []
    for _ in range(rounds):
        slope = a.T @ (b - a @ x)
        slope[active] = 0
        if slope.max(initial=0) <= 1e-6 * max(1.0, np.abs(b).max(initial=0)):
            break
        active.append(int(slope.argmax()))
        while active:
            solved = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            if solved.min() > 1e-9:
                break
            old = x[active]
            low = solved <= 1e-9
            step = np.min(old[low] / np.maximum(old[low] - solved[low], 1e-12))
            moved = old + step * (solved - old)
            moved[low & (moved <= 1e-9)] = 0
            x[:] = 0
            x[active] = moved
            active = [k for k, v in zip(active, moved, strict=True) if v > 0]
        x[:] = 0
        if active:
            x[active] = solved
    return x


def pack(lengths: np.ndarray, window: int) -> list[tuple[int, int, int, int, int]]:
    """Places documents of the given lengths: ``(document, start, length, sequence,
    offset)`` per piece, sequences from 0. Every token lies in exactly one piece."""
    placed, sequence = [], 0
    by_class: dict[int, list[tuple[int, int]]] = defaultdict(list)
    width = -(-window // CLASSES)
    for doc, n in enumerate(lengths.tolist()):
        for start in range(0, n - n % window, window):
            placed.append((doc, start, window, sequence, 0))
            sequence += 1
        if rest := n % window:
            by_class[-(-rest // width)].append((doc, rest))

    patterns = combinations()
    histogram = np.array([len(by_class[k]) for k in range(CLASSES + 1)])
    wanted = nonnegative_least_squares(patterns.T.astype(float), histogram.astype(float))
    # A rest is half a class shorter than counted, on average; as much is held back to fill those gaps.
    gap_share = (wanted @ patterns.sum(axis=1)) * (width / 2) / (max(wanted.sum(), 1) * window)
    times = np.floor(wanted * (1 - gap_share) + 1e-6).astype(int)
    gaps: list[tuple[int, int]] = []
    for pattern in np.argsort(-times, kind="stable")[: np.count_nonzero(times)]:
        needs = [(int(k), int(patterns[pattern][k])) for k in np.flatnonzero(patterns[pattern])]
        for _ in range(min([times[pattern], *(len(by_class[k]) // n for k, n in needs)])):
            offset = 0
            for k, n in needs:
                for doc, rest in (by_class[k].pop() for _ in range(n)):
                    placed.append((doc, int(lengths[doc]) - rest, rest, sequence, offset))
                    offset += rest
            if window - offset >= MIN_PIECE:
                gaps.append((sequence, offset))
            sequence += 1

    left = [x for k in sorted(by_class, reverse=True) for x in by_class[k]]
    gaps.reverse()
    at, offset = gaps.pop() if gaps else (sequence, 0)
    for doc, rest in left:
        start = int(lengths[doc]) - rest
        while rest:
            take = min(rest, window - offset)
            placed.append((doc, start, take, at, offset))
            start, rest, offset = start + take, rest - take, offset + take
            if offset == window:
                sequence = max(sequence, at + 1)
                at, offset = gaps.pop() if gaps else (sequence, 0)
    return placed


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """Tokenizes ``docs`` (``doc_id, text``; other columns are ignored) with the
    tokenizer file ``tokenizer`` and packs all of them into windows.

    Returns one row per piece: ``doc_id, start, length`` (tokens of the document
    before it and in it), ``doc_tokens``, ``sequence_id, offset`` (its place) and
    ``ids`` (little-endian unsigned 32-bit). A null or empty text is its end id
    alone; rows that share an id, or have none, are packed as separate documents.
    An empty table gives no rows. The tokenizer must not join words across ASCII
    white space, nor letters with punctuation after them, and its file must be readable at that path on every executor."""
    if window < CLASSES:
        raise ValueError(f"window must be at least {CLASSES}")

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer, end_id)
        first = TaskContext.get().partitionId() << 40
        doc_ids, ids, tokens = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal first
            lengths = np.array([len(x) for x in ids], np.int64)
            pieces = pack(lengths, window)
            for k in range(0, len(pieces), 1000):
                doc, start, length, sequence, offset = map(np.array, zip(*pieces[k : k + 1000], strict=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([doc_ids[d] for d in doc], pa.int64()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(lengths[doc], pa.int64()),
                        pa.array(sequence + first, pa.int64()),
                        pa.array(offset, pa.int64()),
                        pa.array([ids[d][s : s + n].tobytes() for d, s, n in zip(doc, start, length, strict=True)], pa.binary()),
                    ],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )
            first += max(p[3] for p in pieces) + 1

        for batch in batches:
            for start, n, texts in slices(batch.column(1), TEXT_BYTES):
                new = words.of(texts)
                doc_ids += batch.column(0).slice(start, n).to_pylist()
                ids += new
                tokens += sum(map(len, new))
                if tokens >= CHUNK_TOKENS:
                    yield from flush()
                    doc_ids, ids, tokens = [], [], 0
        if ids:
            yield from flush()

    return in_small_batches(docs).select(F.col("doc_id").cast("bigint"), "text").mapInArrow(packed, PIECES)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of the ``documents`` table packed into windows of 4096
    tokens, with a checksum of each piece's ids."""
    return piece_checksums(spark.read.parquet(f"{tables}/documents.parquet"))


def piece_checksums(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``pack_documents`` with ``ids`` replaced by their CRC-32. ``tokenizer``
    defaults to ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``."""
    pieces = pack_documents(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
