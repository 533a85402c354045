import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, sequence_id string")


def check_round_trip(rows, pieces, window=4096):
    """Pieces put together give each document's ids, and sequences have no holes."""
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = sorted(
        np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for _, text, _ in rows
    )
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    joined = []
    for parts in by_doc.values():
        parts.sort(key=lambda p: p.start)
        assert [p.start for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        joined.append(b"".join(p.ids for p in parts))
        assert parts[0].doc_tokens == sum(p.length for p in parts)
    assert sorted(joined) == expected
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        assert sum(p.length for p in parts) <= window
    return len(by_sequence)


def test_round_trip_with_odd_texts(spark):
    texts = [None, "", " \n ", "Don't stop", "ΑΣ é é  x\u0085y", "a<|endoftext|>b <|ENDOFTEXT|>.", "İ. H\u0331, IT'S", "word " * 9000, "same", "same"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    pieces = packing.pack_documents(documents(spark, rows).repartition(2), TOKENIZER).collect()
    check_round_trip(rows, pieces)


def test_ids_outlast_a_full_memo(monkeypatch):
    monkeypatch.setattr(packing, "MEMO_WORDS", 4)
    words, tokenizer = packing.WordIds(TOKENIZER, 2), Tokenizer.from_file(TOKENIZER)
    for texts in (["one two", "Two, three"], ["four five six seven", ""], ["one"]):
        found = words.of(pa.array(texts, pa.large_string()))
        assert [x.tolist() for x in found] == [[*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts]


def test_little_padding(spark, root_small):
    docs = spark.read.parquet(f"{root_small}/documents.parquet").coalesce(1)
    rows = [(r.doc_id, r.text, None) for r in docs.collect()]
    pieces = packing.pack_documents(docs, TOKENIZER).collect()
    sequences = check_round_trip(rows, pieces)
    assert sum(p.length for p in pieces) > 0.98 * 4096 * sequences


def test_checksum_of_ids(spark):
    row = packing.piece_checksums(documents(spark, [(5, "hello", "x")]), TOKENIZER).first()
    ids = Tokenizer.from_file(TOKENIZER).encode("hello", add_special_tokens=False).ids + [2]
    assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert (row.doc_id, row.start, row.length, row.doc_tokens, row.offset) == (5, 0, len(ids), len(ids), 0)


def test_missing_ids_and_empty_table(spark):
    assert packing.pack_documents(documents(spark, []), TOKENIZER).collect() == []
    pieces = packing.pack_documents(documents(spark, [(None, "a", "x"), (None, "b", "x")]), TOKENIZER).collect()
    assert [p.doc_id for p in pieces] == [None, None]


def test_least_squares_meets_a_reachable_histogram():
    a = np.array([[1.0, 0, 2], [0, 1, 1]])
    assert np.allclose(a @ packing.nonnegative_least_squares(a, np.array([6.0, 4])), [6, 4])
    x = packing.nonnegative_least_squares(np.array([[1.0, -1], [0, 1]]), np.array([1.0, -3]))
    assert x.min() >= 0 and np.allclose(x, [1, 0])


@pytest.mark.parametrize("lengths", [[], [64], [4096], [8192, 1, 1], [3000] * 50, list(range(1, 3000))])
def test_pack_places_every_token_once(lengths):
    placed = packing.pack(np.array(lengths, np.int64), 4096)
    for doc, n in enumerate(lengths):
        spans = sorted((start, start + size) for d, start, size, _, _ in placed if d == doc)
        assert [s for s, _ in spans] == [0, *(e for _, e in spans[:-1])] and spans[-1][1] == n
