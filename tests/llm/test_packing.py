"""Packed sequences give every document's tokens back; the curve visits neighbouring cells."""

import os
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from fennec.llm import packing
from fennec.llm.packing import WordTokenizer, _packer, hilbert_index, packed_documents
from fennec.llm.words import scan_words

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("dims,bits", [(2, 3), (3, 3)])
def test_curve_moves_one_cell_at_a_time(dims, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dims))).T
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    path = cells[:, np.argsort(index)]
    assert (np.abs(np.diff(path, axis=1)).sum(axis=0) == 1).all()


def test_round_trip(spark):
    from tokenizers import Tokenizer
    texts = [None, "", "Don't stop!!", "É colé   x 12345", "<|endoftext|> a<|endoftext|>b 'S", "漢字 ♥♥ \x0b\x1f tail"]
    texts += [f"Word{i} and more-of {i}. " * (i * 7 % 90) for i in range(200)] + ["long text " * 30000]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, place int")
    rows = packed_documents(docs.repartition(3), PATH, 512).collect()
    tokenizer = Tokenizer.from_file(PATH)
    sequences = {}
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces[:-1]]]).tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 512
    assert sum(sum(n for _, n in s) < 512 for s in sequences.values()) <= 1


def test_empty_table(spark):
    assert packed_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_a_large_batch_is_packed_in_small_steps():
    rows, tokens = 6000, 1000
    batch = pa.RecordBatch.from_pydict({
        "doc_id": pa.array(range(rows)), "doc_tokens": pa.array([tokens] * rows), "part": pa.array([0] * rows, pa.int32()),
        "ids": pa.array([np.full(tokens, i, np.uint16).tobytes() for i in range(rows)], pa.binary())})
    steps = list(_packer(512)(iter([batch])))
    assert max(step.nbytes for step in steps) < 6 << 20
    pieces = pa.Table.from_batches(steps).to_pylist()
    assert sum(p["length"] for p in pieces) == rows * tokens
    ends = [p["sequence_id"] * 512 + p["offset"] + p["length"] for p in pieces]
    assert ends == np.cumsum([p["length"] for p in pieces]).tolist()


def test_frequent_words_are_encoded_once(monkeypatch):
    monkeypatch.setattr(packing, "_KNOWN_WORDS", 8)
    tokenizer, learned = WordTokenizer(PATH), []
    learn = tokenizer._learn
    monkeypatch.setattr(tokenizer, "_learn", lambda hashes, words: (learned.extend(words), learn(hashes, words)))
    # texts made up to hold frequent words, rare ones and the mark that stands between words
    for i in range(12):
        text = f"often, Again don't \x01 rare{i} x\x01y{i} \x01{i}"
        ids, sizes = tokenizer.encode(scan_words(pa.array([text])))
        assert ids.tolist() == tokenizer._tokenizer.encode(text, add_special_tokens=False).ids
        assert sizes.tolist() == [len(tokenizer._tokenizer.encode(w, add_special_tokens=False).ids) for w in text.split(" ")]
    assert learned.count(b"often,") == 1 and len(learned) == 4 + 3 * 12
