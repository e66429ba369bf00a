"""Packing token streams into fixed-length sequences, neighbours in content next to each other.

Every document gets a vector, the sum of a pseudo-random direction per word, in
a few dimensions.  A Hilbert curve through these dimensions orders the
documents so that similar ones are near.  Spark range-partitions the tokenized
documents by their place on the curve, and each partition fills sequences to
the last token, cutting documents at sequence ends; only the last sequence of a
partition needs padding.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fennec.llm.stored import stored
from fennec.llm.words import mix, scan_words, slices

SEQUENCE_TOKENS = 4096
END_ID = 2
DIMENSIONS, BITS = 3, 12
#: Tokens per partition; each partition pads one sequence at most.
PARTITION_TOKENS = 16 << 20
_KNOWN_WORDS, _WORDS_AT_ONCE = 1 << 20, 1 << 8
#: Set between words that are encoded together: a control character, which texts hardly ever hold.
_MARK = b" \x01 "
_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + size - 1`` of each run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class WordTokenizer:
    """Token ids of words, each distinct word encoded once.

    Right for tokenizers that drop white space and never join across it: the
    ids of a text are then those of its words in turn.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._mark = self._tokenizer.encode(_MARK.decode(), add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._at = np.empty(0, np.uint64), np.empty(0, np.int64)
        self._sizes, self._ids = np.empty(0, np.int64), np.empty(0, np.uint32)
        self._met_again = np.empty(0, bool)

    def _forget_rare(self) -> None:
        """Keep only words met again since they were learned, or none if those alone fill half the memory."""
        keep = np.flatnonzero(self._met_again)
        if len(keep) > _KNOWN_WORDS // 2:
            return self._forget()
        sizes = self._sizes[keep]
        self._ids = self._ids[_runs(self._at[keep], sizes)]
        self._hashes, self._sizes, self._at = self._hashes[keep], sizes, np.cumsum(sizes) - sizes
        self._met_again = np.zeros(len(keep), bool)

    def _encode_each(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``words`` in a row, and how many each word has, from one call per word."""
        texts = [w.decode("utf-8", "replace") for w in words]
        found = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def _encode_joined(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode_each``, but from one call for all words, which takes less time.

        A mark stands between the words.  Where its id is found as often as the
        mark was set, it shows where words end; else a word holds that id too.
        """
        text = _MARK.join(words).decode("utf-8", "replace")
        ids = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        marks = np.flatnonzero(ids == self._mark[0])
        if len(marks) != len(words) - 1:
            return self._encode_each(words)
        return np.delete(ids, marks), np.diff(marks, prepend=-1, append=len(ids)) - 1

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        encode = self._encode_joined if len(self._mark) == 1 else self._encode_each
        found = [encode(words[at:at + _WORDS_AT_ONCE]) for at in range(0, len(words), _WORDS_AT_ONCE)]
        ids, sizes = (np.concatenate(x) for x in zip(*found))
        place = np.searchsorted(self._hashes, hashes)
        self._at = np.insert(self._at, place, len(self._ids) + np.cumsum(sizes) - sizes)
        self._sizes = np.insert(self._sizes, place, sizes)
        self._hashes = np.insert(self._hashes, place, hashes)
        self._met_again = np.insert(self._met_again, place, False)
        self._ids = np.concatenate([self._ids, ids])

    def encode(self, words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        distinct, first, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self._hashes) > _KNOWN_WORDS:
            self._forget_rare()
        new = ~np.isin(distinct, self._hashes, assume_unique=True)
        self._met_again[np.searchsorted(self._hashes, distinct[~new])] = True
        if new.any():
            data, at = words.data.tobytes(), first[new]
            self._learn(distinct[new], [data[a:b] for a, b in zip(words.start[at].tolist(), words.end[at].tolist())])
        place = np.searchsorted(self._hashes, distinct)[inverse]
        sizes = self._sizes[place]
        return self._ids[_runs(self._at[place], sizes)], sizes


@functools.cache
def _tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, with the words it has met."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points given as integer coordinates (one row per dimension)."""
    x = cells.astype(np.int64).copy()
    dims = len(x)
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for d in range(dims):
            high = (x[d] >> b) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(high, low, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> b) & 1 == 1, (1 << b) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for d in range(dims):
            index = (index << 1) | ((x[d] >> b) & 1)
    return index


def _curve_places(words) -> np.ndarray:
    """Hilbert place of each text from the hashed words it holds."""
    text, n = words.text, len(words.count)
    spread = np.sqrt(np.maximum(words.count, 1))
    cells = []
    for d in range(DIMENSIONS):
        direction = ((words.hash >> np.uint64(8 * d)) & np.uint64(255)).astype(np.float64) / 127.5 - 1
        score = np.bincount(text, direction, minlength=n) / spread / 0.58
        cells.append(np.clip((np.tanh(score * 0.8) + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1))
    return hilbert_index(np.array(cells), BITS)


def _encoder(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        for part in slices(batches):
            words = scan_words(part["text"])
            ids, sizes = tokenizer.encode(words)
            ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(words.count)]
            narrow = np.uint16 if len(ids) == 0 or ids.max() < 1 << 16 else np.uint32
            ids = np.insert(ids, ends, END_ID).astype(narrow)
            tokens = np.diff(ends, prepend=0) + 1
            offsets = np.concatenate([[0], np.cumsum(tokens)]) * ids.itemsize
            packed = pa.Array.from_buffers(pa.binary(), len(tokens), [
                None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(tokens), pa.array(_curve_places(words)), packed],
                names=["doc_id", "doc_tokens", "place", "ids"])
    return run


def _packer(length: int):
    """Fills sequences with the documents of a partition, in the order they come, a few megabytes at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a worker that tokenized before gives back what it kept for that
        _tokenizer.cache_clear()
        pa.default_memory_pool().release_unused()
        filled = 0
        for batch in slices(batches, "ids"):
            tokens = batch["doc_tokens"].to_numpy()
            first = filled + np.cumsum(tokens) - tokens
            pieces = (first + tokens - 1) // length - first // length + 1
            doc = np.repeat(np.arange(len(tokens)), pieces)
            turn = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = np.where(turn == 0, first[doc], (first[doc] // length + turn) * length)
            end = np.minimum((begin // length + 1) * length, (first + tokens)[doc])
            start = begin - first[doc]
            texts = [np.frombuffer(x.as_py(), np.uint8).view(np.uint16 if len(x.as_py()) == 2 * n else np.uint32)
                     for x, n in zip(batch["ids"], tokens.tolist())]
            ids = [texts[d][a:b].astype("<u4").tobytes()
                   for d, a, b in zip(doc.tolist(), start.tolist(), (start + end - begin).tolist())]
            partition = batch["part"].to_numpy()[0].astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(doc)), pa.array(start), pa.array(end - begin), pa.array(ids, pa.binary()),
                pa.array(tokens[doc]), pa.array((partition << 40) + begin // length), pa.array(begin % length)], schema=_PIECES)
            filled += int(tokens.sum())
    return run


def packed_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: doc_id, start, length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset.

    A document is its token ids and an end id, so null and empty texts give one
    token.  ``start`` counts the document's ids before the piece, ``offset``
    the sequence's.  Rows with equal or null doc_ids are packed one by one.
    """
    encoded = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _encoder(tokenizer_path), "doc_id long, doc_tokens long, place long, ids binary"), "token-ids")
    total = encoded.agg(F.sum("doc_tokens")).first()[0] or 0
    order = ["place", "doc_id", "doc_tokens", F.xxhash64("ids")]
    curve = (encoded.repartitionByRange(int(total // PARTITION_TOKENS) + 1, *order).sortWithinPartitions(*order)
             .withColumn("part", F.spark_partition_id()))
    return curve.mapInArrow(_packer(length), "doc_id long, start long, length long, ids binary, "
                                             "doc_tokens long, sequence_id long, offset long")
