"""Removal of passages that already stand in another document.

Every window of ``WINDOW`` consecutive words gets a Rabin-Karp hash, and Spark
finds the smallest doc_id in which each hash starts.  A document loses every
word covered by a window that also starts in a document with a smaller doc_id;
overlapping windows merge, so a removed interval is as long as the repeat.

Two windows count as equal when their 64-bit hashes are.  A null doc_id is
neither smaller nor larger than another, so such documents stay whole and take
nothing from others; rows that share a doc_id don't remove each other's passages.  Null, empty and short texts have no window and lose nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fennec.llm.exchange import ARROW_PACKED, PACKED_SCHEMA, bucket_count, by_owner, pack, runs, unpack
from fennec.llm.words import Words, mix, scan_words, slices

WINDOW = 13


def _repeats(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First owner of each distinct hash, and the (hash, owner) pairs that come after a smaller owner."""
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    starts = runs(hashes)
    first = np.minimum.reduceat(owners, starts) if len(starts) else owners
    later = owners > np.repeat(first, np.diff(np.append(starts, len(hashes))))
    return hashes[starts], first, hashes[later], owners[later]


def _to_documents(hashes: np.ndarray, owners: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Windows to remove, packed by the document that must lose them."""
    order = np.argsort(owners, kind="stable")
    return pack(hashes[order], owners[order], buckets, mix(owners[order].view(np.uint64)))


def _window_packer(window: int, buckets: int):
    """Packs the windows of a slice; repeats inside the slice are settled before the shuffle, under a negative bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = scan_words(part["text"])
            first, hashes = words.windows(window)
            owners = part["doc_id"].to_numpy(zero_copy_only=False)[words.text[first]]
            hashes, owners, later, later_owners = _repeats(hashes, owners)
            order = np.argsort(owners, kind="stable")
            yield pack(hashes[order], owners[order], buckets)
            settled = _to_documents(later, later_owners, buckets)
            yield settled.set_column(0, "bucket", pc.subtract(pa.scalar(-1, pa.int32()), settled["bucket"]))
    return run


def _settler(buckets: int):
    """Finds, in one bucket of hashes, the windows that documents must lose; settled rows pass through."""
    def run(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            return table.set_column(0, "bucket", pc.subtract(pa.scalar(-1, pa.int32()), table["bucket"]))
        _, _, later, owners = _repeats(*unpack(table))
        return pa.Table.from_batches([_to_documents(later, owners, buckets)])
    return run


def _by_document(table: pa.Table) -> pa.Table:
    rows = list(by_owner(*unpack(table)))
    return pa.table({"doc_id": pa.array([d for d, _ in rows], pa.int64()), "repeats": pa.array([h for _, h in rows], pa.binary())})


def _kept_text(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    kept = np.bincount(words.text[keep], minlength=len(words.count))
    last = np.cumsum(kept)[kept > 0] - 1
    start, end = words.start[keep], words.end[keep].copy() + 1
    end[last] -= 1
    marks = np.zeros(len(words.data) + 2, np.int8)
    marks[start] += 1
    marks[end] -= 1
    inside = np.cumsum(marks, dtype=np.int8)[:len(words.data)].astype(bool)
    data = np.where(inside & np.isin(words.data, (9, 10, 11, 12, 13)), np.uint8(32), words.data)[inside]
    text = words.text[keep]
    sizes = np.bincount(text, end - start, minlength=len(words.count)).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.utf8(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _remover(window: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = scan_words(part["text"])
            first, hashes = words.windows(window)
            text = words.text
            lists = part["repeats"]
            repeated = [(i, np.frombuffer(x.as_py(), np.uint64)) for i, x in enumerate(lists) if x.is_valid]
            covered = np.zeros(len(words.hash) + 1, np.int32)
            if repeated:
                known = np.concatenate([mix(h ^ np.uint64(i + 1)) for i, h in repeated])
                hit = first[np.isin(mix(hashes ^ (text[first] + 1).astype(np.uint64)), known)]
                covered[hit] += 1
                covered[hit + window] -= 1
            keep = np.cumsum(covered)[:-1] == 0
            removed = np.bincount(text[~keep], minlength=len(words.count)).astype(np.int64)
            own = [part[name] for name in schema.names[:-3]]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(words.count.astype(np.int64)), pa.array(removed), _kept_text(words, keep)], schema=schema)
    return run


def without_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id`` with ``n_words``, ``n_removed`` and ``kept_text`` (kept words joined by one space).

    A window hash that starts in very many documents reaches its bucket once
    per text slice, so no bucket grows with the number of copies.
    """
    texts, buckets = docs.select(F.col("doc_id").cast("long"), "text"), bucket_count(docs)
    packed = texts.where("doc_id IS NOT NULL").mapInArrow(_window_packer(window, buckets), PACKED_SCHEMA)
    lost = (packed.groupBy("bucket").applyInArrow(_settler(buckets), PACKED_SCHEMA)
            .groupBy("bucket").applyInArrow(_by_document, "doc_id long, repeats binary"))
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.utf8())])
    return (texts.join(lost, "doc_id", "left")
            .mapInArrow(_remover(window, schema), "doc_id long, n_words long, n_removed long, kept_text string"))
