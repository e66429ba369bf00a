"""Grouping billions of 64-bit hashes through Spark without a row for each.

A task packs the (hash, owner) pairs of a text slice into one binary row per
hash bucket; Spark shuffles those rows, and one call per bucket sees every
occurrence of its hashes.  The number of buckets follows the input, so a bucket
keeps its size as the input grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED_SCHEMA = "bucket int, hashes binary, owners binary"
ARROW_PACKED = pa.schema([("bucket", pa.int32()), ("hashes", pa.binary()), ("owners", pa.binary())])
#: Text bytes per bucket: about two million words.
BUCKET_TEXT_BYTES = 12 << 20


def bucket_count(docs: DataFrame) -> int:
    """Buckets for the hashes of all texts, from their total length."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(total // BUCKET_TEXT_BYTES) + 1


def _pack_owners(owners: np.ndarray) -> bytes:
    """Ascending ids as byte planes of their differences, which shuffle compression shrinks well."""
    return np.diff(owners, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_owners(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


def pack(hashes: np.ndarray, owners: np.ndarray, buckets: int, bucket_by: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per bucket that gets any of the pairs; ``owners`` must ascend. Pairs go by hash, or by ``bucket_by``."""
    bucket = (hashes if bucket_by is None else bucket_by) % np.uint64(buckets)
    bucket = bucket.astype(np.uint16 if buckets < 1 << 16 else np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket, hashes, owners = bucket[order], hashes[order], owners[order]
    cuts = runs(bucket)
    spans = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(bucket)]))
    return pa.RecordBatch.from_arrays([
        pa.array(bucket[cuts].astype(np.int32)), pa.array([hashes[a:b].tobytes() for a, b in spans], pa.binary()),
        pa.array([_pack_owners(owners[a:b]) for a, b in spans], pa.binary())], schema=ARROW_PACKED)


def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All hashes of a bucket with their owners."""
    if not len(table):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return (np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in table["hashes"]]),
            np.concatenate([_unpack_owners(x.as_py()) for x in table["owners"]]))


def runs(values: np.ndarray) -> np.ndarray:
    """Start of every run of equal values in a sorted array."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)


def by_owner(hashes: np.ndarray, owners: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The hashes of each owner, as bytes."""
    order = np.argsort(owners, kind="stable")
    hashes, owners = hashes[order], owners[order]
    starts = runs(owners)
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(owners)]):
        yield int(owners[a]), hashes[a:b].tobytes()
