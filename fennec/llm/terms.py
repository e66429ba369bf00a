"""Search terms of whole texts: runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fennec.llm.words import Words, scan_words

#: Text bytes of the items that one pass over the documents looks for.
ITEM_BYTES = 1 << 20

_FOLD = np.full(256, 0x20, np.uint8)
_FOLD[48:58] = np.arange(48, 58)
_FOLD[65:91] = _FOLD[97:123] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def scan_terms(texts: pa.Array) -> Words:
    """Find and hash the terms of ``texts`` (null: none)."""
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    if not len(texts):
        return scan_words(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return scan_words(pa.Array.from_buffers(pa.binary(), len(texts), [
        None, pa.py_buffer((offsets - offsets[0]).tobytes()), pa.py_buffer(_FOLD[data].tobytes())]))


def item_blocks(items: DataFrame, item_bytes: int = ITEM_BYTES) -> Iterator[pa.Table]:
    """The items (``item_id``, ``text``) in blocks of about ``item_bytes``, each small enough for every task.

    Rows arrive one partition at a time, and an item without a term or an id is left out.
    """
    has_term = F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
    ids, texts, size = [], [], 0
    kind = pa.string() if dict(items.dtypes)["item_id"] == "string" else pa.int64()
    for row in items.where(F.col("item_id").isNotNull() & has_term).select("item_id", "text").toLocalIterator():
        if ids and size + len(row.text) > item_bytes:
            yield pa.table({"item_id": pa.array(ids, kind), "text": pa.array(texts, pa.string())})
            ids, texts, size = [], [], 0
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
    if ids:
        yield pa.table({"item_id": pa.array(ids, kind), "text": pa.array(texts, pa.string())})
