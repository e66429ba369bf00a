"""A positional inverted index over documents, and the removal check of evaluation items against it.

The index holds one row per slice of documents: the distinct terms of the slice
and, for each, the ascending positions at which it stands.  A phrase is looked
up from its rarest term: the positions of that term, less its place in the
phrase, are where the phrase can start; the position lists of the other terms,
shifted likewise, are intersected with them from the next rarest on.  With
some ``slack`` a term may stand that many words off its place, which finds
passages with words inserted, left out or swapped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fennec.llm.exchange import runs
from fennec.llm.stored import stored
from fennec.llm.terms import item_blocks, scan_terms
from fennec.llm.words import slices

#: Words of an item that count as a phrase of their own.
PHRASE = 10
#: How far a term may be off its place in a proximity match.
NEARBY = 2
#: Positions left free before each document, so that no phrase reaches from one into the next.
APART = 64
#: Candidate places looked at together.
_CANDIDATES = 1 << 21

_INDEX = "rows array<long>, doc_ids array<long>, n_words array<long>, terms binary, sizes binary, positions binary"
_FOUND = "row long, item_id string, start long, end long, exact boolean"


def _packed(positions: np.ndarray) -> bytes:
    """Positions as byte planes of their differences, which compress well."""
    return np.diff(positions, prepend=0).astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int32).ravel(), dtype=np.int64)


def _index_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words = scan_terms(part["text"])
        order = np.argsort(words.hash, kind="stable")
        hashes = words.hash[order]
        start = runs(hashes)
        positions = (np.arange(len(order)) + APART * (words.text + 1))[order]
        whole = pa.array([0, len(part)], pa.int32())
        lists = [pa.ListArray.from_arrays(whole, x) for x in (part["row"], part["doc_id"], pa.array(words.count.astype(np.int64)))]
        sizes = np.diff(np.append(start, len(order))).astype(np.int32)
        yield pa.RecordBatch.from_arrays([*lists, *(pa.array([x], pa.binary()) for x in (hashes[start].tobytes(), sizes.tobytes(), _packed(positions)))],
                                         names=["rows", "doc_ids", "n_words", "terms", "sizes", "positions"])


def positional_index(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs`` (doc_id, text); each document gets a number, ``row``, of its own."""
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return stored(numbered.mapInArrow(_index_slices, _INDEX), "positional-index")


def indexed_documents(index: DataFrame) -> DataFrame:
    """``row``, ``doc_id`` and ``n_words`` of every document in the index."""
    zipped = F.arrays_zip("rows", "doc_ids", "n_words")
    return index.select(F.explode(zipped).alias("d")).select(
        F.col("d.rows").alias("row"), F.col("d.doc_ids").alias("doc_id"), F.col("d.n_words").alias("n_words"))


@dataclass
class Phrases:
    """Phrases of up to ``terms.shape[1]`` terms; ``length`` says how many each has."""

    terms: np.ndarray
    length: np.ndarray
    item: np.ndarray      # index into ``ids``
    ids: list[str]


def item_phrases(items: pa.Table, size: int = PHRASE) -> Phrases:
    """All runs of ``size`` terms of each item; an item with fewer terms is one phrase."""
    words = scan_terms(items["text"].combine_chunks())
    first, _ = words.windows(size)
    short = np.flatnonzero(words.count < size)
    first = np.concatenate([first, (np.cumsum(words.count) - words.count)[short]])
    item = np.concatenate([words.text[first[:len(first) - len(short)]], short])
    length = np.minimum(words.count[item], size)
    place = np.minimum(first[:, None] + np.arange(size), len(words.hash) - 1)
    return Phrases(words.hash[place], length, item, [str(x) for x in items["item_id"].to_pylist()])


def _contains(keys: np.ndarray, wanted: np.ndarray, slack: int) -> np.ndarray:
    """Whether sorted ``keys`` hold a value within ``slack`` of each wanted one."""
    at = np.searchsorted(keys, wanted - slack)
    return (at < len(keys)) & (keys[np.minimum(at, len(keys) - 1)] <= wanted + slack)


def find_phrases(terms: np.ndarray, sizes: np.ndarray, positions: np.ndarray, phrases: Phrases, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Index and start of every occurrence of the phrases in one slice of the index."""
    nothing = np.empty(0, np.int64), np.empty(0, np.int64)
    if not len(terms):
        return nothing
    used = np.arange(phrases.terms.shape[1]) < phrases.length[:, None]
    slot = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    possible = np.flatnonzero(((terms[slot] == phrases.terms) | ~used).all(1))
    keys = np.repeat(np.arange(len(terms), dtype=np.int64) << 32, sizes) + positions
    first = np.cumsum(sizes) - sizes
    rarest = np.argsort(np.where(used[possible], sizes[slot[possible]], np.iinfo(np.int64).max), axis=1, kind="stable")
    listed = sizes[slot[possible, rarest[:, 0]]]
    found = [nothing]
    group = np.cumsum(listed) // _CANDIDATES
    for part in np.split(np.arange(len(possible)), np.flatnonzero(np.diff(group)) + 1):
        if not len(part):
            continue
        n = listed[part]
        place = np.repeat(part, n)
        at = np.repeat(first[slot[possible[part], rarest[part, 0]]] - np.cumsum(n) + n, n) + np.arange(len(place))
        start = positions[at] - rarest[place, 0]
        for k in range(1, rarest.shape[1]):
            offset, phrase = rarest[place, k], possible[place]
            good = ~used[phrase, offset] | _contains(keys, (slot[phrase, offset].astype(np.int64) << 32) + start + offset, slack)
            place, start = place[good], start[good]
        found.append((possible[place], start))
    return tuple(np.concatenate(x) for x in zip(*found))


def _finder(phrases: Phrases, slack: int):
    ids = np.array(phrases.ids, object)

    def passages(row: dict, exact: bool) -> pa.RecordBatch:
        """Occurrences in one slice; those of one item that overlap or touch are one passage."""
        words = np.array(row["n_words"], np.int64)
        terms, sizes = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["sizes"], np.int32).astype(np.int64)
        phrase, start = find_phrases(terms, sizes, _unpacked(row["positions"]), phrases, 0 if exact else slack)
        begins = np.cumsum(words) - words + APART * (np.arange(len(words)) + 1)
        # the middle of the free positions before a document divides it from the one before
        doc = np.searchsorted(begins - APART // 2, start, "right") - 1
        item = phrases.item[phrase]
        order = np.lexsort((start, item, doc))
        doc, item, start = doc[order], item[order], start[order] - begins[doc[order]]
        end = start + phrases.length[phrase[order]]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] > end[:-1])
        head = np.flatnonzero(new)
        tail = np.append(head[1:], len(doc)) - 1 if len(head) else head
        return pa.RecordBatch.from_arrays([
            pa.array(np.array(row["rows"], np.int64)[doc[head]]), pa.array(ids[item[head]], pa.string()),
            pa.array(np.maximum(start[head], 0)), pa.array(np.minimum(end[tail], words[doc[head]])), pa.array(np.full(len(head), exact))],
            names=["row", "item_id", "start", "end", "exact"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                yield passages(row, True)
                if slack:
                    yield passages(row, False)
    return run


def matching_passages(index: DataFrame, items: DataFrame, phrase: int = PHRASE, slack: int = NEARBY) -> DataFrame:
    """Where items (item_id, text) stand in indexed documents: row, item_id (text), start, end and ``exact``.

    ``start`` and ``end`` count words of the document, the end exclusive.  A
    passage is exact if every phrase of it stands there word by word; with
    ``slack``, passages that only come near are listed as well, exact ones
    among them.  The items are looked for in blocks of bounded size, each in
    a pass over the index.  Null and empty items, and items without an id, match nothing.
    """
    if phrase + 2 * slack >= APART // 2:
        raise ValueError(f"a phrase and its slack must be shorter than {APART // 2} words")
    found = None
    for block in item_blocks(items):
        part = index.mapInArrow(_finder(item_phrases(block, phrase), slack), _FOUND)
        found = part if found is None else found.union(part)
    return found if found is not None else index.sparkSession.createDataFrame([], _FOUND)


def contamination_report(docs: DataFrame, items: DataFrame, phrase: int = PHRASE, slack: int = NEARBY) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside exact passages of items) and ``items`` and ``near_items``, their sorted ids.

    Null and empty texts have no words.  Repeated rows are judged one by one,
    items that share an id count as one, and empty tables give no hits.
    """
    index = positional_index(docs)
    found = stored(matching_passages(index, items, phrase, slack), "matching-passages")
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    hits = (found.where("exact").select("row", "start", "end").distinct().select("row", F.greatest(fresh, F.lit(0)).alias("fresh"))
            .groupBy("row").agg(F.sum("fresh").alias("n_hit")))
    named = found.groupBy("row").agg(F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
                                     F.sort_array(F.collect_set("item_id")).alias("near_items"))
    none = F.array().cast("array<string>")
    return (indexed_documents(index).join(named.join(hits, "row", "left"), "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items")))


def without_passages(docs: DataFrame, items: DataFrame, phrase: int = PHRASE) -> DataFrame:
    """The documents that hold no phrase of any item, by doc_id; columns unchanged."""
    dirty = contamination_report(docs, items, phrase, 0).where("n_hit > 0").select(F.col("doc_id").alias("_dirty")).distinct()
    return docs.join(dirty, F.col("doc_id").cast("long").eqNullSafe(F.col("_dirty")), "left_anti")
