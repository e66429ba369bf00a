"""Ranked lexical search with geometrically blocked posting lists, exact to the last score.

Documents become sparse vectors over the terms of the queries.  Each is placed
with the pivot it resembles most, and each posting list is cut into blocks of
documents that were placed together.  A block's summary is the largest impact of
every term in any of its documents, so a query's product with it is a score that
none of them exceeds.  A block is skipped only if that bound stays below the
score that the query's ``k``-th best result reaches at least; a first look at the
most promising block of every group finds that score.

A document's score is the sum over the query's distinct terms of weight times
impact: the weight falls with the number of documents that hold the term, the
impact grows with its occurrences and falls with the document's length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import compress, decompress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fennec.llm.exchange import runs
from fennec.llm.ranks import random_place
from fennec.llm.stored import stored
from fennec.llm.terms import item_blocks, scan_terms
from fennec.llm.words import slices

#: Percentage of a document's length, against the mean, that lowers its impacts; and how soon repeats stop adding to them.
LENGTH_SHARE, SATURATION = 90, 8
#: Documents that are blocked together, and documents in a block of a posting list.
GROUP_ROWS, BLOCK = 4096, 256
#: Summaries are rounded up to multiples of this, so that each value (impacts stay below a million) takes one byte.
STEP = 4000
#: Cells of a group's table of documents by terms.
GROUP_CELLS = 1 << 24
#: Distinct terms of the queries answered in one round.
ROUND_TERMS = 4096
MOST_PIVOTS = 1024

_VECTORS = "doc_id long, n_terms long, slots binary, counts binary"
_PLACED = "doc_id long, cell int, beside int, columns binary, impacts binary"
_BLOCKS = "cell int, part long, term int, postings binary, impacts binary, summary binary"


def _binaries(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive pieces of ``values`` as one binary value each."""
    values = np.ascontiguousarray(values, np.int32)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32) * 4
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All 32-bit numbers of a binary column, and how many each value holds."""
    parts = [np.frombuffer(x.as_py(), np.int32) for x in column]
    return (np.concatenate(parts) if parts else np.empty(0, np.int32)), np.array([len(x) for x in parts], np.int64)


def _counter(vocabulary: np.ndarray):
    """Counts the terms of the vocabulary in every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = scan_terms(part["text"])
            slot = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
            hit = vocabulary[slot] == words.hash
            keys, counts = np.unique((words.text[hit] << 32) + slot[hit], return_counts=True)
            sizes = np.bincount(keys >> 32, minlength=len(part))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(words.count.astype(np.int64)), _binaries(keys & 0xFFFFFFFF, sizes),
                                              _binaries(counts, sizes)], names=["doc_id", "n_terms", "slots", "counts"])
    return run


def _holding(vectors: DataFrame, terms: int) -> np.ndarray:
    """Documents that hold each term of the vocabulary; every task sends one sum per term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(_joined(batch["slots"])[0], minlength=terms)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])

    out = np.zeros(terms, np.int64)
    for row in vectors.select("slots").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        out[row.slot] = row.n
    return out


@dataclass
class Collection:
    """What scores need to know about all documents."""

    documents: int        # with a term
    terms: int            # of all documents, with repeats

    def impacts(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Impact of a term that stands ``counts`` times in a document of ``lengths`` terms."""
        relative = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * self.documents // self.terms
        return 1_000_000_000 * counts.astype(np.int64) // (1000 * counts.astype(np.int64) + SATURATION * relative)

    def weight(self, holding: int) -> int:
        return math.floor(1000 * math.log((2.0 * self.documents + 2) / (2.0 * holding + 1)))


def _placer(collection: Collection, column_of: np.ndarray, pivots: np.ndarray):
    """Turns counts into impacts of the round's terms and finds the two pivots that each document is most like."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                (slots, sizes), (counts, _) = _joined(part["slots"]), _joined(part["counts"])
                owner = np.repeat(np.arange(len(part)), sizes)
                asked = column_of[slots] >= 0
                owner, columns = owner[asked], column_of[slots[asked]]
                impacts = collection.impacts(counts[asked], part["n_terms"].to_numpy()[owner])
                start = runs(owner)
                if not len(start):
                    continue
                likeness = np.array([impacts[a:b] @ pivots[columns[a:b]] for a, b in zip(start, [*start[1:], len(owner)])])
                best = np.argsort(-likeness, axis=1, kind="stable")[:, :2].astype(np.int32)
                sizes = np.diff(np.append(start, len(owner)))
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].take(pa.array(owner[start])), pa.array(best[:, 0]), pa.array(best[:, -1]), _binaries(columns, sizes),
                    _binaries(impacts, sizes)], names=["doc_id", "cell", "beside", "columns", "impacts"])
    return run


def block_group(key: tuple, rows: pa.Table) -> pa.Table:
    """Posting lists of one group of documents as blocks: term, documents (numbered within the group), impacts, summary.

    A first row without a term lists the documents' ids.  Summaries have a value for each term of the group,
    most of them 0 in short lists, so everything is compressed.
    """
    rows = rows.sort_by([("beside", "ascending"), ("doc_id", "ascending")]).combine_chunks()
    (columns, sizes), (impacts, _) = _joined(rows["columns"]), _joined(rows["impacts"])
    present, term = np.unique(columns, return_inverse=True)
    doc = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    steps = np.zeros((len(sizes), len(present)), np.uint8)
    steps[doc, term] = -(-impacts // STEP)
    order = np.argsort(term, kind="stable")
    doc, impacts, start = doc[order], impacts[order], runs(term[order])
    blocks = [(-1, compress(rows["doc_id"].to_numpy().tobytes(), 1), b"", b"")]
    for name, first, end in zip(present.tolist(), start.tolist(), [*start[1:].tolist(), len(doc)]):
        for at in range(first, end, BLOCK):
            block = slice(at, min(at + BLOCK, end))
            blocks.append((name, *(compress(x.tobytes(), 1) for x in (doc[block], impacts[block], steps[doc[block]].max(axis=0)))))
    terms, *packed = zip(*blocks)
    cell, part = (pa.array([x.as_py()] * len(blocks), kind) for x, kind in zip(key, (pa.int32(), pa.int64())))
    return pa.table([cell, part, pa.array(terms, pa.int32()), *(pa.array(x, pa.binary()) for x in packed)],
                    names=["cell", "part", "term", "postings", "impacts", "summary"])


def search_group(group: dict, query: np.ndarray, weights: np.ndarray, floor: int, k: int, first_look: bool) -> tuple[np.ndarray, np.ndarray]:
    """Documents (by index) and scores of a group that can be among the ``k`` best of one query, none below ``floor``."""
    place = np.minimum(np.searchsorted(group["present"], query), len(group["present"]) - 1)
    there = group["present"][place] == query
    place, weight = place[there], weights[query[there]]
    # documents that hold only the terms which together stay below the floor can't reach it
    most = group["highest"][place] * weight
    order = np.argsort(most, kind="stable")
    needed = place[order[np.cumsum(most[order]) >= floor]]
    blocks = np.flatnonzero(np.isin(group["block_term"], needed))
    bound = group["summaries"][np.ix_(blocks, place)].astype(np.int64) @ weight * STEP
    blocks, bound = blocks[bound >= floor], bound[bound >= floor]
    found = np.empty(0, np.int64), np.empty(0, np.int64)
    if not len(blocks):
        return found
    best = blocks == blocks[bound.argmax()]
    for part in (best,) if first_look else (best, ~best):
        docs = [group["postings"][group["block_start"][b]:group["block_end"][b]] for b in blocks[part & (bound >= floor)]]
        docs = np.setdiff1d(np.concatenate(docs), found[0]) if docs else np.empty(0, np.int64)
        scores = group["table"][np.ix_(docs, place)].astype(np.int64) @ weight
        docs, scores = np.concatenate([found[0], docs]), np.concatenate([found[1], scores])
        top = np.lexsort((group["doc_ids"][docs], -scores))[:k]
        top = top[scores[top] >= floor]
        found = docs[top].astype(np.int64), scores[top]
        if len(top) == k:
            floor = max(floor, int(scores[top[-1]]))
    return found


def _opened(blocks: pa.Table) -> dict:
    """A group's blocks as arrays, with the table of impacts that its posting lists make up."""
    blocks = blocks.sort_by("term").combine_chunks()
    ids, blocks = np.frombuffer(decompress(blocks["postings"][0].as_py()), np.int64), blocks.slice(1)
    postings, impacts, summaries = ([decompress(x.as_py()) for x in blocks[c]] for c in ("postings", "impacts", "summary"))
    sizes = np.array([len(x) for x in postings], np.int64) // 4
    postings, impacts = (np.frombuffer(b"".join(x), np.int32) for x in (postings, impacts))
    present, term = np.unique(blocks["term"].to_numpy(), return_inverse=True)
    table = np.zeros((len(ids), len(present)), np.int32)
    table[postings, np.repeat(term, sizes)] = impacts
    summaries = np.frombuffer(b"".join(summaries), np.uint8).reshape(len(blocks), len(present))
    return {"doc_ids": ids, "present": present, "table": table, "highest": table.max(axis=0).astype(np.int64), "summaries": summaries,
            "block_term": term, "postings": postings, "block_end": np.cumsum(sizes), "block_start": np.cumsum(sizes) - sizes}


def _searcher(queries: list[np.ndarray], weights: np.ndarray, floors: list[int], k: int, first_look: bool):
    def run(blocks: pa.Table) -> pa.Table:
        group = _opened(blocks)
        found = [search_group(group, query, weights, floor, k, first_look) for query, floor in zip(queries, floors)]
        number = np.repeat(np.arange(len(queries)), [len(docs) for docs, _ in found])
        docs, scores = (np.concatenate(x) for x in zip(*found))
        return pa.table({"query": number, "doc_id": group["doc_ids"][docs], "score": scores})
    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _answered(vectors: DataFrame, collection: Collection, queries: list[np.ndarray], weights: np.ndarray, k: int, seed: int) -> DataFrame:
    """The ``k`` best documents of every query of a round: ``query`` (its number), rank, doc_id and score."""
    asked = np.unique(np.concatenate(queries))
    column_of = np.full(len(weights), -1, np.int64)
    column_of[asked] = np.arange(len(asked))
    group_rows = max(1, min(GROUP_ROWS, GROUP_CELLS // len(asked)))
    wanted = min(MOST_PIVOTS, max(16, collection.documents // group_rows))
    named = vectors.where("doc_id IS NOT NULL AND octet_length(slots) > 0")
    sample = named.orderBy(random_place(seed, "doc_id"), "doc_id").limit(wanted).collect()
    pivots = np.zeros((len(asked), max(1, len(sample))))
    for i, row in enumerate(sample):
        column, counts = column_of[np.frombuffer(row.slots, np.int32)], np.frombuffer(row.counts, np.int32)
        pivots[column[column >= 0], i] = collection.impacts(counts[column >= 0], np.int64(row.n_terms))
    pivots /= np.maximum(np.sqrt((pivots ** 2).sum(0)), 1e-9)

    placed = stored(named.mapInArrow(_placer(collection, column_of, pivots), _PLACED), "placed-documents")
    parts = np.ones(pivots.shape[1], np.int64)
    for row in placed.groupBy("cell").agg(F.count("*").alias("n")).collect():
        parts[row.cell] = -(-row.n // group_rows)
    share = F.element_at(F.array(*[F.lit(int(n)) for n in parts]), F.col("cell") + 1)
    groups = stored(placed.groupBy("cell", F.pmod(F.xxhash64("doc_id"), share).alias("part")).applyInArrow(block_group, _BLOCKS),
                    "blocked-postings").groupBy("cell", "part")

    search = [column_of[query] for query in queries], weights[asked]
    schema = "query long, doc_id long, score long"
    reached = [1] * len(queries)
    first = _best(groups.applyInArrow(_searcher(*search, reached, k, True), schema), k)
    for row in first.where(F.col("rank") == k).select("query", "score").collect():
        reached[row["query"]] = row.score
    return _best(groups.applyInArrow(_searcher(*search, reached, k, False), schema), k)


def _rounds(queries: list[np.ndarray]) -> Iterator[list[int]]:
    """Queries that are answered together, by their distinct terms."""
    own, terms = [], set()
    for number, query in enumerate(queries):
        if own and len(terms | set(query.tolist())) > ROUND_TERMS:
            yield own
            own, terms = [], set()
        own.append(number)
        terms.update(query.tolist())
    yield own


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, seed: int = 5) -> DataFrame:
    """The ``k`` highest-scoring documents (doc_id, text) of every item (item_id, text): item_id, rank, doc_id, score.

    Equal scores go to the smaller doc_id; documents without any of an item's
    terms are not listed.  Null and empty texts hold no term and count for
    nothing.  Documents without a doc_id count in the statistics but can't be
    listed; repeated rows are listed each.  Items that share an item_id are one;
    items without an id, and empty tables, give no rows.  Documents are read once
    for every block of items of bounded size.
    """
    items = items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
    kind = dict(items.dtypes)["item_id"]
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    answers = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for block in item_blocks(items):
        words = scan_terms(block["text"].combine_chunks())
        vocabulary, slots = np.unique(words.hash, return_inverse=True)
        vectors = stored(texts.mapInArrow(_counter(vocabulary), _VECTORS), "term-vectors")
        size = vectors.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
        if not size[0]:
            continue
        collection = Collection(*size)
        weights = np.array([collection.weight(n) for n in _holding(vectors, len(vocabulary)).tolist()], np.int64)
        queries = [np.unique(x) for x in np.split(slots, np.cumsum(words.count)[:-1])]
        for own in _rounds(queries):
            names = docs.sparkSession.createDataFrame([(i, block["item_id"][q].as_py()) for i, q in enumerate(own)], f"query long, item_id {kind}")
            found = _answered(vectors, collection, [queries[q] for q in own], weights, k, seed)
            answers = answers.union(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return answers
