"""Groups of near-duplicate documents, exact for their word shingles.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles is 0.75 or more.  Candidates come from a join of parity sketches:

* A set is cut into cells by hash range, and each cell keeps the exclusive or
  of its shingle hashes.  Two sketches differ in at most as many cells as the
  sets differ in shingles, which a link bounds by a seventh of both sizes.
* Sets are compared within bands of sizes.  By the pigeonhole principle, linked
  sets of a band agree in one of their first cells, if one more cell than may
  differ is looked at.  Cells are looked at in the order of how rare their
  shingles are in the whole corpus, so passages that many documents share
  produce few candidates.
* Each set also has a sketch of 1,024 bits, each the parity of the shingles
  that fall on it; sets of over 1,024 shingles have a longer one as well.  Candidates
  whose sketches differ in more bits than linked sets can differ in shingles are
  dropped; the rest are verified on their whole texts.

Equal sets count as one.  Where many sets agree in a cell, each is first
compared with the one that agrees with others most often; sets that end up in
other components than most are then compared with all the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fennec.llm.components import connected_components
from fennec.llm.exchange import PACKED_SCHEMA, bucket_count, pack, runs, unpack
from fennec.llm.stored import lookup, stored
from fennec.llm.words import Words, mix, scan_words, slices

SHINGLE = 5
#: Below this size every shingle is a cell of its own.
SMALL_SET = 64
#: Counters of the corpus-wide shingle frequencies, a fixed number whatever the input.
COUNTERS, _CHUNKS = 1 << 18, 16
#: Columns of the bit sketch, 64 bits each.
BITS = tuple(f"bits_{i}" for i in range(16))
_SET_COLUMNS = ("doc_id", "text_key", "n_shingles", "node", *BITS)
_STATS = pa.schema([*[(name, pa.int64()) for name in _SET_COLUMNS], ("parity", pa.binary()), ("chunk", pa.int32()), ("counts", pa.binary())])
_STATS_SCHEMA = ", ".join(f"{name} long" for name in _SET_COLUMNS) + ", parity binary, chunk int, counts binary"


def shingle_sets(words: Words) -> list[np.ndarray]:
    """Distinct shingle hashes of each text, ascending; a shorter text is one shingle as a whole."""
    first, hashes = words.windows(SHINGLE)
    cuts = np.searchsorted(first, np.cumsum(words.count)[:-1])
    sets = [np.unique(x) for x in np.split(hashes, cuts)]
    starts = np.cumsum(words.count) - words.count
    for i in np.flatnonzero((words.count > 0) & (words.count < SHINGLE)).tolist():
        value = words.count[i:i + 1].astype(np.uint64)
        for h in words.hash[starts[i]:starts[i] + words.count[i]]:
            value = mix(value * np.uint64(31) + h)
        sets[i] = value
    return sets


def _set_id(shingles: np.ndarray) -> int:
    """A number that stands for the whole set."""
    return int(mix(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True, dtype=np.uint64)).view(np.int64)[0])


def _bit_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Parity of the shingles on each bit, as one row of 64-bit columns per set."""
    width = 64 * len(BITS)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = owner * width + (mix(np.concatenate(sets)) % np.uint64(width)).astype(np.int64)
    parity = np.bincount(place, minlength=len(sets) * width).astype(np.uint8) & 1
    return np.packbits(parity, bitorder="little").view(np.int64).reshape(len(sets), len(BITS))


def _long_sketch(shingles: np.ndarray) -> bytes | None:
    """Parity bits of a large set, twice as many as it has shingles or more, in a power of two."""
    if len(shingles) <= 64 * len(BITS):
        return None
    width = 2 << len(shingles).bit_length()
    return np.packbits(np.bincount((mix(shingles) % np.uint64(width)).astype(np.int64), minlength=width).astype(np.uint8) & 1).tobytes()


def _bits_apart(a: bytes, b: bytes) -> int:
    """Bits in which two long sketches differ; the longer one is folded to the other's length."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum())


def _allowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the pairs that the long sketches rule out."""
    for batch in batches:
        rows = zip(batch["parity_a"].to_pylist(), batch["parity_b"].to_pylist(), batch["total"].to_pylist())
        good = [x is None or y is None or 7 * _bits_apart(x, y) <= total for x, y, total in rows]
        yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def _gather_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for part in slices(batches):
        sets = shingle_sets(scan_words(part["text"], lower=True))
        counts += np.bincount(np.concatenate(sets) % np.uint64(COUNTERS), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays([
            part["doc_id"], part["text_key"], pa.array([len(s) for s in sets], pa.int64()),
            pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()), *map(pa.array, _bit_sketches(sets).T.copy()),
            pa.array([_long_sketch(s) for s in sets], pa.binary()),
            pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())], schema=_STATS)
    empty = pa.nulls(_CHUNKS, pa.int64())
    yield pa.RecordBatch.from_arrays([empty] * len(_SET_COLUMNS) + [pa.nulls(_CHUNKS, pa.binary()), pa.array(range(_CHUNKS), pa.int32()), pa.array(
        [x.tobytes() for x in np.split(counts, _CHUNKS)], pa.binary())], schema=_STATS)


def _rarity(stats: DataFrame) -> np.ndarray:
    """Per counter, the logarithm of its count in steps of an eighth of a doubling."""
    rows = (stats.where("chunk IS NOT NULL").groupBy("chunk").applyInArrow(_merge_counts, "chunk int, counts binary").collect())
    counts = np.zeros((_CHUNKS, COUNTERS // _CHUNKS), np.int64)
    for row in rows:
        counts[row.chunk] = np.frombuffer(row.counts, np.int64)
    return np.minimum(np.log2(counts.ravel() + 1) * 6, 255).astype(np.uint8)


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counters of one chunk, a batch at a time."""
    total, chunk = np.zeros(COUNTERS // _CHUNKS, np.int64), None
    for batch in batches:
        for value in batch["counts"]:
            total += np.frombuffer(value.as_py(), np.int64)
        chunk = batch["chunk"].slice(0, 1) if batch.num_rows else chunk
    yield pa.RecordBatch.from_arrays([chunk, pa.array([total.tobytes()], pa.binary())], names=["chunk", "counts"])


def _band_cells(shingles: np.ndarray, rarity: np.ndarray, band: int, differ: int) -> np.ndarray:
    """Sketch cells to look at in a band: the ``differ + 1`` rarest ones, as hashes."""
    rare = rarity[(shingles % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
    cells = shingles
    if 1 << band >= SMALL_SET:
        place = shingles >> np.uint64(63 - band)
        start = runs(place)
        cells = np.bitwise_xor.reduceat(shingles, start) + place[start]
        rare = np.minimum.reduceat(rare, start)
    cells = mix(cells ^ np.uint64(band + 1))
    rank = (rare << np.uint64(56)) | (cells >> np.uint64(8))
    return cells[np.argpartition(rank, differ)[:differ + 1]] if differ + 1 < len(cells) else cells


def sketch_cells(shingles: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The cells of a set in its own band and, if larger partners can be there, in the next."""
    n = len(shingles)
    band, largest = n.bit_length() - 1, 4 * n // 3
    own = _band_cells(shingles, rarity, band, (n + min(largest, (2 << band) - 1)) // 7)
    if largest < 2 << band:
        return own
    return np.concatenate([own, _band_cells(shingles, rarity, band + 1, (n + largest) // 7)])


def _cell_packer(rarity: np.ndarray, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in slices(batches):
            sets = {_set_id(s): s for s in shingle_sets(scan_words(part["text"], lower=True)) if len(s)}
            new = sorted(sets.keys() - seen)
            seen.update(new)
            cells = [sketch_cells(sets[i], rarity) for i in new]
            if new:
                yield pack(np.concatenate(cells), np.repeat(np.array(new, np.int64), [len(c) for c in cells]), buckets)
    return run


def _agreeing(table: pa.Table) -> pa.Table:
    """Of one bucket, the groups of different sets that agree in a cell; equal groups come once."""
    cells, sets = unpack(table)
    order = np.argsort(cells)
    cells, sets = cells[order], sets[order]
    start = runs(cells)
    many = np.minimum.reduceat(sets, start) != np.maximum.reduceat(sets, start)
    here = np.repeat(many, np.diff(np.append(start, len(cells))))
    cells, sets = cells[here], sets[here]
    order = np.lexsort((sets, cells))
    cells, sets = cells[order], sets[order]
    fresh = np.ones(len(cells), bool)
    fresh[1:] = (cells[1:] != cells[:-1]) | (sets[1:] != sets[:-1])
    cells, sets = cells[fresh], sets[fresh]
    if not len(cells):
        return pa.table({"team": pa.array([], pa.int64()), "node": pa.array([], pa.int64())})
    start = runs(cells)
    team = np.add.reduceat(mix(sets.view(np.uint64)), start)
    sizes = np.diff(np.append(start, len(cells)))
    first = np.zeros(len(start), bool)
    first[np.unique(team, return_index=True)[1]] = True
    keep = np.repeat(first, sizes)
    return pa.table({"team": pa.array(np.repeat(team, sizes)[keep].view(np.int64)), "node": pa.array(sets[keep])})


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose texts' shingle sets reach the similarity."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            left = shingle_sets(scan_words(part["text_a"], lower=True))
            right = shingle_sets(scan_words(part["text_b"], lower=True))
            common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)])
            union = np.array([len(x) + len(y) for x, y in zip(left, right)]) - common
            yield part.select(["a", "b"]).filter(pa.array(100 * common >= 75 * union))


def _may_be_similar() -> Column:
    """Whether the sizes and bit sketches of sets ``a`` and ``b`` allow a link."""
    apart = sum((F.bit_count(F.col(f"a.{bits}").bitwiseXOR(F.col(f"b.{bits}"))) for bits in BITS), F.lit(0))
    sizes = F.col("a.n_shingles"), F.col("b.n_shingles")
    return (4 * F.least(*sizes) >= 3 * F.greatest(*sizes)) & (7 * apart <= sizes[0] + sizes[1])


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs that are links: long sketches first, then the texts of those that are left."""
    a, b = (sets.select(F.col("node").alias(x), F.col("parity").alias(f"parity_{x}"), F.col("n_shingles").alias(f"n_{x}")) for x in "ab")
    left = stored(pairs.join(a, "a").join(b, "b").select("a", "b", "parity_a", "parity_b", (F.col("n_a") + F.col("n_b")).alias("total"))
                  .mapInArrow(_allowed, "a long, b long"), "candidate-pairs")
    nodes = left.select(F.col("a").alias("node")).union(left.select("b")).distinct()
    needed = stored(sets.join(nodes, "node").select("node", "id", "text_key"), "needed-texts")
    found = stored(texts.join(lookup(needed), ["id", "text_key"]).select("node", "text").dropDuplicates(["node"]), "candidate-texts")
    a, b = (found.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return a.join(lookup(left), "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(_similar, "a long, b long")


def _leader_pairs(teams: DataFrame) -> DataFrame:
    """In each team, the set that is in most teams with each of the others."""
    known = teams.join(teams.groupBy("node").agg(F.count("*").alias("teams")), "node")
    leaders = known.groupBy("team").agg(F.max_by("node", F.struct("teams", "node")).alias("leader"))
    return teams.join(leaders, "team").where("node <> leader").select("leader", "node").distinct()


def _sketched_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    first, second = sets.withColumnRenamed("node", "leader").alias("a"), sets.alias("b")
    left = pairs.join(first, "leader").select("leader", F.col("node").alias("other"), *[F.col(f"a.{c}") for c in ("n_shingles", *BITS)])
    return (left.alias("a").join(second, F.col("a.other") == F.col("b.node")).where(_may_be_similar())
            .select(F.col("leader").alias("a"), F.col("other").alias("b")))


def _straggler_pairs(teams: DataFrame, sets: DataFrame, components: DataFrame) -> DataFrame:
    """Within each team, pairs of a set outside the team's largest component with the sets of other components."""
    placed = teams.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    largest = (placed.groupBy("team", "component").agg(F.count("*").alias("n"))
               .groupBy("team").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
               .where("parts > 1"))
    placed = placed.join(largest.drop("parts"), "team").join(sets, "node")
    outside = placed.where("component <> main")
    return (outside.alias("a").join(placed.alias("b"), (F.col("a.team") == F.col("b.team")) & (F.col("a.component") != F.col("b.component"))
                                    & ((F.col("b.component") == F.col("b.main")) | (F.col("a.node") < F.col("b.node"))) & _may_be_similar())
            .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct())


def _placed(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, text_key, n_shingles and ``component``, a number for its group; null without shingles."""
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    stats = stored(texts.mapInArrow(_gather_stats, _STATS_SCHEMA), "shingle-stats")
    rows = stats.where("chunk IS NULL")
    packed = texts.select("text").mapInArrow(_cell_packer(_rarity(stats), bucket_count(docs)), PACKED_SCHEMA)
    teams = stored(packed.groupBy("bucket").applyInArrow(_agreeing, "team long, node long").distinct(), "sketch-teams")

    sets = stored(rows.join(teams.select("node").distinct(), "node").groupBy("node", "n_shingles", *BITS, "parity")
                  .agg(F.min(F.struct(F.coalesce("doc_id", F.lit(-1)).alias("id"), "text_key")).alias("one"))
                  .select("node", "n_shingles", *BITS, "parity", "one.*"), "candidate-sets")
    texts = texts.select(F.coalesce("doc_id", F.lit(-1)).alias("id"), "text_key", "text")
    short = sets.select("node", "n_shingles", *BITS)
    links = stored(_verified(_sketched_pairs(_leader_pairs(teams), short), sets, texts), "links")
    components = stored(connected_components(links), "components")
    more = stored(_verified(_straggler_pairs(teams, short, components), sets, texts), "links")
    components = connected_components(links.union(more))
    return stored(rows.select("doc_id", "text_key", "n_shingles", "node").join(components, "node", "left")
                  .withColumn("component", F.coalesce("component", "node")), "placed")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles (distinct) and component_id, the smallest doc_id it is linked to, over any number of links.

    Null, empty and blank texts have no shingles and are linked with nothing.
    Documents without a doc_id link others but give no component_id.
    """
    placed = _placed(docs)
    smallest = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "component", "left").select("doc_id", "n_shingles", F.when(
        F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest doc_id; columns unchanged.

    Rows that share a doc_id but not their text are documents of their own; of equal ones, one stays.
    Rows without a doc_id are told apart by their text and stay only where no numbered document
    of the group does; those without a word as well are linked with nothing and all stay.
    """
    nameless = F.col("doc_id").isNull() & ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    named = docs.where(~nameless)
    key = F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "text_key")
    kept = (_placed(named).groupBy("component", F.when(F.col("component").isNull(), key).alias("alone")).agg(F.min(key).alias("first"))
            .select(F.col("first.doc_id").alias("_kept_id"), F.col("first.text_key").alias("_kept_key")))
    rows = named.select(F.struct("*").alias("_doc"), F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_key"))
    return (rows.join(kept, F.col("_id").eqNullSafe(F.col("_kept_id")) & (F.col("_key") == F.col("_kept_key")), "left_semi")
            .dropDuplicates(["_id", "_key"]).select("_doc.*").union(docs.where(nameless)))
