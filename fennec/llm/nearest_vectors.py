"""Exact top-k search by inner product, with a Voronoi partition of the vectors.

Vectors are grouped by their nearest pivot.  Summaries of the groups (radius
and the vectors nearest to each pivot) give every query a score that its k-th
best result reaches at least, and every group a score that none of its vectors
exceeds.  A query is copied only to the groups that can hold a result, each
group is searched by matrix products, and the best of all parts are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fennec.llm.ranks import random_place
from fennec.llm.stored import stored

PIVOTS = 64
#: Vectors searched by one task at a time; larger groups are cut into blocks.
BLOCK_ROWS = 8192
#: Queries that one task compares with a block; more of them are cut into rounds, each with its own copy of the vectors.
ROUND_QUERIES = 65536
SCALE = 256
#: Squared length up to which inner products of whole numbers are exact in floating point.
EXACT = float(1 << 53)


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Components as ``floor(scale * x)``; null if the vector or a component is null or not finite.

    A finite vector too long for exact scores is an error.
    """
    numbers = F.transform(vector, lambda x: x.cast("double"))
    good = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    square = F.aggregate(numbers, F.lit(0.0), lambda total, x: total + (F.abs(x * scale) + 1) * (F.abs(x * scale) + 1))
    whole = F.when(square <= EXACT, F.transform(numbers, lambda x: F.floor(x * scale))).otherwise(
        F.raise_error(F.lit("a vector's components are too large for exact scores")))
    return F.when(good & (F.size(numbers) > 0), whole)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def _assigner(pivots: np.ndarray):
    """Adds the nearest pivot of each vector and the distance to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch["vector"])
            squares = (pivots ** 2).sum(1) - 2 * x @ pivots.T
            cell = squares.argmin(1)
            distance = np.sqrt(((x - pivots[cell]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(cell.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "vector", "cell", "distance"])
    return run


def _router(pivots: np.ndarray, radius: np.ndarray, near: np.ndarray, blocks: np.ndarray, k: int):
    """Copies each query to the blocks of the groups that can hold one of its k best."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            q = _matrix(batch["vector"])
            known = np.sort(q @ near.T, axis=1)
            # one of the known vectors may be the query itself, hence k + 1
            reached = known[:, -k - 1] if len(near) > k else np.full(len(q), -np.inf)
            most = q @ pivots.T + np.sqrt((q ** 2).sum(1))[:, None] * radius * (1 + 1e-9) + 1e-6
            query, cell = np.nonzero((most >= reached[:, None]) & (blocks > 0))
            copies = blocks[cell]
            query, cell = np.repeat(query, copies), np.repeat(cell, copies)
            block = np.arange(len(query)) - np.repeat(np.cumsum(copies) - copies, copies)
            take = pa.array(query)
            yield pa.RecordBatch.from_arrays([batch["vec_id"].take(take), batch["vector"].take(take), pa.array(cell.astype(np.int32)),
                                              pa.array(block.astype(np.int32))], names=["vec_id", "vector", "cell", "block"])
    return run


def _searcher(k: int):
    def run(key, queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(rows):
            ids = rows["vec_id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            x, ids = _matrix(rows["vector"].combine_chunks())[order], ids[order]
            for part in queries.to_batches(max_chunksize=512):
                own = part["vec_id"].to_numpy()
                scores = _matrix(part["vector"]) @ x.T
                scores[own[:, None] == ids] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                value = np.take_along_axis(scores, best, axis=1)
                good = value > -np.inf
                found.append(pd.DataFrame({"query_id": np.repeat(own, best.shape[1])[good.ravel()],
                                           "vec_id": ids[best][good], "score": value[good].astype(np.int64)}))
        return pa.Table.from_pandas(pd.concat(found) if found else pd.DataFrame(
            {"query_id": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": np.empty(0, np.int64)}), preserve_index=False)
    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = PIVOTS, seed: int = 3,
                       round_queries: int = ROUND_QUERIES) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and ``vector``, an array of whole numbers; rows where
    either is null take no part, and vectors of different lengths are an error.  Equal scores go to the
    smaller vec_id.  A query is not its own result; of rows that share a vec_id
    the one with the smallest vector counts.  Tables with fewer than ``k``
    candidates give all of them.
    """
    rows = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = stored(rows, "vectors")
    shortest, longest = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if shortest != longest:
        raise ValueError(f"vectors have from {shortest} to {longest} components; all must have as many")
    sample = rows.orderBy(random_place(seed, "vec_id"), "vec_id").limit(pivots).collect()
    if not sample:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    centres = np.array([r.vector for r in sample], np.float64)
    placed = stored(rows.mapInArrow(_assigner(centres), "vec_id long, vector array<long>, cell int, distance double"), "vector-cells")
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius"),
                                       F.min_by("vector", F.struct("distance", "vec_id")).alias("nearest")).collect()
    radius, blocks = np.zeros(len(centres)), np.zeros(len(centres), np.int64)
    for c in cells:
        radius[c.cell], blocks[c.cell] = c.radius, -(-c.n // BLOCK_ROWS)
    near = np.array([c.nearest for c in cells], np.float64)
    sizes = F.element_at(F.array(*[F.lit(int(b)) for b in np.maximum(blocks, 1)]), F.col("cell") + 1)
    rounds = max(1, -(-rows.where(is_query).count() // round_queries))
    data = (placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), sizes).cast("int"))
            .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1)))))
    queries = (rows.where(is_query).mapInArrow(_router(centres, radius, near, blocks, k), "vec_id long, vector array<long>, cell int, block int")
               .withColumn("round", F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(rounds)).cast("int")))
    parts = "cell", "block", "round"
    found = (queries.groupBy(*parts).cogroup(data.groupBy(*parts))
             .applyInArrow(_searcher(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
