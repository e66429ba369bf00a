"""Nearest-neighbour class shares, exact and approximate.

Exact search places all rows on rings by their distance to a pivot (the
training mean); by the triangle inequality a training row within radius r of a
query lies on a ring within r of the query's ring.  A first comparison with the
query's own and adjacent rings gives each query an upper bound r (its k-th
distance among those candidates); a second one with the rings within r then
contains every true neighbour.  Queries that found fewer than k candidates
first search all rings, which is exact and only as costly as the data forces.

Approximate search compares rows sharing a bucket of random-projection LSH in
any hash table; a table's bucket combines several projections, so buckets
stay small and cost falls, at the price of recall that more tables restore.

In both, the rows of a ring or bucket are cut into blocks of bounded size on
either side.  A task compares one block of queries with one of training rows by
a matrix product and returns the nearest only, so pairs are never shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import BucketedRandomProjectionLSH
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fennec.session import materialize

#: Rows of either side that one comparison holds.
BLOCK_ROWS = 8192
_QUERIES_AT_ONCE = 256


def _distance(a: str, b: str | list[float], dims: int) -> Column:
    """Euclidean distance of array column ``a`` to array column ``b`` or to a fixed point.

    The sum is unrolled into plain arithmetic, which runs in generated code,
    and written as one SQL expression so that it is parsed once on the JVM
    instead of being assembled term by term.
    """
    def other(i: int) -> str:
        return f"{b}[{i}]" if isinstance(b, str) else f"({float(b[i]):.17E}D)"

    terms = [f"({a}[{i}] - {other(i)}) * ({a}[{i}] - {other(i)})" for i in range(dims)]
    return F.expr(f"sqrt({' + '.join(terms)})")


def _top_k(pairs: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("q").orderBy("dist", "t")
    return pairs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _first_of_each(groups: np.ndarray, k: int) -> np.ndarray:
    """Whether a row is among the first ``k`` of its group; groups are numbers."""
    order = np.argsort(groups, kind="stable")
    _, start, sizes = np.unique(groups[order], return_index=True, return_counts=True)
    first = np.empty(len(groups), bool)
    first[order] = np.arange(len(groups)) - np.repeat(start, sizes) < k
    return first


def _nearest(x: np.ndarray, y: np.ndarray, k: int):
    """Places in ``x``, places in ``y`` and distances of the ``k`` rows of ``y`` nearest to each of ``x``, ties by place."""
    squares = np.einsum("ij,ij->i", y, y)
    last = min(k, len(y)) - 1
    for at in range(0, len(x), _QUERIES_AT_ONCE):
        part = x[at:at + _QUERIES_AT_ONCE]
        own = np.einsum("ij,ij->i", part, part)
        rough = own[:, None] + squares - 2 * (part @ y.T)
        # the product rounds, so all rows that may be among the nearest are measured exactly
        limit = np.partition(rough, last, axis=1)[:, last] + 1e-10 * (own + squares.max())
        i, j = np.nonzero(rough <= limit[:, None])
        total = np.zeros(len(i))
        for d in range(x.shape[1]):
            total += (part[i, d] - y[j, d]) ** 2
        order = np.lexsort((j, total, i))
        i, j, total = i[order], j[order], total[order]
        first = _first_of_each(i, k)
        yield i[first] + at, j[first], np.sqrt(total[first])


def _nearest_in_block(k: int):
    """The ``k`` nearest rows of a block for each of its queries, ties by key."""
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if queries.num_rows and rows.num_rows:
            rows = rows.sort_by("t")
            x, y = _matrix(queries["vec"]), _matrix(rows["vec"])
            # of rows with the same vector, only the first k can be among the nearest
            kept = np.flatnonzero(_first_of_each(np.unique(y, axis=0, return_inverse=True)[1].reshape(-1), k))
            rows, found = rows.take(pa.array(kept)), found + list(_nearest(x, y[kept], k))
        i, j, dist = (np.concatenate(values) for values in zip(*found))
        return pa.table({"q": queries["q"].take(pa.array(i)), "t": rows["t"].take(pa.array(j)),
                         "label": rows["label"].take(pa.array(j)), "dist": dist})
    return run


def _nearest_by_place(train: DataFrame, query: DataFrame, place: str, k: int, block_rows: int) -> DataFrame:
    """For every query the ``k`` nearest training rows of each block that shares its ``place``: (q, t, label, dist)."""
    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(place).agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias(name))

    def own(key: str, count: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(count).cast("long")).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    session = train.sparkSession
    sizes = blocks(train, "rows").join(blocks(query, "queries"), place)
    # comparisons outweigh the bytes of either side, so the spread is fixed rather than sized by bytes
    tasks = max(session.sparkContext.defaultParallelism, int(session.conf.get("spark.sql.shuffle.partitions")))
    keys = [place, "row_block", "query_block"]
    rows = train.join(sizes, place).select("t", "label", "vec", place, own("t", "rows").alias("row_block"), every("queries").alias("query_block"))
    asked = query.join(sizes, place).select("q", "vec", place, every("rows").alias("row_block"), own("q", "queries").alias("query_block"))
    types = {c: df.schema[c].dataType.simpleString() for df, c in ((query, "q"), (train, "t"), (train, "label"))}
    return (asked.repartition(tasks, *keys).groupBy(*keys).cogroup(rows.repartition(tasks, *keys).groupBy(*keys))
            .applyInArrow(_nearest_in_block(k), ", ".join(f"{c} {t}" for c, t in types.items()) + ", dist double"))


def exact_neighbours(train: DataFrame, query: DataFrame, k: int = 5, rings: int | None = None,
                     block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` nearest training rows of each query row by Euclidean distance (ties by training key).

    ``train`` has columns ``t`` (key), ``label`` and ``vec`` (array<double>);
    ``query`` has ``q`` (key) and ``vec``.  Returns (q, t, label, dist).
    """
    dims = len(train.select("vec").first()[0])
    mean = train.agg(*[F.avg(F.get("vec", i)) for i in range(dims)]).first()
    pivot = [float(v or 0.0) for v in mean]
    rings = rings or max(1, train.count() // block_rows)
    tr = train.withColumn("d0", _distance("vec", pivot, dims))
    qr = query.withColumn("d0", _distance("vec", pivot, dims))
    lo, hi = tr.agg(F.min("d0"), F.max("d0")).first()
    width = max((hi - lo) / rings, 1e-12)

    def ring(col: Column) -> Column:
        return F.floor((col - F.lit(lo)) / F.lit(width)).cast("long")

    tr = tr.select("t", "label", "vec", ring(F.col("d0")).alias("ring"))
    qr = qr.withColumn("ring", ring(F.col("d0")))
    first_ring, last_ring = tr.agg(F.min("ring"), F.max("ring")).first()

    def candidates(q: DataFrame, lo_col: Column, hi_col: Column) -> DataFrame:
        span = q.select("q", "vec", F.explode(F.sequence(
            F.greatest(lo_col, F.lit(first_ring)), F.least(hi_col, F.lit(last_ring)))).alias("ring"))
        return _nearest_by_place(tr, span, "ring", k, block_rows)

    if first_ring == last_ring:
        return _top_k(candidates(qr, F.lit(first_ring), F.lit(last_ring)), k)
    near = candidates(qr.where(F.col("ring").between(first_ring - 1, last_ring + 1)),
                      F.col("ring") - 1, F.col("ring") + 1)
    bound = _top_k(near, k).groupBy("q").agg(F.max("dist").alias("r"), F.count(F.lit(1)).alias("m"))
    qb = materialize(qr.join(bound, "q", "left").withColumn(
        "r", F.when(F.col("m") >= k, F.col("r")).otherwise(F.lit(float("inf")))))
    lo_ring = F.when(F.col("r") == float("inf"), F.lit(first_ring)).otherwise(ring(F.col("d0") - F.col("r")))
    hi_ring = F.when(F.col("r") == float("inf"), F.lit(last_ring)).otherwise(ring(F.col("d0") + F.col("r")))
    return _top_k(candidates(qb, lo_ring, hi_ring), k)


def approximate_neighbours(train: DataFrame, query: DataFrame, k: int = 5, bucket_length: float = 2.0,
                           tables: int = 10, bands: int = 3, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Up to ``k`` near training rows per query among rows sharing an LSH bucket; (q, t, label, dist).

    A bucket of one table is the combination of ``bands`` random-projection
    buckets, which keeps buckets small; rows that share a bucket in any of the
    ``tables`` tables are compared.  A query that shares no bucket is searched
    exactly.
    """
    lsh = BucketedRandomProjectionLSH(inputCol="v", outputCol="h", bucketLength=bucket_length,
                                      numHashTables=tables * bands, seed=seed)
    model = lsh.fit(train.withColumn("v", array_to_vector("vec")))

    def keyed(df):
        hashed = model.transform(df.withColumn("v", array_to_vector("vec")))
        hv = [vector_to_array(F.get(F.col("h"), j))[0] for j in range(tables * bands)]
        buckets = F.array(*[F.xxhash64(F.lit(i), *hv[i * bands:(i + 1) * bands]) for i in range(tables)])
        return hashed.select(*df.columns, F.explode(buckets).alias("bucket"))

    # a pair found through several tables has the same distance each time
    scored = _nearest_by_place(keyed(train), keyed(query), "bucket", k, block_rows).dropDuplicates(["q", "t"])
    found = materialize(_top_k(scored, k))
    alone = materialize(query.join(found.select("q").distinct(), "q", "left_anti"))
    return found if alone.isEmpty() else found.unionByName(exact_neighbours(train, alone, k))


def class_shares(neighbours: DataFrame, classes: int) -> DataFrame:
    """Per query: share of each class among its neighbours, as an array indexed by class code."""
    counts = [F.sum((F.col("label").cast("int") == i).cast("double")).alias(f"_c{i}") for i in range(classes)]
    agg = neighbours.groupBy("q").agg(F.count(F.lit(1)).alias("_n"), *counts)
    return agg.select("q", F.array(*[F.col(f"_c{i}") / F.col("_n") for i in range(classes)]).alias("probs"))


def default_bucket_length(dims: int) -> float:
    """A bucket length suited to standardised features of ``dims`` dimensions."""
    return max(1.0, math.sqrt(dims) / 2)
