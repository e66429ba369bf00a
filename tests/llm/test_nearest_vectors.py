"""Exact search against brute force, with ties, copies and odd vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fennec.llm.nearest_vectors import top_inner_products, whole_numbers

SCHEMA = "vec_id long, embedding array<float>, score int"


def search(df, **options):
    vectors = df.select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return sorted(map(tuple, top_inner_products(vectors, F.col("vec_id") % 5 == 0, **options).collect()))


def test_matches_brute_force(spark):
    pick = np.random.RandomState(2)
    data = [(i, [float(v) for v in pick.normal(size=6) * (1 + i % 3)], 0) for i in range(400)]
    data += [(i, [0.5] * 6, 0) for i in range(400, 520)]
    odd = [(1000, None, 0), (1005, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (1010, [float("nan")] * 6, 0),
           (1015, [float("inf")] * 6, 0), (None, [9.0] * 6, 0), data[3], (1020, [], 0)]
    whole = {i: np.floor(np.float64(np.float32(v)) * 256).astype(int) for i, v, _ in data}
    expected = []
    for q in whole:
        if q % 5 == 0:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
            expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    df = spark.createDataFrame(data + odd, SCHEMA).repartition(4)
    assert search(df, pivots=16) == sorted(expected)
    assert search(df, pivots=4, round_queries=20) == sorted(expected)


def test_small_tables(spark):
    assert search(spark.createDataFrame([], SCHEMA)) == []
    assert search(spark.createDataFrame([(0, [1.0, 2.0], 0)], SCHEMA)) == []
    assert search(spark.createDataFrame([(0, [1.0, 2.0], 0), (1, [1.0, 0.0], 0)], SCHEMA)) == [(0, 1, 1, 65536)]


def test_large_components_are_not_left_out_silently(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0], 0), (1, [2e9, 0.0], 0)], SCHEMA)
    with pytest.raises(Exception, match="too large for exact scores"):
        search(df)
    assert search(df.where("vec_id = 0").union(spark.createDataFrame([(1, [1e5, 0.0], 0)], SCHEMA))) == [(0, 1, 1, 6553600000)]


def test_vectors_of_different_lengths_are_an_error(spark):
    with pytest.raises(ValueError, match="from 1 to 2 components"):
        search(spark.createDataFrame([(0, [1.0, 2.0], 0), (1, [1.0], 0)], SCHEMA))
