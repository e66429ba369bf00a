"""Neighbour search: comparisons return the nearest rows only, also where rows repeat."""

import numpy as np

from fennec.operators import neighbours


def test_a_block_returns_the_nearest_only(spark):
    train = spark.range(400).selectExpr("id AS t", "0.0D AS label", "array(double(id % 40), 1.0D) AS vec", "1 AS place")
    query = spark.range(20).selectExpr("id AS q", "array(double(id), 1.0D) AS vec", "1 AS place")
    rows = neighbours._nearest_by_place(train, query, "place", 3, 1000).collect()
    assert sorted((r.q, r.t, r.dist) for r in rows) == [(q, q + 40 * i, 0.0) for q in range(20) for i in range(3)]


def test_rows_far_from_the_origin_keep_their_order():
    y = np.array([[1e6 + i / 1000, -1e6] for i in range(50)])
    found = list(neighbours._nearest(y[[0, 20]] + [0.0001, 0.0], y, 3))
    assert found[0][1].tolist() == [0, 1, 2, 20, 21, 19]
