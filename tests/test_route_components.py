"""Components of route steps against numpy, their sums, and tables without variation."""

import numpy as np

from fennec.plans.route_components import route_step_components, step_components
from tests.conftest import data_dir

SCHEMA = "source string, id string, steps array<double>"


def test_scores_match_numpy(spark):
    pick = np.random.RandomState(4)
    x = pick.normal(size=(120, 3)) @ pick.normal(size=(3, 7)) + 0.05 * pick.normal(size=(120, 7)) + 5
    x[:, 4] = 2.0
    x[100:, 4] = 9.0                       # varies among requests only
    rows = [("train" if i < 100 else "test", str(i), [float(v) for v in r]) for i, r in enumerate(x)]
    got = {r.id: r for r in step_components(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    z = np.delete(x, 4, axis=1)
    z = (z - z[:100].mean(0)) / z[:100].std(0)
    variance, axes = np.linalg.eigh(np.cov(z[:100].T))
    variance, axes = variance[::-1], axes[:, ::-1]
    kept = int(np.searchsorted(np.cumsum(variance) / variance.sum(), 0.95)) + 1
    expected = z @ axes[:, :kept]
    scores = np.array([got[str(i)].scores for i in range(120)])
    assert scores.shape == expected.shape
    assert np.allclose(np.abs(scores), np.abs(expected))
    assert np.allclose([got[str(i)].residual for i in range(120)], ((z - expected @ axes[:, :kept].T) ** 2).sum(1))


def test_without_variation(spark):
    rows = [("train", "a", [1.0, 2.0]), ("train", "b", [1.0, 2.0]), ("test", "c", [3.0, 0.0])]
    for n in (3, 0):
        got = step_components(spark.createDataFrame(rows[:n], SCHEMA)).collect()
        assert [(r.scores, r.residual) for r in got] == [([], 0.0)] * n


def test_requests_do_not_change_completed_trips(spark):
    base = data_dir("sf0.001")
    rows = route_step_components(spark, base).collect()
    ids = {}
    routes = {r.id for r in spark.read.parquet(base + "/trip_routes.parquet").select("id").collect()}
    for source, name in (("train", "taxi_trips"), ("test", "taxi_requests")):
        ids[source] = {r.id for r in spark.read.parquet(f"{base}/{name}.parquet").select("id").collect()} & routes
        assert sorted(r.id for r in rows if r.source == source) == sorted(ids[source])
    assert len({len(r.scores) for r in rows}) == 1
    count = len(ids["train"])
    width = sum(sum(x * x for x in r.scores) + r.residual for r in rows if r.source == "train") / count
    assert abs(width - round(width)) < 1e-6      # standardised columns have variance 1 each
