"""Model jobs: shapes, probability rules and beating simple baselines."""

from pyspark.sql import functions as F

from fennec.operators import models
from fennec.plans import shelter_model
from tests.conftest import data_dir

BASE = "sf0.01"


def test_best_iteration_patience():
    assert models.best_iteration([5, 4, 3, 3.5, 2.9, 3, 3, 3], patience=2) == 5
    assert models.best_iteration([5, 6, 7, 1], patience=2) == 1
    assert models.best_iteration([], patience=2) == 1


def test_shelter_predictions_are_probabilities(spark):
    base = data_dir(BASE)
    out = shelter_model.predict_shelter_outcomes(spark, base)
    cols = list(shelter_model.PROB_COLUMNS)
    total = sum(F.col(c) for c in cols[1:]) + F.col(cols[0])
    bad = out.where((F.abs(total - 1) > 1e-6) | F.greatest(*cols).__gt__(1) | F.least(*cols).__lt__(0))
    assert bad.count() == 0
    assert out.count() == spark.read.parquet(base + "/shelter_intake.parquet").count()


def test_exact_neighbours_match_brute_force(spark):
    import random
    rnd = random.Random(5)
    train = [(f"t{i}", float(i % 3), [rnd.choice([0.0, 1.0, 2.0]) for _ in range(4)]) for i in range(300)]
    query = [(f"q{i}", [rnd.uniform(-1, 3) for _ in range(4)]) for i in range(40)]
    tdf = spark.createDataFrame(train, "t string, label double, vec array<double>")
    qdf = spark.createDataFrame(query, "q string, vec array<double>")
    from fennec.operators.neighbours import exact_neighbours
    got = {}
    for r in exact_neighbours(tdf, qdf, 5, rings=8).collect():
        got.setdefault(r.q, []).append(r.t)
    for q, qv in query:
        dist = sorted(((sum((a - b) ** 2 for a, b in zip(qv, tv))) ** 0.5, t) for t, _, tv in train)
        assert sorted(got[q]) == sorted(t for _, t in dist[:5]), q


def test_first_trees_prediction_equals_shorter_fit(spark):
    rows = [(float(i % 17), float((i * 7) % 11), float(i % 5 + (i % 17) * 2)) for i in range(600)]
    df = models.assemble(spark.createDataFrame(rows, "a double, b double, label double"), ["a", "b"])
    params = dict(maxIter=8, maxDepth=3, stepSize=0.3, subsamplingRate=1.0, featureSubsetStrategy="all", seed=1)
    full = models.fit_boosted_regressor(df, None, params, 10).model
    short = models.fit_boosted_regressor(df, None, {**params, "maxIter": 3}, 10).model
    got = models.first_trees(full, 3).transform(df).select("prediction").collect()
    want = short.transform(df).select("prediction").collect()
    assert all(abs(a[0] - b[0]) < 1e-9 for a, b in zip(got, want))
    every = models.first_trees(full, 8).transform(df).select("prediction").collect()
    assert all(abs(a[0] - b[0]) < 1e-9 for a, b in zip(every, full.transform(df).select("prediction").collect()))


def test_exact_neighbours_split_crowded_rings_match_brute_force(spark):
    import random
    rnd = random.Random(11)
    # a third of the training rows sit on one point, so one ring holds far more rows than the rest
    train = [(f"t{i}", float(i % 5), [1.0, 1.0, 1.0] if i % 3 == 0 else [rnd.uniform(-2, 2) for _ in range(3)])
             for i in range(240)]
    query = [(f"q{i}", [rnd.uniform(-2, 2) for _ in range(3)]) for i in range(30)] + [("q_on_point", [1.0, 1.0, 1.0])]
    tdf = spark.createDataFrame(train, "t string, label double, vec array<double>")
    qdf = spark.createDataFrame(query, "q string, vec array<double>")
    from fennec.operators.neighbours import exact_neighbours
    got = {}
    for r in exact_neighbours(tdf, qdf, 5, rings=6, block_rows=7).collect():
        got.setdefault(r.q, []).append((round(r.dist, 9), r.t))
    for q, qv in query:
        dist = sorted((round(sum((a - b) ** 2 for a, b in zip(qv, tv)) ** 0.5, 9), t) for t, _, tv in train)
        assert sorted(got[q]) == dist[:5], q


def test_approximate_neighbours_blocks_do_not_change_result_and_recall_is_high(spark):
    import random
    rnd = random.Random(3)
    centres = [[rnd.uniform(-5, 5) for _ in range(6)] for _ in range(8)]

    def point():
        c = rnd.choice(centres)
        return [x + rnd.gauss(0, 0.3) for x in c]

    # repeated points stand in for duplicate records that crowd one bucket
    train = [(f"t{i}", float(i % 5), [0.5] * 6 if i % 4 == 0 else point()) for i in range(400)]
    query = [(f"q{i}", point()) for i in range(40)] + [("q_dup", [0.5] * 6), ("q_far", [900.0] * 6)]
    tdf = spark.createDataFrame(train, "t string, label double, vec array<double>")
    qdf = spark.createDataFrame(query, "q string, vec array<double>")
    from fennec.operators.neighbours import approximate_neighbours

    def run(block_rows):
        rows = approximate_neighbours(tdf, qdf, 5, 2.0, tables=8, bands=2, block_rows=block_rows).collect()
        return sorted((r.q, r.t, round(r.dist, 9)) for r in rows)

    small, whole = run(3), run(10 ** 6)
    assert small == whole
    assert {q for q, _, _ in small} == {q for q, _ in query}
    vecs = dict((t, v) for t, _, v in train)
    qvecs = dict(query)
    hits = total = 0
    for q, t, d in small:
        assert abs(d - sum((a - b) ** 2 for a, b in zip(qvecs[q], vecs[t])) ** 0.5) < 1e-9
    for q, qv in query:
        best = sorted((sum((a - b) ** 2 for a, b in zip(qv, tv)) ** 0.5, t) for t, _, tv in train)[:5]
        got = {t for qq, t, _ in small if qq == q}
        hits += len(got & {t for _, t in best})
        total += 5
    assert hits / total >= 0.9
