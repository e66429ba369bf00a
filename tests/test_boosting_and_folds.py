"""Patience in boosting, split counts, hotspots per fold and CSV tables."""

import datetime as dt

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from fennec.operators import models
from fennec.plans import routes, trip_files
from fennec.session import scratch_path
from tests.conftest import assert_same, data_dir, duck

SETTINGS = dict(maxIter=50000, maxDepth=2, stepSize=0.3, subsamplingRate=0.8, seed=0)


def noisy(spark):
    """Rows made up for the test: a signal that a few rounds learn, and noise that later ones learn by heart."""
    noise = F.pmod(F.xxhash64("id"), F.lit(1000)) / 100.0
    rows = spark.range(600).select("id", (F.col("id") % 9).cast("double").alias("x"), (F.xxhash64(F.lit(1), "id") % 50).cast("double").alias("y"))
    data = models.assemble(rows.withColumn("label", F.col("x") + noise), ["x", "y"]).cache()
    return data.where("id % 3 > 0"), data.where("id % 3 = 0")


def test_patience_ends_the_fit(spark, monkeypatch):
    train, valid = noisy(spark)
    monkeypatch.setattr(models, "FIRST_ROUNDS", 4)
    short = models.fit_boosted_regressor(train, valid, SETTINGS, 3)
    fit = models.fit_boosted_regressor(train, valid, SETTINGS, 12)
    assert len(fit.losses) == fit.best_round + 12 < SETTINGS["maxIter"]
    assert fit.losses[fit.best_round - 1] == min(fit.losses)
    assert fit.model.getNumTrees == fit.best_round
    n = len(short.losses)
    assert all(abs(a - b) < 1e-9 for a, b in zip(short.losses, fit.losses[:n]))


def test_the_last_resort_ends_a_fit_that_still_learns(spark):
    train, valid = noisy(spark)
    fit = models.fit_boosted_regressor(train, valid, SETTINGS | {"maxIter": 2, "stepSize": 0.01}, 50)
    assert len(fit.losses) == 2


def test_splits_are_those_of_mllib_on_many_rows(spark):
    # three blocks of rows; one feature is mostly 0, as the later steps of routes are
    rows = spark.range(0, 90_000, 1, 3).select(
        F.pmod(F.xxhash64("id"), F.lit(20)).cast("double").alias("x"), F.when(F.xxhash64("id", F.lit(1)) % 9 == 0, F.col("id") % 7).otherwise(0).cast("double").alias("rare"))
    data = models.assemble(rows.withColumn("label", F.col("x") + 40 * F.col("rare") + F.when(F.col("x") > 3, 9).otherwise(0)), ["x", "rare"]).cache()
    fit = models.fit_boosted_regressor(data, None, dict(maxIter=3, maxDepth=4, seed=0), 1)
    plain = GBTRegressor(maxIter=3, maxDepth=4, seed=0).fit(data)
    both = fit.transform(data).withColumnRenamed("prediction", "ours")
    gap = plain.transform(both).agg(F.max(F.abs(F.col("ours") - F.col("prediction")))).first()[0]
    assert gap < 1e-6


def test_nodes_of_a_small_model(spark):
    data = models.assemble(spark.createDataFrame([(0.0, 5.0, 1.0), (1.0, 5.0, 2.0), (10.0, 5.0, 9.0), (11.0, 5.0, 9.0)] * 5,
                                                 "x double, flat double, label double"), ["x", "flat"])
    fit = models.fit_boosted_regressor(data, None, dict(maxIter=1, maxDepth=2, seed=0), 1)
    nodes = models.tree_nodes(fit.model, scratch_path(spark, "small-model")).where("feature IS NOT NULL").collect()
    assert sorted((r.tree, r.feature, r.threshold) for r in nodes) == [(0, 0, 0.5), (0, 0, 5.5)]


def test_fold_hotspots_are_those_of_the_other_folds(spark, monkeypatch):
    monkeypatch.setattr(routes, "HOTSPOT_HEIGHT", {"lat": 700, "lon": 700})
    monkeypatch.setattr(routes, "HOTSPOT_MIN_TRIPS", 6)
    base = data_dir("sf0.01")
    trips = spark.read.parquet(base + "/taxi_trips.parquet").dropDuplicates(["id"])
    trips = trips.withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(3)).cast("int")).cache()
    no_route = trips.select("id", F.lit(1.0).alias("total_distance"), F.lit(1.0).alias("total_travel_time"))
    got = {tuple(r) for r in routes.fold_hotspot_peaks(trips, 3).select("fold", "axis", "coordinate", "trips").collect()}
    assert got
    for fold in range(3):
        kept = routes.hotspot_trips(trips.where(F.col("fold") != fold), no_route)
        series = routes.coordinate_profile(kept, 6).select("axis", "coordinate", "mean_duration", "trips")
        plain = routes.find_peaks(series, "axis", "coordinate", "mean_duration", routes.HOTSPOT_HEIGHT, routes.HOTSPOT_DISTANCE)
        assert {x[1:] for x in got if x[0] == fold} == {tuple(r) for r in plain.select("axis", "coordinate", "trips").collect()}
    changed = trips.withColumn("trip_duration", F.when(F.col("fold") == 1, F.lit(5000)).otherwise(F.col("trip_duration")))
    again = {tuple(r) for r in routes.fold_hotspot_peaks(changed, 3).select("fold", "axis", "coordinate", "trips").collect()}
    assert {x for x in again if x[0] == 1} == {x for x in got if x[0] == 1}


def test_trip_tables_come_back_from_csv(spark):
    base = data_dir("sf0.01")
    assert_same(trip_files.trip_table_files(spark, base), duck(base).execute(trip_files.TRIP_TABLE_FILES_SQL).df(), tol=0)
