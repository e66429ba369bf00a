"""Strict parsing of raw text, and notice of changed input files."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fennec.functions.datetime import parse_timestamp
from fennec.functions.text import age_in_years, decimal_number
from fennec.operators import models
from fennec.sources.ingest import parse_measure
from fennec.sources.tables import input_version


def test_timestamps_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        # In Chicago this hour was skipped by the change to summer time.
        df = spark.createDataFrame([("2014-03-09 02:30:00",)], "t string")
        assert str(df.select(parse_timestamp("t").alias("t")).first().t) == "2014-03-09 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    with pytest.raises(PySparkException):
        spark.createDataFrame([("9 March",)], "t string").select(parse_timestamp("t")).collect()


def test_only_decimal_text_is_a_number(spark):
    texts = ["1.5", "-2", ".5", "NaN", "Infinity", "1d", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(decimal_number("t")).collect()] == [1.5, -2.0, 0.5, None, None, None, None, None]
    ages = spark.createDataFrame([("NaN years",), ("2d years",), ("2 years",)], "t string")
    assert [r[0] for r in ages.select(age_in_years("t")).collect()] == [-1.0, -1.0, 2.0]
    for bad in ("NaN", "Infinity", "1d"):
        with pytest.raises(PySparkException):
            spark.createDataFrame([(bad,)], "t string").select(parse_measure("t")).collect()


def test_new_files_change_the_input_version(spark, tmp_path):
    path = str(tmp_path / "taxi_trips.parquet")
    spark.range(3).coalesce(1).write.parquet(path)
    before = input_version(spark, str(tmp_path), "taxi_trips")
    assert input_version(spark, str(tmp_path), "taxi_trips") == before
    spark.range(1).coalesce(1).write.mode("append").parquet(path)
    assert input_version(spark, str(tmp_path), "taxi_trips") != before


def test_importance_counts_only_the_trees_that_predict(spark):
    df = spark.range(400).select((F.col("id") % 7).cast("double").alias("x"), (F.col("id") % 5).cast("double").alias("y"))
    data = models.assemble(df.withColumn("label", F.col("x") * 3 + F.col("y") * 2), ["x", "y"])
    fit = models.fit_boosted_regressor(data, None, dict(maxIter=12, maxDepth=1, seed=0, stepSize=1.0), 10)
    assert dict(models.feature_importance(fit, ["x", "y"]))["y"] > 0
    first = models.BoostedFit(models.first_trees(fit.model, 1), 1)
    assert dict(models.feature_importance(first, ["x", "y"])) == {"x": 1.0, "y": 0.0}
