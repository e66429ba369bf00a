"""Clean tables: written once, renewed with their input, outdated ones deleted."""

import os

from pyspark.sql import functions as F

from fennec.sources import tables
from tests.conftest import data_dir


def _folder(df) -> str:
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_clean_trips_follow_their_input(spark, tmp_path):
    trips = spark.read.parquet(data_dir("sf0.001") + "/taxi_trips.parquet")
    half = trips.where(F.crc32("id") % 2 == 0)
    path = str(tmp_path / "taxi_trips.parquet")
    half.union(half).write.parquet(path)

    first = tables.trips(spark, str(tmp_path))
    assert first.count() == half.distinct().count() and "dropoff_datetime" not in first.columns
    again = tables.trips(spark, str(tmp_path))
    assert _folder(again) == _folder(first)

    old = _folder(first)
    trips.write.mode("append").parquet(path)
    renewed = tables.trips(spark, str(tmp_path))
    assert renewed.count() == trips.select("id").distinct().count()
    assert _folder(renewed) != old and not os.path.exists(old)


def test_jobs_read_the_clean_table_without_a_shuffle(spark):
    plan = tables.trips(spark, data_dir("sf0.001"), F.col("trip_duration") < 600)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "LessThan(trip_duration,600)" in plan


def test_half_written_tables_are_not_read(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "trip_routes.parquet"))
    from fennec.sources.clean_tables import written_once
    source = str(tmp_path / "trip_routes.parquet")
    table = spark.read.parquet(source)
    written = _folder(written_once(table, "numbers", source))
    os.remove(f"{written}/_SUCCESS")
    assert _folder(written_once(table, "numbers", source)) != written
