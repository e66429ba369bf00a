"""Streaming jobs: multi-batch feeds equal the batch answer; restarts and reruns do not double count."""

import os
import tempfile

from pyspark.sql import functions as F

from fennec.sources import tables
from fennec.streaming import daily_stats, route_merge
from tests.conftest import data_dir


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` files by a hash of the row, so copies of one id can land in different files."""
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        keyed.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")


def test_daily_stats_equal_batch_answer_and_resume(spark):
    base = data_dir("odd")
    raw = tables.read_table(spark, base, "taxi_trips")
    work = tempfile.mkdtemp(prefix="fennec-stream-")
    first, second = raw.where(F.month("pickup_datetime") <= 3), raw.where(F.month("pickup_datetime") > 3)
    _split_into_files(first.unionByName(second.limit(50)), f"{work}/feed/a", 3)
    out = daily_stats.run_daily_stats(spark, f"{work}/feed/*/*", f"{work}/table", f"{work}/ckpt")
    # Later dates and repeated deliveries of already counted ids arrive in a second run.
    _split_into_files(second.unionByName(first.limit(100)), f"{work}/feed/b", 2)
    out = daily_stats.run_daily_stats(spark, f"{work}/feed/*/*", f"{work}/table", f"{work}/ckpt")
    expected = (raw.dropDuplicates(["id"]).groupBy(F.to_date("pickup_datetime").alias("date"))
                .agg(F.count(F.lit(1)).alias("trips"), F.sum("trip_duration").alias("total_duration")))
    got = {r.date: (r.trips, r.total_duration) for r in out.collect()}
    want = {r.date: (r.trips, r.total_duration) for r in expected.collect()}
    assert got == want


def test_many_small_files_share_a_micro_batch(spark):
    base = tempfile.mkdtemp(prefix="fennec-feed-")
    raw = tables.read_table(spark, data_dir("odd"), "taxi_trips")
    raw.repartition(6).write.parquet(f"{base}/taxi_trips.parquet")
    work = tempfile.mkdtemp(prefix="fennec-stream-")
    daily_stats.run_daily_stats(spark, f"{base}/taxi_trips.parquet", f"{work}/table", f"{work}/ckpt", bytes_per_trigger=1 << 30)
    assert [name for name in os.listdir(f"{work}/ckpt/commits") if name.isdigit()] == ["0"]


def test_route_upsert_merges_batches_and_reruns_cleanly(spark):
    base = data_dir("odd")
    raw = tables.read_table(spark, base, "trip_routes")
    work = tempfile.mkdtemp(prefix="fennec-upsert-")
    _split_into_files(raw, f"{work}/feed", 4)
    table = route_merge.run_route_upsert(spark, f"{work}/feed/*", f"{work}/table", f"{work}/ckpt", files_per_trigger=1)
    assert table.count() == raw.select("id").distinct().count()
    assert table.exceptAll(raw.dropDuplicates(["id"])).count() == 0
    # Every row is stored once per batch that delivered it.
    assert spark.read.parquet(f"{work}/table").count() <= raw.count()
    # A rerun of a batch changes nothing; a later batch replaces the rows it delivers.
    before = table.collect()
    route_merge.write_batch(spark.read.parquet(f"{work}/table/batch=1"), f"{work}/copy", 1)
    route_merge.write_batch(spark.read.parquet(f"{work}/copy/batch=1"), f"{work}/table", 1)
    assert sorted(route_merge.current_routes(spark, f"{work}/table").collect(), key=str) == sorted(before, key=str)
    changed = raw.limit(1).withColumn("total_distance", F.lit(-1.0))
    route_merge.write_batch(changed, f"{work}/table", 99)
    assert route_merge.current_routes(spark, f"{work}/table").where("total_distance = -1").count() == 1
