"""Daily completed-trip statistics maintained from the trip feed read as a stream.

Repeated deliveries of a trip id are dropped by streaming de-duplication on
the id, whose state lives in the query's checkpoint.  Late pickup dates are
never dropped (there is no watermark), so the table always equals the batch
answer on the rows seen so far.  The aggregate runs in complete mode and
each micro-batch overwrites the daily table, so a restart from the
checkpoint resumes without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.session import scratch_path
from fennec.sources.tables import TRIP_SCHEMA, stream_path, table_path

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Bytes of trip files per micro-batch: each one commits its state and rewrites the table, so few large ones are cheaper.
BATCH_BYTES = 256 << 20


def daily_stream(feed: DataFrame) -> DataFrame:
    """The streaming daily aggregate over a trip feed: trips and total duration per pickup date."""
    return (feed.dropDuplicates(["id"])
            .groupBy(F.to_date("pickup_datetime").alias("date"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("trip_duration").alias("total_duration")))


def run_daily_stats(spark: SparkSession, source: str, table: str, checkpoint: str,
                    files_per_trigger: int = 1, bytes_per_trigger: int | None = None) -> DataFrame:
    """Process everything available at ``source`` into the daily table at ``table`` and return it.

    A micro-batch takes ``files_per_trigger`` files, or about
    ``bytes_per_trigger`` if given.  Rerunning with the same ``checkpoint``
    picks up only new files.  The
    dedup state is kept in RocksDB unless the session names another provider.
    """
    previous = spark.conf.get(STATE_PROVIDER_KEY, None)
    if not previous or previous.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        limit = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
        feed = spark.readStream.schema(TRIP_SCHEMA).option(*limit).parquet(source)

        def write(batch: DataFrame, _batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(table)

        query = (daily_stream(feed).writeStream.outputMode("complete").foreachBatch(write)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        if previous:
            spark.conf.set(STATE_PROVIDER_KEY, previous)
        else:
            spark.conf.unset(STATE_PROVIDER_KEY)
    return read_daily_table(spark, table)


def read_daily_table(spark: SparkSession, table: str) -> DataFrame:
    daily = spark.read.parquet(table)
    return daily.select("date", F.col("trips").cast("bigint"), F.col("total_duration").cast("bigint"),
                        (F.col("total_duration") / F.col("trips")).alias("mean_duration"))


def live_daily_trip_stats(spark: SparkSession, base: str) -> DataFrame:
    """Daily trips, total and mean duration maintained from the completed-trip feed."""
    work = scratch_path(spark, "live-daily")
    return run_daily_stats(spark, stream_path(spark, table_path(base, "taxi_trips")), f"{work}/table", f"{work}/checkpoint",
                           bytes_per_trigger=BATCH_BYTES)


LIVE_DAILY_TRIP_STATS_SQL = """SELECT CAST(pickup_datetime AS DATE) AS date, count(*) AS trips,
  CAST(sum(trip_duration) AS BIGINT) AS total_duration, avg(trip_duration) AS mean_duration
FROM (SELECT DISTINCT * FROM taxi_trips) GROUP BY 1"""
