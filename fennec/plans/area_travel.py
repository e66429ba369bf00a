"""Travel times and demand between the areas of the city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.operators import filters
from fennec.sources import tables

AREA_DEGREES = 0.01
ENDS = ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")
CELLS = ("pickup_lat_cell", "pickup_lon_cell", "dropoff_lat_cell", "dropoff_lon_cell")


def area_travel_times(spark: SparkSession, base: str) -> DataFrame:
    """Per pair of areas inside the city: completed trips, requests, and the trips' mean and median duration.

    Trips and requests are counted together in one aggregate; requests have no
    duration and change none.
    """
    inside = filters.inside_condition()
    completed = tables.trips(spark, base, inside).select(*ENDS, "trip_duration", F.lit(False).alias("requested"))
    requested = filters.inside_bbox(tables.requests(spark, base)).select(*ENDS, F.lit(None).cast("long").alias("trip_duration"),
                                                                        F.lit(True).alias("requested"))
    cells = [F.floor(F.col(end) / F.lit(AREA_DEGREES)).cast("int").alias(cell) for end, cell in zip(ENDS, CELLS)]
    return completed.unionByName(requested).groupBy(*cells).agg(
        F.count_if(~F.col("requested")).alias("trips"), F.count_if("requested").alias("requests"),
        F.avg("trip_duration").alias("mean_duration"), F.percentile("trip_duration", F.lit(0.5)).alias("median_duration"))


AREA_TRAVEL_TIMES_SQL = """WITH b AS (
  SELECT DISTINCT id, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, trip_duration, false AS requested FROM taxi_trips
  UNION ALL SELECT DISTINCT id, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, NULL, true FROM taxi_requests)
SELECT CAST(floor(pickup_latitude / 0.01::DOUBLE) AS INTEGER) AS pickup_lat_cell, CAST(floor(pickup_longitude / 0.01::DOUBLE) AS INTEGER) AS pickup_lon_cell,
  CAST(floor(dropoff_latitude / 0.01::DOUBLE) AS INTEGER) AS dropoff_lat_cell, CAST(floor(dropoff_longitude / 0.01::DOUBLE) AS INTEGER) AS dropoff_lon_cell,
  count(*) FILTER (NOT requested) AS trips, count(*) FILTER (requested) AS requests, avg(trip_duration) AS mean_duration,
  quantile_cont(trip_duration, 0.5) AS median_duration
FROM b WHERE pickup_latitude > 40.5 AND pickup_latitude < 41 AND dropoff_latitude > 40.5 AND dropoff_latitude < 41
  AND pickup_longitude > -74.2 AND pickup_longitude < -73.7 AND dropoff_longitude > -74.2 AND dropoff_longitude < -73.7
GROUP BY 1, 2, 3, 4"""
