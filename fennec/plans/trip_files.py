"""Completed and requested trips with their day and route, handed over as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.operators import joins
from fennec.session import scratch_path
from fennec.sources import ingest, tables
from fennec.sources.files import read_csv_table, write_csv_table

ROUTE_NUMBERS = ["total_distance", "total_travel_time", "number_of_steps"]


def with_day_and_route(trips: DataFrame, events: DataFrame, weather: DataFrame, routes: DataFrame) -> DataFrame:
    """Trips with the event and weather of their pickup day and their route; numbers that are missing are 0."""
    dated = trips.withColumn("date", F.to_date("pickup_datetime"))
    with_day = joins.join_weather(joins.join_calendar(dated, events), weather).drop("date")
    return with_day.join(routes, "id", "left").fillna(0, subset=ROUTE_NUMBERS)


def trip_table_files(spark: SparkSession, base: str) -> DataFrame:
    """Write one CSV table of completed ('train') and one of requested trips ('test'), and read both back.

    Text, numbers and times come back exactly as they were written.
    """
    events, weather = tables.event_days(spark, base), ingest.parse_weather(tables.weather_days(spark, base))
    own = [c for c in tables.TRIP_COLUMNS if c != "id"]
    completed = tables.trips(spark, base).select(F.lit("train").alias("source"), "id", *own)
    requested = tables.requests(spark, base).withColumn("trip_duration", F.lit(None).cast("long"))
    loaded = []
    for name, trips in (("train", completed), ("test", requested.select(F.lit("test").alias("source"), "id", *own))):
        table = with_day_and_route(trips, events, weather, tables.routes(spark, base))
        table = table.select("source", "id", *own, "event", *ingest.WEATHER_MEASURES, *[f.name for f in tables.ROUTE_SCHEMA if f.name != "id"])
        path = scratch_path(spark, f"trip-table-{name}")
        write_csv_table(table, path)
        loaded.append(read_csv_table(spark, path, table.schema))
    return loaded[0].unionByName(loaded[1])


TRIP_TABLE_FILES_SQL = """WITH b AS (
  SELECT DISTINCT 'train' AS source, * EXCLUDE (dropoff_datetime) FROM taxi_trips
  UNION ALL BY NAME SELECT DISTINCT 'test' AS source, *, CAST(NULL AS BIGINT) AS trip_duration FROM taxi_requests),
w AS (SELECT CAST(strptime(date, '%d-%m-%Y') AS DATE) AS date,
  COLUMNS(* EXCLUDE (date)).replace('T', '0')::DOUBLE FROM weather_days),
r AS (SELECT DISTINCT * FROM trip_routes)
SELECT b.source, b.id, vendor_id, pickup_datetime, passenger_count, pickup_longitude, pickup_latitude, dropoff_longitude,
  dropoff_latitude, store_and_fwd_flag, trip_duration, event, coalesce(average_temperature, 0) AS average_temperature,
  coalesce(precipitation, 0) AS precipitation, coalesce(snow_fall, 0) AS snow_fall, coalesce(snow_depth, 0) AS snow_depth,
  starting_street, end_street, coalesce(total_distance, 0) AS total_distance, coalesce(total_travel_time, 0) AS total_travel_time,
  coalesce(number_of_steps, 0) AS number_of_steps, street_for_each_step, distance_per_step, travel_time_per_step,
  step_maneuvers, step_direction, step_location_list
FROM b LEFT JOIN event_days e ON e.date = CAST(b.pickup_datetime AS DATE)
LEFT JOIN w ON w.date = CAST(b.pickup_datetime AS DATE) LEFT JOIN r ON r.id = b.id"""
