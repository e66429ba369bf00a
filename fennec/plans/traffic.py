"""Traffic jobs: where and when streets hold trips up, and how fast recent trips in an area were."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fennec.functions.arrays import split_number_steps, split_text_steps
from fennec.functions.datetime import calendar_part, epoch_micros
from fennec.plans.routes import hotspot_trips
from fennec.sources import tables

CELL_DEGREES = 0.01
RECENT_MICROS = 3600 * 1_000_000


def street_delays(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Planned and actual seconds per street and pickup hour, of trips with a route and a usual duration.

    A trip's duration is shared among its steps in proportion to their planned
    times; an unreadable time is 0, and a trip planned at 0 seconds is left out.
    """
    steps = routes.select("id", split_text_steps("street_for_each_step").alias("streets"),
                          split_number_steps("travel_time_per_step").alias("times"))
    kept = hotspot_trips(trips.select("id", "pickup_datetime", "trip_duration"), steps,
                         keep=("streets", "times"))
    times = F.transform("streets", lambda _, i: F.coalesce(F.nanvl(F.get("times", i), F.lit(0.0)), F.lit(0.0)))
    planned = F.aggregate("times", F.lit(0.0), lambda total, x: total + x)
    shared = (kept.withColumn("times", times).withColumn("planned", planned).where(F.col("planned") != 0)
              .select(calendar_part("pickup_datetime", "hour").alias("hour"), "streets", "times",
                      (F.col("trip_duration") / F.col("planned")).alias("stretch")))
    rows = shared.select("hour", "streets", "times", "stretch", F.posexplode("streets").alias("i", "street"))
    time = F.get("times", F.col("i"))
    # a street met again on the same trip adds its time but no trip
    first = F.array_position("streets", F.col("street")) == F.col("i") + 1
    sums = rows.groupBy("street", "hour").agg(
        F.count_if(first).alias("trips"), F.sum(time).alias("planned_seconds"),
        F.sum(time * F.col("stretch")).alias("actual_seconds"))
    return sums.withColumn("delay_ratio", F.try_divide("actual_seconds", "planned_seconds"))


def street_delays_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Which streets hold trips up, and when: actual against planned driving time per street and pickup hour."""
    return street_delays(tables.trips(spark, base), tables.routes(spark, base))


STREET_DELAYS_SQL = """WITH t AS (SELECT DISTINCT * FROM taxi_trips), rt AS (SELECT DISTINCT * FROM trip_routes),
j AS (SELECT t.id, hour(pickup_datetime)::INTEGER AS hour, trip_duration,
             string_split(street_for_each_step, '|') AS streets,
             list_transform(string_split(travel_time_per_step, '|'), lambda x: TRY_CAST(x AS DOUBLE)) AS times
      FROM t JOIN rt ON rt.id = t.id),
m AS (SELECT avg(trip_duration) AS mean, stddev_pop(trip_duration) AS sd FROM j),
s AS (SELECT id, hour, trip_duration, streets, times, unnest(range(1, len(streets) + 1)) AS i
      FROM j, m WHERE abs(trip_duration - mean) < 2 * sd),
p AS (SELECT id, hour, trip_duration, streets[i] AS street, coalesce(times[i], 0.0) AS planned,
             sum(coalesce(times[i], 0.0)) OVER (PARTITION BY id) AS total FROM s)
SELECT street, hour, count(DISTINCT id) AS trips, sum(planned) AS planned_seconds,
  sum(trip_duration * planned / total) AS actual_seconds,
  CASE WHEN sum(planned) <> 0 THEN sum(trip_duration * planned / total) / sum(planned) END AS delay_ratio
FROM p WHERE total <> 0 GROUP BY street, hour"""


def _cell(coordinate: str) -> Column:
    """Index of a coordinate's grid cell; null for one that is not finite."""
    x = F.col(coordinate)
    return F.when(F.abs(x) < F.lit(float("inf")), F.floor(x / F.lit(CELL_DEGREES)))


def recent_traffic(rows: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Per row: trips from its pickup cell that ended in the hour before its pickup, and their mean speed.

    Trips and rows are first reduced to one entry per cell and instant.  Each
    instant then looks back within its cell and clock hour, to which the
    endings of the hour before are copied, so a busy cell is many small groups.
    """
    where = ["lat", "lon"]
    place = [_cell("pickup_latitude").alias("lat"), _cell("pickup_longitude").alias("lon")]
    hour = F.floor(F.col("at") / RECENT_MICROS)
    ended = (trips.where("trip_duration > 0").join(routes.select("id", "total_distance"), "id")
             .select(*place, (epoch_micros("pickup_datetime") + F.col("trip_duration") * 1_000_000).alias("at"),
                     (F.col("total_distance") / F.col("trip_duration")).alias("speed"))
             .where("lat IS NOT NULL AND lon IS NOT NULL").groupBy(*where, "at")
             .agg(F.count("*").alias("n"), F.count("speed").alias("speeds"), F.sum("speed").alias("speed"))
             .select(*where, "at", "n", "speeds", "speed", F.explode(F.array(hour, hour + 1)).alias("hour"),
                     F.lit(False).alias("asked")))
    placed = rows.select("source", "id", *place, epoch_micros("pickup_datetime").alias("at"))
    instants = (placed.select(*where, "at").where("lat IS NOT NULL AND lon IS NOT NULL").distinct()
                .select("*", hour.alias("hour"), F.lit(True).alias("asked")))
    before = Window.partitionBy(*where, "hour").orderBy("at").rangeBetween(-RECENT_MICROS, -1)
    found = (ended.unionByName(instants, allowMissingColumns=True)
             .select(*where, "at", "asked", F.sum("n").over(before).alias("finished_trips"),
                     (F.sum("speed").over(before) / F.sum("speeds").over(before)).alias("mean_speed"))
             .where("asked AND finished_trips > 0").drop("asked"))
    return placed.join(found, [*where, "at"], "left").select(
        "source", "id", F.coalesce("finished_trips", F.lit(0)).alias("finished_trips"), "mean_speed")


def recent_traffic_features(spark: SparkSession, base: str) -> DataFrame:
    """For every completed and requested trip, the traffic that ended in its area in the hour before its pickup."""
    trips = tables.trips(spark, base)
    cols = ["id", "pickup_datetime", "pickup_latitude", "pickup_longitude"]
    rows = trips.select(F.lit("train").alias("source"), *cols).unionByName(
        tables.requests(spark, base).select(F.lit("test").alias("source"), *cols))
    return recent_traffic(rows, trips, tables.routes(spark, base))


RECENT_TRAFFIC_SQL = """WITH t AS (SELECT DISTINCT * FROM taxi_trips), q AS (SELECT DISTINCT * FROM taxi_requests),
rt AS (SELECT DISTINCT * FROM trip_routes),
a AS (SELECT 'train' AS source, id, pickup_datetime, pickup_latitude AS lat, pickup_longitude AS lon FROM t
      UNION ALL SELECT 'test', id, pickup_datetime, pickup_latitude, pickup_longitude FROM q),
e AS (SELECT floor(pickup_latitude / 0.01) AS y, floor(pickup_longitude / 0.01) AS x,
             pickup_datetime + to_seconds(trip_duration) AS ended, total_distance / trip_duration AS speed
      FROM t JOIN rt ON rt.id = t.id
      WHERE trip_duration > 0 AND isfinite(pickup_latitude) AND isfinite(pickup_longitude))
SELECT source, a.id, count(e.ended) AS finished_trips, avg(speed) AS mean_speed
FROM a LEFT JOIN e ON e.y = floor(a.lat / 0.01) AND e.x = floor(a.lon / 0.01)
  AND e.ended < a.pickup_datetime AND e.ended >= a.pickup_datetime - INTERVAL 3600 SECOND
GROUP BY source, a.id"""
