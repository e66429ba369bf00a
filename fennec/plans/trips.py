"""Completed-trip jobs: cleaning filters, calendar joins and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.functions.datetime import calendar_part, calendar_parts, date_key, iso_weekday
from fennec.functions.geo import equator_distance, meridian_distance, with_geodesic_distance
from fennec.operators import filters, joins, profiling
from fennec.sources import ingest, tables

COORDS = ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")
BOX_COLUMNS = ("id",) + COORDS + ("trip_duration",)

# The distinct-trip views the expected-result SQL starts from.
_TRIPS = "t AS (SELECT DISTINCT * FROM taxi_trips)"
_REQUESTS = "r AS (SELECT DISTINCT * FROM taxi_requests)"
_BOX = ("{p}_latitude > 40.5 AND {p}_latitude < 41 AND {p}_longitude > -74.2 AND {p}_longitude < -73.7 "
        "AND NOT isnan({p}_latitude) AND NOT isnan({p}_longitude)")
_INSIDE = "(" + _BOX.format(p="pickup") + " AND " + _BOX.format(p="dropoff") + ")"


def trip_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The clean trip table that every trip job reads: one row per id, no drop-off time."""
    return tables.trips(spark, base)


TRIP_INGEST_SQL = "SELECT DISTINCT * EXCLUDE (dropoff_datetime) FROM taxi_trips"


def city_trips(spark: SparkSession, base: str) -> DataFrame:
    """Trips with both ends strictly inside the city box."""
    return tables.trips(spark, base, filters.inside_condition()).select(*BOX_COLUMNS)


CITY_TRIPS_SQL = f"""WITH {_TRIPS}
SELECT id, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, trip_duration
FROM t WHERE {_INSIDE}"""


def far_trips(spark: SparkSession, base: str) -> DataFrame:
    """Trips with any coordinate strictly outside the city box."""
    return filters.outside_bbox(tables.trips(spark, base)).select(*BOX_COLUMNS)


FAR_TRIPS_SQL = """WITH t AS (SELECT DISTINCT * FROM taxi_trips),
c AS (SELECT *, CASE WHEN isnan(pickup_latitude) THEN NULL ELSE pickup_latitude END AS pla,
             CASE WHEN isnan(pickup_longitude) THEN NULL ELSE pickup_longitude END AS plo,
             CASE WHEN isnan(dropoff_latitude) THEN NULL ELSE dropoff_latitude END AS dla,
             CASE WHEN isnan(dropoff_longitude) THEN NULL ELSE dropoff_longitude END AS dlo FROM t)
SELECT id, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, trip_duration FROM c
WHERE coalesce(pla < 40.5 OR pla > 41 OR plo < -74.2 OR plo > -73.7, false)
   OR coalesce(dla < 40.5 OR dla > 41 OR dlo < -74.2 OR dlo > -73.7, false)"""


def duration_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Trips at two or more population standard deviations of duration from the mean."""
    out = filters.sigma_outliers(tables.trips(spark, base), "trip_duration", k=2.0, z_col="z")
    return out.select("id", "trip_duration", "z")


DURATION_OUTLIERS_SQL = """WITH t AS (SELECT DISTINCT * FROM taxi_trips),
s AS (SELECT avg(trip_duration) AS m, stddev_pop(trip_duration) AS sd FROM t)
SELECT id, trip_duration, CASE WHEN sd = 0 THEN NULL ELSE (trip_duration - m) / sd END AS z
FROM t, s WHERE NOT coalesce(abs(trip_duration - m) < 2 * sd, false)"""


def spatial_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Trips with any coordinate two or more standard deviations from its mean."""
    out = filters.spatial_outliers(tables.trips(spark, base), COORDS, k=2.0)
    return out.select("id", *COORDS)


SPATIAL_OUTLIERS_SQL = """WITH t AS (SELECT DISTINCT * FROM taxi_trips),
s AS (SELECT avg(pickup_latitude) m1, stddev_pop(pickup_latitude) s1, avg(pickup_longitude) m2,
             stddev_pop(pickup_longitude) s2, avg(dropoff_latitude) m3, stddev_pop(dropoff_latitude) s3,
             avg(dropoff_longitude) m4, stddev_pop(dropoff_longitude) s4 FROM t)
SELECT id, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude FROM t, s
WHERE NOT coalesce(abs(pickup_latitude - m1) < 2 * s1 AND abs(pickup_longitude - m2) < 2 * s2
                   AND abs(dropoff_latitude - m3) < 2 * s3 AND abs(dropoff_longitude - m4) < 2 * s4, false)"""


def first_trips(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The first ``k`` trips by id with all their columns: a first look at the table."""
    return tables.trips(spark, base).orderBy("id").limit(k)


FIRST_TRIPS_SQL = """SELECT DISTINCT * EXCLUDE (dropoff_datetime) FROM taxi_trips
WHERE id IN (SELECT DISTINCT id FROM taxi_trips ORDER BY id LIMIT 5)"""


def longest_trips(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """The ``k`` longest trips, ranked 1 to k (ties by id)."""
    from fennec.operators.ordering import top_k
    return top_k(tables.trips(spark, base), "trip_duration", "id", k).select("rank", "id", "trip_duration")


LONGEST_TRIPS_SQL = """WITH t AS (SELECT DISTINCT * FROM taxi_trips)
SELECT CAST(row_number() OVER (ORDER BY trip_duration DESC, id) AS INTEGER) AS rank, id, trip_duration
FROM t ORDER BY trip_duration DESC, id LIMIT 4"""


def trips_without_route(spark: SparkSession, base: str) -> DataFrame:
    """Completed ('train') and requested ('test') trips with no route row."""
    ids = (tables.trips(spark, base).select("id", F.lit("train").alias("source"))
           .unionByName(tables.requests(spark, base).select("id", F.lit("test").alias("source"))))
    return joins.unmatched_rows(ids, tables.read_table(spark, base, "trip_routes"), "id")


TRIPS_WITHOUT_ROUTE_SQL = """SELECT DISTINCT id, 'train' AS source FROM taxi_trips
WHERE id NOT IN (SELECT id FROM trip_routes WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT id, 'test' AS source FROM taxi_requests
WHERE id NOT IN (SELECT id FROM trip_routes WHERE id IS NOT NULL)"""


def trips_with_weather(spark: SparkSession, base: str) -> DataFrame:
    """Each trip with its pickup date's weather (0 when the day is missing) and event name."""
    t = tables.trips(spark, base).select("id", date_key("pickup_datetime").alias("date"))
    weather = ingest.parse_weather(tables.weather_days(spark, base))
    out = joins.join_calendar(joins.join_weather(t, weather), tables.event_days(spark, base))
    return out.select("id", "date", *ingest.WEATHER_MEASURES, "event")


_WEATHER = """w AS (SELECT strptime(date, '%d-%m-%Y')::DATE AS date,
  CASE WHEN average_temperature = 'T' THEN 0.0 ELSE average_temperature::DOUBLE END AS average_temperature,
  CASE WHEN precipitation = 'T' THEN 0.0 ELSE precipitation::DOUBLE END AS precipitation,
  CASE WHEN snow_fall = 'T' THEN 0.0 ELSE snow_fall::DOUBLE END AS snow_fall,
  CASE WHEN snow_depth = 'T' THEN 0.0 ELSE snow_depth::DOUBLE END AS snow_depth FROM weather_days)"""

WEATHER_INGEST_SQL = "WITH " + _WEATHER + " SELECT * FROM w"

TRIPS_WITH_WEATHER_SQL = f"""WITH {_TRIPS}, {_WEATHER}
SELECT t.id, CAST(t.pickup_datetime AS DATE) AS date,
  coalesce(w.average_temperature, 0.0) AS average_temperature, coalesce(w.precipitation, 0.0) AS precipitation,
  coalesce(w.snow_fall, 0.0) AS snow_fall, coalesce(w.snow_depth, 0.0) AS snow_depth, e.event
FROM t LEFT JOIN w ON w.date = CAST(t.pickup_datetime AS DATE)
LEFT JOIN event_days e ON e.date = CAST(t.pickup_datetime AS DATE)"""


def weather_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed daily weather: dates parsed day first, measures as doubles with ``T`` as 0."""
    return ingest.weather_ingest(spark, base)


NO_EVENT = "0"


def event_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Long-form one-hot event indicators per trip, the first sorted level dropped."""
    from fennec.operators.encoding import one_hot_long
    t = tables.trips(spark, base).select("id", date_key("pickup_datetime").alias("date"))
    leveled = (joins.join_calendar(t, tables.event_days(spark, base))
               .select("id", F.coalesce("event", F.lit(NO_EVENT)).alias("level")))
    return one_hot_long(leveled, "id", "level", "event", "flag", drop_first=True, always=(NO_EVENT,))


EVENT_INDICATORS_SQL = f"""WITH {_TRIPS},
l AS (SELECT t.id, coalesce(e.event, '0') AS level FROM t LEFT JOIN event_days e
      ON e.date = CAST(t.pickup_datetime AS DATE)),
lv AS (SELECT level FROM (SELECT DISTINCT level FROM l UNION SELECT '0')
       ORDER BY level COLLATE "C" OFFSET 1)
SELECT l.id, lv.level AS event, CAST(l.level = lv.level AS INTEGER) AS flag FROM l, lv"""


def trips_with_route(spark: SparkSession, base: str) -> DataFrame:
    """Trips matched to their route totals, with speed and delay."""
    t = tables.trips(spark, base).select("id", "trip_duration")
    r = tables.routes(spark, base).select("id", "total_distance", "total_travel_time", "number_of_steps")
    return t.join(r, "id", "inner").select(
        "id", "trip_duration", "total_distance", "total_travel_time", "number_of_steps",
        F.try_divide(F.col("total_distance"), F.col("trip_duration")).alias("speed"),
        (F.col("trip_duration") - F.col("total_travel_time")).alias("delay"))


TRIPS_WITH_ROUTE_SQL = f"""WITH {_TRIPS}, rt AS (SELECT DISTINCT * FROM trip_routes)
SELECT t.id, t.trip_duration, rt.total_distance, rt.total_travel_time, rt.number_of_steps,
  CASE WHEN t.trip_duration = 0 THEN NULL ELSE rt.total_distance / t.trip_duration END AS speed,
  t.trip_duration - rt.total_travel_time AS delay
FROM t JOIN rt ON t.id = rt.id"""


# ---------------------------------------------------------------- profiles

def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Type, exact distinct non-null count and null count of every raw trip column."""
    return profiling.column_profile(tables.read_table(spark, base, "taxi_trips"))


def approximate_column_profile(spark: SparkSession, base: str) -> DataFrame:
    """As the column profile, with HyperLogLog++ distinct counts for very large inputs."""
    return profiling.column_profile(tables.read_table(spark, base, "taxi_trips"), approximate=True)


_PROFILE_PART = ("SELECT '{c}' AS \"column\", '{t}' AS data_type, count(DISTINCT {c}) AS distinct_values, "
                 "CAST(count_if({c} IS NULL) AS BIGINT) AS null_values, count(*) AS row_count FROM taxi_trips")
_TRIP_TYPES = [("id", "string"), ("vendor_id", "int"), ("pickup_datetime", "timestamp_ntz"),
               ("dropoff_datetime", "timestamp_ntz"), ("passenger_count", "int"),
               ("pickup_longitude", "double"), ("pickup_latitude", "double"), ("dropoff_longitude", "double"),
               ("dropoff_latitude", "double"), ("store_and_fwd_flag", "string"), ("trip_duration", "bigint")]
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_PROFILE_PART.format(c=c, t=t) for c, t in _TRIP_TYPES)

NUMERIC_TRIP_COLUMNS = ("vendor_id", "passenger_count") + COORDS + ("trip_duration",)


def describe_trip_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample sd, extremes and interpolated quartiles of each numeric trip column."""
    return profiling.describe_numeric(tables.trips(spark, base), NUMERIC_TRIP_COLUMNS)


_DESCRIBE_PART = ("SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS sd, "
                  "min({c})::DOUBLE AS min, quantile_cont({c}, 0.25)::DOUBLE AS q25, "
                  "quantile_cont({c}, 0.5)::DOUBLE AS q50, quantile_cont({c}, 0.75)::DOUBLE AS q75, "
                  "max({c})::DOUBLE AS max FROM t")
DESCRIBE_TRIP_NUMBERS_SQL = "WITH " + _TRIPS + "\n" + "\nUNION ALL\n".join(
    _DESCRIBE_PART.format(c=c) for c in NUMERIC_TRIP_COLUMNS)


def passenger_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of each passenger count, vendor and store-and-forward flag value."""
    return profiling.value_counts(tables.trips(spark, base),
                                  ["passenger_count", "vendor_id", "store_and_fwd_flag"])


PASSENGER_VALUE_COUNTS_SQL = f"""WITH {_TRIPS},
l AS (SELECT 'passenger_count' AS "column", CAST(passenger_count AS VARCHAR) AS value FROM t
      UNION ALL SELECT 'vendor_id', CAST(vendor_id AS VARCHAR) FROM t
      UNION ALL SELECT 'store_and_fwd_flag', store_and_fwd_flag FROM t),
c AS (SELECT "column", value, count(*) AS trips FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT "column", value, trips, trips / sum(trips) OVER (PARTITION BY "column") AS share FROM c"""


def duration_histogram(spark: SparkSession, base: str, bins: int = 100) -> DataFrame:
    """Equal-width duration histogram from min to max, all bins kept."""
    return profiling.histogram(tables.trips(spark, base), "trip_duration", bins)


DURATION_HISTOGRAM_SQL = f"""WITH {_TRIPS},
s AS (SELECT min(trip_duration)::DOUBLE AS lo, max(trip_duration)::DOUBLE AS hi FROM t),
b AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(greatest(floor((trip_duration - lo) / ((hi - lo) / 100)), 0), 99)
             END::INTEGER AS bin FROM t, s),
c AS (SELECT bin, count(*) AS trips FROM b GROUP BY bin),
g AS (SELECT range::INTEGER AS bin FROM range(100))
SELECT g.bin, lo + g.bin * ((hi - lo) / 100) AS lower, lo + (g.bin + 1) * ((hi - lo) / 100) AS upper,
  coalesce(c.trips, 0) AS trips FROM g CROSS JOIN s LEFT JOIN c ON c.bin = g.bin"""


def duration_by_passengers(spark: SparkSession, base: str) -> DataFrame:
    """Duration distribution on shared one-minute bins within each passenger count (under 3 hours)."""
    t = tables.trips(spark, base, F.col("trip_duration") < 10800)
    return profiling.grouped_distribution(t, "passenger_count", F.floor(F.col("trip_duration") / 60).cast("int"))


DURATION_BY_PASSENGERS_SQL = f"""WITH {_TRIPS},
c AS (SELECT passenger_count, floor(trip_duration / 60)::INTEGER AS bin, count(*) AS trips
      FROM t WHERE trip_duration < 10800 GROUP BY ALL)
SELECT passenger_count, bin, trips, trips / sum(trips) OVER (PARTITION BY passenger_count) AS share FROM c"""


def pickup_density_grid(spark: SparkSession, base: str, cell: float = 0.01) -> DataFrame:
    """Points and mean duration per 0.01-degree cell for pickups and drop-offs inside the city box."""
    t = tables.trips(spark, base)
    ends = F.array(
        F.struct(F.lit("pickup").alias("end"), F.col("pickup_latitude").alias("lat"),
                 F.col("pickup_longitude").alias("lon"), F.col("trip_duration")),
        F.struct(F.lit("dropoff").alias("end"), F.col("dropoff_latitude").alias("lat"),
                 F.col("dropoff_longitude").alias("lon"), F.col("trip_duration")))
    points = t.select(F.inline(ends)).where(filters.point_inside("lat", "lon"))
    cells = points.select("end", F.floor(F.col("lat") / cell).cast("int").alias("lat_cell"),
                          F.floor(F.col("lon") / cell).cast("int").alias("lon_cell"), "trip_duration")
    return cells.groupBy("end", "lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("points"), F.avg("trip_duration").alias("mean_duration"))


PICKUP_DENSITY_GRID_SQL = f"""WITH {_TRIPS},
p AS (SELECT 'pickup' AS "end", pickup_latitude AS lat, pickup_longitude AS lon, trip_duration FROM t
      UNION ALL SELECT 'dropoff', dropoff_latitude, dropoff_longitude, trip_duration FROM t)
SELECT "end", floor(lat / 0.01)::INTEGER AS lat_cell, floor(lon / 0.01)::INTEGER AS lon_cell,
  count(*) AS points, avg(trip_duration) AS mean_duration FROM p
WHERE lat > 40.5 AND lat < 41 AND lon > -74.2 AND lon < -73.7 AND NOT isnan(lat) AND NOT isnan(lon)
GROUP BY ALL"""

TEMPORAL_PARTS = ("month", "day", "hour", "minute", "second", "weekday", "week")


def temporal_profile(spark: SparkSession, base: str) -> DataFrame:
    """Trips and mean duration per value of each calendar part of the pickup time."""
    t = tables.trips(spark, base)
    named = {p: calendar_part("pickup_datetime", p) for p in TEMPORAL_PARTS}
    long = profiling.long_values(t, named, "part", "value", keep=("trip_duration",))
    return profiling.grouped_means(long, ["part", "value"], "trip_duration")


_DUCK_PARTS = {"month": "month(pickup_datetime)", "day": "day(pickup_datetime)", "hour": "hour(pickup_datetime)",
               "minute": "minute(pickup_datetime)", "second": "second(pickup_datetime)",
               "weekday": "isodow(pickup_datetime)", "week": "CAST(strftime(pickup_datetime, '%W') AS INTEGER)"}
TEMPORAL_PROFILE_SQL = "WITH " + _TRIPS + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{p}' AS part, CAST({e} AS INTEGER) AS value, count(*) AS trips, avg(trip_duration) AS mean_duration "
    f"FROM t GROUP BY 1, 2" for p, e in _DUCK_PARTS.items())


def monthly_profile(spark: SparkSession, base: str) -> DataFrame:
    """Trips and mean duration by (month, day of month) and by (month, weekday)."""
    t = tables.trips(spark, base).select(F.month("pickup_datetime").alias("month"), "pickup_datetime",
                                         "trip_duration")
    named = {"day": F.dayofmonth("pickup_datetime"), "weekday": iso_weekday("pickup_datetime")}
    long = profiling.long_values(t, named, "grouping", "value", keep=("month", "trip_duration"), value_type="int")
    return profiling.grouped_means(long, ["grouping", "month", "value"], "trip_duration").select(
        "grouping", F.col("month").cast("int"), "value", "trips", "mean_duration")


MONTHLY_PROFILE_SQL = f"""WITH {_TRIPS}
SELECT 'day' AS grouping, month(pickup_datetime)::INTEGER AS month, day(pickup_datetime)::INTEGER AS value,
  count(*) AS trips, avg(trip_duration) AS mean_duration FROM t GROUP BY 1, 2, 3
UNION ALL
SELECT 'weekday', month(pickup_datetime)::INTEGER, isodow(pickup_datetime)::INTEGER, count(*), avg(trip_duration)
FROM t GROUP BY 1, 2, 3"""


def event_day_impact(spark: SparkSession, base: str) -> DataFrame:
    """Daily trips and mean duration inside the city, duration outliers removed, event days named."""
    inside = tables.trips(spark, base, filters.inside_condition())
    kept = filters.sigma_trim(inside, "trip_duration", k=2.0)
    daily = (kept.select(date_key("pickup_datetime").alias("date"), "trip_duration")
             .groupBy("date").agg(F.count(F.lit(1)).alias("trips"), F.avg("trip_duration").alias("mean_duration")))
    return joins.join_calendar(daily, tables.event_days(spark, base)).select("date", "trips", "mean_duration", "event")


EVENT_DAY_IMPACT_SQL = f"""WITH {_TRIPS},
i AS (SELECT * FROM t WHERE {_INSIDE}),
s AS (SELECT avg(trip_duration) AS m, stddev_pop(trip_duration) AS sd FROM i),
k AS (SELECT i.* FROM i, s WHERE abs(trip_duration - m) < 2 * sd),
d AS (SELECT CAST(pickup_datetime AS DATE) AS date, count(*) AS trips, avg(trip_duration) AS mean_duration
      FROM k GROUP BY 1)
SELECT d.date, d.trips, d.mean_duration, e.event FROM d LEFT JOIN event_days e ON e.date = d.date"""


def weather_day_impact(spark: SparkSession, base: str) -> DataFrame:
    """Per month and weather measure: correlation of the measure with daily trips and mean duration."""
    daily = (tables.trips(spark, base).select(date_key("pickup_datetime").alias("date"), "trip_duration")
             .groupBy("date").agg(F.count(F.lit(1)).alias("trips"), F.avg("trip_duration").alias("mean_duration")))
    weather = ingest.parse_weather(tables.weather_days(spark, base))
    days = daily.join(joins.sized_broadcast(weather), "date", "inner")
    named = {m: F.col(m) for m in ingest.WEATHER_MEASURES}
    long = profiling.long_values(days.withColumn("month", F.month("date")), named, "measure", "x",
                                 keep=("month", "trips", "mean_duration"))

    def corr(y):
        sx, sy = F.stddev_pop("x"), F.stddev_pop(y)
        defined = (F.count(F.lit(1)) >= 2) & (sx > 0) & (sy > 0)
        return F.when(defined, F.covar_pop("x", y) / (sx * sy))

    return long.groupBy("month", "measure").agg(
        F.count(F.lit(1)).alias("days"), corr("trips").alias("corr_trips"),
        corr("mean_duration").alias("corr_duration")).select(
        F.col("month").cast("int"), "measure", "days", "corr_trips", "corr_duration")


WEATHER_DAY_IMPACT_SQL = f"""WITH {_TRIPS}, {_WEATHER},
d AS (SELECT CAST(pickup_datetime AS DATE) AS date, count(*) AS trips, avg(trip_duration) AS mean_duration
      FROM t GROUP BY 1),
j AS (SELECT d.*, w.* EXCLUDE (date), month(d.date)::INTEGER AS month FROM d JOIN w ON w.date = d.date),
l AS (SELECT month, 'average_temperature' AS measure, average_temperature AS x, trips, mean_duration FROM j
      UNION ALL SELECT month, 'precipitation', precipitation, trips, mean_duration FROM j
      UNION ALL SELECT month, 'snow_fall', snow_fall, trips, mean_duration FROM j
      UNION ALL SELECT month, 'snow_depth', snow_depth, trips, mean_duration FROM j)
SELECT month, measure, count(*) AS days,
  CASE WHEN count(*) < 2 OR var_pop(x) = 0 OR var_pop(trips) = 0 THEN NULL ELSE corr(x, trips) END AS corr_trips,
  CASE WHEN count(*) < 2 OR var_pop(x) = 0 OR var_pop(mean_duration) = 0 THEN NULL ELSE corr(x, mean_duration) END
    AS corr_duration
FROM l GROUP BY ALL"""

COMPARED_MEASURES = ("passenger_count",) + COORDS


def train_test_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, min and max of trip measures for completed ('train') and requested ('test') trips."""
    cols = list(COMPARED_MEASURES)
    both = (tables.trips(spark, base).select(F.lit("train").alias("tag"), *cols, "pickup_datetime")
            .unionByName(tables.requests(spark, base).select(F.lit("test").alias("tag"), *cols, "pickup_datetime")))
    named = {c: F.col(c).cast("double") for c in cols}
    named["hour"] = F.hour("pickup_datetime").cast("double")
    long = profiling.long_values(both, named, "measure", "x", keep=("tag",))
    return long.groupBy("tag", "measure").agg(F.count("x").alias("count"), F.avg("x").alias("mean"),
                                               F.min("x").alias("min"), F.max("x").alias("max"))


TRAIN_TEST_COMPARISON_SQL = f"""WITH {_TRIPS}, {_REQUESTS},
b AS (SELECT 'train' AS tag, passenger_count, pickup_latitude, pickup_longitude, dropoff_latitude,
             dropoff_longitude, pickup_datetime FROM t
      UNION ALL SELECT 'test', passenger_count, pickup_latitude, pickup_longitude, dropoff_latitude,
             dropoff_longitude, pickup_datetime FROM r),
l AS (SELECT tag, 'passenger_count' AS measure, passenger_count::DOUBLE AS x FROM b
      UNION ALL SELECT tag, 'pickup_latitude', pickup_latitude FROM b
      UNION ALL SELECT tag, 'pickup_longitude', pickup_longitude FROM b
      UNION ALL SELECT tag, 'dropoff_latitude', dropoff_latitude FROM b
      UNION ALL SELECT tag, 'dropoff_longitude', dropoff_longitude FROM b
      UNION ALL SELECT tag, 'hour', hour(pickup_datetime)::DOUBLE FROM b)
SELECT tag, measure, count(x) AS count, avg(x) AS mean, min(x) AS min, max(x) AS max FROM l GROUP BY ALL"""


def store_forward_profile(spark: SparkSession, base: str) -> DataFrame:
    """Trips, store-and-forward trips and their share by vendor, passenger count and pickup hour."""
    t = tables.trips(spark, base).withColumn("flagged", (F.col("store_and_fwd_flag") == "Y").cast("int"))
    named = {"vendor_id": F.col("vendor_id"), "passenger_count": F.col("passenger_count"),
             "hour": F.hour("pickup_datetime")}
    long = profiling.long_values(t, named, "dimension", "value", keep=("flagged",), value_type="int")
    return long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("flagged"), F.lit(0)).cast("bigint").alias("flagged")
    ).withColumn("share", F.col("flagged") / F.col("trips"))


STORE_FORWARD_PROFILE_SQL = f"""WITH {_TRIPS},
l AS (SELECT 'vendor_id' AS dimension, vendor_id::INTEGER AS value, store_and_fwd_flag FROM t
      UNION ALL SELECT 'passenger_count', passenger_count::INTEGER, store_and_fwd_flag FROM t
      UNION ALL SELECT 'hour', hour(pickup_datetime)::INTEGER, store_and_fwd_flag FROM t)
SELECT dimension, value, count(*) AS trips, CAST(count_if(store_and_fwd_flag = 'Y') AS BIGINT) AS flagged,
  CAST(count_if(store_and_fwd_flag = 'Y') AS BIGINT) / count(*) AS share FROM l GROUP BY ALL"""

PROFILED_MEASURES = ("passenger_count",) + COORDS + ("total_distance", "total_travel_time", "number_of_steps")


def feature_target_profile(spark: SparkSession, base: str, bins: int = 20) -> DataFrame:
    """Duration statistics per equal-width bin of each trip and route measure."""
    t = tables.trips(spark, base)
    r = tables.routes(spark, base).select("id", "total_distance", "total_travel_time", "number_of_steps")
    joined = t.join(r, "id", "left")
    return profiling.binned_target_profile(joined, PROFILED_MEASURES, "trip_duration", bins)


_FTP_PART = """SELECT '{m}' AS measure,
  CASE WHEN hi_{i} = lo_{i} THEN 0 ELSE least(greatest(floor(({m} - lo_{i}) / ((hi_{i} - lo_{i}) / 20)), 0), 19)
  END::INTEGER AS bin, trip_duration FROM j, s WHERE {m} IS NOT NULL"""
FEATURE_TARGET_PROFILE_SQL = (
    f"WITH {_TRIPS}, rt AS (SELECT DISTINCT * FROM trip_routes),\n"
    "j AS (SELECT t.*, rt.total_distance, rt.total_travel_time, rt.number_of_steps FROM t LEFT JOIN rt ON rt.id = t.id),\n"
    "s AS (SELECT " + ", ".join(f"min({m})::DOUBLE AS lo_{i}, max({m})::DOUBLE AS hi_{i}"
                                for i, m in enumerate(PROFILED_MEASURES)) + " FROM j),\n"
    "l AS (" + "\nUNION ALL ".join(_FTP_PART.format(m=m, i=i) for i, m in enumerate(PROFILED_MEASURES)) + ")\n"
    "SELECT measure, bin, count(*) AS trips, avg(trip_duration) AS mean_duration, min(trip_duration) AS min_duration, "
    "max(trip_duration) AS max_duration FROM l GROUP BY ALL")


def duration_quantile_curve(spark: SparkSession, base: str) -> DataFrame:
    """Sorted duration against rank as 101 linearly interpolated quantiles."""
    return profiling.quantile_curve(tables.trips(spark, base), "trip_duration", 101)


_PROBS = "[" + ", ".join(str(i / 100) for i in range(101)) + "]"
DURATION_QUANTILE_CURVE_SQL = f"""WITH {_TRIPS}, q AS (SELECT quantile_cont(trip_duration, {_PROBS}) AS qs FROM t)
SELECT i::INTEGER AS p, qs[i + 1]::DOUBLE AS duration FROM q CROSS JOIN range(101) AS r(i)"""


def approximate_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Percentiles 0 to 100 of duration from a mergeable sketch, within 0.1% of rank."""
    return profiling.approximate_quantiles(tables.trips(spark, base), "trip_duration", 101)


# ---------------------------------------------------------------- per-trip parts

def _both_trips(spark: SparkSession, base: str, *cols) -> DataFrame:
    return (tables.trips(spark, base).select("id", *cols)
            .unionByName(tables.requests(spark, base).select("id", *cols)))


def trip_calendar_parts(spark: SparkSession, base: str) -> DataFrame:
    """Year, month, day, hour, minute, second, weekday, Monday-based week and date of each pickup."""
    t = _both_trips(spark, base, "pickup_datetime")
    return t.select("id", *[v.alias(k) for k, v in calendar_parts("pickup_datetime").items()])


TRIP_CALENDAR_PARTS_SQL = f"""WITH {_TRIPS}, {_REQUESTS},
b AS (SELECT id, pickup_datetime FROM t UNION ALL SELECT id, pickup_datetime FROM r)
SELECT id, year(pickup_datetime)::INTEGER AS year, month(pickup_datetime)::INTEGER AS month,
  day(pickup_datetime)::INTEGER AS day, hour(pickup_datetime)::INTEGER AS hour,
  minute(pickup_datetime)::INTEGER AS minute, second(pickup_datetime)::INTEGER AS second,
  isodow(pickup_datetime)::INTEGER AS weekday, CAST(strftime(pickup_datetime, '%W') AS INTEGER) AS week,
  CAST(pickup_datetime AS DATE) AS date FROM b"""


def trip_distances(spark: SparkSession, base: str) -> DataFrame:
    """Ellipsoidal, north-south (meridian) and east-west (equator) metres between pickup and drop-off."""
    t = _both_trips(spark, base, *COORDS)
    t = with_geodesic_distance(t, "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude",
                               "geodesic_m")
    return t.select(
        "id", "geodesic_m",
        meridian_distance("pickup_latitude", "dropoff_latitude").alias("north_south_m"),
        equator_distance("pickup_longitude", "dropoff_longitude").alias("east_west_m"))



def weather_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Calendar days from the first to the last pickup (completed or requested) that have no weather row.

    Trips on these days get zero weather in the model table; the completed
    and requested trip counts per day show how many rows that fill touches.
    """
    days = (tables.trips(spark, base).select(date_key("pickup_datetime").alias("date"),
                                             F.lit(1).alias("_trip"), F.lit(0).alias("_request"))
            .unionByName(tables.requests(spark, base).select(date_key("pickup_datetime").alias("date"),
                                                             F.lit(0).alias("_trip"), F.lit(1).alias("_request"))))
    per_day = days.groupBy("date").agg(F.sum("_trip").cast("bigint").alias("trips"),
                                       F.sum("_request").cast("bigint").alias("requests"))
    # one row per calendar day of the pickup range: bounded by the span of dates, not by the trips
    calendar = per_day.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("date"))
    weather = ingest.parse_weather(tables.weather_days(spark, base)).select("date")
    missing = calendar.join(weather, "date", "left_anti")
    return missing.join(per_day, "date", "left").select(
        "date", F.coalesce("trips", F.lit(0)).alias("trips"), F.coalesce("requests", F.lit(0)).alias("requests"))


WEATHER_GAPS_SQL = f"""WITH {_TRIPS}, {_REQUESTS}, {_WEATHER},
d AS (SELECT CAST(pickup_datetime AS DATE) AS date, 1 AS is_trip, 0 AS is_request FROM t
      UNION ALL SELECT CAST(pickup_datetime AS DATE), 0, 1 FROM r),
p AS (SELECT date, sum(is_trip) AS trips, sum(is_request) AS requests FROM d GROUP BY date),
cal AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date
        FROM (SELECT min(date)::TIMESTAMP AS lo, max(date)::TIMESTAMP AS hi FROM p))
SELECT cal.date, coalesce(p.trips, 0) AS trips, coalesce(p.requests, 0) AS requests
FROM cal LEFT JOIN p ON p.date = cal.date
WHERE cal.date NOT IN (SELECT date FROM w WHERE date IS NOT NULL)"""


def route_coverage_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per pickup day and table ('train' completed, 'test' requested): trips, trips with a route, and
    their share, to see whether trips without a route cluster in time."""
    ids = (tables.trips(spark, base).select("id", date_key("pickup_datetime").alias("date"),
                                            F.lit("train").alias("source"))
           .unionByName(tables.requests(spark, base).select("id", date_key("pickup_datetime").alias("date"),
                                                            F.lit("test").alias("source"))))
    routed = tables.read_table(spark, base, "trip_routes").select(F.col("id").alias("_route_id")).distinct()
    joined = ids.join(routed, ids["id"] == routed["_route_id"], "left")
    return (joined.groupBy("date", "source")
            .agg(F.count(F.lit(1)).alias("trips"), F.count("_route_id").alias("with_route"))
            .withColumn("route_share", F.col("with_route") / F.col("trips")))


ROUTE_COVERAGE_BY_DAY_SQL = f"""WITH {_TRIPS}, {_REQUESTS},
ids AS (SELECT id, CAST(pickup_datetime AS DATE) AS date, 'train' AS source FROM t
        UNION ALL SELECT id, CAST(pickup_datetime AS DATE), 'test' FROM r),
ro AS (SELECT DISTINCT id FROM trip_routes)
SELECT date, source, count(*) AS trips, count(ro.id) AS with_route, count(ro.id)::DOUBLE / count(*) AS route_share
FROM ids LEFT JOIN ro ON ro.id = ids.id GROUP BY date, source"""
