"""Route jobs: parsed routes, per-route counts, street vocabularies and hotspots."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.functions.arrays import route_counts, split_locations, split_number_steps, split_text_steps, \
    turn_directions
from fennec.functions.geo import round_half_even
from fennec.functions.datetime import calendar_part
from fennec.operators import filters, joins
from fennec.operators.encoding import frequency_encode
from fennec.operators.ordering import contiguous_folds
from fennec.operators.peaks import find_peaks
from fennec.session import materialize, scratch_path
from fennec.sources import ingest, tables

BUSY_MIN_ROUTES = 5001
STEP_WIDTH = 46

_ROUTES = "rt AS (SELECT DISTINCT * FROM trip_routes)"
_TRIPS = "t AS (SELECT DISTINCT * FROM taxi_trips)"


def route_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Route files appended, one row per id, step texts parsed to arrays, written and re-read."""
    return ingest.ingest_routes(spark, [tables.table_path(base, "trip_routes")], scratch_path(spark, "routes"))


ROUTE_INGEST_SQL = """SELECT id, starting_street, end_street, total_distance, total_travel_time, number_of_steps,
  string_split(street_for_each_step, '|') AS street_for_each_step,
  list_transform(string_split(distance_per_step, '|'), lambda x: TRY_CAST(x AS DOUBLE)) AS distance_per_step,
  list_transform(string_split(travel_time_per_step, '|'), lambda x: TRY_CAST(x AS DOUBLE)) AS travel_time_per_step,
  string_split(step_maneuvers, '|') AS step_maneuvers, string_split(step_direction, '|') AS step_direction,
  list_transform(string_split_regex(step_location_list, '[,|]'), lambda x: TRY_CAST(x AS DOUBLE))
    AS step_location_list
FROM (SELECT DISTINCT * FROM trip_routes)"""


def busy_street_table(routes: DataFrame, min_routes: int = BUSY_MIN_ROUTES) -> DataFrame:
    """Streets starting or ending at least ``min_routes`` routes (each end tested on its own)."""
    ends = routes.select(F.inline(F.array(
        F.struct(F.col("starting_street").alias("street"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col("end_street").alias("street"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))))
    both = ends.where(F.col("street").isNotNull()).groupBy("street").agg(
        F.sum("starts").alias("start_routes"), F.sum("ends").alias("end_routes"))
    return both.where((F.col("start_routes") >= min_routes) | (F.col("end_routes") >= min_routes))


def busy_streets(spark: SparkSession, base: str) -> DataFrame:
    """Streets that start or end more than 5000 routes, with both counts."""
    return busy_street_table(tables.routes(spark, base))


BUSY_STREETS_SQL = f"""WITH {_ROUTES},
s AS (SELECT starting_street AS street, count(*) AS n FROM rt WHERE starting_street IS NOT NULL GROUP BY 1),
e AS (SELECT end_street AS street, count(*) AS n FROM rt WHERE end_street IS NOT NULL GROUP BY 1),
b AS (SELECT coalesce(s.street, e.street) AS street, coalesce(s.n, 0) AS start_routes, coalesce(e.n, 0) AS end_routes
      FROM s FULL OUTER JOIN e ON s.street = e.street)
SELECT * FROM b WHERE start_routes > 5000 OR end_routes > 5000"""


def with_busy_count(parsed: DataFrame, busy: DataFrame, out_col: str = "busy_street_count") -> DataFrame:
    """Add how many steps of each route lie on a busy street (repeats counted).

    Steps are matched to the vocabulary by a join on the street name, so the
    vocabulary may grow with the routes.
    """
    steps = parsed.select("id", F.explode("street_for_each_step").alias("street"))
    counts = steps.join(busy.select("street"), "street", "left_semi").groupBy("id") \
        .agg(F.count(F.lit(1)).cast("int").alias(out_col))
    return parsed.join(counts, "id", "left").withColumn(out_col, F.coalesce(F.col(out_col), F.lit(0)))


ROUTE_COUNT_COLUMNS = ("busy_street_count", "turn_right", "turn_left", "turn_uturn", "direct_right", "direct_left",
                       "direct_straight", "direct_uturn", "end_of_road", "continue_count", "ramp", "fork", "turn",
                       "merge", "roundabout")


def route_count_table(parsed: DataFrame, busy: DataFrame) -> DataFrame:
    """The fifteen per-route counts, from parsed routes and a busy-street vocabulary."""
    counted = with_busy_count(parsed, busy)
    counts = route_counts("step_maneuvers", "step_direction")
    return counted.select("id", *[(F.col(c) if c == "busy_street_count" else counts[c]).alias(c)
                                  for c in ROUTE_COUNT_COLUMNS])


def route_features(spark: SparkSession, base: str) -> DataFrame:
    """Per route: busy-street steps and the turn, direction and maneuver counts."""
    raw = tables.routes(spark, base)
    return route_count_table(ingest.parse_routes(raw), busy_street_table(raw))


def _count_sql(arr: str, values) -> str:
    vals = ", ".join(f"'{v}'" for v in values)
    return f"CAST(coalesce(len(list_filter({arr}, lambda x: x IN ({vals}))), 0) AS INTEGER)"


_RIGHT = ("right", "slight right", "sharp right")
_LEFT = ("left", "slight left", "sharp left")
ROUTE_FEATURES_SQL = f"""WITH {_ROUTES},
s AS (SELECT starting_street AS street FROM rt WHERE starting_street IS NOT NULL GROUP BY 1 HAVING count(*) > 5000
      UNION SELECT end_street FROM rt WHERE end_street IS NOT NULL GROUP BY 1 HAVING count(*) > 5000),
p AS (SELECT id, string_split(street_for_each_step, '|') AS streets, string_split(step_maneuvers, '|') AS mans,
             string_split(step_direction, '|') AS dirs FROM rt),
bl AS (SELECT coalesce(list(street), []) AS busy FROM s),
q AS (SELECT p.*, bl.busy, list_filter(dirs, lambda d, i: mans[i] = 'turn') AS turns FROM p, bl)
SELECT id,
  CAST(coalesce(len(list_filter(streets, lambda x: list_contains(busy, x))), 0) AS INTEGER) AS busy_street_count,
  {_count_sql('turns', _RIGHT)} AS turn_right, {_count_sql('turns', _LEFT)} AS turn_left,
  {_count_sql('turns', ('uturn',))} AS turn_uturn,
  {_count_sql('dirs', _RIGHT)} AS direct_right, {_count_sql('dirs', _LEFT)} AS direct_left,
  {_count_sql('dirs', ('straight',))} AS direct_straight, {_count_sql('dirs', ('uturn',))} AS direct_uturn,
  {_count_sql('mans', ('end of road',))} AS end_of_road, {_count_sql('mans', ('continue',))} AS continue_count,
  {_count_sql('mans', ('on ramp', 'off ramp'))} AS ramp, {_count_sql('mans', ('fork',))} AS fork,
  {_count_sql('mans', ('turn',))} AS turn, {_count_sql('mans', ('merge',))} AS merge,
  {_count_sql('mans', ('roundabout', 'roundabout turn', 'rotary'))} AS roundabout
FROM q"""


def route_token_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Steps per distinct maneuver, direction and turn direction."""
    r = tables.routes(spark, base).select(split_text_steps("step_maneuvers").alias("m"),
                                          split_text_steps("step_direction").alias("d"))
    tokens = F.array(
        F.struct(F.lit("maneuver").alias("kind"), F.col("m").alias("tokens")),
        F.struct(F.lit("direction").alias("kind"), F.col("d").alias("tokens")),
        F.struct(F.lit("turn").alias("kind"), turn_directions("m", "d").alias("tokens")))
    long = r.select(F.inline(tokens)).select("kind", F.explode("tokens").alias("token"))
    return long.groupBy("kind", "token").agg(F.count(F.lit(1)).alias("steps"))


ROUTE_TOKEN_INVENTORY_SQL = f"""WITH {_ROUTES},
p AS (SELECT string_split(step_maneuvers, '|') AS m, string_split(step_direction, '|') AS d FROM rt),
l AS (SELECT 'maneuver' AS kind, unnest(m) AS token FROM p
      UNION ALL SELECT 'direction', unnest(d) FROM p
      UNION ALL SELECT 'turn', unnest(list_filter(d, lambda x, i: m[i] = 'turn')) FROM p)
SELECT kind, token, count(*) AS steps FROM l GROUP BY ALL"""


def street_frequency_codes(spark: SparkSession, base: str) -> DataFrame:
    """Each route's start and end street replaced by the number of routes using it there."""
    r = tables.routes(spark, base).select("id", "starting_street", "end_street")
    coded = frequency_encode(r, r, "starting_street", "start_freq")
    coded = frequency_encode(coded, r, "end_street", "end_freq")
    return coded.select("id", F.col("start_freq").cast("bigint"), F.col("end_freq").cast("bigint"))


STREET_FREQUENCY_CODES_SQL = f"""WITH {_ROUTES},
s AS (SELECT starting_street, count(*) AS n FROM rt GROUP BY 1),
e AS (SELECT end_street, count(*) AS n FROM rt GROUP BY 1)
SELECT rt.id, CASE WHEN rt.starting_street IS NULL THEN 0 ELSE s.n END AS start_freq,
  CASE WHEN rt.end_street IS NULL THEN 0 ELSE e.n END AS end_freq
FROM rt LEFT JOIN s ON s.starting_street = rt.starting_street LEFT JOIN e ON e.end_street = rt.end_street"""


def steps_long(parsed: DataFrame, width: int = STEP_WIDTH) -> DataFrame:
    """One row per route step below ``width``: distance, time and the two coordinates (0 when missing)."""
    s = F.col("step")
    exploded = parsed.select("id", "travel_time_per_step", "step_location_list",
                             F.posexplode(F.slice("distance_per_step", 1, width)).alias("step", "distance"))
    return exploded.select(
        "id", s.cast("int").alias("step"), F.coalesce("distance", F.lit(0.0)).alias("distance"),
        F.coalesce(F.get("travel_time_per_step", s), F.lit(0.0)).alias("travel_time"),
        F.coalesce(F.get("step_location_list", 2 * s), F.lit(0.0)).alias("coord_a"),
        F.coalesce(F.get("step_location_list", 2 * s + 1), F.lit(0.0)).alias("coord_b"))


def route_steps_long(spark: SparkSession, base: str) -> DataFrame:
    """Distance, travel time and two coordinates of each of the first 46 steps of every route."""
    r = tables.routes(spark, base).select(
        "id", split_number_steps("distance_per_step").alias("distance_per_step"),
        split_number_steps("travel_time_per_step").alias("travel_time_per_step"),
        split_locations("step_location_list").alias("step_location_list"))
    return steps_long(r)


ROUTE_STEPS_LONG_SQL = f"""WITH {_ROUTES},
p AS (SELECT id, list_transform(string_split(distance_per_step, '|'), lambda x: TRY_CAST(x AS DOUBLE)) AS d,
             list_transform(string_split(travel_time_per_step, '|'), lambda x: TRY_CAST(x AS DOUBLE)) AS tt,
             list_transform(string_split_regex(step_location_list, '[,|]'), lambda x: TRY_CAST(x AS DOUBLE)) AS loc
      FROM rt WHERE distance_per_step IS NOT NULL),
s AS (SELECT id, d, tt, loc, unnest(range(least(len(d), 46))) AS step FROM p)
SELECT id, step::INTEGER AS step, coalesce(d[step + 1], 0.0) AS distance, coalesce(tt[step + 1], 0.0) AS travel_time,
  coalesce(loc[2 * step + 1], 0.0) AS coord_a, coalesce(loc[2 * step + 2], 0.0) AS coord_b FROM s"""

# Hotspot series settings: minimum trips per rounded coordinate, peak height and spacing per axis.
HOTSPOT_MIN_TRIPS = 16
FOLDS = 5
HOTSPOT_HEIGHT = {"lat": 1120.0, "lon": 1500.0}
HOTSPOT_DISTANCE = {"lat": 10, "lon": 20}
AXES = {"lat": "pickup_latitude", "lon": "pickup_longitude"}


def hotspot_trips(trips: DataFrame, routes: DataFrame, keep=("total_distance", "total_travel_time")) -> DataFrame:
    """Trips that have a route, joined to its ``keep`` columns, duration outliers removed."""
    r = routes.select("id", *keep)
    with_route = trips.join(r, "id", "inner")
    return filters.sigma_trim(with_route, "trip_duration", k=2.0)


def coordinate_profile(kept: DataFrame, min_trips: int = HOTSPOT_MIN_TRIPS) -> DataFrame:
    """Trips and mean duration, speed and delay per axis and 0.001-degree pickup coordinate."""
    prepared = kept.select(
        "trip_duration",
        F.try_divide(F.col("total_distance"), F.col("trip_duration")).alias("speed"),
        (F.col("trip_duration") - F.col("total_travel_time")).alias("delay"),
        *[round_half_even(src, 3).alias(ax) for ax, src in AXES.items()])
    structs = [F.struct(F.lit(ax).alias("axis"), F.col(ax).alias("coordinate"), "trip_duration", "speed", "delay")
               for ax in AXES]
    long = prepared.select(F.inline(F.array(*structs)))
    return long.groupBy("axis", "coordinate").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_duration").alias("mean_duration"),
        F.avg("speed").alias("mean_speed"), F.avg("delay").alias("mean_delay")).where(F.col("trips") >= min_trips)


def coordinate_duration_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean duration, speed and delay per rounded pickup coordinate with more than 15 trips."""
    kept = hotspot_trips(tables.trips(spark, base), tables.routes(spark, base))
    return coordinate_profile(kept).select("axis", "coordinate", "trips", "mean_duration", "mean_speed",
                                           "mean_delay")


_HOT = f"""{_TRIPS}, {_ROUTES},
j AS (SELECT t.*, rt.total_distance, rt.total_travel_time FROM t JOIN rt ON rt.id = t.id),
s AS (SELECT avg(trip_duration) AS m, stddev_pop(trip_duration) AS sd FROM j),
k AS (SELECT j.* FROM j, s WHERE abs(trip_duration - m) < 2 * sd),
l AS (SELECT 'lat' AS axis, round_even(pickup_latitude, 3) AS coordinate, trip_duration,
             CASE WHEN trip_duration = 0 THEN NULL ELSE total_distance / trip_duration END AS speed,
             trip_duration - total_travel_time AS delay FROM k
      UNION ALL
      SELECT 'lon', round_even(pickup_longitude, 3), trip_duration,
             CASE WHEN trip_duration = 0 THEN NULL ELSE total_distance / trip_duration END,
             trip_duration - total_travel_time FROM k),
g AS (SELECT axis, coordinate, count(*) AS trips, avg(trip_duration) AS mean_duration, avg(speed) AS mean_speed,
             avg(delay) AS mean_delay FROM l GROUP BY ALL HAVING count(*) > 15)"""

COORDINATE_DURATION_PROFILE_SQL = f"WITH {_HOT} SELECT * FROM g"


def hotspot_peaks(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Peaks of mean duration over rounded pickup latitude and longitude."""
    series = coordinate_profile(hotspot_trips(trips, routes)).select("axis", "coordinate", "mean_duration", "trips")
    peaks = find_peaks(series, "axis", "coordinate", "mean_duration", HOTSPOT_HEIGHT, HOTSPOT_DISTANCE)
    return peaks.select("axis", "coordinate", "mean_duration", "trips")


def duration_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """Pickup latitudes and longitudes where trips take markedly longer."""
    return hotspot_peaks(tables.trips(spark, base), tables.routes(spark, base))


def fold_hotspot_peaks(trips: DataFrame, folds: int) -> DataFrame:
    """For each fold, the duration hotspots of the other folds' trips: fold, axis, coordinate, mean_duration and trips.

    ``trips`` are trips with a route and their ``fold``, 0 to ``folds`` - 1.
    Totals of all folds less a fold's own give its outlier limits; one further
    pass then sums up every coordinate for all folds side by side.
    """
    duration = F.col("trip_duration").cast("decimal(38,0)")
    own = {r.fold: (r.n, int(r.s), int(r.q)) for r in trips.groupBy("fold").agg(
        F.count("*").alias("n"), F.sum(duration).alias("s"),
        F.sum((F.col("trip_duration") * F.col("trip_duration")).cast("decimal(38,0)")).alias("q")).collect()}
    kept = {}
    for fold in range(folds):
        n, total, squares = (sum(x[i] for f, x in own.items() if f != fold) for i in range(3))
        limits = (total / n, math.sqrt(max(0, n * squares - total * total)) / n) if n else (None, None)
        kept[fold] = (F.col("fold") != fold) & filters.within_sigma("trip_duration", *limits)
    places = trips.select("fold", "trip_duration", F.inline(F.array(*[
        F.struct(F.lit(axis).alias("axis"), round_half_even(column, 3).alias("coordinate")) for axis, column in AXES.items()])))
    sums = places.groupBy("axis", "coordinate").agg(*[F.struct(
        F.lit(fold).alias("fold"), F.count_if(good).alias("trips"), F.avg(F.when(good, F.col("trip_duration"))).alias("mean_duration"))
        .alias(f"fold_{fold}") for fold, good in kept.items()])
    series = (sums.select("axis", "coordinate", F.inline(F.array(*[f"fold_{fold}" for fold in kept])))
              .where(F.col("trips") >= HOTSPOT_MIN_TRIPS).withColumn("series", F.concat("axis", F.col("fold").cast("string"))))
    height, distance = ({f"{axis}{fold}": limit[axis] for axis in AXES for fold in kept} for limit in (HOTSPOT_HEIGHT, HOTSPOT_DISTANCE))
    return (find_peaks(series, "series", "coordinate", "mean_duration", height, distance)
            .select("fold", "axis", "coordinate", "mean_duration", "trips"))


def fold_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """Duration hotspots for each of five folds of trips by id, found without that fold's trips."""
    trips = tables.trips(spark, base).select("id", "trip_duration", *AXES.values())
    with_route = joins.matched_rows(contiguous_folds(trips, ["id"], FOLDS), tables.read_table(spark, base, "trip_routes"))
    return fold_hotspot_peaks(materialize(with_route), FOLDS)


def collect_peaks(peaks: DataFrame) -> list[tuple[str, float]]:
    """The fitted peaks as (axis, coordinate) pairs; the 0.001-degree grid and the peaks' spacing bound their number."""
    return sorted((r["axis"], r["coordinate"]) for r in peaks.select("axis", "coordinate").collect())


def peak_distance_rows(df: DataFrame, peaks: list[tuple[str, float]]) -> DataFrame:
    """One row per trip, peak and end: absolute degrees between the trip end and the peak."""
    if not peaks:
        return df.select(F.col("id"), F.lit(None).cast("string").alias("axis"), F.lit(None).cast("double")
                         .alias("peak"), F.lit(None).cast("string").alias("end"),
                         F.lit(None).cast("double").alias("distance")).limit(0)
    structs = []
    for axis, peak in peaks:
        for end in ("pickup", "dropoff"):
            src = f"{end}_latitude" if axis == "lat" else f"{end}_longitude"
            structs.append(F.struct(F.lit(axis).alias("axis"), F.lit(peak).alias("peak"), F.lit(end).alias("end"),
                                    F.abs(F.col(src) - F.lit(peak)).alias("distance")))
    return df.select("id", F.inline(F.array(*structs)))


def peak_distances(spark: SparkSession, base: str) -> DataFrame:
    """Per completed and requested trip: distance in degrees from each hotspot, for both ends."""
    peaks = collect_peaks(duration_hotspots(spark, base))
    cols = ["id", "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]
    both = tables.trips(spark, base).select(*cols).unionByName(tables.requests(spark, base).select(*cols))
    return peak_distance_rows(both, peaks)


def grid_cell(col: str, digits: int = 3) -> F.Column:
    """Index of the ``10**-digits``-degree grid cell of a coordinate (ties to even); NaN gives null."""
    return F.rint(F.col(col) * F.lit(float(10 ** digits))).try_cast("long")


def hotspot_trip_share(spark: SparkSession, base: str) -> DataFrame:
    """Per pickup hour and axis: completed trips, those picked up within one 0.001-degree grid step of
    a duration hotspot on that axis, their share, and mean duration there and elsewhere.

    It tells whether the hotspots are places where trips always run long or
    mostly rush-hour effects.  The hotspot cells, each peak's cell and its two
    neighbours, stay a table joined on the cell index.
    """
    trips = tables.trips(spark, base)
    peaks = hotspot_peaks(trips, tables.routes(spark, base))
    cells = (peaks.select("axis", grid_cell("coordinate").alias("_k"))
             .select("axis", F.explode(F.array(F.col("_k") - 1, F.col("_k"), F.col("_k") + 1)).alias("cell"))
             .distinct().withColumn("_hot", F.lit(True)))
    long = trips.select(calendar_part("pickup_datetime", "hour").alias("hour"), "trip_duration", F.inline(F.array(
        *[F.struct(F.lit(ax).alias("axis"), grid_cell(src).alias("cell")) for ax, src in AXES.items()])))
    joined = joins.lookup_join(long, cells, ["axis", "cell"], "left")
    hot = F.coalesce(F.col("_hot"), F.lit(False))
    duration = F.col("trip_duration").cast("double")
    return (joined.groupBy("hour", "axis")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(hot).alias("hotspot_trips"),
                 F.avg(F.when(hot, duration)).alias("hotspot_mean_duration"),
                 F.avg(F.when(~hot, duration)).alias("other_mean_duration"))
            .withColumn("hotspot_share", F.col("hotspot_trips") / F.col("trips"))
            .select("hour", "axis", "trips", "hotspot_trips", "hotspot_share", "hotspot_mean_duration",
                    "other_mean_duration"))
