"""Ingest jobs: raw tables to clean, typed tables.

* trips: one row per id, drop-off time removed (it reveals the target),
  written once and re-read so later stages start from the written table
* routes: route parts appended, one row per id, step texts parsed to arrays
* weather: day-month-year text to dates, measures to doubles (``T`` is 0)
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.functions.arrays import split_locations, split_number_steps, split_text_steps
from fennec.functions.datetime import parse_day_first
from fennec.functions.text import decimal_number
from fennec.sources.tables import clean_trips, one_per_key, read_table, TRIP_SCHEMA, ROUTE_SCHEMA

WEATHER_MEASURES = ("average_temperature", "precipitation", "snow_fall", "snow_depth")
TRACE = "T"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the re-read table, the checkpoint later stages read."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ingest_trips(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read raw trips at ``source`` (a Parquet dataset), clean them and write them to ``target``."""
    raw = spark.read.schema(TRIP_SCHEMA).parquet(source)
    return write_table(clean_trips(raw), target)


def union_parts(*parts: DataFrame) -> DataFrame:
    """Append tables with the same columns, repeated rows kept."""
    return reduce(lambda a, b: a.unionByName(b), parts)


ARRAY_TEXT = ("street_for_each_step", "step_maneuvers", "step_direction")
ARRAY_NUMBERS = ("distance_per_step", "travel_time_per_step")


def parse_routes(routes: DataFrame) -> DataFrame:
    """Step texts to arrays: text lists, number lists, and one flat coordinate list."""
    arrays = {c: split_text_steps(c) for c in ARRAY_TEXT}
    arrays.update({c: split_number_steps(c) for c in ARRAY_NUMBERS})
    arrays["step_location_list"] = split_locations("step_location_list")
    return routes.select(
        "id", "starting_street", "end_street", "total_distance", "total_travel_time", "number_of_steps",
        *[arrays[c].alias(c) for c in ("street_for_each_step", "distance_per_step", "travel_time_per_step",
                                       "step_maneuvers", "step_direction", "step_location_list")])


def ingest_routes(spark: SparkSession, sources, target: str | None = None) -> DataFrame:
    """Append the route files at ``sources``, keep one row per id and parse the step lists."""
    parts = [spark.read.schema(ROUTE_SCHEMA).parquet(p) for p in sources]
    parsed = parse_routes(one_per_key(union_parts(*parts)))
    return write_table(parsed, target) if target else parsed


def parse_measure(col: str) -> F.Column:
    """Weather text to double: ``T`` (a trace) is 0; anything else not a number fails the job."""
    raw = F.col(col)
    number = decimal_number(raw)
    bad = raw.isNotNull() & (raw != F.lit(TRACE)) & number.isNull()
    return (F.when(bad, F.raise_error(F.concat(F.lit(f"unparseable {col}: "), raw)))
            .when(raw == F.lit(TRACE), F.lit(0.0)).otherwise(number).cast("double"))


def parse_weather(weather: DataFrame) -> DataFrame:
    """Typed daily weather keyed by calendar date; missing days are not invented."""
    return weather.select(parse_day_first("date").alias("date"), *[parse_measure(m).alias(m) for m in WEATHER_MEASURES])


def weather_ingest(spark: SparkSession, base: str) -> DataFrame:
    return parse_weather(read_table(spark, base, "weather_days"))
