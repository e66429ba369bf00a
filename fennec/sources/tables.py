"""Declared schemas and readers for the raw tables.

Every reader applies a declared schema instead of inferring one, so a file
with a drifting type fails loudly and the scan prunes to the columns a job
selects.  ``base`` is a folder holding ``<table>.parquet`` datasets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fennec.sources.clean_tables import files_version, written_once

TRIP_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("pickup_longitude", T.DoubleType()),
    T.StructField("pickup_latitude", T.DoubleType()),
    T.StructField("dropoff_longitude", T.DoubleType()),
    T.StructField("dropoff_latitude", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("trip_duration", T.LongType()),
])

REQUEST_SCHEMA = T.StructType([f for f in TRIP_SCHEMA.fields
                               if f.name not in ("dropoff_datetime", "trip_duration")])

ROUTE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("starting_street", T.StringType()),
    T.StructField("end_street", T.StringType()),
    T.StructField("total_distance", T.DoubleType()),
    T.StructField("total_travel_time", T.DoubleType()),
    T.StructField("number_of_steps", T.IntegerType()),
    T.StructField("street_for_each_step", T.StringType()),
    T.StructField("distance_per_step", T.StringType()),
    T.StructField("travel_time_per_step", T.StringType()),
    T.StructField("step_maneuvers", T.StringType()),
    T.StructField("step_direction", T.StringType()),
    T.StructField("step_location_list", T.StringType()),
])

EVENT_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("event", T.StringType()),
])

WEATHER_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("average_temperature", T.StringType()),
    T.StructField("precipitation", T.StringType()),
    T.StructField("snow_fall", T.StringType()),
    T.StructField("snow_depth", T.StringType()),
])

_SHELTER_COMMON = [
    T.StructField("name", T.StringType()),
    T.StructField("date_time", T.StringType()),
]
_SHELTER_DESCRIPTION = [
    T.StructField("animal_type", T.StringType()),
    T.StructField("sex_upon_outcome", T.StringType()),
    T.StructField("age_upon_outcome", T.StringType()),
    T.StructField("breed", T.StringType()),
    T.StructField("color", T.StringType()),
]

SHELTER_OUTCOME_SCHEMA = T.StructType(
    [T.StructField("animal_id", T.StringType())] + _SHELTER_COMMON
    + [T.StructField("outcome_type", T.StringType()), T.StructField("outcome_subtype", T.StringType())]
    + _SHELTER_DESCRIPTION)

SHELTER_INTAKE_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())] + _SHELTER_COMMON + _SHELTER_DESCRIPTION)

SCHEMAS = {
    "taxi_trips": TRIP_SCHEMA,
    "taxi_requests": REQUEST_SCHEMA,
    "trip_routes": ROUTE_SCHEMA,
    "event_days": EVENT_SCHEMA,
    "weather_days": WEATHER_SCHEMA,
    "shelter_outcomes": SHELTER_OUTCOME_SCHEMA,
    "shelter_intake": SHELTER_INTAKE_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def input_version(spark: SparkSession, base: str, *names: str) -> tuple:
    """Count and checksum of the names, sizes and times of the tables' files: another value once data has changed."""
    return files_version(spark, *[table_path(base, name) for name in names])


def one_per_key(df: DataFrame, key: str = "id") -> DataFrame:
    """Collapse repeated deliveries: one row per key.

    Repeated rows of a key are exact copies, so keeping any one is exact.  The
    aggregate combines map-side, so even a key holding a large share of the
    rows ships at most one row per input partition into the shuffle.
    """
    return df.dropDuplicates([key])


TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields if f.name != "dropoff_datetime"]


def clean_trips(raw: DataFrame) -> DataFrame:
    """One row per trip id, without the drop-off time, which reveals the target; values and types unchanged."""
    return one_per_key(raw).select(*TRIP_COLUMNS)


def trips(spark: SparkSession, base: str, where=None) -> DataFrame:
    """Completed trips, one row per id, from the clean table; ``where`` filters them in the scan."""
    clean = written_once(clean_trips(read_table(spark, base, "taxi_trips")), "trips", table_path(base, "taxi_trips"))
    return clean if where is None else clean.where(where)


def requests(spark: SparkSession, base: str) -> DataFrame:
    """Trips to predict, one row per id, from the clean table."""
    return written_once(one_per_key(read_table(spark, base, "taxi_requests")), "requests", table_path(base, "taxi_requests"))


def routes(spark: SparkSession, base: str) -> DataFrame:
    """Route rows, one row per id (bar-delimited step texts), from the clean table."""
    return written_once(one_per_key(read_table(spark, base, "trip_routes")), "routes", table_path(base, "trip_routes"))


def event_days(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "event_days")


def weather_days(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "weather_days")


def shelter_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shelter_outcomes")


def shelter_intake(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shelter_intake")


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts: folders as they are, a single file as a one-file glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
