"""Trip preparation jobs: timestamp codes, calendar-free folds, splits and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.operators import encoding, ordering, splits
from fennec.sources import tables

_TRIPS = "t AS (SELECT DISTINCT * FROM taxi_trips)"
_REQUESTS = "r AS (SELECT DISTINCT * FROM taxi_requests)"


def pickup_time_codes(spark: SparkSession, base: str) -> DataFrame:
    """Each trip's pickup time coded by its rank among all distinct pickup times of both tables."""
    both = (tables.trips(spark, base).select("id", "pickup_datetime")
            .unionByName(tables.requests(spark, base).select("id", "pickup_datetime")))
    coded = ordering.dense_rank_encode(both, "pickup_datetime", "pickup_code")
    return coded.select("id", F.col("pickup_code").cast("bigint"))


PICKUP_TIME_CODES_SQL = f"""WITH {_TRIPS}, {_REQUESTS},
b AS (SELECT id, pickup_datetime FROM t UNION ALL SELECT id, pickup_datetime FROM r)
SELECT id, CAST(dense_rank() OVER (ORDER BY pickup_datetime) - 1 AS BIGINT) AS pickup_code FROM b"""


def trip_folds(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Five contiguous folds of trips ordered by duration (ties by id), first folds one row larger."""
    t = tables.trips(spark, base).select("id", "trip_duration")
    return ordering.contiguous_folds(t, ["trip_duration", "id"], k).select("id", "fold")


TRIP_FOLDS_SQL = f"""WITH {_TRIPS},
p AS (SELECT id, row_number() OVER (ORDER BY trip_duration, id) - 1 AS pos, count(*) OVER () AS n FROM t),
q AS (SELECT id, pos, n // 5 AS b, n % 5 AS x FROM p)
SELECT id, CAST(CASE WHEN pos < x * (b + 1) THEN pos // (b + 1) ELSE x + (pos - x * (b + 1)) // b END AS INTEGER)
  AS fold FROM q"""


def trip_holdout_split(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """Seeded 80/20 train/valid split of completed trips."""
    return splits.holdout_split(tables.trips(spark, base).select("id"), "id", 0.2, seed)


SCALED_CANDIDATES = ("vendor_id", "passenger_count", "pickup_latitude", "pickup_longitude", "dropoff_latitude",
                     "dropoff_longitude")


def scaled_trip_measures(spark: SparkSession, base: str) -> DataFrame:
    """Non-binary trip measures standardised with training mean and population sd, train and test."""
    train = tables.trips(spark, base)
    test = tables.requests(spark, base)
    stats = encoding.fit_standardizer_by_max(train, SCALED_CANDIDATES)
    cols = [c for c in SCALED_CANDIDATES if c in stats]
    both = (train.select(F.lit("train").alias("source"), "id", *cols)
            .unionByName(test.select(F.lit("test").alias("source"), "id", *cols)))
    if not cols:
        return both.select("source", "id", F.lit(None).cast("string").alias("column"),
                           F.lit(None).cast("double").alias("value")).limit(0)
    structs = [F.struct(F.lit(c).alias("column"), encoding.standardized(c, *stats[c]).alias("value")) for c in cols]
    return both.select("source", "id", F.inline(F.array(*structs)))


def _scaled_sql() -> str:
    parts = []
    for c in SCALED_CANDIDATES:
        parts.append(f"""SELECT source, id, '{c}' AS "column",
  CASE WHEN {c} IS NULL THEN NULL WHEN (SELECT stddev_pop({c}) FROM t) = 0 THEN 0.0
       ELSE ({c} - (SELECT avg({c}) FROM t)) / (SELECT stddev_pop({c}) FROM t) END AS value
FROM b WHERE (SELECT max({c}) FROM t) <> 1""")
    return (f"WITH {_TRIPS}, {_REQUESTS},\nb AS (SELECT 'train' AS source, * EXCLUDE (dropoff_datetime, trip_duration)"
            " FROM t UNION ALL SELECT 'test', * FROM r)\n" + "\nUNION ALL\n".join(parts))


SCALED_TRIP_MEASURES_SQL = _scaled_sql()
