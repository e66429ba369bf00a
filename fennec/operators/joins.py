"""Joins to daily dimensions, route tables and learned lookups.

A lookup side is broadcast only after its row count is checked against a
bound; beyond it the join shuffles on the key and adaptive execution splits
any skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fennec.session import broadcast_limit_rows


def _adaptive(df: DataFrame) -> bool:
    return df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"


def sized_broadcast(lookup: DataFrame, max_rows: int | None = None) -> DataFrame:
    """The lookup side of a join, broadcast only when it is known to be small.

    With adaptive execution the lookup's shuffle stage is materialised first
    and Spark broadcasts it only if its measured size is under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise the join
    stays a sort-merge join whose skewed partitions are split.  Without
    adaptive execution the rows are counted and the hint is given under
    ``max_rows`` (``fennec.broadcast.maxRows``).
    """
    if max_rows is None and _adaptive(lookup):
        return lookup
    limit = broadcast_limit_rows(lookup.sparkSession) if max_rows is None else max_rows
    n = lookup.limit(limit + 1).count()
    return F.broadcast(lookup) if n <= limit else lookup


def lookup_join(df: DataFrame, lookup: DataFrame, on, how: str = "left", max_rows: int | None = None) -> DataFrame:
    """Join a large table to a keyed lookup, broadcasting the lookup when it is small enough."""
    return df.join(sized_broadcast(lookup, max_rows), on, how)


def join_calendar(df: DataFrame, events: DataFrame, date_col: str = "date") -> DataFrame:
    """Left join of rows to the event calendar by day; ``event`` is null on other days."""
    cal = events.select(F.col("date").alias(date_col), "event")
    return lookup_join(df, cal, date_col, "left")


def join_weather(df: DataFrame, weather: DataFrame, date_col: str = "date", fill: float = 0.0) -> DataFrame:
    """Left join of rows to parsed daily weather; measures of a missing day become ``fill``."""
    measures = [c for c in weather.columns if c != "date"]
    w = weather.withColumnRenamed("date", date_col)
    return lookup_join(df, w, date_col, "left").fillna(fill, subset=measures)


def distinct_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """The distinct keys of a table; copies collapse map-side before the shuffle."""
    return df.select(key).distinct()


def unmatched_rows(left: DataFrame, right: DataFrame, on: str = "id") -> DataFrame:
    """Rows of ``left`` whose key occurs in no row of ``right``."""
    return left.join(distinct_keys(right, on), on, "left_anti")


def matched_rows(left: DataFrame, right: DataFrame, on: str = "id") -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right``."""
    return left.join(distinct_keys(right, on), on, "left_semi")
