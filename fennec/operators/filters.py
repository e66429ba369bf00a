"""Row filters: city box tests and standard-deviation outlier rules.

Statistics are fitted with one aggregate whose single row returns to the
driver as plain numbers; the filter then compares against literals, so no
join (and no cross join) is needed to apply them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The city box: latitude and longitude bounds, both exclusive.
CITY_LAT = (40.5, 41.0)
CITY_LON = (-74.2, -73.7)

TRIP_POINTS = (("pickup_latitude", "pickup_longitude"), ("dropoff_latitude", "dropoff_longitude"))


def point_inside(lat: str, lon: str, lat_box=CITY_LAT, lon_box=CITY_LON) -> Column:
    """True when the point lies strictly inside the box; null or NaN is never inside.

    Plain comparisons, so a filter reaches the Parquet scan.  Spark orders NaN
    above every number, so ``x < upper`` already rejects NaN; null compares to
    null, which a filter treats as false.
    """
    la, lo = F.col(lat), F.col(lon)
    return (la > lat_box[0]) & (la < lat_box[1]) & (lo > lon_box[0]) & (lo < lon_box[1])


def inside_condition(points=TRIP_POINTS, lat_box=CITY_LAT, lon_box=CITY_LON) -> Column:
    cond = None
    for lat, lon in points:
        part = point_inside(lat, lon, lat_box, lon_box)
        cond = part if cond is None else cond & part
    return cond


def inside_bbox(df: DataFrame, points=TRIP_POINTS, lat_box=CITY_LAT, lon_box=CITY_LON) -> DataFrame:
    """Rows whose every point lies strictly inside the box."""
    return df.where(inside_condition(points, lat_box, lon_box))


def outside_bbox(df: DataFrame, points=TRIP_POINTS, lat_box=CITY_LAT, lon_box=CITY_LON) -> DataFrame:
    """Rows with any coordinate strictly outside the box.

    Not the complement of ``inside_bbox``: a point exactly on an edge is in
    neither, and a null or NaN coordinate makes nothing outside.
    """
    cond = None
    for lat, lon in points:
        for col, (low, high) in ((lat, lat_box), (lon, lon_box)):
            x = F.col(col)
            part = (x < low) | ((x > high) & ~F.isnan(x))
            cond = part if cond is None else cond | part
    return df.where(cond)


def mean_sd(df: DataFrame, cols) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column, in one pass."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def within_sigma(col: str, mean: float | None, sd: float | None, k: float = 2.0) -> Column:
    """``|x - mean| < k * sd`` strictly; false for null input or when the column has no values."""
    if mean is None or sd is None:
        return F.lit(False)
    return F.coalesce(F.abs(F.col(col) - F.lit(mean)) < F.lit(k * sd), F.lit(False))


def sigma_outliers(df: DataFrame, col: str, k: float = 2.0, z_col: str | None = "z") -> DataFrame:
    """Rows failing ``|x - mean| < k * sd`` (population sd), with their z-score.

    With sd 0 every row fails and the z-score is null.
    """
    mean, sd = mean_sd(df, [col])[col]
    out = df.where(~within_sigma(col, mean, sd, k))
    if z_col:
        z = (F.col(col) - F.lit(mean)) / F.lit(sd) if mean is not None and sd else F.lit(None)
        out = out.withColumn(z_col, z.cast("double"))
    return out


def sigma_trim(df: DataFrame, col: str, k: float = 2.0) -> DataFrame:
    """Rows passing ``|x - mean| < k * sd``: the complement of ``sigma_outliers``, one pass."""
    mean, sd = mean_sd(df, [col])[col]
    return df.where(within_sigma(col, mean, sd, k))


def spatial_outliers(df: DataFrame, cols, k: float = 2.0) -> DataFrame:
    """Rows failing the sigma test on any of ``cols``; a null value fails."""
    stats = mean_sd(df, cols)
    ok = F.lit(True)
    for c in cols:
        ok = ok & within_sigma(c, *stats[c], k=k)
    return df.where(~ok)
