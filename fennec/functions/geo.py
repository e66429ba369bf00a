"""Geodesic distances and coordinate rounding as native Column expressions.

The ellipsoidal distance is Vincenty's inverse solution on WGS-84 (Survey
Review, 1975), iterated a fixed number of times inside one ``aggregate`` so
the expression stays small and runs in the JVM.  Vincenty does not converge
for nearly antipodal points; there the last iterate is returned, which is
off by at most the spheroid's flattening effect.  Equal points give 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS-84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wrap_degrees(delta: Column) -> Column:
    """A longitude difference wrapped into [-180, 180)."""
    return F.pmod(delta + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def geodesic_distance(lat1, lon1, lat2, lon2, iterations: int = 20) -> Column:
    """Shortest distance in metres on the WGS-84 ellipsoid; null if any input is null."""
    a, f, b = WGS84_A, WGS84_F, WGS84_B
    phi1, phi2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    big_l = F.radians(wrap_degrees(_c(lon2) - _c(lon1)))
    u1 = F.atan(F.lit(1 - f) * F.tan(phi1))
    u2 = F.atan(F.lit(1 - f) * F.tan(phi2))
    su1, cu1, su2, cu2 = F.sin(u1), F.cos(u1), F.sin(u2), F.cos(u2)

    def state(lam: Column) -> Column:
        sin_lam, cos_lam = F.sin(lam), F.cos(lam)
        sin_sigma = F.sqrt((cu2 * sin_lam) ** 2 + (cu1 * su2 - su1 * cu2 * cos_lam) ** 2)
        cos_sigma = su1 * su2 + cu1 * cu2 * cos_lam
        sigma = F.atan2(sin_sigma, cos_sigma)
        sin_alpha = F.when(sin_sigma == 0, F.lit(0.0)).otherwise(cu1 * cu2 * sin_lam / sin_sigma)
        cos2_alpha = F.lit(1.0) - sin_alpha * sin_alpha
        cos_2sm = F.when(cos2_alpha == 0, F.lit(0.0)).otherwise(cos_sigma - 2 * su1 * su2 / cos2_alpha)
        return F.struct(lam.alias("lam"), sin_sigma.alias("ss"), cos_sigma.alias("cs"), sigma.alias("sg"),
                        sin_alpha.alias("sa"), cos2_alpha.alias("c2a"), cos_2sm.alias("c2m"))

    def step(acc: Column, _x: Column) -> Column:
        c = F.lit(f / 16) * acc["c2a"] * (4 + f * (4 - 3 * acc["c2a"]))
        lam = big_l + (1 - c) * f * acc["sa"] * (
            acc["sg"] + c * acc["ss"] * (acc["c2m"] + c * acc["cs"] * (-1 + 2 * acc["c2m"] ** 2)))
        return state(lam)

    def finish(s: Column) -> Column:
        u_sq = s["c2a"] * (a * a - b * b) / (b * b)
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        d_sigma = big_b * s["ss"] * (s["c2m"] + big_b / 4 * (
            s["cs"] * (-1 + 2 * s["c2m"] ** 2)
            - big_b / 6 * s["c2m"] * (-3 + 4 * s["ss"] ** 2) * (-3 + 4 * s["c2m"] ** 2)))
        return F.when(s["ss"] == 0, F.lit(0.0)).otherwise(F.lit(b) * big_a * (s["sg"] - d_sigma))

    return F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), state(big_l), step, finish)


def _series_distance(c2a: Column, ss: Column, cs: Column, sg: Column, c2m: Column) -> Column:
    """Vincenty's closing series: metres from the converged auxiliary-sphere quantities."""
    a, b = WGS84_A, WGS84_B
    u_sq = c2a * (a * a - b * b) / (b * b)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    d_sigma = big_b * ss * (c2m + big_b / 4 * (
        cs * (-1 + 2 * c2m * c2m) - big_b / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
    return F.lit(b) * big_a * (sg - d_sigma)


def meridian_distance(lat1, lat2) -> Column:
    """Distance in metres along a meridian between two latitudes.

    On a meridian the longitude gap stays 0, so Vincenty's solution needs no
    iteration: sigma is the gap of the reduced latitudes and cos^2(alpha) is 1.
    """
    f = WGS84_F
    u1 = F.atan(F.lit(1 - f) * F.tan(F.radians(_c(lat1))))
    u2 = F.atan(F.lit(1 - f) * F.tan(F.radians(_c(lat2))))
    sg = F.abs(u2 - u1)
    ss, cs = F.sin(sg), F.cos(sg)
    c2m = cs - 2 * F.sin(u1) * F.sin(u2)
    return F.when(ss == 0, F.lit(0.0)).otherwise(_series_distance(F.lit(1.0), ss, cs, sg, c2m))


def with_geodesic_distance(df, lat1: str, lon1: str, lat2: str, lon2: str, out: str,
                           iterations: int = 6):
    """``df`` with column ``out``: the WGS-84 geodesic distance, iterated as a chain of projections.

    Each Vincenty iteration is a few projections over named intermediate
    columns, so every quantity is computed once per row and the whole chain
    compiles into one whole-stage-codegen stage (unlike a higher-order
    function, which is interpreted).  Each iteration shrinks the error by
    about the flattening (1/298), so six reach double precision except near
    antipodes, where Vincenty's method does not converge.
    """
    f = WGS84_F
    cols = list(df.columns)
    t = df.select(*cols,
                  F.radians(wrap_degrees(F.col(lon2) - F.col(lon1))).alias("_gL"),
                  F.atan(F.lit(1 - f) * F.tan(F.radians(F.col(lat1)))).alias("_gu1"),
                  F.atan(F.lit(1 - f) * F.tan(F.radians(F.col(lat2)))).alias("_gu2"))
    t = t.select("*", F.sin("_gu1").alias("_gsu1"), F.cos("_gu1").alias("_gcu1"),
                 F.sin("_gu2").alias("_gsu2"), F.cos("_gu2").alias("_gcu2"), F.col("_gL").alias("_glam"))
    su1, cu1, su2, cu2, big_l = (F.col(c) for c in ("_gsu1", "_gcu1", "_gsu2", "_gcu2", "_gL"))
    keep = cols + ["_gL", "_gsu1", "_gcu1", "_gsu2", "_gcu2"]

    def geometry(frame):
        lam = F.col("_glam")
        g = frame.select(*keep, "_glam", F.sin(lam).alias("_gsl"), F.cos(lam).alias("_gcl"))
        sl, cl = F.col("_gsl"), F.col("_gcl")
        g = g.select(*keep, "_glam", "_gsl",
                     F.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2).alias("_gss"),
                     (su1 * su2 + cu1 * cu2 * cl).alias("_gcs"))
        ss, cs = F.col("_gss"), F.col("_gcs")
        g = g.select(*keep, "_glam", "_gss", "_gcs", F.atan2(ss, cs).alias("_gsg"),
                     F.when(ss == 0, F.lit(0.0)).otherwise(cu1 * cu2 * F.col("_gsl") / ss).alias("_gsa"))
        c2a = F.lit(1.0) - F.col("_gsa") * F.col("_gsa")
        return g.select(*keep, "_glam", "_gss", "_gcs", "_gsg", "_gsa", c2a.alias("_gc2a"),
                        F.when(c2a == 0, F.lit(0.0)).otherwise(F.col("_gcs") - 2 * su1 * su2 / c2a).alias("_gc2m"))

    for _ in range(iterations):
        g = geometry(t)
        c2a, c2m = F.col("_gc2a"), F.col("_gc2m")
        c = F.lit(f / 16) * c2a * (4 + f * (4 - 3 * c2a))
        new_lam = big_l + (1 - c) * f * F.col("_gsa") * (
            F.col("_gsg") + c * F.col("_gss") * (c2m + c * F.col("_gcs") * (-1 + 2 * c2m * c2m)))
        t = g.select(*keep, new_lam.alias("_glam"))
    g = geometry(t)
    dist = _series_distance(F.col("_gc2a"), F.col("_gss"), F.col("_gcs"), F.col("_gsg"), F.col("_gc2m"))
    return g.select(*cols, F.when(F.col("_gss") == 0, F.lit(0.0)).otherwise(dist).alias(out))


def equator_distance(lon1, lon2) -> Column:
    """East-west distance measured along the equator: a times the wrapped longitude gap."""
    return F.lit(WGS84_A) * F.abs(F.radians(wrap_degrees(_c(lon2) - _c(lon1))))


def mid_latitude_east_west(lat1, lon1, lat2, lon2) -> Column:
    """East-west distance along the parallel at the mean latitude (a spherical approximation)."""
    mid = F.radians((_c(lat1) + _c(lat2)) / 2)
    return equator_distance(lon1, lon2) * F.cos(mid)


def round_half_even(col: Column | str, digits: int = 3) -> Column:
    """Round to ``digits`` decimals with ties to even."""
    scale = float(10 ** digits)
    return F.rint(_c(col) * F.lit(scale)) / F.lit(scale)


def vincenty_plain(lat1: float, lon1: float, lat2: float, lon2: float, iterations: int = 200) -> float:
    """Plain-Python Vincenty inverse, the brute-force check for the Column version."""
    a, f, b = WGS84_A, WGS84_F, WGS84_B
    big_l = math.radians((lon2 - lon1 + 180.0) % 360.0 - 180.0)
    u1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    u2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    su1, cu1, su2, cu2 = math.sin(u1), math.cos(u1), math.sin(u2), math.cos(u2)
    lam = big_l
    for _ in range(iterations):
        sin_lam, cos_lam = math.sin(lam), math.cos(lam)
        ss = math.hypot(cu2 * sin_lam, cu1 * su2 - su1 * cu2 * cos_lam)
        if ss == 0:
            return 0.0
        cs = su1 * su2 + cu1 * cu2 * cos_lam
        sg = math.atan2(ss, cs)
        sa = cu1 * cu2 * sin_lam / ss
        c2a = 1 - sa * sa
        c2m = cs - 2 * su1 * su2 / c2a if c2a != 0 else 0.0
        c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev = lam
        lam = big_l + (1 - c) * f * sa * (sg + c * ss * (c2m + c * cs * (-1 + 2 * c2m * c2m)))
        if abs(lam - prev) < 1e-13:
            break
    sin_lam, cos_lam = math.sin(lam), math.cos(lam)
    ss = math.hypot(cu2 * sin_lam, cu1 * su2 - su1 * cu2 * cos_lam)
    if ss == 0:
        return 0.0
    cs = su1 * su2 + cu1 * cu2 * cos_lam
    sg = math.atan2(ss, cs)
    sa = cu1 * cu2 * sin_lam / ss
    c2a = 1 - sa * sa
    c2m = cs - 2 * su1 * su2 / c2a if c2a != 0 else 0.0
    u_sq = c2a * (a * a - b * b) / (b * b)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    d_sigma = big_b * ss * (c2m + big_b / 4 * (cs * (-1 + 2 * c2m * c2m)
                                               - big_b / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
    return b * big_a * (sg - d_sigma)
