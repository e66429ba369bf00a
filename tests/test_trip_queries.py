"""Trip jobs against their expected-result SQL, on the regular and the odd table sets."""

import pytest

from fennec.plans import traffic
from fennec.plans import trips as T
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (T.trip_ingest, T.TRIP_INGEST_SQL),
    (T.city_trips, T.CITY_TRIPS_SQL),
    (T.far_trips, T.FAR_TRIPS_SQL),
    (T.duration_outliers, T.DURATION_OUTLIERS_SQL),
    (T.spatial_outliers, T.SPATIAL_OUTLIERS_SQL),
    (T.longest_trips, T.LONGEST_TRIPS_SQL),
    (T.first_trips, T.FIRST_TRIPS_SQL),
    (traffic.street_delays_by_hour, traffic.STREET_DELAYS_SQL),
    (traffic.recent_traffic_features, traffic.RECENT_TRAFFIC_SQL),
    (T.trips_without_route, T.TRIPS_WITHOUT_ROUTE_SQL),
    (T.weather_ingest, T.WEATHER_INGEST_SQL),
    (T.trips_with_weather, T.TRIPS_WITH_WEATHER_SQL),
    (T.event_indicators, T.EVENT_INDICATORS_SQL),
    (T.trips_with_route, T.TRIPS_WITH_ROUTE_SQL),
    (T.column_profile, T.COLUMN_PROFILE_SQL),
    (T.describe_trip_numbers, T.DESCRIBE_TRIP_NUMBERS_SQL),
    (T.passenger_value_counts, T.PASSENGER_VALUE_COUNTS_SQL),
    (T.duration_histogram, T.DURATION_HISTOGRAM_SQL),
    (T.duration_by_passengers, T.DURATION_BY_PASSENGERS_SQL),
    (T.pickup_density_grid, T.PICKUP_DENSITY_GRID_SQL),
    (T.temporal_profile, T.TEMPORAL_PROFILE_SQL),
    (T.monthly_profile, T.MONTHLY_PROFILE_SQL),
    (T.event_day_impact, T.EVENT_DAY_IMPACT_SQL),
    (T.weather_day_impact, T.WEATHER_DAY_IMPACT_SQL),
    (T.train_test_comparison, T.TRAIN_TEST_COMPARISON_SQL),
    (T.store_forward_profile, T.STORE_FORWARD_PROFILE_SQL),
    (T.feature_target_profile, T.FEATURE_TARGET_PROFILE_SQL),
    (T.duration_quantile_curve, T.DURATION_QUANTILE_CURVE_SQL),
    (T.trip_calendar_parts, T.TRIP_CALENDAR_PARTS_SQL),
    (T.weather_gaps, T.WEATHER_GAPS_SQL),
    (T.route_coverage_by_day, T.ROUTE_COVERAGE_BY_DAY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, job, sql, sf):
    base = data_dir(sf)
    assert_same(job(spark, base), duck(base).execute(sql).df())


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_approximate_profile_within_bounds(spark, sf):
    base = data_dir(sf)
    exact = {r["column"]: r for r in T.column_profile(spark, base).collect()}
    for r in T.approximate_column_profile(spark, base).collect():
        e = exact[r["column"]]
        assert (r.data_type, r.null_values, r.row_count) == (e.data_type, e.null_values, e.row_count)
        d = e.distinct_values
        assert abs(r.approx_distinct - d) <= (50 if d <= 1000 else 0.05 * d)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approximate_quantiles_within_rank_bound(spark, sf):
    base = data_dir(sf)
    from fennec.sources import tables
    values = sorted(r.trip_duration for r in tables.trips(spark, base).select("trip_duration").collect())
    n = len(values)
    rows = sorted(T.approximate_duration_quantiles(spark, base).collect(), key=lambda r: r.p)
    assert rows[0].duration == values[0] and rows[-1].duration == values[-1]
    assert all(a.duration <= b.duration for a, b in zip(rows, rows[1:]))
    for r in rows:
        lo = sum(1 for v in values if v < r.duration)
        hi = sum(1 for v in values if v <= r.duration)
        target = r.p / 100 * n
        assert r.duration in values and lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1
