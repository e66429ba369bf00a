"""Route and trip-preparation jobs against their expected-result SQL."""

import pytest

from fennec.plans import routes as R
from fennec.plans import trip_prep as P
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (R.route_ingest, R.ROUTE_INGEST_SQL),
    (R.busy_streets, R.BUSY_STREETS_SQL),
    (R.route_features, R.ROUTE_FEATURES_SQL),
    (R.route_token_inventory, R.ROUTE_TOKEN_INVENTORY_SQL),
    (R.street_frequency_codes, R.STREET_FREQUENCY_CODES_SQL),
    (R.route_steps_long, R.ROUTE_STEPS_LONG_SQL),
    (R.coordinate_duration_profile, R.COORDINATE_DURATION_PROFILE_SQL),
    (P.pickup_time_codes, P.PICKUP_TIME_CODES_SQL),
    (P.trip_folds, P.TRIP_FOLDS_SQL),
    (P.scaled_trip_measures, P.SCALED_TRIP_MEASURES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, job, sql, sf):
    base = data_dir(sf)
    assert_same(job(spark, base), duck(base).execute(sql).df())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_hotspot_trip_share_matches_brute_force(spark, sf):
    import math

    import numpy as np

    from fennec.sources import tables
    base = data_dir(sf)
    peaks = {}
    for r in R.duration_hotspots(spark, base).collect():
        peaks.setdefault(r.axis, []).append(int(np.rint(r.coordinate * 1000)))
    trips = tables.trips(spark, base).select("pickup_datetime", "pickup_latitude", "pickup_longitude",
                                             "trip_duration").toPandas()
    expected = {}
    for row in trips.itertuples(index=False):
        for axis, coord in (("lat", row.pickup_latitude), ("lon", row.pickup_longitude)):
            cell = None if math.isnan(coord) else int(np.rint(coord * 1000))
            hot = cell is not None and any(abs(cell - p) <= 1 for p in peaks.get(axis, []))
            e = expected.setdefault((row.pickup_datetime.hour, axis), [0, 0, 0.0, 0.0])
            e[0] += 1
            e[1] += hot
            e[2 if hot else 3] += row.trip_duration
    got = {(r.hour, r.axis): r for r in R.hotspot_trip_share(spark, base).collect()}
    assert set(got) == set(expected)
    for key, (n, hot, hot_sum, other_sum) in expected.items():
        r = got[key]
        assert (r.trips, r.hotspot_trips) == (n, hot)
        assert math.isclose(r.hotspot_share, hot / n)
        assert (r.hotspot_mean_duration is None) == (hot == 0)
        if hot:
            assert math.isclose(r.hotspot_mean_duration, hot_sum / hot)
        if n - hot:
            assert math.isclose(r.other_mean_duration, other_sum / (n - hot))
    assert sum(e[1] for e in expected.values()) > 0 or not peaks
