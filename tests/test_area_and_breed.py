"""Travel times between areas and breed histories against their expected-result SQL."""

import pytest

from fennec.plans import area_travel, breed_history
from tests.conftest import assert_same, data_dir, duck

CASES = [(area_travel.area_travel_times, area_travel.AREA_TRAVEL_TIMES_SQL),
         (breed_history.breed_outcome_history, breed_history.BREED_OUTCOME_HISTORY_SQL)]


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, job, sql, sf):
    base = data_dir(sf)
    assert_same(job(spark, base), duck(base).execute(sql).df())
