"""Shelter jobs against their expected-result SQL, on the regular and the odd table sets."""

import pytest

from fennec.plans import shelter as S
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (S.shelter_missing_flags, S.SHELTER_MISSING_FLAGS_SQL),
    (S.shelter_sex_status, S.SHELTER_SEX_STATUS_SQL),
    (S.shelter_age_years, S.SHELTER_AGE_YEARS_SQL),
    (S.breed_keyword_flags, S.BREED_KEYWORD_FLAGS_SQL),
    (S.breed_vocabulary, S.BREED_VOCABULARY_SQL),
    (S.breed_matches, S.BREED_MATCHES_SQL),
    (S.color_vocabulary, S.COLOR_VOCABULARY_SQL),
    (S.color_matches, S.COLOR_MATCHES_SQL),
    (S.shelter_calendar_parts, S.SHELTER_CALENDAR_PARTS_SQL),
    (S.shelter_label_codes, S.SHELTER_LABEL_CODES_SQL),
    (S.outcome_profile, S.OUTCOME_PROFILE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, job, sql, sf):
    base = data_dir(sf)
    assert_same(job(spark, base), duck(base).execute(sql).df())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_outcome_folds_balanced_and_stable(spark, sf):
    from pyspark.sql import functions as F
    base = data_dir(sf)
    folds = S.outcome_stratified_folds(spark, base)
    train = spark.read.parquet(base + "/shelter_outcomes.parquet")
    joined = folds.join(train.select("animal_id", "outcome_type"), "animal_id")
    assert folds.count() == train.count() == folds.select("animal_id").distinct().count()
    sizes = joined.groupBy("outcome_type").agg(F.sum((F.col("fold") == 0).cast("int")).alias("a"),
                                               F.sum((F.col("fold") == 1).cast("int")).alias("b")).collect()
    assert all(abs(r.a - r.b) <= 1 for r in sizes)
    again = S.outcome_stratified_folds(spark, base)
    assert folds.exceptAll(again).count() == 0
