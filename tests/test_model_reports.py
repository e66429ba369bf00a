"""Reports on the models: their sums agree with the tables and with the models' own metrics."""

import math
from fennec.plans import shelter_model
from tests.conftest import data_dir

BASE = "sf0.01"


def test_calibration_counts_every_record_per_outcome(spark):
    base = data_dir(BASE)
    rows = shelter_model.outcome_calibration(spark, base).collect()
    truth = {r.outcome_type: r["count"] for r in
             spark.read.parquet(base + "/shelter_outcomes.parquet").groupBy("outcome_type").count().collect()}
    total = sum(truth.values())
    for outcome, n in truth.items():
        own = [r for r in rows if r.outcome == outcome]
        assert sum(r.records for r in own) == total
        assert math.isclose(sum(r.records * r.observed_share for r in own), n)
    assert math.isclose(sum(r.records * r.mean_probability for r in rows), total)
    assert all(r.bin / 10 - 1e-9 <= r.mean_probability <= (r.bin + 1) / 10 + 1e-9 for r in rows)
