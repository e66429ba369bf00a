"""The model-ready shelter table on records made up for the test."""

import pytest
from pyspark.sql import functions as F

from fennec.plans import shelter_model
from fennec.sources.tables import SHELTER_INTAKE_SCHEMA, SHELTER_OUTCOME_SCHEMA

TIME = "2014-02-12 18:22:00"


def outcome(i, breed, color, outcome_type="Adoption", animal="Dog", sex="Neutered Male", age="2 years", name="Rex"):
    return (f"A{i}", name, TIME, outcome_type, None, animal, sex, age, breed, color)


@pytest.fixture(scope="module")
def table(spark):
    train = [outcome(i, "River Hound Mix", "Black/White") for i in range(10)]
    train += [outcome(10 + i, "Island Shorthair/Black/Tan Terrier", "Brown Tabby", "Transfer", "Cat", "Intact Female", "3 weeks", None)
              for i in range(10)]
    train += [outcome(20, "Lone Breed", "Lilac", "Transfer", "Cat", None, None)]
    test = [(1, None, TIME, "Cat", "Unknown", "6 months", "Hound of the River", "Blackish"), (2, "", None, None, None, None, None, None)]
    return shelter_model.build_shelter_table(spark.createDataFrame(train, SHELTER_OUTCOME_SCHEMA),
                                             spark.createDataFrame(test, SHELTER_INTAKE_SCHEMA))


def test_values_of_known_records(table):
    rows = {r.record_id: r.asDict() for r in table.frame.collect()}
    assert len(rows) == 23
    assert table.classes == ["Adoption", "Transfer"] and "river hound" in table.breeds and "lone breed" not in table.breeds
    calendar = dict(year=2014, month=2, day=12, hour=18, weekday=3, week=6)
    first = dict(name_missing=0, animal_type_code=1, age_years=2, mix=1, shorthair=0, status_intact=0, sex_male=1, label=0)
    assert {k: rows["A0"][k] for k in first | calendar} == first | calendar
    assert rows["A0"]["breed_terms"] == ["river hound"] and rows["A0"]["color_terms"] == ["black", "white"]
    cat = rows["A10"]
    assert cat["name_missing"] == 1 and cat["age_years"] == pytest.approx(3 / 52) and cat["shorthair"] == 1 and cat["label"] == 1
    assert "black-tan terrier" in cat["breed_terms"] and cat["color_terms"] == ["brown", "tabby"]
    # the words of a term may stand in any order, and a colour may be part of a longer word
    assert "river hound" in rows["1"]["breed_terms"] and rows["1"]["color_terms"] == ["black"]
    empty = rows["2"]
    assert empty["breed_terms"] == empty["color_terms"] == [] and empty["age_years"] == -1 and empty["label"] is None
    assert not any(empty[c] is None for c in table.features)


def test_vectors_hold_the_terms(table):
    data = shelter_model.model_data(table)
    place = {name: i for i, name in enumerate(data.features)}
    rows = {r.record_id: r.features for r in data.train.union(data.test).collect()}
    assert all(v.size == len(data.features) for v in rows.values())
    terms = {r.record_id: {f"breed {t}" for t in r.breed_terms} | {f"color {t}" for t in r.color_terms} for r in table.frame.collect()}
    for record, vector in rows.items():
        assert {n for n, i in place.items() if " " in n and vector[i] == 1} == terms[record]


def test_the_network_learns_from_records_without_common_terms(spark):
    train = [outcome(i, f"Kind{i}", f"Shade{i}", ("Adoption", "Transfer")[i % 2]) for i in range(40)]
    table = shelter_model.build_shelter_table(spark.createDataFrame(train, SHELTER_OUTCOME_SCHEMA),
                                              spark.createDataFrame([], SHELTER_INTAKE_SCHEMA))
    assert table.breeds == table.colors == []
    rows = shelter_model.network_probabilities(shelter_model.model_data(table)).collect()
    assert rows and all(sum(r.probs) == pytest.approx(1) for r in rows)


def test_plan_does_not_grow_with_the_vocabulary(spark):
    def built(breeds):
        train = [outcome(f"{b}-{i}", f"Kind{b:03d}", "Black", ("Adoption", "Transfer")[i % 2]) for b in range(breeds) for i in range(10)]
        frame = spark.createDataFrame(train, SHELTER_OUTCOME_SCHEMA)
        table = shelter_model.build_shelter_table(frame, spark.createDataFrame([], SHELTER_INTAKE_SCHEMA))
        assert len(table.breeds) == breeds
        return table.frame

    few, many = built(5), built(50)
    assert few.columns == many.columns
    assert many.where(F.size("breed_terms") != 1).isEmpty()
    sizes = [len(df._jdf.queryExecution().optimizedPlan().toString().splitlines()) for df in (few, many)]
    assert sizes[0] == sizes[1]
