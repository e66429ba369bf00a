"""Held-out accuracy of the language model, texts without language, empty tables."""

from pyspark.sql import functions as F

from fennec.llm.language import UNKNOWN, family_of, fit_language_model, held_out, identified_documents, known_language_documents, language_of
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    rows = identified_documents(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right, total = rows.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 100 and right / total > 0.97
    assert rows.where("score < 0 OR score > 1").count() == 0


def test_odd_rows(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(None, None, "en"), (-1, "", None), (-2, "12 ?!", "de"), (-3, "Ω", None), (None, "the thing", None)],
                                "doc_id long, text string, lang string")
    both = docs.union(odd).withColumn("lang_pred", F.lit(1))
    rows = {r.doc_id: r for r in identified_documents(both).where("doc_id < 0").collect()}
    assert {i: r.lang_pred == UNKNOWN for i, r in rows.items()} == {-1: True, -2: True, -3: False}
    kept = known_language_documents(both)
    assert kept.columns == both.columns and kept.count() == docs.count() + 2


def test_capitals_do_not_matter(spark):
    texts = {"en": "the house stands by the river and the children play there", "de": "das Haus steht am Fluss und die Kinder spielen dort",
             "ru": "дом стоит у реки и дети играют там", "bg": "къщата е до реката и децата играят там"}
    rows = [(i, f"{text} {i}", lang) for i, (lang, text) in enumerate([*texts.items()] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs)
    got = docs.select("lang", language_of(F.col("text"), model).alias("p"), language_of(F.upper("text"), model).alias("q")).collect()
    assert all(r.lang == r.p.lang_pred == r.q.lang_pred for r in got)


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert identified_documents(docs).first().lang_pred == UNKNOWN
    assert identified_documents(docs.limit(0)).count() == 0


def test_kept_documents_carry_their_language(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text", F.when(~held_out(), F.col("lang")).alias("lang"))
    found = {r.doc_id: r.lang_pred for r in identified_documents(docs).collect()}
    kept = known_language_documents(docs).collect()
    assert len(kept) > 100 and all(r.lang == found[r.doc_id] != UNKNOWN for r in kept)


def test_documents_stay_if_no_language_is_learned(spark):
    rows = [(1, "some text", None), (2, "Ω", None), (3, "12 ?!", None), (4, "", None), (5, None, None), (None, "more text", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, known_language_documents(docs).collect()), key=str) == sorted([rows[0], rows[1], rows[5]], key=str)


def test_families():
    assert family_of("de") == family_of("en") != family_of("fr") and family_of("xx") == "xx"
