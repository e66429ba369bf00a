"""The corpus jobs and the pipeline over small tables and tables with odd rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fennec.llm import queries
from tests.conftest import data_dir

JOBS = {
    queries.document_shards: "documents", queries.document_quality: "documents", queries.repeated_passages: "documents",
    queries.near_duplicate_components: "documents", queries.document_languages: "documents", queries.document_secrets: "documents",
    queries.source_mix: "documents",
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_one_row_per_document_with_odd_rows(spark, job):
    base = data_dir("odd")
    docs = spark.read.parquet(f"{base}/{JOBS[job]}.parquet")
    got = job(spark, base)
    assert got.groupBy("doc_id").count().exceptAll(docs.groupBy("doc_id").count()).count() == 0
    assert got.count() == docs.count()


def test_other_jobs_with_odd_rows(spark):
    base = data_dir("odd")
    tokens = queries.packed_sequences(spark, base).agg(F.sum("length"), F.sum(F.when(F.col("start") == 0, F.col("doc_tokens")))).first()
    assert tokens[0] == tokens[1] > 0
    assert queries.nearest_embeddings(spark, base).where("rank = 1").count() > 0
    assert queries.training_conversations(spark, base).count() > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline(spark, folder):
    docs = spark.read.parquet(data_dir(folder) + "/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir(folder))
        assert kept.columns == docs.columns, name
    assert corpus_pipeline.run(spark, data_dir(folder)).where("length > 0").count() > 0
