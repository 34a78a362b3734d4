import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_take_effect(spark, sample):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sample)
    docs = start = spark.read.parquet(f"{root}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, root), "test")
        sizes.append(docs.count())
        if name != "tokens":
            assert docs.schema.names == start.schema.names
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > 0 and sizes[4] == sizes[5] > 0


def test_columns_of_any_name_come_back_unchanged(spark, sf0001):
    names = ["size", "source_size", "target", "taken", "score", "col", "component_id", "with.dot", "_copy"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names], "text", "source")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), "test")
        assert docs.columns == ["doc_id", *names, "text", "source"]
        assert all(tuple(r)[1:-2] == tuple(f"{n}{r.doc_id}" for n in names) for r in docs.collect())
    assert docs.count() > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).count() == docs.count()


def test_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), "test")
        assert docs.count() == 0
