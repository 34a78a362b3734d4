import random

import pyarrow as pa
import numpy as np
from pyspark.sql import functions as F

from reviewlens.llm.quality import DIMENSIONS, WORDS, held_out, pooled, quality_score


def examples(count):
    """Made-up texts: plain sentences (1), and the same with noise marks after words (0)."""
    choose = random.Random(5)
    words = "river stone garden letter window morning people water silver night".split()
    rows = []
    for i in range(count):
        text = [choose.choice(words) for _ in range(choose.randrange(5, 60))]
        rows.append((i, " ".join(text) if i % 3 else " ".join(w + choose.choice(["###", "%%%"]) for w in text), int(i % 3 > 0)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = examples(900)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(9001, None, "x"), (9002, "", "x"), (None, "river", "x"), (3, rows[3][1], "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (5, None), (9003, 1), (7, 1)], "doc_id long, quality int")
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("aside"), quality_score(docs, labels).alias("p")).collect()
    assert len(found) == docs.count() and all(0 <= r.p <= 1 for r in found)
    truth = {i: q for i, _, q in rows}
    aside = [(r.p >= 0.5) == truth[r.doc_id] for r in found if r.aside and r.doc_id in truth]
    assert len(aside) > 100 and np.mean(aside) > 0.95


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r[0] for r in docs.select(quality_score(docs, labels)).collect()] == [0.5]
    empty = docs.where("false")
    assert empty.select(quality_score(empty, labels)).collect() == []


def test_pooling_takes_every_word_of_long_texts():
    vectors = np.random.default_rng(0).normal(size=(WORDS, DIMENSIONS)).astype(np.float32)
    texts = ["a " * 400_000 + "b", "a", "b", None, "a b"]
    long, a, b, none, both = pooled(vectors, pa.array(texts))
    assert np.allclose(long, (a * 400_000 + b) / 400_001, atol=1e-3) and np.allclose(both, (a + b) / 2, atol=1e-6) and not none.any()
