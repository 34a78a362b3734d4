"""Saved JSON reports, read back as plain files, against the results they summarise."""

import glob
import json

import pytest
from pyspark.sql import functions as F

from reviewlens import jobs
from reviewlens.session import output_path
from reviewlens.sources.tables import raw_products

from .compare import same_rows, spark_rows
from .literals import top_category


def saved_report(spark, root, name):
    """The latest report of that name, which is one line of JSON."""
    files = sorted(glob.glob(output_path(spark, root, "reports", name, "*", "*.json").removeprefix("file:")))
    with open(files[-1]) as lines:
        [report] = map(json.loads, lines)
    return report


def test_quality_audit(spark, odd):
    answers = {}
    for r in jobs.quality_audit(spark, odd).collect():
        answers.setdefault(r.question, {})[r.item] = r.value
    report = saved_report(spark, odd, "quality_audit")
    assert list(report) == ["q1", "q2", "q3", "q4", "q5", "q6"]
    assert {f"{t}.{c}": v for t, columns in report["q1"].items() for c, v in columns.items()} == answers["q1"]
    assert report["q3"] == answers["q3"] and report["q4"] == answers["q4"]
    assert list(report["q4"].values()) == sorted(report["q4"].values(), reverse=True)
    assert [report[q] for q in ("q2", "q5", "q6")] == [answers[q][""] for q in ("q2", "q5", "q6")]


def test_reviewer_summary(spark, odd):
    names = {"p25": "25%", "p50": "50%", "p75": "75%"}
    expected = {r.column_name: {names.get(k, k): v for k, v in r.asDict().items() if k != "column_name"}
                for r in jobs.reviewer_summary(spark, odd).collect()}
    assert saved_report(spark, odd, "reviewer_summary") == expected


def test_title_embedding_report(spark, sf0001):
    sizes = jobs.title_embedding_report(spark, sf0001).first()
    report = saved_report(spark, sf0001, "task_5")
    assert (report["count_total"], report["size_vocabulary"]) == tuple(sizes)
    for i in range(3):
        word, found = report[f"word_{i}"], report[f"word_{i}_synonyms"] or []
        assert word not in [s["word"] for s in found]
        assert [s["similarity"] for s in found] == sorted((s["similarity"] for s in found), reverse=True)


def test_category_encoding(spark, odd):
    row = jobs.category_encoding(spark, odd).first().asDict()
    report = saved_report(spark, odd, "task_6")
    assert report == row and sum(report["meanVector_categoryOneHot"]) == pytest.approx(1)


def test_product_features_have_the_category_and_best_rank_of_their_row(spark, odd):
    found = jobs.product_features(spark, odd)
    products = raw_products(spark, odd)
    expected = [(r.asin, top_category(r.categories, empty_as_null=True)) for r in products.select("asin", "categories").collect()]
    ok, why = same_rows(spark_rows(found.select("asin", "category")), expected)
    assert ok, why
    ranked = found.select("asin", "bestSalesCategory", "bestSalesRank").where(F.col("bestSalesRank").isNotNull())
    ok, why = same_rows(spark_rows(ranked), spark_rows(jobs.best_sales_rank(spark, odd).where(F.col("bestSalesRank").isNotNull())))
    assert ok, why
