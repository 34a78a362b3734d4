"""Ingest: raw exports to typed tables.

Missing tokens and NaN become NULL, nested literals are decoded in the JVM
(see :mod:`reviewlens.functions.nested`), and values that cannot be decoded
become NULL and are counted rather than failing the job.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import nan_to_null, text_or_null
from ..functions.nested import (decode_categories, decode_related, decode_sales_rank,
                                is_undecodable, parse_votes)

REVIEW_TEXT_COLUMNS = ("reviewerID", "asin", "reviewerName", "reviewText", "summary", "reviewTime")
PRODUCT_TEXT_COLUMNS = ("imUrl", "title", "description", "brand")


def clean_reviews(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Typed reviews: tokens to NULL in text columns, NaN to NULL, helpful as ``[h, t]``.

    ``extra`` columns of ``raw`` are carried along unchanged after the typed ones.
    """
    return raw.select(
        text_or_null("reviewerID").alias("reviewerID"),
        text_or_null("asin").alias("asin"),
        text_or_null("reviewerName").alias("reviewerName"),
        parse_votes("helpful").alias("helpful"),
        text_or_null("reviewText").alias("reviewText"),
        nan_to_null("overall").alias("overall"),
        text_or_null("summary").alias("summary"),
        nan_to_null("unixReviewTime").alias("unixReviewTime"),
        text_or_null("reviewTime").alias("reviewTime"),
        *extra,
    )


def clean_products(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Typed catalogue: nested literals decoded, tokens to NULL in plain text, NaN price to NULL.

    ``extra`` columns of ``raw`` are carried along unchanged after the typed ones.
    """
    return raw.select(
        F.col("asin"),
        decode_sales_rank("salesRank").alias("salesRank"),
        text_or_null("imUrl").alias("imUrl"),
        decode_categories("categories").alias("categories"),
        text_or_null("title").alias("title"),
        text_or_null("description").alias("description"),
        nan_to_null("price").alias("price"),
        decode_related("related").alias("related"),
        text_or_null("brand").alias("brand"),
        *extra,
    )


REVIEW_NESTED = {"helpful": parse_votes}
PRODUCT_NESTED = {"salesRank": decode_sales_rank, "categories": decode_categories, "related": decode_related}


def observed_ingest(raw: DataFrame, clean, nested: dict, name: str):
    """Cleaned rows plus an ``Observation`` counting present and undecodable nested values.

    The counts are gathered by whatever action consumes the returned frame
    (``DataFrame.observe``), typically the write of the typed table, so the
    nested text is decoded once. Read ``observation.get`` after that action.
    """
    from pyspark.sql import Observation
    flags = {f"_present_{c}": F.col(c).isNotNull() for c in nested}
    staged = clean(raw.withColumns(flags), extra=list(flags))
    metrics = [F.count(F.lit(1)).alias("rows")]
    for c in nested:
        metrics.append(F.count_if(F.col(f"_present_{c}")).alias(f"present_{c}"))
        metrics.append(F.count_if(F.col(f"_present_{c}") & F.col(c).isNull()).alias(f"undecodable_{c}"))
    # Observations are matched by name within a session; a fresh suffix keeps
    # repeated or concurrent ingests apart.
    observation = Observation(f"{name}_{uuid.uuid4().hex[:12]}")
    return staged.observe(observation, *metrics).drop(*flags), observation


def decoding_metrics_table(spark, table: str, nested: dict, values: dict) -> DataFrame:
    """Observed decode counts as (table_name, column_name, present, undecodable) rows."""
    return spark.createDataFrame(
        [(table, c, int(values[f"present_{c}"]), int(values[f"undecodable_{c}"])) for c in nested],
        "table_name string, column_name string, present bigint, undecodable bigint")


def nested_decode_errors(raw_reviews: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Per nested column: values present, and present values that do not decode."""
    def counts(df: DataFrame, table: str, decoders: dict) -> DataFrame:
        aggs = []
        for i, (name, decode) in enumerate(decoders.items()):
            aggs.append(F.count(name).alias(f"p{i}"))
            aggs.append(F.count_if(is_undecodable(name, decode(name))).alias(f"u{i}"))
        wide = df.agg(*aggs)
        rows = [F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
                         F.col(f"p{i}").alias("present"), F.col(f"u{i}").alias("undecodable"))
                for i, name in enumerate(decoders)]
        return wide.select(F.inline(F.array(*rows)))

    reviews = counts(raw_reviews, "user_reviews", {"helpful": parse_votes})
    products = counts(raw_products, "products", {
        "salesRank": decode_sales_rank, "categories": decode_categories, "related": decode_related})
    return reviews.unionByName(products)


# Reference SQL (DuckDB dialect) over the raw review table, stating the typed rows.

def _typed_review_sql() -> str:
    from ..schemas import MISSING_TOKENS
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    votes = r"'^\[([0-9]+), ([0-9]+)\]$'"
    h = f"TRY_CAST(regexp_extract(helpful, {votes}, 1) AS BIGINT)"
    t = f"TRY_CAST(regexp_extract(helpful, {votes}, 2) AS BIGINT)"

    def text(c: str) -> str:
        return f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END AS {c}"

    def number(c: str) -> str:
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"

    return (f"SELECT {text('reviewerID')}, {text('asin')}, {text('reviewerName')},\n"
            f"  CASE WHEN regexp_matches(helpful, {votes}) AND {h} IS NOT NULL AND {t} IS NOT NULL\n"
            f"       THEN [{h}, {t}] END AS helpful,\n"
            f"  {text('reviewText')}, {number('overall')}, {text('summary')}, {number('unixReviewTime')},\n"
            f"  {text('reviewTime')}\nFROM user_reviews")


TYPED_REVIEWS_SQL = _typed_review_sql()
