"""Declared schemas and constants shared across the library."""

from __future__ import annotations

from pyspark.sql import types as T

# Text values that count as missing, the tokens pandas' CSV reader treats as NA
# (pandas 2.x defaults), compared exactly.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Length of the fixed "year" used to turn epoch seconds into a review year:
# 365.2422 days of 86400 seconds.
YEAR_SECONDS = 31558149.7632

REVIEW_COLUMNS = (
    "reviewerID", "asin", "reviewerName", "helpful", "reviewText", "overall",
    "summary", "unixReviewTime", "reviewTime",
)
PRODUCT_COLUMNS = (
    "asin", "salesRank", "imUrl", "categories", "title", "description", "price",
    "related", "brand",
)

RAW_REVIEWS = T.StructType([
    T.StructField("reviewerID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("helpful", T.StringType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.DoubleType()),
    T.StructField("reviewTime", T.StringType()),
])

RAW_PRODUCTS = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("salesRank", T.StringType()),
    T.StructField("imUrl", T.StringType()),
    T.StructField("categories", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("related", T.StringType()),
    T.StructField("brand", T.StringType()),
])

SALES_RANK_TYPE = T.MapType(T.StringType(), T.IntegerType())
CATEGORIES_TYPE = T.ArrayType(T.ArrayType(T.StringType()))
RELATED_TYPE = T.MapType(T.StringType(), T.ArrayType(T.StringType()))

TYPED_REVIEWS = T.StructType([
    f if f.name != "helpful" else T.StructField("helpful", T.ArrayType(T.LongType()))
    for f in RAW_REVIEWS.fields
])

TYPED_PRODUCTS = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("salesRank", SALES_RANK_TYPE),
    T.StructField("imUrl", T.StringType()),
    T.StructField("categories", CATEGORIES_TYPE),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("related", RELATED_TYPE),
    T.StructField("brand", T.StringType()),
])

RATING_EXAMPLES = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("overall", T.DoubleType()),
])
