"""Catalogue overview, point lookup and ordered preview."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import is_known
from ..schemas import PRODUCT_COLUMNS


def catalog_overview(products: DataFrame) -> DataFrame:
    """Number of catalogue rows and mean known price."""
    return products.agg(F.count(F.lit(1)).alias("count_total"),
                        F.avg(F.when(is_known("price"), F.col("price"))).alias("mean_price"))


def product_lookup(products: DataFrame, key: str | Column) -> DataFrame:
    """Every catalogue row whose asin equals ``key`` exactly (a filter pushed to the scan)."""
    key_col = F.lit(key) if isinstance(key, str) else key
    return products.where(F.col("asin") == key_col)


def first_key(products: DataFrame) -> Column:
    """The smallest catalogue key, as a scalar subquery."""
    return products.agg(F.min("asin")).scalar()


def catalog_preview(products: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by asin, then the other columns in order, NULLs first.

    ``orderBy(...).limit(n)`` is a distributed top-k; only ``n`` rows per task
    reach the final merge.
    """
    order = [F.col(c).asc_nulls_first() for c in PRODUCT_COLUMNS]
    return products.select(*PRODUCT_COLUMNS).orderBy(*order).limit(n)


# Reference SQL (DuckDB dialect) over the raw tables, stating each result.

CATALOG_OVERVIEW_SQL = """
SELECT count(*)::BIGINT AS count_total, avg(CASE WHEN NOT isnan(price) THEN price END) AS mean_price
FROM products
"""

PRODUCT_LOOKUP_SQL = """
SELECT * FROM products WHERE asin = (SELECT min(asin) FROM products)
"""

CATALOG_PREVIEW_SQL = """
SELECT * FROM products
ORDER BY asin NULLS FIRST, salesRank NULLS FIRST, imUrl NULLS FIRST, categories NULLS FIRST,
         title NULLS FIRST, description NULLS FIRST, price NULLS FIRST, related NULLS FIRST, brand NULLS FIRST
LIMIT 5
"""
