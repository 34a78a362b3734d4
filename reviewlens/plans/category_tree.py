"""Products and reviews at every level of the category tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import is_known
from ..functions.nested import decode_categories


def category_nodes(categories: Column) -> Column:
    """All distinct leading parts of the paths of a decoded categories column."""
    parts = lambda path: F.transform(F.sequence(F.lit(1), F.size(path)), lambda n: F.slice(path, F.lit(1), n))
    return F.array_distinct(F.flatten(F.transform(F.filter(categories, lambda path: F.size(path) > 0), parts)))


def category_tree_summary(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per node of the category tree: category_path, depth, products, reviews and mean_rating.

    A product counts once per node, however many of its paths or listings lead there. Reviews are
    summed per product first, so a hot product or category costs one row per product and node.
    """
    rated = is_known("overall")
    per_product = reviews.where("asin IS NOT NULL").groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(rated).alias("ratings"), F.sum(F.when(rated, F.col("overall"))).alias("total"))
    listed = (products.where("asin IS NOT NULL")
              .select("asin", F.explode(category_nodes(decode_categories("categories"))).alias("category_path")).distinct())
    return (listed.join(per_product, "asin", "left").groupBy("category_path")
            .agg(F.count(F.lit(1)).alias("products"), F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
                 (F.sum("total") / F.nullif(F.sum("ratings"), F.lit(0))).alias("mean_rating"))
            .select("category_path", F.size("category_path").alias("depth"), "products", "reviews", "mean_rating"))
