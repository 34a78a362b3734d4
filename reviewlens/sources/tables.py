"""Typed table loading.

Tables are stored one per name under a root folder (``<root>/<name>.parquet``).
Raw exports may also arrive as CSV; both paths bind columns by their header
name and cast them to the declared types, never inferring a schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import RATING_EXAMPLES, RAW_PRODUCTS, RAW_REVIEWS


def table_path(root: str, name: str) -> str:
    """Location of a named table under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """A glob matching exactly the table's path, for the streaming file source.

    The file source needs a folder or a pattern; a one-character class in
    the last letter turns the path into a pattern that matches the table
    whether it is a single parquet file or a folder of part files.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, in declared order, cast to the declared types.

    A value that cannot be converted (for example text in a numeric column)
    becomes NULL instead of failing the job.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        cols.append((c if present[f.name] == f.dataType else c.try_cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def load_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """A stored table by name, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def _subset(schema: T.StructType, columns: Sequence[str] | None) -> T.StructType:
    if not columns:
        return schema
    unknown = [c for c in columns if c not in schema.fieldNames()]
    if unknown:
        raise ValueError(f"not declared columns: {unknown}")
    return T.StructType([schema[c] for c in columns])


def raw_reviews(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The review export with its declared raw schema (nested values still text), optionally a column subset."""
    return bind_by_name(load_table(spark, root, "user_reviews"), _subset(RAW_REVIEWS, columns))


def raw_products(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The catalogue export with its declared raw schema (nested values still text), optionally a column subset."""
    return bind_by_name(load_table(spark, root, "products"), _subset(RAW_PRODUCTS, columns))


def rating_examples(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A labelled example table (``rating_train`` or ``rating_test``)."""
    return bind_by_name(load_table(spark, root, name), RATING_EXAMPLES)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType,
                    multi_line: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a CSV export with a header, binding columns by header name.

    Quotes inside fields are doubled (``escape='"'``), as standard CSV writers
    emit them. ``multi_line`` is needed when quoted fields hold newlines; it
    stops Spark from splitting a file across tasks, so it is opt-in.
    Every column is first read as text, then cast to its declared type.
    """
    df = (spark.read.option("header", True).option("escape", '"')
          .option("multiLine", multi_line).option("mode", "PERMISSIVE")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    return bind_by_name(df, _subset(schema, columns))


def read_reviews_csv(spark: SparkSession, path: str, multi_line: bool = False,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Raw reviews from a CSV export, optionally a column subset."""
    return read_csv_export(spark, path, RAW_REVIEWS, multi_line, columns)


def read_products_csv(spark: SparkSession, path: str, multi_line: bool = False,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """Raw catalogue rows from a CSV export, optionally a column subset."""
    return read_csv_export(spark, path, RAW_PRODUCTS, multi_line, columns)
