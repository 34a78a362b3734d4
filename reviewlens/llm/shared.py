"""Helpers that several corpus operators use."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: One word: a run of characters other than blank, tab, line feed, vertical tab, form feed and return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


#: Lets Spark remove the shuffle files of a query as soon as it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs its running tasks only, and
    later readers take just the columns they need. Every call has its own folder.
    """
    path = f"{checkpoint_root(df.sparkSession)}/corpus-work/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """Stored intermediate results that are removed once no later step reads them.

    Shuffle files behind a result go as soon as it is written, not when Spark next collects garbage.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self._folder = spark, f"{checkpoint_root(spark)}/corpus-work/steps-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def stored(self, df: DataFrame, label: str) -> DataFrame:
        """Like :func:`stored`; a label serves once."""
        before = self.spark.conf.get(_CLEANUP)
        self.spark.conf.set(_CLEANUP, "true")
        try:
            df.write.parquet(f"{self._folder}/{label}")
        finally:
            self.spark.conf.set(_CLEANUP, before)
        self._written.add(label)
        return self.spark.read.schema(df.schema).parquet(f"{self._folder}/{label}")

    def remove(self, *labels: str) -> None:
        """Delete results that this workspace wrote."""
        for label in self._written.intersection(labels):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{label}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.remove(label)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; NULL counts as empty text. Texts without other letters take the quicker built-in."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))
