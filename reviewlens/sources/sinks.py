"""Sinks: JSON reports and parquet tables.

Every run writes a folder of its own below the given path, named by its UTC time, so a
rerun neither breaks results that are still in use nor harms the last good ones if it
fails. The latest folder with a ``_SUCCESS`` file is the current result; older ones can be
removed once nobody reads them. Both sinks return the written data read back, which also
cuts the lineage of whatever produced it.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame


def run_folder(path: str) -> str:
    """A new folder below ``path``; later ones sort after earlier ones."""
    return f"{path}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Write a small report as JSON lines (nulls kept) and return it read back.

    Reports are a handful of rows, so they are written as one file.
    """
    path = run_folder(path)
    df.coalesce(1).write.option("ignoreNullFields", "false").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table as parquet and return it read back."""
    path, writer = run_folder(path), df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
