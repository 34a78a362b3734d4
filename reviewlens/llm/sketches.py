"""Fixed-size arrays of counts that every task fills and Spark adds up."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE = 1 << 15
FAN_IN = 256
_SCHEMA = "part int, slice int, counts binary"


def summed_counts(df: DataFrame, size: int, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum over all partitions of ``count(batches)``, an integer array of ``size`` numbers.

    Arrays are cut into slices, which are added up in two steps of bounded
    groups. Only the sum, whose size is fixed, comes to the driver.
    """
    def fill(batches):
        total = count(batches).astype("<i8")
        slices = [total[i:i + SLICE].tobytes() for i in range(0, size, SLICE)]
        part = TaskContext.get().partitionId() // FAN_IN
        yield pa.RecordBatch.from_arrays(
            [pa.array([part] * len(slices), pa.int32()), pa.array(range(len(slices)), pa.int32()), pa.array(slices, pa.binary())],
            ["part", "slice", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(len(table["counts"][0].as_py()) // 8, np.int64)
        for x in table["counts"]:
            total += np.frombuffer(x.as_buffer(), "<i8")
        return table.slice(0, 1).set_column(2, "counts", pa.array([total.astype("<i8").tobytes()], pa.binary()))

    parts = df.mapInArrow(fill, _SCHEMA).groupBy("part", "slice").applyInArrow(add, _SCHEMA)
    rows = parts.withColumn("part", F.lit(0)).groupBy("part", "slice").applyInArrow(add, _SCHEMA).collect()
    total = np.zeros(size, np.int64)
    for r in rows:
        found = np.frombuffer(r.counts, "<i8")
        total[r.slice * SLICE: r.slice * SLICE + len(found)] = found
    return total
