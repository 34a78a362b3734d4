"""Session helpers: building a session and locating shared working folders.

Working folders (checkpoints, stream state, written reports and tables) live
under the folder named by ``spark.checkpoint.dir``, which on a cluster must be
shared storage every executor can reach. Only when the session does not name
one (a local run or a test) does the library pick a fresh local folder.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "reviewlens.output.dir"


def build_session(master: str = "local[*]", app_name: str = "reviewlens",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings this library is tuned for.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions (hot reviewers and products); the UTC time zone makes calendar
    years independent of the machine.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_CHOSEN_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, stable across applications.

    Stream checkpoints and outputs live below it, so a restarted application
    finds its streams' progress again. Only when the setting is absent (a
    local run or a test) is a fresh local folder chosen, once per application,
    and recorded in the session. The SparkContext checkpoint folder is pointed
    there too, for ``checkpoint()``.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        configured = _CHOSEN_ROOTS.get(sc.applicationId)
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="reviewlens-ckpt-")
        _CHOSEN_ROOTS[sc.applicationId] = configured
        try:
            spark.conf.set(CHECKPOINT_CONF, configured)
        except Exception:
            pass  # Some deployments refuse core settings at run time; the folder is remembered above.
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where reports and written tables go: ``reviewlens.output.dir``, else under the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/reviewlens-output"


def dataset_tag(root: str) -> str:
    """A short stable tag for an input folder, so outputs of different inputs never mix."""
    name = os.path.basename(os.path.normpath(root)) or "root"
    digest = hashlib.sha1(os.path.normpath(root).encode("utf-8")).hexdigest()[:10]
    return f"{name}-{digest}"


def output_path(spark: SparkSession, root: str, *parts: str) -> str:
    """A per-input output location under :func:`output_root`."""
    return "/".join([output_root(spark), dataset_tag(root), *parts])


def staged(df, label: str):
    """Write ``df`` as parquet to a new folder in the shared checkpoint folder and read it back.

    Unlike a checkpoint, which holds whole rows, later readers take only the columns they need.
    """
    path = f"{checkpoint_root(df.sparkSession)}/staged/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Checkpointing alone would compute the plan twice (once for the action,
    once to write the checkpoint), so the rows are persisted for the duration
    of the write and released afterwards. Later readers, and recomputations
    after a lost executor, start from the checkpoint files.
    """
    from pyspark import StorageLevel
    checkpoint_root(df.sparkSession)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
