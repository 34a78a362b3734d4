"""Structured Streaming over arriving review files.

Reviews arrive as parquet files in a folder. Every stream here reads them with
the declared raw schema and writes through ``foreachBatch`` to a location
keyed by the micro-batch id (``.../batch=<id>``), overwriting that one
partition. Spark logs each batch's input files before running it and replays
an unfinished batch with the same id and the same files after a restart, so
the overwrite makes every batch land exactly once: no row is lost or counted
twice across a stop and restart.

* :func:`start_review_ingest` appends typed review rows (the batch ingest's
  cleaning) and per-batch counts of undecodable helpful values.
* :func:`start_running_aggregate` keeps per-key aggregates in the streaming
  state store (``outputMode('update')``) and writes each batch's updated
  keys to a change log; :func:`latest_state` reads the current value of every
  key. No watermark is set, so rows arriving however late still count.
* :func:`start_event_log` sums each batch's reviews per product, time and reviewer;
  the sums of all batches together are what a search for review bursts needs.
* :func:`start_product_alerts` keeps the months of every product in the state store and
  logs which warnings each batch raises or takes back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.cleaning import is_known
from ..functions.nested import helpful_votes, parse_votes, total_votes
from ..functions.time import epoch_year, utc_day
from ..plans.alerts import ALERT_VALUES, MONTH_KEYS, MONTH_VALUES, monthly_reviews, product_alerts
from ..plans.bursts import review_events
from ..plans.ingest import REVIEW_NESTED, clean_reviews, observed_ingest
from ..schemas import RAW_REVIEWS, TYPED_REVIEWS

BATCH_COLUMN = "batch"


def review_stream(spark: SparkSession, folder: str, file_filter: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw reviews arriving as parquet files in ``folder`` (optionally only files matching a glob).

    Files count however late they arrive: none is skipped for its age. Spark then
    remembers every file name it has seen, so move processed files to an archive folder
    now and then if there are millions of them.
    """
    reader = spark.readStream.schema(RAW_REVIEWS).option("maxFileAge", "36500d")
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def _start(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str,
           available_now: bool, name: str | None) -> StreamingQuery:
    writer = (df.writeStream.foreachBatch(sink).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_review_ingest(raw: DataFrame, table: str, stats: str, checkpoint: str,
                        available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Append cleaned, typed review rows to ``table`` and per-batch decode counts to ``stats``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        # One pass per batch: the decode counts are observed while the rows are written.
        rows, observation = observed_ingest(batch, clean_reviews, REVIEW_NESTED, f"ingest_batch_{batch_id}")
        _write_batch(rows, table, batch_id)
        values = observation.get
        stats_row = batch.sparkSession.createDataFrame(
            [(int(values["rows"]), int(values["present_helpful"]), int(values["undecodable_helpful"]))],
            "rows bigint, helpful_present bigint, helpful_undecodable bigint")
        _write_batch(stats_row, stats, batch_id)
    return _start(raw, sink, checkpoint, "append", available_now, name)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The typed review rows written so far by :func:`start_review_ingest`."""
    schema = T.StructType(TYPED_REVIEWS.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        rows = spark.read.schema(schema).parquet(table)
    except Exception as exc:
        if not _missing_path(exc):
            raise
        rows = spark.createDataFrame([], schema)
    return rows.select(*TYPED_REVIEWS.fieldNames())


def start_running_aggregate(rows: DataFrame, keys: Sequence[str], aggs: Sequence[Column], changes: str,
                            checkpoint: str, available_now: bool = True, name: str | None = None,
                            snapshots: str | None = None, snapshot_every: int = 0) -> StreamingQuery:
    """Keep ``aggs`` per ``keys`` in the state store; log each batch's updated keys to ``changes``.

    With ``snapshots`` and ``snapshot_every`` > 0, every that many batches the
    batch function also writes a snapshot of the whole state right after its
    own change-log partition, so a snapshot never sees a half-written batch.
    """
    running = rows.groupBy(*keys).agg(*aggs)
    values = [c for c in running.columns if c not in keys]

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, changes, batch_id)
        if snapshots and snapshot_every > 0 and batch_id % snapshot_every == snapshot_every - 1:
            snapshot_state(batch.sparkSession, changes, snapshots, keys, values)
    return _start(running, sink, checkpoint, "update", available_now, name)


def _missing_path(exc: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(exc)


def _log(spark: SparkSession, path: str, schema: str | None) -> DataFrame:
    """A change log read with its schema; empty when the stream has written nothing yet."""
    try:
        return spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)
    except Exception as exc:
        if schema and _missing_path(exc):
            return spark.createDataFrame([], schema)
        raise


def _latest(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _last_snapshot(spark: SparkSession, snapshots: str | None, schema: str | None) -> int | None:
    if not snapshots:
        return None
    try:
        return _log(spark, snapshots, schema).agg(F.max(BATCH_COLUMN)).first()[0]
    except Exception as exc:
        if _missing_path(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def latest_state(spark: SparkSession, changes: str, keys: Sequence[str], values: Sequence[str],
                 schema: str | None = None, snapshots: str | None = None) -> DataFrame:
    """The current value of every key: the row of its highest batch.

    With ``snapshots`` (see :func:`snapshot_state`), only the newest snapshot
    and the change-log batches after it are read; the batch partition filter
    prunes older batch folders at listing time.
    """
    upto = _last_snapshot(spark, snapshots, schema)
    log = _log(spark, changes, schema)
    if upto is None:
        return _latest(log, keys, values)
    snap = _log(spark, snapshots, schema).where(F.col(BATCH_COLUMN) == upto)
    recent = log.where(F.col(BATCH_COLUMN) > upto)
    return _latest(snap.unionByName(recent), keys, values)


def snapshot_state(spark: SparkSession, changes: str, snapshots: str, keys: Sequence[str],
                   values: Sequence[str], schema: str | None = None) -> int | None:
    """Write the current state of every key as ``snapshots/batch=<last batch>``; return that batch.

    Readers then skip every change-log batch up to it, so reading the state
    of a long-running stream costs one snapshot plus the recent batches. The
    snapshot is written with overwrite, so repeating it is harmless.
    """
    last = _log(spark, changes, schema).agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None or last == _last_snapshot(spark, snapshots, schema):
        return last
    state = latest_state(spark, changes, keys, values, schema, snapshots)
    state.write.mode("overwrite").parquet(f"{snapshots}/{BATCH_COLUMN}={last}")
    return last


ARRIVAL_SCHEMA = "rows bigint, newest_day date, late_rows bigint, batch bigint"


def start_arrival_log(raw: DataFrame, arrivals: str, checkpoint: str, available_now: bool = True,
                      name: str | None = None) -> StreamingQuery:
    """Log, per micro-batch, its rows, its newest UTC review day and how many of its rows are late.

    A row is late when its review day is older than the newest day of any
    earlier batch. Earlier batches are read from the log itself (only batches
    with a smaller id), so a replayed batch computes the same figures and
    overwrites its own entry. Late rows still count in their own day in the
    running daily counts; this log makes their number visible.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = _log(spark, arrivals, ARRIVAL_SCHEMA).where(F.col(BATCH_COLUMN) < batch_id)
        newest_before = earlier.agg(F.max("newest_day")).first()[0]
        day = utc_day("unixReviewTime")
        late = (day < F.lit(newest_before)) if newest_before is not None else F.lit(False)
        entry = batch.agg(F.count(F.lit(1)).alias("rows"), F.max(day).alias("newest_day"),
                          F.count_if(late).alias("late_rows"))
        _write_batch(entry.coalesce(1), arrivals, batch_id)
    return _start(raw, sink, checkpoint, "append", available_now, name)


def read_arrivals(spark: SparkSession, arrivals: str) -> DataFrame:
    """The arrival log: one row per micro-batch."""
    return _log(spark, arrivals, ARRIVAL_SCHEMA).select(BATCH_COLUMN, "rows", "newest_day", "late_rows")


# Bursts and alerts --------------------------------------------------------------

EVENT_SCHEMA = "asin string, unixReviewTime double, reviewerID string, reviews bigint, ratings bigint, total double, batch bigint"
MONTH_SCHEMA = "asin string, month date, reviews bigint, ratings bigint, total double, batch bigint"
ALERT_SCHEMA = "asin string, month date, alert string, mean_rating double, earlier_mean double, batch bigint"


def start_event_log(raw: DataFrame, events: str, checkpoint: str, available_now: bool = True,
                    name: str | None = None) -> StreamingQuery:
    """Log each batch's reviews, summed per product, time and reviewer. Nothing else is kept between batches."""
    return _start(raw, lambda batch, batch_id: _write_batch(review_events(batch), events, batch_id), checkpoint, "append",
                  available_now, name)


def read_events(spark: SparkSession, events: str) -> DataFrame:
    """The logged events of all batches; late ones simply add to their time."""
    return _log(spark, events, EVENT_SCHEMA).drop(BATCH_COLUMN)


def start_product_alerts(raw: DataFrame, months: str, alerts: str, checkpoint: str, available_now: bool = True,
                         name: str | None = None) -> StreamingQuery:
    """Keep every product's months up to date and log the warnings that each batch changes.

    A warning is logged once, by the batch that raises it. One that late reviews disprove is logged
    again, without an ``alert``. A batch compares with the log of earlier batches only, so when it is
    replayed after a stop it writes the same entries in place of its own.
    """
    rows, aggs = monthly_reviews(raw)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_batch(batch, months, batch_id)
        now = product_alerts(_latest(_log(spark, months, MONTH_SCHEMA), MONTH_KEYS, MONTH_VALUES))
        before = _latest(_log(spark, alerts, ALERT_SCHEMA).where(F.col(BATCH_COLUMN) < batch_id), MONTH_KEYS, ALERT_VALUES)
        new, old = (F.struct(*[F.col(f"{side}.{v}") for v in ALERT_VALUES]) for side in ("new", "old"))
        same_key = (F.col("new.asin") == F.col("old.asin")) & (F.col("new.month") == F.col("old.month"))
        changed = (now.alias("new").join(before.alias("old"), same_key, "full").where(~new.eqNullSafe(old))
                   .select(*[F.coalesce(f"new.{k}", f"old.{k}").alias(k) for k in MONTH_KEYS], *[F.col(f"new.{v}") for v in ALERT_VALUES]))
        _write_batch(changed, alerts, batch_id)
    return _start(rows.groupBy(*MONTH_KEYS).agg(*aggs), sink, checkpoint, "update", available_now, name)


def current_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """The warnings that hold now: asin, month, alert, mean_rating and earlier_mean."""
    return _latest(_log(spark, alerts, ALERT_SCHEMA), MONTH_KEYS, ALERT_VALUES).where("alert IS NOT NULL")


# Running aggregates -----------------------------------------------------------

def _rating() -> Column:
    return F.when(is_known("overall"), F.col("overall"))


PROFILE_VALUES = ("number_products_rated", "avg_ratings", "reviewing_since", "helpful_votes", "total_votes")
PROFILE_SCHEMA = ("reviewerID string, number_products_rated bigint, avg_ratings double, "
                  "reviewing_since bigint, helpful_votes bigint, total_votes bigint, batch bigint")


def reviewer_profile_rows(raw: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Input rows and aggregates of the running reviewer profile (same rules as the batch profile)."""
    votes = parse_votes("helpful")
    rows = (raw.where(F.col("reviewerID").isNotNull())
            .select("reviewerID", "asin", _rating().alias("rating"),
                    epoch_year("unixReviewTime").alias("year"),
                    helpful_votes(votes).alias("h"), total_votes(votes).alias("t")))
    aggs = [F.count("asin").alias("number_products_rated"), F.avg("rating").alias("avg_ratings"),
            F.min("year").cast("bigint").alias("reviewing_since"),
            F.coalesce(F.sum("h"), F.lit(0)).cast("bigint").alias("helpful_votes"),
            F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("total_votes")]
    return rows, aggs


PRODUCT_RATING_VALUES = ("countRating", "meanRating")
PRODUCT_RATING_SCHEMA = "asin string, countRating bigint, meanRating double, batch bigint"


def product_rating_rows(raw: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Input rows and aggregates of the running per-product rating count and mean."""
    rows = raw.where(F.col("asin").isNotNull()).select("asin", _rating().alias("rating"))
    return rows, [F.count("rating").alias("countRating"), F.avg("rating").alias("meanRating")]


DAILY_VALUES = ("reviews", "ratings", "mean_rating")
DAILY_SCHEMA = "review_day date, reviews bigint, ratings bigint, mean_rating double, batch bigint"


def daily_count_rows(raw: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Input rows and aggregates of the running per-UTC-day review count and mean rating."""
    rows = (raw.select(utc_day("unixReviewTime").alias("review_day"), _rating().alias("rating"))
            .where(F.col("review_day").isNotNull()))
    return rows, [F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("ratings"),
                  F.avg("rating").alias("mean_rating")]


# Reference SQL (DuckDB dialect) over the raw review table, stating each stream's final state.

PRODUCT_RATING_STREAM_SQL = """
SELECT asin, count(CASE WHEN NOT isnan(overall) THEN 1 END)::BIGINT AS countRating,
       avg(CASE WHEN NOT isnan(overall) THEN overall END) AS meanRating
FROM user_reviews WHERE asin IS NOT NULL GROUP BY asin
"""

DAILY_REVIEW_COUNTS_SQL = """
SELECT (DATE '1970-01-01' + floor(unixReviewTime / 86400)::INTEGER) AS review_day,
       count(*)::BIGINT AS reviews,
       count(CASE WHEN NOT isnan(overall) THEN 1 END)::BIGINT AS ratings,
       avg(CASE WHEN NOT isnan(overall) THEN overall END) AS mean_rating
FROM user_reviews WHERE NOT isnan(unixReviewTime)
GROUP BY 1
"""
