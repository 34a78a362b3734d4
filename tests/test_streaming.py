"""Streams over arriving review files: final state equals the batch result, across restarts and replays."""

from __future__ import annotations

import glob
import os
import tempfile

import pandas as pd
import pytest

from reviewlens.plans import alerts, bursts, ingest, profiles
from reviewlens.sources.tables import raw_reviews
from reviewlens.streaming import reviews as rs

from .compare import duck_rows, same_rows, spark_rows


def _write_parts(reviews: pd.DataFrame, folder: str, parts: list[int]) -> None:
    """Write the chosen slices as separate files, newest days first, so older rows arrive late."""
    ordered = reviews.sort_values("unixReviewTime", ascending=False, na_position="first")
    chunks = [ordered.iloc[i::4] for i in range(4)]
    for i in parts:
        chunks[i].to_parquet(os.path.join(folder, f"part-{i}.parquet"), index=False)


def _undo_last_commit(checkpoint: str) -> None:
    """Forget that the last micro-batch finished, as if the job died right after writing it."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="reviewlens-stream-")


@pytest.fixture(scope="module")
def review_frame(sf0001):
    return pd.read_parquet(os.path.join(sf0001, "user_reviews.parquet"))


def _run_ingest(spark, src, out, ckpt):
    rs.start_review_ingest(rs.review_stream(spark, src, max_files_per_trigger=1), f"{out}/table",
                           f"{out}/stats", ckpt).awaitTermination()


def test_ingest_stream_survives_restart_and_replay(spark, scratch, review_frame, sf0001):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    _write_parts(review_frame, src, [0, 1])
    _run_ingest(spark, src, out, ckpt)
    _write_parts(review_frame, src, [2, 3])
    _run_ingest(spark, src, out, ckpt)
    _undo_last_commit(ckpt)
    _run_ingest(spark, src, out, ckpt)
    got = spark_rows(rs.read_ingested(spark, f"{out}/table"))
    expected = spark_rows(ingest.clean_reviews(raw_reviews(spark, sf0001)))
    ok, why = same_rows(got, expected)
    assert ok, why
    stats = spark.read.parquet(f"{out}/stats").groupBy().sum("rows").first()[0]
    assert stats == len(review_frame)


def test_running_profile_equals_batch_profile(spark, scratch, review_frame, sf0001):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)

    def run():
        rows, aggs = rs.reviewer_profile_rows(rs.review_stream(spark, src, max_files_per_trigger=1))
        rs.start_running_aggregate(rows, ["reviewerID"], aggs, out, ckpt).awaitTermination()

    snaps = os.path.join(scratch, "snapshots")
    _write_parts(review_frame, src, [0, 1, 2])
    run()
    assert rs.snapshot_state(spark, out, snaps, ["reviewerID"], rs.PROFILE_VALUES, rs.PROFILE_SCHEMA) == 2
    _undo_last_commit(ckpt)
    _write_parts(review_frame, src, [3])
    run()
    got = rs.latest_state(spark, out, ["reviewerID"], rs.PROFILE_VALUES, rs.PROFILE_SCHEMA, snaps)
    expected = profiles.reviewer_profile(raw_reviews(spark, sf0001))
    ok, why = same_rows(spark_rows(got), spark_rows(expected.select(*got.columns)), rel=1e-12, abs_=1e-12)
    assert ok, why


def test_daily_counts_count_late_rows(spark, scratch, review_frame, sf0001):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    _write_parts(review_frame, src, [0, 1, 2, 3])
    rows, aggs = rs.daily_count_rows(rs.review_stream(spark, src, max_files_per_trigger=1))
    rs.start_running_aggregate(rows, ["review_day"], aggs, out, ckpt).awaitTermination()
    got = rs.latest_state(spark, out, ["review_day"], rs.DAILY_VALUES, rs.DAILY_SCHEMA)
    assert got.groupBy().sum("reviews").first()[0] == int(review_frame.unixReviewTime.notna().sum())
    days = pd.to_datetime(review_frame.unixReviewTime, unit="s").dt.date
    expected = review_frame.assign(day=days).groupby("day").agg(
        reviews=("overall", "size"), ratings=("overall", "count"), mean_rating=("overall", "mean")).reset_index()
    ok, why = same_rows(spark_rows(got), [tuple(r) for r in expected.itertuples(index=False)],
                        rel=1e-12, abs_=1e-12)
    assert ok, why


def test_snapshots_taken_inside_batches(spark, scratch, review_frame, sf0001):
    src, out, ckpt, snaps = (os.path.join(scratch, d) for d in ("src", "out", "ckpt", "snaps"))
    os.makedirs(src)
    _write_parts(review_frame, src, [0, 1, 2, 3])
    rows, aggs = rs.product_rating_rows(rs.review_stream(spark, src, max_files_per_trigger=1))
    rs.start_running_aggregate(rows, ["asin"], aggs, out, ckpt, snapshots=snaps, snapshot_every=2).awaitTermination()
    assert sorted(r[0] for r in spark.read.parquet(snaps).select("batch").distinct().collect()) == [1, 3]
    got = rs.latest_state(spark, out, ["asin"], rs.PRODUCT_RATING_VALUES, rs.PRODUCT_RATING_SCHEMA, snaps)
    from pyspark.sql import functions as F
    from reviewlens.functions.cleaning import is_known
    expected = (raw_reviews(spark, sf0001).where(F.col("asin").isNotNull()).groupBy("asin")
                .agg(F.count(F.when(is_known("overall"), 1)).alias("countRating"),
                     F.avg(F.when(is_known("overall"), F.col("overall"))).alias("meanRating")))
    ok, why = same_rows(spark_rows(got), spark_rows(expected), rel=1e-12, abs_=1e-12)
    assert ok, why


def test_stream_jobs_equal_their_batch_counterparts(spark, sf0001):
    from reviewlens import jobs
    pairs = [(jobs.review_ingest_stream, jobs.ingest_reviews), (jobs.reviewer_profile_stream, jobs.reviewer_profile)]
    for stream_job, batch_job in pairs:
        got, expected = stream_job(spark, sf0001), batch_job(spark, sf0001)
        ok, why = same_rows(spark_rows(got), spark_rows(expected.select(*got.columns)), rel=1e-12, abs_=1e-12)
        assert ok, (stream_job.__name__, why)
    # A second run over the same input finds nothing new and returns the same state.
    again = jobs.reviewer_profile_stream(spark, sf0001)
    ok, why = same_rows(spark_rows(again), spark_rows(jobs.reviewer_profile(spark, sf0001).select(*again.columns)),
                        rel=1e-12, abs_=1e-12)
    assert ok, why


def test_arrival_log_counts_late_rows(spark, scratch, review_frame):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "arrivals", "ckpt"))
    os.makedirs(src)
    _write_parts(review_frame, src, [0, 1, 2, 3])
    rs.start_arrival_log(rs.review_stream(spark, src, max_files_per_trigger=1), out, ckpt).awaitTermination()
    log = sorted(rs.read_arrivals(spark, out).collect(), key=lambda r: r.batch)
    # Brute force over the files in arrival order (the file source takes them by name here).
    files = [pd.read_parquet(os.path.join(src, f"part-{i}.parquet")) for i in range(4)]
    days = [pd.to_datetime(f.unixReviewTime, unit="s").dt.date for f in files]
    newest = None
    for r, d in zip(log, days):
        expected_late = 0 if newest is None else int((d.dropna() < newest).sum())
        assert (r.rows, r.late_rows) == (len(d), expected_late)
        newest = max(x for x in [newest, d.dropna().max()] if x is not None)
    assert sum(r.late_rows for r in log) > 0


def test_stream_jobs_read_a_folder_of_part_files(spark, sf0001):
    import tempfile as tf
    from reviewlens import jobs
    root = tf.mkdtemp(prefix="reviewlens-parts-")
    raw_reviews(spark, sf0001).repartition(3).write.parquet(os.path.join(root, "user_reviews.parquet"))
    got = jobs.review_ingest_stream(spark, root)
    ok, why = same_rows(spark_rows(got), spark_rows(jobs.ingest_reviews(spark, sf0001)))
    assert ok, why


def test_a_file_much_older_than_the_newest_still_counts(spark, tmp_path):
    import os
    import time

    from reviewlens.schemas import RAW_REVIEWS
    from reviewlens.streaming.reviews import review_stream

    inbox, table = tmp_path / "in", str(tmp_path / "out")

    def deliver(name, rows, days_ago):
        source = str(tmp_path / name)
        spark.createDataFrame([(f"A{i}",) + (None,) * (len(RAW_REVIEWS) - 1) for i in range(rows)], RAW_REVIEWS).coalesce(1).write.parquet(source)
        part = next(f for f in os.listdir(source) if f.endswith(".parquet"))
        inbox.mkdir(exist_ok=True)
        (inbox / f"{name}.parquet").write_bytes(open(f"{source}/{part}", "rb").read())
        os.utime(inbox / f"{name}.parquet", (time.time() - days_ago * 86_400,) * 2)
        (review_stream(spark, str(inbox)).writeStream.option("checkpointLocation", str(tmp_path / "state"))
         .trigger(availableNow=True).start(table, format="parquet").awaitTermination())

    deliver("first", 10, 0)
    deliver("late", 5, 10)
    assert spark.read.parquet(table).count() == 15


@pytest.fixture(scope="module")
def larger_frame(sf001):
    return pd.read_parquet(os.path.join(sf001, "user_reviews.parquet"))


@pytest.mark.parametrize("parts", [([0, 1, 2, 3],), ([3], [0, 1], [2])])
def test_bursts_do_not_depend_on_arrival(spark, scratch, larger_frame, sf001, parts):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    for some in parts:
        _write_parts(larger_frame, src, some)
        rs.start_event_log(rs.review_stream(spark, src, max_files_per_trigger=1), out, ckpt).awaitTermination()
    _undo_last_commit(ckpt)
    rs.start_event_log(rs.review_stream(spark, src, max_files_per_trigger=1), out, ckpt).awaitTermination()
    got = spark_rows(bursts.review_bursts(rs.read_events(spark, out)))
    expected = duck_rows(sf001, bursts.REVIEW_BURSTS_SQL, ["asin", "burst_start", "burst_end", "reviews", "reviewers", "mean_rating"])
    ok, why = same_rows(got, expected)
    assert got and ok, why


def test_each_alert_is_raised_once_across_restarts(spark, scratch, larger_frame, sf001):
    src, months, out, ckpt = (os.path.join(scratch, d) for d in ("src", "months", "alerts", "ckpt"))
    os.makedirs(src)
    run = lambda: rs.start_product_alerts(rs.review_stream(spark, src, max_files_per_trigger=1), months, out, ckpt).awaitTermination()
    _write_parts(larger_frame, src, [0, 1])
    run()
    _undo_last_commit(ckpt)
    _write_parts(larger_frame, src, [2, 3])
    run()
    columns = ["asin", "month", "alert", "mean_rating", "earlier_mean"]
    ok, why = same_rows(spark_rows(rs.current_alerts(spark, out).select(columns)), duck_rows(sf001, alerts.PRODUCT_ALERTS_SQL, columns))
    assert ok, why
    log = spark.read.parquet(out).orderBy("batch").collect()
    state = {}
    for r in log:  # every entry changes something: no alert is raised or taken back twice
        new = (r.alert, r.mean_rating, r.earlier_mean)
        assert state.get((r.asin, r.month), (None, None, None)) != new
        state[r.asin, r.month] = new
    assert any(r.alert is None for r in log)  # late reviews disproved some
