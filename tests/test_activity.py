"""Activity in ranges of days, from stored daily summaries."""

from __future__ import annotations

import datetime as dt
import random

from reviewlens import jobs
from reviewlens.plans.activity import activity_in_ranges, daily_activity, merged_activity

DAY = dt.date(1970, 1, 1)


def _close(found: int, exact: int) -> bool:
    return abs(found - exact) <= max(1, 0.05 * exact)


def _exact(rows, first, last):
    inside = [(r, a) for r, a, t in rows if t is not None and t == t and first <= DAY + dt.timedelta(days=int(t // 86400)) <= last]
    return len(inside), len({r for r, _ in inside}), len({a for _, a in inside if a is not None})


def test_every_range_is_close_and_late_reviews_merge(spark):
    choose = random.Random(8)
    rows = [(f"r{choose.randrange(6000)}", choose.choice([None, f"p{choose.randrange(900)}"]), 86400.0 * choose.randrange(-40, 90) + choose.choice([0, 86399]))
            for _ in range(12_000)]
    rows += rows[:500] + [("r", "p", None), ("r", "p", float("nan"))]
    schema = "reviewerID string, asin string, unixReviewTime double"
    old, new = (daily_activity(spark.createDataFrame(part, schema)) for part in (rows[:7000], rows[7000:]))
    wanted = {(DAY + dt.timedelta(days=a), DAY + dt.timedelta(days=b)) for a in range(-45, 95, 7) for b in (a, a + 1, a + 6, a + 31, a + 500)}
    wanted |= {(dt.date(1, 1, 1), dt.date(9999, 12, 31)), (DAY, DAY - dt.timedelta(days=3)), (dt.date(2030, 1, 1), dt.date(2031, 1, 1))}
    ranges = spark.createDataFrame([*wanted, *list(wanted)[:5]], "first_day date, last_day date")
    found = activity_in_ranges(merged_activity(old, new), ranges).collect()
    assert {(r.first_day, r.last_day) for r in found} == wanted and len(found) == len(wanted)
    for r in found:
        reviews, reviewers, products = _exact(rows, r.first_day, r.last_day)
        assert r.reviews == reviews and _close(r.reviewers, reviewers) and _close(r.products, products)


def test_job_covers_the_month_before_every_day(spark, sf0001):
    rows = [tuple(r) for r in jobs.raw_reviews(spark, sf0001, ["reviewerID", "asin", "unixReviewTime"]).collect()]
    found = jobs.active_reviewers(spark, sf0001).collect()
    assert len({r.last_day for r in found}) == len(found) == len({t // 86400 for *_, t in rows if t is not None and t == t})
    for r in found[::7]:
        assert (r.last_day - r.first_day).days == 29
        reviews, reviewers, products = _exact(rows, r.first_day, r.last_day)
        assert r.reviews == reviews and _close(r.reviewers, reviewers) and _close(r.products, products)
