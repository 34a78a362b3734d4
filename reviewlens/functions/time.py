"""Epoch-time reductions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import YEAR_SECONDS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_year(c: Column | str) -> Column:
    """Year by a fixed-length year of 365.2422 days counted from 1970.

    ``floor(t / 31558149.7632) + 1970``. Because the fixed year drifts from
    the calendar, some 1 January midnights fall in the previous year. NULL for
    NULL or NaN input.
    """
    c = _col(c)
    return F.when(~F.isnan(c), (F.floor(c / F.lit(YEAR_SECONDS)) + F.lit(1970)))


def utc_day(c: Column | str) -> Column:
    """The UTC calendar day of epoch seconds, independent of the session time zone."""
    c = _col(c)
    return F.when(~F.isnan(c), F.date_from_unix_date(F.floor(c / F.lit(86400)).try_cast("int")))


def calendar_year(c: Column | str) -> Column:
    """The UTC calendar year of epoch seconds; NULL for NULL or NaN input."""
    return F.year(utc_day(c))
