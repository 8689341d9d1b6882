"""Time expressions.  Jobs run with the session zone set to UTC
(``tagtide.session.configure``), so dates and months below are UTC ones."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtide.config import MAX_EPOCH, MIN_EPOCH, UTC


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day(ts: str | Column) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(_c(ts))


def month_start(ts: str | Column) -> Column:
    """First day of the month, as a DATE."""
    return F.trunc(_c(ts), "month")


def month_start_ts(ts: str | Column) -> Column:
    """First instant of the month, as a TIMESTAMP."""
    return F.date_trunc("month", _c(ts))


def start_of(d: _dt.date | _dt.datetime) -> Column:
    """Literal timestamp for midnight UTC of a date, or an aware datetime as given.

    Comparing the raw timestamp column with such a literal keeps the filter
    pushable to the Parquet scan, unlike a filter on ``to_date(ts)``.
    """
    if isinstance(d, _dt.datetime):
        if d.tzinfo is None:
            d = d.replace(tzinfo=UTC)
        return F.lit(d)
    return F.lit(_dt.datetime(d.year, d.month, d.day, tzinfo=UTC))


def on_or_after_day(ts: str | Column, d: _dt.date) -> Column:
    """``to_date(ts) >= d`` written as a timestamp bound; NULL dates drop out."""
    return _c(ts) >= start_of(d)


def before_day(ts: str | Column, d: _dt.date) -> Column:
    return _c(ts) < start_of(d)


def epoch_in_range(epoch: str | Column) -> Column:
    """Epoch seconds that Spark can turn into a timestamp (years 1 to 9999)."""
    e = _c(epoch)
    return (e >= F.lit(MIN_EPOCH)) & (e <= F.lit(MAX_EPOCH))


def epoch_to_ts(epoch: str | Column) -> Column:
    """Epoch seconds to a timestamp; out-of-range values give NULL instead of failing."""
    e = _c(epoch)
    return F.when(epoch_in_range(e), F.timestamp_seconds(e))
