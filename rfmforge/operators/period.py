"""Analysis periods and the rows that fall in them.

A period is an inclusive range of dates.  Its start is midnight of the
start date.  Its end is midnight of the end date, so later rows on that day
fall out, unless ``whole_end_day`` is set, in which case everything before
midnight of the next day counts.  Explicit bounds may carry a time of day instead.  NULL times are never in a period.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _date(value: dt.date | str) -> dt.date:
    """The value as a date, or as a datetime if it has a time of day other than midnight."""
    if isinstance(value, str):
        text = value.strip()
        value = dt.date.fromisoformat(text) if len(text) <= 10 else dt.datetime.fromisoformat(text)
    if isinstance(value, dt.datetime) and value.time() == dt.time():
        return value.date()
    return value


def _day(value: dt.date) -> dt.date:
    return value.date() if isinstance(value, dt.datetime) else value


def ts_literal(day: dt.date) -> Column:
    """A datetime, or midnight of a date, as a zone-free timestamp literal."""
    at = day if isinstance(day, dt.datetime) else dt.datetime.combine(day, dt.time())
    return F.lit(at.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


@dataclass(frozen=True)
class Period:
    """A resolved analysis period with concrete dates, and times of day where its bounds carry them."""

    start: dt.date
    end: dt.date
    whole_end_day: bool = False
    start_time: dt.datetime | None = None
    end_time: dt.datetime | None = None

    def start_ts(self) -> Column:
        return ts_literal(self.start_time or self.start)

    def end_exclusive(self) -> dt.date | None:
        """First midnight after the period when the whole end day counts."""
        return self.end + dt.timedelta(days=1) if self.whole_end_day else None

    def upper(self, ts: Column) -> Column:
        """True for times at or before the period's end bound."""
        if self.whole_end_day:
            return ts < ts_literal(self.end + dt.timedelta(days=1))
        return ts <= ts_literal(self.end_time or self.end)

    def contains(self, ts: Column) -> Column:
        """True for times inside the period (NULL times give NULL, which filters out)."""
        return (ts >= self.start_ts()) & self.upper(ts)

    def start_lit(self) -> Column:
        return F.lit(self.start)

    def end_lit(self) -> Column:
        return F.lit(self.end)


def explicit(start: dt.date | str, end: dt.date | str, whole_end_day: bool = False) -> Period:
    """A fixed period from two dates or datetimes, both bounds inclusive.

    ``whole_end_day`` counts the end's day in full, whatever its time.
    """
    bounds = _date(start), _date(end)
    first, last = (b if isinstance(b, dt.datetime) else dt.datetime.combine(b, dt.time()) for b in bounds)
    if _day(last) < _day(first) or (last < first and not whole_end_day):
        raise ValueError(f"period starts after it ends: {bounds[0]} > {bounds[1]}")
    start_time, end_time = (b if isinstance(b, dt.datetime) else None for b in bounds)
    return Period(_day(first), _day(last), whole_end_day, start_time, end_time)


def newest_date(tx: DataFrame) -> dt.date | None:
    """Calendar date of the latest non-null ``tranx_date`` (one small aggregate action)."""
    row = tx.agg(F.max("tranx_date").cast("date").alias("d")).first()
    return row["d"] if row else None


def trailing(tx: DataFrame, days: int, whole_end_day: bool = True) -> Period | None:
    """The ``days`` days before the newest sale in ``tx`` and that sale's day.

    The period spans ``days + 1`` dates.  None when ``tx`` has no time.
    """
    if int(days) != days or days <= 0:
        raise ValueError(f"trailing days must be a positive whole number, not {days!r}")
    end = newest_date(tx)
    if end is None:
        return None
    return Period(end - dt.timedelta(days=int(days)), end, whole_end_day)


def resolve(
    tx: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    days: int | str | None = None,
    whole_end_day: bool | None = None,
) -> Period | None:
    """Period from explicit dates or trailing days; ``days`` wins when both are given."""
    if days is not None:
        return trailing(tx, int(days), True if whole_end_day is None else whole_end_day)
    if start is None or end is None:
        raise ValueError("a period needs start and end dates, or trailing days")
    return explicit(start, end, bool(whole_end_day))


def in_period(tx: DataFrame, period: Period) -> DataFrame:
    """Rows inside the period, each carrying the period's ``start_date`` and ``end_date``."""
    return tx.where(period.contains(F.col("tranx_date"))).withColumns(
        {"start_date": period.start_lit(), "end_date": period.end_lit()}
    )
