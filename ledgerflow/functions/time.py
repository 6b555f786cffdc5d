"""Time-zone-safe conversions between instants and UTC wall-clock time.

Change documents carry ISO-8601 text with offsets; staged tables keep
``TIMESTAMP_NTZ`` values that read as UTC wall-clock time.  Casting text
straight to ``timestamp_ntz`` would drop the offset, and casting an instant
to ``timestamp_ntz`` would use the session time zone, so every conversion
here goes through microseconds since the epoch instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant_to_utc(ts: Column | str) -> Column:
    """An instant (``TIMESTAMP``) as UTC wall-clock time (``TIMESTAMP_NTZ``)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch_ntz())


def text_to_utc(text: Column | str) -> Column:
    """ISO-8601 text with an offset as UTC wall-clock time.

    ``2026-02-08T23:30:00-05:00`` becomes ``2026-02-09 04:30:00``.
    """
    return instant_to_utc(_col(text).cast("timestamp"))


def epoch_ms_to_utc(ms: Column | str) -> Column:
    """Milliseconds since 1970-01-01 UTC as UTC wall-clock time."""
    return F.timestamp_add("MILLISECOND", _col(ms).cast("bigint"), _epoch_ntz())


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return instant_to_utc(ts).cast("date")


def utc_hour_start(ts: Column | str) -> Column:
    """An instant truncated to the start of its UTC hour (still an instant)."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def utc_instant(value: dt.datetime) -> Column:
    """A literal instant; a naive ``datetime`` is read as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def utc_wallclock(value: dt.datetime) -> Column:
    """A literal UTC wall-clock time (``TIMESTAMP_NTZ``); an aware
    ``datetime`` is first converted to UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_micros(wallclock: Column | str) -> Column:
    """Microseconds since the epoch of a UTC wall-clock time
    (``TIMESTAMP_NTZ``), independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(wallclock))


def first_run_after(instant: Column | str, first_run: dt.datetime, every: dt.timedelta) -> Column:
    """Index of the first of the evenly spaced runs ``first_run + k * every``
    that starts strictly after ``instant``."""
    first_us = int(first_run.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    since = F.unix_micros(_col(instant)) - F.lit(first_us)
    k = F.floor(since / F.lit(int(every.total_seconds()) * 1_000_000)) + 1
    return F.when(since < 0, F.lit(0)).otherwise(k).cast("int")


def runs_after(instant: Column | str, first_run: dt.datetime, every: dt.timedelta, runs: int) -> Column:
    """Indices of the evenly spaced runs ``first_run + k * every`` (k < runs)
    that start strictly after ``instant``: a suffix of the run list, as an
    array to explode (empty when every run started before it)."""
    k0 = first_run_after(instant, first_run, every)
    return F.when(k0 <= runs - 1, F.sequence(k0, F.lit(runs - 1))).otherwise(F.array().cast("array<int>"))


def as_of_date(value: dt.date | None = None) -> Column:
    """The reconciliation's as-of date: the given run date, else today."""
    return F.lit(value) if value is not None else F.current_date()
