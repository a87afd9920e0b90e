"""Calendar and duration expressions: the week rule, job time and range membership."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopcost.config import DateRange


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(text: str) -> Column:
    """A naive timestamp literal; the cast from text does not depend on the time zone."""
    return F.lit(text).cast("timestamp_ntz")


def week_no(ts: Column | str) -> Column:
    """Week of the year, weeks starting on Sunday; days before the first Sunday are week 1.

    This is the C ``%U`` week plus one, so it ranges from 1 to 54. ``weekofyear`` (ISO weeks
    starting on Monday) is a different calendar.
    """
    ts = _c(ts)
    return (F.floor((F.dayofyear(ts) + 7 - F.dayofweek(ts)) / 7) + 1).cast("int")


def week_start(ts: Column | str) -> Column:
    """The Sunday that starts the week of ``ts``, for histories spanning several years."""
    d = F.to_date(_c(ts))
    return F.date_sub(d, F.dayofweek(d) - 1)


def duration_s(start: Column | str, end: Column | str) -> Column:
    """End minus start in seconds, microseconds kept; negative when the end comes first."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(1_000_000.0)


def to_minutes(seconds: Column | str, legacy: bool = False) -> Column:
    """Seconds to minutes. ``legacy`` drops whole days and fractions of a second."""
    seconds = _c(seconds)
    if legacy:
        return F.pmod(F.floor(seconds), F.lit(86400)) / F.lit(60.0)
    return seconds / F.lit(60.0)


def within(start: Column | str, end: Column | str, rng: DateRange) -> Column:
    """Laser and bending rule: the job lies wholly inside the range, bounds included."""
    return (_c(start) >= ts_literal(rng.start)) & (_c(end) <= ts_literal(rng.end))


def ended_in(end: Column | str, rng: DateRange) -> Column:
    """Welding rule: the job ends inside the range, whenever it began."""
    return _c(end).between(ts_literal(rng.start), ts_literal(rng.end))


def range_rule(process: str, start: Column | str, end: Column | str, rng: DateRange) -> Column:
    """The range test of ``process`` as plain comparisons, null for a job without an end.

    Used as a filter it reaches the Parquet reader as pushed filters (a null drops the row).
    """
    return ended_in(end, rng) if process == "welding" else within(start, end, rng)


def kept_flag(process: str, start: Column | str, end: Column | str, rng: DateRange) -> Column:
    """Boolean range membership for ``process``; a job without an end is never kept."""
    return F.coalesce(range_rule(process, start, end, rng), F.lit(False))
