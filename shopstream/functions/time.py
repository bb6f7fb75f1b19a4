"""Time helpers: ``timestamp_ntz`` literals, periods and calendar keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(value: str) -> Column:
    """A ``timestamp_ntz`` literal such as ``ts("2012-04-12 00:00:00")``.

    A bare date means its midnight. The literal is zone-free, so comparing it
    with a ``timestamp_ntz`` column never depends on the session time zone.
    """
    if len(value) <= 10:
        value = f"{value} 00:00:00"
    return F.lit(value).cast("timestamp_ntz")


@dataclass(frozen=True)
class Period:
    """A time range whose ends are each open, closed or absent.

    ``Period.before("2012-04-12")`` is ``t < 2012-04-12 00:00:00``;
    ``Period.closed(lo, hi)`` is ``lo <= t <= hi``; ``Period.open(lo, hi)`` is
    ``lo < t < hi``. A NULL time never falls inside a bounded period.
    """

    start: str | None = None
    end: str | None = None
    start_closed: bool = True
    end_closed: bool = False

    @classmethod
    def before(cls, end: str) -> "Period":
        return cls(None, end, True, False)

    @classmethod
    def closed(cls, start: str, end: str) -> "Period":
        return cls(start, end, True, True)

    @classmethod
    def open(cls, start: str, end: str) -> "Period":
        return cls(start, end, False, False)

    @classmethod
    def half_open(cls, start: str, end: str) -> "Period":
        return cls(start, end, True, False)

    @classmethod
    def always(cls) -> "Period":
        return cls()

    def contains(self, col: Column | str) -> Column:
        """Predicate ``col`` in this period (``True`` when unbounded)."""
        c = F.col(col) if isinstance(col, str) else col
        cond = F.lit(True)
        if self.start is not None:
            cond = cond & ((c >= ts(self.start)) if self.start_closed else (c > ts(self.start)))
        if self.end is not None:
            cond = cond & ((c <= ts(self.end)) if self.end_closed else (c < ts(self.end)))
        return cond

    @property
    def bounded(self) -> bool:
        return self.start is not None or self.end is not None


def week_num(col: Column | str) -> Column:
    """Sunday-first week of the calendar year, 0 to 53.

    Weeks start on Sunday and the days before the year's first Sunday form
    week 0 (the same numbering as ``strftime('%U')``). Spark's ``weekofyear``
    is ISO-8601 and differs on many days, so it is not used.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.floor((F.dayofyear(c) + 7 - F.dayofweek(c)) / 7).cast("int")


def month_start(col: Column | str) -> Column:
    """First day of the calendar month of ``col``, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "month")


def hour_start(col: Column | str) -> Column:
    """``col`` truncated to the hour, as ``timestamp_ntz``.

    Built from the calendar fields, so it never passes through the session
    time zone (``date_trunc`` returns a zoned timestamp and shifts times that
    fall in a daylight-saving gap).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def micros(col: Column | str) -> Column:
    """A zone-free time as whole microseconds since 1970.

    ``timestamp_diff`` and the ``unix_*`` functions pass through the session time
    zone, where an hour is missing or doubled when the clocks change.
    """
    c = F.col(col) if isinstance(col, str) else col
    minutes = F.unix_date(F.to_date(c)).cast("long") * 1440 + F.hour(c) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")
