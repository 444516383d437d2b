"""Calendar expressions that never depend on the session time zone.

Warehouse times are ``timestamp_ntz`` holding UTC wall time, so all arithmetic
here uses NTZ-aware built-ins (``to_date``, ``timestamp_diff``, date parts)
rather than epoch conversions, which would shift across daylight-saving
changes in a non-UTC session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal from text or a datetime (no zone applied)."""
    return F.lit(str(value)).cast(TimestampNTZType())


def date_lit(value) -> Column:
    return F.lit(str(value)).cast(DateType())


def event_date(ts) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_as_col(ts))


def date_key(d) -> Column:
    """``YYYYMMDD`` as a bigint; NULL stays NULL."""
    d = F.to_date(_as_col(d))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def month_start(d) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(_as_col(d)), "month")


def date_parts(d) -> dict[str, Column]:
    """Day, month, year, quarter, weekday (1 = Sunday) and the weekend flag."""
    d = _as_col(d)
    dow = F.dayofweek(d)
    return {
        "day": F.dayofmonth(d).cast("bigint"),
        "month": F.month(d).cast("bigint"),
        "year": F.year(d).cast("bigint"),
        "quarter": F.quarter(d).cast("bigint"),
        "day_of_week": dow.cast("bigint"),
        "is_weekend": dow.isin(1, 7),
    }


def date_names(d) -> dict[str, Column]:
    """Full English day and month names."""
    d = _as_col(d)
    return {"day_name": F.date_format(d, "EEEE"), "month_name": F.date_format(d, "MMMM")}


def days_between(end, start) -> Column:
    """Calendar days from ``start`` to ``end`` (23:50 to 00:10 is one day)."""
    return F.datediff(F.to_date(_as_col(end)), F.to_date(_as_col(start))).cast("bigint")


def previous_day(d) -> Column:
    return F.date_sub(_as_col(d), 1)


def hours_between(start, end) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double, microsecond exact."""
    return F.timestamp_diff("MICROSECOND", _as_col(start), _as_col(end)).cast("double") / 3.6e9


def whole_days_between(start, end) -> Column:
    """Whole elapsed days (24-hour periods) from ``start`` to ``end``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", _as_col(start), _as_col(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")
