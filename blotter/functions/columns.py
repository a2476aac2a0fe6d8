"""Column expressions: calendar parts and labels, beat and code rules, literals.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; nothing runs Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "MONTH_LABELS", "WEEKDAY_LABELS", "HOUR_LABELS", "HOMICIDE_CODES", "VIOLENT_PREFIXES",
    "ts", "day", "is_beat", "has_location", "category_key", "month_label", "weekday_label",
    "hour_label", "month_start", "week_index", "in_span", "days_between", "ratio",
    "pearson", "parse_us_timestamp", "as_instant", "as_wall_clock", "hour_start",
]

# Short month names used as chart labels, January first.
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# Weekday names, Monday first (weekday 0).
WEEKDAY_LABELS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# Hour-of-day labels from midnight: Midnight, 1AM..11AM, Noon, 1PM..11PM.
HOUR_LABELS = (["Midnight"] + [f"{h}AM" for h in range(1, 12)]
               + ["Noon"] + [f"{h}PM" for h in range(1, 12)])

# Offence codes that count as homicides.
HOMICIDE_CODES = ["0110", "0130", "0141", "0142"]
# Code prefixes of violent offences.
VIOLENT_PREFIXES = ["01", "02", "03", "04", "05"]

# \z, not $: in Java patterns $ also matches before a final line break
BEAT_PATTERN = r"^[0-9]{4}\z"


def ts(value: str | dt.datetime) -> Column:
    """A wall-clock timestamp literal (TIMESTAMP_NTZ), independent of the session zone."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def day(value: str | dt.date) -> Column:
    """A DATE literal."""
    return F.lit(str(value)).cast("date")


def is_beat(col: str | Column = "area") -> Column:
    """True when the value is exactly four ASCII digits as stored (no trimming)."""
    return F.col(col).rlike(BEAT_PATTERN) if isinstance(col, str) else col.rlike(BEAT_PATTERN)


def has_location(col: str = "location") -> Column:
    """A location is usable when it is neither null nor the empty string."""
    return F.col(col).isNotNull() & (F.col(col) != "")


def category_key(col: str = "category") -> Column:
    """Offence family with surrounding spaces removed and letters upper-cased."""
    return F.upper(F.trim(F.col(col)))


def _label(labels: list[str], index: Column, base: int) -> Column:
    return F.get(F.array(*[F.lit(x) for x in labels]), index - base)


def month_label(month: Column) -> Column:
    return _label(MONTH_LABELS, month, 1)


def weekday_label(weekday: Column) -> Column:
    return _label(WEEKDAY_LABELS, weekday, 0)


def hour_label(hour: Column) -> Column:
    return _label(HOUR_LABELS, hour, 0)


def month_start(col: str | Column) -> Column:
    """First day of the month of a timestamp or date, as a DATE."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "month")


def week_index(day_col: Column, anchor: str) -> Column:
    """Seven-day buckets counted from ``anchor`` (not ISO weeks), floored."""
    return F.floor(F.date_diff(day_col, day(anchor)) / 7).cast("int")


def in_span(col: str | Column, start: str | None, end: str | None) -> Column:
    """``start <= col < end`` on wall-clock time; either bound may be omitted."""
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= ts(start))
    if end is not None:
        cond = cond & (c < ts(end))
    return cond


_EPOCH = "1970-01-01 00:00:00"


def as_instant(col: Column) -> Column:
    """Read a wall-clock TIMESTAMP_NTZ as a UTC instant (TIMESTAMP), independent of the session zone.

    Streaming watermarks and time windows need TIMESTAMP; mapping through UTC
    keeps every wall-clock hour and day boundary where it was.
    """
    return F.make_timestamp(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col),
                            F.date_part(F.lit("SECOND"), col), F.lit("UTC"))


def as_wall_clock(col: Column) -> Column:
    """Inverse of ``as_instant``: a TIMESTAMP back to its UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), ts(_EPOCH))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one wall-clock time to another, whatever the session zone."""
    return F.unix_micros(as_instant(end)) - F.unix_micros(as_instant(start))


def hour_start(col: Column) -> Column:
    """Wall-clock time truncated to the hour, as TIMESTAMP_NTZ, without passing through a zone."""
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0))


def days_between(start: str, end: str) -> int:
    """Whole days from ``start`` to ``end`` (dates as ISO text)."""
    return (dt.date.fromisoformat(end[:10]) - dt.date.fromisoformat(start[:10])).days


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def exact(col: Column) -> Column:
    """A whole number as a decimal whose squares and sums of squares don't overflow."""
    return col.cast("decimal(38,0)")


def pearson(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """Pearson's r from exact integer moment sums; null when either series is constant.

    (n*Sxy - Sx*Sy) / sqrt((n*Sxx - Sx^2) * (n*Syy - Sy^2)). The integer parts are
    exact, so r does not depend on summation order or partitioning.
    """
    n, sx, sy, sxx, syy, sxy = (exact(c) for c in (n, sx, sy, sxx, syy, sxy))
    cov = n * sxy - sx * sy
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    return F.when((vx > 0) & (vy > 0),
                  cov.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double")))


# MM/DD/YYYY hh:mm:ss AM/PM with one- or two-digit parts; hour 1-12, minute and second 0-59.
US_TIMESTAMP_STRICT = (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} (?:0?[1-9]|1[0-2]):[0-5]?[0-9]:[0-5]?[0-9]"
                       r" [AaPp][Mm]\z")


def parse_us_timestamp(col: Column) -> Column:
    """Parse ``MM/DD/YYYY hh:mm:ss AM/PM`` into TIMESTAMP_NTZ, null when malformed.

    The text is checked against the pattern, split on its separators and
    assembled with ``try_make_timestamp_ntz``, so the result never passes
    through a time zone and impossible dates give null. 12 AM is hour 0.
    Malformed text is made null before it is split: a split inside a condition
    would be done again for each part.
    """
    parts = F.split(F.when(col.rlike(US_TIMESTAMP_STRICT), col), "[/ :]")

    def part(i: int) -> Column:
        return F.get(parts, i).try_cast("int")

    hour = part(3) % 12 + F.when(F.upper(F.get(parts, 6)) == "PM", 12).otherwise(0)
    return F.try_make_timestamp_ntz(part(2), part(0), part(1), hour, part(4), part(5))
