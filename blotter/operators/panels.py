"""Panels: incident counts per beat and time bucket (month, day, week).

A panel is long-form ``(area, bucket, ...)``. Incidents are always reduced to
per-(area, day) or per-(area, month) counts before anything is joined to them,
so joins against weather or calendars see one row per cell, not per incident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.columns import exact, day, in_span, is_beat, month_start, ts, week_index

MONTHS_START = "2011-01-01"
MONTHS_END = "2015-06-01"
WEEKS_ANCHOR = "2014-04-30"


def months_in(start: str, end: str) -> int:
    """Number of calendar months from ``start``'s month to the month before ``end``."""
    sy, sm = int(start[:4]), int(start[5:7])
    ey, em = int(end[:4]), int(end[5:7])
    n = (ey - sy) * 12 + (em - sm)
    return n + (1 if end[8:10] != "01" else 0)


def monthly_panel(incidents: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Reports per beat and month (first day): ``area, month, n``; empty cells have no row."""
    rows = incidents.where(is_beat("area") & F.col("occurred_at").isNotNull()
                           & in_span("occurred_at", start, end))
    return rows.groupBy("area", month_start("occurred_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n"))


def complete_monthly(panel: DataFrame, months: int) -> DataFrame:
    """Beats with a row in every one of ``months`` months: ``area, months, n``."""
    return (panel.groupBy("area")
            .agg(F.count(F.lit(1)).alias("_m"), F.sum("n").cast("bigint").alias("n"))
            .where(F.col("_m") == months)
            .select("area", F.lit(months).cast("int").alias("months"), "n"))


def area_vectors(incidents: DataFrame, start: str = MONTHS_START, end: str = MONTHS_END) -> DataFrame:
    """Complete beats with their month-ordered count vector and moment sums.

    ``area, slot, counts ARRAY<BIGINT>, sx, sxx``. Each vector has one entry
    per month of the span, so its length is fixed by the span (53 by default),
    and ``slot`` numbers the beats in byte order of ``area``. The slot window
    runs over the complete beats only (one row per beat).
    """
    months = months_in(start, end)
    panel = monthly_panel(incidents, start, end)
    vectors = (panel.groupBy("area")
               .agg(F.count(F.lit(1)).alias("_m"),
                    F.array_sort(F.collect_list(F.struct("month", "n"))).alias("_cells"),
                    F.sum("n").cast("bigint").alias("sx"),
                    F.sum(exact(exact(F.col("n")) * F.col("n"))).alias("sxx"))
               .where(F.col("_m") == months))
    slot = F.row_number().over(Window.orderBy("area")) - 1
    return vectors.select("area", slot.cast("int").alias("slot"),
                          F.transform("_cells", lambda c: c["n"]).alias("counts"), "sx", "sxx")


def month_vectors(vectors: DataFrame, start: str = MONTHS_START) -> DataFrame:
    """One row per month: every complete beat's count in slot order.

    Built by unrolling each beat's vector to (month index, slot, count) and
    gathering per month; a month's array has one entry per complete beat.
    """
    cells = vectors.select("slot", F.posexplode("counts").alias("i", "n"))
    return (cells.groupBy("i")
            .agg(F.array_sort(F.collect_list(F.struct("slot", "n"))).alias("_cells"))
            .select(F.add_months(day(start), F.col("i")).alias("month"),
                    F.transform("_cells", lambda c: c["n"]).alias("counts")))


def monthly_grid(incidents: DataFrame, areas: DataFrame, start: str = MONTHS_START,
                 end: str = MONTHS_END) -> DataFrame:
    """Every beat of ``areas`` by every month of the span, zero-filled: ``area, month, n``.

    The grid is generated per beat with ``sequence`` (no cross join); counts
    are matched by exact area value.
    """
    counts = (incidents.where(in_span("occurred_at", start, end))
              .groupBy("area", month_start("occurred_at").alias("month"))
              .agg(F.count(F.lit(1)).alias("n")))
    grid = areas.select("area", F.explode(F.sequence(F.trunc(day(start), "month"),
                                                     F.date_sub(day(end), 1),
                                                     F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return (grid.join(counts, ["area", "month"], "left")
            .select("area", "month", F.coalesce(F.col("n"), F.lit(0)).alias("n")))


def daily_panel(incidents: DataFrame, weather: DataFrame, since: str = WEEKS_ANCHOR) -> DataFrame:
    """Reports per beat and day since ``since`` on days that have a weather row.

    ``area, day, n, temp_mean`` (temp_mean null when the day's mean is blank).
    Counting happens before the join; the weather side is one row per day.
    """
    counts = (incidents.where(is_beat("area") & (F.col("occurred_at") >= ts(since)))
              .groupBy("area", F.to_date("occurred_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("n")))
    days = weather.where(F.col("day") >= day(since)).select("day", "temp_mean")
    return counts.join(days, "day").select("area", "day", "n", "temp_mean")


def weekly_panel(daily: DataFrame, anchor: str = WEEKS_ANCHOR) -> DataFrame:
    """Per beat and 7-day week from ``anchor``: ``area, week, temp_mean, n``.

    Days with a blank mean are dropped; ``temp_mean`` averages the kept days,
    each day once regardless of its count.
    """
    return (daily.where(F.col("temp_mean").isNotNull())
            .groupBy("area", week_index(F.col("day"), anchor).alias("week"))
            .agg(F.avg("temp_mean").alias("temp_mean"), F.sum("n").cast("bigint").alias("n")))


def complete_weekly(weekly: DataFrame, weeks: int) -> DataFrame:
    """Beats with a row in each of weeks ``0..weeks-1``: ``area, weeks, n``."""
    return (weekly.where(F.col("week").between(0, weeks - 1))
            .groupBy("area")
            .agg(F.count(F.lit(1)).alias("_w"), F.sum("n").cast("bigint").alias("n"))
            .where(F.col("_w") == weeks)
            .select("area", F.lit(weeks).cast("int").alias("weeks"), "n"))


def week_series(weekly: DataFrame) -> DataFrame:
    """One week-ordered array per beat: ``area, series ARRAY<STRUCT<week, temp_mean, n>>``.

    A beat's array holds at most one entry per week of the span.
    """
    return (weekly.groupBy("area")
            .agg(F.array_sort(F.collect_list(F.struct("week", "temp_mean", "n"))).alias("series")))


def rolling_counts(incidents: DataFrame, days: int = 28, start: str = "2001-01-01",
                   end: str = "2015-06-01") -> DataFrame:
    """Per beat and day with reports: that day's count and the trailing ``days``-day total."""
    counts = (incidents.where(is_beat("area") & in_span("occurred_at", start, end))
              .groupBy("area", F.to_date("occurred_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("n_day")))
    trailing = (Window.partitionBy("area").orderBy(F.unix_date("day"))
                .rangeBetween(-(days - 1), 0))
    return counts.select("area", "day", "n_day", F.sum("n_day").over(trailing).alias("n_28"))


def weekly_anomalies(incidents: DataFrame, anchor: str = WEEKS_ANCHOR, end: str = "2015-06-01",
                     sigmas: float = 3.0) -> DataFrame:
    """Weeks in which a beat's count exceeds its mean weekly count by ``sigmas`` deviations.

    Weeks without reports count as zero. Mean and population deviation come
    from the per-week counts plus the known number of empty weeks, so no zero
    rows are materialised.
    """
    weeks = -(-(int((_date(end) - _date(anchor)).days)) // 7)
    counts = (incidents.where(is_beat("area") & in_span("occurred_at", anchor, end))
              .groupBy("area", week_index(F.to_date("occurred_at"), anchor).alias("week"))
              .agg(F.count(F.lit(1)).alias("n")))
    per_area = Window.partitionBy("area")
    s1 = F.sum("n").over(per_area)
    s2 = exact(F.sum(exact(exact(F.col("n")) * F.col("n"))).over(per_area))
    mean = s1 / F.lit(weeks)
    # Population variance from exact integer sums: (W*S2 - S1^2) / W^2.
    var = (F.lit(weeks) * s2 - exact(s1) * exact(s1)).cast("double") / F.lit(float(weeks * weeks))
    scored = counts.select("area", "week", "n", mean.alias("mean"), F.sqrt(var).alias("sd"))
    return scored.where(F.col("n") > F.col("mean") + sigmas * F.col("sd"))


def _date(s: str):
    import datetime as dt

    return dt.date.fromisoformat(s[:10])
