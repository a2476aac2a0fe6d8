"""When incidents happen: monthly averages, daily rates, hour/weekday/month profiles.

Each analysis takes the current reports and aggregates them once; calendars
are generated from the span (a few thousand rows at most) and joined to the
aggregated counts, never to the incidents themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.columns import (exact, hour_label, in_span, month_label, month_start,
                                       weekday_label)
from blotter.operators.joins import calendar, month_calendar
from blotter.operators.versions import CURRENT_REPORTS_SQL

SPAN_START = "2001-01-01"
SPAN_END = "2015-06-01"


def _in_span(incidents: DataFrame, start: str, end: str) -> DataFrame:
    return incidents.where(in_span("occurred_at", start, end))


def month_totals(incidents: DataFrame) -> DataFrame:
    """Incidents per calendar month over all years: ``month, n``."""
    return (incidents.groupBy(F.month("occurred_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("n")))


def monthly_seasonality(incidents: DataFrame, start: str = SPAN_START,
                        end: str = SPAN_END) -> DataFrame:
    """Average incidents per calendar month: the month's total over its occurrences.

    ``occurrences`` counts the years in which the month has a day in
    ``[start, end)``, so a partly covered month counts once.
    """
    cal = month_calendar(incidents.sparkSession, start, end)
    avg = F.col("n") / F.col("occurrences")
    return (month_totals(_in_span(incidents, start, end))
            .join(F.broadcast(cal), "month")
            .select(F.col("month").cast("int").alias("month"), month_label(F.col("month")).alias("label"),
                    "n", "occurrences", avg.alias("avg"), F.floor(avg).alias("avg_floor")))


def daily_rate_by_month(incidents: DataFrame, start: str = SPAN_START,
                        end: str = SPAN_END) -> DataFrame:
    """Average incidents per day in each calendar month: total over the month's days in span."""
    cal = month_calendar(incidents.sparkSession, start, end)
    rate = F.col("n") / F.col("days")
    return (month_totals(_in_span(incidents, start, end))
            .join(F.broadcast(cal), "month")
            .select(F.col("month").cast("int").alias("month"), month_label(F.col("month")).alias("label"),
                    "n", "days", rate.alias("rate"), F.floor(rate).alias("rate_floor")))


def temporal_profile(incidents: DataFrame) -> DataFrame:
    """Hour, weekday and month histograms in one pass: ``part, bucket, label, n``.

    The incidents are reduced once to at most 24 x 7 x 12 cells; the three
    histograms are grouping sets over that small result.
    """
    cells = (incidents.where(F.col("occurred_at").isNotNull())
             .groupBy(F.hour("occurred_at").alias("hour"), F.weekday("occurred_at").alias("weekday"),
                      F.month("occurred_at").alias("month"))
             .agg(F.count(F.lit(1)).alias("n")))
    sets = cells.groupingSets([["hour"], ["weekday"], ["month"]], "hour", "weekday", "month")
    hist = sets.agg(F.sum("n").alias("n"), F.grouping_id().alias("gid"))
    # grouping_id bits are (hour, weekday, month); a set's own column is 0.
    part = F.when(F.col("gid") == 3, "hour").when(F.col("gid") == 5, "weekday").otherwise("month")
    bucket = F.coalesce(*[F.when(part == p, F.col(p)) for p in ("hour", "weekday", "month")])
    label = (F.when(part == "hour", hour_label(F.col("hour")))
             .when(part == "weekday", weekday_label(F.col("weekday")))
             .otherwise(month_label(F.col("month"))))
    return hist.select(part.alias("part"), bucket.cast("int").alias("bucket"), label.alias("label"),
                       F.col("n").cast("bigint").alias("n"))


def hour_weekday_matrix(incidents: DataFrame) -> DataFrame:
    """Counts per weekday (0 = Monday) and hour of day: ``weekday, hour, n``."""
    return (incidents.where(F.col("occurred_at").isNotNull())
            .groupBy(F.weekday("occurred_at").alias("weekday"), F.hour("occurred_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n")))


def daily_totals(incidents: DataFrame, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """One row per day of the span with its incident count, zero when none."""
    counts = (_in_span(incidents, start, end)
              .groupBy(F.to_date("occurred_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("n")))
    days = calendar(incidents.sparkSession, start, end)
    return (days.join(counts, "day", "left")
            .select("day", F.weekday("day").alias("weekday"),
                    F.coalesce(F.col("n"), F.lit(0)).alias("n")))


def year_over_year_months(incidents: DataFrame, start: str = SPAN_START,
                          end: str = SPAN_END) -> DataFrame:
    """Counts per year and month with the change against the same month a year earlier."""
    counts = (_in_span(incidents, start, end)
              .groupBy(F.year("occurred_at").alias("year"), F.month("occurred_at").alias("month"))
              .agg(F.count(F.lit(1)).alias("n")))
    prev = counts.select((F.col("year") + 1).alias("year"), "month", F.col("n").alias("prev_n"))
    return (counts.join(prev, ["year", "month"], "left")
            .select(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
                    "n", "prev_n", (F.col("n") / F.col("prev_n") - 1).alias("change")))


def district_month_rollup(incidents: DataFrame, areas: DataFrame, start: str = SPAN_START,
                          end: str = SPAN_END) -> DataFrame:
    """Monthly counts per district with district subtotals and a grand total.

    Incidents are first reduced to (area, month) cells, then joined to the
    beat list, so the join sees a few hundred thousand cells at most.
    """
    cells = (_in_span(incidents, start, end)
             .groupBy("area", month_start("occurred_at").alias("month"))
             .agg(F.count(F.lit(1)).alias("n")))
    beats = areas.select("area", "district")
    return (cells.join(beats, "area")
            .rollup("district", "month")
            .agg(F.sum("n").cast("bigint").alias("n")))


_CUR = f"WITH current AS ({CURRENT_REPORTS_SQL})"
_SPAN = ("occurred_at >= TIMESTAMP '2001-01-01' AND occurred_at < TIMESTAMP '2015-06-01'")
_MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"
_CAL = ("cal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2001-01-01', "
        "TIMESTAMP '2015-05-31', INTERVAL 1 DAY) t(d))")

MONTHLY_SEASONALITY_SQL = f"""{_CUR}, {_CAL},
cm AS (SELECT month(day) AS month, count(DISTINCT year(day)) AS occurrences FROM cal GROUP BY 1),
c AS (SELECT month(occurred_at) AS month, count(*) AS n FROM current WHERE {_SPAN} GROUP BY 1)
SELECT CAST(c.month AS INTEGER) AS month, {_MONTHS}[c.month] AS label, CAST(n AS BIGINT) AS n,
       CAST(occurrences AS INTEGER) AS occurrences, n / occurrences AS avg,
       CAST(floor(n / occurrences) AS BIGINT) AS avg_floor
FROM c JOIN cm USING (month)
"""

DAILY_RATE_BY_MONTH_SQL = f"""{_CUR}, {_CAL},
cm AS (SELECT month(day) AS month, count(*) AS days FROM cal GROUP BY 1),
c AS (SELECT month(occurred_at) AS month, count(*) AS n FROM current WHERE {_SPAN} GROUP BY 1)
SELECT CAST(c.month AS INTEGER) AS month, {_MONTHS}[c.month] AS label, CAST(n AS BIGINT) AS n,
       CAST(days AS INTEGER) AS days, n / days AS rate, CAST(floor(n / days) AS BIGINT) AS rate_floor
FROM c JOIN cm USING (month)
"""

TEMPORAL_PROFILE_SQL = f"""{_CUR},
t AS (SELECT occurred_at FROM current WHERE occurred_at IS NOT NULL)
SELECT 'hour' AS part, CAST(hour(occurred_at) AS INTEGER) AS bucket,
       (['Midnight','1AM','2AM','3AM','4AM','5AM','6AM','7AM','8AM','9AM','10AM','11AM','Noon',
         '1PM','2PM','3PM','4PM','5PM','6PM','7PM','8PM','9PM','10PM','11PM'])[hour(occurred_at) + 1] AS label,
       count(*)::BIGINT AS n FROM t GROUP BY 1, 2, 3
UNION ALL
SELECT 'weekday', CAST(isodow(occurred_at) - 1 AS INTEGER),
       (['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'])[isodow(occurred_at)],
       count(*)::BIGINT FROM t GROUP BY 1, 2, 3
UNION ALL
SELECT 'month', CAST(month(occurred_at) AS INTEGER), {_MONTHS}[month(occurred_at)], count(*)::BIGINT
FROM t GROUP BY 1, 2, 3
"""

HOUR_WEEKDAY_MATRIX_SQL = f"""{_CUR}
SELECT CAST(isodow(occurred_at) - 1 AS INTEGER) AS weekday, CAST(hour(occurred_at) AS INTEGER) AS hour,
       count(*)::BIGINT AS n
FROM current WHERE occurred_at IS NOT NULL GROUP BY 1, 2
"""

DAILY_TOTALS_SQL = f"""{_CUR}, {_CAL},
c AS (SELECT CAST(occurred_at AS DATE) AS day, count(*) AS n FROM current WHERE {_SPAN} GROUP BY 1)
SELECT cal.day, CAST(isodow(cal.day) - 1 AS INTEGER) AS weekday, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM cal LEFT JOIN c USING (day)
"""

YEAR_OVER_YEAR_MONTHS_SQL = f"""{_CUR},
c AS (SELECT CAST(year(occurred_at) AS INTEGER) AS year, CAST(month(occurred_at) AS INTEGER) AS month,
             count(*)::BIGINT AS n FROM current WHERE {_SPAN} GROUP BY 1, 2)
SELECT a.year, a.month, a.n, b.n AS prev_n, a.n / b.n - 1 AS change
FROM c a LEFT JOIN c b ON b.year = a.year - 1 AND b.month = a.month
"""

DISTRICT_MONTH_ROLLUP_SQL = f"""{_CUR},
c AS (SELECT district, CAST(date_trunc('month', occurred_at) AS DATE) AS month
      FROM current JOIN areas USING (area) WHERE {_SPAN})
SELECT district, month, count(*)::BIGINT AS n FROM c GROUP BY ROLLUP (district, month)
"""


def area_month_zscores(incidents: DataFrame, areas: DataFrame, start: str = SPAN_START,
                       end: str = SPAN_END) -> DataFrame:
    """How unusual each beat-month is against the same calendar month in the beat's other years.

    Every beat of ``areas`` by every whole month of the span in which it was
    active (``active_to`` is the first day without it), zero-filled. ``mean`` and ``sd`` are the population mean and deviation
    over the same calendar month of the other years, the judged one left out;
    ``z = (n - mean) / sd``. All three are null without another year, ``z`` also
    when the others are all equal.
    """
    from blotter.operators.panels import monthly_grid

    active = (F.col("month") >= F.col("active_from")) & (
        F.col("active_to").isNull() | (F.last_day("month") < F.col("active_to")))
    grid = (monthly_grid(incidents, areas, start, end)
            .join(areas.select("area", "active_from", "active_to"), "area").where(active))
    same_month = Window.partitionBy("area", F.month("month"))
    n = exact(F.col("n"))
    others = F.count(F.lit(1)).over(same_month) - 1
    total = F.sum(n).over(same_month) - n
    squares = F.sum(exact(n * n)).over(same_month) - n * n
    sums = grid.select("area", "month", "n", others.alias("k"), exact(total).alias("s"), exact(squares).alias("q"))
    mean = F.try_divide(F.col("s").cast("double"), F.col("k"))
    spread = (exact(F.col("k") * F.col("q")) - exact(F.col("s") * F.col("s"))).cast("double")
    sd = F.try_divide(F.sqrt(spread), F.col("k"))
    return sums.select("area", "month", "n", mean.alias("mean"), sd.alias("sd"),
                       F.try_divide(F.col("n") - mean, sd).alias("z"))


AREA_MONTH_ZSCORES_SQL = f"""{_CUR},
m AS (SELECT CAST(d AS DATE) AS month FROM generate_series(TIMESTAMP '2001-01-01', TIMESTAMP '2015-05-01',
      INTERVAL 1 MONTH) t(d)),
c AS (SELECT area, CAST(date_trunc('month', occurred_at) AS DATE) AS month, count(*) AS n FROM current
      WHERE {_SPAN} GROUP BY 1, 2),
g AS (SELECT a.area, m.month, coalesce(c.n, 0)::BIGINT AS n
      FROM areas a JOIN m ON m.month >= a.active_from AND (a.active_to IS NULL OR last_day(m.month) < a.active_to)
      LEFT JOIN c ON c.area = a.area AND c.month = m.month),
s AS (SELECT g.area, g.month, any_value(g.n) AS n, avg(o.n) AS mean, stddev_pop(o.n) AS sd
      FROM g LEFT JOIN g o ON o.area = g.area AND month(o.month) = month(g.month) AND o.month <> g.month GROUP BY 1, 2)
SELECT area, month, n, mean, sd, CASE WHEN sd > 0 THEN (n - mean) / sd END AS z FROM s
"""
