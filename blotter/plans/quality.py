"""Data-quality audits of the report table and the weather covariate.

These are the checks the analyses rely on: repeats and versions, malformed
beats, codes missing from the catalog, blank blocks, impossible or late times,
beats used outside their active dates, and gaps in the daily weather.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.columns import micros_between, category_key, day, in_span, is_beat, ratio
from blotter.operators.joins import calendar
from blotter.operators.versions import CURRENT_REPORTS_SQL

SPAN_START = "2001-01-01"
SPAN_END = "2015-06-01"

QUALITY_CHECKS = ["rows", "report_ids", "repeated_rows", "extra_versions", "null_occurred",
                  "outside_span", "invalid_area", "blank_location", "unknown_code",
                  "received_before_occurred"]


def _distinct_versions(reports: DataFrame) -> DataFrame:
    """One row with the number of distinct reports and of distinct versions.

    Sorted by report and time, a row starts a new version if it differs from the
    row before it. A task then needs no table of all its reports in memory, and
    a sort that outgrows memory goes on from disk.
    """
    by_time = Window.partitionBy("report_id").orderBy("received_at")
    new_report = F.row_number().over(by_time) == 1
    same_time = F.col("received_at").eqNullSafe(F.lag("received_at").over(by_time))
    return (reports.select(new_report.alias("new_report"), (new_report | ~same_time).alias("new_version"))
            .agg(F.count_if("new_report").alias("report_ids"), F.count_if("new_version").alias("versions")))


def data_quality_summary(reports: DataFrame, codes: DataFrame, start: str = SPAN_START,
                         end: str = SPAN_END) -> DataFrame:
    """Rows of the raw report table breaking each rule: ``check, n`` (all ten checks).

    Row-level flags are summed where the rows are read; only the report ids and
    version times are shuffled, to count distinct reports and versions.
    """
    catalog = codes.select("code", F.lit(True).alias("_known")).distinct()
    occ = F.col("occurred_at")
    flags = {
        "null_occurred": occ.isNull(),
        "outside_span": occ.isNotNull() & ~in_span("occurred_at", start, end),
        "invalid_area": F.col("area").isNull() | ~is_beat("area"),
        "blank_location": F.col("location").isNull() | (F.trim(F.col("location")) == ""),
        "unknown_code": F.col("_known").isNull(),
        "received_before_occurred": F.col("received_at") < occ,
    }
    broken = (reports.join(catalog, "code", "left")
              .agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(cond).alias(name) for name, cond in flags.items()]))
    totals = broken.crossJoin(_distinct_versions(reports))  # one row each
    values = {
        "rows": F.col("rows"),
        "report_ids": F.col("report_ids"),
        "repeated_rows": F.col("rows") - F.col("versions"),
        "extra_versions": F.col("versions") - F.col("report_ids"),
        **{c: F.col(c) for c in flags},
    }
    pairs = F.array(*[F.struct(F.lit(name).alias("check"),
                               values[name].cast("bigint").alias("n"))
                      for name in QUALITY_CHECKS])
    return totals.select(F.inline(pairs))


def invalid_area_values(incidents: DataFrame) -> DataFrame:
    """Tally of beat values that are null or not four ASCII digits as stored."""
    return (incidents.where(F.col("area").isNull() | ~is_beat("area"))
            .groupBy("area").agg(F.count(F.lit(1)).alias("n")))


def unknown_codes(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Codes of current reports missing from the catalog, compared exactly."""
    catalog = codes.select("code")
    return (incidents.where(F.col("code").isNotNull())
            .join(catalog, "code", "left_anti")
            .groupBy("code")
            .agg(F.count(F.lit(1)).alias("n"), F.min("occurred_at").alias("first_seen")))


def shared_case_numbers(incidents: DataFrame) -> DataFrame:
    """Case numbers carried by two or more reports.

    Current reports hold one row per report, so counting rows counts distinct
    reports; a plain partial aggregate then absorbs a case number shared by
    very many reports without a distinct-count shuffle.
    """
    return (incidents.where(F.col("case_number").isNotNull())
            .groupBy("case_number")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.min("occurred_at").alias("first_occurred"))
            .where(F.col("reports") >= 2))


def lag_micros() -> F.Column:
    return micros_between(F.col("occurred_at"), F.col("received_at"))


def late_report_share(incidents: DataFrame, late_days: int = 30, start: str = SPAN_START,
                      end: str = SPAN_END) -> DataFrame:
    """Per year of occurrence, the share of reports received more than ``late_days`` later."""
    lag = lag_micros()
    late = lag > F.lit(late_days * 86_400_000_000)
    return (incidents.where(in_span("occurred_at", start, end))
            .groupBy(F.year("occurred_at").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late"),
                 (F.max(lag) / F.lit(86_400_000_000.0)).alias("max_lag_days"))
            .select("year", "n", "late", ratio(F.col("late"), F.col("n")).alias("late_share"),
                    "max_lag_days"))


def reports_outside_area_window(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Reports filed under a beat before it opened or on or after it was retired."""
    beats = areas.select("area", "active_from", "active_to")
    d = F.to_date("occurred_at")
    outside = (d < F.col("active_from")) | (F.col("active_to").isNotNull() & (d >= F.col("active_to")))
    return (incidents.where(F.col("occurred_at").isNotNull())
            .join(beats, "area")
            .where(outside)
            .groupBy("area")
            .agg(F.count(F.lit(1)).alias("n_outside"), F.min("occurred_at").alias("first_outside")))


def validate_weather(weather: DataFrame, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Days of the span whose weather row is missing, repeated, lacks a mean or is out of order."""
    spark = weather.sparkSession
    w = weather.where((F.col("day") >= day(start)) & (F.col("day") < day(end)))
    per_day = (w.groupBy("day")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col("temp_mean").isNull()).alias("no_mean"),
                    F.count_if(F.col("temp_min").isNotNull() & F.col("temp_mean").isNotNull()
                               & F.col("temp_max").isNotNull()
                               & ~((F.col("temp_min") <= F.col("temp_mean"))
                                   & (F.col("temp_mean") <= F.col("temp_max")))).alias("disorder")))
    days = calendar(spark, start, end)
    joined = days.join(per_day, "day", "left")
    problems = F.array_compact(F.array(
        F.when(F.col("rows").isNull(), F.lit("missing")),
        F.when(F.col("rows") >= 2, F.lit("repeated")),
        F.when(F.col("no_mean") > 0, F.lit("no_mean")),
        F.when(F.col("disorder") > 0, F.lit("out_of_order"))))
    return joined.select("day", F.explode(problems).alias("problem"))


def _daily_counts(incidents: DataFrame, start: str, end: str) -> DataFrame:
    """Incidents per calendar day of occurrence; bounded by the days of the span."""
    return (incidents.where(in_span("occurred_at", start, end))
            .groupBy(F.to_date("occurred_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n")))


def weather_join_losses(incidents: DataFrame, weather: DataFrame, start: str = SPAN_START,
                        end: str = SPAN_END) -> DataFrame:
    """Per year, incidents a join to daily weather would lose: no row, or a blank mean.

    Incidents are reduced to daily counts before the join, so the join handles
    one row per day whatever the table size. A day listed twice in the weather
    counts as present; its mean is blank only when every listed row is blank.
    """
    days = (weather.groupBy("day")
            .agg(F.count_if(F.col("temp_mean").isNotNull()).alias("_means")))
    joined = _daily_counts(incidents, start, end).join(days, "day", "left")
    return (joined.groupBy(F.year("day").cast("int").alias("year"))
            .agg(F.sum("n").alias("n"),
                 F.sum(F.when(F.col("_means").isNull(), F.col("n")).otherwise(0)).alias("no_weather_row"),
                 F.sum(F.when(F.col("_means") == 0, F.col("n")).otherwise(0)).alias("blank_mean"))
            .select("year", "n", "no_weather_row", "blank_mean",
                    (F.col("n") - F.col("no_weather_row") - F.col("blank_mean")).alias("kept")))


def temperature_band_rates(incidents: DataFrame, weather: DataFrame, width: int = 10,
                           start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Incidents per day for each ``width``-degree band of daily mean temperature."""
    days = (weather.where((F.col("day") >= day(start)) & (F.col("day") < day(end))
                          & F.col("temp_mean").isNotNull())
            .select("day", (F.floor(F.col("temp_mean") / width) * width).cast("int").alias("band")))
    joined = days.join(_daily_counts(incidents, start, end), "day", "left")
    return (joined.groupBy("band")
            .agg(F.count(F.lit(1)).alias("days"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
            .select("band", "days", "n", ratio(F.col("n"), F.col("days")).alias("rate")))


def category_month_counts(incidents: DataFrame, start: str = SPAN_START,
                          end: str = SPAN_END) -> DataFrame:
    """Monthly counts per cleaned category (trimmed, upper-cased; null its own group)."""
    return (incidents.where(in_span("occurred_at", start, end))
            .groupBy(category_key().alias("category"),
                     F.trunc(F.to_date("occurred_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n")))


def category_arrest_rates(incidents: DataFrame) -> DataFrame:
    """Share of incidents with an arrest per cleaned category, over known outcomes."""
    return (incidents.groupBy(category_key().alias("category"))
            .agg(F.count(F.lit(1)).alias("n"), F.count("arrested").alias("known"),
                 F.count_if(F.col("arrested")).alias("arrests"))
            .select("category", "n", "known", "arrests",
                    ratio(F.col("arrests"), F.col("known")).alias("arrest_rate")))


def domestic_share_by_area(incidents: DataFrame) -> DataFrame:
    """Share of incidents flagged domestic per beat, over known flags."""
    return (incidents.where(is_beat("area"))
            .groupBy("area")
            .agg(F.count(F.lit(1)).alias("n"), F.count("domestic").alias("known"),
                 F.count_if(F.col("domestic")).alias("domestic_n"))
            .select("area", "n", "known", "domestic_n",
                    ratio(F.col("domestic_n"), F.col("known")).alias("share")))


def area_peak_hour(incidents: DataFrame) -> DataFrame:
    """Per beat, the busiest hour of day (ties to the earlier hour) and its share."""
    cells = (incidents.where(is_beat("area") & F.col("occurred_at").isNotNull())
             .groupBy("area", F.hour("occurred_at").alias("hour"))
             .agg(F.count(F.lit(1)).alias("c")))
    best = F.max(F.struct(F.col("c"), (-F.col("hour")).alias("neg_hour")))
    return (cells.groupBy("area")
            .agg(F.sum("c").cast("bigint").alias("n"), best.alias("_peak"))
            .select("area", "n", (-F.col("_peak.neg_hour")).cast("int").alias("peak_hour"),
                    F.col("_peak.c").alias("peak_n"),
                    ratio(F.col("_peak.c"), F.col("n")).alias("peak_share")))


_CUR = f"WITH current AS ({CURRENT_REPORTS_SQL})"
_SPAN = "occurred_at >= TIMESTAMP '2001-01-01' AND occurred_at < TIMESTAMP '2015-06-01'"
_BEAT = "regexp_matches(area, '^[0-9]{4}$')"

DATA_QUALITY_SUMMARY_SQL = f"""
WITH r AS (SELECT reports.*, oc.code IS NOT NULL AS known FROM reports
           LEFT JOIN offense_codes oc ON oc.code = reports.code),
t AS (SELECT
  count(*) AS rows,
  (SELECT count(DISTINCT report_id) FROM reports) AS report_ids,
  (SELECT count(*) FROM (SELECT DISTINCT report_id, received_at FROM reports)) AS versions,
  count(*) FILTER (WHERE occurred_at IS NULL) AS null_occurred,
  count(*) FILTER (WHERE occurred_at IS NOT NULL AND NOT ({_SPAN})) AS outside_span,
  count(*) FILTER (WHERE area IS NULL OR NOT {_BEAT}) AS invalid_area,
  count(*) FILTER (WHERE location IS NULL OR trim(location) = '') AS blank_location,
  count(*) FILTER (WHERE NOT known) AS unknown_code,
  count(*) FILTER (WHERE received_at < occurred_at) AS received_before_occurred
  FROM r)
SELECT "check", n::BIGINT AS n FROM (
  SELECT 'rows' AS "check", rows AS n FROM t UNION ALL
  SELECT 'report_ids', report_ids FROM t UNION ALL
  SELECT 'repeated_rows', rows - versions FROM t UNION ALL
  SELECT 'extra_versions', versions - report_ids FROM t UNION ALL
  SELECT 'null_occurred', null_occurred FROM t UNION ALL
  SELECT 'outside_span', outside_span FROM t UNION ALL
  SELECT 'invalid_area', invalid_area FROM t UNION ALL
  SELECT 'blank_location', blank_location FROM t UNION ALL
  SELECT 'unknown_code', unknown_code FROM t UNION ALL
  SELECT 'received_before_occurred', received_before_occurred FROM t)
"""

INVALID_AREA_VALUES_SQL = f"""{_CUR}
SELECT area, count(*)::BIGINT AS n FROM current WHERE area IS NULL OR NOT {_BEAT} GROUP BY area
"""

UNKNOWN_CODES_SQL = f"""{_CUR}
SELECT code, count(*)::BIGINT AS n, min(occurred_at) AS first_seen FROM current
WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM offense_codes) GROUP BY code
"""

SHARED_CASE_NUMBERS_SQL = f"""{_CUR}
SELECT case_number, count(DISTINCT report_id)::BIGINT AS reports, min(occurred_at) AS first_occurred
FROM current WHERE case_number IS NOT NULL GROUP BY case_number HAVING count(DISTINCT report_id) >= 2
"""

LATE_REPORT_SHARE_SQL = f"""{_CUR},
l AS (SELECT year(occurred_at)::INTEGER AS year,
             epoch_us(received_at) - epoch_us(occurred_at) AS lag FROM current WHERE {_SPAN})
SELECT year, count(*)::BIGINT AS n, count(*) FILTER (WHERE lag > 30 * 86400000000)::BIGINT AS late,
       count(*) FILTER (WHERE lag > 30 * 86400000000) / count(*) AS late_share,
       max(lag) / 86400000000.0 AS max_lag_days
FROM l GROUP BY year
"""

REPORTS_OUTSIDE_AREA_WINDOW_SQL = f"""{_CUR}
SELECT c.area, count(*)::BIGINT AS n_outside, min(occurred_at) AS first_outside
FROM current c JOIN areas a ON a.area = c.area
WHERE occurred_at IS NOT NULL
  AND (CAST(occurred_at AS DATE) < active_from
       OR (active_to IS NOT NULL AND CAST(occurred_at AS DATE) >= active_to))
GROUP BY c.area
"""

VALIDATE_WEATHER_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2001-01-01',
             TIMESTAMP '2015-05-31', INTERVAL 1 DAY) t(d)),
w AS (SELECT day, count(*) AS rows, count(*) FILTER (WHERE temp_mean IS NULL) AS no_mean,
             count(*) FILTER (WHERE temp_min IS NOT NULL AND temp_mean IS NOT NULL AND temp_max IS NOT NULL
                              AND NOT (temp_min <= temp_mean AND temp_mean <= temp_max)) AS disorder
      FROM daily_weather GROUP BY day),
j AS (SELECT cal.day, rows, no_mean, disorder FROM cal LEFT JOIN w USING (day))
SELECT day, 'missing' AS problem FROM j WHERE rows IS NULL UNION ALL
SELECT day, 'repeated' FROM j WHERE rows >= 2 UNION ALL
SELECT day, 'no_mean' FROM j WHERE no_mean > 0 UNION ALL
SELECT day, 'out_of_order' FROM j WHERE disorder > 0
"""

WEATHER_JOIN_LOSSES_SQL = f"""{_CUR},
w AS (SELECT day, count(temp_mean) AS means FROM daily_weather GROUP BY day),
r AS (SELECT CAST(occurred_at AS DATE) AS day FROM current WHERE {_SPAN})
SELECT year(r.day)::INTEGER AS year, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE w.day IS NULL)::BIGINT AS no_weather_row,
       count(*) FILTER (WHERE w.means = 0)::BIGINT AS blank_mean,
       count(*) FILTER (WHERE w.means > 0)::BIGINT AS kept
FROM r LEFT JOIN w USING (day) GROUP BY 1
"""

TEMPERATURE_BAND_RATES_SQL = f"""{_CUR},
d AS (SELECT day, CAST(floor(temp_mean / 10) * 10 AS INTEGER) AS band FROM daily_weather
      WHERE day >= DATE '2001-01-01' AND day < DATE '2015-06-01' AND temp_mean IS NOT NULL),
c AS (SELECT CAST(occurred_at AS DATE) AS day, count(*) AS n FROM current WHERE {_SPAN} GROUP BY 1)
SELECT band, count(*)::BIGINT AS days, coalesce(sum(n), 0)::BIGINT AS n,
       coalesce(sum(n), 0) / count(*) AS rate
FROM d LEFT JOIN c USING (day) GROUP BY band
"""

CATEGORY_MONTH_COUNTS_SQL = f"""{_CUR}
SELECT upper(trim(category)) AS category, CAST(date_trunc('month', occurred_at) AS DATE) AS month,
       count(*)::BIGINT AS n
FROM current WHERE {_SPAN} GROUP BY 1, 2
"""

CATEGORY_ARREST_RATES_SQL = f"""{_CUR}
SELECT upper(trim(category)) AS category, count(*)::BIGINT AS n, count(arrested)::BIGINT AS known,
       count(*) FILTER (WHERE arrested)::BIGINT AS arrests,
       CASE WHEN count(arrested) > 0 THEN count(*) FILTER (WHERE arrested) / count(arrested) END AS arrest_rate
FROM current GROUP BY 1
"""

DOMESTIC_SHARE_BY_AREA_SQL = f"""{_CUR}
SELECT area, count(*)::BIGINT AS n, count(domestic)::BIGINT AS known,
       count(*) FILTER (WHERE domestic)::BIGINT AS domestic_n,
       CASE WHEN count(domestic) > 0 THEN count(*) FILTER (WHERE domestic) / count(domestic) END AS share
FROM current WHERE {_BEAT} GROUP BY area
"""

AREA_PEAK_HOUR_SQL = f"""{_CUR},
c AS (SELECT area, hour(occurred_at) AS hour, count(*) AS c FROM current
      WHERE {_BEAT} AND occurred_at IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, sum(c) OVER (PARTITION BY area) AS n,
             row_number() OVER (PARTITION BY area ORDER BY c DESC, hour) AS rk FROM c)
SELECT area, n::BIGINT AS n, hour::INTEGER AS peak_hour, c::BIGINT AS peak_n, c / n AS peak_share
FROM r WHERE rk = 1
"""
