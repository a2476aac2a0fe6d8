"""Weather and weekly counts: panels since 2014-04-30 and per-beat temperature models.

The chain is: current reports of well-formed beats since the anchor → counts
per (beat, day) → join to the day's weather (one row per day, broadcast behind
a size check) → per (beat, week) totals and mean temperature over the kept
days → a model per beat. Restricting the offence codes (the violent variant)
happens first, so it also changes which days enter the weekly temperature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import VIOLENT_PREFIXES, days_between, in_span, is_beat, week_index
from blotter.operators import models, panels
from blotter.operators.versions import CURRENT_REPORTS_SQL

ANCHOR = panels.WEEKS_ANCHOR
DEFAULT_AREA = "1011"


def violent_only(incidents: DataFrame, prefixes: list[str] | None = None) -> DataFrame:
    """Incidents whose code starts with one of the violent prefixes (01 to 05)."""
    return incidents.where(F.substring("code", 1, 2).isin(prefixes or VIOLENT_PREFIXES))


def daily_area_panel(incidents: DataFrame, weather: DataFrame, anchor: str = ANCHOR) -> DataFrame:
    return panels.daily_panel(incidents, weather, anchor)


def weekly_area_panel(incidents: DataFrame, weather: DataFrame, anchor: str = ANCHOR) -> DataFrame:
    return panels.weekly_panel(panels.daily_panel(incidents, weather, anchor), anchor)


def complete_weekly_areas(incidents: DataFrame, weather: DataFrame, anchor: str = ANCHOR,
                          weeks: int = 57) -> DataFrame:
    """Beats with a weekly row in each of weeks 0..56 (2014-04-30 to 2015-05-31)."""
    return panels.complete_weekly(weekly_area_panel(incidents, weather, anchor), weeks)


def area_week_series(incidents: DataFrame, weather: DataFrame, anchor: str = ANCHOR) -> DataFrame:
    return panels.week_series(weekly_area_panel(incidents, weather, anchor))


def scaled_temperature(incidents: DataFrame, weather: DataFrame, anchor: str = ANCHOR) -> DataFrame:
    weekly = weekly_area_panel(incidents, weather, anchor)
    return models.scale_unit(weekly).select("area", "week", "temp_mean", "n", "x_scaled")


def standardized_temperature(incidents: DataFrame, weather: DataFrame,
                             anchor: str = ANCHOR) -> DataFrame:
    weekly = weekly_area_panel(incidents, weather, anchor)
    return models.standardize(weekly).select("area", "week", "temp_mean", "n", "x_std")


def weekly_predictions(incidents: DataFrame, weather: DataFrame, anchor: str = ANCHOR) -> DataFrame:
    return models.predictions(weekly_area_panel(incidents, weather, anchor))


def weekly_forecast(incidents: DataFrame, weather: DataFrame, anchor: str = ANCHOR,
                    intercept: bool = False) -> DataFrame:
    """Per-beat weekly count model on mean temperature, with error and forecast."""
    return models.fit_linear(weekly_area_panel(incidents, weather, anchor), intercept)


def weekly_forecast_violent(incidents: DataFrame, weather: DataFrame, anchor: str = ANCHOR) -> DataFrame:
    return weekly_forecast(violent_only(incidents), weather, anchor)


def single_area_forecast(incidents: DataFrame, weather: DataFrame, area: str = DEFAULT_AREA,
                         anchor: str = ANCHOR) -> DataFrame:
    """The through-origin model for one beat (1011 by default)."""
    one = incidents.where(F.col("area") == area)
    return (weekly_forecast(one, weather, anchor)
            .select("area", "weeks", "slope", "train_mse", "next_week", "forecast"))


def weekly_forecast_sgd(incidents: DataFrame, weather: DataFrame, anchor: str = ANCHOR) -> DataFrame:
    return models.fit_gradient_descent(weekly_area_panel(incidents, weather, anchor))


def weekly_lag_forecast(incidents: DataFrame, start: str = "2001-01-03", end: str = "2015-05-27",
                        held_out: int = 52) -> DataFrame:
    """Every beat's next week from its own past weeks, judged on the last ``held_out`` weeks."""
    weeks = days_between(start, end) // 7
    week = week_index(F.to_date("occurred_at"), start) + 1
    violent = F.substring("code", 1, 2).isin(VIOLENT_PREFIXES)
    counts = (incidents.where(is_beat("area") & in_span("occurred_at", start, end))
              .groupBy("area", week.alias("week")).agg(F.count(F.lit(1)).alias("n"), F.count_if(violent).alias("violent")))
    # the week after the last one has no count yet, only its past
    every_week = F.explode(F.sequence(F.lit(1), F.lit(weeks + 1))).alias("week")
    grid = counts.select("area").distinct().select("area", every_week).join(counts, ["area", "week"], "left")
    return models.fit_lags(grid.fillna(0, ["n", "violent"]), weeks, weeks - held_out)


def weekly_anomalies(incidents: DataFrame, anchor: str = ANCHOR) -> DataFrame:
    return panels.weekly_anomalies(incidents, anchor)


def rolling_area_counts(incidents: DataFrame, days: int = 28) -> DataFrame:
    return panels.rolling_counts(incidents, days)


_CUR = f"WITH current AS ({CURRENT_REPORTS_SQL})"
_BEAT = "regexp_matches(area, '^[0-9]{4}$')"
_SINCE = "occurred_at >= TIMESTAMP '2014-04-30 00:00:00'"


def _weekly_sql(extra: str = "") -> str:
    return f"""{_CUR},
d AS (SELECT area, CAST(occurred_at AS DATE) AS day, count(*) AS n FROM current
      WHERE {_BEAT} AND {_SINCE} {extra} GROUP BY 1, 2),
dw AS (SELECT d.area, d.day, d.n, w.temp_mean FROM d JOIN daily_weather w ON w.day = d.day),
wk AS (SELECT area, CAST(floor(date_diff('day', DATE '2014-04-30', day) / 7) AS INTEGER) AS week,
              avg(temp_mean) AS x, sum(n)::BIGINT AS n
       FROM dw WHERE temp_mean IS NOT NULL GROUP BY 1, 2)"""


def _fit_sql(extra: str = "") -> str:
    return f"""{_weekly_sql(extra)},
m AS (SELECT area, count(*)::BIGINT AS weeks,
             CASE WHEN sum(x * x) <> 0 THEN sum(n * x) / sum(x * x) END AS slope,
             max(week) AS last_week, arg_max(x, week) AS last_x FROM wk GROUP BY area)
SELECT m.area, weeks, slope, 0.0 AS intercept, avg((wk.n - slope * wk.x) ^ 2) AS train_mse,
       CAST(last_week + 1 AS INTEGER) AS next_week, slope * last_x AS forecast
FROM m JOIN wk USING (area) GROUP BY ALL
"""


DAILY_AREA_PANEL_SQL = f"""{_CUR},
d AS (SELECT area, CAST(occurred_at AS DATE) AS day, count(*)::BIGINT AS n FROM current
      WHERE {_BEAT} AND {_SINCE} GROUP BY 1, 2)
SELECT d.area, d.day, d.n, w.temp_mean FROM d JOIN daily_weather w ON w.day = d.day
"""

WEEKLY_AREA_PANEL_SQL = f"""{_weekly_sql()}
SELECT area, week, x AS temp_mean, n FROM wk
"""

COMPLETE_WEEKLY_AREAS_SQL = f"""{_weekly_sql()}
SELECT area, 57 AS weeks, sum(n)::BIGINT AS n FROM wk WHERE week BETWEEN 0 AND 56
GROUP BY area HAVING count(*) = 57
"""

AREA_WEEK_SERIES_SQL = f"""{_weekly_sql()}
SELECT area, list({{'week': week, 'temp_mean': x, 'n': n}} ORDER BY week) AS series FROM wk GROUP BY area
"""

SCALED_TEMPERATURE_SQL = f"""{_weekly_sql()}
SELECT area, week, x AS temp_mean, n,
       CASE WHEN stddev_samp(x) OVER (PARTITION BY area) > 0 THEN x / stddev_samp(x) OVER (PARTITION BY area) END
         AS x_scaled
FROM wk
"""

STANDARDIZED_TEMPERATURE_SQL = f"""{_weekly_sql()}
SELECT area, week, x AS temp_mean, n,
       CASE WHEN stddev_samp(x) OVER (PARTITION BY area) > 0
            THEN (x - avg(x) OVER (PARTITION BY area)) / stddev_samp(x) OVER (PARTITION BY area) END AS x_std
FROM wk
"""

WEEKLY_PREDICTIONS_SQL = f"""{_weekly_sql()},
m AS (SELECT area, CASE WHEN sum(x * x) <> 0 THEN sum(n * x) / sum(x * x) END AS slope FROM wk GROUP BY area)
SELECT area, week, x AS temp_mean, n AS actual, slope * x AS predicted, (n - slope * x) ^ 2 AS squared_error
FROM wk JOIN m USING (area)
"""

WEEKLY_FORECAST_SQL = _fit_sql()

WEEKLY_FORECAST_VIOLENT_SQL = _fit_sql("AND substr(code, 1, 2) IN ('01', '02', '03', '04', '05')")

SINGLE_AREA_FORECAST_SQL = f"""SELECT area, weeks, slope, train_mse, next_week, forecast
FROM ({_fit_sql()}) WHERE area = '1011'
"""

WEEKLY_FORECAST_INTERCEPT_SQL = f"""{_weekly_sql()},
m AS (SELECT area, count(*)::BIGINT AS weeks,
             CASE WHEN var_pop(x) > 0 THEN regr_slope(n, x) END AS slope,
             CASE WHEN var_pop(x) > 0 THEN regr_intercept(n, x) END AS intercept,
             max(week) AS last_week, arg_max(x, week) AS last_x FROM wk GROUP BY area)
SELECT m.area, weeks, slope, intercept, avg((wk.n - intercept - slope * wk.x) ^ 2) AS train_mse,
       CAST(last_week + 1 AS INTEGER) AS next_week, intercept + slope * last_x AS forecast
FROM m JOIN wk USING (area) GROUP BY ALL
"""

WEEKLY_ANOMALIES_SQL = f"""{_CUR},
c AS (SELECT area, CAST(floor(date_diff('day', DATE '2014-04-30', CAST(occurred_at AS DATE)) / 7) AS INTEGER)
             AS week, count(*)::BIGINT AS n
      FROM current WHERE {_BEAT} AND occurred_at >= TIMESTAMP '2014-04-30'
        AND occurred_at < TIMESTAMP '2015-06-01' GROUP BY 1, 2),
s AS (SELECT area, sum(n) / 57 AS mean, sqrt((57 * sum(n * n) - sum(n) * sum(n)) / (57.0 * 57.0)) AS sd
      FROM c GROUP BY area)
SELECT area, week, n, mean, sd FROM c JOIN s USING (area) WHERE n > mean + 3 * sd
"""

ROLLING_AREA_COUNTS_SQL = f"""{_CUR},
c AS (SELECT area, CAST(occurred_at AS DATE) AS day, count(*)::BIGINT AS n_day FROM current
      WHERE {_BEAT} AND occurred_at >= TIMESTAMP '2001-01-01' AND occurred_at < TIMESTAMP '2015-06-01'
      GROUP BY 1, 2)
SELECT area, day, n_day, sum(n_day) OVER (PARTITION BY area ORDER BY day
       RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)::BIGINT AS n_28 FROM c
"""
