"""Where incidents happen: block counts, busiest blocks overall and per beat.

Locations are compared exactly as stored (case, spaces and accents matter);
null and empty locations are left out. Counting is a partial-then-final hash
aggregate, so a block holding a large share of all rows is reduced inside each
map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.columns import category_key, has_location, in_span, is_beat, ts
from blotter.operators.versions import CURRENT_REPORTS_SQL

RECENT_AFTER = "2012-05-31 00:00:00"


def location_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per location over all time: ``location, n``."""
    return (incidents.where(has_location())
            .groupBy("location").agg(F.count(F.lit(1)).alias("n")))


def top_locations(incidents: DataFrame, after: str = RECENT_AFTER, k: int = 10) -> DataFrame:
    """The ``k`` busiest locations strictly after ``after``: ``rank, location, n``.

    Ties rank by location in byte order. The global top-k runs as
    TakeOrderedAndProject (each task keeps its own k best), and the rank is
    numbered over those k rows only.
    """
    counts = location_counts(incidents.where(F.col("occurred_at") > ts(after)))
    best = counts.orderBy(F.col("n").desc(), F.col("location").asc()).limit(k)
    order = Window.orderBy(F.col("n").desc(), F.col("location").asc())
    return best.select(F.row_number().over(order).alias("rank"), "location", "n")


def top_locations_by_area(incidents: DataFrame, after: str = RECENT_AFTER, k: int = 3) -> DataFrame:
    """The ``k`` busiest locations of every beat strictly after ``after``.

    Counts per (area, location) first; the per-beat rank then filters to
    ``rank <= k``, which Spark turns into a group limit ahead of the shuffle.
    """
    counts = (incidents.where(is_beat("area") & (F.col("occurred_at") > ts(after)) & has_location())
              .groupBy("area", "location").agg(F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("area").orderBy(F.col("n").desc(), F.col("location").asc())
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("area", "rank", "location", "n"))


def location_first_last_seen(incidents: DataFrame, start: str = "2001-01-01",
                             end: str = "2015-06-01") -> DataFrame:
    """First and last incident per location, its count and its number of beats."""
    beat = F.when(is_beat("area"), F.col("area"))
    return (incidents.where(in_span("occurred_at", start, end) & has_location())
            .groupBy("location")
            .agg(F.min("occurred_at").alias("first_seen"), F.max("occurred_at").alias("last_seen"),
                 F.count(F.lit(1)).alias("n"), F.count_distinct(beat).alias("areas")))


_CUR = f"WITH current AS ({CURRENT_REPORTS_SQL})"

LOCATION_COUNTS_SQL = f"""{_CUR}
SELECT location, count(*)::BIGINT AS n FROM current
WHERE location IS NOT NULL AND location <> '' GROUP BY location
"""

TOP_LOCATIONS_SQL = f"""{_CUR},
c AS (SELECT location, count(*)::BIGINT AS n FROM current
      WHERE occurred_at > TIMESTAMP '2012-05-31 00:00:00' AND location IS NOT NULL AND location <> ''
      GROUP BY location)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY n DESC, location) AS INTEGER) AS rank, location, n FROM c)
WHERE rank <= 10
"""

TOP_LOCATIONS_BY_AREA_SQL = f"""{_CUR},
c AS (SELECT area, location, count(*)::BIGINT AS n FROM current
      WHERE regexp_matches(area, '^[0-9]{{4}}$') AND occurred_at > TIMESTAMP '2012-05-31 00:00:00'
        AND location IS NOT NULL AND location <> ''
      GROUP BY area, location)
SELECT area, rank, location, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY area ORDER BY n DESC, location) AS INTEGER) AS rank FROM c)
WHERE rank <= 3
"""

LOCATION_FIRST_LAST_SEEN_SQL = f"""{_CUR}
SELECT location, min(occurred_at) AS first_seen, max(occurred_at) AS last_seen, count(*)::BIGINT AS n,
       count(DISTINCT CASE WHEN regexp_matches(area, '^[0-9]{{4}}$') THEN area END)::BIGINT AS areas
FROM current
WHERE occurred_at >= TIMESTAMP '2001-01-01' AND occurred_at < TIMESTAMP '2015-06-01'
  AND location IS NOT NULL AND location <> ''
GROUP BY location
"""


def block_repeat_incidents(incidents: DataFrame, days: int = 7, min_count: int = 3,
                           start: str = "2001-01-01", end: str = "2015-06-01") -> DataFrame:
    """Hot-spot alerts: days on which a block's trailing ``days`` days hold ``min_count``+ incidents
    of one offence family.

    ``location, category, day, n_window`` for every day with incidents of that
    block and cleaned category whose window ``[day - days + 1, day]`` reaches
    the threshold. Incidents are first reduced to daily counts per block and
    family, so the window runs over at most one row per day of the span for a
    block however many incidents it has.
    """
    daily = (incidents.where(in_span("occurred_at", start, end) & has_location()
                             & F.col("category").isNotNull())
             .groupBy("location", category_key().alias("category"), F.to_date("occurred_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_day")))
    trailing = (Window.partitionBy("location", "category").orderBy(F.unix_date("day"))
                .rangeBetween(-(days - 1), 0))
    return (daily.select("location", "category", "day", F.sum("n_day").over(trailing).alias("n_window"))
            .where(F.col("n_window") >= min_count))


BLOCK_REPEAT_INCIDENTS_SQL = f"""{_CUR},
d AS (SELECT location, upper(trim(category)) AS category, CAST(occurred_at AS DATE) AS day, count(*) AS n_day
      FROM current
      WHERE occurred_at >= TIMESTAMP '2001-01-01' AND occurred_at < TIMESTAMP '2015-06-01'
        AND location IS NOT NULL AND location <> '' AND category IS NOT NULL
      GROUP BY 1, 2, 3),
w AS (SELECT location, category, day, sum(n_day) OVER (PARTITION BY location, category ORDER BY day
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)::BIGINT AS n_window FROM d)
SELECT * FROM w WHERE n_window >= 3
"""
