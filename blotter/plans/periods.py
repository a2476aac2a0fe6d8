"""Before and after a changeover: rates, homicide share, per code, beat and category.

The periods are ``[start, split)`` and ``(split, end)``; an incident at exactly
the split instant is in neither. Day counts are fixed by the span: the earlier
period has ``split - start`` days and the later one ``last_day - split`` days,
with ``last_day`` the span's final day. Every analysis labels rows with one
expression and aggregates once, with conditional counts instead of a pass per
period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import (HOMICIDE_CODES, category_key, days_between, in_span,
                                       is_beat, ratio, ts)
from blotter.operators.versions import CURRENT_REPORTS_SQL

START = "2001-01-01"
SPLIT = "2011-05-16 00:00:00"
END = "2015-06-01"
LAST_DAY = "2015-05-31"


def period_of(col: str = "occurred_at", start: str = START, split: str = SPLIT,
              end: str = END) -> Column:
    """'before', 'after' or null (the split instant itself, or outside the span)."""
    c = F.col(col)
    return (F.when((c >= ts(start)) & (c < ts(split)), "before")
            .when((c > ts(split)) & (c < ts(end)), "after"))


def period_days(start: str = START, split: str = SPLIT, last_day: str = LAST_DAY) -> dict[str, int]:
    return {"before": days_between(start, split), "after": days_between(split, last_day)}


def period_labels(incidents: DataFrame, start: str = START, split: str = SPLIT,
                  end: str = END) -> DataFrame:
    """Every incident in ``[start, end)`` with its period; null exactly at the split."""
    return (incidents.where(in_span("occurred_at", start, end))
            .select("report_id", "occurred_at",
                    F.when(F.col("occurred_at") < ts(split), "before")
                    .when(F.col("occurred_at") > ts(split), "after").alias("period")))


def compare_periods(incidents: DataFrame, codes: list[str] | None = None, start: str = START,
                    split: str = SPLIT, end: str = END, last_day: str = LAST_DAY) -> DataFrame:
    """Daily incident and category rates per period and the category's share."""
    codes = codes or HOMICIDE_CODES
    days = period_days(start, split, last_day)
    counts = (incidents.select(period_of("occurred_at", start, split, end).alias("period"), "code")
              .where(F.col("period").isNotNull())
              .groupBy("period")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.col("code").isin(codes)).alias("n_category")))
    # The two-row period table is built from literals inside the JVM.
    rows = F.array(*[F.struct(F.lit(p).alias("period"), F.lit(d).cast("int").alias("days"))
                     for p, d in days.items()])
    periods = incidents.sparkSession.range(1).select(F.inline(rows))
    n = F.coalesce(F.col("n"), F.lit(0))
    k = F.coalesce(F.col("n_category"), F.lit(0))
    rate = n / F.col("days")
    return (periods.join(F.broadcast(counts), "period", "left")
            .select("period", "days", n.alias("n"), k.alias("n_category"), rate.alias("rate"),
                    F.floor(rate).alias("rate_floor"), (k / F.col("days")).alias("category_rate"),
                    ratio(k, n).alias("share")))


def period_code_counts(incidents: DataFrame, start: str = START, split: str = SPLIT,
                       end: str = END) -> DataFrame:
    """Incidents per period and code; a null code is its own row."""
    return (incidents.select(period_of("occurred_at", start, split, end).alias("period"), "code")
            .where(F.col("period").isNotNull())
            .groupBy("period", "code").agg(F.count(F.lit(1)).alias("n")))


def _before_after(labelled: DataFrame, key: Column, name: str, days: dict[str, int]) -> DataFrame:
    agg = (labelled.where(F.col("period").isNotNull())
           .groupBy(key.alias(name))
           .agg(F.count_if(F.col("period") == "before").alias("n_before"),
                F.count_if(F.col("period") == "after").alias("n_after")))
    rb = F.col("n_before") / F.lit(days["before"])
    ra = F.col("n_after") / F.lit(days["after"])
    return agg.select(name, "n_before", "n_after", rb.alias("rate_before"), ra.alias("rate_after"),
                      F.when(F.col("n_before") > 0, ra / rb - 1).alias("change"))


def period_comparison_by_area(incidents: DataFrame, start: str = START, split: str = SPLIT,
                              end: str = END, last_day: str = LAST_DAY) -> DataFrame:
    """Daily rates per beat before and after the split, with the relative change."""
    labelled = incidents.where(is_beat("area")).select(
        "area", period_of("occurred_at", start, split, end).alias("period"))
    return _before_after(labelled, F.col("area"), "area", period_days(start, split, last_day))


def compare_periods_by_category(incidents: DataFrame, start: str = START, split: str = SPLIT,
                                end: str = END, last_day: str = LAST_DAY) -> DataFrame:
    """Daily rates per cleaned offence category before and after the split."""
    labelled = incidents.select(category_key().alias("category"),
                                period_of("occurred_at", start, split, end).alias("period"))
    return _before_after(labelled, F.col("category"), "category", period_days(start, split, last_day))


_CUR = f"WITH current AS ({CURRENT_REPORTS_SQL})"
_PERIOD = """CASE WHEN occurred_at >= TIMESTAMP '2001-01-01' AND occurred_at < TIMESTAMP '2011-05-16' THEN 'before'
  WHEN occurred_at > TIMESTAMP '2011-05-16' AND occurred_at < TIMESTAMP '2015-06-01' THEN 'after' END"""

COMPARE_PERIODS_SQL = f"""{_CUR},
p AS (SELECT * FROM (VALUES ('before', 3787), ('after', 1476)) t(period, days)),
c AS (SELECT {_PERIOD} AS period, count(*) AS n,
             count(*) FILTER (WHERE code IN ('0110', '0130', '0141', '0142')) AS n_category
      FROM current WHERE occurred_at IS NOT NULL GROUP BY 1)
SELECT p.period, CAST(p.days AS INTEGER) AS days, coalesce(n, 0)::BIGINT AS n,
       coalesce(n_category, 0)::BIGINT AS n_category, coalesce(n, 0) / p.days AS rate,
       CAST(floor(coalesce(n, 0) / p.days) AS BIGINT) AS rate_floor,
       coalesce(n_category, 0) / p.days AS category_rate,
       CASE WHEN coalesce(n, 0) > 0 THEN n_category / n END AS share
FROM p LEFT JOIN c ON c.period = p.period
"""

PERIOD_CODE_COUNTS_SQL = f"""{_CUR}
SELECT * FROM (SELECT {_PERIOD} AS period, code, count(*)::BIGINT AS n
               FROM current WHERE occurred_at IS NOT NULL GROUP BY 1, 2)
WHERE period IS NOT NULL
"""

PERIOD_LABELS_SQL = f"""{_CUR}
SELECT report_id, occurred_at,
       CASE WHEN occurred_at < TIMESTAMP '2011-05-16' THEN 'before'
            WHEN occurred_at > TIMESTAMP '2011-05-16' THEN 'after' END AS period
FROM current WHERE occurred_at >= TIMESTAMP '2001-01-01' AND occurred_at < TIMESTAMP '2015-06-01'
"""

_BEFORE_AFTER = """count(*) FILTER (WHERE period = 'before')::BIGINT AS n_before,
       count(*) FILTER (WHERE period = 'after')::BIGINT AS n_after"""
_RATES = """n_before, n_after, n_before / 3787 AS rate_before, n_after / 1476 AS rate_after,
       CASE WHEN n_before > 0 THEN (n_after / 1476) / (n_before / 3787) - 1 END AS change"""

PERIOD_COMPARISON_BY_AREA_SQL = f"""{_CUR},
l AS (SELECT area, {_PERIOD} AS period FROM current WHERE regexp_matches(area, '^[0-9]{{4}}$')),
c AS (SELECT area, {_BEFORE_AFTER} FROM l WHERE period IS NOT NULL GROUP BY area)
SELECT area, {_RATES} FROM c
"""

COMPARE_PERIODS_BY_CATEGORY_SQL = f"""{_CUR},
l AS (SELECT upper(trim(category)) AS category, {_PERIOD} AS period FROM current),
c AS (SELECT category, {_BEFORE_AFTER} FROM l WHERE period IS NOT NULL GROUP BY category)
SELECT category, {_RATES} FROM c
"""
