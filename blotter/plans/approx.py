"""Estimated summaries: distinct blocks per beat, reporting-delay quantiles, heavy hitters.

Quantiles use Spark's mergeable Greenwald-Khanna summary behind
``percentile_approx`` and distinct counts optionally HyperLogLog++; both
combine partial sketches per map task before the shuffle, so a hot beat or
year costs no more than any other group. Where an exact answer costs the
same (distinct blocks, heavy hitters), it is the default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import micros_between, has_location, in_span, is_beat
from blotter.operators.versions import CURRENT_REPORTS_SQL


def approx_distinct_locations(incidents: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct blocks per beat: exact by default, a HyperLogLog++ estimate with ``rsd``.

    The default counts exactly with a two-stage aggregate: (beat, block) pairs
    are reduced inside each map task, shuffled once, then counted per beat.
    Pairs are bounded by the blocks of the city, so this costs about what a
    sketch does, and it holds the 5% bound for small beats too, where a
    sketch's register collisions can be off by one in a dozen. With ``rsd``
    the per-beat sketches are merged instead (no pair shuffle) for inputs
    whose block lists are too large to shuffle.
    """
    rows = incidents.where(is_beat("area") & has_location())
    if rsd is not None:
        return rows.groupBy("area").agg(
            F.approx_count_distinct("location", rsd).cast("bigint").alias("locations_est"))
    return (rows.groupBy("area", "location").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("area").agg(F.count(F.lit(1)).alias("locations_est")))


def approx_lag_quantiles(incidents: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000,
                         start: str = "2001-01-01", end: str = "2015-06-01") -> DataFrame:
    """Median, 90th and 99th percentile of reporting delay in hours per year of occurrence.

    ``accuracy`` bounds the rank error at ``n / accuracy`` per year.
    """
    lag = micros_between(F.col("occurred_at"), F.col("received_at")) / F.lit(3_600_000_000.0)
    q = F.percentile_approx(lag, list(quantiles), accuracy)
    return (incidents.where(in_span("occurred_at", start, end))
            .groupBy(F.year("occurred_at").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_top_locations(incidents: DataFrame, share: float = 0.005) -> DataFrame:
    """Blocks holding at least ``share`` of all current incidents, with their counts.

    One pass: incidents are counted per block, null and empty included, and the
    total is the sum of those counts. The counts are exact, which the estimate
    allows.
    """
    counts = incidents.groupBy("location").agg(F.count(F.lit(1)).alias("n_est"))
    total = counts.agg(F.sum("n_est")).scalar()
    return counts.where(has_location() & (F.col("n_est") >= F.lit(share) * total))


APPROX_TOP_LOCATIONS_SQL = f"""WITH current AS ({CURRENT_REPORTS_SQL})
SELECT location, count(*)::BIGINT AS n_est FROM current WHERE location IS NOT NULL AND location <> ''
GROUP BY location HAVING count(*) >= 0.005 * (SELECT count(*) FROM current)
"""
