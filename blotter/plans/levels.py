"""When the usual level of incidents on a beat shifted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import day, in_span, is_beat, month_start
from blotter.plans.seasonality import SPAN_END, SPAN_START

PENALTY = 5.0  # of a shift, in units of ln(months) times the month-to-month variance


def least_cost_shifts(x: np.ndarray, penalty: float) -> list[int]:
    """Where to cut ``x`` so that squared deviations from each stretch's mean plus ``penalty`` per cut are least.

    Exact, by dynamic programming from the end over sums up to each place. Of
    equally good sets of cuts the one with the fewest is taken, then the one
    whose first cut is earliest, and so on.
    """
    size = len(x)
    sums, squares = np.append(0.0, np.cumsum(x)), np.append(0.0, np.cumsum(x * x))
    alike = 1e-9 * (squares[-1] + 1)  # costs closer than this are equal but for rounding
    # Of the part from each place to the end: least cost, number of cuts, next cut.
    cost, cuts, after = np.zeros(size + 1), np.zeros(size + 1, int), np.full(size + 1, size)
    for i in range(size - 1, -1, -1):
        ends = np.arange(i + 1, size + 1)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        is_cut = ends < size
        totals, numbers = spread + cost[ends] + penalty * is_cut, cuts[ends] + is_cut
        good = np.flatnonzero(totals <= totals.min() + alike)
        best = good[np.argmin(numbers[good])]
        cost[i], cuts[i], after[i] = totals[best], numbers[best], ends[best]
    found, at = [], int(after[0]) if size else 0
    while at < size:
        found.append(at)
        at = int(after[at])
    return found


def level_shifts(counts: np.ndarray, first_month: int, weight: float = PENALTY) -> list[tuple[int, float, float]]:
    """Shifts in a monthly series: place, mean count of the stretch before and of the one that begins there.

    The season is taken out first: each month counts against the mean of the
    same calendar month in all years. ``first_month`` is the series' first calendar month.
    """
    season = (np.arange(len(counts)) + first_month - 1) % 12
    means = np.bincount(season, counts, 12) / np.maximum(np.bincount(season, minlength=12), 1)
    x = counts - means[season]
    noise = np.mean(np.diff(x) ** 2) / 2 if len(x) > 1 else 0.0
    cuts = least_cost_shifts(x, weight * np.log(len(x)) * noise)
    levels = [part.mean() for part in np.split(counts, cuts)]
    return list(zip(cuts, levels, levels[1:]))


def beat_change_points(incidents: DataFrame, start: str = SPAN_START, end: str = SPAN_END, weight: float = PENALTY) -> DataFrame:
    """Months in which a beat's usual incident level shifted: ``area, month, level_before, level_after``.

    A lasting change costs less as a shift than as many months off the mean;
    ``weight`` says how much clearer than the month-to-month noise it must be.
    Incidents are counted by beat and month first, so each beat is one row with
    one number per month of the span.
    """
    months = F.months_between(month_start("occurred_at"), F.trunc(day(start), "month")).cast("int")
    series = (incidents.where(in_span("occurred_at", start, end) & is_beat("area"))
              .groupBy("area", months.alias("at")).agg(F.count(F.lit(1)).alias("n"))
              .groupBy("area").agg(F.collect_list("at").alias("at"), F.collect_list("n").alias("n")))
    last = pd.Period(end, "D") - 1
    size = (last.year - int(start[:4])) * 12 + last.month - int(start[5:7]) + 1

    def shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = []
            for area, at, n in zip(pdf["area"], pdf["at"], pdf["n"]):
                counts = np.zeros(size)
                counts[at] = n
                found += [(area, int(place), *levels) for place, *levels in level_shifts(counts, int(start[5:7]), weight)]
            yield pd.DataFrame(found, columns=["area", "place", "level_before", "level_after"])

    return (series.mapInPandas(shifts, "area string, place int, level_before double, level_after double")
            .select("area", F.add_months(F.trunc(day(start), "month"), F.col("place")).alias("month"), "level_before", "level_after"))
