"""The study's eight analyses over one snapshot, each with its result file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.plans import comovement, forecast, hotspots, periods, seasonality
from blotter.sources.sinks import write_result

# Analyses whose results are small files for charts and reports, with the columns that name a row.
RESULT_KEYS = {
    "monthly_seasonality": ["month"],
    "daily_rate_by_month": ["month"],
    "top_locations": ["rank"],
    "correlated_areas": ["area_a", "area_b"],
    "compare_periods": ["period"],
    "weekly_forecast": ["area"],
    "weekly_forecast_violent": ["area"],
    "temporal_profile": ["part", "bucket"],
}


def analyses(snapshot: DataFrame, weather: DataFrame) -> dict[str, DataFrame]:
    """All eight results, computed from the same current reports."""
    return {
        "monthly_seasonality": seasonality.monthly_seasonality(snapshot),
        "daily_rate_by_month": seasonality.daily_rate_by_month(snapshot),
        "top_locations": hotspots.top_locations(snapshot),
        "correlated_areas": comovement.correlated_areas(snapshot),
        "compare_periods": periods.compare_periods(snapshot),
        "weekly_forecast": forecast.weekly_forecast(snapshot, weather),
        "weekly_forecast_violent": forecast.weekly_forecast_violent(snapshot, weather),
        "temporal_profile": seasonality.temporal_profile(snapshot),
    }


def measures(name: str, result: DataFrame, keys: list[str]) -> DataFrame:
    """A result in long form: one row for each of its rows and columns outside the key."""
    def measure(col: str, kind: str) -> F.Column:
        number, text = (F.lit(None), F.col(col)) if kind == "string" else (F.col(col), F.lit(None))
        return F.struct(F.lit(col).alias("measure"), number.cast("double").alias("value"),
                        text.cast("string").alias("text"))

    cells = F.inline(F.array(*[measure(c, kind) for c, kind in result.dtypes if c not in keys]))
    return result.select(F.lit(name).alias("analysis"), F.concat_ws("|", *keys).alias("item"), cells)


def refresh(snapshot: DataFrame, weather: DataFrame, out: str) -> DataFrame:
    """Run all analyses, write one result file for each under ``out`` and return them in long form."""
    written = [measures(name, write_result(result, f"{out}/{name}", RESULT_KEYS[name]), RESULT_KEYS[name])
               for name, result in analyses(snapshot, weather).items()]
    return reduce(DataFrame.unionByName, written)
