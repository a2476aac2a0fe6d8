"""A hot beat and a hot block holding a third of all rows: results stay exact."""

import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter.operators import versions
from blotter.plans import comovement, forecast, hotspots, periods, quality, seasonality
from oracle import diff, duck_rows

QUERIES = [
    (seasonality, "monthly_seasonality"), (seasonality, "temporal_profile"),
    (hotspots, "top_locations"), (hotspots, "top_locations_by_area"), (hotspots, "location_counts"),
    (hotspots, "location_first_last_seen"), (hotspots, "block_repeat_incidents"),
    (periods, "compare_periods"), (periods, "period_comparison_by_area"),
    (quality, "area_peak_hour"), (quality, "shared_case_numbers"), (quality, "data_quality_summary"),
    (comovement, "complete_monthly_areas"), (comovement, "all_pair_correlations"),
    (forecast, "weekly_forecast"), (forecast, "rolling_area_counts"), (versions, "current_reports"),
]


@pytest.fixture(scope="module")
def skewed(spark, data_root, tmp_path_factory):
    """sf0.01 tables where every third report is moved to one beat, one block and one case number.

    The moved values are made up for the test; everything else is the given table.
    """
    folder = str(tmp_path_factory.mktemp("skewed"))
    source = f"{data_root}/sf0.01"
    reports = spark.read.parquet(f"{source}/reports.parquet")
    hot = F.pmod(F.col("report_id"), F.lit(3)) == 0
    moved = (reports.withColumn("area", F.when(hot, F.lit("0111")).otherwise(F.col("area")))
             .withColumn("location", F.when(hot, F.lit("001XX N HOT ST")).otherwise(F.col("location")))
             .withColumn("case_number", F.when(hot, F.lit("HZ0000001")).otherwise(F.col("case_number"))))
    moved.write.parquet(f"{folder}/reports.parquet")
    for name in ("daily_weather", "areas", "area_edges", "offense_codes"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("module,name", QUERIES, ids=[q[1] for q in QUERIES])
def test_hot_keys_give_exact_results(spark, skewed, module, name):
    df = getattr(jobs, name)(spark, skewed)
    names, expected = duck_rows(skewed, getattr(module, f"{name.upper()}_SQL"))
    assert df.columns == names
    assert diff(df.collect(), expected) is None
