"""Plan properties that matter at scale, and cross-checks against MLlib."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Correlation

from blotter import jobs
from blotter.operators import panels
from blotter.operators.versions import current_reports
from blotter.plans import study
from blotter.sources import tables
from blotter.sources.report_lines import parse_lines

BATCH_JOBS = ["weekly_forecast_sgd", "data_quality_summary", "near_repeat_offences", "weekly_lag_forecast",
              "monthly_totals_as_known"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _study(spark, tables_dir):
    """The study's analyses before their results are written."""
    return study.analyses(current_reports(tables.reports(spark, tables_dir)), tables.daily_weather(spark, tables_dir))


@pytest.mark.parametrize("name", [*study.RESULT_KEYS, *BATCH_JOBS, "parse_lines"])
def test_no_python_in_batch_plans(spark, data_root, name):
    folder = f"{data_root}/sf0.01"
    if name in study.RESULT_KEYS:
        plan = _plan(_study(spark, folder)[name])
    elif name == "parse_lines":
        plan = _plan(parse_lines(tables.report_lines(spark, folder)).rows)
    else:
        plan = _plan(getattr(jobs, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_profile_scans_reports_once_and_prunes_columns(spark, data_root):
    plan = _plan(_study(spark, f"{data_root}/sf0.01")["temporal_profile"])
    assert plan.count("FileScan parquet") == 1
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "report_id" in scan and "occurred_at" in scan and "location" not in scan


def test_quality_summary_keeps_no_table_of_reports_in_memory(spark, data_root):
    plan = _plan(jobs.data_quality_summary(spark, f"{data_root}/sf0.01"))
    assert "Window" in plan and "Aggregate(keys=[report_id" not in plan


def test_weather_is_broadcast_to_daily_counts(spark, data_root):
    plan = _plan(jobs.daily_area_panel(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = f"{data_root}/sf0.01"
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(jobs.weekly_forecast(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = sorted(jobs.weekly_forecast(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert len(few) == len(many)
    for a, b in zip(few, many):
        assert a.area == b.area and a.weeks == b.weeks
        assert (a.slope is None and b.slope is None) or a.slope == pytest.approx(b.slope, rel=1e-12)


def test_all_pairs_agree_with_mllib_correlation(spark, data_root):
    from blotter.operators import versions
    from blotter.sources.tables import read_table

    tables = f"{data_root}/sf0.1"
    cur = versions.current_reports(read_table(spark, tables, "reports"))
    vectors = panels.area_vectors(cur)
    months = panels.month_vectors(vectors).orderBy("month").collect()
    areas = [r.area for r in vectors.orderBy("slot").collect()]
    rows = spark.createDataFrame([(Vectors.dense([float(x) for x in m.counts]),) for m in months], ["v"])
    matrix = Correlation.corr(rows, "v").first()[0].toArray()
    got = {(r.area_a, r.area_b): r.r for r in jobs.all_pair_correlations(spark, tables).collect()}
    assert len(got) == len(areas) * (len(areas) - 1) // 2
    for (a, b), r in got.items():
        expected = matrix[areas.index(a), areas.index(b)]
        if r is None:
            assert np.isnan(expected)
        else:
            assert r == pytest.approx(expected, abs=1e-9)
