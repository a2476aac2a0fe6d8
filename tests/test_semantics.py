"""Hand-built inputs that pin the rules: versions, boundaries, ties, labels and parsing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from blotter.functions.columns import parse_us_timestamp
from blotter.operators.versions import current_reports, merge_versions, version_changes
from blotter.plans import hotspots, periods, seasonality
from helpers import report, reports_df, t


def test_newest_version_wins_and_copies_collapse(spark):
    rows = [report(1, "2012-01-01 10:00:00", area="0101", received="2012-01-01 11:00:00"),
            report(1, "2012-01-01 10:00:00", area="0202", received="2012-03-01 11:00:00"),
            report(1, "2012-01-01 10:00:00", area="0202", received="2012-03-01 11:00:00"),
            report(2, None, area=None, location=None, received="2012-01-01 11:00:00")]
    cur = current_reports(reports_df(spark, rows)).collect()
    assert sorted((r.report_id, r.area) for r in cur) == [(1, "0202"), (2, None)]


def test_version_changes_treat_null_against_value_as_change(spark):
    rows = [report(1, "2012-01-01 10:00:00", code="0820", location=None, received="2012-01-02 00:00:00"),
            report(1, "2012-01-01 10:00:00", code="0820", location="OAK", received="2012-01-03 00:00:00"),
            report(2, "2012-01-01 10:00:00", location=None, received="2012-01-02 00:00:00"),
            report(2, "2012-01-01 10:00:00", location=None, received="2012-01-03 00:00:00")]
    got = {r.report_id: r for r in version_changes(reports_df(spark, rows)).collect()}
    assert got[1].versions == 2 and got[1].location_changed and not got[1].code_changed
    assert not got[2].location_changed


def test_merge_prefers_delivered_line_on_equal_time_and_is_idempotent(spark):
    table = reports_df(spark, [report(1, "2012-01-01 10:00:00", area="0101", received="2015-06-02 00:00:00"),
                               report(2, "2012-01-01 10:00:00", area="0102", received="2015-06-02 00:00:00")])
    lines = [report(1, "2012-01-01 10:00:00", area="0999", received="2015-06-02 00:00:00") + (7, 2),
             report(1, "2012-01-01 10:00:00", area="0888", received="2015-06-02 00:00:00") + (7, 3)]
    schema = reports_df(spark, []).schema.add("batch_id", LongType()).add("line_no", IntegerType())
    delivered = spark.createDataFrame(lines, schema)
    merged = merge_versions(table, delivered)
    got = {r.report_id: r.area for r in merged.collect()}
    assert got == {1: "0888", 2: "0102"}
    again = {r.report_id: r.area for r in merge_versions(merged, delivered).collect()}
    assert again == got


def test_split_instant_is_in_neither_period(spark):
    rows = [report(1, "2011-05-15 23:59:59"), report(2, "2011-05-16 00:00:00", code="0110"),
            report(3, "2011-05-16 00:00:01", code="0130"), report(4, "2000-12-31 23:00:00"),
            report(5, "2015-06-01 00:00:00")]
    got = {r.period: r for r in periods.compare_periods(reports_df(spark, rows)).collect()}
    assert (got["before"].n, got["after"].n) == (1, 1)
    assert (got["before"].n_category, got["after"].n_category) == (0, 1)
    assert (got["before"].days, got["after"].days) == (3787, 1476)
    assert got["before"].share == 0.0 and got["after"].share == 1.0


def test_both_periods_present_when_empty(spark):
    got = periods.compare_periods(reports_df(spark, [report(1, "2011-05-16 00:00:00")])).collect()
    assert sorted((r.period, r.n, r.share) for r in got) == [("after", 0, None), ("before", 0, None)]


def test_top_locations_break_ties_by_byte_order(spark):
    rows = [report(i, "2013-01-01 00:00:00", location=loc)
            for i, loc in enumerate(["b", "B", "B", "a", "a", "Z", "", None, "a "], start=1)]
    rows.append(report(99, "2012-05-31 00:00:00", location="Q"))
    got = [(r.rank, r.location, r.n) for r in hotspots.top_locations(reports_df(spark, rows), k=4).collect()]
    assert got == [(1, "B", 2), (2, "a", 2), (3, "Z", 1), (4, "a ", 1)]


def test_month_divisors_follow_the_calendar(spark):
    rows = [report(1, "2001-06-15 12:00:00"), report(2, "2004-02-29 12:00:00")]
    got = {r.month: r for r in seasonality.monthly_seasonality(reports_df(spark, rows)).collect()}
    assert got[6].occurrences == 14 and got[2].occurrences == 15
    rate = {r.month: r for r in seasonality.daily_rate_by_month(reports_df(spark, rows)).collect()}
    assert rate[2].days == 423 and rate[6].days == 420


def test_profile_labels_and_sums(spark):
    rows = [report(1, "2014-05-05 00:30:00"), report(2, "2014-05-11 12:00:00"), report(3, "2014-05-11 23:00:00")]
    got = {(r.part, r.bucket): (r.label, r.n) for r in
           seasonality.temporal_profile(reports_df(spark, rows)).collect()}
    assert got[("hour", 0)] == ("Midnight", 1) and got[("hour", 12)] == ("Noon", 1)
    assert got[("hour", 23)] == ("11PM", 1)
    assert got[("weekday", 0)] == ("Monday", 1) and got[("weekday", 6)] == ("Sunday", 2)
    assert got[("month", 5)] == ("May", 3)


@pytest.mark.parametrize("text,expected", [
    ("05/16/2011 12:00:00 AM", dt.datetime(2011, 5, 16, 0, 0, 0)),
    ("5/6/2011 1:05:09 PM", dt.datetime(2011, 5, 6, 13, 5, 9)),
    ("05/16/2011 12:30:00 PM", dt.datetime(2011, 5, 16, 12, 30, 0)),
    ("02/30/2011 01:00:00 AM", None),
    ("13/01/2011 01:00:00 AM", None),
    ("05/16/2011 00:30:00 AM", None),
    ("2015-06-05 18:21:20", None),
    ("not a date", None),
    ("", None),
])
def test_timestamp_parsing(spark, text, expected):
    got = spark.range(1).select(parse_us_timestamp(F.lit(text)).alias("x")).first().x
    assert got == expected


ZONE_JOBS = ["temporal_profile", "daily_totals", "late_report_share", "rolling_area_counts",
             "weekly_forecast", "stream_hourly_area_counts", "ingest_report_lines"]


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    from blotter import jobs

    tables = f"{data_root}/sf0.01"
    before = {name: sorted(getattr(jobs, name)(spark, tables).collect()) for name in ZONE_JOBS}
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        # a zone with daylight saving and a half-hour shift
        spark.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
        after = {name: sorted(getattr(jobs, name)(spark, tables).collect()) for name in ZONE_JOBS}
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        parsed = spark.range(1).select(parse_us_timestamp(F.lit("03/13/2011 02:30:00 AM")).alias("x")).first().x
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
    assert parsed == t("2011-03-13 02:30:00")


def test_snapshot_round_trip(spark, data_root, workdir):
    from blotter.operators.versions import write_current_snapshot
    from blotter.sources.tables import read_table

    reports = read_table(spark, f"{data_root}/sf0.001", "reports")
    write_current_snapshot(reports, f"{workdir}/current")
    back = spark.read.parquet(f"{workdir}/current").drop("occurred_year")
    assert sorted(back.select(*reports.columns).collect()) == sorted(current_reports(reports).collect())


def test_tables_can_be_queried_with_sql(spark, data_root):
    from blotter.sources.tables import register_views

    register_views(spark, f"{data_root}/sf0.001", ["reports", "offense_codes"])
    n = spark.sql("SELECT count(*) AS n FROM reports r LEFT SEMI JOIN offense_codes c ON r.code = c.code").first().n
    assert 0 < n <= spark.table("reports").count()


@pytest.mark.parametrize("text,expected", [
    ("2011-03-13 02:30:00", "2011-03-13 02:00:00"),
    ("1999-12-31 23:59:59.999999", "1999-12-31 23:00:00"),
    ("1960-01-01 00:10:00", "1960-01-01 00:00:00"),
])
def test_hour_start_is_zone_free(spark, text, expected):
    from blotter.functions.columns import hour_start

    got = spark.range(1).select(hour_start(F.lit(text).cast("timestamp_ntz")).alias("h")).first().h
    assert got == t(expected)


def test_a_time_is_split_outside_of_conditions(spark):
    """Spark does a repeated expression once only where it isn't under a condition."""
    times = spark.range(1).select(F.col("id").cast("string").alias("text")).select(parse_us_timestamp(F.col("text")).alias("x"))
    plan = times._jdf.queryExecution().optimizedPlan().toString()
    assert "try_make_timestamp_ntz(" in plan and "THEN try_make_timestamp_ntz(" not in plan
