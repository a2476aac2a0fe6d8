"""Analyses of a few made-up reports, against values worked out by hand at the edges of each rule."""

import datetime as dt

from blotter.plans import approx, forecast, hotspots, quality, seasonality
from blotter.sources.tables import SCHEMAS
from helpers import report, reports_df, weather_df

DAY = dt.date.fromisoformat


def values(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_quality_summary(spark):
    rows = [report(1, "2001-01-01 00:00:00"), report(1, "2001-01-01 00:00:00"),  # an exact repeat
            report(1, "2001-01-01 00:00:00", received="2001-01-03 00:00:00"),  # a second version
            report(2, "2000-12-31 23:59:59", area="101"), report(3, "2015-05-31 23:59:59", location=" "),
            report(4, "2015-06-01 00:00:00", area="0101 ", code="0821"), report(5, None, location=None, code=None),
            report(6, "2010-01-01 10:00:00", received="2010-01-01 09:59:59"),
            report(7, "2010-01-01 10:00:00", received="2010-01-01 10:00:00")]
    codes = spark.createDataFrame([("0820", "THEFT", "x")], SCHEMAS["offense_codes"])
    assert dict(values(quality.data_quality_summary(reports_df(spark, rows), codes))) == {
        "rows": 9, "report_ids": 7, "repeated_rows": 1, "extra_versions": 1, "null_occurred": 1, "outside_span": 2,
        "invalid_area": 2, "blank_location": 2, "unknown_code": 2, "received_before_occurred": 1}


def test_late_share_counts_from_the_thirty_first_day(spark):
    rows = [report(1, "2010-01-01 00:00:00", received="2010-01-31 00:00:00"),  # 30 days: not late
            report(2, "2010-01-01 00:00:00", received="2010-01-31 00:00:01"),
            report(3, "2010-12-31 23:59:59"), report(4, "2011-01-01 00:00:00")]
    got = {r.year: (r.n, r.late, r.late_share) for r in quality.late_report_share(reports_df(spark, rows)).collect()}
    assert got == {2010: (3, 1, 1 / 3), 2011: (1, 0, 0.0)}


def test_beats_used_outside_their_dates(spark):
    areas = spark.createDataFrame([("0101", "001", DAY("2005-03-01"), DAY("2010-03-01")), ("0102", "001", DAY("2005-03-01"), None)],
                                  SCHEMAS["areas"])
    rows = [report(i, when, area=area) for i, (when, area) in enumerate([
        ("2005-02-28 23:59:59", "0101"), ("2005-03-01 00:00:00", "0101"), ("2010-02-28 23:59:59", "0101"),
        ("2010-03-01 00:00:00", "0101"), ("2014-01-01 00:00:00", "0102")])]
    assert values(quality.reports_outside_area_window(reports_df(spark, rows), areas)) == [
        ("0101", 2, dt.datetime(2005, 2, 28, 23, 59, 59))]


def test_small_tallies(spark):
    rows = [report(1, "2010-01-31 23:00:00", category="theft ", arrested=True, domestic=None, case_number="A"),
            report(2, "2010-02-01 00:00:00", arrested=None, domestic=True, case_number="A"),
            report(3, "2010-02-01 01:00:00", area="true", arrested=False, case_number=None),
            report(4, "2010-02-02 23:59:59", area=None, category=None, arrested=None, case_number=None)]
    df = reports_df(spark, rows)
    codes = spark.createDataFrame([("0821", "THEFT", "x")], SCHEMAS["offense_codes"])
    assert values(quality.invalid_area_values(df)) == [("true", 1), (None, 1)]
    assert values(quality.unknown_codes(df, codes)) == [("0820", 4, dt.datetime(2010, 1, 31, 23))]
    assert values(quality.shared_case_numbers(df)) == [("A", 2, dt.datetime(2010, 1, 31, 23))]
    assert values(quality.category_month_counts(df)) == [("THEFT", DAY("2010-01-01"), 1), ("THEFT", DAY("2010-02-01"), 2),
                                                         (None, DAY("2010-02-01"), 1)]
    assert values(quality.category_arrest_rates(df)) == [("THEFT", 3, 2, 1, 0.5), (None, 1, 0, 0, None)]
    assert values(quality.domestic_share_by_area(df)) == [("0101", 2, 1, 1, 1.0)]
    assert values(quality.area_peak_hour(df)) == [("0101", 2, 0, 1, 0.5)]  # a tie goes to the earlier hour


def test_weather_checks(spark):
    weather = weather_df(spark, [("2010-01-01", 9), ("2010-01-02", 10), ("2010-01-02", 10), ("2010-01-03", None), ("2010-01-05", -1)])
    span = {"start": "2010-01-01", "end": "2010-01-06"}
    assert values(quality.validate_weather(weather, **span)) == [
        (DAY("2010-01-02"), "repeated"), (DAY("2010-01-03"), "no_mean"), (DAY("2010-01-04"), "missing")]
    df = reports_df(spark, [report(i, f"2010-01-0{d} 12:00:00") for i, d in enumerate([1, 3, 3, 4, 5, 5])])
    assert values(quality.weather_join_losses(df, weather, **span)) == [(2010, 6, 1, 2, 3)]
    single = weather.dropDuplicates(["day"])
    assert values(quality.temperature_band_rates(df, single, **span)) == [(-10, 1, 2, 2.0), (0, 1, 1, 1.0), (10, 1, 0, 0.0)]


def test_rolling_counts_hold_28_days(spark):
    days = ["2010-01-01", "2010-01-28", "2010-01-29"]
    got = forecast.rolling_area_counts(reports_df(spark, [report(i, f"{d} 12:00:00") for i, d in enumerate(days)]))
    assert values(got) == [("0101", DAY(d), 1, n) for d, n in zip(days, [1, 2, 2])]


def test_weekly_anomalies_start_above_three_deviations(spark):
    # Of 57 weeks, k have one report: 1 > k/57 + 3 * sqrt(k/57 * (1 - k/57)) holds for k up to 5.
    rows = [report(100 * k + w, f"{DAY('2014-04-30') + dt.timedelta(days=7 * w)} 00:00:00", area=f"000{k}") for k in (5, 6) for w in range(k)]
    rows.append(report(1, "2014-04-29 23:59:59", area="0005"))
    got = forecast.weekly_anomalies(reports_df(spark, rows)).collect()
    assert sorted((r.area, r.week, r.n) for r in got) == [("0005", w, 1) for w in range(5)]


def test_district_rollup(spark):
    areas = spark.createDataFrame([(a, d, DAY("2001-01-01"), None) for a, d in [("0101", "001"), ("0102", "001"), ("0201", "002")]],
                                  SCHEMAS["areas"])
    rows = [report(i, when, area=area) for i, (when, area) in enumerate([
        ("2010-01-31 23:59:59", "0101"), ("2010-02-01 00:00:00", "0101"), ("2010-02-01 00:00:00", "0102"),
        ("2010-02-01 00:00:00", "0201"), ("2010-02-01 00:00:00", "9999"), ("2015-06-01 00:00:00", "0201")])]
    jan, feb = DAY("2010-01-01"), DAY("2010-02-01")
    assert values(seasonality.district_month_rollup(reports_df(spark, rows), areas)) == sorted(
        [("001", jan, 1), ("001", feb, 2), ("002", feb, 1), ("001", None, 3), ("002", None, 1), (None, None, 4)], key=str)


def test_block_repeats_need_three_in_seven_days(spark):
    def alerts(*days):
        rows = [report(i, f"2010-01-{d:02d} 12:00:00") for i, d in enumerate(days)]
        return [(r.day.day, r.n_window) for r in hotspots.block_repeat_incidents(reports_df(spark, rows)).collect()]

    assert alerts(1, 4, 7) == [(7, 3)]
    assert alerts(1, 4, 8) == []


def test_lag_quantiles_keep_their_rank(spark):
    n = 20_000
    start = dt.datetime(2010, 1, 1)
    rows = [report(i, start, received=start + dt.timedelta(hours=i)) for i in range(1, n + 1)]
    (got,) = approx.approx_lag_quantiles(reports_df(spark, rows)).collect()
    assert (got.year, got.n) == (2010, n)
    for value, share in ((got.p50, 0.5), (got.p90, 0.9), (got.p99, 0.99)):
        assert abs(value - share * n) <= n / 10_000 + 1
