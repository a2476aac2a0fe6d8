"""Written results: files read back as they were, lag forecasts, hours that close, unusual months."""

import datetime as dt
import glob

import numpy as np

from blotter import jobs
from blotter.operators.models import fit_lags
from blotter.plans import seasonality
from blotter.sources import report_lines, tables
from blotter.sources.sinks import write_result
from blotter.sources.tables import AREA_SCHEMA, REPORT_SCHEMA
from blotter.streaming import jobs as streams
from helpers import report, reports_df, t

# Texts made up for the test: quotes, separators, spaces and line breaks at both ends.
ODD_TEXTS = ['a "quoted", text', ' outer ', 'back\\slash\\', '"', ',', '#hash', 'Zürich   東京', '\ttab', 'x""y', "''"]


def test_report_files_read_back_unchanged(spark, workdir):
    rows = [report(i, "2011-03-13 02:30:59.999", location=text, area="0101") for i, text in enumerate(ODD_TEXTS)]
    rows += [report(100, None, location="", area=None), report(101, "2012-12-31 00:00", location="a\r\n\rb\nc\r")]
    report_lines.write_report_files(reports_df(spark, rows).repartition(3), f"{workdir}/files")
    for path in glob.glob(f"{workdir}/files/*.csv"):
        assert open(path, newline="").read().split("\n")[0] == report_lines.HEADER
    got = report_lines.read_report_files(spark, f"{workdir}/files")
    assert got.columns == REPORT_SCHEMA.names
    back = {r.report_id: r for r in got.collect()}
    assert [back[i].location for i in range(len(ODD_TEXTS))] == ODD_TEXTS
    assert back[0].occurred_at == t("2011-03-13 02:30:59")
    assert (back[100].occurred_at, back[100].location, back[100].area) == (None, None, None)
    assert back[101].location == "a b c " and back[101].occurred_at == t("2012-12-31 00:00")
    report_lines.write_report_files(got, f"{workdir}/again")
    assert sorted(report_lines.read_report_files(spark, f"{workdir}/again").collect(), key=lambda r: r.report_id) == \
        [back[i] for i in sorted(back)]


def test_result_file_keeps_texts_and_order(spark, workdir):
    rows = [(i, text, None if i % 2 else i / 3) for i, text in enumerate([*ODD_TEXTS, "a\nb", "a\rb\r\n"])]
    df = spark.createDataFrame(rows[::-1], "rank int, location string, r double")
    got = write_result(df, f"{workdir}/result", ["rank"])
    assert [tuple(r) for r in got.collect()] == rows
    assert len(glob.glob(f"{workdir}/result/*.csv")) == 1


def test_refresh_gives_every_analysis_twice_alike(spark, data_root):
    first = jobs.refresh_study_results(spark, f"{data_root}/sf0.01").collect()
    assert len({(r.analysis, r.item, r.measure) for r in first}) == len(first)
    assert {r.analysis for r in first} >= {"monthly_seasonality", "top_locations", "weekly_forecast", "temporal_profile"}
    snapshot = jobs.merge_report_versions(spark, f"{data_root}/sf0.01")
    january = seasonality.monthly_seasonality(snapshot).where("month = 1").first()
    values = {(r.item, r.measure): r.value for r in first if r.analysis == "monthly_seasonality"}
    assert values["1", "n"] == january.n and values["1", "avg"] == january.avg
    assert sorted(map(repr, jobs.refresh_study_results(spark, f"{data_root}/sf0.01").collect())) == sorted(map(repr, first))


def test_lag_forecast_matches_least_squares(spark):
    rng, weeks, train_to = np.random.default_rng(5), 160, 120
    rows, expected = [], {}
    for area in ("0101", "0202", "0303"):
        y = rng.poisson(20 if area != "0303" else 0.05, weeks + 1)
        v = rng.binomial(y, 0.3)
        rows += [(area, w + 1, int(y[w]) if w < weeks else 0, int(v[w]) if w < weeks else 0) for w in range(weeks + 1)]
        x = np.array([[1, y[w - 1], v[w - 1], y[w - 52]] for w in range(52, weeks + 1)], float)
        fit = x[:train_to - 52]
        b = np.linalg.solve(fit.T @ fit + np.diag([0, 1, 1, 1]), fit.T @ y[52:train_to])
        held = slice(train_to - 52, weeks - 52)
        expected[area] = (np.mean((y[train_to:weeks] - x[held] @ b) ** 2),
                          np.mean((y[train_to:weeks] - x[held][:, 1]) ** 2), x[-1] @ b)
    weekly = spark.createDataFrame(rows, "area string, week int, n long, violent long")
    got = {r.area: r[1:] for r in fit_lags(weekly, weeks, train_to).collect()}
    assert got.keys() == expected.keys()
    for area, values in expected.items():
        np.testing.assert_allclose(got[area], values, rtol=1e-9)


def test_future_time_closes_no_other_hour(spark, workdir):
    days = [("2031-01-01 10:05", "2015-03-01 00:00"), ("2015-03-01 10:05", "2015-03-01 12:00"),
            ("2015-03-01 10:50", "2015-03-03 10:59:59"), ("2015-03-01 10:50", "2015-03-03 11:00"), (None, "2015-03-03 11:00")]
    for i, (occurred, received) in enumerate(days):
        reports_df(spark, [report(i, occurred, received=received)] * 2).coalesce(1).write.mode("append").parquet(f"{workdir}/in")
        source = spark.readStream.schema(REPORT_SCHEMA).parquet(f"{workdir}/in")
        streams.start_closing_counts(source, f"{workdir}/out", f"{workdir}/state").awaitTermination()
    got = {r.window_start: (r.n, r.late, r.closed) for r in streams.read_closing_counts(spark, f"{workdir}/out").collect()}
    assert got == {t("2031-01-01 10:00"): (1, 0, False), t("2015-03-01 10:00"): (2, 1, True)}
    assert [(r.window_end, r.n) for r in streams.read_closed_hours(spark, f"{workdir}/out").collect()] == \
        [(t("2015-03-01 11:00"), 2)]


def test_unusual_month_is_judged_by_other_active_years(spark):
    # January counts of 2003 to 2006: 2, 4, 2 and 20; the beat opened in February 2002.
    counts = {2003: 2, 2004: 4, 2005: 2, 2006: 20}
    rows = [report(1000 * y + i, f"{y}-01-05 10:00") for y, n in counts.items() for i in range(n)]
    areas = spark.createDataFrame([("0101", "1", dt.date(2002, 2, 1), dt.date(2006, 12, 30))], AREA_SCHEMA)
    got = seasonality.area_month_zscores(reports_df(spark, rows), areas).where("month(month) = 1").collect()
    assert {r.month.year: r.n for r in got} == counts
    last = next(r for r in got if r.month.year == 2006)
    assert np.isclose(last.mean, 8 / 3) and np.isclose(last.sd, np.sqrt(8 / 9)) and np.isclose(last.z, (20 - 8 / 3) / np.sqrt(8 / 9))


def test_delivered_lines_are_written_with_their_quarantine(spark, data_root, workdir):
    lines = tables.report_lines(spark, f"{data_root}/odd")
    for _ in range(2):
        report_lines.write_parsed(lines, f"{workdir}/delivered")
    written, direct = report_lines.read_parsed(spark, f"{workdir}/delivered"), report_lines.parse_lines(lines)
    assert sorted(map(repr, written.rows.collect())) == sorted(map(repr, direct.rows.collect()))
    assert sorted(map(repr, written.quarantine.collect())) == sorted(map(repr, direct.quarantine.collect()))
