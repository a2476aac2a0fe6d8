"""Every analysis as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder (or Hadoop URI) holding ``reports.parquet`` and the
reference tables. Each function reads what it needs and returns a DataFrame.
Most are lazy. Those that publish a result (the study's analyses, snapshots,
panels, ingests) write it to a fresh folder under the shared checkpoint folder
and return what was written; streams, merges and graph searches also run Spark
work when called. Analyses of current reports take a ``snapshot``, a table that
``versions.write_current_snapshot`` wrote, and then don't derive the newest
versions again. The defaults are the standard analysis settings:
the 2001-01-01 to 2015-05-31 span, the 2011-05-16 changeover, monthly
co-movement since 2011 and weekly weather models since 2014-04-30.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import versions
from blotter.plans import (approx, blocks, comovement, count_revisions, forecast, hotspots, ingest, levels, near_repeats, periods, quality,
                           repairs, revisions, seasonality, study)
from blotter.session import materialize, scratch_path
from blotter.sources import report_lines, store, tables
from blotter.sources.sinks import write_result, write_table
from blotter.streaming import alerts, sinks
from blotter.streaming import jobs as streams


def _current(spark: SparkSession, tables_dir: str, snapshot: str | None) -> DataFrame:
    if snapshot:
        return spark.read.parquet(snapshot).select(*tables.REPORT_COLUMNS)
    return versions.current_reports(tables.reports(spark, tables_dir))


def _result(name: str, df: DataFrame) -> DataFrame:
    """Write a study result as its chart-ready file and return the written rows."""
    return write_result(df, scratch_path(df.sparkSession, name), study.RESULT_KEYS[name])


def _table(name: str, df: DataFrame) -> DataFrame:
    return write_table(df, scratch_path(df.sparkSession, name))


# --- report versions -----------------------------------------------------------

def current_reports(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Each report's newest version (one row per report id), written as a table."""
    return _table("current_reports", _current(spark, tables_dir, snapshot))


def duplicate_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions delivered more than once, with their number of copies."""
    return versions.repeated_rows(tables.reports(spark, tables_dir))


def report_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports with several versions and which fields changed oldest to newest."""
    return versions.version_changes(tables.reports(spark, tables_dir))


# --- seasonality -----------------------------------------------------------------

def monthly_seasonality(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Average incidents per calendar month over the span's occurrences of that month."""
    return _result("monthly_seasonality", seasonality.monthly_seasonality(_current(spark, tables_dir, snapshot)))


def daily_rate_by_month(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Average incidents per day in each calendar month."""
    return _result("daily_rate_by_month", seasonality.daily_rate_by_month(_current(spark, tables_dir, snapshot)))


def temporal_profile(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Hour, weekday and month histograms with chart labels."""
    return _result("temporal_profile", seasonality.temporal_profile(_current(spark, tables_dir, snapshot)))


def hour_weekday_matrix(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Incident counts per weekday and hour (7 x 24)."""
    return seasonality.hour_weekday_matrix(_current(spark, tables_dir, snapshot))


def daily_totals(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Incidents on every day of the span, zero-filled, with the weekday."""
    return seasonality.daily_totals(_current(spark, tables_dir, snapshot))


def year_over_year_months(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Counts per year and month against the same month a year earlier."""
    return seasonality.year_over_year_months(_current(spark, tables_dir, snapshot))


def district_month_rollup(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Monthly counts per district with subtotals and a grand total."""
    return seasonality.district_month_rollup(_current(spark, tables_dir, snapshot),
                                             tables.areas(spark, tables_dir))


# --- hotspots ---------------------------------------------------------------------

def location_counts(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Current incidents per block over all time."""
    return hotspots.location_counts(_current(spark, tables_dir, snapshot))


def top_locations(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """The ten busiest blocks since the end of May 2012."""
    return _result("top_locations", hotspots.top_locations(_current(spark, tables_dir, snapshot)))


def top_locations_by_area(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """The three busiest blocks of every beat since the end of May 2012."""
    return hotspots.top_locations_by_area(_current(spark, tables_dir, snapshot))


def location_first_last_seen(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """First and last incident, count and beats of every block."""
    return hotspots.location_first_last_seen(_current(spark, tables_dir, snapshot))


# --- periods ----------------------------------------------------------------------

def compare_periods(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Daily incident and homicide rates before and after 2011-05-16."""
    return _result("compare_periods", periods.compare_periods(_current(spark, tables_dir, snapshot)))


def period_code_counts(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Incidents per offence code before and after the changeover."""
    return periods.period_code_counts(_current(spark, tables_dir, snapshot))


def period_labels(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Every incident of the span tagged with its period."""
    return periods.period_labels(_current(spark, tables_dir, snapshot))


def period_comparison_by_area(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Daily rates per beat before and after the changeover."""
    return periods.period_comparison_by_area(_current(spark, tables_dir, snapshot))


def compare_periods_by_category(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Daily rates per offence category before and after the changeover."""
    return periods.compare_periods_by_category(_current(spark, tables_dir, snapshot))


# --- data quality ---------------------------------------------------------------

def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw report table breaking each cleanliness rule."""
    return quality.data_quality_summary(tables.reports(spark, tables_dir),
                                        tables.offense_codes(spark, tables_dir))


def invalid_area_values(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Tally of beat values that are not four ASCII digits."""
    return quality.invalid_area_values(_current(spark, tables_dir, snapshot))


def unknown_codes(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Offence codes of current reports missing from the code catalog."""
    return quality.unknown_codes(_current(spark, tables_dir, snapshot), tables.offense_codes(spark, tables_dir))


def shared_case_numbers(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Case numbers carried by more than one report."""
    return quality.shared_case_numbers(_current(spark, tables_dir, snapshot))


def late_report_share(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Per year, the share of reports received over 30 days late."""
    return quality.late_report_share(_current(spark, tables_dir, snapshot))


def reports_outside_area_window(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Reports filed under a beat outside its active dates."""
    return quality.reports_outside_area_window(_current(spark, tables_dir, snapshot),
                                               tables.areas(spark, tables_dir))


def validate_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of the span whose weather row is missing, repeated, blank or disordered."""
    return quality.validate_weather(tables.daily_weather(spark, tables_dir))


def weather_join_losses(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Per year, incidents a weather join would lose."""
    return quality.weather_join_losses(_current(spark, tables_dir, snapshot),
                                       tables.daily_weather(spark, tables_dir))


def temperature_band_rates(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Incidents per day for each ten-degree band of mean temperature."""
    return quality.temperature_band_rates(_current(spark, tables_dir, snapshot),
                                          tables.daily_weather(spark, tables_dir))


def category_month_counts(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Monthly counts per cleaned offence category."""
    return quality.category_month_counts(_current(spark, tables_dir, snapshot))


def category_arrest_rates(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Arrest share per cleaned offence category."""
    return quality.category_arrest_rates(_current(spark, tables_dir, snapshot))


def domestic_share_by_area(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Share of domestic incidents per beat."""
    return quality.domestic_share_by_area(_current(spark, tables_dir, snapshot))


def area_peak_hour(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Each beat's busiest hour of day and its share."""
    return quality.area_peak_hour(_current(spark, tables_dir, snapshot))


# --- co-movement ----------------------------------------------------------------

def monthly_area_panel(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Incidents per beat and month."""
    return _table("monthly_area_panel", comovement.monthly_area_panel(_current(spark, tables_dir, snapshot)))


def complete_monthly_areas(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Beats with incidents in every month since January 2011."""
    return comovement.complete_monthly_areas(_current(spark, tables_dir, snapshot))


def area_slot_index(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Complete beats numbered in byte order (vector slots)."""
    return comovement.area_slot_index(_current(spark, tables_dir, snapshot))


def month_vectors(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """One count vector per month over the complete beats."""
    return comovement.month_vectors(_current(spark, tables_dir, snapshot))


def all_pair_correlations(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Pearson r of monthly counts for every pair of complete beats."""
    return comovement.all_pair_correlations(_current(spark, tables_dir, snapshot))


def correlated_areas(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """The most positively correlated pair of complete beats."""
    return _result("correlated_areas", comovement.correlated_areas(_current(spark, tables_dir, snapshot)))


def correlated_adjacent_areas(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """The most positively correlated pair of bordering complete beats."""
    return comovement.correlated_adjacent_areas(_current(spark, tables_dir, snapshot),
                                                tables.area_edges(spark, tables_dir))


def correlation_neighbors(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Each complete beat's three most correlated beats."""
    return comovement.correlation_neighbors(_current(spark, tables_dir, snapshot))


def co_moving_area_groups(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Groups of beats linked by correlation of at least 0.8."""
    return comovement.co_moving_area_groups(_current(spark, tables_dir, snapshot))


def adjacency_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected regions of the beat border map."""
    return comovement.adjacency_components(tables.area_edges(spark, tables_dir),
                                           tables.areas(spark, tables_dir))


def monthly_area_grid(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Every beat by every month since 2011, zero-filled."""
    return comovement.monthly_area_grid(_current(spark, tables_dir, snapshot), tables.areas(spark, tables_dir))


# --- weather and weekly models ---------------------------------------------------

def _weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.daily_weather(spark, tables_dir)


def daily_area_panel(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Incidents per beat and day since 2014-04-30 with the day's mean temperature."""
    return forecast.daily_area_panel(_current(spark, tables_dir, snapshot), _weather(spark, tables_dir))


def weekly_area_panel(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Weekly incidents per beat with the mean temperature of the kept days."""
    return _table("weekly_area_panel", forecast.weekly_area_panel(_current(spark, tables_dir, snapshot), _weather(spark, tables_dir)))


def complete_weekly_areas(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Beats with a weekly row in all 57 weeks from 2014-04-30."""
    return forecast.complete_weekly_areas(_current(spark, tables_dir, snapshot), _weather(spark, tables_dir))


def area_week_series(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """One week-ordered series per beat."""
    return forecast.area_week_series(_current(spark, tables_dir, snapshot), _weather(spark, tables_dir))


def scaled_temperature(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Weekly temperature divided by the beat's sample deviation."""
    return forecast.scaled_temperature(_current(spark, tables_dir, snapshot), _weather(spark, tables_dir))


def standardized_temperature(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Weekly temperature centred and scaled per beat."""
    return forecast.standardized_temperature(_current(spark, tables_dir, snapshot), _weather(spark, tables_dir))


def weekly_predictions(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Actual and fitted weekly counts under the through-origin model."""
    return forecast.weekly_predictions(_current(spark, tables_dir, snapshot), _weather(spark, tables_dir))


def weekly_forecast(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Per-beat weekly count model on temperature with error and forecast."""
    return _result("weekly_forecast", forecast.weekly_forecast(_current(spark, tables_dir, snapshot), _weather(spark, tables_dir)))


def weekly_forecast_violent(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """The weekly model restricted to violent offences."""
    return _result("weekly_forecast_violent", forecast.weekly_forecast_violent(_current(spark, tables_dir, snapshot), _weather(spark, tables_dir)))


def single_area_forecast(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """The weekly model for beat 1011."""
    return forecast.single_area_forecast(_current(spark, tables_dir, snapshot), _weather(spark, tables_dir))


def weekly_forecast_intercept(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """The weekly model fitted with an intercept."""
    return forecast.weekly_forecast(_current(spark, tables_dir, snapshot), _weather(spark, tables_dir),
                                    intercept=True)


def weekly_forecast_sgd(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """The weekly model fitted by gradient descent on the scaled feature."""
    return forecast.weekly_forecast_sgd(_current(spark, tables_dir, snapshot), _weather(spark, tables_dir))


def weekly_anomalies(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Weeks with counts over three deviations above the beat's mean."""
    return forecast.weekly_anomalies(_current(spark, tables_dir, snapshot))


def rolling_area_counts(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Trailing 28-day incident counts per beat and day."""
    return forecast.rolling_area_counts(_current(spark, tables_dir, snapshot))


# --- delivered files ---------------------------------------------------------------

def ingest_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every valid delivered line; the quarantine is written beside them."""
    path = scratch_path(spark, "delivered")
    report_lines.write_parsed(tables.report_lines(spark, tables_dir), path)
    return report_lines.read_parsed(spark, path).rows


def resume_batch_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch ingest into a fresh state folder and return its ledger."""
    state = scratch_path(spark, "batch-ingest")
    return ingest.BatchIngest(spark, state).run(tables.report_lines(spark, tables_dir))


def merge_report_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the delivered versions into a versioned copy of the report table.

    The versioned table adopts the given report table as its first version (no
    copy), the merge is written as the next version, and the live version is
    returned.
    """
    table = scratch_path(spark, "reports-table")
    store.adopt(spark, table, tables.table_path(tables_dir, "reports"))
    return ingest.merge_into_table(spark, table, tables.report_lines(spark, tables_dir))


def publish_report_files(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Write the current reports as delivery files and return them as read back."""
    path = scratch_path(spark, "published")
    report_lines.write_report_files(_current(spark, tables_dir, snapshot), path)
    return report_lines.read_report_files(spark, path)


def refresh_study_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the delivery, then rerun and write the study's eight analyses from that one snapshot."""
    snapshot = merge_report_versions(spark, tables_dir)
    return study.refresh(snapshot, tables.daily_weather(spark, tables_dir), scratch_path(spark, "study"))


# --- streams (run to the end of what has arrived, then read the result) ----------

def _run_stream(spark: SparkSession, name: str, start, read) -> DataFrame:
    out = scratch_path(spark, f"{name}-out")
    query = start(out, scratch_path(spark, f"{name}-checkpoint"))
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return read(spark, out)


def _report_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sinks.source(spark, tables.table_path(tables_dir, "reports"), "reports")


def stream_line_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingest of delivered lines, exactly once across restarts."""
    lines = sinks.source(spark, tables.table_path(tables_dir, "report_lines"), "report_lines")
    return _run_stream(spark, "line-ingest",
                       lambda out, ck: streams.start_line_ingest(lines, out, ck),
                       streams.read_line_ingest)


def stream_hourly_area_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming per-beat hourly counts that move reports on new versions."""
    reports = _report_stream(spark, tables_dir)
    return _run_stream(spark, "hourly-counts",
                       lambda out, ck: streams.start_current_cells(reports, out, ck),
                       streams.read_current_cell_counts)


def stream_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming daily counts of arriving and late versions."""
    reports = _report_stream(spark, tables_dir)
    return _run_stream(spark, "late-arrivals",
                       lambda out, ck: streams.start_late_arrivals(reports, out, ck),
                       streams.read_late_arrivals)


def stream_new_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming first sighting of every block."""
    reports = _report_stream(spark, tables_dir)
    return _run_stream(spark, "new-locations",
                       lambda out, ck: streams.start_new_locations(reports, out, ck),
                       streams.read_new_locations)


def stream_hourly_area_counts_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same hourly counts with stream state that a time-to-live bounds."""
    reports = _report_stream(spark, tables_dir)
    return _run_stream(spark, "expiring-cells",
                       lambda out, ck: streams.start_expiring_cells(reports, out, ck),
                       streams.read_expiring_cell_counts)


def stream_watermarked_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming hourly counts, each given once its hour has closed two days after its end."""
    reports = _report_stream(spark, tables_dir)
    return _run_stream(spark, "closed-hours",
                       lambda out, ck: streams.start_closing_counts(reports, out, ck),
                       streams.read_closed_hours)


def stream_watermarked_counts_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All hours, open ones too, with the versions that came after an hour closed."""
    reports = _report_stream(spark, tables_dir)
    return _run_stream(spark, "closing-counts",
                       lambda out, ck: streams.start_closing_counts(reports, out, ck),
                       streams.read_closing_counts)


def stream_block_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming alerts for blocks with three or more incidents within seven days."""
    reports = _report_stream(spark, tables_dir)
    return _run_stream(spark, "block-alerts",
                       lambda out, ck: alerts.start_block_alerts(reports, out, ck),
                       alerts.read_block_alerts)


# --- estimates --------------------------------------------------------------------

def approx_distinct_locations(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Distinct blocks per beat."""
    return approx.approx_distinct_locations(_current(spark, tables_dir, snapshot))


def approx_lag_quantiles(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Estimated reporting-delay quantiles per year."""
    return approx.approx_lag_quantiles(_current(spark, tables_dir, snapshot))


def approx_top_locations(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Blocks holding at least 0.5% of current incidents."""
    return approx.approx_top_locations(_current(spark, tables_dir, snapshot))


# --- further analyses ---------------------------------------------------------------

def block_repeat_incidents(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Days on which a block had three or more incidents of one offence family within 7 days."""
    return hotspots.block_repeat_incidents(_current(spark, tables_dir, snapshot))


def area_month_zscores(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Each beat-month's count against the same calendar month in other years."""
    return seasonality.area_month_zscores(_current(spark, tables_dir, snapshot), tables.areas(spark, tables_dir))


def monthly_totals_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's total as it was known at every later month end."""
    return revisions.monthly_totals_as_known(tables.reports(spark, tables_dir))


def monthly_counts_on_present_areas(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Monthly counts on today's beats, with the incidents of retired beats carried over."""
    panel = revisions.monthly_counts_on_present_areas(_current(spark, tables_dir, snapshot),
                                                      tables.area_changes(spark, tables_dir))
    return _table("present_areas", panel)


def near_repeat_offences(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Pairs of like offences close in place and time, against the number expected by chance."""
    return near_repeats.near_repeat_offences(_current(spark, tables_dir, snapshot), tables.area_edges(spark, tables_dir))


def weekly_lag_forecast(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Every beat's next week forecast from its own past weeks, with the error on a held-out year."""
    return forecast.weekly_lag_forecast(_current(spark, tables_dir, snapshot))


def block_spellings(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """One name for every block, however its address was typed, as a lookup table."""
    return _table("block_spellings", blocks.block_spellings(_current(spark, tables_dir, snapshot)))


def delivered_version_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered report version beside the one in force before it."""
    delivered = materialize(report_lines.parse_lines(tables.report_lines(spark, tables_dir)).rows, "delivered")
    return revisions.delivered_version_effects(tables.reports(spark, tables_dir), delivered)


def beat_change_points(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Months in which a beat's usual incident level shifted."""
    return levels.beat_change_points(_current(spark, tables_dir, snapshot))


def time_to_next_incident(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """How soon a block is hit again by the same kind of offence."""
    return blocks.time_to_next_incident(_current(spark, tables_dir, snapshot))


def repair_reports(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """The current reports with blocks, codes, categories and beats mended, and a log of the repairs beside them."""
    path = scratch_path(spark, "repaired_reports")
    repairs.write_repaired(_current(spark, tables_dir, snapshot), tables.offense_codes(spark, tables_dir), path)
    return repairs.read_repaired(spark, path)


def monthly_count_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which monthly beat counts each delivered file revised, from what to what."""
    counts = count_revisions.CountRevisions(spark, scratch_path(spark, "count_revisions"))
    counts.start(tables.reports(spark, tables_dir))
    counts.apply(tables.report_lines(spark, tables_dir))
    return counts.revisions()
