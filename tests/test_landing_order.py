"""Streams count every row, in whatever order files land."""

from blotter.sources.tables import LINE_SCHEMA, REPORT_SCHEMA
from blotter.streaming import jobs as streams
from helpers import report, reports_df, t


def test_late_arrivals_count_versions_that_land_after_newer_ones(spark, workdir):
    for i, day in enumerate(["2015-03-01 10:00", "2010-03-01 10:00", "2015-03-01 10:00"]):
        reports_df(spark, [report(7, day), report(8 + i, day)]).coalesce(1).write.mode("append").parquet(f"{workdir}/in")
        source = spark.readStream.schema(REPORT_SCHEMA).parquet(f"{workdir}/in")
        streams.start_late_arrivals(source, f"{workdir}/out", f"{workdir}/state").awaitTermination()
    got = {str(r.received_day): r.versions for r in streams.read_late_arrivals(spark, f"{workdir}/out").collect()}
    assert got == {"2015-03-01": 3, "2010-03-01": 2}


def test_line_ingest_keeps_files_that_land_after_newer_ones(spark, workdir):
    # Invented lines that fail validation, so each must reach the quarantine once.
    for batch, day in [(2, "2015-06-30 00:00"), (1, "2015-06-01 00:00"), (2, "2015-06-30 00:00")]:
        rows = [(batch, f"f{batch}", t(day), 2, f"broken {batch}")]
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{workdir}/in")
        source = spark.readStream.schema(LINE_SCHEMA).parquet(f"{workdir}/in")
        streams.start_line_ingest(source, f"{workdir}/out", f"{workdir}/state").awaitTermination()
    assert sorted(r.batch_id for r in streams.read_line_quarantine(spark, f"{workdir}/out").collect()) == [1, 2]
