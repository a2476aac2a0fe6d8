"""The command line writes chart-ready files, snapshots and stream outputs."""

import csv
import glob

from blotter.__main__ import main


def test_run_writes_a_csv_result(spark, data_root, workdir):
    main(["run", "monthly_seasonality", "--tables", f"{data_root}/sf0.001", "--out", f"{workdir}/seasonality"])
    files = glob.glob(f"{workdir}/seasonality/*.csv")
    assert len(files) == 1
    rows = list(csv.DictReader(open(files[0])))
    assert rows and set(rows[0]) == {"month", "label", "n", "occurrences", "avg", "avg_floor"}


def test_snapshot_and_stream_commands(spark, data_root, workdir):
    tables = f"{data_root}/sf0.001"
    main(["snapshot", "--tables", tables, "--out", f"{workdir}/current"])
    assert spark.read.parquet(f"{workdir}/current").count() == \
        spark.read.parquet(f"{tables}/reports.parquet").select("report_id").distinct().count()
    main(["stream", "new_locations", "--source", f"{tables}/reports.parquet", "--out", f"{workdir}/new",
          "--checkpoint", f"{workdir}/new-ck", "--once"])
    assert spark.read.parquet(f"{workdir}/new").count() > 0


def test_run_reads_a_snapshot(spark, data_root, workdir):
    tables = f"{data_root}/sf0.001"
    main(["snapshot", "--tables", tables, "--out", f"{workdir}/current"])
    for name, more in (("direct", []), ("snapshot", ["--snapshot", f"{workdir}/current"])):
        main(["run", "location_counts", "--tables", tables, "--out", f"{workdir}/{name}", *more])
    direct, snapshot = [sorted(spark.read.parquet(f"{workdir}/{name}").collect()) for name in ("direct", "snapshot")]
    assert direct == snapshot
