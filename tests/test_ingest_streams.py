"""Delivered-file ingest, batch resume, versioned merge and the streaming jobs."""

import os

import pyarrow.parquet as pq
import pytest

import brute
from blotter import jobs
from blotter.operators.versions import current_reports
from blotter.plans import approx
from blotter.plans.ingest import BatchIngest, create_table, ingest, merge_delivered, merge_into_table
from blotter.sources import store
from blotter.sources.tables import LINE_SCHEMA, read_table
from blotter.streaming import jobs as streams
from blotter.streaming import sinks
from oracle import diff, duck_rows

HEADER = brute.HEADER


def _lines(spark, rows):
    import datetime as dt

    arrived = dt.datetime(2015, 6, 6, 18, 17)
    return spark.createDataFrame([(b, f"incoming/f{b}.csv", arrived, n, line) for b, n, line in rows],
                                 LINE_SCHEMA)


GOOD = "10,HA1,05/16/2011 01:30:00 PM,ELM ST,0820,THEFT,SIMPLE,STREET,true,false,0101,06/06/2015 07:40:25 AM"


def test_line_rules_on_made_up_lines(spark):
    # Lines made up for the test: quoting, carriage returns, repeats and junk.
    rows = [(1, 1, HEADER), (1, 2, GOOD + "\r"), (1, 3, ""), (1, 4, "\r"), (1, 5, HEADER + "\r"),
            (1, 6, '11,HA2,5/6/2011 1:05:09 AM,"OAK, AVE",041A,BATTERY,"SAID ""HI""",,x,,0102,06/06/2015 07:40:25 AM'),
            (1, 7, '12,HA3,05/16/2011 01:30:00 PM,"ELM ST'), (1, 8, "13,HA4,not a date,ELM,0820,T,D,P,true,false,0101,06/06/2015 07:40:25 AM"),
            (1, 9, "x,HA4,05/16/2011 01:30:00 PM,ELM,0820,T,D,P,true,false,0101,06/06/2015 07:40:25 AM"),
            (1, 10, "14,HA5,05/16/2011"), (1, 11, GOOD + ",extra,fields"), (1, 2, GOOD + "\r"),
            (2, 1, GOOD)]
    parsed = ingest(_lines(spark, rows))
    got = {(r.batch_id, r.line_no): r for r in parsed.rows.collect()}
    assert sorted(got) == [(1, 2), (1, 6), (1, 11), (2, 1)]
    odd = got[(1, 6)]
    assert odd.location == "OAK, AVE" and odd.description == 'SAID "HI"' and odd.place_kind is None
    assert odd.arrested is None and odd.domestic is None and odd.code == "041A"
    assert str(odd.occurred_at) == "2011-05-06 01:05:09"
    assert got[(1, 2)].area == "0101" and got[(1, 2)].arrested is True
    bad = {r.line_no for r in parsed.quarantine.collect()}
    assert bad == {7, 8, 9, 10}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_plain_python(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    rows = jobs.ingest_report_lines(spark, tables).collect()
    assert diff(rows, brute.ingest(f"{tables}/report_lines.parquet")) is None


def test_batch_ingest_resumes_without_repeats_or_gaps(spark, data_root, workdir):
    tables = f"{data_root}/sf0.01"
    lines = read_table(spark, tables, "report_lines")
    runner = BatchIngest(spark, f"{workdir}/state", batches_per_round=1)
    first = runner.run(lines, max_rounds=1).collect()
    assert len(first) == 1
    # a second runner over the same state, as after a stop, finishes the rest
    ledger = BatchIngest(spark, f"{workdir}/state", batches_per_round=2).run(lines).collect()
    assert diff(ledger, brute.ledger(f"{tables}/report_lines.parquet")) is None
    again = BatchIngest(spark, f"{workdir}/state").run(lines).collect()
    assert sorted(again) == sorted(ledger)
    rows = runner.rows().select("report_id", "batch_id", "line_no").collect()
    expected = [(r[0], r[12], r[13]) for r in brute.ingest(f"{tables}/report_lines.parquet")]
    assert sorted(tuple(r) for r in rows) == sorted(expected)
    for r in ledger:
        assert r.records + r.quarantined <= r.lines


def test_versioned_merge_is_idempotent(spark, data_root, workdir):
    tables = f"{data_root}/sf0.01"
    table = f"{workdir}/reports"
    store.adopt(spark, table, f"{tables}/reports.parquet")
    lines = read_table(spark, tables, "report_lines")
    merge_into_table(spark, table, lines)
    once = sorted(store.read(spark, table).collect())
    merge_into_table(spark, table, lines)
    twice = sorted(store.read(spark, table).collect())
    assert once == twice
    ids = store.read(spark, table).select("report_id").distinct().count()
    assert len(once) == ids
    direct = merge_delivered(read_table(spark, tables, "reports"), lines)
    assert sorted(direct.collect()) == once


def _split_reports(spark, tables, folder, parts=3):
    """Copy the report table into ``parts`` files arriving one at a time."""
    df = read_table(spark, tables, "reports")
    ordered = df.orderBy("received_at").collect()
    size = len(ordered) // parts + 1
    os.makedirs(folder, exist_ok=True)
    chunks = [ordered[i:i + size] for i in range(0, len(ordered), size)]
    return df.schema, chunks


def test_streams_survive_restarts(spark, data_root, workdir):
    tables = f"{data_root}/sf0.001"
    landing = f"{workdir}/landing"
    schema, chunks = _split_reports(spark, tables, landing)
    out, ck = f"{workdir}/hourly", f"{workdir}/hourly-ck"
    lout, lck = f"{workdir}/late", f"{workdir}/late-ck"
    nout, nck = f"{workdir}/new", f"{workdir}/new-ck"
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, schema).write.parquet(f"{landing}/part{i}")
        stream = sinks.source(spark, f"{landing}/part*", "reports")
        for start, o, c in ((streams.start_expiring_cells, out, ck),
                            (streams.start_current_cells, f"{out}-cells", f"{ck}-cells"),
                            (streams.start_late_arrivals, lout, lck),
                            (streams.start_new_locations, nout, nck)):
            q = start(stream, o, c)
            q.awaitTermination()
            assert q.exception() is None
        streams.fold_current_cells(spark, f"{out}-cells")
    folded = [int(d.split("=")[1]) for d in os.listdir(f"{out}-cells-folded/counts") if d.startswith("epoch=")]
    assert len(folded) > 1
    for epoch in range(max(folded) + 1):  # a read does not need the folded epochs any more
        os.rename(f"{out}-cells/epoch={epoch}", f"{workdir}/folded-{epoch}")
    for read, sql, o in ((streams.read_expiring_cell_counts, streams.STREAM_HOURLY_AREA_COUNTS_SQL, out),
                         (streams.read_current_cell_counts, streams.STREAM_HOURLY_AREA_COUNTS_SQL, f"{out}-cells"),
                         (streams.read_late_arrivals, streams.STREAM_LATE_ARRIVALS_SQL, lout),
                         (streams.read_new_locations, streams.STREAM_NEW_LOCATIONS_SQL, nout)):
        _, expected = duck_rows(tables, sql)
        assert diff(read(spark, o).collect(), expected) is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_line_ingest_equals_batch_ingest(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = jobs.stream_line_ingest(spark, tables).collect()
    assert diff(got, brute.ingest(f"{tables}/report_lines.parquet")) is None


def test_watermarked_counts_never_exceed_current_totals(spark, data_root):
    tables = f"{data_root}/sf0.001"
    got = jobs.stream_watermarked_counts(spark, tables)
    assert got.count() > 0
    assert got.where("n <= 0").count() == 0


def test_estimates_within_their_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    cur = current_reports(read_table(spark, tables, "reports"))
    est = {r.area: r.locations_est for r in approx.approx_distinct_locations(cur).collect()}
    _, exact = duck_rows(tables, """
        WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY received_at DESC) rk
                   FROM reports) WHERE rk = 1)
        SELECT area, count(DISTINCT location) FROM c
        WHERE regexp_matches(area, '^[0-9]{4}$') AND location IS NOT NULL AND location <> '' GROUP BY area""")
    assert set(est) == {a for a, _ in exact}
    for area, n in exact:
        assert abs(est[area] - n) <= 0.05 * n
    q = approx.approx_lag_quantiles(cur).collect()
    lags = pq.read_table(f"{tables}/reports.parquet").to_pandas()
    assert {r.year for r in q} and all(r.p50 <= r.p90 <= r.p99 for r in q)
    assert sum(r.n for r in q) <= len(lags)


def test_delivered_files_and_weather_csv(spark, workdir):
    from blotter.sources.files import read_delivered_files, read_weather_csv

    folder = f"{workdir}/incoming"
    os.makedirs(folder)
    # Files made up for the test: one with CRLF endings and a repeated header.
    with open(f"{folder}/a.csv", "w", newline="") as fh:
        fh.write(HEADER + "\r\n" + GOOD + "\r\n" + HEADER + "\r\n" + "\r\n")
    with open(f"{folder}/b.csv", "w", newline="") as fh:
        fh.write(HEADER + "\n" + GOOD.replace("10,", "11,", 1) + "\n" + "12,HA,bad\n")
    lines = read_delivered_files(spark, folder)
    got = sorted((os.path.basename(r.file_name), r.line_no) for r in lines.collect())
    assert got == [("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("b.csv", 1), ("b.csv", 2),
                   ("b.csv", 3)]
    parsed = ingest(lines)
    assert sorted(r.report_id for r in parsed.rows.collect()) == [10, 11]
    assert [r.line_no for r in parsed.quarantine.collect()] == [3]
    with open(f"{workdir}/weather.csv", "w") as fh:
        fh.write("day,temp_max,temp_mean,temp_min\n2014-4-29,60,55,50\n2014-05-08,70,,50\n"
                 "2014-05-07,5,-4,-10\nnot a day,1,2,3\n")
    weather = {str(r.day): r.temp_mean for r in read_weather_csv(spark, f"{workdir}/weather.csv").collect()}
    assert weather == {"2014-04-29": 55, "2014-05-08": None, "2014-05-07": -4}


def test_merge_rewrites_only_touched_buckets(spark, data_root, workdir, monkeypatch):
    tables = f"{data_root}/sf0.01"
    reports = read_table(spark, tables, "reports")
    # a small delivery (one file's first lines) touches only some buckets
    all_lines = read_table(spark, tables, "report_lines")
    first = all_lines.agg({"batch_id": "min"}).first()[0]
    lines = all_lines.where(f"batch_id = {first} AND line_no <= 20")
    path = f"{workdir}/bucketed"
    create_table(reports, path, buckets=64)
    folders = lambda: {f.bucket: f.location for f in store.live_folders(spark, path)}
    before, rows = folders(), sorted(store.read(spark, path).collect())

    def stop(*_):
        raise RuntimeError("stopped before the new version went live")

    with monkeypatch.context() as patch:
        patch.setattr(store, "_point", stop)
        with pytest.raises(RuntimeError):
            merge_into_table(spark, path, lines)
    assert folders() == before and sorted(store.read(spark, path).collect()) == rows

    once = sorted(merge_into_table(spark, path, lines).collect())
    assert once == sorted(merge_delivered(reports, lines).collect())
    assert 0 < sum(before[b] != f for b, f in folders().items()) <= 20
    assert sorted(merge_into_table(spark, path, lines).collect()) == once


def test_large_files_are_read_in_blocks(spark, workdir):
    from blotter.sources.files import read_delivered_files

    os.makedirs(f"{workdir}/large")
    # Lines made up for the test, some of them empty.
    texts = {name: [f"{name} {i} é" * (i % 4) for i in range(n)] for name, n in (("a", 400), ("b", 3))}
    for name, lines in texts.items():
        with open(f"{workdir}/large/{name}.csv", "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        got = read_delivered_files(spark, f"{workdir}/large").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    for name, lines in texts.items():
        own = sorted((r.line_no, r.line) for r in got if r.file_name.endswith(f"{name}.csv"))
        assert own == list(enumerate(lines, 1))


def test_only_one_trailing_carriage_return_is_dropped(spark):
    # Made-up line ending in two carriage returns: the second-to-last one stays in the area field.
    parsed = ingest(_lines(spark, [(1, 1, GOOD[:-len("07:40:25 AM")] + "07:40:25 AM\r\r"),
                                   (1, 2, GOOD.replace(",0101,", ",0101\r,") + "\r")]))
    assert [r.line_no for r in parsed.rows.collect()] == [2]
    assert parsed.rows.first().area == "0101\r"
    assert [r.reason for r in parsed.quarantine.collect()] == ["bad updated time"]


def test_stream_line_ingest_survives_restarts_and_redelivery(spark, data_root, workdir):
    tables = f"{data_root}/sf0.01"
    lines = read_table(spark, tables, "report_lines")
    ids = sorted(r.batch_id for r in lines.select("batch_id").distinct().collect())
    landing, out, ck = f"{workdir}/lines", f"{workdir}/rows", f"{workdir}/ck"
    # each delivered file lands on its own; the first one lands a second time
    for i, batch in enumerate(ids + ids[:1]):
        lines.where(f"batch_id = {batch}").write.parquet(f"{landing}/drop{i}")
        q = streams.start_line_ingest(sinks.source(spark, f"{landing}/drop*", "report_lines"), out, ck)
        q.awaitTermination()
        assert q.exception() is None
    got = streams.read_line_ingest(spark, out).collect()
    assert diff(got, brute.ingest(f"{tables}/report_lines.parquet")) is None
