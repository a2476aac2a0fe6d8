"""Revised monthly counts against a plain replay of the delivered files."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter.plans.count_revisions import CountRevisions
from blotter.sources import tables


def replay(reports, delivered, arrivals):
    """Apply the files one by one and compare all counts before and after each."""
    def cell(r):
        counts = r["area"] and re.fullmatch("[0-9]{4}", r["area"]) and r["occurred_at"]
        return (r["area"], r["occurred_at"].date().replace(day=1)) if counts else None

    in_force, out = {}, set()
    for r in reports:
        rank = (r["received_at"], -1, -1)
        if r["report_id"] not in in_force or rank > in_force[r["report_id"]][0]:
            in_force[r["report_id"]] = (rank, cell(r))
    for _, batch in sorted((at, b) for b, at in arrivals.items()):
        before = Counter(c for _, c in in_force.values() if c)
        for r in delivered.get(batch, []):
            rank = (r["received_at"], batch, r["line_no"])
            if r["report_id"] not in in_force or rank > in_force[r["report_id"]][0]:
                in_force[r["report_id"]] = (rank, cell(r))
        after = Counter(c for _, c in in_force.values() if c)
        out |= {(batch, *c, before[c], after[c]) for c in before.keys() | after.keys() if before[c] != after[c]}
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_revisions_match_a_replay_in_one_run_and_in_several(spark, data_root, workdir, scale):
    folder = f"{data_root}/{scale}"
    reports, lines = tables.reports(spark, folder), tables.report_lines(spark, folder)
    arrivals = {r[0]: r[1] for r in lines.groupBy("batch_id").agg(F.min("arrived_at")).collect()}
    delivered = {}
    for r in jobs.ingest_report_lines(spark, folder).collect():
        delivered.setdefault(r.batch_id, []).append(r.asDict())
    expected = replay([r.asDict() for r in reports.collect()], delivered, arrivals)
    assert {tuple(r) for r in jobs.monthly_count_revisions(spark, folder).collect()} == expected and len(expected) > 20

    in_order = [b for _, b in sorted((at, b) for b, at in arrivals.items())]
    counts = CountRevisions(spark, workdir)
    counts.start(reports)
    # A run that stopped before it was finished left an epoch behind.
    spark.createDataFrame([(1, "0101", None, 5, 6)], "batch_id long, area string, month date, n_before long, n_after long").write.parquet(f"{workdir}/revisions/epoch=1")
    counts.apply(lines.where(F.col("batch_id").isin(in_order[:len(in_order) // 2])))
    counts.apply(lines)
    counts.apply(lines)  # applied already
    assert {tuple(r) for r in counts.revisions().collect()} == expected
    assert counts.last_epoch() == 2
