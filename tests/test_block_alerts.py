"""Block alerts against a count at every instant, for any landing order and across restarts."""

import datetime as dt
import random

import pytest

from blotter.sources.tables import REPORT_SCHEMA
from blotter.streaming import alerts
from helpers import report, reports_df, t

UNTIL = t(alerts.UNTIL)
WEEK = dt.timedelta(days=7)


def counted_by_instant(rows):
    """Alerts from a plain count of the reports known and recent at each instant at which anything changes."""
    at_place = REPORT_SCHEMA.fieldNames().index("location")
    versions = {(r[0], r[-1]): (r[2], r[at_place]) for r in rows}
    changes = {received for _, received in versions} | {o + past for o, _ in versions.values() if o for past in (WEEK * 0, WEEK)}
    instants = sorted({i for i in changes if i < UNTIL} | {UNTIL})
    open_alerts, closed = {}, set()
    for now in instants:
        counts = {}
        for report_id in {r for r, _ in versions} if now < UNTIL else ():
            known = [received for r, received in versions if r == report_id and received <= now]
            occurred, place = versions[report_id, max(known)] if known else (None, None)
            if place and occurred and now - WEEK < occurred <= now:
                counts[place] = counts.get(place, 0) + 1
        for place in [p for p in open_alerts if counts.get(p, 0) < 3]:
            opened, peak = open_alerts.pop(place)
            closed.add((place, opened, None if now == UNTIL else now, peak))
        for place, n in counts.items():
            if n >= 3:
                opened, peak = open_alerts.get(place, (now, 0))
                open_alerts[place] = (opened, max(peak, n))
    return closed


def land(spark, folder, rows):
    """Let ``rows`` arrive, then run the stream until it has read them."""
    reports_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    source = spark.readStream.schema(REPORT_SCHEMA).parquet(f"{folder}/in")
    alerts.start_block_alerts(source, f"{folder}/out", f"{folder}/state").awaitTermination()


def results(spark, folder):
    return {tuple(r) for r in alerts.read_block_alerts(spark, f"{folder}/out").collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_landing_order_gives_the_alerts_of_a_plain_count(spark, workdir, seed):
    draw = random.Random(seed)
    start = dt.datetime(2015, 4, 28)
    rows = []
    for i in range(90):
        received = occurred = start + dt.timedelta(hours=draw.randint(0, 34 * 24))
        for _ in range(draw.choice([1, 1, 2, 3])):
            received += dt.timedelta(hours=draw.randint(-5, 60))
            rows.append(report(i, draw.choice([occurred, occurred + dt.timedelta(days=1), None] if draw.random() < 0.2 else [occurred]),
                               location=draw.choice(["ELM ST", "ELM ST", "OAK ST", "", None]), received=received))
    rows = list({(r[0], r[-1]): r for r in rows}.values())
    expected = counted_by_instant(rows)
    assert len(expected) > 3 and any(closed is None for _, _, closed, _ in expected)
    delivered = rows + draw.sample(rows, 20)  # some versions arrive twice
    draw.shuffle(delivered)
    for part in range(3):
        land(spark, workdir, delivered[part::3])
    assert results(spark, workdir) == expected


def test_announced_alerts_are_corrected_and_withdrawn(spark, workdir):
    first = [report(i, f"2015-03-0{i} 10:00:00", received=f"2015-03-0{i} 12:00:00") for i in (1, 2, 3)]
    land(spark, workdir, first)
    assert results(spark, workdir) == {("ELM ST", t("2015-03-03 12:00:00"), t("2015-03-08 10:00:00"), 3)}
    # The second report turns out to belong elsewhere, known from the 5th on; then from before the alert on.
    land(spark, workdir, [report(2, "2015-03-02 10:00:00", location="OAK ST", received="2015-03-05 00:00:00")])
    land(spark, workdir, [report(2, "2015-03-02 10:00:00", location="OAK ST", received="2015-03-03 00:00:00")])
    assert results(spark, workdir) == set()
    told = [tuple(r) for r in alerts.read_announcements(spark, f"{workdir}/out").orderBy("epoch").select("change", "closed_at").collect()]
    assert told == [("raised", t("2015-03-08 10:00:00")), ("corrected", t("2015-03-05 00:00:00")), ("withdrawn", t("2015-03-05 00:00:00"))]
