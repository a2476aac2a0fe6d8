"""Block names, waiting times, level shifts and delivered versions on small made-up reports."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from blotter import jobs
from blotter.plans import blocks, levels, revisions
from blotter.sources.tables import REPORT_SCHEMA
from helpers import report, reports_df, t


def slips(word):
    """All words that one slip makes of ``word``."""
    letters = "abcde"
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}) - {word}


def test_misspelt_pairs_match_all_pairs(spark):
    draw = random.Random(2)
    words = {"".join(draw.choice("abcd") for _ in range(draw.randint(4, 6))) for _ in range(400)}
    forms = [f"0{i % 2} W {w}" for i, w in enumerate(sorted(words))] + ["0 W abcde1", "0 W abcde2", "abcde abcde", "abcdd abcde", "abcdd abcdd"]
    got = {tuple(r) for r in blocks.misspelt_pairs(spark.createDataFrame([(f,) for f in forms], "form string")).collect()}

    def linked(a, b):
        differing = [(x, y) for x, y in zip(a.split(), b.split()) if x != y]
        (x, y), = differing if len(differing) == 1 and len(a.split()) == len(b.split()) else [("", "")]
        return min(len(x), len(y)) >= 5 and not any(c.isdigit() for c in x + y) and y in slips(x)

    expected = {(a, b) for a, b in itertools.combinations(sorted(forms), 2) if linked(a, b)}
    assert got == expected and len(expected) > 30


def test_blocks_are_named_by_their_most_frequent_spelling(spark):
    places = ["12 W Elmwood  AVE"] * 2 + ["12 W ELMWOOD AVE "] * 2 + ["12 W ELMWOD AVE"] * 3 + ["12 W ELWMOD AVE", "13 W ELMWOOD AVE", "12 E ELMWOOD AVE", " ", "", None]
    rows = [report(i, "2010-01-01 00:00:00", location=p) for i, p in enumerate(places)]
    got = {tuple(r) for r in blocks.block_spellings(reports_df(spark, rows)).collect()}
    name = "12 W ELMWOOD AVE"  # four reports in two ways of typing
    assert got == {("12 W Elmwood  AVE", name, 2, 8), ("12 W ELMWOOD AVE ", name, 2, 8), ("12 W ELMWOD AVE", name, 3, 8), ("12 W ELWMOD AVE", name, 1, 8),
                   ("13 W ELMWOOD AVE", "13 W ELMWOOD AVE", 1, 1), ("12 E ELMWOOD AVE", "12 E ELMWOOD AVE", 1, 1)}


def test_waiting_times_count_blocks_that_were_not_hit_again(spark):
    # On one block days 1, 1 and 4, then never again; another block's only incident is 2 days before the end.
    rows = [report(1, "2010-01-01 08:00:00"), report(2, "2010-01-01 23:00:00", category=" theft "), report(3, "2010-01-04 01:00:00"),
            report(4, "2015-05-29 00:00:00", location="OAK ST"), report(5, "2015-06-01 00:00:00"), report(6, "2010-01-02 00:00:00", category=None)]
    got = [tuple(r) for r in blocks.time_to_next_incident(reports_df(spark, rows)).orderBy("days").collect()]
    assert got == [("THEFT", 0, 4, 1, pytest.approx(0.75)), ("THEFT", 3, 2, 1, pytest.approx(0.375))]


def exhaustive_shifts(x, penalty):
    """All sets of cuts, cheapest first; ties by number, then by the earliest cuts."""
    def cost(cuts):
        return sum(((part - part.mean()) ** 2).sum() for part in np.split(x, cuts)) + penalty * len(cuts)

    sets = [c for n in range(len(x)) for c in itertools.combinations(range(1, len(x)), n)]
    return list(min(sets, key=lambda c: (round(cost(list(c)), 6), len(c), c)))


def test_shifts_match_all_sets_of_cuts():
    draw = random.Random(5)
    for _ in range(60):
        x = np.array([draw.randint(0, 3) + 4 * (i > 5) for i in range(draw.randint(1, 10))], float)
        penalty = draw.choice([0.0, 0.5, 3.0, 8.0])
        assert levels.least_cost_shifts(x, penalty) == exhaustive_shifts(x, penalty)


def test_a_beat_that_doubles_has_one_change_point(spark):
    rows, month = [], dt.datetime(2001, 1, 1)
    for i in range(173):
        n = (3 if i < 100 else 9) + i % 2 + 2 * (month.month == 7)  # busier in July, which is no shift
        rows += [report(1000 * i + k, month + dt.timedelta(days=k)) for k in range(n)]
        month = (month + dt.timedelta(days=32)).replace(day=1)
    rows += [report(10**6, "2005-01-01 00:00:00", area="0202"), report(10**6 + 1, "2005-01-01 00:00:00", area="202")]
    got = [tuple(r) for r in levels.beat_change_points(reports_df(spark, rows)).where("area = '0101'").collect()]
    assert [(r[0], r[1]) for r in got] == [("0101", dt.date(2009, 5, 1))]
    counts = np.array([(3 if i < 100 else 9) + i % 2 + 2 * (i % 12 == 6) for i in range(173)])
    assert got[0][2:] == (pytest.approx(counts[:100].mean()), pytest.approx(counts[100:].mean()))


def test_delivered_versions_beside_the_ones_before(spark):
    first, second, third = "2015-06-01 10:00:00", "2015-06-02 10:00:00", "2015-06-03 10:00:00"
    old = [report(1, "2015-01-01 00:00:00", received=first, description=""), report(1, "2015-01-01 00:00:00", received=first, description=""),
           report(1, "2015-01-01 00:00:00", received=third, code="0999"), report(2, "2015-01-01 00:00:00", received=second, area="0999"),
           report(3, "2015-01-01 00:00:00", received=first)]
    lines = [(*report(1, "2015-01-01 00:00:00", received=second, code="0810", area=None, description=None), 7, 3),
             (*report(2, "2015-01-01 00:00:00", received=second, area="0102"), 8, 1),  # the last line of those with one time
             (*report(2, "2015-01-01 00:00:00", received=second, area="0103"), 7, 9),
             (*report(2, "2015-01-02 00:00:00", received=third, area="0102"), 7, 8)]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REPORT_SCHEMA) + ", batch_id long, line_no int"
    effects = revisions.delivered_version_effects(reports_df(spark, old), spark.createDataFrame(lines, schema))
    got = {(r.report_id, r.received_at): (r.batch_id, r.line_no, r.previous_received_at, r.changed, r.newest, r.previous_area, r.area) for r in effects.collect()}
    assert got == {(1, t(second)): (7, 3, t(first), ["code", "area"], False, "0101", None),
                   (2, t(second)): (8, 1, None, None, False, None, "0102"),
                   (2, t(third)): (7, 8, t(second), ["occurred_at"], True, "0102", "0102")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_delivered_effects_match_a_walk_over_all_versions(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    delivered = [r.asDict() for r in jobs.ingest_report_lines(spark, tables).collect()]
    versions = {}
    for r in [r.asDict() for r in spark.read.parquet(f"{tables}/reports.parquet").collect()] + sorted(delivered, key=lambda r: (r["batch_id"], r["line_no"])):
        versions.setdefault(r["report_id"], {})[r["received_at"]] = r
    expected = {}
    for report_id, known in versions.items():
        times = sorted(known)
        for before, at, after in zip([None, *times], times, [*times[1:], None]):
            new, old = known[at], known.get(before)
            if "batch_id" in new:
                changed = old and [c for c in revisions.COMPARED if (None if new[c] == "" else new[c]) != (None if old[c] == "" else old[c])]
                expected[report_id, at] = (new["batch_id"], new["line_no"], before, changed, after is None, new["code"], old and old["code"])
    got = {(r.report_id, r.received_at): (r.batch_id, r.line_no, r.previous_received_at, r.changed, r.newest, r.code, r.previous_code)
           for r in jobs.delivered_version_effects(spark, tables).collect()}
    assert got == expected and len(got) > 50
