"""Near pairs of offences on small made-up reports, against a list of all pairs."""

import datetime as dt
import itertools
from collections import Counter

import pytest

from blotter.plans.near_repeats import near_repeat_offences
from helpers import report, reports_df

# both directions, a repeated border, a beat beside itself and a beat without reports
EDGES = [("0101", "0102"), ("0102", "0101"), ("0102", "0101"), ("0103", "0102"), ("0101", "0103"), ("0102", "0102"), ("0104", "0101"), ("0999", "0101")]


def _rows():
    start = dt.datetime(2010, 1, 1, 23)
    rows = [report(i, start + dt.timedelta(days=i * i % 37, hours=i % 3), area=f"010{1 + i % 5}", location=f"{i % 2} ELM ST",
                   category=[" theft", "THEFT ", "ARSON"][i % 3]) for i in range(60)]
    return rows + [report(100, start, category=None), report(101, start, location=None), report(102, start, location=""),
                   report(103, start, area=None), report(104, start, area="101"), report(105, None), report(106, "2015-06-01"),
                   report(107, start, category=""), report(108, start, category=" ")]


def _listed(rows):
    """``{(category, near, weeks apart): (pairs, expected)}`` from every pair."""
    used = [(r[5].strip(" ").upper(), r[10], r[3], r[2].date()) for r in rows
            if r[5] is not None and r[3] and r[10] and len(r[10]) == 4 and r[2] and r[2] < dt.datetime(2015, 6, 1)]
    borders = {frozenset(e) for e in EDGES}
    pairs = Counter()
    for (kind, area, block, day), (kind_b, area_b, block_b, day_b) in itertools.combinations(used, 2):
        if kind == kind_b:
            near = (("block" if block == block_b else "beat") if area == area_b
                    else "border" if frozenset((area, area_b)) in borders else None)
            pairs[kind, near, abs((day - day_b).days) // 7] += 1

    def total(kind, near=..., weeks=...):
        return sum(n for (k, p, w), n in pairs.items() if k == kind and near in (..., p) and weeks in (..., w))

    return {(k, p, w): (n, total(k, near=p) * total(k, weeks=w) / total(k)) for (k, p, w), n in pairs.items() if p and w < 4}


def test_pairs_equal_a_list_of_all_pairs(spark):
    edges = spark.createDataFrame(EDGES, "area_a string, area_b string")
    got = near_repeat_offences(reports_df(spark, _rows()), edges).collect()
    expected = _listed(_rows())
    assert {near for _, near, _ in expected} == {"block", "beat", "border"} and ("", "block", 0) in expected
    assert {(r.category, r.near, r.weeks_apart): (r.pairs, r.expected) for r in got} == {
        k: (n, pytest.approx(e)) for k, (n, e) in expected.items()}
    assert all(r.ratio == pytest.approx(r.pairs / r.expected) for r in got) and len(got) == len(expected)


def test_no_reports_or_no_borders(spark):
    none = spark.createDataFrame([], "area_a string, area_b string")
    assert near_repeat_offences(reports_df(spark, []), none).collect() == []
    alone = near_repeat_offences(reports_df(spark, [report(1, "2010-01-01")]), none)
    assert alone.collect() == []
    assert {r.near for r in near_repeat_offences(reports_df(spark, _rows()), none).collect()} == {"block", "beat"}


def test_each_places_days_are_dealt_out_once(spark):
    """One window each for blocks, for beats with their neighbours, and for the city."""
    edges = spark.createDataFrame(EDGES, "area_a string, area_b string")
    plan = near_repeat_offences(reports_df(spark, _rows()), edges)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [") == 3
