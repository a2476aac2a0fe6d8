"""Correlation, graph and model operators against hand-computed and brute-force results."""

import math

import numpy as np
import pytest

from blotter.operators import correlation, graph, models
from blotter.plans import comovement, forecast
from helpers import report, reports_df, weather_df


def _vectors(spark, series):
    rows = []
    for slot, (area, counts) in enumerate(sorted(series.items())):
        rows.append((area, slot, counts, sum(counts), sum(c * c for c in counts)))
    return spark.createDataFrame(rows, "area string, slot int, counts array<bigint>, sx bigint, sxx bigint")


SERIES = {"0101": [1, 2, 3, 4], "0102": [2, 4, 6, 8], "0103": [1, 3, 2, 5], "0104": [4, 3, 2, 1],
          "0105": [2, 2, 2, 2]}


@pytest.mark.parametrize("block", [1, 2, 64])
def test_all_pairs_matches_numpy_for_any_tiling(spark, block):
    got = {(r.area_a, r.area_b): r.r for r in correlation.all_pairs(_vectors(spark, SERIES), block).collect()}
    areas = sorted(SERIES)
    assert len(got) == len(areas) * (len(areas) - 1) // 2
    for i, a in enumerate(areas):
        for b in areas[i + 1:]:
            x, y = np.array(SERIES[a], float), np.array(SERIES[b], float)
            if x.std() == 0 or y.std() == 0:
                assert got[(a, b)] is None
            else:
                assert got[(a, b)] == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-12)
    assert got[("0101", "0103")] == pytest.approx(0.831522, abs=1e-6)


def test_top_pair_allows_r_of_one_and_edges_filter(spark):
    vec = _vectors(spark, SERIES)
    top = correlation.top_pairs(correlation.all_pairs(vec)).collect()
    assert [(r.area_a, r.area_b, round(r.r, 6)) for r in top] == [("0101", "0102", 1.0)]
    edges = spark.createDataFrame([("0103", "0102"), ("0101", "0104"), ("0102", "0103"), ("0105", "0105"),
                                   ("0101", "9999")], "area_a string, area_b string")
    best = correlation.top_pairs(correlation.edge_pairs(vec, edges)).collect()
    assert [(r.area_a, r.area_b, round(r.r, 6)) for r in best] == [("0102", "0103", 0.831522)]


def test_neighbors_are_symmetric_and_ranked(spark):
    got = correlation.neighbors(correlation.all_pairs(_vectors(spark, SERIES)), 2).collect()
    first = {(r.area, r.rank): r.partner for r in got}
    assert first[("0101", 1)] == "0102" and first[("0103", 1)] == "0101"
    assert all(r.partner != "0105" for r in got)


def _components_brute(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a in parent and b in parent and a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_connected_components_match_union_find(spark):
    rng = np.random.default_rng(7)
    nodes = [f"{i:04d}" for i in range(60)]
    edges = [(f"{a:04d}", f"{b:04d}") for a, b in rng.integers(0, 70, size=(45, 2))]
    # a long path, which needs many propagation rounds without pointer jumping
    edges += [(f"{i:04d}", f"{i + 1:04d}") for i in range(30, 59)]
    v = spark.createDataFrame([(n,) for n in nodes], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.component for r in graph.connected_components(v, e).collect()}
    assert got == _components_brute(nodes, edges)


def test_co_moving_groups_link_pairs_above_threshold(spark):
    rows = []
    rid = 0
    months = [f"{2011 + (m // 12)}-{m % 12 + 1:02d}-15 12:00:00" for m in range(53)]
    shapes = {"0101": lambda m: 1 + m % 5, "0102": lambda m: 2 + 2 * (m % 5), "0103": lambda m: 1 + (m % 5) * 3,
              "0201": lambda m: 1 + (m * 7) % 3, "0301": lambda m: 5 - m % 2}
    for area, f in shapes.items():
        for m, when in enumerate(months):
            for _ in range(f(m)):
                rid += 1
                rows.append(report(rid, when, area=area))
    got = {r.area: (r.grp, r.size) for r in comovement.co_moving_area_groups(reports_df(spark, rows)).collect()}
    assert got == {"0101": ("0101", 3), "0102": ("0101", 3), "0103": ("0101", 3)}


def _weekly(spark):
    return spark.createDataFrame([("0001", 0, 10.0, 3), ("0001", 1, 20.0, 5), ("0001", 2, 30.0, 6),
                                  ("0001", 3, 40.0, 10), ("0002", 0, 15.0, 4)],
                                 "area string, week int, temp_mean double, n bigint")


def test_through_origin_and_intercept_fits(spark):
    got = {r.area: r for r in models.fit_linear(_weekly(spark)).collect()}
    a = got["0001"]
    assert a.slope == pytest.approx(0.236667, abs=1e-6) and a.intercept == 0.0
    assert a.train_mse == pytest.approx(0.491667, abs=1e-6)
    assert a.next_week == 4 and a.forecast == pytest.approx(710 / 3000 * 40, rel=1e-12)
    assert got["0002"].weeks == 1
    b = {r.area: r for r in models.fit_linear(_weekly(spark), intercept=True).collect()}
    assert b["0001"].slope == pytest.approx(0.22) and b["0001"].intercept == pytest.approx(0.5)
    assert b["0001"].train_mse == pytest.approx(0.45)
    assert b["0002"].slope is None and b["0002"].train_mse is None


def test_scaling_and_standardizing(spark):
    scaled = {(r.area, r.week): r.x_scaled for r in models.scale_unit(_weekly(spark)).collect()}
    assert scaled[("0001", 0)] == pytest.approx(0.774597, abs=1e-6) and scaled[("0002", 0)] is None
    std = {(r.area, r.week): r.x_std for r in models.standardize(_weekly(spark)).collect()}
    assert std[("0001", 0)] == pytest.approx(-1.161895, abs=1e-6)
    assert sum(v for (a, _), v in std.items() if a == "0001") == pytest.approx(0.0, abs=1e-9)


def _sgd_brute(x, y, steps=100, tol=0.001):
    m = len(x)
    s = np.std(x, ddof=1) if m > 1 else 0.0
    z = x / s if m > 1 and s > 0 else np.zeros(m)
    w, t_last = 0.0, 0
    for t in range(1, steps + 1):
        w_new = w - np.sum((w * z - y) * z) / (m * math.sqrt(t))
        t_last = t
        done = t >= 2 and abs(w_new - w) < tol * max(abs(w_new), 1.0)
        w = w_new
        if done:
            break
    return w, t_last, float(np.mean((y - w * z) ** 2)), w * z[-1]


def test_gradient_descent_matches_loop(spark):
    got = {r.area: r for r in models.fit_gradient_descent(_weekly(spark)).collect()}
    w, t, mse, fc = _sgd_brute(np.array([10.0, 20, 30, 40]), np.array([3.0, 5, 6, 10]))
    a = got["0001"]
    assert (a.weight, a.iterations, a.train_mse, a.forecast) == pytest.approx((w, t, mse, fc), rel=1e-9)
    assert got["0002"].weight == 0.0 and got["0002"].iterations == 2


def test_weekly_panel_averages_days_not_incidents(spark):
    rows = [report(1, "2014-04-29 23:00:00", code="2025"), report(2, "2014-04-30 01:00:00", code="0486"),
            report(3, "2014-04-30 13:00:00", code="2025"), report(4, "2014-05-06 09:00:00", code="0141"),
            report(5, "2014-05-07 09:00:00"), report(6, "2014-05-08 09:00:00"),
            report(7, "2014-05-09 09:00:00"), report(8, "2014-05-06 10:00:00", area="true")]
    weather = weather_df(spark, [("2014-04-29", 55), ("2014-04-30", 48), ("2014-05-06", 60),
                                 ("2014-05-07", -4), ("2014-05-08", None)])
    inc = reports_df(spark, rows)
    got = sorted(tuple(r) for r in forecast.weekly_area_panel(inc, weather).collect())
    assert got == [("0101", 0, 54.0, 3), ("0101", 1, -4.0, 1)]
    violent = sorted(tuple(r) for r in forecast.weekly_area_panel(forecast.violent_only(inc), weather).collect())
    assert violent == [("0101", 0, 54.0, 2)]


def test_forecast_for_a_supplied_temperature(spark):
    fitted = models.fit_linear(_weekly(spark))
    city = {r.area: r.forecast for r in models.forecast_next(fitted, 50.0).collect()}
    assert city["0001"] == pytest.approx(710 / 3000 * 50)
    per_beat = spark.createDataFrame([("0001", 20.0)], "area string, temp_mean double")
    got = models.forecast_next(fitted, per_beat).collect()
    assert [(r.area, r.next_week) for r in got] == [("0001", 4)]
    assert got[0].forecast == pytest.approx(710 / 3000 * 20)
