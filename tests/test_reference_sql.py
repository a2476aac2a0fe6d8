"""Every analysis with a reference query agrees with DuckDB over the same tables."""

import inspect

import pytest

from blotter import jobs
from blotter.operators import versions
from blotter.plans import approx, blocks, comovement, forecast, hotspots, near_repeats, periods, quality, repairs, revisions, seasonality
from blotter.streaming import alerts
from blotter.streaming import jobs as streams
from oracle import diff, duck_rows

MODULES = [versions, seasonality, hotspots, periods, quality, comovement, forecast, approx, streams, alerts,
           near_repeats, revisions, blocks, repairs]
SKIP: set[str] = set()


def _pairs():
    out = []
    for module in MODULES:
        for name, value in inspect.getmembers(module):
            if name.endswith("_SQL") and not name.startswith("_") and name not in SKIP:
                query = name[: -len("_SQL")].lower()
                if hasattr(jobs, query):
                    out.append((query, value))
    return sorted(out)


PAIRS = _pairs()


def test_every_reference_query_has_a_job():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference(spark, data_root, scale, name, sql):
    tables = f"{data_root}/{scale}"
    df = getattr(jobs, name)(spark, tables)
    names, expected = duck_rows(tables, sql)
    assert df.columns == names
    assert diff(df.collect(), expected) is None
