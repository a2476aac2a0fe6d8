"""Small hand-built tables for the tests."""

from __future__ import annotations

import datetime as dt

from blotter.sources.tables import REPORT_COLUMNS, REPORT_SCHEMA, WEATHER_SCHEMA


def t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def report(report_id, occurred, area="0101", location="ELM ST", code="0820", received=None, **kw):
    """One report row; ``received`` defaults to the occurrence time plus an hour."""
    occ = t(occurred) if isinstance(occurred, str) else occurred
    rec = t(received) if isinstance(received, str) else received
    if rec is None:
        rec = (occ or dt.datetime(2015, 6, 1)) + dt.timedelta(hours=1)
    row = dict(report_id=report_id, case_number=kw.get("case_number", f"C{report_id}"), occurred_at=occ,
               location=location, code=code, category=kw.get("category", "THEFT"),
               description=kw.get("description", "SIMPLE"), place_kind=kw.get("place_kind", "STREET"),
               arrested=kw.get("arrested", False), domestic=kw.get("domestic", False), area=area,
               received_at=rec)
    return tuple(row[c] for c in REPORT_COLUMNS)


def reports_df(spark, rows):
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def weather_df(spark, rows):
    """Rows of (day 'YYYY-MM-DD', temp_mean) with max/min around the mean."""
    out = []
    for d, mean in rows:
        out.append((dt.date.fromisoformat(d), (mean or 0) + 5, mean, (mean or 0) - 5, 0.0))
    return spark.createDataFrame(out, WEATHER_SCHEMA)
