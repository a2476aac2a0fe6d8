"""Plain-Python versions of the line ingest, used to check the Spark jobs."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pyarrow.parquet as pq

HEADER = "id,case_number,occurred,block,code,category,description,place,arrest,domestic,area,updated"
_STAMP = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2}) ([AaPp][Mm])$")


def parse_stamp(text: str):
    m = _STAMP.match(text)
    if not m:
        return None
    mo, d, y, h, mi, s, ap = m.groups()
    h, mi, s = int(h), int(mi), int(s)
    if not (1 <= h <= 12 and 0 <= mi <= 59 and 0 <= s <= 59):
        return None
    h = h % 12 + (12 if ap.upper() == "PM" else 0)
    try:
        return dt.datetime(int(y), int(mo), int(d), h, mi, s)
    except ValueError:
        return None


def _quotes_close(text: str) -> bool:
    """True when every field is either unquoted without quotes or fully quoted."""
    field = r'"(?:[^"]|"")*"|[^,"]*'
    return re.fullmatch(rf"(?:{field})(?:,(?:{field}))*", text) is not None


def classify_line(text: str):
    """('empty'|'header'|'data'|'invalid', fields or None)."""
    if text.endswith("\r"):
        text = text[:-1]
    if text == "":
        return "empty", None
    if text == HEADER:
        return "header", None
    if not _quotes_close(text):
        return "invalid", None
    fields = next(csv.reader([text]))
    if len(fields) < 12 or not re.fullmatch(r"[+-]?\d+", fields[0]):
        return "invalid", None
    if parse_stamp(fields[2]) is None or parse_stamp(fields[11]) is None:
        return "invalid", None
    return "data", fields


def ingest(path: str) -> list[tuple]:
    """Typed rows of the valid lines of a report_lines Parquet file."""
    table = pq.read_table(path).to_pylist()
    seen = {}
    for r in table:
        seen[(r["batch_id"], r["line_no"])] = r
    out = []
    for (batch, line_no), r in seen.items():
        kind, f = classify_line(r["line"])
        if kind != "data":
            continue

        def text(i):
            return f[i] if f[i] != "" else None

        def flag(i):
            return {"true": True, "false": False}.get(f[i])

        out.append((int(f[0]), text(1), parse_stamp(f[2]), text(3), text(4), text(5), text(6), text(7),
                    flag(8), flag(9), text(10), parse_stamp(f[11]), batch, line_no))
    return out


def ledger(path: str) -> list[tuple]:
    table = pq.read_table(path).to_pylist()
    seen = {}
    for r in table:
        seen[(r["batch_id"], r["line_no"])] = r
    per = {}
    for (batch, _), r in seen.items():
        kind, _f = classify_line(r["line"])
        e = per.setdefault(batch, [r["file_name"], r["arrived_at"], 0, 0, 0])
        e[1] = min(e[1], r["arrived_at"])
        e[2] += 1
        e[3] += kind == "data"
        e[4] += kind == "invalid"
    return [(b, *v) for b, v in per.items()]
