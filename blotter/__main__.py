"""Command line: list the analyses, run one, snapshot current reports, or run a stream.

    python -m blotter list
    python -m blotter run monthly_seasonality --tables /data/tables --out /data/out/seasonality
    python -m blotter run monthly_area_panel --tables /data/tables --out /data/panel
    python -m blotter snapshot --tables /data/tables --out /data/current_reports
    python -m blotter run top_locations --tables /data/tables --snapshot /data/current_reports
    python -m blotter stream hourly_counts --source /data/landing/reports --out /data/hourly \
        --checkpoint /shared/checkpoints/hourly [--once]
    python -m blotter fold --out /data/hourly        # keep reads of hourly_counts cheap
"""

from __future__ import annotations

import argparse
import inspect

from blotter import jobs
from blotter.operators.versions import write_current_snapshot
from blotter.plans.study import RESULT_KEYS
from blotter.session import build_session
from blotter.sources import tables
from blotter.sources.sinks import write_result, write_table
from blotter.streaming import alerts, sinks
from blotter.streaming import jobs as streams

# Streams by name: (source table, start function).
STREAMS = {
    "line_ingest": ("report_lines", streams.start_line_ingest),
    "hourly_counts": ("reports", streams.start_current_cells),
    "expiring_cells": ("reports", streams.start_expiring_cells),
    "late_arrivals": ("reports", streams.start_late_arrivals),
    "new_locations": ("reports", streams.start_new_locations),
    "closing_counts": ("reports", streams.start_closing_counts),
    "block_alerts": ("reports", alerts.start_block_alerts),
}


def _analyses() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="blotter")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding reports.parquet and friends")
    run.add_argument("--out", help="where to write the result (one CSV file for the study's "
                                   "small results, else Parquet); printed when omitted")
    run.add_argument("--snapshot", help="current reports as written by the snapshot command")
    run.add_argument("--master", default=None)
    snap = sub.add_parser("snapshot")
    snap.add_argument("--tables", required=True)
    snap.add_argument("--out", required=True)
    snap.add_argument("--master", default=None)
    stream = sub.add_parser("stream")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("--source", required=True, help="folder the Parquet files arrive in")
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True, help="shared folder for the stream's progress and state")
    stream.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    stream.add_argument("--master", default=None)
    fold = sub.add_parser("fold")
    fold.add_argument("--out", required=True, help="output folder of the hourly_counts stream")
    fold.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    analyses = _analyses()
    if args.command == "run" and args.snapshot and "snapshot" not in inspect.signature(analyses[args.name]).parameters:
        parser.error(f"{args.name} does not read current reports, so it takes no snapshot")
    if args.command == "list":
        for name, fn in sorted(analyses.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    spark = build_session(args.master)
    if args.command == "snapshot":
        write_current_snapshot(tables.reports(spark, args.tables), args.out)
        return
    if args.command == "stream":
        table, start = STREAMS[args.name]
        source = sinks.source(spark, args.source, table)
        start(source, args.out, args.checkpoint, available_now=args.once).awaitTermination()
        return
    if args.command == "fold":
        streams.fold_current_cells(spark, args.out)
        return
    df = analyses[args.name](spark, args.tables, **({"snapshot": args.snapshot} if args.snapshot else {}))
    if args.out is None:
        df.show(50, truncate=False)
    elif args.name in RESULT_KEYS:
        write_result(df, args.out, RESULT_KEYS[args.name])
    else:
        write_table(df, args.out)


if __name__ == "__main__":
    main()
