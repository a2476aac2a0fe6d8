"""Structured Streaming jobs over arriving report versions and delivered files.

Each job has a ``start_*`` function that builds and starts the streaming
query (state and progress live in its checkpoint folder) and a ``read_*``
function that returns the current result from its output folder. Restarting
with the same folders continues where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.columns import has_location, hour_start, is_beat, micros_between
from blotter.sources.report_lines import PARSED_SCHEMA, QUARANTINE_COLUMNS, ROW_COLUMNS, write_parsed
from blotter.streaming import sinks

DAY_MICROS = 86_400_000_000


# --- delivered files ------------------------------------------------------------------

def start_line_ingest(lines: DataFrame, out: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Parse arriving delivered lines into typed rows and a quarantine, exactly once.

    Copies of a line (same ``batch_id, line_no``) are dropped by streaming
    de-duplication. Its state never expires, because files may land in any
    order: it holds one key for each line. Each micro-batch is parsed once with
    the batch parser and written to its own epoch folder.
    """
    deduped = lines.dropDuplicates(["batch_id", "line_no"])

    def write(batch: DataFrame, epoch: int) -> None:
        write_parsed(batch, f"{out}/epoch={epoch}")

    writer = (deduped.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_line_ingest(spark, out: str) -> DataFrame:
    return sinks.read_epochs(spark, out, PARSED_SCHEMA).where("kind = 'data'").select(*ROW_COLUMNS)


def read_line_quarantine(spark, out: str) -> DataFrame:
    return sinks.read_epochs(spark, out, PARSED_SCHEMA).where("kind = 'invalid'").select(*QUARANTINE_COLUMNS)


# --- hourly counts with retraction ---------------------------------------------------

def _cell() -> list[Column]:
    """The beat and hour a version counts in; no beat when it doesn't count."""
    counts = is_beat("area") & F.col("occurred_at").isNotNull()
    return [F.when(counts, F.col("area")).alias("area"), hour_start(F.col("occurred_at")).alias("window_start")]


def start_current_cells(reports: DataFrame, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Per-(beat, hour) counts of current reports, kept as versions stream in (JVM only).

    A streaming aggregate keeps, per ``report_id``, the (beat, hour) cell of
    its newest version in Spark's state store (checkpointed) and emits the
    reports it changed in update mode. In ``read_current_cell_counts`` a report's
    latest emitted cell retracts its earlier ones, so a newer version moves the
    report to its new hour or drops it.
    """
    cell = F.struct(*_cell())
    newest = (reports.groupBy("report_id")
              .agg(F.max("received_at").alias("received_at"), F.max_by(cell, "received_at").alias("cell"))
              .select("report_id", "received_at", "cell.area", "cell.window_start"))
    return sinks.start(newest, out, checkpoint, "update", available_now=available_now)


CELLS = "report_id bigint, area string, window_start timestamp_ntz"
CELL_COUNTS = "area string, window_start timestamp_ntz, n bigint"


def _folded(spark, out: str) -> tuple[int, DataFrame, DataFrame]:
    """The last folded epoch (-1 if none), each report's cell after it, and the counts of the cells."""
    cells, counts = [sinks.read_epochs(spark, f"{out.rstrip('/')}-folded/{part}", schema)
                     for part, schema in (("cells", CELLS), ("counts", CELL_COUNTS))]
    last = counts.agg(F.max("epoch")).first()[0]
    last = -1 if last is None else last
    return last, cells.where(F.col("epoch") == last), counts.where(F.col("epoch") == last)


def fold_current_cells(spark, out: str) -> None:
    """Fold the epochs of ``start_current_cells`` into tables beside ``out``, so that reads stay cheap.

    The newest epoch is left out, as it may still be being written. The counts
    are written last: a fold that stops midway changes nothing for readers.
    """
    last, cells, _ = _folded(spark, out)
    epochs = sinks.read_epochs(spark, out, CELLS)
    newest = epochs.agg(F.max("epoch")).first()[0]
    if newest is None or newest - 1 <= last:
        return
    columns = ["report_id", "area", "window_start", "epoch"]
    newer = epochs.where((F.col("epoch") > last) & (F.col("epoch") < newest))
    current = sinks.latest_per_key(cells.select(*columns).unionByName(newer.select(*columns)), ["report_id"], ["area", "window_start"])
    folder = f"{out.rstrip('/')}-folded"
    current.write.mode("overwrite").parquet(f"{folder}/cells/epoch={newest - 1}")
    (spark.read.schema(CELLS).parquet(f"{folder}/cells/epoch={newest - 1}").where(F.col("area").isNotNull())
     .groupBy("area", "window_start").agg(F.count(F.lit(1)).alias("n"))
     .write.mode("overwrite").parquet(f"{folder}/counts/epoch={newest - 1}"))


def read_current_cell_counts(spark, out: str) -> DataFrame:
    """Reports per beat and hour: the folded counts, changed by the reports of newer epochs."""
    last, cells, counts = _folded(spark, out)
    epochs = sinks.read_epochs(spark, out, CELLS).where(F.col("epoch") > last)
    changed = sinks.latest_per_key(epochs, ["report_id"], ["area", "window_start"])
    left = cells.join(changed.select("report_id"), "report_id", "left_semi")
    one = F.lit(1).cast("bigint")
    return (counts.select("area", "window_start", "n")
            .unionByName(changed.select("area", "window_start", one.alias("n")))
            .unionByName(left.select("area", "window_start", (-one).alias("n")))
            .where(F.col("area").isNotNull())
            .groupBy("area", "window_start").agg(F.sum("n").alias("n")).where("n > 0"))


def start_expiring_cells(reports: DataFrame, out: str, checkpoint: str, time_to_live: str = "7 days",
                         available_now: bool = True) -> StreamingQuery:
    """Each arriving version's (beat, hour) cell, with state that a time-to-live bounds.

    The state only remembers which versions arrived within ``time_to_live`` of
    processing time, to write repeated deliveries once. A version that arrives
    after its report left the state is written like any other, and
    ``read_expiring_cell_counts`` lets each report's newest version decide,
    so nothing depends on the time-to-live or on the order of arrival.
    """
    versions = (reports.select("report_id", "received_at", *_cell())
                .withColumn("_seen", F.current_timestamp())
                .withWatermark("_seen", time_to_live)
                .dropDuplicatesWithinWatermark(["report_id", "received_at"]).drop("_seen"))
    return sinks.start(versions, out, checkpoint, "append", available_now=available_now)


def read_expiring_cell_counts(spark, out: str) -> DataFrame:
    versions = sinks.read_epochs(spark, out, "report_id bigint, received_at timestamp_ntz, area string, "
                                            "window_start timestamp_ntz")
    newest = F.max_by(F.struct("area", "window_start"), "received_at")
    return (versions.groupBy("report_id").agg(newest.alias("_cell")).select("_cell.*")
            .where(F.col("area").isNotNull())
            .groupBy("area", "window_start").agg(F.count(F.lit(1)).alias("n")))


# --- late arrivals per day --------------------------------------------------------------

def start_late_arrivals(reports: DataFrame, out: str, checkpoint: str,
                        late_days: int = 30, available_now: bool = True) -> StreamingQuery:
    """Per day of arrival: versions received and those more than ``late_days`` after the incident.

    Repeated deliveries of a version are dropped by streaming de-duplication on
    ``(report_id, received_at)``. Its state never expires, so that versions
    count in whatever order they land. Day counts are emitted in update mode.
    """
    versions = reports.dropDuplicates(["report_id", "received_at"])
    lag = micros_between(F.col("occurred_at"), F.col("received_at"))
    daily = (versions.groupBy(F.to_date("received_at").alias("received_day"))
             .agg(F.count(F.lit(1)).alias("versions"),
                  F.count_if(F.col("occurred_at").isNotNull() & (lag > late_days * DAY_MICROS)).alias("late")))
    return sinks.start(daily, out, checkpoint, "update", available_now=available_now)


def read_late_arrivals(spark, out: str) -> DataFrame:
    epochs = sinks.read_epochs(spark, out, "received_day date, versions bigint, late bigint")
    return sinks.latest_per_key(epochs, ["received_day"], ["versions", "late"])


# --- first sighting of each block -------------------------------------------------------

def start_new_locations(reports: DataFrame, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Each block's earliest arriving version (ties to the smallest report id), in update mode.

    The state is one row per block; a block's row changes only when an
    earlier-received version carrying it arrives.
    """
    first = F.min(F.struct("received_at", "report_id", "area"))
    seen = (reports.where(has_location())
            .groupBy("location").agg(first.alias("_first"))
            .select("location", F.col("_first.received_at").alias("first_received"),
                    F.col("_first.report_id").alias("report_id"), F.col("_first.area").alias("area")))
    return sinks.start(seen, out, checkpoint, "update", available_now=available_now)


def read_new_locations(spark, out: str) -> DataFrame:
    epochs = sinks.read_epochs(spark, out, "location string, first_received timestamp_ntz, "
                                           "report_id bigint, area string")
    first = F.min(F.struct("first_received", "report_id", "area"))
    return (epochs.groupBy("location").agg(first.alias("_f"))
            .select("location", "_f.first_received", "_f.report_id", "_f.area"))


# --- hourly counts that close ----------------------------------------------------------------

def start_closing_counts(reports: DataFrame, out: str, checkpoint: str, lateness_hours: int = 48,
                         available_now: bool = True) -> StreamingQuery:
    """Versions per beat and hour, those received after the hour closed counted apart.

    An hour closes ``lateness_hours`` after its end, by the time at which
    versions are received. Incident times never move that clock, so a report
    dated far in the future closes nothing, and files may land in any order.
    The state holds one key for each version (repeats count once) and one row
    for each cell. Versions without a beat or time share one cell without a
    name, which only carries the clock.
    """
    versions = reports.dropDuplicates(["report_id", "received_at"])
    cells = versions.select("received_at", *_cell())
    cells = cells.withColumn("window_start", F.when(F.col("area").isNotNull(), F.col("window_start")))
    late = F.col("received_at") >= F.col("window_start") + F.make_dt_interval(hours=F.lit(1 + lateness_hours))
    counts = (cells.groupBy("area", "window_start")
              .agg(F.count_if(~late).alias("n"), F.count_if(late).alias("late"),
                   F.max("received_at").alias("last_received")))
    return sinks.start(counts, out, checkpoint, "update", available_now=available_now)


def read_closing_counts(spark, out: str, lateness_hours: int = 48) -> DataFrame:
    """Every hour with versions: ``area, window_start, n, late, closed``."""
    epochs = sinks.read_epochs(spark, out, "area string, window_start timestamp_ntz, n bigint, late bigint, "
                                           "last_received timestamp_ntz")
    clock = epochs.agg(F.max("last_received")).scalar()
    closes = F.col("window_start") + F.make_dt_interval(hours=F.lit(1 + lateness_hours))
    return (sinks.latest_per_key(epochs, ["area", "window_start"], ["n", "late"])
            .where(F.col("area").isNotNull())
            .select("area", "window_start", "n", "late", (closes <= clock).alias("closed")))


def read_closed_hours(spark, out: str) -> DataFrame:
    """Only the hours that have closed, with the count they closed with."""
    return (read_closing_counts(spark, out).where("closed AND n > 0")
            .select("area", "window_start",
                    (F.col("window_start") + F.make_dt_interval(hours=F.lit(1))).alias("window_end"), "n"))


# Reference SQL (DuckDB) for the final results of the streams over a whole table.
_CURRENT = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY received_at DESC)
  AS version_rank FROM reports) WHERE version_rank = 1"""

STREAM_HOURLY_AREA_COUNTS_SQL = f"""
SELECT area, date_trunc('hour', occurred_at) AS window_start, count(*)::BIGINT AS n
FROM ({_CURRENT}) WHERE regexp_matches(area, '^[0-9]{{4}}$') AND occurred_at IS NOT NULL GROUP BY 1, 2
"""

STREAM_HOURLY_AREA_COUNTS_WINDOW_SQL = STREAM_HOURLY_AREA_COUNTS_SQL

STREAM_WATERMARKED_COUNTS_FINAL_SQL = """
WITH v AS (SELECT DISTINCT report_id, received_at, area, occurred_at FROM reports),
h AS (SELECT area, date_trunc('hour', occurred_at) AS window_start, received_at FROM v
      WHERE regexp_matches(area, '^[0-9]{4}$') AND occurred_at IS NOT NULL)
SELECT area, window_start, count(*) FILTER (WHERE received_at < window_start + INTERVAL 49 HOURS)::BIGINT AS n,
       count(*) FILTER (WHERE received_at >= window_start + INTERVAL 49 HOURS)::BIGINT AS late,
       (SELECT max(received_at) FROM reports) >= window_start + INTERVAL 49 HOURS AS closed
FROM h GROUP BY area, window_start
"""

STREAM_LATE_ARRIVALS_SQL = """
SELECT CAST(received_at AS DATE) AS received_day, count(*)::BIGINT AS versions,
       count(*) FILTER (WHERE occurred_at IS NOT NULL
                        AND epoch_us(received_at) - epoch_us(occurred_at) > 30 * 86400000000)::BIGINT AS late
FROM (SELECT DISTINCT report_id, received_at, occurred_at FROM reports) GROUP BY 1
"""

STREAM_NEW_LOCATIONS_SQL = """
SELECT location, first.received_at AS first_received, first.report_id AS report_id, first.area AS area
FROM (SELECT location, min({'received_at': received_at, 'report_id': report_id, 'area': area}) AS first
      FROM reports WHERE location IS NOT NULL AND location <> '' GROUP BY location)
"""
