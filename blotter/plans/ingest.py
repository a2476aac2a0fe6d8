"""Ingest delivered report files and merge them into the report table.

* ``ingest`` parses all delivered lines into typed rows and a quarantine.
* ``BatchIngest`` processes files batch by batch in arrival order and records
  each finished batch in a ledger, so a re-run (or a run after a stop at any
  point) picks up exactly the unfinished batches.
* ``merge_into_table`` upserts the delivered versions into the stored report
  table, keeping each report's newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.versions import current_reports, merge_versions
from blotter.session import checkpoint_dir, materialize
from blotter.sources import store
from blotter.sources.report_lines import ParsedLines, batch_ledger, classify, parse_lines
from blotter.sources.tables import REPORT_COLUMNS


def ingest(lines: DataFrame) -> ParsedLines:
    return parse_lines(lines)


LEDGER_COLUMNS = ["batch_id", "file_name", "arrived_at", "lines", "records", "quarantined"]


class BatchIngest:
    """Batch-by-batch ingest with a durable ledger under ``state_dir``.

    Layout: ``rows/`` and ``quarantine/`` are Parquet partitioned by
    ``batch_id``; ``ledger/`` holds one partition per finished batch. A batch
    is written with dynamic partition overwrite first and recorded in the
    ledger second, so a stop between the two only means the batch is written
    again, replacing its own partition: rows never double and never go
    missing. ``batches_per_round`` batches are taken per round in
    ``(arrived_at, batch_id)`` order. Spark gives each batch as many writers as
    its bytes need.
    """

    def __init__(self, spark: SparkSession, state_dir: str, batches_per_round: int = 64):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.batches_per_round = batches_per_round

    def _path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def _read(self, name: str) -> DataFrame:
        # batch_id comes back from the folder names, so restore its declared type
        df = self.spark.read.parquet(self._path(name))
        return df.withColumn("batch_id", F.col("batch_id").cast("bigint"))

    def ledger(self) -> DataFrame | None:
        try:
            return self._read("ledger")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def files(self, lines: DataFrame) -> DataFrame:
        """Every delivered file once: ``batch_id, arrived_at`` (one row per file)."""
        return lines.groupBy("batch_id").agg(F.min("arrived_at").alias("arrived_at"))

    def _next(self, files: DataFrame) -> list[int]:
        """Ids of the next ``batches_per_round`` unfinished files in arrival order.

        A distributed top-N over the file list (each task keeps its N first);
        at most N ids come back.
        """
        done = self.ledger()
        if done is not None:
            files = files.join(done.select("batch_id"), "batch_id", "left_anti")
        nxt = files.orderBy("arrived_at", "batch_id").limit(self.batches_per_round)
        return [row.batch_id for row in nxt.select("batch_id").collect()]

    def _ingest(self, chunk: DataFrame) -> None:
        classified = classify(chunk).persist()
        try:
            writer = {"partitionOverwriteMode": "dynamic"}
            (classified.where(F.col("kind") == "data")
             .select(*REPORT_COLUMNS, "line_no", "batch_id").hint("rebalance", F.col("batch_id"))
             .write.mode("overwrite").options(**writer).partitionBy("batch_id")
             .parquet(self._path("rows")))
            (classified.where(F.col("kind") == "invalid")
             .select("line_no", "line", "reason", "batch_id").hint("rebalance", F.col("batch_id"))
             .write.mode("overwrite").options(**writer).partitionBy("batch_id")
             .parquet(self._path("quarantine")))
            (batch_ledger(classified).select(*LEDGER_COLUMNS)
             .write.mode("overwrite").options(**writer).partitionBy("batch_id")
             .parquet(self._path("ledger")))
        finally:
            classified.unpersist()

    def run(self, lines: DataFrame, max_rounds: int | None = None) -> DataFrame:
        """Ingest unfinished files round by round in arrival order; return the ledger.

        The file list is derived from the lines once per run and checkpointed;
        each round asks it, against the ledger, for the next
        ``batches_per_round`` files and ingests their lines. A run may stop
        after any round (or ``max_rounds``); the next run starts from the ledger.
        """
        checkpoint_dir(self.spark)
        files = self.files(lines).checkpoint()
        rounds = 0
        while max_rounds is None or rounds < max_rounds:
            ids = self._next(files)
            if not ids:
                break
            # At most batches_per_round ids: as a literal IN list the filter
            # reaches the Parquet scan, where row-group statistics skip the lines
            # of other files (files arrive in order, so their ids cluster).
            self._ingest(lines.where(F.col("batch_id").isin(ids)))
            rounds += 1
        ledger = self.ledger()
        if ledger is None:
            return self.spark.createDataFrame([], "batch_id bigint, file_name string, "
                                              "arrived_at timestamp_ntz, lines bigint, "
                                              "records bigint, quarantined bigint")
        return ledger.select(*LEDGER_COLUMNS)

    def rows(self) -> DataFrame:
        return self._read("rows")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine")


def merge_delivered(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """The report table with delivered versions upserted (newest version per report)."""
    return merge_versions(reports, parse_lines(lines).rows)


def create_table(reports: DataFrame, path: str, buckets: int = 256) -> None:
    """Start the report table at ``path`` with the newest version of every report."""
    store.write_version(current_reports(reports).select(*REPORT_COLUMNS), path, buckets)


def merge_into_table(spark: SparkSession, path: str, lines: DataFrame) -> DataFrame:
    """Upsert the delivered versions into the report table at ``path`` and return it.

    Only the buckets that hold a delivered report are read and written again;
    the others' folders stay, so the cost follows the delivery. A table adopted
    without buckets is dealt into them by its first merge. The new version
    becomes live in one step. Merging the same lines again changes no row.
    """
    delivered = materialize(parse_lines(lines).rows, "delivered")
    live = store.live_folders(spark, path)
    buckets = live[0].buckets
    touched = {r.bucket for r in delivered.select(store.report_bucket(buckets).alias("bucket")).distinct().collect()}
    stale = [f for f in live if f.bucket is None or f.bucket in touched]
    if touched or stale:
        merged = merge_versions(store.read_folders(spark, stale), delivered)
        store.write_version(merged, path, buckets, kept=[f for f in live if f not in stale])
    return store.read(spark, path)
