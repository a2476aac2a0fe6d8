"""Report versions: the newest version per report, repeats, changes and upserts.

A report is identified by ``report_id``; a version by ``(report_id, received_at)``.
Rows equal in both are exact copies. Every analysis starts from the *current*
reports: each report's newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.sources.tables import REPORT_COLUMNS


def current_reports(reports: DataFrame) -> DataFrame:
    """Each report's row with the latest ``received_at``; exact repeats give one row.

    One shuffle on ``report_id``. Callers select only the columns they need and
    Catalyst prunes the rest below the shuffle, so an analysis of two columns
    moves two columns (plus the key and version time) across the network.
    ``WindowGroupLimit`` keeps only the newest row per key inside each map task
    before the exchange, which absorbs exact repeats early.
    """
    newest = Window.partitionBy("report_id").orderBy(F.col("received_at").desc())
    return (reports.withColumn("_version_rank", F.row_number().over(newest))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def write_current_snapshot(reports: DataFrame, path: str) -> None:
    """Write the current reports as a Parquet table partitioned by year of occurrence.

    Analyses that run repeatedly can read the snapshot instead of re-deriving
    the newest versions each time; their span filters then prune whole year
    partitions at the scan. Spark splits large years over as many writers as
    their bytes need and puts small ones together.
    """
    year = F.year("occurred_at").alias("occurred_year")
    (current_reports(reports).select("*", year).hint("rebalance", F.col("occurred_year"))
     .write.mode("overwrite").partitionBy("occurred_year").parquet(path))


def repeated_rows(reports: DataFrame) -> DataFrame:
    """Versions delivered more than once: ``report_id, received_at, copies``."""
    return (reports.groupBy("report_id", "received_at")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


VERSIONED_FIELDS = ["code", "area", "location", "occurred_at"]


def version_changes(reports: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """For reports with two or more versions, which fields differ oldest vs newest.

    Exact repeats share ``received_at`` and content, so ``min_by``/``max_by``
    over the raw rows pick the oldest and newest version without a separate
    de-duplication pass; the version count is a distinct count of the time.
    Null against non-null is a change, null against null is not.
    """
    fields = fields or VERSIONED_FIELDS
    snap = F.struct(*[F.col(c) for c in fields])
    agg = (reports.groupBy("report_id")
           .agg(F.count_distinct("received_at").alias("versions"),
                F.min("received_at").alias("first_received"),
                F.max("received_at").alias("last_received"),
                F.min_by(snap, "received_at").alias("_old"),
                F.max_by(snap, "received_at").alias("_new"))
           .where(F.col("versions") >= 2))
    changed = [(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))).alias(f"{c.split('_')[0]}_changed")
               for c in fields]
    return agg.select("report_id", "versions", "first_received", "last_received", *changed)


def merge_versions(table: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert delivered versions into the report table, newest version per report.

    ``delivered`` carries the report columns plus ``batch_id`` and ``line_no``.
    Latest ``received_at`` wins; on a tie a delivered line beats a table row,
    and among delivered lines the greatest ``(batch_id, line_no)`` wins. Values
    are carried unchanged. Running it again on its own output with the same
    lines returns the same rows, so a retried job is harmless.
    """
    old = table.select(*REPORT_COLUMNS, F.lit(0).alias("_src"),
                       F.lit(None).cast("bigint").alias("_batch"),
                       F.lit(None).cast("int").alias("_line"))
    new = delivered.select(*REPORT_COLUMNS, F.lit(1).alias("_src"),
                           F.col("batch_id").alias("_batch"), F.col("line_no").alias("_line"))
    order = Window.partitionBy("report_id").orderBy(
        F.col("received_at").desc(), F.col("_src").desc(),
        F.col("_batch").desc_nulls_last(), F.col("_line").desc_nulls_last())
    return (old.unionByName(new)
            .withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") == 1)
            .select(*REPORT_COLUMNS))


# Reference SQL (DuckDB) for the current reports, used as a CTE by the
# analyses' reference queries.
CURRENT_REPORTS_SQL = """
SELECT * EXCLUDE (version_rank) FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY received_at DESC) AS version_rank
  FROM reports)
WHERE version_rank = 1
"""

DUPLICATE_REPORT_ROWS_SQL = """
SELECT report_id, received_at, count(*)::BIGINT AS copies
FROM reports GROUP BY report_id, received_at HAVING count(*) >= 2
"""

REPORT_VERSION_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT * FROM reports),
o AS (SELECT report_id, count(*)::BIGINT AS versions, min(received_at) AS first_received,
             max(received_at) AS last_received FROM v GROUP BY report_id HAVING count(*) >= 2)
SELECT o.report_id, versions, first_received, last_received,
       a.code IS DISTINCT FROM b.code AS code_changed,
       a.area IS DISTINCT FROM b.area AS area_changed,
       a.location IS DISTINCT FROM b.location AS location_changed,
       a.occurred_at IS DISTINCT FROM b.occurred_at AS occurred_changed
FROM o JOIN v a ON a.report_id = o.report_id AND a.received_at = o.first_received
       JOIN v b ON b.report_id = o.report_id AND b.received_at = o.last_received
"""
