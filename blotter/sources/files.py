"""Readers for raw delivered files: report CSV files and daily weather CSV files.

Delivered report files become the line table the ingest works on (one row
per line with its file, arrival time and line number), so files landing in a
folder go through exactly the same parsing, quarantine and ledger as lines
already loaded into a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.columns import as_wall_clock
from blotter.session import materialize
from blotter.sources.tables import WEATHER_SCHEMA


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file under ``path``: the ``report_lines`` layout.

    A large file is read in blocks by many tasks. The lines are written once
    under the shared checkpoint folder with their place in the block; the counts
    of a file's earlier blocks then give each line its 1-based number.
    ``batch_id`` is a stable 64-bit hash of the file path and ``arrived_at`` the
    file's modification time as wall-clock UTC. A final newline does not make an
    extra empty line.
    """
    lines = materialize(
        spark.read.text(path, lineSep="\n")
        .select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
                as_wall_clock(F.col("_metadata.file_modification_time")).alias("arrived_at"),
                F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line")), "raw-lines")
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file_name", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
              .select("file_name", "_block", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift")))
    return (lines.join(blocks, ["file_name", "_block"])
            .select(F.xxhash64("file_name").alias("batch_id"), "file_name", "arrived_at",
                    (F.col("_at") + F.col("_shift")).cast("int").alias("line_no"), "line"))


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily weather from CSV files with a header ``day,temp_max,temp_mean,temp_min[,precip_in]``.

    Days may be unpadded (``2014-4-29``); blank or malformed values become
    null, and rows without a readable day are dropped.
    """
    raw = (spark.read.option("header", True).option("mode", "PERMISSIVE")
           .schema("day string, temp_max string, temp_mean string, temp_min string, precip_in string")
           .csv(path))
    out = raw.select(
        F.try_to_date(F.col("day"), "yyyy-M-d").alias("day"),
        F.col("temp_max").try_cast("int").alias("temp_max"),
        F.col("temp_mean").try_cast("int").alias("temp_mean"),
        F.col("temp_min").try_cast("int").alias("temp_min"),
        F.col("precip_in").try_cast("double").alias("precip_in"))
    return out.where(F.col("day").isNotNull()).select(*[f.name for f in WEATHER_SCHEMA.fields])
