"""The report table as a versioned store in hash buckets of ``report_id``.

A table folder holds immutable folders ``v00000``, ``v00001``, .. and a small
pointer dataset ``_current``. For each version the pointer lists the folders of
its buckets, so a new version can keep most folders of the one before and
replace a few. All entries of a version are written as one file: readers see
the old table or the new one, and a job that dies midway leaves the old one
live. The first version may be an existing Parquet dataset elsewhere, without
buckets; adopting a table copies nothing. One job at a time may write a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import REPORT_SCHEMA

POINTER = "version int, buckets int, bucket int, location string"


def report_bucket(buckets: int) -> Column:
    """The hash bucket of a report id; every version of a report lands in the same bucket."""
    return F.pmod(F.xxhash64("report_id"), F.lit(buckets)).cast("int")


def live_folders(spark: SparkSession, path: str) -> list[Row]:
    """The live version's entries, one for each bucket; none if there is no table yet."""
    try:
        entries = spark.read.schema(POINTER).parquet(f"{path.rstrip('/')}/_current")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise
    return entries.where(F.col("version") == entries.agg(F.max("version")).scalar()).collect()


def _point(spark: SparkSession, path: str, entries: list[tuple]) -> None:
    spark.createDataFrame(entries, POINTER).coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/_current")


def adopt(spark: SparkSession, path: str, location: str, buckets: int = 256) -> None:
    """Start a table whose first version is the dataset at ``location``; merges deal it into ``buckets``."""
    if not live_folders(spark, path):
        _point(spark, path, [(0, buckets, None, location)])


def read_folders(spark: SparkSession, folders: list[Row]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).parquet(*[f.location for f in folders])


def read(spark: SparkSession, path: str) -> DataFrame:
    """The live version of the table."""
    folders = live_folders(spark, path)
    if not folders:
        raise FileNotFoundError(f"no version of {path}")
    return read_folders(spark, folders)


def write_version(reports: DataFrame, path: str, buckets: int, kept: list[Row] | None = None) -> None:
    """Write ``reports`` into new bucket folders, and make them live together with the ``kept`` ones.

    Spark splits large buckets over as many writers as their bytes need.
    """
    spark = reports.sparkSession
    version = max((f.version for f in live_folders(spark, path)), default=-1) + 1
    folder = f"{path.rstrip('/')}/v{version:05d}"
    dealt = reports.withColumn("bucket", report_bucket(buckets))
    dealt.hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(folder)
    written = spark.read.schema(dealt.schema).parquet(folder).select("bucket").distinct().collect()
    entries = [(version, buckets, f.bucket, f.location) for f in kept or []]
    entries += [(version, buckets, r.bucket, f"{folder}/bucket={r.bucket}") for r in written]
    _point(spark, path, entries or [(version, buckets, None, folder)])
