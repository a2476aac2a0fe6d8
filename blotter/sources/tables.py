"""Readers for the report table and its reference tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a tables
folder (local path or any Hadoop URI). Reads are lazy: Catalyst prunes columns
and pushes filters into the Parquet scan, so callers just select what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("case_number", T.StringType()),
    T.StructField("occurred_at", T.TimestampNTZType()),
    T.StructField("location", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("place_kind", T.StringType()),
    T.StructField("arrested", T.BooleanType()),
    T.StructField("domestic", T.BooleanType()),
    T.StructField("area", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]

LINE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

WEATHER_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("temp_max", T.IntegerType()),
    T.StructField("temp_mean", T.IntegerType()),
    T.StructField("temp_min", T.IntegerType()),
    T.StructField("precip_in", T.DoubleType()),
])

AREA_SCHEMA = T.StructType([
    T.StructField("area", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("active_from", T.DateType()),
    T.StructField("active_to", T.DateType()),
])

EDGE_SCHEMA = T.StructType([
    T.StructField("area_a", T.StringType()),
    T.StructField("area_b", T.StringType()),
])

CODE_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("label", T.StringType()),
])

AREA_CHANGE_SCHEMA = T.StructType([
    T.StructField("old_area", T.StringType()),
    T.StructField("new_area", T.StringType()),
    T.StructField("changed_on", T.DateType()),
])

SCHEMAS = {
    "reports": REPORT_SCHEMA,
    "report_lines": LINE_SCHEMA,
    "daily_weather": WEATHER_SCHEMA,
    "areas": AREA_SCHEMA,
    "area_edges": EDGE_SCHEMA,
    "offense_codes": CODE_SCHEMA,
    "area_changes": AREA_CHANGE_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, so a drifted file fails at the scan."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reports")


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_lines")


def daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_weather")


def areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "areas")


def area_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "area_edges")


def offense_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offense_codes")


def area_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "area_changes")


def register_views(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> list[str]:
    """Register the tables as temporary views so they can be queried with ``spark.sql``.

    Views are lazy: registering reads nothing, and each query prunes and
    filters the Parquet scans like the DataFrame analyses do.
    """
    names = names or list(SCHEMAS)
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return names
