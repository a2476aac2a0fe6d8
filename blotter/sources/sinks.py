"""Result writers: chart-ready files and tables.

Small results (a dozen months, ten blocks, one row for each beat) are written
as one CSV file with a header, ready for a chart; panels and snapshots are
written as Parquet by as many tasks as they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Quotes are doubled and spaces kept, so every text reads back as it was.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "lineSep": "\n"}


def write_result(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Write a small result as a single CSV file sorted by ``keys``, and return what was written."""
    (df.repartition(1).sortWithinPartitions(*keys)
     .write.mode("overwrite").options(**CSV_OPTIONS).csv(path))
    return df.sparkSession.read.schema(df.schema).options(multiLine=True, **CSV_OPTIONS).csv(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet, and return what was written."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
