"""Calendars of a span, for joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import day


def calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day in ``[start, end)``; size is fixed by the span, not the data."""
    return spark.range(1).select(
        F.explode(F.sequence(day(start), F.date_sub(day(end), 1))).alias("day"))


def month_calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per calendar month 1-12 with days in ``[start, end)``.

    ``occurrences`` = distinct years in which the month has a day in the span,
    ``days`` = the month's days in the span, leap days included.
    """
    return (calendar(spark, start, end)
            .groupBy(F.month("day").alias("month"))
            .agg(F.count_distinct(F.year("day")).cast("int").alias("occurrences"),
                 F.count(F.lit(1)).cast("int").alias("days")))


def month_starts(spark: SparkSession, start: str, end: str) -> DataFrame:
    """First days of the months in ``[start, end)`` as ``month DATE``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.trunc(day(start), "month"), F.date_sub(day(end), 1),
                             F.expr("INTERVAL 1 MONTH"))).alias("month"))
