"""Parse delivered comma-separated report files into typed report rows.

Input is one row per delivered line (``batch_id, file_name, arrived_at,
line_no, line``). Rows equal in ``(batch_id, line_no)`` are the same line, so a
file delivered twice is read once. One trailing carriage return is dropped;
empty lines and header lines are skipped; every other line is either a typed
report row or a quarantined line with a reason.

Fields follow the usual CSV rules: a double-quoted field may hold commas and
``""`` stands for one quote. Splitting and validation are regular expressions
evaluated in the JVM (possessive quantifiers keep long free-text fields from
backtracking), so parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import parse_us_timestamp
from blotter.sources.tables import REPORT_SCHEMA

# The header line of every delivered file.
HEADER = "id,case_number,occurred,block,code,category,description,place,arrest,domestic,area,updated"

_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
_LINE = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_SPLIT = rf",({_FIELD})"
_INTEGER = r"^[+-]?[0-9]+\z"

ROW_COLUMNS = ["report_id", "case_number", "occurred_at", "location", "code", "category",
               "description", "place_kind", "arrested", "domestic", "area", "received_at",
               "batch_id", "line_no"]
QUARANTINE_COLUMNS = ["batch_id", "line_no", "line", "reason"]
# Columns of a table written by write_parsed.
PARSED_SCHEMA = ("report_id bigint, case_number string, occurred_at timestamp_ntz, location string, "
                 "code string, category string, description string, place_kind string, arrested boolean, "
                 "domestic boolean, area string, received_at timestamp_ntz, batch_id bigint, line_no int, "
                 "line string, reason string, kind string")


@dataclass
class ParsedLines:
    """Typed rows of valid lines, quarantined lines, and every line's classification."""

    rows: DataFrame
    quarantine: DataFrame
    classified: DataFrame


def _unquoted(i: int) -> Column:
    raw = F.get(F.col("_fields"), i - 1)
    inner = F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"')
    return F.when(raw.startswith('"'), inner).otherwise(raw)


def _field(i: int) -> Column:
    return F.col(f"_f{i}")


def _text(i: int) -> Column:
    v = _field(i)
    return F.when(v != "", v)


def _flag(i: int) -> Column:
    v = _field(i)
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def _split(lines: DataFrame) -> DataFrame:
    """Add the first twelve fields of ``text``, unquoted, as ``_f1`` .. ``_f12``, and all raw ``_fields``."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("text")), F.lit(_SPLIT), 1)
    return lines.withColumn("_fields", fields).select("*", *[_unquoted(i).alias(f"_f{i}") for i in range(1, 13)])


def _typed() -> list[Column]:
    """The report columns from the split fields; null where a field doesn't parse."""
    report_id = F.when(_field(1).rlike(_INTEGER), _field(1).try_cast("bigint"))
    return [report_id.alias("report_id"), _text(2).alias("case_number"),
            parse_us_timestamp(_field(3)).alias("occurred_at"), _text(4).alias("location"), _text(5).alias("code"),
            _text(6).alias("category"), _text(7).alias("description"), _text(8).alias("place_kind"),
            _flag(9).alias("arrested"), _flag(10).alias("domestic"), _text(11).alias("area"),
            parse_us_timestamp(_field(12)).alias("received_at")]


def classify(lines: DataFrame) -> DataFrame:
    """One row per distinct line with ``kind`` (empty, header, data, invalid) and fields.

    Adds ``text`` (the line without one trailing CR), ``kind``, ``reason`` (for
    invalid lines) and the parsed columns of ``ROW_COLUMNS``.
    """
    # \z is the very end of the text; $ would also match before a final CR
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    # Hash the raw lines on the line key first: this is the one shuffle the
    # de-duplication needs, it moves the raw text rather than parsed rows, and
    # parsing then runs spread over all partitions whatever the file layout.
    base = _split(lines.repartition("batch_id", "line_no").withColumn("text", text))
    reason = (F.when(~F.col("text").rlike(_LINE), "malformed quoting")
              .when(F.size("_fields") < 12, "too few fields")
              .when(F.col("report_id").isNull(), "id is not an integer")
              .when(F.col("occurred_at").isNull(), "bad occurred time")
              .when(F.col("received_at").isNull(), "bad updated time"))
    kind = (F.when(F.col("text") == "", "empty")
            .when(F.col("text") == HEADER, "header")
            .when(F.col("reason").isNull(), "data")
            .otherwise("invalid"))
    parsed = base.select(
        "batch_id", "file_name", "arrived_at", "line_no", "line", "text", "_fields",
        *[f"_f{i}" for i in range(1, 13)],
        *_typed())
    # Copies of a line are dropped after parsing: the de-duplicating aggregate
    # also keeps later filters on the classification from being pushed into
    # (and re-evaluating) the parsing expressions.
    return (parsed.withColumn("reason", reason)
            .withColumn("kind", kind)
            .withColumn("reason", F.when(F.col("kind") == "invalid", F.col("reason")))
            .drop("_fields", *[f"_f{i}" for i in range(1, 13)])
            .dropDuplicates(["batch_id", "line_no"]))


def parse_lines(lines: DataFrame) -> ParsedLines:
    """Split delivered lines into typed rows and quarantined lines."""
    classified = classify(lines)
    rows = classified.where(F.col("kind") == "data").select(*ROW_COLUMNS)
    quarantine = (classified.where(F.col("kind") == "invalid")
                  .select("batch_id", "line_no", "line", "reason"))
    return ParsedLines(rows=rows, quarantine=quarantine, classified=classified)


def write_parsed(lines: DataFrame, path: str) -> None:
    """Parse delivered lines and write rows and quarantine in one pass.

    The table at ``path`` is partitioned by ``kind``: ``data`` holds the typed
    rows, ``invalid`` the quarantined lines with their reason. It replaces what
    an earlier run wrote there, so a repeated run leaves every line once.
    """
    quarantined = F.when(F.col("kind") == "invalid", F.col("line")).alias("line")
    (classify(lines).where(F.col("kind").isin("data", "invalid"))
     .select(*ROW_COLUMNS, quarantined, "reason", "kind")
     .write.mode("overwrite").partitionBy("kind").parquet(path))


def read_parsed(spark: SparkSession, path: str) -> ParsedLines:
    """What ``write_parsed`` wrote; each part reads only its own files."""
    classified = spark.read.schema(PARSED_SCHEMA).parquet(path)
    return ParsedLines(rows=classified.where(F.col("kind") == "data").select(*ROW_COLUMNS),
                       quarantine=classified.where(F.col("kind") == "invalid").select(*QUARANTINE_COLUMNS),
                       classified=classified)


def _us_timestamp(col: Column) -> Column:
    """Wall-clock time as ``MM/DD/YYYY hh:mm:ss AM/PM``, fractions of a second cut off."""
    clock_hour = (F.hour(col) + 11) % 12 + 1
    half = F.when(F.hour(col) < 12, "AM").otherwise("PM")
    return F.when(col.isNotNull(), F.format_string(
        "%02d/%02d/%04d %02d:%02d:%02d %s", F.month(col), F.dayofmonth(col), F.year(col), clock_hour,
        F.minute(col), F.second(col), half))


def write_report_files(reports: DataFrame, path: str) -> None:
    """Write reports as delivery files: a header line in each, then one line for each report.

    Line breaks inside a text become one space, so a record never spans lines
    and a large file can be read in parts.
    """
    def field(name: str, kind: str) -> Column:
        col = F.col(name)
        if kind == "string":
            return F.regexp_replace(col, "[\\r\\n]+", " ")
        return _us_timestamp(col) if kind == "timestamp_ntz" else col.cast("string")

    columns = [field(f.name, f.dataType.simpleString()).alias(title)
               for f, title in zip(REPORT_SCHEMA.fields, HEADER.split(","), strict=True)]
    (reports.select(*columns).write.mode("overwrite")
     .options(header=True, escape='"', emptyValue="", ignoreLeadingWhiteSpace=False,
              ignoreTrailingWhiteSpace=False).csv(path))


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Reports from files of ``write_report_files``; an empty occurrence time is null."""
    lines = spark.read.text(path, lineSep="\n").select(F.col("value").alias("text"))
    return _split(lines.where(~F.col("text").isin("", HEADER))).select(*_typed())


def batch_ledger(classified: DataFrame) -> DataFrame:
    """Per batch: ``batch_id, file_name, arrived_at, lines, records, quarantined``."""
    return (classified.groupBy("batch_id")
            .agg(F.any_value("file_name").alias("file_name"), F.min("arrived_at").alias("arrived_at"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("kind") == "data").alias("records"),
                 F.count_if(F.col("kind") == "invalid").alias("quarantined")))
