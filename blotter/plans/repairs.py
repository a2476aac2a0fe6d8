"""One repaired report table for all analyses, with a log of every repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import is_beat
from blotter.operators.versions import CURRENT_REPORTS_SQL
from blotter.plans.blocks import clean_text
from blotter.session import materialize
from blotter.sources.tables import REPORT_COLUMNS

REPAIRED = ["location", "code", "category", "area"]
LOG = "report_id bigint, column string, old_value string, new_value string"


def _clean(name: str) -> Column:
    return F.nullif(clean_text(name), F.lit(""))


def code_lookup(offense_codes: DataFrame) -> DataFrame:
    """``written, known_code, known_category``: each catalog code as it may be written, with or without its leading zero.

    A code that the catalog has as written stands for itself.
    """
    entry = F.struct("code", "category")
    exact = offense_codes.select(F.col("code").alias("written"), F.lit(0).alias("cut"), entry.alias("entry"))
    shorter = (offense_codes.where(F.col("code").startswith("0"))
               .select(F.substring("code", 2, 100).alias("written"), F.lit(1).alias("cut"), entry.alias("entry")))
    return (exact.unionByName(shorter).groupBy("written").agg(F.min_by("entry", "cut").alias("entry"))
            .select("written", F.col("entry.code").alias("known_code"), F.col("entry.category").alias("known_category")))


def _marked(repaired: DataFrame) -> DataFrame:
    """The report columns, ``repaired`` (names of those that differ from ``stored``) and ``stored``."""
    changed = [F.when(~F.col(c).eqNullSafe(F.col(f"stored.{c}")), c) for c in REPAIRED]
    return repaired.select(*REPORT_COLUMNS, F.array_compact(F.array(*changed)).alias("repaired"), "stored")


def repaired_reports(incidents: DataFrame, offense_codes: DataFrame) -> DataFrame:
    """The report columns repaired, ``repaired`` (names of the changed columns) and ``stored`` (their old values).

    Texts lose stray white space and lower case. Codes get a lost leading zero
    back and the catalog's category. A beat that is no four-digit number becomes
    the one that most reports of the same block have (ties: the smallest). Only
    reports with such a beat are joined to the blocks' beats and written again;
    the others are finished as first written. Reading the result twice repeats no work.
    """
    clean = (incidents.withColumn("stored", F.struct(*REPAIRED))
             .withColumns({name: _clean(name) for name in REPAIRED})
             .withColumn("area", F.when(is_beat(), F.col("area")))
             .join(code_lookup(offense_codes), F.col("code") == F.col("written"), "left")
             .withColumn("code", F.coalesce("known_code", "code")).withColumn("category", F.coalesce("known_category", "category")))
    clean = materialize(_marked(clean), "clean_reports")
    has_beat, has_block = F.col("area").isNotNull(), F.col("location").isNotNull()
    beats = (clean.where(has_beat & has_block).groupBy("location", "area").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("location").agg(F.min(F.struct(-F.col("n"), "area")).alias("first"))
             .select("location", F.col("first.area").alias("usual_area")))
    placed = clean.where(~has_beat & has_block).join(beats, "location", "left").withColumn("area", F.col("usual_area"))
    return clean.where(has_beat | ~has_block).unionByName(materialize(_marked(placed), "placed_reports"))


def write_repaired(incidents: DataFrame, offense_codes: DataFrame, path: str) -> None:
    """Write the repaired reports to ``reports`` and one row for each repair to ``log`` under ``path``."""
    repaired = repaired_reports(incidents, offense_codes)
    repaired.drop("stored").write.mode("overwrite").parquet(f"{path}/reports")
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"stored.{c}").alias("old_value"), F.col(c).alias("new_value"))
                        for c in REPAIRED])
    (repaired.where(F.size("repaired") > 0).select("report_id", "repaired", F.explode(entries).alias("entry"))
     .where(F.array_contains("repaired", F.col("entry.column"))).select("report_id", "entry.*")
     .write.mode("overwrite").parquet(f"{path}/log"))


def read_repaired(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/reports")


def read_repair_log(spark: SparkSession, path: str) -> DataFrame:
    """``report_id, column, old_value, new_value`` of every repair."""
    return spark.read.schema(LOG).parquet(f"{path}/log")


def _clean_sql(name: str) -> str:
    return rf"nullif(upper(trim(regexp_replace({name}, '\s+', ' ', 'g'))), '')"


REPAIR_REPORTS_SQL = f"""
WITH current AS ({CURRENT_REPORTS_SQL}),
t AS (SELECT report_id, {", ".join(f"{_clean_sql(c)} AS {c}" for c in REPAIRED)} FROM current),
k AS (SELECT report_id, location, area, CASE WHEN o.code IS NULL AND z.code IS NOT NULL THEN z.code ELSE t.code END AS code,
             coalesce(o.category, z.category, t.category) AS category
      FROM t LEFT JOIN offense_codes o ON o.code = t.code LEFT JOIN offense_codes z ON z.code = '0' || t.code),
n AS (SELECT location, area, count(*) AS n FROM k WHERE regexp_matches(area, '^[0-9]{{4}}$') GROUP BY ALL),
u AS (SELECT location, first(area ORDER BY n DESC, area) AS usual FROM n WHERE location IS NOT NULL GROUP BY 1),
r AS (SELECT report_id, location, code, category, CASE WHEN regexp_matches(area, '^[0-9]{{4}}$') THEN area ELSE usual END AS area
      FROM k LEFT JOIN u USING (location))
SELECT c.report_id, case_number, occurred_at, r.location, r.code, r.category, description, place_kind, arrested, domestic, r.area, received_at,
       list_filter([{", ".join(f"CASE WHEN c.{c} IS DISTINCT FROM r.{c} THEN '{c}' END" for c in REPAIRED)}], lambda x: x IS NOT NULL) AS repaired
FROM current c JOIN r USING (report_id)
"""
