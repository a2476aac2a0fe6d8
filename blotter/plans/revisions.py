"""How the record changes afterwards: totals as they were known, and counts on today's beats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.columns import day, in_span, month_start
from blotter.operators.joins import month_starts
from blotter.operators.panels import monthly_panel
from blotter.operators.versions import CURRENT_REPORTS_SQL
from blotter.plans.seasonality import SPAN_END, SPAN_START
from blotter.session import checkpoint_dir
from blotter.sources.tables import REPORT_COLUMNS, REPORT_SCHEMA


def monthly_totals_as_known(reports: DataFrame, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Each month's total as the report table stood at every later month end.

    A version counts in its month from the first month end after it was received
    until the one after a newer version replaced it. Both changes are summed
    per month and month end, so only a few thousand cells are accumulated.
    """
    def seen_by(col: str) -> F.Column:
        # midnight on the first of a month still belongs to the month before
        return F.add_months(month_start(F.col(col) - F.expr("INTERVAL 1 MICROSECOND")), 1)

    versions = Window.partitionBy("report_id").orderBy("received_at")
    spans = (reports.select("report_id", "occurred_at", "received_at",
                            F.lead("received_at").over(versions).alias("replaced_at"))
             .where(in_span("occurred_at", start, end)))
    change = F.inline(F.array(F.struct(seen_by("received_at").alias("as_of"), F.lit(1).alias("change")),
                              F.struct(seen_by("replaced_at").alias("as_of"), F.lit(-1).alias("change"))))
    month = month_start("occurred_at").alias("month")
    # what was known before the month's own end shows from that end on
    changes = (spans.select(month, change).where(F.col("as_of") <= day(end))
               .groupBy("month", F.greatest("as_of", F.add_months("month", 1)).alias("as_of"))
               .agg(F.sum("change").alias("change")))
    months = month_starts(reports.sparkSession, start, end)
    ends = F.explode(F.sequence(F.add_months("month", 1), day(end), F.expr("INTERVAL 1 MONTH"))).alias("as_of")
    so_far = Window.partitionBy("month").orderBy("as_of")
    n = F.coalesce(F.sum("change").over(so_far), F.lit(0))
    final = F.sum("change").over(Window.partitionBy("month"))
    return (months.select("month", ends).join(changes, ["month", "as_of"], "left")
            .select("month", "as_of", n.alias("n"), F.try_divide(n, final).alias("known_share")))


def present_areas(area_changes: DataFrame) -> DataFrame:
    """Where each retired beat's ground belongs today: ``old_area, new_area``.

    A successor may have been retired later in turn. Every round joins the
    chains found so far to each other, so their length doubles, until no chain
    grows; a later step is always a later date, so chains end.
    """
    checkpoint_dir(area_changes.sparkSession)
    chains = area_changes.select("old_area", "new_area", F.col("changed_on").alias("first_on"),
                                 F.col("changed_on").alias("last_on"))
    while True:
        onward = chains.select(F.col("old_area").alias("new_area"), F.col("new_area").alias("_area"),
                               F.col("first_on").alias("_from"), F.col("last_on").alias("_to"))
        chains = (chains.alias("c").join(onward.alias("o"), (F.col("c.new_area") == F.col("o.new_area"))
                                         & (F.col("_from") > F.col("last_on")), "left")
                  .select("old_area", F.coalesce("_area", "c.new_area").alias("new_area"), "first_on",
                          F.coalesce("_to", "last_on").alias("last_on"), F.col("_area").isNotNull().alias("_grew"))
                  .checkpoint())
        if chains.where("_grew").isEmpty():
            return chains.select("old_area", "new_area")
        chains = chains.drop("_grew")


def monthly_counts_on_present_areas(incidents: DataFrame, area_changes: DataFrame, start: str = SPAN_START,
                                    end: str = SPAN_END) -> DataFrame:
    """Monthly counts on today's beats; ``n_carried`` came from beats that were retired."""
    panel = monthly_panel(incidents, start, end)
    moved = panel.join(present_areas(area_changes).withColumnRenamed("old_area", "area"), "area", "left")
    area = F.coalesce("new_area", "area")
    return (moved.select(area.alias("area"), "month", "n", F.when(area != F.col("area"), F.col("n")).alias("_carried"))
            .groupBy("area", "month")
            .agg(F.sum("n").alias("n"), F.coalesce(F.sum("_carried"), F.lit(0)).alias("n_carried")))


MONTHLY_TOTALS_AS_KNOWN_SQL = """
WITH v AS (SELECT DISTINCT report_id, received_at, occurred_at FROM reports),
s AS (SELECT *, lead(received_at) OVER (PARTITION BY report_id ORDER BY received_at) AS replaced_at FROM v),
m AS (SELECT CAST(d AS DATE) AS month FROM generate_series(TIMESTAMP '2001-01-01', TIMESTAMP '2015-06-01',
      INTERVAL 1 MONTH) t(d)),
c AS (SELECT CAST(date_trunc('month', occurred_at) AS DATE) AS month, a.month AS as_of, count(*) AS n
      FROM s JOIN m a ON s.received_at <= a.month AND (s.replaced_at IS NULL OR s.replaced_at > a.month) GROUP BY 1, 2),
g AS (SELECT m.month, a.month AS as_of, coalesce(n, 0)::BIGINT AS n FROM m JOIN m a ON a.month > m.month
      LEFT JOIN c ON c.month = m.month AND c.as_of = a.month)
SELECT month, as_of, n, n / nullif(max(CASE WHEN as_of = DATE '2015-06-01' THEN n END) OVER (PARTITION BY month), 0)
       AS known_share FROM g
"""

MONTHLY_COUNTS_ON_PRESENT_AREAS_SQL = f"""WITH RECURSIVE current AS ({CURRENT_REPORTS_SQL}),
chain AS (SELECT old_area, new_area, changed_on, 1 AS step FROM area_changes
  UNION ALL SELECT c.old_area, a.new_area, a.changed_on, step + 1
  FROM chain c JOIN area_changes a ON a.old_area = c.new_area AND a.changed_on > c.changed_on),
last AS (SELECT old_area, max_by(new_area, step) AS new_area FROM chain GROUP BY 1)
SELECT coalesce(new_area, area) AS area, CAST(date_trunc('month', occurred_at) AS DATE) AS month,
       count(*)::BIGINT AS n, count(*) FILTER (WHERE new_area <> area)::BIGINT AS n_carried
FROM current LEFT JOIN last ON old_area = area
WHERE regexp_matches(area, '^[0-9]{{4}}$') AND occurred_at >= TIMESTAMP '2001-01-01'
  AND occurred_at < TIMESTAMP '2015-06-01' GROUP BY 1, 2
"""


COMPARED = REPORT_COLUMNS[REPORT_COLUMNS.index("case_number"):REPORT_COLUMNS.index("area") + 1]
SHOWN = ["occurred_at", "location", "code", "area"]


def delivered_version_effects(reports: DataFrame, delivered: DataFrame) -> DataFrame:
    """Each delivered version beside the version of its report that was in force before it.

    ``delivered`` holds the report columns with ``batch_id`` and ``line_no``. A
    version is a time at which a report was received; a delivered line stands
    for it before a row of ``reports``, and the last line before earlier ones.
    ``changed`` names the columns that differ from the previous version, whichever
    input that came from (empty text is no value); it is null without one.
    ``newest`` tells whether no later version is known.

    Of the report table only the rows of delivered reports are kept, before
    anything is sorted. One pass over each report's versions in order then
    finds the previous and the next one.
    """
    known = (reports.join(delivered.select("report_id").distinct(), "report_id", "left_semi")
             .select(*REPORT_COLUMNS, F.lit(None).cast("long").alias("batch_id"), F.lit(None).cast("int").alias("line_no")))
    rows = known.unionByName(delivered.select(*REPORT_COLUMNS, "batch_id", "line_no"))
    # Rows of ``reports`` have no batch and so come first among equal times.
    order = Window.partitionBy("report_id").orderBy("received_at", F.col("batch_id").asc_nulls_first(), "line_no")
    is_version = ~F.lead("received_at").over(order).eqNullSafe(F.col("received_at"))
    versions = rows.withColumn("is_version", is_version).where("is_version")
    in_order = Window.partitionBy("report_id").orderBy("received_at")
    stored = F.struct(*COMPARED, "received_at")
    paired = versions.withColumn("previous", F.lag(stored).over(in_order)).withColumn("newest", F.lead("report_id").over(in_order).isNull())

    def value(name: str, col: str) -> F.Column:
        is_text = REPORT_SCHEMA[name].dataType.typeName() == "string"
        return F.nullif(F.col(col), F.lit("")) if is_text else F.col(col)

    differs = [F.when(~value(c, c).eqNullSafe(value(c, f"previous.{c}")), c) for c in COMPARED]
    changed = F.when(F.col("previous").isNotNull(), F.array_compact(F.array(*differs)))
    beside = [col for c in SHOWN for col in (F.col(c), F.col(f"previous.{c}").alias(f"previous_{c}"))]
    return (paired.where(F.col("batch_id").isNotNull())
            .select("report_id", "received_at", "batch_id", "line_no", F.col("previous.received_at").alias("previous_received_at"),
                    changed.alias("changed"), "newest", *beside))
