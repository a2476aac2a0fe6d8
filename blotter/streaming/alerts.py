"""Alerts for blocks with several incidents within a week, kept right as report versions stream in.

A block is on alert while three or more reports are known there that happened
less than seven days ago. What is known at an instant are the versions received
until then, so each version counts for one stretch of time: from when it
happened and was received until a newer version replaces it or seven days pass.

Time is cut into cells of one week for each block. An arriving version can only
change the alerts in the cells in which a version of its report counts; each
micro-batch counts those anew and leaves all others. Under the output folder

* ``counted`` holds the stretch of every version in each of its cells,
* ``cells`` holds the alerts within each cell,
* ``announced`` holds every alert that a micro-batch raised, corrected or withdrew.

Each micro-batch writes its own epoch of them, and the newest epoch of a version
or cell is valid. A batch that Spark repeats after a stop reads only the epochs
before it and replaces its own, so neither restarts nor the order in which
versions land change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.columns import day, has_location, ts
from blotter.streaming import sinks

REPORTS_FOR_ALERT = 3
DAYS = 7
UNTIL = "2015-06-01 00:00:00"
FIRST_DAY = "1970-01-01"

COUNTED = "location string, week int, report_id bigint, received_at timestamp_ntz, starts timestamp_ntz, ends timestamp_ntz"
CELLS = "location string, week int, alerts array<struct<opened_at:timestamp_ntz,closed_at:timestamp_ntz,peak:bigint>>"
ANNOUNCED = "location string, opened_at timestamp_ntz, closed_at timestamp_ntz, peak bigint, change string"


def _week_start(week: Column) -> Column:
    return F.date_add(day(FIRST_DAY), (week * DAYS).cast("int")).cast("timestamp_ntz")


def counted_stretches(histories: DataFrame, until: str = UNTIL) -> DataFrame:
    """When each version counts, by block and week, from ``report_id, versions``.

    ``versions`` are the structs ``received_at, occurred_at, location`` of one
    report. A version that counts at no time still gets its rows, which then
    replace those of an earlier epoch, when no newer version was known.
    """
    in_order = F.array_sort("versions")
    known = histories.select("report_id", F.explode(F.transform(in_order, lambda v, i: F.struct(
        v.alias("version"), F.get(in_order, i + 1)["received_at"].alias("replaced_at")))).alias("v"))
    known = (known.select("report_id", "v.version.*", "v.replaced_at")
             .where(has_location() & F.col("occurred_at").isNotNull() & F.col("received_at").isNotNull()))
    week = F.floor(F.date_diff(F.to_date("occurred_at"), day(FIRST_DAY)) / DAYS).cast("int")
    in_cells = known.withColumn("week", F.explode(F.array(week, week + 1)))
    expires = F.col("occurred_at") + F.expr(f"INTERVAL {DAYS} DAYS")
    return in_cells.select(
        "location", "week", "report_id", "received_at",
        F.greatest("received_at", "occurred_at", _week_start(F.col("week"))).alias("starts"),
        F.least("replaced_at", expires, _week_start(F.col("week") + 1), ts(until)).alias("ends"))


def _join_touching(alerts: DataFrame, keys: list[str]) -> DataFrame:
    """One alert for each run of alerts of which each opens when the one before closes."""
    order = Window.partitionBy(*keys).orderBy("opened_at")
    opens = (~F.lag("closed_at").over(order).eqNullSafe(F.col("opened_at"))).cast("int")
    return (alerts.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(order))
            .groupBy(*keys, "_run")
            .agg(F.min("opened_at").alias("opened_at"), F.max("closed_at").alias("closed_at"), F.max("peak").alias("peak"))
            .drop("_run"))


def alerts_in_cells(stretches: DataFrame, least: int = REPORTS_FOR_ALERT) -> DataFrame:
    """The alerts within each block and week: ``location, week, opened_at, closed_at, peak``.

    Reports are first summed up by instant, so a window sorts the distinct
    instants of one block and week and never all reports of a busy block.
    """
    step = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("by"))
    steps = (stretches.where("starts < ends")
             .select("location", "week", F.explode(F.array(step("starts", 1), step("ends", -1))).alias("step"))
             .groupBy("location", "week", F.col("step.at").alias("opened_at")).agg(F.sum("step.by").alias("by")))
    order = Window.partitionBy("location", "week").orderBy("opened_at")
    counts = (steps.withColumn("peak", F.sum("by").over(order)).withColumn("closed_at", F.lead("opened_at").over(order))
              .where(F.col("peak") >= least))
    return _join_touching(counts, ["location", "week"])


def _alerts(cells: DataFrame, until: str) -> DataFrame:
    """Whole alerts from the newest epoch of each cell, joined where they cross from one week into the next.

    A window holds a block's alerts, not its reports; a busy block has one in each week.
    """
    newest = sinks.latest_per_key(cells, ["location", "week"], ["alerts"])
    whole = _join_touching(newest.select("location", F.inline("alerts")), ["location"])
    return whole.withColumn("closed_at", F.nullif("closed_at", ts(until)))


def start_block_alerts(reports: DataFrame, out: str, checkpoint: str, until: str = UNTIL,
                       available_now: bool = True) -> StreamingQuery:
    """Raise, correct and withdraw alerts as report versions arrive in any order.

    The state store keeps each report's versions (exact repeats once). An alert
    is announced with the time at which it closes as far as is known; a later
    version that changes it announces it again. Only time before ``until`` counts.
    """
    out = out.rstrip("/")
    version = F.struct("received_at", "occurred_at", "location")
    histories = reports.groupBy("report_id").agg(F.collect_set(version).alias("versions"))

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        counted_stretches(batch, until).write.mode("overwrite").parquet(f"{out}/counted/epoch={epoch}")
        known = sinks.read_epochs(spark, f"{out}/counted", COUNTED).where(F.col("epoch") <= epoch)
        touched = known.where(F.col("epoch") == epoch).select("location", "week").distinct()
        stretches = sinks.latest_per_key(known.join(touched, ["location", "week"], "left_semi"),
                                         ["location", "week", "report_id", "received_at"], ["starts", "ends"])
        alert = F.struct("opened_at", "closed_at", "peak")
        within = alerts_in_cells(stretches).groupBy("location", "week").agg(F.collect_list(alert).alias("alerts"))
        none = F.array().cast("array<struct<opened_at:timestamp_ntz,closed_at:timestamp_ntz,peak:bigint>>")
        (touched.join(within, ["location", "week"], "left").select("location", "week", F.coalesce("alerts", none).alias("alerts"))
         .write.mode("overwrite").parquet(f"{out}/cells/epoch={epoch}"))

        cells = sinks.read_epochs(spark, f"{out}/cells", CELLS).join(touched.select("location").distinct(), "location", "left_semi")
        before, after = (_alerts(cells.where(F.col("epoch") <= last), until).select("location", "opened_at", alert.alias("alert"))
                         for last in (epoch - 1, epoch))
        both = before.withColumnRenamed("alert", "old").join(after.withColumnRenamed("alert", "new"), ["location", "opened_at"], "full")
        change = F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "withdrawn").otherwise("corrected")
        (both.where(~F.col("old").eqNullSafe(F.col("new")))
         .select("location", F.coalesce("new", "old").alias("alert"), change.alias("change"))
         .select("location", "alert.*", "change")
         .write.mode("overwrite").parquet(f"{out}/announced/epoch={epoch}"))

    writer = histories.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_block_alerts(spark: SparkSession, out: str, until: str = UNTIL) -> DataFrame:
    """All alerts as known now: ``location, opened_at, closed_at, peak``; open ones have no ``closed_at``."""
    return _alerts(sinks.read_epochs(spark, f"{out.rstrip('/')}/cells", CELLS), until)


def read_announcements(spark: SparkSession, out: str) -> DataFrame:
    """What each micro-batch (``epoch``) raised, corrected or withdrew."""
    return sinks.read_epochs(spark, f"{out.rstrip('/')}/announced", ANNOUNCED)


STREAM_BLOCK_ALERTS_SQL = """
WITH v AS (SELECT DISTINCT report_id, received_at, occurred_at, location FROM reports),
s AS (SELECT *, lead(received_at) OVER (PARTITION BY report_id ORDER BY received_at) AS replaced_at FROM v),
i AS (SELECT location, greatest(received_at, occurred_at) AS a,
             least(replaced_at, occurred_at + INTERVAL 7 DAY, TIMESTAMP '2015-06-01') AS b
      FROM s WHERE location <> '' AND occurred_at IS NOT NULL),
d AS (SELECT location, t, sum(step) AS step FROM (
        SELECT location, a AS t, 1 AS step FROM i WHERE a < b UNION ALL SELECT location, b, -1 FROM i WHERE a < b)
      GROUP BY location, t),
n AS (SELECT location, t, sum(step) OVER w AS n, lead(t) OVER w AS e FROM d WINDOW w AS (PARTITION BY location ORDER BY t)),
o AS (SELECT *, lag(e) OVER (PARTITION BY location ORDER BY t) IS DISTINCT FROM t AS opens FROM n WHERE n >= 3),
r AS (SELECT *, sum(opens::INT) OVER (PARTITION BY location ORDER BY t) AS run FROM o)
SELECT location, min(t) AS opened_at, nullif(max(e), TIMESTAMP '2015-06-01') AS closed_at, max(n)::BIGINT AS peak
FROM r GROUP BY location, run
"""
