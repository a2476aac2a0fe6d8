"""Monthly beat counts that each delivered file brings up to date, with what it revised.

Under the state folder lie the version ``in_force`` of every report, the
``counts`` and the ``revisions``; each run adds an epoch with what it changed,
and the newest epoch of a report or count is valid. ``applied`` names the files
that are done and is written last: a run that stops midway is not seen by the
next one, which replaces its epoch and applies the same files again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.columns import is_beat, month_start
from blotter.session import materialize
from blotter.sources.report_lines import parse_lines
from blotter.streaming.sinks import latest_per_key, read_epochs

VERSION = "struct<received_at:timestamp_ntz,batch_id:bigint,line_no:int,cell:struct<area:string,month:date>>"
SCHEMAS = {
    "in_force": f"report_id bigint, version {VERSION}",
    "counts": "area string, month date, n bigint",
    "revisions": "batch_id bigint, area string, month date, n_before bigint, n_after bigint",
    "applied": "batch_id bigint",
}


def _version(batch_id: Column, line_no: Column) -> Column:
    """A version in the order in which versions take precedence, with the cell it counts in.

    Rows of the report table have no batch and so give way to a line received at the same time.
    """
    cell = F.when(is_beat() & F.col("occurred_at").isNotNull(), F.struct("area", month_start("occurred_at").alias("month")))
    return F.struct("received_at", batch_id.cast("long").alias("batch_id"), line_no.cast("int").alias("line_no"), cell.alias("cell"))


class CountRevisions:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")

    def _epochs(self, name: str, last: int) -> DataFrame:
        return read_epochs(self.spark, f"{self.state_dir}/{name}", SCHEMAS[name]).where(F.col("epoch") <= last)

    def _write(self, name: str, df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.state_dir}/{name}/epoch={epoch}")

    def last_epoch(self) -> int:
        """The newest finished epoch; -1 before ``start``."""
        last = read_epochs(self.spark, f"{self.state_dir}/applied", SCHEMAS["applied"]).agg(F.max("epoch")).first()[0]
        return -1 if last is None else last

    def start(self, reports: DataFrame) -> None:
        """Count the reports known before any file; nothing happens if that was done before."""
        if self.last_epoch() >= 0:
            return
        null = F.lit(None)
        self._write("in_force", reports.groupBy("report_id").agg(F.max(_version(null, null)).alias("version")), 0)
        cells = self._epochs("in_force", 0).where("version.cell is not null").select("version.cell.*")
        self._write("counts", cells.groupBy("area", "month").agg(F.count(F.lit(1)).alias("n")), 0)
        self._write("applied", self.spark.createDataFrame([(None,)], SCHEMAS["applied"]), 0)

    def apply(self, lines: DataFrame) -> None:
        """Apply the files in ``lines`` that are not applied yet, one after another by arrival, in one pass."""
        last = self.last_epoch()
        new = lines.join(self._epochs("applied", last).select("batch_id"), "batch_id", "left_anti")
        batches = materialize(new.groupBy("batch_id").agg(F.min("arrived_at").alias("arrived_at")), "batches")
        if batches.isEmpty():
            return
        turn = F.struct("arrived_at", "batch_id").alias("turn")
        delivered = materialize(parse_lines(new).rows.groupBy("report_id", "batch_id")
                                .agg(F.max(_version(F.col("batch_id"), F.col("line_no"))).alias("version"))
                                .join(batches, "batch_id").select("report_id", turn, "version"), "delivered")
        touched = delivered.select("report_id").distinct()
        known = latest_per_key(self._epochs("in_force", last).join(touched, "report_id", "left_semi"), ["report_id"], ["version"])
        order = Window.partitionBy("report_id").orderBy(F.col("turn").asc_nulls_first())
        in_force = materialize(
            delivered.unionByName(known.withColumn("turn", F.lit(None).cast(delivered.schema["turn"].dataType)))
            .withColumn("version", F.max("version").over(order)).withColumn("before", F.lag("version.cell").over(order))
            .where(F.col("turn").isNotNull()), "in_force")

        step = lambda cell, by: F.struct(F.col(cell).alias("cell"), F.lit(by).cast("long").alias("by"))
        changes = (in_force.select("turn", F.explode(F.array(step("before", -1), step("version.cell", 1))).alias("step"))
                   .where("step.cell is not null").groupBy("turn", "step.cell.area", "step.cell.month")
                   .agg(F.sum("step.by").alias("by")).where("by != 0"))
        counts = latest_per_key(self._epochs("counts", last), ["area", "month"], ["n"])
        by_turn = Window.partitionBy("area", "month").orderBy("turn")
        revised = materialize(changes.join(counts, ["area", "month"], "left")
                              .withColumn("n_after", F.coalesce("n", F.lit(0)) + F.sum("by").over(by_turn))
                              .select("turn", F.col("turn.batch_id").alias("batch_id"), "area", "month",
                                      (F.col("n_after") - F.col("by")).alias("n_before"), "n_after"), "revised")
        self._write("in_force", in_force.groupBy("report_id").agg(F.max("version").alias("version")), last + 1)
        self._write("counts", revised.groupBy("area", "month").agg(F.max_by("n_after", "turn").alias("n")), last + 1)
        self._write("revisions", revised.drop("turn"), last + 1)
        self._write("applied", batches.select("batch_id"), last + 1)

    def counts(self) -> DataFrame:
        """The counts as they stand: ``area, month, n``."""
        return latest_per_key(self._epochs("counts", self.last_epoch()), ["area", "month"], ["n"]).where("n > 0")

    def revisions(self) -> DataFrame:
        """Every count that a file changed: ``batch_id, area, month, n_before, n_after``."""
        return self._epochs("revisions", self.last_epoch()).drop("epoch")
