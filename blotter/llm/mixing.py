"""Mix sources to target sizes by entropy balancing.

Each source gets a target number of words. Document rates stay as close to 1 as
the targets allow, in relative entropy, and never exceed ``MAX_COPIES``: the
solution is ``min(MAX_COPIES, exp(slope * size))`` with one slope for each
source, found by Newton iterations on the convex dual problem. Every iteration
is a grouped sum over the number of documents per source and size, which holds
the same information as the documents and is far smaller.

Rates become whole copies in three steps: sizes share their source's running
total of copies, what is still missing is made up by single sizes that fit, and
the documents of a size share its copies by a hash of their id. Reruns agree.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.session import materialize

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
TOLERANCE = 1e-6
DOCS_IN_A_GROUP = 10_000


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE) -> DataFrame:
    """Add ``target`` to ``sources`` (``source, source_size``, one row each).

    The sources, by code point and null last, take the weights in turn and share
    ``share`` times the total size by weight. No target exceeds ``MAX_COPIES``
    times its source's size; the excess goes to the others by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1))
               .withColumn("limit", MAX_COPIES * F.col("source_size"))
               .withColumn("fill", F.col("limit") / F.col("weight")))
    # Sources fill up in the order of limit / weight; level: words per unit of weight if all before are full.
    order = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(Window.partitionBy()) - before) / left
    levelled = weighed.withColumn("level", level)
    final = F.min_by(F.when(F.col("fill") > F.col("level"), F.col("level")),
                     F.when(F.col("fill") > F.col("level"), F.col("fill"))).over(Window.partitionBy())
    return levelled.select("source", "source_size",
                           F.least(F.col("limit").cast("double"), F.coalesce(F.col("weight") * final, F.col("limit"))).alias("target"))


def _rate() -> Column:
    return F.when(F.col("full"), F.lit(float(MAX_COPIES))).otherwise(
        F.least(F.lit(float(MAX_COPIES)), F.exp(F.col("slope") * F.col("size") / F.col("scale"))))


def document_rates(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """``source, size, docs, rate`` and the source's figures: rates whose words meet each source's target.

    ``cells``: ``source, size, docs`` (documents of a source with that size).
    """
    words = F.col("docs") * F.col("size")
    scales = cells.groupBy("source").agg(F.coalesce(F.sum(words * F.col("size")) / F.nullif(F.sum(words), F.lit(0)), F.lit(1.0)).alias("scale"),
                                         F.min(F.when(F.col("size") > 0, F.col("size"))).alias("shortest"))
    t, s = targets.alias("t"), scales.alias("s")
    # A source below its size has a slope under 0, where Newton steps from 0 never overshoot; else the root
    # lies between 0 and the slope at which the shortest document reaches the limit.
    state = materialize(
        t.join(s, F.col("t.source").eqNullSafe(F.col("s.source")))
        .select("t.*", "scale", (F.col("target") >= MAX_COPIES * F.col("source_size")).alias("full"), F.lit(0.0).alias("slope"),
                F.when(F.col("target") < F.col("source_size"), float("-inf")).otherwise(0.0).alias("low"),
                F.when(F.col("target") < F.col("source_size"), 0.0)
                .otherwise(F.coalesce(log(MAX_COPIES) * F.col("scale") / F.col("shortest"), F.lit(0.0))).alias("high")), "slopes")

    def rated(state: DataFrame) -> DataFrame:
        return (cells.alias("c").join(state.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source")))
                .select("s.*", "size", "docs").withColumn("rate", _rate()))

    names = ["source", "source_size", "target", "scale", "full", "slope", "low", "high"]
    while True:
        taken = F.sum(words * F.col("rate"))
        gain = F.sum(F.when(F.col("rate") < MAX_COPIES, words * F.col("rate") * F.col("size") / F.col("scale")).otherwise(0.0))
        at = rated(state).groupBy(*names).agg(taken.alias("taken"), gain.alias("gain"))
        over = F.col("taken") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("slope")), F.when(over, F.col("slope")).otherwise(F.col("high"))
        newton = F.col("slope") - (F.col("taken") - F.col("target")) / F.nullif(F.col("gain"), F.lit(0.0))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        miss = F.when(F.col("full"), 0.0).otherwise(F.abs(F.col("taken") - F.col("target")) / F.greatest("target", F.lit(1.0)))
        step = materialize(
            at.withColumn("low", low).withColumn("high", high).withColumn("miss", miss)
            .withColumn("slope", F.when(F.col("miss") <= TOLERANCE, F.col("slope")).when(inside, newton)
                        .otherwise((F.col("low") + F.col("high")) / 2)), "slopes")
        worst = step.agg(F.max("miss")).first()[0]
        state = step.select(*names)
        if worst is None or worst <= TOLERANCE:
            return rated(state).select("source", "source_size", "target", "size", "docs", "rate")


def _whole_copies(rates: DataFrame) -> DataFrame:
    """Add ``copies``: whole copies for each source and size, whose words come near the target."""
    own = Window.partitionBy("source")
    running = F.sum(F.col("docs") * F.col("rate")).over(own.orderBy("size").rowsBetween(Window.unboundedPreceding, 0))
    cells = (rates.withColumn("running", F.round(running))
             .withColumn("copies", (F.col("running") - F.coalesce(F.lag("running").over(own.orderBy("size")), F.lit(0.0))).cast("long"))
             .withColumn("copies", F.greatest(F.lit(0), F.least("copies", MAX_COPIES * F.col("docs")))))
    for _ in range(3):  # each pass leaves less than the gap between two neighbouring sizes
        missing = F.round("target").cast("long") - F.sum(F.col("copies") * F.col("size")).over(own)
        room = F.when(F.col("missing") > 0, MAX_COPIES * F.col("docs") - F.col("copies")).otherwise(F.col("copies"))
        fits = (F.col("size") > 0) & (F.col("size") <= F.abs("missing")) & (room > 0)
        change = F.least(room, F.floor(F.abs("missing") / F.col("size"))) * F.signum("missing").cast("long")
        cells = (cells.withColumn("missing", missing).withColumn("chosen", F.max(F.when(fits, F.col("size"))).over(own))
                 .withColumn("copies", F.when(F.col("size") == F.col("chosen"), F.col("copies") + change).otherwise(F.col("copies"))))
    return cells.drop("running", "missing", "chosen")


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE) -> DataFrame:
    """``doc_id, size, source_size, target, copies, taken`` for every row of ``docs`` (``doc_id, text, source``).

    ``size`` counts the words (0 for a null text); ``taken = copies * size``.
    """
    sizes = materialize(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))
                                    .cast("long").alias("size")), "sizes")
    cells = materialize(sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")), "cells")
    sources = cells.groupBy("source").agg(F.sum(F.col("docs") * F.col("size")).alias("source_size"))
    targets = source_targets(sources, weights, share)
    plan = materialize(_whole_copies(document_rates(cells, targets)), "copies")

    # Documents of one size get the same number of copies, or one more for those first in the order of a hash.
    # Large sizes are cut into groups, so that no task ranks an unbounded number of documents.
    group = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("docs") / DOCS_IN_A_GROUP))
    planned = (sizes.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.size") == F.col("p.size")))
               .select("doc_id", "d.source", "d.size", "source_size", "target", "docs", "copies").withColumn("group", group))
    key = ["source", "size", "group"]
    extra = F.col("copies") % F.col("docs")
    share_up_to = F.floor(extra * F.sum("members").over(Window.partitionBy("source", "size").orderBy("group")) / F.col("docs"))
    groups = (planned.groupBy(*key, "docs", "copies").agg(F.count(F.lit(1)).alias("members")).withColumn("up_to", share_up_to)
              .withColumn("more", F.col("up_to") - F.coalesce(F.lag("up_to").over(Window.partitionBy("source", "size").orderBy("group")), F.lit(0)))
              .select(*[F.col(k).alias(f"g_{k}") for k in key], "more"))
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    return (planned.withColumn("rank", rank)
            .join(groups, F.col("source").eqNullSafe(F.col("g_source")) & (F.col("size") == F.col("g_size")) & (F.col("group") == F.col("g_group")))
            .withColumn("copies", F.floor(F.col("copies") / F.col("docs")) + (F.col("rank") <= F.col("more")).cast("long"))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mix_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it. Ids may be missing or repeated."""
    # A row is known by its whole content, which doesn't change between runs; equal rows add up their copies.
    keyed = docs.withColumn("_key", F.sha2(F.to_json(F.struct(*docs.columns)), 256))
    copies = (mix_documents(keyed.select(F.col("_key").alias("doc_id"), "text", "source")).where("copies > 0")
              .groupBy(F.col("doc_id").alias("_key")).agg(F.sum("copies").cast("int").alias("_copies")))
    return (keyed.dropDuplicates(["_key"]).join(copies, "_key")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns))
