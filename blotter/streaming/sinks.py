"""Exactly-once micro-batch sinks and stream sources over table folders.

Every streaming job here writes each micro-batch with ``foreachBatch`` into
``<out>/epoch=<batch id>`` with overwrite. When a query restarts from its
checkpoint, Spark replays at most the last unfinished batch under the same id,
which then replaces its own folder: output is neither duplicated nor lost.
Readers fold the epochs (latest value per key, or a sum of deltas).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.sources.tables import SCHEMAS


def source(spark: SparkSession, path: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files at ``path`` with the table's declared schema.

    ``path`` may be a folder that new files land in, a single-file table or a
    glob. A plain path is passed as a glob naming exactly that path, which the
    file source accepts for a single file as well as for a folder.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = path.rstrip("/")
    if not any(ch in path for ch in "*?[{"):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def epoch_writer(out: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch to its own epoch folder."""
    def write(batch: DataFrame, epoch: int) -> None:
        result = prepare(batch) if prepare else batch
        result.write.mode("overwrite").parquet(f"{out.rstrip('/')}/epoch={epoch}")
    return write


def start(df: DataFrame, out: str, checkpoint: str, output_mode: str = "append",
          prepare: Callable[[DataFrame], DataFrame] | None = None,
          available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start ``df`` into epoch folders under ``out`` with its checkpoint at ``checkpoint``.

    ``available_now`` processes what has arrived and stops (a scheduled
    incremental run); otherwise the query keeps running every few seconds.
    """
    writer = (df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(epoch_writer(out, prepare)))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_epochs(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All epochs written under ``out`` with an ``epoch`` column; empty when none."""
    try:
        return spark.read.parquet(out)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER" in str(err):
            return spark.createDataFrame([], f"{schema}, epoch int")
        raise


def latest_per_key(epochs: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For update-mode outputs: each key's values from the latest epoch that wrote it."""
    last = F.max_by(F.struct(*values), "epoch")
    return (epochs.groupBy(*keys).agg(last.alias("_v"))
            .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]))
