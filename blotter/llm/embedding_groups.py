"""Groups of near-identical embeddings: spherical k-means cells, blocked cosine products.

Vectors are compared only with vectors of the same label. Exact copies are
reduced to one vector first. Spherical k-means, fitted on a bounded sample,
gives every vector a home cell. A vector also visits each later cell in which a
partner could live: if ``x`` lives in cell ``a`` and a partner ``y`` within
distance ``d`` lives in cell ``b``, then ``x.(a-b) <= d * |a-b|``, so no link is
lost at a cell border. Cells are cut into blocks of bounded size and each pair
of blocks is one matrix product in one task. A task returns one row per linked
vector (its number of links and one vector of its local group), never all pairs.

Vectors that are null, empty, zero or hold null or non-finite components, and
vectors without a label, link with nothing. Copies count as links of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.graph import component_links
from blotter.session import materialize

SAMPLE_VALUES = 1_000_000  # numbers in the sample that the cells are fitted on
BLOCK_ROWS = 4096
STRIP_ROWS = 1024


def fit_cells(sample: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit-length centres of a spherical k-means over the rows of ``sample``."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centres = unit[np.linspace(0, len(unit) - 1, min(cells, len(unit))).astype(int)]
    for _ in range(rounds):
        home = (unit @ centres.T).argmax(axis=1)
        for c in range(len(centres)):
            total = unit[home == c].sum(axis=0)
            if (length := np.linalg.norm(total)) > 0:
                centres[c] = total / length
    return centres


def local_groups(size: int, left: np.ndarray, right: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Merge ``labels`` (one per vertex, smallest wins) along the edges ``left[i], right[i]``."""
    while True:
        low = np.minimum(labels[left], labels[right])
        new = labels.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, labels, new)
        new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new


def _cells_of(distinct: DataFrame, centres: np.ndarray, reach: float) -> DataFrame:
    """One row per vector and cell it lives in (``resident``) or visits."""
    gaps = np.linalg.norm(centres[:, None] - centres[None], axis=2)
    width = centres.shape[1]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for size, part in pdf.groupby(pdf["vector"].map(len)):
                if size != width:  # vectors of another length share a cell of their own
                    yield part.assign(cell=-int(size), resident=True)
                    continue
                unit = np.stack(part["vector"].to_numpy()).astype("float64")
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                near = unit @ centres.T
                home = near.argmax(axis=1)
                visits = near[np.arange(len(unit)), home][:, None] - near <= reach * gaps[home] + 1e-9
                visits &= np.arange(len(centres)) >= home[:, None]
                rows, cells = np.nonzero(visits)
                yield part.iloc[rows].assign(cell=cells, resident=cells == home[rows])

    return distinct.mapInPandas(assign, "label long, id long, copies long, vector array<double>, cell int, resident boolean")


def _block_pairs(placed: DataFrame) -> DataFrame:
    """Send every block to each task that compares it: residents among themselves, visitors with residents."""
    counts = placed.groupBy("label", "cell").agg(
        F.ceil(F.sum(F.col("resident").cast("long")) / BLOCK_ROWS).alias("homes"),
        F.ceil(F.sum((~F.col("resident")).cast("long")) / BLOCK_ROWS).alias("guests"))
    spread = F.pmod(F.xxhash64("id"), F.when(F.col("resident"), F.col("homes")).otherwise(F.col("guests")))
    blocked = placed.join(counts.where("homes > 0"), ["label", "cell"]).withColumn("block", spread)
    homes = F.sequence(F.lit(0).cast("long"), F.col("homes") - 1)
    guests = F.when(F.col("guests") > 0, F.sequence(F.lit(1).cast("long"), F.col("guests"))).otherwise(F.array().cast("array<long>"))
    # A task is (left, right): right blocks are residents, left blocks are residents up to right, or visitors (below 0).
    as_resident = F.concat(
        F.transform(homes, lambda b: F.struct(F.least(b, F.col("block")).alias("left"), F.greatest(b, F.col("block")).alias("right"),
                                              (b < F.col("block")).alias("second"))),
        F.transform(guests, lambda g: F.struct((-g).alias("left"), F.col("block").alias("right"), F.lit(True).alias("second"))))
    as_guest = F.transform(homes, lambda b: F.struct((-F.col("block") - 1).alias("left"), b.alias("right"), F.lit(False).alias("second")))
    return (blocked.withColumn("task", F.explode(F.when(F.col("resident"), as_resident).otherwise(as_guest)))
            .select("label", "cell", "task.*", "id", "copies", "vector"))


def linked_vectors(distinct: DataFrame, centres: np.ndarray, threshold: float) -> DataFrame:
    """``id, links, root`` for every vector and task in which it has links.

    ``distinct``: ``label, id, copies, vector``. ``links`` counts the copies of
    the linked vectors; ``root`` is the smallest id of its group in the task.
    """
    reach = float(np.sqrt(2 - 2 * threshold))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        second = pdf["second"].to_numpy()
        pdf = pdf.iloc[np.argsort(second, kind="stable")]
        unit = np.stack(pdf["vector"].to_numpy())
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        ids, copies, n = pdf["id"].to_numpy(), pdf["copies"].to_numpy(), len(pdf)
        split = int(n - second.sum())
        within = pdf["left"].iat[0] == pdf["right"].iat[0]
        start = 0 if within else split
        links, order = np.zeros(n, "int64"), np.argsort(ids)
        rank = np.empty(n, "int64")
        rank[order] = np.arange(n)
        labels = np.arange(n)
        for at in range(0, n if within else split, STRIP_ROWS):
            rows, cols = np.nonzero(unit[at:min(at + STRIP_ROWS, n if within else split)] @ unit[start:].T >= threshold)
            rows, cols = rows + at, cols + start
            apart = rows != cols
            rows, cols = rows[apart], cols[apart]
            np.add.at(links, rows, copies[cols])
            if not within:
                np.add.at(links, cols, copies[rows])
            labels = local_groups(n, rank[rows], rank[cols], labels)
        linked = links > 0
        return pd.DataFrame({"id": ids[linked], "links": links[linked], "root": ids[order][labels[rank]][linked]})

    tasks = _block_pairs(_cells_of(distinct, centres, reach))
    return tasks.groupBy("label", "cell", "left", "right").applyInPandas(compare, "id long, links long, root long")


def group_embeddings(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    ``n_links``: other vectors of the label with a cosine of ``threshold`` or
    more; ``component_id``: smallest ``vec_id`` reachable over links; ``kept``:
    the one representative of each group.
    """
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = materialize(rows.where(usable).groupBy("label", "vector")
                           .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
                           .select("label", "id", "copies", "vector"), "vectors")
    width = distinct.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = (distinct.where(F.size("vector") == width[0]).orderBy(F.xxhash64("id"), "id")
              .limit(max(1, SAMPLE_VALUES // width[0])).select("vector").toPandas()["vector"])
    centres = fit_cells(np.stack(sample.to_numpy()), int(min(256, max(4, width[1] // 16384))))
    found = materialize(linked_vectors(distinct, centres, threshold), "links")
    groups = component_links(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (distinct.join(totals, "id", "left").join(groups, "id", "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (rows.join(known, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-identical embeddings of the ``embeddings`` table."""
    return group_embeddings(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
