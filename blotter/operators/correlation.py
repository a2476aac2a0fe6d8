"""Pearson correlation of beats' monthly count vectors.

Every pair of complete beats is scored, because the analyses rank all pairs.
Pairs are formed by a *tiled* equi-join: beats are numbered (``slot``) and cut
into blocks of ``block`` beats; each beat's vector is replicated to the block
pairs it belongs to, and the join on ``(block_i, block_j)`` meets at most
``block`` x ``block`` beats per key. That bounds every task, balances the work
over ``nb * (nb + 1) / 2`` keys, and never routes all beats through one group.
r comes from exact integer sums: ``n Sxy - Sx Sy`` over the root of
``(n Sxx - Sx^2)(n Syy - Sy^2)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.columns import exact, pearson
from blotter.session import checkpoint_dir


def _materialize(vectors: DataFrame) -> DataFrame:
    """Checkpoint the beat vectors (one small row per beat) before they are read several times.

    Both join sides and the block count read them; without this the whole
    chain from the report table would run once per read.
    """
    checkpoint_dir(vectors.sparkSession)
    return vectors.checkpoint()


def _dot(a: str, b: str) -> F.Column:
    products = F.zip_with(F.col(a), F.col(b), lambda x, y: exact(exact(x) * y))
    return F.aggregate(products, exact(F.lit(0)), lambda acc, v: exact(acc + v))


def _score(pairs: DataFrame) -> DataFrame:
    n = F.size("counts_a").cast("bigint")
    r = pearson(n, F.col("sx_a"), F.col("sx_b"), F.col("sxx_a"), F.col("sxx_b"),
                _dot("counts_a", "counts_b"))
    return pairs.select("area_a", "area_b", r.alias("r"))


def _side(vectors: DataFrame, suffix: str) -> DataFrame:
    return vectors.select(F.col("area").alias(f"area_{suffix}"), F.col("counts").alias(f"counts_{suffix}"),
                          F.col("sx").alias(f"sx_{suffix}"), F.col("sxx").alias(f"sxx_{suffix}"),
                          *[c for c in ("bi", "bj") if c in vectors.columns])


def all_pairs(vectors: DataFrame, block: int = 64) -> DataFrame:
    """r for every pair of beats with ``area_a < area_b``: ``area_a, area_b, r``.

    ``vectors`` has ``area, slot, counts, sx, sxx`` (see ``panels.area_vectors``).
    """
    vectors = _materialize(vectors)
    blocks = vectors.withColumn("_b", (F.col("slot") / block).cast("int"))
    blocks = blocks.withColumn("_nb", blocks.agg(F.max("_b")).scalar())
    left = blocks.select("*", F.col("_b").alias("bi"),
                         F.explode(F.sequence(F.col("_b"), F.col("_nb"))).alias("bj"))
    right = blocks.select("*", F.explode(F.sequence(F.lit(0), F.col("_b"))).alias("bi"),
                          F.col("_b").alias("bj"))
    pairs = (_side(left, "a").join(_side(right, "b"), ["bi", "bj"])
             .where(F.col("area_a") < F.col("area_b")))
    return _score(pairs)


def edge_pairs(vectors: DataFrame, edges: DataFrame) -> DataFrame:
    """r for the beat pairs named in an undirected edge list: ``area_a, area_b, r``.

    Edges are normalised to ``area_a < area_b`` and de-duplicated; self-edges
    and edges to beats without a vector drop out in the joins. Cost is linear
    in the number of edges.
    """
    norm = (edges.where(F.col("area_a") != F.col("area_b"))
            .select(F.least("area_a", "area_b").alias("area_a"),
                    F.greatest("area_a", "area_b").alias("area_b"))
            .distinct())
    vectors = _materialize(vectors)
    pairs = norm.join(_side(vectors, "a"), "area_a").join(_side(vectors, "b"), "area_b")
    return _score(pairs)


def top_pairs(scored: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` pairs with the largest positive r; ties to the smaller area_a, then area_b."""
    return (scored.where(F.col("r") > 0)
            .orderBy(F.col("r").desc(), "area_a", "area_b")
            .limit(k))


def both_directions(scored: DataFrame) -> DataFrame:
    """Each pair as (area, partner, r) from both ends."""
    return (scored.select(F.col("area_a").alias("area"), F.col("area_b").alias("partner"), "r")
            .unionByName(scored.select(F.col("area_b").alias("area"),
                                       F.col("area_a").alias("partner"), "r")))


def neighbors(scored: DataFrame, k: int = 3) -> DataFrame:
    """Each beat's ``k`` most correlated partners: ``area, rank, partner, r``."""
    order = Window.partitionBy("area").orderBy(F.col("r").desc(), F.col("partner").asc())
    return (both_directions(scored).where(F.col("r").isNotNull())
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("area", "rank", "partner", "r"))
