"""Connected components of an undirected graph held as DataFrames.

Alternating star contraction: the large-star step links every larger neighbour
of a vertex to the smallest vertex it knows, the small-star step does the same
with the smaller neighbours. The edge list never grows, and after a few rounds
it consists of stars whose centres are the smallest vertices of their
components. The loop ends when a round changes no edge, however many rounds
that takes. Every round is written to the checkpoint folder, so lineage stays
short and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import materialize


def _point_to_smallest(edges: DataFrame) -> DataFrame:
    """Replace each edge ``(src, dst)`` by a link from ``dst`` to the smallest neighbour of ``src``."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    return edges.join(smallest, "src")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (_point_to_smallest(both).where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    linked = _point_to_smallest(edges)
    hubs = linked.select("src", F.col("low").alias("dst"))
    rest = linked.where(F.col("dst") != F.col("low")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return hubs.unionByName(rest).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Number of edges and an order-free checksum of them."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def component_links(edges: DataFrame) -> DataFrame:
    """Map every linked vertex but the smallest of each component to that smallest vertex.

    ``edges``: ``src, dst`` (either direction, repeats and loops allowed).
    Returns ``id, component``; vertices that are absent are their own component.
    """
    stars = materialize(edges.where(F.col("src") != F.col("dst"))
                        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                        .distinct(), "edges")
    before = _digest(stars)
    while before[0]:
        stars = materialize(_small_star(_large_star(stars)), "stars")
        after = _digest(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("src").alias("id"), F.col("dst").alias("component"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex id of its component.

    ``vertices``: ``id``; ``edges``: ``src, dst`` (either direction, repeats
    allowed). Returns ``id, component``. Edges naming unknown vertices or
    themselves are ignored.
    """
    ids = materialize(vertices.select("id").distinct(), "vertices")
    known = (edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
             .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return (ids.join(component_links(known), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``size``: the number of vertices sharing each component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("id", "component", "size")
