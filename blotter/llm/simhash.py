"""SimHash near-duplicates found by generalised pigeonhole search.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the
hashes of the text's word shingles. Fingerprints within ``max_bits`` differing
bits are linked. To find them without comparing all pairs, correlated bits are
grouped into partitions and every partition gets its own threshold, so that the
thresholds sum to ``max_bits - partitions + 1``: any linked pair then agrees
within the threshold of at least one partition. Dynamic programming picks the
thresholds with the least estimated work, from a bounded sample of fingerprints.
Probing looks up each partition value and its variants within the threshold;
the full distance is verified inside the join. Equal fingerprints are reduced
to one before the search, so a large group of copies costs nothing there.

A null or empty text has fingerprint zero and is linked like any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.graph import component_links
from blotter.session import materialize

SAMPLE_FINGERPRINTS = 3000
SHINGLE_WORDS = 3
MAX_BITS = 3
HASHES_AT_ONCE = 100_000
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as an unsigned number; zero without words."""
    tokens = WORD.findall((text or "").encode("utf-8", "replace").translate(LOWER))
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[min(words, len(tokens)) - 1:] - 1).tolist()
    ones = np.zeros(64, "int64")
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(stops), HASHES_AT_ONCE):
        hashes = [digest(line[a:b], 42) for a, b in zip(starts[at:at + HASHES_AT_ONCE], stops[at:at + HASHES_AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, "<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > len(stops), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits`` (the fingerprint as a signed long) of every row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            prints = np.array([fingerprint(t, words) for t in pdf["text"]], "u8")
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "bits": prints.view("i8")})

    # ids travel as text: next to a null, pandas would round large numbers
    return (docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(run, "doc_id string, bits long")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def correlated_partitions(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the 64 columns of ``bits`` (0/1) into groups of correlated bits of nearly equal size."""
    centred = bits - bits.mean(axis=0)
    scale = np.sqrt((centred ** 2).sum(axis=0))
    likeness = np.abs(centred.T @ centred) / np.maximum(np.outer(scale, scale), 1e-9)
    np.fill_diagonal(likeness, 0)
    free, groups = list(range(64)), []
    for left in range(parts, 0, -1):
        size = len(free) // left
        group = [max(free, key=lambda b: likeness[b, free].max())]
        while len(group) < size:
            group.append(max((b for b in free if b not in group), key=lambda b: likeness[b, group].mean()))
        free = [b for b in free if b not in group]
        groups.append(group)
    return groups


def plan_search(sample: np.ndarray, rows: int, max_bits: int = MAX_BITS) -> list[tuple[int, list[int]]]:
    """Partition masks with the changes to probe, for the least estimated work.

    The work of a partition at a threshold is its number of probes plus the
    candidate pairs expected among ``rows`` fingerprints, estimated from the
    partition distances between the sampled fingerprints.
    """
    bits = np.unpackbits(sample.astype("<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little").astype("float64")
    pairs = max(1, len(bits) * (len(bits) - 1))
    best: tuple[float, list] = (float("inf"), [])
    for parts in range(2, max_bits + 2):
        groups = correlated_partitions(bits, parts)
        costs = []
        for group in groups:
            own = bits[:, group]
            ones = own.sum(axis=1)
            apart = ones[:, None] + ones[None] - 2 * own @ own.T
            row = {-1: 0.0}
            for t in range(max_bits + 1):
                ball = sum(comb(len(group), k) for k in range(t + 1))
                share = max(((apart <= t).sum() - len(bits)) / pairs, ball / 2.0 ** len(group))
                row[t] = float(rows) * ball + float(rows) ** 2 * share / 2
            costs.append(row)
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for row in costs:
            step: dict[int, tuple[float, list[int]]] = {}
            for total, (cost, chosen) in plans.items():
                for t, more in row.items():
                    if cost + more < step.get(total + t, (float("inf"),))[0]:
                        step[total + t] = (cost + more, [*chosen, t])
            plans = step
        cost, chosen = plans[max_bits - parts + 1]
        if cost < best[0]:
            best = (cost, [(g, t) for g, t in zip(groups, chosen) if t >= 0])
    as_long = lambda positions: int(np.array([sum(1 << p for p in positions)], "u8").view("i8")[0])
    return [(as_long(group), [as_long(flip) for k in range(t + 1) for flip in combinations(group, k)]) for group, t in best[1]]


def linked_fingerprints(distinct: DataFrame, plan: list[tuple[int, list[int]]], max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``src, dst`` of ids whose fingerprints differ in at most ``max_bits`` bits.

    ``distinct``: ``id, bits`` with no fingerprint twice.
    """
    def keyed(variants: bool) -> DataFrame:
        keys = [F.struct(F.lit(part).alias("part"), F.col("bits").bitwiseAND(F.lit(mask)).bitwiseXOR(F.lit(flip)).alias("value"))
                for part, (mask, flips) in enumerate(plan) for flip in (flips if variants else [0])]
        return distinct.select("id", "bits", F.explode(F.array(*keys)).alias("key")).select("id", "bits", "key.*")

    index, probes = keyed(False).alias("a"), keyed(True).alias("b")
    near = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= max_bits
    return (index.join(probes, (F.col("a.part") == F.col("b.part")) & (F.col("a.value") == F.col("b.value"))
                       & (F.col("a.bits") < F.col("b.bits")) & near)
            .select(F.col("a.id").alias("src"), F.col("b.id").alias("dst")))


def group_documents(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``)."""
    prints = materialize(fingerprints(docs, words), "prints")
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("id")), "distinct")
    rows = distinct.count()
    sample = distinct.orderBy(F.xxhash64("bits"), "bits").limit(SAMPLE_FINGERPRINTS).select("bits").toPandas()["bits"]
    shown = F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint")
    if rows < 2:
        return prints.join(distinct, "bits").select("doc_id", shown, F.col("id").alias("component_id"))
    plan = plan_search(sample.to_numpy("int64").view("u8"), rows, max_bits)
    groups = component_links(linked_fingerprints(distinct, plan, max_bits))
    labels = distinct.join(groups, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(labels, "bits").select("doc_id", shown, "component_id")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return group_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group one row stays, that with the smallest ``doc_id``.

    Ids may be missing or repeated: only the texts decide which rows form a group.
    """
    # Written once, so that the rows keep their numbers.
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = group_documents(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "_row")
    kept = (groups.join(rows.select("_row", order.alias("order")), "_row")
            .groupBy("component_id").agg(F.min("order").alias("first")).select(F.col("first._row").alias("_row")))
    return rows.join(kept, "_row", "left_semi").drop("_row")
