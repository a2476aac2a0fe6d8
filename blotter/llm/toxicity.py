"""A toxicity classifier that scores neutral mentions of groups fairly.

Words, word beginnings and word endings are the features, each present or not.
A bounded sample of labelled documents picks the features that tell toxic from
clean ones, then fits a logistic regression to them. For every sampled document
that mentions a group, the mention is swapped for another group of its kind, and
the fit is penalised for any change of the score: a group's name then carries no
weight of its own, whatever the labels suggest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import materialize

SAMPLE_ROWS = 20_000  # labelled documents that the classifier is fitted on
FEATURES = 800
LEAST_DOCUMENTS = 3
REJECT_AT = 0.7
RIDGE, FAIRNESS = 0.1, 100.0
WORDS_REMEMBERED = 300_000
WORD = re.compile(r"[^\W\d_]+")

# Words that name groups of people; each is swapped for the next of its line.
GROUPS = """
women men
woman man
girls boys
black white asian
african european american
christian muslim jewish hindu buddhist
christians muslims jews hindus buddhists
gay straight lesbian bisexual
immigrants citizens refugees natives
old young
disabled deaf blind
frauen männer
christen muslime juden
schwarze weiße
femmes hommes
chrétiens musulmans juifs
mujeres hombres
cristianos musulmanes judíos
"""
SWAPS = {a: b for line in GROUPS.split("\n") if line for names in [line.split()] for a, b in zip(names, names[1:] + names[:1])}


def word_set(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def word_features(word: str) -> list[str]:
    """The word itself, its beginnings (``abc-``) and its endings (``-abc``)."""
    return [word, *(f"{word[:n]}-" for n in range(3, min(7, len(word)))), *(f"-{word[-n:]}" for n in range(3, min(7, len(word))))]


class Vectoriser:
    """The numbers of the chosen features that occur in a set of words."""

    def __init__(self, chosen: list[str]):
        self.number = {f: i for i, f in enumerate(chosen)}
        self.known: dict[str, tuple[int, ...]] = {}

    def __call__(self, words: set[str]) -> list[int]:
        if len(self.known) > WORDS_REMEMBERED:
            self.known.clear()
        found: set[int] = set()
        for word in words:
            numbers = self.known.get(word)
            if numbers is None:
                numbers = self.known[word] = tuple(self.number[f] for f in word_features(word) if f in self.number)
            if numbers:
                found.update(numbers)
        return sorted(found)


def choose_features(sample: DataFrame) -> list[str]:
    """The features that are most telling for toxic documents, over ``sample`` (``text, toxic``)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())

        def table() -> pd.DataFrame:
            names = list(counts[0].keys() | counts[1].keys())
            return pd.DataFrame({"feature": pd.Series(names, dtype=object), "clean": [counts[0][f] for f in names], "toxic": [counts[1][f] for f in names]})

        for pdf in batches:
            for text, toxic in zip(pdf["text"], pdf["toxic"]):
                counts[int(toxic)].update({f for w in word_set(text) for f in word_features(w)})
                if len(counts[0]) + len(counts[1]) > 500_000:
                    yield table()
                    counts[0].clear(), counts[1].clear()
        yield table()

    sums = sample.mapInPandas(count, "feature string, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    sizes = sample.agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    excess = F.log((F.col("toxic") + 0.1) / (sizes["toxic"] + 1.0)) - F.log((F.col("clean") + 0.1) / (sizes["clean"] + 1.0))
    best = (sums.where((F.col("toxic") >= LEAST_DOCUMENTS) & (excess > 1))
            .orderBy((F.col("toxic") * excess).desc(), "feature").limit(FEATURES))
    return sorted({r["feature"] for r in best.select("feature").collect()})


def fit_weights(rows: list[list[int]], swapped: list[list[int] | None], toxic: np.ndarray, width: int) -> tuple[np.ndarray, float]:
    """Newton's method for the penalised logistic regression; returns weights and intercept."""
    x = np.zeros((len(rows), width + 1), "float32")
    x[:, width] = 1
    for i, numbers in enumerate(rows):
        x[i, numbers] = 1
    pairs = [i for i, s in enumerate(swapped) if s is not None and s != rows[i]]
    change = x[pairs]
    for k, i in enumerate(pairs):
        change[k, :width] = 0
        change[k, rows[i]] += 1
        change[k, swapped[i]] -= 1
        change[k, width] = 0
    penalty = np.diag(np.append(np.full(width, RIDGE), 1e-6)) + FAIRNESS * (change.T @ change).astype("float64")
    weights = np.zeros(width + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - toxic) + penalty @ weights
        curvature = (x.T * (p * (1 - p)).astype("float32")) @ x + penalty
        step = np.linalg.solve(curvature, gradient)
        step *= min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights[:width], float(weights[width])


def held_out() -> Column:
    """Rows whose labels the classifier never sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


class Classifier:
    """Scores texts from 0 to 1; small enough to be sent to every task."""

    def __init__(self, chosen: list[str], weights: np.ndarray, intercept: float):
        self.vectorise, self.weights, self.intercept = Vectoriser(chosen), weights, intercept

    def __call__(self, texts: Iterable[str | None]) -> np.ndarray:
        sums = np.array([self.weights[self.vectorise(word_set(t))].sum() for t in texts], "float64") + self.intercept
        return 1 / (1 + np.exp(-np.clip(sums, -500, 500)))


def fit_classifier(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Learn from ``labels`` (``doc_id, toxic``) of ``docs`` (``doc_id, text``), except for the held-out third of the ids.

    Without a toxic and a clean label every score is the share of toxic labels, or 0.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    # The labels are broadcast: there are at most SAMPLE_ROWS.
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic"), "labelled")
    chosen = choose_features(sample)

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectorise = Vectoriser(chosen)
        for pdf in batches:
            words = [word_set(t) for t in pdf["text"]]
            named = [w & SWAPS.keys() for w in words]
            yield pd.DataFrame({"toxic": pdf["toxic"], "found": [vectorise(w) for w in words],
                                "swapped": [vectorise(w - n | {SWAPS[g] for g in n}) if n else None for w, n in zip(words, named)]})

    rows = sample.mapInPandas(numbered, "toxic int, found array<int>, swapped array<int>").toPandas()
    toxic = rows["toxic"].to_numpy("float64")
    if chosen and 0 < toxic.sum() < len(toxic):
        return Classifier(chosen, *fit_weights([list(f) for f in rows["found"]], [None if s is None else list(s) for s in rows["swapped"]], toxic, len(chosen)))
    share = toxic.mean() if len(toxic) else 0.0
    return Classifier(chosen, np.zeros(len(chosen)), float(np.log((share + 1e-9) / (1 - share + 1e-9))))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs`` (``doc_id, text``), learnt as ``fit_classifier`` says.

    Null and empty texts get the score of a text without words; repeated rows
    and rows without an id are scored each on their own.
    """
    classify = fit_classifier(docs, labels)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "score": classify(pdf["text"])})

    # ids travel as text: next to a null, pandas would round large numbers
    return (docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(score, "doc_id string, score double")
            .withColumn("doc_id", F.col("doc_id").cast("long"))
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT_AT).cast("int").alias("predicted")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_clean(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier does not reject, with all their columns.

    Each row is judged by its own text, also where ids are missing or shared.
    """
    classify, text = fit_classifier(docs, labels), docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(classify(batch.column(text).to_pylist()) < REJECT_AT))

    # Numbered for the while, as columns may have any name.
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    return plain.mapInArrow(clean, plain.schema).toDF(*docs.columns)
