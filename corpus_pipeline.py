"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it
keeps, with their columns; the last returns the packed pieces. ``run`` writes
every stage's result to the checkpoint folder and starts the next from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import mixing, packing, simhash, surrogates, toxicity
from blotter.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return toxicity.keep_clean(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of SimHash near-duplicates."""
    return simhash.keep_one_per_group(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data in their texts."""
    return surrogates.replace_personal_data(docs, surrogates.surrogate_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 1024."""
    return packing.pack_documents(docs, packing.rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), "stage")
    return docs
