"""From raw documents to packed training sequences.

Toxic documents go, one document of each near-duplicate class stays, secrets
are masked, sources are mixed to their target weights, and what is left is
packed. Each stage's result is written and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.llm import mixing, near_duplicates, packing, secret_scan, toxicity
from sensorflow.sources.tables import read_table
from sensorflow.workspace import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not score as toxic by a model of the labels in `sf_dir`."""
    return toxicity.without_toxic(docs, sf_dir)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_duplicates.one_of_each(docs, run_dir(spark, "near_duplicates"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return secret_scan.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample of the documents with the target weights of source, language and topic."""
    return mixing.sample_mixture(docs, run_dir(spark, "mixing"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents' pieces with their token ids and places in training sequences."""
    return packing.pack_for_training(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`; the packed pieces, which
    `packing.training_sequences` puts together."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, f"pipeline/{name}")
        result = stage(spark, docs, sf_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
