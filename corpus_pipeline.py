"""From raw documents to a training corpus.

Toxic documents go, one document of each near-duplicate group stays, passages that earlier documents hold
are cut out, documents with benchmark text go, and the rest is put in an order that mixes the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.contamination import decontaminate
from tillroll.llm.mixing import mix_sources, tempered_weights
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.repeats import drop_repeats
from tillroll.llm.staging import Staging
from tillroll.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_repeats(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mix_sources(docs, tempered_weights(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeats", without_repeats),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``; each is written out before the next one reads it."""
    staging = Staging(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        docs = staging.put(stage(spark, docs, folder), name)
        if number:
            staging.drop(STAGES[number - 1][0])
    return docs
