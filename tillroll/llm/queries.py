"""Jobs over a folder that holds ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import contamination, embedding_duplicates, html_text, language_model, licences
from tillroll.llm import mixing, near_duplicates, nearest_vectors, repeats, toxicity, whitening


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, compared by four words at a time."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), words=4)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text."""
    return contamination.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mixture that lifts small sources."""
    docs = _table(spark, folder, "documents")
    return mixing.mixture_order(docs, mixing.tempered_weights(docs))


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a language model of the documents."""
    return language_model.perplexity_report(_table(spark, folder, "documents"))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return embedding_duplicates.duplicate_vectors(_table(spark, folder, "embeddings"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in its first whitened components."""
    return whitening.whitened_vectors(_table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document repeats from earlier ones."""
    return repeats.repeats_report(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents name."""
    return licences.licence_notices(_table(spark, folder, "documents"))
