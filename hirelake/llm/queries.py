"""One function of (spark, folder) per job over the folder's tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import (
    bpe, contamination, divergence, lattice, lines, mixing, near_duplicates, neighbours, personal_data, repeats, toxicity, whitening,
)
from hirelake.llm.staging import table

#: Scores from which a document counts as toxic.
TOXIC = 0.3


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vec_id, by inner product."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from each document when sources are mixed by weight."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def near_equal_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings with equal labels and a cosine of 0.93 or more."""
    return lattice.near_equal_vectors(table(spark, folder, "embeddings"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every text encoded and decoded again."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.round_trip(table(spark, folder, "documents"), ranks)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out quarter."""
    documents = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scorer = toxicity.fit(documents, table(spark, folder, "labels"), held_out)
    scored = toxicity.score_documents(documents.select("doc_id", "text"), scorer)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings of 200 that occur again."""
    return repeats.digests(repeats.remove_repeats(table(spark, folder, "documents")))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with repeated multi-line passages kept once."""
    return lines.drop_repeated_passages(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.summarise(personal_data.find_personal_data(table(spark, folder, "documents")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document; the class id is its smallest doc_id."""
    classes = near_duplicates.near_duplicate_classes(table(spark, folder, "documents"))
    return classes.select("doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which terms."""
    return divergence.audit_sources(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a benchmark passage, and the items concerned."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return contamination.summarise(contamination.find_contamination(documents, table(spark, folder, "benchmark")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on its 32 largest principal components, each with variance 1."""
    return whitening.whiten(table(spark, folder, "embeddings"))
