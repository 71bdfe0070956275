"""From collected documents to training tokens, stage by stage.

``STAGES`` lists (name, function) in order.  A function takes the session, the
documents left by the stage before it and the folder of the other tables; every
result is written as Parquet and read again, so a failed stage can be repeated
without those before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import bpe, lines, mixing, near_duplicates, toxicity
from hirelake.llm.queries import TOXIC
from hirelake.llm.staging import staged, table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose nearest labelled examples are toxic go."""
    scorer = toxicity.fit(docs, table(spark, folder, "labels"), F.lit(False))
    scored = toxicity.score_documents(docs, scorer)
    return scored.filter(F.col("score") < TOXIC).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages of several lines that stood in an earlier document go."""
    return lines.drop_repeated_passages(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mixture takes it; the last copy may be a part of its words."""
    return mixing.mixed_texts(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, in place of the text."""
    to_ids = bpe.encoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", "source", "lang", to_ids("text").alias("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
