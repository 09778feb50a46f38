"""From raw documents to token ids, in stages that each write their result.

Each stage takes (spark, docs, folder of tables) and returns the documents that it
leaves; the next one reads them back from Parquet, so a lost executor never costs more
than one stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.llm import exact_dedup, ngram_join, quality_rules, source_mix
from lakemetrics.llm.bpe import BpeColumns
from lakemetrics.llm.text import staged, words


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject; cutoffs by language."""
    return quality_rules.drop_rejected(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts, leave the one with the smallest identifier."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by shared word sequences, leave the one with the smallest identifier."""
    return ngram_join.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw the sources by weight; a document drawn twice is there twice."""
    return source_mix.mix(docs, F.size(words(F.col("text"))))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and their number."""
    bpe = BpeColumns(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = docs.select("doc_id", "source", bpe.encode("text").alias("token_ids"))
    return ids.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality rules", keep_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; the result is the last stage's."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
