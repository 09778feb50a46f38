"""Corpus jobs: each applies one operator to whole tables of a folder.

Every function takes a session and the folder holding one ``<name>.parquet`` per
table, and returns a row per document (or conversation)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemetrics.llm import chat_format, exact_dedup, filter_audit, license_scan, line_dedup, ngram_join, pii, quality_rules, sharding, source_mix, toxicity
from lakemetrics.llm.bpe import BpeColumns
from lakemetrics.llm.text import filled, staged, words

SHARDS = 40
VIRTUAL_SLOTS = 4096


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts; the row with the largest identifier stays."""
    found = exact_dedup.find_copies(_table(spark, folder, "documents"), keep="largest")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("sha256").alias("text_sha256"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in each document, with coverage and span."""
    return license_scan.find_licenses(_table(spark, folder, "documents"))


def find_private(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and spans."""
    found = pii.find_private(_table(spark, folder, "documents"), pii.CandidateModel(spark))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    certain = F.filter("spans", lambda s: s.kind.isin(*pii.CERTAIN))
    counts = [F.size(F.filter("spans", lambda s: s.kind == k)).cast("long").alias(f"n_{k}") for k in pii.CERTAIN]
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share three quarters of their five-word shingles."""
    return ngram_join.near_copies(_table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in shards of nearly equal bytes, through a stored slot map."""
    text = F.encode(filled(F.col("text")), "UTF-8")
    records = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    ).withColumn("virtual_slot", sharding.virtual_slot(F.col("doc_id"), F.col("text_crc32"), slots=VIRTUAL_SLOTS))
    records = staged(records, "shard-records")
    slot_map = staged(sharding.plan_map(sharding.slot_sizes(records), SHARDS), "slot-map")
    return sharding.place(records, slot_map, "doc_id", "text_crc32", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    size = F.size(words(F.col("text")))
    taken = source_mix.mix_counts(_table(spark, folder, "documents"), size)
    return taken.withColumn("taken", F.col("copies") * F.col("size")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def _measured(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("lang").alias("stratum"), quality_rules.measures(F.col("text")).alias("m"))


def _good(labels: DataFrame) -> DataFrame:
    return labels.where("quality = 1").select("doc_id")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of each document and whether it stays; cutoffs by language."""
    measured = staged(_measured(_table(spark, folder, "documents")), "quality-measures")
    cutoffs = quality_rules.safe_cutoffs(measured, _good(_table(spark, folder, "labels")))
    return quality_rules.judged(measured, cutoffs).select("doc_id", "m.*", "base_failed", "kept")


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order of the filters."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    failures = filter_audit.document_failures(docs, labels)
    return filter_audit.audit(failures, "ABCDE")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic.  A quarter of them, chosen by a hash of the
    identifier, is held out: its labels are never learned."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.learn(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def strip_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that many documents of their source share."""
    return line_dedup.drop_boilerplate(_table(spark, folder, "documents"), "source", "text")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Each conversation (conv_id, turn, role, text) as one training text, described by
    what reads back from it.  A turn answers the one before it, so every conversation
    is a tree with one branch."""
    at = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    key = F.coalesce(F.col("conv_id").cast("string"), F.lit("none"))
    messages = conversations.withColumn("at", at).select(
        F.col("conv_id").alias("tree"),
        F.concat_ws("/", key, "at").alias("node"),
        F.when(F.col("at") > 1, F.concat_ws("/", key, F.col("at") - 1)).alias("parent"),
        F.lit(0.0).alias("score"), "role", "text",
    )
    formatted = chat_format.format_trees(staged(messages, "chat-messages"), best=None).withColumn(
        "turns", chat_format.read_turns(F.col("formatted"))
    )
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = chat_format.read_loss(F.col("formatted"), F.col("loss"))
    return formatted.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def encode_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    bpe = BpeColumns(spark, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = _table(spark, folder, "documents").select("doc_id", bpe.encode("text").alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )
