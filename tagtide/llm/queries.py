"""The corpus operators over a table root, with their production settings.

Each function takes ``(spark, table_root)`` and covers the whole ``documents``
table (``doc_id``, ``text`` and any other columns).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.rows import evaluate_once
from tagtide.llm import (clustering, decontamination, language_model, licenses, line_dedup, packing, repetition,
                         reply_trees, resharding, simhash, token_counts, toxicity)
from tagtide.session import new_run_dir


def table(spark: SparkSession, table_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_root}/{name}.parquet")


def _share(buckets: int) -> Column:
    """A number from 0 to ``buckets`` - 1 that stays with a doc_id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(buckets))


def reshard_documents(spark: SparkSession, table_root: str) -> DataFrame:
    """Grow a layout of 12 hashed shards to 16 equal ones and list what each new shard holds."""
    path = new_run_dir(spark, "shards")
    docs = table(spark, table_root, "documents")
    resharding.reshard(docs, F.pmod(F.xxhash64("doc_id"), F.lit(12)), 12, 16, path, changed_only=False)
    # The crc is taken from the files as written.
    narrow = resharding.read_shards(docs, path).select(
        "doc_id", resharding.text_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        "shard", "_old", "_run", "_rank")
    return resharding.with_slots(narrow).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), F.col("_old").alias("old_shard"))


def judge_repetition(spark: SparkSession, table_root: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition.repetition_report(table(spark, table_root, "documents"))


def count_tokens(spark: SparkSession, table_root: str) -> DataFrame:
    """Byte and token counts of every document."""
    return token_counts.token_counts(table(spark, table_root, "documents"))


def pack_documents(spark: SparkSession, table_root: str) -> DataFrame:
    """Every document's pieces and their places in windows of 1024 tokens."""
    return packing.pack(table(spark, table_root, "documents"))


def find_licenses(spark: SparkSession, table_root: str) -> DataFrame:
    """License phrases and labels of every document."""
    return licenses.license_labels(table(spark, table_root, "documents"))


def score_toxicity(spark: SparkSession, table_root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out from learning."""
    quarter = _share(4)
    scores = toxicity.toxicity_scores(table(spark, table_root, "documents"), table(spark, table_root, "labels"),
                                      learn=quarter.isin(0, 3), calibrate=quarter == 1)
    return scores.select("doc_id", F.coalesce(quarter == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, table_root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, table_root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_shared_lines(spark: SparkSession, table_root: str) -> DataFrame:
    """How many lines each document loses, and a digest of the text that stays."""
    kept = line_dedup.drop_shared_lines(table(spark, table_root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def score_language(spark: SparkSession, table_root: str) -> DataFrame:
    """Language model and word frequency scores of every document; a tenth is held out from training."""
    return language_model.language_scores(table(spark, table_root, "documents"), held_out=_share(10) == 0)


def find_benchmark_passages(spark: SparkSession, table_root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item they cover."""
    return decontamination.benchmark_matches(
        table(spark, table_root, "documents"), table(spark, table_root, "benchmark")).drop("row")


def cluster_embeddings(spark: SparkSession, table_root: str) -> DataFrame:
    """Cluster, distance and centroid digest of every usable vector."""
    return clustering.cluster_vectors(table(spark, table_root, "embeddings"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from the formatted text.

    ``turns`` has ``conv_id, turn, role, text``.  Turns and learned text are
    given as counts and SHA-256 digests, so that a lost or altered character shows.
    """
    messages, replies = reply_trees.replies_in_order(turns)
    chats = evaluate_once(reply_trees.conversations(messages, replies).select("leaf.conv_id", "segments"))
    read = evaluate_once(chats.select("conv_id", reply_trees.formatted().alias("chat"),
                                      reply_trees.learned_text().alias("learned")))
    read = read.withColumn("turns", reply_trees.read_turns(F.col("chat")))
    line = F.lit("\n")
    spelled = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line)), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(spelled.cast("binary"), 256).alias("turns_sha256"),
                       F.length("learned").cast("bigint").alias("loss_chars"),
                       F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                       F.length("chat").cast("bigint").alias("formatted_chars"))
