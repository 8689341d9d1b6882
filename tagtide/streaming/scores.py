"""Newest known scores and answer counts, from fetched pages and the message stream.

Loading keeps a question as it was first seen.  Every later item or message about
it is a sighting with a time; the latest one tells how the question stands now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.functions import json as J
from tagtide.sinks.tables import materialize
from tagtide.sources.pages import flatten_pages
from tagtide.streaming import state
from tagtide.streaming.messages import drain_messages, read_message_stream

SIGHTING_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("seen_at", T.TimestampType()),
                                T.StructField("score", T.LongType()), T.StructField("answer_count", T.LongType())])


def sightings(rows: DataFrame, item: str, root: str, time: str) -> DataFrame:
    """``id, seen_at, score, answer_count`` of every row whose item has all three as whole numbers."""
    seen = rows.select(J.get_long(item, "question_id", root).alias("id"), F.col(time).alias("seen_at"),
                       J.get_long(item, "score", root).alias("score"), J.get_long(item, "answer_count", root).alias("answer_count"))
    return seen.dropna(subset=["id", "score", "answer_count"])


def latest() -> Column:
    """The last sighting; of those at the same time the one with the larger numbers."""
    return F.max(F.struct("seen_at", "score", "answer_count")).alias("last")


def refresh_scores(spark: SparkSession, staging: DataFrame, pages: DataFrame, messages: str, seen: str, target: str,
                   checkpoint: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Write staging's ids with their newest score and answer count to ``target``; returns that table.

    Each micro-batch stores the questions whose latest sighting it changed in
    ``seen``, which belongs to ``checkpoint``.  Questions never seen again keep their
    stored numbers and a NULL ``seen_at``.  Staging itself is not changed.
    """
    log = read_message_stream(spark, messages, max_files_per_trigger).select("publish_time", J.parse("value").alias("v"))
    changed = sightings(log, "v", J.DOC, "publish_time").groupBy("id").agg(latest()).select("id", "last.*")

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.write_batch(batch.select(*SIGHTING_SCHEMA.fieldNames()), seen, batch_id)

    drain_messages(changed, handle, checkpoint, "update")
    fetched = sightings(flatten_pages(pages, keep_variant=True), "item_v", J.ITEM, "fetched_at")
    last = fetched.unionByName(state.read_before(spark, seen, SIGHTING_SCHEMA, None)).groupBy("id").agg(latest())
    known = F.col("last").isNotNull()
    materialize(staging.join(last, "id", "left").select(
        "id", F.when(known, F.col("last.score")).otherwise(F.col("score")).alias("score"),
        F.when(known, F.col("last.answer_count")).otherwise(F.col("answer_count")).alias("answer_count"),
        F.col("last.seen_at").alias("seen_at")), target)
    return spark.read.parquet(target)
