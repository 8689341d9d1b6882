"""What became of the questions that the daily fetches published.

Fetched pages and the message log are read as two streams and meet in one
streaming aggregation: per question the earliest publication and the earliest
receipt.  No watermark closes a question, so a message that turns up months later
still changes its outcome.  Each micro-batch writes the questions it changed; the
earliest times of all writes are the result, which repeated batches don't alter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.functions import json as J
from tagtide.sources.pages import flatten_pages
from tagtide.sources.tables import stream_path
from tagtide.streaming import state
from tagtide.streaming.messages import drain_messages, read_message_stream

PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("run_id", T.LongType()), T.StructField("tag", T.StringType()),
    T.StructField("page", T.IntegerType()), T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("body", T.StringType()),
])

TIMES_SCHEMA = T.StructType([T.StructField("question_id", T.LongType()), T.StructField("published_at", T.TimestampType()),
                             T.StructField("received_at", T.TimestampType())])


def published(pages: DataFrame) -> DataFrame:
    """``question_id, published_at`` of every item of the daily fetches that has a whole-number id."""
    items = flatten_pages(pages.where(F.col("tag").isNull()), keep_variant=True)
    return items.select(J.get_long("item_v", "question_id").alias("question_id"), F.col("fetched_at").alias("published_at"))


def received(messages: DataFrame) -> DataFrame:
    """``question_id, received_at`` of every message that names a question, valid otherwise or not."""
    parsed = messages.select("received_at", J.parse("value").alias("v"))
    return parsed.select(J.get_long("v", "question_id", J.DOC).alias("question_id"), "received_at")


def outcomes(times: DataFrame, late_after: str = "24 hours") -> DataFrame:
    """``question_id, published_at, received_at, outcome`` of every published question."""
    first = times.groupBy("question_id").agg(F.min("published_at").alias("published_at"), F.min("received_at").alias("received_at"))
    late = F.col("received_at") > F.col("published_at") + F.expr(f"INTERVAL {late_after}")
    outcome = F.when(F.col("received_at").isNull(), "lost").when(late, "late").otherwise("delivered")
    return first.where(F.col("published_at").isNotNull()).withColumn("outcome", outcome)


def delivery_audit(spark: SparkSession, pages: str, messages: str, times: str, checkpoint: str,
                   max_files_per_trigger: int = 100) -> DataFrame:
    """Drain both streams and tell delivered, late and lost questions apart.

    ``times`` and ``checkpoint`` belong together; a later run takes up only new
    files.
    """
    fetched = (spark.readStream.schema(PAGE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
               .parquet(stream_path(pages)))
    log = read_message_stream(spark, messages, max_files_per_trigger)
    both = published(fetched).withColumn("received_at", F.lit(None).cast("timestamp")).unionByName(
        received(log).withColumn("published_at", F.lit(None).cast("timestamp")))
    earliest = both.where(F.col("question_id").isNotNull()).groupBy("question_id").agg(
        F.min("published_at").alias("published_at"), F.min("received_at").alias("received_at"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.write_batch(batch.select(*TIMES_SCHEMA.fieldNames()), times, batch_id)

    drain_messages(earliest, handle, checkpoint, "update")
    return outcomes(state.read_before(spark, times, TIMES_SCHEMA, None))
