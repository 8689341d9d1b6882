"""Stream jobs over code-hosting activity events.

Repeated deliveries carry the same ``event_id``, and an event may arrive long
after it happened.  Deduplication is Structured Streaming's own
``dropDuplicates`` on ``event_id`` without a watermark, so no late event is
ever dropped; its state is partitioned by key across the cluster and kept in
the checkpoint (a RocksDB state store provider suits very large key sets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.config import PUSH_EVENT
from tagtide.functions.time import month_start
from tagtide.sources.tables import path_exists, stream_path
from tagtide.streaming import state

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("actor_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("commit_count", T.IntegerType()),
])

REPO_COUNT_SCHEMA = T.StructType([
    T.StructField("mois", T.DateType()), T.StructField("repo_name", T.StringType()),
    T.StructField("pushes", T.LongType()),
])


def read_event_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 100) -> DataFrame:
    return (spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(stream_path(source)))


def stream_dedup_push_events(spark: SparkSession, source: str, target: str, checkpoint: str,
                             max_files_per_trigger: int = 100) -> DataFrame:
    """Append each distinct event to ``target`` exactly once; returns the table.

    The file sink commits each batch atomically with the checkpoint, so a
    restart neither loses nor repeats events.
    """
    events = read_event_stream(spark, source, max_files_per_trigger).dropDuplicates(["event_id"])
    q = (events.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(EVENT_SCHEMA).parquet(target)


def stream_push_counts_monthly(spark: SparkSession, source: str, counts: str, checkpoint: str,
                               max_files_per_trigger: int = 100) -> DataFrame:
    """Pushes per UTC month and exact repository name, each distinct push event once.

    A streaming aggregation after the streaming deduplication, in update mode:
    each micro-batch writes only the keys it changed, with their new totals,
    into its own batch partition, so a batch costs what it changed rather than
    the size of the whole table.  Readers take each key's value from its
    latest batch (``current_push_counts``).
    """
    pushes = (read_event_stream(spark, source, max_files_per_trigger)
              .where(F.col("type") == PUSH_EVENT).dropDuplicates(["event_id"]))
    agg = pushes.groupBy(month_start("created_at").alias("mois"), "repo_name").agg(
        F.count(F.lit(1)).alias("pushes"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.write_batch(batch.select("mois", "repo_name", F.col("pushes").cast("bigint")), counts, batch_id)

    q = (agg.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return current_push_counts(spark, counts)


def current_push_counts(spark: SparkSession, counts: str) -> DataFrame:
    """The latest total of every (month, repository) key over all written batches."""
    if not path_exists(spark, counts):
        return spark.createDataFrame([], REPO_COUNT_SCHEMA)
    full = T.StructType(REPO_COUNT_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    changes = spark.read.schema(full).parquet(counts)
    return (changes.groupBy("mois", "repo_name")
            .agg(F.max_by("pushes", "batch_id").cast("bigint").alias("pushes")))
