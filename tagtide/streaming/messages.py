"""Stream jobs over the question message log.

The log is read as a file stream and drained with ``trigger(availableNow=True)``:
every pending file is consumed in bounded micro-batches, then the query stops;
the next run sees only new files.  The checkpoint advances only after a
batch's writes, and each write is keyed by batch id, so a restart neither loses
nor duplicates rows.  The unique key never expires, so the set of stored ids
is kept in the target tables, not in the state store.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.functions.time import day
from tagtide.operators.loading import new_rows
from tagtide.operators.marts import monthly_language_counts
from tagtide.operators.validation import first_per_id, split_rejects, validate_messages_strict
from tagtide.sinks.tables import write_load
from tagtide.sources.tables import CORE_SCHEMA, core, read_loads, stream_path
from tagtide.streaming import state
from tagtide.streaming.first_versions import update_first_versions

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("delivery_attempt", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Messages that this package published also carry their place in a fetch; others read as NULL there.
STREAM_SCHEMA = T.StructType([
    *MESSAGE_SCHEMA.fields,
    T.StructField("page", T.IntegerType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
])

# What makes a version of a question the first; messages from elsewhere have no page.
VERSION_ORDER = ("received_at", "page", "page_id", "position", "value")

REJECT_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField("value", T.StringType()),
])

ORDER_FIELDS = [STREAM_SCHEMA[c] for c in VERSION_ORDER]
VERSION_SCHEMA = T.StructType([*CORE_SCHEMA.fields, *ORDER_FIELDS])
DAY_COUNT_SCHEMA = T.StructType([T.StructField("jour", T.DateType()),
                                 T.StructField("nombre_questions", T.LongType())])
MONTH_COUNT_SCHEMA = T.StructType([T.StructField("mois", T.TimestampType()), T.StructField("langage", T.StringType()),
                                   T.StructField("nombre_questions", T.LongType())])
LOADED_SCHEMA = T.StructType([T.StructField("inserted", T.LongType())])
REASON_COUNT_SCHEMA = T.StructType([T.StructField("reason", T.StringType()), T.StructField("rows", T.LongType())])


def read_message_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 100) -> DataFrame:
    return (spark.readStream.schema(STREAM_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(stream_path(source)))


def drain_messages(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Consume every pending file of a stream in bounded micro-batches, then stop.

    ``handler(batch, batch_id)`` stores each batch; the checkpoint advances
    only after it returns, so the next run sees only new files and a crash
    replays the unfinished batch with the same id.
    """
    q = (stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _judge(batch: DataFrame) -> DataFrame:
    return validate_messages_strict(batch, extra=VERSION_ORDER[1:])


def _first_accepted(judged: DataFrame) -> DataFrame:
    """First accepted version per id, by ``VERSION_ORDER``."""
    acc, _ = split_rejects(judged)
    return first_per_id(acc, VERSION_ORDER).select(*VERSION_SCHEMA.fieldNames())


def _quarantine(rejects: DataFrame, path: str, batch_id: int) -> None:
    state.write_batch(rejects.select(*REJECT_SCHEMA.fieldNames()), path, batch_id)


def stream_load_messages(spark: SparkSession, source: str, staging: DataFrame, target: str, rejects: str,
                         checkpoint: str, max_files_per_trigger: int = 100, name: str = "messages",
                         versions: str | None = None) -> DataFrame:
    """Drain the log into staging: each new question is stored once, with its first version.

    Micro-batches only collect accepted versions, in ``versions`` (by default
    beside the checkpoint), and rejects with their message id, reason and raw
    value.  When the log is drained, the first version of every id that neither
    ``staging`` (read-only here) nor ``target`` holds is inserted in one load.
    So the result does not depend on how the log is cut into files or batches.
    Stored rows never change, so a load reads only the versions received since the
    last one, and of staging only the range of their ids.  Replaying the log
    inserts nothing.  Returns the rows this and earlier runs appended.
    """
    # Batch ids restart at 0 with a new checkpoint, so load ids carry the
    # checkpoint's identity: a restart reuses its own ids, a replay gets new ones.
    load = f"{name}-{hashlib.sha1(checkpoint.encode()).hexdigest()[:12]}"
    versions = versions or f"{checkpoint.rstrip('/')}-versions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = _judge(batch).persist()
        write_load(judged.where(F.col("reject_reason").isNotNull()).select(*REJECT_SCHEMA.fieldNames()),
                   rejects, f"{load}-{batch_id}")
        state.write_batch(_first_accepted(judged), versions, batch_id)
        judged.unpersist()

    drain_messages(read_message_stream(spark, source, max_files_per_trigger), handle, checkpoint)
    loaded = f"{versions}-loaded"
    done = state.last_batch(spark, loaded, LOADED_SCHEMA)
    done = -1 if done is None else done
    last = state.last_batch(spark, versions, VERSION_SCHEMA)
    if last is not None and last > done:
        load_id = f"{load}-{last}"
        first = first_per_id(state.read_between(spark, versions, VERSION_SCHEMA, done, last), VERSION_ORDER)
        low, high = first.agg(F.min("id"), F.max("id")).first()
        stored = staging.select("id").unionByName(read_loads(spark, target, exclude=load_id).select("id"))
        inserted = write_load(core(new_rows(first, stored.where(F.col("id").between(low, high)))), target, load_id)
        state.write_batch(spark.createDataFrame([(inserted,)], LOADED_SCHEMA), loaded, last)
    return read_loads(spark, target)


def _count_first_versions(spark: SparkSession, source: str, seen: str, counts: str, checkpoint: str, max_files: int,
                          schema: T.StructType, count) -> DataFrame:
    """Drain the log, then store and return ``count`` of every question's first version so far.

    Each batch keeps its first version of every id in ``seen``.  When a question
    gets an earlier first version than before, the old one leaves the counts and
    the new one enters them, so nothing is counted over again.  ``seen`` and
    ``counts`` are versioned by batch id and belong to ``checkpoint``; a new
    checkpoint needs new state folders.
    """
    value = schema.fieldNames()[-1]

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.write_batch(_first_accepted(_judge(batch)), seen, batch_id)

    def apply(changes: DataFrame, done: int, last: int) -> None:
        left = count(changes.where(F.col("old").isNotNull()).select("old.*")).withColumn(value, -F.col(value))
        before = state.latest_version(spark, counts, schema, done + 1)
        keys = schema.fieldNames()[:-1]
        now = state.add_counts(before, count(changes).select(*schema.fieldNames()).unionByName(left), keys, value)
        state.write_batch(now.where(F.col(value) != 0), counts, last)

    drain_messages(read_message_stream(spark, source, max_files), handle, checkpoint)
    update_first_versions(spark, seen, f"{seen}-first", VERSION_SCHEMA, VERSION_ORDER, apply)
    return state.latest_version(spark, counts, schema)


def stream_daily_question_counts(spark: SparkSession, source: str, seen: str, counts: str, checkpoint: str,
                                 max_files_per_trigger: int = 100) -> DataFrame:
    """Running count of distinct accepted question ids per UTC creation day.

    An id counts once, on the day of its first version, however often it is
    redelivered or republished.
    """
    def per_day(first: DataFrame) -> DataFrame:
        return first.groupBy(day("creation_date").alias("jour")).agg(F.count(F.lit(1)).alias("nombre_questions"))

    return _count_first_versions(spark, source, seen, counts, checkpoint, max_files_per_trigger, DAY_COUNT_SCHEMA,
                                 per_day)


def stream_language_counts_monthly(spark: SparkSession, source: str, seen: str, counts: str, checkpoint: str,
                                   max_files_per_trigger: int = 100) -> DataFrame:
    """Running monthly occurrences of each language tag, over the first version of every question."""
    return _count_first_versions(spark, source, seen, counts, checkpoint, max_files_per_trigger, MONTH_COUNT_SCHEMA,
                                 monthly_language_counts)


def stream_reject_counts(spark: SparkSession, source: str, rejects: str, counts: str, checkpoint: str,
                         max_files_per_trigger: int = 100) -> DataFrame:
    """Running counts of rejected messages per reason; every row counts, redeliveries included.

    Rejected messages are kept with their reason and raw value in ``rejects``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = validate_messages_strict(batch, extra=("value",))
        rej = judged.where(F.col("reject_reason").isNotNull())
        _quarantine(rej, rejects, batch_id)
        kept = state.read_batch(spark, rejects, REJECT_SCHEMA, batch_id)
        delta = kept.groupBy(F.col("reject_reason").alias("reason")).agg(F.count(F.lit(1)).alias("rows"))
        prev = state.latest_version(spark, counts, REASON_COUNT_SCHEMA, batch_id)
        state.write_batch(state.add_counts(prev, delta, ["reason"], "rows"), counts, batch_id)

    drain_messages(read_message_stream(spark, source, max_files_per_trigger), handle, checkpoint)
    return state.latest_version(spark, counts, REASON_COUNT_SCHEMA)
