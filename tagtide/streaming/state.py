"""Tables versioned by micro-batch id, which make ``foreachBatch`` writes idempotent.

Every batch writes its output into partition ``batch_id=<n>`` with dynamic
overwrite.  Structured Streaming replays an uncommitted batch with the same id
and data, so a replay rewrites the same partition instead of adding rows.
Readers of a running table take the newest version below a given batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.sinks.tables import replace_partition
from tagtide.sources.tables import path_exists


def write_batch(df: DataFrame, path: str, batch_id: int) -> int:
    return replace_partition(df.withColumn("batch_id", F.lit(batch_id).cast("long")), path, "batch_id")


def read_before(spark: SparkSession, path: str, schema: T.StructType, batch_id: int | None) -> DataFrame:
    """All rows written by batches before ``batch_id`` (all batches when None)."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(full).parquet(path)
    if batch_id is not None:
        df = df.where(F.col("batch_id") < batch_id)
    return df.select(*schema.fieldNames())


def read_between(spark: SparkSession, path: str, schema: T.StructType, after: int, last: int) -> DataFrame:
    """The rows of batches after ``after`` up to ``last``; other batches are not read."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    wanted = (F.col("batch_id") > after) & (F.col("batch_id") <= last)
    return spark.read.schema(full).parquet(path).where(wanted).select(*schema.fieldNames())


def read_batch(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The rows of one batch; none if it wrote none."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(path).where(F.col("batch_id") == batch_id).select(*schema.fieldNames())


def last_batch(spark: SparkSession, path: str, schema: T.StructType) -> int | None:
    """The newest batch with rows, or None."""
    if not path_exists(spark, path):
        return None
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(path).select(F.max("batch_id")).first()[0]


def latest_version(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest complete version of a running table (written whole by each batch)."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(full).parquet(path)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    last = df.select(F.max("batch_id")).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    return df.where(F.col("batch_id") == last).select(*schema.fieldNames())


def add_counts(previous: DataFrame, delta: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Running counts: previous version plus this batch's counts, per key."""
    both = previous.select(*keys, value).unionByName(delta.select(*keys, value))
    return both.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))
