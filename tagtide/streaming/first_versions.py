"""The first version of every question, brought up to date from new batches only.

The store holds versions in buckets of neighbouring ids.  New questions have
high ids, so a drain of the log touches a few recent buckets, whatever the age of
the store; a bucket holds at most ``width`` ids, whatever their number.  An
update reads the new batches and the touched buckets, and adds the versions that
are the first of their id so far.  A bucket that has grown in many small
steps is merged: the update writes it whole, and later ones start reading there.

An update takes effect when its line in the store's index is written, after
everything else.  A stop before that leaves versions that were truly received, so
the next update, which reads the same batches again, comes to the same result.
Files that a merge has replaced stay in place; nothing reads them any more.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.operators.validation import first_per_id
from tagtide.session import ensure_checkpoint_dir
from tagtide.sources.tables import path_exists
from tagtide.streaming import state

INDEX_SCHEMA = T.StructType([T.StructField("bucket", T.LongType()), T.StructField("merged", T.BooleanType())])
PLACE = [T.StructField("update", T.LongType()), T.StructField("bucket", T.LongType())]


def bucket_of(width: int) -> Column:
    return F.floor(F.col("id") / F.lit(width)).cast("bigint").alias("bucket")


def read_buckets(spark: SparkSession, store: str, schema: T.StructType, since: dict[int, int], until: int) -> DataFrame:
    """Stored versions of the buckets in ``since``, from the given update of each up to ``until``."""
    if not since or not path_exists(spark, f"{store}/versions"):
        return spark.createDataFrame([], schema)
    buckets = defaultdict(list)
    for bucket, update in since.items():
        buckets[update].append(bucket)
    wanted = reduce(lambda a, b: a | b, [F.col("bucket").isin(b) & (F.col("update") >= u) for u, b in buckets.items()])
    rows = spark.read.schema(T.StructType([*schema.fields, *PLACE])).parquet(f"{store}/versions")
    return rows.where(wanted & (F.col("update") <= until)).select(*schema.fieldNames())


def update_first_versions(spark: SparkSession, batches: str, store: str, schema: T.StructType, order: tuple[str, ...],
                          use: Callable[[DataFrame, int, int], None], width: int = 1 << 20, merge_after: int = 8) -> None:
    """Take the batches that arrived since the last update into ``store``.

    ``use(changes, done, last)`` is called before the update takes effect and must
    bear repetition.  ``changes`` has one row per question whose first version is
    new: the version in the columns of ``schema``, and the one it replaces in
    ``old`` (null for a new question).  ``done`` is the last batch of earlier
    updates (-1 if none), ``last`` that of this one.
    """
    ensure_checkpoint_dir(spark)
    done = state.last_batch(spark, f"{store}/index", INDEX_SCHEMA)
    done = -1 if done is None else done
    last = state.last_batch(spark, batches, schema)
    if last is None or last <= done:
        return
    new = first_per_id(state.read_between(spark, batches, schema, done, last), order).select(*schema.fieldNames()).checkpoint()
    touched = [r.bucket for r in new.select(bucket_of(width)).distinct().collect()]
    since, steps = _history(spark, store, touched)
    known = read_buckets(spark, store, schema, since, done)
    known = first_per_id(known, order).select("id", F.struct(*schema.fieldNames()).alias("old"))

    def place(parent: str = "") -> Column:
        return F.struct(*[F.col(parent + c).alias(c) for c in order])

    changes = new.join(known, "id", "left").where(F.col("old").isNull() | (place() < place("old."))).select(
        *schema.fieldNames(), "old").checkpoint()
    merged = [b for b in touched if steps.get(b, 0) >= merge_after]
    added = changes.select(*schema.fieldNames(), bucket_of(width))
    if merged:
        whole = read_buckets(spark, store, schema, {b: since[b] for b in merged}, done)
        whole = first_per_id(whole.unionByName(changes.select(*schema.fieldNames())), order)
        added = added.where(~F.col("bucket").isin(merged)).unionByName(
            whole.select(*schema.fieldNames(), bucket_of(width)).where(F.col("bucket").isin(merged)))
    (added.withColumn("update", F.lit(last).cast("bigint")).repartition("bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("update", "bucket").parquet(f"{store}/versions"))
    use(changes, done, last)
    lines = spark.createDataFrame([(b, b in merged) for b in touched], INDEX_SCHEMA).coalesce(1)
    state.write_batch(lines, f"{store}/index", last)


def _history(spark: SparkSession, store: str, touched: list[int]) -> tuple[dict[int, int], dict[int, int]]:
    """For each touched bucket: the update to read from, and the updates since."""
    if not path_exists(spark, f"{store}/index"):
        return {}, {}
    lines = spark.read.schema(T.StructType([*INDEX_SCHEMA.fields, T.StructField("batch_id", T.LongType())])).parquet(
        f"{store}/index").where(F.col("bucket").isin(touched))
    start = F.coalesce(F.max(F.when(F.col("merged"), F.col("batch_id"))), F.min("batch_id")).alias("start")
    found = lines.groupBy("bucket").agg(start, F.collect_list("batch_id").alias("updates")).collect()
    return {r.bucket: r.start for r in found}, {r.bucket: sum(u >= r.start for u in r.updates) for r in found}
