"""Readers for the stored tables.

A *table root* is a folder holding one Parquet dataset per table, named
``<table>.parquet``.  Readers select the columns they need so that Parquet
column pruning applies from the first operator on.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


CORE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("creation_date", T.TimestampType()),
    T.StructField("tags", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("answer_count", T.LongType()),
])

LAKE_SCHEMA = T.StructType(CORE_SCHEMA.fields + [
    T.StructField("date", T.DateType()),
    T.StructField("day", T.DateType()),
])

# Partition column of folders that loads are appended to.
LOAD_ID = T.StructField("load_id", T.StringType())

LEDGER_SCHEMA = T.StructType([T.StructField("tag", T.StringType())])


def table_path(root: str, name: str) -> str:
    return posixpath.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder, or an empty typed table on a first run."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def core(df: DataFrame, *further: str) -> DataFrame:
    """The six core question columns, in order, with their canonical types, then ``further`` ones."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CORE_SCHEMA.fields], *further)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The public questions table (or its snapshot)."""
    return read_table(spark, root, "question_history")


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """The lake as read back: core columns plus its month folder ``date`` and ``source_file``."""
    return read_table(spark, root, "lake_questions")


def read_staging(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Staging's core columns, optionally only ``start <= creation_date < end`` (pushed to the scan)."""
    df = core(read_table(spark, root, "staging_questions"))
    return _in_range(df, start, end)


def read_staging_jdbc(spark: SparkSession, url: str, table: str, properties: dict, lower_id: int,
                      upper_id: int, partitions: int, start=None, end=None) -> DataFrame:
    """Staging read from a relational table, split into ``partitions`` id ranges read in parallel.

    The time range filter is pushed into each range query.
    """
    df = spark.read.jdbc(url, table, column="id", lowerBound=lower_id, upperBound=upper_id,
                         numPartitions=partitions, properties=properties)
    return _in_range(core(df), start, end)


def _in_range(df: DataFrame, start, end) -> DataFrame:
    from tagtide.functions.time import start_of
    if start is not None:
        df = df.where(F.col("creation_date") >= start_of(start))
    if end is not None:
        df = df.where(F.col("creation_date") < start_of(end))
    return df


def read_push_activity(spark: SparkSession, root: str) -> DataFrame:
    """The hand-maintained monthly push tally: ``mois, langage, nb_push``."""
    return read_table(spark, root, "push_activity").select("mois", "langage", "nb_push")


def read_push_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "push_events")


def read_repo_languages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "repo_languages")


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_pages")


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "queue_messages")


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Tags whose backfill has finished; a missing ledger lists nothing."""
    return read_or_empty(spark, path, LEDGER_SCHEMA).select("tag")


def read_lake_layout(spark: SparkSession, lake_root: str, schema: T.StructType = LAKE_SCHEMA) -> DataFrame:
    """A lake written in the ``date=<month>/day=<day>`` layout, with both partition columns.

    Filters on ``date`` or ``day`` prune folders.  A lake that does not exist
    yet reads as empty.
    """
    if not path_exists(spark, lake_root):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", lake_root).parquet(lake_root)
            .select(*schema.fieldNames()))


def stream_path(path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a one-name glob."""
    base = posixpath.basename(path.rstrip("/"))
    if base.endswith(".parquet") and "{" not in base:
        return posixpath.join(posixpath.dirname(path.rstrip("/")), "{" + base + "}")
    return path


def read_loads(spark: SparkSession, path: str, schema: T.StructType = CORE_SCHEMA,
               only: str | None = None, exclude: str | None = None) -> DataFrame:
    """Rows appended to a staging folder, which is partitioned by ``load_id``.

    ``only`` keeps one load, ``exclude`` drops one (a batch being replayed must
    not see its own earlier partial write).  A missing folder reads as empty.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    full = T.StructType([f for f in schema.fields if f != LOAD_ID] + [LOAD_ID])
    df = spark.read.schema(full).parquet(path)
    if only is not None:
        df = df.where(F.col("load_id") == only)
    if exclude is not None:
        df = df.where(F.col("load_id") != exclude)
    return df.select(*schema.fieldNames())
