"""Full-replacement and append writes of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tagtide.sources.tables import path_exists


def materialize(df: DataFrame, target: str) -> int:
    """Replace the table at ``target`` with ``df`` and return the number of rows written.

    The count is observed while writing, so the data is read once.
    """
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(target)
    return int(obs.get["rows"])


def append(df: DataFrame, target: str) -> int:
    """Append ``df`` to the table at ``target`` and return the number of rows written."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(target)
    return int(obs.get["rows"])


def replace_partition(df: DataFrame, target: str, column: str) -> int:
    """Replace only the ``column`` partitions that ``df`` holds (dynamic overwrite).

    A replayed batch writes the same partition again, so retries are idempotent.
    """
    obs = Observation()
    (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(target))
    return int(obs.get["rows"])


def write_load(df: DataFrame, target: str, load_id: str) -> int:
    """Write one load's rows into partition ``load_id=<id>`` of a staging folder.

    Writing the same load again replaces its partition, so a retried or
    replayed load never stores a row twice.
    """
    return replace_partition(df.withColumn("load_id", F.lit(load_id)), target, "load_id")


def add_missing(df: DataFrame, target: str, keys: Sequence[str]) -> int:
    """Append the rows of ``df`` that its loads do not hold yet; returns the rows written.

    ``df`` has a ``load_id``, which partitions ``target``, and ``keys`` that tell
    the rows of a load apart.  Stored rows are never replaced or removed, so any
    part of earlier loads may be written again.  Only the partitions of the loads
    in ``df`` are read.
    """
    spark = df.sparkSession
    if path_exists(spark, target):
        loads = [r.load_id for r in df.select("load_id").distinct().collect()]
        kinds = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in ["load_id", *keys])
        stored = spark.read.schema(kinds).parquet(target).where(F.col("load_id").isin(loads))
        df = df.join(stored, ["load_id", *keys], "left_anti").select(*df.columns)
    obs = Observation()
    (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").partitionBy("load_id").parquet(target))
    return int(obs.get["rows"])
