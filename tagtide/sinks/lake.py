"""Exports of staging questions into the lake's ``date=<month>/day=<day>/`` layout.

Writes use dynamic partition overwrite, so an export replaces exactly the day
folders it writes and leaves every other day intact; a rerun of the same day
is idempotent.  Rows are range-partitioned on ``(day, id)`` before writing:
each task writes few day folders, and a very busy day is split across tasks
instead of landing in one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.config import EXPORT_END, EXPORT_START
from tagtide.functions.time import day, month_start, start_of
from tagtide.sources.tables import core


def with_layout(questions: DataFrame, *further: str) -> DataFrame:
    """Core and ``further`` columns plus ``date`` (first day of the UTC month) and ``day`` (the UTC date)."""
    rows = core(questions, *further)
    return rows.withColumn("date", month_start("creation_date")).withColumn("day", day("creation_date"))


def on_day(questions: DataFrame, d: _dt.date) -> DataFrame:
    """Rows whose UTC calendar day is ``d``, as a pushable half-open timestamp range."""
    nxt = d + _dt.timedelta(days=1)
    return questions.where((F.col("creation_date") >= start_of(d)) & (F.col("creation_date") < start_of(nxt)))


def in_range(questions: DataFrame, start: _dt.date = EXPORT_START, end: _dt.date = EXPORT_END) -> DataFrame:
    """Rows with ``start <= creation_date < end``; date bounds never cut a day in two."""
    return questions.where((F.col("creation_date") >= start_of(start)) & (F.col("creation_date") < start_of(end)))


def write_parallelism(spark) -> int:
    """Tasks for a partitioned write: at least the shuffle partitions and four per core.

    An explicit count is not coalesced by adaptive execution, which would
    otherwise shrink a small but many-folder write to a couple of tasks.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, 4 * spark.sparkContext.defaultParallelism)


def _by_day(rows: DataFrame, max_records_per_file: int):
    n = write_parallelism(rows.sparkSession)
    return (rows.repartitionByRange(n, "day", "id").sortWithinPartitions("day", "id").write
            .option("maxRecordsPerFile", max_records_per_file).partitionBy("date", "day"))


def write_days(rows: DataFrame, lake_root: str, max_records_per_file: int = 1_000_000) -> None:
    """Write laid-out rows, replacing only the ``(date, day)`` folders they touch."""
    (_by_day(rows, max_records_per_file).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .parquet(lake_root))


def add_to_days(rows: DataFrame, lake_root: str, max_records_per_file: int = 1_000_000) -> None:
    """Write laid-out rows beside those that their day folders already hold."""
    _by_day(rows, max_records_per_file).mode("append").parquet(lake_root)


def export_day(staging: DataFrame, lake_root: str, d: _dt.date) -> DataFrame:
    """Export one UTC day of staging into the lake; an empty day writes nothing.

    Returns the exported rows (core columns, ``date``, ``day``).
    """
    rows = with_layout(on_day(staging, d))
    if not rows.isEmpty():
        write_days(rows, lake_root)
    return rows


def export_days(staging: DataFrame, lake_root: str, days: DataFrame) -> None:
    """Re-export every day listed in ``days`` (a ``day`` column) from staging in one write.

    The earliest and latest listed day bound the staging scan (pushed to
    Parquet), and a semi join on the distinct days keeps exactly those days.
    """
    wanted = days.select("day").where(F.col("day").isNotNull()).distinct()
    lo, hi = wanted.agg(F.min("day"), F.max("day")).first()
    if lo is None:
        return
    span = (F.col("creation_date") >= start_of(lo)) & (F.col("creation_date") < start_of(hi + _dt.timedelta(days=1)))
    rows = with_layout(staging.where(span)).join(wanted, "day", "left_semi")
    if not rows.isEmpty():
        write_days(rows, lake_root)


def export_months(staging: DataFrame, lake_root: str, start: _dt.date = EXPORT_START,
                  end: _dt.date = EXPORT_END) -> DataFrame:
    """Bulk-export ``[start, end)`` into month and day folders; returns the manifest.

    The manifest has one row per month written: ``month, rows, days``.  Months
    without rows get no folder; days outside the range keep their files.
    """
    rows = with_layout(in_range(staging, start, end))
    write_days(rows, lake_root)
    return manifest(rows)


def manifest(rows: DataFrame) -> DataFrame:
    """Months being exported, each with its rows and distinct days: ``month, rows, days``."""
    return export_manifest(rows)


def export_manifest(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.col("date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("day").alias("days"))
