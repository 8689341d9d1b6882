"""Merge the many small files of a lake's day folders into few large ones.

Merged days are written to a work folder first and replace the day folders from
there.  A run that stops in between has lost nothing: the next one replaces the
same days again from the work folder before it looks for more.  Days with nothing
to merge keep their files untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tagtide.session import ensure_checkpoint_dir
from tagtide.sinks.lake import write_parallelism
from tagtide.sinks.tables import append
from tagtide.sources.tables import read_or_empty

MAX_BYTES = 128 << 20
STEP_SCHEMA = T.StructType([T.StructField("step", T.StringType()), T.StructField("merge", T.LongType()),
                            T.StructField("tasks", T.LongType())])


def day_files(spark: SparkSession, lake_root: str) -> DataFrame:
    """``day, files, bytes``: the number and size of the data files of each day folder, from listings alone."""
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
              .load(lake_root).select(F.regexp_extract("path", "/day=([^/]+)/", 1).alias("day"), "length"))
    return listed.groupBy(F.expr("try_cast(day AS date)").alias("day")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def compact_lake(spark: SparkSession, lake_root: str, work: str, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Leave each day's rows in as few files as ``max_bytes`` allows.

    ``work`` holds merged days until they have replaced their folders, and must stay
    the same for all runs over a lake.  Returns ``jour, rows, files_before,
    files_after`` for every day.
    """
    ensure_checkpoint_dir(spark)
    before = day_files(spark, lake_root).checkpoint()
    steps = {r.step: r for r in read_or_empty(spark, f"{work}/steps", STEP_SCHEMA).groupBy("step").agg(
        F.max(F.struct("merge", "tasks")).alias("last")).select("step", "last.*").collect()}
    merge = steps["done"].merge if "done" in steps else 0
    if "written" in steps and steps["written"].merge > merge:
        merge = steps["written"].merge
        _replace_days(spark, lake_root, work, merge, steps["written"].tasks)
    # Merged files pack better than small ones, so a day may need even fewer files next time.
    while tasks := _write_merged(spark, lake_root, work, merge + 1, max_bytes):
        merge += 1
        _replace_days(spark, lake_root, work, merge, tasks)
    rows = spark.read.parquet(lake_root).groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    old = before.select("day", F.col("files").alias("files_before"))
    new = day_files(spark, lake_root).select("day", F.col("files").alias("files_after"))
    same = [F.col("r.day").eqNullSafe(F.col(f"{side}.day")) for side in ("o", "n")]
    return rows.alias("r").join(old.alias("o"), same[0]).join(new.alias("n"), same[1]).select(
        F.col("r.day").cast("date").alias("jour"), "rows", "files_before", "files_after")


def _log(spark: SparkSession, work: str, step: str, merge: int, tasks: int) -> None:
    append(spark.createDataFrame([(step, merge, tasks)], STEP_SCHEMA).coalesce(1), f"{work}/steps")


def _write_merged(spark: SparkSession, lake_root: str, work: str, merge: int, max_bytes: int) -> int:
    """Write the days that have too many files to the work folder; returns the tasks used, 0 if there is no such day."""
    # Rows are shared out by a hash, so files differ a little in size.
    pieces = F.ceil(F.col("bytes") * 1.05 / max_bytes)
    days = day_files(spark, lake_root).withColumn("pieces", pieces).where(F.col("day").isNotNull() & (F.col("files") > F.col("pieces")))
    # One small row per day.
    first = F.sum("pieces").over(Window.orderBy("day")) - F.col("pieces")
    plan = days.select("day", "pieces", first.alias("first")).collect()
    if not plan:
        return 0
    tasks = max(write_parallelism(spark), max(r.pieces for r in plan))
    wanted = spark.createDataFrame(plan, "day date, pieces bigint, first bigint")
    rows = spark.read.parquet(lake_root).where(F.col("day").isin([r.day for r in plan]))
    # Pieces of one day have numbers in a row, so no two of them meet in a task.
    piece = F.pmod(F.xxhash64("id"), F.col("pieces"))
    placed = rows.join(F.broadcast(wanted), "day").withColumn("task", ((F.col("first") + piece) % tasks).cast("int"))
    # Kept without day folders: this copy is read once, as a whole.
    placed.drop("pieces", "first").write.mode("overwrite").parquet(f"{work}/merge={merge}")
    _log(spark, work, "written", merge, tasks)
    return tasks


def _replace_days(spark: SparkSession, lake_root: str, work: str, merge: int, tasks: int) -> None:
    """Replace day folders by their merged rows, with one file per day and task."""
    rows = spark.read.parquet(f"{work}/merge={merge}").repartitionById(tasks, "task").sortWithinPartitions("day", "id")
    (rows.drop("task").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date", "day")
     .parquet(lake_root))
    _log(spark, work, "done", merge, tasks)
