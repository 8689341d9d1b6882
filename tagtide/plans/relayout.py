"""Move an existing lake into the month and day layout, as it is or repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.functions.tags import is_brace, repair_brace
from tagtide.operators.questions import lake_or_else
from tagtide.sinks.lake import with_layout, write_days
from tagtide.sources.old_lake import read_old_lake
from tagtide.sources.tables import LAKE_SCHEMA, core, read_lake_layout


def migrate(rows: DataFrame, lake_root: str) -> None:
    """Write each distinct question row once into a new lake."""
    write_days(with_layout(core(rows).distinct()), lake_root)


def adopt_old_lake(spark: SparkSession, old_root: str, lake_root: str) -> DataFrame:
    """Migrate an old lake to ``lake_root``; returns its rows as the old files hold them."""
    rows = read_old_lake(spark, old_root)
    migrate(rows, lake_root)
    return rows


def repair_lake(spark: SparkSession, lake: DataFrame, staging: DataFrame, lake_root: str) -> DataFrame:
    """Write a lake holding every question of ``lake`` and ``staging`` once; returns its rows.

    A question keeps its lake row if it has one.  Tags stored as '{a,b}' become
    'a|b'; ``origin`` says where each row came from.
    """
    best = lake_or_else(lake, staging, "staging")
    tags = F.when(is_brace("tags"), repair_brace("tags")).otherwise(F.col("tags"))
    write_days(with_layout(best.withColumn("tags", tags), "origin"), lake_root)
    return read_lake_layout(spark, lake_root, T.StructType([*LAKE_SCHEMA.fields, T.StructField("origin", T.StringType())]))
