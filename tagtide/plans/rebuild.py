"""Rebuild every store and model from the raw inputs."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators.validation import split_rejects, validate_messages_strict
from tagtide.plans import loads
from tagtide.plans.history import snapshot_history
from tagtide.plans.marts import build_marts
from tagtide.sinks.lake import with_layout, write_days
from tagtide.sinks.tables import append
from tagtide.sources.tables import CORE_SCHEMA, read_lake_layout, read_loads


def rebuild_from_raw(spark: SparkSession, posts: DataFrame, pages: DataFrame, messages: DataFrame,
                     pushes: DataFrame, target: str) -> DataFrame:
    """History, staging, lake and the six models under the new folder ``target``.

    Staging takes the backfill pages first, then questions that only the message
    log holds; every staging row goes to the lake once.  Rejected items and
    messages are kept with their reason, finished tags in a new ledger.  Returns
    the monthly language counts.
    """
    def path(name: str) -> str:
        return posixpath.join(target, name)

    snapshot_history(posts, path("warehouse/questions"))
    nothing = spark.createDataFrame([], CORE_SCHEMA)
    loads.load_pages(spark, pages, nothing, path("staging"), path("ledger"), path("rejected_items"))

    judged = validate_messages_strict(messages, extra=("value",)).checkpoint()
    accepted, rejected = split_rejects(judged)
    append(rejected.select("message_id", "received_at", "reject_reason", "value"), path("rejected_messages"))
    loads.insert_new(spark, accepted, nothing, path("staging"), ["received_at", "value"], "messages")

    write_days(with_layout(read_loads(spark, path("staging"))), path("lake"))
    build_marts(spark, spark.read.parquet(path("warehouse/questions")), read_lake_layout(spark, path("lake")), pushes,
                path("warehouse"))
    return spark.read.parquet(path("warehouse/evolution_langages_par_annee"))
