"""Operators over question tables: the history snapshot, the union, and tag rows."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.config import (BACKFILL_END, BACKFILL_START, CORE_COLUMNS, HISTORY_COLUMNS,
                            HISTORY_SINCE, LANGUAGES)
from tagtide.functions.tags import carries_any, tag_list
from tagtide.functions.time import start_of
from tagtide.sources.tables import core


def select_history(posts: DataFrame, since: _dt.datetime = HISTORY_SINCE) -> DataFrame:
    """The ten history columns of questions created at or after ``since``; NULL dates drop out."""
    return posts.where(F.col("creation_date") >= start_of(since)).select(*HISTORY_COLUMNS)


def all_questions(history: DataFrame, lake: DataFrame, since: _dt.datetime = HISTORY_SINCE,
                  with_origin: bool = False) -> DataFrame:
    """History snapshot UNION ALL lake, six core columns, every row kept.

    An id present in both sources, or in two lake files, gives one row per
    occurrence; callers that need one row per id use ``all_questions_distinct``.
    ``with_origin`` adds 'history' or 'lake'.
    """
    h = core(history.where(F.col("creation_date") >= start_of(since)))
    lk = core(lake)
    if with_origin:
        h = h.withColumn("origin", F.lit("history"))
        lk = lk.withColumn("origin", F.lit("lake"))
    return h.unionByName(lk)


def all_questions_distinct(history: DataFrame, lake: DataFrame,
                           since: _dt.datetime = HISTORY_SINCE) -> DataFrame:
    """One row per id of history and lake, the lake copy preferred."""
    return lake_or_else(lake, history.where(F.col("creation_date") >= start_of(since)), "history")


def lake_or_else(lake: DataFrame, other: DataFrame, name: str) -> DataFrame:
    """One row per id: the lake copy with the smallest ``source_file``, else the row of ``other``.

    ``origin`` is 'lake' or ``name``.  The choice is one ``min(struct(rank,
    source_file, ...))`` per id with a partial step, so ids copied many times
    shrink before the shuffle.
    """
    rest = core(other).withColumn("_rank", F.lit(1)).withColumn("_file", F.lit(None).cast("string"))
    lk = (lake.select(*CORE_COLUMNS, F.col("source_file").alias("_file"))
          .withColumn("_rank", F.lit(0)))
    both = rest.unionByName(lk)
    payload = [c for c in CORE_COLUMNS if c != "id"]
    best = both.groupBy("id").agg(F.min(F.struct("_rank", "_file", *payload)).alias("_b"))
    return best.select(
        "id", *[F.col(f"_b.{c}").alias(c) for c in payload],
        F.when(F.col("_b._rank") == 0, F.lit("lake")).otherwise(F.lit(name)).alias("origin"))


def history_lake_overlap(history: DataFrame, lake: DataFrame,
                         since: _dt.datetime = HISTORY_SINCE) -> DataFrame:
    """Ids both in the history snapshot and the lake, with how their lake copies compare.

    The lake is first reduced to one row per id (count, min/max creation date,
    null count and min/max tags), so the join sees one row per id on each side.
    """
    h = history.where(F.col("creation_date") >= start_of(since)).select(
        "id", F.col("creation_date").alias("h_cd"), F.col("tags").alias("h_tags"))
    lk = lake.groupBy("id").agg(
        F.count(F.lit(1)).alias("lake_rows"),
        F.min("creation_date").alias("cd_min"), F.max("creation_date").alias("cd_max"),
        F.count_if(F.col("creation_date").isNull()).alias("cd_nulls"),
        F.count_if(F.col("tags").isNull()).alias("tag_nulls"),
        F.min("tags").alias("tags_min"), F.max("tags").alias("tags_max"))
    j = h.join(lk, "id")
    same_creation = ((F.col("cd_nulls") == 0) & (F.col("cd_min") == F.col("h_cd"))
                     & (F.col("cd_max") == F.col("h_cd")))
    same_tags = F.when(F.col("h_tags").isNull(), F.col("tag_nulls") == F.col("lake_rows")).otherwise(
        (F.col("tag_nulls") == 0) & (F.col("tags_min") == F.col("h_tags")) & (F.col("tags_max") == F.col("h_tags")))
    return j.select("id", F.col("h_cd").alias("history_creation_date"), "lake_rows",
                    F.coalesce(same_creation, F.lit(False)).alias("same_creation"),
                    F.coalesce(same_tags, F.lit(False)).alias("same_tags"))


def question_versions(judged: DataFrame) -> DataFrame:
    """Every version of each question in the message log, with the time span in which it held.

    ``judged`` is the strictly judged log with ``publish_time`` and ``value``.
    Redeliveries, and changes in keys other than the question's fields, start no
    version; a return to earlier values does.  The last version has no end.
    """
    by_id = Window.partitionBy("id").orderBy("publish_time", "value")
    fields = F.struct(*[c for c in CORE_COLUMNS if c != "id"])
    starts = (judged.where(F.col("reject_reason").isNull())
              .withColumn("_before", F.lag(fields).over(by_id))
              .withColumn("_first", F.row_number().over(by_id) == 1)
              .where(F.col("_first") | ~F.col("_before").eqNullSafe(fields)))
    return starts.select(
        "id", F.row_number().over(by_id).cast("int").alias("version"), *[c for c in CORE_COLUMNS if c != "id"],
        F.col("publish_time").alias("valid_from"), F.lead("publish_time").over(by_id).alias("valid_to"))


def question_tag_rows(questions: DataFrame) -> DataFrame:
    """One row per element of ``tags`` split on '|': NULL gives none, '' one empty tag."""
    return questions.select("id", "creation_date", F.explode(tag_list("tags")).alias("tag"))


def tagged_between(questions: DataFrame, tags: Iterable[str] = LANGUAGES,
                   start: _dt.datetime = BACKFILL_START, end: _dt.datetime = BACKFILL_END) -> DataFrame:
    """Rows created in ``start``..``end`` (inclusive) carrying at least one wanted tag.

    One pass for all tags: each qualifying row appears once however many wanted
    tags it has.  The time bounds reach the Parquet scan.
    """
    wanted = list(tags)
    return (questions
            .where((F.col("creation_date") >= start_of(start)) & (F.col("creation_date") <= start_of(end)))
            .where(carries_any("tags", wanted)))


def last_complete_month(questions: DataFrame) -> _dt.date:
    """First day of the last month that the questions cover to its end (1970-01-01 without dates)."""
    newest = questions.agg(F.max(F.to_date("creation_date"))).first()[0]
    if newest is None:
        return _dt.date(1970, 1, 1)
    following = newest + _dt.timedelta(days=1)
    return newest.replace(day=1) if following.day == 1 else (newest.replace(day=1) - _dt.timedelta(days=1)).replace(day=1)
