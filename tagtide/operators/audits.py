"""Audits of the lake, the staging table, landed pages and the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions import json as J
from tagtide.functions.rows import evaluate_once
from tagtide.functions.tags import is_brace, repair_brace
from tagtide.functions.time import day
from tagtide.sources.pages import parse_pages


def lake_manifest(lake: DataFrame) -> DataFrame:
    """Per month folder: files, rows, distinct ids, distinct UTC days and extra copies."""
    g = lake.groupBy("date").agg(
        F.count_distinct("source_file").alias("files"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"), F.count_distinct(day("creation_date")).alias("days"))
    return g.select("date", "files", "rows", "distinct_ids", "days",
                    (F.col("rows") - F.col("distinct_ids")).alias("extra_copies"))


def lake_duplicates(lake: DataFrame) -> DataFrame:
    """Ids stored in two or more lake rows, the files holding them, and whether the copies agree.

    Copies agree when the smallest and largest struct of their values are equal
    (NULL equal to NULL), which needs no per-id collection of the rows.
    """
    v = F.struct("title", "creation_date", "tags", "score", "answer_count")
    g = lake.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set("source_file")).alias("files"),
        F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    return g.where(F.col("rows") >= 2).select("id", "rows", "files",
                                              F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def staging_lake_reconciliation(staging: DataFrame, lake: DataFrame) -> DataFrame:
    """Per UTC day: distinct ids in staging and in the lake, staging ids missing from the lake
    and lake ids unknown to staging.  Days with zero on one side are kept."""
    def days(df: DataFrame, side: str) -> DataFrame:
        return df.select("id", day("creation_date").alias("day"), F.lit(side).alias("side"))

    both = days(staging, "s").unionByName(days(lake, "l")).where(F.col("id").isNotNull())
    held = both.groupBy("id").agg(F.collect_set(F.when(F.col("side") == "s", F.struct("day"))).alias("s"),
                                  F.collect_set(F.when(F.col("side") == "l", F.struct("day"))).alias("l"))
    rows = held.select(F.explode(F.concat(
        F.transform("s", lambda d: F.struct(d["day"].alias("day"), F.lit(1).alias("s"), F.lit(0).alias("l"),
                                            (F.size("l") == 0).cast("int").alias("alone"))),
        F.transform("l", lambda d: F.struct(d["day"].alias("day"), F.lit(0).alias("s"), F.lit(1).alias("l"),
                                            (F.size("s") == 0).cast("int").alias("alone"))))).alias("r")).select("r.*")
    return rows.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.sum("s").alias("staging_ids"), F.sum("l").alias("lake_ids"),
        F.sum(F.col("s") * F.col("alone")).alias("missing_in_lake"),
        F.sum(F.col("l") * F.col("alone")).alias("extra_in_lake"))


def repair_brace_tags(staging: DataFrame) -> DataFrame:
    """Staging rows whose tags were stored as '{a,b}', with their '|'-joined form."""
    return staging.where(is_brace("tags")).select("id", "tags", repair_brace("tags").alias("repaired"))


def page_fetch_audit(pages: DataFrame) -> DataFrame:
    """Per fetch run and tag: pages, ok, failed and unreadable pages, items, paging end and quota."""
    p = parse_pages(pages)
    g = p.groupBy("run_id", "tag").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("ok").alias("ok_pages"),
        F.count_if(F.col("status") != 200).alias("error_pages"),
        F.count_if((F.col("status") == 200) & ~F.col("ok")).alias("malformed_pages"),
        F.sum(F.when(F.col("ok"), F.size("items")).otherwise(F.lit(0))).cast("bigint").alias("items"),
        F.max("page").alias("last_page"),
        F.max(F.when(F.col("ok"), F.struct("page", "has_more"))).alias("_last_ok"),
        F.min(F.when(F.col("ok"), F.col("quota_remaining"))).alias("min_quota"))
    return g.select("run_id", "tag", "pages", "ok_pages", "error_pages", "malformed_pages", "items",
                    F.col("last_page").cast("int"), F.col("_last_ok.has_more").alias("last_has_more"),
                    F.col("min_quota").cast("bigint"))


def message_redelivery_report(messages: DataFrame) -> DataFrame:
    """Per question id: deliveries, distinct message ids, distinct versions and first/last receipt."""
    d = messages.withColumn("_v", J.parse("value"))
    d = evaluate_once(d.select("message_id", "value", "received_at",
                               J.get_long("_v", "question_id", J.DOC).alias("question_id")))
    d = d.where(F.col("question_id").isNotNull())
    return d.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("message_id").alias("messages"),
        F.count_distinct("value").alias("versions"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))


def ingest_lag_daily(judged: DataFrame) -> DataFrame:
    """Per UTC publishing day: messages, median and maximum lag after creation, and late arrivals.

    ``judged`` is the strict judgement of the log carrying ``publish_time``.
    Each message id counts once (a redelivery keeps id, value and publish
    time).  The median is the smallest lag with at least half of the day's
    messages at or below it.  Counts per day and hour of lag show in which hour
    it lies; only the lags of that hour are then put in order, so no task sorts
    all lags of a busy day.
    """
    acc = judged.where(F.col("reject_reason").isNull())
    per_msg = (acc.groupBy("message_id")
               .agg(F.min(F.struct("publish_time", "creation_date")).alias("_m"))
               .select(day(F.col("_m.publish_time")).alias("day"),
                       (F.unix_seconds(F.col("_m.publish_time")) - F.unix_seconds(F.col("_m.creation_date")))
                       .alias("lag")))
    per_lag = (per_msg.where(F.col("day").isNotNull()).groupBy("day", "lag").agg(F.count(F.lit(1)).alias("c"))
               .withColumn("hour", F.floor(F.col("lag") / 3600)))
    by_day = Window.partitionBy("day")
    per_hour = per_lag.groupBy("day", "hour").agg(
        F.sum("c").alias("in_hour"), F.max("lag").alias("longest"),
        F.sum(F.when(F.col("lag") > 86400, F.col("c")).otherwise(F.lit(0))).alias("late_in_hour"))
    hours = per_hour.select(
        "day", "hour", "in_hour", (F.sum("in_hour").over(by_day.orderBy("hour")) - F.col("in_hour")).alias("before"),
        F.sum("in_hour").over(by_day).alias("messages"), F.max("longest").over(by_day).alias("max_lag"),
        F.sum("late_in_hour").over(by_day).alias("late"))
    middle = hours.where((F.col("before") * 2 < F.col("messages"))
                         & ((F.col("before") + F.col("in_hour")) * 2 >= F.col("messages"))).drop("in_hour")
    upto = F.col("before") + F.sum("c").over(by_day.orderBy("lag"))
    return (per_lag.join(middle, ["day", "hour"]).withColumn("upto", upto)
            .where(F.col("upto") * 2 >= F.col("messages"))
            .groupBy("day", "messages", "max_lag", "late").agg(F.min("lag").alias("median_lag"))
            .select("day", "messages", "median_lag", "max_lag", "late"))


def pending_backfill_tags(pages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Tags with landed backfill pages that the ledger does not list (exact comparison)."""
    p = pages.where(F.col("tag").isNotNull())
    pending = p.join(ledger.select("tag").distinct(), "tag", "left_anti")
    return pending.groupBy("tag").agg(F.count(F.lit(1)).alias("pages"), F.count_distinct("run_id").alias("runs"))
