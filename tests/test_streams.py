"""Stream jobs: a restart after new files loses and duplicates nothing, and a replay changes nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tagtide.oracles import ORACLE_SQL
from tagtide.sources.tables import read_staging
from tagtide.streaming import messages as ms
from tagtide.streaming import pushes as ps
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, table_root

ROOT = "sf0.01"


def _land_in_two_parts(spark, table: str, order_col: str):
    """Copy a table into a fresh landing folder as two appends split on ``order_col``."""
    src = spark.read.parquet(os.path.join(table_root(ROOT), f"{table}.parquet"))
    cut = src.select(F.percentile_approx(order_col, 0.5)).first()[0]
    landing = os.path.join(tempfile.mkdtemp(prefix="landing-", dir="/tmp"), table)
    first = src.where(F.col(order_col) <= cut)
    second = src.where(F.col(order_col) > cut)
    return landing, first, second


@pytest.mark.parametrize("job", ["dedup", "counts"])
def test_push_streams_survive_restart(spark, job):
    landing, first, second = _land_in_two_parts(spark, "push_events", "event_id")
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    first.coalesce(1).write.mode("append").parquet(landing)
    # The second part repeats some events of the first, as redeliveries do.
    second = second.unionByName(first.limit(50))

    def go():
        if job == "dedup":
            return ps.stream_dedup_push_events(spark, landing, os.path.join(run, "events"), os.path.join(run, "ck"))
        return ps.stream_push_counts_monthly(spark, landing, os.path.join(run, "counts"), os.path.join(run, "ck"))

    go()
    second.coalesce(1).write.mode("append").parquet(landing)
    got = go()
    name = "stream_dedup_push_events" if job == "dedup" else "stream_push_counts_monthly"
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(table_root(ROOT)), ORACLE_SQL[name]), name)


# Made-up messages about one question: a later version with another date lies in the file that is read first.
_ITEM = '{"question_id": 900000001, "title": "t", "creation_date": %d, "tags": ["c"], "score": %d, "answer_count": 0}'


def _message(number, received, value):
    return (f"m{number}", received, 1, received, value)


def _land_each(spark, rows, folder):
    for i, row in enumerate(rows):
        spark.createDataFrame([row], ms.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        # File streams take the oldest file first.
        for f in os.listdir(folder):
            if f.endswith(".parquet") and os.path.getmtime(os.path.join(folder, f)) > 2_000_000:
                os.utime(os.path.join(folder, f), (1_000_000 + i, 1_000_000 + i))


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_first_version_wins_whatever_the_file_order(spark, files_per_batch):
    day = 86400
    rows = [_message(2, dt.datetime(2026, 7, 3), _ITEM % (17 * day, 9)),
            _message(1, dt.datetime(2026, 7, 2), _ITEM % (14 * day, 1))]
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing = os.path.join(run, "queue_messages")
    _land_each(spark, rows, landing)
    got = ms.stream_load_messages(spark, landing, read_staging(spark, table_root(ROOT)), os.path.join(run, "staging"),
                                  os.path.join(run, "rejects"), os.path.join(run, "ck"), files_per_batch)
    assert [r["score"] for r in got.collect()] == [1]
    days = ms.stream_daily_question_counts(spark, landing, os.path.join(run, "seen"), os.path.join(run, "days"),
                                           os.path.join(run, "ck-days"), files_per_batch)
    assert [tuple(r) for r in days.collect()] == [(dt.date(1970, 1, 15), 1)]
    # A log without rejects gives no reject counts.
    reasons = ms.stream_reject_counts(spark, landing, os.path.join(run, "bad"), os.path.join(run, "reasons"),
                                      os.path.join(run, "ck-reasons"), files_per_batch)
    assert reasons.count() == 0


def test_log_of_rejects_only(spark):
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing = os.path.join(run, "queue_messages")
    _land_each(spark, [_message(1, dt.datetime(2026, 7, 2), "{")], landing)
    days = ms.stream_daily_question_counts(spark, landing, os.path.join(run, "seen"), os.path.join(run, "days"),
                                           os.path.join(run, "ck-days"))
    assert days.count() == 0
    got = ms.stream_load_messages(spark, landing, read_staging(spark, table_root(ROOT)), os.path.join(run, "staging"),
                                  os.path.join(run, "rejects"), os.path.join(run, "ck"))
    assert got.count() == 0


def test_published_folder_drains_to_the_first_fetched_version(spark):
    from tagtide.sinks.messages import publish_messages

    # Made-up items: the same question fetched twice.
    items = spark.createDataFrame(
        [(2, 0, dt.datetime(2026, 7, 3), _ITEM % (86400, 9)), (1, 0, dt.datetime(2026, 7, 2), _ITEM % (86400, 1))],
        "page_id bigint, position int, fetched_at timestamp, item string")
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    folder = os.path.join(run, "messages")
    assert publish_messages(items, folder) == 2
    got = ms.stream_load_messages(spark, folder, read_staging(spark, table_root(ROOT)), os.path.join(run, "staging"),
                                  os.path.join(run, "rejects"), os.path.join(run, "ck"))
    assert [r["score"] for r in got.collect()] == [1]
