"""Streams that follow published questions and find bursts of pushes; late and repeated rows, restarts."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from tagtide.operators.pushes import push_bursts
from tagtide.streaming import deliveries, messages, pushes
from tests.conftest import spark

UTC = dt.timezone.utc


def test_a_late_message_changes_the_outcome(spark):
    """Made-up pages and messages, landed in two parts."""
    run = tempfile.mkdtemp(prefix="delivery-", dir="/tmp")
    day = dt.datetime(2026, 7, 1, tzinfo=UTC)

    def land_pages(number, at, ids):
        body = json.dumps({"items": [{"question_id": i} for i in ids]})
        spark.createDataFrame([(number, 1, None, 1, 200, at, body)], deliveries.PAGE_SCHEMA).write.mode("append").parquet(f"{run}/pages")

    def land_messages(*rows):
        made = [(str(i), at, 1, at, json.dumps({"question_id": i})) for i, at in rows]
        spark.createDataFrame(made, messages.MESSAGE_SCHEMA).write.mode("append").parquet(f"{run}/log")

    def audit():
        got = deliveries.delivery_audit(spark, f"{run}/pages", f"{run}/log", f"{run}/times", f"{run}/checkpoint").collect()
        return {r.question_id: r.outcome for r in got}

    hour = dt.timedelta(hours=1)
    land_pages(1, day, [1, 2, 3, "text", None])
    land_messages((1, day + hour), (9, day))
    assert audit() == {1: "delivered", 2: "lost", 3: "lost"}
    land_pages(2, day + 30 * hour, [1, 2, 4])
    land_messages((2, day + 25 * hour), (1, day + 90 * hour), (4, day - hour))
    assert audit() == {1: "delivered", 2: "late", 3: "lost", 4: "delivered"}
    assert audit() == {1: "delivered", 2: "late", 3: "lost", 4: "delivered"}


def test_a_late_push_joins_two_bursts(spark):
    """Made-up pushes around midnight; the one between the bursts arrives last, with repeated events."""
    run = tempfile.mkdtemp(prefix="bursts-", dir="/tmp")
    at = dt.datetime(2026, 7, 1, 22, 0, tzinfo=UTC)
    minutes = {1: 0, 2: 60, 3: 180, 4: 200, 5: 261, 6: 120}

    def land(*ids):
        rows = [(i, "PushEvent", "o/r", i % 2, at + dt.timedelta(minutes=minutes[i]), i if i > 1 else None) for i in ids]
        rows += [(100 + ids[0], "WatchEvent", "o/r", 7, at + dt.timedelta(minutes=230), None)]
        spark.createDataFrame(rows, pushes.EVENT_SCHEMA).write.mode("append").parquet(f"{run}/log")
        events = pushes.stream_dedup_push_events(spark, f"{run}/log", f"{run}/events", f"{run}/checkpoint")
        start = F.unix_seconds("started_at") - int(at.timestamp())
        return sorted(tuple(r) for r in push_bursts(events).select(
            (start / 60).cast("int"), "pushes", "actors", "commits").collect())

    assert land(1, 2, 3, 4, 5) == [(0, 2, 2, 2), (180, 2, 2, 7)]
    assert land(6, 2, 3) == [(0, 5, 2, 15)]
