"""The question message log: one row per delivery, each carrying one API item as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tagtide.functions import json as J


def decode_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Typed question fields of each message, telling absent keys from explicit nulls.

    ``parsed`` is true when the value is one JSON object and ``keys`` lists its
    top-level keys in byte order.  A field is NULL when absent, null or of the
    wrong JSON type (whole 64-bit numbers for ids, epochs and counts, a string
    title, a list of strings or nulls for tags).  Other keys are ignored.
    """
    v = J.parse(value)
    d = messages.withColumn("_v", v)
    r = J.DOC
    return d.select(
        "message_id", "delivery_attempt", "received_at",
        J.is_object("_v", r).alias("parsed"),
        J.as_object_keys("_v", r).alias("keys"),
        J.get_long("_v", "question_id", r).alias("question_id"),
        J.get_string("_v", "title", r).alias("title"),
        J.get_long("_v", "creation_date", r).alias("creation_date"),
        J.get_string_list("_v", "tags", r).alias("tags"),
        J.get_long("_v", "score", r).alias("score"),
        J.get_long("_v", "answer_count", r).alias("answer_count"),
    )
