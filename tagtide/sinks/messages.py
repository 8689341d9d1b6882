"""The message folder: one message per question item, as the whole item's JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.sinks.tables import append


def message_rows(items: DataFrame, *further: Column) -> DataFrame:
    """One message per item, with the columns of the message log and ``further`` ones.

    ``items`` holds ``page_id, position, fetched_at, item`` (the item's JSON
    text), as ``flatten_pages`` yields them; the message id is
    ``<page_id>-<position>``.  A message is published and received when its page
    was fetched, so that draining the folder keeps the version fetched first.
    Among pages fetched at the same time the lower ``page`` comes first, if items
    have that column.
    """
    page = F.col("page") if "page" in items.columns else F.lit(None).cast("int").alias("page")
    return items.select(F.concat_ws("-", "page_id", "position").alias("message_id"),
                        F.col("fetched_at").alias("publish_time"), F.lit(1).alias("delivery_attempt"),
                        F.col("fetched_at").alias("received_at"), F.col("item").alias("value"), page, "page_id", "position",
                        *further)


def publish_messages(items: DataFrame, target: str) -> int:
    """Append one message per item to ``target``, unvalidated; returns the messages written."""
    return append(message_rows(items), target)
