"""Landed API pages: one row per fetched page with the raw response body."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions import json as J
from tagtide.functions.rows import evaluate_once


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``ok``, ``items`` (ARRAY<VARIANT>), ``has_more`` and ``quota_remaining``.

    A page is ok when its status is 200 and its body is a JSON object holding an
    items array.  Empty, error and truncated bodies are not ok and raise nothing.
    """
    parsed = (pages
              .withColumn("_v", J.parse("body"))
              .withColumn("items", F.when(F.col("status") == 200, J.get("_v", "items", "array<variant>", J.DOC)))
              .withColumn("ok", F.col("items").isNotNull())
              .withColumn("has_more", F.when(F.col("ok"), J.get_boolean("_v", "has_more", J.DOC)))
              .withColumn("quota_remaining", F.when(F.col("ok"), J.get_long("_v", "quota_remaining", J.DOC)))
              .drop("_v"))
    # Filters on ``ok`` must not repeat the parse of the body.
    return evaluate_once(parsed)


def flatten_pages(pages: DataFrame, keep_variant: bool = False) -> DataFrame:
    """One row per item of every ok page, with its 0-based ``position`` and raw JSON ``item``.

    ``keep_variant`` also keeps the parsed item as ``item_v`` so that validation
    does not parse it a second time.
    """
    parsed = parse_pages(pages).where("ok")
    rows = parsed.select("page_id", "run_id", "tag", "page", "fetched_at",
                         F.posexplode("items").alias("position", "item_v"))
    out = rows.withColumn("item", F.to_json("item_v")).withColumn("position", F.col("position").cast("int"))
    cols = ["page_id", "run_id", "tag", "page", "fetched_at", "position", "item"]
    if keep_variant:
        cols.append("item_v")
    return out.select(*cols)
