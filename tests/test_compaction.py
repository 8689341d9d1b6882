"""Merging lake files keeps every row, stops at the size limit and survives a stop midway."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tagtide.sinks import compaction
from tagtide.sinks.lake import with_layout
from tests.conftest import rows_of_spark, spark

CORE = "id bigint, title string, creation_date timestamp, tags string, score bigint, answer_count bigint"


def _lake(spark) -> str:
    """Made-up questions of three days in 1, 6 and 12 files; one row is stored twice."""
    root = tempfile.mkdtemp(prefix="compact-", dir="/tmp") + "/lake"
    for day, files in ((1, 1), (2, 6), (3, 12)):
        rows = [(i, os.urandom(300).hex(), dt.datetime(2024, 5, day, 1, tzinfo=dt.timezone.utc), "go", i, None)
                for i in range(600)]
        frame = with_layout(spark.createDataFrame(rows + rows[:1], CORE))
        frame.repartitionById(files, (F.col("id") % files).cast("int")).write.mode("append").partitionBy("date", "day").parquet(root)
    return root


def _files(root: str) -> dict[str, list[tuple]]:
    found = {}
    for folder, _, names in os.walk(root):
        data = sorted((n, os.path.getsize(f"{folder}/{n}")) for n in names if n.endswith(".parquet"))
        if data:
            found[folder.rsplit("=", 1)[1]] = data
    return found


def test_days_are_merged_up_to_the_size_limit(spark):
    root = _lake(spark)
    rows, files = rows_of_spark(spark.read.parquet(root)), _files(root)
    limit = 250_000
    got = {r.jour.day: (r["rows"], r.files_before, r.files_after) for r in
           compaction.compact_lake(spark, root, f"{root}-work", limit).collect()}
    assert got[1] == (601, 1, 1) and got[2][:2] == (601, 6) and got[3][:2] == (601, 12)
    merged = _files(root)
    assert rows_of_spark(spark.read.parquet(root)) == rows
    assert merged["2024-05-01"] == files["2024-05-01"]
    for day in ("2024-05-02", "2024-05-03"):
        sizes = [size for _, size in merged[day]]
        assert 1 < len(sizes) <= sum(sizes) * 1.05 / limit + 1 and max(sizes) <= limit
    compaction.compact_lake(spark, root, f"{root}-work", limit)
    assert _files(root) == merged
    compaction.compact_lake(spark, root, f"{root}-work")
    assert [len(f) for f in _files(root).values()] == [1, 1, 1]


@pytest.mark.parametrize("damage", [False, True])
def test_a_stopped_merge_is_finished(spark, monkeypatch, damage):
    root = _lake(spark)
    rows = rows_of_spark(spark.read.parquet(root))

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(compaction, "_replace_days", stop)
        compaction.compact_lake(spark, root, f"{root}-work")
    if damage:
        # The stop came while the day folders were being replaced: one day has lost its rows.
        spark.createDataFrame([], CORE).write.mode("overwrite").parquet(f"{root}/date=2024-05-01/day=2024-05-03")
    compaction.compact_lake(spark, root, f"{root}-work")
    assert rows_of_spark(spark.read.parquet(root)) == rows
    assert [len(f) for f in _files(root).values()] == [1, 1, 1]
