"""The incremental store of first versions equals a full recount after every update."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tagtide.streaming import first_versions, state
from tests.conftest import spark
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("id", T.LongType()), *[
    T.StructField(c, T.StringType()) for c in ("title", "creation_date", "tags", "score", "answer_count")],
    T.StructField("received_at", T.LongType())])


@pytest.mark.parametrize("seed", [1, 2])
def test_updates_in_any_order_equal_a_recount(spark, seed):
    """Made-up versions of questions in three distant id ranges, dealt to updates at random; some stop midway."""
    r = random.Random(seed)
    run = tempfile.mkdtemp(prefix="first-", dir="/tmp")
    batches, store = os.path.join(run, "batches"), os.path.join(run, "store")
    ids = [r.choice([10, 5000, 90_000]) + r.randrange(6) for _ in range(90)]
    versions = [(i, "t", None, None, None, None, at) for at, i in enumerate(ids)]
    r.shuffle(versions)
    held, seen, batch = {}, {}, 0

    def use(changes, done, last):
        for c in changes.collect():
            assert (c.old.received_at if c.old else None) == held.get(c.id)
            if not stop:
                held[c.id] = c.received_at
        if stop:
            raise KeyboardInterrupt

    for step in range(7):
        for _ in range(r.randint(1, 2)):
            part, versions = versions[:8], versions[8:]
            state.write_batch(spark.createDataFrame(part, SCHEMA), batches, batch)
            batch += 1
            for i, *_, at in part:
                seen[i] = min(at, seen.get(i, at))
        for stop in ([True, False] if step % 3 == 1 else [False]):
            try:
                first_versions.update_first_versions(spark, batches, store, SCHEMA, ("received_at",), use, width=1000,
                                                     merge_after=2)
            except KeyboardInterrupt:
                pass
        assert held == seen
    assert spark.read.parquet(f"{store}/index").where("merged").count() > 0


def test_an_update_reads_only_new_batches_and_touched_buckets(spark):
    run = tempfile.mkdtemp(prefix="first-", dir="/tmp")
    batches, store = os.path.join(run, "batches"), os.path.join(run, "store")

    def row(i, at):
        return (i, "t", None, None, None, None, at)

    def update():
        first_versions.update_first_versions(spark, batches, store, SCHEMA, ("received_at",), lambda *_: None, width=1000)

    state.write_batch(spark.createDataFrame([row(1, 5), row(7000, 5)], SCHEMA), batches, 0)
    update()
    state.write_batch(spark.createDataFrame([row(7001, 6)], SCHEMA), batches, 1)
    new = state.read_between(spark, batches, SCHEMA, 0, 1)
    assert [f.file for f in new.select(F.input_file_name().alias("file")).distinct().collect() if "batch_id=0" in f.file] == []
    update()
    touched = first_versions.read_buckets(spark, store, SCHEMA, {7: 0}, 1)
    files = {f.file for f in touched.select(F.input_file_name().alias("file")).collect()}
    assert len(files) == 2 and all("bucket=7" in f for f in files)
    # The first bucket was not written again.
    assert spark.read.parquet(f"{store}/versions").where("bucket = 0").select("update").distinct().count() == 1
