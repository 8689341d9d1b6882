"""Lakes moved, repaired and extended, stores rebuilt, and versions and declines worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import os
import posixpath
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tagtide.operators import language_trends, marts, questions, validation
from tagtide.plans import catalog, relayout
from tagtide.plans import marts as mart_plans
from tagtide.sinks.messages import publish_messages
from tagtide.sources import tables as src
from tagtide.sources.old_lake import read_old_lake
from tagtide.sources.pages import flatten_pages
from tagtide.streaming.messages import stream_load_messages
from tests.conftest import assert_same_rows, rows_of_spark, table_root

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def _folder() -> str:
    return tempfile.mkdtemp(prefix="lake-", dir="/tmp")


def _item(i, created, score=0, **more):
    """A made-up question item as the API returns it."""
    return {"question_id": i, "title": f"q{i}", "creation_date": int(created.timestamp()), "tags": ["go"], "score": score,
            "answer_count": 0} | more


def _page(page_id, page, fetched, items):
    return (page_id, 1, None, page, 200, fetched, json.dumps({"items": items}))


PAGES = "page_id bigint, run_id bigint, tag string, page int, status int, fetched_at timestamp, body string"
CORE = "id bigint, title string, creation_date timestamp, tags string, score bigint, answer_count bigint"


def test_old_lake_with_daily_and_monthly_files_of_mixed_types(spark):
    old = _folder()
    month = os.path.join(old, "date=2023-11-01")
    os.mkdir(month)
    created = pd.Timestamp("2023-11-05 10:00:00.123456")
    row = {"id": 1, "title": "a", "creation_date": created, "tags": None, "score": 3, "answer_count": None}
    pd.DataFrame([row]).astype({"creation_date": "datetime64[ns]"}).to_parquet(f"{month}/questions_2023-11-05.parquet")
    second = row | {"id": 2, "tags": "go|c", "answer_count": 4, "creation_date": pd.Timestamp("2023-11-30 23:59:59")}
    monthly = pd.DataFrame([row, second]).astype({"creation_date": "datetime64[us]"})
    monthly["date"] = monthly["creation_date"].dt.date
    monthly.to_parquet(f"{month}/questions.parquet")

    lake = posixpath.join(_folder(), "lake")
    got = sorted(tuple(r) for r in relayout.adopt_old_lake(spark, old, lake).collect())
    at, folder = dt.datetime(2023, 11, 5, 10, 0, 0, 123456), dt.date(2023, 11, 1)
    assert [(r[0], r[3], r[5], r[6], r[7]) for r in got] == [
        (1, None, None, folder, "date=2023-11-01/questions.parquet"),
        (1, None, None, folder, "date=2023-11-01/questions_2023-11-05.parquet"),
        (2, "go|c", 4, folder, "date=2023-11-01/questions.parquet")]
    stored = src.read_lake_layout(spark, lake)
    assert stored.count() == 2
    assert stored.where(F.col("id") == 1).select(F.date_format("creation_date", "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0] == str(at)


def test_row_groups_of_one_large_old_file_are_shared_out(spark):
    """One made-up file holds all rows, in eight row groups."""
    old = _folder()
    os.mkdir(f"{old}/date=2024-01-01")
    rows = pd.DataFrame({"id": range(800), "title": "a b", "creation_date": pd.Timestamp("2024-01-05"), "tags": "go",
                         "score": 1, "answer_count": 0})
    rows.to_parquet(f"{old}/date=2024-01-01/questions.parquet", row_group_size=100)
    read = read_old_lake(spark, old)
    assert sorted(r.id for r in read.collect()) == list(range(800))
    assert read.groupBy(F.spark_partition_id()).count().count() > 2


def _assert_equal_to_a_rebuild(spark, models, history, lake, pushes):
    anew = f"{_folder()}/anew"
    mart_plans.build_marts(spark, history, lake, pushes, anew)
    for table in mart_plans.MODEL_TABLES.values():
        got, want = ((src.core(t) if table == mart_plans.UNION else t)
                     for t in (spark.read.parquet(f"{models}/{table}"), spark.read.parquet(f"{anew}/{table}")))
        assert_same_rows(rows_of_spark(got), rows_of_spark(want), table)


def test_refresh_leaves_what_a_full_rebuild_would_and_reports_nothing_twice(spark):
    root, run = table_root("sf0.001"), _folder()
    history, lake = src.read_history(spark, root), src.read_lake(spark, root)
    staging, pushes = src.read_staging(spark, root), src.read_push_activity(spark, root)
    models = f"{run}/models"
    mart_plans.build_marts(spark, history, lake, pushes, models)
    changed = mart_plans.refresh_marts(spark, lake, staging, pushes, f"{run}/lake", models).collect()
    missing = staging.join(lake, "id", "left_anti")
    assert missing.count() > 0
    assert changed and all(r.new_count > r.old_count for r in changed)
    daily = sum(r.new_count - r.old_count for r in changed if r.model == "questions_ia_dans_le_temps")
    assert daily == missing.count()
    _assert_equal_to_a_rebuild(spark, models, history, src.core(lake).unionByName(src.core(missing)), pushes)
    assert mart_plans.refresh_marts(spark, lake, staging, pushes, f"{run}/lake", models).count() == 0


@pytest.mark.parametrize("stop_at", ["add_to_days", "counts_of", "_write_models", "changed_counts"])
def test_refreshes_that_stop_midway_are_finished_by_the_next(spark, monkeypatch, stop_at):
    """Staging grows between refreshes; one of them stops at a given step and is tried again."""
    root, run = table_root("sf0.001"), _folder()
    history = src.read_history(spark, root).limit(50)
    lake, staging = src.read_lake(spark, root).limit(0), src.read_staging(spark, root)
    pushes, models = src.read_push_activity(spark, root), f"{run}/models"
    mart_plans.build_marts(spark, history, lake, pushes, models)

    share = F.pmod(F.xxhash64("id"), F.lit(4))

    def refresh(part):
        return mart_plans.refresh_marts(spark, lake, staging.where(share < part), pushes, f"{run}/lake", models)

    assert refresh(1).count() > 0

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(mart_plans, stop_at, stop)
        refresh(2)
    changed = refresh(3).collect()
    daily = sum(r.new_count - r.old_count for r in changed if r.model == "questions_ia_dans_le_temps")
    assert daily == staging.where(share == 1).count()
    assert refresh(3).count() > 0 and refresh(3).count() == 0
    _assert_equal_to_a_rebuild(spark, models, history, staging.where(share < 3), pushes)


def test_repaired_lake_changes_the_counts_both_ways(spark):
    """Made-up questions: one stored twice, one never exported, one with a brace list."""
    day = ts(2024, 3, 1)
    lake = spark.createDataFrame([(1, "a", day, "python", 0, 0, "x"), (1, "a", day, "python", 0, 0, "y"),
                                  (2, "b", day, "{java,c}", 0, 0, "x")], CORE + ", source_file string")
    staging = spark.createDataFrame([(3, "c", ts(2024, 3, 2), "java", 0, 0)], CORE)
    history, run = spark.createDataFrame([], CORE), _folder()
    pushes = spark.createDataFrame([], "mois date, langage string, nb_push bigint")
    mart_plans.build_marts(spark, history, lake, pushes, f"{run}/models")
    repaired = relayout.repair_lake(spark, lake, staging, f"{run}/lake")
    changed = mart_plans.replace_lake(spark, history, repaired, pushes, f"{run}/models").collect()
    got = {(r.model[:3], r.periode.day, r.langage): (r.old_count, r.new_count) for r in changed}
    assert got == {("que", 1, None): (3, 2), ("que", 2, None): (0, 1), ("imp", 1, None): (2, 1),
                   ("ava", 1, "python"): (2, 1), ("ava", 1, "java"): (0, 1), ("ava", 2, "java"): (0, 1),
                   ("evo", 1, "python"): (2, 1), ("evo", 1, "java"): (0, 2), ("evo", 1, "c"): (0, 1)}
    _assert_equal_to_a_rebuild(spark, f"{run}/models", history, repaired, pushes)
    assert mart_plans.replace_lake(spark, history, repaired, pushes, f"{run}/models").count() == 0


def test_rebuild_counts_history_and_every_question_of_pages_and_messages_once(spark):
    root = table_root("odd")
    items = catalog.validate_items_lenient(spark, root).where("reject_reason IS NULL")
    fetched = src.read_pages(spark, root).select("page_id", "fetched_at")
    pages = validation.first_per_id(items.join(fetched, "page_id"), ["fetched_at", "page_id", "position"])
    log = catalog.first_version_per_question(spark, root)
    staged = src.core(pages).unionByName(src.core(log.join(pages, "id", "left_anti")))
    want = marts.monthly_language_counts(questions.all_questions(src.read_history(spark, root), staged))
    assert_same_rows(rows_of_spark(catalog.rebuild_from_raw(spark, root)), rows_of_spark(want))


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
def test_backfill_total_adds_up_and_agrees_with_the_tags(spark, root):
    total = catalog.backfill_total(spark, table_root(root)).first()
    tags = catalog.backfill_tags(spark, table_root(root)).collect()
    assert total.received == total.inserted + total.duplicates + total.rejected
    assert total.accepted == sum(t.accepted for t in tags)
    assert (total.tags, total.finished) == (len(tags), sum(t.finished for t in tags))


def test_published_messages_load_the_version_fetched_first(spark):
    day = ts(2024, 5, 1)
    pages = spark.createDataFrame([
        _page(9, 1, ts(2024, 5, 2), [_item(1, day, score=5), _item(2, day)]),
        # Same time: the lower page wins although its id and its text sort later.
        _page(8, 2, ts(2024, 5, 2), [_item(1, day, score=1), {"title": "no id"}, _item(3, day)]),
        _page(7, 3, ts(2024, 5, 3), [_item(1, day, score=0)])], PAGES)
    run = _folder()
    assert publish_messages(flatten_pages(pages).repartition(3), f"{run}/messages") == 6
    stored = spark.createDataFrame([(3, "q3", day, "go", 7, 7)], CORE)

    def drain(checkpoint):
        return stream_load_messages(spark, f"{run}/messages", stored, f"{run}/staging", f"{run}/rejects",
                                    f"{run}/{checkpoint}", max_files_per_trigger=1)

    assert sorted((r.id, r.score) for r in drain("first").collect()) == [(1, 5), (2, 0)]
    assert spark.read.parquet(f"{run}/rejects").count() == 1
    assert drain("second").count() == 2


def test_versions_start_only_when_a_field_changes(spark):
    t = [ts(2024, 1, d) for d in range(1, 7)]
    rows = [(1, "a", t[0], "go", 0, None, None, t[0], "v0"), (1, "a", t[0], "go", 0, None, None, t[1], "other key"),
            (1, "a", t[0], "go", 2, None, None, t[2], "v2"), (1, "a", t[0], "go", 2, None, None, t[2], "v2"),
            (1, "a", t[0], "go", 0, None, None, t[3], "v0"), (2, None, t[0], None, None, None, None, t[4], "x"),
            (None, None, None, None, None, None, "malformed", t[5], "y")]
    judged = spark.createDataFrame(rows, CORE + ", reject_reason string, publish_time timestamp, value string")
    got = questions.question_versions(judged.repartition(3)).select(
        "id", "version", "score", F.dayofmonth("valid_from"), F.dayofmonth("valid_to"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 0, 1, 3), (1, 2, 2, 3, 4), (1, 3, 0, 4, None), (2, 1, None, 5, None)]


def test_decline_needs_fewer_pushes_too(spark):
    months = [ts(2021, 12, 1), ts(2023, 11, 1), ts(2023, 12, 1)]
    asked = {"go": (10, 4, 1), "rust": (10, 4, 1), "c": (10, 10, 1), "ada": (10, 0, 0), "lua": (0, 5, 5)}
    monthly = spark.createDataFrame([(m, lang, n) for lang, ns in asked.items() for m, n in zip(months, ns) if n],
                                    "mois timestamp, langage string, nombre_questions bigint")
    pushed = [(months[0], "Go", 5), (months[0], "Go", 5), (months[1], "GO", 4), (months[0], "Rust", 5),
              (months[0], "RUST", 2), (months[1], "rust", 7), (months[0], "C", 3), (months[0], "Ada", 1),
              (months[0], "Lua", 1), (months[2], "Go", 1), (months[2], None, 9)]
    pushes = spark.createDataFrame([(m.date(), lang, n) for m, lang, n in pushed], "mois date, langage string, nb_push bigint")
    got = language_trends.decline_or_less_asking(language_trends.activity_years(monthly, pushes)).collect()
    assert sorted(map(tuple, got)) == [
        ("ada", 1, 10, 0, 1, 0, "decline"), ("c", 1, 10, 10, 3, 0, "more_asking"), ("go", 1, 10, 4, 5, 4, "decline"),
        ("rust", 1, 10, 4, 7, 7, "less_asking")]
    empty = language_trends.activity_years(monthly.limit(0), pushes)
    assert language_trends.decline_or_less_asking(empty).count() == 0
