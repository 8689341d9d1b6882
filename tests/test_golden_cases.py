"""Hand-sized cases whose expected values were worked out by reading the models and loaders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tagtide.operators import loading, marts, questions
from tagtide.operators.validation import lenient_rule, validate_messages_strict
from tagtide.sinks import lake as lake_sink
from tagtide.sources.tables import read_lake_layout, read_ledger
from tagtide.functions import json as J

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


HISTORY_SCHEMA = ("id bigint, title string, creation_date timestamp, tags string, answer_count bigint, "
                  "comment_count bigint, favorite_count bigint, score bigint, accepted_answer_id bigint, "
                  "last_activity_date timestamp")
LAKE_SCHEMA = ("id bigint, title string, creation_date timestamp, tags string, score bigint, answer_count bigint, "
               "date date, source_file string")


@pytest.fixture(scope="module")
def model_case(spark):
    h = [(1, ts(2007, 12, 31, 23, 59, 59), "python"), (2, ts(2008, 1, 1), "c#|.net"),
         (3, ts(2016, 12, 31, 23, 59, 59), "python"), (4, ts(2017, 1, 1), "python|pandas"),
         (5, ts(2019, 12, 31, 23, 59, 59), "java|python"), (6, ts(2020, 1, 1), "python|r|c++"),
         (7, ts(2020, 1, 1, 12), "python-3.x|Python"), (8, ts(2020, 1, 2, 8), None),
         (9, ts(2020, 1, 2, 9), ""), (10, ts(2022, 9, 25, 5, 56, 32), "rust")]
    history = spark.createDataFrame(
        [(i, f"q{i}", c, t, 0, None, None, 0, None, c) for i, c, t in h], HISTORY_SCHEMA)
    lk = [(10, ts(2022, 9, 25, 5, 56, 32), "rust"), (11, ts(2022, 11, 30, 10), "python|python"),
          (12, ts(2026, 6, 17, 0, 0, 5), "{python,pandas}")]
    lake = spark.createDataFrame(
        [(i, f"q{i}", c, t, 0, 0, c.date().replace(day=1), f"date={c.date().replace(day=1)}/questions.parquet")
         for i, c, t in lk], LAKE_SCHEMA)
    pushes = spark.createDataFrame(
        [(dt.date(2020, 1, 1), "Python", 100), (dt.date(2020, 1, 1), "C++", 40),
         (dt.date(2020, 1, 1), "Jupyter Notebook", 7), (dt.date(2022, 9, 1), "Rust", 5),
         (dt.date(2022, 9, 1), "RUST", 1), (dt.date(2022, 11, 1), None, 3)], "mois date, langage string, nb_push bigint")
    return questions.all_questions(history, lake), pushes


def _pairs(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_union_keeps_every_row(model_case):
    union, _ = model_case
    assert union.count() == 12


def test_daily_volume(model_case):
    union, _ = model_case
    d = dt.date
    assert _pairs(marts.daily_volume(union), "jour", "nombre_questions") == [
        (d(2017, 1, 1), 1), (d(2019, 12, 31), 1), (d(2020, 1, 1), 2), (d(2020, 1, 2), 2),
        (d(2022, 9, 25), 2), (d(2022, 11, 30), 1), (d(2026, 6, 17), 1)]


def test_daily_python_volume(model_case):
    union, _ = model_case
    d = dt.date
    assert _pairs(marts.daily_tag_volume(union), "jour", "nombre_questions") == [
        (d(2017, 1, 1), 1), (d(2019, 12, 31), 1), (d(2020, 1, 1), 1), (d(2022, 11, 30), 2)]


def test_daily_focus_counts(model_case):
    union, _ = model_case
    d = dt.date
    assert _pairs(marts.daily_language_counts(union), "jour", "langage", "nombre_questions") == [
        (d(2020, 1, 1), "python", 1), (d(2020, 1, 1), "r", 1), (d(2022, 9, 25), "rust", 2),
        (d(2022, 11, 30), "python", 2)]


def test_monthly_counts(model_case):
    union, _ = model_case
    got = [(m.date().isoformat()[:7], lang, n) for m, lang, n in
           _pairs(marts.monthly_language_counts(union), "mois", "langage", "nombre_questions")]
    assert got == [("2008-01", "c#", 1), ("2016-12", "python", 1), ("2017-01", "python", 1), ("2019-12", "java", 1),
                   ("2019-12", "python", 1), ("2020-01", "c++", 1), ("2020-01", "python", 1), ("2020-01", "r", 1),
                   ("2022-09", "rust", 2), ("2022-11", "python", 2)]


def test_compare_keeps_both_sides_and_case_variants(model_case):
    union, pushes = model_case
    got = marts.compare_activity(marts.monthly_language_counts(union), pushes).collect()
    rows = sorted(((r["mois"], r["langage"] or "", r["nombre_questions"], r["nb_push"]) for r in got),
                  key=lambda x: (x[0], x[1], x[3] or 0))
    d = dt.date
    assert rows == [
        (d(2008, 1, 1), "c#", 1, None), (d(2016, 12, 1), "python", 1, None), (d(2017, 1, 1), "python", 1, None),
        (d(2019, 12, 1), "java", 1, None), (d(2019, 12, 1), "python", 1, None), (d(2020, 1, 1), "c++", 1, 40),
        (d(2020, 1, 1), "jupyter notebook", None, 7), (d(2020, 1, 1), "python", 1, 100),
        (d(2020, 1, 1), "r", 1, None), (d(2022, 9, 1), "rust", 2, 1), (d(2022, 9, 1), "rust", 2, 5),
        (d(2022, 11, 1), "", None, 3), (d(2022, 11, 1), "python", 2, None)]


# The load case: ten made-up messages for the test, in arrival order; staging already holds id 100.
MESSAGES = [
    '{"question_id":101,"title":"a","creation_date":1781654405,"tags":["python","pandas"],"score":3,"answer_count":1,"body":"x"}',
    '{"question_id":101,"title":"a","creation_date":1781654405,"tags":["python"],"score":9,"answer_count":2}',
    '{"question_id":100,"title":"b","creation_date":1781654405,"tags":["r"],"score":0,"answer_count":0}',
    '{"question_id":102,"title":"c","creation_date":1781654405}',
    '{"question_id":103,"title":"d","creation_date":1781654399,"tags":[],"score":null,"answer_count":0}',
    '{"question_id":104,"title":"e","tags":["go"],"score":0,"answer_count":0}',
    '{"title":"f","creation_date":1781654405,"tags":["go"],"score":0,"answer_count":0}',
    '{oops',
    '{"question_id":105,"title":"g","creation_date":1781654405,"tags":null,"score":0,"answer_count":0}',
    '{"question_id":106,"title":"h","creation_date":1781654405,"tags":["go"],"score":"x","answer_count":0}',
]


@pytest.fixture(scope="module")
def load_case(spark):
    msgs = spark.createDataFrame(
        [(f"m{i}", ts(2026, 6, 17, 1, 0, i), 1, ts(2026, 6, 17, 1, 0, i), v) for i, v in enumerate(MESSAGES)],
        "message_id string, publish_time timestamp, delivery_attempt int, received_at timestamp, value string")
    staging = spark.createDataFrame([(100, "b", ts(2026, 6, 16, 12), "r", 0, 0)],
                                    "id bigint, title string, creation_date timestamp, tags string, score bigint, "
                                    "answer_count bigint")
    return msgs, staging


def test_strict_rule_outcomes(load_case):
    msgs, _ = load_case
    judged = {r["message_id"]: r for r in validate_messages_strict(msgs).collect()}
    reasons = [judged[f"m{i}"]["reject_reason"] for i in range(10)]
    assert reasons == [None, None, None, "missing_keys", None, "missing_keys", "missing_keys", "malformed", None,
                       "bad_type"]
    assert judged["m0"]["creation_date"] == dt.datetime(2026, 6, 17, 0, 0, 5)
    assert judged["m4"]["tags"] == "" and judged["m4"]["score"] is None
    assert judged["m8"]["tags"] is None


def test_lenient_rule_outcomes(spark, load_case):
    msgs, _ = load_case
    d = msgs.withColumn("v", J.parse("value"))
    judged = {r["message_id"]: r for r in lenient_rule(
        d, "v", ["message_id"], ts(2026, 1, 1), ts(2026, 12, 31), root=J.DOC).collect()}
    assert judged["m3"]["reject_reason"] is None
    assert (judged["m3"]["tags"], judged["m3"]["score"], judged["m3"]["answer_count"]) == ("", 0, 0)
    assert judged["m8"]["reject_reason"] == "null_tags"
    assert judged["m5"]["reject_reason"] == "null_date"
    assert judged["m6"]["reject_reason"] == "null_id"
    assert judged["m9"]["reject_reason"] == "bad_type"


def test_load_report_law(load_case):
    msgs, staging = load_case
    r = loading.load_report(validate_messages_strict(msgs), staging).first()
    assert (r["received"], r["accepted"], r["rejected"], r["inserted"], r["duplicates"]) == (10, 5, 5, 3, 2)


def test_first_versions_and_replay(spark, load_case):
    msgs, staging = load_case
    judged = validate_messages_strict(msgs, extra=("value",)).where(F.col("reject_reason").isNull())
    new = loading.first_new_versions(judged, staging, ["received_at", "value"])
    rows = {r["id"]: r for r in new.collect()}
    assert sorted(rows) == [101, 103, 105]
    assert rows[101]["score"] == 3
    stored = staging.unionByName(new.select(*staging.columns))
    assert loading.first_new_versions(judged, stored, ["received_at", "value"]).count() == 0


def test_export_days_replace_only_their_day(spark, load_case):
    msgs, staging = load_case
    judged = validate_messages_strict(msgs, extra=("value",)).where(F.col("reject_reason").isNull())
    new = loading.first_new_versions(judged, staging, ["received_at", "value"]).select(*staging.columns)
    stored = staging.unionByName(new)
    lake_root = os.path.join(tempfile.mkdtemp(prefix="lake-", dir="/tmp"), "lake")
    lake_sink.export_day(stored, lake_root, dt.date(2026, 6, 16))
    lake_sink.export_day(stored, lake_root, dt.date(2026, 6, 17))
    lake_sink.export_day(stored, lake_root, dt.date(2026, 6, 17))
    assert lake_sink.export_day(stored, lake_root, dt.date(2026, 6, 18)).count() == 0
    back = read_lake_layout(spark, lake_root)
    assert sorted(r["id"] for r in back.where(F.col("date") == dt.date(2026, 6, 1)).collect()) == [100, 101, 103, 105]
    assert not os.path.exists(os.path.join(lake_root, "date=2026-06-01", "day=2026-06-18"))


# The backfill case: landed pages made up for the test.
def _page(page_id, run_id, tag, page, status, ids, has_more):
    if status != 200:
        return (page_id, run_id, tag, page, status, ts(2026, 6, 17, 9, 0, page_id), "")
    items = [{"question_id": i, "title": f"t{i}", "creation_date": 1700000000 + i, "tags": [tag], "score": 1,
              "answer_count": 0} for i in ids]
    import json
    return (page_id, run_id, tag, page, status, ts(2026, 6, 17, 9, 0, page_id),
            json.dumps({"items": items, "has_more": has_more, "quota_remaining": 100 - page_id}))


BACKFILL_PAGES = [
    _page(0, 1, "c#", 1, 200, [200], False), _page(1, 1, "python", 1, 200, [201, 202], True),
    _page(2, 1, "python", 2, 200, [203], False), _page(3, 1, "r", 1, 200, [202], False),
    _page(4, 1, "go", 1, 200, [], False), _page(5, 1, "java", 1, 200, [204], True),
    _page(6, 1, "java", 2, 502, [], None), _page(7, 1, "rust", 1, 200, [205], True),
]


def test_only_one_whole_object_is_parsed(spark):
    # Made-up message values for the test: one good object and several that are not one JSON object.
    good = '{"question_id":1,"title":"a","creation_date":1700000000,"tags":["go"],"score":0,"answer_count":0}'
    values = [good, good + good, good + "]", good + ',"x"', "[" + good + "]", good[:-5], "", '"text"']
    msgs = spark.createDataFrame(
        [(f"m{i}", ts(2026, 1, 1), 1, ts(2026, 1, 1), v) for i, v in enumerate(values)],
        "message_id string, publish_time timestamp, delivery_attempt int, received_at timestamp, value string")
    judged = {r["message_id"]: r["reject_reason"] for r in validate_messages_strict(msgs).collect()}
    assert judged == {"m0": None, **{f"m{i}": "malformed" for i in range(1, len(values))}}


def test_last_complete_month(spark):
    def month(*days):
        return questions.last_complete_month(spark.createDataFrame([(d,) for d in days], "creation_date timestamp"))

    assert month(ts(2026, 6, 30, 12, 0, 0), None) == dt.date(2026, 6, 1)
    assert month(ts(2026, 6, 29, 12, 0, 0)) == dt.date(2026, 5, 1)
    assert month(None) == dt.date(1970, 1, 1)


def test_publish_writes_one_message_per_item(spark):
    from tagtide.sinks.messages import publish_messages
    from tagtide.sources.pages import flatten_pages
    pages = spark.createDataFrame(BACKFILL_PAGES, "page_id bigint, run_id bigint, tag string, page int, status int, "
                                                  "fetched_at timestamp, body string")
    folder = os.path.join(tempfile.mkdtemp(prefix="publish-", dir="/tmp"), "messages")
    # Seven items: 200, 201, 202, 203, 202 again (under r), 204 and 205.
    assert publish_messages(flatten_pages(pages), folder) == 7
    assert spark.read.parquet(folder).select("message_id").distinct().count() == 7
