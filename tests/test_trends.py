"""Trend reports on series built by the test, whose right answers are known."""

from __future__ import annotations

import datetime as dt
import math


from tagtide.operators import trends

UTC = dt.timezone.utc


def _questions(spark, rows):
    return spark.createDataFrame(rows, "id bigint, creation_date timestamp, tags string")


def test_changepoint_found_at_a_volume_jump(spark):
    start = dt.datetime(2021, 1, 1, 12, tzinfo=UTC)
    rows, qid = [], 0
    for d in range(200):
        per_day = 2 if d < 100 else 12
        for _ in range(per_day):
            qid += 1
            rows.append((qid, start + dt.timedelta(days=d), "python|pandas"))
    rows.append((qid + 1, None, "python"))  # an odd row without a date
    got = trends.language_volume_changepoints(_questions(spark, rows), ["python"]).collect()
    assert len(got) == 1
    assert got[0]["day"] == dt.date(2021, 4, 11) and got[0]["direction"] == "up"
    assert math.isclose(got[0]["mean_before"], 2.0) and math.isclose(got[0]["mean_after"], 12.0)


def _monthly(spark, series):
    rows = [(dt.datetime(2020 + (k // 12), k % 12 + 1, 1), lang, n) for lang, counts in series.items()
            for k, n in enumerate(counts) if n > 0]
    return spark.createDataFrame(rows, "mois timestamp, langage string, nombre_questions bigint")


def test_forecast_continues_a_log_linear_trend(spark):
    counts = [round(math.exp(3 + 0.05 * k)) - 1 for k in range(36)]
    got = trends.question_volume_forecast(_monthly(spark, {"rust": counts}), dt.date(2022, 12, 1), horizon=3)
    rows = {r["horizon"]: r for r in got.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1]["mois"] == dt.date(2023, 1, 1)
    for h, r in rows.items():
        want = math.exp(3 + 0.05 * (35 + h)) - 1
        assert abs(r["forecast"] - want) / want < 0.02
        assert r["lower"] <= r["forecast"] <= r["upper"]


def test_clusters_separate_rising_from_falling(spark):
    months = 60
    series = {}
    for i, lang in enumerate(["a1", "a2", "a3"]):
        series[lang] = [10 * (i + 1) * (1 + k) for k in range(months)]
    for i, lang in enumerate(["b1", "b2", "b3"]):
        series[lang] = [10 * (i + 1) * (months - k) for k in range(months)]
    got = {r["langage"]: r for r in trends.language_trajectory_clusters(
        _monthly(spark, series), k=2).collect()}
    assert len({got[x]["cluster"] for x in ("a1", "a2", "a3")}) == 1
    assert len({got[x]["cluster"] for x in ("b1", "b2", "b3")}) == 1
    assert got["a1"]["cluster"] != got["b1"]["cluster"]
    assert got["a2"]["trend"] > 0 > got["b2"]["trend"]
