"""Stored summaries, cycles, expected volumes and tag rules against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtide.config import FOCUS_LANGUAGES, LANGUAGES
from tagtide.operators import counterfactual, cycles, periods, tag_stats
from tagtide.plans import catalog
from tests.conftest import spark, table_root

CORE = "id bigint, title string, creation_date timestamp, tags string, score bigint, answer_count bigint"


def _month(i: int) -> dt.date:
    return dt.date(i // 12, i % 12 + 1, 1)


def _questions(r: random.Random, n: int) -> list[tuple]:
    """Made-up questions; some ids are stored twice, in other months or with other tags."""
    tags = ["python", "java", "go", "python|python", "java|go", "other", "", None]
    return [(r.randrange(n) * 997 - 5000, "t", None if r.random() < 0.02 else
             dt.datetime(2019 + r.randrange(3), r.randint(1, 12), r.randint(1, 28), tzinfo=dt.timezone.utc), r.choice(tags),
             None if r.random() < 0.05 else int(r.gauss(3, 9)), 0) for _ in range(n)]


def test_bitmaps_count_any_range_and_set_exactly(spark):
    r = random.Random(3)
    rows = _questions(r, 600)
    bitmaps = periods.question_bitmaps(spark.createDataFrame(rows, CORE)).checkpoint()
    for langs, first, last in [(["python"], _month(2019 * 12), _month(2021 * 12 + 11)), (["go", "java"], _month(2020 * 12 + 3), _month(2020 * 12 + 4)),
                               (["cobol"], _month(2019 * 12), _month(2021 * 12)), (LANGUAGES, _month(2019 * 12 + 6), _month(2021 * 12 + 2))]:
        want = {i for i, _, made, tags, *_ in rows if made and first <= made.date().replace(day=1) <= last
                and set((tags or "").split("|")) & set(langs)}
        assert periods.distinct_questions(bitmaps, langs, first, last).first().questions == len(want)


def test_score_quantiles_are_within_one_per_cent(spark):
    rows = _questions(random.Random(4), 3000)
    sketches = periods.score_sketches(spark.createDataFrame(rows, CORE))
    got = {(x.langage, x.mois): x for x in periods.score_quantiles_by_period(sketches).collect()}
    scores = defaultdict(list)
    last = max(made for _, _, made, _, score, _ in rows if made and score is not None)
    for _, _, made, tags, score, _ in rows:
        for tag in set((tags or "").split("|")) & set(LANGUAGES) if made and score is not None else ():
            for k in range(12):
                month = made.year * 12 + made.month - 1 + k
                if month <= last.year * 12 + last.month - 1:
                    scores[tag, _month(month)].append(score)
    assert set(got) == set(scores)
    for key, own in scores.items():
        n = len(own)
        assert got[key].n == n
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90)):
            assert v in own and sum(x < v for x in own) <= q * n + 0.01 * n and sum(x <= v for x in own) >= q * n - 0.01 * n


def _monthly(spark, counts: dict[str, list[int]], start: int):
    rows = [(dt.datetime(*_month(start + t).timetuple()[:3], tzinfo=dt.timezone.utc), name, n)
            for name, own in counts.items() for t, n in enumerate(own) if n]
    return spark.createDataFrame(rows, "mois timestamp, langage string, nombre_questions bigint")


def test_planted_cycle_is_found_and_noise_has_none(spark):
    r = np.random.default_rng(2)
    months = 97
    counts = {"python": [int(4000 + 900 * math.sin(2 * math.pi * t / 16) + 5 * t + r.normal(0, 150)) for t in range(months)],
              "java": [int(4000 + r.normal(0, 300)) for _ in range(months)],
              "go": [int(3000 + r.normal(0, 300)) for _ in range(months)], "c": [0] * 90 + [7] * 7}
    got = {x.langage: x for x in cycles.language_cycles(_monthly(spark, counts, 2015 * 12)).collect()}
    assert got["python"].period == pytest.approx(16) and got["python"].p_value < 1e-6
    # The same figures from a fast Fourier transform.
    whole = np.array([counts[k] for k in counts], float)[:, :-1]
    for name, share in zip(counts, whole / whole.sum(axis=0)):
        t = np.arange(len(share))
        power = np.abs(np.fft.fft(share - np.polyval(np.polyfit(t, share, 1), t))[1:(len(share) - 1) // 2 + 1]) ** 2
        g, k = power.max() / power.sum(), len(power)
        chance = sum((-1) ** (j - 1) * math.comb(k, j) * (1 - j * g) ** (k - 1) for j in range(1, int(1 / g) + 1))
        assert got[name].strength == pytest.approx(g) and got[name].p_value == pytest.approx(chance, abs=1e-9)
        assert (got[name].period is None) == (chance > 0.01)


def test_planted_effect_is_recovered(spark):
    """Python follows the mean of all donors; from the release on it loses a known share."""
    r = np.random.default_rng(1)
    months = 71 + 26
    donors = {name: [int(x) for x in 3000 + np.cumsum(r.normal(0, 60, months))] for name in ("go", "c", "php", "ruby", "css")}
    level = np.mean([np.array(own) / np.mean(own[:71]) for own in donors.values()], axis=0)
    python = [int(8000 * x * (1 if t < 71 else 0.7)) for t, x in enumerate(level)]
    monthly = _monthly(spark, donors | {"python": python, "ada": [0] * 80 + [5] * 17}, 2017 * 12)
    got = sorted(counterfactual.release_counterfactual(monthly).collect(), key=lambda x: x.year_after)
    assert [(x.langage, x.year_after) for x in got] == [("python", 1), ("python", 2)]
    for x in got:
        span = slice(71 + 12 * (x.year_after - 1), 71 + 12 * x.year_after)
        assert x.actual == sum(python[span])
        assert x.actual / x.expected == pytest.approx(0.7, abs=0.001) and x.fit_error < 1
    # Later questions of a language never change what is expected of it.
    halved = _monthly(spark, donors | {"python": [n if t < 71 else n // 2 for t, n in enumerate(python)]}, 2017 * 12)
    again = sorted(counterfactual.release_counterfactual(halved).collect(), key=lambda x: x.year_after)
    assert [x.expected for x in again] == pytest.approx([x.expected for x in got])


def test_mixture_is_the_best_one():
    r = np.random.default_rng(6)
    for _ in range(30):
        parts, target = r.normal(1, 0.3, (40, 12)), r.normal(1, 0.3, 40)
        weights = counterfactual.mixture(target, parts, 0.01)
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        slope = parts.T @ (parts @ weights - target) / 40 + 0.01 * weights
        # At the best point no weight can be shifted to another column with a gain.
        assert slope[weights > 0].max() - slope.min() < 1e-9


def test_tag_rules_equal_brute_force(spark):
    r = random.Random(5)
    tags = ["a", "b", "c", "d", "é", "f"]
    rows = ["|".join(r.choices(tags, k=r.randint(0, 7))) for _ in range(300)] + [None, "", "|"]
    sets = [frozenset(t for t in (x or "").split("|") if t) for x in rows]
    sets = [s for s in sets if s]
    held = Counter(frozenset(c) for s in sets for k in range(1, len(s) + 1) for c in itertools.combinations(s, k))
    want = {}
    for own, n in held.items():
        if len(own) >= 3 and n >= 20:
            for tag in own:
                confidence = n / held[own - {tag}]
                want["|".join(sorted(own - {tag})), tag] = (n, confidence, confidence / (held[frozenset([tag])] / len(sets)))
    got = {(x.antecedent, x.consequent): (x.questions, x.confidence, x.lift)
           for x in tag_stats.tag_rules(spark.createDataFrame([(x,) for x in rows], "tags string")).collect()}
    assert set(got) == set(want) and len(got) > 50
    assert all(got[k] == pytest.approx(want[k]) for k in want)


@pytest.mark.parametrize("query", ["score_quantiles_by_period", "language_cycles", "release_counterfactual", "tag_rules"])
def test_queries_run_over_odd_tables(spark, query):
    rows = getattr(catalog, query)(spark, table_root("odd")).collect()
    assert len(rows) == len(set(map(str, rows)))
