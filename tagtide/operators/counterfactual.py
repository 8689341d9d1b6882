"""What a language's questions would have been without the AI chat release (synthetic control).

Before the release, each focus language is matched by a weighted mean of
languages taken as unaffected.  The same weights applied to their later months
say what to expect.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.config import FOCUS_LANGUAGES, LANGUAGES

BASE_START, BASE_END = _dt.date(2017, 1, 1), _dt.date(2022, 11, 1)

RESULT = "langage string, year_after int, actual bigint, expected double, fit_error double"


def mixture(target: np.ndarray, parts: np.ndarray, ridge: float) -> np.ndarray:
    """Weights for the columns of ``parts``, none negative and 1 in all, that come closest to ``target``.

    They minimise the mean squared difference plus ``ridge`` times the sum of
    squared weights.  Columns enter one by one while that helps; a weight that
    would turn negative leaves.
    """
    count = parts.shape[1]
    square = parts.T @ parts / len(target) + ridge * np.eye(count)
    pull = parts.T @ target / len(target)
    weights = np.zeros(count)
    used = np.zeros(count, bool)
    first = int(np.argmin(np.diag(square) / 2 - pull))
    weights[first], used[first] = 1.0, True
    while True:
        slope = square @ weights - pull
        gain = np.where(used, np.inf, slope - slope[used].mean())
        if used.all() or gain.min() > -1e-12:
            return weights
        used[int(gain.argmin())] = True
        while True:
            rows = np.flatnonzero(used)
            system = np.block([[square[np.ix_(rows, rows)], np.ones((len(rows), 1))], [np.ones((1, len(rows))), 0.0]])
            best = np.linalg.solve(system, np.append(pull[rows], 1.0))[:-1]
            if best.min() > 0:
                weights[rows] = best
                break
            falling = best <= 0
            share = (weights[rows] / np.maximum(weights[rows] - best, 1e-300))[falling].min()
            weights[rows] += share * (best - weights[rows])
            out = rows[falling & (weights[rows] <= 1e-14)]
            weights[out], used[out] = 0.0, False


def release_counterfactual(monthly: DataFrame, focus: Iterable[str] = FOCUS_LANGUAGES, langs: Iterable[str] = LANGUAGES,
                           start: _dt.date = BASE_START, end: _dt.date = BASE_END, ridge: float = 0.01) -> DataFrame:
    """``langage, year_after, actual, expected, fit_error`` for every whole year after the release.

    ``end`` is the last month before the release; years count from the next one.
    ``fit_error`` is the error of the match before the release, in questions a
    month.  A language without questions between ``start`` and ``end`` is left out.
    """
    focus = list(focus)
    base = 12 * (end.year - start.year) + end.month - start.month + 1
    month = F.to_date("mois")
    place = F.months_between(month, F.lit(start)).cast("int")
    # The latest month may be incomplete, and only years that end before it are given.
    months = monthly.agg(F.max(F.months_between(month, F.lit(start)).cast("int"))).scalar()
    points = monthly.where(F.col("mois").isNotNull() & F.col("langage").isin(list(langs)) & (place >= 0)).groupBy("langage").agg(
        F.map_from_entries(F.collect_list(F.struct(place.alias("t"), "nombre_questions"))).alias("counts"))
    known = points.withColumn("months", months).where(F.col("months") >= base)
    series = known.select("langage", F.transform(F.sequence(F.lit(0), F.col("months") - 1), lambda t: F.coalesce(
        F.col("counts")[t], F.lit(0)).cast("bigint")).alias("y"))
    series = series.where(F.aggregate(F.slice("y", 1, base), F.lit(0).cast("bigint"), lambda a, b: a + b) > 0)
    # One list per language, so the donors fit into one value.
    donors = series.where(~F.col("langage").isin(focus)).agg(F.array_sort(F.collect_list(F.struct("langage", "y")))).scalar()

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, y, others in zip(batch["langage"], batch["y"], batch["donors"]):
                y, parts = np.asarray(y, float), np.array([list(d["y"]) for d in others], float).T
                if not parts.size:
                    continue
                parts, mean = parts / parts[:base].mean(axis=0), y[:base].mean()
                weights = mixture(y[:base] / mean, parts[:base], ridge)
                likely = parts @ weights * mean
                error = float(np.sqrt(((likely - y)[:base] ** 2).mean()))
                years = range(1, (len(y) - base) // 12 + 1)
                spans = [slice(base + 12 * (n - 1), base + 12 * n) for n in years]
                yield pd.DataFrame({"langage": name, "year_after": list(years), "actual": [int(y[s].sum()) for s in spans],
                                    "expected": [float(likely[s].sum()) for s in spans], "fit_error": error})

    return series.where(F.col("langage").isin(focus)).withColumn("donors", donors).mapInPandas(match, RESULT)
