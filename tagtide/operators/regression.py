"""Segmented least squares of monthly language volume around a release month."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.config import FOCUS_LANGUAGES
from tagtide.functions.tags import tag_list
from tagtide.functions.time import month_start, start_of


def _months_between(a: _dt.date, b: _dt.date) -> int:
    return (b.year - a.year) * 12 + (b.month - a.month)


def monthly_series(questions: DataFrame, langs: Iterable[str], first: _dt.date, last: _dt.date) -> DataFrame:
    """Occurrences per language and month index ``t`` (0 = ``first``) with zeros filled in.

    The grid of languages x months is generated by Spark (``sequence`` then
    ``explode``) from the parameters, and the counts are left-joined onto it.
    """
    langs = list(langs)
    n = _months_between(first, last)
    after_last = _dt.date(last.year + (last.month // 12), last.month % 12 + 1, 1)
    occ = (questions.where((F.col("creation_date") >= start_of(first)) & (F.col("creation_date") < start_of(after_last)))
           .select(month_start("creation_date").alias("m"), F.explode(tag_list("tags")).alias("langage"))
           .where(F.col("langage").isin(langs))
           .groupBy("langage", F.months_between("m", F.lit(first)).cast("int").alias("t"))
           .agg(F.count(F.lit(1)).alias("y")))
    grid = questions.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(x) for x in langs])).alias("langage"),
    ).select("langage", F.explode(F.sequence(F.lit(0), F.lit(n))).alias("t"))
    return grid.join(occ, ["langage", "t"], "left").select(
        "langage", "t", F.coalesce(F.col("y"), F.lit(0)).cast("double").alias("y"))


def segmented_fit(series: DataFrame, break_t: int) -> DataFrame:
    """OLS of y = a + b t + c post + d post (t - k), with post = [t >= k].

    That design spans the same space as two separate lines, one before and one
    from ``k``, so the fit is two simple regressions computed with aggregates:
    a, b from the first segment; c and d from the jump in level and slope at k.
    r2 = 1 - SSE / SST, NULL when y is constant.
    """
    def line(part: Column) -> Column:
        t, y = F.when(part, F.col("t")), F.when(part, F.col("y"))
        slope = F.covar_pop(t, y) / F.var_pop(t)
        return F.struct(slope.alias("slope"), (F.avg(y) - slope * F.avg(t)).alias("start"),
                        (F.count(t) * (F.var_pop(y) - slope * F.covar_pop(t, y))).alias("sse"))

    fits = series.groupBy("langage").agg(
        line(F.col("t") < break_t).alias("pre"), line(F.col("t") >= break_t).alias("post"),
        (F.count(F.lit(1)) * F.var_pop("y")).alias("sst"))
    slope_change = F.col("post.slope") - F.col("pre.slope")
    sse = F.greatest(F.col("pre.sse") + F.col("post.sse"), F.lit(0.0))
    return fits.select(
        "langage", F.col("pre.start").alias("baseline"), F.col("pre.slope").alias("slope"),
        (F.col("post.start") - F.col("pre.start") + break_t * slope_change).alias("level_change"),
        slope_change.alias("slope_change"), F.when(F.col("sst") > 0, F.lit(1.0) - sse / F.col("sst")).alias("r2"))


def release_effect_regression(questions: DataFrame, langs: Iterable[str] = FOCUS_LANGUAGES,
                              first: _dt.date = _dt.date(2020, 1, 1), last: _dt.date = _dt.date(2026, 5, 1),
                              release_month: _dt.date = _dt.date(2022, 12, 1)) -> DataFrame:
    """Level and slope change of monthly volume per focus language from ``release_month`` on."""
    series = monthly_series(questions, langs, first, last)
    return segmented_fit(series, _months_between(first, release_month))
