"""Open-ended trend analyses: shape clusters, volume forecasts and regime changes."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.config import LANGUAGES
from tagtide.functions.tags import tag_list
from tagtide.functions.time import day
from tagtide.session import ensure_checkpoint_dir


def _month_index(m) -> F.Column:
    return (F.year(m) * 12 + F.month(m) - 1).cast("int")


def language_month_grid(monthly: DataFrame) -> DataFrame:
    """Monthly occurrences per language from the first to the last month, zeros filled in.

    The grid comes from ``sequence`` over month indices between the bounds the
    data itself gives (scalar subqueries), so it grows with the data's span.
    """
    m = (monthly.where(F.col("mois").isNotNull())
         .select("langage", _month_index(F.to_date("mois")).alias("k"), F.col("nombre_questions").cast("double").alias("y")))
    lo = m.select(F.min("k")).scalar()
    hi = m.select(F.max("k")).scalar()
    grid = m.select("langage").distinct().select("langage", F.explode(F.sequence(lo, hi)).alias("k"))
    return grid.join(m, ["langage", "k"], "left").select("langage", "k", F.coalesce("y", F.lit(0.0)).alias("y"))


def language_trajectory_clusters(monthly: DataFrame, k: int = 4,
                                 seed: int = 7, init_mode: str = "k-means||") -> DataFrame:
    """Cluster languages by the shape of their monthly curves with k-means.

    Each curve is smoothed by a centred 12-month mean (removing seasonality) and
    scaled by its own peak, so clusters group rising, falling and stable
    languages rather than big and small ones.  One row per language: ``langage,
    cluster, peak_month_index, trend`` where trend is the slope of the scaled
    curve over its last 36 months.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    g = language_month_grid(monthly)
    w = Window.partitionBy("langage").orderBy("k").rowsBetween(-6, 5)
    sm = g.withColumn("s", F.avg("y").over(w))
    peak = Window.partitionBy("langage")
    sm = sm.withColumn("z", F.col("s") / F.greatest(F.max("s").over(peak), F.lit(1e-9)))
    vec = (sm.groupBy("langage")
           .agg(F.array_sort(F.collect_list(F.struct("k", "z"))).alias("pts"),
                F.max_by("k", "s").alias("peak_k"))
           .select("langage", "peak_k", array_to_vector(F.transform("pts", lambda p: p["z"])).alias("features")))
    last = g.select(F.max("k")).scalar()
    trend = (sm.where(F.col("k") > last - 36).groupBy("langage")
             .agg(F.regr_slope("z", "k").alias("trend")))
    ensure_checkpoint_dir(monthly.sparkSession)
    vec = vec.checkpoint()
    n = vec.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, initMode=init_mode, featuresCol="features",
                   predictionCol="cluster").fit(vec)
    out = model.transform(vec).join(trend, "langage", "left")
    return out.select("langage", F.col("cluster").cast("int"), F.col("peak_k").cast("int").alias("peak_month_index"),
                      F.col("trend").cast("double"))


def question_volume_forecast(monthly: DataFrame, last_month: _dt.date, horizon: int = 6,
                             half_life: float = 12.0) -> DataFrame:
    """Forecast ``horizon`` months per language after ``last_month`` from a log-linear trend.

    For each language, log(1 + count) over its whole history (zeros filled) is
    regressed on the month index.  A month weighs half as much as one that is
    ``half_life`` months younger, so recent months lead without a cut.  The
    weighted residual spread gives an 80% band.  ``last_month`` should be the
    last month that is complete.
    """
    g = language_month_grid(monthly.where(F.to_date("mois") <= F.lit(last_month)))
    last = last_month.year * 12 + last_month.month - 1
    x, y = F.col("k") - F.lit(last), F.log1p("y")
    w = F.pow(F.lit(0.5), -x / half_life)
    fit = g.groupBy("langage").agg(F.sum(w).alias("w"), F.sum(w * x).alias("x"), F.sum(w * y).alias("y"),
                                   F.sum(w * x * x).alias("xx"), F.sum(w * x * y).alias("xy"), F.sum(w * y * y).alias("yy"))
    mx, my = F.col("x") / F.col("w"), F.col("y") / F.col("w")
    var_x = F.col("xx") / F.col("w") - mx * mx
    slope = F.when(var_x > 1e-12, (F.col("xy") / F.col("w") - mx * my) / var_x).otherwise(F.lit(0.0))
    f = fit.select("langage", slope.alias("b"), (my - slope * mx).alias("a"),
                   F.sqrt(F.greatest(F.col("yy") / F.col("w") - my * my - slope * slope * var_x, F.lit(0.0))).alias("sd"),
                   F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    ly = F.col("a") + F.col("b") * F.col("h")
    return f.select("langage", F.add_months(F.lit(last_month), F.col("h")).alias("mois"),
                    F.col("h").cast("int").alias("horizon"),
                    F.greatest(F.expm1(ly), F.lit(0.0)).alias("forecast"),
                    F.greatest(F.expm1(ly - 1.2816 * F.col("sd")), F.lit(0.0)).alias("lower"),
                    F.greatest(F.expm1(ly + 1.2816 * F.col("sd")), F.lit(0.0)).alias("upper"))


def daily_language_series(questions: DataFrame, langs: Iterable[str]) -> DataFrame:
    """Daily occurrences per language with zeros filled between its first and last day."""
    langs = list(langs)
    ensure_checkpoint_dir(questions.sparkSession)
    occ = (questions.where(F.col("creation_date").isNotNull())
           .select(day("creation_date").alias("d"), F.explode(tag_list("tags")).alias("langage"))
           .where(F.col("langage").isin(langs))
           .groupBy("langage", "d").agg(F.count(F.lit(1)).cast("double").alias("y")).checkpoint())
    span = occ.groupBy("langage").agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    grid = span.select("langage", F.explode(F.sequence("lo", "hi")).alias("d"))
    return grid.join(occ, ["langage", "d"], "left").select("langage", "d", F.coalesce("y", F.lit(0.0)).alias("y"))


def language_volume_changepoints(questions: DataFrame, langs: Iterable[str] = LANGUAGES, half_window: int = 28,
                                 threshold: float = 4.0) -> DataFrame:
    """Days where a language's daily volume shifts regime.

    For each day, the mean of the ``half_window`` days before is compared with
    the mean of the ``half_window`` days from it, scaled by the pooled standard
    error (a two-sample t statistic).  A day is a change point when |t| exceeds
    ``threshold`` and is the largest within ``half_window`` days either side.
    Windows run per language over a zero-filled daily series, whose length is
    bounded by the calendar.
    """
    s = daily_language_series(questions, langs)
    o = Window.partitionBy("langage").orderBy("d")
    before = o.rowsBetween(-half_window, -1)
    after = o.rowsBetween(0, half_window - 1)
    st = (s.withColumn("n_b", F.count("y").over(before)).withColumn("n_a", F.count("y").over(after))
          .withColumn("m_b", F.avg("y").over(before)).withColumn("m_a", F.avg("y").over(after))
          .withColumn("v_b", F.var_samp("y").over(before)).withColumn("v_a", F.var_samp("y").over(after))
          .where((F.col("n_b") == half_window) & (F.col("n_a") == half_window)))
    se = F.sqrt((F.coalesce("v_b", F.lit(0.0)) + F.coalesce("v_a", F.lit(0.0))) / F.lit(half_window) + F.lit(1e-9))
    st = st.withColumn("t_stat", (F.col("m_a") - F.col("m_b")) / se)
    around = o.rowsBetween(-half_window, half_window)
    st = st.withColumn("_peak", F.max(F.abs("t_stat")).over(around))
    return (st.where((F.abs("t_stat") >= threshold) & (F.abs("t_stat") == F.col("_peak")))
            .select("langage", F.col("d").alias("day"), F.col("m_b").alias("mean_before"),
                    F.col("m_a").alias("mean_after"), F.col("t_stat").cast("double"),
                    F.when(F.col("m_a") > F.col("m_b"), F.lit("up")).otherwise(F.lit("down")).alias("direction")))

