"""Analyses of the language series: shares, changes, life cycles, rankings and statistics."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.config import DAILY_SINCE, FOCUS_LANGUAGES, LANGUAGES, RELEASE_DATE
from tagtide.functions.tags import tag_list
from tagtide.functions.time import day, month_start, on_or_after_day, start_of


def _known_months(monthly: DataFrame) -> DataFrame:
    return monthly.where(F.col("mois").isNotNull())


def language_share_monthly(monthly: DataFrame) -> DataFrame:
    """Each language's share of its month's language-tag occurrences (shares sum to 1).

    The window is partitioned by month and holds at most one row per language.
    """
    w = Window.partitionBy("mois")
    m = _known_months(monthly)
    return m.select("mois", "langage", "nombre_questions",
                    (F.col("nombre_questions") / F.sum("nombre_questions").over(w)).cast("double").alias("share"))


def language_month_over_month(monthly: DataFrame) -> DataFrame:
    """Change against the calendar month before, 0 when that month has no row.

    The previous month is found by an equi-join on ``(langage, mois - 1 month)``
    rather than ``lag``, so a gap of several months is not taken for the month
    before.
    """
    m = _known_months(monthly)
    prev = m.select(F.col("langage").alias("_lang"), F.add_months(F.to_date("mois"), 1).alias("_next"),
                    F.col("nombre_questions").alias("_prev"))
    j = m.withColumn("_d", F.to_date("mois")).join(
        prev, (F.col("langage") == F.col("_lang")) & (F.col("_d") == F.col("_next")), "left")
    previous = F.coalesce(F.col("_prev"), F.lit(0)).cast("bigint")
    return j.select(
        "mois", "langage", "nombre_questions", previous.alias("previous"),
        (F.col("nombre_questions") - previous).alias("delta"),
        F.when(previous != 0, (F.col("nombre_questions") - previous) / previous).cast("double").alias("growth"))


def language_lifecycle(monthly: DataFrame) -> DataFrame:
    """First, last and peak month per language, its total and the last twelve months' volume.

    ``latest`` is the last month of the whole series, taken as a scalar
    subquery; the peak is the largest count, the earliest month on ties.
    """
    m = _known_months(monthly)
    latest = m.select(F.max("mois")).scalar()
    recent = F.col("mois") >= (latest - F.expr("INTERVAL 11 MONTHS"))
    g = m.groupBy("langage").agg(
        F.min("mois").alias("first_month"), F.max("mois").alias("last_month"),
        F.min(F.struct((-F.col("nombre_questions")).alias("neg"), F.col("mois"))).alias("_peak"),
        F.sum("nombre_questions").alias("total"),
        F.sum(F.when(recent, F.col("nombre_questions")).otherwise(F.lit(0))).alias("last12"))
    return g.select("langage", "first_month", "last_month",
                    F.col("_peak.mois").alias("peak_month"),
                    (-F.col("_peak.neg")).cast("bigint").alias("peak_count"),
                    F.col("total").cast("bigint").alias("total"), F.col("last12").cast("bigint").alias("last12"))


def top_languages_per_month(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most asked-about languages of each month, ranks without gaps or ties.

    ``row_number() <= k`` lets Spark insert a partial WindowGroupLimit before the
    shuffle.
    """
    w = Window.partitionBy("mois").orderBy(F.col("nombre_questions").desc(), F.col("langage").asc())
    m = _known_months(monthly)
    return (m.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("mois", F.col("rank").cast("int"), "langage", "nombre_questions"))


def python_share_daily(questions: DataFrame, since: _dt.date = DAILY_SINCE, tag: str = "python") -> DataFrame:
    """Daily occurrences of a tag over all questions of the day (can exceed 1)."""
    own = F.size(F.filter(tag_list("tags"), lambda t: t == tag))
    g = (questions.where(on_or_after_day("creation_date", since)).groupBy(day("creation_date").alias("jour"))
         .agg(F.count(F.lit(1)).alias("total"),
              F.sum(F.when(F.col("tags").isNull(), 0).otherwise(own)).cast("bigint").alias("python")))
    return g.select("jour", "total", "python", (F.col("python") / F.col("total")).cast("double").alias("share"))


def _language_frame(questions: DataFrame, langs: Iterable[str]) -> DataFrame:
    """A one-column frame of the wanted languages, built by Spark from a literal array."""
    spark = questions.sparkSession
    arr = F.array(*[F.lit(x) for x in langs])
    return spark.range(1).select(F.explode(arr).alias("langage"))


def focus_languages_before_after(questions: DataFrame, langs: Iterable[str] = FOCUS_LANGUAGES,
                                 release: _dt.date = RELEASE_DATE, window_days: int = 365) -> DataFrame:
    """Occurrences in the ``window_days`` before and from a release date, and their ratio.

    Only the two years around the release are scanned (a pushed time bound).
    Every language gets a row, zeros included.
    """
    langs = list(langs)
    lo = release - _dt.timedelta(days=window_days)
    hi = release + _dt.timedelta(days=window_days)
    occ = (questions.where((F.col("creation_date") >= start_of(lo)) & (F.col("creation_date") < start_of(hi)))
           .select(day("creation_date").alias("d"), F.explode(tag_list("tags")).alias("langage"))
           .where(F.col("langage").isin(langs)))
    rel = F.lit(release)
    counts = occ.groupBy("langage").agg(
        F.count_if(F.col("d") < rel).alias("before"), F.count_if(F.col("d") >= rel).alias("after"))
    j = _language_frame(questions, langs).join(counts, "langage", "left")
    before = F.coalesce(F.col("before"), F.lit(0)).cast("bigint")
    after = F.coalesce(F.col("after"), F.lit(0)).cast("bigint")
    return j.select("langage", before.alias("before"), after.alias("after"),
                    F.when(before != 0, after / before).cast("double").alias("ratio"))


def language_carriers(questions: DataFrame, langs: Iterable[str] = LANGUAGES) -> DataFrame:
    """One row per (question row, language it carries), a repeated tag counted once."""
    return (questions.select("*", F.explode(F.array_distinct(tag_list("tags"))).alias("langage"))
            .where(F.col("langage").isin(list(langs))))


def score_answer_stats_by_language(questions: DataFrame, langs: Iterable[str] = LANGUAGES) -> DataFrame:
    """Per UTC year and language: questions, average score and the share left unanswered."""
    c = language_carriers(questions, langs)
    g = c.groupBy(F.year("creation_date").alias("annee"), "langage").agg(
        F.count(F.lit(1)).alias("questions"), F.avg("score").alias("avg_score"),
        F.count_if(F.col("answer_count") == 0).alias("unanswered"))
    return g.select("annee", "langage", "questions", F.col("avg_score").cast("double"),
                    "unanswered", (F.col("unanswered") / F.col("questions")).cast("double").alias("unanswered_share"))


def distinct_questions_per_language_month(questions: DataFrame, langs: Iterable[str] = LANGUAGES) -> DataFrame:
    """Distinct question ids per month and language; a question stored twice counts once."""
    c = language_carriers(questions.where(F.col("creation_date").isNotNull()), langs)
    return (c.select(month_start("creation_date").alias("mois"), "langage", "id").distinct()
            .groupBy("mois", "langage").agg(F.count("id").alias("distinct_questions")))


def approx_score_quantiles_by_language(questions: DataFrame, langs: Iterable[str] = LANGUAGES,
                                       accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of score per language (rank error <= n / accuracy)."""
    c = language_carriers(questions.where(F.col("score").isNotNull()), langs)
    g = c.groupBy("langage").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("score", [0.5, 0.9], accuracy).alias("_q"))
    return g.select("langage", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"))


def both_sides(compare: DataFrame) -> DataFrame:
    return compare.where(F.col("nombre_questions").isNotNull() & F.col("nb_push").isNotNull())


def language_correlation(compare: DataFrame, min_points: int = 3) -> DataFrame:
    """Pearson correlation of monthly questions and pushes per language (NULL without variance)."""
    x = F.col("nombre_questions").cast("double")
    y = F.col("nb_push").cast("double")
    g = both_sides(compare).groupBy("langage").agg(
        F.count(F.lit(1)).alias("points"), F.covar_pop(x, y).alias("_c"),
        F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"))
    r = F.when((F.col("_vx") > 0) & (F.col("_vy") > 0),
               F.try_divide(F.col("_c"), F.sqrt(F.col("_vx") * F.col("_vy"))))
    return g.where(F.col("points") >= min_points).select("langage", "points", r.cast("double").alias("correlation"))


def push_question_ratio(compare: DataFrame) -> DataFrame:
    """Pushes per question for each comparison row that has both sides."""
    b = both_sides(compare)
    return b.select("mois", "langage", "nombre_questions", "nb_push",
                    (F.col("nb_push") / F.col("nombre_questions")).cast("double").alias("pushes_per_question"))


def source_coverage_monthly(questions_with_origin: DataFrame, langs: Iterable[str] = LANGUAGES) -> DataFrame:
    """Per UTC month: rows from each source, untagged rows and rows without a tracked language."""
    q = questions_with_origin.where(F.col("creation_date").isNotNull())
    langs = list(langs)
    has_lang = F.coalesce(F.arrays_overlap(tag_list("tags"), F.array(*[F.lit(x) for x in langs])), F.lit(False))
    return q.groupBy(month_start("creation_date").alias("mois")).agg(
        F.count_if(F.col("origin") == "history").alias("history_rows"),
        F.count_if(F.col("origin") == "lake").alias("lake_rows"),
        F.count_if(F.col("tags").isNull() | (F.col("tags") == "")).alias("untagged_rows"),
        F.count_if(~has_lang).alias("no_language_rows"))


def language_rank_yearly(yearly: DataFrame) -> DataFrame:
    """Each language's rank per year (by occurrences, then name) beside its rank the year before.

    ``rank_change`` is positive when a language climbed; NULL in its first year.
    Windows are per year and hold at most one row per language.
    """
    y = yearly.where(F.col("annee").isNotNull())
    w = Window.partitionBy("annee").orderBy(F.col("nombre_questions").desc(), F.col("langage").asc())
    ranked = y.withColumn("rank", F.row_number().over(w).cast("int"))
    prev = ranked.select(F.col("langage").alias("_l"), (F.col("annee") + 1).alias("_a"),
                         F.col("rank").alias("previous_rank"))
    j = ranked.join(prev, (F.col("langage") == F.col("_l")) & (F.col("annee") == F.col("_a")), "left")
    return j.select("annee", "langage", "nombre_questions", "rank", "previous_rank",
                    (F.col("previous_rank") - F.col("rank")).cast("int").alias("rank_change"))


def push_question_lead_lag(compare: DataFrame, max_lag: int = 6, min_points: int = 6) -> DataFrame:
    """Correlation of monthly questions with pushes ``lag`` months later, per language.

    Case variants of a push language are summed per month first.  A positive
    lag with a high correlation means questions run ahead of code activity; a
    negative one, that code leads.  The push side is repeated once per lag (a
    fixed, small factor) and joined back on ``(langage, mois)``.
    """
    q = (compare.where(F.col("nombre_questions").isNotNull() & F.col("mois").isNotNull())
         .select("mois", "langage", F.col("nombre_questions").cast("double").alias("x")).distinct())
    p = (compare.where(F.col("nb_push").isNotNull() & F.col("mois").isNotNull() & F.col("langage").isNotNull())
         .groupBy("mois", "langage").agg(F.sum("nb_push").cast("double").alias("y")))
    shifted = p.select("langage", "y", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag"),
                       F.col("mois").alias("_pm"))
    shifted = shifted.select("langage", "y", "lag", F.add_months("_pm", -F.col("lag")).alias("mois"))
    g = q.join(shifted, ["langage", "mois"]).groupBy("langage", "lag").agg(
        F.count(F.lit(1)).alias("points"), F.covar_pop("x", "y").alias("_c"),
        F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"))
    r = F.when((F.col("_vx") > 0) & (F.col("_vy") > 0), F.try_divide(F.col("_c"), F.sqrt(F.col("_vx") * F.col("_vy"))))
    return g.where(F.col("points") >= min_points).select(
        "langage", F.col("lag").cast("int"), "points", r.cast("double").alias("correlation"))


def activity_years(monthly: DataFrame, pushes: DataFrame, release: _dt.date = RELEASE_DATE) -> DataFrame:
    """Questions and pushes per language in the twelve-month years around ``release``.

    Year 0 ends with the release month.  Push rows repeated exactly count once,
    case variants of a language add up.  ``last_question`` and ``last_push`` are
    the latest months seen, counted from the start of year 0.
    """
    zero = release.year * 12 + release.month - 11

    def month() -> Column:
        return F.year("mois") * 12 + F.month("mois") - F.lit(zero)

    none = F.lit(None).cast("bigint")
    q = _known_months(monthly).select("langage", month().alias("m"), F.col("nombre_questions").alias("questions"),
                                      none.alias("pushes"))
    p = (_known_months(pushes).where(F.col("langage").isNotNull() & F.col("nb_push").isNotNull()).distinct()
         .select(F.lower("langage").alias("langage"), month().alias("m"), none.alias("questions"),
                 F.col("nb_push").alias("pushes")))
    return q.unionByName(p).groupBy("langage", F.floor(F.col("m") / 12).cast("int").alias("year")).agg(
        F.coalesce(F.sum("questions"), F.lit(0)).alias("questions"),
        F.coalesce(F.sum("pushes"), F.lit(0)).alias("pushes"),
        F.max(F.when(F.col("questions").isNotNull(), F.col("m"))).alias("last_question"),
        F.max(F.when(F.col("pushes").isNotNull(), F.col("m"))).alias("last_push"))


def decline_or_less_asking(years: DataFrame) -> DataFrame:
    """Whether a language declined after the release or its users merely ask less.

    Compares each whole year after the release with the year before it, for
    languages with both questions and pushes in that year: 'decline' if both
    fell, 'less_asking' if only questions did, 'more_asking' if only pushes did,
    else 'growth'.  ``years`` comes from ``activity_years``; it is small and read
    several times.
    """
    newest = tuple(years.agg(F.max("last_question"), F.max("last_push")).first())
    whole = 0 if None in newest else min(newest) // 12 - 1
    before = years.where((F.col("year") == 0) & (F.col("questions") > 0) & (F.col("pushes") > 0)).select(
        "langage", F.explode(F.array(*[F.lit(n) for n in range(1, whole + 1)]).cast("array<int>")).alias("year_after"),
        F.col("questions").alias("questions_before"), F.col("pushes").alias("pushes_before"))
    after = years.select("langage", F.col("year").alias("year_after"), F.col("questions").alias("_q"),
                         F.col("pushes").alias("_p"))
    j = before.join(after, ["langage", "year_after"], "left").fillna(0, ["_q", "_p"])
    fewer_questions, fewer_pushes = F.col("_q") < F.col("questions_before"), F.col("_p") < F.col("pushes_before")
    verdict = (F.when(fewer_questions & fewer_pushes, "decline").when(fewer_questions, "less_asking")
               .when(fewer_pushes, "more_asking").otherwise("growth"))
    return j.select("langage", "year_after", "questions_before", F.col("_q").alias("questions_after"),
                    "pushes_before", F.col("_p").alias("pushes_after"), verdict.alias("verdict"))
