"""The six analysis models: the union, four count series and the push comparison.

All counts are of tag *occurrences*: a tag repeated within a question counts
each time and a question stored twice counts twice.  Periods without rows are
absent, not zero.  Day and month filters are written as timestamp bounds so
they reach the Parquet scan, and every count is a hash aggregate with a partial
(map-side) step, which absorbs the skew of very popular tags.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.config import DAILY_SINCE, FOCUS_LANGUAGES, FOCUS_SINCE, LANGUAGES
from tagtide.functions.tags import tag_list
from tagtide.functions.time import day, month_start_ts, on_or_after_day


def explode_tags(questions: DataFrame) -> DataFrame:
    """Lateral join of each question with its split tags (``tag``); NULL tags give no rows."""
    return questions.select("*", F.explode(tag_list("tags")).alias("tag"))


def daily_volume(questions: DataFrame, since: _dt.date = DAILY_SINCE) -> DataFrame:
    """Questions per UTC day since ``since``, tagged or not: ``jour, nombre_questions``.

    The population changes over time: history and the daily feed hold every
    question, while the backfill only fetched the tracked language tags.
    """
    return (questions.where(on_or_after_day("creation_date", since))
            .groupBy(day("creation_date").alias("jour"))
            .agg(F.count(F.lit(1)).alias("nombre_questions")))


def daily_tag_volume(questions: DataFrame, tag: str = "python",
                     since: _dt.date = DAILY_SINCE) -> DataFrame:
    """Occurrences of one exact tag per UTC day since ``since``: ``jour, nombre_questions``."""
    return (explode_tags(questions.where(on_or_after_day("creation_date", since)))
            .where(F.col("tag") == F.lit(tag))
            .groupBy(day("creation_date").alias("jour"))
            .agg(F.count(F.lit(1)).alias("nombre_questions")))


def daily_language_counts(questions: DataFrame, tags: Iterable[str] = FOCUS_LANGUAGES,
                          since: _dt.date = FOCUS_SINCE) -> DataFrame:
    """Daily occurrences of each wanted tag: ``jour, langage, nombre_questions``."""
    return (explode_tags(questions.where(on_or_after_day("creation_date", since)))
            .where(F.col("tag").isin(list(tags)))
            .groupBy(day("creation_date").alias("jour"), F.col("tag").alias("langage"))
            .agg(F.count(F.lit(1)).alias("nombre_questions")))


def monthly_language_counts(questions: DataFrame, tags: Iterable[str] = LANGUAGES) -> DataFrame:
    """Monthly occurrences of each language tag: ``mois`` (TIMESTAMP), ``langage``, count.

    No date floor; a NULL creation date forms its own group with ``mois`` NULL.
    """
    return (explode_tags(questions)
            .where(F.col("tag").isin(list(tags)))
            .groupBy(month_start_ts("creation_date").alias("mois"), F.col("tag").alias("langage"))
            .agg(F.count(F.lit(1)).alias("nombre_questions")))


def yearly_language_counts(questions: DataFrame, tags: Iterable[str] = LANGUAGES) -> DataFrame:
    """Yearly occurrences of each language tag: ``annee`` (INT), ``langage``, count."""
    return (explode_tags(questions)
            .where(F.col("tag").isin(list(tags)))
            .groupBy(F.year("creation_date").alias("annee"), F.col("tag").alias("langage"))
            .agg(F.count(F.lit(1)).alias("nombre_questions")))


def compare_activity(monthly: DataFrame, pushes: DataFrame) -> DataFrame:
    """Monthly question counts beside monthly pushes per lower-cased language.

    A full outer equi-join on ``mois`` (as a date) and ``lower(langage)``: NULL
    keys never match, and push rows are not re-aggregated, so case variants and
    repeated rows each give their own row.  Both inputs are small aggregates.
    """
    so = monthly.select(F.to_date("mois").alias("mois"), F.lower("langage").alias("langage"),
                        F.col("nombre_questions").cast("bigint").alias("nombre_questions"))
    gh = pushes.select(F.col("mois").cast("date").alias("mois"), F.lower("langage").alias("langage"),
                       F.col("nb_push").cast("bigint").alias("nb_push"))
    return so.join(gh, ["mois", "langage"], "full").select("mois", "langage", "nombre_questions", "nb_push")


def order_daily(df: DataFrame) -> DataFrame:
    return df.orderBy("jour")


def order_monthly(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("mois").asc_nulls_first(), F.col("nombre_questions").desc())


def order_compare(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("mois").asc_nulls_first(), F.col("langage").asc_nulls_first())
