"""Answers for any period from small stored summaries, without reading the questions again.

Distinct questions are kept as bitmaps of their ids, per language, month and
range of 32,768 ids.  Bitmaps combine by OR, so a question that carries several
languages, or that several months or stores hold, still counts once.

Scores are kept as quantile sketches per language and day.  Merged sketches have the
same bound on their error as single ones.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.config import FOCUS_LANGUAGES, LANGUAGES
from tagtide.functions.tags import lit_array
from tagtide.functions.time import day, month_start
from tagtide.operators.language_trends import language_carriers

LANGUAGE_SETS = {"focus": FOCUS_LANGUAGES, "all": LANGUAGES}

# Sketch size; the rank error stays under 0.5% with near certainty.
SKETCH_SIZE = 800


def question_bitmaps(questions: DataFrame, langs: Iterable[str] = LANGUAGES) -> DataFrame:
    """``langage, mois, bucket, ids``: which questions carry a language, as bitmaps of their ids."""
    carriers = language_carriers(questions.where(F.col("creation_date").isNotNull()), langs)
    return carriers.groupBy("langage", month_start("creation_date").alias("mois"),
                            F.bitmap_bucket_number("id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("ids"))


def distinct_questions(bitmaps: DataFrame, langs: Iterable[str], first: _dt.date, last: _dt.date) -> DataFrame:
    """``questions``: how many questions of the months ``first`` to ``last`` carry any of the languages."""
    wanted = bitmaps.where(F.col("langage").isin(list(langs)) & F.col("mois").between(first, last))
    return wanted.groupBy("bucket").agg(F.bitmap_count(F.bitmap_or_agg("ids")).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("questions"))


def _windows_with(month: Column, months: int) -> Column:
    """The last months of all windows of ``months`` months that hold ``month``."""
    return F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda k: F.add_months(month, k)))


def distinct_questions_by_period(bitmaps: DataFrame, sets: Mapping[str, Iterable[str]] = LANGUAGE_SETS,
                                 months: int = 12) -> DataFrame:
    """``langages, mois, questions``: distinct questions in the ``months`` months up to each month.

    Covers every month between the first and last one with a question; those
    without any count 0.  Languages are combined before months, so that a month's
    bitmaps are copied once per set and not once per language.
    """
    names = F.filter(F.array(*[F.when(F.col("langage").isin(list(langs)), F.lit(name)) for name, langs in sets.items()]),
                     lambda x: x.isNotNull())
    monthly = bitmaps.select(F.explode(names).alias("langages"), "mois", "bucket", "ids").groupBy(
        "langages", "mois", "bucket").agg(F.bitmap_or_agg("ids").alias("ids"))
    windows = monthly.select("langages", _windows_with(F.col("mois"), months).alias("mois"), "bucket", "ids")
    found = (windows.groupBy("langages", "mois", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("ids")).alias("n"))
             .groupBy("langages", "mois").agg(F.sum("n").alias("questions")))
    grid = bitmaps.agg(F.min("mois").alias("first"), F.max("mois").alias("last")).where(F.col("first").isNotNull()).select(
        F.explode(lit_array(sets)).alias("langages"), "first", "last").select(
        "langages", F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("mois"))
    return grid.join(found, ["langages", "mois"], "left").select(
        "langages", "mois", F.coalesce("questions", F.lit(0)).cast("bigint").alias("questions"))


def score_sketches(questions: DataFrame, langs: Iterable[str] = LANGUAGES) -> DataFrame:
    """``langage, jour, n, scores``: how many rows carry a language each day, and a sketch of their scores.

    Rows with ``langage`` NULL give the number of all rated questions of the day.
    """
    rated = questions.where(F.col("creation_date").isNotNull() & F.col("score").isNotNull())
    everything = rated.groupBy(F.lit(None).cast("string").alias("langage"), day("creation_date").alias("jour")).agg(
        F.count(F.lit(1)).alias("n"), F.lit(None).cast("binary").alias("scores"))
    by_language = language_carriers(rated, langs).groupBy("langage", day("creation_date").alias("jour")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint(F.col("score").cast("bigint"), SKETCH_SIZE).alias("scores"))
    return by_language.unionByName(everything)


def merged_quantiles(sketches: DataFrame, *keys: str | Column) -> DataFrame:
    """``n``, median and 90th percentile of all scores in the sketches of each key."""
    merged = sketches.groupBy(*keys).agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("scores", SKETCH_SIZE).alias("scores"))
    quantiles = [F.kll_sketch_get_quantile_bigint("scores", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9))]
    return merged.select(*[c for c in merged.columns if c != "scores"], *quantiles)


def score_quantiles_by_period(sketches: DataFrame, months: int = 12) -> DataFrame:
    """``langage, mois, n, p50, p90`` over the ``months`` months up to each month.

    Days are merged into months first, so that few sketches are copied.  A
    language without a question in a window has no row for it.
    """
    monthly = sketches.where(F.col("langage").isNotNull()).groupBy("langage", month_start("jour").alias("mois")).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_bigint("scores", SKETCH_SIZE).alias("scores"))
    last = sketches.agg(F.max(month_start("jour"))).scalar()
    windows = monthly.select("langage", _windows_with(F.col("mois"), months).alias("mois"), "n", "scores")
    return merged_quantiles(windows.where(F.col("mois") <= last), "langage", "mois")
