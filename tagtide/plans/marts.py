"""The six analysis tables: rebuilt in full, or brought up to date from new rows only.

The union of all questions is stored in loads: ``full`` from the last rebuild, then
one per refresh.  Beside it lies what each load adds to every count of the four
count models.  A refresh counts its own rows only; the models are the sums over
all loads.  Writing a load again replaces it, so nothing counts twice.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.operators import marts
from tagtide.operators.loading import new_rows
from tagtide.operators.questions import all_questions
from tagtide.session import ensure_checkpoint_dir
from tagtide.sinks.lake import add_to_days, with_layout
from tagtide.sinks.tables import append, materialize
from tagtide.sources.tables import LOAD_ID, core, path_exists, read_lake_layout, read_loads, read_or_empty

MODEL_TABLES = {
    "all_questions": "questions_completes",
    "daily_volume": "questions_ia_dans_le_temps",
    "daily_python_volume": "impact_ia_sur_python",
    "daily_focus_language_counts": "avant_apres_chatgpt",
    "monthly_language_counts": "evolution_langages_par_annee",
    "compare_push_activity": "comparaison_so_github",
}


UNION = MODEL_TABLES["all_questions"]
COUNTS = "question_counts"
FULL = "full"


def replace_loads(rows: DataFrame, path: str) -> int:
    """Make ``rows`` the only load of a table; returns how many there are."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        for load in spark.read.schema("load_id string").parquet(path).distinct().collect():
            materialize(rows.limit(0), posixpath.join(path, f"load_id={load.load_id}"))
    return materialize(rows, posixpath.join(path, f"load_id={FULL}"))


def read_union(spark: SparkSession, warehouse: str) -> DataFrame:
    """The questions of all loads, with the six core columns."""
    return read_loads(spark, posixpath.join(warehouse, UNION))


def build_marts(spark: SparkSession, history: DataFrame, lake: DataFrame, pushes: DataFrame,
                warehouse: str) -> DataFrame:
    """Replace all six tables under ``warehouse``; returns ``model, rows``.

    The union is written once and read back by the four models that use it,
    and the monthly counts are read back for the comparison, so no subplan is
    computed twice.
    """
    def path(name: str) -> str:
        return posixpath.join(warehouse, name)

    counts = {}
    counts[UNION] = replace_loads(all_questions(history, lake), path(UNION))
    union = read_union(spark, warehouse)
    counts["questions_ia_dans_le_temps"] = materialize(marts.daily_volume(union), path("questions_ia_dans_le_temps"))
    counts["impact_ia_sur_python"] = materialize(marts.daily_tag_volume(union), path("impact_ia_sur_python"))
    counts["avant_apres_chatgpt"] = materialize(marts.daily_language_counts(union), path("avant_apres_chatgpt"))
    counts["evolution_langages_par_annee"] = materialize(
        marts.monthly_language_counts(union), path("evolution_langages_par_annee"))
    monthly = spark.read.parquet(path("evolution_langages_par_annee"))
    replace_loads(stored_counts(spark, warehouse), path(COUNTS))
    counts["comparaison_so_github"] = materialize(marts.compare_activity(monthly, pushes), path("comparaison_so_github"))
    return spark.createDataFrame(sorted(counts.items()), "model string, rows bigint")


# The four models that hold one count per period, with their period and language columns.
COUNT_TABLES = {
    "questions_ia_dans_le_temps": ("jour", None),
    "impact_ia_sur_python": ("jour", None),
    "avant_apres_chatgpt": ("jour", "langage"),
    "evolution_langages_par_annee": ("mois", "langage"),
}


def as_counts(model: str, rows: DataFrame) -> DataFrame:
    """A count model's rows as ``model, periode, langage, count``."""
    period, language = COUNT_TABLES[model]
    name = F.col(language) if language else F.lit(None).cast("string")
    return rows.select(F.lit(model).alias("model"), F.to_date(period).alias("periode"), name.alias("langage"),
                       F.col("nombre_questions").alias("count"))


def stored_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every count of the stored models in one table: ``model, periode, langage, count``."""
    return reduce(DataFrame.unionByName, [as_counts(m, spark.read.parquet(posixpath.join(warehouse, m)))
                                          for m in COUNT_TABLES])


def counts_of(questions: DataFrame) -> DataFrame:
    """What ``questions`` add to every count of the four models."""
    models = (marts.daily_volume, marts.daily_tag_volume, marts.daily_language_counts, marts.monthly_language_counts)
    return reduce(DataFrame.unionByName, [as_counts(m, count(questions)) for m, count in zip(COUNT_TABLES, models)])


def changed_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """``model, periode, langage, old_count, new_count`` of every count that differs."""
    zero = F.lit(0).cast("bigint")
    both = before.withColumnRenamed("count", "old_count").withColumn("new_count", zero).unionByName(
        after.withColumnRenamed("count", "new_count").withColumn("old_count", zero))
    return (both.groupBy("model", "periode", "langage")
            .agg(F.sum("old_count").alias("old_count"), F.sum("new_count").alias("new_count"))
            .where(F.col("old_count") != F.col("new_count")))


COUNT_SCHEMA = T.StructType([T.StructField("model", T.StringType()), T.StructField("periode", T.DateType()),
                             T.StructField("langage", T.StringType()), T.StructField("count", T.LongType()), LOAD_ID])
STEP_SCHEMA = T.StructType([T.StructField("load", T.LongType()), T.StructField("step", T.StringType())])


def refresh_marts(spark: SparkSession, lake: DataFrame, staging: DataFrame, pushes: DataFrame, lake_root: str,
                  warehouse: str) -> DataFrame:
    """Export the staging questions that the lake lacks, add them to the models, return every changed count.

    The lake is ``lake`` (read-only here) plus the folder ``lake_root``, which
    takes the new rows.  These are set down as a load first.  If a run stops
    later, the next one finishes the same load and reports the same changes.
    Neither history nor stored questions are read, only ids of the lake.
    """
    def path(name: str) -> str:
        return posixpath.join(warehouse, name)

    def whole_lake() -> DataFrame:
        return core(lake).unionByName(core(read_lake_layout(spark, lake_root)))

    def log(step: str) -> None:
        append(spark.createDataFrame([(load, step)], STEP_SCHEMA).coalesce(1), path("refreshes"))

    ensure_checkpoint_dir(spark)
    steps = read_or_empty(spark, path("refreshes"), STEP_SCHEMA).groupBy("step").agg(F.max("load").alias("load")).collect()
    steps = {r.step: r.load for r in steps}
    load = steps.get("done", 0) + 1
    if steps.get("set down", 0) < load:
        missing = new_rows(core(staging), whole_lake())
        if not materialize(missing, path(f"{UNION}/load_id={load}")):
            return spark.createDataFrame([], "model string, periode date, langage string, old_count bigint, new_count bigint")
        log("set down")
    questions = read_loads(spark, path(UNION), only=str(load))
    add_to_days(with_layout(new_rows(questions, whole_lake())), lake_root)
    materialize(counts_of(questions), path(f"{COUNTS}/load_id={load}"))
    counts = read_loads(spark, path(COUNTS), COUNT_SCHEMA)
    sums = counts.groupBy("model", "periode", "langage").agg(F.sum("count").alias("count")).checkpoint()
    _write_models(spark, sums, pushes, warehouse)
    before = counts.where(F.col("load_id") != str(load)).groupBy("model", "periode", "langage").agg(F.sum("count").alias("count"))
    changed = changed_counts(before, sums).checkpoint()
    log("done")
    return changed


def _write_models(spark: SparkSession, sums: DataFrame, pushes: DataFrame, warehouse: str) -> None:
    """The four count models from their counts, and the comparison with pushes."""
    for model, (period, language) in COUNT_TABLES.items():
        when = F.col("periode").cast("timestamp" if period == "mois" else "date").alias(period)
        names = [F.col("langage").alias(language)] if language else []
        rows = sums.where((F.col("model") == model) & (F.col("count") != 0))
        materialize(rows.select(when, *names, F.col("count").alias("nombre_questions")), posixpath.join(warehouse, model))
    monthly = spark.read.parquet(posixpath.join(warehouse, MODEL_TABLES["monthly_language_counts"]))
    materialize(marts.compare_activity(monthly, pushes), posixpath.join(warehouse, MODEL_TABLES["compare_push_activity"]))


def replace_lake(spark: SparkSession, history: DataFrame, lake: DataFrame, pushes: DataFrame, warehouse: str) -> DataFrame:
    """Bring the six models in line with another lake; returns every changed count.

    Any question may have changed, so the models are rebuilt in full.  Changes are
    found by comparing stored counts, so a run that stopped midway is made good
    by the next one, and repeating it changes nothing.
    """
    ensure_checkpoint_dir(spark)
    before = stored_counts(spark, warehouse).checkpoint()
    build_marts(spark, history, lake, pushes, warehouse)
    return changed_counts(before, stored_counts(spark, warehouse))
