"""Code-push activity per month, repository and language.

Raw events are reduced early: pushes are deduplicated on ``event_id`` (a
shuffle on a uniformly spread key), then counted per repository and month with
a partially aggregated hash aggregate.  Only those counts, a few rows per
repository, meet the repository language lists, so a mirroring repository that
holds a large share of all events never makes one join task hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.config import PUSH_EVENT
from tagtide.functions.time import day, month_start


def distinct_pushes(events: DataFrame, columns: tuple[str, ...] = ("repo_name", "created_at")) -> DataFrame:
    """One row per distinct push ``event_id``; exactly repeated rows count once.

    Rows sharing an ``event_id`` are copies, so a ``distinct`` over the needed
    columns is a hash aggregate (map-side partial step, shuffle spread by the
    event id) rather than a sort-based ``first()`` per id.
    """
    cols = ["event_id", *columns]
    return events.where(F.col("type") == PUSH_EVENT).select(*cols).distinct()


def repo_month_pushes(events: DataFrame) -> DataFrame:
    """Distinct pushes per repository (exact name) and UTC month: ``mois, repo_name, pushes``."""
    return (distinct_pushes(events)
            .groupBy(month_start("created_at").alias("mois"), "repo_name")
            .agg(F.count(F.lit(1)).alias("pushes")))


def repo_language_names(repo_languages: DataFrame) -> DataFrame:
    """Distinct non-NULL language names per repository: ``repo_name, langage``."""
    names = F.array_distinct(F.filter(F.transform("language", lambda e: e["name"]), lambda n: n.isNotNull()))
    return repo_languages.select("repo_name", F.explode(names).alias("langage"))


def primary_language(repo_languages: DataFrame) -> DataFrame:
    """Each repository's largest language by bytes; NULL bytes rank lowest, ties to the smallest name.

    Computed inside each row with ``array_min`` over an ordering struct: no shuffle.
    """
    keyed = F.transform(F.filter("language", lambda e: e["name"].isNotNull()), lambda e: F.struct(
        e["bytes"].isNull().alias("no_bytes"), (-e["bytes"]).alias("neg_bytes"), e["name"].alias("name")))
    return (repo_languages.select("repo_name", F.array_min(keyed).alias("_p"))
            .where(F.col("_p").isNotNull()).select("repo_name", F.col("_p.name").alias("langage")))


def monthly_push_by_language(events: DataFrame, repo_languages: DataFrame) -> DataFrame:
    """Monthly pushes per repository language; a push credits each language of its repository once.

    Repositories absent from the language lists, or with no named language,
    give nothing.  ``commit_count`` is not used.
    """
    rm = repo_month_pushes(events)
    langs = repo_language_names(repo_languages)
    return (rm.join(langs, "repo_name")
            .groupBy("mois", "langage").agg(F.sum("pushes").cast("bigint").alias("nb_push")))


def push_activity_primary_language(events: DataFrame, repo_languages: DataFrame) -> DataFrame:
    """Monthly pushes per language when a repository counts only for its largest language."""
    rm = repo_month_pushes(events)
    return (rm.join(primary_language(repo_languages), "repo_name")
            .groupBy("mois", "langage").agg(F.sum("pushes").cast("bigint").alias("nb_push")))


def monthly_active_repos_by_language(events: DataFrame, repo_languages: DataFrame) -> DataFrame:
    """Distinct repositories pushed per month and repository language."""
    rm = repo_month_pushes(events).select("mois", "repo_name")
    return (rm.join(repo_language_names(repo_languages), "repo_name")
            .groupBy("mois", "langage").agg(F.count(F.lit(1)).alias("repos")))


def repo_language_coverage(events: DataFrame, repo_languages: DataFrame) -> DataFrame:
    """Per month, the share of pushes whose repository lists at least one named language."""
    rm = repo_month_pushes(events)
    known = repo_language_names(repo_languages).select("repo_name").distinct().withColumn("_k", F.lit(True))
    j = rm.join(known, "repo_name", "left")
    g = j.groupBy("mois").agg(
        F.sum("pushes").cast("bigint").alias("pushes"),
        F.sum(F.when(F.col("_k"), F.col("pushes")).otherwise(F.lit(0))).cast("bigint").alias("credited"))
    return g.select("mois", "pushes", "credited", (F.col("credited") / F.col("pushes")).cast("double").alias("share"))


def language_bytes_totals(repo_languages: DataFrame) -> DataFrame:
    """Repositories and bytes of code per exact language name."""
    e = repo_languages.select("repo_name", F.explode("language").alias("e")).where(F.col("e.name").isNotNull())
    return e.groupBy(F.col("e.name").alias("language")).agg(
        F.count_distinct("repo_name").alias("repos"), F.sum("e.bytes").cast("bigint").alias("total_bytes"))


def top_pushed_repos_per_month(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` repositories with the most pushes each month (ties by name, byte order).

    ``row_number() <= k`` is planned with a partial WindowGroupLimit before the
    shuffle, so each month sends at most ``k`` rows per map task.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("mois").orderBy(F.col("pushes").desc(), F.col("repo_name").asc())
    rm = repo_month_pushes(events)
    return (rm.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("mois", F.col("rank").cast("int"), "repo_name", "pushes"))


def distinct_pushers_per_month(events: DataFrame) -> DataFrame:
    """Distinct pushes and distinct pushing accounts per month.

    Pushes are first counted per account, so an account with many pushes is one row when accounts are counted.
    """
    per_actor = (distinct_pushes(events, ("actor_id", "created_at"))
                 .groupBy(month_start("created_at").alias("mois"), "actor_id").agg(F.count(F.lit(1)).alias("n")))
    return per_actor.groupBy("mois").agg(F.sum("n").alias("pushes"), F.count("actor_id").alias("pushers"))


def _lower_summed(df: DataFrame, value: str, alias: str) -> DataFrame:
    return (df.where(F.col("langage").isNotNull())
            .groupBy(F.col("mois").cast("date").alias("mois"), F.lower("langage").alias("langage"))
            .agg(F.sum(value).cast("bigint").alias(alias)))


def push_activity_reconciliation(hand: DataFrame, built: DataFrame) -> DataFrame:
    """The hand-kept tally beside the one rebuilt from events, per month and lower-cased language."""
    h = _lower_summed(hand, "nb_push", "hand_push")
    b = _lower_summed(built, "nb_push", "built_push")
    j = h.join(b, ["mois", "langage"], "full")
    return j.select("mois", "langage", "hand_push", "built_push",
                    (F.col("built_push") - F.col("hand_push")).alias("difference"))


def push_bursts(events: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Runs of at least two pushes to one repository with no longer break than ``gap_minutes``.

    ``events`` holds each event once.  Returns ``repo_name, started_at, ended_at,
    pushes, actors, commits``.  Bursts are first found within each day, so the
    events of a very busy repository are spread over its days; a second pass
    joins those that go on past midnight, from a few rows per day.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")

    pushes = events.where(F.col("type") == PUSH_EVENT).select(
        "repo_name", "created_at", "actor_id", F.coalesce("commit_count", F.lit(0)).alias("commits"), day("created_at").alias("day"))
    in_day = Window.partitionBy("repo_name", "day").orderBy("created_at")
    before = F.lag("created_at").over(in_day)
    marked = pushes.withColumn("new", F.when(F.col("created_at") <= before + gap, 0).otherwise(1))
    parts = marked.withColumn("part", F.sum("new").over(in_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    # One row per account and part; distinct accounts are counted after parts are joined.
    accounts = parts.groupBy("repo_name", "day", "part", "actor_id").agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count(F.lit(1)).alias("pushes"),
        F.sum("commits").alias("commits"))
    spans = accounts.groupBy("repo_name", "day", "part").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    over_days = Window.partitionBy("repo_name").orderBy("first")
    begins = F.when(F.col("first") <= F.lag("last").over(over_days) + gap, 0).otherwise(1)
    bursts = spans.withColumn("new", begins).withColumn("burst", F.sum("new").over(over_days)).select(
        "repo_name", "day", "part", "burst")
    by_account = accounts.join(bursts, ["repo_name", "day", "part"]).groupBy("repo_name", "burst", "actor_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("pushes").alias("pushes"), F.sum("commits").alias("commits"))
    return by_account.groupBy("repo_name", "burst").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("pushes").alias("pushes"),
        F.count("actor_id").alias("actors"), F.sum("commits").cast("bigint").alias("commits")).where(
        F.col("pushes") >= 2).drop("burst")
