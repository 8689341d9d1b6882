"""Statistics over individual tags: first appearance, frequency, pairs and defects."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.tags import is_brace, tag_list, tag_set


def tag_first_seen(questions: DataFrame) -> DataFrame:
    """First appearance of each tag (earliest row, then smallest id) and rows carrying it."""
    q = questions.where(F.col("creation_date").isNotNull())
    t = q.select("id", "creation_date", F.explode(tag_set("tags")).alias("tag"))
    g = t.groupBy("tag").agg(F.min(F.struct("creation_date", "id")).alias("_f"),
                             F.count(F.lit(1)).alias("questions"))
    return g.select("tag", F.col("_f.creation_date").alias("first_seen"), F.col("_f.id").alias("first_id"),
                    "questions")


def tag_occurrence_counts(questions: DataFrame) -> DataFrame:
    """Occurrences of every non-empty tag element, repeats kept."""
    t = questions.select(F.explode(tag_list("tags")).alias("tag")).where(F.col("tag") != "")
    return t.groupBy("tag").agg(F.count(F.lit(1)).alias("occurrences"))


def top_tags(questions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tags holding at least ``min_share`` of all tag occurrences, with their counts.

    Counts come from one partially aggregated ``groupBy(tag)``; the total is a
    scalar subquery over the same counts, so nothing is collected to the driver.
    The counts are exact, which is within any approximation bound.
    """
    counts = tag_occurrence_counts(questions)
    total = counts.select(F.sum("occurrences")).scalar()
    return counts.where(F.col("occurrences") >= total * F.lit(min_share))


def tag_pairs(questions: DataFrame) -> DataFrame:
    """One row per unordered pair of different tags within a row, ``tag_a < tag_b``.

    Pairs come from the row's own sorted tag set, so their number is bounded by
    the tags of one question, never by the size of a group of rows.
    """
    s = tag_set("tags")
    pairs = F.flatten(F.transform(s, lambda a, i: F.transform(
        F.slice(s, i + 2, F.greatest(F.size(s) - i - 1, F.lit(0))), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    return questions.select(F.explode(pairs).alias("_p")).select("_p.tag_a", "_p.tag_b")


def tag_cooccurrence(questions: DataFrame) -> DataFrame:
    """Rows carrying each pair of tags together; a row stored twice counts twice."""
    return tag_pairs(questions).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("questions"))


_ISSUES = ("null_tags", "empty_tags", "brace", "empty_element", "padded_element", "upper_case",
           "repeated_element")


def _issue_flags(tags: Column) -> dict[str, Column]:
    parts = tag_list(tags)
    nonnull = tags.isNotNull()
    return {
        "null_tags": tags.isNull(),
        "empty_tags": tags == "",
        "brace": nonnull & is_brace(tags),
        "empty_element": nonnull & (tags != "") & F.exists(parts, lambda x: x == ""),
        "padded_element": nonnull & F.exists(parts, lambda x: x.rlike(r"(?U)^\s|\s$")),
        "upper_case": nonnull & tags.rlike(r"\p{Lu}"),
        "repeated_element": nonnull & (F.size(F.array_distinct(parts)) < F.size(parts)),
    }


def tag_quality_audit(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows with each known tag defect, per source; one row per source and issue, zeros kept.

    Each source is reduced by a global aggregate (always one row, even when the
    source is empty), then unpivoted into one row per issue.
    """
    parts = []
    for name, df in sources.items():
        flags = _issue_flags(F.col("tags"))
        agg = df.select("tags").agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(k) for k, c in flags.items()])
        parts.append(agg.select(F.lit(name).alias("source"), *_ISSUES))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.unpivot("source", list(_ISSUES), "issue", "rows").select(
        "source", "issue", F.col("rows").cast("bigint"))


def rising_tags(questions: DataFrame, last_month: _dt.date, months: int = 12, min_prior: int = 10, k: int = 20) -> DataFrame:
    """The ``k`` tags whose occurrences grew most between two consecutive ``months``-month windows.

    The windows end with ``last_month``, which should be the last complete one.
    Tags need ``min_prior`` occurrences in the earlier window, so a handful of
    new rows cannot rank first.  A top-k report: the limit is the feature.
    """
    from pyspark.sql import Window

    from tagtide.functions.time import month_start

    q = questions.where(F.col("creation_date").isNotNull())
    m = month_start("creation_date")
    last = F.lit(last_month)
    recent_from = F.add_months(last, -(months - 1))
    prior_from = F.add_months(last, -(2 * months - 1))
    t = (q.where(m.between(prior_from, last)).select(m.alias("m"), F.explode(tag_list("tags")).alias("tag"))
         .where(F.col("tag") != ""))
    g = t.groupBy("tag").agg(F.count_if(F.col("m") >= recent_from).alias("recent"),
                             F.count_if(F.col("m") < recent_from).alias("prior"))
    g = g.where(F.col("prior") >= min_prior).withColumn("growth", (F.col("recent") / F.col("prior")).cast("double"))
    # orderBy + limit is planned as a per-partition top-k merged at the end, so
    # only k rows per task travel; ranking those k rows is then trivial.
    top = g.orderBy(F.col("growth").desc(), F.col("tag").asc()).limit(k)
    w = Window.orderBy(F.col("growth").desc(), F.col("tag").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "tag", "prior", "recent", "growth")


def tag_rules(questions: DataFrame, min_support: int = 20) -> DataFrame:
    """``antecedent, consequent, questions, confidence, lift``: tags that go with two or more others.

    Sets of three or more tags that at least ``min_support`` rows hold together
    come from FP-growth, which shares the rows out by their rarest tags and
    never forms sets that are too rare.  Each member of a set is set against the
    others, joined by '|' in byte order.
    """
    sets = questions.select(tag_set("tags").alias("items")).where(F.size("items") > 0)
    rows = sets.count()
    # Half a row less, so that rounding cannot ask for one row more.
    model = FPGrowth(minSupport=(min_support - 0.5) / max(rows, 1)).fit(sets)
    frequent = model.freqItemsets.select(F.array_sort("items").alias("items"), "freq")
    rules = frequent.where(F.size("items") > 2).select("items", "freq", F.explode("items").alias("consequent"))
    others = F.filter("items", lambda x: x != F.col("consequent"))
    antecedents = frequent.select(F.col("items").alias("others"), F.col("freq").alias("others_freq"))
    single = frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("own_freq"))
    confidence = F.col("freq") / F.col("others_freq")
    return (rules.withColumn("others", others).join(antecedents, "others").join(single, "consequent")
            .select(F.array_join("others", "|").alias("antecedent"), "consequent", F.col("freq").alias("questions"),
                    confidence.alias("confidence"), (confidence / (F.col("own_freq") / F.lit(rows))).alias("lift")))
