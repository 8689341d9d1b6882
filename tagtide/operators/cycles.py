"""Regular cycles in each language's share of questions, from its periodogram."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators.trends import language_month_grid


def monthly_shares(monthly: DataFrame) -> DataFrame:
    """``langage, t, n, share``: shares of each month's occurrences, without the last month.

    ``t`` counts months from 0 and ``n`` is their number.  The last month may be
    incomplete.  A month without occurrences has shares of 0.
    """
    grid = language_month_grid(monthly)
    bounds = grid.agg(F.min("k").alias("first"), F.max("k").alias("last"))
    whole = F.sum("y").over(Window.partitionBy("k"))
    share = F.when(whole > 0, F.col("y") / whole).otherwise(0.0)
    return grid.withColumn("share", share).join(F.broadcast(bounds), F.col("k") < F.col("last")).select(
        "langage", (F.col("k") - F.col("first")).alias("t"), (F.col("last") - F.col("first")).alias("n"), "share", "y")


def fisher_test(strength: Column, frequencies: Column) -> Column:
    """Chance that the strongest of so many frequencies of pure noise holds at least this part of all power."""
    def step(state: Column, j: Column) -> Column:
        ways = state["ways"] * (frequencies - j + 1) / j
        term = ways * F.pow(F.greatest(1 - j * strength, F.lit(0.0)), frequencies - 1)
        return F.struct((state["total"] + F.when(j % 2 == 1, term).otherwise(-term)).alias("total"), ways.alias("ways"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(1.0).alias("ways"))
    last = F.least(F.floor(1 / strength), frequencies).cast("int")
    total = F.aggregate(F.sequence(F.lit(1), last), start, step, lambda s: s["total"])
    return F.least(F.greatest(total, F.lit(0.0)), F.lit(1.0))


def language_cycles(monthly: DataFrame, chance: float = 0.01) -> DataFrame:
    """``langage, strength, p_value, period``: the strongest cycle in each language's share.

    The straight trend is taken out first.  ``strength`` is the part of all power
    that lies on the strongest frequency, ``p_value`` the chance of this in noise.
    ``period`` is the length of the cycle in months, or NULL if noise would do as
    much with more than the given ``chance``.
    """
    shares = monthly_shares(monthly)
    lines = shares.groupBy("langage").agg(F.regr_slope("share", "t").alias("slope"), F.avg("share").alias("level"),
                                          F.avg("t").alias("middle"), F.sum("y").alias("questions"))
    rest = shares.join(F.broadcast(lines.where(F.col("questions") > 0)), "langage").withColumn(
        "x", F.col("share") - F.col("level") - F.coalesce("slope", F.lit(0.0)) * (F.col("t") - F.col("middle")))
    count = F.floor((F.col("n") - 1) / 2).cast("int")
    waves = rest.where(count > 0).select("langage", "t", "n", "x", count.alias("count"), F.explode(F.sequence(F.lit(1), count)).alias("k"))
    # Whole turns are taken out of the angle, which keeps it exact.
    angle = 2 * math.pi * F.pmod(F.col("k") * F.col("t"), F.col("n")) / F.col("n")
    power = F.pow(F.sum(F.col("x") * F.cos(angle)), 2) + F.pow(F.sum(F.col("x") * F.sin(angle)), 2)
    powers = waves.groupBy("langage", "k", "n", "count").agg(power.alias("power"))
    best = powers.groupBy("langage", "n", "count").agg(F.max(F.struct("power", (-F.col("k")).alias("k"))).alias("top"),
                                                       F.sum("power").alias("all"))
    found = best.where(F.col("all") > 0).select("langage", (F.col("top.power") / F.col("all")).alias("strength"), "count",
                                                (-F.col("n") / F.col("top.k")).alias("length"))
    tested = found.withColumn("p_value", fisher_test(F.col("strength"), F.col("count")))
    return tested.select("langage", "strength", "p_value", F.when(F.col("p_value") <= chance, F.col("length")).alias("period"))
