"""Iterative graph algorithms on the tag co-occurrence graph, as DataFrame loops.

Each iteration is a join of the edge list with the current node values and a
grouped aggregate.  Lineage is cut with reliable ``checkpoint()`` into the
cluster's checkpoint folder, so a lost executor recomputes one step rather
than the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.session import ensure_checkpoint_dir


def support_edges(pairs: DataFrame, min_support: int = 20) -> DataFrame:
    """Undirected edges ``tag_a < tag_b`` with at least ``min_support`` co-occurring rows."""
    return pairs.where(F.col("questions") >= min_support).select("tag_a", "tag_b", "questions")


def _both_ways(edges: DataFrame, weight: str | None = None) -> DataFrame:
    w = [F.col(weight).alias("w")] if weight else []
    fwd = edges.select(F.col("tag_a").alias("u"), F.col("tag_b").alias("v"), *w)
    back = edges.select(F.col("tag_b").alias("u"), F.col("tag_a").alias("v"), *w)
    return fwd.unionByName(back)


def component_labels(edges: DataFrame, max_iter: int = 100) -> DataFrame:
    """(node, label) for every node of an edge list ``(u, v)``: the smallest node of its component.

    Alternates two steps that keep components intact.  The large star links
    every larger neighbour of a node to the smallest node in reach; the small
    star does the same for smaller neighbours.  Both turn chains into stars, so
    the number of rounds grows with the logarithm of the component size.  Each
    round joins on single nodes, never on a component's label, and drops
    repeated edges.  Raises ``RuntimeError`` if ``max_iter`` rounds do not
    settle the edges, so no unfinished labels are returned.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)

    def measured(e: DataFrame) -> tuple[DataFrame, tuple]:
        kept = e.distinct().checkpoint()
        return kept, tuple(kept.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    # From here on u > v: a node points to a smaller one.
    links, state = measured(both.where(F.col("u") > F.col("v")))
    for _ in range(max_iter):
        ways = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = ways.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (ways.where(F.col("v") > F.col("u")).join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        large = large.distinct().checkpoint()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where(F.col("v") != F.col("m")).select(
            F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v")))
        before = state
        links, state = measured(small)
        if state == before:
            break
    else:
        raise RuntimeError(f"components did not settle within {max_iter} rounds")
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(
        roots.select("node", F.col("node").alias("label")))


def connected_components(edges: DataFrame, max_iter: int = 100) -> DataFrame:
    """Label every tag with the smallest tag (byte order) of its component, plus the component's size."""
    labels = component_labels(edges.select(F.col("tag_a").alias("u"), F.col("tag_b").alias("v")), max_iter)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("tag"), F.col("label").alias("component"),
                                              F.col("size").cast("bigint"))


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
                      max_iter: int = 1000, check_every: int = 25) -> DataFrame:
    """PageRank on an undirected weighted graph, walking each edge in proportion to its weight.

    rank(v) = (1 - d)/N + d * sum over neighbours u of rank(u) * w(u,v) / W(u).
    Every node has an edge, so there are no dangling nodes and the ranks sum to
    1.  Power iteration contracts by ``d`` per step; the loop stops when the L1
    change over one step falls below ``tol``, checked every ``check_every``
    steps, where the ranks are also checkpointed.  Raises ``RuntimeError`` if
    ``max_iter`` steps do not reach ``tol``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    out = _both_ways(edges, "questions")
    # The edge list comes from a large aggregation; it is cut once here and
    # every later use (totals, node count, start vector) reads the checkpoint.
    trans = (out.join(out.groupBy("u").agg(F.sum("w").alias("w_total")), "u")
             .select("u", "v", "w", (F.col("w") / F.col("w_total")).alias("p")).checkpoint())
    totals = trans.groupBy("u").agg(F.sum("w").alias("w_total")).checkpoint()
    trans = trans.select("u", "v", "p")
    n = totals.count()
    if n == 0:
        return totals.select(F.col("u").alias("tag"), F.lit(None).cast("double").alias("rank"))
    base = (1.0 - damping) / n
    # Start from the walk's own stationary law (rank in proportion to W(u)),
    # which is close to the answer on co-occurrence graphs.
    total_w = totals.agg(F.sum("w_total")).first()[0]
    rank = totals.select(F.col("u").alias("node"), (F.col("w_total") / F.lit(total_w)).alias("rank"))

    def step(r: DataFrame) -> DataFrame:
        # Every node has an edge, hence a neighbour with positive rank, so the
        # grouped contributions already list every node.
        return (trans.join(r.withColumnRenamed("node", "u"), "u").groupBy(F.col("v").alias("node"))
                .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("p") * F.col("rank"))).alias("rank")))

    it = 0
    while it < max_iter:
        for _ in range(check_every - 1):
            rank = step(rank)
            it += 1
        prev = rank.checkpoint()
        rank = step(prev).checkpoint()
        it += 1
        delta = (rank.alias("a").join(prev.alias("b"), "node")
                 .agg(F.sum(F.abs(F.col("a.rank") - F.col("b.rank")))).first()[0])
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still moved by {delta} after {it} steps")
    return rank.select(F.col("node").alias("tag"), F.col("rank").cast("double"))
