"""Resharding a table with the fewest bytes moved.

Old shard sizes and new capacities form a transport problem: keeping a byte
costs nothing, moving it costs one.  A minimum-cost flow says how many bytes
each old shard sends where.  Inside an old shard documents have a fixed order,
longest first, and the flow cuts that order into blocks of bytes: the first
block stays, the others move.  New shards therefore differ from their capacity
by about one short document per block.  Only shards that gain or lose a block
need to be written again.

A document weighs the UTF-8 bytes of its text plus one; a null text weighs one.
Rows without a doc_id are spread by their text; repeated rows all keep a place
of their own.  An empty table gives empty shards.  Of the input's columns only
``shard``, ``_old``, ``_run`` and ``_rank`` are replaced.
"""

from __future__ import annotations

import math
from collections import deque
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

# Rows of an old shard are ordered in runs of about this many bytes, one task each.
RUN_BYTES = 64 << 20


class Transfer(NamedTuple):
    old: int
    new: int
    size: int


def plan_transfers(sizes: list[int], capacities: list[int]) -> list[Transfer]:
    """Where the bytes of each old shard go, moving as few as possible.

    Successive shortest paths: as long as an old shard has bytes left, send
    them along the cheapest path to a new shard with room, which may push
    earlier bytes elsewhere.
    """
    if sum(capacities) < sum(sizes):
        raise ValueError("the new shards cannot hold all bytes")
    old, new = range(len(sizes)), range(len(capacities))
    flow = [[0] * len(capacities) for _ in sizes]
    left, room = list(sizes), list(capacities)
    cost = [[int(i != j) for j in new] for i in old]
    while any(left):
        # Bellman-Ford with a queue; old shards are nodes 0.., new shards follow.
        far = [0 if left[i] else math.inf for i in old] + [math.inf] * len(new)
        back: list[int | None] = [None] * len(far)
        queue = deque(i for i in old if left[i])
        while queue:
            node = queue.popleft()
            if node < len(old):
                steps = [(len(old) + j, cost[node][j]) for j in new]
            else:
                steps = [(i, -cost[i][node - len(old)]) for i in old if flow[i][node - len(old)]]
            for to, price in steps:
                if far[node] + price < far[to]:
                    far[to], back[to] = far[node] + price, node
                    if to not in queue:
                        queue.append(to)
        end = min((len(old) + j for j in new if room[j]), key=lambda n: far[n])
        path = [end]
        while back[path[-1]] is not None:
            path.append(back[path[-1]])
        path.reverse()
        pushed = [flow[b][a - len(old)] for a, b in zip(path, path[1:]) if a >= len(old)]
        amount = min(left[path[0]], room[end - len(old)], *pushed)
        for a, b in zip(path, path[1:]):
            if a < len(old):
                flow[a][b - len(old)] += amount
            else:
                flow[b][a - len(old)] -= amount
        left[path[0]] -= amount
        room[end - len(old)] -= amount
    return [Transfer(i, j, flow[i][j]) for i in old for j in new if flow[i][j]]


def text_size() -> Column:
    return (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("bigint")


def assign_shards(docs: DataFrame, current: Column, old_shards: int, new_shards: int) -> tuple[DataFrame, list[Transfer]]:
    """``docs`` with the shard each row goes to, and the transfers behind it.

    ``current`` gives the present shard, from 0.  New shards get equal
    capacities.  Adds ``_old``, ``_run``, ``_rank`` (place of the row within
    its run of the old shard) and ``shard``.
    """
    placed = docs.withColumn("_old", current.cast("int")).withColumn("_size", text_size())
    sizes = {r._old: r.size for r in placed.groupBy("_old").agg(F.sum("_size").alias("size")).collect()}
    total = sum(sizes.values())
    capacities = [total // new_shards + (j < total % new_shards) for j in range(new_shards)]
    moves = plan_transfers([sizes.get(i, 0) for i in range(old_shards)], capacities)

    runs = max(1, math.ceil(max(sizes.values(), default=0) / RUN_BYTES))
    placed = placed.withColumn("_run", F.pmod(F.xxhash64("doc_id", "text", F.lit(1)), F.lit(runs)).cast("int"))
    before = (placed.groupBy("_old", "_run").agg(F.sum("_size").alias("_bytes"))
              .withColumn("_before", F.sum("_bytes").over(Window.partitionBy("_old").orderBy("_run")) - F.col("_bytes"))
              .drop("_bytes"))
    order = Window.partitionBy("_old", "_run").orderBy(F.desc("_size"), "doc_id", F.xxhash64("text"))
    ranked = (placed.withColumn("_rank", F.row_number().over(order))
              .withColumn("_at", F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, -1)))
              .join(before, ["_old", "_run"])
              .withColumn("_at", F.coalesce("_at", F.lit(0)) + F.col("_before")))
    shard = F.lit(None)
    for i in range(old_shards):
        # The part that stays comes first, then the blocks for other shards.
        own = sorted((m for m in moves if m.old == i), key=lambda m: (m.new != i, m.new))
        to, end = F.lit(own[-1].new if own else 0), total
        for k in range(len(own) - 2, -1, -1):
            end = sum(m.size for m in own[:k + 1])
            to = F.when(F.col("_at") < end, own[k].new).otherwise(to)
        shard = F.when(F.col("_old") == i, to).otherwise(shard)
    return ranked.withColumn("shard", shard.cast("int")).drop("_size", "_at", "_before"), moves


def touched_shards(moves: list[Transfer]) -> list[int]:
    """Shards whose files change: those that send or receive a block."""
    return sorted({s for m in moves if m.old != m.new for s in (m.old, m.new)})


def reshard(docs: DataFrame, current: Column, old_shards: int, new_shards: int, path: str,
            changed_only: bool = True) -> list[int]:
    """Write the changed shards of ``docs`` below ``path``, one folder ``shard=N`` each; return their numbers.

    Shards that keep exactly their rows are not written, as their present files
    stay valid, unless ``changed_only`` is false: then ``path`` gets a whole copy.
    """
    assigned, moves = assign_shards(docs, current, old_shards, new_shards)
    touched = touched_shards(moves)
    written = assigned.where(F.col("shard").isin(touched)) if changed_only else assigned
    written.write.partitionBy("shard").parquet(path)
    return touched


def read_shards(docs: DataFrame, path: str) -> DataFrame:
    """The shards of ``docs`` that ``reshard`` wrote to ``path``, which may be none."""
    added = ("_old", "_run", "_rank", "shard")
    schema = StructType([f for f in docs.schema if f.name not in added] + [StructField(c, IntegerType()) for c in added])
    return docs.sparkSession.read.schema(schema).parquet(path)


def with_slots(shards: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, from their places in the old runs."""
    part = ["shard", "_old", "_run"]
    counts = shards.groupBy(*part).agg(F.count(F.lit(1)).alias("_rows"), F.min("_rank").alias("_first"))
    order = Window.partitionBy("shard").orderBy("_old", "_run")
    starts = counts.withColumn("_start", F.sum("_rows").over(order) - F.col("_rows")).drop("_rows")
    return (shards.join(starts, part)
            .withColumn("slot", (F.col("_start") + F.col("_rank") - F.col("_first")).cast("bigint"))
            .drop("_start", "_first"))
