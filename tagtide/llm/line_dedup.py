"""Dropping lines that many documents share, reversibly.

An exact table counts how many documents hold each line.  Documents can be
added to it or taken out again, so a line returns once enough of its documents
are gone.  Cuckoo filters, one per shard of the key space, hold the lines at or
over the threshold; they support insertion and deletion and are small enough to
send to every task.  A line that its filter denies stays without further work.
A line that it admits is confirmed by reference counts: those of the most
frequent lines travel with the filters, all others are looked up in the table
by a join, which no single line can then dominate.  Filters grow with the number
of frequent lines, up to the size that tasks can hold; a filter that is full
admits every line of its shard, so results stay exact at any size.

Filters can be kept between runs: ``update_filters`` applies only the lines that
crossed the threshold since, and ``drop_shared_lines`` takes the result.

A line's key is the line without white space at its ends, in lower case (A-Z).
Empty keys are never dropped.  Null and empty texts are one empty line.
Repeated rows count as documents of their own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.text import slices
from tagtide.session import ensure_checkpoint_dir

SHARDS = 16
MOST_BUCKETS = 1 << 18  # of four keys each, per shard: 64 MB for all filters, 16 million lines
KNOWN_LINES = 1 << 16   # most frequent lines, whose counts are sent along


def line_key(line: bytes) -> bytes | None:
    """A 128-bit digest of the line's key; None for an empty key."""
    key = line.strip(b" \t\n\x0b\x0c\r").lower()
    return xxhash.xxh3_128_digest(key) if key else None


class CuckooFilter:
    """A set of 16-byte digests as 32-bit fingerprints in two possible buckets each.

    ``full`` is set when an insertion finds no room; from then on every digest
    counts as present.
    """

    def __init__(self, buckets: int, cells: bytes | None = None, full: bool = False):
        self.mask, self.full = buckets - 1, full
        self.table = (np.zeros((buckets, 4), np.uint32) if cells is None
                      else np.frombuffer(cells, np.uint32).reshape(buckets, 4).copy())

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:4], "little") or 1
        first = int.from_bytes(digest[4:8], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995 >> 7)) & self.mask

    def add(self, digest: bytes) -> None:
        mark, bucket, other = self._places(digest)
        for turn in range(500):
            for place in (bucket, other):
                free = np.flatnonzero(self.table[place] == 0)
                if len(free):
                    self.table[place, free[0]] = mark
                    return
            out = int(self.table[other, turn % 4])
            self.table[other, turn % 4] = mark
            mark, bucket = out, other
            other = self._other(bucket, mark)
        self.full = True

    def remove(self, digest: bytes) -> None:
        """Take out a digest that was added before."""
        mark, *places = self._places(digest)
        for place in places:
            held = np.flatnonzero(self.table[place] == mark)
            if len(held):
                self.table[place, held[0]] = 0
                return

    def __contains__(self, digest: bytes) -> bool:
        mark, first, other = self._places(digest)
        return self.full or mark in self.table[first] or mark in self.table[other]

    def present(self, digests: np.ndarray) -> np.ndarray:
        """Which rows of an (n, 16) byte array may be in the set."""
        if self.full:
            return np.ones(len(digests), bool)
        words = np.ascontiguousarray(digests[:, :8]).view("<u4").astype(np.int64)
        mark = np.where(words[:, 0] == 0, 1, words[:, 0])
        first = words[:, 1] & self.mask
        other = (first ^ (mark * 0x5BD1E995 >> 7)) & self.mask
        return ((self.table[first] == mark[:, None]) | (self.table[other] == mark[:, None])).any(axis=1)


def shard_of(digest: bytes) -> int:
    return digest[15] % SHARDS


def line_references(docs: DataFrame) -> DataFrame:
    """(key, refs): how many documents hold each line, by the digest of its key."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, bounds in slices(batches):
            raw, found = data.tobytes(), Counter()
            for a, b in zip(bounds[:-1], bounds[1:]):
                found.update({line_key(line) for line in raw[a:b].split(b"\n")})
            found.pop(None, None)
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()),
                                              pa.array(list(found.values()), pa.int64())], ["key", "refs"])

    return (docs.select("text").mapInArrow(count, "key binary, refs bigint")
            .groupBy("key").agg(F.sum("refs").alias("refs")))


def change_references(references: DataFrame, added: DataFrame | None = None,
                      removed: DataFrame | None = None) -> DataFrame:
    """The reference table after documents were added and others, counted before, taken out."""
    parts = references
    if added is not None:
        parts = parts.unionByName(line_references(added))
    if removed is not None:
        parts = parts.unionByName(line_references(removed).select("key", (-F.col("refs")).alias("refs")))
    return parts.groupBy("key").agg(F.sum("refs").alias("refs")).where(F.col("refs") > 0)


def buckets_for(lines: int) -> int:
    """Buckets of each filter that ``lines`` frequent lines fill to three quarters at most, within MOST_BUCKETS."""
    return min(1 << max(-(-lines // (3 * SHARDS)) - 1, 63).bit_length(), MOST_BUCKETS)


def build_filters(frequent: DataFrame) -> dict[int, CuckooFilter]:
    """A cuckoo filter for every shard over the keys of ``frequent``."""
    buckets = buckets_for(frequent.count())
    empty = {shard: CuckooFilter(buckets) for shard in range(SHARDS)}
    return empty | _change_filters(empty, frequent.select("key", F.lit(True).alias("entered")))


def update_filters(filters: dict[int, CuckooFilter], before: DataFrame, after: DataFrame, min_docs: int = 10
                   ) -> dict[int, CuckooFilter]:
    """The filters of the reference table ``after``, from those of ``before``.

    Only lines that crossed ``min_docs`` are inserted or deleted.  Filters that
    have become too small are built anew.
    """
    ensure_checkpoint_dir(after.sparkSession)
    old, new = (t.where(F.col("refs") >= min_docs).select("key") for t in (before, after))
    crossed = old.join(new, "key", "left_anti").withColumn("entered", F.lit(False)).unionByName(
        new.join(old, "key", "left_anti").withColumn("entered", F.lit(True))).checkpoint()
    changed = filters | _change_filters(filters, crossed)
    smallest = min(f.mask + 1 for f in changed.values())
    if smallest < MOST_BUCKETS and any(f.full for f in changed.values()):
        return build_filters(new)
    return changed


def _change_filters(filters: dict[int, CuckooFilter], changes: DataFrame) -> dict[int, CuckooFilter]:
    """The filters of all shards that ``changes`` (key, entered) touches; each shard is changed as a stream."""
    def change(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        changed: dict[int, CuckooFilter] = {}
        for batch in batches:
            for key, entered in zip(batch.column("key").to_pylist(), batch.column("entered").to_pylist()):
                held = changed.setdefault(shard_of(key), filters[shard_of(key)])
                if not held.full:
                    (held.add if entered else held.remove)(key)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(changed), pa.int32()), pa.array([f.table.tobytes() for f in changed.values()], pa.binary()),
             pa.array([f.full for f in changed.values()], pa.bool_())], ["shard", "cells", "full"])

    shard = F.conv(F.hex(F.substring("key", 16, 1)), 16, 10).cast("int") % SHARDS
    rows = changes.repartition(SHARDS, shard).mapInArrow(change, "shard int, cells binary, full boolean").collect()
    return {r.shard: CuckooFilter(filters[r.shard].mask + 1, bytes(r.cells), r.full) for r in rows}


def _drop(text: bytes, judge) -> tuple[bytes, int, int, list[bytes]]:
    """Drop the lines whose key ``judge`` condemns (True); return those it cannot decide (None) as well."""
    lines = text.split(b"\n")
    kept, doubts = [], set()
    for line in lines:
        key = line_key(line)
        verdict = judge(key) if key else False
        if verdict is None:
            doubts.add(key)
        if not verdict:
            kept.append(line)
    return b"\n".join(kept), len(lines), len(lines) - len(kept), list(doubts)


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, references: DataFrame | None = None,
                      known_lines: int = KNOWN_LINES, filters: dict[int, CuckooFilter] | None = None) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Adds ``_n_lines``, the lines before, and ``_n_dropped``, in place of columns
    of those names.  ``references`` defaults to the counts over ``docs`` itself.
    ``filters`` are those of ``references`` for ``min_docs``, if they were kept.
    The text of a document all of whose lines go is empty.
    """
    docs = docs.drop("_n_lines", "_n_dropped")
    ensure_checkpoint_dir(docs.sparkSession)
    frequent = (references or line_references(docs)).where(F.col("refs") >= min_docs).checkpoint()
    filters = filters or build_filters(frequent)
    known = {bytes(r.key) for r in frequent.orderBy(F.desc("refs"), "key").limit(known_lines).collect()}

    def judge(key: bytes) -> bool | None:
        if key in known:
            return True
        return None if key in filters[shard_of(key)] else False

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    schema = ", ".join([*fields, "_n_lines bigint", "_n_dropped bigint", "__doubts__ array<binary>"])
    names = docs.columns
    at = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches):
            raw = data.tobytes()
            text, n, dropped, doubts = zip(*(_drop(raw[a:b], judge) for a, b in zip(bounds[:-1], bounds[1:])))
            columns = list(rows.columns)
            columns[at] = pa.array(text, pa.binary()).cast(columns[at].type)
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(n, pa.int64()), pa.array(dropped, pa.int64()),
                 pa.array(doubts, pa.list_(pa.binary()))], [*rows.schema.names, "_n_lines", "_n_dropped", "__doubts__"])

    def cut_confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches):
            raw, columns = data.tobytes(), list(rows.columns)
            shared = [set(x or ()) for x in rows.column("__shared__").to_pylist()]
            text, _, dropped, _ = zip(*(_drop(raw[a:b], s.__contains__) for a, b, s in
                                        zip(bounds[:-1], bounds[1:], shared)))
            columns[at] = pa.array(text, pa.binary()).cast(columns[at].type)
            before = rows.schema.get_field_index("_n_dropped")
            columns[before] = pc.add(columns[before], pa.array(dropped, pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, rows.schema.names).select([*names, "_n_lines", "_n_dropped"])

    marked = docs.mapInArrow(cut, schema)
    sure = marked.where(F.size("__doubts__") == 0).drop("__doubts__")
    # Rows with lines to look up; equal rows share a lookup.
    doubtful = marked.where(F.size("__doubts__") > 0).withColumn("__row__", F.xxhash64("text", "_n_dropped"))
    shared = (doubtful.select("__row__", F.explode("__doubts__").alias("key")).distinct()
              .join(frequent.select("key"), "key").groupBy("__row__").agg(F.collect_list("key").alias("__shared__")))
    columns = [*[F.col(f"`{c}`") for c in names], "_n_lines", "_n_dropped", "__shared__"]
    settled = doubtful.join(shared, "__row__", "left").select(*columns).mapInArrow(cut_confirmed, schema.rpartition(",")[0])
    return sure.unionByName(settled)
