"""SimHash near-duplicates, found by comparing fingerprints at shared anchor points.

Anchors are the words of a covering code: every 64-bit fingerprint lies within
the covering radius of one anchor, its home.  Two fingerprints that differ in
at most ``d`` bits are both within radius + ``d`` of either one's home.  So each
fingerprint is copied to every anchor that near, and homes meet copies in one
equi-join whose condition counts the differing bits.  No pair is missed.

The code is a product of perfect codes: two binary Golay codes of 23 bits
(radius 3) and a Hamming code of 15 bits (radius 1); three bits stay free.  It
has 2^35 anchors, so anchors stay small for billions of fingerprints.  Only
distinct fingerprints are compared, and equal texts share one.

A text without words has fingerprint 0 and links like any other.  Repeated rows
fall into one group.  Rows without a doc_id take part; a group's id is its
smallest doc_id, or null if it has none.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.text import LOWER, WHITE, slices, word_spans, xxh64
from tagtide.operators.graph import component_labels
from tagtide.session import ensure_checkpoint_dir

# Distinct fingerprints that one task copies to their anchors.
PRINTS_PER_TASK = 20_000

# (bits, generator polynomial, covering radius) of each part of the fingerprint, lowest bits first.
CODE = ((23, 0b110001110101, 3), (23, 0b110001110101, 3), (15, 0b10011, 1))


def fingerprints(data: np.ndarray, bounds: np.ndarray, shingle: int) -> np.ndarray:
    """The 64-bit SimHash of every text over its word shingles, repeats included."""
    starts, ends, first = word_spans(data, bounds)
    count = np.diff(first)
    # Keep the words and the one separator behind each, written as a space.
    keep = ~WHITE[data]
    behind = ends[ends < len(data)]
    keep[behind] = True
    spaced = np.where(WHITE[data], np.uint8(32), LOWER[data])[keep]
    place = np.cumsum(keep) - 1
    starts, ends = place[starts], place[ends - 1] + 1
    windows = np.where(count >= shingle, count - shingle + 1, np.minimum(count, 1))
    to = np.concatenate([[0], np.cumsum(windows)])
    begin = np.arange(to[-1]) - np.repeat(to[:-1] - first[:-1], windows)
    last = np.minimum(begin + shingle, np.repeat(first[1:], windows)) - 1
    h = xxh64(spaced, starts[begin], ends[last])
    out = np.zeros(len(count), np.uint64)
    some = np.flatnonzero(windows)
    if len(some):
        for bit in range(64):
            ones = np.add.reduceat((h >> np.uint64(bit)) & np.uint64(1), to[some])
            out[some] |= (2 * ones > windows[some].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return out


class CoveringCode:
    """Which anchors lie within the covering radius plus ``distance`` of a fingerprint."""

    def __init__(self, distance: int, code: tuple = CODE):
        self.distance, self.code = distance, code
        self.parts = []
        for bits, generator, radius in code:
            checks = generator.bit_length() - 1
            by_excess: list[list[list[int]]] = [[[] for _ in range(1 << checks)] for _ in range(distance + 1)]
            for weight in range(radius + distance + 1):
                for places in itertools.combinations(range(bits), weight):
                    error = sum(1 << p for p in places)
                    by_excess[max(0, weight - radius)][self._remainder(error, generator)].append(error)
            flat = [np.array([e for group in groups for e in group], np.int64) for groups in by_excess]
            sizes = [np.array([len(group) for group in groups]) for groups in by_excess]
            self.parts.append((flat, sizes, [np.cumsum(n) - n for n in sizes]))

    @staticmethod
    def _remainder(word, generator: int):
        checks = generator.bit_length() - 1
        for bit in range(22, checks - 1, -1):
            word = word ^ ((word >> bit) & 1) * (generator << (bit - checks))
        return word

    def anchors(self, prints: np.ndarray, distance: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(row, anchor) for every anchor near enough; with ``distance=0`` the home of each row."""
        distance = self.distance if distance is None else distance
        values, shift, words, syndromes = prints.astype(np.uint64).view(np.int64), 0, [], []
        for bits, generator, _ in self.code:
            words.append((values >> shift) & ((1 << bits) - 1))
            syndromes.append(self._remainder(words[-1], generator))
            shift += bits
        rows, found = [], []
        for excess in itertools.product(range(distance + 1), repeat=len(self.code)):
            if sum(excess) > distance:
                continue
            sizes = [self.parts[i][1][e][syndromes[i]] for i, e in enumerate(excess)]
            total = np.prod(sizes, axis=0)
            row = np.repeat(np.arange(len(values)), total)
            at = np.arange(len(row)) - np.repeat(np.cumsum(total) - total, total)
            anchor, shift = np.zeros(len(row), np.int64), 0
            for i, e in enumerate(excess):
                n = sizes[i][row]
                error = self.parts[i][0][e][self.parts[i][2][e][syndromes[i][row]] + at % n]
                at = at // n
                anchor |= (words[i][row] ^ error) << shift
                shift += self.code[i][0]
            rows.append(row)
            found.append(anchor)
        return np.concatenate(rows), np.concatenate(found)


def with_fingerprint(docs: DataFrame, shingle: int = 3, column: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of its text as a bigint column."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches):
            prints = pa.array(fingerprints(data, bounds, shingle).view(np.int64))
            yield pa.RecordBatch.from_arrays([*rows.columns, prints], [*rows.schema.names, column])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(add, f"{fields}, `{column}` bigint")


def linked_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs (u, v) of distinct fingerprints that differ in at most ``distance`` bits."""
    def spread(within: int | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            code = CoveringCode(distance)
            for batch in batches:
                values = batch.column(0).to_numpy(zero_copy_only=False)
                for at in range(0, len(values), 4096):
                    part = values[at:at + 4096]
                    row, anchor = code.anchors(part.view(np.uint64), within)
                    yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(part[row])], ["anchor", "print"])
        return run

    ensure_checkpoint_dir(prints.sparkSession)
    distinct = prints.select("fingerprint").distinct().checkpoint()
    # Each fingerprint becomes many rows, so the tasks follow their number and not their small size.
    distinct = distinct.repartition(max(1, -(-distinct.count() // PRINTS_PER_TASK)), "fingerprint")
    homes = distinct.mapInArrow(spread(0), "anchor bigint, print bigint").withColumnRenamed("print", "u")
    copies = distinct.mapInArrow(spread(None), "anchor bigint, print bigint").withColumnRenamed("print", "v")
    near = (F.col("u") < F.col("v")) & (F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= distance)
    return copies.join(homes.hint("shuffle_hash"), "anchor").where(near).select("u", "v")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents link when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest doc_id that links lead to.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = with_fingerprint(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint").checkpoint()
    return prints.join(_groups(prints, distance), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def _groups(prints: DataFrame, distance: int) -> DataFrame:
    """(fingerprint, component_id, keeper) with the smallest doc_id and fingerprint of each group."""
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    labels = component_labels(linked_fingerprints(prints, distance)).withColumnRenamed("node", "fingerprint")
    named = first.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    rank = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("fingerprint"))
    least = named.groupBy("label").agg(F.min(rank).alias("least"))
    return named.join(least, "label").select("fingerprint", F.col("least.doc_id").alias("component_id"),
                                             F.col("least.fingerprint").alias("keeper"))


def keep_one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row left of every group of near-duplicates: the one with the smallest doc_id."""
    ensure_checkpoint_dir(docs.sparkSession)
    mark = "__fingerprint__"
    marked = with_fingerprint(docs, shingle, mark)
    prints = marked.select("doc_id", F.col(mark).alias("fingerprint")).checkpoint()
    keepers = (_groups(prints, distance).where(F.col("fingerprint") == F.col("keeper"))
               .select(F.col("component_id").alias("__keeper__"), F.col("keeper").alias("__print__")))
    kept = marked.join(keepers, (F.col(mark) == F.col("__print__")) & F.col("doc_id").eqNullSafe(F.col("__keeper__")))
    return kept.dropDuplicates(["__keeper__", "__print__"]).select(*[F.col(f"`{c}`") for c in docs.columns])
