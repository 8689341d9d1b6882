"""Finding benchmark passages in documents by greedy string tiling.

Runs of words that a document shares with a benchmark item (seeds) select the
pairs to compare.  Tiling then marks the longest common run of words, then the
longest among what is left, until only short runs remain.  Karp-Rabin hashes
find each run.  Because tiles may lie in any order, a passage whose parts were
moved around is still covered.  A document is contaminated when tiles cover
enough of an item.

Words are runs of letters and digits in lower case (A-Z), so punctuation does
not matter.  Null and empty texts match nothing.  Neither do items of very few
words, such as an answer "yes", which stand in many texts by chance.  Other items
shorter than a seed must occur whole.  Repeated documents are
reported once per distinct doc_id and text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.text import NOT_ALNUM, slices, text_bytes, word_hashes

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
# Bits of the table that tells documents which seeds may exist: 4 million, whatever the benchmark's size.
SEED_BITS = 22


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``length`` words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    h = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        h = h * _BASE + words[k:len(words) - length + 1 + k]
    return h


def tiled_words(document: np.ndarray, item: np.ndarray, least: int) -> int:
    """How many words of ``item`` non-overlapping common runs of at least ``least`` words cover."""
    rolled = []
    for words in (document, item):
        prefix = np.zeros(len(words) + 1, np.uint64)
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words), _BASE)]), dtype=np.uint64)
        prefix[1:] = np.cumsum(words * powers[:-1], dtype=np.uint64)
        rolled.append((prefix, powers, np.ones(len(words), bool)))

    def free_runs(side: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the unmarked runs; hashes are brought to one power so both sides compare."""
        prefix, powers, free = rolled[side]
        taken = np.concatenate([[0], np.cumsum(~free)])
        at = np.flatnonzero(taken[length:] == taken[:len(taken) - length])
        return at, (prefix[at + length] - prefix[at]) * powers_back[at]

    # powers_back[i] undoes the factor base**i, as odd numbers have inverses modulo 2**64.
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    longest = max(len(document), len(item))
    powers_back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(longest, inverse)]), dtype=np.uint64)

    def common(length: int) -> list[tuple[int, int]]:
        at, hashes = free_runs(0, length)
        to, wanted = free_runs(1, length)
        first = dict(zip(wanted[::-1].tolist(), to[::-1].tolist()))
        hit = np.isin(hashes, wanted)
        return [(int(a), first[h]) for a, h in zip(at[hit], hashes[hit].tolist())]

    covered, top = 0, min(len(document), len(item))
    while top >= least:
        low, high, found = least, top, []
        while low <= high:
            middle = (low + high) // 2
            if matches := common(middle):
                found, length, low = matches, middle, middle + 1
            else:
                high = middle - 1
        if not found:
            break
        for a, b in found:
            if rolled[0][2][a:a + length].all() and rolled[1][2][b:b + length].all():
                rolled[0][2][a:a + length] = False
                rolled[1][2][b:b + length] = False
                covered += length
        top = length
    return covered


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, seed_words: int = 5, coverage: float = 0.5,
                      min_words: int = 5) -> DataFrame:
    """(doc_id, item_id, matched_words, item_words, coverage) for every contaminated document and item.

    ``seed_words`` is the shortest run that counts; at least ``min_words`` words
    must match in all.
    """
    pairs = _candidates(docs, benchmark, seed_words, coverage, min_words)

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches):
            words, first = word_hashes(data, bounds, NOT_ALNUM)
            items, start = word_hashes(*text_bytes(rows.column("item")), NOT_ALNUM)
            size = np.diff(start)
            covered = np.zeros(len(size), np.int64)
            for i in range(len(size)):
                document, item = words[first[i]:first[i + 1]], items[start[i]:start[i + 1]]
                least = min(seed_words, len(item))
                shared = np.isin(run_hashes(item, least), run_hashes(document, least)).sum()
                # With fewer common seeds, no tiling can reach the coverage.
                if shared * seed_words >= len(item) * coverage:
                    covered[i] = tiled_words(document, item, least)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in ("doc_id", "row", "item_id")), pa.array(covered), pa.array(size),
                 pa.array(covered / np.maximum(size, 1))],
                ["doc_id", "row", "item_id", "matched_words", "item_words", "coverage"])

    kinds = {c: pairs.schema[c].dataType.simpleString() for c in ("doc_id", "item_id")}
    return (pairs.mapInArrow(tile, f"doc_id {kinds['doc_id']}, row bigint, item_id {kinds['item_id']}, "
                                   "matched_words bigint, item_words bigint, coverage double")
            .where((F.col("coverage") >= coverage) & (F.col("matched_words") >= min_words)))


def _candidates(docs: DataFrame, benchmark: DataFrame, seed_words: int, coverage: float, min_words: int) -> DataFrame:
    """Document and item texts that share one of the item's rarest seeds.

    A tile of n words holds n - seed_words + 1 seeds, which is at least
    n / seed_words, so a contaminated pair shares many.  Only as many of the
    rarest seeds are joined as are needed to lose no such pair; a phrase that
    stands in many items and documents then gives no rows.
    """
    items = benchmark.select("item_id", F.col("text").alias("item")).distinct()

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches, column="item"):
            words, first = word_hashes(data, bounds, NOT_ALNUM)
            for i in range(rows.num_rows):
                own = words[first[i]:first[i + 1]]
                if len(own) >= max(min_words, 1):
                    size = min(seed_words, len(own))
                    found = run_hashes(own, size).view(np.int64)
                    n = len(found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([size] * n, pa.int32()), pa.array(found), rows.column("item_id").take(pa.array([i] * n)),
                         rows.column("item").take(pa.array([i] * n)), pa.array([len(own)] * n, pa.int64())],
                        ["size", "seed", "item_id", "item", "item_words"])

    kind = items.schema["item_id"].dataType.simpleString()
    table = items.mapInArrow(seeds, f"size int, seed bigint, item_id {kind}, item string, item_words bigint")
    table = table.withColumn("text_hash", F.xxhash64("item"))
    spots = table.select("size", F.pmod("seed", F.lit(1 << SEED_BITS)).cast("int").alias("spot")).distinct().toArrow()
    masks = {}
    for size in set(spots.column("size").to_pylist()):
        mask = np.zeros(1 << SEED_BITS, bool)
        mask[spots.column("spot").to_numpy()[spots.column("size").to_numpy() == size]] = True
        masks[size] = np.packbits(mask)

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {size: np.unpackbits(bits).astype(bool) for size, bits in masks.items()}
        for rows, data, bounds in slices(batches):
            words, first = word_hashes(data, bounds, NOT_ALNUM)
            owners, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for size, mask in known.items():
                hashes = run_hashes(words, size)
                at = np.flatnonzero(mask[(hashes & np.uint64((1 << SEED_BITS) - 1)).astype(np.int64)])
                owner = np.searchsorted(first, at, "right") - 1
                inside = at + size <= first[owner + 1]
                owners.append(owner[inside])
                found.append(hashes[at[inside]])
            owner, seed = np.concatenate(owners), np.concatenate(found)
            if len(owner):
                order = np.lexsort((seed, owner))
                owner, seed = owner[order], seed[order].view(np.int64)
                some, begin = np.unique(owner, return_index=True)
                lists = pa.ListArray.from_arrays(pa.array(np.append(begin, len(owner)), pa.int32()), pa.array(seed))
                picked = rows.take(pa.array(some))
                yield pa.RecordBatch.from_arrays([*picked.columns, lists], ["doc_id", "text", "seeds"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    holding = (docs.select("doc_id", "text").mapInArrow(holders, f"doc_id {kind}, text string, seeds array<bigint>")
               .withColumn("row", F.xxhash64("doc_id", "text")))
    held = holding.select("row", F.explode(F.array_distinct("seeds")).alias("seed")).distinct()
    # With n seeds of which k must match, one of the rarest n - k + 1 is always among them.
    must = F.greatest(F.ceil(F.col("item_words") * coverage / seed_words - 1e-9), F.lit(1))
    documents = held.groupBy("seed").agg(F.count(F.lit(1)).alias("documents"))
    of_item = Window.partitionBy("item_id", "item_words", "text_hash")
    rarest = (table.drop("item").join(documents, "seed", "left")
              .withColumn("rank", F.row_number().over(of_item.orderBy(F.coalesce("documents", F.lit(0)), "seed")))
              .withColumn("seeds", F.count(F.lit(1)).over(of_item))
              .where((F.col("rank") <= F.col("seeds") - must + 1) & F.col("documents").isNotNull()))
    shared = held.join(rarest.select("seed", "item_id", "text_hash").distinct(), "seed").select("row", "item_id", "text_hash").distinct()
    texts = holding.select("doc_id", "text", "row").dropDuplicates(["row"])
    return texts.join(shared, "row").join(items.withColumn("text_hash", F.xxhash64("item")), ["item_id", "text_hash"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, seed_words: int = 5, coverage: float = 0.5,
                        min_words: int = 5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    found = benchmark_matches(docs, benchmark, seed_words, coverage, min_words).select(F.col("row").alias("__row__")).distinct()
    return docs.join(found, F.xxhash64("doc_id", "text") == F.col("__row__"), "left_anti")
