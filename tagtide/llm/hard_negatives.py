"""Hard negatives: rows of other labels that score almost as high as a positive.

Every vector is rotated and stored as one-bit codes: the signs of the rotated
vector, then the signs of what that code leaves over, and so on.  Beside each
code stands its alignment with the vector, and at the end the length of the
remainder.  A query vector is cut into bit planes, so its inner product with
the codes is a sum of popcounts.  The Cauchy-Schwarz inequality bounds what the
remainder can add.  The true score therefore lies in a known interval, always.
Rows whose interval cannot matter are skipped; all others are scored with
integers.  Results equal those of scoring every pair.

Anchors meet all rows in blocks of at most ``block`` anchors.  A block goes to
the tasks as a whole; rows stay where they are stored.  Each task returns its best
rows per anchor, so a frequent label needs no special care.

Rows with a null label or vector, or a component that is null or not finite,
take no part.  Shorter vectors count as filled up with zeros.  Rows that share
an id with an anchor are not its positives; of anchors with the same id one is
used.  Other repeated rows each count.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagtide.llm.vectors import check_size, is_finite, matrix, to_integers
from tagtide.session import new_run_dir

CODES = 4       # one-bit codes per vector
PLANES = 6      # bits per component of a query
ROWS = 1 << 15  # rows compared at a time

RESULT = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
          "negative_score bigint")


def rotation(width: int) -> np.ndarray:
    """A fixed random rotation; ``width`` is a multiple of 64."""
    return np.linalg.qr(np.random.default_rng(0).normal(size=(width, width)))[0]


def padded(width: int) -> int:
    return max(64, -(-width // 64) * 64)


def rotated(vectors: np.ndarray, turn: np.ndarray) -> np.ndarray:
    return vectors.astype(float) @ turn[:vectors.shape[1]]


def pack(signs: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    return np.packbits(signs, axis=-1).view(np.uint64)


@dataclass
class Codes:
    """``bits[row, code, word]``, each code's alignment, and the length of the remainder."""

    bits: np.ndarray
    align: np.ndarray
    rest: np.ndarray


def encode(vectors: np.ndarray, turn: np.ndarray, codes: int = CODES) -> Codes:
    rest = rotated(vectors, turn)
    bits, align = [], []
    for _ in range(codes):
        signs = rest >= 0
        bits.append(pack(signs))
        align.append(np.abs(rest).mean(axis=1))
        rest = rest - np.where(signs, 1.0, -1.0) * align[-1][:, None]
    return Codes(np.stack(bits, axis=1), np.stack(align, axis=1), np.linalg.norm(rest, axis=1))


class Block:
    """Coded rows laid out for scoring: one contiguous array per code and word."""

    def __init__(self, codes: Codes, width: int):
        n, stages, words = codes.bits.shape
        self.words = np.ascontiguousarray(codes.bits.reshape(n, stages * words).T)
        self.align = [np.ascontiguousarray(codes.align[:, s]) for s in range(stages)]
        ones = np.bitwise_count(codes.bits).sum(axis=2, dtype=np.int64)
        self.ones = (codes.align * ones).sum(axis=1)
        self.all = codes.align.sum(axis=1)
        self.rest = codes.rest
        # The codes of a row add up to at most this length.
        self.length = self.all * np.sqrt(width)
        self.per_code = words

    def interval(self, query: Query, rows: slice) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the rows' inner products with the query."""
        middle = self.ones[rows] * (2 * query.least) - self.all[rows] * query.total
        for stage, align in enumerate(self.align):
            count = np.zeros(rows.stop - rows.start, np.uint32)
            for word in range(self.per_code):
                own = self.words[stage * self.per_code + word, rows]
                for plane in range(PLANES):
                    count += np.bitwise_count(own & query.planes[plane, word]).astype(np.uint32) << np.uint32(plane)
            middle += align[rows] * count * (2 * query.step)
        # The small addition covers rounding.
        reach = (self.rest[rows] * query.norm + self.length[rows] * query.error) * (1 + 1e-9) + 1e-6 * (1 + query.norm)
        return middle - reach, middle + reach


class Query:
    """A rotated vector rounded to ``PLANES`` bits per component, as bit planes."""

    def __init__(self, vector: np.ndarray):
        self.least = float(vector.min())
        self.step = (float(vector.max()) - self.least) / (2 ** PLANES - 1) or 1.0
        steps = np.rint((vector - self.least) / self.step).astype(np.int64)
        near = self.least + self.step * steps
        self.total = float(near.sum())
        self.norm, self.error = float(np.linalg.norm(vector)), float(np.linalg.norm(vector - near))
        self.planes = np.stack([pack((steps >> p & 1).astype(bool)) for p in range(PLANES)])


def with_codes(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` (id, label, v) with their codes, alignments and remainders."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(padded(width))
        for batch in batches:
            vectors = matrix(batch.column("v"), width)
            check_size(vectors)
            codes = encode(vectors, turn)
            bits = codes.bits.reshape(len(vectors), -1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, _lists(bits), _lists(codes.align), pa.array(codes.rest)],
                [*batch.schema.names, "bits", "align", "rest"])

    return rows.mapInArrow(add, "id bigint, label bigint, v array<bigint>, bits array<bigint>, align array<double>, "
                                "rest double")


def _lists(values: np.ndarray) -> pa.Array:
    flat = pa.array(np.ascontiguousarray(values).ravel())
    return pa.FixedSizeListArray.from_arrays(flat, values.shape[1]).cast(pa.list_(flat.type))


@dataclass
class Anchors:
    """A block of anchors; ``scores`` are those of their positives, best first, -1 where there is none."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    scores: np.ndarray | None = None


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores; the smaller id comes first among equals."""
    if len(scores) > 4 * count:
        floor = np.partition(scores, len(scores) - count)[len(scores) - count]
        some = np.flatnonzero(scores >= floor)
        return some[np.lexsort((ids[some], -scores[some]))[:count]]
    return np.lexsort((ids, -scores))[:count]


class Positives:
    """The best rows of an anchor's own label."""

    def __init__(self, anchors: Anchors, number: int, count: int):
        self.id, self.count = anchors.ids[number], count
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def limits(self, low: np.ndarray, high: np.ndarray, ids: np.ndarray) -> tuple[float, float]:
        floor = float(self.scores[-1]) if len(self.scores) == self.count else -np.inf
        sure = low[ids != self.id]
        if len(sure) >= self.count:
            floor = max(floor, float(np.partition(sure, len(sure) - self.count)[len(sure) - self.count]))
        return floor, np.inf

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        other = ids != self.id
        ids, scores = np.concatenate([self.ids, ids[other]]), np.concatenate([self.scores, scores[other]])
        best = _best(ids, scores, self.count)
        self.ids, self.scores = ids[best], scores[best]


class Negatives:
    """For each positive of an anchor, the best rows of other labels within its range of scores."""

    def __init__(self, anchors: Anchors, number: int, count: int, percent: int):
        self.wanted = anchors.scores[number][anchors.scores[number] >= 0]
        self.count, self.percent = count, percent
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.floor = -(-percent * int(self.wanted[-1]) // 100) if len(self.wanted) else np.inf

    def limits(self, low: np.ndarray, high: np.ndarray, ids: np.ndarray) -> tuple[float, float]:
        return (self.floor, float(self.wanted[0])) if len(self.wanted) else (np.inf, -np.inf)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        inside = (scores >= self.floor) & (scores <= self.wanted[0]) if len(self.wanted) else np.zeros(len(ids), bool)
        if not inside.any():
            return
        ids, scores = np.concatenate([self.ids, ids[inside]]), np.concatenate([self.scores, scores[inside]])
        keep = np.zeros(len(ids), bool)
        for wanted in set(self.wanted.tolist()):
            under = np.flatnonzero((scores <= wanted) & (100 * scores >= self.percent * wanted))
            keep[under[_best(ids[under], scores[under], self.count)]] = True
        self.ids, self.scores = ids[keep], scores[keep]
        # Rows below the worst of enough rows that every positive may use are never returned.
        usable = np.sort(self.scores[self.scores <= self.wanted[-1]])
        if len(usable) >= self.count:
            self.floor = max(self.floor, int(usable[-self.count]))


def best_rows(coded: DataFrame, anchors: Anchors, same_label: bool, finder: Callable) -> DataFrame:
    """(anchor, id, score): what each task's ``finder`` keeps for every anchor of the block."""
    width = anchors.vectors.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [finder(anchors, i) for i in range(len(anchors.ids))]
        queries = [Query(v) for v in rotated(anchors.vectors, rotation(padded(width)))]
        for part in _parts(batches):
            order = np.argsort(part.column("label").to_numpy(), kind="stable")
            part = part.take(pa.array(order))
            ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
            vectors = matrix(part.column("v"), width)
            words = padded(width) // 64
            bits = matrix(part.column("bits"), CODES * words).view(np.uint64).reshape(-1, CODES, words)
            block = Block(Codes(bits, matrix(part.column("align"), CODES, "float64"), part.column("rest").to_numpy()),
                          padded(width))
            first = np.searchsorted(labels, anchors.labels, "left")
            last = np.searchsorted(labels, anchors.labels, "right")
            for i, (query, keep) in enumerate(zip(queries, found)):
                own = slice(int(first[i]), int(last[i]))
                for rows in [own] if same_label else [slice(0, own.start), slice(own.stop, len(labels))]:
                    if rows.start == rows.stop:
                        continue
                    low, high = block.interval(query, rows)
                    least, most = keep.limits(low, high, ids[rows])
                    open_ = np.flatnonzero((high >= least) & (low <= most)) + rows.start
                    keep.add(ids[open_], vectors[open_] @ anchors.vectors[i])
        sizes = [len(f.ids) for f in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(anchors.ids, sizes)), pa.array(np.concatenate([f.ids for f in found])),
             pa.array(np.concatenate([f.scores for f in found]))], ["anchor", "id", "score"])

    return coded.mapInArrow(search, "anchor bigint, id bigint, score bigint")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join small batches, so that each anchor is compared with many rows at once."""
    held, rows = [], 0
    for batch in batches:
        held, rows = held + [batch], rows + batch.num_rows
        if rows >= ROWS:
            yield pa.concat_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.concat_batches(held)


def hard_negatives(table: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5,
                   percent: int = 80, block: int = 8192) -> DataFrame:
    """The hardest negatives of every anchor and positive, with their rank and scores.

    ``table`` has ``vec_id``, ``embedding`` and ``label``; components become
    floor(``scale`` * component) and a score is the inner product with the
    anchor.  An anchor's positives are its ``positives`` best other rows of the
    same label.  Each gets the ``negatives`` best rows of other labels that score at
    least ``percent`` per cent of the positive and no more than it.  Ties go to
    the smaller id.
    """
    spark = table.sparkSession
    path = new_run_dir(spark, "hard_negatives")
    usable = table.where(is_finite() & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    rows = usable.select(F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"),
                         to_integers(scale).alias("v"), is_anchor.alias("chosen"))
    with_codes(rows.drop("chosen"), width).write.parquet(f"{path}/coded")
    coded = spark.read.parquet(f"{path}/coded")
    chosen = rows.where("chosen").groupBy("id").agg(F.min(F.struct("label", "v")).alias("row"))
    chosen.select("id", "row.*").write.parquet(f"{path}/anchors")
    chosen = spark.read.parquet(f"{path}/anchors")
    blocks = -(-chosen.count() // block)
    spark.createDataFrame([], RESULT).write.parquet(f"{path}/found")
    for number in range(blocks):
        some = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        if not some.num_rows:
            continue
        anchors = Anchors(some["id"].to_numpy(), some["label"].to_numpy(), matrix(some["v"].combine_chunks(), width))
        _mine(coded, anchors, positives, negatives, percent).write.mode("append").parquet(f"{path}/found")
    return spark.read.parquet(f"{path}/found")


def _mine(coded: DataFrame, anchors: Anchors, positives: int, negatives: int, percent: int) -> DataFrame:
    """The results of one block of anchors."""
    spark = coded.sparkSession
    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = best_rows(coded, anchors, True, lambda a, i: Positives(a, i, positives))
    found = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).toArrow()
    # At most ``positives`` rows per anchor of the block.
    number = {a: i for i, a in enumerate(anchors.ids.tolist())}
    anchors.scores = np.full((len(anchors.ids), positives), -1, np.int64)
    for a, place, score in zip(*(found[c].to_pylist() for c in ("anchor", "place", "score"))):
        anchors.scores[number[a], place - 1] = score
    pairs = spark.createDataFrame(found.select(["anchor", "id", "score"]).rename_columns(
        ["anchor", "positive_id", "positive_score"]))
    far = best_rows(coded, anchors, False, lambda a, i: Negatives(a, i, negatives, percent))
    hard = far.join(F.broadcast(pairs), "anchor").where(
        (F.col("score") <= F.col("positive_score")) & (100 * F.col("score") >= percent * F.col("positive_score")))
    rank = F.row_number().over(Window.partitionBy("anchor", "positive_id").orderBy(F.desc("score"), "id"))
    return hard.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
