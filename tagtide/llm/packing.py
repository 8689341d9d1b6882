"""Packing documents into fixed token windows with the sum-of-squares rule.

A document of more than one window fills whole windows first.  Its remainder
goes, online, into the fill level that leaves the smallest sum of squared
counts of partly filled windows; one array holds the count per level.  That
keeps many levels in stock, so most windows are filled to the brim.

Every task packs the documents it reads.  Windows still open at its end are
emptied into one another with cuts, so one window per task at most is padded.
A task that is repeated reads the same rows and packs them alike.

Null and empty texts consist of the closing id alone.  Repeated rows are packed
as rows of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tagtide.llm.segments import SegmentIds, read_tokenizer
from tagtide.llm.text import slices


class SumOfSquares:
    """Chooses the level of partly filled windows for each item; ``stock[h]`` windows hold ``h`` tokens."""

    def __init__(self, window: int):
        self.window = window
        self.stock = np.zeros(window + 1, np.int64)

    def place(self, size: int) -> int:
        """The level to put an item of ``size`` tokens on; 0 opens a new window."""
        grown = 2 * self.stock[size:] + 1
        grown[-1] = 0
        change = grown - 2 * self.stock[:self.window + 1 - size] + 1
        change[self.stock[:self.window + 1 - size] == 0] = np.iinfo(np.int64).max
        change[0] = grown[0]
        level = len(change) - 1 - int(np.argmin(change[::-1]))
        if level:
            self.stock[level] -= 1
        if level + size < self.window:
            self.stock[level + size] += 1
        return level


class _Packer:
    """Windows of one task; ``done`` collects (document, start, ids, document length, sequence, offset)."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.next = window, first_sequence
        self.levels = SumOfSquares(window)
        self.open: list[list[list]] = [[] for _ in range(window)]
        self.done: list[tuple] = []

    def _close(self, pieces: list) -> None:
        at = 0
        for piece in pieces:
            self.done.append((*piece, self.next, at))
            at += len(piece[2])
        self.next += 1

    def add(self, document, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            self._close([(document, start, ids[start:start + self.window], len(ids))])
        rest = len(ids) - whole
        if not rest:
            return
        level = self.levels.place(rest)
        pieces = self.open[level].pop() if level else []
        # A copy, so that an open window does not hold on to the ids of its whole batch.
        pieces.append((document, whole, ids[whole:].copy(), len(ids)))
        if level + rest == self.window:
            self._close(pieces)
        else:
            self.open[level + rest].append(pieces)

    def finish(self) -> None:
        """Refill the open windows from one another, fullest first."""
        held, room = [], self.window
        for level in reversed(self.open):
            for document, start, ids, total in (piece for pieces in level for piece in pieces):
                while len(ids):
                    held.append((document, start, ids[:room], total))
                    start += len(held[-1][2])
                    ids, room = ids[room:], room - len(held[-1][2])
                    if not room:
                        self._close(held)
                        held, room = [], self.window
        if held:
            self._close(held)


def pack(docs: DataFrame, tokenizer_json: str | None = None, window: int = 1024, end: int = 0,
         with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: where it came from and where it went.

    ``end`` closes each document.  ``with_ids`` adds the token ids of the piece.
    """
    spec = tokenizer_json or read_tokenizer()
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
              "sequence_id bigint, offset bigint") + ", ids array<int>" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SegmentIds(spec)
        packer = _Packer(window, TaskContext.get().partitionId() << 40)

        def packed() -> pa.RecordBatch:
            done, packer.done = packer.done, []
            document, start, ids, total, sequence, offset = zip(*done)
            columns = [pa.array(document, id_type), pa.array(start, pa.int64()),
                       pa.array([len(x) for x in ids], pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                       pa.array(total, pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_ids:
                columns.append(pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())))
                names.append("ids")
            return pa.RecordBatch.from_arrays(columns, names)

        id_type = None
        for rows, data, bounds in slices(batches):
            id_type = rows.column("doc_id").type
            ids, at = encoder.ids(data, bounds, end)
            for i, document in enumerate(rows.column("doc_id").to_pylist()):
                packer.add(document, ids[at[i]:at[i + 1]])
            if packer.done:
                yield packed()
        packer.finish()
        if packer.done:
            yield packed()

    return docs.select("doc_id", "text").mapInArrow(run, schema)
