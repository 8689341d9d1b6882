"""Token counts from a byte-level BPE vocabulary compiled into a counting transducer.

The transducer reads a word letter by letter.  Its state holds, for every place
where the next token may have begun, the token that ended there and the count
up to there; that is all the future depends on.  A transition carries how many
tokens the count changes by.  BPE keeps a row of tokens exactly when it keeps
every two neighbours, so the one token that may end at a letter is the one that
its predecessor tolerates.  States and transitions are compiled when first met.

Long texts are counted in chunks.  A chunk becomes a map from whatever stands
open before it to a count and whatever it leaves open; maps compose
associatively, so chunks are counted side by side and combined pairwise.

Null and empty texts count 0 tokens.  Repeated rows count alike.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tagtide.llm.segments import KEPT_SEGMENTS, cut, read_tokenizer
from tagtide.llm.text import SLICE_BYTES, slices, sums

KEPT_STATES = 400_000


class CountingTransducer:
    """Counts the tokens of one pre-tokenized word, written in the vocabulary's byte letters."""

    def __init__(self, vocab: list[str], merge: Callable[[str], list[str]]):
        """``merge`` gives the BPE tokens of a letter string; it is asked once per pair of neighbours."""
        self.merge = merge
        # The vocabulary as a tree: node -> letter -> node, and the token that ends at a node.
        self.tree: list[dict[str, int]] = [{}]
        self.token: list[str | None] = [None]
        for token in vocab:
            node = 0
            for letter in token:
                if letter not in self.tree[node]:
                    self.tree[node][letter] = len(self.tree)
                    self.tree.append({})
                    self.token.append(None)
                node = self.tree[node][letter]
            self.token[node] = token
        self.kept: dict[tuple[int, int], bool] = {}
        self._reset()

    def _reset(self) -> None:
        # A state has an entry for each place where the next token may have begun: the tree node reached
        # since, the node of the token that ended there (0: start of the word), and how many tokens fewer
        # than now there were.
        self.number = {(0, 0, 0): 0}
        self.states: list[tuple[int, ...]] = [(0, 0, 0)]
        self.steps: dict[tuple[int, str], tuple[int, int]] = {}

    def _stays(self, before: int, node: int) -> bool:
        """Whether BPE leaves the token of ``node`` whole behind that of ``before``."""
        key = (before, node)
        if key not in self.kept:
            want = [self.token[before], self.token[node]] if before else [self.token[node]]
            self.kept[key] = self.merge("".join(want)) == want
        return self.kept[key]

    def _compile(self, state: int, letter: str) -> tuple[int, int]:
        old, new, change, last = self.states[state], [], 0, 0
        for i in range(0, len(old), 3):
            node = self.tree[old[i]].get(letter)
            if node is None:
                continue
            if not last and self.token[node] is not None and self._stays(old[i + 1], node):
                last, change = node, 1 - old[i + 2]
            if self.tree[node]:
                new += node, old[i + 1], old[i + 2]
        for i in range(2, len(new), 3):
            new[i] += change
        target = (*new, 0, last, 0)
        if target not in self.number:
            self.number[target] = len(self.states)
            self.states.append(target)
        step = self.steps[state, letter] = (self.number[target], change)
        return step

    def count(self, word: str) -> int:
        if len(self.states) > KEPT_STATES:
            self._reset()
        state = total = 0
        for letter in word:
            state, change = self.steps.get((state, letter)) or self._compile(state, letter)
            total += change
        return total


class ChunkMap(NamedTuple):
    """What a chunk does to a count: ``head`` continues what came before, ``tail`` stays open.

    ``tail`` is None while the chunk has no place where a token surely begins.
    """

    head: bytes
    count: int
    tail: bytes | None


class TokenCounter:
    """Token counts of texts for a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["model"]["type"] != "BPE":
            raise ValueError("only byte-level BPE tokenizers without a normalizer can be compiled")
        library = Tokenizer.from_str(tokenizer_json)
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.added = [t["content"] for t in spec["added_tokens"]]
        vocab = [t for t in spec["model"]["vocab"] if t not in self.added]
        self.transducer = CountingTransducer(vocab, lambda word: [t.value for t in library.model.tokenize(word)])
        self.known: dict[bytes, int] = {}

    def _count_segment(self, segment: bytes) -> int:
        parts, found = [segment.decode("utf-8")], 0
        for token in self.added:
            parts = [p for part in parts for p in part.split(token)]
        found = len(parts) - 1
        return found + sum(self.transducer.count(word) for part in parts for word, _ in self.split(part))

    def _segment_counts(self, segments: pa.Array) -> np.ndarray:
        coded = segments.dictionary_encode()
        if len(self.known) > KEPT_SEGMENTS:
            self.known.clear()
        counts = []
        for segment in coded.dictionary.to_pylist():
            n = self.known.get(segment)
            if n is None:
                n = self.known[segment] = self._count_segment(segment)
            counts.append(n)
        return np.array(counts, np.int64)[coded.indices.to_numpy(zero_copy_only=False)]

    def chunk_map(self, chunk: np.ndarray) -> ChunkMap:
        segments, _ = cut(chunk, np.array([0, len(chunk)]))
        if len(segments) < 2:
            return ChunkMap(chunk.tobytes(), 0, None)
        inner = self._segment_counts(segments[1:-1]).sum() if len(segments) > 2 else 0
        return ChunkMap(segments[0].as_py(), int(inner), segments[-1].as_py())

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of chunk ``a`` followed by chunk ``b``."""
        if a.tail is None:
            joined = self.chunk_map(np.frombuffer(a.head + b.head, np.uint8))
            if b.tail is None:
                return joined
            if joined.tail is None:
                return ChunkMap(joined.head, b.count, b.tail)
            return ChunkMap(joined.head, joined.count + self._whole(joined.tail) + b.count, b.tail)
        if b.tail is None:
            joined = self.chunk_map(np.frombuffer(a.tail + b.head, np.uint8))
            if joined.tail is None:
                return ChunkMap(a.head, a.count, joined.head)
            return ChunkMap(a.head, a.count + self._whole(joined.head) + joined.count, joined.tail)
        return ChunkMap(a.head, a.count + self._whole(a.tail + b.head) + b.count, b.tail)

    def _whole(self, text: bytes) -> int:
        return int(self.count(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0]) if text else 0

    def count_chunks(self, chunks: list[np.ndarray]) -> int:
        """Tokens of a text given as successive chunks of bytes, cut anywhere."""
        maps = [self.chunk_map(c) for c in chunks]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return self._whole(maps[0].head) + maps[0].count + self._whole(maps[0].tail or b"")

    def count(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        segments, first = cut(data, bounds)
        return sums(self._segment_counts(segments), first) if len(segments) else np.zeros(len(bounds) - 1, np.int64)


def token_counts(docs: DataFrame, tokenizer_json: str | None = None, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) per document; texts are counted whole."""
    spec = tokenizer_json or read_tokenizer()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(spec)
        for rows, data, bounds in slices(batches):
            if len(data) > SLICE_BYTES and rows.num_rows == 1:
                n = np.array([counter.count_chunks([data[i:i + SLICE_BYTES] for i in range(0, len(data), SLICE_BYTES)])])
            else:
                n = counter.count(data, bounds)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(bounds)), pa.array(n),
                                              pa.array(n > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")
