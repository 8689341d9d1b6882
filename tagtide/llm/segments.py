"""Cutting texts where a byte-level BPE tokenizer always starts a new token.

Such tokenizers put white space at the front of a token, so a blank or line
feed behind anything but white space begins a new one.  The segments between
those places tokenize on their own, repeat often, and are looked up once each.
"""

from __future__ import annotations

import json
import os
from array import array

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tagtide.llm.text import byte_set

_BLANK = byte_set(b" \n")
_CONTROL_OR_BLANK = byte_set(range(33))
_HIGH = byte_set(range(128, 256))
# Second-to-last bytes of the white space characters beyond ASCII: no cut is made after those.
_BEFORE_WIDE_BLANK = byte_set([0xC2, 0x9A, 0x80, 0x81])

# Letters, numbers and white space as the byte-level pre-tokenizer tells them apart.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Below this code point both tokenizer libraries class characters alike.
_ALIKE = "ɐ"

KEPT_SEGMENTS = 600_000


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer file; by default byte_bpe_50k.json in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def cut(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The segments of the texts as one binary array, and the number of segments before each text."""
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = _BLANK[data[1:]] & ~_CONTROL_OR_BLANK[data[:-1]]
    begins[2:-1] &= ~(_HIGH[data[1:-1]] & _BEFORE_WIDE_BLANK[data[:-2]])
    begins[bounds] = True
    at = np.flatnonzero(begins)
    segments = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)])
    return segments, np.searchsorted(at, bounds)


class SegmentIds:
    """Token ids of segments, as the ``tokenizers`` library gives them.

    Segments of Latin text go through ``tiktoken`` with the same vocabulary and
    merge order, which is faster; everything else, and segments that hold an
    added token, go through the library itself.  Known segments are kept in a
    bounded table.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        self.added = [t["content"] for t in spec["added_tokens"]]
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.added}
        self.fast = tiktoken.Encoding("segments", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[bytes, bytes] = {}

    def _encode(self, segment: bytes) -> bytes:
        text = segment.decode("utf-8")
        if (text.isascii() or max(text) < _ALIKE) and not any(t in text for t in self.added):
            return array("I", self.fast.encode_ordinary(text)).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids(self, data: np.ndarray, bounds: np.ndarray, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the position where each text's ids begin, plus the end.

        With ``end`` that id closes every text.
        """
        segments, first = cut(data, bounds)
        coded = segments.dictionary_encode()
        if len(self.known) > KEPT_SEGMENTS:
            self.known.clear()
        parts = []
        for segment in coded.dictionary.to_pylist():
            got = self.known.get(segment)
            if got is None:
                got = self.known[segment] = self._encode(segment)
            parts.append(got)
        code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        if end is not None:
            code = np.insert(code, first[1:], len(parts))
            first = first + np.arange(len(first))
            parts.append(array("I", [end]).tobytes())
        size = np.array([len(p) // 4 for p in parts], np.int64)
        table, begin = np.frombuffer(b"".join(parts), "<u4"), np.cumsum(size) - size
        length = size[code]
        to = np.concatenate([[0], np.cumsum(length)])
        return table[np.arange(to[-1]) + np.repeat(begin[code] - to[:-1], length)], to[first]
