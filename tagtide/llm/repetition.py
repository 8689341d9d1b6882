"""Quality rules on text that repeats itself, found with a suffix array of each text's words.

Neighbours in the suffix array share the longest common prefixes, and those
prefixes are the maximal repeated substrings.  The union of their spans gives
the share of a text that repeats; the longest prefix gives its longest repeat.
A text is rejected when it is too short, when over half of its words lie in
repeated three-word windows, or when long repeats cover too much of it.

Null and empty texts have no words and are rejected.  Repeated rows are judged
alike.  Other columns are ignored by ``repetition_report`` and kept by
``keep_clean``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagtide.llm.text import WHITE, byte_set, slices, sums, word_spans, xxh64

SYMBOLS = byte_set(b"[#*$%&|<>]"[1:-1])
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_long_repeat_words",
            "longest_repeat")


def longest_repeats(words: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """For each word, how many words from there on also stand elsewhere in the same text.

    Builds a suffix array by doubling: suffixes start in groups of equal first
    words, and groups of several are split by the rank of the suffix that
    begins where the compared part ends.  Memory stays in proportion to the
    words, however repetitive they are.
    """
    n = len(words)
    if n == 0:
        return np.zeros(0, np.int64)
    kind = np.int32 if n < 1 << 31 else np.int64
    order = np.lexsort((words, text_of))
    fresh = np.ones(n, bool)
    fresh[1:] = (words[order[1:]] != words[order[:-1]]) | (text_of[order[1:]] != text_of[order[:-1]])
    rank = np.empty(n, kind)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n, dtype=kind), kind(0)))
    del order, fresh
    symbols, step = rank.copy(), 1
    open_ = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1).astype(kind)
    while len(open_):
        follow = open_.astype(np.int64) + step
        key = np.where(follow < n, rank[np.minimum(follow, n - 1)], kind(-1))
        del follow
        by = np.lexsort((key, rank[open_]))
        at, key = open_[by], key[by]
        del by
        group = rank[at]
        first = np.ones(len(at), bool)
        first[1:] = group[1:] != group[:-1]
        fresh = first.copy()
        fresh[1:] |= key[1:] != key[:-1]
        place = np.arange(len(at), dtype=kind)
        group -= np.maximum.accumulate(np.where(first, place, kind(0)))
        group += np.maximum.accumulate(np.where(fresh, place, kind(0)))
        rank[at] = group
        step *= 2
        again = np.zeros(len(at), bool)
        again[1:] = group[1:] == group[:-1]
        again[:-1] |= again[1:]
        open_ = at[again]
    suffixes = np.empty(n, kind)
    suffixes[rank] = np.arange(n, dtype=kind)
    return _common_prefixes(symbols, suffixes)


def _common_prefixes(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """The longer of the prefixes that each suffix shares with its two neighbours in the suffix array.

    Where the symbols before a suffix and before its predecessor agree, its
    prefix is one shorter than that of the suffix one place earlier.  Only the
    others are compared, which takes n log n steps in all.
    """
    n = len(symbols)
    before = np.full(n, -1, suffixes.dtype)
    before[suffixes[1:]] = suffixes[:-1]
    follows = np.zeros(n, bool)
    follows[1:] = (before[1:] > 0) & (symbols[:-1] == symbols[before[1:] - 1])
    common = np.zeros(n, np.int64)
    at = np.flatnonzero(~follows & (before >= 0))
    for length in range(64):
        other = before[at].astype(np.int64) + length
        at = at[np.maximum(at + length, other) < n]
        at = at[symbols[at + length] == symbols[before[at].astype(np.int64) + length]]
        if not len(at):
            break
        common[at] = length + 1
    # Few prefixes are longer; each is compared in parts that double in size.
    for i in at.tolist():
        j, length, part = int(before[i]), 64, 64
        while (end := min(part, n - max(i, j) - length)) > 0:
            differ = symbols[i + length:i + length + end] != symbols[j + length:j + length + end]
            if differ.any():
                length += int(differ.argmax())
                break
            length, part = length + end, 2 * part
        common[i] = length
    place = np.arange(n)
    start = np.maximum.accumulate(np.where(follows, 0, place))
    common = common[start] - (place - start)
    longest = common.copy()
    known = np.flatnonzero(before >= 0)
    longest[before[known]] = np.maximum(common[before[known]], common[known])
    return longest


def _covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Words inside the union of all repeats of at least ``least`` words."""
    i = np.flatnonzero(longest >= least)
    edge = np.bincount(i, minlength=len(longest) + 1) - np.bincount(i + longest[i], minlength=len(longest) + 1)
    return np.cumsum(edge)[:len(longest)] > 0


def measure(data: np.ndarray, bounds: np.ndarray, long_repeat: int) -> dict[str, np.ndarray]:
    """The measures of every text, as columns."""
    starts, ends, first = word_spans(data, bounds)
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    longest = longest_repeats(xxh64(data, starts, ends), text_of)
    most = np.zeros(len(bounds) - 1, np.int64)
    np.maximum.at(most, text_of, longest)
    repeated_lines, chars, symbols = [], [], []
    in_word, symbol = ~WHITE[data] & (data & 0xC0 != 0x80), SYMBOLS[data]
    raw = data.tobytes()
    for a, b in zip(bounds[:-1], bounds[1:]):
        chars.append(np.count_nonzero(in_word[a:b]))
        symbols.append(np.count_nonzero(symbol[a:b]))
        lines = [x for x in raw[a:b].split(b"\n") if x.strip(b" \t\x0b\x0c\r")]
        repeated_lines.append(len(lines) - len(set(lines)))
    return {
        "n_words": np.diff(first),
        "word_chars": np.array(chars, np.int64),
        "n_symbols": np.array(symbols, np.int64),
        "n_dup_lines": np.array(repeated_lines, np.int64),
        "n_repeat_words": sums(_covered(longest, 3), first),
        "n_long_repeat_words": sums(_covered(longest, long_repeat), first),
        "longest_repeat": most,
    }


def _judge(m: dict[str, np.ndarray], max_share: float, max_repeat: int) -> tuple[np.ndarray, np.ndarray]:
    failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    clean = (m["n_long_repeat_words"] <= max_share * m["n_words"]) & (m["longest_repeat"] <= max_repeat)
    return failed, ~failed & clean


def repetition_report(docs: DataFrame, long_repeat: int = 10, max_share: float = 0.3,
                      max_repeat: int = 200) -> DataFrame:
    """Measures and verdict per document.

    ``long_repeat`` is the least length in words of a repeat that counts
    towards the covered share; a text is kept while that share is at most
    ``max_share`` and its longest repeat at most ``max_repeat`` words.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches):
            m = measure(data, bounds, long_repeat)
            failed, kept = _judge(m, max_share, max_repeat)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(m[k]) for k in MEASURES), pa.array(failed), pa.array(kept)],
                ["doc_id", *MEASURES, "base_failed", "kept"])

    measures = ", ".join(f"{m} bigint" for m in MEASURES)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        report, f"doc_id {kind}, {measures}, base_failed boolean, kept boolean")


def keep_clean(docs: DataFrame, long_repeat: int = 10, max_share: float = 0.3, max_repeat: int = 200) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches):
            yield rows.filter(pa.array(_judge(measure(data, bounds, long_repeat), max_share, max_repeat)[1]))

    return docs.mapInArrow(keep, docs.schema)
