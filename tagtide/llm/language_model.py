"""A hashed maximum-entropy language model with a class-factored softmax.

Words, ordered by frequency, fall into two classes of about equal total count,
each of which is cut in two again, down to single words.  A word's probability
is the product of those of its classes, each given the words before it.  Every
choice is a softmax over hashed features: the previous word, the word before
that (a skip), and both together.  The log odds of the counts are its prior.

The tokens of all texts are dealt to blocks by the words before them.  A block
learns the weights for its contexts from its training tokens and scores all its
tokens.  The number of blocks grows with the training tokens, and a block has as
many weights as contexts, so no task needs more than one block's weights.
Contexts too frequent for one block are spread over several, each with weights
learned from its own share.

Every choice has weights of its own.  A block therefore goes down the tree choice
by choice, with the tokens that face it side by side in the order of their
contexts: sums over a context run through memory in order.

Word counts come from all training texts.  Those of the most frequent words go
to every task, a table of fixed size.  All rarer words share leaves of the class
tree by hash, with their relative frequency within the leaf; they are looked up
by a join, in which no word is frequent enough to dominate.

Words are cut at white space, in lower case (A-Z); each text ends with one more
token.  Null and empty texts consist of that token.  Repeated rows get equal
scores.  Without training texts every word is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.text import slices, sums, word_hashes
from tagtide.session import ensure_checkpoint_dir

FREQUENT_WORDS = 1 << 19
SHARED_LEAVES = 1 << 18   # at most, for all rarer words
BLOCK_TOKENS = 1 << 21
TOGETHER = 1 << 15        # tokens whose choices are learned at once; more are split first
END = np.uint64(1)    # the token behind a text
START = np.uint64(2)  # stands before a text
EVENT = np.dtype([("one", "<u4"), ("two", "<u4"), ("leaf", "<i4")])


class Words(NamedTuple):
    """The most frequent words by hash, the leaves of the class tree, and the totals over all training tokens."""

    hashes: np.ndarray
    counts: np.ndarray
    leaves: np.ndarray         # of the frequent words
    shared: np.ndarray         # leaves of the rarer words, by the last bits of their hash
    shared_totals: np.ndarray  # smoothed counts in these
    mass: np.ndarray           # total count before each leaf, and of all
    tokens: int
    distinct: int

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0 outside the table) and leaf of each token."""
        rare = self.shared[(tokens & np.uint64(len(self.shared) - 1)).astype(np.int64)]
        if not len(self.hashes):
            return np.zeros(len(tokens), np.int64), rare
        at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        known = self.hashes[at] == tokens
        return np.where(known, self.counts[at], 0), np.where(known, self.leaves[at], rare)


def token_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts in a row, each closed by END, and where each text begins."""
    words, first = word_hashes(data, bounds)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def contexts(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The previous word of each token and the one before it."""
    one, two = np.roll(tokens, 1), np.roll(tokens, 2)
    one[first[:-1]] = START
    two[first[:-1]] = START
    second = first[:-1] + 1
    two[second[second < first[1:]]] = START
    return one, two


def pack(events: np.ndarray) -> bytes:
    """Events byte by byte, compressed: the codes of frequent words have many bytes in common."""
    return pa.compress(events.view(np.uint8).reshape(-1, EVENT.itemsize).T.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, n: int) -> np.ndarray:
    """The ``n`` events in ``data``."""
    flat = np.frombuffer(pa.decompress(data, n * EVENT.itemsize, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(flat.reshape(EVENT.itemsize, n).T).view(EVENT).ravel()


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each token occurs, by hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, bounds in slices(batches):
            word, n = np.unique(token_hashes(data, bounds)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = FREQUENT_WORDS) -> Words:
    """The ``most`` frequent words and the class tree over them and the leaves of all others."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(most).toArrow()
    word, n = (top.column(c).to_numpy().astype(np.int64) for c in ("word", "n"))
    # About 16 rare words to a leaf, as long as the table stays small.
    leaves = 1 << min(max((distinct - len(word)) // 16, 1).bit_length() - 1, SHARED_LEAVES.bit_length() - 1)
    held = counts.groupBy(F.col("word").bitwiseAND(F.lit(leaves - 1)).alias("leaf")).agg(
        (F.sum("n") + 0.1 * F.count(F.lit(1))).alias("total")).toArrow()
    totals = np.full(leaves, 0.1)
    totals[held.column("leaf").to_numpy()] += held.column("total").to_numpy()
    totals = np.maximum(totals - np.bincount(word & (leaves - 1), n + 0.1, leaves), 0.1)
    mass = np.concatenate([n, totals])
    by_mass = np.argsort(-mass, kind="stable")
    place = np.empty(len(mass), np.int64)
    place[by_mass] = np.arange(len(mass))
    order = np.argsort(word.view(np.uint64))
    return Words(word.view(np.uint64)[order], n[order], place[:len(n)][order], place[len(n):], totals,
                 np.concatenate([[0], np.cumsum(mass[by_mass])]), tokens, distinct)


def log_odds(prior: np.ndarray, features: list[np.ndarray], right: np.ndarray, learns: np.ndarray, passes: int) -> np.ndarray:
    """Log odds of turning right for each token, with one weight for each value of each feature.

    Weights have a normal prior of variance 1.  Each pass takes one Newton step for
    every feature in turn; 1/4 bounds the curvature, so that no step goes too far.
    """
    z, turned = prior, right * learns
    weights = [np.zeros(f.max() + 1) for f in features]
    curves = [np.bincount(f, learns) / 4 + 1 for f in features]
    for _ in range(passes):
        for feature, weight, curve in zip(features, weights, curves):
            step = (np.bincount(feature, turned - learns / (1 + np.exp(-z))) - weight) / curve
            weight += step
            z = z + step.astype(np.float32)[feature]
    return z


def learn_and_score(events: np.ndarray, learning: np.ndarray, words: Words, passes: int = 2) -> np.ndarray:
    """Natural log probability of each event's leaf, after ``passes`` passes over the events in ``learning``."""
    mass, low_half = words.mass, np.uint64(0xFFFFFFFF)
    context = events["one"].astype(np.uint64) << np.uint64(32) | events["two"]
    place = np.argsort(context)
    learns = np.zeros(len(events), np.float32)
    learns[learning] = 1
    chance = np.ones(len(events))
    # Events at the same node of the tree stand together; a node has a size and spans the leaves from low to high.
    todo = [(place.astype(np.int32), context[place], events["leaf"][place], learns[place],
             np.array([len(events)]), np.array([0]), np.array([len(mass) - 1]))]
    del place, context, learns
    while todo:
        place, context, leaf, learns, size, low, high = todo.pop()
        inner = (high - low > 1) & (size > 0)
        if not inner.all():
            stay = np.repeat(inner, size)
            place, context, leaf, learns = (x[stay] for x in (place, context, leaf, learns))
            size, low, high = (x[inner] for x in (size, low, high))
        if not len(place):
            continue
        start = np.cumsum(size) - size
        cut = np.clip(np.searchsorted(mass, (mass[low] + mass[high]) / 2), low + 1, high - 1)
        right = leaf >= np.repeat(cut.astype(np.int32), size)
        prior = np.repeat(np.log((mass[high] - mass[cut]) / (mass[cut] - mass[low])).astype(np.float32), size)

        differ = context[1:] ^ context[:-1]
        first = np.ones(len(place), bool)
        first[1:] = differ > low_half
        first[start] = True
        one = np.cumsum(first) - 1
        first[1:] |= differ > 0
        both = np.cumsum(first) - 1
        # The word before the previous one is hashed to as many weights as the node has events.
        two = (context & low_half) * np.uint64(0x9E3779B1) & low_half
        two = (two * np.repeat(size.astype(np.uint64), size) >> np.uint64(32)).view(np.int64) + np.repeat(start, size)
        z = log_odds(prior, [one, two, both], right, learns, passes)
        chance[place] /= 1 + np.exp(np.where(right, -z, z))

        turns = np.add.reduceat(right, start, dtype=np.int64)
        sides = [(np.flatnonzero(~right), size - turns, low, cut), (np.flatnonzero(right), turns, cut, high)]
        if len(place) <= TOGETHER:
            sides = [tuple(np.concatenate(x) for x in zip(*sides))]
        todo += [(place[at], context[at], leaf[at], learns[at], *nodes) for at, *nodes in sides]
    return np.log(chance)


def context_scores(docs: DataFrame, words: Words, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(key, model_part, n_scored): summed log10 probability of the leaves of all tokens with a key, and their number.

    ``docs`` has key, text and held_out.
    """
    blocks = -(-max(words.tokens, 1) // block_tokens)
    often = block_tokens // 16

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = TaskContext.get().partitionId()
        for rows, data, bounds in slices(batches):
            tokens, first = token_hashes(data, bounds)
            count, leaf = words.look_up(tokens)
            # Frequent words go by their leaf, all others by a hash with the highest bit set.
            code = np.where(count > 0, leaf.astype(np.uint64) + START + np.uint64(1),
                            tokens >> np.uint64(33) | np.uint64(1 << 31))
            one, two = contexts(code, first)
            row = np.repeat(np.arange(rows.num_rows), np.diff(first))
            key = rows.column("key").to_numpy().view(np.uint64)
            # A frequent previous word is dealt with the word before it; if that is frequent too, by text.
            n_one, n_two = np.roll(count, 1), np.roll(count, 2)
            n_one[one == START] = n_two[two == START] = words.tokens
            by = one + np.where(n_one > often, np.where(n_two > often, key[row], two), np.uint64(0)) * np.uint64(0xC2B2AE3D27D4EB4F)
            block = ((by * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            events = np.empty(len(tokens), EVENT)
            events["one"], events["two"], events["leaf"] = one, two, leaf
            events, row, block = events[order], row[order], block[order]
            held = rows.column("held_out").to_numpy(zero_copy_only=False)
            cuts = np.searchsorted(block, np.arange(blocks + 1))
            full = np.flatnonzero(np.diff(cuts))
            texts = [np.unique(row[cuts[b]:cuts[b + 1]], return_counts=True) for b in full]
            yield pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()), pa.array([source] * len(full), pa.int32()),
                 pa.array([pack(events[cuts[b]:cuts[b + 1]]) for b in full], pa.binary()),
                 pa.array([key[r].tobytes() for r, _ in texts], pa.binary()),
                 pa.array([np.where(held[r], -n, n).astype(np.int32).tobytes() for r, n in texts], pa.binary())],
                ["block", "source", "events", "keys", "sizes"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[list]] = {}
        for batch in batches:
            for block, *part in zip(*(c.to_pylist() for c in batch.columns)):
                parts.setdefault(block, []).append(part)
        while parts:
            source, events, keys, sizes = zip(*sorted(parts.popitem()[1], key=lambda part: part[0]))
            rows = np.concatenate([[0], np.cumsum([len(x) // 8 for x in keys])])
            keys, sizes = (np.frombuffer(b"".join(x), t) for x, t in zip((keys, sizes), (np.int64, np.int32)))
            n = np.abs(sizes)
            held = np.concatenate([unpack(x, int(n[a:b].sum())) for x, a, b in zip(events, rows, rows[1:])])
            found = learn_and_score(held, np.flatnonzero(np.repeat(sizes > 0, n)), words)
            total = sums(found / np.log(10), np.concatenate([[0], np.cumsum(n)])).astype(np.float32)
            # One packed row goes to each group of texts that the tokens came from.
            groups, first = np.unique(source, return_index=True)
            cuts = [*rows[first], len(keys)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(groups, pa.int32()),
                 *(pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for x in (keys, total, n))],
                ["source", "keys", "parts", "sizes"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [[np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)]], 0

        def merge() -> None:
            keys, at = np.unique(np.concatenate(held[0]), return_inverse=True)
            held[:] = [keys], *([np.bincount(at, np.concatenate(x), len(keys))] for x in held[1:])

        for batch in batches:
            for found in zip(*(batch.column(c).to_pylist() for c in ("keys", "parts", "sizes"))):
                for x, data, kind in zip(held, found, (np.int64, np.float32, np.int32)):
                    x.append(np.frombuffer(data, kind))
                waiting += len(held[0][-1])
                if waiting > max(1 << 20, len(held[0][0])):
                    merge()
                    waiting = 0
        merge()
        yield pa.RecordBatch.from_arrays([pa.array(held[0][0]), pa.array(held[1][0]), pa.array(held[2][0].astype(np.int64))],
                                         ["key", "part", "n"])

    return (docs.mapInArrow(deal, "block int, source int, events binary, keys binary, sizes binary")
            .repartitionById(blocks, "block")
            .mapInArrow(score, "source int, keys binary, parts binary, sizes binary").repartition("source")
            .mapInArrow(add_up, "key bigint, part double, n bigint")
            .groupBy("key").agg(F.sum("part").alias("model_part"), F.sum("n").alias("n_scored")))


def language_scores(docs: DataFrame, held_out: Column, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Log10 probabilities of every document, by the model and by plain word frequency.

    Learns from the documents for which ``held_out`` is false.  Returns doc_id,
    held_out, n_tokens, n_known, train_tokens, base_score and score.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         F.xxhash64("doc_id", "text").alias("key"))
    learning = marked.where(~F.col("held_out"))
    counts = count_words(learning).checkpoint()
    words = frequent_words(counts, frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for rows, data, bounds in slices(batches):
            tokens, first = token_hashes(data, bounds)
            n_each = words.look_up(tokens)[0]
            known = n_each > 0
            rare = np.flatnonzero(~known)
            at = np.searchsorted(rare, first)
            # Rare and unknown words have 0.1 added to their counts within the leaf that they share.
            leaf = np.log10(words.shared_totals)[(tokens & np.uint64(len(words.shared) - 1)).astype(np.int64)]
            n = rows.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + n)), rows.column("doc_id"), rows.column("held_out"), rows.column("key"),
                 pa.array(np.diff(first)), pa.array(sums(known, first)),
                 pa.array(sums(np.where(known, np.log10(n_each + 0.1), 0.0), first)),
                 pa.array(sums(np.where(known, 0.0, -leaf), first)),
                 pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(tokens[rare].view(np.int64)))],
                ["row", "doc_id", "held_out", "key", "n_tokens", "n_frequent", "frequent_part", "leaf_part", "rare"])
            row += n

    kind = docs.schema["doc_id"].dataType.simpleString()
    # The row numbers are fixed once the rows are stored.
    scored = marked.mapInArrow(count, f"row bigint, doc_id {kind}, held_out boolean, key bigint, n_tokens bigint, n_frequent bigint, "
                                      "frequent_part double, leaf_part double, rare array<bigint>").checkpoint()
    looked_up = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
                 .agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_part")))
    nothing = F.coalesce("rare_part", F.lit(0.0))
    modelled = context_scores(marked.select("key", "text", "held_out"), words)
    return scored.drop("rare").join(looked_up, "row", "left").join(modelled, "key", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(int(words.tokens)).cast("bigint").alias("train_tokens"),
        (F.col("frequent_part") + nothing
         - F.col("n_tokens") * float(np.log10(words.tokens + 0.1 * (words.distinct + 1)))).alias("base_score"),
        (F.col("model_part") * F.col("n_tokens") / F.col("n_scored") + F.col("leaf_part") + nothing).alias("score"))
