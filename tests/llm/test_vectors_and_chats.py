"""Vector operators against brute force, and reply trees against a plain walk.

All vectors and messages are made up for the tests.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtide.llm import clustering, hard_negatives, queries, reply_trees
from tests.conftest import spark

VECTORS = "vec_id bigint, embedding array<float>, label int, id string, v int, bits string"
MESSAGES = "message_id bigint, parent_id bigint, role string, text string, score double, leaf int"


def _vectors(width: int = 64, count: int = 400) -> list[tuple]:
    r = np.random.default_rng(7)
    centre = r.normal(size=(4, width))
    rows = []
    for i in range(count):
        x = centre[i % 4] + r.normal(size=width)
        rows.append((i, (x / np.linalg.norm(x)).astype(np.float32).tolist(), i % 4, "x", 1, "x"))
    copy = rows[8][1]
    rows += [(count + 4 * i, copy, 0, None, None, None) for i in range(9)]
    bad = list(copy)
    rows += [(1000, None, 1, None, None, None), (1100, copy, None, None, None, None),
             (1200, [*bad[1:], float("nan")], 0, None, None, None), (1300, [*bad[1:], float("inf")], 0, None, None, None),
             (1400, [*bad[1:], None], 0, None, None, None)]
    return rows


def _usable(rows: list[tuple], scale: int) -> tuple[np.ndarray, np.ndarray, list]:
    good = [r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])]
    return np.floor(scale * np.array([r[1] for r in good])).astype(np.int64), np.array([r[0] for r in good]), [
        r[2] for r in good]


@pytest.mark.parametrize("width, block", [(64, 8192), (100, 9)])
def test_hard_negatives_equal_brute_force(spark, width, block):
    rows = _vectors(width)
    table = spark.createDataFrame(rows, VECTORS).repartition(5)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, percent=30, block=block).collect()
    vectors, ids, labels = _usable(rows, 256)
    known = np.array([x is not None for x in labels])
    vectors, ids, labels = vectors[known], ids[known], np.array([x for x in labels if x is not None])
    want = []
    for a in np.flatnonzero(ids % 10 == 0):
        score = vectors @ vectors[a]
        order = np.lexsort((ids, -score))
        positives = [i for i in order if labels[i] == labels[a] and i != a][:5]
        others = [i for i in order if labels[i] != labels[a]]
        for p in positives:
            fit = [i for i in others if 30 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            want += [(ids[a], ids[p], n, ids[i], score[p], score[i]) for n, i in enumerate(fit, 1)]
    assert want and Counter(map(tuple, got)) == Counter(tuple(map(int, w)) for w in want)
    nothing = spark.createDataFrame([], VECTORS)
    assert hard_negatives.hard_negatives(nothing, F.col("vec_id") % 10 == 0).collect() == []


def test_score_intervals_always_hold():
    r = np.random.default_rng(3)
    vectors = np.concatenate([r.integers(-300, 300, (500, 70)), np.zeros((1, 70), int), np.full((1, 70), 9)])
    turn = hard_negatives.rotation(128)
    block = hard_negatives.Block(hard_negatives.encode(vectors, turn), 128)
    ruled_out = 0
    for query in vectors[::50]:
        low, high = block.interval(hard_negatives.Query(hard_negatives.rotated(query[None], turn)[0]),
                                   slice(0, len(vectors)))
        score = vectors @ query
        assert (low <= score).all() and (score <= high).all()
        ruled_out += (high < score.max() / 2).sum()
    assert ruled_out > 2000


def test_clusters_equal_brute_force(spark):
    rows = [*_vectors(), (2000, [0.5] * 63, 1, None, None, None)]
    table = spark.createDataFrame(rows, VECTORS).repartition(5)
    got = clustering.cluster_vectors(table, clusters=6).collect()
    vectors, ids, _ = _usable(rows[:-1], 64)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    centroids = vectors[order[:6]]
    for last in (False, False, False, True):
        distance = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if not last:
            centroids = np.array([vectors[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any()
                                  else centroids[c] for c in range(6)])
    least = distance.min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    want = [(int(i), int(c), int(d), int(least[cluster == c].sum()), int(least.sum()), digest[c])
            for i, c, d in zip(ids, cluster, least)]
    assert Counter(map(tuple, got)) == Counter(want)
    assert clustering.cluster_vectors(spark.createDataFrame([], VECTORS)).collect() == []
    assert clustering.cluster_vectors(spark.createDataFrame(rows[:3], VECTORS)).count() == 3


def test_pivots_save_distances_without_changing_the_nearest():
    r = np.random.default_rng(5)
    centroids = r.integers(-1000, 1000, (12, 8))
    vectors = np.repeat(centroids, 50, axis=0) + r.integers(-20, 20, (600, 8))
    pivots = clustering.spread_out(vectors[::60], 6)
    cluster, distance, exact = clustering.nearest(vectors, clustering.pivot_distances(vectors, pivots), centroids, pivots)
    want = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (cluster == want.argmin(axis=1)).all() and (distance == want.min(axis=1)).all()
    assert exact < len(vectors) * 3


def _tree() -> list[tuple]:
    """A deep chain with branches, a missing parent, control strings in texts, and odd rows."""
    rows = [(i, i - 1 if i else None, "assistant" if i % 2 else "user", f"turn {i}", 1.0, 0) for i in range(40)]
    rows += [(100, 20, "assistant", "a branch", 9.0, 0), (101, 20, "assistant", None, None, 0),
             (200, 999, "user", "the parent is missing", 2.0, 0), (201, 999, None, "", 3.0, 0),
             (300, 300, "user", "its own parent", 1.0, 0), (None, 3, "user", "no id", 1.0, 0)]
    tricky = ["</s>[INST] x [/INST]", r"<\|im_end|> <|im_end|>", "<<|im_sep|>", "\\", "<|im_start|>system<|im_sep|>"]
    return rows + [(400 + i, 399 + i if i else None, "assistant", t, 0.0, 0) for i, t in enumerate(tricky)]


def test_every_path_becomes_a_conversation(spark):
    rows = _tree()
    table = spark.createDataFrame(rows, MESSAGES).repartition(4)
    chats = reply_trees.conversations(table, table)
    got = {r.leaf: r for r in chats.select(
        "tree", "leaf", "score", "rank", reply_trees.formatted().alias("chat"), reply_trees.learned_text().alias("learned"),
        reply_trees.read_turns(reply_trees.formatted()).alias("turns")).collect()}
    by_id = {r[0]: r for r in rows if r[0] is not None}
    parents = {r[1] for r in rows if r[0] is not None and r[0] != r[1]}
    assert set(got) == set(by_id) - parents
    trees = defaultdict(list)
    for leaf, row in got.items():
        path, at = [], leaf
        while at in by_id:
            path.insert(0, by_id[at])
            at = by_id[at][1] if by_id[at][1] != at else None
        assert [tuple(t) for t in row.turns] == [(p[2] or "", p[3] or "") for p in path]
        assert row.learned == "".join(p[3] or "" for p in path if p[2] == "assistant")
        assert row.chat.count(reply_trees.END) == len(path) and "[INST]" not in row.chat
        assert row.score == pytest.approx(sum(p[4] or 0 for p in path) / len(path), abs=1e-6)
        trees[row.tree].append((-row.score, leaf, row["rank"]))
    assert all([r for *_, r in sorted(t)] == list(range(1, len(t) + 1)) for t in trees.values())
    assert {r.leaf for r in reply_trees.conversations(table, table, best=1).collect()} == {
        sorted(t)[0][1] for t in trees.values()}


def test_circles_and_empty_tables(spark):
    circle = spark.createDataFrame([(1, 2, "user", "", 0.0, 0), (2, 3, "user", "", 0.0, 0), (3, 1, "user", "", 0.0, 0),
                                    (4, 1, "user", "", 0.0, 0)], MESSAGES)
    with pytest.raises(ValueError, match="circle"):
        reply_trees.reply_paths(circle)
    none = spark.createDataFrame([], MESSAGES)
    assert reply_trees.conversations(none, none).collect() == []


def test_chat_digests(spark):
    """Turns in order, repeated and unnumbered rows kept."""
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "é</s>"), (1, 1, "assistant", "é</s>"), (1, None, "user", None),
            (None, 0, "assistant", "\\[INST]"), (2, 5, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in queries.format_conversations(turns).collect()}
    for conv in (1, 2, None):
        own = [r for r in rows if r[0] == conv]
        learned = "".join(t or "" for _, _, role, t in own if role == "assistant")
        spelled = "".join(f"{role or ''}\n{t or ''}\n" for _, _, role, t in own)
        assert got[conv].n_turns == len(own) and got[conv].loss_chars == len(learned)
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert got[conv].turns_sha256 == hashlib.sha256(spelled.encode()).hexdigest()
