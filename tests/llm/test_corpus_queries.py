"""The columns that the corpus queries derive from their operators, against plain Python.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import pytest

from tagtide.llm import queries
from tests.conftest import spark
from tests.llm.test_corpus_operators import _fingerprint, _prose, _without_shared, _words

TEXTS = [*(_prose(i, 70) for i in range(12)), *(f"Menu\n menu\n{_prose(50 + i, 60)} # $5" for i in range(11)),
         _prose(3, 70), "again and again " * 40, "", None, " \n\t", "été\nété\nWord"]


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="documents-", dir="/tmp")
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _share(doc_id: int, parts: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % parts


def test_resharded_documents(spark, root):
    slots = defaultdict(list)
    rows = queries.reshard_documents(spark, root).collect()
    for r in rows:
        data = (TEXTS[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        slots[r.shard].append(r.slot)
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS))) and set(slots) <= set(range(16))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_repetition_rules(spark, root):
    rows = queries.judge_repetition(spark, root).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        words = _words(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if _words(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.base_failed and r.kept)


def test_fingerprints_and_kept_lines(spark, root):
    got = {r.doc_id: r for r in queries.group_near_duplicates(spark, root).collect()}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{_fingerprint(t):016x}" for i, t in enumerate(TEXTS)}
    assert got[12 + 11].component_id == 3
    kept = {r.doc_id: r for r in queries.drop_shared_lines(spark, root).collect()}
    for i, text in enumerate(_without_shared(TEXTS, 10)):
        lines = (TEXTS[i] or "").count("\n") + 1
        assert kept[i].kept_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert (kept[i].n_lines, kept[i].n_dropped) == (lines, 2 if 12 <= i < 23 else 0)


def test_held_out_documents_and_limits(spark, root):
    toxic = queries.score_toxicity(spark, root).collect()
    assert {r.doc_id: r.held_out for r in toxic} == {i: _share(i, 4) == 2 for i in range(len(TEXTS))}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in toxic)
    likely = queries.score_language(spark, root).collect()
    assert {r.doc_id: r.held_out for r in likely} == {i: _share(i, 10) == 0 for i in range(len(TEXTS))}
    assert all(r.score < 0 and r.n_tokens == len(_words(TEXTS[r.doc_id])) + 1 for r in likely)
    counted = {r.doc_id: r for r in queries.count_tokens(spark, root).collect()}
    assert all(r.over_limit == (r.n_tokens > 1024) for r in counted.values())
    pieces = Counter()
    for r in queries.pack_documents(spark, root).collect():
        pieces[r.doc_id] += r.length
        assert r.doc_tokens == counted[r.doc_id].n_tokens + 1 and r.offset + r.length <= 1024
    assert pieces == {i: r.n_tokens + 1 for i, r in counted.items()}
