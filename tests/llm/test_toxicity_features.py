"""Toxicity features and lexicon against plain versions.  All texts and labels are made up for the tests."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagtide.llm import text, toxicity
from tests.conftest import spark

SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
DISGUISED = dict(zip("013457@$!|", "oieastasil"))


def _lower(s: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in s)


def _hash(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return int(text.xxh64(data, np.array([0]), np.array([len(data)]))[0])


def _lexicon(words: dict[str, float]) -> toxicity.Lexicon:
    pairs = sorted((_hash(w), x) for w, x in words.items())
    weights = np.array([x for _, x in pairs])
    return toxicity.Lexicon(np.array([h for h, _ in pairs], np.uint64), np.stack([weights, -weights, weights]))


def _features(s: str, words: dict[str, float]) -> dict[str, float]:
    """The features of one text, word by word."""
    found = [w for w in re.split(SEPARATOR, _lower(s)) if w]
    weight = [words.get(w[:5], 0.0) for w in found]
    toxic = [i for i, w in enumerate(weight) if w >= 1]
    you = [i for i, w in enumerate(found) if w in toxicity.SECOND_PERSON]
    shown = [w for w in re.split(r"[\x00-\x20\x22\x23\x25-\x29\x2B-\x2F\x3A-\x3F\x5B-\x60\x7B\x7D-\x7F]+", s) if w]
    plain = ["".join(DISGUISED.get(c, c) for c in _lower(w)) for w in shown]
    letters = [c for c in s if c.isascii() and c.isalpha()]
    wide = sum(len(c.encode()) for c in s if not c.isascii())
    n, size = max(len(found), 1), max(len(s.encode()), 1)
    return {
        "length": math.log1p(len(found)), "weight": sum(weight) / math.sqrt(n), "toxic_words": math.log1p(len(toxic)),
        "toxic_rate": len(toxic) / n, "strongest": max([0.0, *weight]), "second_person_rate": len(you) / n,
        "nearness": max([0.0, *(1 / (1 + abs(i - j)) for i in toxic for j in you)]),
        "capital_rate": sum(c.isupper() for c in letters) / max(len(letters) + wide, 1),
        "shout_rate": sum(c in "!?" for c in s) / size, "mark_rate": sum(c in ".,;:'\"()-" for c in s) / size,
        "symbol_rate": sum(c in "#*$%&|<>@^~_=+" for c in s) / size,
        "disguised_rate": max(sum(words.get(w[:5], 0) >= 1 for w in plain) - len(toxic), 0) / n,
    }


def test_features_equal_a_plain_count():
    words = {"grump": 2.5, "blockh"[:5]: 1.0, "nice": -2.0, "éclai": 3.0, "dolt": 1.5}
    r = random.Random(2)
    pieces = ["you", "Grumpy", "gr0mp", "blockhead", "nice", "éclair", "éclat", "d0lt", "DOLT", "tú", "word", "!?", "--", "$#",
              "d|o", "\n", "ß"]
    texts = [" ".join(r.choice(pieces) for _ in range(r.randrange(30))) for _ in range(200)] + ["", "x", "grum", "dolt"]
    found = toxicity.text_features(*text.text_bytes(pa.array(texts)), _lexicon(words), np.full(len(texts), 2))
    for i, t in enumerate(texts):
        want = _features(t, words)
        assert list(want) == list(toxicity.FEATURES)
        assert {f: float(found[f][i]) for f in want} == pytest.approx(want), t


def test_a_fold_is_weighted_by_the_other_one(spark):
    rows = [(f"grumpy{i} plain" if i % 3 == 0 else f"plain{i} word", int(i % 3 == 0), 0) for i in range(120)]
    rows += [("doltish plain" if i % 3 == 0 else "plain word", int(i % 3 == 0), 1) for i in range(120)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int, fold int").repartition(3))

    def weight(word: str) -> list[float]:
        return [float(lexicon.look_up(np.array([_hash(word)], np.uint64), np.array([f]))[0]) for f in range(3)]

    grump, dolt = weight("grump"), weight("dolti")
    assert grump[0] == 0 and grump[1] > 3 and grump[2] > 3
    assert dolt[0] > 3 and dolt[1] == 0 and dolt[2] > 3
    assert weight("never") == [0, 0, 0]
    assert len(toxicity.learn_lexicon(spark.createDataFrame([], "text string, label int, fold int")).hashes) == 0


def test_words_of_any_language_are_learned(spark):
    r = random.Random(8)
    plain = [f"wort{i}" for i in range(40)]
    rows, labels = [], []
    for i in range(900):
        words = [r.choice(plain) + r.choice("abc") for _ in range(30)]
        if i % 4 == 0:
            words[r.randrange(30)] = r.choice(["trottelig", "trottelhaft", "trottel"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    got = toxicity.toxicity_scores(
        spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        F.col("doc_id") < 450, F.col("doc_id").between(450, 649)).where("doc_id >= 650").collect()
    assert all((x.score >= 0.3) == (x.doc_id % 4 == 0) for x in got)
