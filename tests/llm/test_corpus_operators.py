"""Corpus operators against brute-force versions, round trips and odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re
import tempfile
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagtide.llm import (decontamination, language_model, licenses, line_dedup, packing, repetition, resharding, segments,
                         simhash, text, token_counts, toxicity)
from tests.conftest import spark

SCHEMA = "doc_id bigint, text string, row string, lines int"
WORDS = "alder birch cedar elm fir hazel juniper larch maple oak pine rowan spruce walnut willow yew".split()


def _prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(60)) for _ in range(n))


def _rows() -> list[tuple]:
    """Plain documents, copies, near copies and odd rows, with extra columns whose names clash with inner ones."""
    texts = [_prose(i, 80) for i in range(20)]
    texts += [texts[0], texts[0] + " end", "", None, " \t\n\x0b ", "word", "a\n\nb", "é　ü 日本語 ２ ½ x  y\u0085 z",
              "don't  we'll\r\n 'tis <|endoftext|> now", "x" * 3000, "loop " * 500, _prose(99, 4000)]
    rows = [(i, t, "r", i) for i, t in enumerate(texts)]
    return rows + [(3, texts[3], "r", 3), (None, texts[4], None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(t: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", t or "")


def _lower(t: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")


def _same(got, want) -> None:
    assert Counter(map(tuple, got)) == Counter(want)


def test_hashes_of_byte_ranges():
    data = np.frombuffer(os.urandom(300), np.uint8)
    starts = np.arange(100)
    ends = starts + np.arange(100)
    want = [xxhash.xxh64_intdigest(data[a:b].tobytes(), 42) for a, b in zip(starts, ends)]
    assert text.xxh64(data, starts, ends).tolist() == want


def test_transfers_move_as_little_as_possible():
    r = random.Random(1)
    for _ in range(40):
        sizes = [r.randrange(50) for _ in range(r.randint(1, 5))]
        n = r.randint(1, 6)
        room = [sum(sizes) // n + (j < sum(sizes) % n) for j in range(n)]
        moves = resharding.plan_transfers(sizes, room)
        for i, size in enumerate(sizes):
            assert sum(m.size for m in moves if m.old == i) == size
        assert all(sum(m.size for m in moves if m.new == j) <= room[j] for j in range(n))
        kept = sum(m.size for m in moves if m.old == m.new)
        assert kept == sum(min(a, b) for a, b in zip(sizes, room))
    with pytest.raises(ValueError):
        resharding.plan_transfers([5], [4])


def test_resharding_keeps_every_row_and_numbers_it(spark, docs, none):
    folder = tempfile.mkdtemp(prefix="shards-", dir="/tmp")
    current = F.pmod(F.xxhash64("doc_id"), F.lit(3))
    resharding.reshard(docs, current, 3, 4, f"{folder}/new")
    got = resharding.with_slots(spark.read.parquet(f"{folder}/new")).collect()
    _same([(r.doc_id, r.text, r.row, r.lines) for r in got], _rows())
    slots, sizes = defaultdict(list), Counter()
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += len((r.text or "").encode()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    longest = max(len((t or "").encode()) + 1 for _, t, *_ in _rows())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * longest
    assigned, moves = resharding.assign_shards(none, current, 3, 4)
    assert assigned.count() == 0 and moves == []
    resharding.reshard(none, current, 3, 4, f"{folder}/none")
    assert resharding.read_shards(none, f"{folder}/none").count() == 0


def test_new_shards_are_even_and_even_shards_stay(spark):
    sizes = [5000, 3000, *range(1, 200)] * 3
    docs = spark.createDataFrame([(i, "x" * n) for i, n in enumerate(sizes)], "doc_id int, text string")
    assigned, _ = resharding.assign_shards(docs, F.col("doc_id") % 3, 3, 4)
    filled = [r.size for r in assigned.groupBy("shard").agg(F.sum(resharding.text_size()).alias("size")).collect()]
    assert len(filled) == 4 and max(filled) - min(filled) <= 300

    folder = tempfile.mkdtemp(prefix="shards-", dir="/tmp")
    even = spark.createDataFrame([(i, "text") for i in range(8)], "doc_id int, text string")
    assert resharding.reshard(even, F.col("doc_id") % 2, 2, 2, f"{folder}/changed") == []
    assert resharding.read_shards(even, f"{folder}/changed").count() == 0
    resharding.reshard(even, F.col("doc_id") % 2, 2, 2, f"{folder}/all", changed_only=False)
    kept = resharding.read_shards(even, f"{folder}/all").collect()
    assert sorted((r.doc_id, r.shard) for r in kept) == [(i, i % 2) for i in range(8)]


def _repetition(t: str | None) -> tuple:
    w = _words(t)
    n = len(w)
    longest, covered = 0, set()
    for i, j in itertools.combinations(range(n), 2) if n < 200 else ():
        k = 0
        while j + k < n and w[i + k] == w[j + k]:
            k += 1
        longest = max(longest, k)
        if k >= 3:
            covered |= {*range(i, i + k), *range(j, j + k)}
    return n, longest, len(covered)


def test_repetition_matches_brute_force(docs, none):
    report = repetition.repetition_report(docs)
    assert report.count() == len(_rows())
    r = random.Random(5)
    texts = [" ".join(r.choice("ab") for _ in range(r.randrange(60))) for _ in range(60)] + [t for _, t, *_ in _rows()]
    found = repetition.measure(*text.text_bytes(pa.array(texts)), 10)
    for i, t in enumerate(texts):
        if len(_words(t)) < 200:
            assert (found["n_words"][i], found["longest_repeat"][i], found["n_repeat_words"][i]) == _repetition(t)
        assert found["word_chars"][i] == sum(map(len, _words(t)))
    kept = {r.doc_id for r in report.where("kept").collect()}
    assert set(range(20)) <= kept and not kept & {22, 23, 24, 25, 30}
    assert {r.doc_id for r in repetition.keep_clean(docs).collect()} == kept
    assert repetition.keep_clean(docs).columns == docs.columns
    assert repetition.repetition_report(none).count() == 0


def test_very_long_repeats():
    r = np.random.default_rng(3)
    part = r.integers(0, 1 << 60, 5000, dtype=np.uint64)
    words = np.concatenate([part, part[:1], part[100:], np.full(3000, part[7])])
    found = repetition.longest_repeats(words, np.zeros(len(words), np.int64))
    assert (found[100], found[5001], found[99], found[0]) == (4900, 4900, 0, 1)
    assert found[-3000:].tolist() == [2999, *range(2999, 0, -1)]
    # The same words in two texts are no repeat.
    assert not repetition.longest_repeats(np.tile(part, 2), np.repeat([0, 1], 5000)).any()


def test_token_counts_match_the_library(docs, none):
    spec = segments.read_tokenizer()
    library = Tokenizer.from_str(spec)
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in _rows()]
    _same([r[:3] for r in token_counts.token_counts(docs).collect()], want)
    assert token_counts.token_counts(none).count() == 0
    counter, r = token_counts.TokenCounter(spec), random.Random(2)
    for (_, t, *_), (_, size, n) in zip(_rows(), want):
        data = np.frombuffer((t or "").encode(), np.uint8)
        for _ in range(5):
            cuts = sorted(r.randrange(size + 1) for _ in range(r.randint(0, 6)))
            assert counter.count_chunks(np.split(data, cuts)) == n


def test_packing_round_trip(docs, none):
    library = Tokenizer.from_str(segments.read_tokenizer())
    pieces = packing.pack(docs, window=64, with_ids=True).collect()
    windows, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) <= 64
        windows[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id, p.doc_tokens].append((p.start, p.ids))
    for held in windows.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 64
    partly = sum(sum(n for _, n in held) < 64 for held in windows.values())
    assert partly <= docs.rdd.getNumPartitions()
    for i, t, *_ in _rows():
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 0]
        found = [x for start, part in sorted(texts[i, len(ids)]) for x in part]
        # Repeated rows give the same ids once more.
        assert len(found) % len(ids) == 0 and Counter(found) == Counter(ids * (len(found) // len(ids)))
    assert packing.pack(none).count() == 0


def test_licenses(spark, none):
    rows = [(1, "Text.\nReleased under the MIT License.", 1), (2, "Apache License,\nVersion 2", 2),
            (3, "cc by nc cc by-nc", 3), (4, "Licensed under the GNU General Public License v3", 4),
            (5, "licensed by the general public", 5), (6, None, 6), (None, "", 7), (1, "Text.\nReleased under the MIT License.", 8)]
    got = {r.asDict()["doc_id"]: r for r in licenses.license_labels(
        spark.createDataFrame(rows, "doc_id bigint, text string, row int")).collect()}
    assert [got[1][c] for c in ("n_words", "n_base", "first_word", "last_word", "labels")] == [6, 1, 2, 2, "mit"]
    assert (got[2].labels, got[2].first_word) == ("apache-2", 0)
    assert (got[3].n_base, got[3].first_word, got[3].last_word) == (2, 0, 3)
    assert (got[4].base_labels, got[4].labels, got[4].score) == ("", "gpl", 1.0)
    assert [(got[i].labels, got[i].score, got[i].first_word) for i in (5, 6, None)] == [("", 0.0, None)] * 3
    assert licenses.license_labels(none).count() == 0


def test_license_join_finds_every_block(spark):
    r = random.Random(3)
    templates = tuple((f"t{i}", " ".join(r.sample(WORDS, r.randint(3, 10)))) for i in range(8))
    # Words of no template stand between the others, and lines break anywhere.
    rows = [(i, "".join(r.choice((*WORDS, "and", "of")) + r.choice(" \n") for _ in range(r.randint(1, 70)))) for i in range(150)]
    got = licenses.license_labels(spark.createDataFrame(rows, "doc_id bigint, text string"), 0.7, {}, templates)
    want, must = [], {}
    for i, t in rows:
        def holding(step: int, times: int) -> set[str]:
            """Labels found in windows of ``times`` x the longest statement, begun every ``step`` words (0: half a window)."""
            return {label for label, own in ((x, y.split()) for x, y in templates)
                    for at in range(0, len(t.split()), step or 2 * len(own))
                    if len(set(own) & set(t.split()[at:at + times * 2 * len(own)])) >= 0.7 * len(own) - 1e-9}
        want.append((i, ",".join(sorted(holding(0, 2)))))
        must[i] = holding(1, 1)
    rows = got.collect()
    _same([(x.doc_id, x.labels) for x in rows], want)
    # Wherever a statement begins, it is found.
    assert any(must.values()) and all(must[x.doc_id] <= set(x.labels.split(",")) for x in rows)


def test_wrapped_license_notices(spark):
    notices = {
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
            of this software and associated documentation files (the "Software"), to deal
            in the Software without restriction, including without limitation the rights""",
        "bsd": """ * Redistribution and use in source and binary forms, with or without
            * modification, are permitted provided that the following conditions are met:""",
        "gpl": """This program is free software: you can redistribute it and/or modify
            # it under the terms of the GNU General Public License as published by
            # the Free Software Foundation""",
        "isc": """Permission to use, copy, modify, and/or distribute this software for any
            purpose with or without fee is hereby granted, provided that the above"""}
    rows = [(f"{label} {n}", _prose(n, n) + "\n" + notice) for label, notice in notices.items() for n in (0, 7, 30, 61)]
    # Words of a license far apart on one line grant nothing.
    rows.append((" 0", (" " + _prose(5, 60) + " ").join("redistribution and use in source and binary forms with or without "
                                                      "modification are permitted".split())))
    got = licenses.license_labels(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {x.doc_id: x.labels for x in got} == {i: i.split(" ")[0] for i, _ in rows}


def test_toxicity_on_held_out_rows(spark, none):
    r = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        words = _prose(i, r.randint(10, 60)).split()
        if i % 3 == 0:
            words[r.randrange(len(words))] = "idiot"
            words.insert(0, "you")
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 0)))
    rows += [(None, None), (9000, ""), (3, rows[3][1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    truth = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    got = toxicity.toxicity_scores(docs, truth, F.col("doc_id") < 300, F.col("doc_id").between(300, 449)).collect()
    assert len(got) == len(rows) and all(0 <= x.score <= 1 for x in got)
    assert all((x.score >= 0.3) == (x.doc_id % 3 == 0) for x in got if x.doc_id is not None and 450 <= x.doc_id < 600)
    assert toxicity.toxicity_scores(none, truth, F.lit(True), F.lit(True)).count() == 0


def test_anchors_meet_for_every_near_pair():
    r = np.random.default_rng(6)
    a = r.integers(0, 1 << 63, 500, dtype=np.uint64)
    b = a.copy()
    for i in range(500):
        for bit in r.choice(64, i % 3, replace=False):
            b[i] ^= np.uint64(1) << np.uint64(bit)
    code = simhash.CoveringCode(2)
    near = set(zip(*(x.tolist() for x in code.anchors(b))))
    assert all(pair in near for pair in zip(*(x.tolist() for x in code.anchors(a, 0))))


def _fingerprint(t: str | None) -> int:
    w = _words(_lower(t))
    shingles = [" ".join(w[i:i + 3]) for i in range(max(len(w) - 2, 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(docs, none):
    prints = [(i, _fingerprint(t)) for i, t, *_ in _rows()]
    group = list(range(len(prints)))
    for _ in prints:
        for i, j in itertools.combinations(range(len(prints)), 2):
            if (prints[i][1] ^ prints[j][1]).bit_count() <= 2:
                group[i] = group[j] = min(group[i], group[j])
    least = defaultdict(list)
    for (i, _), g in zip(prints, group):
        least[g] += [i] if i is not None else []
    want = [(i, p, min(least[g], default=None)) for (i, p), g in zip(prints, group)]
    got = simhash.near_duplicates(docs).collect()
    _same([(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got], want)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicates(none).count() == 0 and simhash.keep_one_per_group(none).count() == 0


def _without_shared(texts: list, least: int) -> list[str]:
    keys = [[x.strip(" \t\n\x0b\x0c\r").encode().lower() for x in (t or "").split("\n")] for t in texts]
    n = Counter(k for own in keys for k in set(own) if k)
    return ["\n".join(x for x, k in zip((t or "").split("\n"), own) if n[k] < least) for t, own in zip(texts, keys)]


@pytest.mark.parametrize("known_lines", [1000, 1])
def test_shared_lines_go_and_return(spark, none, known_lines):
    r = random.Random(7)
    texts = ["\n".join(r.choice(["Menu", " menu ", "HOME", "Éa", "éa", "", f"line {i}", f"other {i % 9}"])
                       for _ in range(6)) for i in range(60)] + [None, "", texts_line := "Menu\nHOME", texts_line]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, refs int")
    got = line_dedup.drop_shared_lines(docs, 5, known_lines=known_lines).orderBy("doc_id").collect()
    assert [x.text or "" for x in got] == _without_shared(texts, 5)
    # Taking documents out again gives the counts of the documents that stay.
    later = line_dedup.change_references(line_dedup.line_references(docs), removed=docs.where("doc_id < 30"))
    _same(later.collect(), [tuple(x) for x in line_dedup.line_references(docs.where("doc_id >= 30")).collect()])
    assert line_dedup.drop_shared_lines(none).count() == 0


def test_filters_follow_documents_that_come_and_go(spark):
    lines = [f"shared {k}" for k in range(3000)]
    rows = [(i, "\n".join([f"own {i}", *lines[i % 2::2 if i < 12 else 3]])) for i in range(18)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    before = line_dedup.line_references(docs)
    filters = line_dedup.build_filters(before.where("refs >= 6"))
    # Filters have room for every frequent line, so others are rarely looked up.
    assert not any(f.full for f in filters.values())
    strange = [line_dedup.line_key(b"strange %d" % k) for k in range(20_000)]
    assert sum(k in filters[line_dedup.shard_of(k)] for k in strange) < 10
    stays = docs.where("doc_id >= 2")
    after = line_dedup.change_references(before, removed=docs.where("doc_id < 2"))
    updated = line_dedup.update_filters(filters, before, after, 6)
    held = {bytes(r.key) for r in after.where("refs >= 6").collect()}
    once = {bytes(r.key) for r in before.where("refs >= 6").collect()}
    assert held and once - held
    assert all(k in updated[line_dedup.shard_of(k)] for k in held)
    assert sum(k in updated[line_dedup.shard_of(k)] for k in once - held) < 5
    got = line_dedup.drop_shared_lines(stays, 6, after, known_lines=10, filters=updated).orderBy("doc_id").collect()
    assert [x.text for x in got] == _without_shared([t for i, t in rows if i >= 2], 6)
    # Filters too small for what has come in are built anew.
    few = line_dedup.build_filters(before.limit(0))
    grown = line_dedup.update_filters(few, before.limit(0), before, 1)
    assert not any(f.full for f in grown.values()) and grown[0].mask >= few[0].mask


def test_cuckoo_filter():
    keys = [xxhash.xxh3_128_digest(str(i)) for i in range(400)]
    held = line_dedup.CuckooFilter(128)
    for k in keys:
        held.add(k)
    assert all(k in held for k in keys) and not held.full
    for k in keys[:200]:
        held.remove(k)
    assert sum(k in held for k in keys[:200]) == 0 and all(k in held for k in keys[200:])
    assert held.present(np.frombuffer(b"".join(keys), np.uint8).reshape(-1, 16)).tolist() == [False] * 200 + [True] * 200
    small = line_dedup.CuckooFilter(2)
    for k in keys:
        small.add(k)
    assert small.full and all(k in small for k in keys)


def test_language_model_counts_and_learns(spark, none):
    r = random.Random(8)
    # After "salt" comes "pepper", so context helps.
    rows = [(i, " ".join(x for _ in range(40) for x in (("Salt", "pepper") if r.random() < 0.5 else (r.choice(WORDS),))))
            for i in range(200)] + [(500, None), (None, "rareword rareword"), (3, "salt")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    held = F.col("doc_id") % 10 == 0
    tokens = [[*_words(_lower(t)), None] for _, t in rows]
    n = Counter(w for (i, _), own in zip(rows, tokens) if i is None or i % 10 for w in own)
    total = sum(n.values())
    for frequent in (1000, 5):
        got = language_model.language_scores(docs, held, frequent).collect()
        want = Counter((i, len(own), sum(n[w] > 0 for w in own), total, round(sum(
            np.log10((n[w] + 0.1) / (total + 0.1 * (len(n) + 1))) for w in own), 6)) for (i, _), own in zip(rows, tokens))
        assert Counter((x.doc_id, x.n_tokens, x.n_known, x.train_tokens, round(x.base_score, 6)) for x in got) == want
        if frequent == 1000:
            assert sum(x.score for x in got if x.held_out) > sum(x.base_score for x in got if x.held_out)
    assert language_model.language_scores(none, held).count() == 0


def test_language_model_tells_equally_frequent_words_apart(spark):
    r = random.Random(9)
    # 200 words, each always followed by a word of its own.
    rows = [(i, " ".join(f"a{k} b{k}" for k in (r.randrange(200) for _ in range(60)))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = [x for x in language_model.language_scores(docs, F.col("doc_id") % 10 == 0).collect() if x.held_out]
    # The first word of a pair takes log10(200) = 2.3; the second would take 1.4 more if it were one of 27 in its class.
    assert sum(x.score for x in got) / sum(x.n_tokens for x in got) > -1.7

    counts = language_model.count_words(docs)
    words = language_model.frequent_words(counts, 300)
    keyed = docs.select(F.col("doc_id").alias("key"), "text", F.lit(False).alias("held_out"))
    for block_tokens in (1 << 21, 4000):
        parts = language_model.context_scores(keyed, words, block_tokens).collect()
        assert {x.key: x.n_scored for x in parts} == {i: 121 for i, _ in rows}
        assert all(x.model_part < 0 for x in parts)
    # After any words, the chances of all leaves add up to 1.
    events = np.zeros(len(words.mass) - 1, language_model.EVENT)
    events["one"], events["leaf"] = 7, np.arange(len(events))
    chances = np.exp(language_model.learn_and_score(events, np.arange(0, len(events), 5), words))
    assert abs(chances.sum() - 1) < 1e-4 and chances[0] > 0


def test_language_model_learns_many_contexts_in_little_time():
    r = np.random.default_rng(10)
    n, leaves = 300_000, 1 << 16
    mass = np.concatenate([[0], np.cumsum(1e6 / np.arange(1, leaves + 1))])
    none = np.zeros(0, np.uint64)
    words = language_model.Words(none, none, none, none, none, mass, n, leaves)
    events = np.zeros(n, language_model.EVENT)
    # Each of 60,000 pairs of words is followed by a word of its own, about five times.
    pair = r.integers(0, 60_000, n)
    events["one"], events["two"] = pair % 300, pair // 300
    events["leaf"] = np.searchsorted(mass, r.random(60_000) * mass[-1], "right")[pair] - 1
    assert (language_model.unpack(language_model.pack(events), n) == events).all()
    learning = np.flatnonzero(r.random(n) < 0.9)
    held = np.setdiff1d(np.arange(n), learning)

    def seconds(run):
        start = time.process_time()
        return run(), time.process_time() - start

    # Sorting is the measure, so that a slow machine does not matter.
    yardstick = min(seconds(lambda: [np.argsort(r.random(n)) for _ in range(10)])[1] for _ in range(3))
    scores, taken = seconds(lambda: language_model.learn_and_score(events, learning, words))
    share = np.diff(mass)[events["leaf"][held]] / mass[-1]
    assert taken < 7 * yardstick
    assert scores[held].mean() > 0.5 * np.log(share).mean()


def test_reordered_benchmark_passages_are_found(spark, docs, none):
    items = [(1, _prose(1000, 40)), (2, _prose(1001, 30)), (3, "one two"), (4, ""), (5, None), (2, _prose(1001, 30))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    a, b = items[0][1].split(), items[1][1].split()
    rows = [(100, _prose(5, 50) + " " + " ".join([*a[20:], "gap", *a[:20]]) + "!"), (101, " ".join(b[:12])),
            (102, " ".join(b[:16]).upper()), (103, "zero one TWO, three"), (103, "zero one TWO, three")]
    leaking = docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = decontamination.benchmark_matches(leaking, benchmark, min_words=2).collect()
    assert {(r.doc_id, r.item_id, r.matched_words) for r in found} == {(100, 1, 40), (102, 2, 16), (103, 3, 2)}
    left = decontamination.remove_contaminated(leaking, benchmark, min_words=2)
    assert left.count() == len(_rows()) + 1
    # By default two words are too few to tell a leak from chance.
    found = decontamination.benchmark_matches(leaking, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100, 1), (102, 2)}
    assert decontamination.remove_contaminated(leaking, benchmark).count() == len(_rows()) + 3
    assert decontamination.benchmark_matches(none, benchmark).count() == 0
    assert decontamination.benchmark_matches(leaking, benchmark.limit(0)).count() == 0


def test_tiles_cover_what_a_plain_search_covers():
    def plain(a, b, least):
        a, b, total = list(a), list(b), 0
        while True:
            best = (0, 0, 0)
            for i, j in itertools.product(range(len(a)), range(len(b))):
                k = 0
                while i + k < len(a) and j + k < len(b) and a[i + k] is not None and a[i + k] == b[j + k]:
                    k += 1
                best = max(best, (k, -i, -j))
            if best[0] < least:
                return total
            k, i, j = best[0], -best[1], -best[2]
            a[i:i + k], b[j:j + k] = [None] * k, [None] * k
            total += k

    r = np.random.default_rng(9)
    names = r.integers(0, 1 << 62, 6, dtype=np.uint64)
    same = 0
    for _ in range(30):
        a, b = (names[r.integers(0, 6, n)] for n in (30, 12))
        same += decontamination.tiled_words(a, b, 3) == plain(a.tolist(), b.tolist(), 3)
    assert same >= 27  # equally long runs may be taken in another order


def test_pipeline_stages_take_odd_rows(spark, docs, none):
    import corpus_pipeline

    folder = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    docs.withColumn("_row", F.lit("x")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, _prose(7, 80))], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert set(range(20)) - {7} <= kept | {None} and not kept & {7, 20, 22, 23, 30}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
