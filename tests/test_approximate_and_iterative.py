"""Queries without one exact answer, checked against brute force, exact counts or their error bounds."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import numpy as np
import pytest

from tagtide.oracles import EXACT_SQL, ORACLE_SQL, PARSED_SQL
from tagtide.plans import catalog
from tests.conftest import duck, table_root

ROOTS = ("sf0.001", "odd")


@pytest.mark.parametrize("root", ROOTS)
def test_distinct_pushers(spark, root):
    path = table_root(root)
    got = {r["mois"]: (r["pushes"], r["pushers"]) for r in catalog.approx_distinct_pushers_per_month(spark, path).collect()}
    want = {r[0]: (r[1], r[2]) for r in duck(path).execute(EXACT_SQL["exact_distinct_pushers_per_month"]).fetchall()}
    assert got == want


@pytest.mark.parametrize("root", ROOTS)
def test_distinct_questions(spark, root):
    path = table_root(root)
    got = {(r["mois"], r["langage"]): r["distinct_questions"]
           for r in catalog.approx_distinct_questions_per_language_month(spark, path).collect()}
    want = {(r[0], r[1]): r[2] for r in duck(path).execute(EXACT_SQL["exact_distinct_questions_per_language_month"]).fetchall()}
    assert got == want


@pytest.mark.parametrize("root", ROOTS)
def test_score_quantiles_within_rank_bound(spark, root):
    path = table_root(root)
    got = {r["langage"]: r for r in catalog.approx_score_quantiles_by_language(spark, path).collect()}
    want = {r[0]: sorted(r[1]) for r in duck(path).execute(EXACT_SQL["exact_score_by_language"]).fetchall()}
    assert got.keys() == want.keys()
    for lang, scores in want.items():
        n = len(scores)
        assert got[lang]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[lang][col]
            below = sum(1 for s in scores if s < v)
            at_or_below = sum(1 for s in scores if s <= v)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n, (lang, col, v)


@pytest.mark.parametrize("root", ROOTS)
def test_top_tags_threshold(spark, root):
    path = table_root(root)
    got = {r["tag"]: r["occurrences"] for r in catalog.approx_top_tags(spark, path).collect()}
    exact = dict(duck(path).execute(EXACT_SQL["exact_tag_occurrences"]).fetchall())
    total = sum(exact.values())
    for tag, n in exact.items():
        if n >= 0.01 * total:
            assert tag in got
        if n < 0.005 * total:
            assert tag not in got
    for tag, n in got.items():
        assert abs(n - exact[tag]) <= 0.001 * total


def _edges(root: str, min_support: int = 20):
    rows = duck(table_root(root)).execute(ORACLE_SQL["tag_cooccurrence"]).fetchall()
    return [(a, b, n) for a, b, n in rows if n >= min_support]


@pytest.mark.parametrize("root", ROOTS)
def test_components_match_union_find(spark, root):
    edges = _edges(root)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    want = {}
    for group in members.values():
        smallest = min(group, key=lambda s: s.encode())
        for x in group:
            want[x] = (smallest, len(group))
    got = {r["tag"]: (r["component"], r["size"]) for r in catalog.tag_graph_components(spark, table_root(root)).collect()}
    assert got == want


@pytest.mark.parametrize("root", ROOTS)
def test_pagerank_solves_the_linear_system(spark, root):
    edges = _edges(root)
    nodes = sorted({x for a, b, _ in edges for x in (a, b)})
    idx = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, q in edges:
        w[idx[a], idx[b]] += q
        w[idx[b], idx[a]] += q
    p = w / w.sum(axis=1, keepdims=True)
    d = 0.85
    rank = np.linalg.solve(np.eye(n) - d * p.T, np.full(n, (1 - d) / n))
    got = {r["tag"]: r["rank"] for r in catalog.tag_rank(spark, table_root(root)).collect()}
    assert set(got) == set(nodes)
    for x in nodes:
        assert math.isclose(got[x], rank[idx[x]], rel_tol=1e-9, abs_tol=1e-12)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


@pytest.mark.parametrize("root", ROOTS)
def test_segmented_regression_matches_least_squares(spark, root):
    path = table_root(root)
    sql = """
    WITH aq AS (
        SELECT creation_date AT TIME ZONE 'UTC' AS creation_date, tags FROM question_history
        WHERE creation_date >= TIMESTAMPTZ '2008-01-01 00:00:00+00'
        UNION ALL SELECT creation_date AT TIME ZONE 'UTC', tags FROM lake_questions)
    SELECT tag, (year(creation_date) - 2020) * 12 + month(creation_date) - 1 AS t, count(*) AS y
    FROM aq, unnest(string_split(tags, '|')) AS u(tag)
    WHERE tag IN ('python', 'javascript', 'java', 'c#', 'r', 'scala', 'rust')
      AND creation_date >= TIMESTAMP '2020-01-01' AND creation_date < TIMESTAMP '2026-06-01'
    GROUP BY 1, 2"""
    series = defaultdict(lambda: np.zeros(77))
    for tag, t, y in duck(path).execute(sql).fetchall():
        series[tag][t] = y
    t = np.arange(77.0)
    post = (t >= 35).astype(float)
    x = np.column_stack([np.ones(77), t, post, post * (t - 35)])
    got = {r["langage"]: r for r in catalog.release_effect_regression(spark, path).collect()}
    assert set(got) == {"python", "javascript", "java", "c#", "r", "scala", "rust"}
    for lang, r in got.items():
        y = series[lang]
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        for c, col in zip(coef, ("baseline", "slope", "level_change", "slope_change")):
            assert math.isclose(r[col], c, rel_tol=1e-7, abs_tol=1e-7), (lang, col)
        sst = float(((y - y.mean()) ** 2).sum())
        if sst == 0:
            assert r["r2"] is None
        else:
            r2 = 1 - float(((y - x @ coef) ** 2).sum()) / sst
            assert math.isclose(r["r2"], r2, rel_tol=1e-7, abs_tol=1e-9)


@pytest.mark.parametrize("root", ROOTS)
def test_flatten_pages_items_parse_equal(spark, root):
    path = table_root(root)
    got = {(r["page_id"], r["position"]): (r["run_id"], r["tag"], r["page"], json.loads(r["item"]))
           for r in catalog.flatten_pages(spark, path).collect()}
    want = {(r[0], r[4]): (r[1], r[2], r[3], json.loads(r[5]))
            for r in duck(path).execute(PARSED_SQL["parsed_page_items"]).fetchall()}
    assert got == want


@pytest.mark.parametrize("root", ROOTS)
def test_published_messages_carry_whole_items(spark, root):
    path = table_root(root)
    got = {(r["page_id"], r["position"]): json.loads(r["value"]) for r in catalog.publish_messages(spark, path).collect()}
    want = {(r[0], r[4]): json.loads(r[5]) for r in duck(path).execute(PARSED_SQL["parsed_page_items"]).fetchall()
            if r[2] is None}
    assert got == want
