"""Every query with a DuckDB statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from tagtide.oracles import ORACLE_SQL
from tagtide.plans import catalog
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, table_root

ROOTS = tuple(os.environ.get("TAGTIDE_TEST_ROOTS", "sf0.001,odd").split(","))


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_its_sql_statement(spark, name, root):
    path = table_root(root)
    got = rows_of_spark(getattr(catalog, name)(spark, path))
    want = rows_of_duck(duck(path), ORACLE_SQL[name])
    assert_same_rows(got, want, f"{name}@{root}")
