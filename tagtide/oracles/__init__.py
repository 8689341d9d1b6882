"""Statements (DuckDB SQL) of the rows some queries return.

The statements sit as ``.sql`` files beside the operators
(``tagtide/operators/sql``), one per query and named after it.  Each reads
views named like the tables (``question_history``, ``lake_questions``, ...).
Tests run them beside the Spark jobs and compare the rows.
"""

from __future__ import annotations

import pathlib

SQL_DIR = pathlib.Path(__file__).resolve().parent.parent / "operators" / "sql"


def load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


_ALL = load()

# Statements whose rows a query must return exactly, keyed by query name.
ORACLE_SQL: dict[str, str] = {k: v for k, v in _ALL.items() if not k.startswith(("exact_", "parsed_"))}

# Exact counterparts of approximate queries, which tests compare within the
# queries' error bounds.
EXACT_SQL: dict[str, str] = {k: v for k, v in _ALL.items() if k.startswith("exact_")}

# Statements whose JSON text columns tests compare as parsed JSON.
PARSED_SQL: dict[str, str] = {k: v for k, v in _ALL.items() if k.startswith("parsed_")}
