"""Plan properties (pushdown, pruning, no Python UDFs), result order, and export reruns."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tagtide.plans import catalog
from tagtide.sinks import lake as lake_sink
from tagtide.sources.tables import read_lake_layout, read_staging
from tests.conftest import table_root

ROOT = "sf0.001"


def _executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["daily_focus_language_counts", "validate_messages_strict", "flatten_pages",
                                  "monthly_push_by_language", "tag_cooccurrence", "load_report"])
def test_no_python_udfs(spark, name):
    plan = _executed(getattr(catalog, name)(spark, table_root(ROOT)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_day_floor_reaches_the_scan(spark):
    from tagtide.operators import marts
    df = marts.daily_tag_volume(catalog._union(spark, table_root(ROOT)))
    plan = _executed(df)
    assert "GreaterThanOrEqual(creation_date,2017-01-01" in plan
    assert "ReadSchema: struct<creation_date:timestamp,tags:string>" in plan


def test_lake_layout_prunes_day_folders(spark):
    lake_root = os.path.join(tempfile.mkdtemp(prefix="prune-", dir="/tmp"), "lake")
    lake_sink.export_months(read_staging(spark, table_root(ROOT)), lake_root)
    df = read_lake_layout(spark, lake_root).where(F.col("day") == dt.date(2023, 1, 15))
    plan = _executed(df)
    assert "PartitionFilters: [isnotnull(day" in plan and "2023-01-15" in plan


@pytest.mark.parametrize("name,key", [("daily_volume", "jour"), ("daily_python_volume", "jour"),
                                      ("daily_focus_language_counts", "jour")])
def test_daily_series_come_ordered(spark, name, key):
    rows = [r[key] for r in getattr(catalog, name)(spark, table_root(ROOT)).collect()]
    assert rows == sorted(rows)


def test_monthly_counts_come_by_month_then_count(spark):
    rows = [(r["mois"], -r["nombre_questions"]) for r in catalog.monthly_language_counts(spark, table_root(ROOT)).collect()]
    assert rows == sorted(rows, key=lambda x: (x[0] is not None, x[0] or dt.datetime.min, x[1]))


def test_export_months_rerun_keeps_other_days(spark):
    staging = read_staging(spark, table_root(ROOT))
    lake_root = os.path.join(tempfile.mkdtemp(prefix="rerun-", dir="/tmp"), "lake")
    lake_sink.export_months(staging, lake_root, dt.date(2022, 9, 1), dt.date(2023, 1, 1))
    first = sorted(r["id"] for r in read_lake_layout(spark, lake_root).collect())
    lake_sink.export_months(staging, lake_root, dt.date(2023, 1, 1), dt.date(2023, 7, 1))
    both = read_lake_layout(spark, lake_root)
    assert sorted(r["id"] for r in both.where(F.col("day") < dt.date(2023, 1, 1)).collect()) == first
    n_both = both.count()
    lake_sink.export_months(staging, lake_root, dt.date(2023, 1, 1), dt.date(2023, 7, 1))
    again = read_lake_layout(spark, lake_root)
    assert again.count() == n_both == again.select("id").distinct().count()
    want = staging.where((F.col("creation_date") >= dt.datetime(2022, 9, 1, tzinfo=dt.timezone.utc))
                         & (F.col("creation_date") < dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc))).count()
    assert again.count() == want


def _rows_in(spark, folder):
    """The rows of a folder, which may hold no file yet."""
    files = [f for _, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    return sorted(map(str, spark.read.parquet(folder).collect())) if files else []


def read_pages_schema(spark):
    from tagtide.sources.tables import read_pages

    return read_pages(spark, table_root("sf0.001")).schema


@pytest.mark.parametrize("query", ["question_volume_forecast", "language_lifecycle", "language_month_over_month",
                                   "language_rank_yearly", "python_share_daily", "staging_lake_reconciliation",
                                   "release_effect_regression"])
def test_reports_scan_each_table_once(spark, query):
    from tagtide.plans import catalog

    plan = getattr(catalog, query)(spark, table_root("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= 2
