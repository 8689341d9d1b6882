"""Where jobs write: the workspace setting, then the cluster's checkpoint folder, then the warehouse."""

from __future__ import annotations

from tagtide.session import WORKSPACE_CONF, configure, new_run_dir, workspace


def test_workspace_prefers_its_own_setting(spark):
    before = spark.conf.get(WORKSPACE_CONF, None)
    try:
        spark.conf.set(WORKSPACE_CONF, "/shared/tagtide-space/")
        assert workspace(spark) == "/shared/tagtide-space"
        a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
        assert a != b and a.startswith("/shared/tagtide-space/tagtide/job/")
    finally:
        if before is None:
            spark.conf.unset(WORKSPACE_CONF)
        else:
            spark.conf.set(WORKSPACE_CONF, before)


def test_configure_sets_utc_and_micros(spark):
    configure(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"
