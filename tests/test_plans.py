"""Plan checks: time bounds reach the Parquet scan, no Python UDFs, no unintended products."""

import pytest

from tests.oracle import data_dir
from wlmlens.operators import per_queue, quality, scans, statements
from wlmlens.plans import series


def _plan(df) -> str:
    """The formatted physical plan, with scan filters listed in full."""
    utils = df.sparkSession.sparkContext._jvm.org.apache.spark.sql.api.python.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "job,column",
    [
        (per_queue.runtime_by_queue_job, "queue_start_time"),
        (series.hourly_spilled_series_job, "start_time"),
    ],
)
def test_time_bounds_are_pushed_to_the_scan(spark, job, column):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert f"GreaterThanOrEqual({column}," in plan and f"LessThan({column}," in plan


@pytest.mark.parametrize(
    "job",
    [ statements.rerun_after_abort_job,
     statements.top_statements_per_database_job, scans.unmatched_alerts_job, per_queue.spills_by_queue_job,
     quality.telemetry_quality_report_job],
)
def test_no_python_and_no_products(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_history_reads_prune_partitions(spark):
    import os
    import tempfile
    from datetime import datetime, timedelta, timezone

    from wlmlens.plans import history, snapshot

    as_of = datetime(2026, 11, 14, 15, tzinfo=timezone.utc)
    tables = snapshot.source_tables(spark, data_dir("sf0.001"), snapshot.LOG_TABLES)
    target = os.path.join(tempfile.mkdtemp(prefix="prune-"), "h")
    for moment in (as_of - timedelta(days=1), as_of):
        history.append_history(snapshot.collect_snapshot(tables, moment, cadence="hourly"), target)
    df = history.read_history(spark, target, start=as_of, end=as_of + timedelta(hours=1))
    assert df.inputFiles() and all("snapshot_date=2026-11-14" in f for f in df.inputFiles())  # the day before isn't opened
    assert df.select("snapshot_date").distinct().count() == 1
