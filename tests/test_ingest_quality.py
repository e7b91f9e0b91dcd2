"""Ingestion jobs and the quality report against reference SQL; upsert idempotence and resume."""

import os
import tempfile

import pytest

from tests.oracle import assert_same, data_dir
from wlmlens.operators import quality
from wlmlens.plans import ingest
from wlmlens.plans.versions import VersionedTable
from wlmlens.sources import read_telemetry


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_log_ingest(spark, scale):
    folder = data_dir(scale)
    target = tempfile.mkdtemp(prefix="ingest-")
    out = ingest.query_log_ingest_job(spark, folder, target=os.path.join(target, "t"))
    n = assert_same(out, ingest.QUERY_LOG_INGEST_SQL, folder)
    assert n > 0
    quarantine = ingest.read_statements(spark, os.path.join(target, "t") + "-quarantine")
    assert quarantine.where("endtime >= starttime").count() == 0
    # a rerun leaves no duplicate rows
    again = ingest.query_log_ingest_job(spark, folder, target=os.path.join(target, "t"))
    assert again.count() == again.select("query").distinct().count() == n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_step_logs_ingest(spark, scale):
    folder = data_dir(scale)
    target = os.path.join(tempfile.mkdtemp(prefix="steps-"), "t")
    assert assert_same(ingest.step_logs_ingest_job(spark, folder, target=target), ingest.STEP_LOGS_INGEST_SQL, folder) > 0


def test_query_log_upsert_idempotent_and_resumable(spark, monkeypatch):
    folder = data_dir("odd")
    target = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "t")
    q = read_telemetry(spark, folder, "query_log")
    days = sorted(r[0] for r in q.selectExpr("to_date(starttime) AS d").distinct().collect())
    # a run that stopped after three batches, in the midst of the fourth, then the resumed run
    ingest.upsert_query_log_batches(spark, q, target, batch_dates=days[:3], rerun_whole=False, run="november")
    merged = ingest.read_statements(spark, target).count()
    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest.upsert_query_log_batches(spark, q, target, run="november")
    assert ingest.read_statements(spark, target).count() == merged
    days_read = []
    on_day = ingest._on_day
    monkeypatch.setattr(ingest, "_on_day", lambda column, day: days_read.append(day) or on_day(column, day))
    out = ingest.upsert_query_log_batches(spark, q, target, run="november")
    assert days_read == days[3:]
    assert assert_same(out, ingest.QUERY_LOG_UPSERT_SQL, folder) > 0
    # merging a batch again, out of order, changes nothing
    ingest.merge_statements(q.where(f"to_date(starttime) = '{days[1]}'"), target)
    assert assert_same(ingest.read_statements(spark, target), ingest.QUERY_LOG_UPSERT_SQL, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quality_report(spark, scale):
    folder = data_dir(scale)
    assert assert_same(quality.telemetry_quality_report_job(spark, folder),
                       quality.TELEMETRY_QUALITY_REPORT_SQL, folder) == 15
