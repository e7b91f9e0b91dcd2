"""Streaming jobs: final results equal the batch answer, across restarts."""

import os
import shutil
import tempfile

import pytest

from tests.oracle import assert_same, data_dir
from wlmlens.sources import read_telemetry
from wlmlens.streaming import hourly


def split_by_time(spark, folder, table, col, parts, dest):
    """Write ``table`` as ``parts`` files in time order, a landing folder for a stream."""
    df = read_telemetry(spark, folder, table)
    landing = os.path.join(dest, f"{table}.parquet")
    df.repartitionByRange(parts, col).write.parquet(landing)
    # files land in time order: give them ascending modification times
    for i, f in enumerate(sorted(f for f in os.listdir(landing) if f.endswith(".parquet"))):
        os.utime(os.path.join(landing, f), (1_700_000_000 + i, 1_700_000_000 + i))
    return landing


def test_stream_dedup_and_sessions(spark):
    from wlmlens.streaming import sessions

    for scale in ("odd", "sf0.01"):
        folder = data_dir(scale)
        work = tempfile.mkdtemp(prefix="dedup-")
        out = sessions.stream_query_log_dedup(spark, folder, os.path.join(work, "t"), os.path.join(work, "c"))
        assert assert_same(out, sessions.STREAM_QUERY_LOG_DEDUP_SQL, folder) > 0
        out = sessions.stream_user_sessions(spark, folder, os.path.join(work, "s"), os.path.join(work, "sc"))
        assert assert_same(out, sessions.STREAM_USER_SESSIONS_SQL, folder) > 0


def test_sessions_across_batches(spark):
    from wlmlens.streaming import sessions

    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="sessions-")
    split_by_time(spark, folder, "query_log", "starttime", 5, work)
    out = sessions.stream_user_sessions(spark, work, os.path.join(work, "s"), os.path.join(work, "sc"),
                                        max_files_per_trigger=1)
    assert assert_same(out, sessions.STREAM_USER_SESSIONS_SQL, folder) > 0


@pytest.mark.parametrize("metric,table,col,sql", [
    ("queries_by_queue", "queue_log", "queue_start_time", hourly.STREAM_QUERIES_BY_QUEUE_SQL),
    ("alert_kinds", "alerts", "event_time", hourly.STREAM_ALERT_KINDS_HOURLY_SQL),
])
def test_stream_over_several_batches(spark, metric, table, col, sql):
    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="batches-")
    split_by_time(spark, folder, table, col, 4, work)
    out = hourly.run_to_end(spark, work, metric, sink=os.path.join(work, "sink"), max_files_per_trigger=1)
    assert assert_same(out, sql, folder) > 0


def test_dedup_restart_writes_each_statement_once(spark):
    from wlmlens.streaming import sessions

    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="dedup-restart-")
    full = split_by_time(spark, folder, "query_log", "starttime", 4, os.path.join(work, "all"))
    files = sorted(f for f in os.listdir(full) if f.endswith(".parquet"))
    live = os.path.join(work, "live", "query_log.parquet")
    os.makedirs(live)
    target, ckpt = os.path.join(work, "t"), os.path.join(work, "c")
    for batch in (files[:2], files[2:]):
        for f in batch:
            shutil.copy(os.path.join(full, f), live)
        out = sessions.stream_query_log_dedup(spark, os.path.join(work, "live"), target, ckpt, max_files_per_trigger=1)
    assert out.count() == out.select("query").distinct().count()
    assert assert_same(out, sessions.STREAM_QUERY_LOG_DEDUP_SQL, folder) > 0
