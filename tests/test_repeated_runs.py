"""Jobs that keep tables over several runs, and the edges of streams; all rows are made up for the tests."""

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from wlmlens.operators.graphs import plan_tree_depth, table_coaccess_components
from wlmlens.operators.per_queue import spills_by_queue
from wlmlens.operators.quality import telemetry_quality_report
from wlmlens.operators.queues import exact_runtime_percentiles_daily
from wlmlens.plans import history, ingest
from wlmlens.schemas import TELEMETRY_SCHEMAS
from wlmlens.streaming import sessions

NOON = datetime(2026, 11, 3, 12, tzinfo=timezone.utc)


def table(spark, name, rows):
    """A telemetry table from partial rows; what is missing is NULL."""
    fields = TELEMETRY_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows], fields)


def statement(query, start, end=None, user=7, text="select 1"):
    return {"userid": user, "query": query, "xid": query, "pid": 1, "querytxt": text, "starttime": start, "endtime": end, "aborted": 0}


def test_components_of_a_long_chain(spark):
    names = ["t000", *[f"t{k:03}" for k in range(2, 150)], "t001"]
    rows = [{"userid": 7, "query": k, "perm_table_name": n} for k, pair in enumerate(zip(names, names[1:])) for n in pair]
    got = table_coaccess_components(table(spark, "scan_steps", rows)).collect()
    assert {(r.component, r.component_size) for r in got} == {("t000", 150)} and len(got) == 150


def test_depth_of_a_parent_loop_is_unknown(spark):
    rows = [(1, 1, 0), (1, 2, 1), (1, 3, 2), (2, 1, 2), (2, 2, 1)]
    nodes = [{"userid": 7, "query": q, "nodeid": n, "parentid": p, "plannode": "x"} for q, n, p in rows]
    assert {tuple(r) for r in plan_tree_depth(table(spark, "plan_nodes", nodes)).collect()} == {(1, 3, 3), (2, 2, None)}


def test_any_number_of_percentiles(spark):
    rows = [
        {"userid": 7, "xid": k, "query": k, "service_class": 6, "queue_start_time": NOON, "exec_start_time": NOON,
         "exec_end_time": NOON + timedelta(seconds=k), "total_queue_time": 0, "total_exec_time": k * 1_000_000}
        for k in range(1, 101)
    ]
    log = table(spark, "queue_log", rows)
    assert exact_runtime_percentiles_daily(log, [0.1, 0.25, 0.5, 0.99]).first()[2:] == (100, 10.0, 25.0, 50.0, 99.0)
    assert exact_runtime_percentiles_daily(log, [0.5]).first()[2:] == (100, 50.0)


def test_upsert_merges_later_rows_of_loaded_days(spark, tmp_path):
    target = str(tmp_path / "t")
    first = [statement(1, NOON), statement(2, NOON)]
    later = [statement(1, NOON, NOON + timedelta(minutes=1)), statement(2, NOON), statement(3, NOON)]
    ingest.upsert_query_log_batches(spark, table(spark, "query_log", first), target)
    got = ingest.upsert_query_log_batches(spark, table(spark, "query_log", later), target).collect()
    assert {(r.query, r.endtime is None) for r in got} == {(1, False), (2, True), (3, True)} and len(got) == 3


def test_ingest_keeps_rows_of_earlier_folders(spark, tmp_path):
    target, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    for k in (0, 10):
        rows = [statement(k + 1, NOON), statement(k + 2, NOON, NOON - timedelta(seconds=1))]
        ingest.ingest_query_log(spark, {"query_log": table(spark, "query_log", rows)}, target, bad)
    assert {r.query for r in ingest.read_statements(spark, target).collect()} == {1, 11}
    assert {r.query for r in ingest.read_statements(spark, bad).collect()} == {2, 12}


def test_sessions_split_at_exactly_thirty_minutes(spark):
    gap = timedelta(minutes=30)
    starts = [NOON, NOON + gap, NOON + 2 * gap - timedelta(microseconds=1)]
    got = sessions.user_sessions(table(spark, "query_log", [statement(k, s) for k, s in enumerate(starts)]))
    lengths = [(r.s, r.statements) for r in got.orderBy("session_start").select((F.unix_micros("session_end") - F.unix_micros("session_start")).alias("s"), "statements").collect()]
    assert lengths == [(1_800_000_000, 1), (3_599_999_999, 2)]


def test_a_session_over_several_hours_is_one(spark):
    starts = [NOON + timedelta(minutes=20 * k) for k in range(12)]
    got = sessions.user_sessions(table(spark, "query_log", [statement(k, s) for k, s in enumerate(starts)])).collect()
    assert [(r.session_end - r.session_start, r.statements) for r in got] == [(timedelta(minutes=250), 12)]


def test_late_first_copies_reach_the_table(spark, tmp_path):
    folder = tmp_path / "in"
    for k, hours in enumerate([0, 1, -7, 0]):  # the third file is eight hours late, the last one repeats
        rows = table(spark, "query_log", [statement([0, 1, 2, 0][k], NOON + timedelta(hours=hours))])
        rows.coalesce(1).write.mode("append").parquet(str(folder / "query_log.parquet"))
        newest = max((folder / "query_log.parquet").glob("part-*"), key=os.path.getmtime)
        os.utime(newest, (1_700_000_000 + k, 1_700_000_000 + k))
    got = sessions.stream_query_log_dedup(spark, str(folder), str(tmp_path / "out"), str(tmp_path / "c"), max_files_per_trigger=1)
    assert sorted(r.query for r in got.collect()) == [0, 1, 2]


def test_quality_report_of_an_empty_log(spark):
    logs = [table(spark, t, []) for t in ("query_log", "queue_log", "scan_steps")]
    rows = telemetry_quality_report(*logs).collect()
    assert {(r.check, r.share) for r in rows if r.check == "rows"} <= {("rows", 1.0)}


def test_spills_count_once_per_queue(spark):
    """A spilled sort step counts its query once, in the queue it ran in; scans and old steps don't."""
    step = lambda q, label, at, disk="t": {"userid": 7, "query": q, "slice": 0, "segment": 0, "step": 0, "start_time": at, "end_time": at, "label": label, "is_diskbased": disk}
    recent, old = NOON - timedelta(minutes=5), NOON - timedelta(hours=2)
    steps = [step(1, "sort   tbl=1", recent), step(1, "hash   tbl=2", recent), step(2, "scan   tbl=3", recent), step(3, "sort   tbl=1", old), step(4, "sort   tbl=1", recent, "f")]
    queued = [{"userid": 7, "xid": q, "query": q, "service_class": 6 + q, "queue_start_time": old, "exec_end_time": recent, "total_queue_time": 0} for q in range(1, 5)]
    got = spills_by_queue(table(spark, "step_report", steps), table(spark, "queue_log", queued), as_of=NOON).collect()
    assert [tuple(r) for r in got] == [(7, 1)]
