"""Statement profiles, lineage, tuning advice, queue replays and the dashboard, on made-up rows and by brute force."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, data_dir
from wlmlens.operators import models, profiles
from wlmlens.plans import dashboard
from wlmlens.schemas import TELEMETRY_SCHEMAS


def at(day, hour=0, minute=0, second=0):
    return datetime(2026, 11, day, hour, minute, second, tzinfo=timezone.utc)


def table(spark, name, *rows):
    """Rows given as dictionaries; columns left out are NULL."""
    schema = TELEMETRY_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_statement_profiles_match_reference_sql(spark, scale):
    folder = data_dir(scale)
    assert assert_same(profiles.statement_profiles_job(spark, folder), profiles.STATEMENT_PROFILES_SQL, folder) > 0


def test_lineage(spark):
    texts = {
        1: 'insert into web."Clicks" (a) select 1',
        2: "\n CREATE  TABLE clicks(a int)",
        3: "insert into clicks select 1",  # aborted
        4: "select 1 -- insert into clicks",
        5: "create temp table clicks as select 1",
    }
    log = [{"query": q, "querytxt": t, "aborted": int(q == 3), "starttime": at(q)} for q, t in texts.items()]
    names = ["Raw_Hits  ", "raw_hits", "CLICKS", "Internal Worktable  ", None]
    steps = [
        {"query": q, "slice": s, "segment": 0, "step": k, "perm_table_name": n}
        for q in texts for s in (0, 1) for k, n in enumerate(names)
    ]
    found = profiles.table_lineage(table(spark, "query_log", *log, log[0]), table(spark, "scan_steps", *steps))
    assert [tuple(r) for r in found.select("target", "source", "statements", F.day("last_run")).collect()] == [
        ("clicks", "raw_hits", 2, 2)
    ]


def test_tuning_report(spark):
    info = [{"table_id": i, "table": n, "sortkey1": k} for i, n, k in ((1, "a", None), (2, "b", "day"), (3, "c", None))]
    steps = [
        {"query": 1, "segment": 0, "starttime": at(10), "perm_table_name": "a "},
        {"query": 2, "segment": 0, "starttime": at(14, 14), "perm_table_name": "b"},
        {"query": 3, "segment": 0, "starttime": at(7, 14), "perm_table_name": "c"},  # an hour too old
        {"query": 4, "segment": 0, "starttime": at(14, 15), "perm_table_name": "c"},  # at the end, outside
    ]
    deleted, selective = "Scanned a large number of deleted rows", "Very selective query filter:r=1"
    alerts = [
        {"userid": 5, "query": 1, "segment": 0, "event": deleted, "event_time": at(10)},
        {"userid": 5, "query": 2, "segment": 0, "event": deleted, "event_time": at(14, 14)},
        {"userid": 5, "query": 1, "segment": 0, "event": selective, "event_time": at(10)},
        {"userid": 5, "query": 2, "segment": 0, "event": selective, "event_time": at(14, 14)},
        {"userid": 1, "query": 1, "segment": 0, "event": "Missing query planner statistics", "event_time": at(10)},
        {"userid": 5, "query": 3, "segment": 0, "event": "Missing query planner statistics", "event_time": at(10)},
    ]
    vacuums = [{"xid": 1, "table_name": "a"}, {"xid": 2, "table_name": "b"}]
    log = [{"query": 10, "xid": 1, "starttime": at(11)}, {"query": 11, "xid": 2, "starttime": at(9)}]
    report = profiles.table_tuning_report(
        table(spark, "table_info", *info),
        table(spark, "scan_steps", *steps),
        table(spark, "alerts", *alerts),
        table(spark, "vacuum_summary", *vacuums),
        table(spark, "query_log", *log),
    )
    flags = ["table_id", "queries", "unused", "needs_vacuum", "needs_sort_key", "needs_statistics"]
    assert sorted(map(tuple, report.select(*flags).collect())) == [
        (1, 1, False, False, True, False),  # vacuumed after the alert
        (2, 1, False, True, False, False),  # has a sort key
        (3, 0, True, False, False, True),
    ]


def brute_force_waits(runs, slots):
    """Every statement looks for the first moment at which fewer than ``slots`` others run."""
    held, waits, last = [], [], 0
    for arrival, run_time in runs:
        moments = sorted({max(arrival, last), *(end for _, end in held if end > max(arrival, last))})
        start = next(m for m in moments if sum(s <= m < e for s, e in held) < slots)
        held.append((start, start + run_time))
        waits.append(start - arrival)
        last = start
    return waits


def test_queue_replay_equals_brute_force(spark):
    runs = [(3_000_000 * (i // 4), 1_000_000 * (i * 7 % 11)) for i in range(60)]
    rows = [
        {"query": i, "service_class": 6, "queue_start_time": datetime.fromtimestamp(a / 1e6, timezone.utc), "run_time": r}
        for i, (a, r) in enumerate(runs)
    ]
    odd = [{"query": 99, "service_class": 6, "queue_start_time": at(1), "run_time": r} for r in (None, -5)]
    found = profiles.queue_slots_whatif(table(spark, "run_archive", *rows, *rows[:5], *odd), slots=(1, 2, 5)).collect()
    assert len(found) == 3
    for row in found:
        # a statement with no run time frees its slot at once
        waits = brute_force_waits(runs, row.slots)
        assert (row.statements, row.waited) == (60, sum(w > 0 for w in waits))
        assert row.mean_wait_sec == pytest.approx(sum(waits) / 60e6)
        assert row.max_wait_sec == pytest.approx(max(waits) / 1e6)


def test_dashboard_takes_the_latest_value_per_column(spark):
    rows = [
        {"id": 1, "guid": "a", "timestamp": at(1, 5, 1), "current_queries_running": 7, "lasthour_wlm_queuetime": 1.5},
        {"id": 2, "guid": "b", "timestamp": at(1, 5, 9), "current_queries_running": 0},
        {"id": 3, "guid": "c", "timestamp": at(1, 5, 1), "wlm_queue_id": 5, "lasthour_wlm_query_count": 90},
        {"id": 4, "guid": "d", "timestamp": at(1, 5, 9), "wlm_queue_id": 8, "lasthour_wlm_query_count": 4},
        {"id": 5, "guid": "d", "timestamp": at(1, 5, 9), "wlm_queue_id": 7, "lasthour_wlm_query_count": 4},
        {"id": 6, "guid": "e", "timestamp": at(1, 6), "wlm_queue_id": 7},
    ]
    first, second = dashboard.history_dashboard_hourly(table(spark, "metric_history", *rows)).orderBy("hour_start").collect()
    assert (first.current_queries_running, first.lasthour_wlm_queuetime) == (0, 1.5)
    assert (first.busiest_queue, first.busiest_queue_queries) == (7, 4)
    assert (second.current_queries_running, second.busiest_queue) == (None, None)


def test_run_time_model_beats_the_median(spark):
    folder = data_dir("sf0.1")
    found = models.runtime_regression_job(spark, folder)
    cut = F.lit(models.DEFAULT_CUT).cast("timestamp")
    earlier = spark.read.parquet(f"{folder}/run_archive.parquet").where((F.col("queue_start_time") < cut) & F.expr("run_time >= 0"))
    median = earlier.agg(F.median(F.log1p(F.col("run_time") / 1e6))).first()[0]
    error, constant = found.agg(
        F.avg(F.abs(F.log1p("run_sec") - F.log1p("predicted_sec"))), F.avg(F.abs(F.log1p("run_sec") - median))
    ).first()
    assert error < 0.7 * constant
    assert found.where("predicted_sec < 0").count() == 0
