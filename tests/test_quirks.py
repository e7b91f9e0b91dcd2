"""Hand-computed cases for the metrics' deliberate quirks, on small rows built here."""

from datetime import datetime, timedelta, timezone

import pytest

from wlmlens.operators import current, per_queue
from wlmlens.plans import history, snapshot
from wlmlens.schemas import TELEMETRY_SCHEMAS

AS_OF = datetime(2026, 11, 14, 15, 0, 0, tzinfo=timezone.utc)


def ago(**kw):
    return AS_OF - timedelta(**kw)


def frame(spark, table, rows):
    """A DataFrame of ``table`` from dicts; absent columns are NULL."""
    schema = TELEMETRY_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def empty(spark, table):
    return frame(spark, table, [])


def test_vacuum_not_live(spark):
    t = frame(spark, "transactions", [{"xid": 5, "pid": 1, "granted": "t", "lockable_object_type": "relation"}])
    v = frame(spark, "vacuum_log", [{"xid": 5}, {"xid": 9}])
    assert current.vacuum_in_progress(t, v).first()[0] == 0
    assert current.vacuum_in_progress(t, frame(spark, "vacuum_log", [{"xid": 5}])).first()[0] == 1


def test_missing_statistics_repeats_after_cut(spark):
    base = "  missing statistics: " + "t" * 120
    n = frame(spark, "plan_nodes", [
        {"userid": 5, "query": 1, "nodeid": 1, "parentid": 0, "plannode": base + "a"},
        {"userid": 5, "query": 2, "nodeid": 1, "parentid": 0, "plannode": base + "b"},
        {"userid": 5, "query": 3, "nodeid": 1, "parentid": 0, "plannode": "Missing Statistics: x"},
        {"userid": 5, "query": 4, "nodeid": 1, "parentid": 0, "plannode": "missing statistics: auto_health_check_t"},
    ])
    rows = [r[0] for r in current.missing_statistics(n).collect()]
    assert len(rows) == 2 and rows[0] == rows[1] and len(rows[0]) == 100 and rows[0].startswith("missing")


def test_queue_wait_by_queue_unparenthesised_filter(spark):
    w = frame(spark, "queue_log", [
        {"query": 1, "service_class": 5, "queue_start_time": ago(days=2), "total_queue_time": 2_000_000, "userid": 5},
        {"query": 2, "service_class": 4, "queue_start_time": ago(minutes=5), "total_queue_time": 1_000_000, "userid": 5},
        {"query": 3, "service_class": 9, "queue_start_time": ago(minutes=5), "total_queue_time": 3_000_000, "userid": 5},
        {"query": 4, "service_class": 9, "queue_start_time": ago(days=2), "total_queue_time": 5_000_000, "userid": 5},
    ])
    got = {tuple(r) for r in per_queue.queue_wait_by_queue(w, AS_OF, configured=[4, 5]).collect()}
    assert got == {(5, 2.0), (None, 3.0)}
    strict = {tuple(r) for r in per_queue.queue_wait_by_queue(w, AS_OF, configured=[4, 5], strict_window=True).collect()}
    assert strict == {(None, 3.0)}


def _alert(query, segment=0, when=None):
    return {"userid": 5, "query": query, "slice": 0, "segment": segment, "step": 1,
            "event": "Nested Loop Join in the query plan: x", "solution": " advice ", "event_time": when or ago(hours=5)}


def test_widen_defaults_and_normalise(spark):
    m01 = history.stamp_results(current.running_queries(empty(spark, "active_queries")), "running_queries", AS_OF,
                                one_row=True)
    row = history.widen_results([m01]).first().asDict()
    assert row["lashour_wlm_queries_spilled_to_disk_count"] == 0 and row["lasthour_wlm_total_queuetime_by_queue"] == 0
    assert row["current_queries_running"] == 0 and row["lasthour_wlm_query_count"] is None
    df = spark.createDataFrame([(None, "it's", "2019_sales", "Tue 10:00 GMT+0000")], "n bigint, a string, b string, c string")
    assert tuple(history.normalise_values(df).first()) == (0, "it's", "2019_sales", "Tue 10:00 GMT+0000")
    assert tuple(history.normalise_values(df, legacy_text=True).first()) == (0, 'it"s', "2019_sales", "Tue 10:00")


@pytest.mark.parametrize("hour,expected", [(14, 14), (15, 19)])
def test_daily_metrics_run_at_hour_fifteen(hour, expected):
    assert len(snapshot.due_metrics(AS_OF.replace(hour=hour))) == expected
