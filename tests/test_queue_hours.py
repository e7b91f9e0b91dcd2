"""Totals per queue and hour against the metrics and series that read the whole log."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, data_dir
from wlmlens.operators import per_queue
from wlmlens.plans import history, queue_hours, series, snapshot
from wlmlens.sources import read_telemetry

START = datetime(2026, 11, 9, 10, tzinfo=timezone.utc)
OWN = [*range(1, 9), 14]


def rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_series_from_totals_equal_those_from_the_log(spark, scale):
    folder = data_dir(scale)
    log, steps = (read_telemetry(spark, folder, t) for t in ("queue_log", "step_report"))
    hours = queue_hours.queue_hours(log, steps).cache()
    span = START, START + timedelta(hours=30)
    assert rows(queue_hours.queue_wait(hours, *span)) == rows(series.hourly_queue_wait_series(log, *span))
    assert rows(queue_hours.spills_by_queue(hours, *span)) == rows(series.hourly_spills_by_queue_series(steps, log, *span))
    assert rows(queue_hours.runtime_by_queue(hours, *span)) == rows(series.hourly_runtime_by_queue_series(log, *span))
    assert rows(queue_hours.queries_by_queue(hours, *span)) == rows(series.hourly_queries_by_queue_series(log, *span))
    for queues in (range(1, 14), OWN):
        want = series.hourly_queue_wait_by_queue_replay(log, *span, queues)
        assert rows(queue_hours.queue_wait_by_queue(hours, *span, queues)) == rows(want)
    hours.unpersist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_deliveries_add_up_to_the_whole_log(spark, scale, tmp_path):
    folder, target = data_dir(scale), str(tmp_path / "hours")
    assert assert_same(queue_hours.queue_hourly_rollup_job(spark, folder, target), queue_hours.QUEUE_HOURLY_ROLLUP_SQL, folder) > 0
    log = read_telemetry(spark, folder, "queue_log")
    assert queue_hours.add_deliveries(log, queue_hours.noon_delivery(), target) == []  # all are included
    as_of = START + timedelta(hours=2)
    want = per_queue.queue_wait_by_queue(log, as_of, OWN)
    assert rows(queue_hours.stored_queue_wait(spark, target, as_of, OWN)) == rows(want)


def test_late_rows_correct_earlier_hours(spark, tmp_path):
    log = read_telemetry(spark, data_dir("odd"), "queue_log")
    target, late = str(tmp_path / "hours"), F.col("query") % 7 == 0
    assert queue_hours.add_deliveries(log.where(~late), F.lit("a"), target) == ["delivery=a"]
    assert queue_hours.add_deliveries(log.where(late), F.lit("b"), target) == ["delivery=b"]
    merged = queue_hours.merge_hours(queue_hours.hours_table(spark, target).read())
    assert rows(merged) == rows(queue_hours.queue_hours(log).select(*merged.columns))


def test_backfill_of_own_queues(spark, tmp_path):
    """Each hour equals a live run with the same queues."""
    folder, target = data_dir("odd"), str(tmp_path / "h")
    assert assert_same(snapshot.configured_history_backfill_job(spark, folder, target=target), snapshot.CONFIGURED_HISTORY_BACKFILL_SQL, folder) > 0
    as_of = START + timedelta(hours=5)
    before = history.read_history(spark, target, start=as_of, end=as_of + timedelta(seconds=1), metric="queue_wait_by_queue")
    want = rows(before)
    tables = {"queue_log": read_telemetry(spark, folder, "queue_log")}
    live = snapshot.snapshot_to_history(spark, tables, target, as_of, settings=snapshot.cluster_settings(OWN))
    assert rows(live.where("metric = 'queue_wait_by_queue'")) == want and len(want) > 1
