"""Hourly backfills against reference SQL, and against the point metrics."""

from datetime import datetime, timedelta, timezone

import pytest

from tests.oracle import assert_same, data_dir
from wlmlens.operators import per_queue
from wlmlens.plans import series
from wlmlens.sources import read_telemetry

CASES = [
    (series.hourly_query_runtime_series_job, series.HOURLY_QUERY_RUNTIME_SERIES_SQL),
    (series.hourly_queue_wait_series_job, series.HOURLY_QUEUE_WAIT_SERIES_SQL),
    (series.hourly_redistribution_series_job, series.HOURLY_REDISTRIBUTION_SERIES_SQL),
    (series.hourly_alerted_series_job, series.HOURLY_ALERTED_SERIES_SQL),
    (series.hourly_spilled_series_job, series.HOURLY_SPILLED_SERIES_SQL),
    (series.hourly_queue_wait_by_queue_series_job, series.HOURLY_QUEUE_WAIT_BY_QUEUE_SERIES_SQL),
    (series.hourly_spills_by_queue_series_job, series.HOURLY_SPILLS_BY_QUEUE_SERIES_SQL),
    (series.hourly_runtime_by_queue_series_job, series.HOURLY_RUNTIME_BY_QUEUE_SERIES_SQL),
    (series.hourly_queries_by_queue_series_job, series.HOURLY_QUERIES_BY_QUEUE_SERIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_series_match_reference_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same(job(spark, folder), sql, folder)


def test_replay_equals_default_point_metric(spark):
    folder = data_dir("odd")
    w = read_telemetry(spark, folder, "queue_log")
    start = datetime(2026, 11, 9, 10, tzinfo=timezone.utc)
    got = {(r.hour_start.replace(tzinfo=timezone.utc), r.wlm_queue_id): r.queue_sec
           for r in series.hourly_queue_wait_by_queue_replay(w, start, start + timedelta(hours=3)).collect()}
    for k in range(3):
        h = start + timedelta(hours=k)
        point = {(h, r.wlm_queue_id): r.lasthour_wlm_total_queuetime_by_queue
                 for r in per_queue.queue_wait_by_queue(w, h + timedelta(hours=1)).collect()}
        mine = {key: v for key, v in got.items() if key[0] == h}
        assert set(mine) == set(point)
        for key in point:
            assert abs(mine[key] - point[key]) < 1e-6
