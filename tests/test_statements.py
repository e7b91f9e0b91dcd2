"""Statement-log analytics against reference SQL over the same tables."""

import pytest

from tests.oracle import assert_same, data_dir
from wlmlens.operators import statements as st

CASES = [
    (st.peak_concurrency_by_minute_job, st.PEAK_CONCURRENCY_BY_MINUTE_SQL),
    (st.aborted_by_hour_job, st.ABORTED_BY_HOUR_SQL),
    (st.runtime_histogram_daily_job, st.RUNTIME_HISTOGRAM_DAILY_SQL),
    (st.user_workload_daily_job, st.USER_WORKLOAD_DAILY_SQL),
    (st.runtime_day_over_day_job, st.RUNTIME_DAY_OVER_DAY_SQL),
    (st.largest_transactions_job, st.LARGEST_TRANSACTIONS_SQL),
    (st.top_statements_per_database_job, st.TOP_STATEMENTS_PER_DATABASE_SQL),
    (st.rerun_after_abort_job, st.RERUN_AFTER_ABORT_SQL),
    (st.statement_fingerprints_job, st.STATEMENT_FINGERPRINTS_SQL),
    (st.runtime_anomaly_hours_job, st.RUNTIME_ANOMALY_HOURS_SQL),
    (st.nested_loop_queries_daily_job, st.NESTED_LOOP_QUERIES_DAILY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    n = assert_same(job(spark, folder), sql, folder)
    assert n > 0 or job is st.rerun_after_abort_job


def test_rerun_after_abort_hand_built(spark):
    from datetime import datetime, timezone

    from wlmlens.schemas import TELEMETRY_SCHEMAS

    def t(minute, second=0):
        return datetime(2026, 11, 2, 10, minute, second, tzinfo=timezone.utc)

    rows = [
        # aborted at 10:08; two reruns tie at 10:12 -> smaller query 5 wins (crosses a 10-minute bucket)
        (7, 1, "select 1  ", t(8), 1),
        (7, 6, "select 1", t(12), 0),
        (7, 5, "select 1", t(12), 1),
        # same start as the aborted statement is not a rerun; the one at 10:40 is too late
        (8, 2, "select 2", t(30), 1),
        (8, 3, "select 2", t(30), 0),
        (8, 4, "select 2", t(40, 1), 0),
        # exactly ten minutes later counts; other user's copy does not
        (9, 10, "q", t(0), 1),
        (3, 11, "q", t(5), 0),
        (9, 12, "q", t(10), 0),
        (9, 12, "q", t(10), 0),
        # leading blank differs: not the same text
        (9, 13, "x", t(20), 1),
        (9, 14, " x", t(21), 0),
    ]
    cols = TELEMETRY_SCHEMAS["query_log"]
    data = [(u, q, None, 1, 1, "db", txt, s, s, ab) for (u, q, txt, s, ab) in rows]
    df = spark.createDataFrame(data, cols)
    got = sorted(tuple(r) for r in st.rerun_after_abort(df).collect())
    assert got == [(1, 5, 7, 240.0, 1), (10, 12, 9, 600.0, 0)]
