"""Scan, storage and queue analytics against reference SQL; sketches against exact counts."""

import math

import pytest

from tests.oracle import assert_same, data_dir, duckdb_result
from wlmlens.operators import queues as qu
from wlmlens.operators import scans as sc

CASES = [
    (sc.table_scan_volume_daily_job, sc.TABLE_SCAN_VOLUME_DAILY_SQL),
    (sc.top_tables_per_day_job, sc.TOP_TABLES_PER_DAY_SQL),
    (sc.query_slice_skew_job, sc.QUERY_SLICE_SKEW_SQL),
    (sc.data_movement_hourly_job, sc.DATA_MOVEMENT_HOURLY_SQL),
    (sc.spill_rate_by_operator_job, sc.SPILL_RATE_BY_OPERATOR_SQL),
    (sc.missing_stats_tables_job, sc.MISSING_STATS_TABLES_SQL),
    (sc.unmatched_alerts_job, sc.UNMATCHED_ALERTS_SQL),
    (sc.storage_by_schema_job, sc.STORAGE_BY_SCHEMA_SQL),
    (sc.vacuum_frequency_by_table_job, sc.VACUUM_FREQUENCY_BY_TABLE_SQL),
    (qu.queue_wait_sla_hourly_job, qu.QUEUE_WAIT_SLA_HOURLY_SQL),
    (qu.queue_exec_correlation_job, qu.QUEUE_EXEC_CORRELATION_SQL),
    (qu.exact_runtime_percentiles_daily_job, qu.EXACT_RUNTIME_PERCENTILES_DAILY_SQL),
    (qu.queue_slot_usage_hourly_job, qu.QUEUE_SLOT_USAGE_HOURLY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert assert_same(job(spark, folder), sql, folder) > 0


def test_approx_queries_by_queue_within_tolerance(spark):
    folder = data_dir("sf0.1")
    got = {(r[0], r[1]): r[2] for r in qu.approx_queries_by_queue_hourly_job(spark, folder).collect()}
    _, exact = duckdb_result(
        """SELECT date_trunc('hour', timezone('UTC', queue_start_time)), service_class, count(DISTINCT query)
           FROM queue_log WHERE userid <> 1 GROUP BY 1, 2""", folder)
    assert len(got) == len(exact)
    for h, c, n in exact:
        est = got[(h, c)]
        assert est == n if n <= 100 else abs(est - n) <= 0.05 * n


def test_approx_distinct_texts_within_two_percent(spark):
    folder = data_dir("sf0.1")
    got = {r[0]: r[1] for r in qu.approx_distinct_statements_daily_job(spark, folder).collect()}
    _, exact = duckdb_result(
        """SELECT CAST(timezone('UTC', starttime) AS DATE), count(DISTINCT trim(querytxt))
           FROM query_log WHERE querytxt IS NOT NULL GROUP BY 1""", folder)
    assert len(got) == len(exact)
    for d, n in exact:
        assert abs(got[d] - n) <= 0.02 * n


def test_approx_percentiles_rank_error(spark):
    folder = data_dir("sf0.01")
    got = {(r.day, r.wlm_queue_id): r for r in qu.approx_runtime_percentiles_daily_job(spark, folder).collect()}
    _, rows = duckdb_result(
        """SELECT CAST(timezone('UTC', queue_start_time) AS DATE), service_class,
                  list(total_exec_time / 1000000.0 ORDER BY total_exec_time)
           FROM (SELECT DISTINCT * FROM queue_log) w WHERE total_exec_time >= 0 GROUP BY 1, 2""", folder)
    assert len(got) == len(rows)
    for d, c, values in rows:
        r = got[(d, c)]
        n = len(values)
        assert r.n == n
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert p in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == p]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_approx_top_scanned_tables_bounds(spark):
    folder = data_dir("sf0.01")
    got = {(r.day, r.table_name): r.est_rows for r in qu.approx_top_scanned_tables_job(spark, folder).collect()}
    _, rows = duckdb_result(
        """WITH s AS (SELECT DISTINCT * FROM scan_steps WHERE perm_table_name IS NOT NULL),
           f AS (SELECT CAST(timezone('UTC', starttime) AS DATE) AS d, rtrim(perm_table_name) AS t, count(*) AS f
                 FROM s GROUP BY 1, 2)
           SELECT d, t, f, sum(f) OVER (PARTITION BY d) FROM f""", folder)
    for d, t, f, total in rows:
        if f >= 0.01 * total:
            assert abs(got[(d, t)] - f) <= 0.001 * total
        if f < 0.009 * total:
            assert (d, t) not in got


def test_slot_usage_splits_time_over_hours(spark):
    from datetime import datetime, timezone

    from wlmlens.schemas import TELEMETRY_SCHEMAS

    def t(h, m):
        return datetime(2026, 11, 2, h, m, tzinfo=timezone.utc)

    rows = [
        (5, 1, 1, 10, 6, 2, t(9, 0), t(9, 0), 0, t(9, 30), t(11, 15), 0, "done"),
        (5, 1, 1, 10, 6, 2, t(9, 0), t(9, 0), 0, t(9, 30), t(11, 15), 0, "done"),  # an exact repeat
        (5, 2, 2, 11, 6, 1, t(10, 0), t(10, 0), 0, t(10, 0), t(10, 0), 0, "empty"),
    ]
    df = spark.createDataFrame(rows, TELEMETRY_SCHEMAS["queue_log"])
    got = sorted((r.hour_start.hour, r.slot_seconds, r.statements) for r in qu.queue_slot_usage_hourly(df).collect())
    assert got == [(9, 3600.0, 1), (10, 7200.0, 1), (11, 1800.0, 1)]
