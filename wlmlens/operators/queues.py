"""Workload-queue analytics: waiting SLAs, wait/exec correlation, run-time percentiles,
and approximate (sketch-based) counterparts for long ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wlmlens.functions import timeutil as tu
from wlmlens.functions.ranking import values_at_shares
from wlmlens.sources import drop_repeats
from wlmlens.sources.telemetry import table_job

PERCENTILES = (0.5, 0.9, 0.99)
SLOW_WAIT_US = 5_000_000


def _queue(queue_log: DataFrame, columns: list[str]) -> DataFrame:
    return drop_repeats(queue_log.select("query", *[c for c in columns if c != "query"]), "queue_log")


def queue_wait_sla_hourly(queue_log: DataFrame, slow_us: int = SLOW_WAIT_US) -> DataFrame:
    """Per UTC hour and queue: statements queued, those waiting over five seconds, and the share."""
    q = _queue(queue_log, ["service_class", "queue_start_time", "total_queue_time"])
    return (
        q.groupBy(tu.utc_hour("queue_start_time").alias("hour_start"), F.col("service_class").alias("wlm_queue_id"))
        .agg(
            F.count(F.lit(1)).alias("queued"),
            F.count(F.when(F.col("total_queue_time") > slow_us, 1)).alias("slow"),
        )
        .withColumn("slow_share", F.col("slow") / F.col("queued"))
    )


def queue_exec_correlation(queue_log: DataFrame) -> DataFrame:
    """Per queue: Pearson correlation of waiting and execution time (NULL when undefined)."""
    q = _queue(queue_log, ["service_class", "total_queue_time", "total_exec_time"]).where(
        (F.col("total_queue_time") >= 0) & (F.col("total_exec_time") >= 0)
    )
    # Pearson's r as covariance over the product of deviations; try_divide keeps
    # a zero-variance group NULL instead of failing under ANSI arithmetic.
    x, y = F.col("total_queue_time").cast("double"), F.col("total_exec_time").cast("double")
    sx, sy = F.stddev_pop(x), F.stddev_pop(y)
    return q.groupBy(F.col("service_class").alias("wlm_queue_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.when(
            (F.count(F.lit(1)) >= 2) & (sx > 0) & (sy > 0),
            F.try_divide(F.covar_pop(x, y), sx * sy),
        ).alias("corr"),
    )


def _exec_seconds(queue_log: DataFrame) -> DataFrame:
    q = _queue(queue_log, ["service_class", "queue_start_time", "total_exec_time"]).where(
        F.col("total_exec_time") >= 0
    )
    return q.select(
        tu.utc_date("queue_start_time").alias("day"),
        F.col("service_class").alias("wlm_queue_id"),
        "total_exec_time",
        (F.col("total_exec_time") / 1_000_000.0).alias("x"),
    )


def exact_runtime_percentiles_daily(queue_log: DataFrame, qs=PERCENTILES) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile execution seconds per day and queue.

    Statements are counted per distinct execution time, and only the ranges of times that hold a
    percentile are searched (see ``values_at_shares``), so a busy queue's day is neither sorted nor in one task.
    """
    group = ["day", "wlm_queue_id"]
    found = values_at_shares(_exec_seconds(queue_log), group, "total_exec_time", qs)
    return found.select(*group, "n", *[(F.col(f"v{i}") / 1_000_000.0).alias(_pname(q)) for i, q in enumerate(qs)])


def _pname(q: float) -> str:
    return f"p{int(round(q * 100))}"


def approx_runtime_percentiles_daily(queue_log: DataFrame, accuracy: int = 10_000, qs=PERCENTILES) -> DataFrame:
    """Approximate percentiles per day and queue with a mergeable quantile summary.

    ``percentile_approx`` returns values of the group whose rank error is at
    most ``n / accuracy``; partial summaries are merged across tasks.
    """
    x = _exec_seconds(queue_log)
    agg = x.groupBy("day", "wlm_queue_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("x", list(qs), accuracy).alias("p"),
    )
    return agg.select("day", "wlm_queue_id", "n", *[F.col("p")[i].alias(_pname(q)) for i, q in enumerate(qs)])


def approx_queries_by_queue_hourly(queue_log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct statements per UTC hour and queue, from HLL sketches.

    Sketches stay exact for small groups (coupon lists) and have about
    ``1.04 / sqrt(2**lg_k)`` relative error on large ones; they are merged
    across tasks, so no distinct values are shuffled.
    """
    q = queue_log.where(F.col("userid") != 1)
    return q.groupBy(
        tu.utc_hour("queue_start_time").alias("hour_start"), F.col("service_class").alias("wlm_queue_id")
    ).agg(F.hll_sketch_estimate(F.hll_sketch_agg("query", lg_k)).cast("double").alias("est_queries"))


def approx_distinct_statements_daily(query_log: DataFrame, lg_k: int = 18) -> DataFrame:
    """Approximate distinct statement texts per UTC day (HLL sketch, ~0.2% error at lg_k 18)."""
    q = query_log.where(F.col("querytxt").isNotNull())
    return q.groupBy(tu.utc_date("starttime").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.trim("querytxt"), lg_k)).cast("double").alias("est_texts")
    )


def approx_top_scanned_tables(scan_steps: DataFrame, share: float = 0.01) -> DataFrame:
    """Tables receiving at least ``share`` of a day's scan rows.

    Scan rows per (day, table) are counted with partial aggregation: the
    number of table names is bounded by the catalog, so every task emits at
    most one row per (day, table) and the counts are exact, which is within
    any heavy-hitter tolerance.
    """
    s = drop_repeats(
        scan_steps.where(F.col("perm_table_name").isNotNull()).select(
            "query", "slice", "segment", "step", "starttime", "perm_table_name"
        ),
        "scan_steps",
    )
    per_table = s.groupBy(tu.utc_date("starttime").alias("day"), F.rtrim("perm_table_name").alias("table_name")).agg(
        F.count(F.lit(1)).alias("f")
    )
    per_day = per_table.groupBy("day").agg(F.sum("f").alias("total"))
    return (
        per_table.join(per_day, "day")
        .where(F.col("f") >= F.lit(share) * F.col("total"))
        .select("day", "table_name", F.col("f").cast("double").alias("est_rows"))
    )


def queue_slot_usage_hourly(queue_log: DataFrame) -> DataFrame:
    """Per UTC hour and queue: slot-seconds used by executing statements, for sizing queues.

    Each statement holds ``slot_count`` slots from ``exec_start_time`` to
    ``exec_end_time``; its time is split over the hours it overlaps (one row
    per hour touched, never per pair of statements).  ``avg_slots_in_use``
    is the slot-seconds divided by the hour's 3600 seconds.
    """
    q = _queue(queue_log, ["service_class", "slot_count", "exec_start_time", "exec_end_time"]).where(
        F.col("slot_count").isNotNull() & (F.col("exec_end_time") > F.col("exec_start_time"))
    )
    start_us, end_us = F.unix_micros("exec_start_time"), F.unix_micros("exec_end_time")
    hours = q.select(
        "query", "service_class", "slot_count", start_us.alias("s"), end_us.alias("e"),
        F.explode(
            F.sequence(F.floor(start_us / F.lit(tu.HOUR_US)), F.floor((end_us - 1) / F.lit(tu.HOUR_US)))
        ).alias("h"),
    )
    h0 = F.col("h") * F.lit(tu.HOUR_US)
    overlap = F.least(F.col("e"), h0 + F.lit(tu.HOUR_US)) - F.greatest(F.col("s"), h0)
    return (
        hours.groupBy(F.col("h"), F.col("service_class").alias("wlm_queue_id"))
        .agg(
            (F.sum(F.col("slot_count") * overlap) / 1_000_000.0).alias("slot_seconds"),
            F.count(F.lit(1)).alias("statements"),
        )
        .select(
            F.timestamp_micros(F.col("h") * F.lit(tu.HOUR_US)).alias("hour_start"),
            "wlm_queue_id", "slot_seconds", "statements",
            (F.col("slot_seconds") / 3600.0).alias("avg_slots_in_use"),
        )
    )


# Jobs over a telemetry source ------------------------------------------------


queue_wait_sla_hourly_job = table_job(queue_wait_sla_hourly, "queue_log")
queue_exec_correlation_job = table_job(queue_exec_correlation, "queue_log")
exact_runtime_percentiles_daily_job = table_job(exact_runtime_percentiles_daily, "queue_log")
approx_runtime_percentiles_daily_job = table_job(approx_runtime_percentiles_daily, "queue_log")
approx_queries_by_queue_hourly_job = table_job(approx_queries_by_queue_hourly, "queue_log")
approx_distinct_statements_daily_job = table_job(approx_distinct_statements_daily, "query_log")
approx_top_scanned_tables_job = table_job(approx_top_scanned_tables, "scan_steps")
queue_slot_usage_hourly_job = table_job(queue_slot_usage_hourly, "queue_log")


# Reference SQL (DuckDB) over the telemetry tables.

QUEUE_WAIT_SLA_HOURLY_SQL = """
SELECT date_trunc('hour', timezone('UTC', queue_start_time)) AS hour_start, service_class AS wlm_queue_id,
       count(DISTINCT query) AS queued, count(DISTINCT query) FILTER (WHERE total_queue_time > 5000000) AS slow,
       count(DISTINCT query) FILTER (WHERE total_queue_time > 5000000) / count(DISTINCT query) AS slow_share
FROM queue_log GROUP BY 1, 2
"""

QUEUE_EXEC_CORRELATION_SQL = """
SELECT service_class AS wlm_queue_id, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(total_queue_time) > 0 AND var_pop(total_exec_time) > 0
            THEN corr(total_queue_time, total_exec_time) END AS corr
FROM (SELECT DISTINCT * FROM queue_log) w
WHERE total_queue_time >= 0 AND total_exec_time >= 0
GROUP BY 1
"""

EXACT_RUNTIME_PERCENTILES_DAILY_SQL = """
WITH x AS (
  SELECT CAST(timezone('UTC', queue_start_time) AS DATE) AS day, service_class AS wlm_queue_id,
         total_exec_time / 1000000.0 AS x
  FROM (SELECT DISTINCT * FROM queue_log) w WHERE total_exec_time >= 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY day, wlm_queue_id ORDER BY x) AS rk,
         count(*) OVER (PARTITION BY day, wlm_queue_id) AS n
  FROM x
)
SELECT day, wlm_queue_id, n,
       max(x) FILTER (WHERE rk = ceil(0.5 * n)) AS p50,
       max(x) FILTER (WHERE rk = ceil(0.9 * n)) AS p90,
       max(x) FILTER (WHERE rk = ceil(0.99 * n)) AS p99
FROM r GROUP BY day, wlm_queue_id, n
"""

QUEUE_SLOT_USAGE_HOURLY_SQL = """
WITH w AS (
  SELECT query, service_class, slot_count, epoch_us(exec_start_time) AS s, epoch_us(exec_end_time) AS e
  FROM (SELECT DISTINCT * FROM queue_log) x
  WHERE slot_count IS NOT NULL AND exec_end_time > exec_start_time
), h AS (
  SELECT *, unnest(generate_series(s // 3600000000, (e - 1) // 3600000000)) AS h FROM w
)
SELECT make_timestamp(h * 3600000000) AS hour_start, service_class AS wlm_queue_id,
       sum(slot_count * (least(e, (h + 1) * 3600000000) - greatest(s, h * 3600000000))) / 1000000.0 AS slot_seconds,
       count(*) AS statements,
       sum(slot_count * (least(e, (h + 1) * 3600000000) - greatest(s, h * 3600000000))) / 1000000.0 / 3600.0
         AS avg_slots_in_use
FROM h GROUP BY h, service_class
"""
