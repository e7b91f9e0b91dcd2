"""Last-hour metrics per workload queue (service class).

Each output row carries ``wlm_queue_id``.  Aggregation is partial per map
task (per queue), so a queue holding most of the traffic does not funnel its
rows into one task.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wlmlens.functions import timeutil as tu
from wlmlens.functions.text import is_spill_step
from wlmlens.schemas import CONFIGURED_SERVICE_CLASSES
from wlmlens.session import use_utc
from wlmlens.sources import drop_repeats, read_telemetry
from wlmlens.sources.telemetry import Source, in_key_range


def queue_wait_by_queue(
    queue_log: DataFrame,
    as_of: datetime | str = tu.DEFAULT_AS_OF,
    configured: Iterable[int] = CONFIGURED_SERVICE_CLASSES,
    strict_window: bool = False,
) -> DataFrame:
    """Seconds waited per configured queue above class 4; unconfigured queues merge into NULL.

    Keeps the warehouse metric's unparenthesised filter: ``(in the hour and
    waited and unconfigured) or configured class > 4``, so configured classes
    above 4 sum their whole history before ``as_of``.  ``strict_window``
    applies the hour and the wait to both branches.
    """
    window = tu.hour_window(as_of)
    c = F.when(F.col("service_class").isin(list(configured)), F.col("service_class"))
    rows = drop_repeats(
        queue_log.where(F.col("queue_start_time") < tu.ts_lit(as_of)).select(
            "query", "service_class", "queue_start_time", "total_queue_time"
        ),
        "queue_log",
    ).withColumn("c", c.cast("int"))
    recent = tu.between("queue_start_time", window) & (F.col("total_queue_time") > 0)
    if strict_window:
        keep = recent & (F.col("c").isNull() | (F.col("c") > 4))
    else:
        keep = (recent & F.col("c").isNull()) | (F.col("c") > 4)
    return (
        rows.where(keep)
        .groupBy(F.col("c").alias("wlm_queue_id"))
        .agg((F.sum("total_queue_time") / 1_000_000.0).alias("lasthour_wlm_total_queuetime_by_queue"))
    )


def spills_by_queue(
    step_report: DataFrame, queue_log: DataFrame, as_of: datetime | str = tu.DEFAULT_AS_OF
) -> DataFrame:
    """Distinct spilled user queries of the hour, per queue they ran in (any time)."""
    spilled = (
        step_report.where(is_spill_step() & tu.between("start_time", tu.hour_window(as_of)))
        .select("query")
        .distinct()
    )
    near = in_key_range(spilled, "query", queue_log)[0]
    queued = near.select("query", "service_class").join(spilled, "query", "left_semi")
    return queued.groupBy(F.col("service_class").alias("wlm_queue_id")).agg(
        F.countDistinct("query").alias("lashour_wlm_queries_spilled_to_disk_count")
    )


def runtime_by_queue(queue_log: DataFrame, as_of: datetime | str = tu.DEFAULT_AS_OF) -> DataFrame:
    """Longest and mean queue-plus-execution time (s) per queue, non-system users."""
    rows = queue_log.where(
        tu.between("queue_start_time", tu.hour_window(as_of)) & (F.col("userid") != 1)
    ).select("query", "service_class", "queue_start_time", "exec_end_time")
    d = tu.millis_between("queue_start_time", "exec_end_time")
    return (
        drop_repeats(rows, "queue_log")
        .select("service_class", d.alias("d"))
        .groupBy(F.col("service_class").alias("wlm_queue_id"))
        .agg(
            (F.max("d") / 1000.0).alias("lasthour_wlm_maxqueryexecutiontime_sec"),
            (tu.truncated_mean(F.sum("d"), F.count("d")) / 1000.0).alias(
                "lasthour_wlm_avgqueryexecutiontime_sec"
            ),
        )
    )


def queries_by_queue(queue_log: DataFrame, as_of: datetime | str = tu.DEFAULT_AS_OF) -> DataFrame:
    """Distinct statements per queue entering it in the hour, non-system users."""
    return (
        queue_log.where(
            tu.between("queue_start_time", tu.hour_window(as_of)) & (F.col("userid") != 1)
        )
        .groupBy(F.col("service_class").alias("wlm_queue_id"))
        .agg(F.countDistinct("query").alias("lasthour_wlm_query_count"))
    )


# Jobs over a telemetry source ------------------------------------------------


def queue_wait_by_queue_job(
    spark: SparkSession, source: Source, as_of: datetime | str = tu.DEFAULT_AS_OF, strict_window: bool = False
) -> DataFrame:
    """Seconds waited per configured queue above class 4; unconfigured queues merge into NULL."""
    use_utc(spark)
    return queue_wait_by_queue(read_telemetry(spark, source, "queue_log"), as_of, strict_window=strict_window)


def spills_by_queue_job(spark: SparkSession, source: Source, as_of: datetime | str = tu.DEFAULT_AS_OF) -> DataFrame:
    """Distinct spilled user queries of the hour, per queue they ran in (any time)."""
    use_utc(spark)
    return spills_by_queue(
        read_telemetry(spark, source, "step_report"), read_telemetry(spark, source, "queue_log"), as_of
    )


def runtime_by_queue_job(spark: SparkSession, source: Source, as_of: datetime | str = tu.DEFAULT_AS_OF) -> DataFrame:
    """Longest and mean queue-plus-execution time (s) per queue, non-system users."""
    use_utc(spark)
    return runtime_by_queue(read_telemetry(spark, source, "queue_log"), as_of)


def queries_by_queue_job(spark: SparkSession, source: Source, as_of: datetime | str = tu.DEFAULT_AS_OF) -> DataFrame:
    """Distinct statements per queue entering it in the hour, non-system users."""
    use_utc(spark)
    return queries_by_queue(read_telemetry(spark, source, "queue_log"), as_of)


# Reference SQL (DuckDB) over the telemetry tables, for the default parameters.

QUEUE_WAIT_BY_QUEUE_SQL = """
WITH w AS (
  SELECT DISTINCT * FROM queue_log WHERE queue_start_time < TIMESTAMPTZ '2026-11-14 15:00:00+00'
), c AS (
  SELECT *, CASE WHEN service_class BETWEEN 1 AND 13 THEN service_class END AS cls FROM w
)
SELECT CAST(cls AS INTEGER) AS wlm_queue_id,
       CAST(sum(total_queue_time) AS DOUBLE) / 1000000.0 AS lasthour_wlm_total_queuetime_by_queue
FROM c
WHERE queue_start_time >= TIMESTAMPTZ '2026-11-14 14:00:00+00' AND total_queue_time > 0 AND cls IS NULL
   OR cls > 4
GROUP BY cls
"""

RUNTIME_BY_QUEUE_SQL = """
WITH w AS (
  SELECT service_class, epoch_us(exec_end_time) // 1000 - epoch_us(queue_start_time) // 1000 AS d
  FROM (SELECT DISTINCT * FROM queue_log) x
  WHERE queue_start_time >= TIMESTAMPTZ '2026-11-14 14:00:00+00'
    AND queue_start_time < TIMESTAMPTZ '2026-11-14 15:00:00+00' AND userid <> 1
)
SELECT service_class AS wlm_queue_id,
       CAST(max(d) AS DOUBLE) / 1000.0 AS lasthour_wlm_maxqueryexecutiontime_sec,
       CAST(CASE WHEN count(d) > 0 THEN trunc(CAST(sum(d) AS HUGEINT) / count(d)) END AS DOUBLE) / 1000.0
         AS lasthour_wlm_avgqueryexecutiontime_sec
FROM w GROUP BY service_class
"""

QUERIES_BY_QUEUE_SQL = """
SELECT service_class AS wlm_queue_id, count(DISTINCT query) AS lasthour_wlm_query_count
FROM queue_log
WHERE queue_start_time >= TIMESTAMPTZ '2026-11-14 14:00:00+00'
  AND queue_start_time < TIMESTAMPTZ '2026-11-14 15:00:00+00' AND userid <> 1
GROUP BY service_class
"""
