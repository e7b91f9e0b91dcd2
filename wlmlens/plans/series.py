"""Hourly backfills: what successive on-the-hour runs would have given.

One pass groups the logs by UTC hour instead of running a point metric per
hour.  Metrics that always return a row (whole-warehouse ones) are
left-joined from an hour spine so empty hours are present; the spine is
generated with ``spark.range`` (one row per hour of the range), so it is
distributed and its size is set by the range, not by the data.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wlmlens.functions import timeutil as tu
from wlmlens.functions.text import is_spill_step
from wlmlens.operators.lasthour import DEFAULT_MIN_PACKETS
from wlmlens.schemas import CONFIGURED_SERVICE_CLASSES
from wlmlens.session import use_utc
from wlmlens.sources import drop_repeats, read_telemetry
from wlmlens.sources.telemetry import Source

Moment = datetime | str


def hour_spine(spark: SparkSession, start: Moment, end: Moment) -> DataFrame:
    """One row per whole hour ``hour_start`` in ``[start, end)``."""
    s_us = int(tu.utc(start).timestamp()) * 1_000_000
    e_us = int(tu.utc(end).timestamp()) * 1_000_000
    n = max(0, -(-(e_us - s_us) // tu.HOUR_US))
    return spark.range(n).select(
        F.timestamp_micros(F.lit(s_us) + F.col("id") * F.lit(tu.HOUR_US)).alias("hour_start")
    )


def _in_range(df: DataFrame, col: str, start: Moment, end: Moment) -> DataFrame:
    return df.where(tu.between(col, (tu.utc(start), tu.utc(end))))


def hourly_query_runtime_series(
    query_log: DataFrame, start: Moment = tu.DEFAULT_SERIES_START, end: Moment = tu.DEFAULT_SERIES_END
) -> DataFrame:
    """Per hour: longest and mean statement run time (s), non-system users; every hour present."""
    rows = drop_repeats(
        _in_range(query_log, "starttime", start, end)
        .where(F.col("userid") != 1)
        .select("query", "starttime", "endtime"),
        "query_log",
    )
    per_hour = (
        rows.select(tu.utc_hour("starttime").alias("hour_start"), tu.millis_between("starttime", "endtime").alias("d"))
        .groupBy("hour_start")
        .agg(
            (F.max("d") / 1000.0).alias("max_sec"),
            (tu.truncated_mean(F.sum("d"), F.count("d")) / 1000.0).alias("avg_sec"),
        )
    )
    return hour_spine(query_log.sparkSession, start, end).join(per_hour, "hour_start", "left")


def hourly_queue_wait_series(
    queue_log: DataFrame, start: Moment = tu.DEFAULT_SERIES_START, end: Moment = tu.DEFAULT_SERIES_END
) -> DataFrame:
    """Per hour: total queue wait seconds (NULL for an hour without waits); every hour present."""
    rows = drop_repeats(
        _in_range(queue_log, "queue_start_time", start, end)
        .where(F.col("total_queue_time") > 0)
        .select("query", "queue_start_time", "total_queue_time"),
        "queue_log",
    )
    per_hour = rows.groupBy(tu.utc_hour("queue_start_time").alias("hour_start")).agg(
        (F.sum("total_queue_time") / 1_000_000.0).alias("queue_sec")
    )
    return hour_spine(queue_log.sparkSession, start, end).join(per_hour, "hour_start", "left")


def hourly_redistribution_series(
    dist_steps: DataFrame,
    start: Moment = tu.DEFAULT_SERIES_START,
    end: Moment = tu.DEFAULT_SERIES_END,
    min_packets: int = DEFAULT_MIN_PACKETS,
) -> DataFrame:
    """Per hour: step rows of queries moving more than ``min_packets`` in that hour (NULL if none)."""
    rows = drop_repeats(
        _in_range(dist_steps, "starttime", start, end).select(
            "query", "slice", "segment", "step", "starttime", "packets"
        ),
        "dist_steps",
    )
    heavy = (
        rows.groupBy(tu.utc_hour("starttime").alias("hour_start"), "query")
        .agg(F.count(F.lit(1)).alias("steps"), F.sum("packets").alias("packets"))
        .where(F.col("packets") > F.lit(min_packets))
        .groupBy("hour_start")
        .agg(F.sum("steps").alias("heavy_step_rows"))
    )
    return hour_spine(dist_steps.sparkSession, start, end).join(heavy, "hour_start", "left")


def hourly_alerted_series(
    alerts: DataFrame, start: Moment = tu.DEFAULT_SERIES_START, end: Moment = tu.DEFAULT_SERIES_END
) -> DataFrame:
    """Per hour: distinct user queries alerted (0 when none); every hour present."""
    per_hour = (
        _in_range(alerts, "event_time", start, end)
        .where(F.col("userid") > 1)
        .groupBy(tu.utc_hour("event_time").alias("hour_start"))
        .agg(F.countDistinct("query").alias("alerted_queries"))
    )
    return (
        hour_spine(alerts.sparkSession, start, end)
        .join(per_hour, "hour_start", "left")
        .select("hour_start", F.coalesce("alerted_queries", F.lit(0)).alias("alerted_queries"))
    )


def hourly_spilled_series(
    step_report: DataFrame, start: Moment = tu.DEFAULT_SERIES_START, end: Moment = tu.DEFAULT_SERIES_END
) -> DataFrame:
    """Per hour: distinct user queries with a spilled hash, sort or aggregate step (0 when none)."""
    per_hour = (
        _in_range(step_report, "start_time", start, end)
        .where(is_spill_step())
        .groupBy(tu.utc_hour("start_time").alias("hour_start"))
        .agg(F.countDistinct("query").alias("spilled_queries"))
    )
    return (
        hour_spine(step_report.sparkSession, start, end)
        .join(per_hour, "hour_start", "left")
        .select("hour_start", F.coalesce("spilled_queries", F.lit(0)).alias("spilled_queries"))
    )


def hourly_queue_wait_by_queue_series(
    queue_log: DataFrame,
    start: Moment = tu.DEFAULT_SERIES_START,
    end: Moment = tu.DEFAULT_SERIES_END,
    configured: Iterable[int] = CONFIGURED_SERVICE_CLASSES,
) -> DataFrame:
    """Per hour and queue: seconds waited, strict last-hour filter, unconfigured queues as NULL."""
    c = F.when(F.col("service_class").isin(list(configured)), F.col("service_class")).cast("int")
    rows = drop_repeats(
        _in_range(queue_log, "queue_start_time", start, end)
        .where(F.col("total_queue_time") > 0)
        .select("query", "service_class", "queue_start_time", "total_queue_time"),
        "queue_log",
    ).withColumn("c", c)
    return (
        rows.where(F.col("c").isNull() | (F.col("c") > 4))
        .groupBy(tu.utc_hour("queue_start_time").alias("hour_start"), F.col("c").alias("wlm_queue_id"))
        .agg((F.sum("total_queue_time") / 1_000_000.0).alias("queue_sec"))
    )


def hourly_queue_wait_by_queue_replay(
    queue_log: DataFrame,
    start: Moment = tu.DEFAULT_SERIES_START,
    end: Moment = tu.DEFAULT_SERIES_END,
    configured: Iterable[int] = CONFIGURED_SERVICE_CLASSES,
) -> DataFrame:
    """Per hour: what the hourly per-queue wait metric, in its default form, returned.

    That form sums, for configured classes above 4, every wait before the
    run (a running total), and for unconfigured classes only the hour's
    positive waits.  Running totals are the class's sum before ``start``
    (folded into the first hour) plus a cumulative sum over the hours of the
    range: a window per class over at most one row per hour.
    """
    s_us = int(tu.utc(start).timestamp()) * 1_000_000
    e_us = int(tu.utc(end).timestamp()) * 1_000_000
    n_hours = max(0, -(-(e_us - s_us) // tu.HOUR_US))
    c = F.when(F.col("service_class").isin(list(configured)), F.col("service_class")).cast("int")
    rows = drop_repeats(
        queue_log.where(F.col("queue_start_time") < tu.ts_lit(end)).select(
            "query", "service_class", "queue_start_time", "total_queue_time"
        ),
        "queue_log",
    ).withColumn("c", c)
    first_hour = F.timestamp_micros(F.lit(s_us))
    per_hour = (
        rows.where(F.col("c") > 4)
        .select(
            "c",
            F.when(F.col("queue_start_time") < tu.ts_lit(start), first_hour)
            .otherwise(tu.utc_hour("queue_start_time"))
            .alias("hour_start"),
            "total_queue_time",
        )
        .groupBy("c", "hour_start")
        .agg(F.sum("total_queue_time").alias("t"), F.count(F.lit(1)).alias("n"))
    )
    # every hour of the range for every configured class seen, from a generator
    grid = (
        per_hour.select("c").distinct()
        .select("c", F.explode(F.sequence(F.lit(0), F.lit(max(n_hours - 1, 0)))).alias("k"))
        .select("c", F.timestamp_micros(F.lit(s_us) + F.col("k").cast("long") * F.lit(tu.HOUR_US)).alias("hour_start"))
    )
    if n_hours == 0:
        grid = grid.where(F.lit(False))
    running = Window.partitionBy("c").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    totals = (
        grid.join(per_hour, ["c", "hour_start"], "left")
        .select(
            "hour_start", "c",
            F.sum("t").over(running).alias("t"),
            F.sum(F.coalesce("n", F.lit(0))).over(running).alias("n"),
        )
        .where(F.col("n") > 0)
        .select("hour_start", F.col("c").alias("wlm_queue_id"), (F.col("t") / 1_000_000.0).alias("queue_sec"))
    )
    unconfigured = (
        _in_range(rows, "queue_start_time", start, end)
        .where(F.col("c").isNull() & (F.col("total_queue_time") > 0))
        .groupBy(tu.utc_hour("queue_start_time").alias("hour_start"))
        .agg((F.sum("total_queue_time") / 1_000_000.0).alias("queue_sec"))
        .select("hour_start", F.lit(None).cast("int").alias("wlm_queue_id"), "queue_sec")
    )
    return totals.unionByName(unconfigured)


def hourly_spills_by_queue_series(
    step_report: DataFrame,
    queue_log: DataFrame,
    start: Moment = tu.DEFAULT_SERIES_START,
    end: Moment = tu.DEFAULT_SERIES_END,
) -> DataFrame:
    """Per hour and queue: distinct spilled user queries, matched to queues at any time."""
    spilled = (
        _in_range(step_report, "start_time", start, end)
        .where(is_spill_step())
        .select(tu.utc_hour("start_time").alias("hour_start"), "query")
        .distinct()
    )
    queues = queue_log.select("query", "service_class").distinct()
    return (
        spilled.join(queues, "query")
        .groupBy("hour_start", F.col("service_class").alias("wlm_queue_id"))
        .agg(F.countDistinct("query").alias("spilled_queries"))
    )


def hourly_runtime_by_queue_series(
    queue_log: DataFrame, start: Moment = tu.DEFAULT_SERIES_START, end: Moment = tu.DEFAULT_SERIES_END
) -> DataFrame:
    """Per hour and queue: longest and mean queue-plus-execution time (s), non-system users."""
    rows = drop_repeats(
        _in_range(queue_log, "queue_start_time", start, end)
        .where(F.col("userid") != 1)
        .select("query", "service_class", "queue_start_time", "exec_end_time"),
        "queue_log",
    )
    return (
        rows.select(
            tu.utc_hour("queue_start_time").alias("hour_start"),
            F.col("service_class").alias("wlm_queue_id"),
            tu.millis_between("queue_start_time", "exec_end_time").alias("d"),
        )
        .groupBy("hour_start", "wlm_queue_id")
        .agg(
            (F.max("d") / 1000.0).alias("max_sec"),
            (tu.truncated_mean(F.sum("d"), F.count("d")) / 1000.0).alias("avg_sec"),
        )
    )


def hourly_queries_by_queue_series(
    queue_log: DataFrame, start: Moment = tu.DEFAULT_SERIES_START, end: Moment = tu.DEFAULT_SERIES_END
) -> DataFrame:
    """Per hour and queue: distinct statements entering the queue, non-system users."""
    return (
        _in_range(queue_log, "queue_start_time", start, end)
        .where(F.col("userid") != 1)
        .groupBy(tu.utc_hour("queue_start_time").alias("hour_start"), F.col("service_class").alias("wlm_queue_id"))
        .agg(F.countDistinct("query").alias("queries"))
    )


SERIES = {
    "query_runtime": (hourly_query_runtime_series, ("query_log",)),
    "queue_wait": (hourly_queue_wait_series, ("queue_log",)),
    "heavy_redistribution": (hourly_redistribution_series, ("dist_steps",)),
    "alerted_queries": (hourly_alerted_series, ("alerts",)),
    "spilled_queries": (hourly_spilled_series, ("step_report",)),
    "queue_wait_by_queue": (hourly_queue_wait_by_queue_series, ("queue_log",)),
    "queue_wait_by_queue_replay": (hourly_queue_wait_by_queue_replay, ("queue_log",)),
    "spills_by_queue": (hourly_spills_by_queue_series, ("step_report", "queue_log")),
    "runtime_by_queue": (hourly_runtime_by_queue_series, ("queue_log",)),
    "queries_by_queue": (hourly_queries_by_queue_series, ("queue_log",)),
}


def hourly_series(tables, metric: str, start: Moment = tu.DEFAULT_SERIES_START,
                  end: Moment = tu.DEFAULT_SERIES_END) -> DataFrame:
    """The backfill of one replayable hourly metric, by its name, over a mapping of tables."""
    fn, names = SERIES[metric]
    return fn(*[tables[t] for t in names], start=start, end=end)


# Jobs over a telemetry source ------------------------------------------------


def _job(fn, *tables):
    def run(spark: SparkSession, source: Source, start: Moment = tu.DEFAULT_SERIES_START,
            end: Moment = tu.DEFAULT_SERIES_END) -> DataFrame:
        use_utc(spark)
        return fn(*[read_telemetry(spark, source, t) for t in tables], start=start, end=end)

    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = fn.__doc__
    return run


hourly_query_runtime_series_job = _job(hourly_query_runtime_series, "query_log")
hourly_queue_wait_series_job = _job(hourly_queue_wait_series, "queue_log")
hourly_redistribution_series_job = _job(hourly_redistribution_series, "dist_steps")
hourly_alerted_series_job = _job(hourly_alerted_series, "alerts")
hourly_spilled_series_job = _job(hourly_spilled_series, "step_report")
hourly_queue_wait_by_queue_series_job = _job(hourly_queue_wait_by_queue_series, "queue_log")
hourly_spills_by_queue_series_job = _job(hourly_spills_by_queue_series, "step_report", "queue_log")
hourly_runtime_by_queue_series_job = _job(hourly_runtime_by_queue_series, "queue_log")
hourly_queries_by_queue_series_job = _job(hourly_queries_by_queue_series, "queue_log")


# Reference SQL (DuckDB), default range 2026-11-01 to 2026-11-15.

_SPINE = """spine AS (
  SELECT unnest(generate_series(TIMESTAMP '2026-11-01 00:00:00', TIMESTAMP '2026-11-14 23:00:00',
                                INTERVAL 1 HOUR)) AS hour_start
)"""

HOURLY_QUERY_RUNTIME_SERIES_SQL = f"""
WITH {_SPINE}, q AS (
  SELECT date_trunc('hour', timezone('UTC', starttime)) AS h,
         epoch_us(endtime) // 1000 - epoch_us(starttime) // 1000 AS d
  FROM (SELECT DISTINCT * FROM query_log) x
  WHERE starttime >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND starttime < TIMESTAMPTZ '2026-11-15 00:00:00+00'
    AND userid <> 1
), a AS (
  SELECT h, CAST(max(d) AS DOUBLE) / 1000.0 AS max_sec,
         CAST(CASE WHEN count(d) > 0 THEN trunc(CAST(sum(d) AS HUGEINT) / count(d)) END AS DOUBLE) / 1000.0 AS avg_sec
  FROM q GROUP BY h
)
SELECT spine.hour_start, a.max_sec, a.avg_sec FROM spine LEFT JOIN a ON a.h = spine.hour_start
"""

HOURLY_QUEUE_WAIT_SERIES_SQL = f"""
WITH {_SPINE}, a AS (
  SELECT date_trunc('hour', timezone('UTC', queue_start_time)) AS h,
         CAST(sum(total_queue_time) AS DOUBLE) / 1000000.0 AS queue_sec
  FROM (SELECT DISTINCT * FROM queue_log) x
  WHERE total_queue_time > 0 AND queue_start_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00'
    AND queue_start_time < TIMESTAMPTZ '2026-11-15 00:00:00+00'
  GROUP BY 1
)
SELECT spine.hour_start, a.queue_sec FROM spine LEFT JOIN a ON a.h = spine.hour_start
"""

HOURLY_REDISTRIBUTION_SERIES_SQL = f"""
WITH {_SPINE}, per_query AS (
  SELECT date_trunc('hour', timezone('UTC', starttime)) AS h, query, count(*) AS steps
  FROM (SELECT DISTINCT * FROM dist_steps) x
  WHERE starttime >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND starttime < TIMESTAMPTZ '2026-11-15 00:00:00+00'
  GROUP BY 1, 2 HAVING sum(packets) > 1000000
), a AS (SELECT h, CAST(sum(steps) AS BIGINT) AS heavy_step_rows FROM per_query GROUP BY h)
SELECT spine.hour_start, a.heavy_step_rows FROM spine LEFT JOIN a ON a.h = spine.hour_start
"""

HOURLY_ALERTED_SERIES_SQL = f"""
WITH {_SPINE}, a AS (
  SELECT date_trunc('hour', timezone('UTC', event_time)) AS h, count(DISTINCT query) AS n
  FROM alerts WHERE userid > 1 GROUP BY 1
)
SELECT spine.hour_start, coalesce(a.n, 0) AS alerted_queries FROM spine LEFT JOIN a ON a.h = spine.hour_start
"""

HOURLY_SPILLED_SERIES_SQL = f"""
WITH {_SPINE}, a AS (
  SELECT date_trunc('hour', timezone('UTC', start_time)) AS h, count(DISTINCT query) AS n
  FROM step_report
  WHERE is_diskbased = 't' AND (label LIKE 'hash%' OR label LIKE 'sort%' OR label LIKE 'aggr%') AND userid > 1
  GROUP BY 1
)
SELECT spine.hour_start, coalesce(a.n, 0) AS spilled_queries FROM spine LEFT JOIN a ON a.h = spine.hour_start
"""

HOURLY_QUEUE_WAIT_BY_QUEUE_SERIES_SQL = """
WITH w AS (
  SELECT *, CASE WHEN service_class BETWEEN 1 AND 13 THEN service_class END AS cls
  FROM (SELECT DISTINCT * FROM queue_log) x
  WHERE total_queue_time > 0 AND queue_start_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00'
    AND queue_start_time < TIMESTAMPTZ '2026-11-15 00:00:00+00'
)
SELECT date_trunc('hour', timezone('UTC', queue_start_time)) AS hour_start, CAST(cls AS INTEGER) AS wlm_queue_id,
       CAST(sum(total_queue_time) AS DOUBLE) / 1000000.0 AS queue_sec
FROM w WHERE cls IS NULL OR cls > 4
GROUP BY 1, 2
"""

HOURLY_SPILLS_BY_QUEUE_SERIES_SQL = """
WITH s AS (
  SELECT DISTINCT date_trunc('hour', timezone('UTC', start_time)) AS h, query FROM step_report
  WHERE is_diskbased = 't' AND (label LIKE 'hash%' OR label LIKE 'sort%' OR label LIKE 'aggr%') AND userid > 1
    AND start_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND start_time < TIMESTAMPTZ '2026-11-15 00:00:00+00'
)
SELECT s.h AS hour_start, w.service_class AS wlm_queue_id, count(DISTINCT s.query) AS spilled_queries
FROM s JOIN queue_log w ON w.query = s.query
GROUP BY 1, 2
"""

HOURLY_RUNTIME_BY_QUEUE_SERIES_SQL = """
WITH w AS (
  SELECT date_trunc('hour', timezone('UTC', queue_start_time)) AS h, service_class,
         epoch_us(exec_end_time) // 1000 - epoch_us(queue_start_time) // 1000 AS d
  FROM (SELECT DISTINCT * FROM queue_log) x
  WHERE userid <> 1 AND queue_start_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00'
    AND queue_start_time < TIMESTAMPTZ '2026-11-15 00:00:00+00'
)
SELECT h AS hour_start, service_class AS wlm_queue_id, CAST(max(d) AS DOUBLE) / 1000.0 AS max_sec,
       CAST(CASE WHEN count(d) > 0 THEN trunc(CAST(sum(d) AS HUGEINT) / count(d)) END AS DOUBLE) / 1000.0 AS avg_sec
FROM w GROUP BY 1, 2
"""

HOURLY_QUERIES_BY_QUEUE_SERIES_SQL = """
SELECT date_trunc('hour', timezone('UTC', queue_start_time)) AS hour_start, service_class AS wlm_queue_id,
       count(DISTINCT query) AS queries
FROM queue_log
WHERE userid <> 1 AND queue_start_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00'
  AND queue_start_time < TIMESTAMPTZ '2026-11-15 00:00:00+00'
GROUP BY 1, 2
"""
