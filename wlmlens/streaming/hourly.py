"""Structured Streaming jobs that keep the hourly metrics current.

Each metric is one transform that works on a streaming or a batch
DataFrame.  On a stream it sets an event-time watermark (rows may come up
to six hours late), removes exact repeats with state that expires with the
watermark, and aggregates per UTC hour in append mode, so each hour is
written once, when it can no longer change.  Distinct counts are a first
aggregation per (hour, statement) chained into a count per hour, so no
state row holds a whole hour's set of statements.  The sink is a Parquet folder
with Spark's exactly-once file-sink log, and progress lives in a checkpoint,
so a stopped job restarts where it stopped without losing or repeating rows.

A finite input (a backfill, a test) ends with the last hours still open.
``run_to_end`` then closes them: the same transform in batch mode over only
the rows after the last emitted hour, so the result equals the batch answer
without aggregating the whole input again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wlmlens.functions import timeutil as tu
from wlmlens.functions.text import alert_kind, is_spill_step
from wlmlens.session import path_exists, scratch_path, use_utc
from wlmlens.sources.telemetry import read_telemetry, read_telemetry_stream

#: A watermark drops rows at its very moment, so that it lies just beyond six hours.
LATENESS = "6 hours 1 second"
HOUR = "1 hour"


def _hour(col: str) -> Column:
    return F.window(col, HOUR)


def _watermarked(df: DataFrame, col: str, delay: str) -> DataFrame:
    return df.withWatermark(col, delay) if df.isStreaming else df


def _unique(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Drop repeats; on a stream the seen keys are kept only within the watermark."""
    if df.isStreaming:
        return df.dropDuplicatesWithinWatermark(keys) if keys else df.dropDuplicatesWithinWatermark()
    return df.dropDuplicates(keys) if keys else df.distinct()


def _mean_ms(d: str = "d") -> Column:
    return tu.truncated_mean(F.sum(d), F.count(d)) / 1000.0


def query_runtime_hourly(query_log: DataFrame, delay: str = LATENESS) -> DataFrame:
    """Per UTC hour of start: longest and mean run time (s) of non-system statements."""
    rows = _unique(_watermarked(query_log.where(F.col("userid") != 1), "starttime", delay), ["query"])
    return (
        rows.withColumn("d", tu.millis_between("starttime", "endtime"))
        .groupBy(_hour("starttime").alias("w"))
        .agg((F.max("d") / 1000.0).alias("max_sec"), _mean_ms().alias("avg_sec"))
        .select(F.col("w.start").alias("hour_start"), "max_sec", "avg_sec")
    )


def queue_wait_hourly(queue_log: DataFrame, delay: str = LATENESS) -> DataFrame:
    """Per UTC hour of queue entry: total seconds waited (waits above 0 only)."""
    rows = _unique(
        _watermarked(queue_log.where(F.col("total_queue_time") > 0), "queue_start_time", delay), ["query"]
    )
    return (
        rows.groupBy(_hour("queue_start_time").alias("w"))
        .agg((F.sum("total_queue_time") / 1_000_000.0).alias("queue_sec"))
        .select(F.col("w.start").alias("hour_start"), "queue_sec")
    )


def _distinct_per_hour(rows: DataFrame, event_col: str, keys: list[str], out: str) -> DataFrame:
    """Distinct ``query`` values per UTC hour (and ``keys``), without a set per hour.

    First one row per (hour, keys, query), whose state is spread by query;
    then those rows are counted per (hour, keys), a second aggregation
    chained on the first one's window time.
    """
    per_query = rows.groupBy(_hour(event_col).alias("w"), *keys, "query").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_query.groupBy(F.window(F.window_time("w"), HOUR).alias("w"), *keys)
        .agg(F.count(F.lit(1)).alias(out))
        .select(F.col("w.start").alias("hour_start"), *keys, out)
    )


def alerted_queries_hourly(alerts: DataFrame, delay: str = LATENESS) -> DataFrame:
    """Per UTC hour: exact distinct user queries alerted."""
    rows = _watermarked(alerts.where(F.col("userid") > 1), "event_time", delay)
    return _distinct_per_hour(rows, "event_time", [], "alerted_queries")


def spilled_queries_hourly(step_report: DataFrame, delay: str = LATENESS) -> DataFrame:
    """Per UTC hour: exact distinct user queries with a spilled hash, sort or aggregate step."""
    rows = _watermarked(step_report.where(is_spill_step()), "start_time", delay)
    return _distinct_per_hour(rows, "start_time", [], "spilled_queries")


def runtime_by_queue_hourly(queue_log: DataFrame, delay: str = LATENESS) -> DataFrame:
    """Per UTC hour and queue: longest and mean queue-plus-execution time (s), non-system users."""
    rows = _unique(_watermarked(queue_log.where(F.col("userid") != 1), "queue_start_time", delay), ["query"])
    return (
        rows.withColumn("d", tu.millis_between("queue_start_time", "exec_end_time"))
        .groupBy(_hour("queue_start_time").alias("w"), F.col("service_class").alias("wlm_queue_id"))
        .agg((F.max("d") / 1000.0).alias("max_sec"), _mean_ms().alias("avg_sec"))
        .select(F.col("w.start").alias("hour_start"), "wlm_queue_id", "max_sec", "avg_sec")
    )


def queries_by_queue_hourly(queue_log: DataFrame, delay: str = LATENESS) -> DataFrame:
    """Per UTC hour and queue: exact distinct statements entering the queue, non-system users."""
    rows = _watermarked(queue_log.where(F.col("userid") != 1), "queue_start_time", delay)
    rows = rows.withColumn("wlm_queue_id", F.col("service_class"))
    return _distinct_per_hour(rows, "queue_start_time", ["wlm_queue_id"], "queries")


def alert_kinds_hourly(alerts: DataFrame, delay: str = LATENESS) -> DataFrame:
    """Per UTC hour and alert kind: distinct alert rows and distinct queries.

    Exact repeats are dropped with state that expires with the watermark;
    rows are then counted per (hour, kind, query), and those per (hour, kind).
    """
    rows = _unique(_watermarked(alerts, "event_time", delay)).withColumn("kind", alert_kind("event"))
    per_query = rows.groupBy(_hour("event_time").alias("w"), "kind", "query").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_query.groupBy(F.window(F.window_time("w"), HOUR).alias("w"), "kind")
        .agg(F.sum("n").alias("alerts"), F.count(F.lit(1)).alias("queries"))
        .select(F.col("w.start").alias("hour_start"), "kind", "alerts", "queries")
    )


@dataclass(frozen=True)
class HourlyStream:
    """A streaming hourly metric: its table, event-time column and transform."""

    table: str
    event_col: str
    transform: Callable[[DataFrame], DataFrame]


STREAMS = {
    "query_runtime": HourlyStream("query_log", "starttime", query_runtime_hourly),
    "queue_wait": HourlyStream("queue_log", "queue_start_time", queue_wait_hourly),
    "alerted_queries": HourlyStream("alerts", "event_time", alerted_queries_hourly),
    "spilled_queries": HourlyStream("step_report", "start_time", spilled_queries_hourly),
    "runtime_by_queue": HourlyStream("queue_log", "queue_start_time", runtime_by_queue_hourly),
    "queries_by_queue": HourlyStream("queue_log", "queue_start_time", queries_by_queue_hourly),
    "alert_kinds": HourlyStream("alerts", "event_time", alert_kinds_hourly),
}


def hourly_stream(stream: DataFrame, metric: str, watermark: str = LATENESS) -> DataFrame:
    """The streaming DataFrame of one hourly metric, in append mode."""
    return STREAMS[metric].transform(stream, watermark)


def start_stream(
    spark: SparkSession,
    source: str,
    metric: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the hourly metric's stream into a Parquet sink; returns the StreamingQuery."""
    spec = STREAMS[metric]
    stream = read_telemetry_stream(spark, source, spec.table, max_files_per_trigger)
    writer = (
        spec.transform(stream).writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)


def close_open_hours(spark: SparkSession, source: str, metric: str, sink: str) -> DataFrame:
    """Sink rows plus the hours still open at the end of input, computed in batch mode.

    The stream emits a window once the watermark passes its end, so the
    emitted hours are exactly those up to the latest one in the sink; the
    transform runs in batch mode over the rows after it only.
    """
    spec = STREAMS[metric]
    rows = read_telemetry(spark, source, spec.table)
    if not path_exists(spark, sink):
        return spec.transform(rows)
    emitted = spark.read.parquet(sink)
    last = emitted.agg(F.max("hour_start")).first()[0]
    if last is not None:
        # a literal bound, so it reaches the scan as a pushed filter
        rows = rows.where(F.col(spec.event_col) >= tu.ts_lit(last) + F.expr("INTERVAL 1 HOUR"))
    return emitted.unionByName(spec.transform(rows))


def run_to_end(
    spark: SparkSession,
    source: str,
    metric: str,
    sink: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process all available input through the stream, then close the open hours."""
    use_utc(spark)
    sink = sink or scratch_path(spark, f"stream-{metric}")
    checkpoint = checkpoint or sink + "-checkpoint"
    query = start_stream(spark, source, metric, sink, checkpoint, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return close_open_hours(spark, source, metric, sink)


def _job(metric: str):
    def run(spark: SparkSession, source: str) -> DataFrame:
        return run_to_end(spark, source, metric)

    run.__name__ = f"stream_{metric}_job"
    run.__doc__ = STREAMS[metric].transform.__doc__
    return run


stream_query_runtime_job = _job("query_runtime")
stream_queue_wait_job = _job("queue_wait")
stream_alerted_queries_job = _job("alerted_queries")
stream_spilled_queries_job = _job("spilled_queries")
stream_runtime_by_queue_job = _job("runtime_by_queue")
stream_queries_by_queue_job = _job("queries_by_queue")
stream_alert_kinds_hourly_job = _job("alert_kinds")


# Reference SQL (DuckDB): the answer once all input is processed.

STREAM_QUERY_RUNTIME_SQL = """
WITH q AS (
  SELECT date_trunc('hour', timezone('UTC', starttime)) AS h,
         epoch_us(endtime) // 1000 - epoch_us(starttime) // 1000 AS d
  FROM (SELECT DISTINCT * FROM query_log) x WHERE userid <> 1
)
SELECT h AS hour_start, CAST(max(d) AS DOUBLE) / 1000.0 AS max_sec,
       CAST(CASE WHEN count(d) > 0 THEN trunc(CAST(sum(d) AS HUGEINT) / count(d)) END AS DOUBLE) / 1000.0 AS avg_sec
FROM q GROUP BY h
"""

STREAM_QUEUE_WAIT_SQL = """
SELECT date_trunc('hour', timezone('UTC', queue_start_time)) AS hour_start,
       CAST(sum(total_queue_time) AS DOUBLE) / 1000000.0 AS queue_sec
FROM (SELECT DISTINCT * FROM queue_log) x WHERE total_queue_time > 0 GROUP BY 1
"""

STREAM_ALERTED_QUERIES_SQL = """
SELECT date_trunc('hour', timezone('UTC', event_time)) AS hour_start, count(DISTINCT query) AS alerted_queries
FROM alerts WHERE userid > 1 GROUP BY 1
"""

STREAM_SPILLED_QUERIES_SQL = """
SELECT date_trunc('hour', timezone('UTC', start_time)) AS hour_start, count(DISTINCT query) AS spilled_queries
FROM step_report
WHERE is_diskbased = 't' AND (label LIKE 'hash%' OR label LIKE 'sort%' OR label LIKE 'aggr%') AND userid > 1
GROUP BY 1
"""

STREAM_RUNTIME_BY_QUEUE_SQL = """
WITH w AS (
  SELECT date_trunc('hour', timezone('UTC', queue_start_time)) AS h, service_class,
         epoch_us(exec_end_time) // 1000 - epoch_us(queue_start_time) // 1000 AS d
  FROM (SELECT DISTINCT * FROM queue_log) x WHERE userid <> 1
)
SELECT h AS hour_start, service_class AS wlm_queue_id, CAST(max(d) AS DOUBLE) / 1000.0 AS max_sec,
       CAST(CASE WHEN count(d) > 0 THEN trunc(CAST(sum(d) AS HUGEINT) / count(d)) END AS DOUBLE) / 1000.0 AS avg_sec
FROM w GROUP BY 1, 2
"""

STREAM_QUERIES_BY_QUEUE_SQL = """
SELECT date_trunc('hour', timezone('UTC', queue_start_time)) AS hour_start, service_class AS wlm_queue_id,
       count(DISTINCT query) AS queries
FROM queue_log WHERE userid <> 1 GROUP BY 1, 2
"""

STREAM_ALERT_KINDS_HOURLY_SQL = """
SELECT date_trunc('hour', timezone('UTC', event_time)) AS hour_start, trim(split_part(event, ':', 1)) AS kind,
       count(*) AS alerts, count(DISTINCT query) AS queries
FROM (SELECT DISTINCT * FROM alerts) a GROUP BY 1, 2
"""
