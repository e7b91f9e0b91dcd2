"""Streaming ingest of the statement log and per-user activity sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wlmlens.functions import timeutil as tu
from wlmlens.plans.ingest import merge_statements, read_statements
from wlmlens.session import path_exists, scratch_path, use_utc
from wlmlens.sources.telemetry import read_telemetry, read_telemetry_stream
from wlmlens.streaming.hourly import LATENESS, _watermarked

SESSION_GAP_MINUTES = 30


def stream_query_log_dedup(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge each statement once into the table at ``target``.

    Every micro-batch is merged by key, so neither a statement nor its repeats
    can come too late, and a batch that is run again after a restart changes
    nothing.  A batch writes only its own rows.  Returns the table once the available input is done.
    """
    use_utc(spark)
    stream = read_telemetry_stream(spark, source, "query_log", max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda rows, _: merge_statements(rows, target))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return read_statements(spark, target)


def session_parts(query_log: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES, delay: str = LATENESS) -> DataFrame:
    """Per user and UTC hour, the parts of sessions that lie in it.

    Each hour of a user is grouped by itself, so a user with very many statements is spread over many tasks.
    A part ends ``gap_minutes`` after its last statement's start, and a statement that
    starts at this very moment opens the next one.  (Session windows merge when one starts as
    another ends, so their gap is a microsecond shorter.)  Repeated rows
    share their start, so they always lie in one part; statements are
    counted as a set.  On a stream, windows are kept in state and
    emitted once the watermark passes their end.
    """
    rows = _watermarked(query_log.select("userid", "query", "starttime"), "starttime", delay)
    gap = F.session_window("starttime", f"{gap_minutes * 60_000_000 - 1} microseconds").alias("s")
    return (
        rows.groupBy("userid", tu.utc_hour("starttime").alias("hour"), gap)
        .agg(F.size(F.collect_set("query")).cast("long").alias("statements"))
        .select(
            "userid",
            "hour",
            F.col("s.start").alias("session_start"),
            (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
            "statements",
        )
    )


def join_parts(parts: DataFrame) -> DataFrame:
    """Sessions from their parts: a part goes on with the one before it if it starts before that one's end.

    A user has at most a few parts an hour, however many statements.
    """
    by_user = Window.partitionBy("userid").orderBy("session_start")
    opens = F.col("session_start") >= F.lag("session_end").over(by_user)
    numbered = parts.withColumn("opens", F.coalesce(opens, F.lit(True)).cast("int")).withColumn("n", F.sum("opens").over(by_user))
    return numbered.groupBy("userid", "n").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("statements").alias("statements"),
    ).drop("n")


def user_sessions(query_log: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per user, sessions of statements split by ``gap_minutes`` of idle time between starts."""
    return join_parts(session_parts(query_log, gap_minutes))


def close_open_sessions(spark: SparkSession, source: str, sink: str) -> DataFrame:
    """The sessions of all input: the emitted parts and those still open at its end, joined.

    What is open of a user's hour are the statements that start at or after the end of
    its last emitted part, so only those rows are grouped again in batch mode.
    """
    rows = read_telemetry(spark, source, "query_log")
    if not path_exists(spark, sink):
        return user_sessions(rows)
    emitted = spark.read.parquet(sink)
    last_end = emitted.groupBy("userid", "hour").agg(F.max("session_end").alias("last_end"))
    tail = rows.withColumn("hour", tu.utc_hour("starttime")).join(last_end, ["userid", "hour"], "left").where(
        F.col("last_end").isNull() | (F.col("starttime") >= F.col("last_end"))
    )
    return join_parts(emitted.unionByName(session_parts(tail)))


def stream_user_sessions(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sessionise the statement stream: parts of sessions go to ``sink``; at end of input they are joined."""
    use_utc(spark)
    stream = read_telemetry_stream(spark, source, "query_log", max_files_per_trigger)
    query = (
        session_parts(stream).writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink)
    )
    query.awaitTermination()
    return close_open_sessions(spark, source, sink)


def stream_query_log_dedup_job(spark: SparkSession, source: str) -> DataFrame:
    """Stream the statement log into a clean table, each statement once."""
    target = scratch_path(spark, "query_log_stream")
    return stream_query_log_dedup(spark, source, target, target + "-checkpoint")


def stream_user_sessions_job(spark: SparkSession, source: str) -> DataFrame:
    """Stream the statement log into per-user activity sessions split by 30 idle minutes."""
    sink = scratch_path(spark, "user_sessions")
    return stream_user_sessions(spark, source, sink, sink + "-checkpoint")


# Reference SQL (DuckDB): the answer once all input is processed.

STREAM_QUERY_LOG_DEDUP_SQL = """
SELECT DISTINCT userid, query, label, xid, pid, database, querytxt,
       timezone('UTC', starttime) AS starttime, timezone('UTC', endtime) AS endtime, aborted
FROM query_log
"""

STREAM_USER_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT userid, query, starttime FROM query_log),
g AS (
  SELECT *, CASE WHEN lag(starttime) OVER (PARTITION BY userid ORDER BY starttime) IS NULL
                   OR starttime >= lag(starttime) OVER (PARTITION BY userid ORDER BY starttime) + INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS new_session
  FROM s
), n AS (SELECT *, sum(new_session) OVER (PARTITION BY userid ORDER BY starttime, query) AS sid FROM g)
SELECT userid, timezone('UTC', min(starttime)) AS session_start,
       timezone('UTC', max(starttime) + INTERVAL 30 MINUTE) AS session_end, count(DISTINCT query) AS statements
FROM n GROUP BY userid, sid
"""
