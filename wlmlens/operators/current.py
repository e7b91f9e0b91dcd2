"""Current-state metrics.

They describe one snapshot of the warehouse's live state (running
statements, locks, open transactions, plans) and so have no time window.
Each returns one row, except ``missing_statistics`` which lists texts.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wlmlens.functions import timeutil as tu
from wlmlens.session import use_utc
from wlmlens.sources import drop_repeats, load, read_telemetry
from wlmlens.sources.telemetry import Source


def running_queries(active_queries: DataFrame) -> DataFrame:
    """Count user statements (``userid > 1``) whose status is ``Running``."""
    return active_queries.where((F.col("status") == "Running") & (F.col("userid") > 1)).agg(
        F.count(F.lit(1)).alias("current_queries_running")
    )


def ungranted_locks(transactions: DataFrame, self_pid: int | None = None) -> DataFrame:
    """Count lock requests not yet granted, leaving out the collector's own session."""
    cond = F.col("granted") == "f"
    if self_pid is not None:
        cond = cond & (F.col("pid") != F.lit(self_pid))
    return transactions.where(cond).agg(
        F.count(F.lit(1)).alias("current_ungranted_locks_on_resources")
    )


def open_transactions(transactions: DataFrame, self_pid: int | None = None) -> DataFrame:
    """Count transactions holding a transaction-id lock, leaving out the collector's session."""
    cond = F.col("lockable_object_type") == "transactionid"
    if self_pid is not None:
        cond = cond & (F.col("pid") != F.lit(self_pid))
    return transactions.where(cond).agg(F.count(F.lit(1)).alias("current_transaction_count"))


def vacuum_in_progress(transactions: DataFrame, vacuum_log: DataFrame) -> DataFrame:
    """1 when the latest vacuum transaction is still open, else 0 (0 for an empty log).

    The latest vacuum xid is a one-row global aggregate, so it is broadcast
    to the transactions scan; nothing comes back to the driver.
    """
    latest = vacuum_log.agg(F.max("xid").alias("latest_xid"))
    live = transactions.select("xid").join(
        F.broadcast(latest), F.col("xid") == F.col("latest_xid"), "inner"
    )
    return live.agg(
        F.when(F.count(F.lit(1)) > 0, F.lit(1)).otherwise(F.lit(0)).alias(
            "current_is_vacuum_in_process"
        )
    )


def missing_statistics(plan_nodes: DataFrame, exclude: str = "auto_health_check_") -> DataFrame:
    """Plan node texts reporting tables without planner statistics.

    Grouped on the full text, then trimmed and cut to 100 characters, so
    output rows may repeat.  Sorted descending.
    """
    node = F.col("plannode")
    texts = (
        plan_nodes.select("plannode")
        .where(node.contains("missing statistics") & ~node.contains(exclude))
        .distinct()
    )
    return texts.select(
        F.substring(F.trim(node), 1, 100).alias("missingstats_plan_node")
    ).orderBy(F.col("missingstats_plan_node").desc())


def statements_running_at(query_log: DataFrame, as_of: datetime | str = tu.DEFAULT_AS_OF) -> DataFrame:
    """Distinct user statements running at ``as_of``: started by then, not yet ended."""
    at = tu.ts_lit(as_of)
    running = query_log.where(
        (F.col("starttime") <= at)
        & (F.col("endtime").isNull() | (F.col("endtime") > at))
        & (F.col("userid") > 1)
    )
    return running.agg(F.countDistinct("query").alias("current_queries_running"))


def long_running_at(
    query_log: DataFrame, as_of: datetime | str = tu.DEFAULT_AS_OF, min_minutes: int = 30
) -> DataFrame:
    """User statements still running at ``as_of`` that started ``min_minutes`` or more before it.

    Stuck or runaway statements, longest first: query, user, database and
    the first 80 characters of the text (trailing blanks removed), with the
    start and the seconds run so far.
    """
    at = tu.ts_lit(as_of)
    cutoff = tu.ts_lit(tu.utc(as_of) - timedelta(minutes=min_minutes))
    rows = query_log.where(
        (F.col("starttime") <= cutoff)
        & (F.col("endtime").isNull() | (F.col("endtime") > at))
        & (F.col("userid") > 1)
    ).select("query", "userid", "database", "querytxt", "starttime")
    return drop_repeats(rows, "query_log").select(
        "query",
        "userid",
        F.trim("database").alias("database"),
        F.rtrim(F.substring("querytxt", 1, 80)).alias("text"),
        "starttime",
        tu.exact_seconds(F.col("starttime"), at).alias("running_sec"),
    ).orderBy(F.col("running_sec").desc(), F.col("query").asc())


# Jobs over a telemetry source ------------------------------------------------


def missing_statistics_job(spark: SparkSession, source: Source) -> DataFrame:
    """Plan node texts reporting tables without planner statistics."""
    use_utc(spark)
    return missing_statistics(read_telemetry(spark, source, "plan_nodes"))


def statements_running_at_job(
    spark: SparkSession, source: Source, as_of: datetime | str = tu.DEFAULT_AS_OF
) -> DataFrame:
    """Distinct user statements running at ``as_of``: started by then, not yet ended."""
    use_utc(spark)
    df = load(spark, source, "query_log", ["query", "userid", "starttime", "endtime"])
    return statements_running_at(df, as_of)


def long_running_at_job(spark: SparkSession, source: Source, as_of: datetime | str = tu.DEFAULT_AS_OF) -> DataFrame:
    """User statements still running at ``as_of`` that started 30 minutes or more before it."""
    use_utc(spark)
    return long_running_at(read_telemetry(spark, source, "query_log"), as_of)


# Reference SQL (DuckDB) over the telemetry tables, for the default parameters.

STATEMENTS_RUNNING_AT_SQL = """
SELECT count(DISTINCT query) AS current_queries_running
FROM query_log
WHERE starttime <= TIMESTAMPTZ '2026-11-14 15:00:00+00'
  AND (endtime IS NULL OR endtime > TIMESTAMPTZ '2026-11-14 15:00:00+00')
  AND userid > 1
"""

LONG_RUNNING_AT_SQL = """
SELECT DISTINCT query, userid, trim(database) AS database, rtrim(substring(querytxt, 1, 80)) AS text,
       timezone('UTC', starttime) AS starttime,
       (epoch_us(TIMESTAMPTZ '2026-11-14 15:00:00+00') - epoch_us(starttime)) / 1000000.0 AS running_sec
FROM query_log
WHERE starttime <= TIMESTAMPTZ '2026-11-14 14:30:00+00'
  AND (endtime IS NULL OR endtime > TIMESTAMPTZ '2026-11-14 15:00:00+00') AND userid > 1
"""
