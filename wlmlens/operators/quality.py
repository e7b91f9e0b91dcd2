"""Validation report over the statement, queue and scan logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wlmlens.sources.telemetry import table_job

TIMES = {
    "query_log": ("starttime", "endtime"),
    "queue_log": ("queue_start_time", "exec_end_time"),
    "scan_steps": ("starttime", "endtime"),
}


def _report(name: str, df: DataFrame, known_queries: DataFrame | None) -> DataFrame:
    """The five checks of one log as (source, check, n) rows, without joins."""
    start, end = TIMES[name]
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(end).isNull(), 1)).alias("null_end"),
        F.count(F.when(F.col(end) < F.col(start), 1)).alias("end_before_start"),
    ).selectExpr(
        f"'{name}' AS source",
        "stack(3, 'rows', rows, 'null_end', null_end, 'end_before_start', end_before_start) AS (check, n)",
    )
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(name).alias("source"), F.lit("distinct_rows").alias("check"), "n"
    )
    if known_queries is None:
        unknown = df.sparkSession.range(1).select(
            F.lit(name).alias("source"), F.lit("unknown_query").alias("check"), F.lit(0).cast("long").alias("n")
        )
    else:
        unknown = (
            df.select("query").join(known_queries, "query", "left_anti")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(name).alias("source"), F.lit("unknown_query").alias("check"), "n")
        )
    return counts.unionByName(distinct).unionByName(unknown)


def telemetry_quality_report(query_log: DataFrame, queue_log: DataFrame, scan_steps: DataFrame) -> DataFrame:
    """Per log and check: rows, repeated rows, missing end times, ends before starts and
    rows whose statement is unknown to the statement log, with their share of the rows.

    Each check is a one-row global aggregate; the results are stacked as
    rows and the shares come from a window over each log's five rows.
    """
    known = query_log.select("query").distinct()
    checks = (
        _report("query_log", query_log, None)
        .unionByName(_report("queue_log", queue_log, known))
        .unionByName(_report("scan_steps", scan_steps, known))
    )
    per_source = Window.partitionBy("source")
    rows = F.max(F.when(F.col("check") == "rows", F.col("n"))).over(per_source)
    return checks.select(
        "source",
        F.when(F.col("check") == "distinct_rows", F.lit("repeated_rows")).otherwise(F.col("check")).alias("check"),
        F.when(F.col("check") == "distinct_rows", rows - F.col("n")).otherwise(F.col("n")).alias("n"),
        rows.alias("rows"),
    ).select(
        "source", "check", "n",
        # an empty log has no shares, but for that of its rows
        F.when(F.col("check") == "rows", 1.0).otherwise(F.try_divide("n", "rows")).alias("share"),
    )

telemetry_quality_report_job = table_job(telemetry_quality_report, "query_log", "queue_log", "scan_steps")

TELEMETRY_QUALITY_REPORT_SQL = """
WITH known AS (SELECT DISTINCT query FROM query_log),
q AS (
  SELECT 'query_log' AS source, count(*) AS rows_, (SELECT count(*) FROM (SELECT DISTINCT * FROM query_log)) AS d,
         count(*) FILTER (WHERE endtime IS NULL) AS null_end, count(*) FILTER (WHERE endtime < starttime) AS ebs,
         0 AS unknown
  FROM query_log
), w AS (
  SELECT 'queue_log', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM queue_log)),
         count(*) FILTER (WHERE exec_end_time IS NULL), count(*) FILTER (WHERE exec_end_time < queue_start_time),
         count(*) FILTER (WHERE query NOT IN (SELECT query FROM known))
  FROM queue_log
), s AS (
  SELECT 'scan_steps', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM scan_steps)),
         count(*) FILTER (WHERE endtime IS NULL), count(*) FILTER (WHERE endtime < starttime),
         count(*) FILTER (WHERE query NOT IN (SELECT query FROM known))
  FROM scan_steps
), a AS (SELECT * FROM q UNION ALL SELECT * FROM w UNION ALL SELECT * FROM s)
SELECT source, c."check" AS "check", c.n, CAST(c.n AS DOUBLE) / rows_ AS share
FROM a, LATERAL (VALUES ('rows', rows_), ('repeated_rows', rows_ - d), ('null_end', null_end),
                        ('end_before_start', ebs), ('unknown_query', unknown)) AS c("check", n)
"""
