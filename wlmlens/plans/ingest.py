"""Loading raw logs into clean, deduplicated tables.

Clean tables are Parquet partitioned by ``start_date`` (the UTC date of the
row's start).  New rows are appended beside the stored ones and become visible in one
step; of rows with one key, readers take the newest.  So a merge never rewrites a day,
and a job stopped half way leaves the table as it was.  A day with many appended parts
is compacted on the way.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wlmlens.functions import timeutil as tu
from wlmlens.plans.versions import VersionedTable
from wlmlens.schemas import TELEMETRY_SCHEMAS
from wlmlens.session import scratch_path, use_utc
from wlmlens.sources import drop_repeats, read_telemetry
from wlmlens.sources.telemetry import Source

QUERY_LOG_COLUMNS = [
    "userid", "query", "label", "xid", "pid", "database", "querytxt", "starttime", "endtime", "aborted",
]
CLEAN_QUERY_COLUMNS = [
    "query", "userid", "xid", "pid", "label", "database", "querytxt", "starttime", "endtime", "aborted",
]
STEP_COLUMNS = [
    "userid", "query", "slice", "segment", "step", "starttime", "endtime", "rows", "bytes",
    "perm_table_name", "type",
]


#: Parts of a day that merges leave before they make them one.
MOST_PARTS = 12


def clean_query_log(query_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split statements into (clean, quarantined).

    A row is impossible when it ends before it starts; such rows go to
    quarantine.  Clean rows are deduplicated on ``query``, with trailing
    spaces removed from ``database`` and ``querytxt``, and get ``start_date``.
    """
    bad = F.coalesce(F.col("endtime") < F.col("starttime"), F.lit(False))
    quarantined = query_log.where(bad)
    clean = drop_repeats(query_log.where(~bad), "query_log").select(
        "query", "userid", "xid", "pid", "label",
        F.rtrim("database").alias("database"),
        F.rtrim("querytxt").alias("querytxt"),
        "starttime", "endtime", "aborted",
        tu.utc_date("starttime").alias("start_date"),
    )
    return clean, quarantined


def ingest_query_log(
    spark: SparkSession, source: Source, target: str, quarantine: str
) -> DataFrame:
    """Load the statement log into a clean table at ``target``; impossible rows go to ``quarantine``."""
    clean, quarantined = clean_query_log(read_telemetry(spark, source, "query_log"))
    table = merge_rows(clean, target, ["query"])
    merge_statements(quarantined, quarantine)
    return table.read_newest(["query"]).select(*CLEAN_QUERY_COLUMNS, "start_date")


def clean_scan_steps(scan_steps: DataFrame) -> DataFrame:
    """One row per (query, slice, segment, step); table names without trailing blanks; bad times flagged."""
    return drop_repeats(scan_steps.select(*STEP_COLUMNS), "scan_steps").select(
        *[F.rtrim(c).alias(c) if c == "perm_table_name" else F.col(c) for c in STEP_COLUMNS],
        tu.utc_date("starttime").alias("start_date"),
        F.coalesce(F.col("endtime") < F.col("starttime"), F.lit(False)).alias("bad_time"),
    )


def ingest_scan_steps(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Load the scan step log into a clean table at ``target``, partitioned by start date."""
    steps = clean_scan_steps(read_telemetry(spark, source, "scan_steps"))
    keys = ["query", "slice", "segment", "step"]
    return merge_rows(steps, target, keys).read_newest(keys).select(*STEP_COLUMNS, "start_date", "bad_time")


# Keyed upsert ----------------------------------------------------------------

STATEMENTS = T.StructType([*TELEMETRY_SCHEMAS["query_log"].fields, T.StructField("start_date", T.DateType())])


def merge_rows(
    rows: DataFrame, target: str, keys: list[str], marks: Mapping[str, str] | None = None
) -> VersionedTable:
    """Upsert ``rows`` (with ``start_date``, one row per key) into the table at ``target`` by ``keys``.

    Only the new rows are written.  ``marks`` are noted with the table in the same step.
    """
    table = VersionedTable(rows.sparkSession, target, rows.schema, ["start_date"])
    done = table.write(rows, marks=marks)
    full = {p for p, parts in done.parts.items() if len(parts) > MOST_PARTS}
    if full:
        table.compact(lambda values: f"start_date={values['start_date']}" in full, unique=keys)
    return table


def merge_statements(
    batch: DataFrame, target: str, marks: Mapping[str, str] | None = None
) -> VersionedTable:
    """Upsert ``batch`` into the statement table at ``target``, keyed by ``query``.

    A statement's key fixes its start date.  Merging a batch again, or batches in another order,
    gives the same table.
    """
    rows = drop_repeats(batch.select(*QUERY_LOG_COLUMNS), "query_log").withColumn(
        "start_date", tu.utc_date("starttime")
    )
    return merge_rows(rows, target, ["query"], marks)


def read_statements(spark: SparkSession, target: str) -> DataFrame:
    """The statement table at ``target``, one row per statement."""
    return VersionedTable(spark, target, STATEMENTS, ["start_date"]).read_newest(["query"]).select(*QUERY_LOG_COLUMNS)


def _on_day(column: str, day: date) -> Column:
    """Rows of a UTC day, as a range that the Parquet scan can skip by."""
    start = datetime.combine(day, time(), timezone.utc)
    return (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(start + timedelta(days=1)))


def upsert_query_log_batches(
    spark: SparkSession,
    query_log: DataFrame,
    target: str,
    batch_dates: Iterable[date] | None = None,
    rerun_whole: bool = True,
    run: str | None = None,
) -> DataFrame:
    """Merge the statement log into ``target`` day by day, in date order, then once more whole.

    Each merged batch is noted with the table under the name ``run``, so
    a run that stopped and is started again by that name resumes at the first
    unmerged batch.  A run without a name, or with a new one, merges every row:
    late rows and later end times of dates already loaded too.  Returns the target table.
    """
    day = tu.utc_date("starttime")
    if batch_dates is None:
        batch_dates = [r[0] for r in query_log.select(day.alias("d")).distinct().orderBy("d").collect()]
    name = f"upsert {run or os.urandom(6).hex()}"
    done = VersionedTable(spark, target, STATEMENTS, ["start_date"]).state().marks.get(name, "")
    for d in sorted(batch_dates):
        if d.isoformat() > done:
            merge_statements(query_log.where(_on_day("starttime", d)), target, {name: d.isoformat()})
    if rerun_whole and done != "whole":
        merge_statements(query_log, target, {name: "whole"})
    return read_statements(spark, target)


# Jobs over a telemetry source ------------------------------------------------


def query_log_ingest_job(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Load the statement log into a clean table at ``target``; impossible rows go to ``quarantine``."""
    use_utc(spark)
    target = target or scratch_path(spark, "query_log_clean")
    return ingest_query_log(spark, source, target, target + "-quarantine")


def step_logs_ingest_job(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Load the scan step log into a clean table at ``target``, partitioned by start date."""
    use_utc(spark)
    return ingest_scan_steps(spark, source, target or scratch_path(spark, "scan_steps_clean"))


def query_log_upsert_job(
    spark: SparkSession, source: Source, target: str | None = None, run: str | None = None
) -> DataFrame:
    """Merge the statement log into ``target`` day by day, in date order, then once more whole.

    Started again with the same ``run`` name after a stop, it goes on at the first unmerged day.
    """
    use_utc(spark)
    target = target or scratch_path(spark, "query_log_merged")
    return upsert_query_log_batches(spark, read_telemetry(spark, source, "query_log"), target, run=run)


# Reference SQL (DuckDB) over the telemetry tables.

QUERY_LOG_INGEST_SQL = """
SELECT DISTINCT query, userid, xid, pid, label, rtrim(database) AS database, rtrim(querytxt) AS querytxt,
       timezone('UTC', starttime) AS starttime, timezone('UTC', endtime) AS endtime, aborted,
       CAST(timezone('UTC', starttime) AS DATE) AS start_date
FROM query_log WHERE endtime IS NULL OR endtime >= starttime
"""

QUERY_LOG_UPSERT_SQL = """
SELECT DISTINCT userid, query, label, xid, pid, database, querytxt,
       timezone('UTC', starttime) AS starttime, timezone('UTC', endtime) AS endtime, aborted
FROM query_log
"""

STEP_LOGS_INGEST_SQL = """
SELECT DISTINCT userid, query, slice, segment, step, timezone('UTC', starttime) AS starttime,
       timezone('UTC', endtime) AS endtime, rows, bytes, rtrim(perm_table_name) AS perm_table_name, type,
       CAST(timezone('UTC', starttime) AS DATE) AS start_date, coalesce(endtime < starttime, false) AS bad_time
FROM scan_steps
"""
