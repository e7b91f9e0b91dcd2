"""Statements and tables across all logs: profiles, lineage, tuning advice and queue replays."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wlmlens.functions import timeutil as tu
from wlmlens.functions.text import alert_kind
from wlmlens.sources import drop_repeats
from wlmlens.sources.telemetry import table_job

WORKTABLE = "Internal Worktable"
#: A statement that fills a table, up to the end of the table's name.
FILLS_TABLE = r"(?i)^\s*(?:insert\s+into|create\s+table)\s+([^\s(;]+)"


def _scanned_table() -> Column:
    """The scanned table's name without surrounding spaces; NULL for temporary data."""
    return F.nullif(F.trim("perm_table_name"), F.lit(WORKTABLE))


def statement_profiles(
    query_log: DataFrame,
    queue_log: DataFrame,
    scan_steps: DataFrame,
    dist_steps: DataFrame,
    bcast_steps: DataFrame,
    step_report: DataFrame,
    alerts: DataFrame,
) -> DataFrame:
    """One row per statement: run time, queue, data read and moved, spilled steps and alert kinds.

    Each log is reduced to one row per statement before it is joined.  Run
    times that are unknown or negative and unset waits are NULL; what a statement
    has no steps or alerts for is 0.
    """
    step = ["query", "segment", "slice", "step"]
    statements = drop_repeats(query_log.select("query", "userid", "starttime", "endtime", "aborted"), "query_log")
    queued = drop_repeats(queue_log.select("query", "service_class", "total_queue_time"), "queue_log")
    scans = (
        drop_repeats(scan_steps.select(*step, "rows", "bytes", _scanned_table().alias("name")), "scan_steps")
        .groupBy("query", "name").agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))
        .groupBy("query").agg(
            F.sum("rows").alias("scan_rows"), F.sum("bytes").alias("scan_bytes"), F.count("name").alias("scanned_tables")
        )
    )
    moved = (
        drop_repeats(dist_steps.select(*step, "bytes"), "dist_steps")
        .union(drop_repeats(bcast_steps.select(*step, "bytes"), "bcast_steps"))
        .groupBy("query").agg(F.sum("bytes").alias("moved_bytes"))
    )
    spilled = (
        drop_repeats(step_report.where("is_diskbased = 't'").select(*step), "step_report")
        .groupBy("query").agg(F.count(F.lit(1)).alias("spilled_steps"))
    )
    alerted = (
        alerts.select("query", alert_kind("event").alias("kind")).distinct()
        .groupBy("query").agg(F.count("kind").alias("alert_kinds"))
    )
    joined = statements
    for other in (queued, scans, moved, spilled, alerted):
        joined = joined.join(other, "query", "left")
    counts = ["scan_rows", "scan_bytes", "scanned_tables", "moved_bytes", "spilled_steps", "alert_kinds"]
    return joined.select(
        "query", "userid", "starttime", "aborted",
        F.when(F.col("endtime") >= F.col("starttime"), tu.exact_seconds("starttime", "endtime")).alias("run_sec"),
        "service_class",
        (F.nullif(F.col("total_queue_time"), F.lit(-1)) / 1e6).alias("queue_sec"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
    )


def table_lineage(query_log: DataFrame, scan_steps: DataFrame) -> DataFrame:
    """Which tables feed which: per (target, source) the statements that did and the last one's start.

    Targets come from the text of finished ``insert into`` and ``create table``
    statements, sources from what these scanned.  Names are compared in lower case and
    without schema.
    """
    name = F.translate(F.regexp_extract("querytxt", FILLS_TABLE, 1), '"', "")
    fills = drop_repeats(
        query_log.where((F.col("aborted") == 0) & F.col("querytxt").rlike(FILLS_TABLE)).select(
            "query", "starttime", F.lower(F.substring_index(name, ".", -1)).alias("target")
        ),
        "query_log",
    ).where("target <> ''")
    scanned = (
        scan_steps.select("query", F.lower(_scanned_table()).alias("source")).where("source is not null").distinct()
    )
    return (
        fills.join(scanned, "query")
        .where("target <> source")
        .groupBy("target", "source")
        .agg(F.count(F.lit(1)).alias("statements"), F.max("starttime").alias("last_run"))
    )


def table_tuning_report(
    table_info: DataFrame,
    scan_steps: DataFrame,
    alerts: DataFrame,
    vacuum_summary: DataFrame,
    query_log: DataFrame,
    as_of: datetime | str = tu.DEFAULT_AS_OF,
) -> DataFrame:
    """Per table: unused in the last seven days, or in need of a vacuum, a sort key or statistics.

    The advice follows from the week's optimizer alerts on steps that scanned the
    table; an alert about deleted rows counts only after the table's last vacuum.
    """
    end = tu.utc(as_of)
    week = (end - timedelta(days=7), end)
    name = F.trim("perm_table_name").alias("name")
    used = (
        scan_steps.where(tu.between("starttime", week)).select("query", name).distinct()
        .groupBy("name").agg(F.count(F.lit(1)).alias("queries"))
    )
    vacuums = vacuum_summary.select("xid", F.trim("table_name").alias("name")).distinct()
    vacuumed = (
        query_log.where(F.col("starttime") < tu.ts_lit(end)).select("xid", "starttime").join(vacuums, "xid")
        .groupBy("name").agg(F.max("starttime").alias("last_vacuum"))
    )
    alerted = (
        alerts.where((F.col("userid") > 1) & tu.between("event_time", week))
        .groupBy("query", "segment", alert_kind("event").alias("kind")).agg(F.max("event_time").alias("at"))
    )

    def latest(kind: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col("at")))

    advice = (
        scan_steps.select("query", "segment", name)
        .join(alerted.select("query", "segment").distinct(), ["query", "segment"], "left_semi").distinct()
        .join(alerted, ["query", "segment"])
        .groupBy("name").agg(
            latest("Scanned a large number of deleted rows").alias("deleted"),
            latest("Very selective query filter").alias("selective"),
            latest("Missing query planner statistics").alias("statistics"),
        )
    )
    tables = table_info.select("table_id", "schema", "table", "size", "sortkey1", F.trim("table").alias("name"))
    for other in (used, vacuumed, advice):
        tables = tables.join(other, "name", "left")
    return tables.select(
        "table_id", "schema", "table", "size",
        F.coalesce("queries", F.lit(0)).alias("queries"),
        "last_vacuum",
        F.col("queries").isNull().alias("unused"),
        (F.col("deleted").isNotNull() & F.coalesce(F.col("deleted") > F.col("last_vacuum"), F.lit(True))).alias("needs_vacuum"),
        (F.col("sortkey1").isNull() & F.col("selective").isNotNull()).alias("needs_sort_key"),
        F.col("statistics").isNotNull().alias("needs_statistics"),
    )


def queue_slots_whatif(run_archive: DataFrame, slots: Sequence[int] = (1, 2, 5, 10)) -> DataFrame:
    """Waits that each queue would have had with other numbers of slots.

    Every queue and UTC day is replayed by itself in order of arrival.  A day's
    statements are sorted by Spark and pass through the replay in batches: it holds only
    the taken slots, however many statements a day has.
    """
    runs = drop_repeats(
        run_archive.where("run_time >= 0").select("query", "service_class", "queue_start_time", "run_time"), "run_archive"
    ).select(
        "service_class", tu.utc_date("queue_start_time").alias("day"),
        F.unix_micros("queue_start_time").alias("arrival"), "query", "run_time",
    )

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, busy = None, {}
        for batch in batches:
            rows = []
            for queue, day, arrival, run_time in zip(
                batch["service_class"], batch["day"], batch["arrival"].tolist(), batch["run_time"].tolist()
            ):
                if (queue, day) != group:
                    group, busy = (queue, day), {n: [] for n in slots}
                for n, taken in busy.items():  # taken: when each slot in use is given back
                    start = arrival if len(taken) < n else max(arrival, heapq.heappop(taken))
                    heapq.heappush(taken, start + run_time)
                    rows.append((queue, n, start - arrival))
            waits = pd.DataFrame(rows, columns=["service_class", "slots", "wait"])
            yield waits.groupby(["service_class", "slots"], as_index=False).agg(
                statements=("wait", "size"), waited=("wait", lambda w: (w > 0).sum()), total=("wait", "sum"), longest=("wait", "max")
            )

    waits = (
        runs.repartition("service_class", "day").sortWithinPartitions("service_class", "day", "arrival", "query")
        .mapInPandas(replay, "service_class int, slots int, statements long, waited long, total long, longest long")
    )
    return waits.groupBy("service_class", "slots").agg(
        F.sum("statements").alias("statements"),
        F.sum("waited").alias("waited"),
        (F.sum("total") / F.sum("statements") / 1e6).alias("mean_wait_sec"),
        (F.max("longest") / 1e6).alias("max_wait_sec"),
    )


statement_profiles_job = table_job(
    statement_profiles, "query_log", "queue_log", "scan_steps", "dist_steps", "bcast_steps", "step_report", "alerts"
)
table_lineage_job = table_job(table_lineage, "query_log", "scan_steps")
table_tuning_report_job = table_job(
    table_tuning_report, "table_info", "scan_steps", "alerts", "vacuum_summary", "query_log"
)
queue_slots_whatif_job = table_job(queue_slots_whatif, "run_archive")


# Reference SQL (DuckDB), for the tests.

STATEMENT_PROFILES_SQL = """
SELECT query, userid, starttime, aborted,
  CASE WHEN endtime >= starttime THEN (epoch_us(endtime) - epoch_us(starttime)) / 1e6 END AS run_sec,
  (SELECT max(service_class) FROM queue_log w WHERE w.query = s.query) AS service_class,
  (SELECT max(total_queue_time) / 1e6 FROM queue_log w WHERE w.query = s.query AND total_queue_time <> -1) AS queue_sec,
  coalesce((SELECT sum(rows) FROM (SELECT DISTINCT * FROM scan_steps) x WHERE x.query = s.query), 0)::BIGINT AS scan_rows,
  coalesce((SELECT sum(bytes) FROM (SELECT DISTINCT * FROM scan_steps) x WHERE x.query = s.query), 0)::BIGINT AS scan_bytes,
  (SELECT count(DISTINCT trim(perm_table_name)) FROM scan_steps x
    WHERE x.query = s.query AND trim(perm_table_name) <> 'Internal Worktable') AS scanned_tables,
  (coalesce((SELECT sum(bytes) FROM (SELECT DISTINCT * FROM dist_steps) x WHERE x.query = s.query), 0)
    + coalesce((SELECT sum(bytes) FROM (SELECT DISTINCT * FROM bcast_steps) x WHERE x.query = s.query), 0))::BIGINT AS moved_bytes,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM step_report) x WHERE x.query = s.query AND is_diskbased = 't') AS spilled_steps,
  (SELECT count(DISTINCT trim(split_part(event, ':', 1))) FROM alerts x WHERE x.query = s.query) AS alert_kinds
FROM (SELECT DISTINCT query, userid, starttime, endtime, aborted FROM query_log) s
"""
