"""Analytics over scan, redistribution, broadcast and step logs, storage and vacuums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wlmlens.functions import timeutil as tu
from wlmlens.functions.ranking import top_k_per_group
from wlmlens.functions.text import alert_kind, operator_name
from wlmlens.sources import drop_repeats
from wlmlens.sources.telemetry import table_job

STEP_KEY = ["query", "slice", "segment", "step"]
WORKTABLE = "Internal Worktable"


def _steps(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    return drop_repeats(df.select(*STEP_KEY, *[c for c in columns if c not in STEP_KEY]), table)


def table_scan_volume_daily(scan_steps: DataFrame) -> DataFrame:
    """Per UTC day and table: scan rows, rows read, bytes read and distinct queries.

    Aggregation is partial per task, so the hot table's share is combined
    map-side before the shuffle.
    """
    s = _steps(scan_steps, "scan_steps", ["starttime", "rows", "bytes", "perm_table_name"])
    return s.groupBy(
        tu.utc_date("starttime").alias("day"), F.rtrim("perm_table_name").alias("table_name")
    ).agg(
        F.count(F.lit(1)).alias("scans"),
        F.sum("rows").alias("rows_read"),
        F.sum("bytes").alias("bytes_read"),
        F.countDistinct("query").alias("queries"),
    )


def top_tables_per_day(scan_steps: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most scanned user tables of each UTC day (ties by name)."""
    s = _steps(scan_steps, "scan_steps", ["starttime", "perm_table_name"])
    name = F.rtrim("perm_table_name")
    counts = (
        s.where(name.isNotNull() & (name != WORKTABLE))
        .groupBy(tu.utc_date("starttime").alias("day"), name.alias("table_name"))
        .agg(F.count(F.lit(1)).alias("scans"))
    )
    top = top_k_per_group(counts, ["day"], [F.col("scans").desc(), F.col("table_name").asc()], k)
    return top.select("day", F.col("rank").cast("int"), "table_name", "scans")


def query_slice_skew(scan_steps: DataFrame) -> DataFrame:
    """Per query: slices used, scanned rows, the busiest slice's rows and max/mean skew."""
    s = _steps(scan_steps, "scan_steps", ["rows"])
    per_slice = s.groupBy("query", "slice").agg(F.sum(F.coalesce("rows", F.lit(0))).alias("r"))
    return per_slice.groupBy("query").agg(
        F.count(F.lit(1)).alias("slices"),
        F.sum("r").alias("total_rows"),
        F.max("r").alias("max_slice_rows"),
    ).withColumn(
        "skew",
        F.when(F.col("total_rows") != 0, F.col("max_slice_rows") / (F.col("total_rows") / F.col("slices"))),
    )


def data_movement_hourly(dist_steps: DataFrame, bcast_steps: DataFrame) -> DataFrame:
    """Rows and bytes redistributed and broadcast per UTC hour, with distinct queries."""

    def side(df: DataFrame, table: str, prefix: str) -> DataFrame:
        return _steps(df, table, ["starttime", "rows", "bytes"]).groupBy(
            tu.utc_hour("starttime").alias("hour_start")
        ).agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias(f"{prefix}_rows"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias(f"{prefix}_bytes"),
            F.countDistinct("query").alias(f"{prefix}_queries"),
        )

    joined = side(dist_steps, "dist_steps", "dist").join(
        side(bcast_steps, "bcast_steps", "bcast"), "hour_start", "full"
    )
    cols = ["dist_rows", "dist_bytes", "dist_queries", "bcast_rows", "bcast_bytes", "bcast_queries"]
    return joined.select("hour_start", *[F.coalesce(c, F.lit(0)).alias(c) for c in cols])


def spill_rate_by_operator(step_report: DataFrame) -> DataFrame:
    """Per UTC day and step operator: steps run, steps spilled to disk and the share."""
    s = _steps(step_report, "step_report", ["start_time", "label", "is_diskbased"]).where(
        F.col("label").isNotNull()
    )
    return (
        s.groupBy(tu.utc_date("start_time").alias("day"), operator_name("label").alias("operator"))
        .agg(
            F.count(F.lit(1)).alias("steps"),
            F.count(F.when(F.col("is_diskbased") == "t", 1)).alias("spilled"),
        )
        .withColumn("spill_share", F.col("spilled") / F.col("steps"))
    )


def missing_stats_tables(plan_nodes: DataFrame, exclude_prefix: str = "auto_health_check_") -> DataFrame:
    """Tables named in plan notes about missing statistics, with queries and nodes hitting them."""
    marker = "missing statistics:"
    notes = plan_nodes.where(F.col("plannode").contains(marker)).select(
        "query", "nodeid",
        F.split(F.split(F.col("plannode"), marker, 2)[1], "-----", 2)[0].alias("names"),
    )
    names = notes.select(
        "query", "nodeid", F.explode(F.split("names", ",")).alias("raw")
    ).select("query", "nodeid", F.trim("raw").alias("table_name"))
    kept = names.where((F.col("table_name") != "") & ~F.col("table_name").startswith(exclude_prefix))
    return kept.groupBy("table_name").agg(
        F.countDistinct("query").alias("queries"),
        F.countDistinct("query", "nodeid").alias("nodes"),
    )


def unmatched_alerts(
    alerts: DataFrame, scan_steps: DataFrame, dist_steps: DataFrame, bcast_steps: DataFrame
) -> DataFrame:
    """Per alert kind: distinct alerts and those pointing at no recorded step."""
    key = ["query", "slice", "segment"]
    a = alerts.distinct()
    # Step tables are far larger than the alerts: keep only keys some alert names.
    wanted = a.select(*key).distinct()
    steps = (
        scan_steps.select(*key).join(wanted, key, "left_semi")
        .unionByName(dist_steps.select(*key).join(wanted, key, "left_semi"))
        .unionByName(bcast_steps.select(*key).join(wanted, key, "left_semi"))
        .distinct()
        .withColumn("matched", F.lit(True))
    )
    return (
        a.join(steps, key, "left")
        .groupBy(alert_kind("event").alias("kind"))
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.count(F.when(F.col("matched").isNull(), 1)).alias("unmatched"),
        )
        .withColumn("share", F.col("unmatched") / F.col("alerts"))
    )


def storage_by_schema(table_info: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per schema: tables, tables holding blocks, blocks stored and declared size (MB)."""
    per_table = blocks.groupBy("tbl").agg(F.count(F.lit(1)).alias("n_blocks"))
    return (
        table_info.join(per_table, F.col("tbl") == F.col("table_id"), "left")
        .groupBy("schema")
        .agg(
            F.count(F.lit(1)).alias("tables"),
            F.count("n_blocks").alias("tables_with_blocks"),
            F.coalesce(F.sum("n_blocks"), F.lit(0)).alias("blocks"),
            F.sum("size").alias("size_mb"),
        )
    )


def vacuum_frequency_by_table(vacuum_summary: DataFrame, query_log: DataFrame) -> DataFrame:
    """Per table: vacuums run, total vacuum seconds and the last vacuum statement's start."""
    v = vacuum_summary.distinct().withColumn("table_name", F.rtrim("table_name"))
    counts = v.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("vacuums"),
        F.sum(F.col("elapsed_time") / 1_000_000.0).alias("total_elapsed_sec"),
    )
    vacuum_xids = v.select("xid").distinct()
    starts = (
        query_log.select("xid", "starttime")
        .join(vacuum_xids, "xid", "left_semi")
        .groupBy("xid")
        .agg(F.max("starttime").alias("last_start"))
    )
    last = (
        v.select("table_name", "xid").distinct()
        .join(starts, "xid")
        .groupBy("table_name")
        .agg(F.max("last_start").alias("last_vacuum_start"))
    )
    return counts.join(last, "table_name", "left")


# Jobs over a telemetry source ------------------------------------------------


table_scan_volume_daily_job = table_job(table_scan_volume_daily, "scan_steps")
top_tables_per_day_job = table_job(top_tables_per_day, "scan_steps")
query_slice_skew_job = table_job(query_slice_skew, "scan_steps")
data_movement_hourly_job = table_job(data_movement_hourly, "dist_steps", "bcast_steps")
spill_rate_by_operator_job = table_job(spill_rate_by_operator, "step_report")
missing_stats_tables_job = table_job(missing_stats_tables, "plan_nodes")
unmatched_alerts_job = table_job(unmatched_alerts, "alerts", "scan_steps", "dist_steps", "bcast_steps")
storage_by_schema_job = table_job(storage_by_schema, "table_info", "blocks")
vacuum_frequency_by_table_job = table_job(vacuum_frequency_by_table, "vacuum_summary", "query_log")


# Reference SQL (DuckDB) over the telemetry tables.

TABLE_SCAN_VOLUME_DAILY_SQL = """
SELECT CAST(timezone('UTC', starttime) AS DATE) AS day, rtrim(perm_table_name) AS table_name,
       count(*) AS scans, CAST(sum(rows) AS BIGINT) AS rows_read, CAST(sum(bytes) AS BIGINT) AS bytes_read,
       count(DISTINCT query) AS queries
FROM (SELECT DISTINCT * FROM scan_steps) s GROUP BY 1, 2
"""

TOP_TABLES_PER_DAY_SQL = """
WITH c AS (
  SELECT CAST(timezone('UTC', starttime) AS DATE) AS day, rtrim(perm_table_name) AS table_name, count(*) AS scans
  FROM (SELECT DISTINCT * FROM scan_steps) s
  WHERE perm_table_name IS NOT NULL AND rtrim(perm_table_name) <> 'Internal Worktable'
  GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY scans DESC, table_name ASC) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, table_name, scans FROM r WHERE rank <= 10
"""

QUERY_SLICE_SKEW_SQL = """
WITH p AS (SELECT query, slice, sum(coalesce(rows, 0)) AS r FROM (SELECT DISTINCT * FROM scan_steps) s GROUP BY 1, 2)
SELECT query, count(*) AS slices, CAST(sum(r) AS BIGINT) AS total_rows, CAST(max(r) AS BIGINT) AS max_slice_rows,
       CASE WHEN sum(r) <> 0 THEN max(r) / (sum(r) / count(*)) END AS skew
FROM p GROUP BY query
"""

DATA_MOVEMENT_HOURLY_SQL = """
WITH d AS (
  SELECT date_trunc('hour', timezone('UTC', starttime)) AS h, coalesce(sum(rows), 0) AS r,
         coalesce(sum(bytes), 0) AS b, count(DISTINCT query) AS q
  FROM (SELECT DISTINCT * FROM dist_steps) x GROUP BY 1
), c AS (
  SELECT date_trunc('hour', timezone('UTC', starttime)) AS h, coalesce(sum(rows), 0) AS r,
         coalesce(sum(bytes), 0) AS b, count(DISTINCT query) AS q
  FROM (SELECT DISTINCT * FROM bcast_steps) x GROUP BY 1
)
SELECT coalesce(d.h, c.h) AS hour_start,
       CAST(coalesce(d.r, 0) AS BIGINT) AS dist_rows, CAST(coalesce(d.b, 0) AS BIGINT) AS dist_bytes,
       coalesce(d.q, 0) AS dist_queries,
       CAST(coalesce(c.r, 0) AS BIGINT) AS bcast_rows, CAST(coalesce(c.b, 0) AS BIGINT) AS bcast_bytes,
       coalesce(c.q, 0) AS bcast_queries
FROM d FULL JOIN c ON c.h = d.h
"""

SPILL_RATE_BY_OPERATOR_SQL = """
SELECT CAST(timezone('UTC', start_time) AS DATE) AS day, split_part(label, ' ', 1) AS operator,
       count(*) AS steps, count(*) FILTER (WHERE is_diskbased = 't') AS spilled,
       count(*) FILTER (WHERE is_diskbased = 't') / count(*) AS spill_share
FROM (SELECT DISTINCT * FROM step_report) s WHERE label IS NOT NULL GROUP BY 1, 2
"""

MISSING_STATS_TABLES_SQL = """
WITH n AS (
  SELECT query, nodeid,
         split_part(substring(plannode, strpos(plannode, 'missing statistics:') + 19), '-----', 1) AS names
  FROM plan_nodes WHERE strpos(plannode, 'missing statistics:') > 0
), t AS (SELECT query, nodeid, trim(unnest(string_split(names, ','))) AS table_name FROM n)
SELECT table_name, count(DISTINCT query) AS queries, count(DISTINCT (query, nodeid)) AS nodes
FROM t WHERE table_name <> '' AND NOT starts_with(table_name, 'auto_health_check_')
GROUP BY table_name
"""

UNMATCHED_ALERTS_SQL = """
WITH k AS (
  SELECT query, slice, segment FROM scan_steps UNION SELECT query, slice, segment FROM dist_steps
  UNION SELECT query, slice, segment FROM bcast_steps
), a AS (SELECT DISTINCT * FROM alerts)
SELECT trim(split_part(a.event, ':', 1)) AS kind, count(*) AS alerts,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM k WHERE k.query = a.query AND k.slice = a.slice AND k.segment = a.segment)) AS unmatched,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM k WHERE k.query = a.query AND k.slice = a.slice AND k.segment = a.segment)) / count(*) AS share
FROM a GROUP BY 1
"""

STORAGE_BY_SCHEMA_SQL = """
WITH b AS (SELECT tbl, count(*) AS n FROM blocks GROUP BY tbl)
SELECT t.schema, count(*) AS tables, count(b.n) AS tables_with_blocks,
       CAST(coalesce(sum(b.n), 0) AS BIGINT) AS blocks, CAST(sum(t.size) AS BIGINT) AS size_mb
FROM table_info t LEFT JOIN b ON b.tbl = t.table_id GROUP BY t.schema
"""

VACUUM_FREQUENCY_BY_TABLE_SQL = """
WITH v AS (SELECT DISTINCT * FROM vacuum_summary),
c AS (SELECT rtrim(table_name) AS table_name, count(*) AS vacuums, sum(elapsed_time / 1000000.0) AS total_elapsed_sec
      FROM v GROUP BY 1),
l AS (SELECT rtrim(v.table_name) AS table_name, max(q.starttime) AS last_vacuum_start
      FROM v JOIN query_log q ON q.xid = v.xid GROUP BY 1)
SELECT c.table_name, c.vacuums, c.total_elapsed_sec, timezone('UTC', l.last_vacuum_start) AS last_vacuum_start
FROM c LEFT JOIN l ON l.table_name = c.table_name
"""
