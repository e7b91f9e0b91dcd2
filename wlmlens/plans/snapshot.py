"""Metric registry and the hourly and daily snapshot runs.

The registry says, for each metric, which tables it reads, how often it
runs and how its rows are ordered.  A snapshot computes the metrics whose
tables are present, normalises and stamps each result set, and widens them
into history rows.  Multi-row result sets are stored once in the checkpoint
folder to be numbered; the rest stays one plan and, with a target, one write.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wlmlens.functions import timeutil as tu
from wlmlens.operators import current, lasthour, per_queue, reports
from wlmlens.plans import history, queue_hours, series
from wlmlens.session import scratch_path, stored, use_utc
from wlmlens.sources import read_telemetry
from wlmlens.sources.telemetry import Source

DAILY_HOUR = 15
STAMP_THREADS = 4

Tables = Mapping[str, DataFrame]
#: Arguments of single metrics, by metric name.
Settings = Mapping[str, Mapping[str, object]]


def cluster_settings(queues: Sequence[int] | None = None, slices: int | None = None) -> Settings:
    """Metric settings of a cluster: its configured queues (service classes) and its number of slices."""
    found: dict[str, dict[str, object]] = {}
    if queues is not None:
        found["queue_wait_by_queue"] = {"configured": tuple(queues)}
    if slices is not None:
        found["table_skew"] = {"slices": slices}
    return found


@dataclass(frozen=True)
class MetricSpec:
    name: str
    tables: tuple[str, ...]
    compute: Callable[..., DataFrame]
    cadence: str  # "hourly" (every run) or "daily" (the run at the daily hour)
    order: Callable[[], Sequence[Column]] = field(default=lambda: ())
    takes_as_of: bool = True
    takes_pid: bool = False
    one_row: bool = False


def _desc(*cols: str) -> Callable[[], Sequence[Column]]:
    return lambda: [F.col(c).desc_nulls_last() for c in cols]


REGISTRY: list[MetricSpec] = [
    MetricSpec("running_queries", ("active_queries",), current.running_queries, "hourly", takes_as_of=False, one_row=True),
    MetricSpec("query_runtime", ("query_log",), lasthour.query_runtime, "hourly", one_row=True),
    MetricSpec("queue_wait", ("queue_log",), lasthour.queue_wait, "hourly", one_row=True),
    MetricSpec("ungranted_locks", ("transactions",), current.ungranted_locks, "hourly", takes_as_of=False, takes_pid=True, one_row=True),
    MetricSpec("vacuum_in_progress", ("transactions", "vacuum_log"), current.vacuum_in_progress, "hourly", takes_as_of=False, one_row=True),
    MetricSpec("open_transactions", ("transactions",), current.open_transactions, "hourly", takes_as_of=False, takes_pid=True, one_row=True),
    MetricSpec("heavy_redistribution", ("dist_steps",), lasthour.heavy_redistribution, "hourly", one_row=True),
    MetricSpec("alerted_queries", ("alerts",), lasthour.alerted_queries, "hourly", one_row=True),
    MetricSpec("spilled_queries", ("step_report",), lasthour.spilled_queries, "hourly", one_row=True),
    MetricSpec("missing_statistics", ("plan_nodes",), current.missing_statistics, "hourly",
               order=_desc("missingstats_plan_node"), takes_as_of=False),
    MetricSpec("queue_wait_by_queue", ("queue_log",), per_queue.queue_wait_by_queue, "hourly"),
    MetricSpec("spills_by_queue", ("step_report", "queue_log"), per_queue.spills_by_queue, "hourly"),
    MetricSpec("runtime_by_queue", ("queue_log",), per_queue.runtime_by_queue, "hourly"),
    MetricSpec("queries_by_queue", ("queue_log",), per_queue.queries_by_queue, "hourly"),
    MetricSpec("alert_impact", ("alerts", "scan_steps", "dist_steps", "bcast_steps"), reports.alert_impact,
               "daily", order=_desc("alerted_rows", "alerted_sample_query")),
    MetricSpec("filter_costs", ("plan_nodes", "plan_steps", "scan_steps"), reports.filter_costs, "daily",
               order=lambda: [F.col("filters_table_name").asc_nulls_last(), F.col("filters_secs").desc_nulls_last(),
                              F.col("filters_num").desc_nulls_last()]),
    MetricSpec("longest_queries", ("query_log", "alerts"), reports.longest_queries, "daily",
               order=lambda: [F.col("longest_total_execution_time").desc_nulls_last(),
                              F.col("longest_max_query_id").desc_nulls_last(),
                              F.col("longest_event").asc_nulls_last()]),
    MetricSpec("table_skew", ("table_info", "blocks"), reports.table_skew, "daily", takes_as_of=False),
    MetricSpec("vacuum_events", ("vacuum_summary", "query_log"), reports.vacuum_events, "daily"),
]

BY_NAME = {m.name: m for m in REGISTRY}


def due_metrics(as_of: datetime | str, cadence: str = "auto", daily_hour: int = DAILY_HOUR) -> list[MetricSpec]:
    """Metrics a run at ``as_of`` computes: the hourly ones, plus the daily ones at the daily hour."""
    daily = cadence == "daily" or (cadence == "auto" and tu.utc(as_of).hour == daily_hour)
    return [m for m in REGISTRY if m.cadence == "hourly" or daily]


def run_metric(spec: MetricSpec, tables: Tables, as_of: datetime | str, self_pid: int | None = None,
               settings: Settings | None = None) -> DataFrame:
    args = [tables[t] for t in spec.tables]
    kwargs = {}
    if spec.takes_as_of:
        kwargs["as_of"] = as_of
    if spec.takes_pid:
        kwargs["self_pid"] = self_pid
    return spec.compute(*args, **kwargs, **(settings or {}).get(spec.name, {}))


def computed_metrics(
    tables: Tables, as_of: datetime | str, cadence: str = "auto", daily_hour: int = DAILY_HOUR
) -> list[MetricSpec]:
    """The due metrics whose tables are present."""
    return [m for m in due_metrics(as_of, cadence, daily_hour) if all(t in tables for t in m.tables)]


def collect_snapshot(
    tables: Tables,
    as_of: datetime | str = tu.DEFAULT_AS_OF,
    cadence: str = "auto",
    daily_hour: int = DAILY_HOUR,
    self_pid: int | None = None,
    legacy_text: bool = False,
    settings: Settings | None = None,
) -> DataFrame:
    """History rows of one run: every due metric whose tables are present.

    Each result set is normalised (only its own columns), stamped with one
    GUID and timestamp, and all are widened into the history schema.
    ``settings`` holds the cluster's own values per metric (``cluster_settings``).
    """
    specs = computed_metrics(tables, as_of, cadence, daily_hour)

    def stamped(spec: MetricSpec) -> DataFrame:
        result = history.normalise_values(run_metric(spec, tables, as_of, self_pid, settings), legacy_text)
        return history.stamp_results(result, spec.name, as_of, spec.order(), spec.one_row)

    # Numbering stores each multi-row result set once; those Spark jobs are
    # independent, so they are submitted from a few driver threads at once.
    with ThreadPoolExecutor(max_workers=STAMP_THREADS) as pool:
        frames = list(pool.map(stamped, specs))
    return history.widen_results(frames)


def source_tables(spark: SparkSession, source: Source, names: Sequence[str]) -> dict[str, DataFrame]:
    return {t: read_telemetry(spark, source, t) for t in names}


LOG_TABLES = (
    "query_log", "queue_log", "scan_steps", "dist_steps", "bcast_steps", "step_report", "alerts",
    "plan_nodes", "plan_steps", "table_info", "blocks", "vacuum_summary",
)


def snapshot_to_history(
    spark: SparkSession,
    tables: Tables,
    target: str,
    as_of: datetime | str = tu.DEFAULT_AS_OF,
    cadence: str = "auto",
    replace: bool = True,
    self_pid: int | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Run a snapshot, write it to the history table at ``target`` and read it back.

    ``replace`` overwrites what earlier runs of this snapshot stored for the
    metrics computed now, so a rerun of the same ``as_of`` leaves no duplicate rows.
    """
    rows = collect_snapshot(tables, as_of, cadence, self_pid=self_pid, settings=settings)
    names = [m.name for m in computed_metrics(tables, as_of, cadence)]
    history.append_history(rows, target, replace=replace, metrics=names)
    stamp = tu.utc(as_of).replace(microsecond=0)
    return history.read_history(spark, target, start=stamp, end=stamp + timedelta(seconds=1))


def append_scheduled_run(
    spark: SparkSession,
    database: str,
    history_table: str,
    as_of: datetime | str,
    queues: Sequence[int],
    slices: int,
) -> DataFrame:
    """The daily run of a cluster with its own queues and slices, appended to a history table of the catalog.

    The logs are read by name from ``database``.  An older history first gets the per-queue
    columns.  Result sets that are already there are not added again.  Returns the run's rows as read back.
    """
    tables = source_tables(spark, f"catalog:{database}", LOG_TABLES)
    rows = collect_snapshot(tables, as_of, cadence="daily", settings=cluster_settings(queues, slices))
    history.add_queue_columns(spark, history_table)
    own = F.col("timestamp") == tu.ts_lit(tu.utc(as_of).replace(microsecond=0))
    present = [r.guid for r in spark.table(history_table).where(own).select("guid").distinct().collect()]  # one per metric
    stored_as = spark.table(history_table).columns
    rows.where(~F.col("guid").isin(present)).select(*stored_as).write.insertInto(history_table)
    return spark.table(history_table).where(own)


# Hourly backfill into history ------------------------------------------------

# Series that replay a point metric, with the history columns their values go to.
BACKFILL = [
    ("query_runtime", {"max_sec": "lasthour_maxqueryexecutiontime_sec", "avg_sec": "lasthour_avgqueryexecutiontime_sec"}),
    ("queue_wait", {"queue_sec": "lasthour_wlm_queuetime"}),
    ("heavy_redistribution", {"heavy_step_rows": "lasthour_internal_broadcasting"}),
    ("alerted_queries", {"alerted_queries": "lasthour_perf_alert_count"}),
    ("spilled_queries", {"spilled_queries": "lasthour_queries_spilled_to_disk_count"}),
    ("queue_wait_by_queue_replay", {"wlm_queue_id": "wlm_queue_id", "queue_sec": "lasthour_wlm_total_queuetime_by_queue"}),
    ("spills_by_queue", {"wlm_queue_id": "wlm_queue_id", "spilled_queries": "lashour_wlm_queries_spilled_to_disk_count"}),
    ("runtime_by_queue", {"wlm_queue_id": "wlm_queue_id", "max_sec": "lasthour_wlm_maxqueryexecutiontime_sec",
                          "avg_sec": "lasthour_wlm_avgqueryexecutiontime_sec"}),
    ("queries_by_queue", {"wlm_queue_id": "wlm_queue_id", "queries": "lasthour_wlm_query_count"}),
]


BACKFILL_METRICS = [name.removesuffix("_replay") for name, _ in BACKFILL]


#: Series that follow from the hourly totals per queue, so that the queue log is scanned once.
FROM_QUEUE_HOURS = {
    "queue_wait": queue_hours.queue_wait,
    "queue_wait_by_queue_replay": queue_hours.queue_wait_by_queue,
    "spills_by_queue": queue_hours.spills_by_queue,
    "runtime_by_queue": queue_hours.runtime_by_queue,
    "queries_by_queue": queue_hours.queries_by_queue,
}


def hourly_history_rows(
    tables: Tables,
    start: datetime | str = tu.DEFAULT_SERIES_START,
    end: datetime | str = tu.DEFAULT_SERIES_END,
    settings: Settings | None = None,
) -> DataFrame:
    """History rows that on-the-hour runs over ``[start, end)`` would have written.

    The run at ``h + 1 hour`` reports hour ``h``.  Rows are stamped per
    (metric, run) with the same GUID a live run would use, and numbered
    within their own result set (a window per metric and hour, so bounded by
    the number of queues).  ``settings`` are those of the live runs (``cluster_settings``).
    """
    log = tables["queue_log"].where(F.col("queue_start_time") < tu.ts_lit(end))
    steps = tables["step_report"].where(tu.between("start_time", (tu.utc(start), tu.utc(end))))
    hours = stored(queue_hours.queue_hours(log, steps), "queue-hours")
    frames = []
    for name, mapping in BACKFILL:
        metric = name.removesuffix("_replay")
        if name in FROM_QUEUE_HOURS:
            s = FROM_QUEUE_HOURS[name](hours, start, end, **(settings or {}).get(metric, {}))
        else:
            s = series.hourly_series(tables, name, start, end)
        stamp = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
        values = [F.col(src).alias(dst) for src, dst in mapping.items()]
        rows = s.select(stamp.alias("timestamp"), *values)
        value_cols = list(mapping.values())
        rows = history.normalise_values(rows)
        order = [F.col(c).asc_nulls_last() for c in value_cols]
        rows = rows.withColumns(
            {
                "metric": F.lit(metric),
                "guid": history.result_guid(F.lit(metric), F.col("timestamp")),
                "row_no": F.row_number().over(Window.partitionBy("timestamp").orderBy(*order)),
            }
        )
        frames.append(rows)
    return history.widen_results(frames)


# Jobs over a telemetry source ------------------------------------------------


def hourly_history_backfill_job(
    spark: SparkSession,
    source: Source,
    start: datetime | str = tu.DEFAULT_SERIES_START,
    end: datetime | str = tu.DEFAULT_SERIES_END,
    target: str | None = None,
    queues: Sequence[int] | None = None,
) -> DataFrame:
    """Backfill the hourly metrics for every hour of the range into a history table.

    ``queues`` are the cluster's configured queues, as its live runs get them.
    """
    use_utc(spark)
    tables = source_tables(spark, source, LOG_TABLES)
    target = target or scratch_path(spark, "history")
    rows = hourly_history_rows(tables, start, end, cluster_settings(queues))
    history.append_history(rows, target, replace=True, metrics=BACKFILL_METRICS)
    return history.read_history(spark, target, start=start, end=tu.utc(end) + timedelta(hours=1))


def configured_history_backfill_job(
    spark: SparkSession, source: Source, queues: Sequence[int] = (1, 2, 3, 4, 5, 6, 7, 8, 14), target: str | None = None
) -> DataFrame:
    """The waits per queue that a backfill stored for a cluster with its own queues; 0 stands for all other queues."""
    stored_rows = hourly_history_backfill_job(spark, source, target=target, queues=queues)
    return stored_rows.where("metric = 'queue_wait_by_queue'").select(
        "timestamp", F.col("wlm_queue_id").cast("int").alias("wlm_queue_id"), "lasthour_wlm_total_queuetime_by_queue"
    )


def history_append_job(
    spark: SparkSession, source: Source, as_of: datetime | str = tu.DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """Append a snapshot of the log-based metrics, then replace it by a rerun; read it back."""
    use_utc(spark)
    tables = source_tables(spark, source, LOG_TABLES)
    target = target or scratch_path(spark, "history")
    rows = collect_snapshot(tables, as_of, cadence="daily")
    history.append_history(rows, target)
    history.append_history(rows, target, replace=True)
    return history.read_history(spark, target)


def history_read_job(
    spark: SparkSession, source: Source, as_of: datetime | str = tu.DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """Write two hourly snapshots, then read one back by time range and metric."""
    use_utc(spark)
    tables = source_tables(spark, source, LOG_TABLES)
    target = target or scratch_path(spark, "history")
    earlier = tu.utc(as_of) - timedelta(hours=1)
    for moment in (earlier, as_of):
        history.append_history(collect_snapshot(tables, moment, cadence="hourly"), target, replace=True)
    return history.read_history(
        spark, target, start=as_of, end=tu.utc(as_of) + timedelta(seconds=1), metric="queries_by_queue",
        columns=["wlm_queue_id", "lasthour_wlm_query_count"],
    )


# Reference SQL (DuckDB) over the telemetry tables.

CONFIGURED_HISTORY_BACKFILL_SQL = """
with waits as (
  select case when service_class in (1, 2, 3, 4, 5, 6, 7, 8, 14) then service_class else 0 end as q, total_queue_time as us,
         timezone('UTC', queue_start_time) as began
  from (select distinct * from queue_log) where service_class not in (1, 2, 3, 4)
), runs as (
  select unnest(generate_series(timestamp '2026-11-01 01:00', timestamp '2026-11-15 00:00', interval 1 hour)) as h
)
select h as "timestamp", q as wlm_queue_id, sum(us) / 1e6 as lasthour_wlm_total_queuetime_by_queue
from runs join waits on began < h and (q > 0 or us > 0 and began >= h - interval 1 hour)
group by h, q
"""
