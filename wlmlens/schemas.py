"""Declared schemas of the telemetry tables and of the history table.

Input files are read with these schemas, never inferred.  ``ALIKE_KEYS``
names, per table, the columns whose equal values mark exact copies of a row;
deduplicating on them is exact and shuffles only the key's hash instead of
every column.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def _type(name: str) -> T.DataType:
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    return _TYPES[name]


def _schema(spec: str) -> T.StructType:
    """A nullable StructType from ``"name type, name type, ..."``."""
    fields = re.split(r",\s*(?![^()]*\))", spec.strip())
    return T.StructType([T.StructField(n, _type(t)) for n, t in (f.split() for f in fields)])


TELEMETRY_SCHEMAS: dict[str, T.StructType] = {
    "query_log": _schema(
        "userid int, query bigint, label string, xid bigint, pid int, database string, "
        "querytxt string, starttime timestamp, endtime timestamp, aborted int"
    ),
    "queue_log": _schema(
        "userid int, xid bigint, task bigint, query bigint, service_class int, slot_count int, "
        "queue_start_time timestamp, queue_end_time timestamp, total_queue_time bigint, "
        "exec_start_time timestamp, exec_end_time timestamp, total_exec_time bigint, "
        "final_state string"
    ),
    "scan_steps": _schema(
        "userid int, query bigint, slice int, segment int, step int, starttime timestamp, "
        "endtime timestamp, rows bigint, bytes bigint, perm_table_name string, type int"
    ),
    "dist_steps": _schema(
        "userid int, query bigint, slice int, segment int, step int, starttime timestamp, "
        "endtime timestamp, rows bigint, bytes bigint, packets bigint"
    ),
    "bcast_steps": _schema(
        "userid int, query bigint, slice int, segment int, step int, starttime timestamp, "
        "endtime timestamp, rows bigint, bytes bigint, packets bigint"
    ),
    "step_report": _schema(
        "userid int, query bigint, slice int, segment int, step int, start_time timestamp, "
        "end_time timestamp, rows bigint, bytes bigint, label string, is_diskbased string, "
        "workmem bigint"
    ),
    "alerts": _schema(
        "userid int, query bigint, slice int, segment int, step int, pid int, xid bigint, "
        "event string, solution string, event_time timestamp"
    ),
    "plan_nodes": _schema(
        "userid int, query bigint, nodeid int, parentid int, plannode string, info string"
    ),
    "plan_steps": _schema(
        "userid int, query bigint, nodeid int, segment int, step int, totalcost double, rows bigint"
    ),
    "table_info": _schema(
        "table_id bigint, database string, schema string, table string, encoded string, "
        "diststyle string, sortkey1 string, size bigint, tbl_rows double"
    ),
    "blocks": _schema("tbl bigint, slice int, col int, blocknum int, num_values int"),
    "vacuum_summary": _schema(
        "table_name string, xid bigint, sort_partitions bigint, merge_increments bigint, "
        "elapsed_time bigint, row_delta bigint, sortedrow_delta bigint, block_delta int"
    ),
    "run_archive": _schema(
        "query bigint, userid int, service_class int, queue_start_time timestamp, querytxt string, run_time bigint"
    ),
    # What the dashboard reads of stored hourly results; each row fills the columns of its result set.
    "metric_history": _schema(
        "id bigint, guid string, timestamp timestamp, batch int, current_queries_running int, "
        "current_transaction_count int, current_ungranted_locks_on_resources int, "
        "current_is_vacuum_in_process int, lasthour_maxqueryexecutiontime_sec double, "
        "lasthour_avgqueryexecutiontime_sec double, lasthour_wlm_queuetime double, "
        "lasthour_internal_broadcasting int, lasthour_perf_alert_count int, "
        "lasthour_queries_spilled_to_disk_count int, wlm_queue_id int, lasthour_wlm_query_count int"
    ),
    # Live state views of the warehouse; they have no log files of their own.
    "active_queries": _schema("userid int, query bigint, status string"),
    "transactions": _schema(
        "xid bigint, pid int, granted string, lockable_object_type string"
    ),
    "vacuum_log": _schema("xid bigint"),
}

# Columns whose equal values mean the rows are exact copies.
ALIKE_KEYS: dict[str, list[str]] = {
    "query_log": ["query"],
    "queue_log": ["query"],
    "scan_steps": ["query", "slice", "segment", "step"],
    "dist_steps": ["query", "slice", "segment", "step"],
    "bcast_steps": ["query", "slice", "segment", "step"],
    "step_report": ["query", "slice", "segment", "step"],
    "plan_nodes": ["query", "nodeid"],
    "plan_steps": ["query", "nodeid"],
    "run_archive": ["query"],
}

# The configured workload queues of the cluster (service classes 1 to 13).
CONFIGURED_SERVICE_CLASSES = list(range(1, 14))

# Number of slices of the cluster (0 to 31).
CLUSTER_SLICES = 32

# Columns of the wide history table, in order, with their types.  The first
# block is the envelope; ``metric`` names the producing metric.
HISTORY_SCHEMA = _schema(
    "guid string, row_no int, timestamp timestamp, metric string, "
    "current_is_vacuum_in_process bigint, current_queries_running bigint, "
    "current_transaction_count bigint, current_ungranted_locks_on_resources bigint, "
    "lasthour_internal_broadcasting bigint, lasthour_perf_alert_count bigint, "
    "lasthour_queries_spilled_to_disk_count bigint, "
    "lasthour_avgqueryexecutiontime_sec double, lasthour_userqueryexecutiontime_sec double, "
    "lasthour_wlm_queuetime double, lasthour_maxqueryexecutiontime_sec double, "
    "longest_last_run_date timestamp, longest_max_execution_time decimal(20,2), "
    "longest_min_execution_time decimal(20,2), longest_average_execution_time decimal(20,2), "
    "longest_total_execution_time decimal(20,2), longest_max_query_id bigint, "
    "longest_query_text string, longest_database_name string, longest_query_count bigint, "
    "longest_aborted bigint, longest_event string, solution string, "
    "filters_table_name string, filters_filter string, filters_secs bigint, "
    "filters_num bigint, filters_query bigint, missingstats_plan_node string, "
    "skew_schemaname string, skew_tablename string, skew_tableid bigint, "
    "skew_size_in_mb bigint, skew_has_dist_key bigint, skew_has_sort_key bigint, "
    "skew_has_col_encoding bigint, skew_ratio_across_slices double, "
    "skew_pct_slices_populated bigint, alerted_table string, alerted_event string, "
    "alerted_rows bigint, alerted_sample_query string, vacuum_elapsedtime_sec double, "
    "vacuum_table string, vacuum_starttime timestamp, vacuum_endtime timestamp, "
    "vacuum_xid bigint, wlm_queue_id bigint, lashour_wlm_queries_spilled_to_disk_count bigint, "
    "lasthour_wlm_total_queuetime_by_queue double, lasthour_wlm_query_count bigint, "
    "lasthour_wlm_maxqueryexecutiontime_sec double, lasthour_wlm_avgqueryexecutiontime_sec double, "
    "snapshot_date date, snapshot_time string"
)

# The six per-queue columns that older history tables lack, and the two of
# them that default to 0 on rows of other metrics.
PER_QUEUE_COLUMNS = [
    "wlm_queue_id",
    "lashour_wlm_queries_spilled_to_disk_count",
    "lasthour_wlm_total_queuetime_by_queue",
    "lasthour_wlm_query_count",
    "lasthour_wlm_maxqueryexecutiontime_sec",
    "lasthour_wlm_avgqueryexecutiontime_sec",
]
ZERO_DEFAULT_COLUMNS = [
    "lashour_wlm_queries_spilled_to_disk_count",
    "lasthour_wlm_total_queuetime_by_queue",
]

# Hourly totals per workload queue; one partition per delivery of log rows.
QUEUE_HOURS_SCHEMA = _schema(
    "hour_start timestamp, service_class int, system_user boolean, statements bigint, waited bigint, wait_us bigint, "
    "signed_wait_us bigint, total_us bigint, timed bigint, total_ms bigint, spilled bigint, "
    "max_total_us bigint, max_total_ms bigint, delivery string"
)
