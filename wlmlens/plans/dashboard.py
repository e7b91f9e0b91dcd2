"""The stored metric history as one dense row per hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wlmlens.functions import timeutil as tu
from wlmlens.sources.telemetry import table_job

METRICS = [
    "current_queries_running",
    "current_transaction_count",
    "current_ungranted_locks_on_resources",
    "current_is_vacuum_in_process",
    "lasthour_maxqueryexecutiontime_sec",
    "lasthour_avgqueryexecutiontime_sec",
    "lasthour_wlm_queuetime",
    "lasthour_internal_broadcasting",
    "lasthour_perf_alert_count",
    "lasthour_queries_spilled_to_disk_count",
]


def history_dashboard_hourly(metric_history: DataFrame) -> DataFrame:
    """Per UTC hour with results: the latest value of each metric, and the busiest queue.

    A history row fills only the columns of its own result set, and an hour may hold
    several runs.  The latest row that has a value wins, column by column; the
    busiest queue is that of the latest per-queue result set.  Rows are reduced per
    result set first, so an hour with many rows is spread over tasks.
    """
    when = F.struct("timestamp", "id")

    def latest(value: Column, present: Column) -> Column:
        return F.max(F.when(present, F.struct(when.alias("at"), value.alias("value"))))

    queue, count = F.col("wlm_queue_id"), F.col("lasthour_wlm_query_count")
    both = queue.isNotNull() & count.isNotNull()
    sets = metric_history.groupBy(tu.utc_hour("timestamp").alias("hour_start"), "guid").agg(
        *[latest(F.col(m), F.col(m).isNotNull()).alias(m) for m in METRICS],
        F.max(F.when(both, when)).alias("queues_at"),
        F.max(F.when(both, F.struct(count.alias("count"), (-queue).alias("minus_queue")))).alias("busiest"),
    )
    hours = sets.groupBy("hour_start").agg(
        *[F.max(m)["value"].alias(m) for m in METRICS], F.max_by("busiest", "queues_at").alias("busiest")
    )
    return hours.select(
        "hour_start",
        *METRICS,
        (-F.col("busiest.minus_queue")).alias("busiest_queue"),
        F.col("busiest.count").alias("busiest_queue_queries"),
    )


history_dashboard_hourly_job = table_job(history_dashboard_hourly, "metric_history")
