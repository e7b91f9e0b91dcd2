"""Command line for scheduled runs, e.g. ``spark-submit wlmlens/cli.py snapshot ...``.

Subcommands:

* ``snapshot``: one hourly (or, at the daily hour, daily) run into the history table;
* ``backfill``: the hourly metrics for every hour of a range into the history table;
* ``ingest``: clean statement and scan-step tables;
* ``upsert``: merge the statement log into a keyed table, day by day;
* ``stream``: run an hourly metric's stream over the available input;
* ``query``: run one named query and write its result as Parquet.

The live views (running statements, locks, vacuum log) are read from the
source when present; metrics whose tables are missing are skipped.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from pyspark.sql import SparkSession

from wlmlens.functions import timeutil as tu
from wlmlens.operators import (
    advice, current, graphs, models, per_queue, profiles, quality, queues, scans, statements,
)
from wlmlens.plans import dashboard, history, ingest, queue_hours, series, snapshot
from wlmlens.session import path_exists, use_utc
from wlmlens.sources.telemetry import read_telemetry
from wlmlens.streaming import hourly, sessions

LIVE_TABLES = ("active_queries", "transactions", "vacuum_log")

QUERIES = {
    "statements_running_at": current.statements_running_at_job,
    "long_running_at": current.long_running_at_job,
    "missing_statistics": current.missing_statistics_job,
    "queue_wait_by_queue": per_queue.queue_wait_by_queue_job,
    "spills_by_queue": per_queue.spills_by_queue_job,
    "runtime_by_queue": per_queue.runtime_by_queue_job,
    "queries_by_queue": per_queue.queries_by_queue_job,
    "queue_wait_causes": advice.queue_wait_causes_job,
    "slower_statements": advice.slower_statements_job,
    "sort_key_advice": advice.sort_key_advice_job,
    "telemetry_quality_report": quality.telemetry_quality_report_job,
    "plan_tree_depth": graphs.plan_tree_depth_job,
    "table_coaccess_components": graphs.table_coaccess_components_job,
    "statement_profiles": profiles.statement_profiles_job,
    "table_lineage": profiles.table_lineage_job,
    "table_tuning_report": profiles.table_tuning_report_job,
    "queue_slots_whatif": profiles.queue_slots_whatif_job,
    "history_dashboard_hourly": dashboard.history_dashboard_hourly_job,
    "abort_risk_model": models.abort_risk_model_job,
    "spill_risk_model": models.spill_risk_model_job,
    "runtime_regression": models.runtime_regression_job,
    "statement_clusters": models.statement_clusters_job,
}
QUERIES.update({
    "history_append": snapshot.history_append_job,
    "history_read": snapshot.history_read_job,
    "hourly_history_backfill": snapshot.hourly_history_backfill_job,
    "configured_history_backfill": snapshot.configured_history_backfill_job,
    "queue_hourly_rollup": queue_hours.queue_hourly_rollup_job,
    "query_log_ingest": ingest.query_log_ingest_job,
    "query_log_upsert": ingest.query_log_upsert_job,
    "step_logs_ingest": ingest.step_logs_ingest_job,
    "stream_query_log_dedup": sessions.stream_query_log_dedup_job,
    "stream_user_sessions": sessions.stream_user_sessions_job,
})
for _module in (statements, scans, queues, series, hourly):
    for _name in dir(_module):
        if _name.endswith("_job") and _name != "table_job" and not _name.startswith("_"):
            QUERIES[_name[: -len("_job")]] = getattr(_module, _name)


def _tables(spark: SparkSession, source: str) -> dict:
    tables = snapshot.source_tables(spark, source, snapshot.LOG_TABLES)
    for t in LIVE_TABLES:
        if source.startswith("catalog:"):
            present = spark.catalog.tableExists(f"{source.split(':', 1)[1]}.{t}")
        else:
            present = path_exists(spark, f"{source.rstrip('/')}/{t}.parquet")
        if present:
            tables[t] = read_telemetry(spark, source, t)
    return tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wlmlens")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("snapshot")
    p.add_argument("--source", required=True)
    p.add_argument("--history", required=True)
    p.add_argument("--as-of", default=None, help="UTC moment; default: now, cut to the hour")
    p.add_argument("--cadence", default="auto", choices=["auto", "hourly", "daily"])
    p.add_argument("--self-pid", type=int, default=None)
    p.add_argument("--queues", type=int, nargs="+", help="service classes of the configured queues")
    p.add_argument("--slices", type=int, help="slices of the cluster")
    p = sub.add_parser("backfill")
    p.add_argument("--source", required=True)
    p.add_argument("--history", required=True)
    p.add_argument("--start", default=tu.DEFAULT_SERIES_START.isoformat())
    p.add_argument("--end", default=tu.DEFAULT_SERIES_END.isoformat())
    p.add_argument("--queues", type=int, nargs="+", help="service classes of the configured queues")
    p = sub.add_parser("ingest")
    p.add_argument("--source", required=True)
    p.add_argument("--statements", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--scan-steps", required=True)
    p = sub.add_parser("upsert")
    p.add_argument("--source", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--run", help="name of this run; started again by it after a stop, it goes on where it was")
    p = sub.add_parser("stream")
    p.add_argument("--source", required=True)
    p.add_argument("--metric", required=True, choices=sorted(hourly.STREAMS))
    p.add_argument("--sink", required=True)
    p.add_argument("--checkpoint", required=True)
    p = sub.add_parser("query")
    p.add_argument("--source", required=True)
    p.add_argument("--name", required=True, choices=sorted(QUERIES))
    p.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = use_utc(SparkSession.builder.appName(f"wlmlens-{args.command}").getOrCreate())
    if args.command == "snapshot":
        as_of = tu.utc(args.as_of) if args.as_of else datetime.now(tu.UTC).replace(minute=0, second=0, microsecond=0)
        snapshot.snapshot_to_history(
            spark, _tables(spark, args.source), args.history, as_of, args.cadence, self_pid=args.self_pid,
            settings=snapshot.cluster_settings(args.queues, args.slices),
        )
    elif args.command == "backfill":
        own = snapshot.cluster_settings(args.queues)
        rows = snapshot.hourly_history_rows(_tables(spark, args.source), args.start, args.end, own)
        history.append_history(rows, args.history, replace=True, metrics=snapshot.BACKFILL_METRICS)
    elif args.command == "ingest":
        ingest.ingest_query_log(spark, args.source, args.statements, args.quarantine)
        ingest.ingest_scan_steps(spark, args.source, args.scan_steps)
    elif args.command == "upsert":
        ingest.upsert_query_log_batches(spark, read_telemetry(spark, args.source, "query_log"), args.target, run=args.run)
    elif args.command == "stream":
        hourly.start_stream(spark, args.source, args.metric, args.sink, args.checkpoint,
                            available_now=False).awaitTermination()
    elif args.command == "query":
        QUERIES[args.name](spark, args.source).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
