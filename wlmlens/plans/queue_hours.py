"""Hourly totals per workload queue, from which every queue metric and series follows.

The totals are sums and maxima, so those of several parts of the log can be merged.  ``add_deliveries`` keeps
them in a table with one partition per delivery of log rows: a new delivery is read once and earlier rows
never again, late rows correct the hours that they belong to, and a repeated delivery takes its own place.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wlmlens.functions import timeutil as tu
from wlmlens.functions.text import is_spill_step
from wlmlens.plans.versions import VersionedTable
from wlmlens.schemas import CONFIGURED_SERVICE_CLASSES, QUEUE_HOURS_SCHEMA
from wlmlens.session import scratch_path, use_utc
from wlmlens.sources import drop_repeats, read_telemetry
from wlmlens.sources.telemetry import Source

Moment = datetime | str
KEYS = ["hour_start", "service_class", "system_user"]
#: Totals that add up, and those of which the largest counts.
SUMS = ["statements", "waited", "wait_us", "signed_wait_us", "total_us", "timed", "total_ms", "spilled"]
MAXIMA = ["max_total_us", "max_total_ms"]


def queue_hours(queue_log: DataFrame, step_report: DataFrame | None = None, by: Iterable[str] = ()) -> DataFrame:
    """Totals per hour in which statements entered a queue, queue, and whether the system user ran them.

    ``statements``; ``waited`` and ``wait_us``, those with a wait and its microseconds; ``signed_wait_us``, all waiting
    times, unset ones (-1) included; ``total_us`` and ``max_total_us`` from entering the queue to the end, and the same in
    whole milliseconds over the ``timed`` ones.  With ``step_report``, ``spilled`` counts the user statements
    that spilled in the hour, whenever they entered the queue.  ``by`` names further columns to group by.
    """
    log = drop_repeats(
        queue_log.select("query", "service_class", "userid", "queue_start_time", "exec_end_time", "total_queue_time", *by),
        "queue_log",
    )
    hour, millis = tu.utc_hour("queue_start_time"), tu.millis_between("queue_start_time", "exec_end_time")
    micros = F.unix_micros("exec_end_time") - F.unix_micros("queue_start_time")
    wait = F.col("total_queue_time")
    values = {
        "statements": F.lit(1),
        "waited": (wait > 0).cast("long"),
        "wait_us": F.greatest(wait, F.lit(0)),
        "signed_wait_us": wait,
        "total_us": micros,
        "timed": millis.isNotNull().cast("long"),
        "total_ms": millis,
        "max_total_us": micros,
        "max_total_ms": millis,
    }

    def entry(hour: Column, spilled: int, columns: dict[str, Column]) -> Column:
        numbers = columns | {"spilled": F.lit(spilled)}
        return F.struct(hour.alias("hour_start"), *[v.cast("long").alias(k) for k, v in numbers.items()])

    entries = F.array(entry(hour, 0, values))
    if step_report is not None:
        spills = (
            step_report.where(is_spill_step())
            .groupBy("query")
            .agg(F.collect_set(tu.utc_hour("start_time")).alias("spill_hours"))
        )
        log = log.join(spills, "query", "left")
        spilled = F.transform("spill_hours", lambda h: entry(h, 1, dict.fromkeys(values, F.lit(None))))
        entries = F.when(F.col("spill_hours").isNull(), entries).otherwise(F.concat(entries, spilled))
    return (
        log.select("service_class", (F.col("userid") == 1).alias("system_user"), *by, F.explode(entries).alias("e"))
        .groupBy("e.hour_start", "service_class", "system_user", *by)
        .agg(*[F.coalesce(F.sum(f"e.{c}"), F.lit(0)).alias(c) for c in SUMS], *[F.max(f"e.{c}").alias(c) for c in MAXIMA])
    )


def merge_hours(parts: DataFrame) -> DataFrame:
    """One row per hour, queue and kind of user from the totals of several parts of the log."""
    return parts.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS], *[F.max(c).alias(c) for c in MAXIMA])


# Series ----------------------------------------------------------------------


def _in_range(hours: DataFrame, start: Moment, end: Moment) -> DataFrame:
    return hours.where(tu.between("hour_start", (tu.utc(start), tu.utc(end))))


def queue_wait(hours: DataFrame, start: Moment, end: Moment) -> DataFrame:
    """Per hour: total wait seconds, NULL where nothing waited; every hour present."""
    from wlmlens.plans.series import hour_spine

    waits = _in_range(hours, start, end).where("waited > 0").groupBy("hour_start")
    found = waits.agg((F.sum("wait_us") / 1_000_000.0).alias("queue_sec"))
    return hour_spine(hours.sparkSession, start, end).join(found, "hour_start", "left")


def queue_wait_by_queue(
    hours: DataFrame, start: Moment, end: Moment, configured: Iterable[int] = CONFIGURED_SERVICE_CLASSES
) -> DataFrame:
    """Per hour and queue: what the hourly metric of waits per queue, run at its end, returned.

    Configured queues above 4 sum all waits before the run, however old.  All other queues
    together, as NULL, sum the hour's positive waits.
    """
    queue = F.when(F.col("service_class").isin(list(configured)), F.col("service_class")).cast("int")
    hours = hours.where((F.col("hour_start") < tu.ts_lit(end)) & (F.col("statements") > 0)).withColumn("wlm_queue_id", queue)
    # the time before the range counts as its first hour
    per_hour = (
        hours.where("wlm_queue_id > 4")
        .groupBy("wlm_queue_id", F.greatest("hour_start", tu.ts_lit(start)).alias("hour_start"))
        .agg(F.sum("signed_wait_us").alias("us"))
    )
    running = Window.partitionBy("wlm_queue_id").orderBy("hour_start")
    until = F.coalesce(F.lead("hour_start").over(running), tu.ts_lit(end))
    # a total holds until the queue's next hour with rows
    totals = per_hour.select("wlm_queue_id", F.sum("us").over(running).alias("us"), "hour_start", until.alias("until")).select(
        F.explode(F.sequence("hour_start", F.col("until") - F.expr("interval 1 hour"), F.expr("interval 1 hour"))).alias("hour_start"),
        "wlm_queue_id",
        (F.col("us") / 1_000_000.0).alias("queue_sec"),
    )
    others = _in_range(hours, start, end).where("wlm_queue_id is null and waited > 0").groupBy("hour_start", "wlm_queue_id")
    return totals.unionByName(others.agg((F.sum("wait_us") / 1_000_000.0).alias("queue_sec")))


def spills_by_queue(hours: DataFrame, start: Moment, end: Moment) -> DataFrame:
    """Per hour and queue: user statements that spilled."""
    found = _in_range(hours, start, end).where("spilled > 0")
    return found.groupBy("hour_start", F.col("service_class").alias("wlm_queue_id")).agg(F.sum("spilled").alias("spilled_queries"))


def runtime_by_queue(hours: DataFrame, start: Moment, end: Moment) -> DataFrame:
    """Per hour and queue: longest and mean time from entering the queue to the end (s), without the system user."""
    found = _in_range(hours, start, end).where("not system_user and statements > 0")
    return found.groupBy("hour_start", F.col("service_class").alias("wlm_queue_id")).agg(
        (F.max("max_total_ms") / 1000.0).alias("max_sec"),
        (tu.truncated_mean(F.sum("total_ms"), F.sum("timed")) / 1000.0).alias("avg_sec"),
    )


def queries_by_queue(hours: DataFrame, start: Moment, end: Moment) -> DataFrame:
    """Per hour and queue: statements that entered it, without the system user."""
    found = _in_range(hours, start, end).where("not system_user and statements > 0")
    return found.groupBy("hour_start", F.col("service_class").alias("wlm_queue_id")).agg(F.sum("statements").alias("queries"))


# Stored totals ---------------------------------------------------------------


def hours_table(spark: SparkSession, path: str) -> VersionedTable:
    """The stored totals at ``path``, a partition per delivery."""
    return VersionedTable(spark, path, QUEUE_HOURS_SCHEMA, ["delivery"])


def add_deliveries(queue_log: DataFrame, delivery: Column, path: str, again: bool = False) -> list[str]:
    """Add rows of the log to the totals at ``path``; ``delivery`` names the delivery that brought a row.

    Deliveries that are already included are skipped, so a run that stopped goes on where it was; with ``again``
    they are computed anew and take their own place.  Copies of a row must come in one delivery.  Returns the new ones.
    """
    table = hours_table(queue_log.sparkSession, path)
    now = table.state()
    rows = queue_log.withColumn("delivery", delivery)
    if not again and now.parts:
        rows = rows.where(~F.col("delivery").isin([p.split("=", 1)[1] for p in now.parts]))
    done = table.write(queue_hours(rows, by=["delivery"]).select(*QUEUE_HOURS_SCHEMA.names), replace=True, read_at=now)
    return sorted(p for p, versions in done.parts.items() if versions != now.parts.get(p))


def stored_queue_wait(
    spark: SparkSession, path: str, as_of: Moment, configured: Iterable[int] = CONFIGURED_SERVICE_CLASSES
) -> DataFrame:
    """The metric of waits per queue at a whole hour, from the stored totals instead of the whole log."""
    end = tu.utc(as_of)
    found = queue_wait_by_queue(merge_hours(hours_table(spark, path).read()), end - timedelta(hours=1), end, configured)
    return found.select("wlm_queue_id", F.col("queue_sec").alias("lasthour_wlm_total_queuetime_by_queue"))


def noon_delivery(end: str = "exec_end_time") -> Column:
    """The daily delivery of a row: the day at whose noon (UTC) it began."""
    return tu.utc_date(F.col(end) - F.expr("interval 12 hours")).cast("string")


def queue_hourly_rollup_job(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Hourly totals per queue, kept up to date from daily deliveries of the queue log.

    Takes the deliveries up to the last but one at once, then the last one, then the first one again, as a
    collector that repeats a delivery would.
    """
    use_utc(spark)
    log, target = read_telemetry(spark, source, "queue_log"), target or scratch_path(spark, "queue-hours")
    first, last = log.agg(F.min(noon_delivery()), F.max(noon_delivery())).first()
    if first is not None:
        add_deliveries(log.where(noon_delivery() < last), noon_delivery(), target)
        add_deliveries(log.where(noon_delivery() == last), noon_delivery(), target)
        add_deliveries(log.where(noon_delivery() == first), noon_delivery(), target, again=True)
    hours = merge_hours(hours_table(spark, target).read())
    seconds = [(F.col(c) / 1_000_000.0).alias(n) for c, n in (("wait_us", "wait_sec"), ("total_us", "total_sec"), ("max_total_us", "max_total_sec"))]
    return hours.select(*KEYS, "statements", "waited", *seconds)


# Reference SQL (DuckDB) over the telemetry tables.

QUEUE_HOURLY_ROLLUP_SQL = """
select date_trunc('hour', timezone('UTC', queue_start_time)) as hour_start, service_class, userid = 1 as system_user,
       count(distinct query) as statements, count(*) filter (total_queue_time > 0) as waited,
       coalesce(sum(total_queue_time) filter (total_queue_time > 0), 0) / 1e6 as wait_sec,
       sum(epoch_us(exec_end_time) - epoch_us(queue_start_time)) / 1e6 as total_sec,
       max(epoch_us(exec_end_time) - epoch_us(queue_start_time)) / 1e6 as max_total_sec
from (select distinct * from queue_log) group by all
"""
