"""Where time goes and what to change: waits by their causes, statements that got slower, and sort keys."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wlmlens.functions import timeutil as tu
from wlmlens.session import use_utc
from wlmlens.sources import drop_repeats, read_telemetry
from wlmlens.sources.telemetry import Source, in_key_range

#: Waits and runs are compared within blocks of so many microseconds.
BLOCK_US = 10 * tu.MINUTE_US
NOBODY = -1


def _blocks(rows: DataFrame, start: Column, end: Column, kind: str) -> DataFrame:
    """The part of each row's time from ``start`` to ``end`` (microseconds) in every block that it touches."""
    spans = rows.select("service_class", "userid", start.alias("start"), end.alias("end")).where("start < end")
    touched = F.sequence(F.floor(F.col("start") / BLOCK_US), F.floor((F.col("end") - 1) / BLOCK_US))
    return spans.withColumn("block", F.explode(touched)).select(
        "service_class",
        "block",
        F.lit(kind).alias("kind"),
        "userid",
        F.greatest("start", F.col("block") * BLOCK_US).alias("start"),
        F.least("end", (F.col("block") + 1) * BLOCK_US).alias("end"),
    )


def charge_waits(rows: pd.DataFrame) -> pd.DataFrame:
    """Seconds that each waiting user owes each running user in one block of one queue.

    Between two neighbouring starts or ends nothing changes, so each such moment counts by its
    length, the waiting rows of each user and the running rows' shares.
    """
    waits, runs = rows[rows["kind"] == "wait"], rows[rows["kind"] == "run"]
    edges = np.unique(rows[["start", "end"]].to_numpy())
    seconds = np.diff(edges) / 1e6

    def active(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        users, who = np.unique(part["userid"].to_numpy(), return_inverse=True)
        change = np.zeros((len(users), len(edges)))
        np.add.at(change, (who, np.searchsorted(edges, part["start"])), 1)
        np.add.at(change, (who, np.searchsorted(edges, part["end"])), -1)
        return users, change.cumsum(axis=1)[:, :-1]

    waiting, n_waiting = active(waits)
    running, n_running = active(runs)
    total = n_running.sum(axis=0)
    running, n_running = np.r_[running, NOBODY], np.vstack([n_running, total == 0])
    owed = (n_waiting * (seconds / np.maximum(total, 1))) @ n_running.T
    i, j = np.nonzero(owed)
    return pd.DataFrame({"waiting_user": waiting[i], "running_user": running[j], "wait_sec": owed[i, j]})


def queue_wait_causes(queue_log: DataFrame) -> DataFrame:
    """Per queue, the seconds that each user waited while each user's statements were running.

    Each moment of a wait is shared by all statements that run in the queue then; ``running_user`` is NULL for
    moments when none ran.  Waits begin with the queue time and last ``total_queue_time``.
    """
    log = drop_repeats(
        queue_log.select("query", "service_class", "userid", "queue_start_time", "total_queue_time", "exec_start_time", "exec_end_time"),
        "queue_log",
    )
    began = F.unix_micros("queue_start_time")
    waits = _blocks(log.where("total_queue_time > 0"), began, began + F.col("total_queue_time"), "wait")
    runs = _blocks(log, F.unix_micros("exec_start_time"), F.unix_micros("exec_end_time"), "run")
    # blocks without a wait owe nothing
    runs = runs.join(waits.select("service_class", "block").distinct(), ["service_class", "block"], "left_semi")

    def charge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return charge_waits(rows).assign(service_class=key[0])

    owed = waits.unionByName(runs).groupBy("service_class", "block").applyInPandas(
        charge, "service_class int, waiting_user int, running_user int, wait_sec double"
    )
    return owed.groupBy("service_class", "waiting_user", "running_user").agg(F.sum("wait_sec").alias("wait_sec")).select(
        "service_class", "waiting_user", F.nullif("running_user", F.lit(NOBODY)).alias("running_user"), "wait_sec"
    )


def statement_shape(text: Column | str) -> Column:
    """A statement without its literals: quoted text and numbers become ``?``, in lower case, with single spaces."""
    text = F.regexp_replace(F.regexp_replace(text, "'[^']*'", "?"), "[0-9]+", "?")
    return F.trim(F.regexp_replace(F.lower(text), "[ \t\n]+", " "))


def slower_statements(
    query_log: DataFrame, scan_steps: DataFrame, as_of: datetime | str = tu.DEFAULT_SERIES_END
) -> DataFrame:
    """Statement shapes whose mean run time of the last seven days is above that of the seven days before.

    ``added_sec`` is what that cost in all; the mean rows scanned tell whether they read more.
    Aborted and unfinished statements and those of the system user don't count.
    """
    end = tu.utc(as_of)
    week = timedelta(days=7)
    runs = drop_repeats(
        query_log.where(
            tu.between("starttime", (end - 2 * week, end))
            & F.expr("aborted = 0 and userid <> 1 and querytxt is not null and endtime >= starttime")
        ).select("query", "querytxt", "starttime", "endtime"),
        "query_log",
    )
    near = in_key_range(runs, "query", scan_steps)[0].select("query", "slice", "segment", "step", "rows")
    scanned = drop_repeats(near, "scan_steps").groupBy("query").agg(F.sum("rows").alias("rows"))
    values = runs.join(scanned, "query", "left").select(
        statement_shape("querytxt").alias("shape"),
        (F.col("starttime") >= tu.ts_lit(end - week)).alias("now"),
        tu.exact_seconds("starttime", "endtime").alias("sec"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
    )

    def of(week: str, value: str) -> Column:
        return F.when(F.col("now") == F.lit(week == "now"), F.col(value))

    return (
        values.groupBy("shape")
        .agg(
            *[F.count(of(w, "sec")).alias(f"runs_{w}") for w in ("before", "now")],
            *[F.avg(of(w, "sec")).alias(f"mean_sec_{w}") for w in ("before", "now")],
            *[F.avg(of(w, "rows")).alias(f"mean_rows_{w}") for w in ("before", "now")],
        )
        .where("mean_sec_now > mean_sec_before")
        .withColumn("added_sec", (F.col("mean_sec_now") - F.col("mean_sec_before")) * F.col("runs_now"))
    )


def sort_key_advice(
    plan_nodes: DataFrame,
    plan_steps: DataFrame,
    scan_steps: DataFrame,
    table_info: DataFrame,
    as_of: datetime | str = tu.DEFAULT_AS_OF,
) -> DataFrame:
    """Per table, the columns that its scans of the last week filtered by, ranked by the seconds these scans took."""
    scans = drop_repeats(
        scan_steps.where(tu.between("starttime", tu.week_window(as_of), strict_low=True) & F.col("perm_table_name").isNotNull())
        .select("userid", "query", "slice", "segment", "step", "starttime", "endtime", F.trim("perm_table_name").alias("table")),
        "scan_steps",
    )
    # seconds per step and table first, so that only sums are joined
    taken = F.greatest(tu.exact_seconds("starttime", "endtime"), F.lit(0.0))
    steps = scans.groupBy("userid", "query", "segment", "step", "table").agg(F.sum(taken).alias("sec"))
    name = r"\(([A-Za-z_][A-Za-z0-9_]*)(?=[ )])"
    nodes = drop_repeats(
        plan_nodes.where(F.col("info").startswith("Filter:") & (F.col("nodeid") > 0)).select("userid", "query", "nodeid", "info"),
        "plan_nodes",
    ).select("userid", "query", "nodeid", F.array_distinct(F.transform(F.regexp_extract_all("info", F.lit(name), F.lit(1)), F.lower)).alias("columns"))
    of_steps = drop_repeats(plan_steps.select("userid", "query", "nodeid", "segment", "step"), "plan_steps")
    filtered = (
        nodes.join(of_steps, ["userid", "query", "nodeid"])
        .join(steps, ["userid", "query", "segment", "step"])
        .select("table", "query", "sec", F.explode("columns").alias("column"))
    )
    # distinct statements are counted per table name and column before the tables are looked up
    costs = filtered.groupBy("table", "column").agg(F.sum("sec").alias("scan_sec"), F.countDistinct("query").alias("queries"))
    order = Window.partitionBy("table_id").orderBy(F.desc("scan_sec"), "column")  # a row per column of a table
    return (
        costs.join(table_info.select("table_id", "table", F.col("sortkey1").alias("sort_key")).distinct(), "table")
        .withColumn("rank", F.row_number().over(order))
        .select("table_id", "table", "column", "sort_key", "scan_sec", "queries", "rank")
    )


# Jobs over a telemetry source ------------------------------------------------


def queue_wait_causes_job(spark: SparkSession, source: Source) -> DataFrame:
    """Per queue, the seconds that each user waited while each user's statements were running."""
    use_utc(spark)
    return queue_wait_causes(read_telemetry(spark, source, "queue_log"))


def slower_statements_job(
    spark: SparkSession, source: Source, as_of: datetime | str = tu.DEFAULT_SERIES_END
) -> DataFrame:
    """Recurring statements that got slower than the week before."""
    use_utc(spark)
    return slower_statements(*[read_telemetry(spark, source, t) for t in ("query_log", "scan_steps")], as_of)


def sort_key_advice_job(spark: SparkSession, source: Source, as_of: datetime | str = tu.DEFAULT_AS_OF) -> DataFrame:
    """Columns that scans filter by, ranked per table."""
    use_utc(spark)
    tables = ("plan_nodes", "plan_steps", "scan_steps", "table_info")
    return sort_key_advice(*[read_telemetry(spark, source, t) for t in tables], as_of)


# Reference SQL (DuckDB) over the telemetry tables, for the default parameters.

QUEUE_WAIT_CAUSES_SQL = """
with q as (select distinct * from queue_log),
w as (select service_class, userid, query, epoch_us(queue_start_time) as a, epoch_us(queue_start_time) + total_queue_time as b
      from q where total_queue_time > 0),
r as (select service_class, userid, epoch_us(exec_start_time) as a, epoch_us(exec_end_time) as b
      from q where exec_start_time < exec_end_time),
edges as (select service_class, a as t from w union select service_class, b from w
          union select service_class, a from r union select service_class, b from r),
parts as (select service_class, t as a, lead(t) over (partition by service_class order by t) as b from edges),
running as (select p.service_class, p.a, p.b, r.userid, count(*) as n, sum(count(*)) over (partition by p.service_class, p.a) as total
            from parts p join r on r.service_class = p.service_class and r.a <= p.a and r.b >= p.b
            group by p.service_class, p.a, p.b, r.userid),
waiting as (select p.service_class, p.a, p.b, w.userid, count(*) as n
            from parts p join w on w.service_class = p.service_class and w.a <= p.a and w.b >= p.b
            group by p.service_class, p.a, p.b, w.userid)
select w.service_class, w.userid as waiting_user, r.userid as running_user,
       sum(w.n * (w.b - w.a) * coalesce(r.n / r.total, 1)) / 1e6 as wait_sec
from waiting w left join running r on r.service_class = w.service_class and r.a = w.a
group by all
"""

SLOWER_STATEMENTS_SQL = r"""
with s as (
  select query, trim(regexp_replace(lower(regexp_replace(regexp_replace(querytxt, '''[^'']*''', '?', 'g'), '[0-9]+', '?', 'g')),
                                    '[ \t\n]+', ' ', 'g')) as shape,
         starttime >= timestamptz '2026-11-08 00:00:00+00' as now, (epoch_us(endtime) - epoch_us(starttime)) / 1e6 as sec
  from (select distinct * from query_log)
  where starttime >= timestamptz '2026-11-01 00:00:00+00' and starttime < timestamptz '2026-11-15 00:00:00+00'
    and aborted = 0 and userid <> 1 and querytxt is not null and endtime >= starttime
), scanned as (select query, sum(rows) as n from (select distinct * from scan_steps) group by query),
v as (select s.*, coalesce(n, 0) as n from s left join scanned using (query)),
g as (
  select shape, count(*) filter (not now) as runs_before, count(*) filter (now) as runs_now,
         avg(sec) filter (not now) as mean_sec_before, avg(sec) filter (now) as mean_sec_now,
         avg(n) filter (not now) as mean_rows_before, avg(n) filter (now) as mean_rows_now
  from v group by shape
)
select *, (mean_sec_now - mean_sec_before) * runs_now as added_sec from g where mean_sec_now > mean_sec_before
"""

SORT_KEY_ADVICE_SQL = r"""
with f as (
  select distinct userid, query, nodeid, unnest(list_distinct(list_transform(
           regexp_extract_all(replace(info, ')', ' )'), '\(([A-Za-z_][A-Za-z0-9_]*) ', 1), lambda c: lower(c)))) as col
  from plan_nodes where info like 'Filter:%' and nodeid > 0
), scans as (
  select distinct * from scan_steps
  where starttime > timestamptz '2026-11-07 00:00:00+00' and starttime < timestamptz '2026-11-14 15:00:00+00'
), j as (
  select t.table_id, t."table", f.col, t.sortkey1, s.query, greatest((epoch_us(s.endtime) - epoch_us(s.starttime)) / 1e6, 0) as sec
  from f join (select distinct * from plan_steps) p using (userid, query, nodeid)
  join scans s using (userid, query, segment, step)
  join (select distinct * from table_info) t on t."table" = trim(s.perm_table_name)
), g as (
  select table_id, "table", col, sortkey1, sum(sec) as sec, count(distinct query) as n from j group by all
)
select table_id, "table", col as "column", sortkey1 as sort_key, sec as scan_sec, n as queries,
       row_number() over (partition by table_id order by sec desc, col) as rank
from g
"""
