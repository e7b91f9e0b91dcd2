"""Workload analytics over the statement log.

Statements are the distinct ``query`` values of ``query_log`` (rows equal
in ``query`` are copies, so deduplicating on the key is exact).  A statement
is *finished* when its ``endtime`` is set and not before its ``starttime``.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wlmlens.functions import timeutil as tu
from wlmlens.functions.ranking import next_in_order, top_k_per_group
from wlmlens.sources import drop_repeats
from wlmlens.sources.telemetry import table_job

TEN_MINUTES_US = 600_000_000

# Run-time bands of the daily histogram: (label, lower bound in seconds).
RUNTIME_BANDS = [("<1s", 0.0), ("1-10s", 1.0), ("10-100s", 10.0), ("100-1000s", 100.0), (">=1000s", 1000.0)]


def _statements(query_log: DataFrame, columns: list[str]) -> DataFrame:
    cols = ["query"] + [c for c in columns if c != "query"]
    return drop_repeats(query_log.select(*cols), "query_log")


def _finished(df: DataFrame) -> DataFrame:
    return df.where(F.col("endtime").isNotNull() & (F.col("endtime") >= F.col("starttime")))


def peak_concurrency_by_minute(query_log: DataFrame) -> DataFrame:
    """Statements active in each UTC minute (from their start minute to their end minute)."""
    s = _finished(_statements(query_log, ["starttime", "endtime"]))
    first = F.floor(F.unix_micros("starttime") / F.lit(tu.MINUTE_US))
    last = F.floor(F.unix_micros("endtime") / F.lit(tu.MINUTE_US))
    minutes = s.select(F.explode(F.sequence(first, last)).alias("m"))
    return minutes.groupBy("m").agg(F.count(F.lit(1)).alias("active")).select(
        F.timestamp_micros(F.col("m") * F.lit(tu.MINUTE_US)).alias("minute_start"), "active"
    )


def aborted_by_hour(query_log: DataFrame) -> DataFrame:
    """Statements started and aborted per UTC hour, with the aborted share."""
    s = _statements(query_log, ["starttime", "aborted"])
    return (
        s.groupBy(tu.utc_hour("starttime").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("statements"),
            F.count(F.when(F.col("aborted") == 1, 1)).alias("aborted"),
        )
        .withColumn("aborted_share", F.col("aborted") / F.col("statements"))
    )


def runtime_band(seconds: F.Column) -> F.Column:
    band = F.lit(RUNTIME_BANDS[0][0])
    for label, low in RUNTIME_BANDS[1:]:
        band = F.when(seconds >= low, F.lit(label)).otherwise(band)
    return band


def runtime_histogram_daily(query_log: DataFrame) -> DataFrame:
    """Finished statements per UTC day and run-time band."""
    s = _finished(_statements(query_log, ["starttime", "endtime"]))
    return (
        s.select(
            tu.utc_date("starttime").alias("day"),
            runtime_band(tu.exact_seconds("starttime", "endtime")).alias("band"),
        )
        .groupBy("day", "band")
        .agg(F.count(F.lit(1)).alias("statements"))
    )


def user_workload_daily(query_log: DataFrame, queue_log: DataFrame) -> DataFrame:
    """Per user and UTC day: statements, run seconds, queue seconds and aborts."""
    s = _statements(query_log, ["userid", "starttime", "endtime", "aborted"])
    waits = drop_repeats(
        queue_log.where(F.col("total_queue_time") > 0).select("query", "total_queue_time"), "queue_log"
    ).groupBy("query").agg((F.sum("total_queue_time") / 1_000_000.0).alias("wait_sec"))
    finished = F.col("endtime").isNotNull() & (F.col("endtime") >= F.col("starttime"))
    return (
        s.join(waits, "query", "left")
        .groupBy("userid", tu.utc_date("starttime").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("statements"),
            F.coalesce(F.sum(F.when(finished, tu.exact_seconds("starttime", "endtime"))), F.lit(0.0)).alias("run_sec"),
            F.coalesce(F.sum("wait_sec"), F.lit(0.0)).alias("queue_sec"),
            F.count(F.when(F.col("aborted") == 1, 1)).alias("aborted"),
        )
    )


def runtime_day_over_day(query_log: DataFrame) -> DataFrame:
    """Daily mean run time of finished statements and its change from the day before."""
    s = _finished(_statements(query_log, ["starttime", "endtime"]))
    daily = s.groupBy(tu.utc_date("starttime").alias("day")).agg(
        F.count(F.lit(1)).alias("statements"),
        F.avg(tu.exact_seconds("starttime", "endtime")).alias("mean_run_sec"),
    )
    prev = daily.select(F.date_add("day", 1).alias("day"), F.col("mean_run_sec").alias("prev_mean_run_sec"))
    return daily.join(prev, "day", "left").withColumn(
        "change", F.col("mean_run_sec") - F.col("prev_mean_run_sec")
    )


def largest_transactions(query_log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` transactions with the most statements (ties by xid ascending)."""
    s = _statements(query_log, ["xid", "userid", "starttime", "endtime"])
    per_xid = s.groupBy("xid").agg(
        F.count(F.lit(1)).alias("statements"),
        F.countDistinct("userid").alias("users"),
        F.min("starttime").alias("first_start"),
        F.max("endtime").alias("last_end"),
    )
    order = [F.col("statements").desc(), F.col("xid").asc_nulls_last()]
    top = per_xid.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "xid", "statements", "users", "first_start", "last_end",
    )


def top_statements_per_database(query_log: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` longest finished statements of each database (ties by query ascending)."""
    s = _finished(_statements(query_log, ["userid", "database", "querytxt", "starttime", "endtime"]))
    rows = s.where(F.trim("database").isNotNull()).select(
        F.trim("database").alias("database"),
        "query",
        "userid",
        tu.exact_seconds("starttime", "endtime").alias("run_sec"),
        F.rtrim(F.substring("querytxt", 1, 80)).alias("text"),
    )
    top = top_k_per_group(
        rows, ["database"], [F.col("run_sec").desc(), F.col("query").asc()], k,
        salt=F.pmod(F.xxhash64("query"), F.lit(64)),
    )
    return top.select("database", F.col("rank").cast("int"), "query", "userid", "run_sec", "text")


def rerun_after_abort(query_log: DataFrame, within_us: int = TEN_MINUTES_US) -> DataFrame:
    """Aborted statements that the same user ran again (same text) within ten minutes.

    The rerun is the earliest later start of the same (user, text), ties by
    smaller query.  Starts of one (user, text) are reduced to one row each
    (smallest query), and each start is linked to the next one in a
    range-partitioned order, so no (user, text) is sorted in one task and no
    pairs are formed.
    """
    s = _statements(query_log, ["userid", "querytxt", "starttime", "aborted"]).where(
        F.col("querytxt").isNotNull()
    ).withColumn("text", F.rtrim("querytxt"))
    # Only (user, text) pairs with an aborted statement can have a rerun.
    aborted_keys = s.where(F.col("aborted") == 1).select("userid", "text").distinct()
    s = s.join(aborted_keys, ["userid", "text"], "left_semi")
    starts = s.groupBy("userid", "text", "starttime").agg(
        F.min("query").alias("q"), F.min_by("aborted", "query").alias("ab")
    )
    linked = next_in_order(starts, ["userid", "text"], "starttime", ["q", "ab"])
    aborted = s.where(F.col("aborted") == 1).select("query", "userid", "text", "starttime")
    gap_us = F.unix_micros("next_starttime") - F.unix_micros("starttime")
    return (
        aborted.join(linked.drop("q", "ab"), ["userid", "text", "starttime"])
        .where(F.col("next_starttime").isNotNull() & (gap_us <= F.lit(within_us)))
        .select(
            F.col("query").alias("aborted_query"),
            F.col("next_q").alias("rerun_query"),
            "userid",
            (gap_us / 1_000_000.0).alias("gap_sec"),
            F.col("next_ab").alias("rerun_aborted"),
        )
    )


def fingerprint(text: F.Column) -> F.Column:
    """Statement text with literals masked: quoted strings and digit runs become ``?``,
    lower case, white-space runs as one space, no surrounding spaces."""
    masked = F.regexp_replace(F.regexp_replace(text, r"'[^']*'", "?"), r"[0-9]+", "?")
    return F.trim(F.regexp_replace(F.lower(masked), r"[ \t\n]+", " "))


def statement_fingerprints(query_log: DataFrame) -> DataFrame:
    """Statements grouped by masked text: count, users, finished run seconds, first seen."""
    s = _statements(query_log, ["userid", "querytxt", "starttime", "endtime"]).where(
        F.col("querytxt").isNotNull()
    )
    finished = F.col("endtime").isNotNull() & (F.col("endtime") >= F.col("starttime"))
    return s.groupBy(fingerprint(F.col("querytxt")).alias("fingerprint")).agg(
        F.count(F.lit(1)).alias("statements"),
        F.countDistinct("userid").alias("users"),
        F.coalesce(F.sum(F.when(finished, tu.exact_seconds("starttime", "endtime"))), F.lit(0.0)).alias("run_sec"),
        F.min("starttime").alias("first_seen"),
    )


def runtime_anomaly_hours(query_log: DataFrame, days: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Hours whose mean run time departs from the same hour on the previous ``days`` days.

    Hourly means are one row per hour; each hour's baseline is gathered with
    an equi-join on ``hour + k days`` (k = 1..days), not a range join.
    """
    s = _finished(_statements(query_log, ["starttime", "endtime"]))
    hourly = s.groupBy(tu.utc_hour("starttime").alias("hour_start")).agg(
        F.avg(tu.exact_seconds("starttime", "endtime")).alias("mean_run_sec")
    )
    shifted = hourly.select(
        F.explode(F.sequence(F.lit(1), F.lit(days))).alias("k"), "hour_start", "mean_run_sec"
    ).select(
        (F.col("hour_start") + F.make_dt_interval(F.col("k"))).alias("hour_start"),
        F.col("mean_run_sec").alias("x"),
    )
    base = shifted.groupBy("hour_start").agg(
        F.count(F.lit(1)).cast("int").alias("baseline_n"),
        F.avg("x").alias("baseline_mean"),
        F.stddev_samp("x").alias("baseline_sd"),
    )
    out = hourly.join(base, "hour_start", "left").withColumn(
        "baseline_n", F.coalesce(F.col("baseline_n"), F.lit(0))
    )
    sd = F.when(F.col("baseline_n") >= 2, F.col("baseline_sd"))
    anomaly = (
        (F.col("baseline_n") >= 3)
        & (sd > 0)
        & (F.abs(F.col("mean_run_sec") - F.col("baseline_mean")) > F.lit(sigmas) * sd)
    )
    return out.select(
        "hour_start", "mean_run_sec", "baseline_n", "baseline_mean", sd.alias("baseline_sd"),
        F.coalesce(anomaly, F.lit(False)).alias("anomaly"),
    )


def nested_loop_queries_daily(query_log: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """Per UTC day: statements, those whose plan has a nested loop join, and the share."""
    s = _statements(query_log, ["starttime"])
    nested = (
        plan_nodes.where(F.col("plannode").contains("Nested Loop"))
        .select("query")
        .distinct()
        .withColumn("nested", F.lit(1))
    )
    return (
        s.join(nested, "query", "left")
        .groupBy(tu.utc_date("starttime").alias("day"))
        .agg(F.count(F.lit(1)).alias("statements"), F.count("nested").alias("nested_loop_statements"))
        .withColumn("share", F.col("nested_loop_statements") / F.col("statements"))
    )


# Jobs over a telemetry source ------------------------------------------------


peak_concurrency_by_minute_job = table_job(peak_concurrency_by_minute, "query_log")
aborted_by_hour_job = table_job(aborted_by_hour, "query_log")
runtime_histogram_daily_job = table_job(runtime_histogram_daily, "query_log")
user_workload_daily_job = table_job(user_workload_daily, "query_log", "queue_log")
runtime_day_over_day_job = table_job(runtime_day_over_day, "query_log")
largest_transactions_job = table_job(largest_transactions, "query_log")
top_statements_per_database_job = table_job(top_statements_per_database, "query_log")
rerun_after_abort_job = table_job(rerun_after_abort, "query_log")
statement_fingerprints_job = table_job(statement_fingerprints, "query_log")
runtime_anomaly_hours_job = table_job(runtime_anomaly_hours, "query_log")
nested_loop_queries_daily_job = table_job(nested_loop_queries_daily, "query_log", "plan_nodes")


# Reference SQL (DuckDB) over the telemetry tables.

_Q = "(SELECT DISTINCT * FROM query_log)"
_FIN = "endtime IS NOT NULL AND endtime >= starttime"
_SECS = "(epoch_us(endtime) - epoch_us(starttime)) / 1000000.0"

PEAK_CONCURRENCY_BY_MINUTE_SQL = f"""
WITH m AS (
  SELECT query, unnest(generate_series(epoch_us(starttime) // 60000000, epoch_us(endtime) // 60000000)) AS m
  FROM {_Q} q WHERE {_FIN}
)
SELECT make_timestamp(m * 60000000) AS minute_start, count(DISTINCT query) AS active FROM m GROUP BY m
"""

ABORTED_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', starttime)) AS hour_start, count(DISTINCT query) AS statements,
       count(DISTINCT CASE WHEN aborted = 1 THEN query END) AS aborted,
       count(DISTINCT CASE WHEN aborted = 1 THEN query END) / count(DISTINCT query) AS aborted_share
FROM {_Q} q GROUP BY 1
"""

RUNTIME_HISTOGRAM_DAILY_SQL = f"""
SELECT CAST(timezone('UTC', starttime) AS DATE) AS day,
       CASE WHEN {_SECS} < 1 THEN '<1s' WHEN {_SECS} < 10 THEN '1-10s' WHEN {_SECS} < 100 THEN '10-100s'
            WHEN {_SECS} < 1000 THEN '100-1000s' ELSE '>=1000s' END AS band,
       count(DISTINCT query) AS statements
FROM {_Q} q WHERE {_FIN} GROUP BY 1, 2
"""

USER_WORKLOAD_DAILY_SQL = f"""
WITH s AS (SELECT * FROM {_Q} q),
w AS (SELECT query, sum(total_queue_time) / 1000000.0 AS wait_sec
      FROM (SELECT DISTINCT * FROM queue_log) x WHERE total_queue_time > 0 GROUP BY query)
SELECT s.userid, CAST(timezone('UTC', s.starttime) AS DATE) AS day, count(DISTINCT s.query) AS statements,
       coalesce(sum(CASE WHEN s.endtime IS NOT NULL AND s.endtime >= s.starttime
                    THEN (epoch_us(s.endtime) - epoch_us(s.starttime)) / 1000000.0 END), 0.0) AS run_sec,
       coalesce(sum(w.wait_sec), 0.0) AS queue_sec,
       count(DISTINCT CASE WHEN s.aborted = 1 THEN s.query END) AS aborted
FROM s LEFT JOIN w ON w.query = s.query
GROUP BY 1, 2
"""

RUNTIME_DAY_OVER_DAY_SQL = f"""
WITH d AS (
  SELECT CAST(timezone('UTC', starttime) AS DATE) AS day, count(*) AS statements, avg({_SECS}) AS mean_run_sec
  FROM {_Q} q WHERE {_FIN} GROUP BY 1
)
SELECT d.day, d.statements, d.mean_run_sec, p.mean_run_sec AS prev_mean_run_sec,
       d.mean_run_sec - p.mean_run_sec AS change
FROM d LEFT JOIN d p ON p.day = d.day - INTERVAL 1 DAY
"""

LARGEST_TRANSACTIONS_SQL = f"""
WITH t AS (
  SELECT xid, count(DISTINCT query) AS statements, count(DISTINCT userid) AS users,
         min(starttime) AS first_start, max(endtime) AS last_end
  FROM {_Q} q GROUP BY xid
)
SELECT CAST(row_number() OVER (ORDER BY statements DESC, xid ASC) AS INTEGER) AS rank, xid, statements, users,
       timezone('UTC', first_start) AS first_start, timezone('UTC', last_end) AS last_end
FROM t ORDER BY statements DESC, xid ASC LIMIT 20
"""

TOP_STATEMENTS_PER_DATABASE_SQL = f"""
WITH s AS (
  SELECT trim(database) AS database, query, userid, {_SECS} AS run_sec,
         rtrim(substring(querytxt, 1, 80)) AS text
  FROM {_Q} q WHERE database IS NOT NULL AND {_FIN}
), r AS (SELECT *, row_number() OVER (PARTITION BY database ORDER BY run_sec DESC, query ASC) AS rank FROM s)
SELECT database, CAST(rank AS INTEGER) AS rank, query, userid, run_sec, text FROM r WHERE rank <= 5
"""

RERUN_AFTER_ABORT_SQL = f"""
WITH s AS (SELECT query, userid, rtrim(querytxt) AS text, starttime, aborted FROM {_Q} q WHERE querytxt IS NOT NULL),
p AS (
  SELECT a.query AS aborted_query, b.query AS rerun_query, a.userid,
         (epoch_us(b.starttime) - epoch_us(a.starttime)) / 1000000.0 AS gap_sec, b.aborted AS rerun_aborted,
         row_number() OVER (PARTITION BY a.query ORDER BY b.starttime, b.query) AS rn
  FROM s a JOIN s b ON a.userid = b.userid AND a.text = b.text
   AND b.starttime > a.starttime AND b.starttime <= a.starttime + INTERVAL 10 MINUTE
  WHERE a.aborted = 1
)
SELECT aborted_query, rerun_query, userid, gap_sec, rerun_aborted FROM p WHERE rn = 1
"""

STATEMENT_FINGERPRINTS_SQL = f"""
WITH s AS (
  SELECT *, trim(regexp_replace(lower(regexp_replace(regexp_replace(querytxt, '''[^'']*''', '?', 'g'),
                                                      '[0-9]+', '?', 'g')), '[ \\t\\n]+', ' ', 'g')) AS fingerprint
  FROM {_Q} q WHERE querytxt IS NOT NULL
)
SELECT fingerprint, count(DISTINCT query) AS statements, count(DISTINCT userid) AS users,
       coalesce(sum(CASE WHEN {_FIN} THEN {_SECS} END), 0.0) AS run_sec,
       timezone('UTC', min(starttime)) AS first_seen
FROM s GROUP BY fingerprint
"""

RUNTIME_ANOMALY_HOURS_SQL = f"""
WITH h AS (
  SELECT date_trunc('hour', timezone('UTC', starttime)) AS hour_start, avg({_SECS}) AS x
  FROM {_Q} q WHERE {_FIN} GROUP BY 1
), b AS (
  SELECT h.hour_start, count(p.x) AS n, avg(p.x) AS m, stddev_samp(p.x) AS sd
  FROM h LEFT JOIN h p ON p.hour_start IN (h.hour_start - INTERVAL 1 DAY, h.hour_start - INTERVAL 2 DAY,
     h.hour_start - INTERVAL 3 DAY, h.hour_start - INTERVAL 4 DAY, h.hour_start - INTERVAL 5 DAY,
     h.hour_start - INTERVAL 6 DAY, h.hour_start - INTERVAL 7 DAY)
  GROUP BY h.hour_start
)
SELECT h.hour_start, h.x AS mean_run_sec, CAST(b.n AS INTEGER) AS baseline_n,
       b.m AS baseline_mean, CASE WHEN b.n >= 2 THEN b.sd END AS baseline_sd,
       coalesce(b.n >= 3 AND b.sd > 0 AND abs(h.x - b.m) > 3 * b.sd, false) AS anomaly
FROM h JOIN b ON b.hour_start = h.hour_start
"""

NESTED_LOOP_QUERIES_DAILY_SQL = f"""
WITH s AS (SELECT query, CAST(timezone('UTC', starttime) AS DATE) AS day FROM {_Q} q),
n AS (SELECT DISTINCT query FROM plan_nodes WHERE plannode LIKE '%Nested Loop%')
SELECT s.day, count(DISTINCT s.query) AS statements, count(DISTINCT n.query) AS nested_loop_statements,
       count(DISTINCT n.query) / count(DISTINCT s.query) AS share
FROM s LEFT JOIN n ON n.query = s.query GROUP BY s.day
"""
