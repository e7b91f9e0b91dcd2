"""History table round trips, idempotent replace and upgrade, and distributed numbering."""

import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.oracle import data_dir
from wlmlens.functions.ranking import next_in_order, ranks_within_groups, top_k_per_group, values_at_shares
from wlmlens.plans import catalogue, history, snapshot
from wlmlens.schemas import PER_QUEUE_COLUMNS

AS_OF = datetime(2026, 11, 14, 15, tzinfo=timezone.utc)


def _rows(df, cols=None):
    cols = cols or [c for c in df.columns]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_replace_keeps_older_rows_without_a_metric(spark, tmp_path):
    tables = snapshot.source_tables(spark, data_dir("odd"), snapshot.LOG_TABLES)
    rows = snapshot.collect_snapshot(tables, AS_OF, cadence="hourly")
    older, target = rows.drop("metric", *PER_QUEUE_COLUMNS), str(tmp_path / "new")
    history.append_history(older, str(tmp_path / "old"))
    history.upgrade_history_table(spark, str(tmp_path / "old"), target)
    metrics = [r.metric for r in rows.select("metric").distinct().collect()]
    for _ in range(2):
        history.append_history(rows, target, replace=True, metrics=metrics)
        back = history.read_history(spark, target)
        assert back.where("metric is null").count() == back.where("metric is not null").count() == rows.count() > 0


def test_upgrade_is_idempotent(spark):
    tables = snapshot.source_tables(spark, data_dir("odd"), snapshot.LOG_TABLES)
    old = snapshot.collect_snapshot(tables, AS_OF, cadence="hourly").drop(*PER_QUEUE_COLUMNS)
    once = history.upgrade_history(old)
    twice = history.upgrade_history(once)
    assert once.columns == twice.columns
    assert _rows(once) == _rows(twice)
    assert once.where("lashour_wlm_queries_spilled_to_disk_count <> 0 OR wlm_queue_id IS NOT NULL").count() == 0


def test_consecutive_row_numbers_with_ties_and_nulls(spark):
    # made-up values with repeats and NULLs, spread over many partitions
    data = [(i % 7 if i % 5 else None, f"k{i % 3}") for i in range(500)]
    df = spark.createDataFrame(data, "v int, k string").repartition(9)
    order = [F.col("v").desc_nulls_last(), F.col("k").asc()]
    out = history.consecutive_row_numbers(df, order).collect()
    assert sorted(r.row_no for r in out) == list(range(1, 501))
    by_no = [(r.v, r.k) for r in sorted(out, key=lambda r: r.row_no)]
    assert by_no == sorted(data, key=lambda t: (t[0] is None, -(t[0] or 0), t[1]))


def test_ranks_and_top_k_against_brute_force(spark):
    # one hot group holding most rows, a NULL group and small groups
    data = [("hot", float(i % 97)) for i in range(3000)] + [(None, 1.0), (None, 0.5)] + [
        (f"g{i}", float(i)) for i in range(20)
    ]
    df = spark.createDataFrame(data, "g string, x double").repartition(7)
    ranked = ranks_within_groups(df, ["g"], "x").collect()
    for g in {d[0] for d in data}:
        xs = sorted(x for gg, x in data if gg == g)
        got = sorted((r["rank"], r.x) for r in ranked if r.g == g)
        assert [r for r, _ in got] == list(range(1, len(xs) + 1))
        assert [x for _, x in got] == xs
    top = top_k_per_group(df.withColumn("id", F.monotonically_increasing_id()), ["g"],
                          [F.col("x").desc(), F.col("id").asc()], 3).collect()
    hot = sorted((r["rank"], r.x) for r in top if r.g == "hot")
    assert hot == [(1, 96.0), (2, 96.0), (3, 96.0)]
    assert sum(1 for r in top if r.g is None) == 2


def test_next_in_order_against_brute_force(spark):
    # a hot group over many partitions, a NULL group, singletons
    data = [("hot", i * 3, i) for i in range(2000)] + [(None, 5, 1), (None, 2, 2)] + [(f"g{i}", 1, i) for i in range(30)]
    df = spark.createDataFrame(data, "g string, t long, v long").repartition(11)
    got = {(r.g, r.t): (r.next_t, r.next_v) for r in next_in_order(df, ["g"], "t", ["v"]).collect()}
    want = {}
    for g in {d[0] for d in data}:
        rows = sorted((t, v) for gg, t, v in data if gg == g)
        for (t, _), nxt in zip(rows, rows[1:] + [(None, None)]):
            want[(g, t)] = nxt
    assert got == want


def test_keys_do_not_depend_on_session_zone(spark):
    stamp = datetime(2026, 11, 14, 15, 7, 9, tzinfo=timezone.utc)
    df = spark.createDataFrame([(stamp,)], "t timestamp")
    cols = [history._utc_clock("t"), history.result_guid(F.lit("m"), F.col("t"))]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        utc = df.select(*cols).first()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = df.select(*cols).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(utc) == tuple(other) and utc[0] == "15:07:09"


def test_compaction_keeps_rows_and_leaves_one_file_per_snapshot(spark, tmp_path):
    tables = snapshot.source_tables(spark, data_dir("odd"), snapshot.LOG_TABLES)
    target = str(tmp_path / "h")
    rows = snapshot.collect_snapshot(tables, AS_OF, cadence="hourly")
    # a writer that does not cluster by snapshot leaves several files per partition
    rows.repartition(4).write.partitionBy(*history.PARTITIONS).parquet(target)
    history.append_history(snapshot.collect_snapshot(tables, AS_OF + timedelta(hours=1), cadence="hourly"), target)
    before = _rows(history.read_history(spark, target))
    for want in (1, 0):  # a second compaction finds nothing to do
        assert history.compact_history(spark, target, AS_OF.date(), AS_OF.date()) == want
        assert _rows(history.read_history(spark, target)) == before
    files = history.history_table(spark, target).read(columns=["_metadata.file_path"])
    assert {r.n for r in files.groupBy("snapshot_time").agg(F.count_distinct("file_path").alias("n")).collect()} == {1}
    # rows that arrive after a compaction are kept by the next one
    history.append_history(rows, target)
    history.compact_history(spark, target, AS_OF.date(), AS_OF.date())
    assert history.read_history(spark, target).count() == len(before) + rows.count()


def test_a_result_set_is_found_in_its_own_snapshot(spark, tmp_path):
    tables = snapshot.source_tables(spark, data_dir("odd"), ["query_log", "queue_log"])
    target = str(tmp_path / "h")
    for k in range(3):
        history.append_history(snapshot.collect_snapshot(tables, AS_OF - timedelta(hours=k), cadence="hourly"), target, replace=True)
    everything = history.read_history(spark, target)
    guid = everything.where("metric = 'runtime_by_queue' and snapshot_time = '14:00:00'").first().guid
    found = history.read_history(spark, target, guid=guid)
    assert _rows(found) == _rows(everything.where(F.col("guid") == guid)) and found.count() > 0
    assert all("snapshot_time=14" in f for f in found.inputFiles())
    assert history.read_history(spark, target, guid="unknown").count() == 0
    sets = catalogue.result_sets(catalogue.catalogue_of(history.history_table(spark, target))).collect()
    assert len(sets) == everything.select("guid").distinct().count() and all(r.latest for r in sets)
    assert {r.filled for r in sets if r.guid == guid} == {
        "lasthour_wlm_avgqueryexecutiontime_sec,lasthour_wlm_maxqueryexecutiontime_sec,wlm_queue_id"
    }


def test_older_table_gets_queue_columns_in_place(spark, tmp_path):
    old = tmp_path / "old"
    spark.sql("select 'a' as guid, 1 as row_no").write.parquet(str(old))
    before = {f.name: f.stat().st_mtime_ns for f in old.iterdir()}
    spark.sql(f"create table older_history using parquet location '{old}'")
    try:
        for _ in range(2):  # a second call changes nothing
            history.add_queue_columns(spark, "older_history")
        row = spark.table("older_history").first()
    finally:
        spark.sql("drop table older_history")
    assert (row.guid, row.wlm_queue_id, row.lasthour_wlm_query_count) == ("a", None, None)
    assert row.lasthour_wlm_total_queuetime_by_queue == 0 and row.lashour_wlm_queries_spilled_to_disk_count == 0
    assert {f.name: f.stat().st_mtime_ns for f in old.iterdir()} == before


def test_values_at_shares_are_exact(spark):
    rng = random.Random(5)
    sizes = {"a": 3000, "b": 1, None: 40, "same": 500}
    rows = [(g, 7 if g == "same" else rng.choice([0, rng.randrange(3000), rng.randrange(2**44)])) for g, n in sizes.items() for _ in range(n)]
    shares = [0.01, 0.5, 0.9, 0.99, 1]
    df = spark.createDataFrame(rows, "g string, x long").repartition(5)
    got = {r.g: tuple(r)[1:] for r in values_at_shares(df, ["g"], "x", shares).collect()}
    for g, n in sizes.items():
        values = sorted(x for k, x in rows if k == g)
        assert got[g] == (n, *[values[-(-round(share * 100) * n // 100) - 1] for share in shares])
    assert values_at_shares(df.limit(0), ["g"], "x", shares).count() == 0
