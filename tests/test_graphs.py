"""Iterative graph jobs against recursive reference SQL and hand-built cases."""

import pytest

from tests.oracle import assert_same, data_dir
from wlmlens.operators import graphs
from wlmlens.schemas import TELEMETRY_SCHEMAS


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_plan_tree_depth(spark, scale):
    folder = data_dir(scale)
    assert assert_same(graphs.plan_tree_depth_job(spark, folder), graphs.PLAN_TREE_DEPTH_SQL, folder) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_coaccess_components(spark, scale):
    folder = data_dir(scale)
    out = graphs.table_coaccess_components_job(spark, folder)
    assert assert_same(out, graphs.TABLE_COACCESS_COMPONENTS_SQL, folder) > 0


def test_long_chain_and_orphans(spark):
    # query 1: a chain 1 <- 2 <- ... <- 40; query 2: node 5's parent 9 is missing, so 5 is a root
    rows = [(0, 1, 1, 0, "root", None)] + [(0, 1, i, i - 1, "n", None) for i in range(2, 41)]
    rows += [(0, 2, 5, 9, "orphan", None), (0, 2, 6, 5, "child", None), (0, 2, 6, 5, "child", None)]
    df = spark.createDataFrame(rows, TELEMETRY_SCHEMAS["plan_nodes"])
    got = {r.query: (r.nodes, r.depth) for r in graphs.plan_tree_depth(df).collect()}
    assert got == {1: (40, 40), 2: (2, 2)}


def test_components_chain_through_queries(spark):
    # a-b in query 1, b-c in query 2, d alone in query 3, e with a worktable in query 4
    names = [(1, "b  "), (1, "a"), (2, "c"), (2, "b"), (3, "d"), (4, "e"), (4, "Internal Worktable"), (5, None)]
    rows = [(1, q, 0, 0, i, None, None, 1, 1, n, 1) for i, (q, n) in enumerate(names)]
    import datetime

    t = datetime.datetime(2026, 11, 2, tzinfo=datetime.timezone.utc)
    rows = [r[:5] + (t, t) + r[7:] for r in rows]
    df = spark.createDataFrame(rows, TELEMETRY_SCHEMAS["scan_steps"])
    got = {r.table_name: (r.component, r.component_size) for r in graphs.table_coaccess_components(df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1)}
