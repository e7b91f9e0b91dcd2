"""Graph analytics: plan-tree depth and table co-access components.

Both are iterative DataFrame jobs.  Each round is a join and an
aggregation; the round's result is checkpointed (to the shared folder named
by ``spark.checkpoint.dir``) so the plan does not grow with the number of
rounds and a lost executor only repeats the current round.  The only value
brought to the driver per round is a count, to test for convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wlmlens.functions.components import connected_components
from wlmlens.functions.ranking import materialize
from wlmlens.sources import drop_repeats
from wlmlens.sources.telemetry import table_job

WORKTABLE = "Internal Worktable"


def plan_tree_depth(plan_nodes: DataFrame) -> DataFrame:
    """Per query: plan nodes and the depth of the plan tree (a root has depth 1).

    A node whose parent is 0 or not a node of the same query is a root.
    Depths come from pointer doubling: every node holds an ancestor and the
    distance to it; each round replaces the ancestor by the ancestor's
    ancestor and adds the distances, so chains of any length finish in
    about log2(depth) rounds.  No tree is deeper than its number of nodes:
    what is unfinished after that many steps hangs on a loop of parents, and
    the depth of such a query is NULL.
    """
    nodes = drop_repeats(plan_nodes.select("query", "nodeid", "parentid"), "plan_nodes")
    parents = nodes.select("query", F.col("nodeid").alias("parentid"), F.lit(True).alias("is_node"))
    state = nodes.join(parents, ["query", "parentid"], "left").select(
        "query",
        "nodeid",
        F.when((F.col("parentid") != 0) & F.col("is_node"), F.col("parentid")).alias("anc"),
        F.when((F.col("parentid") != 0) & F.col("is_node"), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
    )
    state = materialize(state)
    largest = state.groupBy("query").count().agg(F.max("count")).first()[0] or 0
    for _ in range(largest.bit_length() + 1):
        if state.where(F.col("anc").isNotNull()).limit(1).count() == 0:
            break
        hop = state.select(
            "query", F.col("nodeid").alias("anc"), F.col("anc").alias("anc2"), F.col("dist").alias("dist2")
        )
        state = materialize(
            state.join(hop, ["query", "anc"], "left").select(
                "query",
                "nodeid",
                F.when(F.col("anc").isNull(), None).otherwise(F.col("anc2")).alias("anc"),
                (F.col("dist") + F.coalesce(F.col("dist2"), F.lit(0))).alias("dist"),
            )
        )
    return state.groupBy("query").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.when(F.count("anc") == 0, F.max("dist") + 1).cast("int").alias("depth"),
    )


def table_coaccess_components(scan_steps: DataFrame) -> DataFrame:
    """Tables linked (directly or through others) by being scanned in the same query.

    Each query links its tables to its smallest table name (a star, never
    all pairs), which leaves one small edge list over table names.  Its
    connected components are named after their smallest table.
    """
    name = F.rtrim("perm_table_name")
    pairs = (
        scan_steps.where(name.isNotNull() & (name != WORKTABLE))
        .select("query", name.alias("name"))
        .distinct()
    )
    centers = pairs.groupBy("query").agg(F.min("name").alias("center"))
    edges = pairs.join(centers, "query").select("name", "center").where(F.col("name") != F.col("center")).distinct()
    joined = connected_components(edges.select(F.col("name").alias("a"), F.col("center").alias("b")))
    labels = pairs.select("name").distinct().join(joined.withColumnRenamed("node", "name"), "name", "left").select(
        "name", F.coalesce("component", "name").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("name").alias("table_name"), F.col("label").alias("component"), "component_size"
    )


plan_tree_depth_job = table_job(plan_tree_depth, "plan_nodes")
table_coaccess_components_job = table_job(table_coaccess_components, "scan_steps")


# Reference SQL (DuckDB): recursive walks, for the tests.

PLAN_TREE_DEPTH_SQL = """
WITH RECURSIVE n AS (SELECT DISTINCT query, nodeid, parentid FROM plan_nodes),
r AS (
  SELECT a.query, a.nodeid, 1 AS depth FROM n a
  WHERE a.parentid = 0 OR NOT EXISTS (SELECT 1 FROM n b WHERE b.query = a.query AND b.nodeid = a.parentid)
  UNION ALL
  SELECT c.query, c.nodeid, r.depth + 1 FROM n c JOIN r ON c.query = r.query AND c.parentid = r.nodeid
  WHERE c.parentid <> 0
)
SELECT query, count(DISTINCT nodeid) AS nodes, CAST(max(depth) AS INTEGER) AS depth FROM r GROUP BY query
"""

TABLE_COACCESS_COMPONENTS_SQL = """
WITH RECURSIVE p AS (
  SELECT DISTINCT query, rtrim(perm_table_name) AS name FROM scan_steps
  WHERE perm_table_name IS NOT NULL AND rtrim(perm_table_name) <> 'Internal Worktable'
), e AS (SELECT DISTINCT a.name AS src, b.name AS dst FROM p a JOIN p b ON a.query = b.query),
reach(src, dst) AS (
  SELECT src, dst FROM e
  UNION
  SELECT reach.src, e.dst FROM reach JOIN e ON e.src = reach.dst
), c AS (SELECT src AS table_name, min(dst) AS component FROM reach GROUP BY src)
SELECT table_name, component, count(*) OVER (PARTITION BY component) AS component_size FROM c
"""
