"""Models: held-out quality on the time split, and output shape."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.oracle import data_dir
from wlmlens.functions import timeutil as tu
from wlmlens.operators import models
from wlmlens.sources import drop_repeats, read_telemetry


def _auc(scored, labels, score, label):
    df = scored.join(labels, [c for c in scored.columns if c in labels.columns and c not in (score,)])
    n_pos = df.where(F.col(label) == 1).count()
    n_neg = df.where(F.col(label) == 0).count()
    auc = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label).evaluate(
        df.withColumn(label, F.col(label).cast("double"))
    )
    return auc, n_pos, n_neg


def test_abort_risk_model_auc(spark):
    folder = data_dir("sf0.1")
    q = read_telemetry(spark, folder, "query_log")
    scored = models.abort_risk_model(q, read_telemetry(spark, folder, "queue_log"))
    test = drop_repeats(q.select("query", "aborted", "starttime"), "query_log").where(
        F.col("starttime") >= tu.ts_lit(models.DEFAULT_CUT)
    )
    assert scored.count() == test.count() == scored.select("query").distinct().count()
    auc, pos, neg = _auc(scored, test.select("query", "aborted"), "p_abort", "aborted")
    assert pos < 30 or neg < 30 or auc >= 0.62, (auc, pos, neg)


def test_spill_risk_model_auc(spark):
    folder = data_dir("sf0.1")
    s = read_telemetry(spark, folder, "step_report")
    scored = models.spill_risk_model(s)
    key = ["query", "slice", "segment", "step"]
    labels = drop_repeats(s.where(F.col("label").isNotNull()).select(*key, "is_diskbased", "start_time"),
                          "step_report").where(F.col("start_time") >= tu.ts_lit(models.DEFAULT_CUT)).select(
        *key, (F.col("is_diskbased") == "t").cast("int").alias("y"))
    assert scored.count() == labels.count()
    auc, pos, neg = _auc(scored, labels, "p_spill", "y")
    assert pos < 30 or neg < 30 or auc >= 0.75, (auc, pos, neg)


def test_spill_training_gets_more_partitions_with_more_steps(spark, monkeypatch):
    class Seen(Exception):
        pass

    def fit(self, train):
        raise Seen(train)

    monkeypatch.setattr(models, "TREE_TASK_ROWS", 100, raising=False)
    monkeypatch.setattr(models.Pipeline, "fit", fit)
    # made-up steps, all before the cut
    steps = spark.range(5000).selectExpr(
        "id as query", "0 as slice", "0 as segment", "0 as step", "timestamp '2026-11-02' as start_time", "id as rows",
        "id as bytes", "id as workmem", "'hash tbl=1' as label", "if(id % 9 = 0, 't', 'f') as is_diskbased",
    )
    with pytest.raises(Seen) as seen:
        models.spill_risk_model(steps)
    sizes = [n for _, n in seen.value.args[0].groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5000 and max(sizes) < 200


def test_statement_clusters_cover_all_statements(spark):
    q = read_telemetry(spark, data_dir("sf0.01"), "query_log")
    clusters = models.statement_clusters(q)
    assert clusters.select("fingerprint").distinct().count() == clusters.count() > 0
    assert clusters.agg(F.sum("statements")).first()[0] == q.where("querytxt IS NOT NULL").select("query").distinct().count()


def test_statement_clusters_separate_families(spark):
    from datetime import datetime, timezone

    from wlmlens.schemas import TELEMETRY_SCHEMAS

    # made-up statements of two families, with literal and spacing variations
    selects = [f"select region, sum(amount) from sales_{i % 3} where day = '{i}' group by region" for i in range(12)]
    loads = [f"copy events_{i % 4} from 's3://bucket/part-{i}' format parquet" for i in range(12)]
    t = datetime(2026, 11, 2, tzinfo=timezone.utc)
    rows = [(5, i, "default", i, 1, "db", txt, t, t, 0) for i, txt in enumerate(selects + loads)]
    df = spark.createDataFrame(rows, TELEMETRY_SCHEMAS["query_log"])
    out = models.statement_clusters(df, k=2).collect()
    family = {r.fingerprint: ("select" if r.fingerprint.startswith("select") else "copy") for r in out}
    clusters = {}
    for r in out:
        clusters.setdefault(r.cluster, set()).add(family[r.fingerprint])
    assert sorted(len(v) for v in clusters.values()) == [1, 1]
    assert sum(r.statements for r in out) == 24
