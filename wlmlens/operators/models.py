"""Learned models over the telemetry, trained and scored with Spark ML.

Training data is split by time: statements or steps that started before the
cut train the model, later ones are scored.  Features use only what is
known when a statement enters its queue (text, user, label, database,
queue, wait) or, for steps, what the step declares (rows, bytes, memory,
operator).  Text becomes hashed tokens of the literal-masked statement
shape, so the feature width is fixed whatever the vocabulary.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, HashingTF, IDF, Normalizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wlmlens.functions import timeutil as tu
from wlmlens.functions.text import operator_name
from wlmlens.operators.statements import fingerprint
from wlmlens.sources import drop_repeats
from wlmlens.sources.telemetry import table_job

DEFAULT_CUT = datetime(2026, 11, 12, 0, 0, 0, tzinfo=tu.UTC)
TEXT_FEATURES = 1 << 12
LABEL_FEATURES = 1 << 10
RUNTIME_FEATURES = 1 << 16
TREE_TASK_ROWS = 200_000


def _tokens(text: F.Column) -> F.Column:
    return F.array_remove(F.split(fingerprint(F.coalesce(text, F.lit(""))), r"[^a-z0-9_?]+"), "")


def logv(c: str) -> F.Column:
    """``log1p`` of a non-negative count column (NULL and negatives as 0)."""
    return F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)))


def _categorical(cols: list[str]) -> list:
    stages = []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_oh", handleInvalid="keep"))
    return stages


def _tree_rows(train: DataFrame, *key: str) -> DataFrame:
    """The training rows of a tree ensemble, about ``TREE_TASK_ROWS`` to a partition however many there are.

    Every level of every tree reads each partition whole from the cache, where a row is many times larger than in the
    shuffle whose size would otherwise set the number of partitions.
    """
    parts = math.ceil(train.count() / TREE_TASK_ROWS)
    return train.repartition(max(parts, train.sparkSession.sparkContext.defaultParallelism), *key)


def statement_features(query_log: DataFrame, queue_log: DataFrame) -> DataFrame:
    """One row per statement with the features known when it enters its queue."""
    s = drop_repeats(
        query_log.select("query", "userid", "label", "database", "querytxt", "starttime", "endtime", "aborted"),
        "query_log",
    )
    w = drop_repeats(queue_log.select("query", "service_class", "total_queue_time"), "queue_log")
    return s.join(w, "query", "left").select(
        "query", "starttime", "endtime", "aborted",
        F.coalesce(F.col("userid").cast("string"), F.lit("?")).alias("user_cat"),
        F.coalesce(F.col("label"), F.lit("?")).alias("label_cat"),
        F.coalesce(F.trim("database"), F.lit("?")).alias("db_cat"),
        F.coalesce(F.col("service_class").cast("string"), F.lit("?")).alias("queue_cat"),
        F.log1p(F.greatest(F.coalesce("total_queue_time", F.lit(0)), F.lit(0)) / 1e6).alias("wait_log"),
        F.log1p(F.coalesce(F.length("querytxt"), F.lit(0))).alias("text_len_log"),
        (F.pmod(F.unix_seconds("starttime"), F.lit(86_400)) / 3600).cast("int").cast("double").alias("start_hour"),
        F.col("querytxt").isNull().cast("double").alias("no_text"),
        _tokens(F.col("querytxt")).alias("tokens"),
    )


def _statement_stages() -> list:
    cats = ["user_cat", "label_cat", "db_cat", "queue_cat"]
    return [
        # hashed, as users and labels are free text without a bound on their number
        FeatureHasher(inputCols=cats, outputCol="cats", numFeatures=LABEL_FEATURES),
        HashingTF(inputCol="tokens", outputCol="text_tf", numFeatures=TEXT_FEATURES, binary=True),
        VectorAssembler(
            inputCols=["cats", "text_tf", "wait_log", "text_len_log", "start_hour", "no_text"],
            outputCol="features",
        ),
    ]


def abort_risk_model(query_log: DataFrame, queue_log: DataFrame, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """Probability that each statement starting at or after ``cut`` aborts, learned from earlier ones."""
    data = statement_features(query_log, queue_log).withColumn("y", F.col("aborted").cast("double"))
    at = tu.ts_lit(cut)
    train = data.where(F.col("starttime") < at)
    test = data.where(F.col("starttime") >= at)
    lr = LogisticRegression(featuresCol="features", labelCol="y", maxIter=60, elasticNetParam=0.0)
    # regularisation chosen on a split of the training period only
    search = TrainValidationSplit(
        estimator=Pipeline(stages=_statement_stages() + [lr]),
        estimatorParamMaps=ParamGridBuilder().addGrid(lr.regParam, [0.01, 0.03, 0.1, 0.3]).build(),
        evaluator=BinaryClassificationEvaluator(labelCol="y"),
        trainRatio=0.75,
        seed=11,
    )
    model = search.fit(train).bestModel
    return model.transform(test).select(
        "query", vector_to_array("probability")[1].alias("p_abort")
    )


def runtime_regression(run_archive: DataFrame, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """Predicted run seconds of finished statements that enter their queue at or after ``cut``.

    A linear model of ``log1p(run seconds)`` on statement shape, user and queue, learned from
    earlier statements: each of them scales the run time by a factor of its own.
    """
    runs = drop_repeats(
        run_archive.where("run_time >= 0").select(
            "query", "userid", "service_class", "querytxt", "queue_start_time", "run_time"
        ),
        "run_archive",
    )
    data = runs.select(
        "query",
        "queue_start_time",
        (F.col("run_time") / 1e6).alias("run_sec"),
        F.log1p(F.col("run_time") / 1e6).alias("y"),
        F.coalesce(fingerprint(F.col("querytxt")), F.lit("?")).alias("shape"),
        F.coalesce(F.col("userid").cast("string"), F.lit("?")).alias("user_cat"),
        F.coalesce(F.col("service_class").cast("string"), F.lit("?")).alias("queue_cat"),
    )
    at = tu.ts_lit(cut)
    hashed = FeatureHasher(inputCols=["shape", "user_cat", "queue_cat"], outputCol="features", numFeatures=RUNTIME_FEATURES)
    model = Pipeline(stages=[hashed, LinearRegression(labelCol="y", regParam=0.001, solver="l-bfgs")]).fit(
        data.where(F.col("queue_start_time") < at)
    )
    return model.transform(data.where(F.col("queue_start_time") >= at)).select(
        "query", "run_sec", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_sec")
    )


def spill_risk_model(step_report: DataFrame, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """Probability that each step starting at or after ``cut`` spills to disk.

    Features are the step's rows, bytes and work memory (as logs, and the
    bytes-to-memory ratio) and its operator; a gradient-boosted tree
    ensemble is trained on earlier steps.
    """
    s = drop_repeats(
        step_report.where(F.col("label").isNotNull()).select(
            "query", "slice", "segment", "step", "start_time", "rows", "bytes", "workmem", "label", "is_diskbased"
        ),
        "step_report",
    )
    data = s.select(
        "query", "slice", "segment", "step", "start_time",
        (F.col("is_diskbased") == "t").cast("double").alias("y"),
        logv("rows").alias("rows_log"),
        logv("bytes").alias("bytes_log"),
        logv("workmem").alias("mem_log"),
        (logv("bytes") - logv("workmem")).alias("pressure"),
        operator_name("label").alias("op_cat"),
    )
    at = tu.ts_lit(cut)
    model = Pipeline(
        stages=_categorical(["op_cat"])
        + [
            VectorAssembler(inputCols=["op_cat_oh", "rows_log", "bytes_log", "mem_log", "pressure"], outputCol="features"),
            GBTClassifier(featuresCol="features", labelCol="y", maxIter=40, maxDepth=5),
        ]
    ).fit(_tree_rows(data.where(F.col("start_time") < at), "query", "slice", "segment", "step"))
    return model.transform(data.where(F.col("start_time") >= at)).select(
        "query", "slice", "segment", "step", vector_to_array("probability")[1].alias("p_spill")
    )


def statement_clusters(query_log: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """Families of statement shapes: k-means over TF-IDF of masked statement text.

    One row per statement shape (literal-masked text) with its cluster and
    the number of statements of that shape.
    """
    s = drop_repeats(query_log.select("query", "querytxt"), "query_log").where(F.col("querytxt").isNotNull())
    shapes = s.groupBy(fingerprint(F.col("querytxt")).alias("fingerprint")).agg(
        F.count(F.lit(1)).alias("statements")
    ).withColumn("tokens", F.array_remove(F.split("fingerprint", r"[^a-z0-9_?]+"), ""))
    model = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=TEXT_FEATURES),
            IDF(inputCol="tf", outputCol="tfidf"),
            Normalizer(inputCol="tfidf", outputCol="features"),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=30),
        ]
    ).fit(shapes)
    return model.transform(shapes).select("cluster", "fingerprint", "statements")


abort_risk_model_job = table_job(abort_risk_model, "query_log", "queue_log")
runtime_regression_job = table_job(runtime_regression, "run_archive")
spill_risk_model_job = table_job(spill_risk_model, "step_report")
statement_clusters_job = table_job(statement_clusters, "query_log")
