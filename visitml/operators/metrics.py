"""Evaluation of scored rows: confusion-matrix metrics, log loss and ROC AUC.

The counts and the log loss come from one aggregation. ROC AUC is exact: the
probability that a random positive scores above a random negative, ties
counting half. It uses MLlib's binary metrics with ``numBins=0``, which
group rows by distinct score and sort the scores across the cluster, so no
window runs over a single partition. With a single class AUC is undefined
and NULL, and every metric whose denominator is 0 is NULL.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitml.functions.columns import grade

METRICS_SCHEMA = T.StructType([T.StructField(n, T.DoubleType()) for n in
                               ["precision", "recall", "accuracy", "f1_score", "log_loss", "roc_auc"]])

EPS = 1e-15


def _div(a: float, b: float) -> float | None:
    return None if not b else a / b


def exact_auc(scored: DataFrame, label: str, score: str) -> float | None:
    """Exact ROC AUC of ``score`` against a 0/1 ``label``; None with one class."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = scored.select(F.col(label).cast("double").alias("label"), F.col(score).cast("double").alias("score"))
    classes = rows.agg(F.count_if(F.col("label") == 1).alias("pos"),
                       F.count_if(F.col("label") == 0).alias("neg")).first()
    if not classes["pos"] or not classes["neg"]:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(rows))


def evaluation_values(scored: DataFrame, label: str, probability: str, predicted: str) -> dict:
    p = F.least(F.greatest(F.col(probability), F.lit(EPS)), F.lit(1 - EPS))
    y = F.col(label)
    loss = -(y * F.log(p) + (F.lit(1) - y) * F.log(F.lit(1.0) - p))
    c = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (F.col(predicted) == 1)).alias("tp"),
        F.count_if((y == 0) & (F.col(predicted) == 1)).alias("fp"),
        F.count_if((y == 1) & (F.col(predicted) == 0)).alias("fn"),
        F.count_if((y == 0) & (F.col(predicted) == 0)).alias("tn"),
        F.sum(loss).alias("loss")).first()
    tp, fp, fn, tn, n = (int(c[k]) for k in ("tp", "fp", "fn", "tn", "n"))
    precision = _div(tp, tp + fp)
    recall = _div(tp, tp + fn)
    f1 = _div(2 * tp, 2 * tp + fp + fn)
    return {"precision": precision, "recall": recall, "accuracy": _div(tp + tn, n), "f1_score": f1,
            "log_loss": _div(float(c["loss"] or 0.0), n), "roc_auc": exact_auc(scored, label, probability)}


def evaluate(spark: SparkSession, scored: DataFrame, label: str, probability: str,
             predicted: str) -> DataFrame:
    """One row: precision, recall, accuracy, f1_score, log_loss, roc_auc.

    The metrics take several passes (counts, class check, the AUC sort), so
    only the three columns they read are cached, once, instead of scanning
    and scoring the input again for each pass."""
    narrow = scored.select(label, probability, predicted).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        v = evaluation_values(narrow, label, probability, predicted)
    finally:
        narrow.unpersist()
    return spark.createDataFrame([tuple(v[f.name] for f in METRICS_SCHEMA.fields)], METRICS_SCHEMA)


def cached_auc(scored: DataFrame, label: str, score: str) -> float | None:
    """``exact_auc`` over the two columns it reads, cached for its passes."""
    narrow = scored.select(label, score).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return exact_auc(narrow, label, score)
    finally:
        narrow.unpersist()


def graded(spark: SparkSession, auc: float | None) -> DataFrame:
    """One row: roc_auc and its grade, a first-match CASE over strict lower
    bounds in which NULL matches nothing and grades as 'poor'."""
    row = spark.createDataFrame([(auc,)], "roc_auc double")
    return row.select("roc_auc", grade(F.col("roc_auc")).alias("model_quality"))


def score_deciles(scored: DataFrame, label: str = "label",
                  probability: str = "predicted_label_probability", accuracy: int = 10000) -> DataFrame:
    """Calibration by tenths of the scored rows: per decile of predicted
    probability, the rows, their mean probability and their observed label rate.

    The nine cut points are approximate quantiles computed in one distributed
    aggregation; each row then finds its decile by comparing with them, so no
    window orders the whole table in one partition. Rows tied on a cut point
    share the lower decile, so deciles can hold unequal numbers of rows. The
    two passes share a cache of the two columns they read; the result is at
    most ten rows.
    """
    narrow = scored.select(label, probability).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cuts = narrow.agg(F.percentile_approx(probability, [i / 10 for i in range(1, 10)], accuracy)).first()[0]
        if cuts is None:
            return scored.sparkSession.createDataFrame(
                [], "decile int, sessions bigint, mean_probability double, purchase_rate double")
        p = F.col(probability)
        decile = F.lit(1)
        for c in cuts:
            decile = decile + F.when(p > F.lit(float(c)), 1).otherwise(0)
        rows = (narrow.groupBy(decile.cast("int").alias("decile"))
                      .agg(F.count(F.lit(1)).alias("sessions"), F.avg(p).alias("mean_probability"),
                           F.avg(F.col(label).cast("double")).alias("purchase_rate"))).collect()
    finally:
        narrow.unpersist()
    return scored.sparkSession.createDataFrame(
        rows, "decile int, sessions bigint, mean_probability double, purchase_rate double")
