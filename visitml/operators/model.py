"""Logistic models: one form for every trainer, stored as a table of weights,
and scored by joining rows with it.

A model is an intercept, one weight per numeric feature (with the training
mean and deviation that standardise it) and a table with one weight per training
value of each categorical feature. That table can be as large as the values
are many, so it stays a table: scoring joins every categorical feature with
its weights. Spark sends a small table to the rows, without a shuffle, and all
else is one projection without Python.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitml.operators.encoding import join_values, standardized
from visitml.sources.catalog import open_table, publish_table

INTERCEPT = "(intercept)"


@dataclass
class NumericWeight:
    name: str
    weight: float
    mean: float | None
    deviation: float | None


@dataclass
class LogisticModel:
    """``weights`` has feature, value and weight of every category value."""

    label: str
    intercept: float = 0.0
    numeric: list[NumericWeight] = field(default_factory=list)
    categorical: list[str] = field(default_factory=list)
    weights: DataFrame | None = None
    options: dict = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        return [w.name for w in self.numeric] + self.categorical


def predict(model: LogisticModel, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """All input columns, then ``predicted_<label>`` (1 when the probability is
    above ``threshold``) and ``predicted_<label>_probability``.

    Features are bound by name, and a missing feature column is an error. NULL
    is a category value like others; values unseen in training add nothing.
    """
    missing = [name for name in model.features if name not in df.columns]
    if missing:
        raise ValueError(f"input lacks the model features {missing}")
    logit = F.lit(float(model.intercept))
    for w in model.numeric:
        if w.weight:
            logit = logit + F.lit(float(w.weight)) * standardized(w.name, w.mean, w.deviation)
    rows, found = join_values(df, model.weights, model.categorical, "weight") if model.categorical else (df, [])
    for weight in found:
        logit = logit + F.coalesce(weight, F.lit(0.0))
    p = f"predicted_{model.label}_probability"
    scored = rows.withColumn(p, F.lit(1.0) / (F.lit(1.0) + F.exp(-logit)))
    return scored.withColumn(f"predicted_{model.label}",
                             F.when(F.col(p) > F.lit(threshold), 1).otherwise(0).cast("bigint")).select(
        *df.columns, f"predicted_{model.label}", p)


MODEL_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("weight", T.DoubleType()),
    T.StructField("mean", T.DoubleType()), T.StructField("deviation", T.DoubleType()),
    T.StructField("label", T.StringType()), T.StructField("options", T.StringType()),
])


def model_table(spark: SparkSession, model: LogisticModel) -> DataFrame:
    """The model as rows: its intercept, its numeric weights, and a row per category value."""
    opts = json.dumps(model.options | {"features": model.features}, sort_keys=True)
    rows = [(INTERCEPT, "intercept", None, float(model.intercept), None, None, model.label, opts)]
    rows += [(w.name, "numeric", None, float(w.weight), w.mean, w.deviation, model.label, opts)
             for w in model.numeric]
    table = spark.createDataFrame(rows, MODEL_SCHEMA).coalesce(1)
    if not model.categorical:
        return table
    values = model.weights.select(
        "feature", F.lit("category").alias("kind"), "value", "weight", *(F.lit(None).cast("double").alias(c) for c in ("mean", "deviation")),
        F.lit(model.label).alias("label"), F.lit(None).cast("string").alias("options"))
    return table.unionByName(values)


def weights_view(table: DataFrame) -> DataFrame:
    """The stored model as parameters: feature, value, weight, mean, deviation."""
    return table.select("feature", "value", "weight", "mean", "deviation")


def model_from_table(table: DataFrame) -> LogisticModel:
    """Only the intercept and the numeric weights are read here; the rest stays a table."""
    rows = table.where("kind <> 'category'").collect()
    if not rows:
        raise ValueError("empty model table")
    options = json.loads(rows[0]["options"] or "{}")
    numeric = {r["feature"]: NumericWeight(r["feature"], r["weight"], r["mean"], r["deviation"]) for r in rows if r["kind"] == "numeric"}
    features = options.get("features", list(numeric))
    return LogisticModel(
        label=rows[0]["label"], intercept=next(r["weight"] for r in rows if r["kind"] == "intercept"),
        numeric=[numeric[name] for name in features if name in numeric], categorical=[name for name in features if name not in numeric],
        weights=table.where("kind = 'category'").select("feature", "value", "weight"), options=options)


def store_model(spark: SparkSession, model: LogisticModel, dataset: str, name: str) -> DataFrame:
    """Store a trained model under ``dataset.name``, replacing an earlier one.

    Call it only once training has returned: the earlier model stays current
    until the new table is completely written.
    """
    return publish_table(model_table(spark, model), dataset, name)


def load_model(spark: SparkSession, dataset: str, name: str) -> LogisticModel | None:
    """The stored model, or None."""
    table = open_table(spark, dataset, name)
    if table is None:
        return None
    return model_from_table(table)
