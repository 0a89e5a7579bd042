"""The return-buyer run: will a first-time visitor buy on a later visit?

Two models are trained on first visits up to April 2017 and graded by ROC
AUC on May and June 2017: a basic one on bounces and time on site, and a
richer one that adds funnel depth, page views, traffic source, device and
country. The richer model then scores the first visits of July 2017.
Labels always come from the whole table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitml.operators.metrics import cached_auc, graded, score_deciles
from visitml.operators.model import LogisticModel, load_model, predict, store_model
from visitml.operators.ranking import sort_all
from visitml.operators.training import fit_converged, fit_fixed_step
from visitml.plans.sessions import (BASIC_FEATURES, LABEL, RICH_CATEGORIES, RICH_COLUMNS, RICH_NUMERIC,
                                    first_visit_basic_set, first_visit_rich_set, return_buyer_labels)
from visitml.sources.catalog import (create_dataset, publish_table, source_tag)
from visitml.sources.tables import read_sessions

DATASET = "ecommerce"
DESCRIPTION = "Return-buyer models of first-time visitors"
BASIC_MODEL = "return_basic_model"
RICH_MODEL = "return_rich_model"
RICH_FIXED_MODEL = "return_rich_fixed_step_model"
#: Half of it times the squared weights is added to the summed log loss. So little
#: hardly moves a weight, but keeps those of values with one class only finite.
RICH_PENALTY = 0.01


@dataclass(frozen=True)
class Periods:
    train_lo: str = "20160801"
    train_hi: str = "20170430"
    test_lo: str = "20170501"
    test_hi: str = "20170630"
    score_lo: str = "20170701"
    score_hi: str = "20170801"


def _stored_or_trained(spark: SparkSession, data_dir: str, name: str, tag: str, train, retrain: bool) -> LogisticModel:
    """The model stored under ``name`` for this folder and recipe. It is trained
    and stored, in place of an earlier one, if there is none or if ``retrain``."""
    source = {"source": data_dir, "recipe": tag}
    stored = None if retrain else load_model(spark, DATASET, name)
    if stored is not None and all(stored.options.get(k) == v for k, v in source.items()):
        return stored
    create_dataset(spark, DATASET, DESCRIPTION)
    model = train()
    model.options.update(source)
    store_model(spark, model, DATASET, name)
    return model


def _labels(spark: SparkSession, data_dir: str, labels: DataFrame | None) -> DataFrame:
    return labels if labels is not None else return_buyer_labels(read_sessions(spark, data_dir))


def basic_model(spark: SparkSession, data_dir: str, p: Periods = Periods(),
                labels: DataFrame | None = None, retrain: bool = False) -> LogisticModel:
    def train():
        sessions = read_sessions(spark, data_dir)
        rows = first_visit_basic_set(sessions, _labels(spark, data_dir, labels), p.train_lo, p.train_hi)
        return fit_converged(rows, LABEL, BASIC_FEATURES, [])
    return _stored_or_trained(spark, data_dir, BASIC_MODEL, f"converged {p}", train, retrain)


def _rich_training_rows(spark: SparkSession, data_dir: str, p: Periods,
                        labels: DataFrame | None = None) -> DataFrame:
    sessions = read_sessions(spark, data_dir)
    rows = first_visit_rich_set(sessions, _labels(spark, data_dir, labels), p.train_lo, p.train_hi, separator="")
    return rows.drop("unique_session_id")


def rich_model(spark: SparkSession, data_dir: str, p: Periods = Periods(),
               labels: DataFrame | None = None, retrain: bool = False) -> LogisticModel:
    def train():
        return fit_converged(_rich_training_rows(spark, data_dir, p, labels), LABEL, RICH_NUMERIC, RICH_CATEGORIES, l2=RICH_PENALTY)
    return _stored_or_trained(spark, data_dir, RICH_MODEL, f"converged {RICH_PENALTY} {p}", train, retrain)


def rich_fixed_step_model(spark: SparkSession, data_dir: str, p: Periods = Periods(),
                          steps: int = 20, rate: float = 1.0, retrain: bool = False) -> LogisticModel:
    def train():
        return fit_fixed_step(_rich_training_rows(spark, data_dir, p), LABEL, RICH_NUMERIC, RICH_CATEGORIES,
                              steps=steps, rate=rate)
    return _stored_or_trained(spark, data_dir, RICH_FIXED_MODEL, f"fixed {steps} {rate} {p}", train, retrain)


def grade_model(spark: SparkSession, model: LogisticModel, rows: DataFrame) -> DataFrame:
    scored = predict(model, rows)
    return graded(spark, cached_auc(scored, LABEL, f"predicted_{LABEL}_probability"))


def return_basic_model_grade(spark: SparkSession, data_dir: str, labels: DataFrame | None = None) -> DataFrame:
    """Train and store the basic return-buyer model and grade its ROC AUC on May and June 2017."""
    p = Periods()
    model = basic_model(spark, data_dir, p, labels, retrain=True)
    sessions = read_sessions(spark, data_dir)
    rows = first_visit_basic_set(sessions, _labels(spark, data_dir, labels), p.test_lo, p.test_hi)
    return grade_model(spark, model, rows)


def _rich_test_rows(spark: SparkSession, data_dir: str, p: Periods, labels: DataFrame | None = None) -> DataFrame:
    sessions = read_sessions(spark, data_dir)
    rows = first_visit_rich_set(sessions, _labels(spark, data_dir, labels), p.test_lo, p.test_hi, separator="")
    return rows.drop("unique_session_id")


def return_rich_model_grade(spark: SparkSession, data_dir: str, labels: DataFrame | None = None) -> DataFrame:
    """Train and store the richer return-buyer model and grade its ROC AUC on May and June 2017."""
    p = Periods()
    return grade_model(spark, rich_model(spark, data_dir, p, labels, retrain=True), _rich_test_rows(spark, data_dir, p, labels))


def return_rich_fixed_step_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The richer model trained by 20 plain gradient steps, graded on May and June 2017."""
    p = Periods()
    return grade_model(spark, rich_fixed_step_model(spark, data_dir, p, retrain=True), _rich_test_rows(spark, data_dir, p))


def score_first_visits(model: LogisticModel, rows: DataFrame) -> DataFrame:
    """Scored rows, predicted buyers first; within a class by probability,
    then by the session key."""
    scored = predict(model, rows)
    return sort_all(scored, [f"predicted_{LABEL}", f"predicted_{LABEL}_probability"],
                    tiebreak=RICH_COLUMNS)


def return_buyer_scoring(spark: SparkSession, data_dir: str, labels: DataFrame | None = None) -> DataFrame:
    """July 2017 first visits scored by the richer model, predicted buyers first."""
    p = Periods()
    model = rich_model(spark, data_dir, p, labels)
    sessions = read_sessions(spark, data_dir)
    rows = first_visit_rich_set(sessions, _labels(spark, data_dir, labels), p.score_lo, p.score_hi, separator="-")
    return score_first_visits(model, rows)


def return_buyer_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run as one report: both grades and the number of July first
    visits predicted to buy on a return visit.

    The labels read the whole table; they are computed once, written to the
    dataset and read back by every step, instead of once per training and
    evaluation set."""
    create_dataset(spark, DATASET, DESCRIPTION)
    sessions = read_sessions(spark, data_dir)
    labels = publish_table(return_buyer_labels(sessions), DATASET, source_tag(data_dir, "return_buyer_labels"))
    basic = return_basic_model_grade(spark, data_dir, labels).select(F.lit(BASIC_MODEL).alias("model"), "*")
    rich = return_rich_model_grade(spark, data_dir, labels).select(F.lit(RICH_MODEL).alias("model"), "*")
    scored = return_buyer_scoring(spark, data_dir, labels)
    counts = scored.agg(F.count(F.lit(1)).alias("n"), F.sum(f"predicted_{LABEL}").alias("buyers")).first()
    return basic.unionByName(rich).select(
        "*", F.lit(int(counts["n"])).alias("scored_visits"),
        F.lit(int(counts["buyers"] or 0)).cast("bigint").alias("predicted_buyers"))


def return_buyer_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of the richer model on the May and June 2017 first visits:
    per tenth of rows by predicted probability, the mean probability and the
    observed rate of later purchases."""
    p = Periods()
    scored = predict(rich_model(spark, data_dir, p), _rich_test_rows(spark, data_dir, p))
    deciles = score_deciles(scored, label=LABEL, probability=f"predicted_{LABEL}_probability")
    return deciles.withColumnRenamed("sessions", "visits").withColumnRenamed("purchase_rate", "return_buyer_rate")
