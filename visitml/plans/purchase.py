"""The session-purchase run: does this session buy?

Train a logistic model on the January 2017 shards (at most 50,000 rows) with
five constant-rate proximal gradient steps and L1 and L2 penalties, store it
in its dataset, evaluate it on the July 2017 shards, and rank countries and
visitors by the number of sessions it predicts to buy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitml.operators.encoding import encoding_table, learn_encoding
from visitml.operators.metrics import METRICS_SCHEMA, evaluate, evaluation_values, score_deciles
from visitml.operators.model import LogisticModel, load_model, predict, store_model, weights_view
from visitml.operators.ranking import top_k
from visitml.operators.training import fit_fixed_step
from visitml.plans.sessions import purchase_rows, purchase_training_set
from visitml.sources.catalog import create_dataset, open_table
from visitml.sources.tables import read_sessions

DATASET = "purchase_lab"
DESCRIPTION = "Session purchase model and its inputs"
MODEL = "session_purchase_model"


@dataclass(frozen=True)
class PurchaseSettings:
    train_lo: str = "20170101"
    train_hi: str = "20170131"
    cap: int = 50000
    test_lo: str = "20170701"
    test_hi: str = "20170801"
    steps: int = 5
    rate: float = 0.1
    l1: float = 0.1
    l2: float = 0.1
    threshold: float = 0.5


NUMERIC = ["pageviews"]
CATEGORIES = ["os", "is_mobile", "country"]


def train_purchase_model(sessions: DataFrame, s: PurchaseSettings = PurchaseSettings()) -> LogisticModel:
    rows = purchase_training_set(sessions, s.train_lo, s.train_hi, s.cap)
    return fit_fixed_step(rows, "label", NUMERIC, CATEGORIES, steps=s.steps, rate=s.rate, l1=s.l1, l2=s.l2)


def purchase_model(spark: SparkSession, data_dir: str, s: PurchaseSettings = PurchaseSettings(),
                   dataset: str = DATASET, name: str = MODEL, retrain: bool = False) -> LogisticModel:
    """The model stored for this folder and these settings. It is trained and
    stored, in place of an earlier one, if there is none or if ``retrain``."""
    source = {"source": data_dir, "settings": repr(s)}
    stored = None if retrain else load_model(spark, dataset, name)
    if stored is not None and all(stored.options.get(k) == v for k, v in source.items()):
        return stored
    create_dataset(spark, dataset, DESCRIPTION)
    model = train_purchase_model(read_sessions(spark, data_dir), s)
    model.options.update(source)
    store_model(spark, model, dataset, name)
    return model


def score_purchases(model: LogisticModel, sessions: DataFrame, lo: str, hi: str,
                    threshold: float = 0.5, passthrough: list[str] = ()) -> DataFrame:
    return predict(model, purchase_rows(sessions, lo, hi, passthrough), threshold)


def purchases_by(scored: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Sessions predicted to buy (classes, not probabilities) per key, top k."""
    agg = scored.groupBy(key).agg(F.sum("predicted_label").cast("bigint").alias("total_predicted_purchases"))
    return top_k(agg, "total_predicted_purchases", k, tiebreak=[key])


def session_purchase_feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session-purchase feature encoding learned from its training rows."""
    rows = purchase_training_set(read_sessions(spark, data_dir))
    return encoding_table(spark, learn_encoding(rows, NUMERIC, CATEGORIES))


def session_purchase_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the session-purchase model, store it in place of an earlier one, and return its weights."""
    purchase_model(spark, data_dir, retrain=True)
    return weights_view(open_table(spark, DATASET, MODEL))


def session_purchase_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the stored session-purchase model on the July 2017 shards."""
    s = PurchaseSettings()
    model = purchase_model(spark, data_dir, s)
    scored = score_purchases(model, read_sessions(spark, data_dir), s.test_lo, s.test_hi, s.threshold)
    return evaluate(spark, scored, "label", "predicted_label_probability", "predicted_label")


def session_purchase_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every July 2017 session scored by the stored session-purchase model."""
    s = PurchaseSettings()
    model = purchase_model(spark, data_dir, s)
    scored = score_purchases(model, read_sessions(spark, data_dir), s.test_lo, s.test_hi, s.threshold,
                             passthrough=["fullVisitorId", "visitId", "date"])
    return scored.select("fullVisitorId", "visitId", "date", "predicted_label", "predicted_label_probability")


def predicted_purchases_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with the most July 2017 sessions predicted to buy."""
    s = PurchaseSettings()
    model = purchase_model(spark, data_dir, s)
    scored = score_purchases(model, read_sessions(spark, data_dir), s.test_lo, s.test_hi, s.threshold)
    return purchases_by(scored, "country")


def predicted_purchases_by_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten visitors with the most July 2017 sessions predicted to buy."""
    s = PurchaseSettings()
    model = purchase_model(spark, data_dir, s)
    scored = score_purchases(model, read_sessions(spark, data_dir), s.test_lo, s.test_hi, s.threshold,
                             passthrough=["fullVisitorId"])
    return purchases_by(scored, "fullVisitorId")


def session_purchase_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run as one report: the evaluation metrics, then the top
    countries and visitors, as (section, name, value) rows.

    The scored July rows are cached once in the five columns the report reads;
    the metrics and both rankings come from that cache, and the report itself
    is the two dozen rows they produce."""
    s = PurchaseSettings()
    create_dataset(spark, DATASET, DESCRIPTION)
    model = purchase_model(spark, data_dir, s, retrain=True)
    sessions = read_sessions(spark, data_dir)
    scored = score_purchases(model, sessions, s.test_lo, s.test_hi, s.threshold, passthrough=["fullVisitorId"])
    narrow = scored.select("label", "predicted_label_probability", "predicted_label", "country",
                           "fullVisitorId").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        metrics = evaluation_values(narrow, "label", "predicted_label_probability", "predicted_label")
        rows = [("evaluation", name, metrics[name]) for name in METRICS_SCHEMA.fieldNames()]
        for section, key in (("country", "country"), ("visitor", "fullVisitorId")):
            rows += [(section, r[key], float(r["total_predicted_purchases"])) for r in purchases_by(narrow, key).collect()]
    finally:
        narrow.unpersist()
    return spark.createDataFrame(rows, "section string, name string, value double")


def purchase_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of the session-purchase model on the July 2017 shards by tenths of predicted probability."""
    s = PurchaseSettings()
    model = purchase_model(spark, data_dir, s)
    scored = score_purchases(model, read_sessions(spark, data_dir), s.test_lo, s.test_hi, s.threshold)
    return score_deciles(scored)
