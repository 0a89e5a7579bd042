"""Studies of the richer return-buyer model: how strong its penalty should be,
how it would have done month by month, and what each group of features adds.

All train by the same converged fit as the model itself. The stored model that
scores new visitors is never touched; models that a study keeps have names of
their own.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitml.functions.columns import as_date, bought, is_return_visit, month_of
from visitml.operators.metrics import cached_auc
from visitml.operators.model import predict, store_model
from visitml.operators.training import TrainingBlocks, converge, fit_converged
from visitml.plans.return_buyer import DATASET, RICH_PENALTY, Periods
from visitml.plans.sessions import (LABEL, RICH_CATEGORIES, RICH_NUMERIC, first_visit_rich_set, merged_visits,
                                    return_buyer_labels, rich_first_visits)
from visitml.sources.tables import read_sessions
from visitml.sources.working import written

PROBABILITY = f"predicted_{LABEL}_probability"
TUNED_MODEL = "return_tuned_model"
MONTHLY_MODEL = "return_monthly_model"

#: Factors of the squared weights that the search tries.
PENALTIES = [0.005, 0.05, 0.5, 5.0, 50.0]
#: Days after a first visit in which a purchase counts for the monthly models.
OUTCOME_DAYS = 30
MONTHS = ["201701", "201702", "201703", "201704", "201705", "201706"]


@dataclass(frozen=True)
class SearchPeriods(Periods):
    """The training period ends with the months that choose the penalty."""
    fit_hi: str = "20170228"
    choose_lo: str = "20170301"


def penalty_losses(train: DataFrame, held_out: DataFrame, penalties: list[float]) -> dict[float, float | None]:
    """The mean log loss on held-out rows of a model trained with each penalty.

    The strongest penalty is fitted first and each fit starts from the one
    before, over one cache of encoded rows. One pass over the held-out rows
    gives all losses.
    """
    rows = TrainingBlocks(train, LABEL, RICH_NUMERIC, RICH_CATEGORIES)
    others = None
    try:
        weights: dict[float, np.ndarray] = {}
        last = None
        for penalty in sorted(penalties, reverse=True):
            last, _ = converge(rows, l2=2 * penalty, start=last)
            weights[penalty] = last
        others = rows.held_out(held_out)
        return dict(zip(weights, others.log_losses(list(weights.values()))))
    finally:
        rows.release()
        if others is not None:
            others.release()


def search_penalty(spark: SparkSession, sessions: DataFrame, p: SearchPeriods = SearchPeriods(),
                   penalties: list[float] = PENALTIES) -> DataFrame:
    """One row per penalty with its held-out log loss. The best one, or the
    larger of equally good ones, trains a model on the whole training period,
    which is stored and graded on the later evaluation period.

    Fails if a training period has no rows or a single class. Without held-out
    rows there are no losses, and the largest penalty is chosen.
    """
    labels = written(return_buyer_labels(sessions), "return-labels")

    def visits(lo: str, hi: str) -> DataFrame:
        return first_visit_rich_set(sessions, labels, lo, hi, separator="").drop("unique_session_id")

    losses = penalty_losses(visits(p.train_lo, p.fit_hi), visits(p.choose_lo, p.train_hi), penalties)
    chosen = min(losses, key=lambda penalty: (losses[penalty] or 0.0, -penalty))
    model = fit_converged(visits(p.train_lo, p.train_hi), LABEL, RICH_NUMERIC, RICH_CATEGORIES, l2=2 * chosen)
    store_model(spark, model, DATASET, TUNED_MODEL)
    auc = cached_auc(predict(model, visits(p.test_lo, p.test_hi)), LABEL, PROBABILITY)
    return spark.createDataFrame(
        [(penalty, losses[penalty], penalty == chosen, auc if penalty == chosen else None) for penalty in penalties],
        "penalty double, log_loss double, chosen boolean, test_roc_auc double")


def visits_with_outcome(sessions: DataFrame, days: int = OUTCOME_DAYS) -> DataFrame:
    """First visits over all dates with the richer features, their date, and as
    label whether the visitor bought on a return visit within ``days`` days.

    A visitor's purchases are first cut down to their distinct dates, so a
    visitor with very many rows still gives one short list, and a visit is
    compared with the list instead of being paired with each purchase.
    """
    purchases = (sessions.where(bought() & is_return_visit() & F.col("fullVisitorId").isNotNull())
                         .groupBy("fullVisitorId").agg(F.collect_set(as_date("date")).alias("bought_on")))
    visits = rich_first_visits(sessions, "00000000", "99999999").join(purchases, "fullVisitorId", "left")
    in_time = F.exists("bought_on", lambda day: F.datediff(day, as_date("date")).between(0, days))
    return merged_visits(visits.withColumn(LABEL, F.coalesce(in_time, F.lit(False)).cast("bigint")), "date")


def known_by(month: str, days: int = OUTCOME_DAYS) -> str:
    """The last date whose outcomes are complete before the month ``yyyyMM`` starts."""
    return (datetime.strptime(month, "%Y%m") - timedelta(days=days + 1)).strftime("%Y%m%d")


def backtest_by_month(spark: SparkSession, sessions: DataFrame, months: list[str] = MONTHS,
                      days: int = OUTCOME_DAYS) -> DataFrame:
    """One row per month: a model trained on the first visits whose outcome was
    known when the month began, graded on the month's own first visits.

    Each month's model replaces the stored one once it is trained. A month
    without training rows, or with a single class of them, has no grade and
    leaves the stored model in place.
    """
    visits = written(visits_with_outcome(sessions, days), "visits-with-outcome")

    def counted(month: str) -> Column:
        known, own, buyer = F.col("date") <= known_by(month, days), month_of() == month, F.col(LABEL) == 1
        return F.struct(F.count_if(known).alias("rows"), F.count_if(known & buyer).alias("buyers"),
                        F.count_if(own).alias("visits"), F.count_if(own & buyer).alias("return_buyers")).alias(month)

    counts = visits.agg(*map(counted, months)).first()
    report = []
    for month in months:
        n, auc = counts[month], None
        if 0 < n["buyers"] < n["rows"]:
            known = visits.where(F.col("date") <= known_by(month, days))
            model = fit_converged(known, LABEL, RICH_NUMERIC, RICH_CATEGORIES, l2=RICH_PENALTY)
            store_model(spark, model, DATASET, MONTHLY_MODEL)
            auc = cached_auc(predict(model, visits.where(month_of() == month)), LABEL, PROBABILITY)
        report.append((month, n["rows"], n["visits"], n["return_buyers"], auc))
    return spark.createDataFrame(report, "month string, training_visits bigint, visits bigint, return_buyers bigint, roc_auc double")


#: Features that are left out together.
FEATURE_GROUPS = {
    "none": [],
    "progress": ["latest_ecommerce_progress"],
    "behaviour": ["bounces", "time_on_site", "pageviews"],
    "source": ["source", "medium", "channelGrouping"],
    "device": ["deviceCategory"],
    "country": ["country"],
}


def importance_of_features(spark: SparkSession, train: DataFrame, test: DataFrame,
                           groups: dict[str, list[str]] = FEATURE_GROUPS) -> DataFrame:
    """Grade a model trained anew without each group of features. No model is
    stored. Fails if the training rows have a single class; without evaluation
    rows the grades are NULL."""
    train, test = (rows.persist(StorageLevel.MEMORY_AND_DISK) for rows in (train, test))
    report = []
    try:
        for name, left_out in groups.items():
            numeric, categorical = ([f for f in features if f not in left_out] for features in (RICH_NUMERIC, RICH_CATEGORIES))
            rows = TrainingBlocks(train, LABEL, numeric, categorical)
            held_out = rows.held_out(test)
            try:
                weights, options = converge(rows, RICH_PENALTY)
                auc = cached_auc(predict(rows.model(weights, options), test), LABEL, PROBABILITY)
                report.append((name, auc, *held_out.log_losses([weights])))
            finally:
                rows.release()
                held_out.release()
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(report, "left_out string, roc_auc double, log_loss double")


def return_model_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the penalty on March and April 2017, refit with it, grade on May and June."""
    return search_penalty(spark, read_sessions(spark, data_dir))


def return_model_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade monthly retrained models on the first visits of January to June 2017."""
    return backtest_by_month(spark, read_sessions(spark, data_dir))


def return_model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the richer model's grade on May and June 2017 owes to each group of features."""
    p, sessions = Periods(), read_sessions(spark, data_dir)
    labels = written(return_buyer_labels(sessions), "return-labels")
    train, test = (first_visit_rich_set(sessions, labels, lo, hi, separator="").drop("unique_session_id")
                   for lo, hi in ((p.train_lo, p.train_hi), (p.test_lo, p.test_hi)))
    return importance_of_features(spark, train, test)
