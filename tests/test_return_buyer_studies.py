"""The studies against NumPy fits of rows that DuckDB selects."""

import numpy as np
import pytest
from brute_force_models import auc, design, newton_fit, probabilities
from conftest import oracle

from visitml.plans import return_buyer_studies as R
from visitml.plans import sessions as S
from visitml.sources.catalog import open_table
from visitml.sources.tables import read_sessions


def rows_of(con, sql):
    rel = con.sql(sql)
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


def rich_rows(con, lo, hi):
    return rows_of(con, S.FIRST_VISIT_RICH_SQL.replace("'-' ||", "").replace("'20160801' AND '20170430'", f"'{lo}' AND '{hi}'"))


def fitted(train, test, penalty, left_out=()):
    """The probabilities and labels of the test rows under a plain fit."""
    numeric, categorical = ([f for f in fs if f not in left_out] for fs in (S.RICH_NUMERIC, S.RICH_CATEGORIES))
    y, z = (np.array([r[S.LABEL] for r in rows], float) for rows in (train, test))
    beta = newton_fit(design(train, numeric, categorical), y, l2=2 * penalty)
    # Equal rows must tie; a matrix product may round them differently.
    return np.round(probabilities(design(test, numeric, categorical, train), beta), 12), z


def log_loss(p, y):
    p = np.clip(p, 1e-15, 1 - 1e-15)
    return float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())


def test_penalty_search_matches_plain_fits(spark, sf001):
    con = oracle(sf001)
    train, held_out = rich_rows(con, "20160801", "20170228"), rich_rows(con, "20170301", "20170430")
    expected = {penalty: log_loss(*fitted(train, held_out, penalty)) for penalty in R.PENALTIES}
    best = min(expected, key=expected.get)
    p, y = fitted(rich_rows(con, "20160801", "20170430"), rich_rows(con, "20170501", "20170630"), best)
    got = R.return_model_penalty_search(spark, sf001).collect()
    assert [r["penalty"] for r in got] == R.PENALTIES
    for r in got:
        assert r["log_loss"] == pytest.approx(expected[r["penalty"]], abs=1e-7)
        assert r["chosen"] == (r["penalty"] == best)
        assert r["test_roc_auc"] == (pytest.approx(auc(y, p), abs=1e-4) if r["chosen"] else None)
    assert open_table(spark, R.DATASET, R.TUNED_MODEL) is not None


MONTHLY_ROWS_SQL = """
SELECT date, will_buy_on_return_visit, MAX(progress) AS latest_ecommerce_progress, bounces, time_on_site,
  pageviews, source, medium, channelGrouping, deviceCategory, country
FROM (
  SELECT date, fullVisitorId || '-' || CAST(visitId AS VARCHAR) AS id,
    CAST(EXISTS (SELECT 1 FROM web_sessions b
                 WHERE b.fullVisitorId = s.fullVisitorId AND b.totals.transactions > 0 AND b.totals.newVisits IS NULL
                   AND date_diff('day', strptime(s.date, '%Y%m%d'), strptime(b.date, '%Y%m%d')) BETWEEN 0 AND 30)
         AS BIGINT) AS will_buy_on_return_visit,
    list_max(list_transform(hits, lambda h: CAST(h.eCommerceAction.action_type AS BIGINT))) AS progress,
    IFNULL(totals.bounces, 0) AS bounces, IFNULL(totals.timeOnSite, 0) AS time_on_site,
    IFNULL(totals.pageviews, 0) AS pageviews, trafficSource.source AS source, trafficSource.medium AS medium,
    channelGrouping, device.deviceCategory AS deviceCategory, IFNULL(geoNetwork.country, '') AS country
  FROM web_sessions s WHERE totals.newVisits = 1 AND len(hits) > 0 AND fullVisitorId IS NOT NULL)
GROUP BY ALL
"""


def test_monthly_backtest_matches_plain_fits(spark, sf001):
    # The session key keeps rows apart as well, so it is part of the grouping.
    rows = rows_of(oracle(sf001), MONTHLY_ROWS_SQL.replace("SELECT date, will_buy", "SELECT id, date, will_buy", 1))
    last = {"201701": "20161201", "201702": "20170101", "201703": "20170129",
            "201704": "20170301", "201705": "20170331", "201706": "20170501"}
    got = R.return_model_monthly_backtest(spark, sf001).collect()
    assert [r["month"] for r in got] == list(last)
    for r in got:
        train = [v for v in rows if v["date"] <= last[r["month"]]]
        test = [v for v in rows if v["date"][:6] == r["month"]]
        p, y = fitted(train, test, 0.005)
        assert tuple(r)[1:4] == (len(train), len(test), int(y.sum()))
        assert r["roc_auc"] == pytest.approx(auc(y, p), abs=1e-4)


def test_months_ignore_what_happens_after_their_horizon(spark, sf001):
    sessions = read_sessions(spark, sf001)
    whole = R.backtest_by_month(spark, sessions, ["201612"]).collect()
    assert R.backtest_by_month(spark, sessions.where("date <= '20170130'"), ["201612"]).collect() == whole


def test_a_month_without_training_rows_keeps_the_stored_model(spark, sf001):
    sessions = read_sessions(spark, sf001).where("date <= '20161231'")
    R.backtest_by_month(spark, sessions, ["201612"])
    before = open_table(spark, R.DATASET, R.MONTHLY_MODEL).inputFiles()
    (row,) = R.backtest_by_month(spark, sessions, ["201608"]).collect()
    assert row["training_visits"] == 0 and row["visits"] > 0 and row["roc_auc"] is None
    assert open_table(spark, R.DATASET, R.MONTHLY_MODEL).inputFiles() == before


def test_feature_importance_matches_plain_fits(spark, sf001):
    con = oracle(sf001)
    train, test = rich_rows(con, "20160801", "20170430"), rich_rows(con, "20170501", "20170630")
    got = {r["left_out"]: r for r in R.return_model_feature_importance(spark, sf001).collect()}
    assert list(got) == list(R.FEATURE_GROUPS)
    for name, left_out in R.FEATURE_GROUPS.items():
        p, y = fitted(train, test, 0.005, left_out)
        assert got[name]["log_loss"] == pytest.approx(log_loss(p, y), abs=1e-6)
        assert got[name]["roc_auc"] == pytest.approx(auc(y, p), abs=1e-4)
