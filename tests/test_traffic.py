import pytest
from conftest import oracle
from helpers import assert_same

from visitml.plans import traffic as T

ORACLE = [
    (T.daily_traffic_summary, T.DAILY_TRAFFIC_SQL),
    (T.channel_conversion_rates, T.CHANNEL_CONVERSION_SQL),
    (T.country_revenue_ranking, T.COUNTRY_REVENUE_SQL),
    (T.source_medium_bounce_rates, T.SOURCE_MEDIUM_BOUNCES_SQL),
    (T.device_monthly_mix, T.DEVICE_MIX_SQL),
    (T.new_vs_returning_monthly, T.NEW_VS_RETURNING_SQL),
    (T.ecommerce_funnel_reach, T.FUNNEL_REACH_SQL),
    (T.funnel_reach_by_channel, T.FUNNEL_BY_CHANNEL_SQL),
    (T.top_pages_by_pageviews, T.TOP_PAGES_SQL),
    (T.landing_page_bounce_rates, T.LANDING_PAGES_SQL),
    (T.exit_pages, T.EXITS_SQL),
    (T.product_revenue_ranking, T.PRODUCT_REVENUE_SQL),
    (T.product_view_to_purchase, T.PRODUCT_CONVERSION_SQL),
    (T.visitor_lifetime_summary, T.VISITOR_LIFETIMES_SQL),
    (T.top_visitors_by_revenue, T.TOP_VISITORS_SQL),
    (T.return_buyer_rate_by_first_channel, T.RETURN_RATE_BY_FIRST_CHANNEL_SQL),
    (T.days_to_first_purchase, T.FIRST_PURCHASE_DELAY_SQL),
    (T.hot_visitor_detection, T.HOT_VISITORS_SQL),
    (T.approx_top_pages, T.FREQUENT_PAGES_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE, ids=[j.__name__ for j, _ in ORACLE])
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_matches_duckdb(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), oracle(data_dir), sql)


def test_distinct_visitors_within_five_percent(spark, odd):
    exact = dict(oracle(odd).sql(T.MONTHLY_VISITORS_SQL).fetchall())
    got = {r[0]: r[1] for r in T.approx_distinct_visitors_monthly(spark, odd).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_time_on_site_quantiles_rank_error(spark, odd):
    con = oracle(odd)
    values = {}
    for channel, t in con.sql("SELECT channelGrouping, totals.timeOnSite FROM web_sessions "
                              "WHERE totals.timeOnSite IS NOT NULL").fetchall():
        values.setdefault(channel, []).append(t)
    got = {r[0]: r for r in T.approx_time_on_site_quantiles(spark, odd).collect()}
    assert got.keys() == values.keys()
    for channel, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, v in zip([0.5, 0.9, 0.99], got[channel][1:]):
            assert v in vs
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_hot_visitor_share_counts_null_ids(spark):
    rows = [("a", 1)] * 3 + [(None, 2)] * 97
    df = spark.createDataFrame(rows, "fullVisitorId string, visitId bigint")
    got = [tuple(r) for r in T.hot_visitors(df).collect()]
    assert got == [("a", 3, 0.03)]
