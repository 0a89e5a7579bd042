"""Traffic, conversion, page and product reports over the session table.

Every stored row counts unless a report says otherwise: the export holds
exact repeats, late copies and midnight splits, and these reports describe
the export as it is. Aggregates are partial (map-side) wherever the result
allows it, so the monitoring visitor that holds a tenth of all rows never
gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitml.functions.columns import bought, days_between, month_of, safe_ratio
from visitml.functions.hits import action_types_as_long, explode_hits, hit_count, leaf, zipped_hits
from visitml.operators.ranking import top_k
from visitml.sources.tables import read_sessions


def _sum0(path: str) -> Column:
    """Sum with NULL read as 0; a group of only NULLs gives 0."""
    return F.coalesce(F.sum(F.col(path)), F.lit(0)).cast("bigint")


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def daily_traffic(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("fullVisitorId").cast("bigint").alias("visitors"),
        _sum0("totals.pageviews").alias("pageviews"),
        _sum0("totals.bounces").alias("bounces"),
        _sum0("totals.transactions").alias("transactions"),
        _sum0("totals.transactionRevenue").alias("revenue_micros"))


def channel_conversion(sessions: DataFrame) -> DataFrame:
    agg = sessions.groupBy("channelGrouping").agg(
        F.count(F.lit(1)).alias("sessions"), _count_if(bought()).alias("buying_sessions"))
    return agg.withColumn("conversion_rate", safe_ratio(F.col("buying_sessions"), F.col("sessions")))


def country_revenue(sessions: DataFrame, k: int = 20) -> DataFrame:
    agg = sessions.groupBy(F.col("geoNetwork.country").alias("country")).agg(
        _sum0("totals.transactionRevenue").alias("revenue_micros"),
        _count_if(bought()).alias("buying_sessions"))
    return top_k(agg, "revenue_micros", k, tiebreak=["country"])


def source_medium_bounces(sessions: DataFrame) -> DataFrame:
    agg = sessions.groupBy(F.col("trafficSource.source").alias("source"),
                           F.col("trafficSource.medium").alias("medium")).agg(
        F.count(F.lit(1)).alias("sessions"),
        _count_if(F.col("totals.bounces") == 1).alias("bounced"))
    return agg.withColumn("bounce_rate", safe_ratio(F.col("bounced"), F.col("sessions")))


def device_mix(sessions: DataFrame) -> DataFrame:
    """Device share of each month's sessions. The window runs over the
    aggregated (month, device) rows, a handful per month."""
    agg = sessions.groupBy(month_of().alias("month"),
                           F.col("device.deviceCategory").alias("deviceCategory")).agg(
        F.count(F.lit(1)).alias("sessions"))
    month_total = F.sum("sessions").over(Window.partitionBy("month"))
    return agg.withColumn("share", safe_ratio(F.col("sessions"), month_total))


def new_vs_returning(sessions: DataFrame) -> DataFrame:
    is_new = F.col("totals.newVisits") == 1
    is_ret = F.col("totals.newVisits").isNull()
    return sessions.groupBy(month_of().alias("month")).agg(
        _count_if(is_new).alias("new_sessions"),
        _count_if(is_ret).alias("returning_sessions"),
        _count_if(is_new & bought()).alias("new_buying"),
        _count_if(is_ret & bought()).alias("returning_buying"))


def funnel_reach(sessions: DataFrame) -> DataFrame:
    """Sessions and hits per shopping step. Each session gives one row per
    distinct step it reached, with its number of hits at that step, so no
    session identity has to travel through the shuffle."""
    steps = sessions.select(action_types_as_long().alias("a"))
    per_step = steps.select(
        F.explode(F.array_distinct(F.filter("a", lambda x: x.isNotNull()))).alias("action_type"), "a")
    per_step = per_step.select(
        "action_type", F.size(F.filter("a", lambda x: x == F.col("action_type"))).alias("n"))
    return per_step.groupBy("action_type").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("n").cast("bigint").alias("hits"))


def funnel_by_channel(sessions: DataFrame) -> DataFrame:
    steps = leaf("eCommerceAction.action_type")

    def reached(step: str) -> Column:
        return _count_if(F.array_contains(steps, F.lit(step)))

    return sessions.groupBy("channelGrouping").agg(
        F.count(F.lit(1)).alias("sessions"),
        reached("2").alias("with_detail_view"),
        reached("3").alias("with_add_to_cart"),
        reached("5").alias("with_checkout"),
        reached("6").alias("with_purchase"))


def _page_hits(sessions: DataFrame) -> DataFrame:
    """Hits of type PAGE whose page is present, one row each."""
    hits = explode_hits(sessions, ["fullVisitorId", "visitId", "date"],
                        {"hit_type": "type", "page": "page"})
    return (hits.where((F.col("hit_type") == "PAGE") & F.col("page").isNotNull())
                .select("fullVisitorId", "visitId", "date", F.col("page.pagePath").alias("pagePath")))


def top_pages(sessions: DataFrame, k: int = 20) -> DataFrame:
    """Most viewed paths. A unique page view is one (visitor, visit, date) per
    path; the struct keeps a NULL visitor id as a value of its own."""
    agg = _page_hits(sessions).groupBy("pagePath").agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.countDistinct(F.struct("fullVisitorId", "visitId", "date")).cast("bigint")
         .alias("unique_pageviews"))
    return top_k(agg, "pageviews", k, tiebreak=["pagePath"])


def landing_pages(sessions: DataFrame) -> DataFrame:
    """The landing page is the page of the hit with the smallest hit number."""
    first = F.array_min(zipped_hits({"n": "hitNumber", "path": "page.pagePath"}))
    rows = sessions.where(hit_count() > 0).select(
        first.getField("path").alias("landing_path"), F.col("totals.bounces").alias("bounces"))
    agg = rows.groupBy("landing_path").agg(
        F.count(F.lit(1)).alias("sessions"), _count_if(F.col("bounces") == 1).alias("bounced"))
    return agg.withColumn("bounce_rate", safe_ratio(F.col("bounced"), F.col("sessions")))


def exits(sessions: DataFrame) -> DataFrame:
    """The exit page is the PAGE hit with a page and the largest hit number."""
    page_hits = F.filter(zipped_hits({"n": "hitNumber", "t": "type", "page": "page"}),
                         lambda h: (h["t"] == "PAGE") & h["page"].isNotNull())
    last = F.array_max(F.transform(page_hits, lambda h: F.struct(
        h["n"].alias("n"), h["page"]["pagePath"].alias("path"))))
    rows = sessions.select(last.alias("last")).where(F.col("last").isNotNull())
    return rows.groupBy(F.col("last.path").alias("exit_path")).agg(F.count(F.lit(1)).alias("exits"))


def _product_entries(sessions: DataFrame) -> DataFrame:
    hits = explode_hits(sessions, [], {"action_type": "eCommerceAction.action_type",
                                       "transaction_id": "transaction.transactionId",
                                       "product": "product"})
    return hits.select("action_type", "transaction_id", F.explode("product").alias("p")).select(
        "action_type", "transaction_id", "p.productSKU", "p.productPrice", "p.productQuantity")


def product_revenue(sessions: DataFrame, k: int = 20) -> DataFrame:
    entries = _product_entries(sessions).where(F.col("action_type") == "6")
    qty = F.coalesce(F.col("productQuantity"), F.lit(1))
    agg = entries.groupBy("productSKU").agg(
        F.sum(qty).cast("bigint").alias("units"),
        F.coalesce(F.sum(F.coalesce(F.col("productPrice"), F.lit(0)) * qty), F.lit(0))
         .cast("bigint").alias("revenue_micros"),
        F.countDistinct("transaction_id").cast("bigint").alias("orders"))
    return top_k(agg, "revenue_micros", k, tiebreak=["productSKU"])


def product_conversion(sessions: DataFrame) -> DataFrame:
    entries = _product_entries(sessions)
    agg = entries.groupBy("productSKU").agg(
        _count_if(F.col("action_type") == "2").alias("detail_views"),
        _count_if(F.col("action_type") == "6").alias("purchases"))
    return agg.withColumn("ratio", safe_ratio(F.col("purchases"), F.col("detail_views")))


def visitor_lifetimes(sessions: DataFrame) -> DataFrame:
    """Per visitor totals. ``min_by`` is a partial aggregate, so the first
    channel costs no window over a visitor's rows."""
    return sessions.where(F.col("fullVisitorId").isNotNull()).groupBy("fullVisitorId").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        _count_if(bought()).alias("buying_sessions"),
        _sum0("totals.transactionRevenue").alias("revenue_micros"),
        F.min_by("channelGrouping", "visitStartTime").alias("first_channel"))


def top_visitors(sessions: DataFrame, k: int = 10) -> DataFrame:
    agg = sessions.where(F.col("fullVisitorId").isNotNull()).groupBy("fullVisitorId").agg(
        _sum0("totals.transactionRevenue").alias("revenue_micros"),
        _sum0("totals.transactions").alias("transactions"))
    return top_k(agg, "revenue_micros", k, tiebreak=["fullVisitorId"])


def return_rate_by_first_channel(sessions: DataFrame) -> DataFrame:
    """First-visit channel and return-purchase label in one pass per visitor:
    the first visit is the smallest (start time, channel) among rows with
    ``newVisits = 1``, and the label looks at every row."""
    first = F.min(F.when(F.col("totals.newVisits") == 1,
                         F.struct("visitStartTime", "channelGrouping")))
    label = F.max(F.when(bought() & F.col("totals.newVisits").isNull(), 1).otherwise(0))
    per_visitor = (sessions.where(F.col("fullVisitorId").isNotNull())
                   .groupBy("fullVisitorId").agg(first.alias("first"), label.alias("label"))
                   .where(F.col("first").isNotNull()))
    agg = per_visitor.groupBy(F.col("first.channelGrouping").alias("first_channel")).agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("label").cast("bigint").alias("return_buyers"))
    return agg.withColumn("rate", safe_ratio(F.col("return_buyers"), F.col("visitors")))


def first_purchase_delay(sessions: DataFrame) -> DataFrame:
    """Days from a visitor's first visit to the first later return purchase.

    Rows are first reduced to one per (visitor, date), so the window over a
    visitor holds at most one row per calendar day, however many sessions
    the visitor has.
    """
    per_day = (sessions.where(F.col("fullVisitorId").isNotNull())
               .groupBy("fullVisitorId", "date").agg(
                   F.max(F.col("totals.newVisits") == 1).alias("first_visit"),
                   F.max(bought() & F.col("totals.newVisits").isNull()).alias("return_buy")))
    w = Window.partitionBy("fullVisitorId")
    with_first = per_day.withColumn("first_day", F.min(F.when(F.col("first_visit"), F.col("date"))).over(w))
    per_visitor = with_first.groupBy("fullVisitorId").agg(
        F.min("first_day").alias("first_day"),
        F.min(F.when(F.col("return_buy") & (F.col("date") >= F.col("first_day")), F.col("date")))
         .alias("buy_day"))
    done = per_visitor.where(F.col("first_day").isNotNull() & F.col("buy_day").isNotNull())
    return done.groupBy(days_between("first_day", "buy_day").alias("days")).agg(
        F.count(F.lit(1)).alias("visitors"))


def hot_visitors(sessions: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Visitors above ``threshold`` of all rows. The total is a scalar subquery,
    computed once and inlined, not a join."""
    total = sessions.agg(F.count(F.lit(1)).alias("n")).scalar()
    agg = sessions.where(F.col("fullVisitorId").isNotNull()).groupBy("fullVisitorId").agg(
        F.count(F.lit(1)).alias("sessions"))
    return agg.withColumn("share", safe_ratio(F.col("sessions"), total)).where(F.col("share") > threshold)


def time_on_site_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 per channel; rank error at most n / accuracy."""
    q = F.percentile_approx(F.col("totals.timeOnSite"), [0.5, 0.9, 0.99], accuracy)
    agg = sessions.where(F.col("totals.timeOnSite").isNotNull()).groupBy("channelGrouping").agg(q.alias("q"))
    return agg.select("channelGrouping", *[F.col("q")[i].cast("bigint").alias(n)
                                           for i, n in enumerate(["p50", "p90", "p99"])])


def distinct_visitors_monthly(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    return sessions.groupBy(month_of().alias("month")).agg(
        F.approx_count_distinct("fullVisitorId", rsd).cast("bigint").alias("visitors"))


def frequent_pages(sessions: DataFrame, share: float = 0.01) -> DataFrame:
    """Paths holding at least ``share`` of all page views, with their counts.

    Counted exactly with a partial aggregate: each map task ships one count
    per distinct path it saw, which is smaller than a sketch per task would
    be, and the counts are exact rather than estimates.
    """
    pages = _page_hits(sessions)
    total = pages.agg(F.count(F.lit(1)).alias("n")).scalar()
    agg = pages.groupBy("pagePath").agg(F.count(F.lit(1)).alias("pageviews"))
    return agg.where(F.col("pageviews") >= total * F.lit(share))


def daily_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sessions, visitors, page views, bounces, transactions and revenue."""
    return daily_traffic(read_sessions(spark, data_dir))


def channel_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sessions that buy, per marketing channel."""
    return channel_conversion(read_sessions(spark, data_dir))


def country_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty countries with the most revenue."""
    return country_revenue(read_sessions(spark, data_dir))


def source_medium_bounce_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounce rate of every traffic source and medium pair."""
    return source_medium_bounces(read_sessions(spark, data_dir))


def device_monthly_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device category's share of a month's sessions."""
    return device_mix(read_sessions(spark, data_dir))


def new_vs_returning_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and buying sessions of new and returning visits per month."""
    return new_vs_returning(read_sessions(spark, data_dir))


def ecommerce_funnel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and hits that reached each shopping step."""
    return funnel_reach(read_sessions(spark, data_dir))


def funnel_reach_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, sessions reaching product view, cart, checkout and purchase."""
    return funnel_by_channel(read_sessions(spark, data_dir))


def top_pages_by_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most viewed page paths, with unique page views."""
    return top_pages(read_sessions(spark, data_dir))


def landing_page_bounce_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and bounce rate per landing page."""
    return landing_pages(read_sessions(spark, data_dir))


def exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each page was the last page of a session."""
    return exits(read_sessions(spark, data_dir))


def product_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products with the most purchase revenue."""
    return product_revenue(read_sessions(spark, data_dir))


def product_view_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail views, purchases and their ratio for every product."""
    return product_conversion(read_sessions(spark, data_dir))


def visitor_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor: sessions, first and last date, buying sessions, revenue and first channel."""
    return visitor_lifetimes(read_sessions(spark, data_dir))


def top_visitors_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten visitors with the most revenue."""
    return top_visitors(read_sessions(spark, data_dir))


def return_buyer_rate_by_first_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of first-time visitors who later buy on a return visit, by first channel."""
    return return_rate_by_first_channel(read_sessions(spark, data_dir))


def days_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of days from a visitor's first visit to the first later return purchase."""
    return first_purchase_delay(read_sessions(spark, data_dir))


def hot_visitor_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors holding more than one per cent of all sessions."""
    return hot_visitors(read_sessions(spark, data_dir))


def approx_time_on_site_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of time on site per channel."""
    return time_on_site_quantiles(read_sessions(spark, data_dir))


def approx_distinct_visitors_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per month."""
    return distinct_visitors_monthly(read_sessions(spark, data_dir))


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page paths holding at least one per cent of all page views, with their counts."""
    return frequent_pages(read_sessions(spark, data_dir))


# DuckDB SQL stating the exact results, over views named after the tables.
DAILY_TRAFFIC_SQL = """
SELECT date, COUNT(*) AS sessions, COUNT(DISTINCT fullVisitorId) AS visitors,
  CAST(COALESCE(SUM(totals.pageviews), 0) AS BIGINT) AS pageviews,
  CAST(COALESCE(SUM(totals.bounces), 0) AS BIGINT) AS bounces,
  CAST(COALESCE(SUM(totals.transactions), 0) AS BIGINT) AS transactions,
  CAST(COALESCE(SUM(totals.transactionRevenue), 0) AS BIGINT) AS revenue_micros
FROM web_sessions GROUP BY date
"""

CHANNEL_CONVERSION_SQL = """
SELECT channelGrouping, COUNT(*) AS sessions,
  COUNT(*) FILTER (WHERE totals.transactions > 0) AS buying_sessions,
  (COUNT(*) FILTER (WHERE totals.transactions > 0))::DOUBLE / COUNT(*) AS conversion_rate
FROM web_sessions GROUP BY channelGrouping
"""

COUNTRY_REVENUE_SQL = """
SELECT geoNetwork.country AS country,
  CAST(COALESCE(SUM(totals.transactionRevenue), 0) AS BIGINT) AS revenue_micros,
  COUNT(*) FILTER (WHERE totals.transactions > 0) AS buying_sessions
FROM web_sessions GROUP BY 1 ORDER BY revenue_micros DESC, country ASC NULLS LAST LIMIT 20
"""

SOURCE_MEDIUM_BOUNCES_SQL = """
SELECT trafficSource.source AS source, trafficSource.medium AS medium, COUNT(*) AS sessions,
  COUNT(*) FILTER (WHERE totals.bounces = 1) AS bounced,
  (COUNT(*) FILTER (WHERE totals.bounces = 1))::DOUBLE / COUNT(*) AS bounce_rate
FROM web_sessions GROUP BY 1, 2
"""

DEVICE_MIX_SQL = """
SELECT month, deviceCategory, sessions, sessions::DOUBLE / SUM(sessions) OVER (PARTITION BY month) AS share
FROM (SELECT substr(date, 1, 6) AS month, device.deviceCategory AS deviceCategory, COUNT(*) AS sessions
      FROM web_sessions GROUP BY 1, 2)
"""

NEW_VS_RETURNING_SQL = """
SELECT substr(date, 1, 6) AS month,
  COUNT(*) FILTER (WHERE totals.newVisits = 1) AS new_sessions,
  COUNT(*) FILTER (WHERE totals.newVisits IS NULL) AS returning_sessions,
  COUNT(*) FILTER (WHERE totals.newVisits = 1 AND totals.transactions > 0) AS new_buying,
  COUNT(*) FILTER (WHERE totals.newVisits IS NULL AND totals.transactions > 0) AS returning_buying
FROM web_sessions GROUP BY 1
"""

FUNNEL_REACH_SQL = """
WITH s AS (SELECT row_number() OVER () AS rid, hits FROM web_sessions),
h AS (SELECT rid, CAST(u.h.eCommerceAction.action_type AS BIGINT) AS action_type
      FROM s, unnest(s.hits) AS u(h))
SELECT action_type, COUNT(DISTINCT rid) AS sessions, COUNT(*) AS hits
FROM h WHERE action_type IS NOT NULL GROUP BY action_type
"""

FUNNEL_BY_CHANNEL_SQL = """
SELECT channelGrouping, COUNT(*) AS sessions,
  COUNT(*) FILTER (WHERE list_contains(list_transform(hits, lambda x: x.eCommerceAction.action_type), '2')) AS with_detail_view,
  COUNT(*) FILTER (WHERE list_contains(list_transform(hits, lambda x: x.eCommerceAction.action_type), '3')) AS with_add_to_cart,
  COUNT(*) FILTER (WHERE list_contains(list_transform(hits, lambda x: x.eCommerceAction.action_type), '5')) AS with_checkout,
  COUNT(*) FILTER (WHERE list_contains(list_transform(hits, lambda x: x.eCommerceAction.action_type), '6')) AS with_purchase
FROM web_sessions GROUP BY channelGrouping
"""

TOP_PAGES_SQL = """
WITH p AS (SELECT fullVisitorId, visitId, date, u.h.page.pagePath AS pagePath
           FROM web_sessions s, unnest(s.hits) AS u(h)
           WHERE u.h.type = 'PAGE' AND u.h.page IS NOT NULL)
SELECT pagePath, COUNT(*) AS pageviews,
  COUNT(DISTINCT struct_pack(v := fullVisitorId, i := visitId, d := date)) AS unique_pageviews
FROM p GROUP BY pagePath ORDER BY pageviews DESC, pagePath ASC NULLS LAST LIMIT 20
"""

LANDING_PAGES_SQL = """
WITH f AS (SELECT totals.bounces AS bounces,
             list_min(list_transform(hits, lambda x: struct_pack(n := x.hitNumber, path := x.page.pagePath))) AS first
           FROM web_sessions WHERE len(hits) > 0)
SELECT first.path AS landing_path, COUNT(*) AS sessions,
  COUNT(*) FILTER (WHERE bounces = 1) AS bounced,
  (COUNT(*) FILTER (WHERE bounces = 1))::DOUBLE / COUNT(*) AS bounce_rate
FROM f GROUP BY 1
"""

EXITS_SQL = """
WITH l AS (SELECT list_max(list_transform(list_filter(hits, lambda x: x.type = 'PAGE' AND x.page IS NOT NULL),
                    lambda x: struct_pack(n := x.hitNumber, path := x.page.pagePath))) AS last
           FROM web_sessions)
SELECT last.path AS exit_path, COUNT(*) AS exits FROM l WHERE last IS NOT NULL GROUP BY 1
"""

PRODUCT_REVENUE_SQL = """
WITH e AS (SELECT u.h.transaction.transactionId AS tid, unnest(u.h.product) AS p
           FROM web_sessions s, unnest(s.hits) AS u(h) WHERE u.h.eCommerceAction.action_type = '6')
SELECT p.productSKU AS productSKU, CAST(SUM(COALESCE(p.productQuantity, 1)) AS BIGINT) AS units,
  CAST(COALESCE(SUM(COALESCE(p.productPrice, 0) * COALESCE(p.productQuantity, 1)), 0) AS BIGINT) AS revenue_micros,
  COUNT(DISTINCT tid) AS orders
FROM e GROUP BY 1 ORDER BY revenue_micros DESC, productSKU ASC NULLS LAST LIMIT 20
"""

PRODUCT_CONVERSION_SQL = """
WITH e AS (SELECT u.h.eCommerceAction.action_type AS a, unnest(u.h.product) AS p
           FROM web_sessions s, unnest(s.hits) AS u(h))
SELECT p.productSKU AS productSKU,
  COUNT(*) FILTER (WHERE a = '2') AS detail_views, COUNT(*) FILTER (WHERE a = '6') AS purchases,
  CASE WHEN COUNT(*) FILTER (WHERE a = '2') = 0 THEN NULL
       ELSE (COUNT(*) FILTER (WHERE a = '6'))::DOUBLE / COUNT(*) FILTER (WHERE a = '2') END AS ratio
FROM e GROUP BY 1
"""

VISITOR_LIFETIMES_SQL = """
SELECT fullVisitorId, COUNT(*) AS sessions, MIN(date) AS first_date, MAX(date) AS last_date,
  COUNT(*) FILTER (WHERE totals.transactions > 0) AS buying_sessions,
  CAST(COALESCE(SUM(totals.transactionRevenue), 0) AS BIGINT) AS revenue_micros,
  arg_min(channelGrouping, visitStartTime) AS first_channel
FROM web_sessions WHERE fullVisitorId IS NOT NULL GROUP BY fullVisitorId
"""

TOP_VISITORS_SQL = """
SELECT fullVisitorId, CAST(COALESCE(SUM(totals.transactionRevenue), 0) AS BIGINT) AS revenue_micros,
  CAST(COALESCE(SUM(totals.transactions), 0) AS BIGINT) AS transactions
FROM web_sessions WHERE fullVisitorId IS NOT NULL GROUP BY 1
ORDER BY revenue_micros DESC, fullVisitorId ASC LIMIT 10
"""

RETURN_RATE_BY_FIRST_CHANNEL_SQL = """
WITH v AS (
  SELECT fullVisitorId,
    MIN(struct_pack(t := visitStartTime, c := channelGrouping)) FILTER (WHERE totals.newVisits = 1) AS first,
    MAX(CASE WHEN totals.transactions > 0 AND totals.newVisits IS NULL THEN 1 ELSE 0 END) AS label
  FROM web_sessions WHERE fullVisitorId IS NOT NULL GROUP BY 1)
SELECT first.c AS first_channel, COUNT(*) AS visitors, CAST(SUM(label) AS BIGINT) AS return_buyers,
  SUM(label)::DOUBLE / COUNT(*) AS rate
FROM v WHERE first IS NOT NULL GROUP BY 1
"""

FIRST_PURCHASE_DELAY_SQL = """
WITH f AS (SELECT fullVisitorId, MIN(date) AS first_day FROM web_sessions
           WHERE fullVisitorId IS NOT NULL AND totals.newVisits = 1 GROUP BY 1),
b AS (SELECT s.fullVisitorId, f.first_day, MIN(s.date) AS buy_day
      FROM web_sessions s JOIN f USING (fullVisitorId)
      WHERE s.totals.transactions > 0 AND s.totals.newVisits IS NULL AND s.date >= f.first_day
      GROUP BY 1, 2)
SELECT CAST(date_diff('day', strptime(first_day, '%Y%m%d'), strptime(buy_day, '%Y%m%d')) AS BIGINT) AS days,
  COUNT(*) AS visitors
FROM b GROUP BY 1
"""

HOT_VISITORS_SQL = """
SELECT fullVisitorId, COUNT(*) AS sessions,
  COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM web_sessions) AS share
FROM web_sessions WHERE fullVisitorId IS NOT NULL GROUP BY 1
HAVING COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM web_sessions) > 0.01
"""

FREQUENT_PAGES_SQL = """
WITH p AS (SELECT u.h.page.pagePath AS pagePath FROM web_sessions s, unnest(s.hits) AS u(h)
           WHERE u.h.type = 'PAGE' AND u.h.page IS NOT NULL)
SELECT pagePath, COUNT(*) AS pageviews FROM p GROUP BY 1
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM p)
"""

MONTHLY_VISITORS_SQL = """
SELECT substr(date, 1, 6) AS month, COUNT(DISTINCT fullVisitorId) AS visitors FROM web_sessions GROUP BY 1
"""
