"""How visitors move: from page to page, from product to product, and from
channel to purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitml.functions.columns import bought, safe_ratio
from visitml.functions.hits import explode_hits, zipped_hits
from visitml.operators.ranking import top_k_per_group
from visitml.sources.tables import read_sessions

#: Products of one session that one task pairs with the session's others.
SESSION_PRODUCTS = 1000
DIRECT = "Direct"


def page_transitions(sessions: DataFrame) -> DataFrame:
    """Each page view with the next one of the same row: from_path, to_path, transitions, share.

    Page views are put in order and paired inside their row's array, so rows
    need no window and no shuffle; only the counts of pairs are shuffled.
    """
    hits = zipped_hits({"number": "hitNumber", "type": "type", "path": "page.pagePath"})
    placed = F.transform(hits, lambda h, at: F.struct(h["number"].alias("number"), at.alias("at"), h["type"].alias("type"), h["path"].alias("path")))
    views = F.sort_array(F.filter(placed, lambda h: (h["type"] == "PAGE") & h["path"].isNotNull()))
    paths = sessions.select(F.transform(views, lambda h: h["path"]).alias("paths")).where(F.size("paths") > 1)
    pairs = F.expr("zip_with(slice(paths, 1, size(paths) - 1), slice(paths, 2, size(paths) - 1), (a, b) -> struct(a AS from_path, b AS to_path))")
    counts = paths.select(F.explode(pairs).alias("pair")).groupBy("pair.from_path", "pair.to_path").agg(F.count(F.lit(1)).alias("transitions"))
    totals = counts.groupBy("from_path").agg(F.sum("transitions").alias("_all"))
    return counts.join(totals, "from_path").select("from_path", "to_path", "transitions", safe_ratio(F.col("transitions"), F.col("_all")).alias("share"))


def products_together(sessions: DataFrame, k: int = 10, session_products: int = SESSION_PRODUCTS) -> DataFrame:
    """For every product the ``k`` others viewed in the most of its sessions.

    A session with very many products is paired in parts: its products are dealt
    into parts of about ``session_products``, each of which meets all of them.
    """
    hits = explode_hits(sessions.where("fullVisitorId IS NOT NULL"), ["fullVisitorId", "visitId"],
                        {"action_type": "eCommerceAction.action_type", "product": "product"})
    viewed = hits.where("action_type = '2'").select("fullVisitorId", "visitId", F.explode("product.productSKU").alias("sku"))
    viewed = viewed.where("sku IS NOT NULL").distinct()
    session = ["fullVisitorId", "visitId"]
    sizes = viewed.groupBy(*session).agg(F.ceil(F.count(F.lit(1)) / session_products).cast("int").alias("parts"), F.count(F.lit(1)).alias("_n"))
    shared = viewed.join(sizes.where("_n > 1").drop("_n"), session)
    left = shared.select(*session, F.col("sku").alias("a"), F.pmod(F.xxhash64("sku"), F.col("parts")).cast("int").alias("part"))
    right = shared.select(*session, F.col("sku").alias("b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = left.join(right, [*session, "part"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("sessions"))
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("productSKU"), F.col("b").alias("other_sku")),
                                          F.struct(F.col("b").alias("productSKU"), F.col("a").alias("other_sku")))).alias("pair"), "sessions")
    top = top_k_per_group(both.select("pair.*", "sessions"), ["productSKU"], "sessions", k, tiebreak=["other_sku"])
    views = viewed.groupBy(F.col("sku").alias("productSKU")).agg(F.count(F.lit(1)).alias("_views"))
    return top.join(views, "productSKU").select("productSKU", "rank", "other_sku", "sessions", safe_ratio(F.col("sessions"), F.col("_views")).alias("share"))


def attributed_purchases(sessions: DataFrame) -> DataFrame:
    """Credit every purchase to the channels of the visitor's sessions up to it:
    all to the first, all to the last that isn't direct, or to each alike.

    Sessions are put in order by day, and days by visitor, so a visitor with very
    many sessions is spread over tasks; only buyers' sessions are looked at.
    """
    each = sessions.where("fullVisitorId IS NOT NULL").groupBy("fullVisitorId", "visitId").agg(
        F.min("visitStartTime").alias("start"), F.min("channelGrouping").alias("channel"),
        F.max(bought().cast("long")).alias("buys"), F.coalesce(F.max("totals.transactionRevenue"), F.lit(0)).alias("revenue"))
    buyers = each.where("buys = 1").select("fullVisitorId").distinct()
    each = each.join(buyers, "fullVisitorId", "left_semi").withColumns({
        "day": F.floor(F.col("start") / 86400), "revenue": F.col("revenue") * F.col("buys"),
        "known": F.when(F.col("channel") != DIRECT, F.col("channel"))})
    moment = F.struct("start", "visitId")
    day, order = ["fullVisitorId", "day"], ["start", "visitId"]
    in_day, by_day = Window.partitionBy(*day).orderBy(*order), Window.partitionBy("fullVisitorId").orderBy("day")
    earlier, later = by_day.rowsBetween(Window.unboundedPreceding, -1), by_day.rowsBetween(1, Window.unboundedFollowing)

    days = each.groupBy(*day).agg(F.count(F.lit(1)).alias("n"), F.max_by("known", F.when(F.col("known").isNotNull(), moment)).alias("known"),
                                  F.min_by("channel", moment).alias("channel"))
    days = days.select(*day, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.last("known", True).over(earlier).alias("known_before"),
                       F.first("channel").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("first_channel"))
    placed = each.join(days, day).withColumns({
        "length": F.col("before") + F.row_number().over(in_day),
        "last_channel": F.coalesce(F.last("known", True).over(in_day.rowsBetween(Window.unboundedPreceding, 0)), "known_before", F.lit(DIRECT))})
    shares = {"purchases": F.col("buys"), "part": F.col("buys") / F.col("length"), "revenue_part": F.col("revenue") / F.col("length")}
    placed = placed.withColumns({f"_{name}": share for name, share in shares.items()})

    # a session has a part in every purchase from its own on
    onward = placed.groupBy(*day).agg(*(F.sum(f"_{name}").alias(name) for name in shares))
    onward = onward.select(*day, *(F.coalesce(F.sum(name).over(later), F.lit(0)).alias(f"{name}_later") for name in shares))
    rest = in_day.rowsBetween(0, Window.unboundedFollowing)
    linear = placed.join(onward, day).select(F.col("channel").alias("channelGrouping"), *(
        (F.sum(f"_{name}").over(rest) + F.col(f"{name}_later")).alias(name) for name in shares)).where("purchases > 0")

    nothing, real = F.lit(0).cast("long"), F.lit(0.0)
    purchases = placed.where("buys = 1")
    credits = purchases.select(F.col("first_channel").alias("channelGrouping"), F.col("buys").alias("first_purchases"), nothing.alias("last_purchases"), real.alias("linear_purchases"),
                               F.col("revenue").alias("first_revenue"), nothing.alias("last_revenue"), real.alias("linear_revenue"))
    credits = credits.unionByName(purchases.select(
        F.col("last_channel").alias("channelGrouping"), nothing.alias("first_purchases"), F.col("buys").alias("last_purchases"), real.alias("linear_purchases"),
        nothing.alias("first_revenue"), F.col("revenue").alias("last_revenue"), real.alias("linear_revenue")))
    credits = credits.unionByName(linear.select(
        "channelGrouping", nothing.alias("first_purchases"), nothing.alias("last_purchases"), F.col("part").alias("linear_purchases"),
        nothing.alias("first_revenue"), nothing.alias("last_revenue"), F.col("revenue_part").alias("linear_revenue")))
    return credits.groupBy("channelGrouping").agg(*(F.sum(c).alias(c) for c in credits.columns[1:]))


def page_navigation_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where visitors go next from every page."""
    return page_transitions(read_sessions(spark, data_dir))


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, the ten others most often viewed in the same session."""
    return products_together(read_sessions(spark, data_dir))


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue credited to the marketing channels on buyers' paths."""
    return attributed_purchases(read_sessions(spark, data_dir))


# DuckDB SQL stating the exact results, over views named after the tables.
PAGE_FLOW_SQL = """
WITH v AS (
  SELECT r, h.page.pagePath AS from_path,
    lead(h.page.pagePath) OVER (PARTITION BY r ORDER BY h.hitNumber NULLS FIRST, place) AS to_path
  FROM (SELECT r, unnest(hits) AS h, generate_subscripts(hits, 1) AS place
        FROM (SELECT row_number() OVER () AS r, hits FROM web_sessions))
  WHERE h.type = 'PAGE' AND h.page.pagePath IS NOT NULL)
SELECT from_path, to_path, COUNT(*) AS transitions, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY from_path) AS share
FROM v WHERE to_path IS NOT NULL GROUP BY from_path, to_path
"""

PRODUCTS_TOGETHER_SQL = """
WITH v AS (
  SELECT DISTINCT fullVisitorId, visitId, p.productSKU AS sku
  FROM (SELECT fullVisitorId, visitId, unnest(h.product) AS p
        FROM (SELECT fullVisitorId, visitId, unnest(hits) AS h FROM web_sessions WHERE fullVisitorId IS NOT NULL)
        WHERE h.eCommerceAction.action_type = '2')
  WHERE p.productSKU IS NOT NULL),
pairs AS (
  SELECT a.sku AS productSKU, b.sku AS other_sku, COUNT(*) AS sessions
  FROM v a JOIN v b ON a.fullVisitorId = b.fullVisitorId AND a.visitId = b.visitId AND a.sku <> b.sku GROUP BY ALL)
SELECT productSKU, CAST(row_number() OVER (PARTITION BY productSKU ORDER BY sessions DESC, other_sku) AS INTEGER) AS rank,
  other_sku, sessions, sessions / (SELECT COUNT(*) FROM v WHERE sku = productSKU) AS share
FROM pairs QUALIFY rank <= 10
"""

ATTRIBUTION_SQL = """
WITH s AS (
  SELECT fullVisitorId AS v, visitId, MIN(visitStartTime) AS start, MIN(channelGrouping) AS channel,
    COALESCE(BOOL_OR(totals.transactions > 0), FALSE) AS buys, COALESCE(MAX(totals.transactionRevenue), 0) AS revenue
  FROM web_sessions WHERE fullVisitorId IS NOT NULL GROUP BY ALL),
path AS (
  SELECT p.v, p.visitId, p.revenue, s.channel, COUNT(*) OVER w AS length,
    row_number() OVER (w ORDER BY s.start, s.visitId) AS first_at,
    row_number() OVER (w ORDER BY s.channel = 'Direct', s.start DESC, s.visitId DESC) AS last_at
  FROM s p JOIN s ON p.v = s.v AND (s.start, s.visitId) <= (p.start, p.visitId) WHERE p.buys
  WINDOW w AS (PARTITION BY p.v, p.visitId))
SELECT channel AS channelGrouping,
  COUNT(*) FILTER (first_at = 1) AS first_purchases, COUNT(*) FILTER (last_at = 1) AS last_purchases, SUM(1 / length) AS linear_purchases,
  CAST(COALESCE(SUM(revenue) FILTER (first_at = 1), 0) AS BIGINT) AS first_revenue,
  CAST(COALESCE(SUM(revenue) FILTER (last_at = 1), 0) AS BIGINT) AS last_revenue, SUM(revenue / length) AS linear_revenue
FROM path GROUP BY channel
"""
