"""Labelled feature sets built from the session table.

Two purchase labels exist and differ on purpose:

- *this session buys*: ``totals.transactions`` is not NULL, so a recorded 0
  counts as a purchase;
- *buys on a return visit*: some session of the visitor has transactions
  above 0 and no ``newVisits`` at all. The label reads the whole table with no
  date filter, so training labels can see purchases made during a later
  evaluation period; the feature rows alone are date-limited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitml.functions.columns import bought, fill_null, is_first_visit, is_return_visit, session_key
from visitml.functions.hits import action_types_as_long, hit_count
from visitml.operators.ranking import cap_rows
from visitml.sources.tables import read_sessions, scan_shards, suffix_between

LABEL = "will_buy_on_return_visit"

PURCHASE_FEATURES = ["os", "is_mobile", "country", "pageviews"]
BASIC_FEATURES = ["bounces", "time_on_site"]
RICH_NUMERIC = ["latest_ecommerce_progress", "bounces", "time_on_site", "pageviews"]
RICH_CATEGORIES = ["source", "medium", "channelGrouping", "deviceCategory", "country"]
RICH_COLUMNS = ["unique_session_id", LABEL, "latest_ecommerce_progress", "bounces", "time_on_site",
                "pageviews", "source", "medium", "channelGrouping", "deviceCategory", "country"]


def purchase_rows(sessions: DataFrame, lo: str, hi: str, passthrough: list[str] = ()) -> DataFrame:
    """This-session-buys label and features for the shards ``[lo, hi]``.

    The shard suffix selects rows; the report date is not used. Every stored
    row counts, repeats and late copies included.
    """
    return scan_shards(sessions, lo, hi).select(
        *passthrough,
        F.when(F.col("totals.transactions").isNull(), 0).otherwise(1).cast("bigint").alias("label"),
        fill_null("device.operatingSystem", "").alias("os"),
        F.col("device.isMobile").alias("is_mobile"),
        fill_null("geoNetwork.country", "").alias("country"),
        fill_null("totals.pageviews", 0).cast("bigint").alias("pageviews"))


def purchase_training_set(sessions: DataFrame, lo: str = "20170101", hi: str = "20170131",
                          cap: int | None = 50000) -> DataFrame:
    """Training rows of the session-purchase model, at most ``cap`` of them.
    The cap keeps the rows with the smallest row hash, so it is repeatable."""
    rows = purchase_rows(sessions, lo, hi)
    return cap_rows(rows, cap) if cap is not None else rows


def return_buyer_labels(sessions: DataFrame) -> DataFrame:
    """One row per visitor id (NULL ids together as one group) with the
    return-purchase label. Repeated rows cannot change a maximum."""
    hit = bought() & is_return_visit()
    return sessions.groupBy("fullVisitorId").agg(
        F.max(F.when(hit, 1).otherwise(0)).cast("bigint").alias(LABEL))


def first_visits(sessions: DataFrame, lo: str, hi: str) -> DataFrame:
    return sessions.where(is_first_visit() & suffix_between(lo, hi, "date"))


def first_visit_basic_set(sessions: DataFrame, labels: DataFrame, lo: str, hi: str) -> DataFrame:
    """First visits in ``[lo, hi]`` with bounces and time on site, labelled.

    An inner join on the visitor id: NULL ids never match. The label side has
    one row per visitor and grows with them, so no broadcast is forced;
    adaptive execution turns the join into a broadcast when the measured side
    is small, and splits skewed partitions otherwise.
    """
    rows = first_visits(sessions, lo, hi).select(
        "fullVisitorId",
        fill_null("totals.bounces", 0).cast("bigint").alias("bounces"),
        fill_null("totals.timeOnSite", 0).cast("bigint").alias("time_on_site"))
    return rows.join(labels, "fullVisitorId", "inner").select(LABEL, *BASIC_FEATURES)


def rich_first_visits(sessions: DataFrame, lo: str, hi: str, separator: str = "-") -> DataFrame:
    """First visits with hits in ``[lo, hi]`` with the richer model's features,
    the visitor id and the date; one row per stored row, not yet labelled.

    Funnel depth is the largest action type over the session's hits, computed
    on the leaf array instead of one row per hit.
    """
    return (first_visits(sessions, lo, hi)
            .where((hit_count("eCommerceAction.action_type") > 0) & F.col("fullVisitorId").isNotNull())
            .select(
                "fullVisitorId", "date",
                session_key(separator).alias("unique_session_id"),
                F.array_max(action_types_as_long()).alias("latest_ecommerce_progress"),
                fill_null("totals.bounces", 0).cast("bigint").alias("bounces"),
                fill_null("totals.timeOnSite", 0).cast("bigint").alias("time_on_site"),
                fill_null("totals.pageviews", 0).cast("bigint").alias("pageviews"),
                F.col("trafficSource.source").alias("source"),
                F.col("trafficSource.medium").alias("medium"),
                "channelGrouping",
                F.col("device.deviceCategory").alias("deviceCategory"),
                fill_null("geoNetwork.country", "").alias("country")))


def merged_visits(labelled: DataFrame, *more: str) -> DataFrame:
    """Rows equal in the key, the label, the eight features and the columns
    ``more`` merge into one, keeping the largest funnel depth."""
    group = [c for c in RICH_COLUMNS if c != "latest_ecommerce_progress"]
    merged = labelled.groupBy(*more, *group).agg(F.max("latest_ecommerce_progress").alias("latest_ecommerce_progress"))
    return merged.select(*more, *RICH_COLUMNS)


def first_visit_rich_set(sessions: DataFrame, labels: DataFrame, lo: str, hi: str,
                         separator: str = "-") -> DataFrame:
    """First visits with hits in ``[lo, hi]``: funnel depth, behaviour,
    traffic source, device and country, labelled.

    Equal rows merge into one; with an empty separator, different sessions can
    share a key and merge.
    """
    return merged_visits(rich_first_visits(sessions, lo, hi, separator).join(labels, "fullVisitorId", "inner"))


def session_purchase_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled session-purchase rows of the January 2017 shards, at most 50,000."""
    return purchase_training_set(read_sessions(spark, data_dir))


def return_buyer_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor id, whether any return visit in the whole table bought."""
    return return_buyer_labels(read_sessions(spark, data_dir))


def first_visit_basic_set_job(spark: SparkSession, data_dir: str, lo: str = "20160801",
                              hi: str = "20170430") -> DataFrame:
    """Labelled first visits with bounces and time on site (default August 2016 to April 2017)."""
    sessions = read_sessions(spark, data_dir)
    return first_visit_basic_set(sessions, return_buyer_labels(sessions), lo, hi)


def first_visit_rich_set_job(spark: SparkSession, data_dir: str, lo: str = "20160801",
                             hi: str = "20170430", separator: str = "-") -> DataFrame:
    """Labelled first visits with the richer model's features (default August 2016 to April 2017)."""
    sessions = read_sessions(spark, data_dir)
    return first_visit_rich_set(sessions, return_buyer_labels(sessions), lo, hi, separator)


# DuckDB SQL stating the exact results, over views named after the tables.
RETURN_BUYER_LABELS_SQL = """
SELECT fullVisitorId,
  CAST(IF(COUNT(*) FILTER (WHERE totals.transactions > 0 AND totals.newVisits IS NULL) > 0, 1, 0) AS BIGINT)
    AS will_buy_on_return_visit
FROM web_sessions GROUP BY fullVisitorId
"""

_LABELS_CTE = f"WITH labels AS ({RETURN_BUYER_LABELS_SQL})"

FIRST_VISIT_BASIC_SQL = _LABELS_CTE + """
SELECT will_buy_on_return_visit, bounces, time_on_site FROM (
  SELECT fullVisitorId, CAST(IFNULL(totals.bounces, 0) AS BIGINT) AS bounces,
         CAST(IFNULL(totals.timeOnSite, 0) AS BIGINT) AS time_on_site
  FROM web_sessions WHERE totals.newVisits = 1 AND date BETWEEN '20160801' AND '20170430') f
JOIN labels USING (fullVisitorId)
"""

FIRST_VISIT_RICH_SQL = _LABELS_CTE + """
SELECT fullVisitorId || '-' || CAST(visitId AS VARCHAR) AS unique_session_id,
  will_buy_on_return_visit,
  MAX(CAST(h.eCommerceAction.action_type AS BIGINT)) AS latest_ecommerce_progress,
  CAST(IFNULL(totals.bounces, 0) AS BIGINT) AS bounces,
  CAST(IFNULL(totals.timeOnSite, 0) AS BIGINT) AS time_on_site,
  CAST(IFNULL(totals.pageviews, 0) AS BIGINT) AS pageviews,
  trafficSource.source AS source, trafficSource.medium AS medium, channelGrouping,
  device.deviceCategory AS deviceCategory, IFNULL(geoNetwork.country, '') AS country
FROM (SELECT s.*, u.h FROM web_sessions s, unnest(s.hits) AS u(h)
      WHERE s.totals.newVisits = 1 AND s.date BETWEEN '20160801' AND '20170430') x
JOIN labels USING (fullVisitorId)
GROUP BY 1, 2, 4, 5, 6, 7, 8, 9, 10, 11
"""

PURCHASE_TRAINING_SET_SQL = """
SELECT CAST(IF(totals.transactions IS NULL, 0, 1) AS BIGINT) AS label,
  COALESCE(device.operatingSystem, '') AS os, device.isMobile AS is_mobile,
  COALESCE(geoNetwork.country, '') AS country, CAST(COALESCE(totals.pageviews, 0) AS BIGINT) AS pageviews
FROM web_sessions WHERE table_suffix BETWEEN '20170101' AND '20170131' LIMIT 50000
"""
