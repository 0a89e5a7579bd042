"""Checks and repairs of the session export: late and split rows, unsafe
session keys, shard counts, totals that disagree with their hits, exact
repeats, and a keyed merge of daily shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitml.functions.columns import days_between, one_of, session_key
from visitml.functions.hits import explode_hits, hit_count, leaf
from visitml.sources.catalog import open_partitions, open_table, publish_partitions, publish_table, source_tag
from visitml.sources.profile import profile_table
from visitml.sources.tables import read_sessions, scan_shards

SHARD = "table_suffix"


def late_rows(sessions: DataFrame) -> DataFrame:
    """Rows exported in a shard other than their report date, with the delay in days."""
    return (sessions.where(F.col(SHARD) != F.col("date"))
                    .select("fullVisitorId", "visitId", "date", SHARD,
                            days_between("date", SHARD).alias("lag_days")))


def midnight_splits(sessions: DataFrame) -> DataFrame:
    """Visits seen under two or more report dates."""
    agg = sessions.where(F.col("fullVisitorId").isNotNull()).groupBy("fullVisitorId", "visitId").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.countDistinct("date").cast("bigint").alias("dates"), F.count(F.lit(1)).alias("rows"))
    return agg.where(F.col("dates") >= 2)


def key_collisions(sessions: DataFrame) -> DataFrame:
    """Separator-less session keys made by more than one (visitor, visit) pair."""
    pairs = (sessions.where(F.col("fullVisitorId").isNotNull())
                     .select(session_key("").alias("session_key"), "fullVisitorId", "visitId")
                     .distinct())
    return (pairs.groupBy("session_key").agg(F.count(F.lit(1)).alias("pairs"))
                 .where(F.col("pairs") >= 2))


def shard_counts(sessions: DataFrame, lo: str, hi: str) -> DataFrame:
    return scan_shards(sessions, lo, hi).groupBy(SHARD).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date") != F.col(SHARD)).cast("bigint").alias("late_rows"))


def flatten_hits(sessions: DataFrame) -> DataFrame:
    return explode_hits(sessions, ["fullVisitorId", "visitId", "date"], {
        "hitNumber": "hitNumber", "hit_type": "type", "page_path": "page.pagePath",
        "action_type": "eCommerceAction.action_type"})


def totals_disagreements(sessions: DataFrame) -> DataFrame:
    """Sessions whose totals disagree with their hits; the source is only read."""
    def zero(c: Column) -> Column:
        return F.coalesce(c, F.lit(0))

    hit_revenue = F.aggregate(leaf("transaction.transactionRevenue"), F.lit(0).cast("bigint"),
                              lambda acc, x: acc + zero(x))
    with_transaction = F.size(F.filter(leaf("transaction"), lambda t: t.isNotNull()))
    hits = hit_count("transaction.transactionRevenue")
    checked = sessions.where(hits > 0).select(
        "fullVisitorId", "visitId", "date", SHARD,
        (zero(F.col("totals.hits")) != hits).alias("hits_mismatch"),
        (zero(F.col("totals.transactionRevenue")) != hit_revenue).alias("revenue_mismatch"),
        (zero(F.col("totals.transactions")) != with_transaction).alias("transactions_mismatch"))
    return checked.where(F.col("hits_mismatch") | F.col("revenue_mismatch") | F.col("transactions_mismatch"))


def drop_exact_repeats(sessions: DataFrame) -> DataFrame:
    """One row of every set of rows equal in all columns, nested values and
    array order included. ``distinct`` aggregates map-side first, so a value
    repeated a million times shuffles once per map task."""
    return sessions.distinct()


def dedup_report(sessions: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Rows in and out per shard. The two counts are aggregated separately and
    joined on the shard, one row per shard on each side."""
    rows_in = sessions.groupBy(SHARD).agg(F.count(F.lit(1)).alias("rows_in"))
    rows_out = deduplicated.groupBy(SHARD).agg(F.count(F.lit(1)).alias("rows_out"))
    return (rows_in.join(rows_out, SHARD, "left")
                   .select(SHARD, "rows_in", F.coalesce("rows_out", F.lit(0)).alias("rows_out")))


def write_deduplicated(sessions: DataFrame, dataset: str = "sessions_clean",
                       table: str = "web_sessions") -> tuple[DataFrame, DataFrame]:
    """Write the session table without exact repeats and return it with the
    per-shard report. The earlier output stays current until the new one is
    completely written."""
    written = publish_table(drop_exact_repeats(sessions), dataset, table)
    return written, dedup_report(sessions, written)


SESSION_KEY = ["fullVisitorId", "visitId", "date"]


def latest_per_key(rows: DataFrame, key: list[str] = SESSION_KEY) -> DataFrame:
    """For each key, one row from the largest shard that carries it.

    ``max_by`` over a struct is a partial aggregate: a key held by a third of
    all rows is reduced on the map side to one candidate per task.
    """
    others = [c for c in rows.columns if c not in key]
    best = F.max_by(F.struct(*others), F.col(SHARD)).alias("_row")
    return rows.groupBy(*key).agg(best).select(*key, "_row.*").select(*rows.columns)


def upsert_shards(target: DataFrame | None, shards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge shards into a table keyed by (visitor, visit, date), the later
    export of a key replacing the earlier one. Returns the merged table and
    the rejected rows (NULL visitor id), which are never merged.

    Merging a shard that is already in the target changes nothing: its rows
    tie on the shard with themselves and the kept row is one of them.
    """
    rejects = shards.where(F.col("fullVisitorId").isNull())
    incoming = shards.where(F.col("fullVisitorId").isNotNull())
    if target is not None:
        incoming = target.select(*incoming.columns).unionByName(incoming)
    return latest_per_key(incoming), rejects


def merge_shards_into_table(sessions: DataFrame, dataset: str = "sessions_merged",
                            table: str = "web_sessions") -> DataFrame:
    """Upsert all shards of ``sessions`` into ``dataset.table`` and return it.

    All shards are merged in one keyed aggregation, which gives the same table
    as merging them one by one in shard order. The date is part of the key and
    partitions the table, so only the dates that the shards carry are read and
    written again. ``<table>_rejects`` keeps the rejected rows of every shard;
    merging a shard again replaces only its own.
    """
    spark = sessions.sparkSession
    current = open_partitions(spark, dataset, table, sessions.schema)
    if current is not None:
        dates = [r["date"] for r in sessions.select("date").distinct().collect()]
        current = current.where(one_of("date", dates))
    merged, rejects = upsert_shards(current, sessions)
    earlier = open_table(spark, dataset, f"{table}_rejects")
    if earlier is not None:
        merged_now = sessions.select(F.col(SHARD).alias("_merged")).distinct()
        others = earlier.join(merged_now, F.col(SHARD) == F.col("_merged"), "left_anti")
        rejects = others.select(*rejects.columns).unionByName(rejects)
    publish_table(rejects, dataset, f"{table}_rejects")
    return publish_partitions(merged, dataset, table, "date")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session table described as rows: column, type, row count and NULL count."""
    return profile_table(read_sessions(spark, data_dir))


def late_shard_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows exported in a shard other than their report date, with the delay in days."""
    return late_rows(read_sessions(spark, data_dir))


def midnight_split_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits that appear under more than one report date."""
    return midnight_splits(read_sessions(spark, data_dir))


def session_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separator-less session keys made by more than one (visitor, visit) pair."""
    return key_collisions(read_sessions(spark, data_dir))


def shard_range_row_counts(spark: SparkSession, data_dir: str, lo: str = "20170101",
                           hi: str = "20170131") -> DataFrame:
    """Rows per daily shard in a suffix range, with how many arrived late."""
    return shard_counts(read_sessions(spark, data_dir), lo, hi)


def session_hits_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per hit of every session."""
    return flatten_hits(read_sessions(spark, data_dir))


def session_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose totals disagree with their hits, with the failing checks."""
    return totals_disagreements(read_sessions(spark, data_dir))


def session_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the session table without exact repeats; report rows in and out per shard."""
    _, report = write_deduplicated(read_sessions(spark, data_dir), table=source_tag(data_dir, "web_sessions"))
    return report


def session_shard_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the shards of the folder's session table into a target kept per
    source folder, so a re-run merges into its own earlier result."""
    merged = merge_shards_into_table(read_sessions(spark, data_dir), table=source_tag(data_dir, "web_sessions"))
    return merged.select(*SESSION_KEY, SHARD)


# DuckDB SQL stating the exact results, over views named after the tables.
LATE_ROWS_SQL = """
SELECT fullVisitorId, visitId, date, table_suffix,
  CAST(date_diff('day', strptime(date, '%Y%m%d'), strptime(table_suffix, '%Y%m%d')) AS BIGINT) AS lag_days
FROM web_sessions WHERE table_suffix <> date
"""

MIDNIGHT_SPLITS_SQL = """
SELECT fullVisitorId, visitId, MIN(date) AS first_date, MAX(date) AS last_date,
  COUNT(DISTINCT date) AS dates, COUNT(*) AS rows
FROM web_sessions WHERE fullVisitorId IS NOT NULL GROUP BY 1, 2 HAVING COUNT(DISTINCT date) >= 2
"""

KEY_COLLISIONS_SQL = """
SELECT fullVisitorId || CAST(visitId AS VARCHAR) AS session_key,
  COUNT(DISTINCT struct_pack(v := fullVisitorId, i := visitId)) AS pairs
FROM web_sessions WHERE fullVisitorId IS NOT NULL GROUP BY 1 HAVING pairs >= 2
"""

SHARD_COUNTS_SQL = """
SELECT table_suffix, COUNT(*) AS rows, COUNT(*) FILTER (WHERE date <> table_suffix) AS late_rows
FROM web_sessions WHERE table_suffix BETWEEN '20170101' AND '20170131' GROUP BY 1
"""

FLATTEN_HITS_SQL = """
SELECT fullVisitorId, visitId, date, u.h.hitNumber AS hitNumber, u.h.type AS hit_type,
  u.h.page.pagePath AS page_path, u.h.eCommerceAction.action_type AS action_type
FROM web_sessions s, unnest(s.hits) AS u(h)
"""

TOTALS_CHECK_SQL = """
WITH c AS (
  SELECT fullVisitorId, visitId, date, table_suffix,
    COALESCE(totals.hits, 0) <> len(hits) AS hits_mismatch,
    COALESCE(totals.transactionRevenue, 0) <> COALESCE(list_sum(list_transform(hits,
        lambda h: COALESCE(h.transaction.transactionRevenue, 0))), 0) AS revenue_mismatch,
    COALESCE(totals.transactions, 0) <> len(list_filter(hits, lambda h: h.transaction IS NOT NULL)) AS transactions_mismatch
  FROM web_sessions WHERE len(hits) > 0)
SELECT * FROM c WHERE hits_mismatch OR revenue_mismatch OR transactions_mismatch
"""

DEDUP_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM web_sessions)
SELECT i.table_suffix, i.rows_in, COALESCE(o.rows_out, 0) AS rows_out
FROM (SELECT table_suffix, COUNT(*) AS rows_in FROM web_sessions GROUP BY 1) i
LEFT JOIN (SELECT table_suffix, COUNT(*) AS rows_out FROM d GROUP BY 1) o USING (table_suffix)
"""

UPSERT_KEYS_SQL = """
SELECT fullVisitorId, visitId, date, MAX(table_suffix) AS table_suffix
FROM web_sessions WHERE fullVisitorId IS NOT NULL GROUP BY 1, 2, 3
"""
