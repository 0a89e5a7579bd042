from conftest import oracle
from helpers import assert_same, normalized

from visitml.plans import sessions as S

SCHEMA = ("fullVisitorId string, visitId bigint, date string, table_suffix string, channelGrouping string, "
          "totals struct<newVisits: bigint, transactions: bigint, bounces: bigint, timeOnSite: bigint, pageviews: bigint>, "
          "trafficSource struct<source: string, medium: string>, "
          "device struct<operatingSystem: string, isMobile: boolean, deviceCategory: string>, "
          "geoNetwork struct<country: string>, "
          "hits array<struct<eCommerceAction: struct<action_type: string>>>")


def small_sessions(spark):
    """Nine sessions covering the range ends, NULL ids and key collisions."""
    def row(visitor, visit, date, new, trans, actions):
        return (visitor, visit, date, date, "Direct", (new, trans, None, None, None), ("direct", "none"),
                (None, False, "desktop"), (None,), [((a,),) for a in actions])
    rows = [row("1", 23, "20160801", 1, None, ["0", "2", "1"]),
            row("1", 24, "20170801", None, 1, ["6"]),
            row("2", 3, "20170430", 1, 2, ["6", "0"]),
            row("007", 5, "20170101", 1, None, []),
            row("007", 6, "20170102", None, 0, ["1"]),
            row("7", 8, "20170501", 1, None, ["9", "10"]),
            row(None, 9, "20170201", 1, None, ["1"]),
            row("4", 56, "20170301", 1, None, ["1"]),
            row("45", 6, "20170301", 1, None, ["3"])]
    return spark.createDataFrame(rows, SCHEMA)


def test_purchase_label_counts_zero_transactions(spark):
    rows = S.purchase_rows(small_sessions(spark), "20160101", "20171231", ["visitId"]).collect()
    assert sorted(r["visitId"] for r in rows if r["label"] == 1) == [3, 6, 24]


def test_return_buyer_labels(spark):
    got = {r[0]: r[1] for r in S.return_buyer_labels(small_sessions(spark)).collect()}
    assert len(got) == 7 and None in got
    assert [k for k, v in got.items() if v == 1] == ["1"]


def test_basic_set_range_and_null_ids(spark):
    s = small_sessions(spark)
    rows = S.first_visit_basic_set(s, S.return_buyer_labels(s), "20160801", "20170430").collect()
    assert sorted(r[S.LABEL] for r in rows) == [0, 0, 0, 0, 1]


def test_rich_set_keys_with_and_without_separator(spark):
    s = small_sessions(spark)
    labels = S.return_buyer_labels(s)
    dash = S.first_visit_rich_set(s, labels, "20160801", "20170430", "-")
    got = normalized((r["unique_session_id"], r[S.LABEL], r["latest_ecommerce_progress"]) for r in dash.collect())
    assert got == normalized([("1-23", 1, 2), ("2-3", 0, 6), ("4-56", 0, 1), ("45-6", 0, 3)])
    bare = S.first_visit_rich_set(s, labels, "20160801", "20170430", "")
    got = normalized((r["unique_session_id"], r[S.LABEL], r["latest_ecommerce_progress"]) for r in bare.collect())
    assert got == normalized([("123", 1, 2), ("23", 0, 6), ("456", 0, 3)])


def test_rich_set_numeric_maximum(spark):
    s = small_sessions(spark)
    rows = S.first_visit_rich_set(s, S.return_buyer_labels(s), "20170501", "20170501").collect()
    assert [r["latest_ecommerce_progress"] for r in rows] == [10]


def test_sets_match_duckdb(spark, sf001, odd):
    for data_dir in (odd, sf001):
        con = oracle(data_dir)
        assert_same(S.return_buyer_labels_job(spark, data_dir), con, S.RETURN_BUYER_LABELS_SQL)
        assert_same(S.first_visit_basic_set_job(spark, data_dir), con, S.FIRST_VISIT_BASIC_SQL)
        assert_same(S.first_visit_rich_set_job(spark, data_dir), con, S.FIRST_VISIT_RICH_SQL)
        assert_same(S.session_purchase_training_set(spark, data_dir), con, S.PURCHASE_TRAINING_SET_SQL)


def test_cap_takes_the_same_rows_every_time(spark, sf001):
    from visitml.sources.tables import read_sessions

    s = read_sessions(spark, sf001)
    a = S.purchase_training_set(s, cap=100).collect()
    b = S.purchase_training_set(s.repartition(7), cap=100).collect()
    assert len(a) == 100 and normalized(a) == normalized(b)


def test_cap_keeps_the_rows_with_smallest_hashes(spark):
    from pyspark.sql import functions as F

    from visitml.operators.ranking import cap_rows

    df = spark.range(20000).select((F.col("id") % 5000).alias("a"), (F.col("id") % 7).alias("b"))
    got = cap_rows(df, 1234)
    expected = df.withColumn("h", F.xxhash64("a", "b")).orderBy("h", "a", "b").limit(1234).drop("h")
    assert normalized(got.collect()) == normalized(expected.collect())
    assert cap_rows(df, 50000).count() == 20000


def test_non_numeric_action_type_fails_the_job(spark):
    import pytest

    from visitml.plans import traffic as T

    s = small_sessions(spark)
    bad = s.limit(1).withColumn("hits", hits_with_action("two"))
    with pytest.raises(Exception, match="action_type is not an integer"):
        T.funnel_reach(bad).collect()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="action_type is not an integer"):
            T.funnel_reach(bad).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def hits_with_action(text):
    from pyspark.sql import functions as F

    return F.array(F.struct(F.struct(F.lit(text).alias("action_type")).alias("eCommerceAction")))
