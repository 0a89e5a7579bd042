import pytest
from conftest import oracle
from helpers import assert_same, normalized

from visitml.plans import quality as Q
from visitml.sources.catalog import drop_dataset
from visitml.sources.profile import profile_table

ORACLE = [
    (Q.late_shard_rows, Q.LATE_ROWS_SQL),
    (Q.midnight_split_sessions, Q.MIDNIGHT_SPLITS_SQL),
    (Q.session_key_collisions, Q.KEY_COLLISIONS_SQL),
    (Q.shard_range_row_counts, Q.SHARD_COUNTS_SQL),
    (Q.session_hits_flatten, Q.FLATTEN_HITS_SQL),
    (Q.session_totals_check, Q.TOTALS_CHECK_SQL),
    (Q.session_exact_dedup, Q.DEDUP_REPORT_SQL),
    (Q.session_shard_upsert, Q.UPSERT_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE, ids=[j.__name__ for j, _ in ORACLE])
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_matches_duckdb(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), oracle(data_dir), sql)


def test_dedup_of_its_own_output_changes_nothing(spark, odd):
    from visitml.sources.tables import read_sessions

    once, _ = Q.write_deduplicated(read_sessions(spark, odd), dataset="dedup_law", table="first")
    twice, report = Q.write_deduplicated(once, dataset="dedup_law", table="second")
    assert once.count() == twice.count()
    assert all(r["rows_in"] == r["rows_out"] for r in report.collect())
    assert once.schema == read_sessions(spark, odd).schema


def test_upsert_rerun_of_a_merged_shard_changes_nothing(spark):
    schema = "fullVisitorId string, visitId bigint, date string, table_suffix string, v string"
    shard1 = spark.createDataFrame([("a", 1, "20170101", "20170101", "old"), (None, 2, "20170101", "20170101", "x")], schema)
    shard2 = spark.createDataFrame([("a", 1, "20170101", "20170103", "new"), ("b", 3, "20170102", "20170103", "b")], schema)
    merged, rejects = Q.upsert_shards(None, shard1)
    merged, _ = Q.upsert_shards(merged, shard2)
    again, _ = Q.upsert_shards(merged, shard2)
    expected = [("a", 1, "20170101", "20170103", "new"), ("b", 3, "20170102", "20170103", "b")]
    assert normalized(merged.collect()) == normalized(expected)
    assert normalized(again.collect()) == normalized(expected)
    assert rejects.count() == 1


def test_merging_a_shard_rewrites_only_its_dates(spark):
    schema = "fullVisitorId string, visitId bigint, date string, table_suffix string, v string"
    first = [("a", 1, "20170101", "20170101", "old"), ("a", 2, "20170102", "20170102", "b"), ("b", 3, None, "20170102", "c")]
    later = [("a", 1, "20170101", "20170103", "new"), ("c", 4, "20170103", "20170103", "d")]
    before = Q.merge_shards_into_table(spark.createDataFrame(first, schema), dataset="merged_by_date")
    after = Q.merge_shards_into_table(spark.createDataFrame(later, schema), dataset="merged_by_date")
    assert normalized(after.collect()) == normalized(first[1:] + later)
    kept = set(before.inputFiles()) & set(after.inputFiles())
    assert len(kept) == 2 and not any("date=20170101" in f for f in kept)
    again = Q.merge_shards_into_table(spark.createDataFrame(later, schema), dataset="merged_by_date")
    assert normalized(again.collect()) == normalized(first[1:] + later)
    drop_dataset(spark, "merged_by_date")
    anew = Q.merge_shards_into_table(spark.createDataFrame(later, schema), dataset="merged_by_date")
    assert normalized(anew.collect()) == normalized(later)


def test_profile_counts_only_null_columns(spark):
    df = spark.createDataFrame([(None, (None,), []), ("a", None, None)],
                               "a string, s struct<x: bigint>, h array<bigint>")
    got = {r["column_name"]: tuple(r)[1:] for r in profile_table(df).collect()}
    assert got == {"a": ("string", 2, 1), "s": ("struct<x:bigint>", 2, 1), "h": ("array<bigint>", 2, 1)}


def test_shard_directory_prunes_to_the_range(spark, odd, tmp_path):
    import contextlib
    import io

    from visitml.sources.tables import read_sessions, read_shard_directory, scan_shards

    sessions = read_sessions(spark, odd)
    folder = str(tmp_path / "shards")
    sessions.where("table_suffix BETWEEN '20170101' AND '20170110'").write.partitionBy("table_suffix").parquet(folder)
    schema = sessions.drop("table_suffix").schema
    table = read_shard_directory(spark, folder, schema)
    ranged = scan_shards(table, "20170103", "20170105")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        ranged.explain("formatted")
    assert "PartitionFilters" in out.getvalue()
    assert dict(table.schema.fields and [(f.name, f.dataType.simpleString()) for f in table.schema.fields])["table_suffix"] == "string"
    expected = sessions.where("table_suffix BETWEEN '20170103' AND '20170105'").count()
    assert ranged.count() == expected


def test_profile_matches_duckdb_counts(spark, odd):
    con = oracle(odd)
    got = {r["column_name"]: r for r in Q.table_profile(spark, odd).collect()}
    total = con.sql("SELECT COUNT(*) FROM web_sessions").fetchall()[0][0]
    for name, r in got.items():
        nulls = con.sql(f'SELECT COUNT(*) FROM web_sessions WHERE "{name}" IS NULL').fetchall()[0][0]
        assert (r["row_count"], r["null_count"]) == (total, nulls), name
    assert got["hits"]["data_type"].startswith("array<struct<hitNumber:bigint")


def test_key_collisions_on_small_rows(spark):
    rows = [("4", 56), ("45", 6), ("45", 6), ("7", 1), (None, 456)]
    df = spark.createDataFrame(rows, "fullVisitorId string, visitId bigint")
    assert [tuple(r) for r in Q.key_collisions(df).collect()] == [("456", 2)]


def test_results_do_not_depend_on_partitioning(spark, odd):
    from visitml.plans import traffic as T
    from visitml.sources.tables import read_sessions

    sessions = read_sessions(spark, odd)
    for job in (T.daily_traffic, T.visitor_lifetimes, T.top_pages, Q.midnight_splits, T.first_purchase_delay):
        assert normalized(job(sessions).collect()) == normalized(job(sessions.repartition(13)).collect()), job.__name__


def test_command_line_runs_a_job(spark, odd, tmp_path, capsys):
    from visitml.__main__ import main, resolve
    from visitml.plans import traffic as T

    assert resolve("plans.traffic:hot_visitor_detection") is T.hot_visitor_detection
    out = tmp_path / "hot"
    main(["plans.traffic:hot_visitor_detection", odd, "--out", str(out)])
    assert spark.read.parquet(str(out)).count() == T.hot_visitor_detection(spark, odd).count()


def test_shard_tables_by_name_prefix(spark, odd, tmp_path):
    from visitml.sources.tables import read_sessions, read_shard_tables

    sessions = read_sessions(spark, odd)
    root = tmp_path / "export"
    for suffix in ("20170101", "20170102", "20170103"):
        part = sessions.where(sessions.table_suffix == suffix).drop("table_suffix")
        part.write.parquet(str(root / f"ga_sessions_{suffix}"))
    got = read_shard_tables(spark, str(root), "ga_sessions_", "20170102", "20170103")
    counts = {r["table_suffix"]: r["count"] for r in got.groupBy("table_suffix").count().collect()}
    expected = {r["table_suffix"]: r["count"] for r in
                sessions.where("table_suffix BETWEEN '20170102' AND '20170103'").groupBy("table_suffix").count().collect()}
    assert counts == expected
    assert not any("20170101" in f for f in got.inputFiles())


def test_a_failed_write_keeps_the_earlier_table(spark):
    import pytest
    from pyspark.sql import functions as F

    from visitml.sources.catalog import open_table, publish_table

    publish_table(spark.range(4), "publish_law", "t")
    failing = spark.range(10).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("made-up failure for the test"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="made-up failure"):
        publish_table(failing, "publish_law", "t")
    assert sorted(r["id"] for r in open_table(spark, "publish_law", "t").collect()) == [0, 1, 2, 3]


def test_rejects_of_earlier_shards_stay(spark, sf001):
    from visitml.plans.quality import merge_shards_into_table
    from visitml.sources.catalog import open_table
    from visitml.sources.tables import read_sessions
    from pyspark.sql import functions as F

    rows = read_sessions(spark, sf001).limit(20).withColumn("fullVisitorId", F.lit(None).cast("string"))
    for shard in ("20170101", "20170102", "20170102"):
        merge_shards_into_table(rows.withColumn("table_suffix", F.lit(shard)), dataset="reject_history")
    assert open_table(spark, "reject_history", "web_sessions_rejects").count() == 40
