import collections
import io
import zipfile

import pytest
import plain_names as R

from visitml.plans import names as N
from visitml.sources.archives import archive_members
from visitml.sources.catalog import open_table


def archives_df(spark, members: dict[str, bytes], extra: list[tuple[str, bytes]] = ()):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    rows = [("/archives/a.zip", buf.getvalue())] + list(extra)
    return spark.createDataFrame(rows, "path string, content binary")


def test_load_keeps_fields_and_sets_bad_lines_aside(spark):
    text = "﻿Ada,F,90\r\nBea,F,70\r\n\r\n Cleo,f,7\r\nJo,M,x\r\nNo;M;3\r\n".encode()
    df = archives_df(spark, {"yob2010.txt": text, "NationalReadMe.pdf": b"%PDF", "__MACOSX/._yob2010.txt": b"junk"},
                     extra=[("/archives/broken.zip", b"not a zip")])
    names, rejects = N.load_names(df, dataset="names_small")
    assert sorted(tuple(r) for r in names.collect()) == [
        ("/archives/a.zip", 2010, " Cleo", "f", 7), ("/archives/a.zip", 2010, "Ada", "F", 90),
        ("/archives/a.zip", 2010, "Bea", "F", 70)]
    assert sorted((r["line_number"], r["line"]) for r in rejects.collect()) == [(5, "Jo,M,x"), (6, "No;M;3")]
    members = {(r["archive"], r["member"]) for r in archive_members(df).collect()}
    assert ("/archives/broken.zip", None) in members and ("/archives/a.zip", "NationalReadMe.pdf") in members


@pytest.mark.parametrize("method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA])
def test_members_packed_by_any_method_are_read(spark, method):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", method) as z:
        z.writestr("yob2010.txt", b"Ada,F,90\r\n" * 50)
    df = spark.createDataFrame([("/archives/a.zip", buf.getvalue())], "path string, content binary")
    assert N.names_of(df).count() == 50


def test_strict_load_fails_without_touching_the_table(spark):
    good = archives_df(spark, {"yob2010.txt": b"Ada,F,90\r\nGus,M,5\r\n"})
    table = N.load_names_strict(good, dataset="names_strict")
    assert table.count() == 2
    bad = archives_df(spark, {"yob2010.txt": b"Ada,F,90\r\nJo,M,x\r\n"})
    with pytest.raises(N.MalformedLineError) as err:
        N.load_names_strict(bad, dataset="names_strict")
    assert err.value.line_number == 2
    assert open_table(spark, "names_strict", "names2010").count() == 2
    N.drop_names(spark, "names_strict")
    assert not spark.catalog.databaseExists("names_strict")


def test_rankings_over_small_lines(spark):
    text = b"Ada,F,90\r\nBea,F,70\r\nCleo,F,70\r\nDara,F,40\r\nEve,F,30\r\nFay,F,30\r\nGus,M,5\r\nHal,M,5\r\nIvo,M,8\r\nDara,M,12\r\n"
    names = N.valid_names(N.parsed_lines(archives_df(spark, {"yob2010.txt": text})))
    assert [r["name"] for r in N.top_names(names, 2010, "F").collect()] == ["Ada", "Bea", "Cleo", "Dara", "Eve"]
    assert [r["name"] for r in N.bottom_names(names, 2010, "M").collect()] == ["Gus", "Hal", "Ivo", "Dara"]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_matches_plain_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    path = f"{data_dir}/name_archives.parquet"
    valid = R.valid_rows(path)
    assert sorted(tuple(r) for r in N.names_archive_load(spark, data_dir).collect()) == sorted(valid)
    lines = R.member_lines(path)
    expected_rejects = sorted((a, m, n, line) for a, m, _, n, line in lines if not R.is_valid(line))
    assert sorted(tuple(r) for r in N.names_load_rejects(spark, data_dir).collect()) == expected_rejects
    totals = collections.Counter()
    for _, year, name, gender, count in valid:
        if gender in ("F", "M"):
            totals[(year, gender, name)] += count
    top = sorted(((n, c) for (y, g, n), c in totals.items() if y == 2010 and g == "F"), key=lambda t: (-t[1], t[0]))[:5]
    assert [tuple(r) for r in N.top_female_names_2010(spark, data_dir).collect()] == top
    bottom = sorted(((n, c) for (y, g, n), c in totals.items() if y == 2010 and g == "M"), key=lambda t: (t[1], t[0]))[:5]
    assert [tuple(r) for r in N.bottom_male_names_2010(spark, data_dir).collect()] == bottom
    trend = sorted(((n, g, y, c, totals.get((y - 1, g, n)),
                     None if (y - 1, g, n) not in totals else c - totals[(y - 1, g, n)])
                    for (y, g, n), c in totals.items()), key=str)
    assert sorted((tuple(r) for r in N.name_popularity_trend(spark, data_dir).collect()), key=str) == trend
    both = sorted((y, n, c, totals[(y, "M", n)]) for (y, g, n), c in totals.items()
                  if g == "F" and totals.get((y, "M", n), 0) > 0 and c > 0)
    assert sorted(tuple(r)[:4] for r in N.names_both_genders(spark, data_dir).collect()) == both


def test_delimited_load_is_strict_and_keeps_the_old_table(spark, tmp_path):
    from visitml.sources.delimited import load_delimited

    good = tmp_path / "good"
    good.mkdir()
    (good / "yob2010.txt").write_bytes(b"Ada,F,90\r\nBea,F,70\r\nGus,M,5\r\n")
    table = load_delimited(spark, str(good), "name string, gender string, count bigint", "names_csv", "names2010")
    assert sorted(tuple(r) for r in table.collect()) == [("Ada", "F", 90), ("Bea", "F", 70), ("Gus", "M", 5)]
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "yob2010.txt").write_bytes(b"Ada,F,90\r\nJo,M,x\r\n")
    with pytest.raises(Exception):
        load_delimited(spark, str(bad), "name string, gender string, count bigint", "names_csv", "names2010")
    assert open_table(spark, "names_csv", "names2010").count() == 3


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_member_listing_matches_zipfile(spark, request, folder):
    import pyarrow.parquet as pq

    data_dir = request.getfixturevalue(folder)
    expected = []
    for row in pq.read_table(f"{data_dir}/name_archives.parquet", columns=["path", "content"]).to_pylist():
        with zipfile.ZipFile(io.BytesIO(row["content"])) as z:
            expected += [(row["path"], i.filename, i.file_size) for i in z.infolist() if not i.is_dir()]
    got = [tuple(r) for r in N.archive_member_listing(spark, data_dir).collect()]
    assert sorted(got) == sorted(expected)


def test_reports_follow_the_archives_they_are_given(spark):
    N.load_names(archives_df(spark, {"yob2010.txt": b"Ann,F,3\r\n"}), dataset="names_loaded")
    later = archives_df(spark, {"yob2010.txt": b"Bea,F,4\r\n"})
    assert [r["name"] for r in N.names_of(later).collect()] == ["Bea"]


def test_a_dropped_dataset_does_not_come_back(spark):
    from visitml.sources.catalog import drop_dataset, publish_table

    publish_table(spark.range(3), "drop_me", "t")
    drop_dataset(spark, "drop_me")
    assert open_table(spark, "drop_me", "t") is None
    publish_table(spark.range(5), "drop_me", "t")
    spark.sql("DROP TABLE drop_me.t")
    assert open_table(spark, "drop_me", "t").count() == 5


def test_dropping_a_dataset_deletes_its_tables_only(spark):
    import os

    from visitml.sources.catalog import dataset_location, drop_dataset, publish_table

    publish_table(spark.range(3), "drop_with_files", "t")
    publish_table(spark.range(3), "drop_not_this", "t")
    folders = [dataset_location(spark, d).replace("file:", "") + "/t" for d in ("drop_with_files", "drop_not_this")]
    drop_dataset(spark, "drop_with_files")
    assert [len(os.listdir(f)) for f in folders] == [0, 1]


def test_a_stray_carriage_return_is_no_part_of_a_count(spark):
    from visitml.sources.archives import delimited_fields

    lines = spark.createDataFrame([("Ann,F,12",), ("Ann,F,12\r",), ("Ann,F,+1",), ("Ann,F,",)], "line string")
    assert [r["valid"] for r in delimited_fields(lines).collect()] == [True, False, False, False]


def test_top_names_of_every_year(spark, sf001):
    from collections import Counter, defaultdict

    rows, totals = N.names_rank_by_year(spark, sf001).collect(), Counter()
    for r in N.names_of(N.read_archives(spark, sf001)).collect():
        totals[r["year"], r["gender"], r["name"]] += r["count"]
    groups = defaultdict(list)
    for (year, gender, name), count in totals.items():
        groups[year, gender].append((-count, name))
    expected = {(y, g, n, -c) for (y, g), found in groups.items() if g in ("F", "M") for c, n in sorted(found)[:5]}
    assert {(r["year"], r["gender"], r["name"], r["total"] if "total" in r else r["count"]) for r in rows} == expected


def test_names_run_leaves_only_its_result(spark, sf001):
    from collections import Counter

    from plain_names import valid_rows
    from visitml.plans.names import names_lab
    from visitml.session import shared_dir
    from visitml.sources.catalog import create_dataset, list_dir

    create_dataset(spark, "kept_by_names_run")
    got = {tuple(r) for r in names_lab(spark, sf001).collect()}
    totals = {"F": Counter(), "M": Counter()}
    for _, year, name, gender, count in valid_rows(f"{sf001}/name_archives.parquet"):
        if gender in totals and year == 2010:
            totals[gender][name] += count
    expected = set()
    for gender, sign in (("F", -1), ("M", 1)):
        ranked = sorted((sign * n, name.encode(), name) for name, n in totals[gender].items())[:5]
        expected |= {(gender, k + 1, name, totals[gender][name]) for k, (_, _, name) in enumerate(ranked)}
    assert got == expected
    databases = [d.name for d in spark.catalog.listDatabases()]
    assert "kept_by_names_run" in databases and not [d for d in databases if d.startswith("names_lab")]
    for folder in list_dir(spark, f"{shared_dir(spark)}/datasets"):
        if folder.startswith("names_lab"):
            tables = [t for t in list_dir(spark, f"{shared_dir(spark)}/datasets/{folder}") if not t.startswith("_")]
            assert not [v for t in tables for v in list_dir(spark, f"{shared_dir(spark)}/datasets/{folder}/{t}")]
