"""Registry names: load the yearly ``yobNNNN.txt`` members of zip archives and
rank, compare and trend the names.

A line ``name,gender,count`` is valid when it has exactly three comma
separated fields and the count is a decimal integer. Fields are kept as
written, so " Ann" and "Ann", or "f" and "F", stay different.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitml.functions.columns import safe_ratio
from visitml.operators.ranking import bottom_k, top_k, top_k_per_group
from visitml.sources.archives import YEARLY_MEMBER, archive_members, delimited_fields, member_lines
from visitml.sources.catalog import (create_dataset, drop_dataset,
                                     publish_table)
from visitml.sources.tables import read_archives
from visitml.sources.working import written

DATASET = "registry_names"
DESCRIPTION = "Yearly registry names loaded from zip archives"
NAMES_COLUMNS = ["archive", "year", "name", "gender", "count"]
REJECT_COLUMNS = ["archive", "member", "line_number", "line", "reason"]

log = logging.getLogger(__name__)


class MalformedLineError(ValueError):
    """A strict load met a line that is not ``name,gender,count``."""

    def __init__(self, archive: str, member: str, line_number: int, line: str):
        super().__init__(f"malformed line {line_number} of {member} in {archive}: {line!r}")
        self.archive, self.member, self.line_number, self.line = archive, member, line_number, line


def parsed_lines(archives: DataFrame, member_pattern: str = YEARLY_MEMBER) -> DataFrame:
    lines = delimited_fields(member_lines(archives, member_pattern))
    year = F.regexp_extract(F.col("member"), r"yob([0-9]{4})\.txt$", 1).cast("bigint")
    return lines.withColumn("year", year)


def valid_names(parsed: DataFrame) -> DataFrame:
    return parsed.where("valid").select(
        "archive", "year", F.col("fields")[0].alias("name"), F.col("fields")[1].alias("gender"),
        F.col("fields")[2].cast("bigint").alias("count"))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("valid")).select(*REJECT_COLUMNS)


def load_names(archives: DataFrame, dataset: str = DATASET, table: str = "names",
               member_pattern: str = YEARLY_MEMBER) -> tuple[DataFrame, DataFrame]:
    """Load every member that matches (by default the yearly ones) into ``dataset.table``, replacing an earlier
    load, and set malformed lines aside in ``<table>_rejects``. A malformed
    line never stops the load. Returns both written tables."""
    spark = archives.sparkSession
    create_dataset(spark, dataset, DESCRIPTION)
    parsed = parsed_lines(archives, member_pattern).persist()
    try:
        rejects = publish_table(rejected_lines(parsed), dataset, f"{table}_rejects")
        names = publish_table(valid_names(parsed), dataset, table)
    finally:
        parsed.unpersist()
    return names, rejects


def names_of(archives: DataFrame, member_pattern: str = YEARLY_MEMBER) -> DataFrame:
    """The valid name lines of the matching members of ``archives``."""
    return valid_names(parsed_lines(archives, member_pattern))


def load_names_strict(archives: DataFrame, member: str = "yob2010.txt", dataset: str = DATASET,
                      table: str = "names2010") -> DataFrame:
    """Load one member name of all archives as (name, gender, count), failing
    as a whole on the first malformed line (by archive, then line number)
    before anything is written; an earlier table stays as it was."""
    spark = archives.sparkSession
    create_dataset(spark, dataset, DESCRIPTION)
    parsed = parsed_lines(archives, "^" + member.replace(".", r"\.") + "$").persist()
    try:
        first_bad = (parsed.where(~F.col("valid"))
                     .orderBy("archive", "member", "line_number").limit(1).collect())
        if first_bad:
            r = first_bad[0]
            raise MalformedLineError(r["archive"], r["member"], r["line_number"], r["line"])
        return publish_table(valid_names(parsed).select("name", "gender", "count"), dataset, table)
    finally:
        parsed.unpersist()


def drop_names(spark: SparkSession, dataset: str = DATASET) -> None:
    drop_dataset(spark, dataset)


def _totals(names: DataFrame, keys: list[str]) -> DataFrame:
    return names.groupBy(*keys).agg(F.sum("count").cast("bigint").alias("count"))


def top_names(names: DataFrame, year: int, gender: str, k: int = 5) -> DataFrame:
    rows = names.where((F.col("year") == year) & (F.col("gender") == gender))
    return top_k(_totals(rows, ["name"]), "count", k, tiebreak=["name"])


def bottom_names(names: DataFrame, year: int, gender: str, k: int = 5) -> DataFrame:
    rows = names.where((F.col("year") == year) & (F.col("gender") == gender))
    return bottom_k(_totals(rows, ["name"]), "count", k, tiebreak=["name"])


def _binary_gender(names: DataFrame) -> DataFrame:
    return names.where(F.col("gender").isin("F", "M"))


def rank_by_year(names: DataFrame, k: int = 5) -> DataFrame:
    totals = _totals(_binary_gender(names), ["year", "gender", "name"])
    ranked = top_k_per_group(totals, ["year", "gender"], "count", k, tiebreak=["name"])
    return ranked.select("year", "gender", F.col("rank").cast("int"), "name", "count")


def both_genders(names: DataFrame) -> DataFrame:
    rows = _binary_gender(names)
    agg = rows.groupBy("year", "name").agg(
        F.sum(F.when(F.col("gender") == "F", F.col("count")).otherwise(0)).cast("bigint").alias("f_count"),
        F.sum(F.when(F.col("gender") == "M", F.col("count")).otherwise(0)).cast("bigint").alias("m_count"))
    agg = agg.where((F.col("f_count") > 0) & (F.col("m_count") > 0))
    return agg.withColumn("f_share", safe_ratio(F.col("f_count"), F.col("f_count") + F.col("m_count")))


def popularity_trend(names: DataFrame) -> DataFrame:
    """Yearly totals with the total of the year before, which is NULL if the
    name doesn't occur in that very year. A name has one row per year by then."""
    totals = _totals(_binary_gender(names), ["name", "gender", "year"])
    years = Window.partitionBy("name", "gender").orderBy("year")
    before = F.when(F.lag("year").over(years) == F.col("year") - 1, F.lag("count").over(years))
    return totals.select("name", "gender", "year", "count", before.alias("prev_count")).withColumn(
        "change", F.col("count") - F.col("prev_count"))


def _names(spark: SparkSession, data_dir: str, years: str = "[0-9]{4}") -> DataFrame:
    """The names of the years whose number matches; only their members are unpacked."""
    return names_of(read_archives(spark, data_dir), rf"^yob{years}\.txt$")


def archive_member_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with their uncompressed size. Archives that cannot be opened
    give no rows; their number is logged and ``unreadable_archives`` lists them."""
    members = archive_members(read_archives(spark, data_dir)).persist()
    broken = members.where(F.col("error").isNotNull()).count()
    if broken:
        log.warning("%d archives cannot be opened; unreadable_archives lists them", broken)
    return members.where(F.col("error").isNull()).select("archive", "member", "size")


def unreadable_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip archives of the names table that cannot be opened, with the error."""
    members = archive_members(read_archives(spark, data_dir))
    return members.where(F.col("error").isNotNull()).select("archive", "error")


def names_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every yearly names member into the names table, replacing an
    earlier load, and return it; malformed lines go to the rejects table."""
    names, _ = load_names(read_archives(spark, data_dir))
    return names.select(*NAMES_COLUMNS)


def names_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed non-empty line of the yearly members, by archive, member and line number."""
    return rejected_lines(parsed_lines(read_archives(spark, data_dir))).select(
        "archive", "member", "line_number", "line")


def names_file_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict load of ``yob2010.txt``. When a line is malformed the load
    fails, the failure is logged with its archive and line number, and the
    result is empty."""
    try:
        return load_names_strict(read_archives(spark, data_dir))
    except MalformedLineError as exc:
        log.error("strict load failed: %s", exc)
        return spark.createDataFrame([], "name string, gender string, count bigint")


def top_female_names_2010(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most common female names of 2010 over all archives, ties by name."""
    return top_names(_names(spark, data_dir, "2010"), 2010, "F")


def bottom_male_names_2010(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five least common male names of 2010 over all archives, ties by name."""
    return bottom_names(_names(spark, data_dir, "2010"), 2010, "M")


def names_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five names for every year and gender over all archives."""
    return rank_by_year(_names(spark, data_dir))


def names_both_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names given to girls and boys in the same year, with the female share."""
    return both_genders(_names(spark, data_dir))


def name_popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals per name and gender with the previous year's total and the change."""
    return popularity_trend(_names(spark, data_dir))


def names_lab(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The whole names run: load the 2010 names into a dataset of their own, rank
    the most common female and the least common male ones, and drop the dataset.

    The ranked rows outlive the dataset. So do the malformed lines, which are
    written beside it; the log says where.
    """
    dataset = f"names_lab_{uuid.uuid4().hex}"
    create_dataset(spark, dataset, DESCRIPTION)
    try:
        names, rejects = load_names(read_archives(spark, data_dir), dataset, member_pattern=r"^yob2010\.txt$")
        kept = written(rejects, "malformed-name-lines")
        log.warning("%d malformed lines, listed in %s", kept.count(), ", ".join(kept.inputFiles()[:1]))
        totals = _totals(names.where("gender IN ('F', 'M')"), ["gender", "name"])
        sign = F.when(F.col("gender") == "F", F.col("count")).otherwise(-F.col("count"))
        ranked = top_k_per_group(totals.withColumn("_order", sign), ["gender"], "_order", k, tiebreak=["name"])
        rows = ranked.select("gender", "rank", "name", "count").collect()
    finally:
        drop_dataset(spark, dataset)
    return spark.createDataFrame(rows, "gender string, rank int, name string, count bigint")
