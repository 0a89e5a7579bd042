"""Table scans: whole tables, date-sharded session tables and suffix ranges."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitml.sources.catalog import list_dir

SESSIONS = "web_sessions"
WORDS = "word_counts"
NAME_ARCHIVES = "name_archives"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of a data folder. Projections and filters the
    caller adds reach the Parquet reader, nested fields included."""
    return spark.read.parquet(table_path(data_dir, name))


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SESSIONS)


def read_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WORDS)


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, NAME_ARCHIVES)


def suffix_between(lo: str, hi: str, column: str = "table_suffix") -> Column:
    """Inclusive range test on a ``yyyyMMdd`` text column; text order is date order."""
    return F.col(column).between(F.lit(lo), F.lit(hi))


def scan_shards(sessions: DataFrame, lo: str, hi: str, column: str = "table_suffix") -> DataFrame:
    """Rows of the daily shards whose suffix lies in ``[lo, hi]``.

    The suffix is a column of the exported table, so the range is a filter that
    Parquet row-group statistics can skip on; when the table is laid out as one
    directory per shard (see ``read_shard_directory``) it prunes directories.
    """
    return sessions.where(suffix_between(lo, hi, column))


def read_shard_directory(spark: SparkSession, path: str, schema: T.StructType,
                         column: str = "table_suffix") -> DataFrame:
    """Read a folder of ``<column>=yyyyMMdd`` shard directories as one table.

    The schema is given so that the suffix stays text: inferred, ``yyyyMMdd``
    would become an integer. Filters on the suffix prune whole directories.
    """
    if column not in schema.fieldNames():
        schema = T.StructType(list(schema.fields) + [T.StructField(column, T.StringType())])
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def read_shard_tables(spark: SparkSession, root: str, prefix: str, lo: str, hi: str,
                      schema: T.StructType | None = None, column: str = "table_suffix") -> DataFrame:
    """Read the daily shard tables ``<root>/<prefix>yyyyMMdd`` whose suffix is in
    ``[lo, hi]`` as one table, with the suffix as a text column.

    Shards are chosen from the folder listing alone, so shards outside the
    range are never opened; each row's suffix comes from the path of the file
    it was read from.
    """
    pattern = re.compile("^" + re.escape(prefix) + "([0-9]{8})$")
    root = root.rstrip("/")
    chosen = [name for name in list_dir(spark, root)
              if (m := pattern.match(name)) and lo <= m.group(1) <= hi]
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if not chosen:
        if schema is None:
            raise ValueError(f"no shard of {root}/{prefix}* lies in [{lo}, {hi}] and no schema was given")
        return spark.createDataFrame([], T.StructType(list(schema.fields) + [T.StructField(column, T.StringType())]))
    df = reader.parquet(*[f"{root}/{name}" for name in chosen])
    suffix = F.regexp_extract(F.col("_metadata.file_path"), "/" + re.escape(prefix) + "([0-9]{8})/", 1)
    return df.withColumn(column, suffix)
