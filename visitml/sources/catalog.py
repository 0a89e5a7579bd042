"""Datasets: named catalog databases whose tables live in the shared folder.

A dataset is a Spark database with an optional description. Its tables are
external Parquet tables under ``<shared folder>/datasets/<name>``, written by
``publish_table``: every write goes to a
new version folder, and the catalog entry moves to it only after the write
has succeeded, so a failed job leaves the earlier table readable. Version
folders are named so that their text order is their write order, which lets
``open_table`` find the newest complete one when the catalog is fresh.

Tables that grow by merging are written by ``publish_partitions``, which
replaces single partitions and leaves the others alone.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from visitml.session import shared_dir

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a valid dataset or table name: {name!r}")
    return name


def source_tag(source: str, prefix: str) -> str:
    """A table name tied to one source folder: the prefix, the folder's last
    component and a short hash of its full path."""
    import hashlib

    tail = re.sub(r"[^A-Za-z0-9]+", "_", source.rstrip("/").rsplit("/", 1)[-1]).strip("_")
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:8]
    return f"{prefix}_{tail}_{digest}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def completed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching a glob pattern that hold a complete write, in order of
    their names. Spark's committer marks a folder as its last step, so one that a
    crash left half filled is not among them."""
    hpath, fs = _hadoop_path(spark, f"{pattern}/_SUCCESS")
    return sorted(str(s.getPath().getParent()) for s in fs.globStatus(hpath) or [])


def dataset_location(spark: SparkSession, name: str) -> str:
    """The folder holding a dataset's tables, under the shared folder.

    It is kept apart from the catalog's own database folder, which holds no
    table data, so dropping the database never deletes table files.
    """
    return f"{shared_dir(spark)}/datasets/{_check_name(name)}"


def _catalog_location(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/catalog/{name}.db"


def create_dataset(spark: SparkSession, name: str, description: str | None = None,
                   if_not_exists: bool = True) -> str:
    """Create a dataset; with ``if_not_exists`` an existing one is kept as is.
    Returns its location."""
    _check_name(name)
    exists = spark.catalog.databaseExists(name)
    if exists and not if_not_exists:
        raise ValueError(f"dataset {name} already exists")
    if not exists:
        comment = ""
        if description is not None:
            comment = " COMMENT '" + description.replace("\\", "\\\\").replace("'", "\\'") + "'"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{comment} LOCATION '{_catalog_location(spark, name)}'")
    return dataset_location(spark, name)


def drop_dataset(spark: SparkSession, name: str) -> None:
    """Drop a dataset with all of its tables.

    The table files that this run wrote are deleted. A drop marker in the
    dataset's folder makes ``open_table`` ignore every version written before
    it, so tables of earlier runs don't come back either; their files stay for
    whoever owns the shared folder.
    """
    location = dataset_location(spark, _check_name(name))
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")
    for path in _WRITTEN.pop(location, []):
        hpath, fs = _hadoop_path(spark, path)
        fs.delete(hpath, True)
    hpath, fs = _hadoop_path(spark, f"{location}/{DROP_MARKER}{_new_version()}")
    fs.create(hpath, False).close()


# Table version folders that this process wrote, by dataset folder.
_WRITTEN: dict[str, list[str]] = {}
DROP_MARKER = "_dropped_"
# Names the folder of one write of partitions.
WRITE = "written"


def _new_version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish_table(df: DataFrame, dataset: str, table: str,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new version of ``dataset.table`` and return the table.

    The earlier version stays in place and in the catalog until the new one is
    completely written.
    """
    spark = df.sparkSession
    _check_name(table)
    location = create_dataset(spark, dataset)
    path = f"{location}/{table}/{_new_version()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _WRITTEN.setdefault(location, []).append(path)
    writer.parquet(path)
    _point_catalog(spark, dataset, table, path, partition_by)
    return spark.table(f"{dataset}.{table}")


def _point_catalog(spark: SparkSession, dataset: str, table: str, path: str,
                   partition_by: list[str] | None) -> None:
    full = f"{dataset}.{table}"
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.catalog.createTable(full, path=path, source="parquet")
    if partition_by:
        spark.catalog.recoverPartitions(full)


def _dropped_at(spark: SparkSession, location: str) -> str:
    """The version name of the moment when a dataset was last dropped, or ''."""
    return max((m[len(DROP_MARKER):] for m in list_dir(spark, location) if m.startswith(DROP_MARKER)), default="")


def publish_partitions(df: DataFrame, dataset: str, table: str, by: str) -> DataFrame:
    """Replace those partitions of ``dataset.table`` that ``df`` has rows for, and
    return the whole table. ``by`` is the partitions' column.

    All other partitions stay where they are. The new ones count only once all
    of them are written.
    """
    spark = df.sparkSession
    location = create_dataset(spark, dataset)
    path = f"{location}/{_check_name(table)}/{WRITE}={_new_version()}"
    _WRITTEN.setdefault(location, []).append(path)
    # Rebalancing gives a small partition one file and a large one several.
    df.hint("rebalance", by).write.partitionBy(by).parquet(path)
    return open_partitions(spark, dataset, table, df.schema)


def open_partitions(spark: SparkSession, dataset: str, table: str, schema: StructType) -> DataFrame | None:
    """The newest version of every partition that ``publish_partitions`` wrote, or
    None when there was no write since the dataset was last dropped."""
    location = dataset_location(spark, dataset)
    base = f"{location}/{_check_name(table)}"
    oldest = f"{WRITE}={_dropped_at(spark, location)}"
    writes = [w for w in completed_folders(spark, f"{base}/{WRITE}=*") if w.rsplit("/", 1)[-1] > oldest]
    if not writes:
        return None
    newest = {part: f"{write}/{part}" for write in writes for part in list_dir(spark, write) if "=" in part}
    if not newest:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", base).parquet(*newest.values())
    return rows.select(*schema.names)


def open_table(spark: SparkSession, dataset: str, table: str) -> DataFrame | None:
    """The current version of a dataset table, or None when none was written.

    A fresh catalog does not know tables written by earlier sessions; then the
    newest version folder that holds a completed write, and was written after
    the dataset was last dropped, is registered again.
    """
    full = f"{_check_name(dataset)}.{_check_name(table)}"
    if spark.catalog.databaseExists(dataset) and spark.catalog.tableExists(full):
        return spark.table(full)
    location = dataset_location(spark, dataset)
    base = f"{location}/{table}"
    dropped_at = _dropped_at(spark, location)
    versions = [v for v in list_dir(spark, base) if v.startswith("v") and v > dropped_at]
    for version in reversed(versions):
        if path_exists(spark, f"{base}/{version}/_SUCCESS"):
            create_dataset(spark, dataset)
            spark.catalog.createTable(full, path=f"{base}/{version}", source="parquet")
            return spark.table(full)
    return None
