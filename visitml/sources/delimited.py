"""Bulk load of delimited text files into a typed dataset table.

The schema is given, never inferred, and parsing is ``FAILFAST``: a
malformed line fails the load. All columns are written, so no line escapes
the check because a later query does not read its bad field. The table is
published only when the whole write succeeded, so a failed load leaves the
earlier table in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitml.sources.catalog import create_dataset, publish_table


def read_delimited(spark: SparkSession, path: str, schema: str, separator: str = ",",
                   header: bool = False) -> DataFrame:
    return (spark.read.schema(schema).option("mode", "FAILFAST").option("sep", separator)
                 .option("header", header).csv(path))


def load_delimited(spark: SparkSession, path: str, schema: str, dataset: str, table: str,
                   separator: str = ",", header: bool = False, description: str | None = None) -> DataFrame:
    """Load ``path`` as ``dataset.table`` (creating the dataset if needed) and
    return the written table."""
    create_dataset(spark, dataset, description)
    return publish_table(read_delimited(spark, path, schema, separator, header), dataset, table)
