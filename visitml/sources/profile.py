"""Describe a table as rows: column, type, row count and NULL count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_table(df: DataFrame) -> DataFrame:
    """One row per top-level column, from a single aggregation pass.

    A struct whose fields are NULL is not NULL, and an empty array is not NULL;
    only the column value itself is tested. The per-column counts are turned
    into rows inside the same job by ``inline``, so nothing returns to the
    driver first.
    """
    fields = df.schema.fields
    counts = [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(fields)]
    agg = df.agg(F.count(F.lit(1)).alias("row_count"), *counts)
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col("row_count").alias("row_count"), F.col(f"n{i}").cast("bigint").alias("null_count"))
        for i, f in enumerate(fields)])
    return agg.select(F.inline(entries))
