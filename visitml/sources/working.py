"""Working tables of a job, in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from visitml.session import shared_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table under a path of its own and read it back: it is computed
    once, keeps its rows if executors are lost, and has a known size."""
    path = f"{shared_dir(df.sparkSession)}/working/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
