"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from visitml.session import shared_dir


def new_folder(df: DataFrame, name: str) -> str:
    """A path of its own for this run under the session's shared folder."""
    return f"{shared_dir(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps start from the files, so a lost executor costs no more than the
    step it was in, and a table that is read twice is computed once.
    """
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
