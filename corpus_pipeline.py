"""From raw documents to training sequences: a chain of corpus stages.

Each stage takes the session, the documents that the stage before it kept and
the data folder. Its result is written and read again before the next stage, so
a failure costs one stage. All but the last return documents with all columns.

Documents are long rows. Every stage therefore has the session send fewer of them
to Python at once, which bounds the memory of executors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from visitml.llm import exact_dedup, near_copies, packing, secrets, toxicity
from visitml.llm.scratch import stored
from visitml.sources.tables import read_table

#: Documents in one Arrow batch.
BATCH_DOCUMENTS = 2000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def for_long_rows(stage: Stage) -> Stage:
    """Let the session send documents to Python in small batches, from this stage on."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_DOCUMENTS))
        return stage(spark, docs, folder)
    return run_stage


@for_long_rows
def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that score as toxic by a model of the folder's labels."""
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels"))


@for_long_rows
def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each text."""
    return exact_dedup.drop_copies(docs)


@for_long_rows
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


@for_long_rows
def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return secrets.mask_secrets(docs)


@for_long_rows
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every piece of the remaining documents its place in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
