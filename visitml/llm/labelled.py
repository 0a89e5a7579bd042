"""A bounded training sample of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, target: Column, most_rows: int) -> DataFrame:
    """Up to ``most_rows`` texts of each value of ``target``: text, target.

    Labels are chosen by a hash of their document's id, so the same rows train
    the same model again. Null ids, targets and texts are left out. The chosen
    ids are at most ``most_rows`` for each of a few values, so they are sent to
    where the documents are.
    """
    rated = labels.select(F.col("doc_id").alias("labelled_id"), target.cast("int").alias("target")).dropna()
    values = [r[0] for r in rated.select("target").distinct().orderBy("target").collect()]
    chosen = None
    for value in values:
        part = rated.filter(F.col("target") == value).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most_rows)
        chosen = part if chosen is None else chosen.unionByName(part)
    chosen = rated.limit(0) if chosen is None else chosen
    texts = docs.select("doc_id", "text").filter("text IS NOT NULL")
    return texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("text", "target")
