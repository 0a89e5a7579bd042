"""Keep or drop documents by a table of their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to this many ids (some tens of MB) go to where the texts are; beyond it
#: both sides are shuffled.
BROADCAST_IDS = 1_000_000


def select_documents(docs: DataFrame, ids: DataFrame, keep: bool) -> DataFrame:
    """The documents whose doc_id is in ``ids`` (``keep``) or isn't, with all their columns.

    ``ids`` has one column and should be a stored table, as it is counted first.
    """
    name = "selected_" + "_".join(docs.columns)[:200]
    chosen = ids.toDF(name)
    chosen = F.broadcast(chosen) if chosen.count() <= BROADCAST_IDS else chosen
    return docs.join(chosen, F.col("doc_id") == F.col(name), "left_semi" if keep else "left_anti")
