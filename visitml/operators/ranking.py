"""Sorts, top-k and caps.

Every order used here ends in a unique tie-break, so results do not depend
on partitioning. ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``
(a top-k per partition, then one merge of k rows each); ranked filters over a
window plan with ``WindowGroupLimit`` before the shuffle, so a group holding a
third of all rows is cut to k rows per map task before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(columns: Sequence[Column | str], descending: bool, nulls_last: bool) -> list[Column]:
    out = []
    for c in columns:
        c = F.col(c) if isinstance(c, str) else c
        if descending:
            out.append(c.desc_nulls_last() if nulls_last else c.desc_nulls_first())
        else:
            out.append(c.asc_nulls_last() if nulls_last else c.asc_nulls_first())
    return out


def top_k(df: DataFrame, by: Column | str, k: int, tiebreak: Sequence[Column | str] = ()) -> DataFrame:
    """The k rows with the largest ``by``; ties by ``tiebreak`` ascending, NULLs last."""
    return df.orderBy(*_order([by], True, True), *_order(tiebreak, False, True)).limit(k)


def bottom_k(df: DataFrame, by: Column | str, k: int, tiebreak: Sequence[Column | str] = ()) -> DataFrame:
    """The k rows with the smallest ``by``; ties by ``tiebreak`` ascending, NULLs last."""
    return df.orderBy(*_order([by], False, True), *_order(tiebreak, False, True)).limit(k)


def sort_all(df: DataFrame, by: Sequence[Column | str], tiebreak: Sequence[Column | str] = ()) -> DataFrame:
    """A total order, largest first, as a range-partitioned distributed sort."""
    return df.orderBy(*_order(by, True, True), *_order(tiebreak, False, True))


def cap_rows(df: DataFrame, n: int, key: Sequence[Column | str] | None = None) -> DataFrame:
    """At most ``n`` rows: all of them when they fit, otherwise the ``n`` with
    the smallest hash of ``key`` (all columns by default), ties by the key.

    The choice is repeatable, so a recomputed partition picks the same rows.
    Nothing is sorted when the rows fit. Otherwise an approximate quantile of
    the hash gives a cut that keeps slightly more than ``n`` rows in a
    distributed filter, and only those reach the final exact top-n; a plain
    top-n would merge up to ``n`` rows from every task in a single task.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in (key or df.columns)]
    hashed = df.withColumn("_cap_order", F.xxhash64(*cols))
    total = hashed.count()
    if total <= n:
        return df
    fraction = min(1.0, 1.1 * n / total)
    accuracy = int(min(1_000_000, max(10_000, 20 * total / max(n, 1))))
    while True:
        cut = hashed.agg(F.percentile_approx("_cap_order", fraction, accuracy)).first()[0]
        kept = hashed.where(F.col("_cap_order") <= F.lit(cut))
        if fraction >= 1.0 or kept.count() >= n:
            break
        fraction = min(1.0, fraction * 2)
    return kept.orderBy("_cap_order", *cols).limit(n).drop("_cap_order")


def top_k_per_group(df: DataFrame, group: Sequence[str], by: Column | str, k: int,
                    tiebreak: Sequence[Column | str] = (), rank_name: str = "rank") -> DataFrame:
    """The k rows with the largest ``by`` in every group, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*_order([by], True, True), *_order(tiebreak, False, True))
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
