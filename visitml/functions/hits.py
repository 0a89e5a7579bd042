"""Access to the ``hits`` array that reads only the leaves a job needs.

``hits.a.b`` on an array of structs gives the array of that leaf. Zipping such
leaf arrays and exploding the result keeps nested schema pruning intact,
whereas exploding ``hits`` itself, or a lambda over it, makes the Parquet
reader decode every field of every hit, product lists included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def leaf(path: str) -> Column:
    """The array of one leaf of every hit, e.g. ``leaf("page.pagePath")``."""
    return F.col(f"hits.{path}")


def hit_count(path: str = "hitNumber") -> Column:
    """Number of hits, from the array of one leaf: ``size(hits)`` itself would
    make the reader decode the whole hits array."""
    return F.size(leaf(path))


def zipped_hits(leaves: dict[str, str]) -> Column:
    """An array with one struct per hit holding the named leaves."""
    return F.arrays_zip(*[leaf(path).alias(name) for name, path in leaves.items()])


def explode_hits(sessions: DataFrame, keep: list[str], leaves: dict[str, str]) -> DataFrame:
    """One row per hit: the top-level session columns ``keep`` and the named
    hit leaves. Sessions with empty hits give no rows."""
    return (sessions.select(*keep, F.explode(zipped_hits(leaves)).alias("_hit"))
                    .select(*keep, "_hit.*"))


def strict_long(text: Column, what: str) -> Column:
    """Text read as an integer; NULL stays NULL and any other text that is not
    an integer fails the job, whatever the session's ANSI setting."""
    value = text.try_cast("bigint")
    return F.when(text.isNotNull() & value.isNull(),
                  F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), text))).otherwise(value)


def action_types_as_long() -> Column:
    """Every hit's ``eCommerceAction.action_type`` read as an integer; NULL stays
    NULL and non-numeric text fails the job."""
    return F.transform(leaf("eCommerceAction.action_type"), lambda x: strict_long(x, "action_type"))
