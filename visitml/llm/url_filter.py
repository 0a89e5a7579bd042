"""Judge each page capture by the blocking list as it stood when the page was fetched.

Dated list entries become validity intervals: an entry holds from its date until
the next entry for the same domain. A capture is matched with the interval that
covers its own fetch time, so a page isn't blamed for what its domain did later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The lower-case host of an absolute URL, without user, port or last dot."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+?)\.?(?:[:/?#]|$)", 1)), F.lit(""))


def host_and_parents(host: Column) -> Column:
    """A host and the domains above it, the host first: a.b.c, b.c, c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Each domain's list history: domain and an array of (from, until, category).

    ``entries`` has domain, listed_at and category; a null category takes the
    domain off the list. Of entries for the same time the smallest category
    holds. The history of one domain is what its list maintainers wrote, not
    captures, so it stays small.
    """
    dated = entries.filter(F.col("domain").isNotNull() & F.col("listed_at").isNotNull()).groupBy(
        F.lower("domain").alias("domain"), "listed_at").agg(F.min("category").alias("category"))
    until = F.lead("listed_at").over(Window.partitionBy("domain").orderBy("listed_at"))
    return dated.withColumn("until", until).filter("category IS NOT NULL").groupBy("domain").agg(
        F.collect_list(F.struct(F.col("listed_at").alias("from"), "until", "category")).alias("intervals"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Whether each capture's host, or a domain above it, was listed at fetch time.

    ``captures`` has page_id, url and fetched_at. Returns page_id, url,
    fetched_at, blocked, listed_domain and category (of the nearest listed
    domain). A null or relative URL, or a null time, matches nothing and isn't
    blocked. Every input row gives one row; an empty list blocks nothing.

    Hosts are matched once each, not once a capture, so a site with very many
    captures adds no work to the join with the list.
    """
    pages = captures.select("page_id", "url", "fetched_at", host_of(F.col("url")).alias("host"))
    history = validity_intervals(entries)
    suffixes = pages.filter("host IS NOT NULL").select("host").distinct().select(
        "host", F.posexplode(host_and_parents(F.col("host"))).alias("distance", "domain"))
    of_host = suffixes.join(history, "domain").groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct("distance", "domain", "intervals"))).alias("listed"))
    active = F.flatten(F.transform("listed", lambda entry: F.transform(
        F.filter(entry["intervals"], lambda i: (i["from"] <= F.col("fetched_at")) & (i["until"].isNull() | (F.col("fetched_at") < i["until"]))),
        lambda i: F.struct(entry["domain"].alias("domain"), i["category"].alias("category")))))
    hit = F.get(active, F.lit(0))
    return pages.join(of_host, "host", "left").select(
        "page_id", "url", "fetched_at", hit.isNotNull().alias("blocked"), hit["domain"].alias("listed_domain"), hit["category"].alias("category"))
