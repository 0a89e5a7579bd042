"""Audit how the sources of a corpus differ in their use of terms, within each language.

Copies would be read again and again, so identical texts of a language are
collapsed first: one text, with its number of copies in every source. Each is
tokenised once, and its terms count for all of its copies.

Shares of terms are whole numbers in billionths, so all results are exact.
Sources are compared pair by pair over all terms, but only terms that both use
are visited: what one source's terms add against another that lacks them depends
on how often they occur alone, and so comes from a histogram of their counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitml.llm.scratch import stored
from visitml.llm.text_slices import text_slices

#: A language keeps the terms that occur in at least this many of its documents.
LEAST_DOCUMENTS = 3
SHARE = 1_000_000_000
TOP_TERMS = 200
#: Texts counted together; the more, the fewer rows are shuffled.
SLICE_BYTES = 1 << 24

#: Letters in lower case and all bytes beyond ASCII make up terms; the rest parts them.
_TERM_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def terms_of(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The terms of some texts in order: each term's text, and the terms."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = (texts.buffers()[2] or pa.py_buffer(b""))[offsets[0]:offsets[-1]].to_pybytes().translate(_TERM_BYTES)
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer((offsets - offsets[0]).tobytes()), pa.py_buffer(data))
    split = pc.split_pattern(plain, " ")
    owner, parts = pc.list_parent_indices(split), pc.list_flatten(split)
    real = pc.greater(pc.binary_length(parts), 0)
    return owner.filter(real).to_numpy(), parts.filter(real).dictionary_encode()


def collapsed_texts(docs: DataFrame) -> DataFrame:
    """Each distinct text of a language once: lang, text, copies (source, n).

    Copies are counted by digest before anything is gathered, so a text that
    fills much of the table costs no more than others, and its list of copies
    has one entry for each source.
    """
    read = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    read = read.withColumn("digest", F.sha2("text", 256))
    copies = read.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("n"))
    copies = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    texts = read.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    return texts.join(copies, ["lang", "digest"]).select("lang", "text", "copies")


def _count_slice(part: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of every term for each language and source of some texts."""
    owner, terms = terms_of(part.column("text"))
    size = max(1, len(terms.dictionary))
    each, times = np.unique(owner * size + terms.indices.to_numpy(), return_counts=True)
    owner, code = each // size, each % size
    groups: dict[tuple[str, str], int] = {}
    rows, group, copies = [], [], []
    for row, (lang, held) in enumerate(zip(part.column("lang").to_pylist(), part.column("copies").to_pylist())):
        for copy in held:
            rows.append(row)
            group.append(groups.setdefault((lang, copy["source"]), len(groups)))
            copies.append(copy["n"])
    group, copies = np.array(group, np.int64), np.array(copies, np.int64)
    held = np.bincount(np.array(rows, np.int64), minlength=part.num_rows)
    first = np.cumsum(held) - held
    # every term of a text once for each source that has the text
    repeat = held[owner]
    at = np.repeat(first[owner], repeat) + np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat)
    keys, place = np.unique(group[at] * size + np.repeat(code, repeat), return_inverse=True)
    n, documents = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    np.add.at(n, place, np.repeat(times, repeat) * copies[at])
    np.add.at(documents, place, copies[at])
    names = [pa.array([g[k] for g in groups], pa.string()).take(pa.array(keys // size)) for k in (0, 1)]
    return pa.RecordBatch.from_arrays(
        [*names, terms.dictionary.cast(pa.string()).take(pa.array(keys % size)), pa.array(n), pa.array(documents)],
        ["lang", "source", "term", "n", "documents"])


def term_uses(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The kept terms of each language: lang, term, n, uses (source, n; in order of source)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_count_slice, text_slices(batch, size=SLICE_BYTES))

    counted = collapsed_texts(docs).mapInArrow(count, "lang string, source string, term string, n long, documents long")
    # one exchange serves both groupings
    by_source = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    terms = by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("uses"))
    return terms.filter(F.col("documents") >= least_documents).drop("documents")


def share(count: Column, total: Column) -> Column:
    """A term's smoothed share in billionths, at least 1. Only counts whose
    billionfold exceeds 64 bits need the slower decimals."""
    wide = F.call_function("div", (count + 1).cast("decimal(20,0)") * F.lit(SHARE), total.cast("decimal(20,0)"))
    return F.lit(1) + F.when(count < SHARE * 9, F.call_function("div", (count + 1) * F.lit(SHARE), total)).otherwise(wide)


def gap(p: Column, q: Column) -> Column:
    """How far share ``p`` lies from ``q``: the squared difference relative to ``q``."""
    return F.call_function("div", (p - q) * (p - q), q)


def pair_values(uses: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed gaps over all kept terms, for each pair of sources of a language: lang, source, item, value."""
    def side(name: str) -> DataFrame:
        return groups.select("lang", *(F.col(c).alias(f"{name}_{c}") for c in ("source", "total", "none", "terms")))

    g, h = (lambda c: F.col(f"g_{c}")), (lambda c: F.col(f"h_{c}"))
    # terms that both use: what the pair adds beyond what each adds against a source without the term
    one = uses.select("lang", "uses", F.posexplode("uses").alias("at", "one"))
    both = one.select("lang", "one", F.explode(F.expr("slice(uses, at + 2, size(uses))")).alias("two")).select(
        "lang", F.col("one.source").alias("g_source"), F.col("one.n").alias("g_n"), F.col("two.source").alias("h_source"), F.col("two.n").alias("h_n"))
    both = both.join(side("g"), ["lang", "g_source"]).join(side("h"), ["lang", "h_source"])
    both = both.withColumns({"g_p": share(g("n"), g("total")), "h_p": share(h("n"), h("total"))})

    def beyond(a, b) -> Column:
        return gap(a("p"), b("p")) - gap(a("p"), b("none")) - gap(a("none"), b("p")) + gap(a("none"), b("none"))

    met = both.groupBy("lang", "g_source", "h_source").agg(F.sum(beyond(g, h)).alias("there"), F.sum(beyond(h, g)).alias("back"))
    met = met.select("lang", F.explode(F.array(
        F.struct(F.col("g_source").alias("source"), F.col("h_source").alias("item"), F.col("there").alias("value")),
        F.struct(F.col("h_source").alias("source"), F.col("g_source").alias("item"), F.col("back").alias("value")))).alias("pair")).select("lang", "pair.*")
    # terms of one source against the other's share of a term that it lacks, by how often they occur
    counts = uses.select("lang", F.explode("uses").alias("use")).groupBy("lang", F.col("use.source").alias("g_source"), F.col("use.n").alias("n")).agg(F.count(F.lit(1)).alias("held"))
    alone = counts.join(side("g"), ["lang", "g_source"]).withColumn("g_p", share(F.col("n"), g("total"))).join(side("h"), "lang").filter("g_source <> h_source")
    there = alone.select("lang", F.col("g_source").alias("source"), F.col("h_source").alias("item"),
                         ((gap(g("p"), h("none")) - gap(g("none"), h("none"))) * F.col("held")).alias("value"))
    back = alone.select("lang", F.col("h_source").alias("source"), F.col("g_source").alias("item"),
                        ((gap(h("none"), g("p")) - gap(h("none"), g("none"))) * F.col("held")).alias("value"))
    every = side("g").join(side("h"), "lang").filter("g_source <> h_source").select(
        "lang", F.col("g_source").alias("source"), F.col("h_source").alias("item"),
        F.when(g("terms") > 0, gap(g("none"), h("none")) * g("terms")).otherwise(0).cast("long").alias("value"))
    parts = met.unionByName(there).unionByName(back).unionByName(every)
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def term_values(uses: DataFrame, groups: DataFrame) -> DataFrame:
    """Terms whose share in a source is above that in its whole language: lang, source, item, value."""
    each = uses.select("lang", F.col("term").alias("item"), F.col("n").alias("lang_n"), F.explode("uses").alias("use")).select(
        "lang", "item", "lang_n", "use.source", "use.n")
    shares = each.join(groups.select("lang", "source", "total", "lang_total"), ["lang", "source"]).select(
        "lang", "source", "item", share(F.col("n"), F.col("total")).alias("p"), share(F.col("lang_n"), F.col("lang_total")).alias("q"))
    return shares.filter("p > q").select("lang", "source", "item", gap(F.col("p"), F.col("q")).alias("value"))


def audit_sources(docs: DataFrame, top_terms: int = TOP_TERMS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """How each source differs from the others of its language, and by which terms.

    Returns lang, source, part, item, value, rank. Part ``pair`` has all other
    sources of the language, the most different first; part ``term`` has the
    ``top_terms`` terms that the source uses most above the language's share.
    Equal values are ranked by item. Null lang, source and text count as empty;
    a language without kept terms has pairs of value 0; an empty table gives no
    rows; repeated rows count as often as they occur; other columns are ignored.

    ``docs`` is read more than once and should come from stored files. Texts are
    identical if their SHA-256 digests are.
    """
    uses = stored(term_uses(docs, least_documents), "term-uses")
    known = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    counts = uses.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.source").agg(F.sum("use.n").alias("n"))
    terms = uses.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), (F.sum("n") + F.count(F.lit(1))).alias("lang_total"))
    groups = known.join(counts, ["lang", "source"], "left").join(terms, "lang", "left").fillna(0, ["n", "terms"])
    groups = groups.withColumn("total", F.col("n") + F.col("terms"))
    groups = stored(groups.withColumn("none", F.when(F.col("total") > 0, share(F.lit(0), F.greatest("total", F.lit(1)))).otherwise(1)), "source-groups")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(values: DataFrame, part: str) -> DataFrame:
        return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pair_values(uses, groups), "pair").unionByName(ranked(term_values(uses, groups), "term").filter(F.col("rank") <= top_terms))
