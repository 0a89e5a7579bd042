"""Exact deduplication through an extendible-hash index of texts in shared files.

A text's key is its hash. The directory says which bucket holds a key, by the
key's leading bits: buckets with too many texts split by one more bit, and the
directory doubles as the table grows. Texts are grouped within their bucket, by
key and then by their bytes, and each bucket is a folder of its own. Documents
find their text by bucket, key and digest, so a few new documents read only the
buckets they fall into. Everything is DataFrame operations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitml.llm.scratch import new_folder, stored
from visitml.llm.selection import select_documents

#: Distinct texts in a bucket before it splits.
BUCKET_ENTRIES = 100_000
#: Bits that the directory has beyond those that equally full buckets need.
SPARE_BITS = 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """A text with A-Z in lower case and all else as it is; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def document_keys(docs: DataFrame) -> DataFrame:
    """Every document's doc_id with the key and text_sha256 of its text."""
    body = normalised(F.col("text"))
    return docs.select("doc_id", F.xxhash64(body).alias("key"), F.sha2(body, 256).alias("text_sha256"))


def _prefix(bits: int) -> Column:
    """The leading bits of a key."""
    return F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long")


def directory(keys: DataFrame, bits: int, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """The bucket of every prefix of ``bits`` bits that occurs: prefix, depth, bucket.

    A bucket has the smallest depth, which is its number of leading bits, with
    which it isn't overfull. It is named by the first prefix it may hold, so
    buckets are in the order of keys. ``keys`` are those of distinct texts.
    """
    sizes = keys.groupBy(_prefix(bits).alias("prefix")).agg(F.count(F.lit(1)).alias("entries"))
    levels = sizes.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits)))).withColumn(
        "bucket", F.expr(f"shiftleft(shiftright(prefix, {bits} - depth), {bits} - depth)"))
    fitting = levels.groupBy("depth", "bucket").agg(F.sum("entries").alias("held")).filter(
        (F.col("held") <= bucket_entries) | (F.col("depth") == bits)).drop("held")
    # At most two rows for each prefix, of which there are 16 times as many as buckets.
    return levels.join(F.broadcast(fitting), ["depth", "bucket"]).groupBy("prefix").agg(
        F.min(F.struct("depth", "bucket")).alias("leaf")).select("prefix", "leaf.depth", "leaf.bucket")


def bucket_texts(texts: DataFrame) -> DataFrame:
    """One entry for each distinct text of (bucket, key, body, doc_id) rows:
    bucket, key, text_sha256, keep_id, group_size.

    Grouping compares the texts' bytes, so texts whose keys collide are chained
    as entries of their own. Copies are combined in the task that reads them
    before anything is shuffled, whatever their number.
    """
    groups = texts.groupBy("bucket", "key", "body").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return groups.select("bucket", "key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")


@dataclass
class TextIndex:
    """The directory for prefixes of ``bits`` bits and the buckets' entries."""
    bits: int
    directory: DataFrame
    entries: DataFrame

    def placed(self, rows: DataFrame) -> DataFrame:
        """Add to rows with a key the bucket that holds it. Rows of unknown prefixes go."""
        return _placed(rows, self.directory, self.bits)


def _placed(rows: DataFrame, buckets: DataFrame, bits: int) -> DataFrame:
    return rows.withColumn("prefix", _prefix(bits)).join(buckets.select("prefix", "bucket"), "prefix").drop("prefix")


def write_index(docs: DataFrame, keys: DataFrame | None = None, bucket_entries: int = BUCKET_ENTRIES) -> TextIndex:
    """Build the index of a table's texts in the shared folder and open it.
    ``keys`` are the documents' keys, if they are known already."""
    distinct = stored((document_keys(docs) if keys is None else keys).select("key").distinct(), "text-keys")
    bits = math.ceil(math.log2(max(1, distinct.count() / bucket_entries))) + SPARE_BITS
    buckets = stored(directory(distinct, bits, bucket_entries), "text-directory")
    texts = docs.select("doc_id", normalised(F.col("text")).alias("body")).withColumn("key", F.xxhash64("body"))
    entries = bucket_texts(_placed(texts, buckets, bits))
    path = new_folder(docs, "text-index")
    # Rebalancing gives a bucket few files, and a large one several tasks.
    entries.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
    return TextIndex(bits, buckets, docs.sparkSession.read.schema(entries.schema).parquet(path))


def find_copies(docs: DataFrame, index: TextIndex | None = None) -> DataFrame:
    """Say for every document which copy of its text stays.

    Returns doc_id, keep_id (the largest doc_id among equal texts), group_size,
    kept and text_sha256, one row per input row. Texts are equal if they are the
    same bytes after lower-casing A-Z; null equals empty. Rows repeated with the
    same doc_id are all kept or all dropped. Other columns are ignored; an empty
    table gives no rows. With an index of other documents, those whose text it
    holds are returned.
    """
    keys = stored(document_keys(docs), "document-keys")
    index = write_index(docs, keys) if index is None else index
    found = index.placed(keys).join(index.entries, ["bucket", "key", "text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without further copies of a text, with all their columns."""
    dropped = stored(find_copies(docs).filter("NOT kept").select("doc_id").distinct(), "exact-copies")
    return select_documents(docs, dropped, keep=False)
