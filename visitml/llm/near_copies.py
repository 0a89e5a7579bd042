"""Join near copies: documents whose word-shingle sets have a Jaccard similarity of 0.75 or more.

The join is exact and compares few sets:

1. A document can only be in a link if at most a quarter of its shingles occur
   nowhere else. Every second shingle hash is dealt into a bucket and counted
   there, which leaves the documents that may have copies.
2. Equal sets become one. The rest are split into clusters by their rarest
   shingles: two linked sets always share one of them.
3. Inside a cluster, signature trees find the links. Their nodes hold a bitmap
   of all shingles below and the range of set sizes; two trees are walked
   together, and pairs of nodes that can't overlap enough are left out. A large
   cluster is cut into blocks of so many shingles as a task can hold, and every
   two of them are compared.
4. Links are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitml.llm.components import connected_components
from visitml.llm.scratch import stored
from visitml.llm.selection import BROADCAST_IDS, select_documents
from visitml.llm.shingles import WORDS, mixed, shingle_sets
from visitml.llm.text_slices import text_slices

#: Documents link when 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Documents for each bucket of shingle hashes; a bucket is one task's memory.
BUCKET_DOCS, LEAST_BUCKETS = 4096, 64
#: Documents, and bytes of their text, whose shingles are gathered before they are dealt into buckets.
BATCH_DOCS, BATCH_BYTES = 16384, 1 << 24
#: Sets of up to this many shingles have all of them counted, larger ones every second.
WHOLE_SETS = 64
#: Shingles in one block of a cluster. A set is sent once for every block, so blocks are as large as memory allows.
BLOCK_SHINGLES = 1 << 20
LEAF_SETS = 64
BITMAP_BITS = 4096
#: Stands for a shingle that its batch already knows to occur twice.
KNOWN_SHARED = 0xFFFF
#: Bits of a shingle's hash that clusters are made by; the bits above hold how many sets have it.
KEY_BITS = 48

_CARRIED = "ids binary, sizes binary, prints binary, missing binary"
_DEALT = "bucket int, batch long, owners binary, marks binary, " + _CARRIED
_COUNTED = "batch long, owners binary, " + _CARRIED
PROFILE = "doc_id long, n_shingles long, print_a long, print_b long, candidate boolean"


def least_overlap(sizes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The fewest shingles that a set of each size must share with one it links to."""
    return -(-sizes * percent // 100)


def counted_shingles(hashes: np.ndarray, owner: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which shingles are counted, and how many of them each set must find elsewhere to have a link.

    A linked set lacks at most size - least_overlap shingles of the other, so all
    other shingles that both sets have counted must be found. Sets so small that
    those they link to are counted whole need all of their least overlap.
    """
    even = hashes & np.uint64(1) == 0
    whole = 100 * sizes <= percent * WHOLE_SETS
    both = np.where(whole, sizes, np.bincount(owner[even], minlength=len(sizes)))
    return even | (sizes <= WHOLE_SETS)[owner], both - (sizes - least_overlap(sizes, percent))


def _batch_rows(number: int, ids: np.ndarray, texts: pa.Array, words: int, percent: int, buckets: int) -> pd.DataFrame:
    """One batch's counted shingles by bucket, each shingle once; one of its buckets carries its documents."""
    hashes, sizes, prints = [], [], []
    for _, found, offsets in shingle_sets(texts, words):
        hashes.append(found)
        sizes.append(np.diff(offsets))
        sums = [np.concatenate([[0], np.cumsum(mixed(found ^ np.uint64(salt)))]).astype(np.uint64) for salt in (0, 0x5BD1E995)]
        prints.append(np.column_stack([s[offsets[1:]] - s[offsets[:-1]] for s in sums]))
    hashes, sizes, prints = np.concatenate(hashes), np.concatenate(sizes), np.concatenate(prints)
    owner = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)
    counted, needed = counted_shingles(hashes, owner, sizes, percent)
    hashes, owner = hashes[counted], owner[counted]
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    alone = new & np.append(new[1:], True)[:len(new)]
    missing = (needed - np.bincount(owner[~alone], minlength=len(sizes))).astype(np.int32)
    owner = np.where(alone, owner, np.uint16(KNOWN_SHARED))[new]
    hashes = hashes[new]
    # hashes are in order, so each bucket is a range of them
    edges = np.searchsorted(hashes, (np.arange(buckets, dtype=object) * (1 << 64) // buckets).astype(np.uint64))
    edges = np.append(edges, len(hashes))
    marks = (hashes >> np.uint64(1) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    rows = pd.DataFrame({
        "bucket": np.arange(buckets, dtype=np.int32), "batch": number,
        "owners": [owner[a:b].tobytes() for a, b in zip(edges, edges[1:])],
        "marks": [marks[a:b].tobytes() for a, b in zip(edges, edges[1:])]})
    carrier = np.arange(buckets) == number % buckets
    for name, values in (("ids", ids), ("sizes", sizes.astype(np.int64)), ("prints", prints), ("missing", missing)):
        rows[name] = [values.tobytes() if c else None for c in carrier]
    return rows[carrier | (np.diff(edges) > 0)]


def _count_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """The owners, by batch, of shingles that other batches have too."""
    marks = [np.frombuffer(m, np.uint32) for m in rows["marks"]]
    every = np.concatenate(marks)
    every.sort()
    again = np.unique(every[1:][every[1:] == every[:-1]])
    found = []
    for own, owners in zip(marks, rows["owners"]):
        at = np.minimum(np.searchsorted(again, own), max(len(again) - 1, 0))
        owner = np.frombuffer(owners, np.uint16)
        found.append(owner[(again[at] == own) & (owner != KNOWN_SHARED)].tobytes() if len(again) else b"")
    return rows.assign(owners=found)[[c.split(" ")[0] for c in _COUNTED.split(", ")]]


def _profile_batch(rows: pd.DataFrame) -> pd.DataFrame:
    carrier = rows[rows["ids"].notna()].iloc[0]
    sizes, prints = np.frombuffer(carrier["sizes"], np.int64), np.frombuffer(carrier["prints"], np.int64).reshape(-1, 2)
    found = np.bincount(np.concatenate([np.frombuffer(o, np.uint16) for o in rows["owners"]]), minlength=len(sizes))
    return pd.DataFrame({
        "doc_id": np.frombuffer(carrier["ids"], np.int64), "n_shingles": sizes, "print_a": prints[:, 0], "print_b": prints[:, 1],
        "candidate": (sizes > 0) & (found >= np.frombuffer(carrier["missing"], np.int32))})


def profile_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Each document's number of shingles, a 128-bit print of its set, and
    whether enough of its shingles occur elsewhere for it to have a link."""
    buckets = max(LEAST_BUCKETS, docs.count() // BUCKET_DOCS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            slices = text_slices(batch, size=BATCH_BYTES)
            for part in (s.slice(first, BATCH_DOCS) for s in slices for first in range(0, s.num_rows, BATCH_DOCS)):
                ids = part.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_pandas(_batch_rows(number, ids, part.column("text"), words, percent, buckets), schema=arrow, preserve_index=False)
                number += 1

    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    arrow = pa.schema([(f.split(" ")[0], kinds[f.split(" ")[1]]) for f in _DEALT.split(", ")])
    dealt = docs.filter("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(deal, _DEALT)
    counted = dealt.groupBy("bucket").applyInPandas(_count_bucket, _COUNTED)
    return counted.groupBy("batch").applyInPandas(_profile_batch, PROFILE)


def sets_of(docs: DataFrame, ids: DataFrame, words: int = WORDS) -> DataFrame:
    """The shingle sets of some documents: doc_id, shingles in order."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, offsets in shingle_sets(batch.column("text"), words):
                own = batch.column("doc_id").slice(first, len(offsets) - 1).cast(pa.int64())
                values = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([own, values], ["doc_id", "shingles"])

    texts = select_documents(docs.select("doc_id", "text"), ids.select("doc_id"), keep=True)
    return texts.mapInArrow(find, "doc_id long, shingles array<long>")


def rarest_shared(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The shingles by which each set meets every set that it links to: shingle, doc_id.

    With all sets' shingles in one order, two linked sets share one of their
    first size - least_overlap + 1. The order is by frequency, so these are
    rare, and those that only one set has need not be listed.
    """
    each = sets.select("doc_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    each = each.withColumn("shingle", F.col("shingle").bitwiseAND(F.lit((1 << KEY_BITS) - 1)))
    common = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    most = F.lit((1 << 63 - KEY_BITS) - 1)
    key = F.shiftleft(F.least("sets", most), KEY_BITS).bitwiseOR(F.col("shingle"))  # in order of frequency
    ranked = each.join(common, "shingle").groupBy("doc_id", "size").agg(F.sort_array(F.collect_list(key)).alias("shared"))
    first = F.size("shared") - F.ceil(F.col("size") * percent / 100).cast("int") + 1
    return ranked.select("doc_id", F.explode(F.slice("shared", 1, F.greatest(first, F.lit(0)))).alias("shingle"))


class SignatureTree:
    """Sets in order of size under a binary tree of bitmaps and size ranges."""

    def __init__(self, sets: list[np.ndarray], rows: np.ndarray) -> None:
        self.rows = rows[np.argsort([len(sets[r]) for r in rows], kind="stable")]
        self.sizes = np.array([len(sets[r]) for r in self.rows])
        self.bitmaps = np.zeros((len(rows), BITMAP_BITS // 8), np.uint8)
        for k, r in enumerate(self.rows):
            bits = np.zeros(BITMAP_BITS, np.uint8)
            bits[sets[r].view(np.uint64) % np.uint64(BITMAP_BITS)] = 1
            self.bitmaps[k] = np.packbits(bits)
        self.hidden = self.sizes - np.bitwise_count(self.bitmaps).sum(1)  # shingles that share a bit
        self.root = self._node(0, len(rows))

    def _node(self, first: int, last: int) -> tuple:
        middle = (first + last) // 2
        parts = [self._node(first, middle), self._node(middle, last)] if last - first > LEAF_SETS else []
        bitmap = parts[0][2] | parts[1][2] if parts else np.bitwise_or.reduce(self.bitmaps[first:last])
        return first, last, bitmap, self.hidden[first:last].max(), parts

    def reaching(self, other: SignatureTree, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The rows of pairs of leaves that can hold a link."""
        pairs = [(self.root, other.root)]
        while pairs:
            a, b = pairs.pop()
            if self is other and a[0] >= b[1]:
                continue  # the same two nodes also come in order
            least_a, most_a, least_b, most_b = self.sizes[a[0]], self.sizes[a[1] - 1], other.sizes[b[0]], other.sizes[b[1] - 1]
            overlap = min(np.bitwise_count(a[2] & b[2]).sum() + min(a[3], b[3]), most_a, most_b)
            if overlap * (100 + percent) < percent * (least_a + least_b):
                continue
            if not a[4] and not b[4]:
                yield self.rows[a[0]:a[1]], other.rows[b[0]:b[1]]
            elif a[4] and (not b[4] or a[1] - a[0] >= b[1] - b[0]):
                pairs += [(part, b) for part in a[4]]
            else:
                pairs += [(a, part) for part in b[4]]


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The sizes of all intersections between two lists of sets."""
    flat = [np.concatenate(sets) for sets in (left, right)]
    both = np.intersect1d(*flat)
    total = np.zeros((len(left), len(right)), np.int64)
    for first in range(0, len(both), 1 << 14):
        part, has = both[first:first + (1 << 14)], []
        for sets, values in zip((left, right), flat):
            column = np.minimum(np.searchsorted(part, values), len(part) - 1)
            inside = part[column] == values
            has.append(np.zeros((len(sets), len(part)), np.float32))
            has[-1][np.repeat(np.arange(len(sets)), [len(s) for s in sets])[inside], column[inside]] = 1
        total += (has[0] @ has[1].T).astype(np.int64)
    return total


def shared_numbers(sets: list[np.ndarray]) -> list[np.ndarray]:
    """The sets without what only one of them has, and with small numbers in place of hashes."""
    _, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    kept = shared[number]
    ends = np.cumsum(np.bincount(np.repeat(np.arange(len(sets)), [len(s) for s in sets])[kept], minlength=len(sets)))
    return np.split((np.cumsum(shared, dtype=np.int32) - 1)[number[kept]], ends[:-1])


def linked_sets(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """For each set the first one that links of ``left`` with ``right`` lead to.

    Pairs of leaves whose sets are already together are not compared again.
    """
    head = np.arange(len(sets))
    sizes, common = np.array([len(s) for s in sets]), shared_numbers(sets)
    tree = SignatureTree(sets, left)
    other = tree if left is right else SignatureTree(sets, right)
    for a, b in tree.reaching(other, percent):
        if head[a].min() == head[a].max() == head[b].min() == head[b].max():
            continue
        shared = overlaps([common[r] for r in a], [common[r] for r in b])
        linked = 100 * shared >= percent * (sizes[a][:, None] + sizes[b] - shared)
        for i, j in zip(*np.nonzero(linked & (head[a][:, None] != head[b]))):
            first, second = sorted((head[a[i]], head[b[j]]))
            if first != second:
                head[head == second] = first
    return head


def _join_blocks(percent: int):
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        ids, own = rows["doc_id"].to_numpy(), (rows["block"] == rows["low"]).to_numpy()
        every = np.arange(len(ids))
        left = every[own]
        right = left if rows["low"].iloc[0] == rows["high"].iloc[0] else every[~own]
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        head = linked_sets([np.asarray(s) for s in rows["shingles"]], left, right, percent)
        return pd.DataFrame({"a": ids[head != every], "b": ids[head[head != every]]})
    return join


def cluster_blocks(sets: DataFrame, clusters: DataFrame) -> DataFrame:
    """The sets of every two blocks of a cluster: component, low, high, block, doc_id, shingles.

    ``clusters`` gives the component of each doc_id. A cluster of up to
    BLOCK_SHINGLES shingles is one block, and its sets come once.
    """
    sized = clusters.join(sets.select("doc_id", F.size("shingles").alias("size")), "doc_id")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = stored(clusters.join(blocks, "component"), "set-blocks")
    placed = F.broadcast(placed) if placed.count() <= BROADCAST_IDS else placed
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    met = sets.join(placed, "doc_id").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc_id", "shingles")


def link_sets(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links between stored sets that lead to all their links' components: a, b."""
    keys = stored(rarest_shared(sets, percent), "rarest-shingles")
    heads = keys.groupBy("shingle").agg(F.min("doc_id").alias("head"))
    clusters = connected_components(keys.join(heads, "shingle").select("doc_id", "head").distinct()).withColumnRenamed("node", "doc_id")
    clusters = clusters.unionByName(clusters.select(F.col("component").alias("doc_id"), "component").distinct())
    return cluster_blocks(sets, clusters).groupBy("component", "low", "high").applyInPandas(_join_blocks(percent), "a long, b long")


def near_copy_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The group of near copies that each document belongs to.

    Returns doc_id, n_shingles (distinct shingles of ``words`` words; a shorter
    text is one shingle) and component_id: the smallest doc_id that links lead
    to, the document's own included. Null, empty and blank texts have no
    shingles and no links. Rows without a doc_id are left out; rows repeated
    with one doc_id are repeated in the result. Other columns are ignored.

    ``docs`` is read more than once and should come from stored files. Shingles
    are compared by 64-bit hashes.
    """
    profiles = stored(profile_documents(docs, words, percent), "shingle-profiles")
    same = ["print_a", "print_b", "n_shingles"]
    distinct = stored(profiles.filter("candidate").groupBy(*same).agg(F.min("doc_id").alias("doc_id")), "distinct-sets")
    links = link_sets(stored(sets_of(docs, distinct, words), "shingle-sets"), percent)
    groups = distinct.join(connected_components(links), F.col("doc_id") == F.col("node"), "left").select(
        *same, F.coalesce("component", "doc_id").alias("component_id"))
    found = profiles.join(stored(groups, "near-copy-groups"), same, "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents without further near copies, with all their columns: of
    each group the one with the smallest doc_id stays."""
    groups = near_copy_groups(docs, words, percent)
    dropped = stored(groups.filter("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    return select_documents(docs, dropped, keep=False)
