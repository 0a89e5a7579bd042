"""Score texts with a hierarchical Pitman-Yor language model of a corpus.

Every context is a restaurant whose customers are the tokens seen after it and
whose dishes are words. Tables send one customer each to the parent restaurant,
so contexts share what they know about a word. There are three levels: the
previous word (one of 65,536 slots, which rare words share), the previous word's
ending, and no context.

All statistics of one word lie in one bucket, so buckets seat customers on their
own. Between sweeps they only exchange the restaurants' totals, whose number is
fixed. Seating is drawn from seeded numbers: a bucket that needs its seating
again repeats the sweeps from the totals instead of keeping it anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitml.llm.scratch import stored
from visitml.llm.shingles import text_groups, word_hashes

SLOT_BITS, ENDING_BITS = 8, 8
CONTEXTS, ENDINGS = 1 << (SLOT_BITS + ENDING_BITS), 1 << ENDING_BITS
#: Text for each bucket of words; a bucket is one task's memory.
BUCKET_BYTES = 12 << 20
#: Tokens that are gathered before they are dealt into buckets.
GROUP_TOKENS = 700_000
#: Sweeps over all customers, and how many of the last are averaged.
SWEEPS, SAMPLES = 3, 2
STRENGTH = 1.0
#: Customers seated one by one; after that, a sixteenth of those seated come at once.
ONE_BY_ONE = 64

END = np.uint64(0x9E3779B97F4A7C15)
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32
_SOLID = np.ones(256, bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False

_COUNTS = "bucket int, words binary, sizes binary, contexts binary, n binary"
_TOKENS = "bucket int, part int, batch long, words binary, sizes binary, contexts binary, owners binary, ids binary"
_SUMS = "batch long, score binary, base binary, tokens binary, known binary, ids binary"
SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def word_endings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A number under ENDINGS for the last two bytes of every word, in text order."""
    solid = np.append(_SOLID[data], False)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    last = np.flatnonzero(solid[:-1] & (~solid[1:] | first[1:]))
    before = np.maximum(last - 1, 0)
    inside = (last > 0) & solid[before] & ~first[last]
    ending = _FOLDED[data[last]] * 257 + np.where(inside, _FOLDED[data[before]], 0)
    return (ending * np.uint32(2654435761)) >> np.uint32(32 - ENDING_BITS)


def token_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Tokens of whole texts in groups of bounded size: doc_ids, and by token its document, hash and context.

    Every text ends with an end token. A text that is longer than a group is a
    group of its own.
    """
    def joined():
        return tuple(np.concatenate(x) for x in zip(*held))

    held, tokens, documents = [], 0, 0
    for batch in (b.slice(k, 0x8000) for b in batches for k in range(0, b.num_rows, 0x8000)):
        ids = batch.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
        for start, data, offsets in text_groups(batch.column("text")):
            rows, hashes = word_hashes(data, offsets)
            size = len(offsets) - 1
            ends = np.cumsum(np.bincount(rows, minlength=size))
            slots = (word_endings(data, offsets) << np.uint32(SLOT_BITS)) | (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.uint32)
            rows, hashes = np.insert(rows, ends, np.arange(size)), np.insert(hashes, ends, END)
            after = np.insert(slots, ends, 0).astype(np.uint16)
            context = np.concatenate([[0], after[:-1]]).astype(np.uint16)  # a text's first word follows the end token's slot
            if held and (tokens + len(rows) > GROUP_TOKENS or documents + size > 0xFFFF):
                yield joined()
                held, tokens, documents = [], 0, 0
            held.append((ids[start:start + size], rows + documents, hashes, context))
            tokens, documents = tokens + len(rows), documents + size
    if held:
        yield joined()


def _by_bucket(words: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's range of the sorted words begins, and their end."""
    edges = (np.arange(buckets, dtype=object) * (1 << 64) // buckets).astype(np.uint64)
    return np.append(np.searchsorted(words, edges), len(words))


def _runs(values: np.ndarray) -> np.ndarray:
    """The first place of each run of equal values."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)


def _merged(words: np.ndarray, contexts: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Add up the counts of equal pairs: distinct words, pairs of each, contexts, counts."""
    order = np.lexsort((contexts, words))
    words, contexts, n = words[order], contexts[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (contexts[1:] != contexts[:-1])])) if len(words) else np.empty(0, np.int64)
    n = np.add.reduceat(n, first) if len(first) else n
    words, contexts = words[first], contexts[first]
    heads = _runs(words)
    return words[heads], np.diff(np.append(heads, len(words))), contexts, n


def count_tokens(docs: DataFrame, buckets: int) -> DataFrame:
    """How often each word follows each context in the training texts, by bucket of words."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, hashes, context in token_groups(batches):
            words, sizes, context, n = _merged(hashes, context, np.ones(len(hashes), np.int64))
            at, pairs = _by_bucket(words, buckets), np.concatenate([[0], np.cumsum(sizes)])
            for k in np.flatnonzero(np.diff(at)):
                a, b = at[k], at[k + 1]
                c, d = pairs[a], pairs[b]
                yield _row(_COUNTS, int(k), words[a:b], sizes[a:b].astype(np.uint32), context[c:d], n[c:d])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        words = np.concatenate([np.repeat(np.frombuffer(w, np.uint64), np.frombuffer(s, np.uint32)) for w, s in zip(rows["words"], rows["sizes"])])
        contexts = np.concatenate([np.frombuffer(c, np.uint16) for c in rows["contexts"]])
        words, sizes, contexts, n = _merged(words, contexts, np.concatenate([np.frombuffer(c, np.int64) for c in rows["n"]]))
        return _row(_COUNTS, int(rows["bucket"].iloc[0]), words, sizes.astype(np.uint32), contexts, n).to_pandas()

    dealt = docs.select("doc_id", "text").mapInArrow(deal, _COUNTS)
    return dealt.groupBy("bucket").applyInPandas(merge, _COUNTS)


def _row(schema: str, *values) -> pa.RecordBatch:
    """One row of numbers, arrays as bytes, and nulls."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split(" ") for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([v.tobytes() if isinstance(v, np.ndarray) else v], kinds[kind]) for v, (_, kind) in zip(values, fields)], [name for name, _ in fields])


@dataclass
class Totals:
    """What all buckets together know of the restaurants after a sweep."""

    words: int
    customers: np.ndarray  # of each context; of all levels below only tables matter
    tables: np.ndarray
    ending_tables: np.ndarray
    root_tables: int
    discounts: tuple[float, float, float]

    @classmethod
    def of(cls, sums: dict[int, int]) -> Totals:
        flat = np.zeros(2 * CONTEXTS + ENDINGS + 8, np.int64)
        flat[list(sums)] = list(sums.values())
        customers, tables, endings, rest = np.split(flat, [CONTEXTS, 2 * CONTEXTS, 2 * CONTEXTS + ENDINGS])
        # dishes of one and of two customers tell how much to take off
        alone, pairs = rest[2:5], rest[5:8]
        discounts = tuple(float(np.clip(a / (a + 2 * b) if a else 0.5, 0.05, 0.95)) for a, b in zip(alone, pairs))
        return cls(int(rest[0]), customers, tables, endings, int(rest[1]), discounts)


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Seat the customers of every dish one after another; returns the tables of each.

    A customer opens a table with the weight ``opening`` (the parent's
    probability of the dish times what the restaurant gives to new tables) and
    joins the dish's others with the weight of their number less a discount for
    each table.
    """
    order = np.argsort(-customers, kind="stable")
    n, opening = customers[order], opening[order]
    tables, seated = np.ones(len(n), np.int64), 1
    while len(n) and (active := int(np.searchsorted(-n, -seated, "left"))):
        weight = opening[:active]
        chance = weight / (weight + seated - discount * tables[:active])
        if seated < ONE_BY_ONE:
            tables[:active] += draw.random(active) < chance
            seated += 1
        else:
            more = seated // 16
            tables[:active] += draw.binomial(np.minimum(more, n[:active] - seated), np.clip(chance, 0, 1))
            seated += more
    out = np.empty(len(n), np.int64)
    out[order] = tables
    return out


class Bucket:
    """The seating of some words in all restaurants, starting with one table for each dish."""

    def __init__(self, number: int, words: np.ndarray, sizes: np.ndarray, contexts: np.ndarray, n: np.ndarray) -> None:
        self.draw, self.words, self.contexts, self.n = np.random.default_rng(number), words, contexts, n
        word = np.repeat(np.arange(len(words)), sizes)
        self.count = np.bincount(word, n, len(words)).astype(np.int64)
        self.key = (word << (SLOT_BITS + ENDING_BITS)) | contexts
        shared = self.key >> SLOT_BITS
        heads = _runs(shared)
        self.parent = np.repeat(np.arange(len(heads), dtype=np.int32), np.diff(np.append(heads, len(shared))))
        self.ending_key = shared[heads]
        self.ending, self.ending_word = self.ending_key & (ENDINGS - 1), self.ending_key >> ENDING_BITS
        self.again = np.flatnonzero(n > 1)  # a lone customer always has one table
        self.tables = np.ones(len(n), np.int64)
        self._pass_up(np.ones(len(heads), np.int64), np.ones(len(words), np.int64))

    @classmethod
    def read(cls, row) -> Bucket:
        return cls(int(row["bucket"]), np.frombuffer(row["words"], np.uint64), np.frombuffer(row["sizes"], np.uint32),
                   np.frombuffer(row["contexts"], np.uint16), np.frombuffer(row["n"], np.int64))

    def _pass_up(self, ending_tables: np.ndarray, root_tables: np.ndarray) -> None:
        self.ending_n = np.bincount(self.parent, self.tables, len(self.ending_key)).astype(np.int64)
        self.ending_tables, self.root_tables = ending_tables, root_tables
        self.root_n = np.bincount(self.ending_word, ending_tables, len(self.words)).astype(np.int64)

    def root_chance(self, totals: Totals) -> np.ndarray:
        """Each word's probability without context, and last an unknown word's."""
        n, tables = np.append(self.root_n, 0), np.append(self.root_tables, 0)
        free = (STRENGTH + totals.discounts[2] * totals.root_tables) / (totals.words + 1)
        return (n - totals.discounts[2] * tables + free) / (STRENGTH + totals.ending_tables.sum())

    @staticmethod
    def ending_chance(totals: Totals, own: np.ndarray, root: np.ndarray, ending: np.ndarray) -> np.ndarray:
        """The probability of words after an ending, from their discounted customers there and their root probability."""
        customers = totals.tables.reshape(ENDINGS, -1).sum(1)
        return (own + (STRENGTH + totals.discounts[1] * totals.ending_tables[ending]) * root) / (STRENGTH + customers[ending])

    def sweep(self, totals: Totals) -> None:
        """Seat all customers anew, given everyone else's seats before the sweep."""
        first, second, third = totals.discounts
        root = self.root_chance(totals)
        above = self.ending_chance(totals, self.ending_n - second * self.ending_tables, root[self.ending_word], self.ending)
        context = self.contexts[self.again]
        self.tables[self.again] = seat(self.n[self.again], (STRENGTH + first * totals.tables[context]) * above[self.parent[self.again]], first, self.draw)
        self._pass_up(self.ending_tables, self.root_tables)
        ending_tables = seat(self.ending_n, (STRENGTH + second * totals.ending_tables[self.ending]) * root[self.ending_word], second, self.draw)
        self._pass_up(ending_tables, self.root_tables)
        opening = (STRENGTH + third * totals.root_tables) / (totals.words + 1)
        self._pass_up(ending_tables, seat(self.root_n, np.full(len(self.words), opening), third, self.draw))

    def sums(self) -> np.ndarray:
        """This bucket's part of the totals, in the order that ``Totals.of`` reads."""
        levels = self.n, self.ending_n, self.root_n
        return np.concatenate([
            np.bincount(self.contexts, self.n, CONTEXTS), np.bincount(self.contexts, self.tables, CONTEXTS), np.bincount(self.ending, self.ending_tables, ENDINGS),
            [len(self.words), self.root_tables.sum()], [(n == 1).sum() for n in levels], [(n == 2).sum() for n in levels]]).astype(np.int64)

    def places(self, words: np.ndarray) -> np.ndarray:
        """The numbers of words in this bucket; the number of its words stands for unknown ones."""
        if not len(self.words):
            return np.zeros(len(words), np.int32)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, len(self.words)).astype(np.int32)

    def chances(self, totals: Totals, word: np.ndarray, context: np.ndarray) -> np.ndarray:
        """The probability of words (numbered as ``places`` does) after contexts."""
        def own(keys: np.ndarray, wanted: np.ndarray, n: np.ndarray, tables: np.ndarray, discount: float) -> np.ndarray:
            if not len(keys):
                return np.zeros(len(wanted))
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return np.where(keys[at] == wanted, n[at] - discount * tables[at], 0)

        first, second, _ = totals.discounts
        key, ending = (word << (SLOT_BITS + ENDING_BITS)) | context, context >> SLOT_BITS
        above = self.ending_chance(totals, own(self.ending_key, key >> SLOT_BITS, self.ending_n, self.ending_tables, second), self.root_chance(totals)[word], ending)
        here = own(self.key, key, self.n, self.tables, first)
        return (here + (STRENGTH + first * totals.tables[context]) * above) / (STRENGTH + totals.customers[context])


def sample_seating(counts: DataFrame, sweeps: int = SWEEPS) -> list[Totals]:
    """Sweep over all buckets; returns the restaurants' totals at first and after each sweep.

    ``counts`` must be a stored table. At most 131,336 sums come to the driver
    for each sweep, whatever the corpus.
    """
    history: list[Totals] = []
    for _ in range(sweeps + 1):
        known = counts.sparkSession.sparkContext.broadcast(list(history))

        def add_up(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    bucket = Bucket.read(row)
                    for totals in known.value:
                        bucket.sweep(totals)
                    sums = bucket.sums()
                    held = np.flatnonzero(sums)
                    yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(sums[held])], ["place", "n"])

        summed = counts.mapInArrow(add_up, "place int, n long").groupBy("place").agg(F.sum("n").alias("n"))
        history.append(Totals.of({r["place"]: r["n"] for r in summed.collect()}))
    return history


def bucket_parts(counts: DataFrame, buckets: int, tokens: int) -> np.ndarray:
    """In how many parts each bucket's tokens are scored: several if it has one of
    the most frequent words, and with it more tokens than others. One number for
    each bucket comes to the driver."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [int(np.frombuffer(n.as_py(), np.int64).sum()) for n in batch.column("n")]
            yield pa.RecordBatch.from_arrays([batch.column("bucket"), pa.array(held, pa.int64())], ["bucket", "tokens"])

    parts = np.ones(buckets, np.int64)
    for row in counts.mapInArrow(add_up, "bucket int, tokens long").collect():
        parts[row["bucket"]] += row["tokens"] * buckets // (2 * tokens)
    return parts


def score_documents(docs: DataFrame, training: Column, sweeps: int = SWEEPS, samples: int = SAMPLES) -> DataFrame:
    """Score every text by a model of those for which ``training`` is true.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that occur in
    training texts), train_tokens, base_score (log10 of the smoothed share of
    each token, added up) and score (the model's log10 probability, averaged over
    the last ``samples`` seatings). Null, empty and blank texts are one end
    token. Without training texts every token has probability 1. Rows repeated
    with one doc_id are repeated in the result; an empty table gives no rows;
    other columns are ignored.

    ``docs`` is read more than once and should come from stored files. Words are
    compared by 64-bit hashes.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    counts = stored(count_tokens(docs.filter(training), buckets), "token-counts")
    history = sample_seating(counts, sweeps)
    train_tokens, words = int(history[0].customers.sum()), history[0].words
    share = 0.5 * (words + 1) + train_tokens
    shared = docs.sparkSession.sparkContext.broadcast(history)
    parts = bucket_parts(counts, buckets, train_tokens)

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(k, 1) for batch in batches for k in range(batch.num_rows)):
            for part in range(parts[row.column("bucket")[0].as_py()]):
                yield row.append_column("part", pa.array([part], pa.int32()))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for ids, owner, hashes, context in token_groups(batches):
            order = np.argsort(hashes, kind="stable")
            owner, hashes, context = owner[order].astype(np.uint16), hashes[order], context[order]
            heads, at = _runs(hashes), _by_bucket(hashes, buckets)
            for k in np.flatnonzero(np.diff(at)):
                a, b = at[k], at[k + 1]
                own = heads[np.searchsorted(heads, a):np.searchsorted(heads, b)]
                carried = ids if END in hashes[own] else None  # each text has an end, so one bucket carries the ids
                yield _row(_TOKENS, int(k), int(number % parts[k]), number, hashes[own], np.diff(np.append(own, b)).astype(np.uint32), context[a:b], owner[a:b], carried)
            number += 1

    def score(held: pd.DataFrame, tokens: pd.DataFrame) -> pd.DataFrame:
        bucket = Bucket.read(held.iloc[0] if len(held) else {"bucket": 0, "words": b"", "sizes": b"", "contexts": b"", "n": b""})
        word = [np.repeat(bucket.places(np.frombuffer(w, np.uint64)), np.frombuffer(s, np.uint32)) for w, s in zip(tokens["words"], tokens["sizes"])]
        context = [np.frombuffer(c, np.uint16) for c in tokens["contexts"]]
        chance, found = [np.zeros(len(w)) for w in word], []
        for k, totals in enumerate(shared.value[:-1]):
            bucket.sweep(totals)
            if k >= sweeps - samples:
                for total, w, c in zip(chance, word, context):
                    total += bucket.chances(shared.value[k + 1], w.astype(np.int64), c.astype(np.int64)) / samples
        base = np.log10((np.append(bucket.count, 0) + 0.5) / share)
        for k, (p, w) in enumerate(zip(chance, word)):
            owner = np.frombuffer(tokens["owners"].iloc[k], np.uint16)
            add = [np.bincount(owner, x) for x in (np.log10(p), base[w])]
            n = [np.bincount(owner, x).astype(np.uint32) for x in (None, w < len(bucket.words))]
            found.append((tokens["batch"].iloc[k], *(x.tobytes() for x in (*add, *n)), tokens["ids"].iloc[k]))
        return pd.DataFrame(found, columns=[c.split(" ")[0] for c in _SUMS.split(", ")])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        ids = np.frombuffer(rows["ids"].dropna().iloc[0], np.int64)
        out = {}
        for name, kind in (("score", np.float64), ("base", np.float64), ("tokens", np.uint32), ("known", np.uint32)):
            total = np.zeros(len(ids), np.float64 if kind is np.float64 else np.int64)
            for part in rows[name]:
                part = np.frombuffer(part, kind)
                total[:len(part)] += part
            out[name] = total
        return pd.DataFrame({"doc_id": ids, "n_tokens": out["tokens"], "n_known": out["known"], "train_tokens": train_tokens,
                             "base_score": out["base"], "score": out["score"]})

    copies = counts.mapInArrow(copy, _COUNTS + ", part int")
    tokens = docs.select("doc_id", "text").mapInArrow(deal, _TOKENS)
    scored = copies.groupBy("bucket", "part").cogroup(tokens.groupBy("bucket", "part")).applyInPandas(score, _SUMS)
    return scored.groupBy("batch").applyInPandas(gather, SCORES)
