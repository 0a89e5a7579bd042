"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents longer than a sequence are cut; the pieces that don't fill a sequence
are dealt into groups of bounded size, and each group is packed by best fit and
then improved by a local search that swaps and moves pieces between sequences.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitml.llm.scratch import stored
from visitml.llm.word_ids import worker_tokenizer

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
#: Pieces packed together by one task. A group's last sequences are the only ones
#: that another group could have filled, so the loss is below one in a thousand.
GROUP_PIECES = 8192
#: The emptiest sequences that each sequence is filled from in one round.
DONORS = 24

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long"


def default_vocabulary() -> str:
    """The word-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(docs: DataFrame, vocabulary: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, end each with the separator, and cut what exceeds a sequence.

    One row per piece: doc_id, piece, start, length, ids_crc32 and, if
    ``with_ids``, its ids. A null or empty text is one piece of the separator.
    """
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    end, width = np.array([SEPARATOR_ID], "<u4").tobytes(), 4 * sequence_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_tokenizer(spec.value)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.encode(batch.column("text").to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part),
                                 *([np.frombuffer(part, "<i4")] * with_ids)))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *([pa.list_(pa.int32())] * with_ids)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] * with_ids)]
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA + ", ids array<int>" * with_ids)


class Bins:
    """Sequences under construction: their pieces, and their free space in order."""

    def __init__(self, lengths: np.ndarray, capacity: int) -> None:
        self.length, self.capacity = lengths.tolist(), capacity
        self.members: list[list[int]] = []
        self.free: list[int] = []
        by_space: list[tuple[int, int]] = []
        for k in np.argsort(-lengths, kind="stable").tolist():  # best fit, longest first
            at = bisect_left(by_space, (self.length[k], -1))
            if at == len(by_space):
                self.members.append([])
                self.free.append(capacity)
                b = len(self.free) - 1
            else:
                b = by_space.pop(at)[1]
            self.members[b].append(k)
            self.free[b] -= self.length[k]
            insort(by_space, (self.free[b], b))

    def shift(self, pieces: list[int], source: int, target: int) -> None:
        for k in pieces:
            self.members[source].remove(k)
            self.members[target].append(k)
        size = sum(self.length[k] for k in pieces)
        self.free[source] += size
        self.free[target] -= size

    def fill(self, target: int, donor: int) -> bool:
        """One exchange that makes the fuller ``target`` fuller still from ``donor``.

        Tried are moving a piece, exchanging one for one, and exchanging two of
        the donor's for one of the target's. As the target holds at least as
        much as the donor, each raises the sum of squared fills.
        """
        room, best = self.free[target], None
        if not room:
            return False
        given, length = self.members[donor], self.length
        singles = sorted((length[k], k) for k in given)
        pairs = sorted((length[a] + length[b], a, b) for i, a in enumerate(given) for b in given[:i]) if len(given) <= 12 else []
        for back, out in [(0, []), *((length[k], [k]) for k in self.members[target])]:
            for offers in (singles, pairs if out else []):
                at = bisect_left(offers, (back + room + 1,)) - 1
                if at >= 0 and (gain := offers[at][0] - back) > 0 and (best is None or gain > best[0]):
                    best = gain, list(offers[at][1:]), out
        if best is None:
            return False
        self.shift(best[1], donor, target)
        self.shift(best[2], target, donor)
        return True

    def search(self) -> None:
        """Fill the fullest sequences from the emptiest until no exchange helps.

        Every exchange raises the sum of squared fills, so the search ends. It
        also ends when no packing could have fewer sequences.
        """
        changed = True
        while changed and sum(f for f, m in zip(self.free, self.members) if m) >= self.capacity:
            changed = False
            order = sorted((b for b, m in enumerate(self.members) if m and self.free[b]), key=lambda b: -self.free[b])
            for target in reversed(order):
                for donor in order[:DONORS]:
                    while donor != target and self.members[donor] and self.free[target] <= self.free[donor] and self.fill(target, donor):
                        changed = True


def pack_group(pieces: pd.DataFrame, capacity: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Add ``slot`` (the group's sequence, from 0) and ``offset`` to a group's pieces."""
    lengths = pieces["length"].to_numpy()
    bins = Bins(lengths, capacity)
    bins.search()
    slot, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for number, members in enumerate(m for m in bins.members if m):
        slot[members] = number
        offset[members] = np.concatenate([[0], np.cumsum(lengths[members])[:-1]])
    return pieces.assign(slot=slot, offset=offset)


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a sequence and a place in it.

    ``pieces`` must be a stored table, as its rows are counted first. A full
    piece is a sequence of its own. The rest are dealt evenly by a hash of their
    document and number, so no group is larger than others whatever the data.
    """
    part = pieces.filter(F.col("length") < sequence_tokens)
    groups = max(1, -(-part.count() // group_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        packed = pack_group(group.sort_values(["doc_id", "piece", "length"], kind="stable"), sequence_tokens)
        packed["sequence_id"] = packed["slot"] * groups + packed["pack_group"]
        return packed[[c.split(" ")[0] for c in PACKED_SCHEMA.split(", ")]]

    dealt = part.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    packed = dealt.groupBy("pack_group").applyInPandas(pack, PACKED_SCHEMA)
    full = pieces.filter(F.col("length") == sequence_tokens).select(
        *pieces.columns[:5], (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into as few sequences of ``sequence_tokens`` as the search finds.

    Returns one row per piece with its place. An empty table gives no rows;
    repeated rows are packed as often as they occur.
    """
    pieces = stored(token_pieces(docs, vocabulary, sequence_tokens), "token-pieces")
    return pack_pieces(pieces, sequence_tokens)
