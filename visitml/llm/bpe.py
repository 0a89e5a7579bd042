"""Exact byte-level BPE encoding by longest matches with backtracking, and decoding.

Merging pairs step by step costs time that grows faster than a word's length.
Here an Aho-Corasick automaton finds the longest token at every byte, and a
token is taken only if it can stand next to the one before it, which a table of
token pairs answers. That gives the same tokens as merging, in linear time.
Decoding copies each token's bytes out of one buffer through an offset table.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How byte-level vocabularies cut a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space around a blank, or a blank that ends a text after white space.
LONG_RUN = re.compile(r" (?<=\s )(?:\s|\Z)")
#: Encoded words and checked pairs that a Python worker remembers before it starts anew.
REMEMBERED = 450_000


def printable_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Remembered(dict):
    """Ids by text, found when first asked for. Of two generations the older
    one is forgotten when the newer one is full, which bounds the memory."""

    def __init__(self, find: Callable[[str], bytes], most: int) -> None:
        self.find, self.most, self.older = find, most, {}

    def __missing__(self, text: str) -> bytes:
        ids = self.older.get(text)
        if ids is None:
            ids = self.find(text)
        if len(text) <= 40:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[text] = ids
        return ids


class ByteBpe:
    """Encoder and decoder of one vocabulary.

    Inside, a token is its age: 0 to 255 for single bytes, then one for each
    merge in order. ``ids`` has the vocabulary's own number of each age.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        vocabulary, byte_of = spec["model"]["vocab"], printable_bytes()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.specials = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        names = sorted(byte_of, key=byte_of.get)
        age = {name: k for k, name in enumerate(names)}
        self.parts: list[tuple[int, int]] = [(k, k) for k in range(256)]
        self.merges: dict[tuple[int, int], int] = {}
        for left, right in (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]):
            self.merges[age[left], age[right]] = age[left + right] = len(names)
            self.parts.append((age[left], age[right]))
            names.append(left + right)
        self.ids = [vocabulary[name] for name in names]
        self.packed = [np.uint32(i).tobytes() for i in self.ids]
        spelled = [bytes(byte_of[c] for c in name) for name in names]
        self.size = [len(b) for b in spelled]
        number = {b: k for k, b in enumerate(spelled)}
        self.shorter = [next((number[b[:n]] for n in range(len(b) - 1, 0, -1) if b[:n] in number), -1) for b in spelled]
        self.automaton = ahocorasick.Automaton()
        for k, b in enumerate(spelled):
            self.automaton.add_word(b.decode("latin-1"), k)
        self.automaton.make_automaton()
        bytes_of = {self.ids[k]: b for k, b in enumerate(spelled)} | {i: s.encode() for s, i in self.special.items()}
        lengths = np.zeros(max(bytes_of) + 1, np.int64)
        lengths[list(bytes_of)] = [len(b) for b in bytes_of.values()]
        self.offsets = np.concatenate([[0], np.cumsum(lengths)])
        self.buffer = np.frombuffer(b"".join(bytes_of[i] for i in sorted(bytes_of)), np.uint8)
        self.pairs: dict[tuple[int, int], bool] = {}
        self.pieces = Remembered(self._piece, REMEMBERED // 4)
        self.words = Remembered(lambda word: self._merged(" " + word), REMEMBERED)

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens ends in exactly these two.

        It goes back through the merges that made them, the latest first. The
        two would have grown together if the pieces that met at the seam have a
        merge older than the one that took them away from it.
        """
        pair = left, right
        known = self.pairs.get(pair)
        if known is None:
            taken, known = len(self.ids), True
            while True:
                if self.merges.get((left, right), taken) < taken:
                    known = False
                    break
                if max(left, right) < 256:
                    break
                if left > right:
                    taken, left = left, self.parts[left][1]
                else:  # of two equal merges the left one comes first
                    taken, right = right + 1, self.parts[right][0]
            if len(self.pairs) >= 2 * REMEMBERED:
                self.pairs.clear()
            self.pairs[pair] = known
        return known

    def tokens(self, piece: bytes) -> list[int]:
        """The ages of one piece's tokens."""
        size, shorter, pairs = self.size, self.shorter, self.pairs
        longest = [-1] * len(piece)
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - size[token]] = token
        path: list[int] = []
        open_end, at, token, before = [True] * (len(piece) + 1), 0, longest[0], -1
        while True:
            end = at + size[token]
            fits = open_end[end]
            if fits and path:
                fits = pairs.get((before, token))
                if fits is None:
                    fits = self.compatible(before, token)
            if fits:
                path.append(token)
                if end == len(piece):
                    return path
                at, before, token = end, token, longest[end]
            elif shorter[token] >= 0:
                token = shorter[token]
            else:  # nothing fits here: give back the token before and try a shorter one
                open_end[at] = False
                token = path.pop()
                at -= size[token]
                before = path[-1] if path else -1

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; a special token's own string becomes its id."""
        out, at = [], 0
        for special in self.specials.finditer(text) if self.specials else ():
            out += [self._ordinary(text[at:special.start()]), np.uint32(self.special[special[0]]).tobytes()]
            at = special.end()
        out.append(self._ordinary(text[at:] if at else text))
        return np.frombuffer(b"".join(out), np.uint32)

    def _ordinary(self, text: str) -> bytes:
        """A blank before a word belongs to the word's piece, so words found at
        single blanks are encoded apart and remembered; runs of white space that
        such a cut would change have the whole text cut by the pattern."""
        if LONG_RUN.search(text):
            return self._merged(text)
        first, *words = text.split(" ")
        return self._merged(first) + b"".join(map(self.words.__getitem__, words))

    def _merged(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))

    def _piece(self, piece: str) -> bytes:
        return b"".join([self.packed[t] for t in self.tokens(piece.encode())])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        start, size = self.offsets[ids], self.offsets[ids + np.uint32(1)] - self.offsets[ids]
        shift = np.repeat(start - (np.cumsum(size) - size), size)
        return self.buffer[shift + np.arange(len(shift))].tobytes()


def default_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, vocabulary: str | None = None, with_ids: bool = True) -> DataFrame:
    """Encode every text and decode it again.

    Returns doc_id, n_tokens, ids (only if ``with_ids``), ids_sha256 of the
    decimal ids joined by commas, and decoded_sha256 of the decoded UTF-8 text.
    A null text counts as empty and has no tokens. Rows are handled one by one,
    so repeated rows give repeated results; other columns are ignored.
    ``vocabulary`` is a byte-level tokenizer file, read once by the caller.
    """
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = "doc_id long, n_tokens long, " + "ids array<int>, " * with_ids + "ids_sha256 string, decoded_sha256 string"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(spec.value)
        decimal = np.array([str(i) for i in range(len(bpe.offsets))], object)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                ids = bpe.encode(text.as_py() or "")
                decoded = bpe.decode(ids).decode("utf-8", "replace").encode()
                digests = hashlib.sha256(",".join(decimal[ids]).encode()).hexdigest(), hashlib.sha256(decoded).hexdigest()
                rows.append((len(ids), *([ids.astype(np.int32)] * with_ids), *digests))
            columns = list(zip(*rows)) or [()] * (3 + with_ids)
            kinds = [pa.int64(), *([pa.list_(pa.int32())] * with_ids), pa.string(), pa.string()]
            names = ["doc_id", "n_tokens", *(["ids"] * with_ids), "ids_sha256", "decoded_sha256"]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    return docs.select("doc_id", "text").mapInArrow(encode, schema)
