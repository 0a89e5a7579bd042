"""Token ids of many texts for a vocabulary whose tokens never span white space.

Texts are cut into word parts by array operations over their characters. Each
distinct part of a group of texts is merged into tokens once, by the tokenizers
library, and a worker remembers it; the ids of the texts are then put together
from those of their parts.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from visitml.llm.bpe import printable_bytes

#: How the vocabulary cuts a text: at white space, between kinds of characters,
#: around every number character, and after the endings below.
SPACE, OTHER, LETTER, NUMBER = range(4)
ENDINGS = re.compile("'(?:s|t|re|ve|m|ll|d)")
#: Texts are handled in groups of about this many characters.
GROUP_CHARS = 1_000_000
#: Word parts that one Python worker remembers before it starts anew.
REMEMBERED = 400_000


_TOKENIZERS: dict[int, WordTokenizer] = {}


def worker_tokenizer(tokenizer_json: str) -> WordTokenizer:
    """This Python worker's tokenizer, which keeps the words of earlier tasks."""
    key = hash(tokenizer_json)
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = WordTokenizer(tokenizer_json)
    return _TOKENIZERS[key]


def character_kinds() -> np.ndarray:
    """The kind of every character, by code point."""
    every = "".join(map(chr, range(0x110000)))
    kinds = np.full(len(every), OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start():run.end()] = kind
    return kinds


def normalised(text: str) -> str:
    """The text as the vocabulary spells it."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # else a last sigma has a form of its own
    return text.lower()


class WordTokenizer:
    """The same ids as the tokenizers library gives for whole texts."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.printable = {byte: char for char, byte in printable_bytes().items() if byte != ord(" ")}
        self.kinds = character_kinds()
        self.known: dict[bytes, bytes] = {}

    def _parts(self, text: str) -> tuple[np.ndarray, pa.Array]:
        """Where the word parts of a text begin, and the parts in UTF-32. The text ends with white space."""
        chars = np.frombuffer(text.encode("utf-32-le"), "<u4")
        kind = self.kinds[chars]
        inside = kind != SPACE
        begins = kind == NUMBER
        begins[0] = True
        begins[1:] |= kind[1:] != kind[:-1]
        begins &= inside
        for at in np.flatnonzero(begins & (chars == ord("'"))).tolist():
            if ending := ENDINGS.match(text, at):
                begins[at + 1], begins[ending.end()] = False, inside[ending.end()]
        first = np.flatnonzero(begins)
        kept = chars[inside]
        offsets = 4 * np.append(np.flatnonzero(begins[inside]), len(kept))
        return first, pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])

    def _learn(self, parts: list[bytes]) -> None:
        """Find the ids of word parts."""
        text = " ".encode("utf-32-le").join(parts).decode("utf-32-le")
        shown = text.encode().decode("latin-1").translate(self.printable).split(" ")
        for part, word in zip(parts, shown):
            self.known[part] = np.array([t.id for t in self.model.tokenize(word)], "<u4").tobytes()

    def _ordinary(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of texts without special tokens."""
        plain = [normalised(t) for t in texts]
        first, parts = self._parts("\n".join(plain) + "\n")
        coded = parts.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        missing = [p for p in distinct if p not in self.known]
        if len(self.known) + len(missing) > REMEMBERED:
            self.known.clear()
            missing = distinct
        self._learn(missing)
        found = pa.array([self.known[p] for p in distinct], pa.large_binary()).take(coded.indices)
        _, offsets, ids = found.buffers()
        last = np.searchsorted(first, np.cumsum([len(t) + 1 for t in plain]))
        ends = np.frombuffer(offsets, np.int64)[last].tolist()
        return (ids[a:b].to_pybytes() for a, b in zip([0, *ends], ends))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        first = 0
        while first < len(texts):
            last, chars = first, 0
            while last < len(texts) and chars < GROUP_CHARS:
                chars += len(texts[last] or "")
                last += 1
            group = [t or "" for t in texts[first:last]]
            special = [any(s in t for s in self.special) for t in group]
            ordinary = self._ordinary(["" if s else t for s, t in zip(special, group)])
            for text, whole, ids in zip(group, special, ordinary):
                yield self._whole(text) if whole else ids
            first = last
