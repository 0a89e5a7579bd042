"""Find credentials in texts: known forms by pattern, others by how badly they tokenise.

A tokenizer's vocabulary is made of frequent strings, so language needs few
tokens for its characters and a random key needs many. Strings with few
characters per token are reported, also where separators join them to words,
unless they are digests or identifiers, which look random but open nothing.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A run that could be a key or hold one between separators.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}={0,2}")
#: The parts of a run: UUIDs, and what stands between separators.
PART = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9])|[A-Za-z0-9+]+={0,2}")
#: Whole runs are tested from this length on if they have a digit, parts from the other.
RUN_CHARS, PART_CHARS = 20, 12
#: Digests by their length in hexadecimal or named as in lock files, UUIDs, and plain numbers or dates.
IDENTIFIER = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|sha1-[A-Za-z0-9+/]{27}=|sha256-[A-Za-z0-9+/]{43}=|sha384-[A-Za-z0-9+/]{64}|sha512-[A-Za-z0-9+/]{86}=="
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_-]+)\Z")
#: English prose has over 4 characters per token, random base64 text under 2.
LEAST_CHARS_PER_TOKEN = 2.2
#: The same for parts that are shorter than a run must be, and for letters of one case, as rare words come near random ones.
LEAST_SHORT, LEAST_ONE_CASE = 1.8, 1.5
DIGIT, ONE_CASE = re.compile("[0-9]"), re.compile(r"[A-Za-z]?(?:[a-z]+|[A-Z]+)\Z")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MASK = "[secret]"


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("key-test", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def patterned(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of assigned secrets, access keys and hexadecimal runs."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if ":" in text or "=" in text else []
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def key_like(part: str, tokens: tiktoken.Encoding, least: float = LEAST_CHARS_PER_TOKEN) -> bool:
    """Whether a string without separators has too few characters per token for its length and letters."""
    if len(part) < PART_CHARS or IDENTIFIER.match(part):
        return False
    bar = LEAST_ONE_CASE if ONE_CASE.match(part) else least if len(part) >= RUN_CHARS else min(least, LEAST_SHORT)
    return len(part) < bar * len(tokens.encode_ordinary(part))


def unlike_language(text: str, tokens: tiktoken.Encoding, least: float = LEAST_CHARS_PER_TOKEN) -> list[tuple[int, int, int]]:
    """(start, kind, end) of strings with too few characters per token: whole runs, or else their parts."""
    found = []
    for run in CANDIDATE.finditer(text):
        if IDENTIFIER.match(run[0]):
            continue
        if len(run[0]) >= RUN_CHARS and DIGIT.search(run[0]) and len(run[0]) < least * len(tokens.encode_ordinary(run[0])):
            found.append((run.start(), 3, run.end()))
        else:
            found += [(m.start(), 3, m.end()) for m in PART.finditer(text, run.start(), run.end()) if key_like(m[0], tokens, least)]
    return found


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with every span, or group of overlapping spans, replaced by a mark."""
    out, at = [], 0
    for start, _, end in sorted(spans):
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join(out) + text[at:]


def _ranks(docs: DataFrame, ranks: str | None):
    with open(ranks or default_ranks(), "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def scan_secrets(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Scan every whole text.

    Returns doc_id, n_assign, n_access, n_hex, n_random, base_sha256 (of the
    patterned spans) and spans: ``kind:start:end`` in code points, joined by
    commas. A null or empty text has none. Rows are handled one by one; other
    columns are ignored.
    """
    spec = _ranks(docs, ranks)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = encoding(spec.value)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text or ""
                base = patterned(text)
                other = unlike_language(text, tokens)
                counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
                rows.append((*counts, len(other), hashlib.sha256(joined(base).encode()).hexdigest(), joined(base + other)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"]).assign(
                doc_id=batch["doc_id"].to_numpy())

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string")


def mask_secrets(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """The documents with secrets in their texts replaced by a mark; null stays null.

    ``n_chars``, where present and not null, follows the new text.
    """
    spec = _ranks(docs, ranks)

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = encoding(spec.value)
        for texts in batches:
            yield pd.Series([t and masked(t, patterned(t) + unlike_language(t, tokens)) for t in texts], dtype=object)

    changed = docs.withColumn("text", mask("text"))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.coalesce(length, F.col("n_chars"))))
    return changed.select(docs.columns)
