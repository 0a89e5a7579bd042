"""Score texts for abuse with a learned lexicon that also catches misspelled terms.

The lexicon's terms are word beginnings that mark labelled toxic texts. They
form a trie, and its intersection with Levenshtein automata is walked one
character at a time: a word that starts with a term is a hit, and so is one that
is an edit away from a term, alone or with an ending known of that term. Words around a hit tell quoting from abusing. A logistic
curve, fitted to labels, turns a text's hits into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitml.llm.labelled import labelled_sample
from visitml.llm.shingles import mixed, shingle_sets

WORD = re.compile(r"[^\W_]+")
TERM_CHARS = range(4, 13)
#: Labelled texts of each class that may train the model.
TRAINING_ROWS = 8000
#: Terms kept at most; the strongest stay. Bounds what every worker holds.
MOST_TERMS = 2000
#: A term's surplus of toxic texts must be less likely than e to the power of minus this by chance.
LEAST_EVIDENCE = 14.0
#: Texts are near copies when all but BANDS - 1 of their MINIMA min-hashes agree, so that one band of them is equal.
MINIMA, BANDS = 16, 4
#: Shorter terms must be spelled right, as most short words are one edit apart.
LEAST_FUZZY_CHARS = 5
#: A quoted or misspelled hit counts as this part of a plain one.
QUOTED, MISSPELLED = 0.25, 0.6
WINDOW_CHARS = 160
OPENING, CLOSING = "\"“„«‹", "\"”“»›"
REPORTING = frozenset("said says wrote called calling quoted quote term word".split())
TOXIC_FROM = 0.7
WORDS_REMEMBERED = 300_000


class FuzzyTrie:
    """The terms' trie under edits: exact beginnings, or terms one edit away with one of their endings.

    An edit is a wrong, missing, extra or swapped character. The states that a
    prefix can be in are found when first met and remembered, so a word costs a
    lookup for each character until no term is near.
    """

    def __init__(self, terms: Iterable[str], endings: Mapping[str, frozenset[str]] | None = None) -> None:
        self.endings = endings or {}
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        for term in sorted(set(terms)):
            node = 0
            for char in term:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                node = self.children[node][char]
            self.term[node] = term
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.next: list[dict[str, int]] = []
        self.near: list[list[str]] = []
        self.start = self._number({(0, 0, "")} | self._skipped(0))

    def _skipped(self, node: int) -> set[tuple[int, int, str]]:
        return {(child, 1, "") for child in self.children[node].values()}

    def _number(self, state: set[tuple[int, int, str]]) -> int:
        key = frozenset(state)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.next.append({})
            ended = {self.term[n] for n, _, owed in state if not owed and self.term[n]}
            self.near.append(sorted(t for t in ended if len(t) >= LEAST_FUZZY_CHARS))
        return self.numbers[key]

    def _step(self, number: int, char: str) -> int:
        after: set[tuple[int, int, str]] = set()
        for node, edits, owed in self.states[number]:
            if owed:  # the second half of a swap
                if owed == char:
                    after.add((node, edits, ""))
                continue
            child = self.children[node].get(char)
            if child is not None:
                after.add((child, edits, ""))
                if not edits:
                    after |= self._skipped(child)
            if not edits:
                after.add((node, 1, ""))
                for other, between in self.children[node].items():
                    after.add((between, 1, ""))
                    if char in self.children[between]:
                        after.add((self.children[between][char], 1, other))
        found = self.next[number][char] = self._number(after)
        return found

    def match(self, word: str) -> tuple[str, int] | None:
        """The term that a word starts with (0) or is, but for an ending, one edit away from (1)."""
        state, exact, near = self.start, 0, set()
        for at, char in enumerate(word, 1):
            following = self.next[state].get(char)
            state = self._step(state, char) if following is None else following
            exact = self.children[exact].get(char) if exact is not None else None
            if exact is not None and self.term[exact]:
                return self.term[exact], 0
            if not self.states[state]:
                break
            if self.near[state]:
                near.update(t for t in self.near[state] if at == len(word) or word[at:] in self.endings.get(t, ()))
        return (min(near), 1) if near else None


@dataclass
class ToxicityModel:
    """Terms with their strength, ordinary words that only look like them, the curve, and the terms' endings."""

    terms: dict[str, float]
    ordinary: frozenset[str]
    curve: tuple[float, float, float]
    endings: dict[str, frozenset[str]] = field(default_factory=dict)


def quoted(text: str, start: int, end: int) -> bool:
    """Whether a hit stands between quotation marks or beside a word of reporting."""
    before, after = text[max(0, start - WINDOW_CHARS):start], text[end:end + WINDOW_CHARS]
    opened = max(before.rfind(c) for c in OPENING)
    if opened >= 0 and not any(c in before[opened + 1:] for c in CLOSING) and any(c in after for c in CLOSING):
        return True
    near = [w.lower() for w in WORD.findall(before)[-3:] + WORD.findall(after)[:3]]
    return not REPORTING.isdisjoint(near)


class Scorer:
    """Hits and scores of texts under a model, in one worker."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model, self.trie = model, FuzzyTrie(model.terms, model.endings)
        self.known: dict[str, float] = {}

    def strength(self, word: str) -> float:
        """What a word counts, before its context."""
        found = self.trie.match(word)
        value = 0.0
        if found and not (found[1] and word in self.model.ordinary):
            value = self.model.terms[found[0]] * (MISSPELLED if found[1] else 1)
        if len(self.known) >= WORDS_REMEMBERED:
            self.known.clear()
        self.known[word] = value
        return value

    def features(self, text: str) -> tuple[float, float]:
        """The weight of all hits, and their weight for each 100 words, as logarithms."""
        lowered = text.lower()
        words, known, total = WORD.findall(lowered), self.known.get, 0.0
        strengths = [s if (s := known(w)) is not None else self.strength(w) for w in words]
        if any(strengths):
            for found, strength in zip(WORD.finditer(lowered), strengths):
                if strength:
                    total += strength * (QUOTED if quoted(lowered, *found.span()) else 1)
        return math.log1p(total), math.log1p(100 * total / max(len(words), 20))

    def score(self, text: str | None) -> float:
        a, b, c = self.model.curve
        x, y = self.features(text or "")
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, a * x + b * y + c))))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The min-hashes of each text's word shingles; a text without words has none."""
    salts = mixed(np.arange(1, MINIMA + 1, dtype=np.uint64))
    for batch in batches:
        signatures: list[bytes] = []
        for _, hashes, offsets in shingle_sets(batch.column("text")):
            signatures += [np.array([mixed(hashes[a:b] ^ salt).min() for salt in salts]).tobytes() if b > a else b""
                           for a, b in zip(offsets, offsets[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("text_id"), batch.column("target"), pa.array(signatures, pa.binary())],
                                         ["text_id", "target", "signature"])


def without_near_copies(texts: DataFrame) -> DataFrame:
    """One text of each family of near copies in a class: text, target.

    ``texts`` has text_id too, and each pair of text_id and target once. Only
    the min-hashes of the sample, which is bounded, come to the driver.
    """
    signed = texts.mapInArrow(_signatures, "text_id long, target int, signature binary").toPandas().sort_values(["target", "text_id"])
    kept, seen = [], {}
    for text_id, target, signature in signed.itertuples(index=False):
        minima = np.frombuffer(signature, np.uint64)
        bands = [(target, k, minima[k::BANDS].tobytes()) for k in range(BANDS)]
        if not any((minima == other).sum() > len(minima) - BANDS for band in bands for other in seen.get(band, ())):
            kept.append((text_id, target))
            for band in bands:
                seen.setdefault(band, []).append(minima)
    ids = texts.sparkSession.createDataFrame(kept, "text_id long, target int")
    return texts.join(F.broadcast(ids), ["text_id", "target"]).select("text", "target")


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of each class that hold a word with each beginning, summed by batch."""
    for batch in batches:
        counts: Counter = Counter()
        for text, target in zip(batch["text"], batch["target"]):
            words = set(WORD.findall(text.lower()))
            counts.update((t, target) for t in {w[:n] for w in words for n in TERM_CHARS if len(w) >= n})
        yield pd.DataFrame([(t, n if y else 0, 0 if y else n) for (t, y), n in counts.items()], columns=["term", "toxic", "clean"])


def learn_terms(sample: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Word beginnings far more common in toxic texts than chance allows, with their log odds."""
    counts = sample.mapInPandas(_term_counts, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # the Chernoff bound of so many toxic texts among those with the beginning
    both, share = F.col("toxic") + F.col("clean"), toxic / (toxic + clean)
    evidence = F.col("toxic") * F.log(F.col("toxic") / (both * share)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - share)))).otherwise(0.0)
    odds = F.log(((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1)))
    marked = counts.filter((F.col("toxic") > 0) & (odds > 3.0) & (evidence >= LEAST_EVIDENCE)).withColumn("odds", odds)
    rows = marked.orderBy(F.desc("toxic"), "term").limit(8 * MOST_TERMS).collect()
    held = {r["term"]: r["toxic"] for r in rows}
    longer: dict[str, int] = {}
    for term, n in held.items():
        longer[term[:-1]] = max(longer.get(term[:-1], 0), n)
    terms: dict[str, float] = {}
    for row in sorted(rows, key=lambda r: (len(r["term"]), r["term"])):
        term = row["term"]
        one_ending = longer.get(term, 0) >= 0.9 * held[term]  # the longer beginning says it better
        if not one_ending and not any(term[:n] in terms for n in TERM_CHARS if n < len(term)):
            terms[term] = float(row["odds"])
    return dict(sorted(terms.items(), key=lambda t: (-held[t[0]], t[0]))[:MOST_TERMS])


def learn_endings(texts: DataFrame, terms: Iterable[str]) -> dict[str, frozenset[str]]:
    """What follows each term in the words of the texts."""
    known = frozenset(terms)

    def endings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = {w for text in batch["text"] for w in WORD.findall(text.lower())}
            yield pd.DataFrame([(w[:n], w[n:]) for w in words for n in TERM_CHARS if n < len(w) and w[:n] in known],
                               columns=["term", "ending"], dtype=object)

    found: dict[str, set[str]] = {}
    for term, ending in texts.mapInPandas(endings, "term string, ending string").distinct().collect():
        found.setdefault(term, set()).add(ending)
    return {term: frozenset(of_term) for term, of_term in found.items()}


def fit_curve(features: np.ndarray, target: np.ndarray, steps: int = 50, ridge: float = 1e-2) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, each class with the same total weight."""
    design = np.column_stack([features, np.ones(len(features))])
    weight = np.where(target == 1, 0.5 / max(1, (target == 1).sum()), 0.5 / max(1, (target == 0).sum())) * len(target)
    beta = np.zeros(3)
    penalty = ridge * np.diag([1.0, 1.0, 0.1]) * len(target) / 100
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (target - p)) - penalty @ beta
        beta += np.linalg.solve((design * (weight * p * (1 - p))[:, None]).T @ design + penalty, gradient)
    return tuple(beta.tolist())


def train_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn terms, ordinary look-alikes and the curve from labelled texts.

    ``labels`` has doc_id and toxic (1 or 0); at most ``most_rows`` texts of
    each class are used. Without labels of both classes the model has no terms
    and gives every text a score under a half.
    """
    texts = labelled_sample(docs, labels, F.col("toxic"), most_rows).withColumn("text_id", F.xxhash64("text")).dropDuplicates(
        ["text_id", "target"]).cache()
    try:
        sample = without_near_copies(texts)
        sizes = {r["target"]: r["count"] for r in sample.groupBy("target").count().collect()}
        if not sizes.get(1) or not sizes.get(0):
            return ToxicityModel({}, frozenset(), (1.0, 1.0, -3.0))
        terms = learn_terms(sample, sizes[1], sizes[0])
        draft = ToxicityModel(terms, frozenset(), (1.0, 1.0, -3.0), learn_endings(sample.filter("target = 1"), terms))

        def look_alikes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            trie = FuzzyTrie(draft.terms, draft.endings)
            for batch in batches:
                words = {w for text in batch["text"] for w in WORD.findall(text.lower())}
                yield pd.DataFrame({"word": [w for w in words if (m := trie.match(w)) and m[1]]}, dtype=object)

        ordinary = sample.filter("target = 0").mapInPandas(look_alikes, "word string").distinct().collect()
        model = ToxicityModel(terms, frozenset(r["word"] for r in ordinary), draft.curve, draft.endings)

        def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            scorer = Scorer(model)
            for batch in batches:
                yield pd.DataFrame([(*scorer.features(t), y) for t, y in zip(batch["text"], batch["target"])], columns=["x", "y", "target"])

        rows = sample.mapInPandas(features, "x double, y double, target int").toPandas().sort_values(["target", "x", "y"])
        model.curve = fit_curve(rows[["x", "y"]].to_numpy(), rows["target"].to_numpy())
        return model
    finally:
        texts.unpersist()


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The score of a text column, from 0 to 1; null and empty texts have no hits."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model)
        for texts in batches:
            yield pd.Series([scorer.score(t) for t in texts], dtype="float64")

    return score(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, least: float = TOXIC_FROM) -> DataFrame:
    """The documents that score below ``least``, with all their columns."""
    model = train_toxicity(docs, labels)
    return docs.filter(toxicity_score(F.col("text"), model) < least)
