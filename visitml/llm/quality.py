"""Grade texts by ordinal regression over hashed words and word shapes.

Ratings are ordered grades. One set of weights places a text on a line and
ordered thresholds cut the line into grades, so each grade's examples inform
all others. The model gives the expected grade, and the probability of reaching
a grade, by which texts are selected.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitml.llm.labelled import labelled_sample

WIDTH = 2048
#: Rated texts of each grade that may train the model.
TRAINING_ROWS = 3000
SHAPES = ((re.compile(r"[^\W\d_]*[^\W\d_A-ZÀ-Þ][^\W\d_]*"), "a"), (re.compile(r"[A-ZÀ-Þ]+"), "A"), (re.compile(r"\d+"), "0"), (re.compile(r"(\W)\1+"), r"\1+"))
WORDS_REMEMBERED = 300_000


def slots(word: str) -> tuple[int, int]:
    """Where a word and its shape (letters, capitals, digits, marks) are counted."""
    shape = word
    for pattern, mark in SHAPES:
        shape = pattern.sub(mark, shape)
    half = WIDTH // 2
    return zlib.crc32(word.lower().encode()) % half, half + zlib.crc32(shape.encode()) % (half - 2)


def hashed_text(text: str | None) -> np.ndarray:
    """Shares of words in each slot; the last two are the share of words that
    repeat the word before them, and a measure of brevity."""
    words = (text or "").split()
    counts = np.zeros(WIDTH, np.float32)
    if words:
        np.add.at(counts, np.array([slots(w) for w in words]).ravel(), 1)
        counts[-2] = sum(a == b for a, b in zip(words, words[1:]))
        counts /= len(words)
    counts[-1] = 1 / (1 + len(words) / 50)
    return counts


@dataclass
class OrdinalModel:
    """Weights of the slots, and the thresholds between the grades 0, 1, 2 and so on."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, places: np.ndarray) -> np.ndarray:
        """The probability of reaching grade 1, 2 and so on, by place on the line."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - places[:, None], -30, 30)))


def fit_ordinal(features: np.ndarray, grades: np.ndarray, steps: int = 400, rate: float = 0.05, ridge: float = 1e-5) -> OrdinalModel:
    """Cumulative-link logistic regression by Adam steps over all rows.

    Thresholds stay ordered, since each is the one before plus a positive gap.
    Each grade has the same total weight.
    """
    levels = int(grades.max()) if len(grades) else 1
    reached = (grades[:, None] >= np.arange(1, levels + 1)).astype(float)
    share = 1 / np.maximum(np.bincount(grades, minlength=levels + 1), 1)
    weight = (share[grades] / share[grades].sum())[:, None] if len(grades) else np.empty((0, 1))
    scale = features.std(0) + 1e-3 if len(features) else np.ones(features.shape[1])
    scaled = (features / scale).astype(np.float32)
    theta = np.zeros(features.shape[1] + levels)
    first, second = np.zeros_like(theta), np.zeros_like(theta)

    def cuts(raw: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate([raw[:1], np.exp(raw[1:])]))

    for step in range(1, steps + 1):
        weights, raw = theta[:-levels], theta[-levels:]
        model = OrdinalModel(weights, cuts(raw))
        error = weight * (model.tails(scaled @ weights.astype(np.float32)) - reached)
        by_cut = -error.sum(0)
        by_raw = np.concatenate([[by_cut.sum()], np.exp(raw[1:]) * np.cumsum(by_cut[::-1])[::-1][1:]])
        gradient = np.concatenate([scaled.T @ error.sum(1).astype(np.float32) + ridge * weights, by_raw])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        theta -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return OrdinalModel(theta[:-levels] / scale, cuts(theta[-levels:]))


def train_quality(docs: DataFrame, ratings: DataFrame, most_rows: int = TRAINING_ROWS) -> OrdinalModel:
    """Fit the model to rated texts: ``ratings`` has doc_id and grade, from 0 up.

    At most ``most_rows`` texts of each grade are used. Without ratings every
    text is as likely to reach the first grade as not.
    """
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"slots": [hashed_text(t).tobytes() for t in batch["text"]], "target": batch["target"]})

    rows = labelled_sample(docs, ratings, F.col("grade"), most_rows).mapInPandas(hashed, "slots binary, target int").toPandas()
    if rows.empty:
        return OrdinalModel(np.zeros(WIDTH), np.zeros(1))
    rows = rows.sort_values(["target", "slots"])
    return fit_ordinal(np.stack([np.frombuffer(b, np.float32) for b in rows["slots"]]), rows["target"].to_numpy())


def grade_documents(docs: DataFrame, model: OrdinalModel, grade: int = 1, least: float = 0.5) -> DataFrame:
    """Grade every whole text.

    Returns doc_id, expected_grade, tail_probability (of reaching ``grade``) and
    selected (if that is at least ``least``). A null text counts as empty and is
    graded like one. Rows are handled one by one; other columns are ignored.
    """
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, known = model.weights, {}

        def worth(word: str) -> float:
            if len(known) >= WORDS_REMEMBERED:
                known.clear()
            a, b = slots(word)
            known[word] = value = float(weights[a] + weights[b])
            return value

        for batch in batches:
            places = []
            for text in batch["text"]:
                words = (text or "").split()
                total = sum([v if (v := known.get(w)) is not None else worth(w) for w in words])
                total += float(weights[-2]) * sum(map(str.__eq__, words, words[1:]))
                places.append(total / max(1, len(words)) + float(weights[-1]) / (1 + len(words) / 50))
            tails = model.tails(np.array(places, float))
            chance = tails[:, min(grade, tails.shape[1]) - 1]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "expected_grade": tails.sum(1), "tail_probability": chance, "selected": chance >= least})

    return docs.select("doc_id", "text").mapInPandas(place, "doc_id long, expected_grade double, tail_probability double, selected boolean")
