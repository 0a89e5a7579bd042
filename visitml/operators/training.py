"""Binary logistic regression trainers.

Both minimise ``sum of log loss + l1 |w|_1 + (l2 / 2) |w|^2`` over the encoded
features, with an unpenalised intercept; both return a ``LogisticModel``, so
storage and scoring are shared.

Training rows are encoded once, by a join with the vocabulary of category
values, and cached as blocks of NumPy arrays. Every step is one pass over the
blocks: each task adds up its rows' parts as a few array operations, Spark adds
up the tasks', and one sum for each weight reaches the driver.

``fit_fixed_step`` runs a given number of proximal gradient steps with a
constant learning rate, starting from zero. ``fit_converged`` runs to the optimum
by Newton steps, which it finds with products of the Hessian and a vector, so
the Hessian itself is never built, however many weights there are.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitml.operators.encoding import Encoding, join_values, learn_encoding, standardized
from visitml.operators.metrics import EPS
from visitml.operators.model import LogisticModel, NumericWeight
from visitml.sources.working import written

log = logging.getLogger(__name__)
# The code that runs inside tasks travels with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The weights with the most rows whose part of the Hessian is computed whole, to
#: guide the search for the others.
GUIDE_WEIGHTS = 256


def _checked_rows(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Rows with a label, which must be 0 or 1 and take both values. The rows
    are cached for the passes that learn the encoding; callers release them."""
    rows = df.where(F.col(label).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    stats = rows.agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col(label) == 1).alias("pos"),
                     F.count_if((F.col(label) != 0) & (F.col(label) != 1)).alias("bad")).first()
    n, pos, bad = int(stats["n"]), int(stats["pos"]), int(stats["bad"])
    if n == 0 or bad or pos in (0, n):
        rows.unpersist()
    if n == 0:
        raise ValueError("no training rows")
    if bad:
        raise ValueError(f"{bad} training labels are neither 0 nor 1")
    if pos in (0, n):
        raise ValueError("training rows hold a single class")
    return rows, n


class Rows:
    """A block of encoded rows: labels, numeric features and, for each categorical
    feature, the number of the value's weight (0 stands for none).

    Weights are in this order: intercept, numeric features, category values.
    """

    def __init__(self, block: dict, numeric: int, categorical: int, weights: int) -> None:
        self.y, self.weights, self.first = np.frombuffer(block["y"]), weights, 1 + numeric
        self.z = np.frombuffer(block["z"]).reshape(len(self.y), numeric)
        self.c = np.frombuffer(block["c"], np.int64).reshape(len(self.y), categorical)

    def times(self, w: np.ndarray) -> np.ndarray:
        """Each row's features times the weights, added up."""
        held = np.concatenate([[0.0], w[1:]])  # number 0 adds nothing
        return w[0] + self.z @ w[1:self.first] + held[self.c].sum(1)

    def gathered(self, r: np.ndarray, square: bool = False) -> np.ndarray:
        """For each weight, ``r`` times the (squared) feature, added up over the rows."""
        out = np.zeros(self.weights)
        for k in range(self.c.shape[1]):
            out += np.bincount(self.c[:, k], r, self.weights)
        out[0] = r.sum()
        out[1:self.first] = r @ (self.z ** 2 if square else self.z)
        return out

    def columns(self, chosen: np.ndarray) -> np.ndarray:
        """The features of some weights, row by row."""
        place = np.full(self.weights, len(chosen))
        place[chosen] = np.arange(len(chosen))
        out = np.zeros((len(self.y), len(chosen) + 1))
        for k in range(self.c.shape[1]):
            out[np.arange(len(self.y)), np.where(self.c[:, k] > 0, place[self.c[:, k]], len(chosen))] = 1
        out[:, place[0]] = 1
        out[:, place[1:self.first]] = self.z
        return out[:, :-1]


class Blocks:
    """Cached blocks of encoded rows, and sums over all of them."""

    def __init__(self, rows: DataFrame, encoding: Encoding, label: str, numeric: list[str], categorical: list[str], partitions: int | None = None) -> None:
        self.label, self.numeric, self.categorical, self.encoding = label, numeric, categorical, encoding
        first = 1 + len(numeric)
        self.weights = first + encoding.values
        self.shape = len(numeric), len(categorical), self.weights
        encoded, found = join_values(rows, encoding.vocabulary, categorical, "number") if categorical else (rows, [])
        stats = [encoding.numeric[name] for name in numeric]
        encoded = encoded.select(F.col(label).cast("double").alias("y"),
                                 *(standardized(name, s.mean, s.deviation).alias(f"z{j}") for j, (name, s) in enumerate(zip(numeric, stats))),
                                 *(F.coalesce(c + first, F.lit(0)).cast("long").alias(f"c{k}") for k, c in enumerate(found)))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                held = {"y": [], "z": [], "c": []}
                for name, column in zip(batch.schema.names, batch.columns):
                    held[name[0]].append(column.to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([np.column_stack(x).tobytes() if x else b""], pa.binary()) for x in held.values()], list(held))

        if partitions:
            encoded = encoded.repartition(partitions)
        self.blocks = encoded.mapInArrow(pack, "y binary, z binary, c binary").persist(StorageLevel.MEMORY_AND_DISK)
        self.blocks.count()

    def release(self) -> None:
        self.blocks.unpersist()

    def total(self, part: Callable[[Rows], np.ndarray], size: int) -> np.ndarray:
        """``part`` of every block, added up."""
        shape = self.shape

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                for block in batch.to_pylist():
                    total += part(Rows(block, *shape))
            held = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["place", "total"])

        summed = self.blocks.mapInArrow(add_up, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        out = np.zeros(size)
        out[summed["place"].to_numpy()] = summed["total"].to_numpy()
        return out

    def log_losses(self, models: list[np.ndarray]) -> list[float | None]:
        """The mean log loss of the rows for each of several sets of weights, in one
        pass, with probabilities kept ``EPS`` away from 0 and 1. None without rows."""
        def part(block: Rows) -> np.ndarray:
            sums = [float(len(block.y))]
            for w in models:
                p = np.clip(_chance(block.times(w)), EPS, 1 - EPS)
                sums.append(-(block.y * np.log(p) + (1 - block.y) * np.log1p(-p)).sum())
            return np.array(sums)

        n, *losses = self.total(part, 1 + len(models))
        return [float(loss / n) if n else None for loss in losses]


class TrainingBlocks(Blocks):
    """Blocks of training rows, with the encoding learned from them."""

    def __init__(self, df: DataFrame, label: str, numeric: list[str], categorical: list[str], partitions: int | None = None) -> None:
        rows, self.n = _checked_rows(df, label)
        super().__init__(rows, learn_encoding(rows, numeric, categorical), label, numeric, categorical, partitions)
        rows.unpersist()

    def held_out(self, df: DataFrame) -> Blocks:
        """Other rows, encoded as the training rows are."""
        return Blocks(df, self.encoding, self.label, self.numeric, self.categorical)

    def most_used(self, most: int) -> np.ndarray:
        """The intercept, the numeric features and the values with the most rows, up to ``most`` weights."""
        first = 1 + len(self.numeric)
        if self.encoding.vocabulary is None or most <= first:
            return np.arange(first)
        top = self.encoding.vocabulary.orderBy(F.desc("rows"), "number").limit(most - first).select("number").collect()
        return np.concatenate([np.arange(first), np.sort([first + r["number"] for r in top]).astype(np.int64)])

    def model(self, w: np.ndarray, options: dict) -> LogisticModel:
        """The model with these weights; those of category values become a table."""
        first, spark = 1 + len(self.numeric), self.blocks.sparkSession
        model = LogisticModel(self.label, float(w[0]), categorical=list(self.categorical),
                              options={**options, "rows": self.n})
        for name, weight in zip(self.numeric, w[1:first]):
            s = self.encoding.numeric[name]
            model.numeric.append(NumericWeight(name, float(weight), s.mean, s.deviation))
        if self.categorical:
            weights = spark.createDataFrame(pd.DataFrame({"number": np.arange(len(w) - first), "weight": w[first:]}), "number long, weight double")
            model.weights = written(self.encoding.vocabulary.join(weights, "number").select("feature", "value", "weight"), "weights")
        return model


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -700, 700)))


def fit_fixed_step(df: DataFrame, label: str, numeric: list[str], categorical: list[str],
                   steps: int, rate: float, l1: float = 0.0, l2: float = 0.0,
                   partitions: int | None = None) -> LogisticModel:
    """Exactly ``steps`` proximal gradient steps from zero weights:

    ``r = sigmoid(Xw + b) - y``; ``u = w - rate (X'r + l2 w) / n``;
    ``w = sign(u) max(|u| - rate l1 / n, 0)``; ``b = b - rate mean(r)``.
    """
    rows = TrainingBlocks(df, label, numeric, categorical, partitions)
    try:
        w = np.zeros(rows.weights)
        for _ in range(steps):
            def gradient(block: Rows, w: np.ndarray = w) -> np.ndarray:
                return block.gathered(_chance(block.times(w)) - block.y)

            g = rows.total(gradient, rows.weights)
            u = w - rate * (g + l2 * w) / rows.n
            b = w[0] - rate * g[0] / rows.n
            w = np.sign(u) * np.maximum(np.abs(u) - rate * l1 / rows.n, 0)
            w[0] = b
        return rows.model(w, {"trainer": "fixed_step", "steps": steps, "rate": rate, "l1": l1, "l2": l2})
    finally:
        rows.release()


class Optimum:
    """Newton's method on the penalised log loss of training blocks."""

    def __init__(self, rows: TrainingBlocks, l2: float) -> None:
        self.rows, self.penalty = rows, np.full(rows.weights, float(l2))
        self.penalty[0] = 0
        self.guide = rows.most_used(GUIDE_WEIGHTS)

    def look(self, w: np.ndarray) -> None:
        """Loss, gradient and what guides the search, at ``w``, in one pass."""
        size, guide = self.rows.weights, self.guide

        def part(block: Rows) -> np.ndarray:
            logit = block.times(w)
            p = _chance(logit)
            held = block.columns(guide)
            q = p * (1 - p)
            loss = (np.logaddexp(0, logit) - block.y * logit).sum()
            return np.concatenate([[loss], block.gathered(p - block.y), block.gathered(q, square=True), (held.T @ (held * q[:, None])).ravel()])

        sums = self.rows.total(part, 1 + 2 * size + len(guide) ** 2)
        self.w, self.loss = w, sums[0] + (self.penalty * w * w).sum() / 2
        self.gradient = sums[1:1 + size] + self.penalty * w
        self.diagonal = np.maximum(sums[1 + size:1 + 2 * size] + self.penalty, 1e-12)
        whole = sums[1 + 2 * size:].reshape(len(guide), -1) + np.diag(self.penalty[guide])
        self.inverse = np.linalg.pinv(whole, rcond=1e-13, hermitian=True)  # values of one feature depend on each other

    def guided(self, r: np.ndarray) -> np.ndarray:
        """About the solution of ``Hessian x = r``: exact if all weights are guides."""
        out = r / self.diagonal
        out[self.guide] = self.inverse @ r[self.guide]
        return out

    def curved(self, d: np.ndarray) -> np.ndarray:
        """The Hessian times ``d``."""
        w = self.w

        def part(block: Rows) -> np.ndarray:
            p = _chance(block.times(w))
            return block.gathered(p * (1 - p) * block.times(d))

        return self.rows.total(part, self.rows.weights) + self.penalty * d

    def step(self, most_products: int = 200) -> np.ndarray:
        """The Newton step, by conjugate gradients."""
        rest = -self.gradient
        out = near = self.guided(rest)
        if len(self.guide) == self.rows.weights:
            return out
        out, d, size = np.zeros(len(rest)), near, rest @ near
        enough = size * min(0.01, size)
        for _ in range(most_products):
            turned = self.curved(d)
            length = size / (d @ turned)
            out, rest = out + length * d, rest - length * turned
            near = self.guided(rest)
            last, size = size, rest @ near
            if size <= enough:
                break
            d = near + size / last * d
        return out


def fit_converged(df: DataFrame, label: str, numeric: list[str], categorical: list[str], l2: float = 0.0,
                  max_iter: int = 100, tol: float = 1e-7) -> LogisticModel:
    """Logistic regression run to its optimum.

    With ``l2`` the optimum is finite and unique. Without it the weights of
    values that occur with one class only grow until ``max_iter`` steps are done.
    The fit ends when a Newton step promises to lower the summed loss by less
    than ``tol`` squared.
    """
    rows = TrainingBlocks(df, label, numeric, categorical)
    try:
        return rows.model(*converge(rows, l2, max_iter, tol))
    finally:
        rows.release()


def converge(rows: TrainingBlocks, l2: float, max_iter: int = 100, tol: float = 1e-7,
             start: np.ndarray | None = None) -> tuple[np.ndarray, dict]:
    """Fit cached blocks, from earlier weights if given; returns the weights and how they were found."""
    at = Optimum(rows, l2)
    at.look(np.zeros(rows.weights) if start is None else start)
    converged, iterations = False, 0
    for iterations in range(1, max_iter + 1):
        step = at.step()
        promised = -(at.gradient @ step)
        converged = promised < tol ** 2
        if converged:
            break
        w, loss, length = at.w, at.loss, 1.0
        at.look(w + step)
        while at.loss > loss - 1e-4 * length * promised + 1e-12 * abs(loss) and length > 1e-6:
            length /= 2
            at.look(w + length * step)
    if not converged:
        log.warning("the fit of %s stopped after %d steps without converging", rows.label, iterations)
    options = {"trainer": "newton", "l2": l2, "max_iter": max_iter, "tol": tol, "iterations": iterations, "converged": bool(converged)}
    return at.w, options
