"""FTRL-proximal logistic regression over hashed features, and the bounded samples it learns from.

Every coordinate has its own learning rate, and the L1 penalty holds a weight
at exactly zero until enough evidence speaks for it, so a trained model is a
short list of weights that can be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm.text_arrays import WordBlock, mix, text_of_item


@dataclass(frozen=True)
class Features:
    """Hashed feature numbers; row ``i`` owns ``indices[offsets[i]:offsets[i + 1]]``."""

    indices: np.ndarray
    offsets: np.ndarray

    def rows(self) -> list[np.ndarray]:
        """Distinct features of each row, in half the memory."""
        return [np.unique(self.indices[a:b]).astype(np.int32) for a, b in zip(self.offsets[:-1], self.offsets[1:])]


def word_features(words: WordBlock, bits: int, gaps: Sequence[int] = (0, 1, 2)) -> Features:
    """Single words (gap 0) and word pairs at the given distances, hashed to ``bits`` bits.

    Distance 1 gives bigrams, larger ones skip-grams.  Pairs never run across
    texts.  Word stems are added where the block has them.
    """
    columns = len(gaps) + bool(len(words.stems))
    total = len(words.hashes)
    ends = np.repeat(words.offsets[1:], np.diff(words.offsets))
    position = np.arange(total)
    indices = np.empty((total, columns), np.int64)
    for column, gap in enumerate(gaps):
        value = words.hashes + np.uint64(gap)
        if gap and gap < total:
            value[: total - gap] = mix(value[: total - gap] * np.uint64(3) + words.hashes[gap:])
        # Near a text's end a pair has no second word; the single word stands in for it.
        lone = position + gap >= ends
        value[lone] = words.hashes[lone]
        indices[:, column] = (value >> np.uint64(64 - bits)).astype(np.int64)
    if len(words.stems):
        indices[:, -1] = (mix(words.stems + np.uint64(len(gaps))) >> np.uint64(64 - bits)).astype(np.int64)
    return Features(indices.ravel(), words.offsets * columns)


def frequent(rows: Sequence[np.ndarray], least: int) -> list[np.ndarray]:
    """The rows, each of distinct features, without the features that fewer than ``least`` of them have."""
    counts = np.zeros(1 + max((int(row.max(initial=0)) for row in rows), default=0), np.int32)
    for row in rows:
        counts[row] += 1
    known = counts >= least
    return [row[known[row]] for row in rows]


@dataclass
class Ftrl:
    """Weights of one logistic regression, updated one example at a time."""

    bits: int
    rate: float = 0.1
    smoothing: float = 1.0
    l1: float = 1.0
    l2: float = 0.1
    bias: float = 0.0
    sums: np.ndarray = field(init=False)
    squares: np.ndarray = field(init=False)
    bias_square: float = field(init=False, default=0.0)

    def __post_init__(self) -> None:
        self.sums = np.zeros(1 << self.bits)
        self.squares = np.zeros(1 << self.bits)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums = self.sums[at]
        shrunk = np.sign(sums) * np.maximum(np.abs(sums) - self.l1, 0)
        return -shrunk / ((self.smoothing + np.sqrt(self.squares[at])) / self.rate + self.l2)

    def learn(self, features: np.ndarray, label: float, importance: float = 1.0) -> None:
        """One step on an example given by its distinct feature numbers."""
        current = self.weights(features)
        error = importance * (sigmoid(current.sum() + self.bias) - label)
        before = self.squares[features]
        after = before + error * error
        self.sums[features] += error - (np.sqrt(after) - np.sqrt(before)) / self.rate * current
        self.squares[features] = after
        self.bias_square += error * error
        self.bias -= self.rate * error / (self.smoothing + np.sqrt(self.bias_square))

    def fit(self, rows: Sequence[np.ndarray], labels: np.ndarray, passes: int) -> Ftrl:
        """Learn the rows in turn, both classes with equal total importance."""
        positive = max(1, int(np.sum(labels > 0.5)))
        negative = max(1, len(labels) - positive)
        importance = np.where(labels > 0.5, min(negative / positive, 10.0), 1.0) ** 0.5
        for _ in range(passes):
            for row, label, weight in zip(rows, labels, importance):
                self.learn(row, float(label), float(weight))
        return self


def sigmoid(value):
    return 1 / (1 + np.exp(-np.clip(value, -35, 35)))


def margins(weights: np.ndarray, bias: float, features: Features) -> np.ndarray:
    """Model output before the logistic function; a feature counts once per row."""
    picked = weights[features.indices]
    active = np.flatnonzero(picked)
    rows = text_of_item(features.offsets)[active] if len(active) else active
    pairs = np.unique(rows * len(weights) + features.indices[active])
    count = len(features.offsets) - 1
    return bias + np.bincount(pairs // len(weights), weights[pairs % len(weights)], minlength=count)[:count]


def calibrate(outputs: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn model outputs into probabilities (Platt scaling).

    Newton steps on smoothed targets; without both classes the outputs stay as they are.
    """
    positive = float(np.sum(labels > 0.5))
    negative = len(labels) - positive
    if not positive or not negative:
        return 1.0, 0.0
    target = np.where(labels > 0.5, (positive + 1) / (positive + 2), 1 / (negative + 2))
    design = np.stack([outputs, np.ones_like(outputs)], 1)
    solution = np.array([1.0, 0.0])
    for _ in range(30):
        chance = sigmoid(design @ solution)
        slope = design.T @ (chance - target) + 1e-3 * solution
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        solution = solution - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(solution[0]), 1e-3), float(solution[1])


def bounded_sample(frame: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows at most, chosen by the hash of ``key`` so that reruns agree."""
    total = frame.count()
    if total <= limit:
        return frame
    return frame.filter(F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < int(1_000_000 * limit / total))


def train_in_one_task(
    sample: DataFrame, key: str, train: Callable[[pa.Table], dict[str, np.ndarray]]
) -> dict[str, np.ndarray]:
    """Run ``train`` on a bounded sample in an executor and fetch the arrays it returns.

    The rows arrive in the order of their key's hash, so a rerun learns the
    same model.  Only the model comes back, as rows of name and values.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            model = train(pa.Table.from_batches(rows))
            # The worker lives on for other tasks; it should not keep the sample's memory.
            rows.clear()
            pa.default_memory_pool().release_unused()
            yield pa.RecordBatch.from_pydict(
                {"name": list(model), "value": [np.asarray(v, np.float64).tobytes() for v in model.values()]}
            )

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64(F.col(key)), F.col(key))
    rows = ordered.mapInArrow(run, "name string, value binary").collect()
    return {row["name"]: np.frombuffer(row["value"]) for row in rows}


def sparse(weights: np.ndarray) -> dict[str, np.ndarray]:
    """A weight vector as the positions and values of its non-zero entries."""
    at = np.flatnonzero(weights)
    return {"positions": at, "values": weights[at]}


def dense(positions: np.ndarray, values: np.ndarray, bits: int) -> np.ndarray:
    weights = np.zeros(1 << bits, np.float32)
    weights[positions.astype(np.int64)] = values
    return weights
