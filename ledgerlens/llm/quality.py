"""Quality scores: random Fourier features, ridge regression, isotonic calibration.

Each text becomes a few statistics. Random Fourier features of these make a
linear model act as one with a Gaussian kernel. Every partition sums its part of
the normal equations over all labelled documents, so the fit moves only one
small matrix for each partition. An isotonic curve, fitted on labelled
documents that the ridge fit did not see, turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

N_FEATURES = 256
BINS = 1000


def _classes() -> np.ndarray:
    """For each byte: upper case, lower case or non-ASCII, digit, space, line end, other sign."""
    kinds = np.full(256, 5)
    kinds[65:91], kinds[97:123], kinds[128:], kinds[48:58], kinds[[9, 11, 12, 13, 32]], kinds[10] = 0, 1, 1, 2, 3, 4
    return np.eye(6)[kinds]


def text_statistics(text: str, classes: np.ndarray) -> list[float]:
    data = text.encode("utf-8", "surrogatepass")
    if not data.strip():
        return [0.0] * 13
    bytes_of = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = bytes_of[bytes_of > 0] / len(data)
    words, lines = text.split(), text.split("\n")
    n = len(words) or 1
    return [
        np.log1p(len(data)),
        *(bytes_of @ classes / len(data)),
        -float(share @ np.log2(share)),
        len(set(words)) / n,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        len(data) / n,
        np.log1p(n / len(lines)),
        len(set(lines)) / len(lines),
    ]


@F.arrow_udf(ArrayType(DoubleType()))
def statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The statistics of a text; all 0 for a null, empty or blank one."""
    classes = _classes()
    for batch in batches:
        rows = [text_statistics(text.as_py() or "", classes) for text in batch]
        yield pa.array(rows, pa.list_(pa.float64()))


@dataclass
class Model:
    center: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve_x: np.ndarray
    curve_y: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        waves = np.cos((stats - self.center) / self.scale @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack((waves, np.ones(len(stats))))

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.curve_x, self.curve_y)


def _rows(batch: pa.Array) -> np.ndarray:
    return np.stack(batch.to_numpy(zero_copy_only=False)) if len(batch) else np.empty((0, 13))


def isotonic(x: np.ndarray, mean: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing curve nearest to the means of sorted bins: pool neighbours that fall."""
    blocks: list[list[float]] = []  # sum of x, sum of y, weight
    for at, value, w in zip(x, mean, weight, strict=True):
        blocks.append([at * w, value * w, w])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    a = np.array(blocks)
    return a[:, 0] / a[:, 2], a[:, 1] / a[:, 2]


def fit(rows: DataFrame, seed: int = 7, width: float = 3.0, ridge: float = 1e-3) -> Model:
    """Fit on all ``rows``: stats array<double>, label (0 or 1), calibrate boolean.

    Rows marked ``calibrate`` shape the curve, the others the ridge weights. Rows
    without a label teach nothing. Without any labelled row all scores are 0.5.
    """
    rows = rows.where(F.col("label").isNotNull())
    size = 13
    spread = rows.agg(F.count("*").alias("n"), F.avg("label").alias("mean"), *[f(F.col("stats")[k]).alias(f"{name}{k}") for k in range(size) for name, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    random = np.random.default_rng(seed)
    model = Model(
        np.array([spread[f"m{k}"] or 0.0 for k in range(size)]),
        np.array([spread[f"s{k}"] or 1.0 for k in range(size)]),
        random.normal(size=(size, N_FEATURES)) / width,
        random.uniform(0, 2 * np.pi, N_FEATURES),
        np.zeros(N_FEATURES + 1),
        np.array([0.0]),
        np.array([0.5 if spread["mean"] is None else float(spread["mean"])]),
    )
    if not spread["n"]:
        return model
    start = model

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((N_FEATURES + 1, N_FEATURES + 2))
        for batch in batches:
            z = start.features(_rows(batch.column(0)))
            total += z.T @ np.column_stack((z, batch.column(1).to_numpy(zero_copy_only=False)))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["line", "sums"])

    def add_up(table: pa.Table) -> pa.Table:
        sums = np.stack(table.column("sums").to_numpy()).sum(axis=0)
        return pa.table({"line": table.column("line")[:1], "sums": pa.array([sums], pa.list_(pa.float64()))})

    shape = "line int, sums array<double>"
    partial = rows.where(~F.col("calibrate")).select("stats", F.col("label").cast("double")).mapInArrow(partial_sums, shape)
    lines = sorted(partial.groupBy("line").applyInArrow(add_up, shape).collect())
    if lines:
        system = np.array([line["sums"] for line in lines])
        model.weights = np.linalg.solve(system[:, :-1] + (ridge * max(1.0, system[-1, -2])) / N_FEATURES * np.eye(len(system)), system[:, -1])

    fitted = model

    @F.arrow_udf(DoubleType())
    def raw(batch: pa.Array) -> pa.Array:
        return pa.array(fitted.raw(_rows(batch)))

    held = rows.where("calibrate").select(raw("stats").alias("raw"), F.col("label").cast("double").alias("label"))
    bins = held.groupBy(F.floor(F.least(F.greatest("raw", F.lit(-1.0)), F.lit(2.0)) * BINS).alias("bin")).agg(F.avg("raw").alias("x"), F.avg("label").alias("y"), F.count("*").alias("w"))
    curve = sorted((r["x"], r["y"], r["w"]) for r in bins.collect())
    if curve:
        model.curve_x, model.curve_y = isotonic(*np.array(curve).T)
    return model


def scored(stats: Column, model: Model) -> Column:
    """The calibrated score of a text's statistics, from 0 to 1."""

    @F.arrow_udf(DoubleType())
    def score(batch: pa.Array) -> pa.Array:
        return pa.array(np.clip(model.score(_rows(batch)), 0, 1))

    return score(stats)
