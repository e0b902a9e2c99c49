"""Toxicity scores from a bidirectional recurrent network with attention.

A text is read in windows of ``WINDOW`` words that overlap by half. Each word
enters as its own learned vector (if the training texts held it often enough)
and as the mean of the vectors of its character trigrams, so that spellings
never seen still say something. Gated recurrent units read each window in both
directions, attention weighs their states, and the document takes the score of
its worst window. A logistic curve fitted on documents kept out of the training
turns that score into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ledgerlens.llm.word_hashes import slices

WINDOW = 32
STRIDE = WINDOW // 2
HIDDEN = 8
WORD_SIZE = 8
GRAM_SIZE = 8
GRAM_VECTORS = 1 << 12
#: The network learns from at most this many labelled texts, and of them only texts up to this length.
TRAINING_ROWS = 4000
TRAINING_CHARS = 20_000
#: Words whose gate inputs a task remembers, and windows scored at once.
REMEMBERED = 150_000
BATCH = 2048


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Vector numbers of the words' character trigrams, borders included, and where each word's start."""
    spelled = [b"\x02" + word.encode("utf-8", "surrogatepass") + b"\x03" for word in words]
    data = np.frombuffer(b"".join(spelled), np.uint8).astype(np.int64)
    ends = np.cumsum([len(word) for word in spelled])
    keys = ((data[:-2] * 31 + data[1:-1]) * 131 + data[2:]) * 2654435761 >> 12
    inside = np.ones(len(keys) + 2, bool)
    inside[ends - 1] = inside[ends - 2] = False
    lengths = np.diff(ends, prepend=0) - 2
    return (keys % GRAM_VECTORS)[inside[:-2]], np.cumsum(lengths) - lengths


def window_starts(n_words: int) -> list[int]:
    """Every half window from the start on, and the last full window."""
    last = max(0, n_words - WINDOW)
    return [*range(0, last, STRIDE), last]


class Network:
    """Word 0 is padding; words beyond the vocabulary have only their trigrams."""

    def __init__(self, vocabulary: list[str], odds: np.ndarray, seed: int = 5) -> None:
        random = np.random.default_rng(seed)
        self.number = {word: at for at, word in enumerate(vocabulary, 1)}
        normal = lambda *shape, scale: (random.normal(size=shape) * scale).astype(np.float32)
        self.p = {
            "word": normal(len(vocabulary) + 1, WORD_SIZE, scale=0.1),
            "gram": normal(GRAM_VECTORS, GRAM_SIZE, scale=0.1),
            "input": normal(WORD_SIZE + GRAM_SIZE, 6 * HIDDEN, scale=0.3),
            "bias": np.zeros(6 * HIDDEN, np.float32),
            "state": normal(2, HIDDEN, 3 * HIDDEN, scale=0.3),
            "attend": normal(2 * HIDDEN, scale=0.3),
            "out": normal(2 * HIDDEN, scale=0.3),
            "offset": np.zeros(1, np.float32),
        }
        # How much more often labelled texts hold a word is a good first value for one of its numbers.
        self.p["word"][1:, 0] = odds
        self.p["word"][0] = 0
        self.slope, self.shift = 1.0, 0.0

    def vectors(self, words: list[str]) -> np.ndarray:
        """What enters the network for each word; the first one is padding."""
        own = self.p["word"][[self.number.get(word, 0) for word in words]]
        spelled = np.zeros((len(words), GRAM_SIZE), np.float32)
        if len(words) > 1:
            grams, starts = trigrams(words[1:])
            spelled[1:] = np.add.reduceat(self.p["gram"][grams], starts, axis=0) / np.diff(starts, append=len(grams))[:, None]
        return np.hstack((own, spelled))

    def gates(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.p["input"] + self.p["bias"]

    def forward(self, gates: np.ndarray, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """A logit for each window (rows of word numbers into ``gates``); ``keep`` gets what backward() needs."""
        both = gates.reshape(-1, 2, 3 * HIDDEN)
        h = np.zeros((2, len(windows), HIDDEN), np.float32)
        states = np.empty((WINDOW, 2, len(windows), HIDDEN), np.float32)
        for t in range(WINDOW):
            x = np.stack((both[windows[:, t], 0], both[windows[:, -1 - t], 1]))
            own = h @ self.p["state"]
            zr = sigmoid(x[..., : 2 * HIDDEN] + own[..., : 2 * HIDDEN])
            z, r = zr[..., :HIDDEN], zr[..., HIDDEN:]
            new = np.tanh(x[..., 2 * HIDDEN :] + r * own[..., 2 * HIDDEN :])
            if keep is not None:
                keep.append((h, z, r, new, own[..., 2 * HIDDEN :]))
            h = new + z * (h - new)
            states[t] = h
        seen = np.concatenate((states[:, 0], states[::-1, 1]), axis=-1)
        weight = np.exp(seen @ self.p["attend"])
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, seen)
        if keep is not None:
            keep.append((seen, weight, pooled))
        return pooled @ self.p["out"] + self.p["offset"]

    def backward(self, keep: list, d_logit: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the parameters above the gates, and of the gate inputs by step, direction and window."""
        seen, weight, pooled = keep.pop()
        grads = {"out": d_logit @ pooled, "offset": d_logit.sum(keepdims=True)}
        d_pooled = d_logit[:, None] * self.p["out"]
        pull = np.einsum("bh,tbh->tb", d_pooled, seen)
        d_weight = weight * (pull - (weight * pull).sum(axis=0))
        grads["attend"] = np.einsum("tb,tbh->h", d_weight, seen)
        d_seen = weight[..., None] * d_pooled + d_weight[..., None] * self.p["attend"]
        d_states = np.stack((d_seen[..., :HIDDEN], d_seen[::-1, :, HIDDEN:]), axis=1)
        grads["state"] = np.zeros_like(self.p["state"])
        d_gates = np.empty((WINDOW, 2, len(d_logit), 3 * HIDDEN), np.float32)
        d_h = np.zeros_like(d_states[0])
        for t in range(WINDOW - 1, -1, -1):
            h, z, r, new, own = keep[t]
            d_h = d_h + d_states[t]
            d_new = d_h * (1 - z) * (1 - new * new)
            d_own = np.concatenate((d_h * (h - new) * z * (1 - z), d_new * own * r * (1 - r), d_new * r), axis=-1)
            d_gates[t] = d_own
            d_gates[t, ..., 2 * HIDDEN :] = d_new
            grads["state"] += h.transpose(0, 2, 1) @ d_own
            d_h = d_h * z + d_own @ self.p["state"].transpose(0, 2, 1)
        return grads, d_gates

    def train(self, windows: np.ndarray, labels: np.ndarray, words: list[str], moments: dict, rate: float = 0.01) -> None:
        """One Adam step on windows of numbers into ``words``."""
        used, local = np.unique(np.append(windows.ravel(), 0), return_inverse=True)
        local = local[:-1].reshape(windows.shape)
        mine = [words[at] for at in used]
        vectors = self.vectors(mine)
        keep: list = []
        logit = self.forward(self.gates(vectors), local, keep)
        grads, d_gates = self.backward(keep, ((sigmoid(logit) - labels) / len(labels)).astype(np.float32))
        by_word = np.zeros((len(used), 2, 3 * HIDDEN), np.float32)
        np.add.at(by_word[:, 0], local.T, d_gates[:, 0])
        np.add.at(by_word[:, 1], local.T[::-1], d_gates[:, 1])
        by_word = by_word.reshape(len(used), -1)
        grads["input"], grads["bias"] = vectors.T @ by_word, by_word.sum(axis=0)
        d_vectors = by_word @ self.p["input"].T
        grads["word"], grads["gram"] = np.zeros_like(self.p["word"]), np.zeros_like(self.p["gram"])
        numbers = np.array([self.number.get(word, 0) for word in mine])
        np.add.at(grads["word"], numbers, d_vectors[:, :WORD_SIZE])
        grads["word"][0] = 0
        grams, starts = trigrams(mine[1:])
        lengths = np.diff(starts, append=len(grams))
        np.add.at(grads["gram"], grams, np.repeat(d_vectors[1:, WORD_SIZE:] / lengths[:, None], lengths, axis=0))
        moments["step"] = step = moments.get("step", 0) + 1
        for name, grad in grads.items():
            mean, square = moments.setdefault(name, [np.zeros_like(grad), np.zeros_like(grad)])
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            self.p[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)

    def window_logits(self, gates: np.ndarray, windows: np.ndarray) -> np.ndarray:
        return np.concatenate([np.empty(0, np.float32), *[self.forward(gates, windows[at : at + BATCH]) for at in range(0, len(windows), BATCH)]])


def windows_of(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of texts given as word numbers, and the first window of each text."""
    flat = np.concatenate([*texts, np.zeros(WINDOW, np.int64)])
    begin, first, at = [], [], 0
    for text in texts:
        first.append(len(begin))
        begin += [at + start for start in window_starts(len(text))]
        at += len(text)
    windows = flat[np.array(begin, np.int64)[:, None] + np.arange(WINDOW)]
    short = [(k, len(text)) for k, text in zip(first, texts, strict=True) if len(text) < WINDOW]
    for k, length in short:
        windows[k, length:] = 0
    return windows, np.array(first)


def fit(texts: list[str], labels: np.ndarray, steps: int = 150, seed: int = 5) -> Network:
    """Train on labelled texts for at least ``steps`` steps; every fourth text shapes only the final curve."""
    split = [text.lower().split() for text in texts]
    counts: Counter[str] = Counter()
    marked: Counter[str] = Counter()
    for words, label in zip(split, labels, strict=True):
        counts.update(set(words))
        if label:
            marked.update(set(words))
    vocabulary = sorted(word for word, n in counts.items() if n >= 5)
    share = (labels.sum() + 1) / (len(labels) + 2)
    odds = np.array([np.log((marked[w] + 2 * share) / (counts[w] - marked[w] + 2 * (1 - share)) * (1 - share) / share) for w in vocabulary])
    net = Network(vocabulary, odds, seed)
    if len(set(labels.tolist())) < 2:
        net.slope, net.shift = 0.0, float(np.log(share / (1 - share)))
        return net
    words = ["", *counts]
    number = {word: at for at, word in enumerate(words)}
    windows, first = windows_of([np.array([number[word] for word in own], np.int64) for own in split])
    text_of = np.repeat(np.arange(len(texts)), np.diff(first, append=len(windows)))
    word_odds = np.array([net.p["word"][net.number.get(word, 0), 0] for word in words])
    best = word_odds[windows].max(axis=1)
    random, moments = np.random.default_rng(seed), {}
    learn = np.arange(len(texts)) % 4 != 0
    epochs = max(6, -(-steps // -(-int(learn.sum()) // 128)))
    for epoch in range(epochs):
        if epoch % 3 == 2:
            best = net.window_logits(net.gates(net.vectors(words)), windows)
        order = np.lexsort((-best, text_of))
        worst = order[first]  # the highest window of each text
        chosen = np.flatnonzero(learn)
        random.shuffle(chosen)
        for at in range(0, len(chosen), 128):
            some = chosen[at : at + 128]
            net.train(windows[worst[some]], labels[some], words, moments, rate=0.01 if epoch < epochs // 2 else 0.003)
    top = np.maximum.reduceat(net.window_logits(net.gates(net.vectors(words)), windows), first)
    x, y = top[~learn].astype(float), labels[~learn]
    for _ in range(50):  # Newton steps for a logistic curve with a weak pull towards slope 1
        p = sigmoid(net.slope * x + net.shift)
        g = np.array([((p - y) * x).sum() + (net.slope - 1), (p - y).sum()])
        v = p * (1 - p)
        step = np.linalg.solve(np.array([[(v * x * x).sum() + 1, (v * x).sum()], [(v * x).sum(), v.sum() + 1e-3]]), g)
        net.slope, net.shift = net.slope - float(np.clip(step[0], -1, 1)), net.shift - float(np.clip(step[1], -1, 1))
    return net


def training_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, chars: int = TRAINING_CHARS) -> tuple[list[str], np.ndarray]:
    """At most ``rows`` labelled texts, the same for the same input: those whose ids hash lowest."""
    known = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(2 * rows))
    short = docs.where(F.length("text") <= chars).select("doc_id", "text").join(chosen, "doc_id")
    found = short.orderBy(F.xxhash64("doc_id"), "doc_id", "label", "text").limit(rows).collect()
    return [row["text"] for row in found], np.array([row["label"] for row in found], np.float32)


def scored(text: Column, net: Network) -> Column:
    """The probability that a text is toxic; that of an empty one for a null."""

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def fresh() -> tuple[dict[str, int], np.ndarray]:
            return {"": 0}, net.gates(net.vectors([""]))

        known, gates = fresh()
        for batch in batches:
            out = []
            for _, bodies in slices(batch):
                texts = [body.lower().split() for body in bodies]
                if len(known) > REMEMBERED:
                    known, gates = fresh()
                new = list({word for words in texts for word in words if word not in known})
                if new:
                    gates = np.concatenate((gates, net.gates(net.vectors(["", *new]))[1:]))
                    known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                windows, first = windows_of([np.fromiter(map(known.__getitem__, words), np.int64, len(words)) for words in texts])
                top = np.maximum.reduceat(net.window_logits(gates, windows), first)
                out.append(sigmoid(net.slope * top.astype(float) + net.shift))
            yield pa.array(np.concatenate([np.empty(0), *out]))

    return score(text)
