"""Finds stretches of a text that repeat with a fixed period, and collapses them.

A run is a stretch of words in which words ``period`` apart are identical, with
the smallest such period, that is at least two periods long and that no word
beside it extends.

A run of period q contains two equal words q apart at some multiple of q, so
only these harmonic grids are looked at: about n log n pairs of words for a
text of n words. How far a match reaches is then read from a grammar of the
text. Recompression builds it: equal neighbours join into blocks and certain
neighbours into pairs, by turns, until one symbol is left. Equal stretches get
equal symbols but for a few at their ends, so two places are compared in one
walk up and down the grammar, whatever the length of the match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.llm.word_hashes import slices

MIN_LENGTH = 12
#: Pairs of words that are looked at together.
PAIRS = 1 << 20

_FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, text: string>"


class Level(NamedTuple):
    """The symbols of one level of the grammar, and how they join into those of the next."""

    symbols: np.ndarray
    words: np.ndarray  # in each symbol
    parent: np.ndarray  # place of the symbol above
    first: np.ndarray  # for each symbol above, the place of its first part; then the end
    blocks: bool  # equal neighbours join, else pairs do


def grammar(words: np.ndarray) -> list[Level]:
    """The levels over ``words``, numbers from 0 on."""
    levels: list[Level] = []
    symbols, sizes = words, np.ones(len(words), np.int64)
    sides = np.random.default_rng(3)
    blocks = True
    while len(symbols) > 1:
        if blocks:
            joined = symbols[1:] == symbols[:-1]
        else:
            # A pair is a symbol of the left kind before one of the right kind.
            right = (sides.random(int(symbols.max()) + 1) < 0.5)[symbols]
            joined = right[1:] & ~right[:-1]
        if joined.any():
            first = np.flatnonzero(np.concatenate([[True], ~joined, [True]]))
            parts = np.diff(first)
            levels.append(Level(symbols, sizes, np.repeat(np.arange(len(parts)), parts), first, blocks))
            more = parts if blocks else np.where(parts == 2, symbols[first[1:] - 1] + 1, 0)
            sizes = np.add.reduceat(sizes, first[:-1])
            symbols = pd.factorize(symbols[first[:-1]] * (int(more.max()) + 1) + more)[0]
        blocks = not blocks
    return levels


def matching(levels: list[Level], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words are equal from the places ``a`` and ``b`` on, to the right (step 1) or the left (-1).

    The places of a pair differ, and some word stops every match before the end.
    """
    a, b = a.copy(), b.copy()
    equal, top, live = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64), np.arange(len(a))
    for height, level in enumerate(levels):
        x, y = a[live], b[live]
        same = level.symbols[x] == level.symbols[y]
        live, x, y = live[same], x[same], y[same]
        if not len(live):
            break
        above_x, above_y = level.parent[x], level.parent[y]
        ahead = (lambda at, above: level.first[above + 1] - at) if step > 0 else (lambda at, above: at - level.first[above] + 1)
        left_x, left_y = ahead(x, above_x), ahead(y, above_y)
        parts = np.diff(level.first)
        whole = (left_x == parts[above_x]) & (left_y == parts[above_y])
        # Where a symbol above is entered midway, its rest is matched here.
        taken = np.where(whole, 0, np.minimum(left_x, left_y))
        equal[live] += taken * level.words[x]
        apart = ~whole & (left_x != left_y)
        up = np.where(whole, 0, step)
        a[live] = np.where(apart, x + step * taken, above_x + up)
        b[live] = np.where(apart, y + step * taken, above_y + up)
        top[live] = np.where(apart, height, height + 1)
        live = live[~apart]
    # The symbols at ``top`` differ: their first parts match, or differ in turn.
    for height in range(int(top.max(initial=0)), 0, -1):
        down, level = np.flatnonzero(top >= height), levels[height - 1]
        above_x, above_y = a[down], b[down]
        x, y = (level.first[above_x], level.first[above_y]) if step > 0 else (level.first[above_x + 1] - 1, level.first[above_y + 1] - 1)
        parts = np.diff(level.first)
        shared = np.minimum(parts[above_x], parts[above_y]) if level.blocks else 1
        taken = np.where(level.symbols[x] == level.symbols[y], shared, 0)
        equal[down] += taken * level.words[x]
        a[down], b[down] = x + step * taken, y + step * taken
    return equal


def _candidates(words: np.ndarray, sizes: np.ndarray, min_length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods on the harmonic grids with a match long enough for the first words of a run.

    ``sizes`` are those of the texts, falling; a text of n words has periods up to n / 2.
    """
    periods = np.arange(1, sizes[0] // 2 + 1)
    ends = np.concatenate([[0], np.cumsum(sizes + 1)])
    reach = ends[np.searchsorted(-sizes, -np.maximum(min_length, 2 * periods), side="right")]
    # The words that match their partner ahead are at least this many in a row.
    grid = np.maximum(min_length - periods, periods)
    counts = -(-reach // grid)
    least = (min_length + 1) // 2
    totals = np.cumsum(counts)
    start = 0
    while start < len(periods):
        before = totals[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(totals, before + PAIRS, side="right")))
        n = counts[start:end]
        period = np.repeat(periods[start:end], n)
        place = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * np.repeat(grid[start:end], n)
        equal = lambda place, period: words[place] == words.take(place + period, mode="clip")
        hit = equal(place, period)
        place, period = place[hit], period[hit]
        row = np.ones(len(place), np.int64)
        for step in (1, -1):
            going = np.ones(len(place), bool)
            for k in range(1, least):
                going &= words.take(place + step * k, mode="clip") == words.take(place + step * k + period, mode="clip")
                row += going
        yield place[row >= least], period[row >= least]
        start = end


def find_runs(texts: list[np.ndarray], min_length: int = MIN_LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``texts`` (numbers from 0 on for words): the text of each, and start, length and period.

    They come by text, start and period.
    """
    order = sorted((k for k, text in enumerate(texts) if len(text) >= min_length), key=lambda k: -len(texts[k]))
    if not order:
        return np.empty(0, np.int64), np.empty((0, 3), np.int64)
    sizes = np.array([len(texts[k]) for k in order])
    # A number of its own stands before each text and at the end, so that no match leaves its text.
    bars = np.cumsum(np.concatenate([[0], sizes + 1]))
    words = np.empty(bars[-1] + 1, np.int64)
    words[np.setdiff1d(np.arange(len(words)), bars, assume_unique=True)] = np.concatenate([texts[k] for k in order])
    words[bars] = -1
    words[bars] = words.max() + 1 + np.arange(len(bars))
    levels: list[Level] = []
    found = []
    for place, period in _candidates(words, sizes, min_length):
        if len(place):
            levels = levels or grammar(words)
            after = matching(levels, place, place + period, 1)
            before = matching(levels, place - 1, place + period - 1, -1)
            length = before + after + period
            run = length >= np.maximum(min_length, 2 * period)
            found.append(np.unique(np.stack([place - before, length, period], axis=1)[run], axis=0))
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    # A multiple of a period finds the same stretch again.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])] if len(runs) else runs
    text = np.searchsorted(bars, runs[:, 0], side="right") - 1
    runs[:, 0] -= bars[text] + 1
    text = np.array(order)[text]
    order = np.lexsort((runs[:, 2], runs[:, 0], text))
    return text[order], runs[order]


def repeats(size: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``size`` words a run (start, length, period) has after its first period."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def periodic_runs(min_length: int = MIN_LENGTH) -> Callable[[Column], Column]:
    """A column function from text to its ``runs`` (start, length, period) and the ``text`` that stays.

    Words are what stands between white space of ASCII, numbered from 0; a run has
    at least ``min_length`` of them. Runs come by start, then period. Of each run
    only the first period stays; the words that stay are joined by one space. A
    null text has no words, like an empty one.
    """

    @F.arrow_udf(_FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            kept: list[str] = []
            counts, runs = [np.zeros(1, np.int64)], [np.empty((0, 3), np.int64)]
            for _, texts in slices(batch):
                split = [text.encode("utf-8", "surrogatepass").split() for text in texts]
                ends = np.cumsum([len(own) for own in split])
                every = np.empty(ends[-1], object)
                every[:] = [word for own in split for word in own]
                numbers = np.split(pd.factorize(every)[0], ends[:-1]) if len(every) else [np.empty(0, np.int64)] * len(split)
                text, some = find_runs(numbers, min_length)
                counts.append(np.bincount(text, minlength=len(split)))
                runs.append(some)
                bounds = np.searchsorted(text, np.arange(len(split) + 1))
                for own, start, end in zip(split, bounds, bounds[1:]):
                    stay = own if start == end else [own[k] for k in np.flatnonzero(~repeats(len(own), some[start:end]))]
                    kept.append(b" ".join(stay).decode("utf-8", "surrogatepass"))
            fields = np.concatenate(runs)
            rows = pa.StructArray.from_arrays([pa.array(fields[:, k]) for k in range(3)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), rows)
            yield pa.StructArray.from_arrays([lists, pa.array(kept, pa.string())], ["runs", "text"])

    return find
