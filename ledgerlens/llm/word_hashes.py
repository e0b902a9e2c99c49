"""Hashes of words and of runs of words, for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text whose words are in memory at once (a longer text is taken alone).
SLICE = 1 << 19
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts in lists of about ``SLICE`` bytes, each with the place of its first; nulls become empty."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = min(len(texts), 1 + int(np.searchsorted(ends, before + SLICE)))
        yield start, [text or "" for text in texts[start:end].to_pylist()]
        start = end


def hashed_words(split: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, one text after the other, and where each text starts (with the end of all)."""
    starts = np.cumsum([0, *map(len, split)])
    words = np.empty(starts[-1], object)
    words[:] = [word for own in split for word in own]
    return (pd.util.hash_array(words, categorize=False) if len(words) else np.empty(0, np.uint64)), starts


def run_hashes(hashes: np.ndarray, at: np.ndarray, length: int, variant: int = 0) -> np.ndarray:
    """A hash of the ``length`` words from each place on; variants are independent."""
    out = np.zeros(len(at), np.uint64)
    for k in range(length):
        out *= _FACTORS[variant]
        out += hashes[at + k]
    out ^= out >> np.uint64(32)
    out *= _FACTORS[1 - variant]
    return (out ^ (out >> np.uint64(29))).view(np.int64)
