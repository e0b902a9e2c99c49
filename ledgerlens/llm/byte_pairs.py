"""Byte-level BPE encoding and decoding on padded matrices.

A text is cut into pieces by a split pattern. The distinct new pieces of a
batch are sorted into buckets by length; each bucket is one matrix with a row
of byte tokens for each piece. In every round each row merges its leftmost pair
of least rank; rows without a mergeable pair leave the matrix. Ranks come from
a hash table over token pairs.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.word_hashes import slices

#: Split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.int32(2**31 - 1)
#: Longer pieces are merged one by one with a heap, as a matrix would take quadratic time.
LONGEST_ROW = 256
#: Tokens that are decoded at once, and pieces that a task remembers.
DECODED = 1 << 17
REMEMBERED = 150_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches ``values[start : start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


@dataclass
class Vocabulary:
    """Tokens by rank, and the pairs of tokens that make another token."""

    ranks: dict[bytes, int]
    data: np.ndarray  # bytes of all tokens by rank
    starts: np.ndarray
    lengths: np.ndarray
    byte_ids: np.ndarray
    slots: np.ndarray  # pair keys of the hash table, -1 where empty
    merged: np.ndarray  # the token that the pair in a slot makes

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _MIX) >> np.uint64(65 - len(self.slots).bit_length())).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes, NO_PAIR where it makes none; negative ids are padding."""
        keys = (left.astype(np.int64) << 32) | right
        keys[(left < 0) | (right < 0)] = -2
        slot = self._slot(keys)
        out = np.full(keys.shape, NO_PAIR, np.int32)
        there = self.slots[slot]
        hit = there == keys
        out[hit] = self.merged[slot[hit]]
        rest = np.nonzero(~hit & (there != -1) & (keys != -2))
        keys, slot = keys[rest], slot[rest]
        while len(keys):
            slot = (slot + 1) & (len(self.slots) - 1)
            there = self.slots[slot]
            hit = there == keys
            out[tuple(axis[hit] for axis in rest)] = self.merged[slot[hit]]
            on = ~hit & (there != -1)
            rest, keys, slot = tuple(axis[on] for axis in rest), keys[on], slot[on]
        return out


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: a line for each token with its bytes in base 64 and its rank."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
    by_rank: list[bytes] = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        by_rank[rank] = token
    pairs = {(ranks[token[:cut]] << 32) | ranks[token[cut:]]: rank for token, rank in ranks.items() for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks}
    lengths = np.array([len(token) for token in by_rank], np.int64)
    size = 1 << (4 * len(pairs)).bit_length()
    vocabulary = Vocabulary(
        ranks,
        np.frombuffer(b"".join(by_rank), np.uint8),
        np.cumsum(lengths) - lengths,
        lengths,
        np.array([ranks[bytes([b])] for b in range(256)], np.int32),
        np.full(size, -1, np.int64),
        np.zeros(size, np.int32),
    )
    keys, made = np.fromiter(pairs.keys(), np.int64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs))
    slot = vocabulary._slot(keys)
    while len(keys):
        free = vocabulary.slots[slot] == -1
        _, first = np.unique(slot, return_index=True)
        placed = np.zeros(len(keys), bool)
        placed[first] = True
        placed &= free
        vocabulary.slots[slot[placed]], vocabulary.merged[slot[placed]] = keys[placed], made[placed]
        keys, made, slot = keys[~placed], made[~placed], (slot[~placed] + 1) & (size - 1)
    return vocabulary


def merge_rows(rows: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Merge every row of byte tokens (padded with -1) to its end; the tokens in a matrix and their number by row."""
    out, sizes = np.full(rows.shape, -1, np.int32), np.zeros(len(rows), np.int64)
    at, ranks = np.arange(len(rows)), vocabulary.pair_ranks(rows[:, :-1], rows[:, 1:])
    while len(at):
        place = ranks.argmin(axis=1)
        best = ranks[np.arange(len(at)), place]
        done = best == NO_PAIR
        if done.any():
            out[at[done], : rows.shape[1]] = rows[done]
            sizes[at[done]] = (rows[done] >= 0).sum(axis=1)
            at, rows, ranks, place, best = (x[~done] for x in (at, rows, ranks, place, best))
            if not len(at):
                break
        line = np.arange(len(at))
        rows[line, place] = best
        moved = np.arange(rows.shape[1] - 1) > place[:, None]
        rows = np.where(moved, rows[:, 1:], rows[:, :-1])
        if rows.shape[1] == 1:
            out[at, 0], sizes[at] = rows[:, 0], 1
            break
        # The last column is dropped with each merge: no row can be longer than the longest one less its merges.
        ranks = np.where(moved[:, :-1], ranks[:, 1:], ranks[:, :-1])
        here = np.minimum(place, rows.shape[1] - 2)
        ranks[line, here] = vocabulary.pair_ranks(rows[line, here], rows[line, here + 1])
        before = np.maximum(place - 1, 0)
        ranks[line, before] = vocabulary.pair_ranks(rows[line, before], rows[line, before + 1])
    return out, sizes


def merge_long(piece: bytes, vocabulary: Vocabulary) -> list[int]:
    """The same merges for one long piece, found through a heap."""
    ids = vocabulary.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
    after, before = [*range(1, len(ids)), -1], list(range(-1, len(ids) - 1))
    first = vocabulary.pair_ranks(np.array(ids[:-1]), np.array(ids[1:])).tolist()
    heap = [(rank, place, place + 1) for place, rank in enumerate(first) if rank != NO_PAIR]
    heapq.heapify(heap)
    text = {place: bytes([b]) for place, b in enumerate(piece)}
    width = [1] * len(ids)
    while heap:
        rank, place, right = heapq.heappop(heap)
        if after[place] != right or ids[right] < 0 or vocabulary.ranks.get(text[place] + text[right]) != rank:
            continue
        text[place] += text.pop(right)
        width[place] += width[right]
        ids[place], ids[right] = rank, -1
        after[place], after[right] = after[right], -2
        if after[place] >= 0:
            before[after[place]] = place
        for left, other in ((before[place], place), (place, after[place])):
            if left >= 0 and other >= 0:
                new = vocabulary.ranks.get(text[left] + text[other])
                if new is not None:
                    heapq.heappush(heap, (new, left, other))
    return [token for token in ids if token >= 0]


def encode_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all pieces, one after the other, and their number by piece."""
    sizes = np.ones(len(pieces), np.int64)
    found: list[tuple[np.ndarray, np.ndarray]] = []  # numbers of pieces, their tokens
    single = [(at, rank) for at, piece in enumerate(pieces) if (rank := vocabulary.ranks.get(piece)) is not None]
    found.append((np.array([at for at, _ in single], np.int64), np.array([rank for _, rank in single], np.int32)))
    taken = {at for at, _ in single}
    buckets: dict[int, list[int]] = {}
    for at, piece in enumerate(pieces):
        if at in taken:
            continue
        if len(piece) > LONGEST_ROW:
            tokens = np.array(merge_long(piece, vocabulary), np.int32)
            sizes[at] = len(tokens)
            found.append((np.array([at]), tokens))
        else:
            buckets.setdefault((len(piece) + 3) // 4 if len(piece) < 32 else 1 << len(piece).bit_length(), []).append(at)
    for members in buckets.values():
        data = np.frombuffer(b"".join(pieces[at] for at in members), np.uint8)
        own = np.array([len(pieces[at]) for at in members])
        rows = np.full((len(members), own.max()), -1, np.int32)
        rows[np.arange(own.max()) < own[:, None]] = vocabulary.byte_ids[data]
        merged, count = merge_rows(rows, vocabulary)
        sizes[members] = count
        found.append((np.array(members), merged[merged >= 0]))
    starts = np.cumsum(sizes) - sizes
    out = np.empty(int(sizes.sum()), np.int32)
    for members, tokens in found:
        own = sizes[members]
        out[np.repeat(starts[members] - np.cumsum(own) + own, own) + np.arange(len(tokens))] = tokens
    return out, sizes


class Encoder:
    """Encodes texts and remembers the pieces it has seen."""

    def __init__(self, vocabulary: Vocabulary, pattern: str) -> None:
        import regex

        self.vocabulary, self.split = vocabulary, regex.compile(pattern).findall
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64)
        self.starts = self.sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts, one after the other, and their number by text."""
        if len(self.known) > REMEMBERED:
            self._forget()
        split = [self.split(text) for text in texts]
        new = list({piece for pieces in split for piece in pieces if piece not in self.known})
        if new:
            tokens, sizes = encode_pieces([piece.encode("utf-8") for piece in new], self.vocabulary)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.tokens, self.sizes = np.concatenate((self.tokens, tokens)), np.concatenate((self.sizes, sizes))
            self.starts = np.cumsum(self.sizes) - self.sizes
        counts = np.array([len(pieces) for pieces in split], np.int64)
        at = np.fromiter((self.known[piece] for pieces in split for piece in pieces), np.int64, int(counts.sum()))
        ends = np.concatenate(([0], np.cumsum(self.sizes[at])))[np.concatenate(([0], np.cumsum(counts)))]
        return gather(self.tokens, self.starts[at], self.sizes[at]), np.diff(ends)


def byte_bpe(spark: SparkSession, path: str, pattern: str = PATTERN) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Two column functions: from text to token ids, and from token ids to bytes.

    ``path`` names a rank file. No special tokens are known: their strings are
    ordinary text. A null text encodes as an empty one; null ids decode to no
    bytes. An id outside the vocabulary raises an error.
    """
    sent = spark.sparkContext.broadcast(vars(read_vocabulary(path)))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Vocabulary(**sent.value), pattern)
        for batch in batches:
            tokens, sizes = [], []
            for _, texts in slices(batch):
                some, own = encoder.encode(texts)
                tokens.append(some)
                sizes.append(own)
            ends = np.cumsum(np.concatenate([[0], *sizes]))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *tokens])))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(**sent.value)
        for batch in batches:
            ids = batch.flatten().to_numpy(zero_copy_only=False)
            if len(ids) and not (0 <= ids.min() and ids.max() < len(vocabulary.lengths)):
                raise ValueError("token id outside the vocabulary")
            parts = (ids[at : at + DECODED] for at in range(0, len(ids), DECODED))
            data = np.concatenate([np.empty(0, np.uint8), *[gather(vocabulary.data, vocabulary.starts[part], vocabulary.lengths[part]) for part in parts]])
            counts = batch.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ends = np.concatenate(([0], np.cumsum(vocabulary.lengths[ids])))[np.concatenate(([0], np.cumsum(counts)))]
            yield pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])

    return encode, decode
