"""Recompression (Jez, 2015): locally consistent parsing that maps equal passages to equal symbols.

Runs of a repeated word are collapsed into one symbol, then rounds of pair compression merge
adjacent symbols. Each symbol is identified by a hash of its constituents, so ids are consistent
across tasks without a shared dictionary.

Each word is assigned a color of ``PAIR_ROUNDS`` bits. In each round, the lowest bit classifies a
symbol as left (0) or right (1). A left symbol is merged with the following right symbol if their
remaining bits match, and the lowest bit is then dropped. Whether two words end up in the same
symbol therefore depends only on those two words, so a passage is parsed identically in any context,
except for its first and last symbols.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from latewing.llm import tasks

PAIR_ROUNDS = 4

# An anchor is the shortest sequence of top-level symbols covering at least this many words.
# Shorter sequences would match by chance.
ANCHOR_WORDS = 5

# Odd hash multipliers with well-mixed bits.
_PAIRING = 0x9E3779B97F4A7C15
_RUNNING = 0xBF58476D1CE4E5B9
_SCRAMBLING = 0x94D049BB133111EB


@dataclass
class Words:
    """Flattened words from a batch of texts. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, offsets = tasks.as_bytes(texts)
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        is_boundary = np.ones(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return cls(
            data, offsets, in_word, starts, ends, np.searchsorted(starts, offsets)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    @cached_property
    def names(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        offsets = tasks.lengths_to_offsets(self.ends - self.starts)
        encoded = tasks.from_bytes(self.data[self.in_word], offsets).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[encoded.indices.to_numpy()]

    def opens_window(self, window: int) -> np.ndarray:
        """Return a mask of the words that start a full span of ``window`` words within one text."""
        return np.arange(len(self)) + window <= self.bounds[1:][self.owner]


def recompress(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and starting word index of each top-level symbol."""
    word_hashes, text_idx = words.names, words.owner
    starts = tasks.run_starts(word_hashes, text_idx)
    symbols, lengths = word_hashes[starts], np.diff(starts, append=len(words))
    colors = (symbols >> (64 - PAIR_ROUNDS)).astype(np.uint8)
    is_run = lengths > 1
    symbols[is_run] = combine_hashes(
        symbols[is_run], lengths[is_run].astype(np.uint64), _RUNNING
    )

    for _ in range(PAIR_ROUNDS):
        left = np.flatnonzero((colors[:-1] & 1 == 0) & (colors[1:] == colors[:-1] + 1))
        left = left[text_idx[starts[left]] == text_idx[starts[left + 1]]]
        symbols[left] = combine_hashes(symbols[left], symbols[left + 1])
        symbols, starts, colors = (
            np.delete(a, left + 1) for a in (symbols, starts, colors >> 1)
        )
    return symbols, starts


def select_anchors(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, first window index and window count of each selected anchor.

    Each window selects the anchor with the minimum hash in its interior. The choice depends only on
    the window's words, so identical windows select identical anchors. A window whose interior is
    too short has no anchor.
    """
    symbols, starts = recompress(words)
    symbol_lengths = np.diff(starts, append=len(words))
    hashes = symbols.copy()
    lengths = symbol_lengths.copy()
    for step in range(1, ANCHOR_WORDS):
        short_idx = np.flatnonzero(lengths[:-step] < ANCHOR_WORDS)
        hashes[short_idx] = combine_hashes(hashes[short_idx], symbols[short_idx + step])
        lengths[short_idx] += symbol_lengths[short_idx + step]

    hash_at = np.zeros(len(words) + window, np.uint64)
    length_at = np.full(len(words) + window, window)
    hash_at[starts], length_at[starts] = hashes, lengths
    min_hash = np.full(len(words), np.iinfo(np.uint64).max)
    best_offset = np.zeros(len(words), np.int64)
    for offset in range(1, window - ANCHOR_WORDS):
        shifted = slice(offset, offset + len(words))
        is_better = (length_at[shifted] < window - offset) & (
            hash_at[shifted] < min_hash
        )
        min_hash = np.where(is_better, hash_at[shifted], min_hash)
        best_offset = np.where(is_better, offset, best_offset)

    anchor_pos = np.where(
        words.opens_window(window) & (best_offset > 0),
        np.arange(len(words)) + best_offset,
        -1,
    )
    run_starts = tasks.run_starts(anchor_pos)
    n_windows = np.diff(run_starts, append=len(words))
    has_anchor = anchor_pos[run_starts] >= 0
    return (
        min_hash[run_starts[has_anchor]],
        run_starts[has_anchor],
        n_windows[has_anchor],
    )


def hash_windows(
    words: Words, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 128-bit hash of each window as two independent 64-bit halves."""
    high = low = np.zeros(len(starts), np.uint64)
    for offset in range(window):
        word_hashes = words.names[starts + offset]
        high = combine_hashes(high, word_hashes)
        low = combine_hashes(low, word_hashes, _RUNNING)
    return high, low


def combine_hashes(
    left: np.ndarray, right: np.ndarray, multiplier: int = _PAIRING
) -> np.ndarray:
    """Combine two symbol hashes into the hash of the merged symbol."""
    combined = left * np.uint64(multiplier) + right
    combined ^= combined >> 32
    combined *= np.uint64(_SCRAMBLING)
    return combined ^ (combined >> 29)
