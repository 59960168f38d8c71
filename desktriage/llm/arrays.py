"""Vectorized word splitting and hashing. Ragged rows are stored as one flat array plus row offsets (``bounds``)."""

from __future__ import annotations

import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Increment and multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def sizes_to_bounds(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row sizes to offsets: the start of each row, followed by the end of the last."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    bounds[1:] = sizes
    return bounds.cumsum(out=bounds)


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive elements with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash each ordered ``(left, right)`` pair. ``left`` must already be hashed."""
    return mix64(left * _GOLDEN_GAMMA + np.asarray(right).astype(np.uint64, copy=False))


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset of ``data``, zero-padded past the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the bytes in each span."""
    blocks = sliding_uint64(data)
    hashes = combine(
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]), sizes
    )
    if len(long_spans := np.flatnonzero(sizes > 8)):
        n_tail_blocks = (sizes[long_spans] - 1) // 8
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = blocks[np.repeat(starts[long_spans], n_tail_blocks) + offsets]
        ends = np.cumsum(n_tail_blocks)
        tail_blocks[ends - 1] &= _LOW_BYTE_MASKS[sizes[long_spans] - 8 * n_tail_blocks]
        hashes[long_spans] += np.add.reduceat(
            combine(mix64(tail_blocks), offsets), ends - n_tail_blocks
        )
    return hashes


def hash_windows(hashes: np.ndarray, width: int, current_width: int = 1) -> np.ndarray:
    """Hash every sliding window of ``width`` items, given the hashes of all windows of ``current_width`` items."""
    while step := min(current_width, width - current_width):
        hashes = combine(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def distinct_per_row(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row, returning the values and their new bounds."""
    values = values.copy()
    for start, stop in pairwise(bounds.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    first_indices = np.flatnonzero(is_first)
    return values[first_indices[:-1]], np.searchsorted(first_indices, bounds)


def filter_by_jaccard(
    values: np.ndarray,
    bounds: np.ndarray,
    row: int,
    candidates: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return the candidates with Jaccard similarity >= ``threshold`` to ``row``. Rows must be sorted, non-empty sets."""
    query = values[bounds[row] : bounds[row + 1]]
    sizes = bounds[candidates + 1] - bounds[candidates]
    candidate_values = values[concat_ranges(bounds[candidates], sizes)]
    overlap = np.add.reduceat(
        query.take(query.searchsorted(candidate_values), mode="clip")
        == candidate_values,
        sizes.cumsum() - sizes,
    )
    return candidates[
        overlap * threshold.denominator
        >= (len(query) + sizes - overlap) * threshold.numerator
    ]


def build_byte_class_table(pattern: str) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching a regex character class to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern.encode(), bytes([byte])) is not None for byte in range(256)
    )


NON_WHITESPACE_TABLE = build_byte_class_table(r"[^\x20\x09-\x0D]")


class WordSpans(NamedTuple):
    """Words of a batch of texts, stored as byte spans of ``data``. ``bounds[i : i + 2]`` is text ``i``'s word range."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def room(self) -> np.ndarray:
        """Return the number of words remaining in the text at each word, including that word."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.starts)
        )

    def passages(self, start_words: np.ndarray, stop_words: np.ndarray) -> list[bytes]:
        """Return the text of each word index range, from ``start_words`` (inclusive) to ``stop_words`` (exclusive)."""
        return [
            self.data[start:end]
            for start, end in zip(
                self.starts[start_words].tolist(), self.ends[stop_words - 1].tolist()
            )
        ]


def split_words(
    texts: Sequence[bytes],
    word_byte_table: bytes = NON_WHITESPACE_TABLE,
    lower: bool = False,
) -> WordSpans:
    """Split texts into maximal runs of the bytes flagged in ``word_byte_table``, lowercasing A-Z first if ``lower``."""
    data = b"\n".join([b"", *texts, b""])
    data = data.lower() if lower else data
    is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
    transitions = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = transitions[::2] + 1
    return WordSpans(
        data,
        starts,
        transitions[1::2] + 1,
        np.searchsorted(starts, sizes_to_bounds([len(text) + 1 for text in texts])),
    )
