"""Text deobfuscation with a noisy-channel model.

The channel may replace letters with homoglyphs (``1d10t``), repeat them (``stuuupid``) or insert separators
(``m o r o n``, ``st upid``). Each candidate decoding of a span is a path through a lattice, and the Viterbi algorithm
finds the lowest-cost path under the channel model and a character language model fitted on the corpus. The original
spelling is also a candidate, so numbers and ordinary words are mostly unchanged. All costs are negative log
probabilities.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from string import ascii_lowercase

import numpy as np
from pyspark.sql import DataFrame

from desktriage.llm.arrays import (
    WordSpans,
    sizes_to_bounds,
    build_byte_class_table,
    concat_ranges,
    find_run_bounds,
    split_words,
)
from desktriage.llm.shards import compute_bucket_counts

# Maps each digit or symbol to the letters it can replace.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATOR_CHARS = " \t.-_*/~"
_CLOSING_PUNCTUATION = b".,;:!?)'\""

_SUBSTITUTION_COST = 1.5
_REPEAT_COST = 2.5
_SEPARATOR_COST = 0.5
# Whitespace next to a multi-letter fragment is almost always a real word boundary, so removing it is expensive.
_SPLIT_COST = 8.0

# The language model predicts each symbol from the previous three. Its alphabet is a-z plus these four byte classes.
_BOUNDARY, _DIGIT, _SIGN, _FOREIGN = range(26, 30)
_ORDER, _BITS = 4, 5
_CONTEXT_MASK = 2 ** (_BITS * (_ORDER - 1)) - 1
_CLASS_EMISSION_COSTS = {_DIGIT: math.log(10), _SIGN: math.log(10)}
_BACKOFF_COUNT = 4.0

# LRU cache limits. Long spans, such as encoded data, rarely recur, and caching them would leave memory unbounded.
_REMEMBERED_STRETCHES = 2**16
_LONGEST_REMEMBERED = 128

_LETTER_TABLE = build_byte_class_table("[a-z]")
_HOMOGLYPH_TABLE = build_byte_class_table(f"[{''.join(HOMOGLYPHS)}]")
_DIGIT_TABLE = build_byte_class_table("[0-9]")
_WORD_BYTE_TABLE = build_byte_class_table(r"[a-z0-9@$\x80-\xFF]")
_SEPARATOR_TABLE = build_byte_class_table(f"[{re.escape(SEPARATOR_CHARS)}]")


def _byte_to_symbol(byte: int) -> int:
    char = chr(byte).lower()
    if byte > 127:
        return _FOREIGN
    if char in ascii_lowercase:
        return ascii_lowercase.index(char)
    return _DIGIT if char.isdigit() else _BOUNDARY if char.isspace() else _SIGN


_SYMBOL_TABLE = bytes(map(_byte_to_symbol, range(256)))


def fit_character_model(texts: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model with backoff on all texts and return the cost of each 4-gram's last symbol."""
    counts_by_order = [
        compute_bucket_counts(texts, _extract_ngrams, 2 ** (_BITS * _ORDER)).reshape(
            (2**_BITS,) * _ORDER
        )
    ]
    while counts_by_order[0].ndim > 1:
        counts_by_order.insert(0, counts_by_order[0].sum(axis=0))
    probability = 2.0**-_BITS
    for counts in counts_by_order:
        probability = (counts + _BACKOFF_COUNT * probability) / (
            counts.sum(axis=-1, keepdims=True) + _BACKOFF_COUNT
        )
    return -np.log(probability).astype(np.float32).ravel()


class Decoder:
    """Deobfuscates texts using the n-gram costs from :func:`fit_character_model`."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs
        self.remembered = lru_cache(_REMEMBERED_STRETCHES)(self._cheapest_reading)

    def decode(self, span: bytes) -> bytes:
        """Return the most likely decoding of a lowercase span."""
        return (
            self.remembered(span)
            if len(span) <= _LONGEST_REMEMBERED
            else self._cheapest_reading(span)
        )

    def restore(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the texts with each span that has a lower-cost decoding replaced by that decoding, in lowercase."""
        words = split_words(texts, lower=True)
        span_starts, span_stops = self._doubtful_stretches(words)
        rows = np.searchsorted(words.bounds, span_starts, "right") - 1
        offsets = (
            words.starts[span_starts]
            - 1
            - sizes_to_bounds([len(text) + 1 for text in texts])[rows]
        )
        parts = [[] for _ in texts]
        cursors = [0] * len(texts)
        for row, offset, span in zip(
            rows.tolist(),
            offsets.tolist(),
            words.passages(span_starts, span_stops),
            strict=True,
        ):
            if (decoded := self.decode(span)) != span:
                parts[row] += texts[row][cursors[row] : offset], decoded
                cursors[row] = offset + len(span)
        return [
            b"".join([*head, text[start:]])
            for head, text, start in zip(parts, texts, cursors, strict=True)
        ]

    def _doubtful_stretches(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Find word ranges that look obfuscated: homoglyphs, separators, repeats or consecutive single characters.

        A space between letters is flagged only if it is sufficiently unlikely under the language model. Plain numbers
        and punctuation are left as written.
        """
        data = np.frombuffer(words.data, np.uint8)
        is_letter, is_homoglyph, is_digit, is_word_byte, is_separator = (
            np.frombuffer(words.data.translate(table), bool)
            for table in (
                _LETTER_TABLE,
                _HOMOGLYPH_TABLE,
                _DIGIT_TABLE,
                _WORD_BYTE_TABLE,
                _SEPARATOR_TABLE,
            )
        )
        is_flagged = (
            is_homoglyph[:-1]
            | is_separator[:-1] & (data[:-1] > ord(" ")) & is_word_byte[1:]
        )
        repeats = np.flatnonzero(is_letter[:-1] & (data[:-1] == data[1:]))
        is_flagged[repeats] |= (data[repeats + 2] == data[repeats]) | (
            self._gain_without(data, repeats, 2) > _REPEAT_COST
        )
        flagged_words = np.unique(_find_word_indices(words, np.flatnonzero(is_flagged)))
        has_letter, has_digit, has_word_byte = (
            _any_marked_in_spans(
                mask, words.starts[flagged_words], words.ends[flagged_words]
            )
            for mask in (is_letter, is_digit, is_word_byte)
        )
        is_candidate = np.zeros(len(words.starts), bool)
        is_candidate[flagged_words] = has_letter | has_word_byte & ~has_digit

        # Treat inner apostrophes as part of the word, so the "s" in "it's" does not count as a single character.
        in_word = is_word_byte.copy()
        in_word[1:-1] |= is_word_byte[:-2] & (data[1:-1] == ord("'")) & is_word_byte[2:]
        single_chars = (
            np.flatnonzero(
                (is_letter | is_homoglyph & ~is_separator)[1:-1]
                & ~in_word[:-2]
                & ~in_word[2:]
            )
            + 1
        )
        pair_indices = np.flatnonzero(
            ~_any_marked_in_spans(
                ~is_separator, single_chars[:-1] + 1, single_chars[1:]
            )
        )
        left = single_chars[pair_indices]
        right = single_chars[pair_indices + 1]
        run_lengths = np.diff(
            find_run_bounds(pair_indices - np.arange(len(pair_indices)))
        )
        is_spelled_out = (
            np.repeat(run_lengths >= 2, run_lengths)
            | is_letter[left]
            | is_letter[right]
        )
        left_words = _find_word_indices(words, left[is_spelled_out])
        right_words = _find_word_indices(words, right[is_spelled_out])
        spaces = (
            np.flatnonzero((data[1:-1] == ord(" ")) & is_letter[:-2] & is_letter[2:])
            + 1
        )
        splits = spaces[self._gain_without(data, spaces, _ORDER - 1) > _SPLIT_COST]
        continuations = np.append(
            concat_ranges(left_words + 1, right_words - left_words),
            _find_word_indices(words, splits + 1),
        )
        is_candidate[continuations - 1] = is_candidate[continuations] = True
        candidates = np.flatnonzero(is_candidate)
        return np.setdiff1d(candidates, continuations), np.setdiff1d(
            candidates + 1, continuations
        )

    def _gain_without(
        self, data: np.ndarray, positions: np.ndarray, context_size: int
    ) -> np.ndarray:
        """Return the language model cost saved by deleting each byte, given ``context_size`` preceding bytes."""
        windows = data.take(
            np.arange(-context_size, _ORDER)[:, None] + positions, mode="clip"
        )
        symbols = np.frombuffer(
            windows.tobytes().translate(_SYMBOL_TABLE), np.uint8
        ).reshape(windows.shape)
        after_deletion = np.delete(symbols, context_size, axis=0)
        return self.costs[_encode_ngrams(symbols)].sum(axis=0) - self.costs[
            _encode_ngrams(after_deletion)
        ].sum(axis=0)

    def _cheapest_reading(self, span: bytes) -> bytes:
        """Run Viterbi decoding, keeping only the lowest-cost path for each three-symbol context."""
        costs = memoryview(self.costs)
        paths = {
            _SYMBOL_TABLE[ord("e")] << 2 * _BITS
            | _SIGN << _BITS
            | _BOUNDARY: (0.0, None)
        }
        # Exclude trailing punctuation from the language model score, so an unseen "good!" does not lose to "goodi".
        punctuation_start = len(list(groupby(span.rstrip(_CLOSING_PUNCTUATION))))
        for index, candidates in enumerate([*_build_lattice(span), [(b" ", 0.0)]]):
            next_paths = {}
            for candidate, channel_cost in candidates:
                symbols = candidate.translate(
                    _SYMBOL_TABLE,
                    _CLOSING_PUNCTUATION if index >= punctuation_start else b"",
                )
                for context, (cost, path) in paths.items():
                    cost += channel_cost
                    for symbol in symbols:
                        cost += costs[ngram := context << _BITS | symbol]
                        context = ngram & _CONTEXT_MASK
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = cost, (path, candidate)
            paths = next_paths
        path = min(paths.values(), key=lambda entry: entry[0])[1]
        segments = []
        while path := path[0]:
            segments.append(path[1])
        return b"".join(reversed(segments))


def _find_word_indices(words: WordSpans, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.starts, positions, "right") - 1


def _any_marked_in_spans(
    mask: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return whether ``mask`` is true anywhere in each span. Spans must be in ascending order."""
    return np.logical_or.reduceat(mask, np.column_stack([starts, ends]).ravel())[
        ::2
    ] & (starts < ends)


def _build_lattice(span: bytes) -> Iterator[list[tuple[bytes, float]]]:
    """Yield the candidate decodings and their channel costs for each run of identical characters."""
    runs = [(byte, len(list(run))) for byte, run in groupby(span)]
    for index, (byte, length) in enumerate(runs):
        char = chr(byte)
        candidates = [
            (
                bytes([byte]) * length,
                length * _CLASS_EMISSION_COSTS.get(_SYMBOL_TABLE[byte], 0.0),
            )
        ]
        if _LETTER_TABLE[byte]:
            candidates += [
                (bytes([byte]) * count, _REPEAT_COST)
                for count in (1, 2)
                if count < length
            ]
        for letter in HOMOGLYPHS.get(char, ""):
            for count in range(1, min(length, 2) + 1):
                candidates.append(
                    (
                        letter.encode() * count,
                        _SUBSTITUTION_COST * count + _REPEAT_COST * (count < length),
                    )
                )
        if char in SEPARATOR_CHARS and 0 < index < len(runs) - 1:
            sides = runs[max(index - 2, 0) : index], runs[index + 1 : index + 3]
            borders_word = any(
                sum(not _SEPARATOR_TABLE[neighbor] for neighbor, _ in side) == 2
                for side in sides
            )
            is_split = char.isspace() and any(
                sum(_LETTER_TABLE[neighbor] for neighbor, _ in side) == 2
                for side in sides
            )
            candidates.append((b"", _SPLIT_COST if is_split else _SEPARATOR_COST))
            # A separator that is not between single characters may be a word boundary. Allow decoding it as a space,
            # since merging the two words would hide one of them.
            if borders_word and not char.isspace():
                candidates.append((b" ", _SEPARATOR_COST))
        yield candidates


def _extract_ngrams(texts: list[bytes]) -> np.ndarray:
    return _encode_ngrams(
        np.frombuffer(
            b"   ".join([b"", *texts, b""]).translate(_SYMBOL_TABLE), np.uint8
        )
    )


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    bigrams = symbols[:-1].astype(np.int32) << _BITS | symbols[1:]
    return bigrams[:-2] << 2 * _BITS | bigrams[2:]
