"""Encode texts with two tokenizers whose tokens map to raw bytes, so that their token offsets can be compared."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from desktriage.llm.arrays import sizes_to_bounds

# Byte-level vocabularies map these bytes to themselves, and all others, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPACE_MARKER = "▁"

# Matches a single space, unless the next byte could start a UTF-8 whitespace character.
_WORD_START = re.compile(rb" (?<=[^ ] )(?=[^\x00-\x20\xC2\xE1-\xE3])")
_PROBE_TEXT = "It's  a test of the words, isn't it?\n \tYes:\n 12.5 über-Words   (ok) . . . ".encode()
_WORDS_PER_CALL = 512
_MAX_CACHE_BYTES = 2**26
_BYTES_PER_CACHE_ENTRY = 160


class Vocabulary(NamedTuple):
    """The bytes of each token id, and a batch encoding function that prepends a space to each text."""

    spellings: list[bytes]
    encode: Callable[[list[str]], list[list[int]]]


def load_vocabulary(definition: bytes) -> Vocabulary:
    """Load a byte-level tokenizer's JSON or a SentencePiece model. Special tokens are treated as plain text."""
    return (
        _load_byte_level(definition)
        if definition.startswith(b"{")
        else _load_sentencepiece(definition)
    )


def _load_byte_level(definition: bytes) -> Vocabulary:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Disable the library's word cache: it outlives the tokenizer, so a worker would leak one per task.
    tokenizer.model._resize_cache(0)
    char_to_byte = dict(
        enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), start=0x100)
    )
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )

    def encode(texts: list[str]) -> list[list[int]]:
        encoding = tokenizer.encode(
            [f" {text}" for text in texts],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = encoding.ids
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1))
        return [ids[start:stop] for start, stop in pairwise(offsets.tolist())]

    return Vocabulary(
        [
            token.translate(char_to_byte).encode("latin-1", "replace")
            for token in tokens
        ],
        encode,
    )


def _load_sentencepiece(model_proto: bytes) -> Vocabulary:
    processor = SentencePieceProcessor(model_proto=model_proto)
    pieces = enumerate(processor.id_to_piece(list(range(len(processor)))))
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )
        for token_id, piece in pieces
    ]
    return Vocabulary(token_bytes, lambda texts: processor.encode(texts, num_threads=1))


class PairEncoder:
    """Encodes texts with two vocabularies. A text that is empty, or fails to round-trip in either, gets no tokens.

    With ``by_word``, each distinct word is encoded once and stored in a size-bounded cache. This is several times
    faster, and gives the same ids as long as no token spans a word boundary, which is checked on a probe text.
    """

    def __init__(self, definitions: Sequence[bytes], by_word: bool):
        self.first, self.second = vocabularies = [
            load_vocabulary(definition) for definition in definitions
        ]
        self.token_sizes = [
            np.array(list(map(len, vocabulary.spellings)))
            for vocabulary in vocabularies
        ]
        self._known: dict[bytes, bytes] = {}
        self._remembered, self._by_word = 0, False
        expected = self([_PROBE_TEXT])
        self._by_word = by_word
        if not all(
            np.array_equal(a[0], b[0])
            for a, b in zip(expected, self([_PROBE_TEXT]), strict=True)
        ):
            raise ValueError(
                "These tokenizers give other ids when they are applied word by word."
            )

    def __call__(self, texts: Sequence[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the concatenated token ids and the per-text offsets for each vocabulary."""
        if self._remembered > _MAX_CACHE_BYTES:
            self._known, self._remembered = {}, 0
        segments_by_text = [
            _WORD_START.split(text) if self._by_word else [text] for text in texts
        ]
        cache_misses = list(
            set(chain.from_iterable(segments_by_text)).difference(self._known)
        )
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            self._learn(cache_misses[start : start + _WORDS_PER_CALL])
        cached_ids = (
            list(map(self._known.__getitem__, segments))
            for segments in segments_by_text
        )
        encoded = [b"".join(parts) if all(parts) else b"" for parts in cached_ids]
        ids = np.frombuffer(b"".join(encoded), np.intc)
        offsets = sizes_to_bounds(list(map(len, encoded))) // ids.itemsize
        first_idx = np.flatnonzero(ids >= 0)
        second_idx = np.flatnonzero(ids < 0)
        return [
            (ids[first_idx], first_idx.searchsorted(offsets)),
            (~ids[second_idx], second_idx.searchsorted(offsets)),
        ]

    def _learn(self, segments: list[bytes]) -> None:
        """Encode and cache each segment.

        An entry holds the first vocabulary's ids followed by the bitwise complements of the second's. It is empty if
        the segment does not round-trip.
        """
        texts = [segment.decode(errors="replace") for segment in segments]
        decode_first = self.first.spellings.__getitem__
        decode_second = self.second.spellings.__getitem__
        for segment, first, second in zip(
            segments, self.first.encode(texts), self.second.encode(texts), strict=True
        ):
            round_trips = (
                b"".join(map(decode_first, first))
                == b"".join(map(decode_second, second))
                == b" " + segment
            )
            self._known[segment] = ids = (
                array("i", first + [~id_ for id_ in second]).tobytes()
                if round_trips
                else b""
            )
            self._remembered += len(segment) + len(ids) + _BYTES_PER_CACHE_ENTRY
