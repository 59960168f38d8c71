"""Tokenize documents and split the token ids into chunks that fit in a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from desktriage.llm.arrays import (
    sizes_to_bounds,
    build_byte_class_table,
    hash_spans,
    concat_ranges,
    split_words,
)
from desktriage.llm.batches import Columns, TextChunks, map_texts, pack_binary_column

TOKEN_TYPE = np.dtype("<u4")

_IS_LETTER = np.frombuffer(build_byte_class_table("[A-Za-z]"), bool)
_IS_CLOSING_PUNCTUATION = np.frombuffer(build_byte_class_table("[.,;:!?]"), bool)
_SEPARATOR = b" \x01 "
_WORDS_PER_CALL = 48
_MEMORY_SLOTS = 2**21
_MEMORY_IDS = 2**23
_PROBE_TEXT = "It's  a test, isn't it?\n\tYes: 12.5 über-Words (ok). \x01".encode()


def tokenize_into_chunks(
    texts: DataFrame, tokenizer_file: str, end_id: int, length: int, by_word: bool
) -> DataFrame:
    """Tokenize each ``(doc_id, text)`` row in full, append ``end_id``, and split into chunks of at most ``length`` ids.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, which is packed as little-endian uint32.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = _load_tokenizer(definition)
    if by_word and _WordEncoder(tokenizer)([_PROBE_TEXT])[0].tolist() != _ids(
        tokenizer, _PROBE_TEXT
    ):
        raise ValueError(
            f"The tokenizer in {tokenizer_file} gives other ids when it is applied word by word."
        )
    tokenize_fn = partial(
        _tokenize_partition,
        texts.sparkSession.sparkContext.broadcast(definition),
        end_id,
        length,
        by_word,
    )
    return map_texts(
        texts,
        tokenize_fn,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _tokenize_partition(
    definition: Broadcast, end_id: int, length: int, by_word: bool, chunks: TextChunks
) -> Iterator[Columns]:
    encode = None
    for doc_ids, texts in chunks:
        if encode is None:
            tokenizer = _load_tokenizer(definition.value)
            encode = (
                _WordEncoder(tokenizer)
                if by_word
                else partial(_encode_texts, tokenizer)
            )
        ids, bounds = encode(texts)
        ids = np.insert(ids, bounds[1:], end_id)
        token_counts = np.diff(bounds) + 1
        n_chunks = -(-token_counts // length)
        starts = length * concat_ranges(0, n_chunks)
        doc_tokens = np.repeat(token_counts, n_chunks)
        sizes = np.minimum(doc_tokens - starts, length)
        yield np.repeat(
            doc_ids, n_chunks
        ), starts, sizes, doc_tokens, pack_binary_column(ids, sizes_to_bounds(sizes))


def _load_tokenizer(definition: str) -> Tokenizer:
    # Spark gives each task one core, so the library's own threads would only contend for it.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ids(tokenizer: Tokenizer, text: bytes) -> list[int]:
    return tokenizer.encode_batch_fast(
        [text.decode(errors="replace")], add_special_tokens=False
    )[0].ids


def _encode_texts(
    tokenizer: Tokenizer, texts: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the bounds that delimit each text."""
    ids = [_ids(tokenizer, text) for text in texts]
    return np.fromiter(chain.from_iterable(ids), TOKEN_TYPE), sizes_to_bounds(
        list(map(len, ids))
    )


class _WordEncoder:
    """Encodes texts word by word, caching the token ids in a fixed-size table keyed by a 64-bit hash of the word.

    Each word has two candidate slots and evicts another word if both are occupied.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.separator = _ids(tokenizer, _SEPARATOR)
        self.hashes = np.zeros(_MEMORY_SLOTS, np.uint64)
        self.places = np.zeros((_MEMORY_SLOTS, 2), np.int32)
        self.ids = np.empty(_MEMORY_IDS, TOKEN_TYPE)
        self.n_ids = 0

    def __call__(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if self.n_ids > _MEMORY_IDS:
            self.hashes[:], self.n_ids = 0, 0
        data, starts, ends, bounds = self._units(texts)
        hashes = hash_spans(data, starts, ends - starts)
        slots = hashes.view(np.int64) & (_MEMORY_SLOTS - 1)
        cached_hashes = self.hashes[slots]
        collisions = np.flatnonzero((cached_hashes != hashes) & (cached_hashes != 0))
        slots[collisions] = hashes[collisions].view(np.int64) >> 32 & (
            _MEMORY_SLOTS - 1
        )
        cached_hashes[collisions] = self.hashes[slots[collisions]]
        id_spans = self.places.take(slots, axis=0)
        cache_misses = np.flatnonzero(cached_hashes != hashes)

        _, unique_idx, inverse_idx = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        new_idx = cache_misses[unique_idx]
        words = [
            data[start:end]
            for start, end in zip(
                starts[new_idx].tolist(), ends[new_idx].tolist(), strict=True
            )
        ]
        id_spans[cache_misses] = self._learn(words)[inverse_idx]
        new_idx = new_idx[np.unique(slots[new_idx], return_index=True)[1]]
        self.hashes[slots[new_idx]], self.places[slots[new_idx]] = (
            hashes[new_idx],
            id_spans[new_idx],
        )
        return (
            self.ids[concat_ranges(*id_spans.T)],
            sizes_to_bounds(id_spans[:, 1])[bounds],
        )

    @staticmethod
    def _units(
        texts: Sequence[bytes],
    ) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
        """Split texts into words, separating trailing punctuation after a letter to get far fewer distinct words."""
        data, starts, ends, bounds = split_words(texts)
        byte_values = np.frombuffer(data, np.uint8)
        punctuated_idx = np.flatnonzero(
            _IS_CLOSING_PUNCTUATION[byte_values[ends - 1]]
            & _IS_LETTER[byte_values[ends - 2]]
        )
        split_points = ends[punctuated_idx] - 1
        starts = np.insert(starts, punctuated_idx + 1, split_points)
        ends = np.insert(ends, punctuated_idx, split_points)
        return data, starts, ends, bounds + punctuated_idx.searchsorted(bounds)

    def _learn(self, words: list[bytes]) -> np.ndarray:
        """Encode the words, append their ids to the cache, and return each word's offset and token count.

        Per-call overhead dominates, so words are batched with a separator between them, unless a word contains it too.
        """
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        word_batches = [
            _SEPARATOR.join([*words[offset : offset + _WORDS_PER_CALL], b""])
            for offset in batch_starts
        ]
        ids = _encode_texts(self.tokenizer, word_batches)[0]
        stops = np.flatnonzero(np.isin(ids, self.separator))
        starts = np.append(0, stops + 1)[:-1]
        if len(self.separator) != 1 or len(stops) != len(words):
            ids, bounds = _encode_texts(self.tokenizer, words)
            starts, stops = bounds[:-1], bounds[1:]
        write_offset, self.n_ids = self.n_ids, self.n_ids + len(ids)
        if self.n_ids > len(self.ids):
            self.ids = np.resize(self.ids, self.n_ids)
        self.ids[write_offset : self.n_ids] = ids
        return np.column_stack([write_offset + starts, stops - starts])
