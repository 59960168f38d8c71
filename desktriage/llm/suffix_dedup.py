"""Exact substring deduplication using a sparse suffix array ranked by distributed prefix doubling.

Keeping a suffix for every byte would take many times the corpus size in each step, so only suffixes at minimizers are
ranked: the positions whose next bytes have the lowest hash in a sliding window. Minimizers depend only on nearby bytes,
so equal strings are sampled at the same positions. They split a text into phrases, and a suffix's initial rank
identifies its first phrase. Each step shuffles and sorts pairs of a suffix's rank and the rank 1, 2, 4, ... phrases
ahead. Only ties matter, so the new rank is a hash of the pair, which avoids a count across partitions. A suffix exits
the loop once it is unique or another doubling could exceed the length threshold. :mod:`desktriage.llm.repeats` then
finds the byte-exact extent of the matches between suffixes that are still tied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from desktriage.llm.arrays import (
    sizes_to_bounds,
    combine,
    sliding_uint64,
    mix64,
    find_run_bounds,
)
from desktriage.llm.batches import (
    Columns,
    map_batches,
    pack_binary_column,
    split_batches,
    iter_text_chunks,
    unpack_binary_column,
)
from desktriage.llm.corpus import get_corpus_size, prepare_texts
from desktriage.llm.repeats import (
    BLOCK_FIELDS,
    MAX_WINDOW_WIDTH,
    WINDOW_CHUNK_BYTES,
    compare_blocks,
    iter_covered_spans,
    hash_block_extents,
    iter_gaps,
    repeated_windows,
)
from desktriage.llm.scratch import store, stores_result
from desktriage.llm.shards import (
    PACKET_SCHEMA,
    KeyedRecordBatches,
    ShardPartitioner,
    ensure_deterministic_order,
    make_records,
)

# A suffix represents the windows whose first minimizer it is, and ``key`` is its rank. ``sure`` counts its phrases that
# fit in any such window, wherever it starts; ``needed`` counts those that fit in every window it represents here.
_SUFFIX_DTYPE = np.dtype(
    [*BLOCK_FIELDS, ("phrase", "<i4"), ("sure", "<u2"), ("needed", "<u2")]
)
_GRAM_BYTES = 8
_FINISHED_PER_ROW = 128

# Polynomial hashes modulo 2^64 can collide on long periodic strings, so each window is hashed in pieces.
_BASE, _PIECE_BYTES = 0x9E3779B97F4A7C13, 256


def remove_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the input.

    Texts are encoded as UTF-8. Substrings never cross documents but may overlap their duplicates. All occurrences are removed.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` ``(start, stop)`` and the ``kept`` bytes of every document.
    Cuts may fall inside a character. Null text is treated as empty. See :mod:`desktriage.llm` for edge-case rows.
    """
    if not 3 * _GRAM_BYTES <= length <= MAX_WINDOW_WIDTH:
        raise ValueError(
            f"length must be from {3 * _GRAM_BYTES} to {MAX_WINDOW_WIDTH}."
        )
    texts = prepare_texts(docs)
    repeats = repeated_windows(
        _compare_tied_suffixes(texts, length), texts, partial(_hash_substrings, length)
    )
    with_repeats = texts.join(repeats, "doc_id", "left")
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    return map_batches(with_repeats, partial(_remove_duplicate_spans, length), schema)


@stores_result
def _compare_tied_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Run prefix doubling until no suffixes remain. Each step stores its rank pairs, and finished suffixes with a null shard."""
    shards = ShardPartitioner(
        _SUFFIX_DTYPE, 2 * get_corpus_size(texts)[1] // _minimizer_window_size(length)
    )
    ranked = map_batches(
        ensure_deterministic_order(texts),
        lambda batches: shards.by_key(_emit_sampled_suffixes(length, batches)),
        PACKET_SCHEMA,
    )
    offset, finished_dfs = 1, []
    while not finished_dfs or not ranked.isEmpty():
        step_df = store(
            shards.map(
                shards.ties_by_document(ranked),
                partial(_run_doubling_step, shards, offset),
                PACKET_SCHEMA,
            ),
            "suffixes",
        )
        finished_dfs.append(step_df.where(F.isnull("shard")))
        ranked = step_df.where(F.isnotnull("shard"))
        offset = 2 * offset
    return compare_blocks(
        reduce(DataFrame.union, finished_dfs), _suffixes_to_blocks, shards
    )


def _run_doubling_step(
    shards: ShardPartitioner, offset: int, documents: Iterator[np.ndarray]
) -> Iterator[Columns]:
    for _, suffixes in shards.deliveries(map(partial(_pair_ranks, offset), documents)):
        past_threshold = suffixes["sure"] < 2 * offset
        finished = suffixes.compress(past_threshold)
        pairs = suffixes.compress(~past_threshold)
        bounds = find_run_bounds(np.arange(len(finished)) // _FINISHED_PER_ROW)
        yield [None] * (len(bounds) - 1), pack_binary_column(finished, bounds)
        yield from shards.by_key([(pairs["key"], pairs)])


def _pair_ranks(offset: int, tied: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each suffix tied on ``offset`` phrases with the one ``offset`` phrases ahead. A suffix with no partner is unique."""
    suffixes = tied.take(np.lexsort((tied["phrase"], tied["doc_id"])))
    run_bounds = find_run_bounds(
        suffixes["doc_id"], suffixes["phrase"] - np.arange(len(suffixes))
    )
    n_tied_ahead = np.repeat(run_bounds[1:], np.diff(run_bounds)) - np.arange(
        len(suffixes)
    )
    if offset == 1:
        # A window that contains a unique phrase is itself unique.
        suffixes["n_windows"][n_tied_ahead < suffixes["needed"]] = 0
    past_threshold = suffixes["sure"] < 2 * offset
    paired_idx = np.flatnonzero(~past_threshold & (n_tied_ahead > offset))
    suffixes["key"][paired_idx] = combine(
        suffixes["key"][paired_idx], suffixes["key"][paired_idx + offset]
    )
    suffixes = suffixes.compress(
        np.where(past_threshold, suffixes["n_windows"] > 0, n_tied_ahead > offset)
    )
    return suffixes["key"], suffixes


def _suffixes_to_blocks(batches: Iterator[pa.RecordBatch]) -> KeyedRecordBatches:
    for batch in split_batches(batches, column="records"):
        suffixes = unpack_binary_column(batch["records"], _SUFFIX_DTYPE)[0]
        yield suffixes["key"], suffixes


def _minimizer_window_size(length: int) -> int:
    """Return the number of consecutive positions from which each minimizer is selected."""
    return length // 3


class _SubstringHasher:
    """Hashes any substring of eight or more bytes in constant time, as a polynomial over its n-gram hashes."""

    def __init__(self, texts: list[bytes]):
        self.bounds = sizes_to_bounds(list(map(len, texts)))
        self.grams = mix64(~sliding_uint64(b"".join(texts)))
        powers, self.inverse_powers = (
            np.full(len(self.grams), base, np.uint64).cumprod()
            for base in (_BASE, pow(_BASE, -1, 2**64))
        )
        self.sums = np.zeros(len(self.grams) + 1, np.uint64)
        np.cumsum(self.grams * powers, out=self.sums[1:])

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix64(
            (self.sums[stops - _GRAM_BYTES + 1] - self.sums[starts])
            * self.inverse_powers[starts]
        )

    def windows(self, length: int, starts: np.ndarray) -> np.ndarray:
        piece_size = min(length, _PIECE_BYTES)
        offsets = [*range(0, length - piece_size, piece_size), length - piece_size]
        return reduce(
            combine,
            (
                self.between(starts + offset, starts + offset + piece_size)
                for offset in offsets
            ),
        )

    def minimizers(self, window_size: int) -> np.ndarray:
        """For each position, return the leftmost position with the lowest hash among the next ``window_size``."""
        min_keys = self.grams << 32 | np.arange(len(self.grams), dtype=np.uint64)
        covered = 1
        while step := min(covered, window_size - covered):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            covered = covered + step
        return min_keys.astype(np.uint32)


def _hash_substrings(length: int, texts: list[bytes]) -> tuple[Callable, np.ndarray]:
    hasher = _SubstringHasher(texts)
    return partial(hasher.windows, length), hasher.bounds


def _emit_sampled_suffixes(
    length: int, batches: Iterator[pa.RecordBatch]
) -> KeyedRecordBatches:
    # Hash each phrase together with the bytes that follow it, so that short phrases rarely match by chance.
    window_size = _minimizer_window_size(length)
    lookahead = max(_GRAM_BYTES, length // 8)
    last_window_offset = length - window_size + 1 - lookahead
    for doc_ids, texts in iter_text_chunks(batches, WINDOW_CHUNK_BYTES):
        hasher = _SubstringHasher([*texts, bytes(length)])
        bounds = hasher.bounds
        minimizers = hasher.minimizers(window_size)
        run_bounds = find_run_bounds(minimizers)
        block_starts = np.sort(np.append(run_bounds, bounds))
        block_starts = block_starts[:-1][
            (block_starts[:-1] < block_starts[1:]) & (block_starts[:-1] < bounds[-2])
        ]
        row_idx = np.searchsorted(bounds, block_starts, "right") - 1
        phrase_idx = np.searchsorted(run_bounds, block_starts, "right")
        start = minimizers[block_starts].astype(np.int64)
        stop = minimizers[run_bounds[phrase_idx]].astype(np.int64) + lookahead
        # The last suffixes of a text represent no windows; they only supply ranks for earlier suffixes to pair with.
        n_windows = (
            np.minimum(run_bounds[phrase_idx], bounds[row_idx + 1] - length + 1)
            - block_starts
        ).clip(0)
        suffixes = make_records(
            _SUFFIX_DTYPE,
            key=hasher.between(start, stop),
            extent=hash_block_extents(
                partial(hasher.windows, length), block_starts, n_windows
            ),
            doc_id=doc_ids[row_idx],
            first=block_starts - bounds[row_idx],
            n_windows=n_windows,
            phrase=phrase_idx - np.searchsorted(run_bounds, bounds, "right")[row_idx],
            sure=np.searchsorted(
                run_bounds, start - window_size + 1 + last_window_offset, "right"
            )
            - phrase_idx,
            needed=np.where(
                n_windows,
                np.searchsorted(run_bounds, block_starts + last_window_offset, "right")
                - phrase_idx,
                MAX_WINDOW_WIDTH,
            ),
        ).compress(stop <= bounds[row_idx + 1])
        yield suffixes["key"], suffixes


def _remove_duplicate_spans(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in split_batches(batches):
        texts, spans = batch["text"].to_pylist(), list(
            iter_covered_spans(batch["repeats"], length)
        )
        deduplicated = [
            b"".join(text[gap] for gap in iter_gaps(removed_spans))
            for text, removed_spans in zip(texts, spans, strict=True)
        ]
        yield batch["doc_id"], list(map(len, texts)), spans, deduplicated
