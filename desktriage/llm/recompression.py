"""Word-level substring deduplication using recompression (Jeż, 2015).

Each step compresses the text by replacing either every run of one symbol, or every pair of a left and a right symbol,
with a new symbol. A symbol's ID is a hash of what it replaces, and its side is a hash of its ID, so all tasks agree on
both without shuffling a dictionary. Identical passages therefore compress to the same symbols, except at their
boundaries. Tracking the boundaries through the steps gives each window an interior shared by all its occurrences. The
longest interior symbol is the window's anchor, and only windows whose anchor occurs more than once are verified by
:mod:`desktriage.llm.repeats`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from desktriage.llm.arrays import (
    sizes_to_bounds,
    combine,
    hash_windows,
    mix64,
    concat_ranges,
    find_run_bounds,
    split_words,
)
from desktriage.llm.batches import Columns, map_batches, split_batches, iter_text_chunks
from desktriage.llm.corpus import get_corpus_size, prepare_texts
from desktriage.llm.repeats import (
    BLOCK_FIELDS,
    MAX_WINDOW_WIDTH,
    compare_blocks,
    iter_covered_spans,
    hash_block_extents,
    iter_gaps,
    repeated_windows,
)
from desktriage.llm.scratch import store
from desktriage.llm.shards import (
    KeyedRecordBatches,
    ShardPartitioner,
    ensure_deterministic_order,
    make_records,
)

_BLOCK_DTYPE = np.dtype(BLOCK_FIELDS)
# Estimates used only to size shards: blocks starting within one window length, and bytes per word.
_BLOCKS_PER_WINDOW, _BYTES_PER_WORD = 4, 6


class _RecompressionStep(NamedTuple):
    """The result of one recompression step.

    ``names`` holds the new symbol IDs. The masks flag which input symbols start a new symbol (``opens``), and which
    could merge with the previous or next symbol.
    """

    names: np.ndarray
    opens: np.ndarray
    may_join_previous: np.ndarray
    may_join_next: np.ndarray


def remove_repeated_words(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs elsewhere in the input.

    Words are split on ASCII whitespace and compared without normalization. Windows never cross document boundaries,
    but may overlap their duplicates. All occurrences are removed, including the first.

    Returns one row per document with ``doc_id``, ``n_words``, the removed ``spans`` as ``(start, stop)`` word offsets,
    and ``text``, the remaining words joined by single spaces. A null text has no words. See :mod:`desktriage.llm` for
    how edge-case rows are handled.
    """
    if not 1 <= window <= MAX_WINDOW_WIDTH:
        raise ValueError(f"window must be from 1 to {MAX_WINDOW_WIDTH}.")
    texts = prepare_texts(docs)
    partitioner = ShardPartitioner(
        _BLOCK_DTYPE,
        _BLOCKS_PER_WINDOW * get_corpus_size(texts)[1] // (_BYTES_PER_WORD * window),
    )
    compared_df = store(
        compare_blocks(
            ensure_deterministic_order(texts),
            partial(_emit_window_blocks, window),
            partitioner,
        ),
        "blocks",
    )
    with_repeats_df = texts.join(
        repeated_windows(compared_df, texts, partial(_hash_passages, window)),
        "doc_id",
        "left",
    )
    schema = "doc_id long, n_words long, spans array<struct<start: long, stop: long>>, text binary"
    return map_batches(
        with_repeats_df, partial(_remove_repeated_spans, window), schema
    ).withColumn("text", F.col("text").cast("string"))


def select_interior_symbols(
    word_hashes: np.ndarray, window_starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ID and starting word offset of each window's anchor symbol. ``window_starts`` must be ascending.

    If a step would leave a window's interior empty, as in a long run, its anchor is selected before that step.
    """
    anchor_symbols = np.empty(len(window_starts), np.uint64)
    anchor_starts = np.empty(len(window_starts), np.int64)
    symbols, symbol_starts = word_hashes, np.arange(len(word_hashes) + 1)
    pending, low, high = (
        np.arange(len(window_starts)),
        window_starts,
        window_starts + window,
    )

    def assign_anchors(selection: np.ndarray | slice) -> None:
        longest = _find_longest_symbols(
            symbols, np.diff(symbol_starts), low[selection], high[selection]
        )
        anchor_symbols[pending[selection]], anchor_starts[pending[selection]] = (
            symbols[longest],
            symbol_starts[longest],
        )

    for step_index in range(_count_steps(window)):
        step = (
            _compress_pairs(symbols, step_index)
            if step_index % 3
            else _compress_runs(symbols)
        )
        new_positions = np.cumsum(step.opens)
        new_low = (new_positions - 1 + step.may_join_previous)[low]
        new_high = (new_positions - step.may_join_next)[high - 1]
        if (is_empty := new_low >= new_high).any():
            assign_anchors(is_empty)
            pending, new_low, new_high = (
                pending[~is_empty],
                new_low[~is_empty],
                new_high[~is_empty],
            )
        symbols, symbol_starts, low, high = (
            step.names,
            symbol_starts[np.append(step.opens, True)],
            new_low,
            new_high,
        )
    assign_anchors(slice(None))
    return anchor_symbols, anchor_starts


def _count_steps(window: int) -> int:
    """Return the number of steps that leaves a window with about seven interior symbols.

    Pair compression removes one boundary symbol and a quarter of the rest.
    """
    n_steps, interior_size = 0, window
    while (
        interior_size := (
            (interior_size - 1) * 3 / 4 if n_steps % 3 else interior_size - 2
        )
    ) >= 7:
        n_steps += 1
    return n_steps


def _compress_runs(symbols: np.ndarray) -> _RecompressionStep:
    run_bounds = find_run_bounds(symbols)
    is_start = np.zeros(len(symbols), bool)
    new_symbols = symbols[run_bounds[:-1]]
    run_lengths = np.diff(run_bounds)
    is_start[run_bounds[:-1]] = True
    long_runs = np.flatnonzero(run_lengths > 1)
    new_symbols[long_runs] = combine(new_symbols[long_runs], run_lengths[long_runs])
    may_join = np.ones(len(symbols), bool)
    return _RecompressionStep(new_symbols, is_start, may_join, may_join)


def _compress_pairs(symbols: np.ndarray, seed: int) -> _RecompressionStep:
    is_left = mix64(symbols + np.uint64(seed)).view(np.int64) < 0
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    is_start = np.ones(len(symbols), bool)
    new_symbols = symbols.copy()
    is_start[pair_starts + 1] = False
    new_symbols[pair_starts] = combine(symbols[pair_starts], symbols[pair_starts + 1])
    return _RecompressionStep(new_symbols[is_start], is_start, ~is_left, is_left)


def _find_longest_symbols(
    symbols: np.ndarray, lengths: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the index of the longest symbol in each range, breaking ties by symbol ID and then by highest index."""
    scores = (
        lengths.clip(0, 255).astype(np.uint64) << 56
        | symbols >> 40 << 32
        | np.arange(len(symbols), dtype=np.uint64)
    )
    run_bounds = find_run_bounds(low, high)
    low, sizes = low[run_bounds[:-1]], (high - low)[run_bounds[:-1]]
    max_scores = np.maximum.reduceat(
        scores[concat_ranges(low, sizes)], sizes_to_bounds(sizes)[:-1]
    )
    return np.repeat(max_scores.astype(np.uint32), np.diff(run_bounds))


def _hash_passages(window: int, texts: list[bytes]) -> tuple[Callable, np.ndarray]:
    words = split_words(texts)
    return hash_windows(words.hashes(), window).take, words.bounds


def _emit_window_blocks(
    window: int, batches: Iterator[pa.RecordBatch]
) -> KeyedRecordBatches:
    """Emit one record per block of consecutive windows that share an anchor symbol."""
    for doc_ids, texts in iter_text_chunks(batches):
        words = split_words(texts)
        word_hashes = words.hashes()
        starts = concat_ranges(
            words.bounds[:-1], np.maximum(np.diff(words.bounds) - window + 1, 0)
        )
        anchor_symbols, anchor_starts = select_interior_symbols(
            word_hashes, starts, window
        )
        block_bounds = find_run_bounds(anchor_symbols, anchor_starts)
        keys = anchor_symbols[block_bounds[:-1]]
        starts = starts[block_bounds[:-1]]
        n_windows = np.diff(block_bounds)
        row_indices = np.searchsorted(words.bounds, starts, "right") - 1
        extent_hashes = hash_block_extents(
            hash_windows(word_hashes, window).take, starts, n_windows
        )
        yield keys, make_records(
            _BLOCK_DTYPE,
            key=keys,
            extent=extent_hashes,
            doc_id=doc_ids[row_indices],
            first=starts - words.bounds[row_indices],
            n_windows=n_windows,
        )


def _remove_repeated_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in split_batches(batches):
        doc_words, spans = [text.split() for text in batch["text"].to_pylist()], list(
            iter_covered_spans(batch["repeats"], window)
        )
        deduplicated_texts = [
            b" ".join(
                filter(
                    None, (b" ".join(words[gap]) for gap in iter_gaps(removed_spans))
                )
            )
            for words, removed_spans in zip(doc_words, spans, strict=True)
        ]
        yield batch["doc_id"], list(map(len, doc_words)), spans, deduplicated_texts
