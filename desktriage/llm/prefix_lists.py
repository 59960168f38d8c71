"""Candidate generation for the line-level set-similarity join, using posting lists of bounded length.

The first common word of two similar lines is in both of their prefixes, so both appear in that word's posting list.
Within a list, the length, positional and bitmap filters prune nearly all pairs with no false negatives. In a large
corpus even rare words have long lists, so list sizes are counted first to handle skew:

* An oversized list is split on the next common word, repeatedly while it remains oversized. After n splits, that word
  is at most n positions past the prefix (based on Wang, Li and Feng, 2012). Lines too long to enumerate all such words
  stay in the unsplit list.
* A list that is still oversized is marked ``crowded`` and mostly holds near duplicates. Its postings are never
  collected in a single task. They are emitted as one anchor group, which :mod:`desktriage.llm.cells` partitions into
  blocks, and are filtered there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from desktriage.llm.arrays import (
    sizes_to_bounds,
    combine,
    mix64,
    bounds_to_row_indices,
    concat_ranges,
)
from desktriage.llm.batches import (
    Columns,
    map_batches,
    pack_binary_column,
    split_batches,
    slice_by_weight,
    unpack_binary_column,
)
from desktriage.llm.scratch import store
from desktriage.llm.shards import (
    PACKET_SCHEMA,
    KeyedRecordBatches,
    ShardPartitioner,
    make_records,
)
from desktriage.llm.sieves import might_contain, build_bloom_filter

LINE_SKETCH_SCHEMA = "size int, bitmap binary, prefix binary"

# ``rest`` is the maximum word overlap with a line that first co-occurs in this list. It is negated for crowded lists.
_POSTING_DTYPE = np.dtype(
    [
        ("list", "<u4"),
        ("doc_id", "<i8"),
        ("line", "<i4"),
        ("size", "<i4"),
        ("rest", "<i4"),
        ("bitmap", "<u8", 2),
    ]
)
_LOAD_DTYPE = np.dtype([("key", "<u8"), ("load", "<f8")])
_MEMBER_COLUMNS = ("doc_id", "line", "size")

# Maximum number of distinct words for a line to be included in the first, second, ... split of a list.
_SPLIT_SIZE_THRESHOLDS = (160, 44, 29, 24, 19)
# A line appears in several split lists per word, so those lists are weighted by this factor to hit the size limit sooner.
_SPLIT_WEIGHT = 8
_PREFIX_BATCH_BYTES = 2**16
_PAIR_BATCH_SIZE = 2**18


class _PostingEntries(NamedTuple):
    """Posting list ``keys`` built from ``depth`` words each, with the positions of the ``first`` and ``last`` word."""

    keys: np.ndarray
    first: np.ndarray
    last: np.ndarray
    depth: int

    def where(self, selector: np.ndarray | slice) -> _PostingEntries:
        return _PostingEntries(
            self.keys[selector], self.first[selector], self.last[selector], self.depth
        )


class _RoutedEntries(NamedTuple):
    """Entries grouped by posting list status: within the size limit, still oversized, or not yet counted."""

    short: list[_PostingEntries]
    crowded: list[_PostingEntries]
    uncounted: list[_PostingEntries]


class _PrefixBatch:
    """Flattened prefixes for a batch of lines, each extended by one word per split that the line is eligible for."""

    def __init__(self, batch: pa.RecordBatch):
        (words, bounds), sizes = unpack_binary_column(
            batch["prefix"], np.uint32
        ), batch["size"].to_numpy().astype(np.int64)
        self.words = words.astype(np.uint64)
        self.line = bounds_to_row_indices(bounds)
        self.size = sizes[self.line]
        self.rest = self.size - concat_ranges(0, np.diff(bounds))
        self.to_prefix_end = (
            (bounds[1:] - _count_splits(sizes))[self.line] - 1 - np.arange(len(words))
        )

    def route(self, overfull: Sequence[Broadcast], least: Fraction) -> _RoutedEntries:
        """Route each prefix word through ``overfull``, which holds one Bloom filter of oversized lists per split level.

        A line that could match lines on either side of a split's size limit is both retained in the current list and
        added to the split lists.
        """
        prefix_positions = np.flatnonzero(self.to_prefix_end >= 0)
        active = _PostingEntries(
            self.words[prefix_positions], prefix_positions, prefix_positions, 1
        )
        short = []
        crowded = []
        retained = active.where(slice(0))
        for bloom_filter, limit in zip(
            overfull, (*_SPLIT_SIZE_THRESHOLDS, 0), strict=False
        ):
            is_crowded = might_contain(bloom_filter.value, retained.keys)
            is_oversized = might_contain(bloom_filter.value, active.keys)
            short += [retained.where(~is_crowded), active.where(~is_oversized)]
            crowded.append(retained.where(is_crowded))
            sizes = self.size[active.first]
            retained = active.where(
                is_oversized & (sizes * least.denominator > limit * least.numerator)
            )
            active = self._split(active.where(is_oversized & (sizes <= limit)))
        return _RoutedEntries(short, crowded, [retained, active])

    def _split(self, entries: _PostingEntries) -> _PostingEntries:
        fanout = self.to_prefix_end[entries.last] + entries.depth
        next_positions = concat_ranges(entries.last + 1, fanout)
        keys = combine(mix64(~entries.keys).repeat(fanout), self.words[next_positions])
        return _PostingEntries(
            keys, entries.first.repeat(fanout), next_positions, entries.depth + 1
        )


def _count_splits(sizes: np.ndarray) -> np.ndarray:
    return (sizes[:, None] <= _SPLIT_SIZE_THRESHOLDS).sum(axis=1)


def max_match_sizes(
    sizes: np.ndarray, max_overlaps: np.ndarray, least: Fraction
) -> np.ndarray:
    """Return the largest set size that can match given ``max_overlaps``, combining the length and positional filters."""
    return (
        max_overlaps.astype(np.int64)
        * (least.denominator + least.numerator)
        // least.numerator
        - sizes
    )


def build_line_sketches(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, least: Fraction
) -> Columns:
    """Build :data:`LINE_SKETCH_SCHEMA` columns from flattened, non-empty word hash sets, each sorted rarest first."""
    # Each word flips one of 128 bits, so the Hamming distance is a lower bound on the size of the symmetric difference.
    bits = np.uint64(1) << (words >> 58)
    in_upper_half = words >> 57 & 1
    bitmaps = np.stack(
        [
            np.bitwise_xor.reduceat(bits * mask, starts)
            for mask in (in_upper_half, in_upper_half ^ 1)
        ],
        axis=1,
    )
    prefix_sizes = (
        sizes * (least.denominator - least.numerator) // least.denominator + 1
    )
    lengths = prefix_sizes + _count_splits(sizes)
    positions = concat_ranges(starts, lengths)
    ends = (starts + sizes).repeat(lengths)
    bounds = sizes_to_bounds(lengths)
    # Short lines may match on fewer words than a split requires, so pad each set with sequential sentinel values.
    prefixes = np.where(
        positions < ends,
        words.take(positions, mode="clip"),
        (positions - ends).astype(np.uint64),
    )
    return (
        sizes,
        pack_binary_column(bitmaps, 2 * np.arange(len(sizes) + 1)),
        pack_binary_column(prefixes.astype(np.uint32), bounds),
    )


def find_candidate_lines(
    lines: DataFrame, least: Fraction, list_size: int
) -> DataFrame:
    """Return the lines that the filters cannot prune, grouped so that any two similar lines share an ``anchor``.

    ``lines`` is a materialized table of distinct sets with ``doc_id``, ``line`` and the :data:`LINE_SKETCH_SCHEMA`
    columns. In the anchor group that two similar lines share, each line's ``rest`` is an upper bound on their overlap.
    """
    shards, packets = build_posting_lists(lines, least, list_size)
    filter_pairs = partial(_filter_candidate_pairs, least)
    schema = "anchor long, doc_id long, line int, size int, rest int"
    return shards.map(
        packets,
        lambda posting_shards: chain.from_iterable(map(filter_pairs, posting_shards)),
        schema,
    ).distinct()


def build_posting_lists(
    lines: DataFrame, least: Fraction, list_size: int
) -> tuple[ShardPartitioner, DataFrame]:
    """Return the partitioner and the posting packets. A shard receives at most ``2 * list_size`` postings per key."""
    n_words = (lines.agg(F.sum(F.length("prefix"))).first()[0] or 0) // 4
    bloom_filters = [_find_oversized_lists(lines, [], least, n_words, list_size)]
    for affected_lines in (
        lines,
        *(lines.where(F.col("size") <= limit) for limit in _SPLIT_SIZE_THRESHOLDS[:-1]),
    ):
        if not bloom_filters[-1].value.any():
            break
        bloom_filters.append(
            _find_oversized_lists(
                affected_lines, bloom_filters, least, n_words, list_size
            )
        )
    emit_postings = partial(_emit_postings, bloom_filters, least)
    shards = ShardPartitioner(_POSTING_DTYPE, n_words)
    return shards, map_batches(
        lines, lambda batches: shards.packets(emit_postings(batches)), PACKET_SCHEMA
    )


def _find_oversized_lists(
    lines: DataFrame,
    previous_filters: Sequence[Broadcast],
    least: Fraction,
    n_words: int,
    list_size: int,
) -> Broadcast:
    """Build the next split level's Bloom filter of posting lists whose weighted size exceeds ``list_size``.

    Each batch reports only the lists that exceed its proportional share of ``list_size``, which avoids most of the
    shuffle. Sizes may therefore be undercounted, but no list above ``2 * list_size`` is missed.
    """

    def emit_partial_loads(batches: Iterator[pa.RecordBatch]) -> KeyedRecordBatches:
        for prefixes in map(_PrefixBatch, split_batches(batches, column="prefix")):
            for entries in prefixes.route(previous_filters, least).uncounted:
                keys, counts = np.unique(entries.keys, return_counts=True)
                loads = make_records(
                    _LOAD_DTYPE,
                    key=keys,
                    load=counts * (_SPLIT_WEIGHT if entries.depth > 1 else 1),
                )
                loads = loads.compress(
                    loads["load"] > list_size * len(prefixes.words) / n_words
                )
                yield loads["key"], loads

    def find_oversized_keys(load_shards: Iterator[np.ndarray]) -> Iterator[Columns]:
        for loads in load_shards:
            keys, key_indices = np.unique(loads["key"], return_inverse=True)
            yield [keys[np.bincount(key_indices, loads["load"]) > list_size]]

    shards = ShardPartitioner(_LOAD_DTYPE, n_words)
    packets = map_batches(
        lines.select("size", "prefix"),
        lambda batches: shards.packets(emit_partial_loads(batches)),
        PACKET_SCHEMA,
    )
    return build_bloom_filter(
        store(shards.map(packets, find_oversized_keys, "key long"), "overfull-lists"),
        "key",
    )


def _emit_postings(
    overfull: Sequence[Broadcast], least: Fraction, batches: Iterator[pa.RecordBatch]
) -> KeyedRecordBatches:
    """Yield postings keyed by list. Crowded lists with the same first word are merged and spread across all shards."""
    for batch in split_batches(batches, _PREFIX_BATCH_BYTES, "prefix"):
        prefixes = _PrefixBatch(batch)
        bitmaps = unpack_binary_column(batch["bitmap"], np.uint64)[0].reshape(-1, 2)
        lines = make_records(
            _POSTING_DTYPE,
            **{name: batch[name].to_numpy() for name in _MEMBER_COLUMNS},
            bitmap=bitmaps,
        )
        routes, is_crowded = prefixes.route(overfull, least), np.zeros(
            len(prefixes.words), bool
        )
        for keys, first, last, depth in (
            entries for entries in routes.short if len(entries.keys)
        ):
            postings = lines.take(prefixes.line[first])
            postings["list"], postings["rest"] = keys, prefixes.rest[last] + depth - 1
            yield keys, postings
        for entries in routes.crowded + routes.uncounted:
            is_crowded[entries.first] = True
        postings = lines.take(prefixes.line[is_crowded])
        postings["list"], postings["rest"] = (
            prefixes.words[is_crowded],
            -prefixes.rest[is_crowded],
        )
        yield _hash_line_keys(postings), postings


def _hash_line_keys(postings: np.ndarray) -> np.ndarray:
    return combine(mix64(postings["doc_id"].astype(np.uint64)), postings["line"])


def _filter_candidate_pairs(least: Fraction, shard: np.ndarray) -> Iterator[Columns]:
    """Pair each posting with the longer lines in its list that could match, assuming they first co-occur in that list."""
    crowded, postings = shard.compress(shard["rest"] < 0), shard.compress(
        shard["rest"] > 0
    )
    yield crowded["list"].astype(np.int64), *(
        crowded[name].copy() for name in _MEMBER_COLUMNS
    ), -crowded["rest"]

    keys = postings["list"].astype(np.uint64) << 32 | postings["size"].astype(np.uint64)
    order = np.argsort(keys)
    postings, keys = postings.take(order), keys[order]
    sizes, (low_bits, high_bits) = (
        postings["size"].astype(np.int64),
        postings["bitmap"].T.copy(),
    )
    distance_scale = least.denominator + least.numerator
    numerator = least.numerator
    max_sizes = max_match_sizes(sizes, postings["rest"], least)
    stops = np.searchsorted(
        keys, keys >> 32 << 32 | max_sizes.clip(0, 2**32 - 1).astype(np.uint64), "right"
    )
    n_candidates = np.maximum(stops - np.arange(1, len(keys) + 1), 0)
    line_hashes = _hash_line_keys(postings)
    for rows in slice_by_weight(n_candidates, _PAIR_BATCH_SIZE):
        probes = np.arange(rows.start, rows.stop)
        left, right = np.repeat(probes, n_candidates[rows]), concat_ranges(
            probes + 1, n_candidates[rows]
        )
        positional_matches = np.flatnonzero(sizes[left] <= max_sizes[right])
        left, right = left[positional_matches], right[positional_matches]
        distances = sum(
            np.bitwise_count(bits[left] ^ bits[right]).astype(np.int64)
            for bits in (low_bits, high_bits)
        )
        bitmap_matches = np.flatnonzero(
            distances * distance_scale
            <= (sizes[left] + sizes[right]) * (distance_scale - 2 * numerator)
        )
        left, right = left[bitmap_matches], right[bitmap_matches]
        anchors = line_hashes.copy()
        np.minimum.at(
            anchors, np.append(left, right), line_hashes[np.append(right, left)]
        )
        member_anchors, members = np.tile(anchors[left], 2), np.append(left, right)
        unique_indices = np.unique(
            combine(member_anchors, line_hashes[members]), return_index=True
        )[1]
        yield member_anchors[unique_indices], *(
            postings[name][members[unique_indices]]
            for name in (*_MEMBER_COLUMNS, "size")
        )
