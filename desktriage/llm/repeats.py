"""Verification of candidate blocks to find exactly which windows are duplicated.

Both substring deduplication methods split each text into blocks of consecutive windows, and group the blocks so that
identical windows always fall in the same group. A block's ``extent`` is a hash of all the text its windows cover.
Blocks with the same group and extent are full duplicates, which resolves the interior of every long repeat at once.
Only when a group has several extents, at the boundaries of repeats, is one block per extent marked ``contested`` and
compared window by window.

Texts are compared by 64-bit hashes within a group or shard, so the false match rate per window is below 1 in 10^13.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from desktriage.llm.arrays import (
    combine,
    bounds_to_row_indices,
    concat_ranges,
    find_run_bounds,
)
from desktriage.llm.batches import (
    Columns,
    map_batches,
    pack_binary_column,
    split_batches,
    unpack_binary_column,
)
from desktriage.llm.scratch import stores_result
from desktriage.llm.shards import (
    PACKET_SCHEMA,
    KeyedRecordBatches,
    ShardPartitioner,
    ensure_deterministic_order,
    make_records,
    find_equal_key_pairs,
)

# Takes a list of texts and returns a function that hashes the windows at given offsets, plus each text's start offset.
WindowHasher = Callable[
    [list[bytes]], tuple[Callable[[np.ndarray], np.ndarray], np.ndarray]
]

# A block's ``key`` identifies its group.
BLOCK_FIELDS = [
    ("key", "<u8"),
    ("extent", "<u8"),
    ("doc_id", "<i8"),
    ("first", "<i4"),
    ("n_windows", "<u2"),
    ("repeated", "?"),
    ("contested", "?"),
]
MAX_WINDOW_WIDTH = 2**15
# There can be one hash per byte, so chunks must be smaller than usual to fit in the CPU cache.
WINDOW_CHUNK_BYTES = 2**16

_WINDOW_DTYPE = np.dtype(
    [("key", "<u8"), ("doc_id", "<i8"), ("first", "<i4"), ("repeated", "?")]
)
_RANGE_DTYPE = np.dtype([("key", "<u8"), ("first", "<i4"), ("n_windows", "<i4")])


def hash_block_extents(
    hash_windows: Callable[[np.ndarray], np.ndarray],
    block_starts: np.ndarray,
    n_windows: np.ndarray,
) -> np.ndarray:
    """Hash the text covered by each block.

    A block's window count never exceeds the window width, so its first and last windows cover all of its text.
    """
    return combine(
        combine(
            hash_windows(block_starts),
            hash_windows(block_starts + np.maximum(n_windows, 1) - 1),
        ),
        n_windows,
    )


def compare_blocks(
    df: DataFrame,
    emit_blocks: Callable[[Iterator[pa.RecordBatch]], KeyedRecordBatches],
    shards: ShardPartitioner,
) -> DataFrame:
    """Return the ``repeats`` and ``contested`` ranges of each document that has a block in a multi-block group."""
    packets_df = map_batches(
        df, lambda batches: _shard_by_group(shards, emit_blocks(batches)), PACKET_SCHEMA
    )
    classified_df = shards.map(
        packets_df,
        lambda block_shards: shards.by_document(map(_classify_blocks, block_shards)),
        PACKET_SCHEMA,
    )
    return shards.map(
        classified_df,
        _collect_block_ranges,
        "doc_id long, repeats binary, contested binary, n_contested long",
    )


@stores_result
def repeated_windows(
    compared: DataFrame, texts: DataFrame, hasher: WindowHasher
) -> DataFrame:
    """Append the duplicated contested windows to the materialized ``repeats`` from :func:`compare_blocks`."""
    shards = ShardPartitioner(
        _WINDOW_DTYPE, compared.agg(F.sum("n_contested")).first()[0] or 0
    )
    contested_df = ensure_deterministic_order(
        texts.join(
            compared.where("n_contested > 0").select("doc_id", "contested"), "doc_id"
        )
    )
    packets_df = map_batches(
        contested_df,
        lambda batches: shards.by_key(_emit_contested_windows(hasher, batches)),
        PACKET_SCHEMA,
    )
    window_repeats_df = shards.map(
        shards.ties_by_document(packets_df),
        _collect_window_ranges,
        "doc_id long, single binary",
    )
    repeats = F.concat("repeats", F.coalesce("single", F.lit(b"")))
    return compared.join(window_repeats_df, "doc_id", "left").select(
        "doc_id", repeats.alias("repeats")
    )


def iter_covered_spans(
    repeats: pa.Array, width: int
) -> Iterator[list[tuple[int, int]]]:
    """Yield, for each row of ``repeats``, the merged ``(start, stop)`` spans covered by its windows."""
    ranges, bounds = unpack_binary_column(repeats.fill_null(b""), _RANGE_DTYPE)
    # Pack the row index into the upper 32 bits so that spans from different documents never merge.
    starts = bounds_to_row_indices(bounds) << 32 | ranges["first"]
    order = np.argsort(starts)
    starts, stops = starts[order], np.maximum.accumulate(
        (starts + ranges["n_windows"] + width - 1)[order]
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    starts, stops = starts[is_boundary[:-1]], stops[is_boundary[1:]]
    spans = list(zip((starts % 2**32).tolist(), (stops % 2**32).tolist(), strict=True))
    return (
        spans[start:stop]
        for start, stop in pairwise(
            np.searchsorted(starts, np.arange(len(bounds)) << 32)
        )
    )


def iter_gaps(spans: list[tuple[int, int]]) -> Iterator[slice]:
    """Yield slices for the gaps before, between and after the spans."""
    return map(
        slice, [0, *(stop for _, stop in spans)], [*(start for start, _ in spans), None]
    )


def _shard_by_group(
    shards: ShardPartitioner, keyed_batches: KeyedRecordBatches
) -> Iterator[Columns]:
    """Partition blocks by group, comparing them on the map side first to avoid skew.

    Only one block per group in each buffered batch goes to the group's shard, flagged with the result of the local
    comparison. Blocks with other extents are always contested and are partitioned by extent. Further duplicates are
    already resolved, so they are salted across shards.
    """
    for hashes, blocks in shards.deliveries(keyed_batches):
        blocks["repeated"] = False
        earlier, duplicates = find_equal_key_pairs(
            variant_hashes := combine(hashes, blocks["extent"])
        )
        blocks["repeated"][earlier] = blocks["repeated"][duplicates] = True
        distinct = np.delete(np.arange(len(blocks)), duplicates)
        earlier, conflicts = (
            distinct[positions] for positions in find_equal_key_pairs(hashes[distinct])
        )
        blocks["contested"][earlier] = blocks["contested"][conflicts] = True
        hashes[conflicts], hashes[duplicates] = variant_hashes[conflicts], combine(
            variant_hashes[duplicates], duplicates
        )
        yield from shards.packets([(hashes, blocks)])


def _classify_blocks(shard: np.ndarray) -> np.ndarray:
    is_candidate = shard["repeated"] | shard["contested"]
    is_candidate[np.concatenate(find_equal_key_pairs(shard["key"]))] = True
    blocks = shard.compress(is_candidate)
    blocks = blocks.take(np.lexsort((blocks["extent"], blocks["key"])))
    variant_bounds = find_run_bounds(blocks["key"], blocks["extent"])
    variant_starts = variant_bounds[:-1]
    variant_counts = np.diff(variant_bounds)
    blocks["repeated"] |= np.repeat(variant_counts > 1, variant_counts)
    group_bounds = find_run_bounds(blocks["key"])
    is_unresolved = np.logical_or.reduceat(
        blocks["contested"] | ~blocks["repeated"], group_bounds[:-1]
    )
    blocks["contested"] = False
    blocks["contested"][variant_starts] = is_unresolved[
        bounds_to_row_indices(group_bounds)[variant_starts]
    ]
    return blocks


def _collect_block_ranges(shards: Iterator[np.ndarray]) -> Iterator[Columns]:
    for blocks in map(_sort_by_position, shards):
        doc_starts = find_run_bounds(blocks["doc_id"])[:-1]
        doc_ids = blocks["doc_id"][doc_starts]
        repeated, contested = blocks.compress(blocks["repeated"]), blocks.compress(
            blocks["contested"]
        )
        contested_ranges = make_records(
            _RANGE_DTYPE, **{name: contested[name] for name in _RANGE_DTYPE.names}
        )
        yield (
            doc_ids,
            _merge_ranges_per_document(doc_ids, repeated, repeated["n_windows"]),
            pack_binary_column(
                contested_ranges,
                np.append(
                    contested["doc_id"].searchsorted(doc_ids), len(contested_ranges)
                ),
            ),
            np.add.reduceat(
                blocks["n_windows"] * blocks["contested"], doc_starts, dtype=np.int64
            ),
        )


def _collect_window_ranges(shards: Iterator[np.ndarray]) -> Iterator[Columns]:
    for windows in map(_sort_by_position, shards):
        doc_ids = np.unique(windows["doc_id"])
        yield doc_ids, _merge_ranges_per_document(
            doc_ids, windows, np.ones(len(windows), np.int64)
        )


def _sort_by_position(records: np.ndarray) -> np.ndarray:
    return records.take(np.lexsort((records["first"], records["doc_id"])))


def _merge_ranges_per_document(
    doc_ids: np.ndarray, records: np.ndarray, n_windows: np.ndarray
) -> pa.Array:
    """Merge adjacent ranges in the sorted records and pack them into one binary value per document."""
    ends = np.cumsum(n_windows, dtype=np.int64)
    run_bounds = find_run_bounds(records["doc_id"], records["first"] + n_windows - ends)
    merged = make_records(
        _RANGE_DTYPE,
        first=records["first"][run_bounds[:-1]],
        n_windows=np.diff(ends[run_bounds[1:] - 1], prepend=0),
    )
    return pack_binary_column(
        merged,
        np.append(
            records["doc_id"][run_bounds[:-1]].searchsorted(doc_ids), len(merged)
        ),
    )


def _emit_contested_windows(
    hasher: WindowHasher, batches: Iterator[pa.RecordBatch]
) -> KeyedRecordBatches:
    for batch in split_batches(batches, WINDOW_CHUNK_BYTES):
        hash_windows, text_starts = hasher(batch["text"].to_pylist())
        blocks, bounds = unpack_binary_column(batch["contested"], _RANGE_DTYPE)
        row_indices = np.repeat(bounds_to_row_indices(bounds), blocks["n_windows"])
        window_starts = concat_ranges(blocks["first"], blocks["n_windows"])
        keys = hash_windows(text_starts[row_indices] + window_starts)
        partition_hashes = combine(keys, np.repeat(blocks["key"], blocks["n_windows"]))
        yield partition_hashes, make_records(
            _WINDOW_DTYPE,
            key=keys,
            doc_id=batch["doc_id"].to_numpy()[row_indices],
            first=window_starts,
        )
