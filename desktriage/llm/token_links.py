"""Token id correspondences between two vocabularies, learned from a corpus aligned by :mod:`.alignment`.

Each A token is linked to every B token in its alignment group. There are far too many links to emit as rows, so they
are pre-aggregated map-side before the shuffle, and a frequent id pair costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from desktriage.llm.alignment import (
    ID_BITS,
    AlignedTokens,
    iter_alignments,
    map_alignments,
)
from desktriage.llm.arrays import (
    sizes_to_bounds,
    bounds_to_row_indices,
    concat_ranges,
    find_run_bounds,
)
from desktriage.llm.batches import Columns, to_list_column, map_batches
from desktriage.llm.scratch import store

_ROW_BITS = 64 - 2 * ID_BITS
# Groups with more links than this, such as a long run of one character, are reduced to their distinct ids first.
_HIGH_LINK_COUNT = 256
_MAX_BUFFERED_PAIRS = 2**21
_SCORES_SCHEMA = (
    "n_links:long,n_best:long,count_sum:long,rare:array<struct<pair:long,links:long>>"
)


def count_links(aligned: DataFrame) -> DataFrame:
    """Return a materialized table of linked ``(a_id, b_id)`` pairs with their document frequency, ``n_docs``.

    ``is_best`` flags the highest count for each A id, including ties. An A id has at most one row per B id.
    """
    partial_counts = map_batches(
        aligned.drop("doc_id", "n_groups"),
        _count_docs_per_pair,
        "a_id int, b_id int, n_docs long",
    )
    counts = partial_counts.groupBy("a_id", "b_id").agg(F.sum("n_docs").alias("n_docs"))
    is_best = F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id"))
    return store(counts.withColumn("is_best", is_best), "link-counts")


def score_links(
    aligned: DataFrame,
    counts: DataFrame,
    keep: Sequence[Column | str] = (),
    max_broadcast_pairs: int = 2**21,
) -> DataFrame:
    """Return ``doc_id``, the ``keep`` columns, and scores for how common each document's links are in ``counts``.

    ``n_links`` is the number of links, ``n_best`` the number that are the best for their A id, and ``count_sum`` the
    sum of their ``n_docs``; pairs missing from ``counts`` contribute zero. The most frequent pairs, up to
    ``max_broadcast_pairs``, are broadcast. The rest are joined, and since they are rare, the join has no hot keys.
    """
    pair_key = F.shiftleft(F.col("a_id").cast("long"), ID_BITS) + F.col("b_id")
    lookup_df = counts.select(
        pair_key.alias("pair"), "n_docs", F.col("is_best").cast("long").alias("best")
    )
    min_count = _min_broadcast_count(counts, max_broadcast_pairs)
    frequent = lookup_df.where(F.col("n_docs") >= min_count).toArrow().sort_by("pair")
    # Append a sentinel entry that lookups of missing pairs resolve to.
    lookup_arrays = [
        np.append(column.to_numpy(), sentinel)
        for column, sentinel in zip(frequent.columns, (2**62, 0, 0), strict=True)
    ]
    score_fn = partial(
        _compute_link_scores, aligned.sparkSession.sparkContext.broadcast(lookup_arrays)
    )
    scored = aligned.select(
        "doc_id",
        *keep,
        map_alignments(score_fn, f"struct<{_SCORES_SCHEMA}>").alias("_scores"),
    )
    scored = scored.select(*scored.columns[:-1], "_scores.*")
    if min_count <= 1:
        return scored.drop("rare")

    scored = store(scored, "link-scores")
    rare_links = scored.select("doc_id", F.inline("rare")).join(
        lookup_df.where(F.col("n_docs") < min_count), "pair"
    )
    rare_scores = rare_links.groupBy("doc_id").agg(
        F.expr("sum(links * best) AS _best"), F.expr("sum(links * n_docs) AS _sum")
    )
    totals = {
        "n_best": F.expr("n_best + zeroifnull(_best)"),
        "count_sum": F.expr("count_sum + zeroifnull(_sum)"),
    }
    return (
        scored.drop("rare")
        .join(rare_scores, "doc_id", "left")
        .withColumns(totals)
        .drop("_best", "_sum")
    )


def _min_broadcast_count(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power of two such that at most ``max_pairs`` pairs have an ``n_docs`` at or above it."""
    bit_length_histogram = sorted(
        counts.groupBy(F.length(F.bin("n_docs"))).count().collect(), reverse=True
    )
    running_totals = accumulate(n_pairs for _, n_pairs in bit_length_histogram)
    return next(
        (
            2**bits
            for (bits, _), total in zip(
                bit_length_histogram, running_totals, strict=True
            )
            if total > max_pairs
        ),
        1,
    )


def _group_links_by_pair(
    a: AlignedTokens, b: AlignedTokens
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct id pairs and each pair's bounds, followed by the row indices and link counts they delimit."""
    a_group_bounds = a.group_bounds()
    b_group_bounds = b.group_bounds()
    a_keys = a.ids.astype(np.uint64) << ID_BITS + _ROW_BITS | bounds_to_row_indices(
        a.bounds
    ).view(np.uint64)
    b_keys = b.ids.astype(np.uint64) << _ROW_BITS
    a_sizes = np.diff(a_group_bounds)
    b_sizes = np.diff(b_group_bounds)
    b_sizes[large_groups := np.flatnonzero(a_sizes * b_sizes > _HIGH_LINK_COUNT)] = 0
    fanout = b_sizes.repeat(a_sizes)
    keys = np.sort(
        a_keys.repeat(fanout)
        | b_keys[concat_ranges(b_group_bounds[:-1].repeat(a_sizes), fanout)]
    )
    partial_counts = [
        (keys[(run_bounds := find_run_bounds(keys))[:-1]], np.diff(run_bounds))
    ]
    for group in large_groups:
        a_unique, a_counts = np.unique(
            a_keys[a_group_bounds[group] : a_group_bounds[group + 1]],
            return_counts=True,
        )
        b_unique, b_counts = np.unique(
            b_keys[b_group_bounds[group] : b_group_bounds[group + 1]],
            return_counts=True,
        )
        partial_counts.append(
            (
                (a_unique[:, None] | b_unique).ravel(),
                np.outer(a_counts, b_counts).ravel(),
            )
        )
    keys, link_counts = (
        _sum_weights_by_key(partial_counts) if len(large_groups) else partial_counts[0]
    )
    pairs = (keys >> _ROW_BITS).view(np.int64)
    bounds = find_run_bounds(pairs)
    return (
        pairs[bounds[:-1]],
        bounds,
        (keys & 2**_ROW_BITS - 1).view(np.int64),
        link_counts,
    )


def _sum_weights_by_key(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted ``(keys, weights)`` arrays and return the distinct keys with the total weight of each."""
    keys, weights = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    starts = find_run_bounds(keys[order])[:-1]
    return keys[order[starts]], np.add.reduceat(weights[order], starts)


def _count_docs_per_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def merge_counts(partial_counts: list[tuple[np.ndarray, np.ndarray]]) -> Columns:
        pairs, n_docs = _sum_weights_by_key(partial_counts)
        return *np.divmod(pairs, 2**ID_BITS), n_docs

    buffer, n_buffered = [], 0
    for a, b in iter_alignments(batches):
        pairs, bounds, _, _ = _group_links_by_pair(a, b)
        buffer.append((pairs, np.diff(bounds)))
        if (n_buffered := n_buffered + len(pairs)) > _MAX_BUFFERED_PAIRS:
            yield merge_counts(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield merge_counts(buffer)


def _compute_link_scores(
    frequent: Broadcast, a: AlignedTokens, b: AlignedTokens
) -> pa.Array:
    (frequent_pairs, n_docs, is_best), (pairs, bounds, row_idx, link_counts) = (
        frequent.value,
        _group_links_by_pair(a, b),
    )
    lookup_idx = frequent_pairs.searchsorted(pairs)
    lookup_idx[frequent_pairs[lookup_idx] != pairs] = -1
    lookup_idx = lookup_idx.repeat(np.diff(bounds))
    totals = np.zeros((3, len(a.bounds) - 1), np.int64)
    for total, weights in zip(
        totals,
        (
            link_counts,
            link_counts * is_best[lookup_idx],
            link_counts * n_docs[lookup_idx],
        ),
        strict=True,
    ):
        np.add.at(total, row_idx, weights)
    rare_idx = np.flatnonzero(lookup_idx < 0)
    rare_idx = rare_idx[np.argsort(row_idx[rare_idx])]
    rare_pairs = pairs[bounds.searchsorted(rare_idx, "right") - 1]
    rare_entries = pa.StructArray.from_arrays(
        [rare_pairs, link_counts[rare_idx]], ["pair", "links"]
    )
    rare_column = to_list_column(
        rare_entries,
        sizes_to_bounds(np.bincount(row_idx[rare_idx], minlength=totals.shape[1])),
    )
    return pa.StructArray.from_arrays(
        [*totals, rare_column], ["n_links", "n_best", "count_sum", "rare"]
    )
