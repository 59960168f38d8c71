"""Near-duplicate document detection using an inverted index over MinHash signatures.

Each document is indexed under every (coordinate, value) pair of its signature. Similar documents collide in many of
these posting lists, so they must also collide in each document's prefix: its few shortest lists. Only prefix lists
generate candidates. The long lists are skipped and only contribute to the collision counts of those candidates. A pair
with enough collisions becomes an edge once it is verified against the full shingle sets. Pairs that are already in the
same connected component are skipped.

Full shingle sets are large, so they are shuffled as little as possible. The first pass sends each set to one small
block with the most representative document of its group, which connects most near duplicates. The second pass
exhaustively searches the lists that still span several components, using compact sketches, and fetches a full set
again only if its sketch passes the candidate filters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise, product, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from desktriage.llm.arrays import (
    sizes_to_bounds,
    combine,
    distinct_per_row,
    hash_windows,
    mix64,
    bounds_to_row_indices,
    concat_ranges,
    filter_by_jaccard,
    split_words,
)
from desktriage.llm.batches import (
    Columns,
    TextChunks,
    map_batches,
    map_groups,
    map_texts,
    pack_binary_column,
    split_batches,
    unpack_binary_column,
)
from desktriage.llm.cells import (
    CELL_KEYS,
    assign_cross_block_cells,
    with_block_counts,
    flag_minority_members,
    assign_intra_block_cells,
)
from desktriage.llm.components import connected_components
from desktriage.llm.corpus import prepare_texts, exclude_documents
from desktriage.llm.scratch import join_aggregate, store, stores_result
from desktriage.llm.shards import (
    PACKET_SCHEMA,
    KeyedRecordBatches,
    ShardPartitioner,
    ensure_deterministic_order,
    make_records,
    tied,
)
from desktriage.runtime import broadcast_if_small

_POSTING_DTYPE = np.dtype([("key", "<u8"), ("doc_id", "<i8"), ("repeated", "?")])

_SMALL_BLOCK_SIZE = 16
_BITS_PER_SHINGLE = 3
_WORD_BATCH_SIZE = 2**18
_CELL_MEMBER_COLUMNS = (*CELL_KEYS, "is_probe", "doc_id", "label")


@stores_result
def near_duplicates(
    docs: DataFrame,
    shingle: int = 5,
    similarity: float = 0.8,
    coordinates: int = 128,
    miss_rate: float = 1e-7,
    block_size: int = 512,
) -> DataFrame:
    """Cluster documents whose sets of ``shingle``-word shingles have a Jaccard similarity of at least ``similarity``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle`` words is one shingle.
    A null or blank text has no shingles and matches nothing. A pair exactly at the threshold is missed with probability
    ``miss_rate``, and more similar pairs far less often. A task compares two blocks of up to about ``block_size``
    documents at a time.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and
    ``kept``. See :mod:`desktriage.llm` for other input edge cases.
    """
    min_collisions = compute_collision_threshold(coordinates, similarity, miss_rate)
    texts = prepare_texts(docs)
    schema = "doc_id long, size long, digest binary, signature binary"
    sketches = store(
        map_texts(texts, partial(_sketch_documents, shingle, coordinates), schema),
        "sketches",
    )
    # Deduplicate identical shingle sets, using the smallest doc_id as the representative.
    non_empty = sketches.where("size > 0")
    representatives = (
        non_empty.groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("n"))
        .where("n > 1")
    )
    duplicates = store(
        join_aggregate(non_empty, representatives, "digest")
        .where("doc_id > node")
        .select("doc_id", "node"),
        "copies",
    )

    distinct_sketches = non_empty.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    prefixes = store(
        _build_prefixes(
            distinct_sketches, sketches.count(), coordinates, min_collisions
        ),
        "prefixes",
    )
    candidate_texts = texts.join(
        broadcast_if_small(prefixes.select("doc_id")), "doc_id", "left_semi"
    )
    schema = "doc_id long, size long, set binary, signature binary, bitmap binary"
    sets = store(
        map_texts(
            candidate_texts, partial(_emit_shingle_sets, shingle, coordinates), schema
        ),
        "sets",
    )
    components = _cluster_documents(
        prefixes,
        sets,
        min_collisions,
        Fraction(similarity).limit_denominator(10**6),
        block_size,
    )

    component_id = F.coalesce("component", "node")
    return (
        sketches.join(duplicates, "doc_id", "left")
        .withColumn("node", F.coalesce("node", "doc_id"))
        .join(components, "node", "left")
        .select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            (F.col("doc_id") == component_id).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, **kwargs: float) -> DataFrame:
    """Keep the document with the smallest id in each :func:`near_duplicates` cluster, preserving all columns."""
    return exclude_documents(docs, near_duplicates(docs, **kwargs).where("not kept"))


def compute_collision_threshold(
    coordinates: int, similarity: float, miss_rate: float
) -> int:
    """Return the highest collision threshold that misses at most ``miss_rate`` of the pairs at ``similarity``."""
    probabilities = (
        math.comb(coordinates, count)
        * similarity**count
        * (1 - similarity) ** (coordinates - count)
        for count in range(coordinates)
    )
    min_collisions = sum(
        cumulative <= miss_rate for cumulative in accumulate(probabilities)
    )
    if not (0 < similarity <= 1 and min_collisions):
        raise ValueError(
            f"{coordinates} coordinates cannot find pairs of similarity {similarity} that reliably."
        )
    return min_collisions


def _build_prefixes(
    sketches: DataFrame, n_docs: int, coordinates: int, needed: int
) -> DataFrame:
    """Return the ``anchors`` of the prefix posting lists for each document with at least ``needed`` shared lists.

    A list's anchor is its smallest ``doc_id``, so the many lists shared by the same documents collapse into one.
    ``home`` is the most frequent anchor across all of a document's shared lists. ``oddity`` is their negated total
    length, so more representative documents sort first.
    """
    signatures = ensure_deterministic_order(sketches.select("doc_id", "signature"))
    shards = ShardPartitioner(_POSTING_DTYPE, n_docs * coordinates)
    packets = map_batches(
        signatures,
        lambda batches: shards.by_key(_emit_postings(coordinates, batches)),
        PACKET_SCHEMA,
    )
    collisions = shards.map(packets, _find_collisions, "key long, doc_id long")
    candidates = (
        collisions.groupBy("doc_id")
        .agg(F.collect_list("key").alias("keys"))
        .where(F.size("keys") >= needed)
    )
    postings = store(
        candidates.select("doc_id", F.explode("keys").alias("key")), "postings"
    )
    list_stats = postings.groupBy("key").agg(
        F.count("*").alias("length"), F.min("doc_id").alias("anchor")
    )
    shared_lists = (
        join_aggregate(postings, list_stats.where("length > 1"), "key")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "key", "anchor"))).alias(
                "lists"
            ),
            F.mode("anchor", deterministic=True).alias("home"),
            (-F.sum("length")).alias("oddity"),
        )
    )
    anchors = F.array_distinct(
        F.slice("lists", 1, F.size("lists") - needed + 1)["anchor"]
    )
    return shared_lists.where(F.size("lists") >= needed).select(
        "doc_id", "home", "oddity", anchors.alias("anchors")
    )


def _cluster_documents(
    prefixes: DataFrame, sets: DataFrame, needed: int, least: Fraction, block_size: int
) -> DataFrame:
    """Compute the connected components of similar documents in two passes.

    The first pass links documents that share a ``home`` anchor. The second compares the documents outside each anchor
    group's largest component with the entire group.
    """
    find_edges = partial(
        _confirmed_links, sets, partial(_link_similar_pairs, needed, least)
    )
    sort_columns = ["oddity", "doc_id"]
    sized_prefixes = prefixes.join(sets.select("doc_id", "size"), "doc_id")
    home_members = store(
        sized_prefixes.select(*sort_columns, "size", F.col("home").alias("anchor")),
        "homes",
    )
    cells = assign_intra_block_cells(
        with_block_counts(
            home_members, sort_columns, min(block_size, _SMALL_BLOCK_SIZE)
        ),
        sort_columns,
    )
    components = connected_components(
        find_edges(cells.withColumn("label", F.col("doc_id")))
    )

    labelled = sized_prefixes.join(
        components.toDF("doc_id", "label"), "doc_id", "left"
    ).select(
        "doc_id",
        "size",
        F.coalesce("label", "doc_id").alias("label"),
        F.explode("anchors").alias("anchor"),
    )
    members = store(
        flag_minority_members(
            store(labelled, "labels"), min(block_size, _SMALL_BLOCK_SIZE), block_size
        ),
        "open",
    )
    if members.isEmpty():
        return components
    cell_sketches = assign_cross_block_cells(
        members.join(sets.drop("size", "set"), "doc_id"), ["doc_id"], block_size
    )
    cell_sketches = cell_sketches.select(
        *_CELL_MEMBER_COLUMNS, "size", "signature", "bitmap"
    )
    schema = "anchor long, probe_block long, block long, is_probe boolean, doc_id long, label long"
    candidates = map_groups(
        cell_sketches, CELL_KEYS, partial(_find_candidates, needed, least), schema
    )
    return connected_components(find_edges(candidates).union(components))


def _confirmed_links(sets: DataFrame, link: partial, cells: DataFrame) -> DataFrame:
    """Join cell members to their full shingle sets and apply ``link`` to each cell to produce verified edges."""
    cell_members = broadcast_if_small(
        store(cells.select(*_CELL_MEMBER_COLUMNS), "cells")
    )
    return map_groups(
        sets.drop("bitmap").join(cell_members, "doc_id"),
        CELL_KEYS,
        link,
        "a long, b long",
    )


def _build_shingle_sets(
    texts: Sequence[bytes], shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    lengths = np.diff(words.bounds)
    # Zero-pad short texts to one full shingle, which cannot match any shingle of a longer text.
    pad_lengths = np.where(lengths > 0, np.maximum(shingle - lengths, 0), 0)
    padded_hashes = np.insert(hashes, np.repeat(words.bounds[1:], pad_lengths), 0)
    counts = np.maximum(lengths + pad_lengths - shingle + 1, 0)
    starts = concat_ranges(sizes_to_bounds(lengths + pad_lengths)[:-1], counts)
    return distinct_per_row(
        hash_windows(padded_hashes, shingle)[starts], sizes_to_bounds(counts)
    )


def _compute_minhash_signatures(
    shingles: np.ndarray, bounds: np.ndarray, coordinates: int
) -> pa.Array:
    """Compute each set's MinHash signature, using odd multipliers as permutations. Empty sets get empty signatures."""
    multipliers = mix64(np.arange(1, coordinates + 1, dtype=np.uint64)) | 1
    permuted = np.empty_like(shingles)
    is_non_empty = np.diff(bounds) > 0
    starts = bounds[:-1][is_non_empty]
    min_hashes = [
        np.minimum.reduceat(np.multiply(shingles, multiplier, out=permuted), starts)
        for multiplier in multipliers
    ]
    return pack_binary_column(
        np.stack(min_hashes, axis=1), sizes_to_bounds(is_non_empty * coordinates)
    )


def _sketch_documents(
    shingle: int, coordinates: int, chunks: TextChunks
) -> Iterator[Columns]:
    for ids, texts in chunks:
        shingles, bounds = _build_shingle_sets(texts, shingle)
        digests = [
            xxh3_128_digest(shingles[start:stop].tobytes())
            for start, stop in pairwise(bounds.tolist())
        ]
        yield ids, np.diff(bounds), digests, _compute_minhash_signatures(
            shingles, bounds, coordinates
        )


def _emit_shingle_sets(
    shingle: int, coordinates: int, chunks: TextChunks
) -> Iterator[Columns]:
    for ids, texts in chunks:
        shingles, bounds = _build_shingle_sets(texts, shingle)
        # Later stages need only one byte per coordinate: equal values stay equal when truncated, so no collision is lost.
        min_hashes, signature_bounds = unpack_binary_column(
            _compute_minhash_signatures(shingles, bounds, coordinates), np.uint64
        )
        signatures = pack_binary_column(min_hashes.astype(np.uint8), signature_bounds)
        yield ids, np.diff(bounds), pack_binary_column(
            shingles, bounds
        ), signatures, _build_bitmaps(shingles, bounds)


def _build_bitmaps(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an XOR bitmap of each shingle set for the bitmap filter (Sandes et al., 2020).

    Each shingle flips one bit, so the Hamming distance of two bitmaps is a lower bound on the size of their sets'
    symmetric difference. The number of 64-bit words is a power of two, so a wider bitmap can be XOR-folded to the width
    of a narrower one.
    """
    widths = 2 ** np.ceil(
        np.log2(np.maximum(np.diff(bounds) * _BITS_PER_SHINGLE / 64, 1))
    ).astype(np.int64)
    word_bounds = sizes_to_bounds(widths)
    row_indices = bounds_to_row_indices(bounds)
    words = np.zeros(word_bounds[-1], np.uint64)
    np.bitwise_xor.at(
        words,
        word_bounds[row_indices] + (shingles.view(np.int64) & widths[row_indices] - 1),
        1 << (shingles >> 58),
    )
    return pack_binary_column(words, word_bounds)


def _emit_postings(
    coordinates: int, batches: Iterator[pa.RecordBatch]
) -> KeyedRecordBatches:
    for batch in split_batches(batches, column="signature"):
        coordinate_indices = np.tile(np.arange(coordinates), len(batch))
        keys = combine(
            mix64(unpack_binary_column(batch["signature"], np.uint64)[0]),
            coordinate_indices,
        )
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), coordinates)
        yield keys, make_records(_POSTING_DTYPE, key=keys, doc_id=doc_ids)


def _find_collisions(shards: Iterator[np.ndarray]) -> Iterator[Columns]:
    return (
        [postings[name].copy() for name in ("key", "doc_id")]
        for postings in map(tied, shards)
    )


def _find_candidates(
    needed: int, least: Fraction, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """Yield the rows that pass the bitmap and collision filters against a row with another label in the same cell."""
    signatures = unpack_binary_column(batch["signature"], np.uint8)[0].reshape(
        len(batch), -1
    )
    sizes, labels, is_probe = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("size", "label", "is_probe")
    )
    words, word_bounds = unpack_binary_column(batch["bitmap"], np.uint64)
    widths = np.diff(word_bounds)
    is_candidate = np.zeros(len(batch), bool)
    distance_scale = least.denominator + least.numerator
    size_scale = least.denominator - least.numerator

    def group_by_width(rows: np.ndarray) -> list[np.ndarray]:
        return [rows[widths[rows] == width] for width in np.unique(widths[rows])]

    def fold_bitmaps(rows: np.ndarray, width: int) -> np.ndarray:
        return np.bitwise_xor.reduce(
            words[concat_ranges(word_bounds[rows], widths[rows])].reshape(
                len(rows), -1, width
            ),
            1,
        )

    for cell in starmap(np.arange, pairwise(bounds)):
        for probes, targets in product(
            group_by_width(cell[is_probe[cell]]), group_by_width(cell[~is_probe[cell]])
        ):
            width = min(widths[probes[0]], widths[targets[0]])
            target_bitmaps, chunk_size = fold_bitmaps(
                targets, width
            ), 1 + _WORD_BATCH_SIZE // (len(targets) * width)
            for probe_chunk in (
                probes[start : start + chunk_size]
                for start in range(0, len(probes), chunk_size)
            ):
                distances = np.bitwise_count(
                    fold_bitmaps(probe_chunk, width)[:, None] ^ target_bitmaps
                ).sum(axis=2, dtype=np.int64)
                distances = np.maximum(
                    distances, np.abs(sizes[probe_chunk, None] - sizes[targets])
                )
                is_close = (
                    distances * distance_scale
                    <= (sizes[probe_chunk, None] + sizes[targets]) * size_scale
                )
                left, right = np.nonzero(
                    is_close & (labels[probe_chunk, None] != labels[targets])
                )
                has_min_collisions = (
                    signatures[probe_chunk[left]] == signatures[targets[right]]
                ).sum(axis=1) >= needed
                is_candidate[probe_chunk[left[has_min_collisions]]] = is_candidate[
                    targets[right[has_min_collisions]]
                ] = True
    yield batch.select(_CELL_MEMBER_COLUMNS).filter(is_candidate).columns


def _link_similar_pairs(
    needed: int, similarity: Fraction, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """Yield edges between labels that produce the same connected components as the similar pairs in each cell."""
    signatures = unpack_binary_column(batch["signature"], np.uint8)[0].reshape(
        len(batch), -1
    )
    sets = unpack_binary_column(batch["set"], np.uint64)
    is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
    original_labels = batch["label"].to_numpy()
    labels = original_labels.copy()
    for start, stop in pairwise(bounds):
        cell_labels = labels[start:stop]
        for probe in start + np.flatnonzero(is_probe[start:stop]):
            if not len(
                unconnected := start + np.flatnonzero(cell_labels != labels[probe])
            ):
                break
            candidates = unconnected[
                (signatures[unconnected] == signatures[probe]).sum(axis=1) >= needed
            ]
            if len(matches := filter_by_jaccard(*sets, probe, candidates, similarity)):
                merged_labels = labels[np.append(matches, probe)]
                cell_labels[np.isin(cell_labels, merged_labels)] = merged_labels.min()
    yield original_labels[original_labels != labels], labels[original_labels != labels]
