"""Benchmark decontamination using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of word shingles with their offsets. A document span that contains the
required fraction of them must contain at least one of the window's rarest shingles, called its prefix. For full
containment, the prefix is the single rarest shingle. Only prefix shingles are joined, and candidate pairs that pass
the length and position filters are verified word by word.

Documents are never shuffled. A Bloom filter of bounded size prefilters their shingles during the scan; a larger
benchmark only lets more of them through to the join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from desktriage.llm.arrays import (
    WordSpans,
    sizes_to_bounds,
    build_byte_class_table,
    hash_windows,
    concat_ranges,
    split_words,
)
from desktriage.llm.batches import (
    Columns,
    TextChunks,
    to_list_column,
    map_batches,
    map_texts,
)
from desktriage.llm.corpus import text_bytes, prepare_texts, exclude_documents
from desktriage.llm.scratch import store, stores_result
from desktriage.llm.sieves import might_contain, build_bloom_filter

# Word characters after ASCII lowercasing: digits, a-z and all non-ASCII characters.
WORD_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_WORD_BYTE_TABLE = build_byte_class_table(WORD_CHAR_PATTERN)


@stores_result
def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Count the words in each document covered by a match with ``window`` consecutive words of a benchmark item.

    A span of the same length matches a window if at least the fraction ``containment`` of the window's shingles occur
    at the same offsets. An item shorter than ``window`` forms a single window, and an item without words forms none.
    Duplicate ``item_id`` values are listed once; items with a null ID count toward hits but are not listed.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_hit`` and ``item_ids`` (sorted as strings). Null
    text has no words. See :mod:`desktriage.llm` for other edge cases.
    """
    if not (window >= 1 and shingle >= 1 and 0 < containment <= 1):
        raise ValueError(
            "window and shingle must be positive, and containment above 0 and at most 1."
        )
    texts = prepare_texts(docs)
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    )
    schema = "item_id string, width int, passage binary, shingles array<long>"
    windows = store(
        map_batches(
            items, partial(_extract_windows, window, shingle), schema
        ).distinct(),
        "windows",
    )
    widths = [row.width for row in windows.select("width").distinct().collect()]
    prefixes = store(
        _select_prefix_shingles(windows, texts, widths, containment), "prefixes"
    )

    emit_probes = partial(
        _emit_probe_rows, build_bloom_filter(prefixes, "shingle"), widths, window
    )
    schema = "doc_id long, n_words long, shingle long, position long, context_start long, context binary"
    probes = store(map_texts(texts, emit_probes, schema), "probes")

    matched_positions = F.sequence("start", F.col("start") + F.size("words") - 1)
    hits = (
        _find_verified_matches(probes, prefixes)
        .groupBy("doc_id")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set(matched_positions)))).alias(
                "n_hit"
            ),
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        probes.where(F.col("shingle").isNull())
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **overlap_kwargs: float
) -> DataFrame:
    """Drop documents in which :func:`benchmark_overlap` finds a hit, keeping all columns."""
    return exclude_documents(
        docs, benchmark_overlap(docs, benchmark, **overlap_kwargs).where("n_hit > 0")
    )


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, widths: Sequence[int], containment: float
) -> DataFrame:
    """Select enough of each window's rarest shingles, by corpus frequency, that every match contains at least one."""
    min_overlap = F.greatest(
        F.ceil(F.round(F.size("shingles") * containment, 9)), F.lit(1)
    ).alias("needed")
    shingles = windows.select(
        "*", min_overlap, F.posexplode("shingles").alias("offset", "shingle")
    )
    counts = map_texts(
        texts,
        partial(_count_shingles, build_bloom_filter(shingles, "shingle"), widths),
        "shingle long, n long",
    )
    rarest_first = Window.partitionBy("item_id", "passage").orderBy(
        F.asc_nulls_first("n"), "shingle", "offset"
    )
    return (
        shingles.join(
            counts.groupBy("shingle").agg(F.sum("n").alias("n")), "shingle", "left"
        )
        .withColumn("rank", F.row_number().over(rarest_first))
        .where(F.col("rank") <= F.size("shingles") - F.col("needed") + 1)
        .select(
            "shingle",
            "offset",
            "width",
            "needed",
            "item_id",
            _extract_words("passage").alias("words"),
        )
    )


def _find_verified_matches(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join probes to prefixes and verify each candidate. The shared shingle determines the window's start position."""
    start = F.col("start")
    window_size = F.size("words")
    width = F.col("width")
    matching_positions = F.filter(
        F.sequence(F.lit(1), window_size - width + 1),
        lambda pos: F.slice("stretch", pos, width) == F.slice("words", pos, width),
    )
    candidate_span = F.slice(
        _extract_words("context"),
        F.greatest(start - F.col("context_start") + 1, F.lit(1)).cast("int"),
        window_size,
    )
    return (
        probes.join(prefixes, "shingle")
        .withColumn("start", F.col("position") - F.col("offset"))
        .where(F.col("n_words") >= window_size)
        .where(start.between(0, F.col("n_words") - window_size))
        .withColumn("stretch", candidate_span)
        .where(F.size(matching_positions) >= F.col("needed"))
    )


def _extract_words(column: str) -> Column:
    return F.regexp_extract_all(
        F.col(column).cast("string"), F.lit(f"{WORD_CHAR_PATTERN}+"), 0
    )


def _filter_shingles(
    words: WordSpans, sieve: np.ndarray, widths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each width, yield the start word indices and hashes of the shingles that pass the Bloom filter ``sieve``."""
    hashes = words.hashes()
    remaining_words = words.room()
    for width in widths:
        shingles = hash_windows(hashes, width).view(np.int64)
        positions = np.flatnonzero(might_contain(sieve, shingles))
        positions = positions[remaining_words[positions] >= width]
        yield positions, shingles[positions]


def _extract_windows(
    window: int, shingle: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        words = split_words(batch["text"].to_pylist(), _WORD_BYTE_TABLE, lower=True)
        hashes = words.hashes()
        word_counts = np.diff(words.bounds)
        window_sizes = np.minimum(word_counts, window)
        for size in np.unique(window_sizes[window_sizes > 0]).tolist():
            item_indices = np.flatnonzero(window_sizes == size)
            width = min(shingle, size)
            n_windows = word_counts[item_indices] - size + 1
            starts = concat_ranges(words.bounds[item_indices], n_windows)
            n_shingles = np.full(len(starts), size - width + 1)
            yield (
                batch["item_id"].take(np.repeat(item_indices, n_windows)),
                np.full(len(starts), width),
                words.passages(starts, starts + size),
                to_list_column(
                    hash_windows(hashes, width)[concat_ranges(starts, n_shingles)],
                    sizes_to_bounds(n_shingles),
                ),
            )


def _count_shingles(
    sieve: Broadcast, widths: Sequence[int], chunks: TextChunks
) -> Iterator[Columns]:
    for _, texts in chunks:
        for _, shingles in _filter_shingles(
            split_words(texts, _WORD_BYTE_TABLE, lower=True), sieve.value, widths
        ):
            yield np.unique(shingles, return_counts=True)


def _emit_probe_rows(
    sieve: Broadcast, widths: Sequence[int], window: int, chunks: TextChunks
) -> Iterator[Columns]:
    """Emit a null-shingle row per document, plus a row with context for each shingle that passes the Bloom filter."""
    for doc_ids, texts in chunks:
        words = split_words(texts, _WORD_BYTE_TABLE, lower=True)
        word_counts = np.diff(words.bounds)
        yield doc_ids, word_counts, *[[None] * len(doc_ids)] * 4
        for positions, shingles in _filter_shingles(words, sieve.value, widths):
            doc_indices = np.searchsorted(words.bounds, positions, "right") - 1
            doc_starts = words.bounds[doc_indices]
            starts = np.maximum(positions - window + 1, doc_starts)
            stops = np.minimum(positions + window, words.bounds[doc_indices + 1])
            yield doc_ids[doc_indices], word_counts[
                doc_indices
            ], shingles, positions - doc_starts, starts - doc_starts, words.passages(
                starts, stops
            )
