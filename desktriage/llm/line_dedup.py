"""Removing repeated and nearly repeated lines by an exact set-similarity join.

A line is the set of its words, ordered from rare to frequent. Of equal sets only the first is joined.
:mod:`desktriage.llm.prefix_lists` applies the prefix, length and positional filters to a short outline of each set.
The few lines that are left are fetched, and their Jaccard similarity is verified.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from desktriage.llm.arrays import (
    distinct_per_row,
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
    assign_intra_block_cells,
)
from desktriage.llm.corpus import deduplicate_by_id, prepare_texts
from desktriage.llm.prefix_lists import (
    LINE_SKETCH_SCHEMA,
    max_match_sizes,
    build_line_sketches,
    find_candidate_lines,
)
from desktriage.llm.scratch import store, stores_result
from desktriage.llm.shards import compute_bucket_counts

_LINE_KEYS = ["doc_id", "line"]

# Words are counted in cells by their hash. Sharing a cell makes a word look more frequent, which costs only time.
_NUM_COUNT_BUCKETS = 2**22
# Line numbers are tiny beside their texts. Hashing them in a join spares sorting, and so spilling, the texts.
_SHUFFLE_HASH_HINT = "shuffle_hash"


def dedup_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    block_size: int = 128,
    list_size: int = 1024,
) -> DataFrame:
    """Remove each line whose words have a Jaccard ``similarity`` with those of any earlier line, removed or not.

    Lines end at line feeds and are ordered by ``doc_id``, then by position. Words are split at ASCII white space, with
    A-Z in lower case. Lines without words stay, and so does a null text, which has no lines. A task filters lists of
    up to twice ``list_size`` lines and verifies about ``block_size`` lines at a time; neither changes the result.

    Returns, for every document, ``doc_id``, the remaining ``text``, ``n_lines`` and ``n_removed``. See
    :mod:`desktriage.llm` for other odd rows.
    """
    return _rewrite_documents(
        docs.select("doc_id", "text"), similarity, block_size, list_size
    ).drop("novel", "row")


def drop_repeated_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    block_size: int = 128,
    list_size: int = 1024,
) -> DataFrame:
    """The documents, with all their columns, after :func:`dedup_lines`. Those that lose all their words go."""
    # A test of the new text would be pushed below the split, and there split the text again for each of its lines.
    wordless = ~F.coalesce(F.col("row.text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    left = _rewrite_documents(docs, similarity, block_size, list_size).where(
        (F.array_size("novel") > 0) | wordless
    )
    return left.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


@stores_result
def novel_lines(
    texts: DataFrame, similarity: float, block_size: int, list_size: int
) -> DataFrame:
    """For each document that has any, the numbers of the ``novel`` lines: those with words and no earlier match."""
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1.")
    least = Fraction(similarity).limit_denominator(10**6)
    counts = compute_bucket_counts(
        texts,
        lambda chunk: _hash_to_bucket(split_words(chunk, lower=True).hashes()),
        _NUM_COUNT_BUCKETS,
    )
    frequency = texts.sparkSession.sparkContext.broadcast(
        (8 * np.log1p(counts)).clip(0, 255).astype(np.uint8)
    )

    layout = f"digest long, check long, doc_id long, line int, {LINE_SKETCH_SCHEMA}"
    lines = map_texts(texts, partial(_extract_line_features, frequency, least), layout)
    first = F.min(F.struct(*_LINE_KEYS, "size", "bitmap", "prefix")).alias("first")
    distinct = store(
        lines.groupBy("digest", "check").agg(first).select("first.*"), "distinct-lines"
    )

    members = store(find_candidate_lines(distinct, least, list_size), "suspects")
    members = store(with_block_counts(members, _LINE_KEYS, block_size), "members")
    wanted = (
        members.groupBy("doc_id")
        .agg(F.collect_set("line").alias("lines"))
        .hint(_SHUFFLE_HASH_HINT)
    )
    sets = store(
        map_batches(
            texts.join(wanted, "doc_id"),
            _load_word_sets,
            "doc_id long, line int, set binary",
        ),
        "sets",
    )

    def matched_in(cells: DataFrame) -> DataFrame:
        filled = cells.select(*CELL_KEYS, "is_probe", *_LINE_KEYS, "size", "rest").join(
            sets, _LINE_KEYS
        )
        return map_groups(
            filled,
            CELL_KEYS,
            partial(_find_duplicates_in_cells, least),
            "doc_id long, line int",
        ).distinct()

    # In its own block any match settles a line, wherever the two first meet, so only their lengths filter there.
    matched = store(
        matched_in(
            assign_intra_block_cells(members, _LINE_KEYS).withColumn(
                "rest", F.col("size")
            )
        ),
        "matched",
    )
    if not (divided := members.where("blocks > 1")).isEmpty():
        marked = divided.join(
            matched.withColumn("is_open", F.lit(False)), _LINE_KEYS, "left"
        )
        marked = store(
            marked.withColumn("is_open", F.coalesce("is_open", ~F.col("is_first"))),
            "open-members",
        )
        matched = matched.union(
            matched_in(assign_cross_block_cells(marked, _LINE_KEYS, block_size))
        )
    flagged = distinct.select(*_LINE_KEYS, F.lit(False).alias("matched")).union(
        matched.withColumn("matched", F.lit(True))
    )
    novel = F.array_except(
        F.collect_list("line"), F.collect_list(F.when(F.col("matched"), F.col("line")))
    )
    return flagged.groupBy("doc_id").agg(novel.alias("novel"))


def _rewrite_documents(
    docs: DataFrame, similarity: float, block_size: int, list_size: int
) -> DataFrame:
    novel = novel_lines(prepare_texts(docs), similarity, block_size, list_size)
    rows = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    )
    split = rows.join(novel.hint(_SHUFFLE_HASH_HINT), "doc_id", "left").withColumn(
        "lines", F.split("row.text", "\n")
    )
    blank = F.transform(
        "lines",
        lambda line, number: F.when(F.btrim(line, F.lit(" \t\v\f\r")) == "", number),
    )
    kept = split.withColumn(
        "kept",
        F.sort_array(F.concat(F.coalesce("novel", F.array()), F.array_compact(blank))),
    )
    return kept.select(
        "doc_id",
        F.array_join(
            F.transform("kept", lambda number: F.col("lines")[number]), "\n"
        ).alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("lines") - F.array_size("kept"), F.lit(0))
        .cast("long")
        .alias("n_removed"),
        "novel",
        "row",
    )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_NUM_COUNT_BUCKETS - 1)


def _build_word_sets(
    lines: Sequence[bytes], frequency: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Each line's sorted word hashes. The top byte is the word's ``frequency``, if given, so rare words come first."""
    words = split_words(lines, lower=True)
    hashes = words.hashes()
    keys = hashes >> 8
    if frequency is not None:
        keys |= frequency[_hash_to_bucket(hashes)].astype(np.uint64) << 56
    return distinct_per_row(keys, words.bounds)


def _extract_line_features(
    frequency: Broadcast, least: Fraction, chunks: TextChunks
) -> Iterator[Columns]:
    for ids, texts in chunks:
        split = [text.split(b"\n") for text in texts]
        n_lines = np.array([len(lines) for lines in split])
        words, bounds = _build_word_sets(
            list(chain.from_iterable(split)), frequency.value
        )
        filled = np.flatnonzero(np.diff(bounds))
        starts = bounds[filled]
        sizes = np.diff(bounds)[filled]
        mixed = mix64(words)
        yield (
            np.add.reduceat(mixed, starts),
            np.add.reduceat(mix64(mixed), starts),
            np.repeat(ids, n_lines)[filled],
            concat_ranges(0, n_lines)[filled],
            *build_line_sketches(mixed, starts, sizes, least),
        )


def _load_word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for rows in split_batches(batches):
        wanted, split = rows["lines"].to_pylist(), (
            text.split(b"\n") for text in rows["text"].to_pylist()
        )
        lines = [
            lines[number]
            for lines, numbers in zip(split, wanted, strict=True)
            for number in numbers
        ]
        ids = np.repeat(rows["doc_id"].to_numpy(), list(map(len, wanted)))
        yield ids, rows["lines"].flatten(), pack_binary_column(*_build_word_sets(lines))


def _find_duplicates_in_cells(
    least: Fraction, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """The probes that are similar to an earlier line of their cell. The cell's first line settles most of them."""
    cell = bounds_to_row_indices(bounds)
    batch = batch.take(
        np.lexsort((batch["line"].to_numpy(), batch["doc_id"].to_numpy(), cell))
    )
    doc_ids = batch["doc_id"].to_numpy()
    lines = batch["line"].to_numpy()
    sets = unpack_binary_column(batch["set"], np.uint64)
    is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
    sizes = batch["size"].to_numpy()
    waiting = is_probe.copy()
    longest = max_match_sizes(sizes, batch["rest"].to_numpy(), least)
    for start, stop in pairwise(bounds.tolist()):
        for earlier in range(start, stop - 1):
            if not len(
                later := earlier + 1 + np.flatnonzero(waiting[earlier + 1 : stop])
            ):
                break
            later = later[
                (doc_ids[later] != doc_ids[earlier]) | (lines[later] != lines[earlier])
            ]
            if len(
                later := later[
                    (sizes[later] <= longest[earlier])
                    & (sizes[earlier] <= longest[later])
                ]
            ):
                waiting[filter_by_jaccard(*sets, earlier, later, least)] = False
    yield doc_ids[is_probe & ~waiting], lines[is_probe & ~waiting]
