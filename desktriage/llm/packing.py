"""Pack document chunks into training sequences using first-fit decreasing bin packing.

Chunks are hash-partitioned into groups of a few thousand, and each group is packed independently. This shuffles the
corpus and bounds task memory with little wasted space, since only the last sequences of a group can be underfilled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desktriage.llm.batches import Columns, map_groups
from desktriage.llm.corpus import get_corpus_size, prepare_texts
from desktriage.llm.tokens import tokenize_into_chunks

_DOCUMENTS_PER_GROUP = 4096
_BYTES_PER_GROUP = 8 * 2**20
# Larger encoding tasks get a higher hit rate from the word cache.
_BYTES_PER_ENCODING_TASK = 256 * 2**20


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    by_word: bool = False,
    seed: int = 42,
    payload: Sequence[Column | str] = ("ids",),
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, split it into chunks of up to ``capacity`` tokens, and pack them.

    ``tokenizer_file`` is the path of a ``tokenizers`` JSON file on the submitting machine. Set ``by_word`` if the
    tokenizer discards whitespace and never merges letters with punctuation. Repeated words are then encoded only
    once, which produces the same ids several times faster.

    Returns one row per chunk with ``doc_id``, ``start``, ``length``, the ``payload`` columns, ``doc_tokens``,
    ``sequence_id`` and ``offset``. The payload is computed from ``ids`` (little-endian uint32) before the shuffle. A
    null or empty text produces one chunk containing ``end_id``. See :mod:`desktriage.llm` for other input edge cases.
    """
    texts = prepare_texts(docs)
    n_docs, n_bytes = get_corpus_size(texts)
    n_groups = max(
        1,
        math.ceil(n_docs / _DOCUMENTS_PER_GROUP),
        math.ceil(n_bytes / _BYTES_PER_GROUP),
    )
    n_tasks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        n_bytes // _BYTES_PER_ENCODING_TASK,
    )
    chunks = tokenize_into_chunks(
        texts.coalesce(n_tasks), tokenizer_file, end_id, capacity, by_word
    )
    return pack_pieces(
        chunks.select("doc_id", "start", "length", *payload, "doc_tokens"),
        capacity,
        n_groups,
        seed,
    )


def pack_pieces(
    chunks: DataFrame, capacity: int, groups: int, seed: int = 42
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk, given its ``doc_id``, ``start`` and ``length``.

    Each sequence holds at most ``capacity`` tokens, with its chunks contiguous from offset 0. Ties on length are broken
    by document order, so the result is deterministic for a given input and seed. Other columns are passed through,
    except that existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    chunks = chunks.drop("sequence_id", "offset")
    # The group key is also the id of the group's first sequence; its later sequence ids increase in steps of ``groups``.
    keyed_chunks = chunks.withColumn(
        "sequence_id", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start"), F.lit(groups))
    )
    pack = partial(_pack_groups, capacity, groups)
    return map_groups(
        keyed_chunks,
        ["sequence_id"],
        pack,
        f"{chunks.schema.toDDL()}, sequence_id long, offset long",
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate the ``ids`` of packed chunks into rows of ``(sequence_id, n_tokens, n_padding, ids)``.

    Each sequence is padded to ``capacity``, unless its length is a power of two and can be batched without padding.
    """
    ordered_ids = F.array_sort(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), ordered_ids.alias("parts")
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    concatenated_ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    ids = F.rpad(
        concatenated_ids,
        (4 * padded_length).cast("int"),
        F.lit(pad_id.to_bytes(4, "little")),
    )
    return sequences.withColumns(
        {"n_padding": padded_length - F.col("n_tokens"), "ids": ids}
    ).drop("parts")


def first_fit(lengths: Sequence[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each length to the first bin with enough free space, yielding ``(bin_index, offset)``.

    Uses a tournament tree: each leaf holds a bin's free space, and each internal node the maximum of its children.
    """
    n_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    for length in lengths:
        if length > capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit into a sequence of {capacity}."
            )
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        yield node - n_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])


def _pack_groups(
    capacity: int, groups: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    for start, stop in pairwise(bounds):
        group = batch[start:stop].sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        bins, offsets = np.array(
            list(first_fit(group["length"].to_pylist(), capacity))
        ).T
        yield *group.columns[:-1], group[
            "sequence_id"
        ].to_numpy() + groups * bins, offsets
