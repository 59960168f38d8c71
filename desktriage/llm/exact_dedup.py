"""Exact deduplication by Grace hashing.

Records are partitioned into buckets by a hash of their text. A bucket that fits in memory is deduplicated with an
open-addressing hash table that compares full texts, so hash collisions never cause false matches. An oversized bucket
is split into parts that are deduplicated separately, spilled to the shared directory and repartitioned with a
different hash. This partial deduplication lets the recursion terminate for a very large group of duplicates, which
no hash of the text could split.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from desktriage.llm.batches import Columns, TextChunks, map_groups, map_texts
from desktriage.llm.corpus import prepare_texts
from desktriage.llm.scratch import store, stores_result
from desktriage.runtime import broadcast_if_small

# The text is non-null only while a record is its group's representative and may still have unmerged duplicates.
_RECORD_SCHEMA = "doc_id long, keep_id long, group_size long, text binary"
_RECORD_OVERHEAD_BYTES = 128
_BUCKETS_PER_CORE = 64

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_MULTI_SPACE_PATTERN = re.compile(rb"  +")


@stores_result
def exact_duplicates(docs: DataFrame, bucket_bytes: int = 32 * 2**20) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per document with ``doc_id``, ``keep_id`` (the smallest id in its group), ``group_size``, ``kept``
    and the ``text_sha256`` of its normalized text. Null and empty texts form one group. Each hash table holds at most
    ``bucket_bytes`` of records, or four records if that is larger. See :mod:`desktriage.llm` for how irregular input
    rows are handled.
    """
    records = map_texts(
        prepare_texts(docs),
        _deduplicate_map_side,
        f"{_RECORD_SCHEMA}, text_sha256 string",
        bucket_bytes,
    )
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return _resolve(records, bucket_bytes, 0).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def _resolve(records: DataFrame, bucket_bytes: int, depth: int) -> DataFrame:
    """Spill the records and recursively assign each the final ``keep_id`` and ``group_size`` of its representative."""
    record_bytes = F.least(
        F.length("text") + _RECORD_OVERHEAD_BYTES, F.lit(bucket_bytes / 4)
    )
    bucketing_cols = {
        "weight": F.when(F.col("text").isNotNull(), record_bytes),
        "hash": F.xxhash64(F.lit(depth), "text"),
    }
    spilled = store(records.withColumns(bucketing_cols), "spill")
    pending = spilled.where(F.col("weight").isNotNull())
    if not (total_bytes := pending.agg(F.sum("weight")).first()[0]):
        return spilled

    num_cores = records.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        math.ceil(2 * total_bytes / bucket_bytes), _BUCKETS_PER_CORE * num_cores
    )
    pending = pending.withColumn("bucket", F.pmod("hash", F.lit(num_buckets)))
    oversized_buckets = (
        pending.groupBy("bucket")
        .agg(F.ceil(F.sum("weight") / bucket_bytes).alias("parts"))
        .where("parts > 1")
    )
    salted = pending.join(
        broadcast_if_small(oversized_buckets), "bucket", "left"
    ).fillna({"parts": 1})
    salted = salted.withColumn(
        "part", F.pmod(F.xxhash64(F.lit(depth), "doc_id"), "parts")
    )

    merged = _resolve(
        map_groups(salted, ["bucket", "part"], _merge_bucket_parts, _RECORD_SCHEMA),
        bucket_bytes,
        depth + 1,
    )
    final_groups = merged.select(
        F.col("doc_id").alias("keep_id"),
        F.struct("keep_id", "group_size").alias("final"),
    )
    resolved_cols = {
        name: F.coalesce(f"final.{name}", name) for name in ("keep_id", "group_size")
    }
    return (
        spilled.join(final_groups, "keep_id", "left")
        .withColumns(resolved_cols)
        .drop("final")
    )


def _deduplicate_map_side(chunks: TextChunks) -> Iterator[Columns]:
    for ids, texts in chunks:
        texts = [
            _MULTI_SPACE_PATTERN.sub(b" ", text.translate(_WHITESPACE_TO_SPACE))
            for text in texts
        ]
        digests = [hashlib.sha256(text).hexdigest() for text in texts]
        yield *_merge_duplicates(
            ids, np.ones(len(ids), np.int64), texts, final=False
        ), digests


def _merge_bucket_parts(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
    for part in (batch[start:stop] for start, stop in pairwise(bounds)):
        is_whole_bucket = part["parts"][0].as_py() == 1
        yield _merge_duplicates(
            part["doc_id"].to_numpy(),
            part["group_size"].to_numpy(),
            part["text"].to_pylist(),
            is_whole_bucket,
        )


def _merge_duplicates(
    ids: np.ndarray, group_sizes: np.ndarray, texts: list[bytes], final: bool
) -> Columns:
    """Group equal texts with a linear-probing hash table, using the smallest id as each group's representative."""
    slots = [None] * (2 * len(texts) + 1)
    representatives = np.empty(len(texts), np.int64)
    for row in np.argsort(ids).tolist():
        slot = zlib.crc32(texts[row]) % len(slots)
        while slots[slot] is not None and texts[slots[slot]] != texts[row]:
            slot = (slot + 1) % len(slots)
        if slots[slot] is None:
            slots[slot] = row
        representatives[row] = slots[slot]
    merged_sizes = np.zeros(len(texts), np.int64)
    np.add.at(merged_sizes, representatives, group_sizes)
    pending_texts = [
        None if final or representatives[row] != row else text
        for row, text in enumerate(texts)
    ]
    return ids, ids[representatives], merged_sizes[representatives], pending_texts
