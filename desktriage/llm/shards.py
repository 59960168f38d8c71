"""Efficient shuffles of huge numbers of tiny records, such as one for every few words of a corpus.

Spark's per-row overhead would dominate the work on such records, so records for the same shard are packed into one
binary row, called a packet. More shards mean fewer records per packet; the worst case costs the same as one row per
record.

A record's target shard can depend on the records its task processed earlier. After an executor is lost, some shards
hold packets from a task's first attempt and others from its retry, so both attempts must process records in the same
order. :func:`ensure_deterministic_order` guarantees this for documents, and :meth:`ShardPartitioner.map` for packets.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from desktriage.llm.arrays import combine, mix64, find_run_bounds
from desktriage.llm.batches import (
    Columns,
    TextChunks,
    map_batches,
    map_texts,
    pack_binary_column,
    split_batches,
)

PACKET_SCHEMA = "shard long, records binary"

_RECORDS_PER_SHARD = 2**16
_RECORDS_PER_PACKET = 128
_LEAST_PER_DELIVERY = 2**16
_MOST_PER_DELIVERY = 2**20
_CELLS_PER_SHARD = 2**12

# Physical plan operators whose output order may change when a task is retried.
_REORDERING_OPERATOR_PATTERN = re.compile(
    r"^[\W\d]*(Exchange|Scan ExistingRDD)\b", re.MULTILINE
)

# Batches of (hashes, records), where each hash determines its record's shard.
KeyedRecordBatches = Iterable[tuple[np.ndarray, np.ndarray]]


def ensure_deterministic_order(docs: DataFrame) -> DataFrame:
    """Return rows in an order that is stable across task retries: file order or, after a shuffle, ``doc_id`` order."""
    plan = docs._jdf.queryExecution().executedPlan().toString()
    return (
        docs.sortWithinPartitions("doc_id")
        if _REORDERING_OPERATOR_PATTERN.search(plan)
        else docs
    )


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given fields, zero-filling the rest."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def find_equal_key_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each pair of equal keys that are adjacent in sorted order."""
    order = np.argsort(keys := np.ascontiguousarray(keys))
    pair_starts = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[pair_starts], order[pair_starts + 1]


def tied(shard: np.ndarray) -> np.ndarray:
    """Filter a shard from :meth:`ShardPartitioner.by_key` to the records whose ``key`` is duplicated in the dataset."""
    is_duplicate = shard["repeated"].copy()
    is_duplicate[np.concatenate(find_equal_key_pairs(shard["key"]))] = True
    return shard.compress(is_duplicate)


@dataclass(frozen=True)
class ShardPartitioner:
    """Partitions about ``n_records`` records into shards of bounded size, as rows with :data:`PACKET_SCHEMA`."""

    layout: np.dtype
    n_records: int

    @property
    def count(self) -> int:
        """The number of shards."""
        return 1 + self.n_records // _RECORDS_PER_SHARD

    def packets(self, keyed_batches: KeyedRecordBatches) -> Iterator[Columns]:
        """Hash-partition records into per-shard packets."""
        for hashes, records in self.deliveries(keyed_batches):
            shard_ids = (hashes % self.count).astype(np.min_scalar_type(self.count))
            order = np.argsort(shard_ids, kind="stable")
            bounds = find_run_bounds(shard_ids[order])
            yield shard_ids[order[bounds[:-1]]], pack_binary_column(
                records.take(order), bounds
            )

    def by_document(self, record_batches: Iterable[np.ndarray]) -> Iterator[Columns]:
        """Partition records by ``doc_id``."""
        return self.packets(
            (mix64(records["doc_id"].astype(np.uint64)), records)
            for records in record_batches
        )

    def by_key(self, keyed_batches: KeyedRecordBatches) -> Iterator[Columns]:
        """Partition records so that :func:`tied` can detect duplicate ``key`` values. Equal keys must have equal hashes.

        Duplicates within one buffered batch are flagged on the map side. Only one of them goes to the key's shard, to
        match records from other batches, and the rest are salted evenly across shards so that hot keys cause no skew.
        """
        for hashes, records in self.deliveries(keyed_batches):
            earlier, later = find_equal_key_pairs(records["key"])
            records["repeated"] = False
            records["repeated"][earlier] = records["repeated"][later] = True
            hashes[later] = combine(hashes[later], later)
            yield from self.packets([(hashes, records)])

    def map(
        self,
        packets_df: DataFrame,
        func: Callable[[Iterator[np.ndarray]], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Shuffle packets by shard and apply ``func`` to an iterator over each partition's shards."""

        def iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            columns = (
                batch.to_pydict().values()
                for batch in split_batches(batches, column="records")
            )
            for _, shard_packets in groupby(
                (row for values in columns for row in zip(*values, strict=True)),
                itemgetter(0),
            ):
                yield np.frombuffer(
                    b"".join(sorted(records for _, records in shard_packets)),
                    self.layout,
                )

        shuffled_df = packets_df.repartition("shard").sortWithinPartitions("shard")
        return map_batches(
            shuffled_df, lambda batches: func(iter_shards(batches)), schema
        )

    def ties_by_document(self, packets_df: DataFrame) -> DataFrame:
        """Drop records with a unique key from key-partitioned packets, and repartition the rest by document."""
        return self.map(
            packets_df,
            lambda shards: self.by_document(map(tied, shards)),
            PACKET_SCHEMA,
        )

    def deliveries(self, keyed_batches: KeyedRecordBatches) -> KeyedRecordBatches:
        """Buffer small batches until there are enough records to fill a packet per shard, up to a memory cap."""
        flush_threshold = min(
            max(_RECORDS_PER_PACKET * self.count, _LEAST_PER_DELIVERY),
            _MOST_PER_DELIVERY,
        )
        buffer, n_buffered = [], 0
        for batch in keyed_batches:
            buffer.append(batch)
            if (n_buffered := n_buffered + len(batch[0])) >= flush_threshold:
                yield _concat_parts(buffer)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield _concat_parts(buffer)


def compute_bucket_counts(
    texts: DataFrame, bucket_fn: Callable[[list[bytes]], np.ndarray], n_buckets: int
) -> np.ndarray:
    """Count how often ``bucket_fn`` returns each of ``n_buckets`` bucket indices across all texts.

    Only the fixed-size histogram is collected to the driver.
    """
    n_shards = n_buckets // _CELLS_PER_SHARD
    schema = "shard long, counts binary"
    entry_dtype = np.dtype([("cell", "<u2"), ("count", "<i8")])

    def pack_counts(histogram: np.ndarray) -> Iterator[Columns]:
        nonzero_buckets = np.flatnonzero(histogram)
        shard_ids, offsets = np.divmod(nonzero_buckets, _CELLS_PER_SHARD)
        bounds = find_run_bounds(shard_ids)
        yield shard_ids[bounds[:-1]], pack_binary_column(
            make_records(entry_dtype, cell=offsets, count=histogram[nonzero_buckets]),
            bounds,
        )

    def count_partition(chunks: TextChunks) -> Iterator[Columns]:
        histogram = np.zeros(n_buckets, np.int64)
        for _, chunk in chunks:
            np.add.at(histogram, bucket_fn(chunk), 1)
        return pack_counts(histogram)

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        histogram = np.zeros((n_shards, _CELLS_PER_SHARD), np.int64)
        for batch in batches:
            for shard_id, packed_counts in zip(
                batch["shard"].to_pylist(), batch["counts"].to_pylist(), strict=True
            ):
                entries = np.frombuffer(packed_counts, entry_dtype)
                histogram[shard_id, entries["cell"]] += entries["count"]
        return histogram.ravel()

    partial_counts_df = map_texts(texts, count_partition, schema).repartition("shard")
    return merge_counts(
        map_batches(
            partial_counts_df,
            lambda batches: pack_counts(merge_counts(batches)),
            schema,
        )
        .toArrow()
        .to_batches()
    )


def _concat_parts(
    keyed_batches: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate keyed batches. Records are copied as raw bytes, since NumPy would otherwise make one pass per field."""
    hashes, records = zip(*keyed_batches, strict=True)
    return np.concatenate(hashes), np.concatenate(
        [batch.view(np.uint8) for batch in records]
    ).view(records[0].dtype)
