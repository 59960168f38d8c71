"""Test task retries after executor loss, where shuffle readers may see output from different attempts of one task."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from desktriage.llm.near_dedup import near_duplicates
from desktriage.llm.recompression import remove_repeated_words
from desktriage.llm.scratch import store
from desktriage.llm.shards import (
    PACKET_SCHEMA,
    ShardPartitioner,
    ensure_deterministic_order,
)
from desktriage.llm.suffix_dedup import remove_repeated_bytes
from desktriage.runtime import create_local_df
from tests.llm.support import (
    expected_texts_by_id,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    find_repeated_spans,
    compute_shingle_components,
)
from tests.support import get_physical_plan


@pytest.fixture
def mixed_attempts(monkeypatch):
    """Simulate retries by forcing many shards and computing the packets twice: once for even shards, once for odd."""
    original_map = ShardPartitioner.map

    def map_with_mixed_attempts(partitioner, packets_df, func, schema):
        even_df, odd_df = (
            packets_df.where(F.col("shard") % 2 == parity) for parity in (0, 1)
        )
        return original_map(partitioner, even_df.union(odd_df), func, schema)

    monkeypatch.setattr("desktriage.llm.shards._RECORDS_PER_SHARD", 16)
    monkeypatch.setattr(ShardPartitioner, "map", map_with_mixed_attempts)


def with_nondeterministic_order(spark, rows):
    """Return documents with stable partitioning but a new row order on each evaluation, as after a cluster shuffle."""
    shuffled_df = documents(spark, rows).repartition(
        spark.sparkContext.defaultParallelism, "doc_id"
    )
    return shuffled_df.mapInArrow(
        lambda batches: (
            batch.take(np.random.default_rng().permutation(len(batch)))
            for batch in batches
        ),
        shuffled_df.schema,
    )


@pytest.mark.parametrize(
    ("operator", "items_of", "width"),
    [
        (remove_repeated_bytes, bytes, 200),
        (remove_repeated_words, lambda text: tuple(text.split()), 35),
    ],
    ids=["bytes", "words"],
)
def test_finds_all_repeated_spans_after_task_retry(
    spark, mixed_attempts, operator, items_of, width
):
    rng = random.Random(8)
    passages = [generate_text(rng, 70) for _ in range(4)]
    rows = [
        (n, f"{generate_text(rng, 10)} {passages[n % 4]} {generate_text(rng, 10)}")
        for n in range(120)
    ]
    expected = find_repeated_spans(
        {doc_id: items_of(text) for doc_id, text in expected_texts_by_id(rows).items()},
        width,
    )
    actual = collect_by_id(
        operator(with_nondeterministic_order(spark, rows), width), "spans"
    )
    assert {
        doc_id: [tuple(span.values()) for span in spans]
        for doc_id, spans in actual.items()
    } == expected


def test_finds_all_near_duplicates_after_task_retry(spark, mixed_attempts):
    rng = random.Random(9)
    originals = [generate_text(rng, 150) for _ in range(12)]
    rows = [
        (n, apply_random_edits(rng, originals[n % 12], 1 + n % 5 // 3))
        for n in range(96)
    ]
    actual = collect_by_id(
        near_duplicates(with_nondeterministic_order(spark, rows)),
        "n_shingles",
        "component_id",
    )
    assert actual == compute_shingle_components(expected_texts_by_id(rows), 5)


def test_sorts_texts_only_after_shuffle(spark):
    scan_df = store(documents(spark, [(2, "b"), (1, "a")]), "Exchange")
    assert ensure_deterministic_order(scan_df) is scan_df
    assert "Sort" in get_physical_plan(
        ensure_deterministic_order(scan_df.repartition(2, "text"))
    )


def test_shard_contents_are_independent_of_packet_order(spark):
    packets = [(0, bytes([value] * 2)) for value in (7, 3, 9)]
    partitioner = ShardPartitioner(np.dtype(np.uint8), 6)

    def collect_shard_values(packet_rows):
        packets_df = create_local_df(spark, packet_rows, PACKET_SCHEMA)
        return partitioner.map(
            packets_df,
            lambda shards: ([shard.astype(np.int64)] for shard in shards),
            "value long",
        ).collect()

    assert collect_shard_values(packets) == collect_shard_values(packets[::-1])
