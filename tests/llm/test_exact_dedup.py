"""Test Grace hash deduplication against an in-memory reference that groups by full text."""

import hashlib
import random
import re

import numpy as np

from desktriage.llm import exact_dedup
from tests.llm.support import (
    expected_texts_by_id,
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)


def test_recursively_partitions_oversized_buckets_and_finds_all_duplicates(
    spark, monkeypatch
):
    rng = random.Random(3)
    texts = ["the same\ttext"] * 400 + [
        "the  same \r\ntext",
        " the same text",
        "The same text",
        "the\u00a0same text",
    ]
    texts += [
        generate_text(rng, rng.randrange(1, 4), vocabulary=12) for _ in range(800)
    ] + [generate_text(rng, 2000)] * 20
    rows = [*enumerate(rng.sample(texts, len(texts))), *make_edge_case_documents(rng)]
    original_resolve = exact_dedup._resolve
    depths = []
    monkeypatch.setattr(
        exact_dedup,
        "_resolve",
        lambda *args: depths.append(args[-1]) or original_resolve(*args),
    )

    ids_by_text = {}
    for doc_id, text in expected_texts_by_id(rows).items():
        ids_by_text.setdefault(re.sub(rb"[\x20\x09-\x0D]+", b" ", text), []).append(
            doc_id
        )
    expected = {
        doc_id: (ids[0], len(ids), doc_id == ids[0], hashlib.sha256(text).hexdigest())
        for text, ids in ids_by_text.items()
        for doc_id in ids
    }
    result_df = exact_dedup.exact_duplicates(documents(spark, rows), bucket_bytes=2_000)
    assert (
        collect_by_id(result_df, "keep_id", "group_size", "kept", "text_sha256")
        == expected
    )
    assert max(depths) >= 2


def test_hash_collision_does_not_merge_distinct_texts(monkeypatch):
    monkeypatch.setattr(exact_dedup.zlib, "crc32", lambda _: 6)
    _, keep_ids, sizes, _ = exact_dedup._merge_duplicates(
        np.array([7, 5, 3]), np.array([1, 1, 2]), [b"a", b"b", b"a"], final=True
    )
    assert (keep_ids.tolist(), sizes.tolist()) == ([3, 5, 3], [3, 1, 3])


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.exact_duplicates(documents(spark, [])).count() == 0
