"""Test the prefix trie against a reference that splices turns and inserts them sequentially. All chats are synthetic."""

import hashlib
import random
import zlib
from collections import defaultdict
from functools import reduce

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from desktriage.llm import prefix_trie
from desktriage.llm.digests import sha256_per_group
from desktriage.llm.fingerprints import PRIME, Fingerprint
from desktriage.runtime import create_local_df

COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)


def sha256_of(numbers) -> str:
    return hashlib.sha256(",".join(map(str, sorted(numbers))).encode()).hexdigest()


def build_reference_trie(rows, splices: dict[int, tuple[int, int]]) -> list[tuple]:
    """Build the trie in memory and return each node's column values and the ids of conversations ending there."""
    turns_by_conv = defaultdict(list)
    for conv_id, _, _, *turn in sorted(
        (c, n is not None, n, r or "", t or "") for c, n, r, t in rows if c is not None
    ):
        turns_by_conv[conv_id].append(tuple(turn))
    nodes = {}
    for conv_id, turns in turns_by_conv.items():
        (base_id, prefix_length), parent = splices.get(conv_id, (None, 0)), None
        for depth, turn in enumerate(
            [
                ("", ""),
                *turns_by_conv.get(base_id, [])[:prefix_length],
                *turns[prefix_length:],
            ]
        ):
            new_node = {
                "id": conv_id,
                "depth": depth,
                "parent": parent,
                "n": 0,
                "ends": [],
                "below": [],
            }
            parent = nodes.setdefault(
                (id(parent), turn), new_node | {"words": len(turn[1].encode().split())}
            )
            parent["n"] += 1
        parent["ends"].append(conv_id)
    node_rows = []
    for node in reversed(nodes.values()):
        n_leaves = sum(child_leaves for child_leaves, _ in node["below"]) or 1
        saved_tokens = (
            sum(child_saved for _, child_saved in node["below"])
            + (node["n"] - 1) * node["words"]
        )
        if parent := node["parent"]:
            parent["below"].append((n_leaves, saved_tokens))
        stats = node["n"], len(node["below"]), n_leaves, saved_tokens
        node_rows.append(
            (node["id"], node["depth"], parent and parent["id"], *stats, node["ends"])
        )
    return sorted(node_rows)


def build_actual_trie(
    spark, rows, splices: dict[int, tuple[int, int]] | None = None
) -> list[tuple]:
    turns_df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    turns_df = turns_df.withColumns(
        {
            name: F.lit("clash")
            for name in ("node", "x", "head", "count", "source", "range")
        }
    )
    splice_records = [(conv_id, *splice) for conv_id, splice in (splices or {}).items()]
    splice_records = create_local_df(
        spark, splice_records, "conv_id long, base_id long, head int"
    )
    trie = prefix_trie.build_prefix_trie(turns_df, splice_records if splices else None)
    endings_by_node = defaultdict(list)
    for conv_id, depth, member_id in sorted(trie.endings.collect()):
        endings_by_node[conv_id, depth].append(member_id)
    return sorted(
        (*node, endings_by_node[node[:2]])
        for node in trie.nodes.select(COLUMNS).collect()
    )


def test_fingerprints_support_concatenation_and_prefix_removal():
    rng = random.Random(1)
    turns = [
        Fingerprint.of_turn(n, *(rng.randrange(PRIME) for _ in "xyz")) for n in range(6)
    ]
    prefix, suffix, combined = (
        reduce(Fingerprint.then, part, Fingerprint())
        for part in (turns[:2], turns[2:], turns)
    )
    assert prefix.then(suffix) == combined != suffix.then(prefix)
    assert prefix.inverse().then(combined) == suffix and (
        combined.turns,
        combined.words,
    ) == (6, 15)


def test_spliced_conversations_with_edge_cases_match_reference_trie(spark):
    rng = random.Random(2)
    texts = [None, "", "hi", "hi there\tyou", "é\xa0x y", "😀", "\uffff"]
    roles = ["user"] * 6 + [None, ""]
    rows = [
        (
            conv_id,
            rng.choice([turn] * 6 + [None, 1]),
            rng.choice(roles),
            rng.choice(texts[: 3 + turn]),
        )
        for conv_id in [*range(-5, 300), 2**62, None]
        for turn in range(rng.randrange(1, 7))
    ]
    rows += [
        *rows[:40],
        (400, 0, "user", "long " * 200_000),
        (401, 0, "us", "erhi"),
        (402, 0, "user", "gone"),
    ]
    splices = {
        conv_id: (rng.randrange(-8, 10), rng.randrange(6))
        for conv_id in range(0, 320, 2)
    }
    splices |= {402: (999, 3), 7: (400, 1)}
    expected = build_reference_trie(rows, splices)
    assert (
        build_actual_trie(spark, rows, splices) == expected and 402 in expected[0][-1]
    )


def test_conversations_spanning_multiple_tasks_share_prefix(spark):
    rows = [
        (conv_id, n // 500, "user", f"turn {n % 7}")
        for conv_id in (1, 2)
        for n in range(45_000 + conv_id)
    ]
    rows += [(3, 0, "user", "other")]
    assert build_actual_trie(spark, rows, {3: (2, 30_000)}) == build_reference_trie(
        rows, {3: (2, 30_000)}
    )


@pytest.mark.parametrize("colliding", [{0}, {0, 1, 2}], ids=["once", "always"])
def test_detects_fingerprint_collisions(spark, monkeypatch, colliding):
    original_turn_hashes = prefix_trie._turn_hashes
    constant_hashes = [F.lit(5).cast("long").alias(name) for name in "xyz"]
    monkeypatch.setattr(prefix_trie, "_SEEDS", range(2 if len(colliding) == 1 else 1))
    monkeypatch.setattr(
        prefix_trie,
        "_turn_hashes",
        lambda seed: (
            constant_hashes if seed in colliding else original_turn_hashes(seed)
        ),
    )
    rows = [(1, 0, "user", "yes"), (2, 0, "user", "no"), (3, 0, "user", "yes")]
    if len(colliding) == 1:
        assert build_actual_trie(spark, rows) == build_reference_trie(rows, {})
    else:
        with pytest.raises(RuntimeError, match="same fingerprint"):
            build_actual_trie(spark, rows)


def test_hashes_large_group_in_chunks(spark):
    df = (
        spark.range(-20, 60_000)
        .selectExpr("if(id % 1000 = 0, id, 0L) AS key", "id * 7 AS value")
        .repartition(5)
    )
    expected = {key: sha256_of([7 * key]) for key in range(1000, 60_000, 1000)}
    expected[0] = sha256_of(7 * n for n in range(-20, 60_000) if n % 1000 or not n)
    assert dict(sha256_per_group(df, ["key"], "value").collect()) == expected
