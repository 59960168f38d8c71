"""Build a trie of shared conversation prefixes from composable fingerprints.

A conversation may be spliced: it starts with the head of a base conversation and continues with its own turns. Spliced
text is never materialized. Each prefix's fingerprint is the product of the fingerprints of the base's head and of the
conversation's own suffix up to that turn, and a node is a group of prefixes with equal fingerprints. Every prefix keeps
a reference to its last stored turn. A group is collision-free if its members agree on their parent and on that turn,
so texts are fetched and compared only when the references differ.

No stage iterates over the depth of the trie. Each node is owned by its member with the smallest ``conv_id``, so a sum
over a subtree reduces to a single aggregation over the members of the subtree's root.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desktriage.llm.fingerprints import (
    PRIME,
    Fingerprint,
    concat_fingerprints,
    compute_prefix_fingerprints,
)
from desktriage.llm.scratch import join_aggregate, store
from desktriage.runtime import (
    broadcast_if_small,
    run_outside_scratch_scope,
    scratch_scope,
)

_SEEDS = range(3)


class Trie(NamedTuple):
    """Trie ``nodes`` keyed by ``(conv_id, depth)``, and ``endings`` mapping each ``member`` to its last node's key."""

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    conversations: DataFrame, splices: DataFrame | None = None
) -> Trie:
    """Build a trie from ``conv_id, turn, role, text`` rows, with one node per distinct sequence of leading turns.

    Each ``conv_id, base_id, head`` row in ``splices`` replaces the first ``head`` turns of a conversation with those of
    the stored (unspliced) base. A shorter base contributes all its turns, and a missing base contributes none. If a
    conversation has several splices, the greatest ``(head, base_id)`` applies. Splices for missing conversations are
    ignored.

    Each node has ``conv_id`` (the smallest among its members), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, and the subtree totals ``n_leaves`` and ``saved_tokens`` (the words that all but one member of each
    node would repeat). ``source_id`` and ``source_turn`` identify its last stored turn. The root has depth 0 and null
    source columns.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. A null role or text is treated as
    empty, and duplicate rows count as separate turns. Rows with a null ``conv_id`` and extra columns are ignored. Empty
    input produces no nodes.
    """
    text_columns = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    ]
    turns = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *text_columns
    )
    turns = turns.where(F.isnotnull("conv_id"))
    if splices is None:
        splices = turns.select(
            "conv_id", F.col("conv_id").alias("base_id"), F.lit(0).alias("head")
        ).limit(0)
    for seed in _SEEDS:
        with scratch_scope(turns.sparkSession):
            prefixes, last_nodes = _apply_splices(
                compute_prefix_fingerprints(_hash_turns(turns, seed)), splices
            )
            nodes = store(_aggregate_nodes(prefixes), "nodes")
            shared_nodes = nodes.where("n_convs > 1").select(
                "node", F.col("conv_id").alias("owner"), "is_mixed"
            )
            shared_nodes = broadcast_if_small(shared_nodes)
            shared_prefixes = store(prefixes.join(shared_nodes, "node"), "shared-steps")
            if nodes.where("is_forked").isEmpty() and _are_turns_consistent(
                turns, shared_prefixes.where("is_mixed"), seed
            ):
                endings = last_nodes.join(nodes, "node").select(
                    "conv_id", F.col("node.turns").alias("depth"), "member"
                )
                tables = (
                    _add_node_statistics(nodes, shared_nodes, shared_prefixes),
                    endings,
                )
                return Trie(
                    *(
                        run_outside_scratch_scope(partial(store, table, "trie"))
                        for table in tables
                    )
                )
    raise RuntimeError(
        f"Different prefixes had the same fingerprint under each of {len(_SEEDS)} seeds."
    )


def _turn_hashes(seed: int) -> list[Column]:
    return [
        F.pmod(F.xxhash64(F.lit(f"{seed}{name}"), "role", "text"), PRIME).alias(name)
        for name in "xyz"
    ]


def _turn_reference() -> Column:
    """Return a struct that identifies a stored turn. The hash distinguishes turns with the same turn number."""
    return F.struct("conv_id", "turn", "x").alias("source")


def _hash_turns(turns: DataFrame, seed: int) -> DataFrame:
    """Hash each turn and count its words, keeping the role and text only where they are needed as a tiebreaker."""
    keyed_turns = turns.withColumn("place", F.struct("conv_id", "turn"))
    duplicate_keys = broadcast_if_small(
        store(keyed_turns.groupBy("place").count().where("count > 1"), "ties")
    )
    hashed_turns = keyed_turns.join(duplicate_keys, "place", "left").select(
        "conv_id",
        "turn",
        F.when(F.isnotnull("count"), F.struct("role", "text")).alias("tie"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        *_turn_hashes(seed),
    )
    return store(hashed_turns, "turns")


def _apply_splices(
    prefixes: DataFrame, splices: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``conv_id, node, parent, source`` for each prefix after splicing, and the last ``node`` per ``member``."""
    max_splice = F.max(
        F.struct(F.col("head").cast("long"), F.col("base_id").cast("long"))
    ).alias("splice")
    splices = (
        splices.where("head > 0")
        .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(max_splice)
    )
    matched_splices = splices.join(
        prefixes.where("after.turns = 1"), "conv_id", "left_semi"
    )
    splices = store(
        matched_splices.select("conv_id", "splice.*").toDF(
            "conv_id", "head", "base_id"
        ),
        "splices",
    )
    original_prefixes = prefixes.select(
        "conv_id",
        F.col("after").alias("node"),
        F.col("before").alias("parent"),
        _turn_reference(),
    )
    heads = original_prefixes.where(
        F.col("node.turns") <= (splices.agg(F.max("head")).first()[0] or 0)
    )
    base_heads = splices.join(
        heads.withColumnRenamed("conv_id", "base_id"), "base_id"
    ).where("node.turns <= head")
    base_heads = store(base_heads.select(*original_prefixes.columns), "heads")
    replaced_heads = splices.join(heads, "conv_id").where("node.turns <= head")

    # Prepending the ``graft`` fingerprint to a longer prefix cancels the conversation's own head and substitutes the base's.
    parts = {
        "whole": original_prefixes,
        "borrowed": base_heads,
        "replaced": replaced_heads,
    }
    tagged_parts = [
        df.select("conv_id", "node", F.lit(name).alias("part"))
        for name, df in parts.items()
    ]
    identity = Fingerprint().column()
    longest_prefix_aggs = [
        F.coalesce(F.max(F.when(F.col("part") == name, F.col("node"))), identity).alias(
            name
        )
        for name in parts
    ]
    longest_prefixes = (
        reduce(DataFrame.union, tagged_parts)
        .groupBy("conv_id")
        .agg(*longest_prefix_aggs)
    )
    head_transform = (
        Fingerprint.at("borrowed").then(Fingerprint.at("replaced").inverse()).column()
    )
    n_replaced_turns = F.col("replaced.turns").alias("cut")
    head_transforms = store(
        longest_prefixes.select(
            "conv_id", "whole", n_replaced_turns, head_transform.alias("graft")
        ),
        "grafts",
    )

    suffixes = original_prefixes.join(head_transforms, "conv_id").where(
        "node.turns > cut"
    )
    rebased_suffixes = suffixes.select(
        "conv_id",
        concat_fingerprints("graft", "node"),
        concat_fingerprints("graft", "parent"),
        "source",
    )
    roots = head_transforms.select("conv_id", identity, F.lit(None), F.lit(None))
    last_nodes = head_transforms.select(
        F.col("conv_id").alias("member"),
        concat_fingerprints("graft", "whole").alias("node"),
    )
    return store(base_heads.union(rebased_suffixes).union(roots), "steps"), last_nodes


def _aggregate_nodes(prefixes: DataFrame) -> DataFrame:
    """Group prefixes into nodes, flagging those with multiple parents (``is_forked``) or source turns (``is_mixed``)."""
    return prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.min("parent").alias("parent"),
        F.min("source").alias("source"),
        (F.min("parent") != F.max("parent")).alias("is_forked"),
        (F.min("source") != F.max("source")).alias("is_mixed"),
    )


def _are_turns_consistent(turns: DataFrame, prefixes: DataFrame, seed: int) -> bool:
    """Return whether, for every node, all stored turns referenced by its prefixes have the same role and text."""
    references = store(prefixes.select("node", "source").distinct(), "references")
    contents = turns.select("*", _turn_hashes(seed)[0]).select(
        _turn_reference(), F.struct("role", "text").alias("content")
    )
    referenced_contents = contents.join(
        broadcast_if_small(references.select("source")), "source", "left_semi"
    ).distinct()
    has_mismatch = (F.min("content") != F.max("content")).alias("differ")
    return (
        referenced_contents.join(references, "source")
        .groupBy("node")
        .agg(has_mismatch)
        .where("differ")
        .isEmpty()
    )


def _add_node_statistics(
    nodes: DataFrame, shared_nodes: DataFrame, shared_prefixes: DataFrame
) -> DataFrame:
    """Add the parent id, child count and subtree totals to each node.

    The subtree of a single-member node is one path, so only shared nodes need to aggregate over their members. A member
    contributes a leaf if it owns one. Its repeated words run from the current node down to the deepest node on its path
    that another conversation owns.
    """
    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    nodes = store(nodes.join(child_counts, "node", "left"), "nodes")
    leaves = nodes.where(F.isnull("n_children")).select(
        "conv_id", F.lit(1).alias("leaf"), F.lit(0).alias("repeated")
    )
    is_repeat = F.col("conv_id") != F.col("owner")
    repeats = shared_prefixes.where(is_repeat).select("conv_id", F.lit(0), "node.words")
    member_stats = (
        leaves.union(repeats)
        .groupBy("conv_id")
        .agg(*(F.max(name).alias(name) for name in ("leaf", "repeated")))
    )
    saved_tokens = F.sum(
        F.when(is_repeat, F.col("repeated") - F.zeroifnull("parent.words"))
    ).alias("saved_tokens")
    subtree_totals = (
        join_aggregate(shared_prefixes, member_stats, "conv_id")
        .groupBy("node")
        .agg(F.sum("leaf").alias("n_leaves"), saved_tokens)
    )
    parent_owners = shared_nodes.select(F.col("node").alias("parent"), "owner")
    return (
        nodes.join(parent_owners, "parent", "left")
        .join(broadcast_if_small(store(subtree_totals, "sums")), "node", "left")
        .select(
            "conv_id",
            F.col("node.turns").alias("depth"),
            F.when(F.isnotnull("parent"), F.coalesce("owner", "conv_id")).alias(
                "parent_conv_id"
            ),
            "n_convs",
            F.zeroifnull("n_children").alias("n_children"),
            F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
            F.zeroifnull("saved_tokens").alias("saved_tokens"),
            F.col("source.conv_id").alias("source_id"),
            F.col("source.turn").alias("source_turn"),
        )
    )
