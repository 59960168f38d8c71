"""Partition the candidate buckets of a similarity join into cells small enough for a single task.

A bucket is a set of records with the same ``anchor`` key, and any two similar records share at least one bucket.
Buckets can be heavily skewed, for example by a cluster of near-duplicates, so their pairs are never materialized.
Members are first compared within blocks, with the bucket's first member replicated to every block. This resolves
nearly all of a large cluster at linear cost. Only the unresolved members are then compared with the entire bucket,
so no match is missed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desktriage.llm.scratch import join_aggregate

CELL_KEYS = ("anchor", "probe_block", "block")

# A record with a large set counts as multiple records when sizing blocks.
_ELEMENTS_PER_RECORD = 4096


def with_block_counts(
    members: DataFrame, id_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Drop singleton buckets, then add each bucket's block count (``blocks``) and an ``is_first`` member flag.

    ``members`` has one row per ``anchor`` and record, with the record's ``id_cols`` and the ``size`` of its set.
    """
    record_key = F.struct(*id_cols)
    bucket_stats = members.groupBy("anchor").agg(
        F.count("*").alias("n"),
        F.ceil(F.sum(_block_fill_fraction(block_size))).alias("blocks"),
        F.min(record_key).alias("first"),
    )
    joined = join_aggregate(members, bucket_stats.where("n > 1"), "anchor")
    return joined.withColumn("is_first", record_key == F.col("first")).drop(
        "n", "first"
    )


def assign_intra_block_cells(members: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Assign each member to one cell as a probe, replicating each bucket's first member to all of its cells."""
    block_ids = F.when(F.col("is_first"), _all_block_ids("blocks")).otherwise(
        F.array(_hash_to_block("blocks", id_cols))
    )
    probes = members.withColumns({"probe_block": F.lit(0), "is_probe": F.lit(True)})
    return probes.withColumn("block", F.explode(block_ids))


def flag_minority_members(
    members: DataFrame, min_block_size: int, block_size: int
) -> DataFrame:
    """Keep buckets with multiple ``label`` values, and flag members without the most common label as ``is_open``.

    ``blocks`` is computed so that the block size is roughly the number of open members, clamped between
    ``min_block_size`` and ``block_size``. Larger blocks would barely reduce the replication of open members and would
    distribute the work less evenly.
    """
    label_stats = members.groupBy("anchor", "label").agg(
        F.count("*").alias("n"), F.sum(_block_fill_fraction(block_size)).alias("room")
    )
    target_size = F.least(
        F.greatest(F.sum("n") - F.max("n"), F.lit(min_block_size)), F.lit(block_size)
    )
    bucket_stats = label_stats.groupBy("anchor").agg(
        F.count("*").alias("labels"),
        F.max(F.struct("n", "label"))["label"].alias("commonest"),
        F.ceil(F.sum("room") * block_size / target_size).alias("blocks"),
    )
    joined = join_aggregate(members, bucket_stats.where("labels > 1"), "anchor")
    return joined.withColumn("is_open", F.col("label") != F.col("commonest")).drop(
        "labels", "commonest"
    )


def assign_cross_block_cells(
    members: DataFrame, id_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Assign cells so that each ``is_open`` member is compared, as a probe, with every member of its bucket."""
    probe_block_counts = (
        members.where("is_open")
        .groupBy("anchor")
        .agg(F.ceil(F.sum(_block_fill_fraction(block_size))).alias("probe_blocks"))
    )
    members = join_aggregate(members, probe_block_counts, "anchor")
    probes = (
        members.where("is_open")
        .withColumns(
            {
                "probe_block": _hash_to_block("probe_blocks", id_cols),
                "is_probe": F.lit(True),
            }
        )
        .withColumn("block", F.explode(_all_block_ids("blocks")))
    )
    candidates = members.withColumns(
        {"block": _hash_to_block("blocks", id_cols), "is_probe": F.lit(False)}
    )
    return probes.unionByName(
        candidates.withColumn("probe_block", F.explode(_all_block_ids("probe_blocks")))
    )


def _block_fill_fraction(block_size: int) -> Column:
    return F.least(
        F.ceil(F.col("size") / _ELEMENTS_PER_RECORD) / block_size, F.lit(0.5)
    )


def _hash_to_block(block_count_col: str, id_cols: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(F.lit(block_count_col), *id_cols), block_count_col)


def _all_block_ids(block_count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(block_count_col) - 1)
