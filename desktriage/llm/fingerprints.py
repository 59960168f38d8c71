"""Composable fingerprints of conversation turn sequences (after Tillich and Zemor, 1994).

Each turn is hashed to a 2 x 2 matrix with determinant 1 modulo a prime, and a sequence to the product of its turns'
matrices. Multiplication is associative but not commutative, so fingerprints form an order-sensitive monoid, and each
has an inverse that removes it as a prefix. Sequences can therefore be concatenated and split without the original
turns. There are about 2**93 possible matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desktriage.llm.arrays import concat_ranges, find_run_bounds
from desktriage.llm.batches import Columns, map_batches
from desktriage.llm.scratch import store
from desktriage.runtime import create_local_df

# Small enough that the sum of two products of residues does not overflow a signed 64-bit integer.
PRIME = 2**31 - 1

_FINGERPRINT_SCHEMA = "struct<turns:long,words:long,a:long,b:long,c:long,d:long>"


class Fingerprint(NamedTuple):
    """A sequence's turn count, word count and hash matrix. Fields may be scalars, arrays or Spark columns."""

    turns: Any = 0
    words: Any = 0
    a: Any = 1
    b: Any = 0
    c: Any = 0
    d: Any = 1

    @classmethod
    def of_turn(cls, word_count: Any, x: Any, y: Any, z: Any) -> Fingerprint:
        """Build the fingerprint of a single turn from three of its hashes, each less than ``PRIME``."""
        return cls(1, word_count, b=x).then(cls(c=y)).then(cls(b=z))

    @classmethod
    def at(cls, col_name: str) -> Fingerprint:
        """Build a fingerprint from the fields of a struct column."""
        return cls(*(F.col(f"{col_name}.{field}") for field in cls._fields))

    def column(self) -> Column:
        """Convert to a struct column. Prefixes of the same sequence sort by length."""
        return F.struct(*map(F.lit, self)).cast(_FINGERPRINT_SCHEMA)

    def then(self, other: Fingerprint) -> Fingerprint:
        """Return the fingerprint of this sequence followed by ``other``."""
        return Fingerprint(
            self.turns + other.turns,
            self.words + other.words,
            (self.a * other.a + self.b * other.c) % PRIME,
            (self.a * other.b + self.b * other.d) % PRIME,
            (self.c * other.a + self.d * other.c) % PRIME,
            (self.c * other.b + self.d * other.d) % PRIME,
        )

    def inverse(self) -> Fingerprint:
        """Return the inverse, which cancels this fingerprint when concatenated on either side."""
        return Fingerprint(
            -self.turns,
            -self.words,
            self.d,
            (PRIME - self.b) % PRIME,
            (PRIME - self.c) % PRIME,
            self.a,
        )


def compute_prefix_fingerprints(turns: DataFrame) -> DataFrame:
    """Return ``conv_id, turn, x`` for each turn, with the conversation's fingerprint ``before`` and ``after`` it.

    ``turns`` is a materialized table with ``conv_id``, the sort keys ``turn`` and ``tie``, and ``words, x, y, z``. It
    is range-partitioned evenly regardless of conversation length, and prefix products are computed per partition. A
    conversation that started in earlier partitions is then corrected with a carry: the product of its earlier turns.
    There is at most one carry per partition.
    """
    sort_keys = ["conv_id", "turn", "tie"]
    partitioned = turns.withColumn(
        "copy", F.monotonically_increasing_id()
    ).repartitionByRange(*sort_keys, "copy")
    sorted_turns = partitioned.sortWithinPartitions(*sort_keys).select(
        "conv_id", "turn", "words", "x", "y", "z"
    )
    local_prefixes = map_batches(
        sorted_turns,
        _compute_prefix_products,
        f"conv_id long, turn long, x long, before {_FINGERPRINT_SCHEMA}, after {_FINGERPRINT_SCHEMA}",
    )
    local_prefixes = store(
        local_prefixes.withColumn("range", F.spark_partition_id()), "prefixes"
    )

    partition_ends = sorted(
        local_prefixes.groupBy("range")
        .agg(F.max(F.struct("conv_id", "after")))
        .collect()
    )
    carries = []
    last_conv_id = None
    product = Fingerprint()
    for (_, (conv_id, after)), (next_partition, _) in pairwise(partition_ends):
        last_conv_id, product = conv_id, (
            product if conv_id == last_conv_id else Fingerprint()
        ).then(Fingerprint(*after))
        carries.append((next_partition, conv_id, product._asdict()))
    carries = create_local_df(
        turns.sparkSession,
        carries,
        f"range int, conv_id long, carry {_FINGERPRINT_SCHEMA}",
    )
    corrected_cols = {
        name: F.when(F.isnull("carry"), F.col(name)).otherwise(
            concat_fingerprints("carry", name)
        )
        for name in ("before", "after")
    }
    return (
        local_prefixes.join(F.broadcast(carries), ["range", "conv_id"], "left")
        .withColumns(corrected_cols)
        .drop("range", "carry")
    )


def concat_fingerprints(left_col: str, right_col: str) -> Column:
    """Return the fingerprint of the sequence in ``left_col`` followed by the sequence in ``right_col``."""
    return Fingerprint.at(left_col).then(Fingerprint.at(right_col)).column()


def _compute_prefix_products(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Compute prefix products per conversation with a doubling (Hillis-Steele) scan, which relies on associativity."""
    last_conv_id, carry = None, Fingerprint()
    for batch in batches:
        conv_ids = batch["conv_id"].to_numpy()
        turn_fingerprints = Fingerprint.of_turn(
            *(batch[name].to_numpy() for name in ("words", "x", "y", "z"))
        )
        products, positions = np.array(
            np.broadcast_arrays(*turn_fingerprints)
        ), concat_ranges(0, np.diff(find_run_bounds(conv_ids)))
        if conv_ids[0] == last_conv_id:
            products[:, 0] = carry.then(Fingerprint(*products[:, 0]))
        for stride in (2**power for power in range(int(positions.max()).bit_length())):
            indices = np.flatnonzero(positions >= stride)
            products[:, indices] = Fingerprint(*products[:, indices - stride]).then(
                Fingerprint(*products[:, indices])
            )
        last_conv_id, carry, after = (
            conv_ids[-1],
            Fingerprint(*products[:, -1]),
            Fingerprint(*products),
        )
        prefix_cols = (
            pa.StructArray.from_arrays(prefix, Fingerprint._fields)
            for prefix in (after.then(turn_fingerprints.inverse()), after)
        )
        yield batch["conv_id"], batch["turn"], batch["x"], *prefix_cols
