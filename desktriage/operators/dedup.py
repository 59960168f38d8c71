"""Key-based deduplication."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, key: str = "ticket_id", order_by: Column | str = "id"
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key. Rows that tie within a key must be identical.

    Uses an aggregation rather than a window, so each task reduces a hot key to one row before the shuffle
    and unused columns are pruned.
    """
    agg_exprs = [
        F.min_by(name, order_by).alias(name) for name in df.columns if name != key
    ]
    return df.groupBy(key).agg(*agg_exprs).select(*df.columns)


def drop_duplicate_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, assuming rows with equal keys are identical.

    Spark deduplicates map-side in batch queries but not in streaming ones, where a repeatedly redelivered
    message would overload one task. Streams are therefore deduplicated per Arrow batch before the shuffle.
    """
    if df.isStreaming:
        df = df.mapInArrow(partial(_deduplicate_batches, keys), df.schema)
    return df.dropDuplicates(list(keys))


def _deduplicate_batches(
    keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(
            {key: batch[key] for key in keys} | {"_place": np.arange(len(batch))}
        )
        first_indices = indexed_keys.group_by(list(keys), use_threads=False).aggregate(
            [("_place", "min")]
        )
        yield batch.take(first_indices["_place_min"].combine_chunks())
