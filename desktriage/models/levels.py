"""Equal-frequency binning of rare features before tree training.

MLlib picks split thresholds from the quantiles of all of a feature's values, including zeros. For a term that occurs
in few tickets, zeros dominate the quantiles and the thresholds fall between its smallest weights. Each threshold then
indicates little more than presence, yet takes a bin in every node's histogram. Equal-frequency bins (levels) over the
non-zero values cover the full range of weights with far fewer bins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from desktriage.functions.vectors import (
    iter_batch_slices,
    sparse_entries,
    to_dense_matrix,
    to_sparse_vectors,
)
from desktriage.models.base import Examples

# A feature is rare if it is non-zero in at most this fraction of the examples.
RARE_FEATURE_SHARE = 0.2

# Values are counted in log-scale buckets about 2% wide, which bounds the histogram size regardless of row count.
_STEPS_PER_DOUBLING = 32
_MAX_SLICE_ENTRIES = 2**19


@dataclass(frozen=True)
class FeatureLevels:
    """Bins for rare features. ``edges[feature]`` holds each bin's upper edge, including zero, padded with NaN."""

    edges: np.ndarray

    @classmethod
    def of(cls, examples: Examples, df: DataFrame, levels: int) -> FeatureLevels:
        """Run :meth:`fit` on the examples' cached ``df``, memoized across all trees and forests trained on them."""
        return examples.once(
            (cls, levels), lambda: cls.fit(df, examples.count, examples.width, levels)
        )

    @classmethod
    def fit(
        cls, df: DataFrame, num_rows: int, width: int, levels: int
    ) -> FeatureLevels:
        """Bin each rare feature's positive and negative values separately, into up to ``levels`` bins per sign."""
        entries_df = df.select(F.inline(sparse_entries(F.col("features")))).where(
            "value <> 0"
        )
        log_bucket = F.floor(F.log2(F.abs("value")) * _STEPS_PER_DOUBLING)
        histogram_df = entries_df.groupBy(
            "index", F.signum("value").alias("sign"), log_bucket
        ).agg(F.count("*").alias("n"), F.max("value").alias("edge"))
        feature_window = Window.partitionBy("index")
        sign_window = Window.partitionBy("index", "sign")
        midrank = F.sum("n").over(sign_window.orderBy("edge")) - F.col("n") / 2
        edges_table = (
            histogram_df.withColumn("present", F.sum("n").over(feature_window))
            .where(F.col("present") <= RARE_FEATURE_SHARE * num_rows)
            .withColumn(
                "level", F.floor(midrank / F.sum("n").over(sign_window) * levels)
            )
            .groupBy(
                "index",
                (F.col("level") + F.when(F.col("sign") > 0, levels).otherwise(0)).alias(
                    "slot"
                ),
            )
            .agg(F.max("edge").alias("edge"))
            .toArrow()
        )
        feature_idx, bin_idx, upper_edges = (
            column.to_numpy() for column in edges_table.columns
        )
        edges = np.full((width, 2 * levels + 1), np.nan)
        edges[feature_idx, bin_idx], edges[feature_idx, -1] = upper_edges, 0
        return cls(edges)

    def round_up(self, df: DataFrame) -> DataFrame:
        """Return ``class`` and ``features``, with each rare feature value rounded up to its bin's upper edge."""
        return df.select("class", F.unwrap_udt("features")).mapInArrow(
            self._round_batches, df.schema
        )

    def true_thresholds(
        self, feature_indices: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Convert split thresholds on binned values to equivalent thresholds on the original values."""
        edges = self.edges[feature_indices]
        floor_edges = np.fmax.reduce(
            np.where(edges <= thresholds[:, None], edges, np.nan), axis=1
        )
        return np.where(np.isnan(floor_edges), thresholds, floor_edges)

    def _round_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        width = len(self.edges)
        is_rare = self.edges[:, -1] == 0
        for batch in (
            chunk
            for input_batch in batches
            for chunk in iter_batch_slices(input_batch, width, _MAX_SLICE_ENTRIES)
        ):
            matrix = to_dense_matrix(batch[1], width)
            rows, columns = np.nonzero((matrix != 0) & is_rare)
            edges = self.edges[columns]
            matrix[rows, columns] = np.where(
                edges >= matrix[rows, columns, None], edges, np.inf
            ).min(axis=1)
            yield pa.record_batch(
                {
                    "class": batch[0],
                    "features": to_sparse_vectors(matrix, np.arange(width), width),
                }
            )
