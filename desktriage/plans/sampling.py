"""Jobs for reproducible splitting and sampling of the prepared tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desktriage.layout import SEED
from desktriage.operators import splits
from desktriage.plans.stages import BACKGROUND_SIZE, TAIL_SIZE, build_corpus


def split_stratified(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split the prepared tickets 80/20 into training and validation sets, stratified by department."""
    tickets = build_corpus(spark, data_dir, ["department"]).kept
    return splits.stratified_split(tickets.select("ticket_id", "department"), seed=seed)


def split_holdout(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split the prepared tickets 70/30 into training and test sets for evaluating feature subsets."""
    return splits.holdout_split(
        build_corpus(spark, data_dir, ()).kept.select("ticket_id"), seed=seed
    )


def assign_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign the training tickets to stratified folds for stacking."""
    train_df = (
        split_stratified(spark, data_dir, seed)
        .where(F.col("split") == "train")
        .drop("split")
    )
    return splits.assign_stratified_folds(train_df, folds=folds, seed=seed)


def sample_background_texts(
    spark: SparkSession, data_dir: str, size: int = BACKGROUND_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample stored ticket texts to use as the background dataset for Shapley values."""
    return build_corpus(spark, data_dir, ()).background(size, seed)


def tail_slice(spark: SparkSession, data_dir: str, size: int = TAIL_SIZE) -> DataFrame:
    """Return the first ``size`` tickets from the last 20% of the prepared table, in insertion order."""
    return build_corpus(spark, data_dir, ()).tail(size)
