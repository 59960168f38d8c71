"""Pipeline from a table of documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes a session, the previous stage's output and the data directory. All stages but the last preserve the
input columns. Null and empty texts pass through and become a single end-of-document token. From the second stage on,
rows with a null ``doc_id`` are dropped and rows are deduplicated by ``doc_id``. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desktriage.llm.corpus import read_table
from desktriage.llm.decontamination import drop_contaminated
from desktriage.llm.jobs import pack_for_training, toxicity_model
from desktriage.llm.line_dedup import drop_repeated_lines
from desktriage.llm.near_dedup import drop_near_duplicates
from desktriage.llm.scratch import store
from desktriage.llm.toxicity import drop_toxic


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model classifies as toxic."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that become empty as a result."""
    deduped_df = drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group, using 5-word shingles and a 0.8 similarity threshold."""
    return drop_near_duplicates(docs, shingle=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs of all documents as chunks, each with its training sequence and offset within it."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
