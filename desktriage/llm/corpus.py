"""Corpus table schemas and helpers that normalize documents for the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from desktriage.runtime import broadcast_if_small, ensure_min_parallelism

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` using its schema in :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_bytes(column: str = "text") -> Column:
    """Cast text to UTF-8 bytes, treating null as empty. Tasks use bytes so that invalid encodings cannot fail them."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep one row per ID, the one with the lexicographically greatest text.

    Uniqueness is checked on the ID column first, to avoid shuffling the texts when there are no duplicates.
    """
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    if (valid_docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 0) <= 1:
        return valid_docs
    return (
        valid_docs.groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), text_bytes()).alias("row"))
        .select("row.*")
    )


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` with unique IDs and binary text, partitioned to use all cores."""
    unique_docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    return ensure_min_parallelism(
        unique_docs.select("doc_id", text_bytes().alias("text"))
    )


def get_corpus_size(texts: DataFrame) -> tuple[int, int]:
    """Return the row count and total text size in bytes of a :func:`prepare_texts` result."""
    n_texts, n_bytes = texts.agg(F.count("*"), F.sum(F.length("text"))).first()
    return n_texts, n_bytes or 0


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` and anti-join on ``doc_id`` with the materialized ``excluded``, keeping all columns."""
    excluded_ids = broadcast_if_small(excluded.select("doc_id")).alias("unwanted")
    return (
        deduplicate_by_id(docs)
        .alias("docs")
        .join(
            excluded_ids, F.col("docs.doc_id") == F.col("unwanted.doc_id"), "left_anti"
        )
    )
