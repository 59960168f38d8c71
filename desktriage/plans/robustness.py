"""Jobs that create corrupted copies of the ticket store to test the robustness of cleaning steps and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desktriage.layout import SEED
from desktriage.operators import corruption
from desktriage.plans.store import dedup_tickets
from desktriage.runtime import materialize
from desktriage.sources.releases import publish
from desktriage.sources.schemas import TICKET_FIELDS, WIDE_COLUMNS
from desktriage.sources.tables import TicketStore, read_store, read_table


def inject_text_noise(
    spark: SparkSession, data_dir: str, rate: float = 0.4, seed: int = SEED
) -> DataFrame:
    """Add noise (uppercasing, links, markup and extra whitespace) to a fraction of the stored messages."""
    noisy_df = corruption.add_text_noise(
        read_table(spark, data_dir, "tickets"), rate=rate, seed=seed
    )
    return noisy_df.select("id", "ticket_id", "edits", "noisy_text")


def inject_defects(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Corrupt a copy of the deduplicated tickets with nulls, sentinel outliers and casing variants."""
    return corruption.add_defects(dedup_tickets(spark, data_dir), seed=seed).select(
        WIDE_COLUMNS
    )


def inject_duplicate_keys(
    spark: SparkSession, data_dir: str, target: str | None = None, seed: int = SEED
) -> DataFrame:
    """Publish a copy of the store with 1% extra rows that duplicate a ticket_id, and return its tickets."""
    tickets_df, *side_dfs = read_store(spark, data_dir)
    duplicates_df = materialize(
        corruption.generate_duplicates(tickets_df, seed=seed), "duplicates"
    )
    augmented_store = TicketStore(
        tickets_df.unionByName(
            duplicates_df.drop("donor_ticket_id"), allowMissingColumns=True
        ),
        *[
            side_df.unionByName(corruption.duplicate_side_rows(side_df, duplicates_df))
            for side_df in side_dfs
        ],
    )
    with publish(spark, target) as release:
        published_df = release.write_all(**augmented_store._asdict())["tickets"]
    return published_df.select(
        "id", F.isnotnull("donor_id").alias("appended"), "donor_id", *TICKET_FIELDS
    )
