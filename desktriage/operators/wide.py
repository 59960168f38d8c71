"""Joins of tickets to their side tables, returning all matches, the first match per ticket, or counts only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desktriage.functions.numbers import nan_to_null
from desktriage.operators.dedup import keep_first
from desktriage.operators.joins import salted_left_join
from desktriage.sources.schemas import (
    METADATA_FIELDS,
    METRIC_FIELDS,
    WIDE_COLUMNS,
    WIDE_TICKET_FIELDS,
)
from desktriage.sources.tables import TicketStore


def join_wide(store: TicketStore) -> DataFrame:
    """Left join tickets to both side tables on ticket_id, keeping every combination of matching rows."""
    joined_df = salted_left_join(
        store.tickets, [store.customer_metrics, store.ticket_metadata], "ticket_id"
    )
    return _replace_nan_with_null(joined_df.select(WIDE_COLUMNS))


def with_first_side_rows(tickets_df: DataFrame, *side_dfs: DataFrame) -> DataFrame:
    """Left join deduplicated tickets to the first matching row of each side table.

    Side tables are deduplicated first, so duplicate keys cause no fan-out and all inputs share one partitioning.
    """
    for side_df in side_dfs:
        tickets_df = tickets_df.join(
            keep_first(_replace_nan_with_null(side_df)).drop("id"), "ticket_id", "left"
        )
    return tickets_df


def count_wide(store: TicketStore, *ticket_cols: Column | str) -> DataFrame:
    """Return the row count ``n`` of :func:`join_wide`, grouped by the given ticket columns.

    Multiplies each table's row count per ticket_id to avoid computing the full join.
    """
    counts_df = store.tickets.groupBy("ticket_id", *ticket_cols).agg(
        F.count("*").alias("n")
    )
    group_cols = [name for name in counts_df.columns if name not in ("ticket_id", "n")]
    for side_df in (store.customer_metrics, store.ticket_metadata):
        counts_df = (
            counts_df.join(side_df.groupBy("ticket_id").count(), "ticket_id", "left")
            .withColumn("n", F.col("n") * F.coalesce("count", F.lit(1)))
            .drop("count")
        )
    return counts_df.groupBy(*group_cols).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n")
    )


def count_wide_missing(store: TicketStore) -> DataFrame:
    """Count missing values (``n_missing``) per ``column_name`` of :func:`join_wide` without computing the full join."""
    table_fields = dict(
        zip(
            TicketStore._fields,
            (WIDE_TICKET_FIELDS, METRIC_FIELDS, METADATA_FIELDS),
            strict=True,
        )
    )
    tickets_df, metrics_df, metadata_df = [
        _count_missing_per_ticket(getattr(store, table), table, table_fields[table])
        for table in table_fields
    ]
    per_ticket_df = tickets_df.join(metrics_df, "ticket_id", "left").join(
        metadata_df, "ticket_id", "left"
    )

    # An unmatched ticket left joins to one row of nulls, so that table's row and missing counts default to 1.
    missing_totals = []
    for table, columns in table_fields.items():
        fanout_a, fanout_b = [
            F.coalesce(f"{other}_rows", F.lit(1))
            for other in table_fields
            if other != table
        ]
        missing_totals += [
            F.sum(F.coalesce(f"{name}_missing", F.lit(1)) * fanout_a * fanout_b).alias(
                name
            )
            for name in columns
        ]
    return per_ticket_df.agg(*missing_totals).unpivot(
        [], WIDE_COLUMNS, "column_name", "n_missing"
    )


def _count_missing_per_ticket(
    df: DataFrame, table: str, columns: Sequence[str]
) -> DataFrame:
    missing_counts = [
        F.count_if(F.isnull(name)).alias(f"{name}_missing") for name in columns
    ]
    return (
        _replace_nan_with_null(df)
        .groupBy("ticket_id")
        .agg(F.count("*").alias(f"{table}_rows"), *missing_counts)
    )


def _replace_nan_with_null(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: nan_to_null(F.col(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )
