"""Validation and type parsing for ingested records. All functions also support streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from desktriage.functions.numbers import parse_date, parse_number, whole_number
from desktriage.functions.text import has_content
from desktriage.layout import MEASURE_COLUMNS
from desktriage.operators.dedup import drop_duplicate_rows
from desktriage.sources.schemas import (
    METADATA_FIELDS,
    METRIC_FIELDS,
    SCHEMAS,
    TICKET_FIELDS,
)
from desktriage.sources.tables import TicketStore

REQUIRED_FIELDS = ("ticket_id", "customer_id", "department", "priority")

# Maps each field to its parent struct in the input record.
_FIELD_TO_STRUCT = (
    dict.fromkeys(TICKET_FIELDS, "ticket")
    | dict.fromkeys(METRIC_FIELDS, "metrics")
    | dict.fromkeys(METADATA_FIELDS, "metadata")
)


def _nested_field(name: str) -> Column:
    return F.col(f"{_FIELD_TO_STRUCT[name]}.{name}")


def _rejection_reason() -> Column:
    """Return a record's first validation failure, or null if it is valid."""
    null_checks = [
        F.when(_nested_field(name).isNull(), f"missing {name}")
        for name in REQUIRED_FIELDS
    ]
    return F.coalesce(
        *null_checks,
        F.when(parse_date(_nested_field("created_at")).isNull(), "invalid created_at"),
    )


def deduplicate_requests(messages: DataFrame) -> DataFrame:
    """Drop text-only requests with null or blank text, then deduplicate by ``request_id``."""
    requests = messages.select("request_id", "ticket_text").where(
        has_content(F.col("ticket_text"))
    )
    return drop_duplicate_rows(requests, "request_id")


def accepted_records(records: DataFrame) -> DataFrame:
    """Return the records that have all required fields and a valid ``created_at`` date."""
    return records.where(_rejection_reason().isNull())


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw records that fail validation, with a ``reason`` column added."""
    return records.withColumn("reason", _rejection_reason()).where(
        F.col("reason").isNotNull()
    )


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten to ``record_id`` and one column per field, parsing the date and measures (doubles); null if invalid."""
    parsers = dict.fromkeys(MEASURE_COLUMNS, parse_number) | {"created_at": parse_date}
    fields = [
        (
            parsers[name](_nested_field(name))
            if name in parsers
            else _nested_field(name)
        ).alias(name)
        for name in _FIELD_TO_STRUCT
    ]
    return records.select("record_id", *fields)


def unpivot_measures(records: DataFrame) -> DataFrame:
    """Unpivot to one parsed ``value`` per record and ``measure``, flagging unparsable text as ``unreadable``."""
    long_df = records.select("record_id", *map(_nested_field, MEASURE_COLUMNS)).unpivot(
        "record_id", list(MEASURE_COLUMNS), "measure", "text"
    )
    return long_df.withColumn("value", parse_number(F.col("text"))).select(
        "record_id",
        "measure",
        "value",
        (F.isnotnull("text") & F.isnull("value")).alias("unreadable"),
    )


def split_into_store(flattened_df: DataFrame) -> TicketStore:
    """Split flattened records into the three store tables. The records must already have an ``id``."""

    def build_table(name: str) -> DataFrame:
        count_cols = [
            f.name
            for f in SCHEMAS[name]
            if f.name in MEASURE_COLUMNS and f.dataType == LongType()
        ]
        return flattened_df.select(SCHEMAS[name].names).withColumns(
            {c: whole_number(F.col(c)) for c in count_cols}
        )

    return TicketStore(*map(build_table, TicketStore._fields))
