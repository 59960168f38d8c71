"""Schemas of all input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_WHOLE = LongType()
_REAL = DoubleType()
_INSTANT = TimestampType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _build_string_schema(column_names: list[str]) -> StructType:
    return _build_schema(**dict.fromkeys(column_names, _TEXT))


TICKETS_SCHEMA = _build_schema(
    id=_WHOLE,
    ticket_id=_TEXT,
    created_at=DateType(),
    customer_id=_TEXT,
    ticket_text=_TEXT,
    channel=_TEXT,
    product_category=_TEXT,
    region=_TEXT,
    department=_TEXT,
    priority=_TEXT,
)
CUSTOMER_METRICS_SCHEMA = _build_schema(
    id=_WHOLE,
    ticket_id=_TEXT,
    account_age_days=_WHOLE,
    total_orders=_WHOLE,
    total_spent=_REAL,
    returns_count=_WHOLE,
    avg_order_value=_REAL,
    days_since_last_order=_WHOLE,
    loyalty_tier=_TEXT,
    previous_tickets=_WHOLE,
    avg_response_satisfaction=_REAL,
)
TICKET_METADATA_SCHEMA = _build_schema(
    id=_WHOLE,
    ticket_id=_TEXT,
    response_time_hours=_REAL,
    num_attachments=_WHOLE,
    num_replies=_WHOLE,
    escalated=_WHOLE,
    reopened=_WHOLE,
    sentiment_score=_REAL,
    word_count_raw=_WHOLE,
    has_order_number=_WHOLE,
)

TICKET_FIELDS = [name for name in TICKETS_SCHEMA.names if name != "id"]
METRIC_FIELDS = [
    name for name in CUSTOMER_METRICS_SCHEMA.names if name not in ("id", "ticket_id")
]
METADATA_FIELDS = [
    name for name in TICKET_METADATA_SCHEMA.names if name not in ("id", "ticket_id")
]

# The 24 columns of the joined ticket table.
WIDE_TICKET_FIELDS = [
    name for name in TICKET_FIELDS if name not in ("created_at", "customer_id")
]
WIDE_COLUMNS = WIDE_TICKET_FIELDS + METRIC_FIELDS + METADATA_FIELDS

WEIGHTED_WORDS_TYPE = ArrayType(_build_schema(word=_TEXT, weight=_REAL))

SCHEMAS = {
    "tickets": TICKETS_SCHEMA,
    "customer_metrics": CUSTOMER_METRICS_SCHEMA,
    "ticket_metadata": TICKET_METADATA_SCHEMA,
    "ticket_intake": _build_schema(
        record_id=_WHOLE,
        received_at=_INSTANT,
        ticket=_build_string_schema(TICKET_FIELDS),
        metrics=_build_string_schema(METRIC_FIELDS),
        metadata=_build_string_schema(METADATA_FIELDS),
    ),
    "live_texts": _build_schema(
        request_id=_WHOLE, submitted_at=_INSTANT, ticket_text=_TEXT
    ),
    "explain_requests": _build_schema(
        request_id=_WHOLE, submitted_at=_INSTANT, ticket_text=_TEXT
    ),
    "member_scores": _build_schema(
        case_id=_WHOLE, model=_TEXT, scored_at=_INSTANT, probabilities=ArrayType(_REAL)
    ),
    "case_labels": _build_schema(case_id=_WHOLE, department=_TEXT),
    "explanation_log": _build_schema(
        explanation_id=_WHOLE,
        explained_at=_INSTANT,
        predicted_label=_TEXT,
        confidence=_REAL,
        lime_words=WEIGHTED_WORDS_TYPE,
        lime_intercept=_REAL,
        lime_r2=_REAL,
        shap_words=WEIGHTED_WORDS_TYPE,
        shap_base_value=_REAL,
    ),
    "stop_words": _build_schema(word=_TEXT),
    "noun_lexicon": _build_schema(noun=_TEXT, irregular_form=_TEXT),
    "feature_masks": _build_schema(mask_id=_WHOLE, features=ArrayType(_TEXT)),
}
