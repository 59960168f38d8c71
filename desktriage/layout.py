"""Ticket column groups and support desk constants."""

SEED = 42

# Logged probability lists hold one entry per department, in this order.
DEPARTMENTS = ("account", "billing", "general", "returns", "shipping", "technical")
PRIORITIES = ("low", "medium", "high", "urgent")

LABEL_COLUMNS = ("department", "priority")
CATEGORICAL_COLUMNS = ("channel", "product_category", "region", "loyalty_tier")

# Numeric columns from customer_metrics, followed by those from ticket_metadata.
MEASURE_COLUMNS = (
    "account_age_days",
    "total_orders",
    "total_spent",
    "returns_count",
    "avg_order_value",
    "days_since_last_order",
    "previous_tickets",
    "avg_response_satisfaction",
    "response_time_hours",
    "num_attachments",
    "num_replies",
    "escalated",
    "reopened",
    "sentiment_score",
    "word_count_raw",
    "has_order_number",
)
RATIO_COLUMNS = ("spend_per_order", "return_rate", "ticket_rate", "order_recency_score")
TEXT_STATISTIC_COLUMNS = ("word_count", "char_count", "avg_word_len", "sentence_count")
NUMERIC_FEATURES = MEASURE_COLUMNS + RATIO_COLUMNS + TEXT_STATISTIC_COLUMNS

# Valid (min, max) range of each measure known to contain sentinel values.
VALID_RANGES = {
    "total_spent": (0, 50_000),
    "account_age_days": (0, 3_650),
    "response_time_hours": (0, 168),
    "avg_response_satisfaction": (1, 5),
}

# Fill values for missing messages and categories.
MISSING_TEXT_PLACEHOLDER = "no description provided"
UNKNOWN_CATEGORY = "unknown"

# Ticket routing strategies compared in reports. Ties go to the strategy listed first.
ENSEMBLE_STRATEGIES = ("baseline", "hard_voting", "soft_voting", "weighted_voting")
BASELINE_MODEL = "knn"
