"""DuckDB SQL equivalents of the feature engineering jobs."""

from desktriage.plans.stages_sql import (
    CORPUS_CTES,
    FEATURE_CTES,
    INTAKE_CTES,
    WHITESPACE_CHARS,
    feature_values,
    term_weights,
    with_clean_fields,
    with_text_features,
)

_LIVE_TERMS_CTES = f"""
    requests AS (
        SELECT DISTINCT request_id, ticket_text FROM live_texts WHERE regexp_matches(ticket_text, '[^{WHITESPACE_CHARS}]')),
    request_lemmas AS ({with_text_features("requests", "request_id")}),
    request_terms AS ({term_weights("request_lemmas", "request_id")})"""

TFIDF_VOCABULARY = f"WITH {FEATURE_CTES} SELECT * FROM vocabulary"

TFIDF_VECTORS = f"WITH {FEATURE_CTES} SELECT * EXCLUDE (term_index) FROM ({term_weights('kept', 'ticket_id')})"

STANDARD_SCALE = f"WITH {FEATURE_CTES} SELECT ticket_id, feature, value FROM features WHERE block = 'numeric'"

ONE_HOT_ENCODE = f"WITH {FEATURE_CTES} SELECT ticket_id, feature, value FROM features WHERE block = 'one_hot'"

LABEL_CODES = f"""
    WITH {CORPUS_CTES}
    SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS code
    FROM (SELECT DISTINCT unnest(['department', 'priority']) AS column_name, unnest([department, priority]) AS value
        FROM kept)"""

FEATURE_CATALOG = f"""
    WITH {FEATURE_CTES}
    SELECT *, (count(*) OVER (PARTITION BY block))::INT AS block_size, (count(*) OVER ())::INT AS n_features
    FROM catalog"""

BUILD_TRAINING_SET = f"""
    WITH {FEATURE_CTES},
    codes AS (
        SELECT ticket_id, (dense_rank() OVER (ORDER BY department) - 1)::INT AS department_code,
            (dense_rank() OVER (ORDER BY priority) - 1)::INT AS priority_code
        FROM kept)
    SELECT ticket_id, feature_index, value, split.split, department_code, priority_code
    FROM features JOIN split USING (ticket_id) JOIN codes USING (ticket_id) WHERE block = 'numeric' OR value <> 0"""

TEXT_ONLY_FEATURES = f"""
    WITH {FEATURE_CTES}, {_LIVE_TERMS_CTES}
    SELECT request_id, term_index AS feature_index, term, weight AS value FROM request_terms"""

FEATURIZE_NEW_TICKETS = f"""
    WITH {FEATURE_CTES}, {INTAKE_CTES},
    new_records AS (SELECT * FROM records WHERE has_ticket),
    new_texts AS ({with_text_features("new_records", "record_id")}),
    new_prepared AS MATERIALIZED ({with_clean_fields("new_texts")})
    SELECT record_id, feature_index, value FROM ({feature_values("new_prepared", "record_id")})
    WHERE block = 'numeric' OR value <> 0"""
