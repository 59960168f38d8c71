"""DuckDB SQL equivalents of the cleaning jobs."""

from desktriage.layout import (
    CATEGORICAL_COLUMNS,
    MEASURE_COLUMNS,
    RATIO_COLUMNS,
    TEXT_STATISTIC_COLUMNS,
)
from desktriage.plans.stages_sql import (
    CORPUS_CTES,
    INTAKE_CTES,
    JOINED_CTES,
    PREPARED_CTES,
    WHITESPACE_CHARS,
    clean_text_sql,
    render_each,
    with_normalized_categories,
    with_text_features,
)

CLEAN_TICKET_TEXT = f"""
    SELECT id, ticket_id, {clean_text_sql("coalesce(ticket_text, 'no description provided')")} AS cleaned FROM tickets"""

LEMMATIZE_TICKET_TEXT = (
    f"SELECT id, ticket_id, lemma_text FROM ({with_text_features('tickets', 'id')})"
)

PREVIEW_CLEANING = f"""
    SELECT id, ticket_id, ticket_text AS original, {clean_text_sql("ticket_text")} AS cleaned
    FROM tickets WHERE ticket_text IS NOT NULL ORDER BY id LIMIT 5"""

TEXT_STATISTICS_PER_TICKET = f"WITH {CORPUS_CTES} SELECT ticket_id, {render_each('{0}', TEXT_STATISTIC_COLUMNS)} FROM corpus"

TRIM_LENGTH_OUTLIERS = (
    f"WITH {CORPUS_CTES} SELECT ticket_id, word_count, low, high FROM kept"
)

RAW_WORD_COUNT_CHECK = f"""
    WITH {JOINED_CTES}
    SELECT ticket_id, coalesce(len(regexp_extract_all(ticket_text, '[^{WHITESPACE_CHARS}]+')), 0) AS counted,
        word_count_raw AS reported, counted = reported AS agrees
    FROM deduplicated"""

COERCE_INTAKE_NUMBERS = f"""
    WITH {INTAKE_CTES}
    SELECT record_id, unnest([{render_each("'{0}'", MEASURE_COLUMNS)}]) AS measure,
        unnest([{render_each("records.{0}", MEASURE_COLUMNS)}]) AS value,
        unnest([{render_each("delivered.{0} IS NOT NULL AND records.{0} IS NULL", MEASURE_COLUMNS)}]) AS unreadable
    FROM delivered JOIN records USING (record_id)"""

CLEAN_NUMERIC_FEATURES = f"WITH {PREPARED_CTES} SELECT ticket_id, {render_each('{0}', MEASURE_COLUMNS + RATIO_COLUMNS)} FROM prepared"

_IMPUTATION_SQL = f"""
    SELECT measure, median(x) FILTER (isfinite(x)) AS median,
        if(count(*) FILTER (isfinite(x)) = 0, 0, count(*) - count(*) FILTER (isfinite(x))) AS n_filled
    FROM (SELECT unnest([{render_each("'{0}'", MEASURE_COLUMNS)}]) AS measure, unnest([{render_each("{0}::DOUBLE", MEASURE_COLUMNS)}]) AS x
        FROM kept)
    RIGHT JOIN (SELECT unnest([{render_each("'{0}'", MEASURE_COLUMNS)}]) AS measure) USING (measure) GROUP BY measure"""

MEASURE_MEDIANS = f"WITH {CORPUS_CTES} {_IMPUTATION_SQL}"

NORMALIZE_CATEGORIES = f"""
    WITH {JOINED_CTES} SELECT ticket_id, {render_each("{0}", CATEGORICAL_COLUMNS)} FROM ({with_normalized_categories("deduplicated")})"""

PREPARE_TICKETS = f"""
    WITH {PREPARED_CTES}
    SELECT ticket_id, department, priority, ticket_text, lemma_text,
        {render_each("{0}", TEXT_STATISTIC_COLUMNS + MEASURE_COLUMNS + RATIO_COLUMNS + CATEGORICAL_COLUMNS)}
    FROM prepared"""

CLEANING_AUDIT = f"""
    WITH {CORPUS_CTES}
    SELECT (SELECT count(*) FROM tickets) AS ticket_rows, (SELECT count(*) FROM wide) AS loaded_rows,
        (SELECT count(*) FROM wide WHERE ticket_text IS NULL) AS loaded_missing_text,
        count(*) AS unique_tickets, count(*) FILTER (text_missing) AS unique_missing_text,
        (SELECT count(*) FROM wide) - count(*) AS duplicates_removed,
        count(*) FILTER (word_count < low) AS too_short, count(*) FILTER (word_count > high) AS too_long,
        (SELECT count(*) FROM kept) AS remaining, (SELECT sum(n_filled)::BIGINT FROM ({_IMPUTATION_SQL})) AS values_filled
    FROM bounded"""
