"""Common table expressions that the SQL versions of the jobs build on. Each constant includes those that it needs.

The SQL states each result in the plainest way, with no regard for scale, so that it checks the jobs independently.
"""

from desktriage.layout import (
    CATEGORICAL_COLUMNS,
    MEASURE_COLUMNS,
    NUMERIC_FEATURES,
    VALID_RANGES,
)
from desktriage.sources.schemas import METADATA_FIELDS, METRIC_FIELDS, SCHEMAS

# Unicode white space and U+001C to U+001F, as the body of a character class.
WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

# What cleaning deletes, in order: links, mail addresses, entities, tags, order numbers, IP addresses, non-letters.
REMOVAL_PATTERNS = (
    f"http[^{WHITESPACE_CHARS}]+",
    f"[^{WHITESPACE_CHARS}]+@[^{WHITESPACE_CHARS}]+",
    r"&[\pL\pN_]+;",
    "<[^>]+>",
    r"#\p{Nd}+",
    r"\b\p{Nd}+\.\p{Nd}+\.\p{Nd}+\.\p{Nd}+\b",
    f"[^a-z{WHITESPACE_CHARS}]",
)

FLOAT_MEASURES = [
    field.name
    for table in ("customer_metrics", "ticket_metadata")
    for field in SCHEMAS[table]
    if field.dataType.typeName() == "double"
]


def render_each(template: str, names, separator: str = ", ") -> str:
    """The template once per name, which it refers to as ``{0}``."""
    return separator.join(template.format(name) for name in names)


def clean_text_sql(text: str) -> str:
    """The expression that cleans a text."""
    text = f"lower({text})"
    for pattern in REMOVAL_PATTERNS:
        text = f"regexp_replace({text}, '{pattern}', '', 'g')"
    return f"trim(regexp_replace({text}, '[{WHITESPACE_CHARS}]+', ' ', 'g'))"


def with_text_features(source: str, key: str) -> str:
    """The rows of ``source`` with their text filled, its lemmas and its four statistics."""
    return f"""
        WITH texts AS (
            SELECT * REPLACE (coalesce(ticket_text, 'no description provided') AS ticket_text),
                ticket_text IS NULL AS text_missing
            FROM {source}),
        tokens AS (
            SELECT {key}, unnest(words) AS token, generate_subscripts(words, 1) AS place
            FROM (SELECT {key}, string_split({clean_text_sql("ticket_text")}, ' ') AS words FROM texts)),
        words AS (SELECT DISTINCT token FROM tokens),
        candidates AS (
            SELECT token, token AS noun FROM words
            UNION ALL SELECT token, noun FROM words JOIN noun_lexicon ON irregular_form = token
            UNION ALL SELECT token, left(token, length(token) - length(plural)) || singular
            FROM words JOIN (VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'),
                ('shes', 'sh'), ('men', 'man'), ('ies', 'y')) endings(plural, singular) ON ends_with(token, plural)),
        lemmas AS (
            SELECT token, first(noun ORDER BY length(noun), noun) AS lemma FROM candidates
            WHERE noun IN (SELECT noun FROM noun_lexicon WHERE regexp_full_match(noun, '[a-z]+')) GROUP BY token),
        joined AS (
            SELECT {key}, string_agg(coalesce(lemma, token), ' ' ORDER BY place) AS lemmas, count(*) AS n
            FROM tokens LEFT JOIN lemmas USING (token)
            WHERE token <> '' AND token NOT IN (SELECT word FROM stop_words) GROUP BY {key})
        SELECT texts.*, coalesce(lemmas, '') AS lemma_text, coalesce(n, 0)::INT AS word_count,
            length(lemma_text)::INT AS char_count, coalesce(char_count / n, 0) AS avg_word_len,
            (1 + len(regexp_extract_all(ticket_text, '[.!?]')))::INT AS sentence_count
        FROM texts LEFT JOIN joined USING ({key})"""


def with_normalized_categories(source: str) -> str:
    """The rows of ``source`` with one spelling per category value."""
    stripped = [
        f"lower(regexp_replace({name}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')) AS {name}"
        for name in CATEGORICAL_COLUMNS
    ]
    return f"""
        SELECT * REPLACE ({render_each("if(coalesce({0}, '') IN ('', 'nan', 'none'), 'unknown', {0}) AS {0}", CATEGORICAL_COLUMNS)})
        FROM (SELECT * REPLACE ({", ".join(stripped)}) FROM {source})"""


def with_clean_fields(source: str) -> str:
    """The rows of ``source`` with filled and clipped measures, the four ratios and plain categories."""
    filled = render_each(
        "if(isfinite({0}::DOUBLE), {0}::DOUBLE, (SELECT {0} FROM medians)) AS {0}",
        MEASURE_COLUMNS,
    )
    clipped = [
        f"CASE WHEN {name} < {low} THEN {low} WHEN {name} > {high} THEN {high} ELSE {name} END AS {name}"
        for name, (low, high) in VALID_RANGES.items()
    ]
    return f"""
        SELECT *, total_spent / nullif(total_orders + 1, 0) AS spend_per_order,
            returns_count / nullif(total_orders + 1, 0) AS return_rate,
            previous_tickets / nullif(account_age_days / 30 + 1, 0) AS ticket_rate,
            1 / nullif(days_since_last_order + 1, 0) AS order_recency_score
        FROM (SELECT * REPLACE ({", ".join(clipped)})
            FROM (SELECT * REPLACE ({filled}) FROM ({with_normalized_categories(source)})))"""


def term_weights(source: str, key: str) -> str:
    """The TF-IDF weights of the lemma texts of ``source``."""
    return f"""
        SELECT {key}, term, term_index, term_count,
            term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY {key})) AS weight
        FROM (SELECT {key}, term, count(*)::INT AS term_count
            FROM (SELECT {key}, unnest(string_split(lemma_text, ' ')) AS term FROM {source}) GROUP BY ALL)
        JOIN vocabulary USING (term)"""


def unpivot_numeric_features(source: str, key: str) -> str:
    """The numeric features of ``source`` in long form."""
    return f"""
        SELECT {key}, unnest([{render_each("'{0}'", NUMERIC_FEATURES)}]) AS feature,
            unnest([{render_each("{0}::DOUBLE", NUMERIC_FEATURES)}]) AS x
        FROM {source}"""


def unpivot_categories(source: str, key: str) -> str:
    """The categories of ``source`` in long form."""
    return f"""
        SELECT {key}, unnest(range({len(CATEGORICAL_COLUMNS)})) AS place, unnest([{render_each("'{0}'", CATEGORICAL_COLUMNS)}]) AS category,
            unnest([{render_each("{0}", CATEGORICAL_COLUMNS)}]) AS own
        FROM {source}"""


def feature_values(source: str, key: str) -> str:
    """The text features that are not 0, and all other features, of the cleaned rows of ``source``."""
    return f"""
        SELECT {key}, feature_index, block, feature, value FROM catalog JOIN (
            SELECT {key}, 'text' AS block, term AS feature, weight AS value FROM ({term_weights(source, key)})
            UNION ALL SELECT {key}, 'numeric', feature, coalesce((x - mean) / deviation, 0)
            FROM ({unpivot_numeric_features(source, key)}) LEFT JOIN scaling USING (feature)
            UNION ALL SELECT {key}, 'one_hot', feature, (own = level)::DOUBLE
            FROM ({unpivot_categories(source, key)}) JOIN levels USING (category)) USING (block, feature)"""


def first_row_per_ticket(table: str) -> str:
    """The row with the lowest id of each ticket_id."""
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY id) = 1)"


_WIDE_COLUMNS = (
    "ticket_text, channel, product_category, region, department, priority, "
    + ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" if name in FLOAT_MEASURES else name
        for name in METRIC_FIELDS + METADATA_FIELDS
    )
)

JOINED_CTES = f"""
    wide AS (
        SELECT ticket_id, {_WIDE_COLUMNS}
        FROM tickets LEFT JOIN customer_metrics USING (ticket_id) LEFT JOIN ticket_metadata USING (ticket_id)),
    deduplicated AS (
        SELECT ticket_id, t.id, {_WIDE_COLUMNS} FROM {first_row_per_ticket("tickets")} t
        LEFT JOIN {first_row_per_ticket("customer_metrics")} USING (ticket_id)
        LEFT JOIN {first_row_per_ticket("ticket_metadata")} USING (ticket_id))"""

CORPUS_CTES = f"""{JOINED_CTES},
    corpus AS MATERIALIZED ({with_text_features("deduplicated", "ticket_id")}),
    bounded AS (
        SELECT *, (SELECT round(quantile_cont(word_count, 0.01), 6) FROM corpus) AS low,
            (SELECT round(quantile_cont(word_count, 0.99), 6) FROM corpus) AS high
        FROM corpus),
    kept AS MATERIALIZED (SELECT * FROM bounded WHERE word_count BETWEEN low AND high),
    split AS (
        SELECT ticket_id, department,
            if(row_number() OVER (PARTITION BY department ORDER BY md5('42|split|' || ticket_id), ticket_id)
                <= round(count(*) OVER (PARTITION BY department) / 5), 'validation', 'train') AS split
        FROM kept),
    holdout AS (
        SELECT ticket_id, department,
            if(row_number() OVER (ORDER BY md5('42|holdout|' || ticket_id), ticket_id)
                <= ceil(3 * count(*) OVER () / 10), 'test', 'train') AS split
        FROM kept)"""

PREPARED_CTES = f"""{CORPUS_CTES},
    medians AS MATERIALIZED (
        SELECT {render_each("median({0}::DOUBLE) FILTER (isfinite({0}::DOUBLE)) AS {0}", MEASURE_COLUMNS)} FROM kept),
    prepared AS MATERIALIZED ({with_clean_fields("kept")})"""

FEATURE_CTES = f"""{PREPARED_CTES},
    vocabulary AS MATERIALIZED (
        SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, doc_count, total_count,
            ln((1 + (SELECT count(*) FROM kept)) / (1 + doc_count)) + 1 AS idf
        FROM (SELECT term, count(DISTINCT ticket_id) AS doc_count, count(*) AS total_count
            FROM (SELECT ticket_id, unnest(string_split(lemma_text, ' ')) AS term FROM kept)
            WHERE length(term) >= 2 GROUP BY term
            HAVING doc_count BETWEEN 2 AND 0.95 * (SELECT count(*) FROM kept)
            ORDER BY total_count DESC, term LIMIT 500)),
    scaling AS (
        SELECT feature, if(min(x) < max(x), avg(x), min(x)) AS mean, if(min(x) < max(x), stddev_pop(x), 1) AS deviation
        FROM ({unpivot_numeric_features("prepared", "ticket_id")}) GROUP BY feature),
    levels AS (
        SELECT place, category, own AS level, category || '_' || own AS feature
        FROM (SELECT DISTINCT place, category, own FROM ({unpivot_categories("prepared", "ticket_id")}))
        QUALIFY row_number() OVER (PARTITION BY category ORDER BY own) > 1),
    catalog AS MATERIALIZED (
        SELECT (row_number() OVER (ORDER BY part, place, feature) - 1)::INT AS feature_index, block, feature FROM (
            SELECT 0 AS part, 0 AS place, 'text' AS block, term AS feature FROM vocabulary
            UNION ALL SELECT 1, unnest(range({len(NUMERIC_FEATURES)})), 'numeric',
                unnest([{render_each("'{0}'", NUMERIC_FEATURES)}])
            UNION ALL SELECT 2, place, 'one_hot', feature FROM levels)),
    features AS MATERIALIZED ({feature_values("prepared", "ticket_id")})"""

_PARSE_NUMBER_SQL = (
    r"CASE WHEN regexp_full_match({0}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    " AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END AS {0}"
)

INTAKE_CTES = f"""
    delivered AS (SELECT DISTINCT record_id, ticket IS NOT NULL AS has_ticket, ticket.*, metrics.*, metadata.*
        FROM ticket_intake),
    records AS (
        SELECT * REPLACE ({render_each(_PARSE_NUMBER_SQL, MEASURE_COLUMNS)},
            CASE WHEN regexp_full_match(created_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND created_at >= '0001'
                THEN try_cast(created_at AS DATE) END AS created_at)
        FROM delivered),
    accepted AS (
        SELECT * FROM records
        WHERE ticket_id IS NOT NULL AND customer_id IS NOT NULL AND created_at IS NOT NULL
            AND department IS NOT NULL AND priority IS NOT NULL)"""
