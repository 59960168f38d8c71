"""DuckDB SQL equivalents of the exploration jobs."""

from desktriage.plans.exploration import CORRELATED_MEASURES
from desktriage.plans.stages_sql import (
    CORPUS_CTES,
    JOINED_CTES,
    PREPARED_CTES,
    render_each,
)
from desktriage.sources.schemas import WIDE_COLUMNS

_CORRELATED_MEASURES_SQL = str(list(CORRELATED_MEASURES))
_CATEGORICAL_COLUMNS = (
    "department",
    "priority",
    "channel",
    "product_category",
    "region",
    "loyalty_tier",
)

SEARCH_TICKETS = f"""
    WITH {JOINED_CTES}
    SELECT ticket_id, ticket_text, department, priority, channel, product_category FROM wide
    WHERE department IN ('billing', 'returns') AND priority IN ('high', 'urgent')
        AND regexp_matches(ticket_text, '(?i)refund|money back|credit (note|card)')"""

NULL_PROFILE = f"""
    WITH {JOINED_CTES}
    SELECT * FROM (SELECT unnest([{render_each("'{0}'", WIDE_COLUMNS)}]) AS column_name,
        unnest([{render_each("count(*) - count({0})", WIDE_COLUMNS)}]) AS n_missing FROM wide)
    WHERE n_missing > 0"""

LABEL_DISTRIBUTION = f"""
    WITH {CORPUS_CTES},
    staged AS (
        SELECT 'loaded' AS stage, department, priority FROM wide
        UNION ALL SELECT 'deduplicated', department, priority FROM deduplicated
        UNION ALL SELECT 'cleaned', department, priority FROM kept)
    SELECT stage, target, label, count(*) AS n,
        (row_number() OVER (PARTITION BY stage, target ORDER BY count(*) DESC, label))::INT AS rank
    FROM (SELECT stage, unnest(['department', 'priority']) AS target, unnest([department, priority]) AS label
        FROM staged)
    GROUP BY stage, target, label"""

CATEGORY_SHARES = f"""
    WITH {JOINED_CTES}
    SELECT column_name, value, count(*) AS n, count(*) / (SELECT count(*) FROM wide) AS share
    FROM (SELECT unnest(['channel', 'product_category']) AS column_name, unnest([channel, product_category]) AS value
        FROM wide)
    GROUP BY column_name, value"""

DISTINCT_VALUES = f"""
    WITH {JOINED_CTES}
    SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) AS position,
        count(*) OVER (PARTITION BY column_name) AS n_distinct
    FROM (SELECT DISTINCT unnest([{render_each("'{0}'", _CATEGORICAL_COLUMNS)}]) AS column_name,
        unnest([{render_each("{0}", _CATEGORICAL_COLUMNS)}]) AS value FROM wide)
    WHERE value IS NOT NULL"""

DEPARTMENT_PRIORITY_CROSSTAB = f"""
    WITH {JOINED_CTES}
    SELECT department, {render_each("count(*) FILTER (priority = '{0}') AS n_{0}", ("low", "medium", "high", "urgent"))},
        count(*) AS n_total
    FROM deduplicated GROUP BY department"""

DEPARTMENT_PRIORITY_GRID = f"""
    WITH {JOINED_CTES},
    grid AS (
        SELECT department, unnest((SELECT list(DISTINCT priority) FROM wide)) AS priority FROM wide GROUP BY department)
    SELECT department, priority, count(ticket_id) AS n FROM grid LEFT JOIN wide USING (department, priority)
    GROUP BY department, priority"""

WORD_COUNT_SUMMARY = f"""
    WITH {CORPUS_CTES}
    SELECT count(*) AS n, avg(word_count) AS mean, stddev_samp(word_count) AS stddev, min(word_count) AS minimum,
        {render_each("quantile_cont(word_count, 0.{0}) AS q{0}", (25, 50, 75))}, max(word_count) AS maximum
    FROM corpus"""

CORRELATION_MATRIX = f"""
    WITH {PREPARED_CTES},
    cells AS (
        SELECT ticket_id, unnest({_CORRELATED_MEASURES_SQL}) AS name, unnest([{render_each("{0}", CORRELATED_MEASURES)}]) AS x
        FROM prepared),
    found AS (
        SELECT a.name AS column_a, b.name AS column_b, corr(a.x, b.x) AS correlation
        FROM cells a JOIN cells b USING (ticket_id) GROUP BY a.name, b.name
        HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x))
    SELECT * FROM (SELECT column_a, unnest({_CORRELATED_MEASURES_SQL}) AS column_b FROM (SELECT unnest({_CORRELATED_MEASURES_SQL}) AS column_a))
    LEFT JOIN found USING (column_a, column_b)"""
