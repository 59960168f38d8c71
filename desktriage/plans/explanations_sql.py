"""DuckDB SQL equivalents of the explanation log reports."""

_LOG_CTES = """
    log AS (SELECT DISTINCT ON (explanation_id) * FROM explanation_log),
    entries AS (
        SELECT explanation_id, method, entry.word, entry.weight FROM (
            SELECT explanation_id, 'lime' AS method, unnest(lime_words) AS entry FROM log
            UNION ALL SELECT explanation_id, 'shap', unnest(shap_words) FROM log)
        WHERE entry.word IS NOT NULL AND isfinite(entry.weight))"""

TOP_ATTRIBUTED_WORDS = f"""
    WITH {_LOG_CTES}
    SELECT explanation_id, method, (row_number() OVER (PARTITION BY explanation_id, method
        ORDER BY abs(weight) DESC, word, weight DESC))::INT AS rank, word, weight
    FROM entries QUALIFY rank <= 10"""

ATTRIBUTION_OVERLAP = f"""
    WITH {_LOG_CTES},
    words AS (
        SELECT explanation_id, word, bool_or(method = 'lime') AS lime, bool_or(method = 'shap') AS shap
        FROM entries GROUP BY explanation_id, word)
    SELECT explanation_id, coalesce(string_agg(word, ', ' ORDER BY word) FILTER (lime AND shap), '') AS both_words,
        coalesce(string_agg(word, ', ' ORDER BY word) FILTER (NOT shap), '') AS lime_only,
        coalesce(string_agg(word, ', ' ORDER BY word) FILTER (NOT lime), '') AS shap_only,
        (count(*) FILTER (lime AND shap))::INT AS n_both, (count(*) FILTER (NOT shap))::INT AS n_lime_only,
        (count(*) FILTER (NOT lime))::INT AS n_shap_only,
        count(*) FILTER (lime) > 0 AND 2 * n_both >= count(*) FILTER (lime) AS robust
    FROM log LEFT JOIN words USING (explanation_id) GROUP BY explanation_id"""

GLOBAL_WORD_IMPORTANCE = f"""
    WITH {_LOG_CTES}
    SELECT method,
        (row_number() OVER (PARTITION BY method ORDER BY round(sum(abs(weight)), 6) DESC, word))::INT AS rank,
        word, sum(abs(weight)) AS importance
    FROM entries GROUP BY method, word QUALIFY rank <= 10"""

EXPLANATION_SUMMARY = f"""
    WITH {_LOG_CTES}
    SELECT kind, label AS predicted_label, count(*) AS n, count(*) / (SELECT count(*) FROM log) AS share,
        avg(if(isfinite(confidence), confidence, 0)) AS mean_confidence,
        avg(if(isfinite(lime_r2), lime_r2, 0)) AS mean_lime_r2
    FROM (SELECT unnest(['class', 'total']) AS kind, unnest([predicted_label, 'all']) AS label, confidence, lime_r2
        FROM log)
    GROUP BY kind, label"""
