"""DuckDB reference queries for the splitting and sampling jobs."""

from desktriage.plans.stages_sql import CORPUS_CTES

SPLIT_STRATIFIED = f"WITH {CORPUS_CTES} SELECT * FROM split"

SPLIT_HOLDOUT = f"WITH {CORPUS_CTES} SELECT ticket_id, holdout.split FROM holdout"

ASSIGN_FOLDS = f"""
    WITH {CORPUS_CTES}
    SELECT ticket_id, department,
        ((row_number() OVER (PARTITION BY department ORDER BY md5('42|fold|' || ticket_id), ticket_id) - 1) % 5)::INT
            AS fold
    FROM split WHERE split.split = 'train'"""

SAMPLE_BACKGROUND_TEXTS = f"""
    WITH {CORPUS_CTES}
    SELECT (row_number() OVER (ORDER BY md5('42|sample|' || ticket_id), ticket_id))::INT AS position,
        ticket_id, ticket_text
    FROM kept WHERE NOT text_missing QUALIFY position <= 20"""

TAIL_SLICE = f"""
    WITH {CORPUS_CTES}
    SELECT row_number() OVER (ORDER BY id) - 1 AS position, ticket_id, ticket_text FROM kept
    QUALIFY position - 4 * count(*) OVER () // 5 BETWEEN 0 AND 9"""
