"""Brute-force DuckDB reference queries for the k-NN jobs. The other classifiers cannot be expressed in SQL."""

from desktriage.plans.stages_sql import FEATURE_CTES
from desktriage.plans.votes_sql import class_report_sql

_NEIGHBOR_CTES = f"""{FEATURE_CTES},
    vectors AS MATERIALIZED (
        SELECT ticket_id, department, side, list(coalesce(value, 0) ORDER BY feature_index) AS vector
        FROM (SELECT ticket_id, department, split.split AS side,
            unnest((SELECT list(feature_index) FROM catalog)) AS feature_index FROM split)
        LEFT JOIN features USING (ticket_id, feature_index) GROUP BY ticket_id, department, side),
    distances AS MATERIALIZED (
        SELECT query.ticket_id, query.department AS actual, train.ticket_id AS neighbor_id,
            train.department AS neighbor_department,
            round(list_distance(query.vector, train.vector) ** 2, 9) AS squared_distance
        FROM vectors query JOIN vectors train ON query.side = 'validation' AND train.side = 'train'),
    neighbors AS (
        SELECT *, (row_number() OVER (PARTITION BY ticket_id ORDER BY squared_distance, neighbor_id))::INT AS rank
        FROM distances QUALIFY rank <= 5),
    labelled AS (
        SELECT ticket_id, actual, neighbor_department AS predicted,
            count(*) / sum(count(*)) OVER (PARTITION BY ticket_id) AS confidence
        FROM neighbors GROUP BY ticket_id, actual, neighbor_department
        QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY count(*) DESC, neighbor_department) = 1)"""

KNN_NEIGHBORS = f"""
    WITH {_NEIGHBOR_CTES} SELECT ticket_id, rank, neighbor_id, neighbor_department, squared_distance FROM neighbors"""

KNN_CLASSIFY = f"WITH {_NEIGHBOR_CTES} SELECT * FROM labelled"

BASELINE_KNN_REPORT = f"""
    WITH {_NEIGHBOR_CTES},
    outcomes AS MATERIALIZED (SELECT 'baseline' AS strategy, actual, predicted FROM labelled),
    classes AS (SELECT DISTINCT 'baseline' AS strategy, department FROM kept)
    SELECT * EXCLUDE (strategy), (SELECT coalesce(avg((actual = predicted)::INT), 0) FROM outcomes) AS accuracy
    FROM ({class_report_sql("outcomes", "classes")})"""
