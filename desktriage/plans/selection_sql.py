"""Brute-force DuckDB reference query for scoring feature subsets."""

from desktriage.plans.stages_sql import FEATURE_CTES

SCORE_FEATURE_MASKS = f"""
    WITH {FEATURE_CTES},
    chosen AS (
        SELECT mask_id, feature_index
        FROM feature_masks JOIN catalog ON block <> 'text' AND list_contains(feature_masks.features, feature)),
    vectors AS MATERIALIZED (
        SELECT mask_id, ticket_id, department, holdout.split AS side, list(value ORDER BY feature_index) AS vector
        FROM chosen JOIN features USING (feature_index) JOIN holdout USING (ticket_id) GROUP BY ALL),
    neighbors AS (
        SELECT mask_id, test.ticket_id, test.department AS actual,
            unnest(min_by(train.department,
                (round(list_distance(test.vector, train.vector) ** 2, 9), train.ticket_id), 3)) AS vote
        FROM vectors test JOIN vectors train USING (mask_id) WHERE test.side = 'test' AND train.side = 'train'
        GROUP BY mask_id, test.ticket_id, test.department),
    winners AS (
        SELECT mask_id, actual = vote AS is_right FROM neighbors GROUP BY mask_id, ticket_id, actual, vote
        QUALIFY row_number() OVER (PARTITION BY mask_id, ticket_id ORDER BY count(*) DESC, vote) = 1)
    SELECT mask_id, (SELECT count(*) FROM chosen WHERE chosen.mask_id = feature_masks.mask_id)::INT AS n_features,
        count(*) FILTER (is_right) AS n_correct, coalesce(avg(is_right::INT), 0) AS accuracy
    FROM feature_masks LEFT JOIN winners USING (mask_id) GROUP BY feature_masks.mask_id"""
