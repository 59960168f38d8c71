"""DuckDB SQL equivalents of the ensemble voting and evaluation jobs."""

from desktriage.layout import DEPARTMENTS, ENSEMBLE_STRATEGIES
from desktriage.plans.stages_sql import render_each

_DEPARTMENTS_SQL = f"""[{render_each("'{0}'", DEPARTMENTS)}]"""
_STRATEGIES_SQL = f"""[{render_each("'{0}'", ENSEMBLE_STRATEGIES)}]"""
_METRICS = ("accuracy", "macro_f1", "weighted_f1", "macro_precision", "macro_recall")


def class_report_sql(predictions_table: str, classes_table: str) -> str:
    """Build a classification report query over ``strategy, actual, predicted`` per ``strategy, department`` pair."""
    return f"""
        WITH per_class AS (
            SELECT strategy, department, count(*) FILTER (actual = department) AS support,
                coalesce(avg((actual = department)::INT) FILTER (predicted = department), 0) AS p,
                coalesce(avg((predicted = department)::INT) FILTER (actual = department), 0) AS r,
                if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
            FROM {classes_table} LEFT JOIN {predictions_table} USING (strategy) GROUP BY strategy, department)
        SELECT strategy, 'class' AS kind, department, p AS "precision", r AS recall, f AS f1, support FROM per_class
        UNION ALL SELECT strategy, 'macro', 'all', avg(p), avg(r), avg(f), sum(support)::BIGINT
        FROM per_class GROUP BY strategy
        UNION ALL SELECT strategy, 'weighted', 'all',
            {render_each("coalesce(sum({0} * support) / nullif(sum(support), 0), 0)", "prf")}, sum(support)::BIGINT
        FROM per_class GROUP BY strategy"""


def _hard_vote_sql(weight_expr: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT case_id, predicted, count(*)::INT AS votes,
                sum({weight_expr}) / sum(sum({weight_expr})) OVER (PARTITION BY case_id) AS vote_share,
                (sum(count(*)) OVER (PARTITION BY case_id))::INT AS n_members
            FROM scores GROUP BY case_id, predicted)
        QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY round(vote_share, 9) DESC, predicted) = 1"""


def _mean_probabilities_sql(weight_expr: str) -> str:
    return f"""
        SELECT case_id, department, sum({weight_expr} * p) / sum({weight_expr}) AS probability, count(*)::INT AS n_members,
            (row_number() OVER (PARTITION BY case_id ORDER BY round(probability, 9) DESC, department))::INT AS rank
        FROM (SELECT case_id, accuracy, unnest({_DEPARTMENTS_SQL}) AS department, unnest(probabilities) AS p
            FROM scores JOIN members USING (model))
        GROUP BY case_id, department HAVING sum({weight_expr}) > 0"""


def _soft_vote_sql(means_table: str) -> str:
    return f"""
        SELECT case_id, min_by(department, rank) AS predicted, min_by(probability, rank) AS confidence, n_members,
            {render_each("max(probability) FILTER (department = '{0}') AS p_{0}", DEPARTMENTS)}
        FROM {means_table} GROUP BY case_id, n_members"""


VOTE_CTES = f"""
    scores AS MATERIALIZED (
        SELECT DISTINCT case_id, model, probabilities, list_max(probabilities) AS confidence,
            {_DEPARTMENTS_SQL}[list_position(probabilities, list_max(probabilities))] AS predicted
        FROM member_scores
        WHERE len(probabilities) = 6 AND len(list_filter(probabilities, lambda p: p BETWEEN 0 AND 1)) = 6),
    confirmed AS (SELECT case_id, department AS actual FROM case_labels WHERE department IN {_DEPARTMENTS_SQL}),
    members AS (
        SELECT model, count(actual) AS n_cases, count(*) FILTER (predicted = actual) AS n_correct,
            if(n_cases = 0, 0, n_correct / n_cases) AS accuracy
        FROM scores LEFT JOIN confirmed USING (case_id) GROUP BY model),
    plain_means AS ({_mean_probabilities_sql("1")}),
    weighted_means AS ({_mean_probabilities_sql("accuracy")}),
    choices AS (
        SELECT case_id, 'baseline' AS strategy, predicted FROM scores WHERE model = 'knn'
        UNION ALL SELECT case_id, 'hard_voting', predicted FROM ({_hard_vote_sql("1")})
        UNION ALL SELECT case_id, 'soft_voting', department FROM plain_means WHERE rank = 1
        UNION ALL SELECT case_id, 'weighted_voting', department FROM weighted_means WHERE rank = 1),
    breakdown AS (
        SELECT case_id, predicted AS department, count(*)::INT AS votes, (row_number() OVER (PARTITION BY case_id
            ORDER BY count(*) DESC, min(list_position({_STRATEGIES_SQL}, strategy))))::INT AS rank
        FROM choices GROUP BY case_id, predicted),
    outcomes AS MATERIALIZED (SELECT * FROM choices JOIN confirmed USING (case_id)),
    classes AS (
        SELECT strategy, unnest({_DEPARTMENTS_SQL}) AS department FROM (SELECT unnest({_STRATEGIES_SQL}) AS strategy))"""

MEMBER_PREDICTIONS = (
    f"WITH {VOTE_CTES} SELECT case_id, model, predicted, confidence FROM scores"
)

MEMBER_ACCURACY_WEIGHTS = f"WITH {VOTE_CTES} SELECT *, accuracy / nullif(sum(accuracy) OVER (), 0) AS weight FROM members"

VOTE_HARD = (
    f"WITH {VOTE_CTES} SELECT * EXCLUDE (vote_share) FROM ({_hard_vote_sql('1')})"
)

_MEMBER_WEIGHT_SQL = """(CASE model
    WHEN 'decision_tree' THEN 0.8 WHEN 'random_forest' THEN 1.5 WHEN 'logistic_regression' THEN 1.2
    ELSE 1 END)::DOUBLE"""

VOTE_HARD_WEIGHTED = f"WITH {VOTE_CTES} SELECT * EXCLUDE (votes) FROM ({_hard_vote_sql(_MEMBER_WEIGHT_SQL)})"

VOTE_SOFT = f"WITH {VOTE_CTES} {_soft_vote_sql('plain_means')}"

VOTE_SOFT_WEIGHTED = f"WITH {VOTE_CTES} {_soft_vote_sql('weighted_means')}"

RANK_CLASS_PROBABILITIES = f"WITH {VOTE_CTES} SELECT case_id, department, probability, rank FROM weighted_means"

VOTE_BREAKDOWN = f"WITH {VOTE_CTES} SELECT * FROM breakdown"

MODEL_AGREEMENT = f"""
    WITH {VOTE_CTES}
    SELECT case_id, sum(votes)::INT AS n_strategies, count(*)::INT AS n_labels, count(*) = 1 AS unanimous,
        min_by(department, rank) AS majority, max(votes) AS majority_votes
    FROM breakdown GROUP BY case_id"""

CONFUSION_MATRICES = f"""
    WITH {VOTE_CTES}
    SELECT strategy, actual, predicted, count(case_id) AS n
    FROM (SELECT strategy, department AS actual, unnest({_DEPARTMENTS_SQL}) AS predicted FROM classes)
    LEFT JOIN outcomes USING (strategy, actual, predicted) GROUP BY strategy, actual, predicted"""

PER_CLASS_REPORT = (
    f"WITH {VOTE_CTES} SELECT * FROM ({class_report_sql('outcomes', 'classes')})"
)

MODEL_LEADERBOARD = f"""
    WITH {VOTE_CTES},
    report AS MATERIALIZED ({class_report_sql("outcomes", "classes")}),
    board AS (
        SELECT strategy, plain.support AS n_cases, weighted.recall AS accuracy, plain.f1 AS macro_f1,
            weighted.f1 AS weighted_f1, plain."precision" AS macro_precision, plain.recall AS macro_recall
        FROM report plain JOIN report weighted USING (strategy)
        WHERE plain.kind = 'macro' AND weighted.kind = 'weighted')
    SELECT *, 100 * (accuracy - (SELECT accuracy FROM board WHERE strategy = 'baseline')) AS gain_points,
        {render_each("round({0}, 9) = max(round({0}, 9)) OVER () AS best_{0}", _METRICS)}
    FROM board"""
