"""Independent DuckDB SQL reference queries used to test the evaluation reports."""

OUTCOMES_CTE = """
outcomes AS (
    SELECT DISTINCT *, actual_tier = predicted_tier AS hit FROM tier_predictions
    WHERE actual_tier IS NOT NULL AND predicted_tier IS NOT NULL
)"""

_LABELS_CTE = """
labels AS (
    SELECT run_id, model_name, actual_tier AS tier FROM outcomes
    UNION SELECT run_id, model_name, predicted_tier FROM outcomes
)"""

_TRIALS_CTE = """
trials AS (
    SELECT DISTINCT *, coalesce(len([x FOR x IN fold_scores IF isfinite(x)]), 0)::INT AS folds_done,
        if(folds_done = 5 AND len(fold_scores) = 5, list_avg(fold_scores), NULL) AS score
    FROM search_trials
)"""

MODEL_RANKS = f"""
WITH {OUTCOMES_CTE}
SELECT run_id, model_name, count(*) AS n_rows, count(*) FILTER (hit) AS n_correct,
    n_correct / n_rows AS accuracy,
    rank() OVER (PARTITION BY run_id ORDER BY accuracy DESC)::INT AS accuracy_rank
FROM outcomes GROUP BY run_id, model_name"""

CONFUSION_CELLS = f"""
WITH {OUTCOMES_CTE}, {_LABELS_CTE},
grid AS (
    SELECT run_id, model_name, a.tier AS actual_tier, p.tier AS predicted_tier
    FROM labels a JOIN labels p USING (run_id, model_name)
)
SELECT grid.*, count(sale_id) AS n_rows
FROM grid LEFT JOIN outcomes USING (run_id, model_name, actual_tier, predicted_tier) GROUP BY ALL"""

CLASS_SCORES = f"""
WITH {OUTCOMES_CTE}, {_LABELS_CTE},
scores AS (
    SELECT run_id, model_name, tier, count(*) FILTER (actual_tier = tier) AS support,
        coalesce(avg(hit::INT) FILTER (predicted_tier = tier), 0) AS p,
        coalesce(avg(hit::INT) FILTER (actual_tier = tier), 0) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM labels JOIN outcomes USING (run_id, model_name) GROUP BY run_id, model_name, tier
)
SELECT run_id, model_name, tier::VARCHAR AS report_line, p AS precision_score, r AS recall_score,
    f AS f1_score, support
FROM scores
UNION ALL
SELECT run_id, model_name, 'macro_avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM scores GROUP BY run_id, model_name
UNION ALL
SELECT run_id, model_name, 'weighted_avg', sum(p * support) / sum(support),
    sum(r * support) / sum(support), sum(f * support) / sum(support), sum(support)::BIGINT
FROM scores GROUP BY run_id, model_name
UNION ALL
SELECT run_id, model_name, 'accuracy', avg(hit::INT), avg(hit::INT), avg(hit::INT), count(*)
FROM outcomes GROUP BY run_id, model_name"""

POOLED_CONFUSION_MATRICES = f"""
WITH {OUTCOMES_CTE},
known AS (
    SELECT *, unnest(range(9)) AS cell FROM outcomes
    WHERE actual_tier BETWEEN 0 AND 2 AND predicted_tier BETWEEN 0 AND 2
)
SELECT model_name,
    ['Low', 'Medium', 'High'][cell // 3 + 1] AS actual_name,
    ['Low', 'Medium', 'High'][cell % 3 + 1] AS predicted_name,
    count(*) FILTER (actual_tier * 3 + predicted_tier = cell) AS n_rows,
    n_rows / greatest(count(*) FILTER (actual_tier = cell // 3), 1) AS row_share,
    avg(hit::INT) AS accuracy
FROM known GROUP BY model_name, cell"""

MODEL_PAIRS = f"""
WITH {OUTCOMES_CTE}
SELECT run_id, a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_shared,
    count(*) FILTER (a.hit AND b.hit) AS both_right,
    count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
    count(*) FILTER (NOT a.hit AND b.hit) AS only_b_right,
    count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
    count(*) FILTER (a.predicted_tier = b.predicted_tier) AS n_agree
FROM outcomes a JOIN outcomes b USING (run_id, sale_id)
WHERE a.model_name < b.model_name GROUP BY ALL"""

SUBURB_ACCURACIES = f"""
WITH {OUTCOMES_CTE}
SELECT model_name, suburb, count(*) AS n_rows, count(*) FILTER (hit) AS n_correct,
    count(*) FILTER (predicted_tier < actual_tier) AS n_too_low,
    count(*) FILTER (predicted_tier > actual_tier) AS n_too_high,
    avg(hit::INT) AS accuracy
FROM outcomes GROUP BY ALL"""

PRICE_ERRORS_BY_GROUP = """
    count(*) AS n_rows,
    100 * avg(abs(actual_price - predicted_price) / greatest(abs(actual_price), 2 ** -52)) AS mape,
    100 - mape AS price_accuracy,
    avg((actual_price - predicted_price) ** 2) AS mse,
    if(count(DISTINCT actual_price) = 1, (mse = 0)::DOUBLE, 1 - mse / var_pop(actual_price)) AS r2
FROM price_predictions WHERE isfinite(actual_price) AND isfinite(predicted_price) GROUP BY 1, 2"""

RUN_PRICE_ERRORS = f"SELECT run_id, data_split, {PRICE_ERRORS_BY_GROUP}"

BEST_TRIALS = f"""
WITH {_TRIALS_CTE}
SELECT run_id, model_name, trial_no, score,
    count(*) OVER (PARTITION BY run_id, model_name) AS n_complete, params.*
FROM trials WHERE score IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run_id, model_name ORDER BY round(score, 9) DESC, trial_no
) = 1"""

SEARCH_PROGRESS = f"""
WITH {_TRIALS_CTE},
rounded AS (SELECT run_id, model_name, trial_no, round(score, 9) AS score FROM trials)
SELECT *, max(score) OVER so_far AS best_so_far,
    score IS NOT NULL AND score > coalesce(
        max(score) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '-inf'::DOUBLE
    ) AS improved
FROM rounded WINDOW so_far AS (PARTITION BY run_id, model_name ORDER BY trial_no)"""

PENDING_TRIALS = f"""
WITH {_TRIALS_CTE},
searches AS (SELECT DISTINCT run_id, unnest(['forest', 'boosting']) AS model_name FROM trials),
expected AS (SELECT *, unnest(range(30)) AS trial_no FROM searches)
SELECT expected.*, if(logged_at IS NULL, 'not_started', 'failed') AS trial_state,
    coalesce(folds_done, 0) AS folds_done
FROM expected LEFT JOIN trials USING (run_id, model_name, trial_no) WHERE score IS NULL"""

VALIDATION_AND_TEST_SCORES = f"""
WITH {_TRIALS_CTE}, {OUTCOMES_CTE},
models AS (
    SELECT run_id, model_name FROM trials UNION SELECT run_id, model_name FROM tier_predictions
),
validated AS (SELECT run_id, model_name, max(score) AS validation_score FROM trials GROUP BY ALL)
SELECT run_id, model_name, validation_score, count(hit) AS n_test, avg(hit::INT) AS test_accuracy,
    round(test_accuracy, 9) < round(validation_score, 9) AS test_is_lower
FROM models
LEFT JOIN validated USING (run_id, model_name)
LEFT JOIN outcomes USING (run_id, model_name)
GROUP BY run_id, model_name, validation_score"""
