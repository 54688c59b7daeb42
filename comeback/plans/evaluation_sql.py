"""What the evaluation jobs compute, in DuckDB SQL."""

from comeback.plans.common_sql import (
    ACCURACY,
    BASELINE,
    SUCCESSFUL_ORDERS,
    SUCCESSFUL_SEQUENCE,
    LABELS,
    LAST_SUCCESSFUL_ORDERS,
    LABELLED_PREDICTIONS,
    f1_sql,
)

_PREDICTED = f"(SELECT * FROM {LABELLED_PREDICTIONS} WHERE prediction IS NOT NULL)"
_SCORED = f"(SELECT * FROM {LABELLED_PREDICTIONS} WHERE score IS NOT NULL)"


def _roc_auc_sql(pairs: str, by: str) -> str:
    """The ROC area by the rank-sum formula, which is independent of the running sums that the jobs use."""
    return f"""(
    SELECT {by}, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
        (sum(mid_rank) FILTER (label = 1) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {by} ORDER BY score)
            + (count(*) OVER (PARTITION BY {by}, score) - 1) / 2 AS mid_rank
        FROM {pairs}
    )
    GROUP BY {by})"""


CONFUSION_MATRIX = " UNION ALL ".join(f"""
    SELECT run_id, {label} AS label, {prediction} AS prediction,
        count(*) FILTER (pairs.label = {label} AND pairs.prediction = {prediction}) AS customers
    FROM {_PREDICTED} AS pairs GROUP BY run_id
    """ for label in (0, 1) for prediction in (0, 1))

CLASSIFICATION_REPORT = f"""
WITH rates AS (
    SELECT run_id, 'class_' || class AS report_line,
        coalesce({ACCURACY} FILTER (prediction = class), 0) AS "precision",
        coalesce({ACCURACY} FILTER (label = class), 0) AS recall,
        count(*) FILTER (label = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM {_PREDICTED}) GROUP BY run_id, class
),
classes AS (
    SELECT run_id, report_line, "precision", recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1, support
    FROM rates
)
SELECT * FROM classes
UNION ALL
SELECT run_id, 'accuracy', {ACCURACY}, {ACCURACY}, {ACCURACY}, count(*) FROM {_PREDICTED} GROUP BY run_id
UNION ALL
SELECT run_id, 'macro_avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted_avg', sum("precision" * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY run_id
"""

ROC_AUC = f"SELECT * FROM {_roc_auc_sql(_SCORED, 'run_id')}"

_THRESHOLDS = f"""(
SELECT * FROM (
    SELECT DISTINCT run_id, dense_rank() OVER falling AS point_no, score AS threshold,
        (sum(1 - label) OVER falling)::BIGINT AS false_positives, (sum(label) OVER falling)::BIGINT AS true_positives
    FROM {_SCORED} WINDOW falling AS (PARTITION BY run_id ORDER BY score DESC)
    UNION ALL
    SELECT DISTINCT run_id, 0, NULL, 0, 0 FROM {_SCORED}
) JOIN ({ROC_AUC}) USING (run_id))"""

ROC_CURVE = f"""
SELECT run_id, point_no, threshold, false_positives / negatives AS false_positive_rate,
    true_positives / positives AS true_positive_rate
FROM {_THRESHOLDS} WHERE positives > 0 AND negatives > 0
"""

COST_OPTIMAL_THRESHOLD = f"""
SELECT run_id, false_positive_cost, false_negative_cost, threshold, false_positives,
    positives - true_positives AS false_negatives,
    false_positives * false_positive_cost + false_negatives * false_negative_cost AS total_cost
FROM (SELECT *, unnest([1, 1, 5]) AS false_positive_cost, unnest([1, 5, 1]) AS false_negative_cost FROM {_THRESHOLDS})
QUALIFY 1 = row_number() OVER (
    PARTITION BY run_id, false_positive_cost, false_negative_cost ORDER BY total_cost, threshold DESC NULLS FIRST
)
"""

SCORE_GAINS = f"""
SELECT run_id, step, step / 10 AS customer_share,
    sum(label * least(greatest((customers * step / 10 - ahead) / tied, 0), 1)) / sum(label) AS found_share,
    found_share / customer_share AS lift
FROM (
    SELECT *, unnest(range(1, 11))::INT AS step
    FROM (
        SELECT run_id, label, count(*) OVER (PARTITION BY run_id) AS customers,
            rank() OVER (PARTITION BY run_id ORDER BY score DESC) - 1 AS ahead,
            count(*) OVER (PARTITION BY run_id, score) AS tied
        FROM {_SCORED}
    )
)
GROUP BY run_id, step HAVING sum(label) > 0
"""

SCORE_CALIBRATION = f"""
SELECT run_id, least(floor(score * 10), 9)::INT AS band_no, count(*) AS customers, avg(score) AS mean_score,
    avg(label) AS return_rate, avg((score - label) ** 2) AS brier_score
FROM {_SCORED} GROUP BY run_id, band_no
"""

EXPERIMENT_RESULTS = f"""
SELECT run_id, model_name, count_failed_orders, split_data, validation_data_size, early_stopping_rounds,
    balance_classes, run_status, coalesce(scored, 0) AS scored_customers, accuracy, f1_0, f1_1, auc
FROM model_runs
LEFT JOIN (
    SELECT run_id, count(*) AS scored, {ACCURACY} AS accuracy, {f1_sql(0)} AS f1_0, {f1_sql(1)} AS f1_1
    FROM {_PREDICTED} GROUP BY run_id
) USING (run_id)
LEFT JOIN ({ROC_AUC}) USING (run_id)
WHERE NOT is_deleted
"""

RETURN_BY_HORIZON = f"""
SELECT *, (predicted_order_time <= horizon_end::TIMESTAMP)::INT AS prediction
FROM (
    SELECT DISTINCT run_id, customer_id, order_time,
        order_time + to_microseconds(round(predicted_hours * 3600000000)::BIGINT) AS predicted_order_time,
        (SELECT DATE '1970-01-01' + round_even(epoch(max(order_time)) / 86400 + 180, 0)::INT FROM {SUCCESSFUL_SEQUENCE})
            AS horizon_end
    FROM run_predictions JOIN {LAST_SUCCESSFUL_ORDERS} USING (customer_id)
    WHERE predicted_hours IS NOT NULL
)
"""

RUN_VERSUS_BASELINE = f"""
SELECT run_id, count(*) AS customers,
    count(*) FILTER (prediction = label AND baseline = label) AS both_right,
    count(*) FILTER (prediction = label AND baseline <> label) AS only_run_right,
    count(*) FILTER (prediction <> label AND baseline = label) AS only_baseline_right,
    count(*) FILTER (prediction <> label AND baseline <> label) AS both_wrong,
    (only_run_right - only_baseline_right) / customers AS accuracy_gain
FROM {_PREDICTED} JOIN {BASELINE} USING (customer_id) GROUP BY run_id
"""

METRICS_BY_CITY = f"""
WITH located AS (
    SELECT run_id, city_id, label, prediction, score
    FROM {_SCORED} JOIN {LAST_SUCCESSFUL_ORDERS} USING (customer_id) WHERE prediction IS NOT NULL
)
SELECT run_id, city_id, customers, positives, accuracy, auc
FROM (SELECT run_id, city_id, count(*) AS customers, {ACCURACY} AS accuracy FROM located GROUP BY ALL)
JOIN {_roc_auc_sql("located", "run_id, city_id")} USING (run_id, city_id)
"""

VOUCHER_TARGETS = f"""
SELECT run_id, customer_id, order_count, mean_order_value, last_order_date, label = 1 AS returned_anyway
FROM (SELECT DISTINCT run_id, customer_id FROM run_predictions WHERE prediction = 0)
JOIN model_runs USING (run_id)
JOIN (
    SELECT customer_id, count(*) AS order_count, avg(amount_paid) AS mean_order_value,
        max(order_date) AS last_order_date
    FROM {SUCCESSFUL_ORDERS} GROUP BY customer_id
) USING (customer_id)
LEFT JOIN {LABELS} USING (customer_id)
WHERE run_status = 'finished' AND NOT is_deleted
"""
