"""DuckDB SQL reference queries for the evaluation jobs."""

from ticketloom.plans.answers_sql import OVERLAP_SCORES
from ticketloom.plans.tickets_sql import CURRENT_RAW_TICKETS

SCORES = "SELECT DISTINCT * FROM prediction_log"
EVALUABLE_SCORES = (
    f"SELECT * FROM ({SCORES}) WHERE NOT isnan(label) AND NOT isnan(prediction)"
)


def grouped_metrics_sql(keys: str, scores_query: str) -> str:
    """Build SQL that aggregates evaluable scores by ``keys`` into ``judged``, ``correct``, ``accuracy`` and ``f1_score``."""
    return f"""
    SELECT {keys}, sum(t)::BIGINT AS judged, sum(c)::BIGINT AS correct, sum(c) / sum(t) AS accuracy,
        sum(t * 2 * c / (t + coalesce(p, 0))) / sum(t) AS f1_score
    FROM (SELECT {keys}, label, count(*) AS t, count(*) FILTER (label = prediction) AS c FROM ({scores_query}) GROUP BY ALL)
    LEFT JOIN (SELECT {keys}, prediction AS label, count(*) AS p FROM ({scores_query}) GROUP BY ALL) USING ({keys}, label)
    GROUP BY {keys}"""


def _class_name_sql(index: str) -> str:
    is_valid = (
        f"{index} >= 0 AND {index} < len(class_names) AND {index} = floor({index})"
    )
    return f"CASE WHEN {is_valid} THEN class_names[{index}::INT + 1] END"


DECODED_SCORES = f"""
SELECT score_id, run_id, number, {_class_name_sql("label")} AS priority, {_class_name_sql("prediction")} AS predicted_priority
FROM ({SCORES}) LEFT JOIN model_runs USING (run_id)"""
_NON_NULL_DECODED_SCORES = f"SELECT * FROM ({DECODED_SCORES}) WHERE priority IS NOT NULL AND predicted_priority IS NOT NULL"

RUN_METRICS = f"""
SELECT run_id, scored, coalesce(judged, 0) AS judged, accuracy, f1_score
FROM (SELECT run_id, count(*) AS scored FROM ({SCORES}) GROUP BY run_id)
LEFT JOIN ({grouped_metrics_sql("run_id", EVALUABLE_SCORES)}) USING (run_id)"""

CONFUSION_MATRIX = f"""
WITH named AS ({_NON_NULL_DECODED_SCORES}),
classes AS (
    SELECT list(name) AS names FROM (SELECT priority FROM named UNION SELECT predicted_priority FROM named) t(name))
SELECT priority, predicted_priority, count(score_id) AS scores,
    scores / nullif(sum(scores) OVER (PARTITION BY priority), 0) AS share_of_actual
FROM (SELECT priority, unnest(names) AS predicted_priority FROM (SELECT unnest(names) AS priority, names FROM classes))
LEFT JOIN named USING (priority, predicted_priority)
GROUP BY 1, 2"""

CLASS_REPORT = f"""
SELECT run_id, name AS priority, count(*) FILTER (actual = name) AS actual_rows,
    count(*) FILTER (predicted = name) AS predicted_rows, count(*) FILTER (actual = predicted) AS correct_rows,
    coalesce(correct_rows / nullif(predicted_rows, 0), 0) AS class_precision,
    coalesce(correct_rows / nullif(actual_rows, 0), 0) AS class_recall,
    2 * correct_rows / (actual_rows + predicted_rows) AS class_f1
FROM (
    SELECT run_id, priority AS actual, predicted_priority AS predicted,
        unnest(list_distinct([priority, predicted_priority])) AS name
    FROM ({_NON_NULL_DECODED_SCORES}))
GROUP BY 1, 2"""

SEGMENT_ACCURACY = f"""
SELECT run_id, segment_column, coalesce(value, 'Unknown') AS segment_value, count(*) AS judged,
    count(*) FILTER (label = prediction) AS correct, correct / judged AS accuracy,
    sum(correct) OVER run / sum(judged) OVER run AS run_accuracy
FROM (
    SELECT run_id, label, prediction, unnest(['contact_type', 'category', 'regulatory_risk']) AS segment_column,
        unnest([contact_type, category, regulatory_risk]) AS value
    FROM ({EVALUABLE_SCORES}) LEFT JOIN ({CURRENT_RAW_TICKETS}) USING (number))
GROUP BY 1, 2, 3
WINDOW run AS (PARTITION BY run_id, segment_column)"""

HEAD_TO_HEAD = f"""
WITH outcomes AS (
    SELECT run_id, number, label = prediction AS hit FROM ({EVALUABLE_SCORES}) WHERE number <> ''
    QUALIFY row_number() OVER (PARTITION BY run_id, number ORDER BY scored_at DESC, score_id DESC) = 1)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS tickets,
    count(*) FILTER (a.hit AND b.hit) AS both_right, count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
    count(*) FILTER (b.hit AND NOT a.hit) AS only_b_right, count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
    (only_b_right - only_a_right) / tickets AS accuracy_gain
FROM outcomes a JOIN outcomes b ON a.number = b.number AND a.run_id < b.run_id
GROUP BY 1, 2"""

CALIBRATION = f"""
SELECT run_id, least(floor(10 * list_max(probability)), 9)::INT AS band, count(*) AS scores,
    avg(list_max(probability)) AS mean_confidence, avg((label = prediction)::INT) AS accuracy,
    scores / sum(scores) OVER (PARTITION BY run_id) AS share_of_run
FROM ({EVALUABLE_SCORES})
WHERE len(probability) > 0 AND len(list_filter(probability, lambda p: p BETWEEN 0 AND 1)) = len(probability)
GROUP BY 1, 2"""

CRITICAL_CURVE = f"""
SELECT run_id, threshold, (sum(count(*)) OVER downward)::BIGINT AS flagged,
    (sum(count(*) FILTER (critical)) OVER downward)::BIGINT AS caught, caught / flagged AS alert_precision,
    caught / nullif(sum(count(*) FILTER (critical)) OVER (PARTITION BY run_id), 0) AS alert_recall
FROM (
    SELECT run_id, list_position(class_names, 'Critical') AS place, probability[place] AS threshold,
        label = place - 1 AS critical
    FROM ({SCORES}) JOIN model_runs USING (run_id) WHERE NOT isnan(label))
WHERE threshold BETWEEN 0 AND 1
GROUP BY 1, 2
WINDOW downward AS (PARTITION BY run_id ORDER BY threshold DESC)"""

RUN_REPORT = f"""
SELECT run_id, unnest(['accuracy', 'f1_score', 'overlap_score']) AS metric,
    unnest([accuracy, f1_score, overlap]) AS metric_value,
    coalesce(unnest([judged, judged, answered]), 0) AS sample_size,
    num_trees, max_depth, chunk_size, chunk_overlap, k_neighbors, embedding_model
FROM model_runs
LEFT JOIN ({RUN_METRICS}) USING (run_id)
LEFT JOIN (
    SELECT run_id, avg(overlap_score) AS overlap, count(overlap_score) AS answered FROM ({OVERLAP_SCORES}) GROUP BY 1
) USING (run_id)"""
