"""DuckDB reference SQL for the evaluation queries."""

from shelfmark.conventions import LEVELS
from shelfmark.plans.taxonomy_sql import TREE_NODES


def _expand_per_level(template: str) -> str:
    return ", ".join(template.format(k=level) for level in LEVELS)


_LEVELS = f"[{_expand_per_level('{k}')}]"
ACCURACY_LIST = f"[{_expand_per_level('avg(prefix_right[{k}]::INT)')}]"

CASES = f"""
SELECT *, [predicted[1:k] = targets[1:k] FOR k IN {_LEVELS}] AS prefix_right,
       [
           ln(list_sum([exp(z - peaks[k]) FOR z IN scores[k]]))
           + (peaks[k] - scores[k][targets[k] + 1])
           FOR k IN {_LEVELS}
       ] AS losses
FROM (
    SELECT DISTINCT ON (model_name, case_id) *, logits::DOUBLE[][] AS scores,
           [list_max(z)::DOUBLE FOR z IN logits] AS peaks,
           [list_position(z, list_max(z)) - 1 FOR z IN logits] AS predicted,
           coalesce([k - 1 FOR k IN {_LEVELS} IF targets[k] = len(logits[k]) - 1][1], 5)
               AS known_depth
    FROM eval_scores WHERE list_bool_and([isfinite(z) FOR z IN flatten(logits)])
)
"""

_CASES_BY_DEPTH = f"SELECT *, unnest({_LEVELS}) AS depth FROM ({CASES})"

PREDICTED_LABELS = f"""
SELECT model_name, case_id, predicted,
       array_to_string([printf('%02d', i) FOR i IN predicted], '') AS predicted_digits,
       array_to_string([printf('%02d', i) FOR i IN targets], '') AS target_digits,
       [predicted[k] = targets[k] FOR k IN {_LEVELS}] AS level_right, prefix_right
FROM ({CASES})
"""


def _exact_match_sql(depth: str) -> str:
    return f"(predicted[1:least({depth}, known_depth)] = targets[1:least({depth}, known_depth)])"


EXACT_MATCHES = f"""
SELECT model_name, case_id, known_depth,
       [{_exact_match_sql("least(k, 4)")} FOR k IN {_LEVELS}] AS is_match,
       [{_exact_match_sql("k")} FOR k IN {_LEVELS}] AS is_full_match
FROM ({CASES})
"""

EXACT_SCORES = f"""
SELECT model_name, split_name, depth, count(*) AS row_count,
       avg({_exact_match_sql("least(depth, 4)")}::INT) AS score,
       avg({_exact_match_sql("depth")}::INT) AS full_score
FROM ({_CASES_BY_DEPTH}) GROUP BY ALL
"""

CUMULATIVE_ACCURACY = f"""
SELECT model_name, split_name, depth, count(*) AS row_count,
       count(*) FILTER (prefix_right[depth]) AS right_count, right_count / row_count AS accuracy
FROM ({_CASES_BY_DEPTH}) GROUP BY model_name, split_name, depth
"""

HIERARCHICAL_LOSS = f"""
SELECT *, sum(level_loss) OVER (PARTITION BY model_name, split_name) AS total_loss
FROM (
    SELECT model_name, split_name, depth AS level_no, count(*) AS row_count,
           avg(losses[depth]) AS level_loss
    FROM ({_CASES_BY_DEPTH}) GROUP BY ALL
)
"""

SPLIT_SUMMARIES = f"""
SELECT model_name, split_name, count(predicted) AS row_count,
       count(*) - count(predicted) AS skipped_count, avg(list_sum(losses)) AS loss,
       {_expand_per_level("avg(prefix_right[{k}]::INT) AS accuracy_level_{k}")}
FROM (SELECT DISTINCT model_name, split_name, case_id FROM eval_scores)
LEFT JOIN ({CASES}) USING (model_name, split_name, case_id)
GROUP BY ALL
"""

BATCH_ACCURACY = f"""
SELECT model_name, case_id, split_name, batch_no,
       predicted[1] AS level1_pred, targets[1] AS level1_target,
       {_expand_per_level("avg(prefix_right[{k}]::INT) OVER batch AS level{k}_accuracy")}
FROM (
    SELECT *, (row_number() OVER (PARTITION BY model_name, split_name ORDER BY case_id) - 1) // 128
              AS batch_no
    FROM ({CASES})
)
WINDOW batch AS (PARTITION BY model_name, split_name, batch_no)
"""

ACCURACY_BY_CLASS = f"""
WITH boxed AS (
    SELECT *, quantile_cont(level1_accuracy, [0.25, 0.5, 0.75])
              OVER (PARTITION BY model_name, split_name, level1_target) AS q
    FROM ({BATCH_ACCURACY})
), fenced AS (
    SELECT *, level1_accuracy BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1])
              AS inside
    FROM boxed
)
SELECT model_name, split_name, level1_target AS class_id, count(*) AS row_count,
       min(q[1]) AS q1, min(q[2]) AS q2, min(q[3]) AS q3,
       min(level1_accuracy) FILTER (inside) AS whisker_low,
       max(level1_accuracy) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count,
       avg((level1_pred = level1_target)::INT) AS class_accuracy
FROM fenced GROUP BY ALL
"""

ACCURACY_BY_GROUP = f"""
SELECT model_name, split_name, mapping_group_id, count(*) AS row_count, {ACCURACY_LIST} AS accuracy
FROM ({CASES}) GROUP BY ALL
"""

CONFUSION = f"""
SELECT *,
       row_count / sum(row_count) OVER (PARTITION BY model_name, split_name, level_no, target_id)
           AS share_of_target,
       row_count / sum(row_count) OVER (PARTITION BY model_name, split_name, level_no, predicted_id)
           AS share_of_predicted
FROM (
    SELECT model_name, split_name, depth AS level_no, targets[depth] AS target_id,
           predicted[depth] AS predicted_id, count(*) AS row_count
    FROM ({_CASES_BY_DEPTH}) GROUP BY ALL
)
"""

MODEL_COMPARISON = f"""
WITH judged AS (
    SELECT model_name, split_name, case_id, depth, prefix_right[depth] AS is_right
    FROM ({_CASES_BY_DEPTH})
)
SELECT a.model_name AS model_a, b.model_name AS model_b, split_name, depth,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong
FROM judged a JOIN judged b USING (split_name, case_id, depth)
WHERE a.model_name < b.model_name GROUP BY ALL
"""

DECODED_PREDICTIONS = f"""
WITH spelt AS (
    SELECT model_name, case_id, [classes[k][predicted[k] + 1] FOR k IN {_LEVELS}] AS cats
    FROM (
        SELECT *, (
            SELECT list(cats ORDER BY level_no)
            FROM (SELECT level_no, list(cat ORDER BY label_id) AS cats FROM saved_labels GROUP BY 1)
        ) AS classes
        FROM ({CASES})
    )
), decoded AS (
    SELECT model_name, case_id,
           split_part(array_to_string(cats, ''), 'UNKNOWN', 1) AS predicted_code
    FROM spelt
)
SELECT decoded.*, code AS known_code, breadcrumb,
       coalesce(code = predicted_code, false) AS in_taxonomy
FROM decoded LEFT JOIN ({TREE_NODES}) ON starts_with(predicted_code, code)
QUALIFY row_number() OVER (PARTITION BY model_name, case_id ORDER BY length(code) DESC) = 1
"""

CODE_AGREEMENT = f"""
WITH codes AS (
    SELECT DISTINCT mapping_group_id, verified_ocr_value_id, category_info_source AS origin,
           category_code AS code
    FROM sub_ocrs WHERE length(category_code) IN (2, 4, 6, 8, 10)
), pairs AS (
    SELECT machine.code AS guess, person.code AS truth, unnest({_LEVELS}) AS depth
    FROM codes machine JOIN codes person USING (mapping_group_id, verified_ocr_value_id)
    WHERE machine.origin = 'OCRClassification' AND person.origin = 'Manual'
)
SELECT depth, count(guess) AS pair_count,
       count(*) FILTER (starts_with(guess, left(truth, 2 * least(depth, 4)))) AS match_count,
       match_count / nullif(pair_count, 0) AS score
FROM (SELECT unnest({_LEVELS}) AS depth) LEFT JOIN pairs USING (depth) GROUP BY depth
"""

METRIC_HISTORY = f"""
WITH batches AS (
    FROM training_logs
    QUALIFY row_number() OVER (
        PARTITION BY run_id, epoch_no, split_name, batch_no ORDER BY logged_at DESC, log_id DESC
    ) = 1
)
SELECT run_id, epoch_no, split_name, 'loss' AS metric_name,
       sum(loss * batch_rows) / sum(batch_rows) AS metric_value,
       sum(batch_rows)::BIGINT AS row_count
FROM batches WHERE loss IS NOT NULL GROUP BY ALL
UNION ALL
SELECT run_id, epoch_no, split_name, 'accuracy_level_' || depth,
       sum(right_rows[depth]) / sum(batch_rows), sum(batch_rows)::BIGINT
FROM (SELECT *, unnest({_LEVELS}) AS depth FROM batches WHERE right_rows IS NOT NULL) GROUP BY ALL
"""

BEST_CHECKPOINTS = f"""
SELECT run_id, count(*) AS checkpoint_count,
       first(epoch_no ORDER BY metric_value DESC, epoch_no) AS best_epoch,
       max(metric_value) AS best_accuracy, max(epoch_no) AS last_epoch,
       last(metric_value ORDER BY epoch_no) AS last_accuracy
FROM ({METRIC_HISTORY})
WHERE split_name = 'validation' AND metric_name = 'accuracy_level_3' GROUP BY run_id
"""
