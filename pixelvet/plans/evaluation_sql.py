"""DuckDB SQL reference implementations of the evaluation queries, over views named after the tables."""

from pixelvet.plans.curation_sql import FILES_CTES

PASS = "run_id, epoch, split"

SCORED_CTES = f"""
finite AS (
    SELECT DISTINCT * REPLACE (logits::DOUBLE[] AS logits) FROM model_outputs
    WHERE len(logits) = 7 AND len([x FOR x IN logits IF isfinite(x)]) = 7),
powered AS (SELECT *, [exp(x - list_max(logits)) FOR x IN logits] AS powers FROM finite),
summed AS (SELECT *, list_reduce(powers, lambda a, b: a + b) AS total FROM powered),
predicted AS (
    SELECT *, [x / total FOR x IN powers] AS probabilities, 1 / total AS confidence,
           (list_position(logits, list_max(logits)) - 1)::INT AS predicted_index,
           predicted_index = true_index AS is_correct
    FROM summed),
scored AS (
    SELECT predicted.*, list_max(logits) - logits[true_index + 1] + ln(total) AS loss,
           t.class_name AS true_label, p.class_name AS predicted_label
    FROM predicted
    JOIN class_labels t ON t.class_index = true_index JOIN class_labels p ON p.class_index = predicted_index),
against_rest AS (
    SELECT *, true_index = class_index AS is_member, predicted_index = class_index AS is_chosen,
           probabilities[class_index + 1] AS score
    FROM (SELECT *, unnest(range(7))::INT AS class_index FROM scored)),
outcomes AS (
    SELECT {PASS}, class_index,
           count(*) FILTER (is_member AND is_chosen) AS tp, count(*) FILTER (NOT is_member AND is_chosen) AS fp,
           count(*) FILTER (is_member AND NOT is_chosen) AS fn, count(*) FILTER (NOT (is_member OR is_chosen)) AS tn
    FROM against_rest GROUP BY ALL),
rates AS (
    SELECT {PASS}, outcomes.class_index, class_name,
           if(tp = 0, 0, tp / (tp + fp)) AS precision, if(tp = 0, 0, tp / (tp + fn)) AS recall,
           recall AS sensitivity, if(tn = 0, 0, tn / (tn + fp)) AS specificity,
           if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_score, tp + fn AS support
    FROM outcomes JOIN class_labels USING (class_index)),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY {PASS}, class_index ORDER BY score)
              + (count(*) OVER (PARTITION BY {PASS}, class_index, score) - 1) / 2 AS mid_rank
    FROM against_rest),
curves AS (
    SELECT {PASS}, class_index, count(*) FILTER (is_member) AS positives, count(*) FILTER (NOT is_member) AS negatives,
           (sum(mid_rank) FILTER (is_member) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
               AS auc
    FROM ranked GROUP BY {PASS}, class_index),
plain AS (
    SELECT {PASS}, avg(loss) AS loss, avg(is_correct::INT) AS accuracy, count(*) AS num_samples
    FROM scored GROUP BY ALL),
metrics AS (
    SELECT {PASS}, loss, accuracy, avg(recall) FILTER (support > 0) AS balanced_accuracy,
           avg(precision) AS precision_macro, avg(recall) AS recall_macro, avg(f1_score) AS f1_macro,
           wavg(precision, support) AS precision_weighted, wavg(recall, support) AS recall_weighted,
           wavg(f1_score, support) AS f1_weighted, if(min(support) > 0, avg(auc), NULL) AS auc_macro_ovr,
           avg(sensitivity) AS sensitivity_macro, avg(specificity) AS specificity_macro, 7 AS num_classes, num_samples
    FROM plain JOIN rates USING ({PASS}) JOIN curves USING ({PASS}, class_index)
    GROUP BY {PASS}, loss, accuracy, num_samples)"""

OUTPUT_VALIDATION_COUNTS = f"""
WITH judged AS (
    SELECT {PASS}, true_index, count(*) AS copies,
           CASE WHEN true_index IS NULL THEN 1 WHEN true_index NOT BETWEEN 0 AND 6 THEN 2 WHEN logits IS NULL THEN 3
                WHEN len(logits) != 7 THEN 4 WHEN len([x FOR x IN logits IF isfinite(x)]) != 7 THEN 5 ELSE 0 END AS kind
    FROM model_outputs GROUP BY {PASS}, sample_index, true_index, kind)
SELECT {PASS}, sum(copies)::BIGINT AS rows_received, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (kind = 1) AS missing_label, count(*) FILTER (kind = 2) AS label_out_of_range,
       count(*) FILTER (kind = 3) AS missing_logits, count(*) FILTER (kind = 4) AS wrong_width,
       count(*) FILTER (kind = 5) AS not_finite, count(*) FILTER (kind = 0) AS usable_rows,
       (count(DISTINCT true_index) FILTER (kind = 0))::INT AS classes_present, classes_present = 7 AS auc_defined
FROM judged GROUP BY {PASS}"""

PREDICTIONS = f"""
WITH {SCORED_CTES}
SELECT {PASS}, sample_index, true_index, true_label, predicted_index, predicted_label, is_correct, confidence,
       probabilities
FROM scored"""

TOP_THREE_CLASSES = f"""
WITH {SCORED_CTES},
ordered AS (
    SELECT {PASS}, sample_index,
           list(class_name ORDER BY logits[class_index + 1] DESC, class_index) AS labels,
           list(probabilities[class_index + 1] ORDER BY logits[class_index + 1] DESC, class_index) AS shares
    FROM (SELECT *, unnest(range(7)) AS class_index FROM predicted) JOIN class_labels USING (class_index)
    GROUP BY ALL)
SELECT {PASS}, sample_index, labels[1] AS top1_class, shares[1] AS top1_probability, labels[2] AS top2_class,
       shares[2] AS top2_probability, labels[3] AS top3_class, shares[3] AS top3_probability
FROM ordered"""

CONFUSION_MATRIX = f"""
WITH {SCORED_CTES},
cells AS (SELECT {PASS}, unnest(range(49))::INT AS cell FROM plain),
grid AS (SELECT {PASS}, cell // 7 AS true_index, cell % 7 AS predicted_index FROM cells)
SELECT {PASS}, true_index, predicted_index, t.class_name AS true_label, p.class_name AS predicted_label,
       count(sample_index) AS n
FROM grid LEFT JOIN scored USING ({PASS}, true_index, predicted_index)
JOIN class_labels t ON t.class_index = true_index JOIN class_labels p ON p.class_index = predicted_index
GROUP BY ALL"""

_NORMALIZED_COUNT_EXPRS = (
    f"sum(n) FILTER (predicted_index = {index}) / greatest(sum(n), 1) AS pred_{index}"
    for index in range(7)
)
NORMALIZED_CONFUSION_MATRIX = f"""
SELECT {PASS}, true_index, 'true_' || true_label AS row_label, sum(n)::BIGINT AS support, {", ".join(_NORMALIZED_COUNT_EXPRS)}
FROM ({CONFUSION_MATRIX}) GROUP BY ALL"""

CLASS_RATES = f"WITH {SCORED_CTES} FROM rates"

CLASS_AUC = f"WITH {SCORED_CTES} FROM curves"

PASS_METRICS = f"WITH {SCORED_CTES} FROM metrics"

UNPIVOTED_METRICS = f"""
WITH {SCORED_CTES}, numbers AS (SELECT {PASS}, COLUMNS(* EXCLUDE ({PASS}))::DOUBLE FROM metrics)
FROM numbers UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE ({PASS}))))"""

METRICS_WITH_UNKNOWN_LABELS = f"""
WITH {SCORED_CTES},
labelled AS (SELECT *, true_index BETWEEN 0 AND 6 AS is_known FROM predicted WHERE true_index IS NOT NULL),
recalls AS (SELECT {PASS}, true_index, avg(is_correct::INT) AS recall FROM labelled GROUP BY ALL),
classes AS (
    SELECT {PASS}, k, coalesce(avg(is_correct::INT) FILTER (predicted_index = k), 0) AS precision,
           coalesce(avg((predicted_index != k)::INT) FILTER (is_known AND true_index != k), 0) AS specificity
    FROM (SELECT *, unnest(range(7)) AS k FROM labelled) GROUP BY ALL),
balanced AS (SELECT {PASS}, avg(recall) AS balanced_accuracy FROM recalls GROUP BY ALL),
macros AS (
    SELECT {PASS}, avg(precision) AS precision_macro, avg(specificity) AS specificity_macro FROM classes GROUP BY ALL)
SELECT {PASS}, count(*) AS num_samples, count(*) FILTER (NOT is_known) AS out_of_range,
       avg(is_correct::INT) AS accuracy, balanced_accuracy, precision_macro, specificity_macro,
       greatest(7, max(true_index::BIGINT) + 1) AS inferred_num_classes
FROM labelled JOIN balanced USING ({PASS}) JOIN macros USING ({PASS}) GROUP BY ALL"""

WEIGHTED_LOSSES = f"""
WITH {SCORED_CTES}, {FILES_CTES},
weights AS (
    SELECT class_name AS true_label, sum(count(*)) OVER () / (7 * count(*)) AS weight
    FROM samples JOIN class_labels USING (class_name) WHERE split = 'train' GROUP BY class_name),
batched AS (
    SELECT *, sum(weight * loss) OVER batch / sum(weight) OVER batch AS batch_loss
    FROM scored JOIN weights USING (true_label) WINDOW batch AS (PARTITION BY {PASS}, sample_index // 8))
SELECT {PASS}, count(DISTINCT sample_index // 8) AS num_batches, avg(loss) AS mean_loss,
       wavg(loss, weight) AS weighted_loss, avg(batch_loss) AS batch_weighted_loss
FROM batched GROUP BY ALL"""

RUNNING_METRICS = f"""
WITH {SCORED_CTES}
SELECT DISTINCT ON ({PASS}, batch_index) {PASS}, sample_index // 8 AS batch_index,
       count(*) OVER (PARTITION BY {PASS}, sample_index // 8) AS batch_size, count(*) OVER so_far AS samples_seen,
       avg(loss) OVER so_far AS running_loss, avg(is_correct::INT) OVER so_far AS running_accuracy
FROM scored WINDOW so_far AS (PARTITION BY {PASS} ORDER BY sample_index // 8)"""

RANKED_ERRORS = f"""
WITH {SCORED_CTES}
SELECT {PASS}, sample_index, file_id, true_label, predicted_label, confidence,
       row_number() OVER (PARTITION BY {PASS} ORDER BY round(confidence, 9) DESC, sample_index) AS error_rank
FROM scored WHERE NOT is_correct"""

CONFUSED_PAIRS = f"""
WITH shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY {PASS}, true_index) AS share_of_true FROM ({CONFUSION_MATRIX}))
SELECT {PASS}, (row_number() OVER (PARTITION BY {PASS} ORDER BY n DESC, true_index, predicted_index))::INT AS pair_rank,
       true_label, predicted_label, n, share_of_true
FROM shares WHERE n > 0 AND true_index != predicted_index QUALIFY pair_rank <= 5"""

MISCLASSIFIED_FILES = f"""
WITH {SCORED_CTES},
held_out AS (FROM scored WHERE split IN ('val', 'test')),
usual AS (
    SELECT file_id, predicted_label AS usual_wrong_label FROM held_out WHERE NOT is_correct
    GROUP BY file_id, predicted_index, predicted_label
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY count(*) DESC, predicted_index) = 1)
SELECT file_id, relative_path, count(*) AS times_scored, count(*) FILTER (NOT is_correct) AS times_wrong,
       count(DISTINCT run_id) FILTER (NOT is_correct) AS runs_wrong, times_wrong / times_scored AS error_rate,
       usual_wrong_label
FROM held_out JOIN usual USING (file_id) LEFT JOIN split_files USING (file_id)
GROUP BY file_id, relative_path, usual_wrong_label"""

LEAKAGE_EFFECT = f"""
WITH {SCORED_CTES}, {FILES_CTES},
traced AS (
    SELECT file_id, EXISTS (
        FROM samples WHERE split = 'train' AND samples.sha256 = prepared.sha256 AND samples.file_id != prepared.file_id
    ) AS leaked
    FROM prepared)
SELECT {PASS}, count(*) FILTER (leaked) AS leaked_rows, count(*) FILTER (NOT leaked) AS clean_rows,
       count(*) FILTER (leaked IS NULL) AS unmatched_rows, avg(is_correct::INT) AS accuracy,
       avg(is_correct::INT) FILTER (leaked) AS leaked_accuracy,
       avg(is_correct::INT) FILTER (NOT leaked) AS clean_accuracy
FROM scored LEFT JOIN traced USING (file_id) WHERE split IN ('val', 'test') GROUP BY ALL"""

RUNS_BY_CLASS = f"""
WITH {SCORED_CTES},
latest AS (FROM rates WHERE split = 'test' QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id))
SELECT run_id, class_index, class_name, epoch, support, f1_score,
       max(f1_score) OVER (PARTITION BY class_index) AS best_f1,
       avg(f1_score) OVER (PARTITION BY class_index) AS mean_f1,
       rank() OVER (PARTITION BY class_index ORDER BY f1_score DESC) AS class_rank
FROM latest"""

EPOCH_HISTORY = f"""
WITH {SCORED_CTES}
SELECT run_id, epoch, t.loss AS train_loss, t.accuracy AS train_accuracy, t.f1_macro AS train_f1_macro,
       t.auc_macro_ovr AS train_auc_macro_ovr, t.num_samples AS train_num_samples,
       v.loss AS val_loss, v.accuracy AS val_accuracy, v.f1_macro AS val_f1_macro,
       v.auc_macro_ovr AS val_auc_macro_ovr, v.num_samples AS val_num_samples,
       (round(v.f1_macro, 9) > coalesce(max(round(v.f1_macro, 9)) OVER earlier, -1)) IS TRUE AS improved
FROM (FROM metrics WHERE split = 'train') t FULL JOIN (FROM metrics WHERE split = 'val') v USING (run_id, epoch)
WINDOW earlier AS (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

STORED_PREDICTION_METRICS = """
WITH used AS (
    SELECT DISTINCT * REPLACE (probabilities::DOUBLE[] AS probabilities) FROM stored_predictions
    WHERE true_index IS NOT NULL AND predicted_index IS NOT NULL),
sized AS (
    SELECT evaluation_id, count(*) AS num_samples, avg((true_index = predicted_index)::INT) AS accuracy,
           if(count(probabilities) = count(*) AND count(DISTINCT len(probabilities)) = 1, max(len(probabilities)), 0)
               AS width,
           greatest(width, max(true_index) + 1, max(predicted_index) + 1)::INT AS num_classes,
           bool_and(coalesce(list_count(probabilities) = len(probabilities)
                             AND abs(list_sum(probabilities) - 1) <= 0.00001, false)) AS sum_to_one
    FROM used GROUP BY evaluation_id),
against_rest AS (
    SELECT evaluation_id, class_index, true_index = class_index AS is_member,
           predicted_index = class_index AS is_chosen, probabilities[class_index + 1] AS score
    FROM (SELECT *, unnest(range(num_classes)) AS class_index FROM used JOIN sized USING (evaluation_id))),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY evaluation_id, class_index ORDER BY score)
              + (count(*) OVER (PARTITION BY evaluation_id, class_index, score) - 1) / 2 AS mid_rank
    FROM against_rest),
rates AS (
    SELECT evaluation_id, count(*) FILTER (is_member) AS support, count(*) - support AS others,
           coalesce(avg(is_member::INT) FILTER (is_chosen), 0) AS precision,
           coalesce(avg(is_chosen::INT) FILTER (is_member), 0) AS recall,
           coalesce(avg((NOT is_chosen)::INT) FILTER (NOT is_member), 0) AS specificity,
           if(recall = 0, 0, 2 * precision * recall / (precision + recall)) AS f1_score,
           (sum(mid_rank) FILTER (is_member) - support * (support + 1) / 2) / nullif(support * others, 0) AS auc
    FROM ranked GROUP BY evaluation_id, class_index)
SELECT evaluation_id, accuracy, avg(recall) FILTER (support > 0) AS balanced_accuracy,
       avg(precision) AS precision_macro, avg(recall) AS recall_macro, avg(f1_score) AS f1_macro,
       wavg(precision, support) AS precision_weighted, wavg(recall, support) AS recall_weighted,
       wavg(f1_score, support) AS f1_weighted,
       if(sum_to_one AND width = num_classes AND width >= 3 AND min(support) > 0, avg(auc), NULL) AS auc_macro_ovr,
       avg(recall) AS sensitivity_macro, avg(specificity) AS specificity_macro, num_classes, num_samples
FROM sized JOIN rates USING (evaluation_id)
GROUP BY evaluation_id, accuracy, sum_to_one, width, num_classes, num_samples"""
