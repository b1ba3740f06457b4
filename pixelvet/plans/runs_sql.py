"""DuckDB reference SQL for the log and checkpoint queries. Expects views named after the source tables."""

from pixelvet.sources.logs import METRIC_COLUMNS


def _extract_metric_sql(name: str) -> str:
    sql_type = (
        "INT"
        if name.endswith("num_classes")
        else "BIGINT" if name.endswith("num_samples") else "DOUBLE"
    )
    value_sql = f"try_cast(line ->> '{name}' AS DOUBLE)"
    return f"if(json_type(line, '{name}') != 'VARCHAR' AND isfinite({value_sql}), {value_sql}, NULL)::{sql_type} AS {name}"


RECORDS_CTES = f"""
lines AS (SELECT DISTINCT run_id, line_no, logged_at, try_cast(line_text AS JSON) AS line FROM epoch_log),
parsed AS (
    SELECT run_id, line_no, logged_at, (line ->> 'epoch')::INT AS epoch, {", ".join(map(_extract_metric_sql, METRIC_COLUMNS))},
           coalesce(epoch <= lag(epoch) OVER (PARTITION BY run_id ORDER BY line_no), true) AS starts
    FROM lines WHERE json_type(line, 'epoch') IN ('BIGINT', 'UBIGINT')),
records AS (
    SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY run_id ORDER BY line_no))::INT AS attempt,
           attempt = count(*) FILTER (starts) OVER (PARTITION BY run_id) AS is_last_attempt
    FROM parsed)"""

LOG_RECORDS = f"""
WITH {RECORDS_CTES} SELECT run_id, line_no, attempt, is_last_attempt, epoch, {", ".join(METRIC_COLUMNS)} FROM records"""

EARLY_STOPPING = f"""
WITH {RECORDS_CTES},
judged AS (
    SELECT run_id, epoch, val_f1_macro AS score,
           (score > greatest(-1, max(score) OVER (run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) IS TRUE
               AS improved,
           greatest(-1, max(score) OVER run) AS best_score
    FROM records WHERE is_last_attempt WINDOW run AS (PARTITION BY run_id ORDER BY epoch)),
waited AS (
    SELECT *, (count(*) FILTER (NOT improved) OVER (PARTITION BY run_id, best_score ORDER BY epoch))::INT
               AS epochs_without_improvement
    FROM judged),
stops AS (SELECT run_id, min(epoch) AS stop_epoch FROM waited WHERE epochs_without_improvement = 8 GROUP BY ALL)
SELECT waited.*, CASE WHEN epoch = stop_epoch THEN 'stop' WHEN epoch > stop_epoch THEN 'after_stop'
                      ELSE 'running' END AS status
FROM waited LEFT JOIN stops USING (run_id)"""

LEARNING_CURVES = f"""
WITH {RECORDS_CTES}
SELECT run_id, epoch, val_loss, val_f1_macro, val_loss - lag(val_loss) OVER run AS val_loss_change,
       val_f1_macro - lag(val_f1_macro) OVER run AS val_f1_change, train_f1_macro - val_f1_macro AS f1_gap
FROM records WHERE is_last_attempt WINDOW run AS (PARTITION BY run_id ORDER BY epoch)"""

CHECKPOINT_CLASSES = """
WITH listed AS (
    SELECT checkpoint_id, weights, try_cast(config_json AS JSON) ->> '$.data.classes[*]' AS configured,
           CASE WHEN len(classes) > 0 THEN 'checkpoint' WHEN len(configured) > 0 THEN 'config'
                ELSE 'default' END AS source,
           CASE source WHEN 'checkpoint' THEN classes WHEN 'config' THEN configured
                ELSE (SELECT list(class_name ORDER BY class_index) FROM class_labels) END AS labels
    FROM checkpoints),
entries AS (
    SELECT *, unnest(range(len(labels)))::INT AS class_index, unnest(labels) AS class_name FROM listed)
SELECT checkpoint_id, class_index, class_name, source,
       'prob_' || regexp_replace(lower(class_name), '[ /-]', '_', 'g') AS probability_column,
       count(class_name) OVER (PARTITION BY checkpoint_id, probability_column) > 1 AS column_clash,
       len(labels) = len(weights) AS fits_weights
FROM entries"""
