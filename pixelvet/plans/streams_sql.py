"""DuckDB batch equivalents of the streaming jobs' final results. Expects views named after the source tables."""

from pixelvet.plans.evaluation_sql import PASS, SCORED_CTES
from pixelvet.plans.runs_sql import RECORDS_CTES

PASS_TOTALS = f"""
WITH {SCORED_CTES}
SELECT {PASS}, count(*) AS samples_seen, avg(loss) AS running_loss, avg(is_correct::INT) AS running_accuracy,
       max(logged_at) AS last_logged_at
FROM scored GROUP BY ALL"""

CONFUSION_CELLS = f"WITH {SCORED_CTES} SELECT {PASS}, true_index, predicted_index, count(*) AS n FROM scored GROUP BY ALL"

COMBINED_LOG = f"""
WITH {RECORDS_CTES}
SELECT run_id, line_no, epoch, epoch_time_seconds, train_loss, val_loss, val_f1_macro, logged_at FROM records"""

RUN_PROGRESS = f"""
WITH {RECORDS_CTES},
best AS (
    SELECT run_id, epoch AS peak_epoch, val_f1_macro AS peak FROM records WHERE is_last_attempt AND val_f1_macro > -1
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_f1_macro DESC, epoch) = 1)
SELECT run_id, max(attempt) AS attempts, max(epoch) AS last_epoch, coalesce(max(peak_epoch), 0) AS best_epoch,
       coalesce(max(peak), -1) AS best_score,
       (count(*) FILTER (peak IS NULL OR epoch > peak_epoch))::INT AS epochs_without_improvement,
       epochs_without_improvement >= 8 AS should_stop
FROM records LEFT JOIN best USING (run_id) WHERE is_last_attempt GROUP BY run_id"""
