"""Check that every query expressible in SQL matches its DuckDB reference query."""

import pytest

from pixelvet.plans import (
    curation,
    curation_sql,
    evaluation,
    evaluation_sql,
    explanations,
    explanations_sql,
    models,
    models_sql,
    runs,
    runs_sql,
    streams,
    streams_sql,
)
from tests.support.compare import assert_same, run_sql

SQL_BY_QUERY = {
    curation.duplicate_audit_job: curation_sql.DUPLICATE_REPORT,
    curation.deduplicated_files: curation_sql.DISTINCT_CONTENTS,
    curation.dedup_class_summary: curation_sql.CLASS_DEDUP_COUNTS,
    curation.extension_counts: curation_sql.EXTENSION_COUNTS,
    curation.audit_incremental_merge: curation_sql.MERGED_MANIFEST,
    curation.leakage_pairs: curation_sql.LEAKED_PAIRS,
    curation.leaked_samples: curation_sql.LEAKED_SAMPLES,
    curation.split_overlap_counts: curation_sql.SPLIT_OVERLAP,
    curation.class_folder_discovery: curation_sql.CLASS_FOLDERS,
    curation.stratified_split_quotas: curation_sql.SPLIT_QUOTAS,
    curation.split_summary_totals: curation_sql.SPLIT_TOTALS,
    curation.layout_validation: curation_sql.LAYOUT_VALIDATION,
    curation.class_consistency_check: curation_sql.CLASS_CONSISTENCY,
    curation.labelled_samples: curation_sql.LABELLED_SAMPLES,
    curation.split_balance_report: curation_sql.SPLIT_BALANCE,
    curation.class_weights: curation_sql.CLASS_WEIGHTS,
    evaluation.output_validation: evaluation_sql.OUTPUT_VALIDATION_COUNTS,
    evaluation.prediction_table: evaluation_sql.PREDICTIONS,
    evaluation.top_k_predictions: evaluation_sql.TOP_THREE_CLASSES,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.confusion_matrix_normalized: evaluation_sql.NORMALIZED_CONFUSION_MATRIX,
    evaluation.per_class_report: evaluation_sql.CLASS_RATES,
    evaluation.global_metrics: evaluation_sql.PASS_METRICS,
    evaluation.metrics_with_stray_labels: evaluation_sql.METRICS_WITH_UNKNOWN_LABELS,
    evaluation.metrics_without_logits: evaluation_sql.STORED_PREDICTION_METRICS,
    evaluation.auc_one_vs_rest: evaluation_sql.CLASS_AUC,
    evaluation.class_weighted_batch_loss: evaluation_sql.WEIGHTED_LOSSES,
    evaluation.running_batch_metrics: evaluation_sql.RUNNING_METRICS,
    evaluation.evaluation_report_export: evaluation_sql.UNPIVOTED_METRICS,
    evaluation.confident_errors: evaluation_sql.RANKED_ERRORS,
    evaluation.most_confused_pairs: evaluation_sql.CONFUSED_PAIRS,
    evaluation.misclassified_files: evaluation_sql.MISCLASSIFIED_FILES,
    evaluation.leakage_effect_on_accuracy: evaluation_sql.LEAKAGE_EFFECT,
    evaluation.per_class_run_comparison: evaluation_sql.RUNS_BY_CLASS,
    evaluation.epoch_history_from_outputs: evaluation_sql.EPOCH_HISTORY,
    runs.checkpoint_class_names: runs_sql.CHECKPOINT_CLASSES,
    runs.training_log_ingest: runs_sql.LOG_RECORDS,
    runs.early_stop_replay: runs_sql.EARLY_STOPPING,
    runs.learning_curve_changes: runs_sql.LEARNING_CURVES,
    models.centroid_scorer: models_sql.CENTROID_SCORES,
    explanations.saliency_maps: explanations_sql.SALIENCY_MAPS,
    streams.stream_running_metrics: streams_sql.PASS_TOTALS,
    streams.stream_confusion_counts: streams_sql.CONFUSION_CELLS,
    streams.stream_epoch_log_append: streams_sql.COMBINED_LOG,
    streams.stream_best_epoch_upsert: streams_sql.RUN_PROGRESS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(data_dir, SQL_BY_QUERY[query])
    assert expected
    assert_same(query(spark, data_dir), expected)
