"""Tests that compare reports against hand-calculated results for a small, fully synthetic project."""

import json
from math import log

import pytest

from pixelvet.plans import curation, evaluation, runs
from tests.support.awkward import START, write_table

CLASSES = "abcdefg"
# One train image per class, plus a second for class a. Content x appears in every split; test contains only class b.
FILES = [
    (1, "train/a/1.png", b"x"),
    (2, "train/a/2.png", b"x"),
    *(
        (file_id, f"train/{name}/1.png", name.encode())
        for file_id, name in enumerate(CLASSES[1:], 3)
    ),
    (10, "val/a/1.png", b"x"),
    (11, "val/b/1.png", b"y"),
    (12, "val/b/notes.txt", b"x"),
    (13, "test/b/1.png", b"x"),
]
# Fields: run ID, epoch, split, sample index, file ID, true label, predicted label and its probability.
# The remaining probability is divided evenly among the other six classes.
OUTPUTS = [
    (1, 1, "val", 0, 10, 0, 0, 0.7),
    (1, 1, "val", 1, 11, 1, 0, 0.4),
    (1, 1, "val", 1, 11, 1, 0, 0.4),
    (1, 1, "val", 8, 11, 1, 0, 0.7),
    (1, 1, "val", 9, 99, 1, 1, 0.4),
    (1, 1, "val", 10, None, 9, 1, 0.4),
    (1, 2, "val", 0, 11, 1, 2, 0.4),
    (1, 2, "test", 0, 13, 1, 1, 0.7),
    (2, 1, "test", 0, 13, 1, 2, 0.7),
]
# Cross-entropy losses for the four valid samples in the first pass (run 1, epoch 1).
LOSSES = [-log(0.7), -log(0.1), -log(0.05), -log(0.4)]
FIRST_PASS_FILTER = "run_id = 1 AND epoch = 1"

# Maps each query to (filter condition, columns to select, expected rows).
EXAMPLES = {
    curation.leakage_pairs: (
        "true",
        "file_id_a file_id_b same_class",
        [(1, 10, True), (2, 10, True), (13, 1, False), (13, 2, False), (13, 10, False)],
    ),
    curation.leaked_samples: (
        "true",
        "file_id train_copies val_copies",
        [(file_id, 2, 1) for file_id in (1, 2, 10, 13)],
    ),
    curation.split_overlap_counts: (
        "true",
        "split_a split_b shared_contents files_in_a files_in_b share_of_b",
        [
            ("train", "test", 1, 2, 1, 1.0),
            ("train", "val", 1, 2, 1, 0.5),
            ("val", "test", 1, 1, 1, 1.0),
        ],
    ),
    curation.split_balance_report: (
        "class_name = 'b'",
        "split class_share overall_share imbalance_ratio",
        [
            ("test", 1, 3 / 11, 1),
            ("train", 1 / 8, 3 / 11, 2),
            ("val", 1 / 2, 3 / 11, 1),
        ],
    ),
    curation.layout_validation: (
        "split != 'test'",
        "tree split num_class_folders num_images num_ignored_files status",
        [
            ("raw_files", "train", 0, 0, 1, "no_class_folders"),
            ("raw_files", "val", 0, 0, 0, "missing_split"),
            ("split_files", "train", 7, 8, 0, "ok"),
            ("split_files", "val", 2, 2, 1, "ok"),
        ],
    ),
    curation.class_consistency_check: (
        "class_name <= 'b'",
        "class_name train_index val_index test_index is_consistent",
        [("a", 0, 0, None, False), ("b", 1, 1, 0, False)],
    ),
    evaluation.leakage_effect_on_accuracy: (
        FIRST_PASS_FILTER,
        "leaked_rows clean_rows unmatched_rows accuracy leaked_accuracy clean_accuracy",
        [(1, 2, 1, 0.5, 1, 0)],
    ),
    evaluation.misclassified_files: (
        "true",
        "relative_path times_scored times_wrong runs_wrong usual_wrong_label",
        [("test/b/1.png", 2, 1, 1, "c"), ("val/b/1.png", 3, 3, 1, "a")],
    ),
    evaluation.class_weighted_batch_loss: (
        FIRST_PASS_FILTER,
        "num_batches weighted_loss batch_weighted_loss",
        [
            (
                2,
                (LOSSES[0] + 2 * sum(LOSSES[1:])) / 7,
                (LOSSES[0] + 2 * LOSSES[1]) / 6 + sum(LOSSES[2:]) / 4,
            )
        ],
    ),
    evaluation.running_batch_metrics: (
        FIRST_PASS_FILTER,
        "batch_index samples_seen running_loss running_accuracy",
        [(0, 2, sum(LOSSES[:2]) / 2, 0.5), (1, 4, sum(LOSSES) / 4, 0.5)],
    ),
    evaluation.confident_errors: (
        FIRST_PASS_FILTER,
        "error_rank sample_index confidence",
        [(1, 8, 0.7), (2, 1, 0.4)],
    ),
    evaluation.most_confused_pairs: (
        FIRST_PASS_FILTER,
        "true_label predicted_label n share_of_true",
        [("b", "a", 2, 2 / 3)],
    ),
    evaluation.metrics_with_stray_labels: (
        FIRST_PASS_FILTER,
        "num_samples out_of_range accuracy balanced_accuracy precision_macro specificity_macro inferred_num_classes",
        [(5, 1, 2 / 5, (1 + 1 / 3) / 3, (1 / 3 + 1 / 2) / 7, (1 / 3 + 6) / 7, 10)],
    ),
    evaluation.per_class_run_comparison: (
        "class_name = 'b'",
        "run_id epoch f1_score best_f1 mean_f1 class_rank",
        [(1, 2, 1, 1, 0.5, 1), (2, 1, 0, 1, 0.5, 2)],
    ),
    evaluation.epoch_history_from_outputs: (
        "true",
        "epoch train_loss val_accuracy val_f1_macro improved",
        [(1, None, 0.5, 1 / 7, True), (2, None, 0, 0, False)],
    ),
    evaluation.experiment_comparison_job: (
        "true",
        "run_id model epoch accuracy run_rank",
        [(1, "resnet18", 2, 1, 1)],
    ),
    runs.early_stop_replay: (
        "epoch IN (2, 3, 10, 11)",
        "epoch improved best_score epochs_without_improvement status",
        [(2, True, 0.5, 0, "running"), (3, False, 0.5, 1, "running")]
        + [(10, False, 0.5, 8, "stop"), (11, True, 0.9, 0, "after_stop")],
    ),
    runs.learning_curve_changes: (
        "epoch <= 5",
        "epoch val_f1_change f1_gap",
        [(1, None, 0.8), (2, 0.3, 0.5), (3, 0, 0.5), (4, None, None), (5, None, 0.6)],
    ),
}


@pytest.fixture(scope="module")
def project(spark, tmp_path_factory):
    def make_logits(predicted_label, confidence):
        return [
            log(confidence if label == predicted_label else (1 - confidence) / 6)
            for label in range(7)
        ]

    epoch_scores = [(1, 0.99), *enumerate([0.2, 0.5, 0.5, None, *[0.4] * 6, 0.9], 1)]
    log_lines = [
        json.dumps({"epoch": epoch, "val_f1_macro": score, "train_f1_macro": 1.0})
        for epoch, score in epoch_scores
    ]
    project_dir = tmp_path_factory.mktemp("worked")
    write_table(project_dir, "class_labels", enumerate(CLASSES))
    write_table(project_dir, "raw_files", [("train/loose.png", b"", START)])
    write_table(project_dir, "split_files", [(*row, START) for row in FILES])
    write_table(
        project_dir,
        "model_outputs",
        [(*row[:6], make_logits(*row[6:]), START) for row in OUTPUTS],
    )
    write_table(
        project_dir, "run_configs", [(1, "run.yaml", "model_name: resnet18", START)]
    )
    write_table(
        project_dir,
        "epoch_log",
        [(1, line_no, line, START) for line_no, line in enumerate(log_lines)],
    )
    return project_dir


@pytest.mark.parametrize("query", EXAMPLES, ids=lambda query: query.__name__)
def test_query_matches_hand_calculated_results(spark, project, query):
    condition, columns, expected = EXAMPLES[query]
    actual = sorted(
        query(spark, project).filter(condition).select(*columns.split()).collect()
    )
    assert list(map(tuple, actual)) == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]
