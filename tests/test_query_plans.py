"""Physical plan tests: which data is scanned, shuffled and transferred out of the JVM."""

import re

import pytest
from pyspark.sql import functions as F

from pixelvet.jobs import reports
from pixelvet.plans import curation, evaluation, images, runs
from pixelvet.sources.collections import FileCollection
from pixelvet.sources.tables import table_path


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query):
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def name_of(value):
    return getattr(value, "__name__", None)


def shuffled_columns(plan):
    """Return the set of input column names for each shuffle in the plan."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", plan, re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


@pytest.mark.parametrize(
    "query",
    [
        curation.extension_counts,
        curation.stratified_split_quotas,
        curation.random_split_fallback,
        curation.destination_names,
        curation.layout_validation,
        curation.labelled_samples,
        curation.weighted_sampler_draws,
        images.augmentation_plan,
        evaluation.misclassified_files,
    ],
    ids=name_of,
)
def test_path_queries_prune_content_column_and_stay_in_jvm(plan_of, query):
    plan = plan_of(query)
    assert "relative_path:string" in plan
    assert not re.search(
        "content:binary|Arrow|Python|CartesianProduct|NestedLoop", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        curation.dedup_class_summary,
        curation.approx_unique_contents,
        curation.split_overlap_counts,
    ],
    ids=name_of,
)
def test_content_is_hashed_before_any_shuffle(plan_of, query):
    shuffles = shuffled_columns(plan_of(query))
    assert shuffles
    assert not any("content" in columns for columns in shuffles)


def test_manifest_join_does_not_shuffle_content(
    spark, sample_dir, fixed_partitions, plan_of
):
    collection = FileCollection(spark, table_path(sample_dir, "raw_files"))
    manifest_df = collection.entries.select(
        "relative_path", F.reverse("relative_path").alias("destination")
    )
    joined_df = collection.with_content(
        manifest_df.filter("length(relative_path) % 2 = 0")
    )
    assert not any(
        "content" in columns
        for columns in shuffled_columns(plan_of(lambda *_: joined_df))
    )
    expected_df = collection.files.filter("length(relative_path) % 2 = 0").drop(
        "file_id"
    )
    assert dict(
        joined_df.select(F.reverse("destination"), "content").collect()
    ) == dict(expected_df.collect())


@pytest.mark.parametrize(
    "query",
    [images.preprocess_eval_tensors, images.augmented_training_tensors],
    ids=name_of,
)
def test_tensors_are_not_decoded_twice(plan_of, query):
    assert not re.search("content:binary|Arrow", plan_of(query))


@pytest.mark.parametrize(
    "query", [evaluation.confusion_matrix, evaluation.misclassified_files], ids=name_of
)
def test_counting_predictions_does_not_shuffle_logits(plan_of, query):
    shuffles = shuffled_columns(plan_of(query))
    assert shuffles
    assert not any("logit" in name for columns in shuffles for name in columns)


def test_prediction_table_and_csv_export_share_one_scan_and_shuffle(
    plan_of, monkeypatch
):
    exported_dfs = []
    monkeypatch.setattr(reports, "write_csv", lambda df, _: exported_dfs.append(df))
    plans = plan_of(evaluation.prediction_table), plan_of(lambda *_: exported_dfs[0])
    assert not any(re.search("Exchange|Scan parquet", plan) for plan in plans)
    [rdd_scan_output] = {
        re.search(r"Scan ExistingRDD.*\nOutput \[\d+\]: (.*)", plan)[1]
        for plan in plans
    }
    assert re.findall(r"(\w+)#\d+", rdd_scan_output) == [
        "run_id",
        "epoch",
        "split",
        "sample_index",
        "true_index",
        "logits",
    ]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (curation.approx_stable_split, 0),
        (evaluation.reported_results_merge, 0),
        (evaluation.auc_one_vs_rest, 1),
        (evaluation.running_batch_metrics, 1),
        (evaluation.confident_errors, 1),
        (runs.early_stop_replay, 1),
    ],
    ids=name_of,
)
def test_small_groups_need_at_most_one_shuffle(plan_of, query, expected):
    assert (
        len(
            re.findall(
                r"Arguments: (?:hash|range)partitioning|SinglePartition", plan_of(query)
            )
        )
        == expected
    )


def test_split_filter_is_pushed_down_to_scan(plan_of):
    assert "StringStartsWith(relative_path,train/)" in plan_of(
        images.channel_statistics
    )
    assert "In(split, [test,val])" in plan_of(evaluation.misclassified_files)
