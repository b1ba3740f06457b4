"""Tests that randomized and order-sensitive operations stay deterministic when task retries reorder rows."""

import numpy as np
import pytest
from pyspark import TaskContext

from pixelvet.operators import audit, balance, layout, splitting
from pixelvet.runtime import pin
from pixelvet.sources.tables import read_table
from tests.support.compare import assert_same, collect_rows

STEPS = {
    "split": lambda files_df: splitting.stratified_split(
        layout.samples(files_df).select("relative_path", "class_name")
    ),
    "draws": lambda files_df: balance.sample_balanced_with_replacement(
        layout.samples(files_df), "file_id", "class_name"
    ),
    "sample order": layout.labelled_samples,
    "duplicates": lambda files_df: audit.build_duplicate_report(
        pin(audit.fingerprint_files(files_df, check_images=False))
    ),
}


def inject_task_failures(df):
    """Return the same rows in random order, with each task failing at the end of its first attempt."""

    def permute_and_fail_once(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(len(batch)))
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor was lost")

    return df.repartition(3, "file_id").mapInArrow(permute_and_fail_once, df.schema)


@pytest.mark.parametrize("step", STEPS)
def test_results_are_deterministic_under_task_retries(spark, awkward_dir, step):
    files_df = read_table(spark, awkward_dir, "split_files")
    assert_same(
        STEPS[step](inject_task_failures(files_df)), collect_rows(STEPS[step](files_df))
    )
