"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents for training."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pixelvet.llm import stages
from pixelvet.runtime import build_session

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("simhash_near_dedup", stages.remove_near_duplicates),
    ("suffix_array_dedup", stages.remove_repeated_passages),
    ("benchmark_decontamination", stages.remove_benchmark_passages),
    ("byte_level_bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read by the next stage.
    """
    return stages.run_stages(spark, STAGES, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline as a resumable job and print the path of the tokenized output."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="where results are kept; finished stages are not run again",
    )
    args = parser.parse_args(argv)
    print(stages.publish_stages(build_session(), STAGES, args.input, args.output))


if __name__ == "__main__":
    main()
