"""Pipeline stages from raw documents to training tokens. Each takes a session, documents and a corpus directory.

All stages except ``tokenize`` return the same columns as their input. Documents that a stage does not
flag pass through unchanged, even if their text is null or empty, and empty input returns no rows. Stages
that remove passages update ``n_chars`` and drop documents left with only whitespace after the removal.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelvet.llm.byte_bpe import ByteBpe
from pixelvet.llm.decontamination import find_contamination
from pixelvet.llm.queries import BYTE_BPE_RANKS_FILE, learn_corpus_lexicon
from pixelvet.llm.repeats import find_repeats
from pixelvet.llm.simhash import drop_near_duplicates
from pixelvet.llm.spans import text_outside_spans
from pixelvet.llm.tables import read_corpus_table, get_vocabulary_path
from pixelvet.llm.toxicity import drop_toxic
from pixelvet.runtime import make_scratch_path, stage
from pixelvet.sources.releases import list_complete_releases, publish
from pixelvet.sources.storage import Location
from pixelvet.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Records the address of the input directory that a release was built from.
_PROVENANCE_FILE = "origin.txt"


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.3, using a lexicon learned from the corpus labels."""
    return drop_toxic(docs, learn_corpus_lexicon(spark, data_dir), threshold=0.3)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash group; texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every occurrence of any 200-byte substring that occurs more than once."""
    return _remove_spans(
        find_repeats(_packed(docs), min_bytes=200), "repeated_spans", docs.columns
    )


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove all words covered by a 10-word n-gram that also occurs in the corpus's benchmark table."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return _remove_spans(
        find_contamination(_packed(docs), benchmark, window_words=10),
        "leaked_spans",
        docs.columns,
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add byte-level BPE ``token_ids`` and ``n_tokens``, replacing any existing columns with those names."""
    encoded = ByteBpe(spark, get_vocabulary_path(BYTE_BPE_RANKS_FILE)).encode(
        docs, offsets=False
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run the named ``stages`` on the corpus documents, writing each result to shared storage for the next stage."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage_fn in stages:
        docs = stage(stage_fn(spark, docs, data_dir), make_scratch_path(spark, name))
    return docs


def publish_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> str:
    """Run the named ``stages``, publish each result under ``output_dir``, and return the final table's path.

    Interrupted runs resume by reusing complete releases built from the same input. Inputs are identified
    only by their address, so use a new output directory when the corpus changes.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    source = Location(spark, data_dir)
    for name, stage_fn in stages:
        stage_dir, source_address = f"{output_dir}/{name}", source.address()
        reusable_releases = (
            candidate
            for candidate in list_complete_releases(spark, stage_dir)
            if (candidate / _PROVENANCE_FILE).read_text() == source_address
        )
        if (source := next(reusable_releases, None)) is None:
            with publish(spark, stage_dir) as release:
                source = Location(spark, release)
                stage_fn(spark, docs, data_dir).write.parquet(
                    table_path(release, "documents")
                )
                (source / _PROVENANCE_FILE).write_text(source_address)
        docs = spark.read.parquet(table_path(source.path, "documents"))
    return table_path(source.path, "documents")


def _packed(docs: DataFrame) -> DataFrame:
    """Rename all columns except ``text`` to positional names to avoid collisions with operator columns."""
    return docs.toDF(
        *(
            name if name == "text" else f"column_{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def _remove_spans(
    annotated: DataFrame, spans_col: str, original_names: Sequence[str]
) -> DataFrame:
    has_spans = F.size(spans_col) > 0
    cleaned = annotated.withColumn(
        "text", text_outside_spans(F.col("text"), F.col(spans_col))
    )
    filtered = cleaned.filter(~has_spans | F.col("text").rlike(r"\S"))
    columns = {
        name: F.col(temp_name)
        for name, temp_name in zip(original_names, annotated.columns)
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(has_spans, F.length("text")).otherwise(
            columns["n_chars"]
        )
    return filtered.select(*(column.alias(name) for name, column in columns.items()))
