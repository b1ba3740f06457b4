"""Schemas and readers for text corpus tables and tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pixelvet.sources.storage import Location
from pixelvet.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

# Vocabularies are broadcast, so files larger than this are rejected.
MAX_VOCABULARY_BYTES = 64 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def get_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{(tokenizer_dir or os.environ['TOKENIZER_DIR']).rstrip('/')}/{filename}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file as bytes from a Spark-readable URL or the submitting machine's local disk."""
    content = (
        Location(spark, path).read_bytes() if "://" in path else Path(path).read_bytes()
    )
    if len(content) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary.")
    return content
