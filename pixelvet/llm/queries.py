"""Predefined reports, each applying one operator to a full table in a corpus directory.

Texts, token lists and other large results are reported as SHA-256 digests so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelvet.llm.batches import to_utf8_bytes
from pixelvet.llm.byte_bpe import ByteBpe
from pixelvet.llm.decontamination import find_contamination
from pixelvet.llm.html_text import extract_main_text
from pixelvet.llm.lexicon_learning import learn_lexicon
from pixelvet.llm.repeats import find_repeats
from pixelvet.llm.simhash import group_near_duplicates
from pixelvet.llm.spans import total_span_bytes, bytes_outside_spans
from pixelvet.llm.tables import read_corpus_table, get_vocabulary_path
from pixelvet.llm.token_counts import count_tokens
from pixelvet.llm.top_k import quantize, top_k_search
from pixelvet.llm.toxicity import Lexicon, score_toxicity
from pixelvet.llm.url_filter import UrlRule, classify_urls

BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECE_BPE_MODEL_FILE = "piece_bpe_32k.model"

SITE_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group, linking pairs within Hamming distance 4."""
    groups = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document effect of removing every 200-byte substring that is duplicated in the corpus."""
    repeats = find_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        min_bytes=200,
    )
    spans = F.col("repeated_spans")
    return repeats.select(
        "doc_id",
        _byte_count(),
        total_span_bytes(spans).alias("n_removed"),
        F.size(spans).cast("bigint").alias("n_spans"),
        F.sha2(bytes_outside_spans(F.col("text"), spans), 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by inner product for each vector whose id is a multiple of 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize("embedding", 256)
    )
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, whether it exceeds a 4,096-token budget, and how many characters fit."""
    token_counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        get_vocabulary_path(PIECE_BPE_MODEL_FILE),
        budget=4_096,
    )
    return token_counts.select(
        "doc_id", _byte_count(), "n_tokens", "over_limit", "fit_chars"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed by ``SITE_RULES``, falling back to keyword matching."""
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages").drop("html"), SITE_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag (null if the id is null)."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(
        documents, learn_corpus_lexicon(spark, data_dir), threshold=0.3
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded bytes."""
    codec = ByteBpe(spark, get_vocabulary_path(BYTE_BPE_RANKS_FILE))
    return codec.round_trip(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by a benchmark 10-gram, and which items matched."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    contamination = find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark"), window_words=10
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def learn_corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn a toxicity lexicon from the corpus labels, holding out a quarter of them for evaluation."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return learn_lexicon(read_corpus_table(spark, data_dir, "documents"), train_labels)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _byte_count() -> Column:
    return F.length(to_utf8_bytes("text")).cast("bigint").alias("n_bytes")
