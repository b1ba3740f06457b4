"""Detect benchmark contamination in training text, using one FM-index per corpus shard.

Each task indexes the words of a few megabytes of documents at a time, runs a backward search for every
benchmark n-gram, locates the matches and merges them into spans. The corpus is not shuffled. The
benchmark is broadcast in blocks of bounded size, and each block requires one scan of the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelvet.llm.batches import (
    to_binary_array,
    group_start_mask,
    chunk_udf,
    flatten_bytes,
    to_list_array,
    concat_ranges,
    sizes_to_offsets,
    to_struct_array,
    to_utf8_bytes,
)
from pixelvet.llm.fm_index import FmIndex
from pixelvet.llm.spans import span
from pixelvet.operators.resident import PartitionPinnedTable
from pixelvet.runtime import make_scratch_path, broadcast_with_code

SHARD_BYTES = 4 << 20
BLOCK_BYTES = 4 << 20
# Per-item overhead in a broadcast block, on top of the item's text.
_ITEM_BYTES = 16

# Words consist of digits, a-z and non-ASCII bytes. This table lowercases A-Z and maps all other bytes to 0.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
# Document separator symbol. The index reserves 0, and word symbols start after the separator.
_SEPARATOR = 1

# A passage covers the word range [first, last) and the byte range [start, stop).
_PASSAGES_TYPE = (
    "ARRAY<STRUCT<first: BIGINT, last: BIGINT, start: BIGINT, stop: BIGINT>>"
)
_MATCHES_SCHEMA = f"n_words BIGINT, passages {_PASSAGES_TYPE}, item_ids ARRAY<STRING>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag the words in ``documents`` that are covered by a benchmark n-gram of ``window_words`` words.

    ``benchmark`` has ``item_id`` and ``text`` columns. A shorter item is a single n-gram, and an item with no
    words has none. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Adds ``n_words``, ``n_hit``, ``item_ids`` (distinct, as sorted strings) and ``leaked_spans``, the byte
    spans of maximal runs of matched words. Existing columns with these names are replaced; others are kept.
    Rows are processed independently, so null and duplicate keys have no effect. A null or empty text has no
    words, and a text longer than a shard is indexed whole. An item with a null id still matches but is not
    listed. An empty benchmark matches nothing, and an empty corpus returns no rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive.")
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text").alias("content")
    ).distinct()
    total_bytes = items.agg(F.sum(F.length("content") + _ITEM_BYTES)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)

    def search_block(block: int, texts: Column | str) -> Column:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "content"), F.lit(num_blocks)) == block
        ).toArrow()
        phrases = broadcast_with_code(
            documents.sparkSession, NgramIndex.of(block_items, window_words)
        )
        return chunk_udf(
            lambda: partial(_search_shard, phrases.value), _MATCHES_SCHEMA, shard_bytes
        )(to_utf8_bytes(texts))

    if num_blocks == 1:
        matches = documents.select(
            F.struct("*").alias("row"), search_block(0, text).alias("found")
        )
        return _build_contamination_report(matches.select("row", "found.*"))

    table = PartitionPinnedTable(documents)
    scratch_path = make_scratch_path(documents.sparkSession, "contamination")
    for block in range(num_blocks):
        matches = table.rows.select(
            "place", search_block(block, F.col("row")[text]).alias("found")
        ).select("place", "found.*")
        matches.filter((F.size("passages") > 0) | F.lit(block == 0)).write.parquet(
            f"{scratch_path}/block={block}"
        )
    return _build_contamination_report(
        table.attach(
            _merge_block_matches(documents.sparkSession.read.parquet(scratch_path))
        )
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words, with each word's ``vocabulary`` index and byte range in its text."""

    vocabulary: pa.Array
    numbers: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        data, text_offsets = flatten_bytes(texts)
        normalized = np.frombuffer(
            data.tobytes().translate(_WORD_TRANSLATION_TABLE), np.uint8
        )
        in_word = normalized != 0
        is_boundary = np.append(group_start_mask(in_word), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(in_word[boundaries[:-1]])
        starts = boundaries[word_runs]
        sizes = boundaries[word_runs + 1] - boundaries[word_runs]
        encoded = to_binary_array(
            normalized.compress(in_word), sizes_to_offsets(sizes)
        ).dictionary_encode()
        bounds = np.searchsorted(starts, text_offsets)
        starts -= np.repeat(text_offsets[:-1], np.diff(bounds))
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), starts, sizes, bounds
        )


@dataclass(frozen=True)
class NgramIndex:
    """The distinct n-grams in a block of benchmark items, stored as slices of the word ids in ``numbers``.

    ``owners`` lists the items that contain each n-gram, as indices into the sorted ``item_ids``.
    """

    vocabulary: pa.Array
    numbers: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    owners: pa.ListArray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> NgramIndex:
        words = TokenizedTexts.of(items["content"].combine_chunks())
        item_lengths = np.diff(words.bounds)
        window_sizes = np.minimum(item_lengths, window_words)
        ngram_counts = np.where(item_lengths > 0, item_lengths - window_sizes + 1, 0)
        starts = concat_ranges(words.bounds[:-1], ngram_counts)
        sizes = np.repeat(window_sizes, ngram_counts)
        word_columns = [
            words.numbers[starts + np.minimum(offset, sizes - 1)]
            for offset in range(window_words)
        ]
        order = np.lexsort([*word_columns, sizes])
        group_starts = np.flatnonzero(
            group_start_mask(*(column[order] for column in (*word_columns, sizes)))
        )

        raw_ids = items["item_id"].combine_chunks().cast(pa.string())
        item_ids = raw_ids.drop_null().unique().sort()
        item_indices = pc.index_in(raw_ids, item_ids).take(
            np.repeat(np.arange(len(ngram_counts)), ngram_counts)[order]
        )
        postings = to_list_array(item_indices, np.append(group_starts, len(order)))
        return cls(
            words.vocabulary,
            words.numbers,
            starts[order[group_starts]],
            sizes[order[group_starts]],
            postings,
            item_ids,
        )


def _search_shard(phrases: NgramIndex, texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts.of(texts)
    ngram_indices, doc_indices, match_starts = _find_ngram_matches(phrases, words)
    doc_range = np.arange(len(texts) + 1)

    order = np.argsort(match_starts)
    ngram_indices = ngram_indices[order]
    doc_indices = doc_indices[order]
    match_starts = match_starts[order]
    max_ends = np.maximum.accumulate(match_starts + phrases.sizes[ngram_indices])
    is_start = group_start_mask(doc_indices)
    is_start[1:] |= match_starts[1:] > max_ends[:-1]
    starts = match_starts[is_start]
    ends = max_ends[np.roll(is_start, -1)]
    passage_docs = doc_indices[is_start]
    passages = to_struct_array(
        first=starts - words.bounds[passage_docs],
        last=ends - words.bounds[passage_docs],
        start=words.starts[starts],
        stop=words.starts[ends - 1] + words.sizes[ends - 1],
    )

    doc_ngrams = np.unique(doc_indices << 32 | ngram_indices)
    postings = phrases.owners.take(doc_ngrams & 0xFFFFFFFF)
    item_indices = postings.flatten().fill_null(-1).to_numpy()
    doc_items = np.unique(
        (
            (doc_ngrams >> 32 << 32)[pc.list_parent_indices(postings).to_numpy()]
            | item_indices
        )[item_indices >= 0]
    )
    return to_struct_array(
        n_words=np.diff(words.bounds),
        passages=to_list_array(passages, np.searchsorted(passage_docs, doc_range)),
        item_ids=to_list_array(
            phrases.item_ids.take(doc_items & 0xFFFFFFFF),
            np.searchsorted(doc_items >> 32, doc_range),
        ),
    )


def _find_ngram_matches(
    phrases: NgramIndex, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram index, document index and shard-relative word offset of every match."""
    index = FmIndex(
        np.insert(words.numbers + _SEPARATOR + 1, words.bounds[1:], _SEPARATOR)
    )
    shard_word_ids = (
        pc.index_in(phrases.vocabulary, words.vocabulary)
        .fill_null(-1)
        .to_numpy()[phrases.numbers]
    )
    oov_prefix_sums = sizes_to_offsets(shard_word_ids < 0)
    candidates = np.flatnonzero(
        oov_prefix_sums[phrases.starts]
        == oov_prefix_sums[phrases.starts + phrases.sizes]
    )
    first_rows, counts = index.search(
        shard_word_ids + _SEPARATOR + 1,
        phrases.starts[candidates],
        phrases.sizes[candidates],
    )
    positions = index.locate(concat_ranges(first_rows, counts))
    doc_indices = (
        np.searchsorted(
            words.bounds + np.arange(len(words.bounds)), positions, side="right"
        )
        - 1
    )
    return np.repeat(candidates, counts), doc_indices, positions - doc_indices


def _merge_block_matches(block_matches: DataFrame) -> DataFrame:
    """Aggregate all blocks' matches into one row per document, merging overlapping or adjacent passages."""

    def merge_passage(acc: Column, passage: Column) -> Column:
        previous = F.try_element_at(acc, F.lit(-1))
        rightmost = F.when(passage["last"] > previous["last"], passage).otherwise(
            previous
        )
        merged = rightmost.withField("first", previous["first"]).withField(
            "start", previous.start
        )
        updated = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged)
        return F.when(passage["first"] <= previous["last"], updated).otherwise(
            F.array_append(acc, passage)
        )

    passages = F.sort_array(F.flatten(F.collect_list("passages")))
    return block_matches.groupBy("place").agg(
        F.max("n_words").alias("n_words"),
        F.aggregate(passages, F.array().cast(_PASSAGES_TYPE), merge_passage).alias(
            "passages"
        ),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
    )


def _build_contamination_report(matches: DataFrame) -> DataFrame:
    n_hit = F.aggregate(
        "passages",
        F.lit(0).cast("bigint"),
        lambda acc, passage: acc + passage["last"] - passage["first"],
    )
    spans = F.transform("passages", lambda passage: span(passage.start, passage.stop))
    report_cols = {
        "n_words": F.col("n_words"),
        "n_hit": n_hit,
        "item_ids": F.col("item_ids"),
        "leaked_spans": spans,
    }
    input_cols = [
        F.col("row")[name].alias(name)
        for name in matches.schema["row"].dataType.names
        if name.lower() not in report_cols
    ]
    return matches.select(
        *input_cols, *(column.alias(name) for name, column in report_cols.items())
    )
