"""Exact token counts of every prefix of a text, by dynamic programming over a BPE vocabulary.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of
its own text. So among the pieces that end at a position, only one can follow the last token of the
preceding prefix, and the count there is that prefix's count plus one. The resulting prefix count table
gives a text's token count and its truncation point for any budget, without re-encoding it.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property
from itertools import chain, pairwise
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pixelvet.llm.batches import (
    FragmentCache,
    to_binary_array,
    chunk_udf,
    flatten_bytes,
    to_list_array,
    to_struct_array,
    sanitize_utf8,
    with_struct_fields,
)
from pixelvet.llm.tables import read_vocabulary
from pixelvet.runtime import broadcast_with_code

# SentencePiece's whitespace marker, and a Unicode noncharacter that never merges with a piece.
_SPACE_SIGN, _BARRIER = "▁", "\U0010ffff"
_MAX_CACHED_PAIRS = 1 << 19
# Placeholder for the previous token ID at the start of a fragment.
_SENTINEL = -1


def count_tokens(
    documents: DataFrame,
    model_path: str,
    budget: int = 4_096,
    text: str = "text",
    keep_table: bool = False,
) -> DataFrame:
    """Add ``n_tokens``, ``over_limit`` and ``fit_chars``, the length of the longest prefix within ``budget``.

    ``model_path`` is a SentencePiece BPE model with byte fallback and no text normalisation. No special
    tokens are added. With ``keep_table``, also add ``prefix_tokens``, whose zero-based entry i is the token
    count of the first i code points, for use with ``count_prefix_tokens`` and ``longest_prefix_length``.

    Null or empty texts have no tokens, long texts are not truncated, and invalid UTF-8 bytes count
    as U+FFFD. Rows are processed independently, so duplicates and null keys are preserved and empty
    input gives empty output. Existing columns with the output names are overwritten.
    """
    if budget < 0:
        raise ValueError("budget must not be negative.")
    spark = documents.sparkSession
    model = read_vocabulary(spark, model_path)
    PrefixTokenCounter(model).require_agreement()
    counter = broadcast_with_code(spark, PrefixTokenCounter(model))

    def count_batch(texts: pa.Array) -> pa.StructArray:
        prefix_counts, offsets = counter.value.tables(texts)
        within_budget = np.flatnonzero(prefix_counts <= budget)
        columns = {
            "n_tokens": prefix_counts[offsets[1:] - 1].astype(np.int64),
            "fit_chars": within_budget[np.searchsorted(within_budget, offsets[1:]) - 1]
            - offsets[:-1],
        }
        return (
            to_struct_array(
                **columns, prefix_tokens=to_list_array(prefix_counts, offsets)
            )
            if keep_table
            else to_struct_array(**columns)
        )

    schema = "n_tokens BIGINT, fit_chars BIGINT" + (
        ", prefix_tokens ARRAY<INT>" if keep_table else ""
    )
    with_counts = with_struct_fields(
        documents, chunk_udf(lambda: count_batch, schema)(sanitize_utf8(text))
    )
    return with_counts.withColumn("over_limit", F.col("n_tokens") > budget)


def count_prefix_tokens(
    num_chars: Column | int, table: str = "prefix_tokens"
) -> Column:
    """Return the token count of the first ``num_chars`` code points, or of the whole text if it is shorter."""
    return F.get(table, F.least(F.lit(num_chars), F.size(table) - 1))


def longest_prefix_length(budget: Column | int, table: str = "prefix_tokens") -> Column:
    """Return the length in code points of the longest prefix within ``budget`` tokens.

    Prefix counts are not monotonic: they can decrease as a word is completed.
    """
    return F.size(table) - F.array_position(
        F.reverse(F.transform(table, lambda count: count <= budget)), True
    )


class PrefixTokenCounter:
    """Compute prefix count tables. Only the model is broadcast; workers reuse their caches across tasks.

    No token spans two characters that are never adjacent in a piece, so texts split into short
    independent fragments. Each distinct fragment is computed once.
    """

    def __init__(self, model: bytes):
        self._model = model
        self._verdicts: dict[int, bool] = {}
        self._fragments = FragmentCache()

    def tables(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened prefix counts of ``texts``, including empty prefixes, and each text's offsets."""
        padded_texts = [
            " " + text.replace(_SPACE_SIGN, " ") for text in texts.to_pylist()
        ]
        offsets = np.cumsum([0, *map(len, padded_texts)])
        char_id_lookup, adjacency = self._neighbours
        char_ids = char_id_lookup.take(
            np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
        )
        is_boundary = np.ones(offsets[-1] + 1, bool)
        is_boundary[1:-1] = ~adjacency.take(
            char_ids[:-1] * len(adjacency) + char_ids[1:]
        )
        is_boundary[offsets] = True

        data, _ = flatten_bytes(pa.array(padded_texts))
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        deltas, _ = self._fragments.lists(
            to_binary_array(data, char_offsets[is_boundary]), self._solve
        )
        prefix_counts = np.cumsum(deltas, dtype=np.int32)
        prefix_counts -= np.repeat(
            (prefix_counts - deltas)[offsets[:-1]], np.diff(offsets)
        )
        # The model does not add its dummy prefix space to an empty text.
        prefix_counts[offsets[:-1]] = 0
        return prefix_counts, offsets

    def require_agreement(self) -> None:
        """Raise ``ValueError`` if the prefix counts would not match SentencePiece for this model."""
        pieces = list(self._pieces)
        probe = (
            " Ａ ﬁne\t\ttext \n"
            + _BARRIER * 2
            + "".join(pieces[:: len(pieces) // 500 + 1])
            + "  "
        )
        covers_all_chars = self._pieces.keys() >= set("".join(pieces))
        if not covers_all_chars or self.tables(pa.array([probe]))[0][-1] != len(
            self._library.encode(probe)
        ):
            raise ValueError(
                "Prefix counts need a BPE model with byte fallback that does not normalise text."
            )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _pieces(self) -> dict[str, int]:
        tokenizer = self._library
        special_checks = (
            tokenizer.is_byte,
            tokenizer.is_control,
            tokenizer.is_unknown,
            tokenizer.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in range(tokenizer.piece_size())
            if not any(check(piece_id) for check in special_checks)
        )
        return {
            tokenizer.id_to_piece(piece_id).replace(_SPACE_SIGN, " "): piece_id
            for piece_id in normal_ids
        }

    @cached_property
    def _spellings(self) -> dict[int, str]:
        return {piece_id: piece for piece, piece_id in self._pieces.items()}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, piece_id in self._pieces.items():
            automaton.add_word(piece, (piece_id, len(piece)))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """A lookup from code point to compact ID, and a matrix of which IDs are adjacent in any piece."""
        bigrams = np.array(
            [
                (ord(left), ord(right))
                for piece in self._pieces
                for left, right in pairwise(piece)
            ]
        )
        code_points = np.unique(bigrams)
        char_id_lookup = np.zeros(0x110000, np.int32)
        char_id_lookup[code_points] = np.arange(1, len(code_points) + 1)
        adjacency = np.zeros((len(code_points) + 1,) * 2, bool)
        adjacency[*char_id_lookup[bigrams].T] = True
        return char_id_lookup, adjacency

    def _solve(self, fragments: pa.StringArray) -> pa.ListArray:
        texts = fragments.to_numpy(zero_copy_only=False)
        deltas = np.fromiter(chain.from_iterable(map(self._steps, texts)), np.int32)
        return to_list_array(deltas, np.cumsum([0, *map(len, texts)]))

    def _steps(self, fragment: str) -> Iterable[int]:
        """Return the change in token count at each character of a fragment."""
        if len(fragment) == 1 and fragment not in self._pieces:
            return [len(fragment.encode())]
        pair_cache = self._verdicts
        last_ids = [_SENTINEL] * (len(fragment) + 1)
        counts = [0] * (len(fragment) + 1)
        for index, (piece_id, length) in self._automaton.iter(fragment):
            if counts[end := index + 1]:
                continue
            prev_id = last_ids[end - length]
            is_valid_pair = pair_cache.get(prev_id << 32 | piece_id)
            if is_valid_pair or (
                is_valid_pair is None and self._may_follow(prev_id, piece_id)
            ):
                last_ids[end], counts[end] = piece_id, counts[end - length] + 1
        return map(sub, counts[1:], counts)

    def _may_follow(self, prev_id: int, piece_id: int) -> bool:
        if len(self._verdicts) >= _MAX_CACHED_PAIRS:
            self._verdicts.clear()
        pair = [piece_id] if prev_id == _SENTINEL else [prev_id, piece_id]
        encoded = self._library.encode(
            _BARRIER + "".join(map(self._spellings.get, pair))
        )
        is_valid_pair = self._verdicts[prev_id << 32 | piece_id] = (
            encoded[-len(pair) :] == pair
        )
        return is_valid_pair
