"""Byte-level BPE encoding and decoding with the tokenizers library, over Arrow batches.

The library operates on characters, so each byte is mapped to one printable character. A rank file is
converted to a tokenizer over that alphabet, and decoding reverses the mapping. A token may end in the
middle of a UTF-8 character, so tokens are concatenated as bytes before being decoded to text.
"""

from __future__ import annotations

import base64
import string
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from pixelvet.llm.batches import (
    FragmentCache,
    get_offsets,
    to_binary_array,
    chunk_udf,
    iter_chunk_slices,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    to_struct_array,
    sanitize_utf8,
    with_struct_fields,
)
from pixelvet.llm.tables import read_vocabulary
from pixelvet.runtime import broadcast_with_code

# Possible UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_PREFIXES = "\xc2\xe1\xe2\xe3"
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
_CHUNK_BYTES, _BYTES_PER_CALL = 2 << 20, 1 << 12


def byte_alphabet() -> str:
    """Return the character for each byte: itself if visible in Latin-1, otherwise the next unused one from U+0100."""
    fallback_chars = map(chr, count(0x100))
    return "".join(
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    )


class ByteBpe:
    """A byte-level BPE tokenizer loaded from a ``.tiktoken`` rank file and broadcast once.

    The library's byte-level pattern pre-tokenizes text into contractions and runs of letters, digits,
    other symbols and whitespace. There are no special tokens; their strings are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        lines = map(
            bytes.split, read_vocabulary(spark, ranks_path).strip().splitlines()
        )
        tokenizer = _tokenizer(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )
        self._codec = broadcast_with_code(
            spark, _BpeCodec(tokenizer, _build_token_bytes(tokenizer))
        )

    def encode(
        self, df: DataFrame, text_col: str = "text", offsets: bool = True
    ) -> DataFrame:
        """Add ``token_ids`` and, if ``offsets`` is true, ``token_starts`` and ``token_stops``.

        Offsets are zero-based code point positions; tokens that share a character all span it. Null or
        empty text yields no tokens, long text is not truncated, and invalid UTF-8 is treated as U+FFFD.
        Rows are encoded independently, so duplicate rows and null keys are preserved, and empty input
        yields empty output. Existing columns with the same names as the outputs are replaced.
        """
        codec = self._codec
        schema = "token_ids ARRAY<INT>" + (
            ", token_starts ARRAY<INT>, token_stops ARRAY<INT>" if offsets else ""
        )
        encode_udf = chunk_udf(
            lambda: partial(codec.value.encode, offsets=offsets), schema, _CHUNK_BYTES
        )
        return with_struct_fields(df, encode_udf(sanitize_utf8(text_col)))

    def decode(self, df: DataFrame, ids_col: str = "token_ids") -> DataFrame:
        """Add ``decoded_bytes`` (the exact token bytes) and ``decoded_text``.

        An incomplete character, for example after truncation, becomes U+FFFD in the text. A null or
        unknown ID becomes U+FFFD in both columns. A null list decodes to an empty value.
        """
        codec = self._codec
        decode_udf = chunk_udf(lambda: codec.value.decode, "BINARY")
        decoded_df = df.withColumn(
            "decoded_bytes", decode_udf(F.coalesce(ids_col, F.array()))
        )
        return decoded_df.withColumn(
            "decoded_text", F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
        )

    def round_trip(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``token_ids`` and ``decoded_bytes``, encoding and decoding in one Python worker instead of two."""
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = codec.value.encode(texts, offsets=False).field("token_ids")
            return to_struct_array(token_ids=ids, decoded_bytes=codec.value.decode(ids))

        round_trip_udf = chunk_udf(
            lambda: encode_and_decode,
            "token_ids ARRAY<INT>, decoded_bytes BINARY",
            _CHUNK_BYTES,
        )
        return with_struct_fields(df, round_trip_udf(sanitize_utf8(text_col)))


def _tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """Build a BPE tokenizer whose merges are ordered by the rank of the resulting token."""
    alphabet = byte_alphabet()
    vocabulary = {
        token.decode("latin-1").translate(alphabet): ranks[token]
        for token in sorted(ranks, key=ranks.get)
    }
    if not vocabulary.keys() >= set(alphabet):
        raise ValueError("A byte-level vocabulary needs a token for every byte.")
    candidate_pairs = (
        (token[:i], token[i:]) for token in vocabulary for i in range(1, len(token))
    )
    merges = [
        (left, right)
        for left, right in candidate_pairs
        if left in vocabulary and right in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def _build_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup table from token ID to raw bytes, ending with the replacement bytes for unknown IDs."""
    char_to_byte = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
    id_to_bytes = {
        token_id: token.translate(char_to_byte).encode("latin-1")
        for token, token_id in tokenizer.get_vocab().items()
    }
    return pa.array(
        [
            id_to_bytes.get(token_id, _REPLACEMENT_BYTES)
            for token_id in range(max(id_to_bytes) + 2)
        ]
    )


def _build_split_table() -> np.ndarray:
    """Build a lookup table of guaranteed pre-tokenizer splits: before a byte pair (1) or between its bytes (2).

    The first case is whitespace followed by non-whitespace; the second is the end of a run of letters.
    """

    def byte_mask(chars: str) -> np.ndarray:
        return np.isin(np.arange(256), list(map(ord, chars)))

    split_before = np.outer(
        byte_mask(string.whitespace),
        ~byte_mask(string.whitespace + _MULTIBYTE_SPACE_PREFIXES),
    )
    split_between = np.outer(
        byte_mask(string.ascii_letters),
        byte_mask(string.whitespace + string.punctuation + string.digits),
    )
    return (split_before + 2 * split_between).astype(np.uint8).ravel()


class _BpeCodec:
    """Per-worker codec reused across tasks. Splits text into words and caches the encoding of each distinct word."""

    def __init__(self, tokenizer: Tokenizer, token_bytes: pa.Array):
        self._tokenizer = tokenizer
        self._tokens = token_bytes
        self._token_sizes = np.diff(get_offsets(token_bytes))
        self._cuts = _build_split_table()
        self._cache = FragmentCache()

    def encode(self, texts: pa.Array, offsets: bool) -> pa.StructArray:
        data, text_offsets = flatten_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        split_types = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_split[:-2] = split_types == 1
        # Ignore byte pairs that span two texts.
        is_split[text_offsets[1:] - 1] = False
        is_split[1:-1] |= split_types == 2
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        ids, word_offsets = self._cache.lists(
            to_binary_array(data, split_offsets), self._encode_words
        )
        id_offsets = word_offsets[np.searchsorted(split_offsets, text_offsets)]
        columns = {"token_ids": ids}
        if offsets:
            char_offsets = sizes_to_offsets(data & 0xC0 != 0x80)
            token_offsets = sizes_to_offsets(self._token_sizes[ids])
            text_char_starts = np.repeat(
                char_offsets[text_offsets[:-1]], np.diff(id_offsets)
            )
            columns["token_starts"] = (
                char_offsets[token_offsets[:-1] + 1] - 1 - text_char_starts
            ).astype(np.int32)
            columns["token_stops"] = (
                char_offsets[token_offsets[1:]] - text_char_starts
            ).astype(np.int32)
        return to_struct_array(
            **{
                name: to_list_array(values, id_offsets)
                for name, values in columns.items()
            }
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        unknown_id = len(self._tokens) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        id_offsets = get_offsets(id_lists)
        data, token_offsets = flatten_bytes(
            self._tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        return to_binary_array(data, token_offsets[id_offsets - id_offsets[0]])

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        word_offsets = get_offsets(words)
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        chunks = (
            word_list[chunk_slice]
            for chunk_slice in iter_chunk_slices(np.diff(word_offsets), _BYTES_PER_CALL)
        )
        encodings = (
            self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            for chunk in chunks
        )
        ids = np.concatenate(
            [np.array(encoding.ids, np.int32) for encoding in encodings]
        )
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_sizes[ids]), word_offsets)
        )
