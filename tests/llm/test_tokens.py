import base64
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pixelvet.llm import queries, token_counts
from pixelvet.llm.batches import FragmentCache
from pixelvet.llm.byte_bpe import ByteBpe
from pixelvet.llm.tables import get_vocabulary_path
from pixelvet.runtime import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    generate_text,
    sha256,
)
from tests.support.compare import assert_same, read_table_rows

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "'",
    "ll",
    "the",
    "ing",
    "a",
    "==",
    "-",
    "0",
    "▁",
    "\xa0",
    "\u2028",
    "é",
    "語",
    "🙂",
]
tricky_text = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8", max_codepoint=0x500)
).map("".join)


@pytest.fixture(scope="module")
def model_path():
    return get_vocabulary_path(queries.PIECE_BPE_MODEL_FILE)


@pytest.fixture(scope="module")
def pieces(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def counter(model_path):
    return token_counts.PrefixTokenCounter(Path(model_path).read_bytes())


@pytest.fixture(scope="module")
def by_ranks():
    lines = map(
        bytes.split,
        Path(get_vocabulary_path(queries.BYTE_BPE_RANKS_FILE))
        .read_bytes()
        .splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(spark):
    return ByteBpe(spark, get_vocabulary_path(queries.BYTE_BPE_RANKS_FILE))


@given(
    st.lists(tricky_text | st.sampled_from(EDGE_CASE_TEXTS[1:]), min_size=1, max_size=3)
)
def test_prefix_token_counts_match_sentencepiece(counter, pieces, texts):
    expected = [
        len(pieces.encode(text[:length]))
        for text in texts
        for length in range(len(text) + 1)
    ]
    assert counter.tables(pa.array(texts))[0].tolist() == expected


def test_sample_token_counts_match_sentencepiece(spark, sample_dir, pieces):
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        n_bytes = len((row["text"] or "").encode())
        n_tokens = len(pieces.encode(row["text"] or ""))
        expected.append(
            {
                "doc_id": row["doc_id"],
                "n_bytes": n_bytes,
                "n_tokens": n_tokens,
                "over_limit": n_tokens > 4_096,
            }
        )
    assert_same(queries.token_budgets(spark, sample_dir).drop("fit_chars"), expected)


def test_prefix_table_supports_token_budget_lookups(spark, model_path, pieces):
    texts = [*EDGE_CASE_TEXTS, "one", "an unbelievably international understanding"]
    counts_df = token_counts.count_tokens(
        make_documents(spark, texts, n_tokens="clash"), model_path, 5, keep_table=True
    )
    lookup_columns = {
        "fit_two": token_counts.longest_prefix_length(2),
        "of_nine": token_counts.count_prefix_tokens(9),
    }
    for row in collect_sorted(counts_df.withColumns(lookup_columns)):
        text = row["text"] or ""
        counts = [len(pieces.encode(text[:length])) for length in range(len(text) + 1)]
        assert (row["prefix_tokens"], row["n_tokens"], row["over_limit"]) == (
            counts,
            counts[-1],
            counts[-1] > 5,
        )
        assert row["fit_chars"] == max(
            length for length, count in enumerate(counts) if count <= 5
        )
        assert row["fit_two"] == max(
            length for length, count in enumerate(counts) if count <= 2
        )
        assert row["of_nine"] == counts[:10][-1]


def test_counts_long_texts_without_truncation(spark, model_path, pieces):
    texts = [generate_text(1, 250_000), "acgt" * 20_000]
    rows = collect_sorted(
        token_counts.count_tokens(make_documents(spark, texts), model_path)
    )
    assert [row["n_tokens"] for row in rows] == [
        len(pieces.encode(text)) for text in texts
    ]


def test_sample_token_ids_match_tiktoken(spark, sample_dir, by_ranks):
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        ids = by_ranks.encode_ordinary(row["text"] or "")
        digests = {
            "ids_sha256": sha256(" ".join(map(str, ids))),
            "decoded_sha256": sha256(row["text"] or ""),
        }
        expected.append({"doc_id": row["doc_id"], "n_tokens": len(ids), **digests})
    assert_same(queries.token_round_trips(spark, sample_dir), expected)


@settings(max_examples=4)
@given(st.lists(tricky_text, min_size=60, max_size=60))
def test_edge_case_texts_round_trip_and_offsets_match_huggingface(
    spark, codec, by_ranks, texts
):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    for row in collect_sorted(
        codec.decode(
            codec.encode(
                make_documents(spark, [*EDGE_CASE_TEXTS, *texts], token_ids="clash")
            )
        )
    ):
        text = row["text"] or ""
        assert row["token_ids"] == by_ranks.encode_ordinary(text)
        assert (
            list(zip(row["token_starts"], row["token_stops"]))
            == tokenizer.encode(text).offsets
        )
        assert (row["decoded_bytes"], row["decoded_text"]) == (text.encode(), text)


def test_encodes_long_texts_without_truncation(spark, codec, by_ranks):
    texts = [generate_text(1, 250_000), "acgt" * 5_000]
    encoded = collect_sorted(codec.encode(make_documents(spark, texts), offsets=False))
    assert [row["token_ids"] for row in encoded] == list(
        map(by_ranks.encode_ordinary, texts)
    )


def test_decode_replaces_truncated_characters_and_unknown_ids(spark, codec, by_ranks):
    truncated_ids = by_ranks.encode_ordinary("a🙂")[:-1]
    tokens_df = create_literal_df(
        spark,
        enumerate([truncated_ids, [-1, None, 10**6], None]),
        "doc_id INT, token_ids ARRAY<INT>",
    )
    decoded = collect_sorted(codec.decode(tokens_df))
    assert decoded[0]["decoded_bytes"] == by_ranks.decode_bytes(truncated_ids)
    assert [row["decoded_text"] for row in decoded] == ["a\ufffd", "\ufffd" * 3, ""]


def test_handles_empty_input_and_invalid_utf8(spark, codec, model_path, pieces):
    assert codec.decode(codec.encode(make_documents(spark, []))).collect() == []
    assert (
        token_counts.count_tokens(make_documents(spark, []), model_path).collect() == []
    )
    # Deliberately corrupted: the byte 0xFF is never valid in UTF-8.
    corrupted_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert codec.decode(codec.encode(corrupted_df)).first().decoded_text == "a\ufffdb"
    assert token_counts.count_tokens(corrupted_df, model_path).first().n_tokens == len(
        pieces.encode("a\ufffdb")
    )


def test_cache_is_cleared_when_full():
    cache_misses = []

    def compute_lengths(fragments):
        cache_misses.extend(fragments.to_pylist())
        return pa.array(
            [[len(fragment)] for fragment in fragments.to_pylist()],
            pa.list_(pa.int32()),
        )

    cache = FragmentCache(max_bytes=36)
    for fragments in ([b"a", b"bb", b"a"], [b"bb", b"ccc"], [b"a"]):
        assert cache.lists(pa.array(fragments), compute_lengths)[0].tolist() == list(
            map(len, fragments)
        )
    assert cache_misses == ["a", "bb", "ccc", "a"]
