import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pixelvet.llm import anchors, queries, repeats
from pixelvet.llm.spans import SPANS_TYPE, bytes_outside_spans, text_outside_spans
from pixelvet.llm.suffix_sort import sort_suffixes
from pixelvet.runtime import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    generate_text,
    find_true_runs,
    sha256,
)
from tests.support.compare import assert_same, collect_rows, read_table_rows

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"ab" * 9, b"\x00" * 20, b"\xff", b"abc" * 11])
).map(b"".join)


def reference_spans(texts, window):
    contents = [(text or "").encode() for text in texts]
    hashes_by_doc = [
        [hash(data[start : start + window]) for start in range(len(data) - window + 1)]
        for data in contents
    ]
    counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    for data, doc_hashes in zip(contents, hashes_by_doc):
        is_repeated = np.zeros(len(data), bool)
        for start, stop in find_true_runs(
            [counts[window_hash] > 1 for window_hash in doc_hashes]
        ):
            is_repeated[start : stop + window - 1] = True
        yield find_true_runs(is_repeated.tolist())


def collect_spans(df):
    return [
        [tuple(span.values()) for span in row["repeated_spans"]]
        for row in collect_sorted(df)
    ]


@given(repetitive_bytes, st.integers(1, 45), st.integers(0, 30))
def test_deep_shallow_sort_matches_naive_sort(data, depth, split_index):
    starts = list(range(len(data) - depth + 1))
    buckets = [starts[:split_index], starts[split_index:]]
    sizes = np.array(list(map(len, buckets)))
    order, is_tied = sort_suffixes(
        np.frombuffer(data, np.uint8), np.array(starts, np.int64), sizes, depth
    )
    expected = [
        (bucket_id, key)
        for bucket_id in (0, 1)
        for key in sorted(data[pos : pos + depth] for pos in buckets[bucket_id])
    ]
    assert sorted(order) == starts
    assert [data[pos : pos + depth] for pos in order] == [key for _, key in expected]
    assert is_tied.tolist() == [
        previous == entry for previous, entry in zip([None, *expected], expected)
    ]


@given(
    st.lists(repetitive_bytes, min_size=1, max_size=4),
    st.integers(1, 30),
    st.integers(0, 29),
)
def test_identical_windows_share_an_anchor_regardless_of_position(
    monkeypatch, contents, window, slack
):
    monkeypatch.setattr(anchors, "STRIDE", 37)
    anchor_by_window, seen = {}, []
    for runs in anchors.find_anchor_runs(
        pa.array(contents), window, max(window - slack, 1)
    ):
        for row, start, size, anchor, occurrences in zip(*runs):
            run_windows = [
                contents[row][pos : pos + window] for pos in range(start, start + size)
            ]
            seen += [(row, pos) for pos in range(start, start + size)]
            assert all(
                anchor_by_window.setdefault(substring, anchor) == anchor
                for substring in run_windows
            )
            assert occurrences > 1 or len(set(run_windows)) == size
    assert seen == [
        (row, pos)
        for row, data in enumerate(contents)
        for pos in range(len(data) - window + 1)
    ]


def test_report_matches_brute_force_window_counts(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    expected = []
    for row, spans in zip(docs, reference_spans([row["text"] for row in docs], 200)):
        data = (row["text"] or "").encode()
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        kept_bytes = b"".join(
            data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        )
        counts = {
            "n_bytes": len(data),
            "n_removed": len(data) - len(kept_bytes),
            "n_spans": len(spans),
        }
        expected.append(
            {"doc_id": row["doc_id"], **counts, "kept_sha256": sha256(kept_bytes)}
        )
    assert_same(queries.repeated_passages(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "window, max_bucket", [(200, repeats.MAX_BUCKET_SUFFIXES), (200, 3), (9, 20)]
)
def test_handles_edge_case_long_and_heavily_duplicated_texts(
    spark, monkeypatch, window, max_bucket
):
    monkeypatch.setattr(repeats, "MAX_BUCKET_SUFFIXES", max_bucket)
    passage = generate_text("shared", 60)
    digits = random.Random(0).randbytes(400).hex()
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text("copy", 80)] * 20,
        generate_text("long", 30_000) + passage,
    ]
    texts += ["z" * 200, "y" * 201, "xyz" * 3_000]
    texts += [
        f"{generate_text(seed, 40)} {passage} {generate_text(-seed - 99, 40)}"
        for seed in range(20)
    ]
    texts += [
        f"A{digits[:199]}B",
        f"C{digits[:199]}D",
        f"E{digits[200:400]}F",
        f"G{digits[200:400]}H",
    ]
    texts += [
        digits[400:550],
        digits[550:700],
        digits[400:700],
        f"{generate_text('twice', 50)}|{generate_text('twice', 50)}",
    ]
    assert collect_spans(
        repeats.find_repeats(make_documents(spark, texts), window)
    ) == list(reference_spans(texts, window))


def test_treats_each_row_as_a_document_regardless_of_other_columns(spark):
    rows = [
        (1, "repeated row", "x", "y"),
        (1, "repeated row", "x", "y"),
        (None, "on its own", "x", "y"),
    ]
    df = create_literal_df(
        spark, rows, "doc_id INT, text STRING, place STRING, repeated_spans STRING"
    )
    result_df = repeats.find_repeats(df, 5)
    assert result_df.columns == df.columns
    assert collect_spans(result_df) == [[(0, 12)], [(0, 12)], []]


def test_empty_table(spark):
    assert repeats.find_repeats(make_documents(spark, [])).collect() == []


def test_removes_spans_that_split_multibyte_characters(spark):
    rows = [
        ("aé🙂éz", [(2, 4)]),
        ("🙂", [(0, 1), (3, 4)]),
        ("abc", [(0, 1), (2, 3)]),
        ("abc", []),
        (None, []),
    ]
    df = create_literal_df(spark, rows, f"text STRING, spans {SPANS_TYPE}")
    columns = (F.col("text"), F.col("spans"))
    actual = collect_rows(
        df.select(
            text_outside_spans(*columns).alias("text"),
            bytes_outside_spans(*columns).alias("data"),
        )
    )
    assert [row["text"] for row in actual] == ["aéz", "", "b", "abc", None]
    assert [row["data"] for row in actual] == [
        b"a\xc3\x9f\x99\x82\xc3\xa9z",
        b"\x9f\x99",
        b"b",
        b"abc",
        b"",
    ]
