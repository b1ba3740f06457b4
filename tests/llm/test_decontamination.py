import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pixelvet.llm.decontamination import find_contamination
from pixelvet.llm.fm_index import FmIndex, build_suffix_array
from pixelvet.runtime import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    generate_text,
    find_true_runs,
)

WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
symbol_lists = st.lists(st.sampled_from([1, 1, 2, 5, 300]), min_size=1, max_size=200)


def make_benchmark(spark, items):
    return create_literal_df(spark, items, "item_id BIGINT, text STRING")


def reference_contamination(text, items, ngram_size):
    matches = list(WORD_PATTERN.finditer((text or "").encode().lower()))
    words = [match[0] for match in matches]
    is_hit = [False] * len(matches)
    matched_ids = set()
    for item_id, item_text in items:
        item_words = WORD_PATTERN.findall((item_text or "").encode().lower())
        size = min(len(item_words), ngram_size)
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                is_hit[start : start + size] = [True] * size
                matched_ids.add(item_id)
    return {
        "n_words": len(words),
        "n_hit": sum(is_hit),
        "item_ids": sorted(map(str, matched_ids - {None})),
        "leaked_spans": [
            {"start": matches[a].start(), "stop": matches[b - 1].end()}
            for a, b in find_true_runs(is_hit)
        ],
    }


@given(symbol_lists)
def test_suffix_array_matches_naive_sort(text):
    terminated = [*text, 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )


@given(symbol_lists, st.data())
def test_index_locates_every_occurrence(text, data):
    pattern = data.draw(st.lists(st.sampled_from(text), min_size=1, max_size=4))
    index = FmIndex(np.array(text))
    (first,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 300, "block_bytes": 300}])
def test_contamination_matches_brute_force_search(spark, limits):
    item_words = generate_text("item", 25).split()
    other_item = generate_text("other", 12)
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[5:20])),
        (2, other_item),
        (2, other_item),
        (None, "nameless item"),
    ]
    items += [(3, "It's WE"), (4, None), (5, "?!"), (6, "go " * 12), (7, "世界")]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
        "(" + ", ".join(item_words[:10]) + ") end",
        "go " * 500,
    ]
    texts += [
        f"{other_item} {' '.join(item_words)} gap {other_item}",
        "A nameless-ITEM.",
        f"{generate_text('long', 60_000)} {other_item}",
        other_item,
    ]
    df = make_documents(spark, [*texts, other_item], n_hit="clash", passages="kept")
    actual = collect_sorted(
        find_contamination(df, make_benchmark(spark, items), **limits)
    )
    assert len(actual) == len(texts) + 1
    for row in actual:
        input_columns = {
            "doc_id": row["doc_id"],
            "text": row["text"],
            "passages": "kept",
        }
        assert row == input_columns | reference_contamination(row["text"], items, 10)


def test_empty_tables_and_null_keys(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "word")])
        ).collect()
        == []
    )
    df = create_literal_df(
        spark, [(None, "two words")] * 2, "doc_id BIGINT, text STRING"
    )
    actual = find_contamination(df, make_benchmark(spark, [])).collect()
    assert list(map(tuple, actual)) == [(None, "two words", 2, 0, [], [])] * 2
