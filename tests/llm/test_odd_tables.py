"""Test every report and stage on stored tables that are empty or have nulls, duplicates and conflicting columns."""

import math
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pixelvet.llm import queries
from pixelvet.llm.tables import SCHEMAS
from pixelvet.runtime import parse_arrow_schema
from pixelvet.sources.tables import table_path
from tests.llm.corpus import generate_text, sha256
from tests.support.compare import collect_rows

TWICE = generate_text("twice", 60)
LONG = generate_text("long", 40_000)
ITEM = generate_text("item", 12)
# All rows are synthetic. Documents, labels and pages each have an all-null row and a duplicate row.
TABLES = {
    "documents": [
        (None, None, None, None, None),
        (None, generate_text("unnamed", 50), "en", None, None),
        (1, "", None, "web", 0),
        *[(2, TWICE, "en", "web", len(TWICE))] * 2,
        (3, LONG, "en", "web", len(LONG)),
        (4, ITEM, "en", "web", len(ITEM)),
    ],
    "labels": [(None, None, None), (None, 1, 1), (1, None, None), *[(3, 1, 0)] * 2],
    "benchmark": [(None, None), (1, ""), *[(2, ITEM)] * 2],
    "embeddings": [
        (None, None),
        (None, [1.0]),
        *[(0, [1.0])] * 2,
        (1, [0.5]),
        (2, [0.5]),
        (50, [math.nan]),
        (3, None),
    ],
    "pages": [
        (None, None, None),
        (1, "", ""),
        *[(2, "http://A.example.com/de/", "<p>Only words, twice.</p>")] * 2,
    ],
}
CONFLICTING_COLUMNS = (
    "score",
    "rank",
    "vector",
    "fingerprint",
    "n_tokens",
    "n_words",
    "host",
    "verdict",
    "row",
    "place",
    "found",
)

# Expected values of selected columns per document report: (null or empty text, duplicate row).
DOCUMENT_REPORTS = {
    queries.simhash_groups: (
        {"fingerprint": "0" * 16, "component_id": 1},
        {"component_id": 2},
    ),
    queries.repeated_passages: (
        {"n_removed": 0, "kept_sha256": sha256("")},
        {"n_spans": 1, "kept_sha256": sha256("")},
    ),
    queries.token_budgets: (
        {"n_bytes": 0, "n_tokens": 0, "over_limit": False},
        {"n_bytes": len(TWICE.encode())},
    ),
    queries.toxicity_scores: ({"predicted": 0}, {"predicted": 0}),
    queries.token_round_trips: (
        {"n_tokens": 0, "ids_sha256": sha256("")},
        {"decoded_sha256": sha256(TWICE)},
    ),
    queries.benchmark_overlap: (
        {"n_words": 0, "items_sha256": sha256("")},
        {"n_words": 60, "contaminated": False},
    ),
}


def write_tables(data_dir, tables):
    for name, fields in SCHEMAS.items():
        schema = parse_arrow_schema(
            ", ".join([fields, *(f"{column} STRING" for column in CONFLICTING_COLUMNS)])
        )
        rows = [
            dict.fromkeys(CONFLICTING_COLUMNS, "clash") | dict(zip(schema.names, row))
            for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), table_path(data_dir, name))
    return str(data_dir)


def name_of(function):
    return function.__name__


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), TABLES)


@pytest.mark.parametrize("report", DOCUMENT_REPORTS, ids=name_of)
def test_reports_return_one_row_per_document(spark, odd_dir, report):
    actual, (expected_blank, expected_duplicate) = (
        collect_rows(report(spark, odd_dir)),
        DOCUMENT_REPORTS[report],
    )
    assert Counter(row["doc_id"] for row in actual) == Counter(
        row[0] for row in TABLES["documents"]
    )
    assert {None, 1} <= {
        row["doc_id"] for row in actual if expected_blank.items() <= row.items()
    }
    assert all(
        expected_duplicate.items() <= row.items()
        for row in actual
        if row["doc_id"] == 2
    )
    nulls = {
        (row["doc_id"], name)
        for row in actual
        for name, value in row.items()
        if value is None
    }
    assert nulls <= {(None, "doc_id"), (None, "held_out"), (None, "component_id")}


def test_reports_return_one_row_per_page(spark, odd_dir):
    verdicts = (
        queries.url_verdicts(spark, odd_dir)
        .select("page_id", "host", "rule", "verdict")
        .collect()
    )
    texts = (
        queries.page_texts(spark, odd_dir)
        .select("page_id", "text", "n_chars")
        .collect()
    )
    blocked_row = (2, "a.example.com", "com/de/", "block")
    assert Counter(verdicts) == {
        (None, "", None, "allow"): 1,
        (1, "", None, "allow"): 1,
        blocked_row: 2,
    }
    assert Counter(texts) == {
        (None, "", 0): 1,
        (1, "", 0): 1,
        (2, "Only words, twice.", 18): 2,
    }


def test_nearest_vectors_ignores_null_ids_and_non_finite_vectors(spark, odd_dir):
    assert sorted(queries.nearest_vectors(spark, odd_dir).collect()) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 2, 256 * 128),
    ]


@pytest.mark.parametrize(
    "report",
    [
        *DOCUMENT_REPORTS,
        queries.url_verdicts,
        queries.page_texts,
        queries.nearest_vectors,
    ],
    ids=name_of,
)
def test_reports_return_no_rows_for_empty_tables(spark, tmp_path, report):
    assert report(spark, write_tables(tmp_path, {})).collect() == []


@pytest.mark.parametrize(
    "name, gone",
    [
        ("toxicity", []),
        ("simhash_near_dedup", [0, 3]),
        ("suffix_array_dedup", [3, 4]),
        ("benchmark_decontamination", [6]),
        ("byte_level_bpe", []),
    ],
)
def test_each_stage_preserves_unaffected_edge_case_rows(spark, odd_dir, name, gone):
    docs = spark.read.parquet(table_path(odd_dir, "documents"))
    actual = (
        dict(corpus_pipeline.STAGES)[name](spark, docs, odd_dir)
        .select(*docs.columns[:5], "row", "place")
        .collect()
    )
    expected = [
        (*row, "clash", "clash")
        for index, row in enumerate(TABLES["documents"])
        if index not in gone
    ]
    assert Counter(actual) == Counter(expected)
