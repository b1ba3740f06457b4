import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from pixelvet.llm.byte_bpe import ByteBpe
from pixelvet.llm.queries import BYTE_BPE_RANKS_FILE
from pixelvet.llm.stages import publish_stages
from pixelvet.llm.tables import SCHEMAS, get_vocabulary_path
from pixelvet.runtime import create_literal_df, stage
from pixelvet.sources.tables import table_path
from tests.llm.corpus import collect_sorted, generate_text

SHARED = generate_text("shared", 60)
ITEM = generate_text("item", 20)
ORIGINAL = generate_text("original", 3_000)
# A synthetic corpus with one test case for each stage.
TEXTS = {
    0: generate_text("clean", 100),
    1: f"{generate_text('rude', 30)} stupid idiot",
    2: ORIGINAL,
    3: ORIGINAL,
    4: f"{ORIGINAL} more",
    5: f"{generate_text(5, 100)}<{SHARED}>",
    6: f"({SHARED}){generate_text(6, 100)}",
    7: f"before {ITEM} after",
    8: generate_text("whole item", 12),
    9: None,
}


def write_corpus(spark, corpus_dir, texts):
    tables = {
        "documents": [
            (doc_id, text, None, "made up", text and len(text))
            for doc_id, text in texts.items()
        ],
        "labels": [],
        "benchmark": [(1, ITEM), (2, TEXTS[8])],
    }
    for name, rows in tables.items():
        create_literal_df(spark, rows, SCHEMAS[name]).write.parquet(
            table_path(corpus_dir, name)
        )
    return str(corpus_dir)


def test_each_stage_removes_expected_content_and_preserves_other_columns(
    spark, tmp_path
):
    corpus_dir = write_corpus(spark, tmp_path, TEXTS)
    conflicting_columns = [
        f"'kept' AS {name}"
        for name in ("score", "place", "repeated_spans", "n_hit", "column_0", "`a.b`")
    ]
    docs = spark.read.parquet(table_path(corpus_dir, "documents")).selectExpr(
        "*", *conflicting_columns
    )
    dropped_by_stage = [{1}, {3, 4}, set(), {8}]
    updates_by_stage = [
        {},
        {},
        {5: TEXTS[5].replace(SHARED, ""), 6: TEXTS[6].replace(SHARED, "")},
        {7: "before  after"},
    ]
    expected, expected_dtypes = {
        row["doc_id"]: row for row in collect_sorted(docs)
    }, docs.dtypes
    for (_, stage_fn), dropped_ids, updated_texts in zip(
        corpus_pipeline.STAGES, dropped_by_stage, updates_by_stage
    ):
        docs = stage(stage_fn(spark, docs, corpus_dir))
        expected = {
            doc_id: row for doc_id, row in expected.items() if doc_id not in dropped_ids
        }
        expected |= {
            doc_id: expected[doc_id] | {"text": text, "n_chars": len(text)}
            for doc_id, text in updated_texts.items()
        }
        assert (docs.dtypes, collect_sorted(docs)) == (
            expected_dtypes,
            list(expected.values()),
        )

    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    decoded = collect_sorted(
        ByteBpe(spark, get_vocabulary_path(BYTE_BPE_RANKS_FILE)).decode(tokens)
    )
    assert [row["decoded_text"] for row in decoded] == [
        row["text"] or "" for row in expected.values()
    ]


@pytest.mark.parametrize(
    "texts, kept", [(TEXTS, [0, 2, 5, 6, 7, 9]), ({}, [])], ids=["planted", "empty"]
)
def test_run_applies_all_stages(spark, tmp_path, texts, kept):
    result = collect_sorted(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts))
    )
    assert [row["doc_id"] for row in result] == kept
    assert all(row["n_tokens"] == len(row["token_ids"]) for row in result)


def test_failed_job_resumes_after_last_completed_stage(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path / "corpus", TEXTS)
    other_dir = write_corpus(spark, tmp_path / "other", {20: "other"})
    executed_conditions = []

    def make_filter_stage(condition):
        return lambda _, docs, __: executed_conditions.append(condition) or docs.filter(
            condition
        )

    def run_stages(input_dir, *conditions):
        stages = list(zip(["first", "second"], map(make_filter_stage, conditions)))
        return [
            row["doc_id"]
            for row in collect_sorted(
                spark.read.parquet(publish_stages(spark, stages, input_dir, tmp_path))
            )
        ]

    with pytest.raises(AnalysisException):
        run_stages(corpus_dir, "doc_id > 5", "misspelt")
    assert (
        run_stages(corpus_dir, "doc_id > 5", "doc_id != 8")
        == run_stages(corpus_dir, "doc_id > 5", "doc_id != 8")
        == [6, 7, 9]
    )
    assert executed_conditions == ["doc_id > 5", "misspelt", "doc_id != 8"]
    assert run_stages(other_dir, "doc_id > 5", "doc_id != 8") == [20]


def test_cli_prints_tokenized_output_path(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main(
        [
            "--input",
            write_corpus(spark, tmp_path, {0: "two words"}),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(capsys.readouterr().out.strip()).first().n_tokens == 2
