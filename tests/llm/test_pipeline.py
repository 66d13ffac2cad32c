"""Tests for the corpus pipeline stages. The corpus, insults and credential are synthetic."""

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.compare import assert_rows, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, frame, prose, with_conflicting_columns
from windrow.llm.corpus import DOCUMENT_COLUMNS
from windrow.storage import list_names, stage

QUESTION = prose(25, "question")
CLEAN_ROWS = [(n, prose(60, n)) for n in range(100, 300)] + [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
]
TOXIC_ROWS = [
    (n, f"{prose(30, n)} wazzock {prose(30, -n)} snortling") for n in range(300, 340)
]
TOXIC_ROWS += [(400, f"{prose(20_000, 'late')} snortling wazzock")]
DUPLICATE_ROWS = [
    (401, prose(60, 100).upper().replace("É", "é").replace("Ñ", "ñ")),
    (402, f"{prose(60, 101)} more"),
]
CONTAMINATED_ROWS = [(403, f"{prose(20_000, 'leak')} {QUESTION[20:]}")]
WITH_SECRET, MASKED = (
    (404, f"{prose(40, 'key')} token={value} é")
    for value in ("made-up-token", "[REDACTED]")
)


def _create_documents_df(spark, rows):
    metadata_columns = {"lang": F.lit(None).cast("string"), "source": F.lit("web")}
    return frame(spark, rows).withColumns(
        metadata_columns | {"n_chars": F.length("text").cast("bigint")}
    )


def _write_corpus(spark, corpus_dir, rows) -> str:
    labels_df = spark.range(100, 340).selectExpr(
        "id AS doc_id", "int(id >= 300) AS toxic"
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    frame(spark, [(1, QUESTION)], "item_id").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    _create_documents_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_each_stage_changes_only_targeted_rows(spark, tmp_path, tokenizer_dir):
    corpus_dir = _write_corpus(spark, tmp_path, [*CLEAN_ROWS, *TOXIC_ROWS])
    exact_duplicates = CLEAN_ROWS[5:7]
    expected = {
        "toxicity": [
            *CLEAN_ROWS,
            *exact_duplicates,
            *DUPLICATE_ROWS,
            *CONTAMINATED_ROWS,
            WITH_SECRET,
        ],
        "near_duplicates": [*CLEAN_ROWS, *CONTAMINATED_ROWS, WITH_SECRET],
        "decontamination": [*CLEAN_ROWS, WITH_SECRET],
        "secrets": [*CLEAN_ROWS, MASKED],
    }
    docs_df = _create_documents_df(spark, [*expected["toxicity"], *TOXIC_ROWS])
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(expected)
    for name, transform in filter_stages:
        docs_df = stage(transform(spark, with_conflicting_columns(docs_df), corpus_dir))
        assert tuple(docs_df.columns) == DOCUMENT_COLUMNS
        assert_rows(docs_df, collect_rows(_create_documents_df(spark, expected[name])))

    tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )
    encoded_df = encode(spark, with_conflicting_columns(docs_df), corpus_dir).drop(
        "lang", "source", "n_chars"
    )
    expected_ids = [
        (doc_id, tokenizer.encode(text or "")) for doc_id, text in expected["secrets"]
    ]
    assert_rows(encoded_df, [(*row, True, len(row[1])) for row in expected_ids])


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    corpus_dir = _write_corpus(spark, tmp_path, CLEAN_ROWS[:9])
    output_dir = tmp_path / "output"
    stage_calls = []

    def first_stage(spark, docs, sf_dir):
        stage_calls.append("first")
        return docs.filter("doc_id > 100")

    def second_stage(spark, docs, sf_dir):
        is_retry = "second" in stage_calls
        stage_calls.append("second")
        return docs.filter(
            F.assert_true(F.expr("doc_id != 105") | is_retry, "drill").isNull()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="drill"):
        corpus_pipeline.run_pipeline(spark, corpus_dir, str(output_dir))
    assert list_names(spark, str(output_dir)) == ["1-first"]
    resumed_df = corpus_pipeline.run_pipeline(spark, corpus_dir, str(output_dir))
    assert_rows(resumed_df.select("doc_id", "text"), CLEAN_ROWS[1:9])
    assert stage_calls == ["first", "second", "second"]


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result = corpus_pipeline.run(spark, _write_corpus(spark, tmp_path, []))
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "ids",
        "restored",
        "n_tokens",
    ]
    assert collect_rows(result) == []
