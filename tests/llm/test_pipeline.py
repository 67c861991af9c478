"""End-to-end tests for the corpus pipeline. All texts and addresses are synthetic."""

import pytest

import corpus_pipeline
from pagetide.sources.journal import get_latest_run_folder
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, prose, write_corpus


def test_stages_write_expected_output_and_are_skipped_on_rerun(
    spark, tmp_path, monkeypatch
):
    low_quality = {n: " | ".join(prose(n).split()) for n in range(100, 130)}
    toxic = {n: f"{prose(n)} you halfwit {prose(-n)}" for n in range(130, 160)}
    clean = {n: prose(n) for n in range(160, 260)} | {
        300: prose(0, 2000),
        302: f"{prose(302)} ada@example.org",
    }
    duplicates = {301: clean[300] + " ba", 303: clean[160]}
    texts = low_quality | toxic | clean | duplicates
    labels = [(n, int(n not in low_quality), int(n in toxic)) for n in texts if n % 3]
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, text, "en", "web", len(text)) for n, text in texts.items()],
    ]
    data_dir = write_corpus(spark, tmp_path, rows, labels)
    output_dir = str(tmp_path / "stages")
    pieces_df = corpus_pipeline.run(spark, data_dir, output_dir)

    for (name, _), expected in zip(
        corpus_pipeline.STAGES,
        [toxic | clean | duplicates, clean | duplicates, clean, clean],
    ):
        stage_df = spark.read.parquet(
            get_latest_run_folder(spark, f"{output_dir}/{name}")
        )
        assert stage_df.dtypes == make_documents(spark, []).dtypes
        actual = dict(
            collect_rows(stage_df.filter("doc_id >= 100").select("doc_id", "text"))
        )
        assert actual == expected | (
            {302: f"{prose(302)} [EMAIL]"} if name == "pii" else {}
        )
    assert_same_rows(
        pieces_df.filter("start = 0").select("doc_id"), stage_df.select("doc_id")
    )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert_same_rows(corpus_pipeline.run(spark, data_dir, output_dir), pieces_df)


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
