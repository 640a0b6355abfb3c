"""Per-stage and end-to-end tests for the corpus pipeline."""

import json

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from seatgauge.llm import queries
from tests.llm import test_exact_dedup, test_simhash
from tests.llm.made_up import to_multiset, make_edge_case_rows
from tests.llm.test_packing import reference_chunks, validate_and_group_sequences
from tests.llm.test_queries import CORPORA, write_corpus


def read_stage_results(spark, work_dir):
    checkpoints = [
        json.loads((work_dir / f"{name}.json").read_text())
        for name, _ in corpus_pipeline.STAGES
    ]
    return [spark.read.parquet(checkpoint["result"]) for checkpoint in checkpoints]


def test_each_stage_consumes_previous_stage_output(
    spark, odd_documents, tokenizer_dir, tmp_path
):
    documents_df = odd_documents.withColumnsRenamed(
        {"row": "tokens", "rank": "kept", "key": "topic"}
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work")).collect()

    stage_dfs = read_stage_results(spark, tmp_path / "work")[:-1]
    assert all(stage_df.dtypes == documents_df.dtypes for stage_df in stage_dfs)
    assert set(stage_dfs[-1].select("tokens", "kept", "topic").collect()) == {
        ("row", "rank", "key")
    }
    language_filtered, exact_deduped, near_deduped, mixed = (
        [row[:2] for row in stage_df.collect()] for stage_df in stage_dfs
    )
    rows_with_letters = [
        row[:2] for row in make_edge_case_rows() if any(map(str.isalpha, row[1] or ""))
    ]
    assert (
        to_multiset(row for row in rows_with_letters if len(row[1].split()) >= 20)
        <= to_multiset(language_filtered)
        <= to_multiset(rows_with_letters)
    )
    assert to_multiset(exact_deduped) == to_multiset(
        group[0]
        for group in test_exact_dedup.reference_duplicate_groups(
            language_filtered
        ).values()
    )
    assert to_multiset(near_deduped) == to_multiset(
        group[0][::2] for group in test_simhash.plain_groups(exact_deduped)
    )
    assert mixed and to_multiset(mixed) < to_multiset(near_deduped)
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.PACKING_TOKENIZER))
    assert to_multiset((*row[:4], row.ids) for row in packed) == to_multiset(
        reference_chunks(mixed, tokenizer, queries.SEQUENCE_TOKENS)
    )
    validate_and_group_sequences(packed, queries.SEQUENCE_TOKENS)


# Duplicate rows share one sampling decision in the mixing stage, and doc_id 3 is not sampled.
@pytest.mark.parametrize(
    ("name", "counts"),
    [("only nulls", [0, 1, 1, 0, 3]), ("one row many times", [40, 1, 1, 0, 40])],
)
def test_each_stage_handles_unfiltered_input_in_isolation(
    spark, tmp_path, name, counts
):
    corpus_dir = write_corpus(tmp_path, CORPORA[name])
    documents_df = queries.read_documents(spark, corpus_dir)
    assert [
        len(stage(spark, documents_df, corpus_dir).collect())
        for _, stage in corpus_pipeline.STAGES
    ] == counts


def test_empty_corpus_produces_empty_output(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tiny_dir, small_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, tiny_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, interrupt) for name, _ in stages[:2]), *stages[2:]],
    )
    assert corpus_pipeline.run(spark, tiny_dir, str(tmp_path)).count() > 0
    with pytest.raises(ValueError, match="belongs to a run over"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    monkeypatch.setattr(queries, "MIX_BUDGET_SHARE", 0.25)
    with pytest.raises(ValueError, match="with other settings"):
        corpus_pipeline.run(spark, tiny_dir, str(tmp_path))


def test_rejects_checkpoints_when_input_files_change(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("copy", lambda spark, documents_df, corpus_dir: documents_df)],
    )
    corpus_pipeline.run(
        spark, write_corpus(tmp_path, CORPORA["only nulls"]), str(tmp_path / "work")
    )
    with pytest.raises(ValueError, match="with other files"):
        corpus_pipeline.run(
            spark,
            write_corpus(tmp_path, CORPORA["one row many times"]),
            str(tmp_path / "work"),
        )
