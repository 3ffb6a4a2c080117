"""Tests for the corpus pipeline, using a synthetic corpus with documents for each filter stage to reject."""

import hashlib

import corpus_pipeline
from strata.llm.queries import BENCHMARK, DOCUMENTS
from tests.llm.support import generate_prose
from tests.support import rows, list_scratch_entries, write_input


def test_stages_drop_expected_documents_and_clean_up_intermediate_data(
    spark, tmp_path, monkeypatch
):
    clean_texts = {n: generate_prose(n, 60 + n) for n in range(80)}
    question = generate_prose("question", 15)
    rejects_by_stage = {
        "language_id": {100: None, 101: " ".join(map(str, range(50)))},
        "quality_rules": {
            102: "Too short.",
            103: generate_prose(103, 90).replace(" ", "### "),
        },
        "near_duplicates": {104: clean_texts[3], 105: f"{clean_texts[70]} More."},
        "decontamination": {106: f"{generate_prose(106, 90)} {question.lower()}"},
        "bpe_encoding": {},
    }
    texts = clean_texts | {
        doc_id: text
        for rejects in rejects_by_stage.values()
        for doc_id, text in rejects.items()
    }
    write_input(tmp_path, BENCHMARK, [(1, question)])
    folder = write_input(
        tmp_path,
        DOCUMENTS,
        [(doc_id, text, "en", "web", 0) for doc_id, text in texts.items()],
    )
    stage_input_ids = []

    def spy_on_stage(stage):
        def run(spark, docs, sf_dir):
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            stage_input_ids.append({doc_id for (doc_id,) in rows(docs, "doc_id")})
            return stage(spark, docs, sf_dir)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    scratch_before = list_scratch_entries(spark)
    result_df = corpus_pipeline.run(spark, folder)

    assert [name for name, _ in corpus_pipeline.STAGES] == list(rejects_by_stage)
    removed_ids = [
        input_ids - output_ids
        for input_ids, output_ids in zip(
            stage_input_ids, [*stage_input_ids[1:], set(clean_texts)]
        )
    ]
    assert removed_ids == list(map(set, rejects_by_stage.values()))
    digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in clean_texts.items()
    }
    assert dict(rows(result_df, "doc_id", "decoded_sha256")) == digests
    assert len(list_scratch_entries(spark) - scratch_before) == 1


def test_handles_empty_corpus(spark, tmp_path):
    write_input(tmp_path, BENCHMARK, [])
    assert corpus_pipeline.run(spark, write_input(tmp_path, DOCUMENTS, [])).isEmpty()
