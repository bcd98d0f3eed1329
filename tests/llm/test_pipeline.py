"""End-to-end tests for the corpus pipeline. The insults are synthetic test data."""

import corpus_pipeline
from starloft.llm.corpus import read_corpus
from starloft.sources.scratch import materialize
from tests.compare import assert_rows_equal
from tests.llm.texts import generate_text, with_extra_columns, write_corpus


def test_each_stage_applies_its_filter_and_preserves_clean_and_edge_case_rows(
    spark, tmp_path, monkeypatch
):
    passage = generate_text(1, 60)
    item = generate_text(2, 30)
    unique_text = generate_text(3, 100)
    clean_rows = [
        (1, f"{generate_text(4, 100)} {passage}"),
        (2, None),
        (3, ""),
        (None, generate_text(5, 30)),
        (4, generate_text(6, 30_000)),
    ]
    removed_by_stage = {
        "toxicity": [(10, "You idiot! I will hurt you.")],
        "near_duplicates": [clean_rows[0], (11, f"{clean_rows[0][1]} The end.")],
        "repeated_passages": [(12, passage)],
        "decontamination": [(13, f"{generate_text(7, 50)} {item}")],
    }
    expected = [
        *clean_rows,
        *sum(removed_by_stage.values(), []),
        (14, f"{unique_text} {passage}"),
    ]
    data_dir = write_corpus(tmp_path, documents=expected, benchmark=[(1, item)])
    stage_outputs = {}

    def spy_on_stage(name, stage):
        def run_and_record(session, docs_df, input_dir):
            result_df = materialize(
                stage(
                    session,
                    with_extra_columns(docs_df, "score", "doc", "removed", "ids"),
                    input_dir,
                )
            )
            stage_outputs[name] = result_df.schema, result_df.collect()
            return result_df

        return name, run_and_record

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    chunks_df = corpus_pipeline.run(spark, data_dir)
    for name, removed_rows in removed_by_stage.items():
        for row in removed_rows:
            expected.remove(row)
        if name == "repeated_passages":
            expected[-1] = (14, unique_text)
        schema, rows = stage_outputs[name]
        assert (
            schema.simpleString() == read_corpus(spark, data_dir).schema.simpleString()
        )
        assert_rows_equal([row[:2] for row in rows], expected)
    assert [row.n_chars for row in rows if row.n_chars is not None] == [
        len(unique_text)
    ]
    assert_rows_equal(
        chunks_df.where("start = 0").select("doc_id"),
        [(doc_id,) for doc_id, _ in expected],
    )


def test_drops_both_contaminated_documents_when_span_deduplication_trims_the_second(
    spark, tmp_path
):
    item = " ".join(generate_text(1, 50).split()[1:-1])
    texts = [
        f"{generate_text(2, 100)} First {item} here.",
        f"{generate_text(3, 100)} Then {item} there.",
        generate_text(4, 100),
    ]
    data_dir = write_corpus(tmp_path, documents=enumerate(texts), benchmark=[(1, item)])
    assert_rows_equal(corpus_pipeline.run(spark, data_dir).select("doc_id"), [(2,)])


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    chunks_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert chunks_df.isEmpty() and "sequence_id" in chunks_df.columns
