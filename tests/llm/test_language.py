from itertools import pairwise, product

import numpy as np
import pytest

from starloft.llm.language import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from starloft.llm.queries import document_languages
from starloft.sources.literals import create_literal_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_extra_columns_preserved,
    make_documents,
    generate_text,
    with_extra_columns,
    make_documents_with_ids,
)

LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for seed, lang in enumerate([*SYLLABLES] * 3 + ["fi"])
    ]
    edge_case_rows = [
        (None, None, "fi"),
        (20, "", "fi"),
        (21, generate_text(1, 50, "ru"), None),
    ]
    return train_language_model(
        create_literal_df(spark, rows + edge_case_rows, LABELLED_DOCUMENT_SCHEMA)
    )


def test_viterbi_matches_brute_force():
    scores = -np.random.default_rng(2).exponential(2, (19, 3))
    offsets = np.array([0, 0, 6, 7, 7, 14, 19])
    labels = viterbi_decode(scores, offsets, penalty=1.5)
    for start, end in pairwise(offsets):
        paths = product(range(3), repeat=end - start)
        path_scores = {
            path: scores[range(start, end), path].sum()
            - 1.5 * np.count_nonzero(np.diff(path))
            for path in paths
        }
        assert tuple(labels[start:end]) == max(path_scores, key=path_scores.get)


def test_segments_multilingual_text_but_ignores_single_foreign_word(spark, model):
    segments = [
        ("en", generate_text(50, 60)),
        *[
            (lang, generate_text(n, 20, lang))
            for n, lang in enumerate(["ru", "uk", "fi"], 51)
        ],
    ]
    texts = [
        " ".join(text for _, text in segments),
        f"{generate_text(54, 20)} кожиде {generate_text(55, 20)}",
    ]
    mixed_row, loanword_row = (
        identify_languages(make_documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (span.lang, mixed_row.text[span.start : span.end + 1])
        for span in mixed_row.spans
    ] == segments
    assert mixed_row.lang_pred == "en" and 0.45 < mixed_row.score < 0.55
    assert [span.lang for span in loanword_row.spans] == ["en"]


def test_unicode_script_restricts_candidate_languages(spark, model):
    [unseen_letters_row] = identify_languages(
        make_documents(spark, ["ђђђ љљљ њњњ"]), model
    ).collect()
    assert unseen_letters_row.lang_pred in ("ru", "uk")


def test_handles_edge_case_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, "日本語"),
        (11, generate_text(1, 200_000)),
        (None, "thereon"),
        (None, "thereon"),
    ]
    actual = identify_languages(
        with_extra_columns(make_documents_with_ids(spark, rows), "Score", "spans"),
        model,
    ).collect()
    assert_extra_columns_preserved(actual)
    assert [row.lang_pred == "und" for row in actual] == [True] * 6 + [False] * 8
    assert [(row.lang_pred, row.score) for row in actual[10:12]] == [
        ("fi", 0.25),
        ("en", 1.0),
    ]
    assert all(
        0 <= row.score <= 1
        and (row.lang_pred != "und" or (row.score, row.spans) == (0, []))
        for row in actual
    )
    assert actual[-1] == actual[-2]
    assert [
        row.lang_pred
        for row in identify_languages(make_documents(spark, [None]), model).collect()
    ] == ["und"]
    assert identify_languages(make_documents(spark, []), model).isEmpty()


def test_model_without_training_data_predicts_undetermined(spark):
    untrained_model = train_language_model(
        create_literal_df(spark, [], LABELLED_DOCUMENT_SCHEMA)
    )
    assert (
        identify_languages(make_documents(spark, ["some text"]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1"):
        train_language_model(
            create_literal_df(
                spark, [(1, "a", "x"), (2, "b", "y")], LABELLED_DOCUMENT_SCHEMA
            ),
            max_languages=1,
        )


def test_held_out_accuracy(spark, sample_dirs):
    predictions_df = document_languages(spark, str(sample_dirs / "sf0.01")).where(
        "held_out"
    )
    eval_pdf = predictions_df.join(
        spark.read.parquet(str(sample_dirs / "sf0.01/documents.parquet")), "doc_id"
    ).toPandas()
    assert len(eval_pdf) > 200 and (eval_pdf.lang == eval_pdf.lang_pred).mean() >= 0.98
