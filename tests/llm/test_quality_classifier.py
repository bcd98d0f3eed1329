from itertools import product

import numpy as np
import pytest

from starloft.llm.calibration import fit_logistic, sigmoid
from starloft.llm.corpus import read_corpus
from starloft.llm.frames import sample_labelled_texts
from starloft.llm.quality_classifier import (
    dual_coordinate_descent,
    log_count_ratios,
    score_quality,
    train_quality_model,
)
from starloft.llm.queries import document_quality_scores
from starloft.sources.literals import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    generate_text,
    with_extra_columns,
    make_documents_with_ids,
)

LABEL_SCHEMA = "doc_id long, label int"


def test_log_count_ratios_match_known_values():
    examples = [np.array(features) for features in ([0, 1], [0], [1, 2])]
    ratios = log_count_ratios(examples, np.array([True, True, False]), size=4)
    assert ratios == pytest.approx(
        [*np.log(np.array([3, 2, 1]) / 6 / (np.array([1, 2, 2]) / 5)), 0]
    )


def test_dual_coordinate_descent_loss_is_no_worse_than_grid_search():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(40, 2))
    labels = np.where(points @ [2, -1] + rng.normal(size=40) > 0.5, 1, -1)
    weights, bias = dual_coordinate_descent(
        [(np.arange(2), point) for point in points], labels, 2, 0.5, 1e-4, 5000
    )
    models = np.array([(*weights, bias), *product(np.linspace(-2, 2, 41), repeat=3)])
    hinge_losses = np.maximum(
        0, 1 - labels * (models[:, :2] @ points.T + models[:, 2:])
    )
    losses = np.square(models).sum(axis=1) / 2 + 0.5 * hinge_losses.sum(axis=1)
    assert losses[0] <= losses.min() + 1e-3


def test_calibration_recovers_known_coefficients():
    features = np.column_stack([np.ones(5000), np.linspace(-3, 3, 5000)])
    assert fit_logistic(
        features, sigmoid(features @ [1, 2]), np.array([0.0, -9.0])
    ) == pytest.approx([1, 2], abs=0.02)


def test_sample_is_bounded_deduplicated_and_excludes_invalid_rows(spark):
    docs_df = make_documents_with_ids(
        spark,
        [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "b"), (5, "c"), (None, "d")],
    )
    labels_df = create_literal_df(
        spark,
        [(1, 0), (2, 1), (3, 1), (4, None), (5, 0), (None, 1), (9, 7)],
        LABEL_SCHEMA,
    )
    assert_rows_equal(
        sample_labelled_texts(docs_df, labels_df, 10).select("text", "label"),
        [("a", 1), ("c", 0)],
    )
    assert sample_labelled_texts(docs_df, labels_df, 1).count() <= 1


def test_noisy_out_of_vocabulary_text_scores_low_and_edge_case_rows_are_scored(spark):
    def add_noise(text):
        return text.upper().replace(" ", "!! ")

    texts = [
        generate_text(seed, 80) if seed % 2 else add_noise(generate_text(seed, 80))
        for seed in range(40)
    ]
    model = train_quality_model(
        make_documents(spark, texts),
        create_literal_df(spark, [(n, n % 2) for n in range(40)], LABEL_SCHEMA),
    )
    rows = [(None, add_noise(generate_text(99, 80, "ru")))] * 2 + [
        (1, generate_text(98, 200_000)),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    scored = score_quality(
        with_extra_columns(make_documents_with_ids(spark, rows), "score"), model
    ).collect()
    assert_extra_columns_preserved(scored)
    assert scored[0].score == scored[1].score < 0.3 and scored[2].score > 0.7
    assert scored[3].score == scored[4].score and all(
        0 <= row.score <= 1 for row in scored
    )
    assert score_quality(make_documents(spark, []), model).isEmpty()


def test_model_without_training_data_returns_neutral_score(spark):
    model = train_quality_model(
        make_documents(spark, []), create_literal_df(spark, [], LABEL_SCHEMA)
    )
    assert_rows_equal(
        score_quality(make_documents(spark, [None, "some text"]), model).select(
            "score"
        ),
        [(0.5,), (0.5,)],
    )


def test_held_out_accuracy_per_class(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.01")
    eval_pdf = (
        document_quality_scores(spark, data_dir)
        .join(read_corpus(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    held_out_pdf = eval_pdf[eval_pdf.held_out]
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.9
