"""Text quality classifier: a support vector machine with naive Bayes features (NBSVM).

Follows Wang and Manning, "Baselines and Bigrams" (2012). Each n-gram present in a text is weighted by its log-count
ratio between high-quality and low-quality texts. A linear model with hinge loss is fitted to these features using the
dual coordinate descent method of Hsieh et al. (2008).

There are two feature groups, each L2-normalized: word n-grams and word-shape n-grams (case, length, punctuation,
immediate repetition). Shape features generalize to out-of-vocabulary words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloft.llm.calibration import fit_logistic, sigmoid
from starloft.llm.frames import (
    sample_labelled_texts,
    apply_text_udf,
    with_struct_fields,
)
from starloft.llm.words import (
    ALPHANUMERIC,
    Words,
    replace_symbols_with_spaces,
    build_byte_classes,
    hash_strings,
    build_list_array,
    split_words,
    build_struct_array,
)

_TOKEN_BYTE_CLASSES = build_byte_classes(ALPHANUMERIC, punctuation + "\n")
# N-grams are hashed to this many bits; one extra bit identifies the feature group (words or shapes).
_VIEW_BITS = 19
_NUM_FEATURES = 2 << _VIEW_BITS
_LONGEST_WORD_NGRAM, _LONGEST_SHAPE_NGRAM = 2, 3
_CALIBRATION_FOLDS = 3
# Prior for the intercept and slope that map a margin to log-odds.
_DEFAULT_CALIBRATION = np.array([0.0, 3.0])

SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """NBSVM parameters: per-feature log-count ratios and weights, the bias, and the calibration intercept and slope."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        text_indices, features = _extract_binary_features(texts)
        contributions = self.weights[features] * _normalize_features(
            text_indices, features, self.ratios
        )
        intercept, slope = self.calibration
        return sigmoid(
            intercept
            + slope * (self.bias + np.bincount(text_indices, contributions, len(texts)))
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8_000, cost: float = 1.0
) -> QualityModel:
    """Train a quality model from `labels` (`doc_id`, `label`), where 1 is high quality and 0 is low quality.

    Executors extract n-grams from at most `max_examples` texts chosen by `sample_labelled_texts`, and the model is
    fitted on the driver. `cost` is the SVM penalty for margin violations (C). Scores are calibrated on out-of-fold
    margins. With no training examples, the model scores every text 0.5.
    """
    sample = sample_labelled_texts(docs, labels, max_examples)
    feature_table = sample.select(
        "example",
        "label",
        apply_text_udf(_extract_feature_lists, "array<int>").alias("features"),
    ).toArrow()
    order = pc.sort_indices(feature_table["example"]).to_numpy()
    examples = [feature_table["features"][row].values.to_numpy() for row in order]
    is_positive = feature_table["label"].to_numpy()[order] == 1

    margins = np.zeros(len(examples))
    folds = np.arange(len(examples)) % _CALIBRATION_FOLDS
    for fold in range(_CALIBRATION_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        ratios, weights, bias = _fit_svm(
            [examples[row] for row in train_indices], is_positive[train_indices], cost
        )
        for row in np.flatnonzero(folds == fold):
            features, values = _to_sparse_row(examples[row], ratios)
            margins[row] = bias + weights[features] @ values
    calibration = fit_logistic(
        np.column_stack([np.ones(len(margins)), margins]),
        is_positive,
        _DEFAULT_CALIBRATION,
    )
    return QualityModel(*_fit_svm(examples, is_positive, cost), calibration)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `score`, the probability that the full `text` is high quality.

    Null and empty texts have no n-grams, so they are scored from the bias alone. Rows are scored independently.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            lambda texts: build_struct_array(score=model.scores(texts)), "score double"
        ),
    )


def log_count_ratios(
    examples: list[np.ndarray], is_positive: np.ndarray, size: int
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed relative frequency in positive versus negative examples.

    Features absent from all examples carry no signal and are set to 0.
    """
    counts = np.ones((2, size))
    for features, label in zip(examples, is_positive, strict=True):
        counts[int(label), features] += 1
    seen = counts.sum(axis=0) > 2
    freqs = counts / np.maximum(counts[:, seen].sum(axis=1, keepdims=True), 1)
    return np.where(seen, np.log(freqs[1] / freqs[0]), 0).astype(np.float32)


def dual_coordinate_descent(
    rows: list[SparseRow],
    signs: np.ndarray,
    size: int,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 200,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize half their squared L2 norm plus `cost` times the total hinge loss.

    Stops early once no dual variable's projected gradient exceeds `tolerance`.
    """
    weights = np.zeros(size, np.float32)
    bias = 0.0
    duals = [0.0] * len(rows)
    hessian_diag = [1 + float(values @ values) for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for row in rng.permutation(len(rows)).tolist():
            (features, values), sign = rows[row], float(signs[row])
            gradient = sign * (bias + float(weights.take(features) @ values)) - 1
            dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
            if dual != duals[row]:
                delta, duals[row] = sign * (dual - duals[row]), dual
                weights[features] += delta * values
                bias += delta
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient <= tolerance:
            break
    return weights, bias


def _fit_svm(
    examples: list[np.ndarray], is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, np.ndarray, float]:
    ratios = log_count_ratios(examples, is_positive, _NUM_FEATURES)
    rows = [_to_sparse_row(features, ratios) for features in examples]
    return ratios, *dual_coordinate_descent(
        rows, np.where(is_positive, 1, -1), _NUM_FEATURES, cost
    )


def _to_sparse_row(features: np.ndarray, ratios: np.ndarray) -> SparseRow:
    return features, _normalize_features(
        np.zeros_like(features), features, ratios
    ).astype(np.float32)


def _normalize_features(
    text_indices: np.ndarray, features: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    values = ratios[features]
    group_ids = 2 * text_indices + (features >> _VIEW_BITS)
    return values / np.sqrt(np.bincount(group_ids, values * values) + 1e-12)[group_ids]


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    text_indices, features = _extract_binary_features(texts)
    return build_list_array(features.astype(np.int32), text_indices, len(texts))


def _extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two parallel arrays."""
    words = split_words(replace_symbols_with_spaces(texts), _TOKEN_BYTE_CLASSES)
    text_indices = words.owners().astype(np.uint64)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    pairs = np.concatenate(
        [
            *_hash_ngrams(word_hashes, 2 * text_indices, _LONGEST_WORD_NGRAM),
            *_hash_ngrams(
                _word_shapes(words), 2 * text_indices + 1, _LONGEST_SHAPE_NGRAM
            ),
        ]
    )
    pairs.sort()
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> (_VIEW_BITS + 1), pairs & (_NUM_FEATURES - 1)


def _hash_ngrams(
    tokens: np.ndarray, group_ids: np.ndarray, max_n: int
) -> Iterator[np.ndarray]:
    """For each n, yield the n-grams within a single group, packed as group ID (high bits) and hash (low bits)."""
    hashes = np.ones(len(tokens), np.uint64)
    for shift in range(max_n):
        count = max(len(tokens) - shift, 0)
        hashes = (hashes[:count] + tokens[shift:]) * 0x9E3779B97F4A7C15
        pairs = group_ids[:count] << _VIEW_BITS | hashes >> (64 - _VIEW_BITS)
        yield pairs[group_ids[:count] == group_ids[shift:]].view(np.int64)


def _word_shapes(words: Words) -> np.ndarray:
    """Encode each token's shape: its punctuation mark or its case and length bucket, plus recent-repetition flags."""
    vocabulary = words.vocabulary
    form_codes = np.digitize(pc.utf8_length(vocabulary).to_numpy(), [4, 7, 16])
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_title,
        pc.utf8_is_digit,
    ):
        form_codes = 2 * form_codes + predicate(vocabulary).to_numpy(
            zero_copy_only=False
        )
    punct_indices = (
        pc.index_in(vocabulary, pa.array(list(punctuation + "\n")))
        .fill_null(-1)
        .to_numpy()
    )
    shapes = (
        4 * np.where(punct_indices < 0, form_codes, 64 + punct_indices)[words.codes]
    )
    for lag in (1, 2):
        shapes[lag:] += lag * (words.codes[lag:] == words.codes[:-lag])
    return shapes.view(np.uint64)
