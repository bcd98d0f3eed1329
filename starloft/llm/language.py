"""Identify the languages of texts, including mixed-language texts.

A word's script determines its candidate languages, and a character n-gram model scores the word for each candidate.
Viterbi decoding then finds the best label sequence for the whole text, with a penalty for each language switch,
which segments the text into spans.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, isnotnull

from starloft.llm.frames import apply_text_udf, with_struct_fields
from starloft.llm.words import (
    Words,
    build_byte_classes,
    build_list_array,
    iter_text_batches,
    split_words,
    build_struct_array,
)
from starloft.sources.literals import create_literal_df

UNDETERMINED = "und"

# Inclusive code point ranges of each script's Unicode blocks. All other letters map to a single fallback script.
_SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}
_UNICODE_BLOCKS = np.array(
    sorted(
        (*block, n)
        for n, blocks in enumerate(_SCRIPT_RANGES.values(), 1)
        for block in blocks
    )
)
_LETTER_BYTE_CLASSES = build_byte_classes(ascii_letters)

_MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 16
# N-grams are hashed into buckets. Those that span two words go to an extra bucket with a score of zero.
_NO_NGRAM_BUCKET = 1 << _BUCKET_BITS
_SCRIPT_COUNTER_OFFSET = _NO_NGRAM_BUCKET + 1
_NUM_COUNTERS = _SCRIPT_COUNTER_OFFSET + len(_SCRIPT_RANGES) + 1

# A language is a candidate for a script if more than this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.02
# Floor on a word's score for a candidate language, so that a single name or loanword cannot start a new span.
_MIN_WORD_SCORE = -8.0

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: int, end: int>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram log-probabilities and scripts, with languages ordered by descending training frequency."""

    languages: tuple[str, ...]
    ngram_scores: np.ndarray
    written_in: np.ndarray

    def word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Return a (words, languages) score matrix, normalized so that each word's best candidate scores 0."""
        code_points, word_starts = _to_code_points(vocabulary)
        position_scores = sum(
            self.ngram_scores.take(buckets, axis=0)
            for buckets in _ngram_buckets(code_points)
        )
        scores = np.add.reduceat(position_scores, word_starts) / _MAX_NGRAM_LENGTH
        is_candidate = self.written_in[_script_ids(code_points[word_starts + 1])]
        best_scores = scores.max(
            axis=1, keepdims=True, where=is_candidate, initial=-np.inf
        )
        return np.where(
            is_candidate,
            np.maximum(scores - best_scores, _MIN_WORD_SCORE),
            2 * _MIN_WORD_SCORE,
        )


def train_language_model(
    docs: DataFrame, texts_per_language: int = 5_000, max_languages: int = 250
) -> LanguageModel:
    """Train a model on `text` and `lang`, ignoring rows where either is null.

    About `texts_per_language` rows are sampled per language by hashing `doc_id`. The model uses 256 kB per language,
    and exceeding `max_languages` raises a ValueError. Empty input produces a model with no languages.
    """
    labelled = docs.where(isnotnull("lang"))
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    sample_fractions = [
        (lang, lang_index, texts_per_language / count)
        for lang_index, (lang, count) in enumerate(lang_counts)
    ]
    sample_fractions = create_literal_df(
        docs.sparkSession, sample_fractions, "lang string, number int, share double"
    )
    indexed_docs = labelled.select("doc_id", "text", "lang").join(
        broadcast(sample_fractions), "lang"
    )
    sample = indexed_docs.where("pmod(xxhash64(doc_id), 1000000000000) < share * 1e12")
    partial_counts = sample.selectExpr(
        "number", "make_valid_utf8(text) AS text"
    ).mapInArrow(_count_features, "number long, counter long, count double")
    totals = (
        partial_counts.groupBy("counter", "number")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    counts = np.zeros((_NUM_COUNTERS, len(lang_counts)))
    counts[totals["counter"].to_numpy(), totals["number"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    ngram_counts = counts[:_NO_NGRAM_BUCKET] + 0.1
    script_counts = counts[_SCRIPT_COUNTER_OFFSET:]
    ngram_scores = np.vstack(
        [
            np.log(ngram_counts / ngram_counts.sum(axis=0)),
            np.zeros((1, len(lang_counts))),
        ]
    ).astype(np.float32)
    return LanguageModel(
        tuple(lang for lang, _ in lang_counts),
        ngram_scores,
        script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add `spans`, `lang_pred` and `score` based on the full `text`, replacing existing columns of the same names.

    Each span has a `lang` and a [`start`, `end`) range in code points. `lang_pred` is the language whose spans contain
    the most letters. `score`, from 0 to 1, is its fraction of the letters times the confidence in those spans.
    Ties, and texts in a script that no language uses, resolve to the most frequent training language.
    Null texts and texts without letters get 'und', 0 and no spans, as do all texts if the model has no languages.
    Each row is classified independently, including duplicates.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            lambda texts: _identify_batch(texts, model, switch_penalty), _RESULT_SCHEMA
        ),
    )


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each row's label (column index) on the Viterbi path of its sequence, vectorized across sequences."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    starts = offsets[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    path_scores = scores.astype(np.float64)
    for step in range(1, len(active_counts)):
        indices = starts[: active_counts[step]] + step
        previous_scores = path_scores[indices - 1]
        path_scores[indices] += np.maximum(
            previous_scores - previous_scores.max(axis=1, keepdims=True), -penalty
        )

    labels = path_scores.argmax(axis=1)
    within_penalty = path_scores >= path_scores.max(axis=1, keepdims=True) - penalty
    for step in reversed(range(1, len(active_counts))):
        indices = starts[: active_counts[step]] + step - 1
        next_labels = labels[indices + 1]
        labels[indices] = np.where(
            within_penalty[indices, next_labels], next_labels, labels[indices]
        )
    return labels


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    if not model.languages:
        return pa.array(
            [{"lang_pred": UNDETERMINED, "score": 0.0, "spans": []}] * len(texts)
        )
    has_letters = pc.match_substring_regex(texts, r"\pL")
    words = _split_letter_runs(pc.if_else(has_letters, texts, ""))
    text_indices = words.owners()
    scores = model.word_scores(words.vocabulary)

    # Merge adjacent words with the same top-scoring language into runs, so that decoding takes far fewer steps.
    run_starts = _run_starts(text_indices, scores.argmax(axis=1)[words.codes])
    run_scores = np.add.reduceat(scores.take(words.codes, axis=0), run_starts)
    run_letter_counts = np.add.reduceat(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes], run_starts
    )
    run_text_indices = text_indices[run_starts]
    labels = viterbi_decode(
        run_scores, np.searchsorted(run_starts, words.offsets), penalty
    )

    letter_counts, logits = np.zeros((2, len(texts), len(model.languages)))
    np.add.at(letter_counts, (run_text_indices, labels), run_letter_counts)
    predictions = letter_counts.argmax(axis=1)
    matches_prediction = labels == predictions[run_text_indices]
    np.add.at(
        logits,
        run_text_indices[matches_prediction],
        run_scores[matches_prediction].astype(np.float64),
    )
    confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)

    languages = pa.array(model.languages)
    span_starts = _run_starts(run_text_indices, labels)
    start, end = words.character_ranges(
        run_starts[span_starts],
        np.append(run_starts[span_starts], len(text_indices))[1:] - 1,
    )
    return build_struct_array(
        lang_pred=pc.if_else(has_letters, languages.take(predictions), UNDETERMINED),
        score=confidence
        * letter_counts.max(axis=1)
        / np.maximum(letter_counts.sum(axis=1), 1),
        spans=build_list_array(
            build_struct_array(
                lang=languages.take(labels[span_starts]), start=start, end=end
            ),
            run_text_indices[span_starts],
            len(texts),
        ),
    )


def _run_starts(text_indices: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.diff(text_indices, prepend=-1) | np.diff(labels, prepend=-1)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_COUNTERS))
    for batch in batches:
        for lang_index in pc.unique(batch["number"]).to_pylist():
            for words in map(
                _split_letter_runs,
                iter_text_batches(
                    batch["text"].filter(pc.equal(batch["number"], lang_index))
                ),
            ):
                code_points, word_starts = _to_code_points(words.vocabulary)
                word_counts = np.bincount(words.codes)
                position_weights = np.repeat(
                    word_counts, np.diff(word_starts, append=len(code_points) - 1)
                )
                for buckets in _ngram_buckets(code_points):
                    counts[lang_index] += np.bincount(
                        buckets[:-1], position_weights, _NUM_COUNTERS
                    )
                counts[lang_index] += np.bincount(
                    _SCRIPT_COUNTER_OFFSET + _script_ids(code_points[word_starts + 1]),
                    word_counts,
                    _NUM_COUNTERS,
                )
    for lang_index, feature_counts in counts.items():
        feature_ids = np.flatnonzero(feature_counts)
        yield pa.record_batch(
            {
                "number": np.full(len(feature_ids), lang_index),
                "counter": feature_ids,
                "count": feature_counts[feature_ids],
            }
        )


def _split_letter_runs(texts: pa.Array) -> Words:
    return split_words(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM]", " ")),
        _LETTER_BYTE_CLASSES,
    )


def _to_code_points(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all words, with spaces around each, and the index of the space before each word."""
    joined_words = " ".join(["", *vocabulary.to_numpy(zero_copy_only=False), ""])
    code_points = np.frombuffer(joined_words.encode("utf-32-le"), np.uint32)
    return code_points, np.flatnonzero(code_points == ord(" "))[:-1]


def _ngram_buckets(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield one array per n-gram length, holding the hash bucket of the n-gram that starts at each position."""
    hashes = np.ones(len(code_points), np.uint32)
    crosses_boundary = np.zeros(len(code_points), bool)
    for offset in range(_MAX_NGRAM_LENGTH):
        shifted = np.roll(code_points, -offset)
        hashes = (hashes + shifted) * np.uint32(0x9E3779B1)
        yield np.where(
            crosses_boundary, _NO_NGRAM_BUCKET, hashes >> (32 - _BUCKET_BITS)
        )
        crosses_boundary |= (shifted == ord(" ")) & (offset > 0)


def _script_ids(code_points: np.ndarray) -> np.ndarray:
    _, block_ends, script_ids = _UNICODE_BLOCKS[
        np.searchsorted(_UNICODE_BLOCKS[:, 0], code_points, "right") - 1
    ].T
    return np.where(code_points <= block_ends, script_ids, 0)
