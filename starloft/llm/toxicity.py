"""Score texts for toxicity based on the clauses that match the grammar in `abuse_grammar`.

Labelled texts are used to learn additional insult terms and to calibrate match weights into probabilities.
"""

import heapq
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, expr, inline

from starloft.llm.abuse_grammar import (
    INSULT,
    LINE_END,
    STOP,
    VIOLENCE,
    WORD,
    WORD_CLASSES,
    abuse_grammar,
)
from starloft.llm.calibration import fit_logistic, sigmoid
from starloft.llm.frames import (
    expand_struct,
    sample_labelled_texts,
    apply_text_udf,
    restore_columns,
    stash_columns,
    with_struct_fields,
)
from starloft.llm.transducers import Transducer
from starloft.llm.words import (
    ALPHANUMERIC,
    Words,
    replace_symbols_with_spaces,
    build_byte_classes,
    build_list_array,
    split_words,
    build_struct_array,
)
from starloft.sources.scratch import materialize

_TOKEN_BYTE_CLASSES = build_byte_classes(ALPHANUMERIC, '",:.!?;\n')
_STEM_LENGTHS = range(4, 8)
# Logistic regression coefficients for `_build_features`, used unless refitted on labelled texts.
_DEFAULT_COEFFICIENTS = (-4.0, 2.5, 1.0)

# A candidate term (word or stem) must appear in this many toxic examples, which must hold this share of its matches.
# Each matching word counts once per example, regardless of how often it occurs there.
_MIN_TOXIC_TEXTS, _MIN_PRECISION = 3, 0.75
# A candidate is selected if its coverage gain is equivalent to at least this many uncovered toxic examples.
_MIN_COVERAGE_GAIN = 1.5

_RESULT_SCHEMA = (
    "score double, clauses array<struct<start: int, end: int, weight: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Grammar-based toxicity model that works without training by using the built-in word lists.

    Additional `insults` must be lowercase; a trailing `*` is a suffix wildcard.
    """

    insults: Sequence[str] = ()
    coefficients: Sequence[float] = _DEFAULT_COEFFICIENTS
    grammar: Transducer = field(default_factory=abuse_grammar, repr=False)

    def assess(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the feature vector and matched clauses for each text."""
        words = _tokenize(texts)
        symbols = self._word_classes(words.vocabulary)[words.codes]
        line_offsets = np.union1d(
            words.offsets, np.flatnonzero(symbols == LINE_END) + 1
        )
        abusive_positions = np.flatnonzero((symbols == INSULT) | (symbols == VIOLENCE))
        weights = np.zeros(len(symbols))
        for line in np.unique(
            np.searchsorted(line_offsets, abusive_positions, "right")
        ):
            start, end = line_offsets[line - 1 : line + 1]
            weights[start:end] = self.grammar.weights(symbols[start:end].tolist())

        clause_offsets = np.union1d(line_offsets, np.flatnonzero(symbols == STOP) + 1)
        clause_weights = np.add.reduceat(weights, clause_offsets[:-1])
        matched = np.flatnonzero(clause_weights)
        text_ids = np.searchsorted(words.offsets, clause_offsets[matched], "right") - 1
        start, end = words.character_ranges(
            clause_offsets[matched], clause_offsets[matched + 1] - 1
        )
        clauses = build_list_array(
            build_struct_array(start=start, end=end, weight=clause_weights[matched]),
            text_ids,
            len(texts),
        )
        return (
            _build_features(
                np.bincount(text_ids, clause_weights[matched], len(texts)),
                np.diff(words.offsets),
            ),
            clauses,
        )

    def results(self, texts: pa.Array) -> pa.Array:
        features, clauses = self.assess(texts)
        return build_struct_array(
            score=sigmoid(features @ self.coefficients), clauses=clauses
        )

    def _word_classes(self, vocabulary: pa.Array) -> np.ndarray:
        classes = np.full(len(vocabulary), WORD, np.int8)
        lengths = pc.utf8_length(vocabulary)
        for stem_length in {
            len(term) - 1 for term in self.insults if term.endswith("*")
        }:
            stems = pa.array(
                [term[:-1] for term in self.insults if term[stem_length:] == "*"]
            )
            has_stem = pc.is_in(
                pc.utf8_slice_codeunits(vocabulary, 0, stem_length), stems
            )
            classes[
                pc.indices_nonzero(pc.and_(has_stem, pc.greater(lengths, stem_length)))
            ] = INSULT
        class_by_word = dict.fromkeys(self.insults, INSULT)
        class_by_word |= {
            word: symbol
            for symbol, word_list in WORD_CLASSES.items()
            for word in word_list.split(" ")
        }
        indices = (
            pc.index_in(vocabulary, pa.array(list(class_by_word)))
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(
            indices < 0,
            classes,
            np.array(list(class_by_word.values()), np.int8)[indices],
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 12_000
) -> ToxicityModel:
    """Train a model on the texts that `labels` (`doc_id`, `label`) marks as toxic (1) or non-toxic (0).

    Draws at most `max_examples` texts with `sample_labelled_texts` and selects insult terms from the words and stems
    that occur mostly in toxic ones. Returns the default `ToxicityModel()` if there are no examples.
    """
    sample = sample_labelled_texts(docs, labels, max_examples)
    word_counts = apply_text_udf(
        _count_words, "array<struct<word: string, uses: long>>"
    )
    words = materialize(sample.select("example", "label", inline(word_counts)))
    stems = ", ".join(
        f"if(length(word) > {size}, left(word, {size}) || '*', NULL)"
        for size in _STEM_LENGTHS
    )
    term = expr(f"explode(array(word, {stems})) AS entry")

    toxic_terms = (
        words.where("label = 1").select("example", "word", "uses", term).dropna()
    )
    toxic_counts = toxic_terms.groupBy("entry").agg(
        F.count("*").alias("toxic"), count_distinct("example").alias("texts")
    )
    nontoxic_terms = (
        words.where("label = 0").groupBy("word").count().select("count", term)
    )
    nontoxic_counts = nontoxic_terms.groupBy("entry").agg(
        F.sum("count").alias("harmless")
    )
    term_counts = toxic_counts.where(col("texts") >= _MIN_TOXIC_TEXTS).join(
        nontoxic_counts, "entry", "left"
    )
    candidates = term_counts.where(
        f"toxic >= {_MIN_PRECISION} * (toxic + zeroifnull(harmless))"
    )
    matches = (
        toxic_terms.join(broadcast(candidates), "entry", "semi")
        .select("entry", "example", "word", "uses")
        .toArrow()
    )
    occurrences = (
        row
        for batch in matches.to_batches()
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    model = ToxicityModel(tuple(select_insult_terms(occurrences)))

    features = apply_text_udf(
        lambda texts: pa.array(model.assess(texts)[0].tolist()), "array<double>"
    )
    examples = sorted(sample.select(features, "label").collect())
    train_data = np.array([[*row, label] for row, label in examples]).reshape(
        -1, len(_DEFAULT_COEFFICIENTS) + 1
    )
    coefficients = fit_logistic(
        train_data[:, :-1], train_data[:, -1], np.array(_DEFAULT_COEFFICIENTS)
    )
    return replace(model, coefficients=tuple(coefficients.tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` and `clauses` computed from the full `text`, replacing existing columns with those names.

    `score` is the probability that the text is toxic. Each matched clause has a `weight` and spans [`start`, `end`)
    in code points. Null or empty text gets the same score as text with no matches. Rows are scored independently.
    """
    return with_struct_fields(docs, apply_text_udf(model.results, _RESULT_SCHEMA))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below `threshold`, with their columns unchanged."""
    scored = stash_columns(
        docs, expand_struct(apply_text_udf(model.results, _RESULT_SCHEMA))
    )
    return restore_columns(scored.where(col("score") < threshold))


def select_insult_terms(
    occurrences: Iterable[tuple[str, int, str, int]],
) -> Iterator[str]:
    """Greedily select the terms that cover the most toxic examples, highest gain first.

    `occurrences` holds (term, toxic example, word, count) rows. An example contributes less as more of its words are
    covered, which excludes rare but benign words in near-duplicate toxic texts. Ties go to the most specific term.
    """
    # Near-duplicates of a long text produce millions of rows, so store each row as three integers in a flat array.
    postings = defaultdict(lambda: array("q"))
    word_codes = {}
    for term, example, word, count in occurrences:
        postings[term].extend(
            (example, word_codes.setdefault(word, len(word_codes)), count)
        )
    covered_words, covered_counts = set(), Counter()

    def count_uncovered(term: str) -> Counter:
        counts, rows = Counter(), postings[term]
        for example, word, count in zip(rows[::3], rows[1::3], rows[2::3], strict=True):
            if word not in covered_words:
                counts[example] += count
        return counts

    def compute_priority(term: str) -> tuple[float, bool, int, str]:
        gain = sum(
            (count / (count + covered_counts[example])) ** 2
            for example, count in sorted(count_uncovered(term).items())
        )
        return -gain, term.endswith("*"), -len(term), term

    # Lazy greedy selection: gains never increase, so the top term is the best one if its gain is up to date.
    heap = sorted(map(compute_priority, postings))
    while heap and -heap[0][0] >= _MIN_COVERAGE_GAIN:
        term = heap[0][-1]
        if (priority := compute_priority(term)) != heap[0]:
            heapq.heapreplace(heap, priority)
            continue
        covered_counts.update(count_uncovered(term))
        covered_words.update(postings[term][1::3])
        yield term


def _build_features(weights: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Build per-text features: an intercept, the log match weight, and the log match weight per 100 tokens."""
    return np.column_stack(
        [
            np.ones(len(weights)),
            np.log1p(weights),
            np.log1p(100 * weights / (token_counts + 20)),
        ]
    )


def _tokenize(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(texts, "[“”„«»]", '"')
    return split_words(
        pc.utf8_lower(replace_symbols_with_spaces(normalized)), _TOKEN_BYTE_CLASSES
    )


def _count_words(texts: pa.Array) -> pa.Array:
    words = _tokenize(texts)
    pairs, counts = np.unique(
        words.owners().astype(np.int64) << 32 | words.codes, return_counts=True
    )
    return build_list_array(
        build_struct_array(word=words.vocabulary.take(pairs & 0xFFFFFFFF), uses=counts),
        pairs >> 32,
        len(texts),
    )
