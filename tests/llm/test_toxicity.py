"""Tests for toxicity scoring and filtering. The insults and threats are synthetic test data."""

import random

import pyarrow as pa
import pytest

from starloft.llm.abuse_grammar import SYMBOLS, abuse_grammar, build_cascade
from starloft.llm.corpus import read_corpus
from starloft.llm.queries import (
    TOXICITY_HOLDOUT,
    train_corpus_toxicity_model,
    document_toxicity_scores,
)
from starloft.llm.toxicity import (
    ToxicityModel,
    select_insult_terms,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from starloft.sources.literals import create_literal_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    generate_text,
    with_extra_columns,
    make_documents_with_ids,
    write_corpus,
)


def make_toxicity_texts():
    """Generate texts where every fourth one contains two words sharing a stem that is not in any lexicon."""
    return [
        (
            f"{generate_text(n, 40)} Grobl{n}x grobl{n}y."
            if n % 4 == 0
            else generate_text(n, 40)
        )
        for n in range(120)
    ]


def test_composed_grammar_weights_match_sequential_transducers():
    rng = random.Random(0)
    grammar = abuse_grammar()
    transducers = build_cascade()
    for _ in range(300):
        symbols = rng.choices(SYMBOLS, k=25)
        expected = [0.0] * len(symbols)
        current_symbols = list(symbols)
        for transducer in transducers:
            state = 0
            for index, symbol in enumerate(current_symbols):
                state, current_symbols[index], weight = transducer.arcs[state][symbol]
                expected[index] += weight
        assert grammar.weights(symbols) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("You are an IDIOT.", [2.5]),
        ("What an idiot you are", [2.5]),
        ("The plan was stupid.", [1.0]),
        ("I like you. The plan was stupid.", [1.0]),
        ("You are not an idiot.", []),
        ("No, you idiot!", [2.5]),
        ("She called him an idiot.", [0.05]),
        ("He wrote “You idiot. You moron.” You loser!", [0.05, 0.05, 2.5]),
        ("I'll hurt you", [2.5]),
        ("I will never hurt you", []),
        ("Weeds kill roses", []),
        ("Du bist ein Trottel", [2.5]),
        ('An open " quote ends with its line\nyou idiot', [2.5]),
    ],
)
def test_clause_weights_depend_on_context(text, weights):
    [result] = ToxicityModel().results(pa.array([text])).to_pylist()
    assert [clause["weight"] for clause in result["clauses"]] == pytest.approx(weights)
    assert (result["score"] >= 0.5) == (2.5 in weights)


def test_term_selection_skips_benign_words_in_already_covered_texts():
    occurrences = [("bad", text_id, "bad", 3) for text_id in range(8)] + [
        ("rare", text_id, "rare", 1) for text_id in range(5)
    ]
    assert list(select_insult_terms(occurrences)) == ["bad"]


def test_learns_stem_and_applies_grammar_rules_to_it(spark):
    labels_df = create_literal_df(
        spark, [(n, int(n % 4 == 0)) for n in range(120)], "doc_id long, label int"
    )
    model = train_toxicity_model(
        make_documents(spark, make_toxicity_texts()), labels_df
    )
    assert model.insults == ("grobl*",)
    texts = ["You groblin, you grobler!", "You are not a groblin and no grobler."]
    assert [
        row.doc_id for row in drop_toxic(make_documents(spark, texts), model).collect()
    ] == [1]


def test_learns_rare_insult_despite_near_duplicates_of_long_toxic_text(spark):
    long_text = " ".join(f"{n:04x}" for n in range(15_000))
    texts = (
        [f"{long_text} copy{n}" for n in range(5)]
        + [f"Zorp z{n}" for n in range(4)]
        + [generate_text(n, 40) for n in range(9)]
    )
    labels_df = create_literal_df(
        spark, [(n, int(n < 9)) for n in range(len(texts))], "doc_id long, label int"
    )
    assert (
        "zorp" in train_toxicity_model(make_documents(spark, texts), labels_df).insults
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [
        row.doc_id
        for row in make_documents(spark, make_toxicity_texts())
        .where(TOXICITY_HOLDOUT.holds())
        .collect()
    ]
    labels = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in held_out_ids]
    data_dir = write_corpus(
        tmp_path, documents=enumerate(make_toxicity_texts()), labels=labels
    )
    assert labels and train_corpus_toxicity_model(spark, data_dir) == ToxicityModel()


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "You idiot"),
        (None, "You idiot"),
        (10, f"é {generate_text(1, 200_000)} You idiot!"),
    ]
    docs_df = with_extra_columns(
        make_documents_with_ids(spark, rows), "score", "clauses"
    )
    scored = score_toxicity(docs_df, ToxicityModel()).collect()
    assert_extra_columns_preserved(scored)
    assert (
        len({row.score for row in scored[:10]}) == 1
        and scored[0].score < 0.5 < scored[10].score == scored[11].score
    )
    assert [
        scored[-1].text[clause.start : clause.end] for clause in scored[-1].clauses
    ] == ["You idiot!"]
    non_toxic_rows = drop_toxic(docs_df, ToxicityModel()).collect()
    assert_extra_columns_preserved(non_toxic_rows, "score", "clauses")
    assert [row.doc_id for row in non_toxic_rows] == list(range(11))
    assert (
        score_toxicity(make_documents(spark, [None]), ToxicityModel(["grobl*"]))
        .first()
        .clauses
        == []
    )
    assert score_toxicity(make_documents(spark, []), ToxicityModel()).isEmpty()


def test_held_out_precision_and_recall(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.1")
    scores_df = document_toxicity_scores(spark, data_dir).where("held_out")
    eval_pdf = scores_df.join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert (
        eval_pdf.toxic[eval_pdf.predicted == 1].mean() >= 0.95
        and eval_pdf.predicted[eval_pdf.toxic == 1].mean() >= 0.9
    )
