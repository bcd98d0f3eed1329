import random
import textwrap

from starloft.llm.repeated_spans import _find_removal_ranges, remove_repeated_spans
from starloft.sources.scratch import materialize
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    generate_text,
    with_extra_columns,
    make_documents_with_ids,
)


def brute_force_deduplicate_spans(texts, span_sentences, span_words):
    """Yield each text with repeated spans removed by brute force. Input texts are lists of sentences."""
    seen = set()
    for sentences in texts:
        removed_indices = set()
        for start in range(len(sentences)):
            ends = range(start + span_sentences, len(sentences) + 1)
            end = next(
                (
                    end
                    for end in ends
                    if len(" ".join(sentences[start:end]).split()) >= span_words
                ),
                None,
            )
            if end is not None:
                if tuple(sentences[start:end]) in seen:
                    removed_indices.update(range(start, end))
                seen.add(tuple(sentences[start:end]))
        yield " ".join(
            sentence
            for index, sentence in enumerate(sentences)
            if index not in removed_indices
        )


def test_span_deduplication_matches_brute_force_on_skewed_data(skewed_spark):
    rng = random.Random(1)
    sentences = [generate_text(seed, 1 + seed, "ru") for seed in range(7)]
    texts = [
        rng.choices(sentences, k=rng.randint(0, 12)) + sentences[2:5] * (n % 2)
        for n in range(150)
    ]
    result_df = remove_repeated_spans(
        make_documents(skewed_spark, map(" ".join, texts)),
        span_sentences=3,
        span_words=9,
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        enumerate(brute_force_deduplicate_spans(texts, 3, 9)),
    )


def test_removes_duplicate_passages_at_any_position_but_keeps_short_phrases(spark):
    passage = generate_text(1, 60)
    unpunctuated = generate_text(2, 60).replace(".", "")
    phrase = "Thank you. Good bye. See you."
    texts = [
        f"{passage}\n{unpunctuated}\n{phrase}",
        f"{generate_text(3, 20)}\n{passage.upper().replace(' ', '  ')} {generate_text(4, 20)} {phrase}",
        f"It began {unpunctuated} and so it ended.",
        passage,
    ]
    first, second, third, duplicate = (
        remove_repeated_spans(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert (first.text, first.removed) == (texts[0], [])
    assert second.text == f"{generate_text(3, 20)}\n{generate_text(4, 20)} {phrase}"
    assert (
        third.text.startswith("It began")
        and third.text.endswith("it ended.")
        and len(third.text.split()) < 25
    )
    assert (duplicate.text, duplicate.removed) == ("", [(0, len(passage))])


def test_fully_removes_long_duplicate_passages_when_embedded_or_rewrapped(spark):
    texts, expected = [], []
    for length in range(50, 65):
        words = [
            f"w{length}x{n}" + "." * ((n + 1) % (13 + length % 4) == 0)
            for n in range(length)
        ]
        passage = " ".join(words)
        duplicates = [passage, textwrap.fill(passage, 40), textwrap.fill(passage, 72)]
        texts += [
            passage,
            *(
                f"Before{n} {duplicate} after{n}."
                for n, duplicate in enumerate(duplicates)
            ),
        ]
        expected += [passage, *(f"Before{n} after{n}." for n in range(len(duplicates)))]
    assert_rows_equal(
        remove_repeated_spans(make_documents(spark, texts)).select("doc_id", "text"),
        enumerate(expected),
    )


def test_sliding_windows_match_brute_force_including_periodic_texts(skewed_spark):
    rng = random.Random(3)
    window_size = 12
    seen = set()
    expected = []
    texts = [rng.choices("ab", k=rng.randint(0, 40)) for _ in range(150)] + [
        ["c"] * 13,
        ["d", "e"] * 7,
    ]
    for words in texts:
        removed_indices = set()
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(window)
        expected.append(
            " ".join(
                word for index, word in enumerate(words) if index not in removed_indices
            )
        )
    result_df = remove_repeated_spans(
        make_documents(skewed_spark, map(" ".join, texts)), passage_words=window_size
    )
    assert_rows_equal(result_df.select("doc_id", "text"), enumerate(expected))


def test_handles_edge_case_rows(spark):
    passage = generate_text(1, 40)
    null_id_text = generate_text(2, 40)
    long_text = generate_text(3, 100_000)
    changed = [
        ((30, passage), ""),
        ((30, passage), ""),
        ((None, passage), ""),
        ((40, f"{long_text} {long_text}"), long_text),
    ]
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, passage),
        (20, passage),
        (20, f"{passage} More."),
        (None, null_id_text),
    ]
    docs_df = with_extra_columns(
        make_documents_with_ids(spark, [row for row, _ in changed] + unchanged),
        "doc",
        "cuts",
        "rest",
        "removed",
    )
    actual = remove_repeated_spans(docs_df).collect()
    assert_extra_columns_preserved(actual, "doc", "cuts", "rest")
    assert_rows_equal(
        [row[:2] for row in actual],
        [(doc_id, expected_text) for (doc_id, _), expected_text in changed] + unchanged,
    )
    assert_rows_equal(
        remove_repeated_spans(make_documents(spark, [None])), [(0, None, [])]
    )
    assert remove_repeated_spans(make_documents(spark, [])).isEmpty()


def test_duplicate_removal_avoids_per_window_rows_and_per_span_document_hashing(
    spark, monkeypatch
):
    plans = []
    row_counts = []
    passage = generate_text(1, 500)

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "again" in df.columns:
            plans.append(get_physical_plan(df))
            row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("starloft.llm.repeated_spans.materialize", materialize_spy)
    [duplicate] = _find_removal_ranges(
        materialize(make_documents(spark, [passage, passage])), 3, 20, 50
    ).collect()
    assert (
        duplicate.doc.doc_id == 1
        and len(duplicate.cuts) == 2
        and (0, len(passage)) in duplicate.cuts
    )
    assert 0 < sum(row_counts) < 500
    assert not any("xxhash64(text" in plan.partition("Generate")[0] for plan in plans)
