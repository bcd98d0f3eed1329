import random
from math import log2, sqrt

import pytest
from pyspark.sql.functions import lit

from starloft.llm.quality_rules import (
    COUNT_COLUMNS,
    QualityThresholds,
    apply_quality_rules,
    jensen_shannon_distance,
    build_language_references,
)
from starloft.llm.queries import document_rule_verdicts
from starloft.sources.literals import create_literal_df
from tests.compare import assert_matches_sql, library_sql, get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    generate_text,
    with_extra_columns,
    make_documents_with_ids,
    write_corpus,
)


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (generate_text(seed, 300, lang), lang)
        for seed, lang in enumerate(["en", "ru"] * 6)
    ]
    ignored_rows = [(None, "en"), ("", "en"), ("### ***", None), ("too few", "xx")]
    return build_language_references(
        create_literal_df(spark, rows + ignored_rows, "text string, lang string"),
        common_words=10,
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.3, 0.7], [0.3, 0.7]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0, 0.0], [0.5, 0.5, 0.0]),
    ]
    distances = (
        spark.range(1)
        .select(*[jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs])
        .first()
    )
    assert distances == pytest.approx(
        (0, 1, sqrt((log2(4 / 3) + 0.5 * log2(2 / 3) + 0.5) / 2))
    )


def test_builds_reference_for_each_language_with_enough_texts(references):
    assert [reference.lang for reference in references] == ["en", "ru"]
    for reference in references:
        assert {len(word) for word in reference.words} == {2} and sum(
            reference.class_shares
        ) == pytest.approx(1)
        assert sum(reference.word_shares) == pytest.approx(8 / 30)


def test_keeps_prose_in_each_language_and_rejects_outlier_histograms(spark, references):
    text = generate_text(40, 400)
    keywords = " ".join(word for word in text.split() if len(word) > 3)
    texts = [
        text,
        generate_text(41, 60, "ru"),
        text.upper(),
        text.replace(" ", "### "),
        keywords,
        generate_text(42, 49),
    ]
    result_df = apply_quality_rules(make_documents(spark, texts), references)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    rows = result_df.collect()
    assert [row.reference for row in rows[:2]] == ["en", "ru"]
    assert [(row.base_failed, row.kept) for row in rows] == [(False, True)] * 2 + [
        (False, False)
    ] * 3 + [(True, False)]


def test_handles_edge_case_rows_and_skips_histogram_rules_for_short_texts(
    spark, references
):
    rows = [(None, "SHORT & LOUD!!")] * 2 + [(1, None)]
    docs_df = with_extra_columns(
        make_documents_with_ids(spark, rows),
        "words",
        "rest",
        "hashes",
        "n_chars",
        "kept",
    )
    actual = apply_quality_rules(
        docs_df, references, QualityThresholds(min_words=1)
    ).collect()
    assert_extra_columns_preserved(actual, "words", "rest", "hashes", "n_chars")
    assert actual[0] == actual[1] and actual[0].kept and actual[0].class_distance > 0.5
    assert (actual[2].text, actual[2].n_words, actual[2].kept, actual[2].reference) == (
        None,
        0,
        False,
        None,
    )


def test_applies_only_base_rules_without_references(spark, tmp_path):
    assert document_rule_verdicts(spark, write_corpus(tmp_path)).isEmpty()
    actual = apply_quality_rules(
        make_documents(spark, [generate_text(1, 60).upper(), "short"]), []
    ).collect()
    assert [(row.kept, row.reference) for row in actual] == [
        (True, None),
        (False, None),
    ]


def test_counts_match_sql(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a",
        "a",
        "b",
        "A",
        "é",
        "📦#",
        "<|",
        "\xa0",
        "\x1c",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=size)) for size in range(0, 600, 6)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        "a b c " * 30,
        generate_text(1, 30_000) * 2,
    ]
    data_dir = write_corpus(
        tmp_path, documents=[(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    )
    counts_df = document_rule_verdicts(spark, data_dir).select(
        "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    assert_matches_sql(counts_df, data_dir, library_sql("text_counts"))
