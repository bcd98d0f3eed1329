import random
from itertools import combinations

import pytest

from starloft.llm import jaccard_join
from starloft.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from starloft.llm.queries import near_duplicate_groups
from starloft.operators.skew import HOT_KEY_ROWS_CONF
from tests.compare import assert_matches_sql, assert_rows_equal, library_sql
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    generate_text,
    with_extra_columns,
    make_documents_with_ids,
    write_corpus,
)


@pytest.fixture
def verified(monkeypatch):
    """Record the number of distinct candidate pairs and verified edges for each verification call."""
    counts = []
    original_verify = jaccard_join._verified

    def verify_spy(candidates_df, *args):
        edges_df = original_verify(candidates_df, *args)
        counts.append((candidates_df.distinct().count(), edges_df.count()))
        return edges_df

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    return counts


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_clusters_match_sql_for_threshold_transitive_and_edge_cases(spark, tmp_path):
    rng = random.Random(0)
    edit_chain = [generate_text(1, 120)]
    for _ in range(40):
        edit_chain.append(
            apply_random_edits(rng.choice(edit_chain[-3:]), rng, rng.randint(0, 3))
        )
    boundary_texts = [
        " ".join(generate_text(prefix_length, 104).split()[:size])
        for prefix_length in (84, 83)
        for size in (104, prefix_length)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *edit_chain,
        "A b\tC",
        "a B c",
        "a b",
        "É",
        "é",
        "a a a a a",
        "a " * 9,
    ]
    rng.shuffle(texts)
    data_dir = write_corpus(tmp_path, documents=enumerate(texts, -5))
    assert_matches_sql(
        near_duplicate_groups(spark, data_dir),
        data_dir,
        library_sql("near_duplicate_groups"),
    )


def test_tiled_join_finds_edges_missed_by_anchors(skewed_spark, verified):
    rng = random.Random(3)
    token_sets = [set(rng.sample(range(34), rng.randint(4, 14))) for _ in range(260)]
    component_ids = list(range(len(token_sets)))
    for a, b in combinations(range(len(token_sets)), 2):
        if 100 * len(token_sets[a] & token_sets[b]) >= 55 * len(
            token_sets[a] | token_sets[b]
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    session = skewed_spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, "80")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = make_documents(
        session, [" ".join(map(str, tokens)) for tokens in token_sets]
    )
    clusters_df = cluster_near_duplicates(
        docs_df, SimilarityConfig(percent=55, shingle_words=1, further_orders=3)
    )
    assert_rows_equal(
        clusters_df,
        zip(range(len(token_sets)), map(len, token_sets), component_ids, strict=True),
    )
    assert len(verified) == 2 and all(num_edges for _, num_edges in verified)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, verified):
    rng = random.Random(1)
    original = generate_text(1, 150)
    texts = [apply_random_edits(original, rng, 1) for _ in range(1500)] + [
        original
    ] * 500
    assert_rows_equal(
        cluster_near_duplicates(make_documents(spark, texts))
        .groupBy("component_id")
        .count(),
        [(0, 2000)],
    )
    assert sum(num_pairs for num_pairs, _ in verified) < 10 * 1500


def test_keeps_one_row_per_cluster_among_edge_case_rows(spark):
    long_text = generate_text(1, 60_000)
    null_id_text = generate_text(2, 100)
    expected = [
        (3, long_text),
        (3, "another text"),
        (None, null_id_text),
        (7, None),
        (8, None),
        (9, ""),
    ]
    duplicates = [
        (3, long_text),
        (5, f"{long_text} The end."),
        (None, long_text),
        (None, null_id_text),
        (7, None),
    ]
    docs_df = with_extra_columns(
        make_documents_with_ids(spark, duplicates + expected),
        "doc",
        "turn",
        "set_key",
        "size",
    )
    actual = drop_near_duplicates(docs_df).collect()
    assert_extra_columns_preserved(actual, "doc", "turn", "set_key", "size")
    assert_rows_equal([row[:2] for row in actual], expected)


def test_empty_corpus_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()
