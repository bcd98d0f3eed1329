"""Test similarity joins, frequent pair mining and graph algorithms against brute-force results."""

import random
from collections import Counter
from functools import cache
from itertools import combinations, pairwise

import pytest

from starloft.operators.baskets import frequent_pairs
from starloft.operators.graphs import connected_components, find_roots, shortest_paths
from starloft.operators.similarity import (
    BUCKET_SIZE_THRESHOLD,
    candidate_pairs,
    similar_pairs,
)
from starloft.sources.literals import create_literal_df
from tests.compare import assert_rows_equal


@cache
def edits_within(a: str, b: str, limit: int) -> bool:
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not (a and b):
        return len(a + b) <= limit
    return limit > 0 and any(
        edits_within(a[i:], b[j:], limit - 1) for i, j in ((1, 1), (1, 0), (0, 1))
    )


@pytest.mark.parametrize("crowd", [BUCKET_SIZE_THRESHOLD, 3])
def test_similar_pairs_match_brute_force_across_string_lengths(
    spark, skewed_spark, crowd
):
    rng = random.Random(3)

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "я", "📦"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    base_strings = [
        "".join(rng.choices("abя📦", k=length))
        for length in [*range(16), 23, 24, 25, 200]
    ]
    rows = [
        (key, rng.choice([1, 1, 1, 2, None]), apply_random_edits(text))
        for key, text in enumerate(base_strings * 20)
    ]
    expected = [
        (
            key_a,
            key_b,
            block_a,
            next(distance for distance in range(3) if edits_within(a, b, distance)),
        )
        for (key_a, block_a, a), (key_b, block_b, b) in combinations(rows, 2)
        if block_a and block_a == block_b and edits_within(a, b, 2)
    ]
    people_df = create_literal_df(
        skewed_spark if crowd == BUCKET_SIZE_THRESHOLD else spark,
        rows,
        "id int, town int, name string",
    )
    assert_rows_equal(similar_pairs(people_df, "id", "name", ["town"], crowd), expected)


def test_similar_pairs_handles_single_large_block(spark):
    name_expr = (
        "if(id = 0, concat('x', left(md5('1'), 14)), left(md5(string(id)), 14)) AS name"
    )
    people_df = spark.range(20_000).selectExpr("id", "1 AS town", name_expr)
    assert_rows_equal(similar_pairs(people_df, "id", "name", ["town"]), [(0, 1, 1, 1)])


def test_candidate_count_stays_bounded_for_names_with_long_common_prefix(spark):
    name_expr = (
        "'alexandermaximilian' || left(base64(unhex(md5(string(id)))), 8) AS text"
    )
    names_df = spark.range(20_000).selectExpr("1 AS block", name_expr)
    assert candidate_pairs(names_df).where("text_a != text_b").count() < 10 * 20_000


@pytest.mark.parametrize(
    ("min_baskets", "chunk_items"), [(3, 4), (3, 100), (1, 4), (5, 8)]
)
def test_frequent_pairs_match_brute_force_counts(
    skewed_spark, min_baskets, chunk_items
):
    rng = random.Random(min_baskets)
    baskets = [
        sorted(rng.sample(range(60), size))
        for size in [50, 45, 45, 30, 12, 9, 9, *[1, 2, 3, 4] * 15]
    ]
    support = Counter(item for basket in baskets for item in basket)
    pair_support = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, count, support[a], support[b])
        for (a, b), count in pair_support.items()
        if count >= min_baskets
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    items_df = create_literal_df(skewed_spark, rows, "basket int, item int")
    assert_rows_equal(frequent_pairs(items_df, min_baskets, chunk_items), expected)


def test_frequent_pairs_counts_large_baskets_without_enumerating_all_pairs(spark):
    # Two baskets of 200,000 items contain 40 billion pairs; every item is also in one small basket.
    items_df = spark.range(200_000).selectExpr(
        "explode(array(-1, -2, id DIV 2)) AS basket", "id AS item"
    )
    summary_df = frequent_pairs(items_df, 3).selectExpr(
        "count(1)", "every(item_b = item_a + 1 AND pair_baskets = 3)"
    )
    assert_rows_equal(summary_df, [(100_000, True)])


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1 if node else None) for node in range(70)]
    orphans_and_cycles = [
        (100, 999),
        (101, 100),
        (200, 200),
        (201, 200),
        (300, 301),
        (301, 302),
        (302, 300),
        (303, 302),
    ]
    roots_df = find_roots(
        create_literal_df(spark, chain + orphans_and_cycles, "id int, parent int"),
        "id",
        "parent",
    )
    expected = [(node, 0, node, False) for node, _ in chain] + [
        (100, 100, 0, True),
        (101, 100, 1, True),
    ]
    assert_rows_equal(
        roots_df,
        expected + [(node, None, None, None) for node, _ in orphans_and_cycles[2:]],
    )


def test_shortest_paths_match_breadth_first_search(spark):
    edges = [*pairwise(range(22)), (3, 9), (15, 12), (5, 5), (3, 9), (30, 2)]
    expected = []
    for source in {source for source, _ in edges}:
        visited, frontier = {source}, {source}
        for hops in range(1, 30):
            frontier = {b for a, b in edges if a in frontier} - visited
            visited |= frontier
            expected += [(source, target, hops) for target in frontier]
    assert_rows_equal(
        shortest_paths(
            create_literal_df(spark, [*edges, (None, 1)], "source int, target int")
        ),
        expected,
    )


def test_connected_components_handles_shuffled_chain_ring_and_star_graphs(spark):
    nodes = random.Random(8).sample(range(1000), 330)
    chain = nodes[:200]
    ring = nodes[200:230]
    star = nodes[230:]
    edges = [
        *pairwise(chain),
        *pairwise([*ring, ring[0]]),
        *[(max(star), node) for node in star],
    ]
    expected = [
        (node, min(component))
        for component in (chain, ring, star)
        for node in component
    ]
    assert_rows_equal(
        connected_components(create_literal_df(spark, edges, "a int, b int")), expected
    )
