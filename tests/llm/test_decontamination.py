import random
from itertools import product

import numpy as np

from starloft.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from starloft.llm.tiling import greedy_tiles
from starloft.llm.words import splitmix64
from starloft.sources.literals import create_literal_df
from starloft.sources.scratch import materialize
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    generate_text,
    with_extra_columns,
    make_documents_with_ids,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force_tiles(item, text, min_length):
    """Compute greedy string tiling by brute force: scan all position pairs, mark the longest match and repeat."""
    item, text, tiles = list(item), list(text), []
    while True:
        longest_match = (0, 0, 0)
        for i, j in product(range(len(item)), range(len(text))):
            length = 0
            while (
                i + length < len(item)
                and j + length < len(text)
                and item[i + length] == text[j + length]
            ):
                length += 1
            if length > longest_match[2]:
                longest_match = (i, j, length)
        i, j, length = longest_match
        if length < min_length:
            return tiles
        item[i : i + length], text[j : j + length] = ["marked item"] * length, [
            "marked text"
        ] * length
        tiles.append(longest_match)


def test_tiles_match_brute_force():
    rng = np.random.default_rng(0)
    for size in range(300):
        item, text = (
            splitmix64(rng.integers(1, 2 + size % 3, n, np.uint64))
            for n in (size % 23, size % 31)
        )
        assert greedy_tiles(
            item, text, np.arange(len(text)), 1 + size % 4
        ) == brute_force_tiles(item, text, 1 + size % 4)


def test_tile_does_not_span_gap_between_excerpts():
    tokens = splitmix64(np.arange(1, 7, dtype=np.uint64))
    assert greedy_tiles(tokens, tokens, np.array([0, 1, 2, 3, 10, 11]), 2) == [
        (0, 0, 4),
        (4, 10, 2),
    ]


def test_pairs_match_brute_force_when_items_share_template(skewed_spark):
    rng = random.Random(2)
    template = "which of the following is".split()
    items = [
        template * (n % 5 > 0) + rng.choices("abcd", k=rng.randint(0, 14))
        for n in range(30)
    ]
    texts = [
        rng.choices("abcd", k=rng.randint(0, 25)) + template * (n % 2)
        for n in range(50)
    ]
    tiled_pairs = [
        (d, i, brute_force_tiles(item, text, 3))
        for (d, text), (i, item) in product(enumerate(texts), enumerate(items))
    ]
    scored_pairs = [
        (d, i, sum(tile[2] for tile in tiles) / len(items[i]), tiles)
        for d, i, tiles in tiled_pairs
        if tiles
    ]
    benchmark_df = create_literal_df(
        skewed_spark, enumerate(map(" ".join, items)), ITEM_SCHEMA
    )
    pairs_df = find_contamination(
        make_documents(skewed_spark, map(" ".join, texts)),
        benchmark_df,
        min_coverage=0.6,
        min_tile=3,
    )
    actual = [(*row[1:4], list(map(tuple, row.tiles))) for row in pairs_df.collect()]
    assert len(actual) > 50
    assert_rows_equal(
        actual,
        [
            pair
            for pair in scored_pairs
            if pair[2] >= 0.6 or max(tile[2] for tile in pair[3]) >= 8
        ],
    )


def test_detects_reordered_items_among_edge_case_rows(spark):
    item = generate_text(1, 40)
    chinese_item = "这是一道测试题目的全文"
    reordered = " -- Filler! ".join(reversed(item.upper().split(".")))
    items = [(7, item), (7, item), (9, item), (None, chinese_item), (1, None), (2, "x")]
    contaminated_rows = [
        (20, reordered),
        (20, reordered),
        (None, item),
        (21, f"{generate_text(2, 200_000)} {item}"),
        (22, f"前{chinese_item}后"),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "another text"),
        (None, None),
        (24, " ".join(item.split()[:7])),
    ]
    partial_match_row = (23, item[: len(item) // 3])
    docs_df = with_extra_columns(
        make_documents_with_ids(
            spark, [*contaminated_rows, partial_match_row, *clean_rows]
        ),
        "doc",
        "seeds",
        "best",
        "coverage",
    )
    pairs_df = materialize(
        find_contamination(
            docs_df,
            with_extra_columns(
                create_literal_df(spark, items, ITEM_SCHEMA), "item", "tokens"
            ),
        )
    )
    flagged_rows = flag_contaminated(docs_df, pairs_df).collect()
    assert_extra_columns_preserved(flagged_rows, "doc", "seeds", "best")
    expected = [(*row, True, 2, 7, 1.0) for row in contaminated_rows[:-1]] + [
        (*contaminated_rows[-1], True, 1, None, 1.0)
    ]
    expected.append((*partial_match_row, True, 2, 7, 13 / 40))
    actual = [
        (*row[:2], row.contaminated, row.n_items, row.item_id, row.coverage)
        for row in flagged_rows
    ]
    assert_rows_equal(
        actual, expected + [(*row, False, 0, None, 0.0) for row in clean_rows]
    )
    assert_rows_equal(
        drop_contaminated(docs_df, pairs_df).select("doc_id", "text"), clean_rows
    )


def test_detects_verbatim_matches_in_long_items_and_across_templates(skewed_spark):
    items = [
        f"{generate_text(n, 50)} which of the following is true {generate_text(100 + n, 150)}"
        for n in range(20)
    ]
    words = items[3].split()
    excerpts = [
        words[:8],
        words[-90:],
        words[49:57],
        words[:7],
        words[50:57],
        [*words[:7], "and", *words[7:14]],
    ]
    docs_df = make_documents(
        skewed_spark, [f"Before {' '.join(excerpt)} after" for excerpt in excerpts]
    )
    pairs_df = find_contamination(
        docs_df, create_literal_df(skewed_spark, enumerate(items), ITEM_SCHEMA)
    )
    assert_rows_equal(
        pairs_df.selectExpr("doc_id", "item_id", "tiles[0].length"),
        [(0, 3, 8), (1, 3, 90), (2, 3, 8)],
    )


def test_empty_corpus_or_benchmark_returns_no_pairs(spark):
    assert find_contamination(
        make_documents(spark, [generate_text(1, 20), None]),
        create_literal_df(spark, [], ITEM_SCHEMA),
    ).isEmpty()
    assert find_contamination(
        make_documents(spark, []),
        create_literal_df(spark, [(1, generate_text(1, 20))], ITEM_SCHEMA),
    ).isEmpty()
