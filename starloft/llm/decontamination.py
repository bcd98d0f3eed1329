"""Detect documents that contain benchmark test items in full, in part, or reordered.

A seed is a hashed token n-gram. A Bloom filter of the benchmark's seeds reduces each document to the excerpts that
could match. Joining excerpts to items on their seeds produces candidate pairs. Greedy string tiling then measures
how much of the item the document covers and the length of the longest contiguous match.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    arrow_udf,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    posexplode,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from starloft.llm.bloom import BloomFilter, probe_bloom_filter
from starloft.llm.frames import (
    document_key,
    expand_struct,
    apply_text_udf,
    restore_columns,
    stash_columns,
)
from starloft.llm.tiling import Tile, greedy_tiles
from starloft.llm.words import (
    ALPHANUMERIC,
    RollingHash,
    replace_symbols_with_spaces,
    build_byte_classes,
    build_list_array,
    split_words,
    build_struct_array,
)
from starloft.operators.skew import lookup_join
from starloft.sources.scratch import materialize

_TOKEN_BYTE_CLASSES = build_byte_classes(ALPHANUMERIC)
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_FILTER_BITS_PER_SEED = 128
# Seeds shared by more items than this are treated as template text, such as "which of the following".
_TEMPLATE_ITEM_THRESHOLD = 16

_EXCERPT_SCHEMA = (
    "tokens array<long>, positions array<int>, seeds array<long>, runs array<long>"
)
_TILES_TYPE = pa.list_(pa.struct([(name, pa.int32()) for name in Tile._fields]))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_tile: int = 4,
    min_run: int = 8,
) -> DataFrame:
    """Return the matching pairs of documents and benchmark items (`item_id`, `text`).

    A pair matches if its tiles together cover at least `min_coverage` of the item's tokens, or if a single tile has at
    least `min_run` tokens, regardless of item length.

    The output has `doc` (the `document_key`), `doc_id`, `item_id`, `coverage` and `tiles`, with offsets in tokens.
    Tokens are lowercased alphanumeric runs; in scripts without spaces, each character is a token. Tiles have at least
    `min_tile` tokens, so null, empty and shorter texts never match on either side. Null ids are treated like any other
    id, and duplicate rows count once.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    extract = partial(
        _extract_excerpts, width=min_tile, run_width=max(min_run, min_tile)
    )
    full_excerpt = expand_struct(apply_text_udf(extract, _EXCERPT_SCHEMA))
    items = benchmark.select("item_id", "text").distinct()
    items = materialize(
        items.select(xxhash64("item_id", "text").alias("item"), "item_id", full_excerpt)
    )
    item_seeds = items.select(
        "item", size("tokens").alias("size"), posexplode("seeds").alias("at", "seed")
    )

    bloom = BloomFilter.of(item_seeds, col("seed"), _FILTER_BITS_PER_SEED).to_array()
    filtered_excerpt = expand_struct(
        apply_text_udf(partial(extract, bloom=bloom), _EXCERPT_SCHEMA)
    )
    excerpts = docs.select(document_key(docs), filtered_excerpt).where(
        "size(seeds) > 0"
    )
    excerpts = materialize(excerpts.dropDuplicates(["doc"]))

    # A single shared run is enough for a match, so index each run as a seed that covers the whole item.
    runs = items.selectExpr(
        "item",
        "size(tokens) AS size",
        "0 AS templated",
        "explode(array_distinct(runs)) AS seed",
    )
    seed_index = _build_seed_index(item_seeds, min_tile, min_coverage).unionByName(
        runs.withColumn("covers", col("size"))
    )
    doc_seeds = excerpts.select(
        "doc", explode(array_union("seeds", "runs")).alias("seed")
    )
    seed_matches = lookup_join(doc_seeds, materialize(seed_index), ["seed"], ["doc"])
    coverage_bounds = seed_matches.groupBy("doc", "item").agg(
        expr("(max(templated) + sum(covers)) / max(size) AS reachable")
    )
    candidates = materialize(
        coverage_bounds.where(col("reachable") >= min_coverage).join(
            excerpts.drop("seeds"), "doc"
        )
    )
    pairs = lookup_join(
        candidates,
        items.selectExpr("item", "item_id", "tokens AS item_tokens"),
        ["item"],
        ["doc"],
    )

    def compute_tiles(
        item_tokens: pa.Array, tokens: pa.Array, positions: pa.Array
    ) -> pa.Array:
        rows = zip(
            _iter_numpy_arrays(item_tokens),
            _iter_numpy_arrays(tokens),
            _iter_numpy_arrays(positions),
            strict=True,
        )
        return pa.array([greedy_tiles(*row, min_tile) for row in rows], _TILES_TYPE)

    tiles_udf = arrow_udf(
        compute_tiles, "array<struct<item_start: int, text_start: int, length: int>>"
    )
    tiled_pairs = pairs.select(
        "*",
        explode(array(tiles_udf("item_tokens", "tokens", "positions"))).alias("tiles"),
    )
    coverage_expr = "aggregate(tiles.length, 0, (total, more) -> total + more) / size(item_tokens) AS coverage"
    is_match = (col("coverage") >= min_coverage) | (
        array_max("tiles.length") >= min_run
    )
    return tiled_pairs.selectExpr(
        "doc", "doc.doc_id", "item_id", coverage_expr, "tiles"
    ).where(is_match)


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Annotate each row with its `find_contamination` results, replacing existing columns of the same names.

    `contaminated` indicates whether the row matches any item, and `n_items` counts the matches. `item_id` and `coverage`
    describe the item with the highest coverage, breaking ties by smallest id. They are null and 0 for clean rows.
    """
    best_match = F.min(struct(-col("coverage"), "item_id", "coverage")).alias("best")
    match_summary = materialize(
        matches.groupBy("doc").agg(best_match, count("*").alias("n_items"))
    )
    return restore_columns(
        stash_columns(docs, document_key(docs)).join(match_summary, "doc", "left"),
        contaminated=isnotnull("n_items"),
        n_items=zeroifnull("n_items"),
        item_id=col("best.item_id"),
        coverage=zeroifnull("best.coverage"),
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the rows matched by `find_contamination` and return the rest unchanged."""
    return restore_columns(
        stash_columns(docs, document_key(docs)).join(
            materialize(matches.select("doc")), "doc", "anti"
        )
    )


def _build_seed_index(
    item_seeds: DataFrame, width: int, min_coverage: float
) -> DataFrame:
    """Return one row per seed and item, where `covers` is an upper bound on the item tokens that the seed covers.

    Template seeds would cause join fan-out, pairing every document that has one with every item that does. They are
    excluded, and their tokens count as `templated` for every document, unless those tokens alone reach `min_coverage`.
    """
    template_seeds = item_seeds.groupBy("seed").agg(
        count_distinct("item").alias("items")
    )
    template_seeds = materialize(
        template_seeds.where(col("items") > _TEMPLATE_ITEM_THRESHOLD)
    )
    flagged_seeds = lookup_join(item_seeds, template_seeds, ["seed"], ["item"], "left")
    per_item = flagged_seeds.groupBy("item", "size").agg(
        expr("collect_list(struct(seed, items IS NOT NULL AS template)) AS seeds"),
        expr(
            f"flatten(collect_list(if(items IS NULL, NULL, sequence(at, at + {width - 1})))) AS covered"
        ),
    )
    templated_count = "size(array_distinct(covered))"
    per_item = per_item.withColumn(
        "templated",
        expr(f"if({templated_count} / size < {min_coverage}D, {templated_count}, 0)"),
    )
    indexed_seeds = per_item.selectExpr(
        "*",
        "explode(filter(seeds, each -> templated = 0 OR NOT each.template).seed) AS seed",
    )
    return indexed_seeds.groupBy("item", "size", "templated", "seed").agg(
        (count("*") * width).alias("covers")
    )


def _extract_excerpts(
    texts: pa.Array, width: int, run_width: int, bloom: np.ndarray | None = None
) -> pa.Array:
    """Extract each text's seeds, optionally filtered by `bloom`, along with the covered tokens and their positions.

    `runs` holds the hash of every window of `run_width` consecutive covered tokens.
    """
    spaced_texts = pc.replace_substring_regex(
        replace_symbols_with_spaces(texts), _UNSPACED_SCRIPTS, r" \0 "
    )
    words = split_words(pc.utf8_lower(spaced_texts), _TOKEN_BYTE_CLASSES)
    tokens = words.hashes()
    text_indices = words.owners()
    seed_starts = np.flatnonzero(
        text_indices[width - 1 :]
        == text_indices[: max(len(text_indices) - width + 1, 0)]
    )
    rolling_hash = RollingHash(tokens)
    seeds = rolling_hash.of(seed_starts, seed_starts + width)
    if bloom is not None:
        bloom_hits = probe_bloom_filter(bloom, seeds)
        seed_starts = seed_starts[bloom_hits]
        seeds = seeds[bloom_hits]
    covered = np.zeros(len(tokens), bool)
    covered[seed_starts[:, None] + np.arange(width)] = True
    covered = np.flatnonzero(covered)
    run_ends = covered[run_width - 1 :]
    run_starts = covered[: len(run_ends)]
    run_starts = run_starts[
        (run_ends - run_starts == run_width - 1)
        & (text_indices[run_starts] == text_indices[run_ends])
    ]
    return build_struct_array(
        tokens=build_list_array(
            tokens[covered].view(np.int64), text_indices[covered], len(texts)
        ),
        positions=build_list_array(
            (covered - words.offsets[text_indices[covered]]).astype(np.int32),
            text_indices[covered],
            len(texts),
        ),
        seeds=build_list_array(seeds, text_indices[seed_starts], len(texts)),
        runs=build_list_array(
            rolling_hash.of(run_starts, run_starts + run_width),
            text_indices[run_starts],
            len(texts),
        ),
    )


def _iter_numpy_arrays(list_array: pa.Array) -> Iterator[np.ndarray]:
    return (row.values.to_numpy() for row in list_array)
