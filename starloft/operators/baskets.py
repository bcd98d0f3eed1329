"""Exact co-occurrence counts for item pairs in baskets of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    greatest,
    least,
    row_number,
)

from starloft.operators.skew import (
    find_hot_keys,
    fits_broadcast,
    lookup_join_all,
    lookup_join,
)
from starloft.session import get_shuffle_partitions
from starloft.sources.scratch import materialize, materialize_with_aggregate

# Baskets with more items than this are considered large and are processed in chunks of about this size.
CHUNK_ITEMS = 256

_PAIR_COLUMNS = ("item_a", "item_b")


def frequent_pairs(
    items: DataFrame, min_support: int, chunk_size: int = CHUNK_ITEMS
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that co-occur in at least `min_support` baskets.

    `items` must contain distinct (`basket`, `item`) rows. The result includes the support of the pair
    (`pair_baskets`) and of each item (`baskets_a`, `baskets_b`).

    Two lossless pruning steps avoid expanding baskets into all their pairs. First, items below the minimum support
    are dropped, as they can't be in a frequent pair. Second, a pair in n baskets still appears when its n - 1
    largest are excluded, so each item's largest baskets above `chunk_size` are deferred. Those baskets are then
    looked up individually for the candidate pairs found in the rest.
    """
    support = materialize(
        items.groupBy("item").count().where(col("count") >= min_support)
    )
    frequent_items = lookup_join(items, support, ["item"], ["basket"], "left_semi")
    basket_sizes = frequent_items.groupBy("basket").agg(count("*").alias("size"))
    items_with_size, max_size = materialize_with_aggregate(
        lookup_join(frequent_items, basket_sizes, ["basket"], ["basket", "item"]),
        F.max("size"),
    )

    if (max_size or 0) <= chunk_size:
        pairs = _count_pairs(items_with_size, chunk_size)
    else:
        large_baskets = items_with_size.where(col("size") > chunk_size)
        size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
        ranked = large_baskets.withColumn("rank", row_number().over(size_window))
        deferred = materialize(
            ranked.where(col("rank") < min_support).select("basket", "item")
        )
        pairs = _count_pairs(
            items_with_size.join(deferred, ["basket", "item"], "left_anti"), chunk_size
        )
        pairs = _add_deferred_counts(pairs, deferred, large_baskets, min_support)

    pairs = _lookup_pair_items(
        pairs.where(col("pair_baskets") >= min_support), support, "baskets"
    )
    return pairs.select("item_a", "item_b", "pair_baskets", "baskets_a", "baskets_b")


def _lookup_pair_items(
    pairs: DataFrame, lookup_df: DataFrame, prefix: str
) -> DataFrame:
    """Add `<prefix>_a` and `<prefix>_b` from an (item, value) lookup table. Popular items skew these joins."""
    tables = {
        f"item_{side}": lookup_df.toDF(f"item_{side}", f"{prefix}_{side}")
        for side in "ab"
    }
    return lookup_join_all(
        pairs if fits_broadcast(lookup_df) else materialize(pairs),
        tables,
        _PAIR_COLUMNS,
        "left",
    )


def _count_pairs(items_with_size: DataFrame, chunk_size: int) -> DataFrame:
    """Count co-occurrences. Each pair of a basket's chunks gets its own join key, to spread the work across tasks."""
    num_chunks = f"int(ceil(size / {chunk_size}))"
    chunked = items_with_size.selectExpr(
        "basket",
        "item",
        f"pmod(hash(item), {num_chunks}) AS chunk",
        f"{num_chunks} - 1 AS last",
    )
    left = chunked.selectExpr(
        "basket",
        "chunk AS low",
        "explode(sequence(chunk, last)) AS high",
        "item AS one",
    )
    right = chunked.selectExpr(
        "basket", "explode(sequence(0, chunk)) AS low", "chunk AS high", "item AS other"
    )
    join_keys = ["basket", "low", "high"]
    joined = (
        left.repartition(
            get_shuffle_partitions(items_with_size.sparkSession), *join_keys
        )
        .hint("merge")
        .join(right, join_keys)
    )
    ordered_pair = least("one", "other").alias("item_a"), greatest(
        "one", "other"
    ).alias("item_b")
    return (
        joined.where("low < high OR one < other")
        .groupBy(*ordered_pair)
        .agg(count("*").alias("pair_baskets"))
    )


def _add_deferred_counts(
    pairs: DataFrame, deferred: DataFrame, large_baskets: DataFrame, min_support: int
) -> DataFrame:
    """Add to each pair's count the baskets that contain both items but were deferred for at least one of them."""
    baskets_by_item = materialize(
        deferred.groupBy("item").agg(collect_list("basket").alias("baskets"))
    )
    pairs = _lookup_pair_items(pairs, baskets_by_item, "held")
    uncounted_sql = (
        "array_union(coalesce(held_a, array()), coalesce(held_b, array())) AS unseen"
    )
    candidates = pairs.selectExpr("item_a", "item_b", "pair_baskets", uncounted_sql)
    candidates = materialize(
        candidates.where(f"pair_baskets + size(unseen) >= {min_support}")
    )

    matches = candidates.selectExpr("item_a", "item_b", "explode(unseen) AS basket")
    hot_keys_by_side = find_hot_keys(
        matches, [["basket", "item_a"], ["basket", "item_b"]], _PAIR_COLUMNS
    )
    for side, hot_keys in zip("ab", hot_keys_by_side, strict=True):
        basket_items = large_baskets.selectExpr("basket", f"item AS item_{side}")
        matches = lookup_join(
            matches,
            basket_items,
            ["basket", f"item_{side}"],
            _PAIR_COLUMNS,
            "left_semi",
            hot=hot_keys,
        )
    counts = candidates.drop("unseen").unionByName(
        matches.selectExpr("item_a", "item_b", "1L AS pair_baskets")
    )
    return counts.groupBy("item_a", "item_b").agg(
        F.sum("pair_baskets").alias("pair_baskets")
    )
