"""Algorithms for hierarchies and graphs of arbitrary depth.

Each algorithm takes O(log depth) iterations and materializes every iteration to shared storage, so query plans
stay short and an executor failure costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from starloft.operators.skew import lookup_join, tiled_join
from starloft.sources.scratch import materialize, materialize_with_aggregate


def find_roots(nodes_df: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Find each node's `root` and its `depth` below that root.

    A root's parent is either null or missing from the table; the latter sets `dangling`. All three columns are null
    for paths that reach a cycle. Uses pointer jumping: each iteration replaces a node's furthest known ancestor
    with that ancestor's own.
    """
    initial_df = nodes_df.selectExpr(
        f"{key} AS node",
        f"{key} AS reached",
        "0L AS depth",
        f"{parent_col} AS next",
        "false AS dangling",
    )
    pending_agg = count("next")
    paths_df, num_pending = materialize_with_aggregate(initial_df, pending_agg)
    prev_num_pending = None
    # Depths are contiguous, so once an iteration resolves no paths, only cycles remain.
    while num_pending not in (0, prev_num_pending):
        jumps_df = paths_df.selectExpr(
            "node AS next", "struct(reached, depth, next, dangling) AS onward"
        )
        extended_df = lookup_join(
            paths_df.where("next IS NOT NULL"), jumps_df, ["next"], ["node"], "left"
        )
        extended_df = extended_df.selectExpr(
            "node",
            "coalesce(onward.reached, reached) AS reached",
            "depth + coalesce(onward.depth + 1, 0) AS depth",
            "onward.next AS next",
            "coalesce(onward.dangling, true) AS dangling",
        )
        prev_num_pending = num_pending
        paths_df, num_pending = materialize_with_aggregate(
            paths_df.where("next IS NULL").unionByName(extended_df), pending_agg
        )
    return paths_df.selectExpr(
        f"node AS {key}",
        "if(next IS NULL, reached, NULL) AS root",
        "if(next IS NULL, int(depth), NULL) AS depth",
        "if(next IS NULL, dangling, NULL) AS dangling",
    )


def find_ancestors(nodes_df: DataFrame, start_nodes_df: DataFrame) -> DataFrame:
    """Return each `node` in `start_nodes_df` and its ancestors, with their distance in `steps`.

    `nodes_df` must be a forest with `node` and `parent` columns. Each iteration adds the ancestors one jump above
    those already found, then doubles the jump length.
    """
    ancestors_df = materialize(start_nodes_df.selectExpr("node", "0 AS steps"))
    jumps_df, num_jumps = materialize_with_aggregate(
        nodes_df.select("node", "parent").dropna(), count("*")
    )
    jump_length = 1
    while num_jumps:
        next_df = ancestors_df.join(jumps_df, "node").selectExpr(
            "parent AS node", f"steps + {jump_length} AS steps"
        )
        ancestors_df = materialize(ancestors_df.union(next_df))
        doubled_df = lookup_join(
            jumps_df, jumps_df.toDF("parent", "beyond"), ["parent"], ["node"]
        )
        jumps_df, num_jumps = materialize_with_aggregate(
            doubled_df.selectExpr("node", "beyond AS parent"), count("*")
        )
        jump_length *= 2
    return ancestors_df


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return the minimum `hops` for every reachable pair of distinct nodes, given edges from `source` to `target`.

    Each iteration appends all known paths of up to n hops to those of exactly n, yielding all paths of up to 2n.
    """
    direct_df = (
        edges_df.where("source != target")
        .select("source", "target")
        .distinct()
        .withColumn("hops", lit(1))
    )
    paths_df, max_hops = materialize_with_aggregate(direct_df, F.max("hops"))
    hop_limit = 1
    while max_hops == hop_limit:
        prefix_df = paths_df.where(col("hops") == hop_limit).selectExpr(
            "source", "target AS via"
        )
        suffix_df = paths_df.selectExpr(
            "source AS via", "target", f"hops + {hop_limit} AS hops"
        )
        extended_df = (
            tiled_join(prefix_df, suffix_df, ["via"], ["source"], ["target"])
            .where("source != target")
            .drop("via")
        )
        shortest_df = (
            paths_df.unionByName(extended_df)
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )
        paths_df, max_hops = materialize_with_aggregate(shortest_df, F.max("hops"))
        hop_limit *= 2
    return paths_df


def connected_components(df: DataFrame) -> DataFrame:
    """Label each linked `node` with the smallest node in its `component`, given undirected edges between `a` and `b`.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The edge count never exceeds the input's, and each node needs only its smallest neighbour, not an adjacency list.
    """
    edges_df = materialize(
        df.where("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while True:
        symmetric_df = edges_df.selectExpr(
            "inline(array((high AS node, low AS other), (low AS node, high AS other)))"
        )
        neighbourhoods_df = symmetric_df.groupBy("node").agg(
            expr("least(node, min(other)) AS component"),
            expr("min(other) < node AND count(1) > 1 AS unsettled"),
        )
        # Converged once every component is a star: each node is smaller than all its neighbours or has only one.
        components_df, num_unconverged = materialize_with_aggregate(
            neighbourhoods_df, count_if("unsettled")
        )
        if not num_unconverged:
            return components_df.drop("unsettled")

        labels_df = components_df.selectExpr("node AS low", "component")
        large_star_df = lookup_join(edges_df, labels_df, ["low"], ["high"]).selectExpr(
            "high", "low AS via", "component AS low"
        )
        min_neighbour_df = materialize(
            large_star_df.groupBy("high").agg(F.min("low").alias("lowest"))
        )
        small_star_df = lookup_join(large_star_df, min_neighbour_df, ["high"], ["via"])
        edges_df = materialize(
            small_star_df.selectExpr(
                "if(low = lowest, high, low) AS high", "lowest AS low"
            ).distinct()
        )
