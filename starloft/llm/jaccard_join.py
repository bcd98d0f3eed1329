"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives.

The join uses prefix filtering: under any global ordering of shingles, two similar sets must share a shingle in their
prefixes. Multiple orderings therefore give multiple filters, and a pair is verified only if it passes them all (Rong
et al., "Efficient and Scalable Processing of String Similarity Join", 2013). The orderings are:

1. By hash. This needs no frequency counts and prunes sets that share too little of their prefix with other sets.
2. By ascending frequency, for the remaining sets. These prefix shingles are the join keys for candidate pairs.
3. By additional hash functions. A pair's prefixes must also overlap under each of these.

Clusters are never expanded into all their pairs. Identical sets are deduplicated first. Each set is then compared
with just one anchor per prefix shingle, which connects nearly every cluster. The remaining exact join is restricted
to pairs that are not yet connected, and runs in tiles of bounded size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, struct, xxhash64

from starloft.functions.evaluation import with_columns_once
from starloft.llm.bloom import bloom_prefilter
from starloft.llm.components import compute_components
from starloft.llm.frames import (
    document_key,
    expand_struct,
    passthrough_hash,
    materialize_with_cleanup,
    restore_columns,
    stash_columns,
)
from starloft.llm.shingles import bitmap, shingle_set
from starloft.operators.cleaning import deduplicate
from starloft.operators.skew import find_hot_keys, lookup_join, tiled_join
from starloft.sources.scratch import materialize, materialize_with_aggregate

# In the first ordering, both the prefix length and the required prefix overlap grow by one per this many shingles.
_PREFIX_EXTENSION = 10
# Sizes, in longs, of the bitmaps that summarize a full set and a prefix during candidate generation.
_SET_LANES, _PREFIX_LANES = 16, 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. Two documents match if their shingles' Jaccard similarity is at least `percent`%."""

    percent: int = 80
    shingle_words: int = 5
    further_orders: int = 2

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and self.shingle_words > 0
            and self.further_orders >= 0
        ):
            raise ValueError(f"Not a similarity: {self}")

    def overlap(self, size: str) -> str:
        """Return SQL for the minimum number of shingles that a set of this size must share with a match."""
        return f"int((bigint({size}) * {self.percent} + 99) DIV 100)"

    def first_prefix(self, size: str) -> str:
        """Return SQL for the prefix length of a set of this size under the first ordering."""
        return f"int(least({size}, {size} - {self.overlap(size)} + 1 + {size} DIV {_PREFIX_EXTENSION}))"


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle yields a single shingle
    of all its words. Null texts and texts without words have no shingles and match nothing. Duplicate rows each get
    an output row. Documents with null ids match normally, but `component_id` is null only if every id in the
    component is null. Shingles and sets are compared using hashes of at least 56 bits.
    """
    clustered = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_representatives(docs, similarity)
    )
    return clustered.selectExpr(
        "doc.doc_id", "bigint(size) AS n_shingles", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per cluster from `cluster_near_duplicates`, choosing the smallest id, nulls last.

    Rows with the same id and text are deduplicated even if the text has no words.
    """
    duplicates = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_representatives(docs, similarity)
        .where("doc != leader")
        .select("doc"),
    )
    keyed_docs = stash_columns(docs, document_key(docs))
    distinct_docs = deduplicate(keyed_docs, ["doc"], [passthrough_hash(keyed_docs)])
    return restore_columns(distinct_docs.join(duplicates, "doc", "anti"))


def _find_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `doc`, shingle set `size` and `leader`, the smallest `doc` in its component."""
    texts = docs.select(document_key(docs), "text")
    shingled = texts.select("doc", expand_struct(shingle_set(similarity.shingle_words)))
    prefix_expr = (
        f"slice(shingles, 1, {similarity.first_prefix('size(shingles)')}) AS prefix"
    )
    doc_prefixes = materialize(
        shingled.selectExpr("doc", "set_key", "size(shingles) AS size", prefix_expr)
    )
    sets = materialize(
        _prefilter_sets(doc_prefixes, similarity).where("suspect OR copies > 1")
    )

    candidates = sets.where("suspect").select("doc")
    texts = (
        bloom_prefilter(texts, candidates, xxhash64("doc"))
        .dropDuplicates(["doc"])
        .join(candidates, "doc")
    )
    shingled = materialize(
        texts.select(expand_struct(shingle_set(similarity.shingle_words)))
    )
    components = _cluster_sets(
        materialize(_build_set_profiles(shingled, similarity)), similarity
    )

    clustered_sets = materialize(
        _with_component(sets.select("set_key", "doc"), components)
    )
    representatives = materialize(
        clustered_sets.groupBy("component").agg(F.min("doc").alias("leader"))
    )
    set_representatives = materialize(
        lookup_join(clustered_sets, representatives, ["component"], ["set_key"]).select(
            "set_key", "leader"
        )
    )
    doc_representatives = lookup_join(
        doc_prefixes.drop("prefix"), set_representatives, ["set_key"], ["doc"], "left"
    )
    return doc_representatives.selectExpr(
        "doc", "size", "coalesce(leader, doc) AS leader"
    )


def _prefilter_sets(doc_prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct set with its smallest `doc`, flagged as `suspect` if it passes the first prefix filter."""
    shingles = doc_prefixes.select("set_key", explode("prefix").alias("shingle"))
    set_key_ranges = shingles.groupBy("shingle").agg(
        F.min("set_key").alias("set_key"), F.max("set_key").alias("last")
    )
    unshared_counts = (
        set_key_ranges.where("set_key = last")
        .groupBy("set_key")
        .agg(count("*").alias("private"))
    )
    sets = doc_prefixes.where("size > 0").groupBy("set_key")
    sets = sets.agg(
        *map(expr, ("min(doc) AS doc", "count(1) AS copies", "max(size) AS size"))
    )
    shared_count = f"{similarity.first_prefix('size')} - zeroifnull(private)"
    is_candidate = f"{shared_count} > {similarity.overlap('size')} DIV {_PREFIX_EXTENSION} AS suspect"
    return sets.join(unshared_counts, "set_key", "left").selectExpr(
        "set_key", "doc", "copies", is_candidate
    )


def _build_set_profiles(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `size`, `shared` shingles (rarest first) and additional prefixes for sets with enough shared shingles.

    Shingles unique to one set sort first in every ordering, so only their count is kept. `reserve` is the prefix
    length that remains after them.
    """
    shingles = sets.select(
        "set_key",
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_counts = materialize(shingles.groupBy("shingle").count().where("count > 1"))
    shingles_by_set = lookup_join(
        shingles, shingle_counts, ["shingle"], ["set_key"]
    ).groupBy("set_key", "size")
    # From here on, the top byte of a shingle's hash holds its log frequency, so that plain longs sort by frequency.
    sort_key = "shiftleft(least(bigint(4 * log2(count)), 127), 56) | shiftrightunsigned(shingle, 8)"
    profiles = shingles_by_set.agg(
        expr(f"sort_array(collect_list({sort_key})) AS shared")
    )
    profiles = with_columns_once(
        profiles, {"reserve": expr(f"size(shared) - {similarity.overlap('size')} + 1")}
    )
    profiles = profiles.where("reserve > 0")
    for ordering in range(similarity.further_orders):
        prefix = expr(
            f"slice(sort_array(transform(shared, shingle -> xxhash64(shingle, {ordering}))), 1, reserve)"
        )
        profiles = profiles.withColumn(f"prefix_{ordering}", prefix)
    return profiles


def _cluster_sets(profiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the connected `component` of each `node`, a set with at least one match."""
    postings = _build_postings(profiles, similarity)
    anchor = F.max(struct(expr("reach - size"), "set_key", "size", "reach")).alias(
        "anchor"
    )
    # Skip shingles that have the same predecessor in all their sets, since they produce no new candidate pairs.
    anchors = postings.groupBy("shingle").agg(
        anchor, expr("min(previous) != max(previous) AS meeting")
    )
    anchors = materialize(anchors.where("meeting").drop("meeting"))
    postings = materialize(lookup_join(postings, anchors, ["shingle"], ["set_key"]))
    anchor_pairs = postings.where(
        "set_key != anchor.set_key AND size <= anchor.reach AND anchor.size <= reach"
    )
    edges = _verified(
        anchor_pairs.selectExpr("set_key AS a", "anchor.set_key AS b"),
        profiles,
        similarity,
    )
    components = compute_components(edges)

    unresolved, unresolved_count = materialize_with_aggregate(
        _unresolved_postings(postings.drop("anchor"), components), count("*")
    )
    if not unresolved_count:
        return components
    edges = _verified(
        _remaining_candidate_pairs(unresolved, profiles, similarity),
        profiles,
        similarity,
    )
    return (
        components
        if edges.isEmpty()
        else compute_components(edges.union(components.select("node", "component")))
    )


def _build_postings(profiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index with one posting per set and prefix shingle.

    `previous` is the preceding shingle. `reach` is the maximum size of a matching set whose overlap starts here.
    """
    prefixes = profiles.selectExpr(
        "set_key",
        "size",
        "size(shared) AS shared",
        "slice(shared, 1, reserve) AS shingle",
    )
    prefixes = prefixes.withColumn(
        "previous", expr("slice(concat(array(set_key), shingle), 1, size(shingle))")
    )
    exploded = prefixes.selectExpr(
        "set_key", "size", "shared", "posexplode(arrays_zip(shingle, previous))"
    )
    max_match_size = f"bigint(shared - pos) * {100 + similarity.percent} DIV {similarity.percent} - size AS reach"
    return exploded.selectExpr(
        "col.shingle", "col.previous", "set_key", "size", max_match_size
    )


def _unresolved_postings(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Return the postings that could still merge two components.

    `outsider` flags postings that are not in their shingle's largest component.
    """
    clustered_postings = materialize(_with_component(postings, components))
    per_component = clustered_postings.groupBy("shingle", "component").agg(
        *map(expr, ("count(1) AS sets", "min(size) AS size", "max(reach) AS reach"))
    )
    per_shingle = per_component.groupBy("shingle").agg(
        *map(
            expr,
            (
                "count(1) AS components",
                "min(size) AS least_size",
                "max(reach) AS most_reach",
            ),
        ),
        expr("max_by(component, sets) AS largest"),
    )
    cross_component = lookup_join(
        clustered_postings,
        materialize(per_shingle.where("components > 1")),
        ["shingle"],
        ["set_key"],
    )
    candidates = cross_component.where("least_size <= reach AND size <= most_reach")
    return candidates.selectExpr(
        *clustered_postings.columns, "component != largest AS outsider"
    )


def _remaining_candidate_pairs(
    members: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all cross-component pairs of `members` that pass the positional and bitmap filters."""
    orderings = range(similarity.further_orders)
    masks = [
        bitmap(col(f"prefix_{ordering}"), _PREFIX_LANES, np.bitwise_or).alias(
            f"mask_{ordering}"
        )
        for ordering in orderings
    ]
    parity = bitmap(col("shared"), _SET_LANES, np.bitwise_xor).alias("parity")
    signatures = profiles.select(
        "set_key", expr("size - size(shared) AS private"), parity, *masks
    )
    members = materialize(members.join(signatures, "set_key"))
    left, right = (
        df.selectExpr(
            "shingle", *[f"{column} AS {side}_{column}" for column in members.columns]
        )
        for side, df in (("a", members.where("outsider")), ("b", members))
    )
    # The Hamming distance between the parity bitmaps is a lower bound on the size of the sets' symmetric difference.
    hamming_distance = " + ".join(
        f"bit_count(a_parity[{lane}] ^ b_parity[{lane}])" for lane in range(_SET_LANES)
    )
    distance_factor = 100 + similarity.percent
    size_factor = 100 - similarity.percent
    conditions = [
        "NOT b_outsider OR a_component < b_component",
        "a_previous != b_previous AND a_size <= b_reach AND b_size <= a_reach",
        f"{distance_factor}L * (a_private + b_private + {hamming_distance}) <= {size_factor}L * (a_size + b_size)",
        *[
            " OR ".join(
                f"a_mask_{n}[{i}] & b_mask_{n}[{i}] != 0" for i in range(_PREFIX_LANES)
            )
            for n in orderings
        ],
    ]
    pairs = tiled_join(left, right, ["shingle"], ["a_set_key"], ["b_set_key"])
    return pairs.where(
        " AND ".join(f"({condition})" for condition in conditions)
    ).selectExpr("a_set_key AS a", "b_set_key AS b")


def _verified(
    pairs: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize the pairs that pass every additional prefix filter and meet the Jaccard threshold."""
    pairs = pair_keys = materialize(
        pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )
    prefix_cols = [
        f"prefix_{ordering}" for ordering in range(similarity.further_orders)
    ]
    for side, hot_keys in zip(
        "ab", find_hot_keys(pair_keys, [["a"], ["b"]], ["a", "b"]), strict=True
    ):
        columns = [
            f"{column} AS {side}_{column}"
            for column in ("size", "shared", *prefix_cols)
        ]
        side_profiles = bloom_prefilter(
            profiles.selectExpr(f"set_key AS {side}", *columns), pair_keys, col(side)
        )
        pairs = lookup_join(pairs, side_profiles, [side], ["a", "b"], hot=hot_keys)
    intersection_size = "size(array_intersect(a_shared, b_shared))"
    is_similar = f"{100 + similarity.percent}L * {intersection_size} >= {similarity.percent}L * (a_size + b_size)"
    prefix_filters = [
        f"size(array_intersect(a_{prefix}, b_{prefix})) > 0" for prefix in prefix_cols
    ]
    return materialize(
        pairs.where(" AND ".join([*prefix_filters, is_similar])).select("a", "b")
    )


def _with_component(sets: DataFrame, components: DataFrame) -> DataFrame:
    joined = sets.join(
        components.withColumnRenamed("node", "set_key"), "set_key", "left"
    )
    return joined.withColumn("component", coalesce("component", "set_key"))
