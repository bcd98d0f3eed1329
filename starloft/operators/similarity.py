"""String similarity join: find all pairs within edit distance two without a cross join.

Each string is split into equal segments. Two edits affect at most two segments, so the remaining segments also
occur in any matching string: the same prefix, the same suffix, and the part between the two gaps shifted by at
most one position. These remaining segments form a signature. Only strings that share a signature are compared,
with no false negatives.

A long common substring can put many strings in the same signature bucket. The edits between any two of them must
then be in the gaps, so signatures are refined recursively on the gap contents until each bucket is small or all
of its strings are guaranteed to be within two edits.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, levenshtein, struct

from starloft.operators.skew import lookup_join, tiled_join
from starloft.session import get_shuffle_partitions
from starloft.sources.scratch import materialize, materialize_with_aggregate

MAX_EDITS = 2
# A signature bucket with more strings than this is oversized.
BUCKET_SIZE_THRESHOLD = 32
_NUM_SEGMENTS = 6

# Pairs of (extra length of the matching string, offset of its middle part).
_ALIGNMENTS = [(0, -1), (0, 0), (0, 1), (1, 0), (1, 1), (2, 1)]


def _refine_signatures(
    parts_df: DataFrame, alignments: Sequence[tuple[int, int]]
) -> DataFrame:
    """Emit a refined `signature` for each choice of gaps and alignment, reducing `part` to the two gaps' contents.

    `growth` is how much longer the part is than the one it is matched against, and is fixed once set.
    """
    # Adjacent segments have no middle part to shift.
    variants = dict.fromkeys(
        (first, second, length_diff, shift if second > first + 1 else 0)
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for length_diff, shift in alignments
    )
    variant_structs = ", ".join(
        "({} AS first, {} AS second, {} AS longer, {} AS shift)".format(*variant)
        for variant in variants
    )

    def build_offset_expr(segment: str) -> str:
        return f"int(size * ({segment}) DIV {_NUM_SEGMENTS})"

    def build_substr_expr(start: str, end: str) -> str:
        return f"substr(part, {start} + 1, {end} - ({start}))"

    offsets = [
        "0",
        build_offset_expr("first"),
        f"{build_offset_expr('first + 1')} + shift",
        f"{build_offset_expr('second')} + shift",
    ]
    offsets += [f"{build_offset_expr('second + 1')} + longer", "length(part)"]
    prefix, first_gap, middle, second_gap, suffix = map(
        build_substr_expr, offsets, offsets[1:]
    )
    # Each string explodes into about 100 signatures, which Spark doesn't account for when sizing tasks.
    parts_df = parts_df.repartition(
        get_shuffle_partitions(parts_df.sparkSession), "signature", "text"
    )
    exploded_df = parts_df.selectExpr(
        "*", f"inline(array({variant_structs}))"
    ).withColumn("size", expr("length(part) - longer"))
    return exploded_df.where(
        f"size >= 0 AND coalesce(growth, longer) = longer AND {offsets[1]} <= {offsets[2]}"
    ).selectExpr(
        f"xxhash64(signature, size, first, second, {prefix}, {middle}, {suffix}) AS signature",
        *(
            "block",
            "text",
            f"concat({first_gap}, {second_gap}) AS part",
            "longer AS growth",
        ),
    )


def candidate_pairs(
    texts_df: DataFrame, bucket_threshold: int = BUCKET_SIZE_THRESHOLD
) -> DataFrame:
    """Generate (`block`, `text_a`, `text_b`) candidates covering every match among distinct (`block`, `text`) rows."""
    index_df = probe_df = texts_df.selectExpr(
        "xxhash64(block) AS signature", "*", "text AS part", "int(NULL) AS growth"
    )
    candidate_dfs = []
    while True:
        index_df, probe_df = _refine_signatures(index_df, [(0, 0)]), _refine_signatures(
            probe_df, _ALIGNMENTS
        )
        buckets_df = index_df.groupBy("signature").agg(
            count("*").alias("texts"), F.max(length("part")).alias("rest")
        )
        bucket_counts = expr(f"array(count(1), count_if(rest > {MAX_EDITS}))")
        oversized_df, (num_oversized, num_splittable) = materialize_with_aggregate(
            buckets_df.where(col("texts") > bucket_threshold), bucket_counts
        )
        if not num_oversized:
            return reduce(
                DataFrame.union, candidate_dfs, _join_candidates(index_df, probe_df)
            )

        index_df, probe_df = (
            lookup_join(df, oversized_df, ["signature"], ["text"], "left")
            for df in (index_df, probe_df)
        )
        candidate_dfs.append(
            _join_candidates(
                index_df.where("rest IS NULL"), probe_df.where("rest IS NULL")
            )
        )
        index_df, probe_df = (
            materialize(df.where("rest IS NOT NULL").distinct())
            for df in (index_df, probe_df)
        )
        if num_splittable < num_oversized:
            candidate_dfs.append(
                _join_candidates(
                    *[
                        df.where(col("rest") <= MAX_EDITS)
                        for df in (index_df, probe_df)
                    ],
                    in_tiles=True,
                )
            )
        index_df, probe_df = (
            df.where(col("rest") > MAX_EDITS) for df in (index_df, probe_df)
        )


def _join_candidates(
    index_df: DataFrame, probe_df: DataFrame, in_tiles: bool = False
) -> DataFrame:
    keys = ["signature", "block"]
    left = index_df.selectExpr(*keys, "text AS text_a")
    right = probe_df.selectExpr(*keys, "text AS text_b")
    pairs_df = (
        tiled_join(left, right, keys, ["text_a"], ["text_b"])
        if in_tiles
        else left.hint("merge").join(right, keys)
    )
    return pairs_df.where("length(text_a) < length(text_b) OR text_a <= text_b").select(
        "block", "text_a", "text_b"
    )


def similar_pairs(
    df: DataFrame,
    key: str,
    text_col: str,
    blocking_cols: Sequence[str],
    bucket_threshold: int = BUCKET_SIZE_THRESHOLD,
) -> DataFrame:
    """Return all pairs `key_a` < `key_b` with equal blocking columns and a Levenshtein `distance` of at most two.

    The distance counts code point insertions, deletions and substitutions. Strings are deduplicated before
    matching. Rows with a null key, text or blocking column are excluded.
    """
    non_null_df = df.dropna(subset=[key, text_col, *blocking_cols])
    df = materialize(
        non_null_df.select(struct(*blocking_cols), key, text_col).toDF(
            "block", "key", "text"
        )
    )
    shared_blocks_df = df.groupBy("block").count().where("count > 1").drop("count")
    texts_df = materialize(
        lookup_join(df, shared_blocks_df, ["block"], ["key"])
        .select("block", "text")
        .distinct()
    )

    scored_df = candidate_pairs(texts_df, bucket_threshold).withColumn(
        "distance", levenshtein("text_a", "text_b", MAX_EDITS)
    )
    matches_df = scored_df.where("distance >= 0").distinct()
    for side in "ab":
        keys_df = df.selectExpr("block", f"text AS text_{side}", f"key AS {side}")
        matches_df = tiled_join(
            materialize(matches_df),
            keys_df,
            ["block", f"text_{side}"],
            matches_df.columns,
            [side],
        )
    pairs_df = matches_df.where("distance > 0 OR a < b")
    return pairs_df.selectExpr(
        "least(a, b) AS key_a", "greatest(a, b) AS key_b", "block.*", "distance"
    )
