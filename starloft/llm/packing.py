"""Pack tokenized documents into training sequences with little padding and few splits.

Each document is split into full-length chunks and a shorter remainder. `cutting_stock` needs only the histogram of
chunk lengths to plan how many sequences to build from each combination of lengths. Chunks of each length are then
ranked, and a chunk's rank determines its slot in the plan.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from starloft.llm.cutting_stock import Pattern, plan_patterns
from starloft.llm.frames import passthrough_hash, restore_columns, stash_columns
from starloft.llm.tokens import ID_BYTES
from starloft.session import get_shuffle_partitions
from starloft.sources.literals import create_literal_df
from starloft.sources.scratch import materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class PackingPlan:
    """The number of sequences to build from each pattern. Sizes are in units of `step` tokens, rounded up."""

    step: int
    patterns: Counter[Pattern]

    def places(self) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (size, start rank, exclusive end rank, chunks per sequence, first sequence id) per pattern and size."""
        next_rank, next_sequence_id = Counter(), 0
        for pattern, num_sequences in sorted(self.patterns.items(), reverse=True):
            for size, chunks_per_sequence in Counter(pattern).items():
                yield size, next_rank[size], next_rank[
                    size
                ] + num_sequences * chunks_per_sequence, chunks_per_sequence, next_sequence_id
                next_rank[size] += num_sequences * chunks_per_sequence
            next_sequence_id += num_sequences


def pack_sequences(tokens: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack the output of `tokenize` into one row per `sequence_id`, with unpadded `ids` and chunk metadata in `pieces`."""
    assigned = assign_chunks(*chunk_documents(tokens, capacity))
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = assigned.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def chunk_documents(
    tokens: DataFrame, capacity: int = 2048, step: int = 8, max_padding: float = 0.01
) -> tuple[DataFrame, PackingPlan]:
    """Split the output of `tokenize` into chunks and plan their packing into sequences of at most `capacity` tokens.

    Each chunk has `doc_id`, `start`, `length`, `ids` and `doc_tokens`. Every token of every row belongs to exactly one
    chunk, so duplicate rows are packed once per occurrence. A null `doc_id` is passed through.

    Lengths are rounded up to multiples of `step`, which wastes half a step per document on average. If the plan needs
    more than `max_padding` on top of that, the remainders are split again at multiples of half the capacity, then a
    quarter, and so on.
    """
    if capacity <= 0 or step <= 0 or capacity % step:
        raise ValueError("capacity must be a positive multiple of step")
    docs = materialize(
        tokens.selectExpr("doc_id", "ids", f"length(ids) DIV {ID_BYTES} AS doc_tokens")
    )
    by_remainder = docs.groupBy(col("doc_tokens") % capacity)
    histogram = by_remainder.agg(
        count("*"), expr(f"sum(doc_tokens DIV {capacity})")
    ).collect()

    def build_plan(split_size: int) -> tuple[Counter[Pattern], float]:
        demand = np.zeros(capacity // step + 1, np.int64)
        for remainder, num_docs, num_full_chunks in histogram:
            demand[-1] += num_full_chunks
            demand[split_size // step] += num_docs * (remainder // split_size)
            demand[ceil(remainder % split_size / step)] += num_docs
        demand[0] = 0
        return plan_patterns(demand), np.arange(len(demand)) @ demand * step / capacity

    split_size = capacity
    patterns, min_sequences = build_plan(split_size)
    while (
        patterns.total() > ceil(min_sequences * (1 + max_padding))
        and split_size % (2 * step) == 0
    ):
        split_size //= 2
        patterns, min_sequences = build_plan(split_size)

    in_remainder = f"start >= doc_tokens - doc_tokens % {capacity}"
    starts_expr = f"filter(sequence(0L, doc_tokens - 1, {split_size}L), start -> start % {capacity} = 0 OR {in_remainder})"
    chunks = docs.where("doc_tokens > 0").selectExpr(
        "*", f"explode({starts_expr}) AS start"
    )
    chunks = chunks.withColumn(
        "length",
        expr(
            f"least(doc_tokens - start, if({in_remainder}, {split_size}, {capacity}))"
        ),
    )
    ids_expr = (
        f"substring(ids, int({ID_BYTES} * start + 1), int({ID_BYTES} * length)) AS ids"
    )
    return chunks.selectExpr(
        "doc_id", "start", "length", ids_expr, "doc_tokens"
    ), PackingPlan(step, patterns)


def assign_chunks(chunks: DataFrame, plan: PackingPlan) -> DataFrame:
    """Assign every planned chunk a zero-based `sequence_id` and `offset` within that sequence, leaving no gaps.

    Chunks may have other columns in place of `ids`. Chunks that are equal in every column are interchangeable.
    """
    spark = chunks.sparkSession
    # Salt each size into as many buckets as there are shuffle partitions, so common sizes don't cause skew when ranking.
    salt = pmod(
        xxhash64("doc_id", "start", "doc_tokens"), lit(get_shuffle_partitions(spark))
    ).alias("lane")
    salted = stash_columns(
        chunks, "length", F.ceil(col("length") / plan.step).alias("size"), salt
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("size").orderBy("lane").rowsBetween(*_PRECEDING_FRAME)
    )
    bucket_offsets = (
        salted.groupBy("size", "lane")
        .count()
        .select("size", "lane", zeroifnull(preceding_count).alias("before"))
    )

    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("size", "lane").orderBy(passthrough_hash(salted))
        )
        - 1
    )
    ranked = salted.join(bucket_offsets, ["size", "lane"]).withColumn(
        "rank", col("before") + rank_in_bucket
    )
    rank_ranges = create_literal_df(
        spark,
        plan.places(),
        "size long, from_rank long, to_rank long, each long, first long",
    )
    assigned = ranked.join(broadcast(rank_ranges), "size").where(
        "from_rank <= rank AND rank < to_rank"
    )
    assigned = assigned.withColumn(
        "sequence_id", expr("first + (rank - from_rank) DIV each")
    )
    offset_window = (
        Window.partitionBy("sequence_id")
        .orderBy(desc("size"), "rank")
        .rowsBetween(*_PRECEDING_FRAME)
    )
    return restore_columns(
        assigned, "sequence_id", offset=zeroifnull(F.sum("length").over(offset_window))
    )
