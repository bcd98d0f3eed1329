"""A blocked Bloom filter over 64-bit hashes, built by an aggregation.

A hash picks one block of eight 32-bit lanes and sets one bit in each, so a lookup touches a single cache line. Its
low 40 bits choose the bits, and those above choose the block.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
)

from starloft.sources.scratch import materialize

DEFAULT_MAX_BYTES = 32 * 1024 * 1024

_LANES = range(8)
_BLOCK_BYTES = 32
_BLOCK_SHIFT = 40


@dataclass(frozen=True)
class BloomFilter:
    """`blocks` has a row for each of the `size` blocks in which a bit is set."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Column,
        bits_per_key: int,
        max_bytes: int = DEFAULT_MAX_BYTES,
    ) -> "BloomFilter":
        """A filter of the rows' hashes. It never outgrows `max_bytes`; beyond that it only lets more strangers pass."""
        size = max(min(rows.count() * bits_per_key // 8, max_bytes) // _BLOCK_BYTES, 1)
        lanes = struct(
            *[bit_or(_bit_mask(key, lane)).alias(f"lane_{lane}") for lane in _LANES]
        )
        return cls(
            materialize(
                rows.groupBy(_block(key, size).alias("_block")).agg(
                    lanes.alias("_lanes")
                )
            ),
            size,
        )

    def mark(self, rows: DataFrame, key: Column, name: str) -> DataFrame:
        """Add a column that is true for every row whose hash is in the filter, and for few others."""
        found = rows.join(
            broadcast(self.blocks), _block(key, self.size) == col("_block"), "left"
        )
        bits_set = [
            col(f"_lanes.lane_{lane}").bitwiseAND(_bit_mask(key, lane)) != 0
            for lane in _LANES
        ]
        return found.withColumn(name, reduce(and_, bits_set).eqNullSafe(True)).drop(
            "_block", "_lanes"
        )

    def to_array(self) -> np.ndarray:
        """The filter in the form that `possible_members` takes, for use inside tasks."""
        numbers, *lanes = self.blocks.select("_block", "_lanes.*").toArrow().columns
        blocks = np.zeros((self.size, len(_LANES)), np.int32)
        blocks[numbers.to_numpy()] = np.column_stack(
            [lane.to_numpy() for lane in lanes]
        )
        return blocks


def bloom_prefilter(
    rows: DataFrame, members: DataFrame, key: Column, bits_per_key: int = 16
) -> DataFrame:
    """The rows whose hash one of the members has, and a few others. This spares a join the shuffle of the rest."""
    marked = BloomFilter.of(members, key, bits_per_key).mark(rows, key, "_possible")
    return marked.where("_possible").drop("_possible")


def probe_bloom_filter(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The positions of the hashes that pass the filter."""
    places = np.arange(len(keys))
    numbers = (keys.view(np.uint64) >> _BLOCK_SHIFT).astype(np.int32) % len(blocks)
    for lane in _LANES:
        passed = np.flatnonzero(blocks[numbers, lane] >> (keys >> 5 * lane & 31) & 1)
        places = places[passed]
        numbers = numbers[passed]
        keys = keys[passed]
    return places


def _block(key: Column, size: int) -> Column:
    return shiftrightunsigned(key, _BLOCK_SHIFT) % size


def _bit_mask(key: Column, lane: int) -> Column:
    return call_function(
        "shiftleft", lit(1), shiftright(key, 5 * lane).bitwiseAND(31).cast("int")
    )
