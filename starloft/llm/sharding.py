"""Assign rows to shards with a consistent hashing lookup table, as in Eisenbud et al., "Maglev" (2016).

Each shard has a preference order over the table's slots, derived only from its name. Shards claim their next
preferred free slot in round-robin order. Slot counts differ by at most one across shards, and adding or removing a
shard moves few rows between the others.
"""

from collections.abc import Sequence
from itertools import cycle, islice
from math import ceil, isqrt

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from starloft.llm.frames import restore_columns, stash_columns
from starloft.session import get_shuffle_partitions
from starloft.sources.literals import create_literal_df

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 1 << 22


def build_lookup_table(shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> list[str]:
    """Build the slot-to-shard lookup table. The result does not depend on the order of `shards`.

    `slots` must be prime so that every stride visits all slots, and should be at least 100 times the shard count.
    """
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % divisor == 0 for divisor in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}, not {slots}")
    if not 0 < len(shards) == len(set(shards)) <= slots:
        raise ValueError(
            f"There must be between 1 and {slots} shards, all with different names"
        )
    next_slot = {
        shard: xxhash.xxh64_intdigest(shard.encode(), seed=1) % slots
        for shard in shards
    }
    strides = {
        shard: xxhash.xxh64_intdigest(shard.encode(), seed=2) % (slots - 1) + 1
        for shard in shards
    }
    table = [None] * slots
    for shard in islice(cycle(sorted(shards)), slots):
        while table[next_slot[shard]] is not None:
            next_slot[shard] = (next_slot[shard] + strides[shard]) % slots
        table[next_slot[shard]] = shard
    return table


def assign_shards(
    docs: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add or replace the `slot` and `shard` columns without a shuffle.

    The slot depends only on the key cast to a string, so rows with equal keys go to the same shard regardless of the
    column's type. This includes duplicate rows and null keys. All other columns are ignored.
    """
    table = pa.table(
        {
            "slot": pa.array(range(slots), pa.int32()),
            "shard": build_lookup_table(shards, slots),
        }
    )
    slot = pmod(xxhash64(col(key).cast("string")), lit(slots)).cast("int")
    sharded_docs = stash_columns(docs, slot.alias("slot")).join(
        broadcast(docs.sparkSession.createDataFrame(table)), "slot"
    )
    return restore_columns(sharded_docs, "slot", "shard")


def write_shards(
    sharded_docs: DataFrame, path: str, id_col: str = "doc_id"
) -> DataFrame:
    """Write the output of `assign_shards` to a new path as Parquet, partitioned by shard, and read it back.

    Each shard is salted across tasks in proportion to its row count, so a skewed key does not cause a straggler.
    """
    spark = sharded_docs.sparkSession
    shard_sizes = dict(sharded_docs.groupBy("shard").count().collect())
    rows_per_partition = sum(shard_sizes.values()) / get_shuffle_partitions(spark)
    partition_counts = [
        (shard, ceil(size / rows_per_partition)) for shard, size in shard_sizes.items()
    ]
    df = stash_columns(sharded_docs, "shard", xxhash64(id_col).alias("place"))
    df = df.join(
        broadcast(
            create_literal_df(spark, partition_counts, "shard string, parts int")
        ),
        "shard",
    )
    rebalanced = df.withColumn("part", pmod("place", "parts")).hint(
        "rebalance", "shard", "part"
    )
    restore_columns(rebalanced).write.partitionBy("shard").parquet(path)
    return spark.read.schema(sharded_docs.schema).parquet(path)
