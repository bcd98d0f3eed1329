"""Semi and anti joins of wide rows to a key set of any size, without shuffling all rows or broadcasting all keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, pmod, xxhash64

from starloft.session import get_broadcast_threshold
from starloft.sources.scratch import materialize

# Estimated size of one key column value in a broadcast hash table.
_BYTES_PER_VALUE = 32
# Caps the bitmap at 8 MB. As it fills up, more false positives reach the exact join.
_BITS = 1 << 26
_WORDS_PER_BLOCK = 16


def can_broadcast_keys(keys_df: DataFrame, count: int) -> bool:
    """Return whether `count` keys can be broadcast. Spark severely underestimates one column of a wide table."""
    return count * len(keys_df.columns) * _BYTES_PER_VALUE <= get_broadcast_threshold(
        keys_df.sparkSession
    )


class KeySet:
    """A set of `count` keys backed by a materialized table. Null keys never match.

    Small sets are broadcast. Larger sets broadcast only a bitmap of key hashes (a single-hash Bloom filter), and
    only the rows that pass the filter are joined.
    """

    def __init__(self, keys_df: DataFrame, count: int):
        self._schema = keys_df.schema
        self._bitmap = (
            None if can_broadcast_keys(keys_df, count) else self._bitmap_of(keys_df)
        )
        self._keys = keys_df.hint("broadcast" if self._bitmap is None else "merge")

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        candidates_df = df if self._bitmap is None else self._sifted(df, hit=True)
        return candidates_df.join(self._keys, self._schema.names, "left_semi")

    def others(self, df: DataFrame, cluster_by: str) -> DataFrame:
        """Return the unmatched rows. Only bitmap hits are shuffled, and those are reclustered by `cluster_by`."""
        if self._bitmap is None:
            return df.join(self._keys, self._schema.names, "left_anti")
        false_positives_df = self._sifted(df, hit=True).join(
            self._keys, self._schema.names, "left_anti"
        )
        return false_positives_df.hint("rebalance", cluster_by).unionByName(
            self._sifted(df, hit=False)
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        key_hash = xxhash64(
            *[col(field.name).try_cast(field.dataType) for field in self._schema]
        )
        index_exprs = {
            "_block": f"_at DIV {64 * _WORDS_PER_BLOCK}",
            "_word": f"int(_at DIV 64 % {_WORDS_PER_BLOCK})",
        }
        hashed_df = df.withColumn("_at", pmod(key_hash, lit(_BITS)).cast("int"))
        return hashed_df.withColumns(
            {name: F.expr(expr) for name, expr in index_exprs.items()}
        )

    def _bitmap_of(self, keys_df: DataFrame) -> DataFrame:
        words = [
            F.expr(f"bit_or(if(_word = {i}, shiftleft(1L, _at % 64), 0L))")
            for i in range(_WORDS_PER_BLOCK)
        ]
        blocks = self._placed(keys_df).repartition("_block").groupBy("_block")
        return materialize(blocks.agg(array(*words).alias("_words")))

    def _sifted(self, df: DataFrame, hit: bool) -> DataFrame:
        joined_df = self._placed(df).join(broadcast(self._bitmap), "_block", "left")
        return joined_df.where(
            f"coalesce(bit_get(_words[_word], _at % 64), 0) = {int(hit)}"
        ).select(df.columns)
