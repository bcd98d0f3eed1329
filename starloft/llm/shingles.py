"""Executor-side UDFs for the Jaccard join: shingle hashing and bitmap signatures of sets."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from starloft.llm.frames import apply_text_udf
from starloft.llm.words import (
    RollingHash,
    build_list_array,
    split_words,
    build_struct_array,
)


def shingle_set(width: int) -> Column:
    """Return a struct of `shingles` (sorted, distinct word n-gram hashes of `text`) and `set_key` (the set's hash)."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts))
        text_indices = words.owners()
        positions = np.arange(len(words.codes))
        text_ends = words.offsets[text_indices + 1]
        starts = np.flatnonzero(
            (positions + width <= text_ends)
            | (positions == words.offsets[text_indices])
        )
        ends = np.minimum(starts + width, text_ends[starts])
        text_indices = text_indices[starts]
        hashes = RollingHash(words.hashes()).of(starts, ends)
        for start, end in pairwise(np.searchsorted(starts, words.offsets).tolist()):
            hashes[start:end].sort()
        is_first = (np.diff(text_indices, prepend=-1) != 0) | (
            np.diff(hashes, prepend=0) != 0
        )
        shingles = build_list_array(
            hashes[is_first], text_indices[is_first], len(texts)
        )
        prefix_sums = np.concatenate([[0], np.cumsum(hashes[is_first])])
        return build_struct_array(
            set_key=np.diff(prefix_sums[shingles.offsets.to_numpy()]), shingles=shingles
        )

    return apply_text_udf(compute_shingles, "set_key long, shingles array<long>")


def bitmap(hashes: Column, num_longs: int, bitwise_op: np.ufunc) -> Column:
    """Build a bitmap of `num_longs` longs where each hash sets (`np.bitwise_or`) or flips (`np.bitwise_xor`) a bit."""

    def compute_bitmaps(hash_lists: pa.Array) -> pa.Array:
        values = hash_lists.flatten().to_numpy()
        bits = np.zeros(len(hash_lists) * num_longs, np.int64)
        bitwise_op.at(
            bits,
            pc.list_parent_indices(hash_lists).to_numpy() * num_longs
            + (values >> 6) % num_longs,
            1 << (values & 63),
        )
        return pa.ListArray.from_arrays(
            np.arange(len(hash_lists) + 1) * num_longs, bits
        )

    return arrow_udf(compute_bitmaps, "array<long>")(hashes)
