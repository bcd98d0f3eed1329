"""Test the vectorized text helpers against pure Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloft.llm.words import (
    ALPHANUMERIC,
    BATCH_BYTES,
    RollingHash,
    build_byte_classes,
    iter_text_batches,
    split_words,
)

TEXTS = st.lists(st.text("ab \n\t.é📦\0\x1c", max_size=12), min_size=1, max_size=6)


@settings(database=None, deadline=None)
@given(TEXTS, st.booleans())
def test_split_words_matches_regex_tokens_and_offsets(texts, with_punctuation):
    pattern = r"[abé📦]+|\." if with_punctuation else r"[^\x20\x09-\x0D]+"
    batch = pa.array(["cut off", *texts])[1:]
    words = (
        split_words(batch, build_byte_classes(ALPHANUMERIC, "."))
        if with_punctuation
        else split_words(batch)
    )
    indices = np.arange(len(words.codes))
    actual = zip(
        words.owners(),
        words.vocabulary.take(words.codes).to_pylist(),
        *words.character_ranges(indices, indices)
    )
    assert list(actual) == [
        (n, m[0], *m.span())
        for n, text in enumerate(texts)
        for m in re.finditer(pattern, text)
    ]


def test_rolling_hashes_match_iff_slices_are_equal():
    values = np.random.default_rng(0).integers(1, 1 << 63, 2)[
        np.random.default_rng(1).integers(0, 2, 60)
    ]
    starts, ends = np.triu_indices(len(values) + 1, 1)
    slices = [tuple(values[start:end]) for start, end in zip(starts, ends, strict=True)]
    hashes = RollingHash(values).of(starts, ends)
    assert (
        len(set(slices))
        == len(set(hashes))
        == len(set(zip(slices, hashes, strict=True)))
    )


def test_batches_are_size_bounded_and_preserve_all_text():
    texts = ["x" * (BATCH_BYTES // 3)] * 7 + [None, "y" * 2 * BATCH_BYTES, "z"]
    batches = [batch.to_pylist() for batch in iter_text_batches(pa.array(texts))]
    assert sum(batches, []) == [text or "" for text in texts]
    assert all(sum(map(len, batch[1:])) <= BATCH_BYTES for batch in batches)
