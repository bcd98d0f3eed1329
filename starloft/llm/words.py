"""Vectorized splitting and hashing of text batches within a task, without creating a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A batch's intermediate arrays use about 25 times as much memory as its texts.
BATCH_BYTES = 3 * 1024 * 1024

_GAP, _LETTER, _MARK = range(3)
_HASH_BASE = 0x9E3779B97F4A7C15


def build_byte_classes(letters: str, punctuation: str = "") -> np.ndarray:
    """Build the byte class lookup table for `split_words`.

    A word is either a run of `letters` and non-ASCII characters, or a single character from `punctuation`.
    """
    byte_classes = np.full(256, _GAP, np.uint8)
    byte_classes[[*letters.encode(), *range(128, 256)]] = _LETTER
    byte_classes[list(punctuation.encode())] = _MARK
    return byte_classes


WHITESPACE_SPLIT_CLASSES = build_byte_classes(
    "".join(chr(code) for code in range(128) if chr(code) not in whitespace)
)
ALPHANUMERIC = ascii_letters + digits


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield the texts in order, in batches of at most `BATCH_BYTES` plus one text. Nulls become empty strings."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    boundaries = [0, *(np.flatnonzero(np.diff(ends // BATCH_BYTES)) + 1), len(texts)]
    return (
        texts[start:end].fill_null("").cast(pa.string())
        for start, end in pairwise(boundaries)
    )


def replace_symbols_with_spaces(texts: pa.Array) -> pa.Array:
    """Replace every non-ASCII character that isn't a letter, combining mark or number with a space."""
    return pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the offsets of consecutive groups."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def build_list_array(
    values: np.ndarray | pa.Array, group_ids: np.ndarray, count: int
) -> pa.ListArray:
    """Group `values` into `count` lists by `group_ids`, which must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(count + 1, dtype=group_ids.dtype)), values
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch. Context-independent operations run once per vocabulary entry."""

    # The distinct words, and the vocabulary index of each occurrence.
    vocabulary: pa.Array
    codes: np.ndarray
    # Text i contains the occurrences in [offsets[i], offsets[i + 1]).
    offsets: np.ndarray
    # The batch's bytes, and the byte offsets of each text and each occurrence.
    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def at(
        cls,
        data: np.ndarray,
        text_starts: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> "Words":
        """Build `Words` from byte ranges, which must be sorted and non-overlapping."""
        boundaries = np.append(
            np.stack([starts, ends], axis=1, dtype=np.int32), np.int32(len(data))
        )
        words_and_gaps = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        offsets = np.searchsorted(starts, text_starts)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets,
            data,
            text_starts,
            starts,
            ends,
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each occurrence."""
        return offsets_to_group_ids(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def character_ranges(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of each span from occurrence `first` to `last`, in code points within its text."""
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        text_starts = self.text_starts[
            np.searchsorted(self.offsets, first, "right") - 1
        ]
        byte_offsets = text_starts, self.starts[first], self.ends[last]
        origin, start, end = (
            offset - np.searchsorted(continuations, offset) for offset in byte_offsets
        )
        return (start - origin).astype(np.int32), (end - origin).astype(np.int32)


def split_words(
    texts: pa.Array, byte_classes: np.ndarray = WHITESPACE_SPLIT_CLASSES
) -> Words:
    data, text_starts = text_bytes(texts)
    classes = np.frombuffer(data.tobytes().translate(byte_classes.tobytes()), np.uint8)
    is_letter = classes == _LETTER
    in_word = classes != _GAP
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(is_letter[:-1] & is_letter[1:])
    is_boundary[text_starts] = True
    return Words.at(
        data,
        text_starts,
        np.flatnonzero(in_word & is_boundary[:-1]),
        np.flatnonzero(in_word & is_boundary[1:]) + 1,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class RollingHash:
    """Karp-Rabin hashes for arbitrary ranges of a sequence of 64-bit values, each computed from two prefix sums."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(values), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(values.view(np.uint64) * powers)]
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hashes of the ranges [`starts`, `ends`) as signed integers."""
        return splitmix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        ).view(np.int64)
