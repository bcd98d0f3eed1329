"""Greedy string tiling with running Karp-Rabin matching, based on Wise (1993)."""

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from starloft.llm.words import RollingHash


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


class _TokenSequence:
    """Tokens at ascending, possibly non-contiguous positions, with a mask of those already covered by a tile."""

    def __init__(self, tokens: np.ndarray, positions: np.ndarray):
        self.tokens, self.positions = tokens, positions
        self.marked = np.zeros(len(tokens), bool)
        self._hashes = RollingHash(tokens)

    def free_runs(self, length: int) -> tuple[list[int], list[int]]:
        """Return the start indices and hashes of all unmarked, contiguous runs of the given length."""
        starts = np.arange(len(self.tokens) - length + 1)
        marked_cumsum = np.concatenate([[0], np.cumsum(self.marked)])
        is_contiguous = (
            self.positions[starts + length - 1] - self.positions[starts] == length - 1
        )
        starts = starts[
            is_contiguous & (marked_cumsum[starts + length] == marked_cumsum[starts])
        ]
        return starts.tolist(), self._hashes.of(starts, starts + length).tolist()

    def is_free(self, start: int, length: int) -> bool:
        """Check whether a previously unmarked run is still unmarked.

        Existing tiles are at least as long as the run, so any overlapping tile covers one of its endpoints.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def greedy_tiles(
    item: np.ndarray, text: np.ndarray, text_positions: np.ndarray, min_len: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common run of unmarked tokens, down to `min_len` tokens.

    Ties go to the earliest run in the item, paired with its earliest match in the text. The text may consist of
    excerpts: `text_positions` holds the original position of each of its tokens.
    """
    item_seq = _TokenSequence(item, np.arange(len(item)))
    text_seq = _TokenSequence(text, text_positions)

    def has_no_match(length: int) -> bool:
        return set(item_seq.free_runs(length)[1]).isdisjoint(
            text_seq.free_runs(length)[1]
        )

    tiles, max_len = [], min(len(item), len(text))
    while (
        length := min_len
        - 1
        + bisect_left(range(min_len, max_len + 1), True, key=has_no_match)
    ) >= min_len:
        starts_by_hash = defaultdict(deque)
        for start, run_hash in zip(*text_seq.free_runs(length), strict=True):
            starts_by_hash[run_hash].append(start)
        for item_idx, run_hash in zip(*item_seq.free_runs(length), strict=True):
            while starts_by_hash[run_hash] and item_seq.is_free(item_idx, length):
                text_idx = starts_by_hash[run_hash].popleft()
                if (
                    text_seq.is_free(text_idx, length)
                    and (
                        item[item_idx : item_idx + length]
                        == text[text_idx : text_idx + length]
                    ).all()
                ):
                    item_seq.marked[item_idx : item_idx + length] = text_seq.marked[
                        text_idx : text_idx + length
                    ] = True
                    tiles.append(Tile(item_idx, int(text_positions[text_idx]), length))
        max_len = min(length - 1, int((~item_seq.marked).sum()))
    return tiles
