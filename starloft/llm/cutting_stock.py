"""Bin packing from a histogram of piece sizes, using column generation (Gilmore and Gomory, 1961).

A pattern is one way to fill a bin. A linear program chooses how often to use each pattern to meet demand. There are
too many patterns to enumerate, so each simplex iteration solves a knapsack problem to find the best one at the current
dual prices. Runtime depends on the bin capacity, not on the number of pieces.
"""

from collections import Counter

import numpy as np

# Stop once the bin count is provably within this relative gap of the optimum, or after this many pivots per size.
_OPTIMALITY_GAP = 1e-3
_PIVOTS_PER_SIZE = 20

Pattern = tuple[int, ...]


def plan_patterns(demand: np.ndarray) -> Counter[Pattern]:
    """Return the bin count per pattern needed to pack exactly `demand[size]` pieces of each size >= 1.

    The last index of `demand` is the bin capacity. The LP solution is rounded down, and the few remaining pieces are
    packed with best-fit decreasing.
    """
    remaining = demand.astype(np.int64)
    plan = Counter()
    for pattern, usage in solve_relaxation(demand):
        size_counts = np.bincount(pattern, minlength=len(demand))
        num_bins = min(
            int(usage + 1e-6),
            *(remaining[size_counts > 0] // size_counts[size_counts > 0]).tolist()
        )
        plan[pattern] += num_bins
        remaining -= num_bins * size_counts

    bins, free_space = [], []
    for size in np.repeat(np.arange(len(remaining)), remaining)[::-1].tolist():
        candidate_bins = [
            index for index, free in enumerate(free_space) if free >= size
        ]
        if not candidate_bins:
            bins.append(())
            free_space.append(len(demand) - 1)
        best_bin = min(candidate_bins, key=free_space.__getitem__, default=-1)
        bins[best_bin] += (size,)
        free_space[best_bin] -= size
    return plan + Counter(bins)


def solve_relaxation(demand: np.ndarray) -> list[tuple[Pattern, float]]:
    """Solve the LP relaxation with the revised simplex method, returning (pattern, fractional bin count) pairs."""
    capacity = len(demand) - 1
    sizes = np.flatnonzero(demand)
    basis = [(size,) * (capacity // size) for size in sizes.tolist()]
    basis_inverse = np.diag(1 / (capacity // sizes))
    usage = basis_inverse @ demand[sizes]
    lower_bound = sizes @ demand[sizes] / capacity
    dual_prices = np.zeros(capacity + 1)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices[sizes] = basis_inverse.sum(axis=0)
        pattern = find_best_pattern(dual_prices)
        # Scaling the prices so no pattern's value exceeds 1 makes them dual feasible, which gives a lower bound.
        lower_bound = max(lower_bound, usage.sum() / dual_prices[list(pattern)].sum())
        if usage.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        direction = basis_inverse[:, np.searchsorted(sizes, pattern)].sum(axis=1)
        ratios = np.divide(
            usage, direction, out=np.full(len(sizes), np.inf), where=direction > 1e-7
        )
        leaving = ratios.argmin()
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        usage = np.maximum(usage - ratios[leaving] * direction, 0)
        basis[leaving], basis_inverse[leaving], usage[leaving] = (
            pattern,
            pivot_row,
            ratios[leaving],
        )
    return list(zip(basis, usage.tolist(), strict=True))


def find_best_pattern(dual_prices: np.ndarray) -> Pattern:
    """Solve the unbounded knapsack for one bin, maximizing total `dual_prices[size]`. Return sizes largest first."""
    best_value = np.zeros(len(dual_prices))
    last_size = [0] * len(dual_prices)
    values = np.maximum(dual_prices, 0)
    for capacity in range(1, len(dual_prices)):
        candidate_values = best_value[:capacity] + values[capacity:0:-1]
        remainder = candidate_values.argmax()
        best_value[capacity], last_size[capacity] = candidate_values[
            remainder
        ], capacity - int(remainder)
    selected_sizes = []
    capacity = len(dual_prices) - 1
    while capacity:
        selected_sizes.append(last_size[capacity])
        capacity -= last_size[capacity]
    return tuple(
        sorted((size for size in selected_sizes if values[size] > 0), reverse=True)
    )
