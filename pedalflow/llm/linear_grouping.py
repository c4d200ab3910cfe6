"""Bin packing of one shard's lengths by linear grouping (Fernandez de la Vega and Lueker, 1981).

Large lengths are sorted, split into equal-size groups and rounded up to their group's maximum. With so few
distinct sizes, choosing the optimal *configurations* (ways to fill a bin) is a small linear program. The
original items then replace the rounded ones, and small items fill the remaining space by best fit.
"""

from bisect import bisect_left, insort

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pedalflow.llm.arrays import lengths_to_offsets

GROUPS = 256
# An item is large if at most this many items of its length fit in a bin.
LARGE_PER_BIN = 3
_TOLERANCE = 1e-9


def pack_lengths(
    lengths: np.ndarray, capacity: int, groups: int = GROUPS
) -> np.ndarray:
    """Return the zero-based bin index of each item. Items of equal length are placed in input order."""
    order = np.argsort(-lengths, kind="stable")
    # Exclude items that fill a whole bin from the LP, since they would only use up groups.
    large_items = order[
        (lengths[order] * (LARGE_PER_BIN + 1) > capacity) & (lengths[order] < capacity)
    ]
    bins = np.full(len(lengths), -1)
    if len(large_items):
        sizes, demand = round_up_sizes(lengths[large_items], groups)
        configurations, multiplicities = solve_configuration_lp(sizes, demand, capacity)
        # Round the LP solution down; the few leftover items are packed along with the small ones.
        bin_configurations = np.repeat(
            configurations, np.floor(multiplicities + 1e-4).astype(int), axis=1
        )
        for offset, counts_per_bin in zip(
            lengths_to_offsets(demand), bin_configurations
        ):
            bin_ids = np.repeat(np.arange(len(counts_per_bin)), counts_per_bin)
            bins[large_items[offset : offset + len(bin_ids)]] = bin_ids
    _pack_best_fit(lengths, order[bins[order] < 0], bins, capacity)
    return bins


def round_up_sizes(
    descending_lengths: np.ndarray, groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round lengths up to their group's maximum and return the distinct sizes, descending, with their counts."""
    group_size = -(-len(descending_lengths) // groups)
    rounded = descending_lengths[
        np.arange(len(descending_lengths)) // group_size * group_size
    ]
    sizes, demand = np.unique(rounded, return_counts=True)
    return sizes[::-1], demand[::-1]


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, ...]:
    """Return the configurations (columns of counts per size) and multiplicities that minimize the bin count.

    Uses the simplex method with knapsack-based column generation (Gilmore and Gomory, 1961).
    """
    basis = np.diag(capacity // sizes).astype(np.int8)
    basis_inverse = np.diag(1 / np.diag(basis))
    # Perturb the demands slightly: equal demands tie in the ratio test, which could make the simplex method cycle.
    multiplicities = basis_inverse @ (
        demand + np.random.default_rng(0).uniform(0, 1e-6, len(sizes))
    )
    while True:
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + 1e-7:
            return basis, multiplicities.clip(min=0)
        direction = basis_inverse @ entering
        leaving_candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = leaving_candidates[
            np.argmin(
                multiplicities[leaving_candidates] / direction[leaving_candidates]
            )
        ]
        pivot_update = direction / direction[leaving]
        pivot_update[leaving] -= 1 / direction[leaving]
        basis_inverse -= np.outer(pivot_update, basis_inverse[leaving])
        multiplicities -= pivot_update * multiplicities[leaving]
        basis[:, leaving] = entering


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the item counts per size that maximize the total price within one bin's capacity."""
    # best_values[n][c] is the maximum total price of at most n items within capacity c.
    best_values = [np.zeros(capacity + 1)]
    # A size is dominated unless its price exceeds that of every smaller size.
    non_dominated = np.flatnonzero(
        prices > np.append(np.maximum.accumulate(prices[::-1])[-2::-1], 0)
    )
    for _ in range(capacity // sizes[-1] - 1):
        shifted = sliding_window_view(
            np.append(np.full(capacity, -np.inf), best_values[-1]), capacity + 1
        )
        best_values.append(
            (
                shifted[capacity - sizes[non_dominated]] + prices[non_dominated, None]
            ).max(axis=0, initial=0)
        )
    counts = np.zeros(len(sizes), np.int8)
    free_space = capacity
    for subproblem_values in reversed(best_values):
        totals = np.where(
            (sizes <= free_space) & (prices > 0),
            prices + subproblem_values[free_space - sizes],
            0,
        )
        if totals.max() > 0:
            counts[totals.argmax()] += 1
            free_space -= sizes[totals.argmax()]
    return counts


def _pack_best_fit(
    lengths: np.ndarray, items: np.ndarray, bins: np.ndarray, capacity: int
) -> None:
    """Assign each item in order to the fullest bin it fits in, or to a new bin. Updates ``bins`` in place."""
    loads = np.bincount(bins[bins >= 0], lengths[bins >= 0]).astype(int).tolist()
    open_bins = sorted((capacity - load, bin_id) for bin_id, load in enumerate(loads))
    bin_count = len(loads)
    for item, length in zip(items.tolist(), lengths[items].tolist()):
        index = bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(index) if index < len(open_bins) else (capacity, bin_count)
        )
        bins[item], bin_count = bin_id, max(bin_count, bin_id + 1)
        insort(open_bins, (free_space - length, bin_id))
