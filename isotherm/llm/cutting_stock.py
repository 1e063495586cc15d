"""The configuration linear program (LP) for bin packing with few distinct item sizes.

A configuration specifies how many items of each size share one bin. The LP minimizes the number of bins needed to
meet all demands. There are too many configurations to enumerate, so the simplex method uses column generation with
a knapsack subproblem (Gilmore and Gomory, 1961). Runtime depends on the sizes and the capacity, not on the demands.
"""

import numpy as np

# Stop once the relative optimality gap in the bin count is at most this value.
TOLERANCE = 1e-4
PIVOTS_PER_SIZE = 40


def solve_cutting_stock_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, float]]:
    """Solve the LP relaxation and return one ``(configuration, fractional bin count)`` pair per item size."""
    basis = np.diag(capacity // sizes)
    # Update the inverse incrementally: a multithreaded factorization can deadlock in a process that has forked a JVM.
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Equal demands tie in every ratio test, so perturb them slightly to prevent cycling.
    perturbed_demands = demands * (1 + 1e-7 * np.sqrt(np.arange(len(sizes))))
    lower_bound = perturbed_demands @ sizes / capacity
    for _ in range(PIVOTS_PER_SIZE * len(sizes)):
        bin_counts = basis_inverse @ perturbed_demands
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_unbounded_knapsack(sizes, dual_prices, capacity)
        lower_bound = max(lower_bound, bin_counts.sum() / (dual_prices @ entering))
        if bin_counts.sum() <= lower_bound * (1 + TOLERANCE):
            break
        direction = basis_inverse @ entering
        candidate_rows = np.flatnonzero(direction > 1e-7)
        leaving = candidate_rows[
            np.argmin(bin_counts[candidate_rows] / direction[candidate_rows])
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving], basis[:, leaving] = pivot_row, entering
    return list(zip(basis.T, (basis_inverse @ demands).clip(0)))


def _solve_unbounded_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the optimal item counts. Capacities that differ by less than the smallest size are solved as a batch."""
    # The first half of the DP table represents negative capacities, which are infeasible.
    best_value = np.concatenate([np.full(capacity, -np.inf), np.zeros(capacity + 1)])
    last_item = np.zeros(capacity + 1, int)
    min_size = sizes.min()
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        candidate_values = best_value[capacity + capacities[:, None] - sizes] + prices
        last_item[capacities] = candidate_values.argmax(axis=1)
        best_value[capacity + capacities] = candidate_values.max(axis=1).clip(0)

    counts = np.zeros(len(sizes), int)
    remaining = capacity
    while best_value[capacity + remaining] > 0:
        counts[last_item[remaining]] += 1
        remaining -= sizes[last_item[remaining]]
    return counts
