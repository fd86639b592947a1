"""Minimise the sequence count for pieces of a few distinct sizes, using the Gilmore-Gomory (1961) cutting-stock LP.

A configuration specifies how many pieces of each size are packed into one sequence. There are too many to enumerate,
so the simplex method uses column generation: a knapsack finds the best configuration at the current dual prices.
"""

import numpy as np

# Stop when no configuration's value exceeds the cost of a sequence by this much. This bounds the relative optimality gap.
_TOLERANCE = 1e-6


def choose_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (configuration, count) pairs. Counts are rounded down, so a few pieces of each size may remain unpacked."""
    basis = np.diag(capacity // sizes)
    basis_inverse = np.linalg.inv(basis)
    # Equal demands tie in the ratio test and can cause cycling; a small random perturbation breaks the ties.
    solution = basis_inverse @ (
        demand + np.random.default_rng(0).uniform(1e-4, 1e-3, len(sizes))
    )
    while True:
        value, entering = _solve_unbounded_knapsack(
            sizes, basis_inverse.sum(axis=0), capacity
        )
        if value <= 1 + _TOLERANCE:
            break
        direction = basis_inverse @ entering
        ratios = np.divide(
            solution, direction, out=np.full(len(sizes), np.inf), where=direction > 1e-9
        )
        leaving = ratios.argmin()
        pivot_row = basis_inverse[leaving] / direction[leaving]
        solution -= ratios[leaving] * direction
        basis_inverse -= np.outer(direction, pivot_row)
        basis[:, leaving], solution[leaving], basis_inverse[leaving] = (
            entering,
            ratios[leaving],
            pivot_row,
        )

    selected, remaining_demand = [], demand.copy()
    for configuration, fractional_count in zip(basis.T, np.linalg.solve(basis, demand)):
        used = configuration > 0
        count = min(
            int(fractional_count + _TOLERANCE),
            int(np.min(remaining_demand[used] // configuration[used])),
        )
        if count > 0:
            selected.append((configuration, count))
            remaining_demand -= count * configuration
    return selected


def _solve_unbounded_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, np.ndarray]:
    """Return the maximum total price that fits within `capacity`, and the configuration that achieves it."""
    best = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for size_index in np.argsort(sizes).tolist():
        size = int(sizes[size_index])
        price = prices[size_index]
        if price <= best[size] + 1e-12:
            continue
        for start in range(size, capacity + 1, size):
            capacities = slice(start, min(start + size, capacity + 1))
            candidate_values = best[start - size : capacities.stop - size] + price
            last_added[capacities][candidate_values > best[capacities]] = size_index
            np.maximum(best[capacities], candidate_values, out=best[capacities])

    configuration = np.zeros(len(sizes), np.int64)
    remaining_capacity = capacity
    while last_added[remaining_capacity] >= 0:
        configuration[last_added[remaining_capacity]] += 1
        remaining_capacity -= sizes[last_added[remaining_capacity]]
    return prices @ configuration, configuration
