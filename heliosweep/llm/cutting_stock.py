"""Sequence packing as a cutting-stock problem, solved by column generation (Gilmore and Gomory, 1961).

The solver works on a histogram of lengths, so the problem size depends only on the capacity, not on the corpus size.
"""

import numpy as np

# The LP is considered solved once it is provably within this relative gap of the optimum, or within half a sequence.
_OPTIMALITY_GAP = 1e-4
_MAX_PRICING_ROUNDS = 100
_ROUNDING_PASSES = 6
_JITTER = 1e-4
_EPSILON = 1e-9


def solve_integer_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return packing patterns (item counts per size) with their usage counts, never exceeding ``demand``.

    The LP solution is rounded down, then up while items remain. The residual demand is re-solved a few times. Some
    items may still be left unpacked, but they amount to fewer patterns than there are sizes.
    """
    plan, residual = [], demand.copy()
    for _ in range(_ROUNDING_PASSES):
        active = np.flatnonzero(residual)
        if not len(active):
            break
        lp_patterns, amounts = solve_lp_relaxation(
            sizes[active], residual[active], capacity
        )
        patterns = np.zeros((len(lp_patterns), len(sizes)), np.int64)
        patterns[:, active] = lp_patterns
        floors = np.floor(amounts + 10 * _JITTER).astype(np.int64)
        fractions = amounts - floors
        round_up = [
            (index, 1)
            for index in np.argsort(-fractions)
            if fractions[index] > 10 * _JITTER
        ]
        usage_counts = np.zeros(len(patterns), np.int64)
        for index, requested in [*enumerate(floors), *round_up]:
            in_pattern = patterns[index] > 0
            allocated = max(
                0,
                min(
                    requested,
                    (residual[in_pattern] // patterns[index, in_pattern]).min(),
                ),
            )
            usage_counts[index] += allocated
            residual -= allocated * patterns[index]
        plan += [
            (pattern, int(count))
            for pattern, count in zip(patterns, usage_counts)
            if count
        ]
    return plan


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns and fractional amounts that minimise the number of sequences needed to meet ``demand``.

    Uses the revised simplex method, starting from a greedy basis. A knapsack subproblem generates columns from the
    dual prices of the sizes, and these enter the basis as long as their value exceeds the cost of one sequence.
    """
    # Perturb the demand so that the simplex method does not stall on degenerate pivots.
    demand = demand + np.random.default_rng(0).uniform(0, _JITTER, len(sizes))
    basis = _greedy_basis(sizes, demand, capacity)
    inverse = np.linalg.inv(basis.T)
    amounts = inverse @ demand
    prices = inverse.sum(axis=0)
    lower_bound = demand @ sizes / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        columns = solve_pricing_knapsack(sizes, prices, capacity)
        # Scaling the dual prices so that no pattern's value exceeds 1 gives a lower bound (Farley, 1990).
        lower_bound = max(lower_bound, amounts.sum() / (columns @ prices).max())
        if amounts.sum() - lower_bound <= max(0.5, _OPTIMALITY_GAP * lower_bound):
            break
        for _ in sizes:
            column_values = columns @ prices
            if (
                column_values[entering := column_values.argmax()]
                <= 1 + _OPTIMALITY_GAP / 2
            ):
                break
            support = np.flatnonzero(columns[entering])
            direction = inverse[:, support] @ columns[entering, support]
            candidates = np.flatnonzero(direction > 1e-7)
            leaving = candidates[
                ((amounts[candidates] + _EPSILON) / direction[candidates]).argmin()
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            step = amounts[leaving] / direction[leaving]
            changed_rows = np.flatnonzero(np.abs(direction) > _EPSILON**1.5)
            inverse[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
            amounts = np.maximum(amounts - step * direction, 0)
            prices -= (column_values[entering] - 1) * pivot_row
            basis[leaving], inverse[leaving], amounts[leaving] = (
                columns[entering],
                pivot_row,
                step,
            )
    return basis, amounts


def _greedy_basis(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> np.ndarray:
    """Run fractional first-fit decreasing. Each pattern exhausts one of its sizes, so the patterns form a basis."""
    residual = demand.copy()
    basis = np.zeros((len(sizes), len(sizes)), np.int64)
    active = np.arange(len(sizes))
    for pattern in basis:
        free_space = capacity
        while num_fitting := np.searchsorted(sizes[active], free_space, side="right"):
            pattern[active[num_fitting - 1]], free_space = divmod(
                free_space, sizes[active[num_fitting - 1]]
            )
        support = np.flatnonzero(pattern)
        bottleneck = support[(residual[support] / pattern[support]).argmin()]
        residual -= residual[bottleneck] / pattern[bottleneck] * pattern
        active = active[active != bottleneck]
    return basis


def solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return, for each size, the highest-priced pattern that contains it. ``sizes`` must be in ascending order."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    num_fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for space in range(sizes[0], capacity + 1):
        values = (
            best_values[space - sizes[: num_fitting[space]]]
            + prices[: num_fitting[space]]
        )
        best_item = values.argmax()
        if values[best_item] > 0:
            best_values[space], best_patterns[space] = (
                values[best_item],
                best_patterns[space - sizes[best_item]],
            )
            best_patterns[space, best_item] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes))
