"""Bin packing on a histogram of lengths, using the configuration linear program (Gilmore and Gomory, 1961).

A *configuration* is a multiset of lengths that fits in one sequence. The LP assigns each a fractional count and
minimizes the total needed to cover the histogram. Its size depends only on the capacity, not on the number of items.
"""

from collections import Counter, defaultdict
from itertools import chain, compress

import numpy as np

type Configuration = tuple[int, ...]
type Plan = Counter[Configuration]

PRICING_ROUNDS = 40
UPDATES_PER_ROUND = 40
ROUNDINGS = 4

# Percentage weight increase per update for a configuration priced 1% above the cost of one sequence.
LEARNING_RATE = 3.0

# Weights at which a configuration enters and leaves the pool, as fractions of the count of its rarest length.
POOL_ENTRY_THRESHOLD = 1e-2
POOL_EXIT_THRESHOLD = 1e-4

# The solver stops once the dual prices prove that the relative optimality gap is within this tolerance.
TOLERANCE = 2e-4


def plan_packing(histogram: np.ndarray) -> Plan:
    """Return the number of sequences per configuration, covering exactly ``histogram[n]`` items of each length n.

    The capacity is the histogram's last index. The fractional solution is rounded and the residual problem is
    solved again; the last few items are packed with best-fit decreasing.
    """
    remaining = histogram.astype(np.int64)
    plan = Counter()
    for _ in range(ROUNDINGS):
        if not remaining.any():
            break
        for configuration, weight in sorted(
            solve_lp_relaxation(remaining).items(), key=lambda item: -item[1]
        ):
            length_counts = Counter(configuration)
            if copies := min(
                round(weight),
                *(int(remaining[length]) // n for length, n in length_counts.items()),
            ):
                plan[configuration] += copies
                remaining[list(length_counts)] -= copies * np.array(
                    list(length_counts.values())
                )
    return best_fit_decreasing(remaining, plan)


def solve_lp_relaxation(histogram: np.ndarray) -> dict[Configuration, float]:
    """Find a near-optimal fractional solution using multiplicative weights over a pool of configurations.

    Each length has a dual price, which rises while the length is under-covered. Each weight is scaled exponentially
    by its configuration's value minus the cost of one sequence. Between rounds of updates, column generation adds the
    most valuable configurations by solving a knapsack over the prices, and those with negligible weight are pruned.
    """
    capacity = len(histogram) - 1
    prices = np.where(histogram > 0, np.arange(capacity + 1) / capacity, 0)
    pool = {
        configuration: float(copies)
        for configuration, copies in best_fit_decreasing(histogram).items()
    }
    lower_bound = 0.0
    for _ in range(PRICING_ROUNDS):
        best_value, candidates = solve_pricing_problem(
            prices, np.flatnonzero(histogram)
        )
        lower_bound = max(lower_bound, histogram @ prices / best_value)
        for candidate in candidates:
            pool.setdefault(
                candidate,
                POOL_ENTRY_THRESHOLD
                * min(histogram[n] for n in set(candidate))
                / len(candidate),
            )
        pool, prices, shortfall = _update_weights(pool, prices, histogram)
        if sum(pool.values()) + shortfall <= lower_bound * (1 + TOLERANCE) + 0.25:
            break
    return pool


def solve_pricing_problem(
    prices: np.ndarray, lengths: np.ndarray
) -> tuple[float, list[Configuration]]:
    """Solve the unbounded knapsack, returning the maximum value and the best configuration containing each length."""
    capacity = len(prices) - 1
    values = np.full(capacity + 1, -np.inf)
    values[lengths] = prices[lengths]
    best = np.zeros(capacity + 1)
    solutions = [()] * (capacity + 1)
    for size in range(lengths[0], capacity + 1):
        options = best[:size] + values[size:0:-1]
        # Break ties in favour of the longest item, saving short items to fill gaps.
        remainder = int((options >= options.max() - 1e-12).argmax())
        best[size], solutions[size] = options[remainder], (
            size - remainder,
            *solutions[remainder],
        )
    return best[capacity], [
        _make_configuration(length, *solutions[capacity - length])
        for length in lengths.tolist()
    ]


def best_fit_decreasing(
    histogram: np.ndarray, initial_plan: Plan | None = None
) -> Plan:
    """Pack items in bulk, longest first, into the smallest gap that fits in ``initial_plan`` or in new sequences."""
    capacity = len(histogram) - 1
    by_gap: dict[int, Plan] = defaultdict(Counter)
    for configuration, copies in (initial_plan or {}).items():
        by_gap[capacity - sum(configuration)][configuration] = copies
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            gap = next(
                (gap for gap in range(length, capacity) if by_gap.get(gap)), capacity
            )
            configuration, copies = (
                by_gap[gap].popitem() if gap < capacity else ((), remaining)
            )
            per_bin = min(gap // length, remaining)
            bins_used = min(copies, remaining // per_bin)
            by_gap[gap - per_bin * length][
                _make_configuration(*configuration, *[length] * per_bin)
            ] += bins_used
            if configuration and bins_used < copies:
                by_gap[gap][configuration] = copies - bins_used
            remaining -= per_bin * bins_used
    return Counter(
        dict(chain.from_iterable(sequences.items() for sequences in by_gap.values()))
    )


def _make_configuration(*lengths: int) -> Configuration:
    return tuple(sorted(lengths, reverse=True))


def _update_weights(
    pool: dict[Configuration, float], prices: np.ndarray, histogram: np.ndarray
) -> tuple[dict[Configuration, float], np.ndarray, float]:
    """Run one round of updates and return the pruned pool, the new prices and the total price of uncovered items."""
    sizes = np.array([len(configuration) for configuration in pool])
    lengths = np.fromiter(chain.from_iterable(pool), np.intp)
    pool_indices = np.repeat(np.arange(len(pool)), sizes)
    weights = np.array(list(pool.values()))
    present = histogram > 0
    min_counts = np.minimum.reduceat(histogram[lengths], np.cumsum(sizes) - sizes)
    # Cap each price at the per-item cost of a sequence packed with only that length.
    max_prices = 1 / ((len(prices) - 1) // np.arange(len(prices)).clip(1))

    def sum_by_length(amounts: np.ndarray) -> np.ndarray:
        return (
            np.bincount(lengths, amounts[pool_indices], len(histogram))[present] + 1e-30
        )

    for _ in range(UPDATES_PER_ROUND):
        coverage = sum_by_length(weights)
        price_delta = np.zeros_like(prices)
        # Every item's price affects its configuration's weight, so divide the step among the items.
        step_scale = coverage / sum_by_length(weights * sizes)
        price_delta[present] = (
            step_scale
            * np.log(histogram[present] / coverage).clip(-1, 1)
            / LEARNING_RATE
        )
        previous_prices = prices
        prices = (prices + price_delta).clip(0, max_prices)
        # Update the weights from extrapolated prices to keep weights and prices from oscillating.
        values = np.bincount(pool_indices, (2 * prices - previous_prices)[lengths])
        weights = np.minimum(
            weights * np.exp((LEARNING_RATE * (values - 1)).clip(-2, 2)), 2 * min_counts
        )

    shortfall = (
        np.maximum(histogram[present] - sum_by_length(weights), 0) @ prices[present]
    )
    pruned_pool = compress(
        zip(pool, weights.tolist(), strict=True),
        weights * sizes >= POOL_EXIT_THRESHOLD * min_counts,
    )
    return dict(pruned_pool), prices, shortfall
