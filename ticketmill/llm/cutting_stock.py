"""Solve the cutting-stock problem for a histogram of lengths using column generation.

A pattern is a combination of lengths that fits in one sequence. The linear program (LP) chooses how
often to use each pattern to pack all items into the fewest sequences. It has one constraint per
length, so its size depends only on the capacity, not on the number of items. Patterns are never
enumerated: a knapsack subproblem over the dual prices finds those that improve the objective.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable
from itertools import count

import numpy as np

Pattern = tuple[int, ...]

_EPSILON = 1e-9
_PIVOTS_PER_PRICING = 40
_PRICINGS_PER_INVERSION = 20
_PRICINGS_PER_ROUND = 60
# Dual prices oscillate between iterations, so smooth them toward the best known by this factor.
_SMOOTHING = 0.9


def plan_patterns(
    demand: dict[int, int], capacity: int, tolerance: float = 1e-4
) -> dict[Pattern, int]:
    """Return sequence counts per pattern that pack exactly ``demand[length]`` items per length.

    The search stops once the LP is provably within ``tolerance`` or half a sequence of its optimum,
    or the rounded plan is provably within one sequence of optimal. Convergence can tail off on some
    histograms, so it also stops when a full round of iterations gains less than ``tolerance``.
    """
    if not demand:
        return {}
    lengths = np.array(sorted(demand, reverse=True))
    if lengths[0] > capacity or lengths[-1] < 1:
        raise ValueError(f"Every length must be between 1 and {capacity}.")
    counts = np.array([demand[length] for length in lengths])
    solver = _SimplexSolver(lengths, counts, capacity)
    # Dual-feasible prices (no pattern priced above one sequence) give a lower bound on the optimum.
    feasible_prices = lengths / capacity
    smoothing = _SMOOTHING
    previous_cost = solver.cost
    for iteration in count(1):
        prices = smoothing * feasible_prices + (1 - smoothing) * solver.prices
        candidates = find_best_patterns(lengths, prices, capacity)
        feasible_prices = max(
            feasible_prices, prices / (candidates @ prices).max(), key=counts.dot
        )
        lower_bound = counts @ feasible_prices
        if solver.cost - lower_bound <= max(0.5, tolerance * solver.cost):
            break
        smoothing = (
            _SMOOTHING if solver.improve(candidates) else max(0, 3 * smoothing - 2)
        )
        if iteration % _PRICINGS_PER_INVERSION == 0:
            solver.invert()
            plan = _round_to_integer_plan(
                solver.patterns, solver.usage, lengths, counts, capacity
            )
            if sum(plan.values()) <= math.ceil(lower_bound - _EPSILON) + 1:
                return plan
        if iteration % _PRICINGS_PER_ROUND == 0:
            if previous_cost - solver.cost <= tolerance * solver.cost:
                break
            previous_cost = solver.cost
    return _round_to_integer_plan(
        solver.patterns, solver.usage, lengths, counts, capacity
    )


def plan_cuts(
    plan: dict[Pattern, int], capacity: int, max_padding: float
) -> dict[Pattern, int]:
    """Return how many items to split into which parts so a plan within ``max_padding`` exists.

    Removes as few of the least-filled sequences as needed and redistributes their items into the
    gaps of the rest. Nothing is split if the plan already meets the padding limit or uses the
    minimum possible number of sequences.
    """
    total_tokens = sum(repeats * sum(pattern) for pattern, repeats in plan.items())
    max_sequences = max(
        -(-total_tokens // capacity), int(total_tokens * (1 + max_padding)) // capacity
    )
    surplus = max(0, sum(plan.values()) - max_sequences)
    gaps = Counter()
    unplaced = Counter()
    for pattern in sorted(plan, key=sum):
        num_removed = min(surplus, plan[pattern])
        surplus -= num_removed
        gaps[capacity - sum(pattern)] += plan[pattern] - num_removed
        for length in pattern:
            unplaced[length,] += num_removed

    # The last part of each unplaced item is the remainder not yet assigned to a gap.
    cuts = Counter()
    while unplaced := +unplaced:
        parts, gap = max(unplaced, key=lambda parts: parts[-1]), max(+gaps)
        repeats, (*placed, remainder) = min(unplaced[parts], gaps[gap]), parts
        unplaced[parts] -= repeats
        gaps[gap] -= repeats
        if remainder > gap:
            unplaced[(*placed, gap, remainder - gap)] += repeats
        else:
            gaps[gap - remainder] += repeats
            cuts[parts] += repeats
    return {parts: repeats for parts, repeats in cuts.items() if len(parts) > 1}


def find_best_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-priced pattern containing each length, as one row of counts per length."""
    price_by_length = np.zeros(capacity + 1)
    price_by_length[lengths] = prices.clip(0)
    # Unbounded knapsack: ``best_value[space]`` is reached by adding ``last_length[space]`` tokens,
    # which are padding if that length has no price.
    best_value = np.zeros(capacity + 1)
    last_length = np.zeros(capacity + 1, int)
    for space in range(1, capacity + 1):
        values = best_value[:space] + price_by_length[space:0:-1]
        previous_space = values.argmax()
        best_value[space], last_length[space] = (
            values[previous_space],
            space - previous_space,
        )

    column_by_length = np.zeros(capacity + 1, int)
    column_by_length[lengths] = rows = np.arange(len(lengths))
    patterns = np.eye(len(lengths))
    free_space = capacity - lengths
    while free_space.any():
        added_lengths = last_length[free_space]
        patterns[rows, column_by_length[added_lengths]] += (
            price_by_length[added_lengths] > 0
        )
        free_space = free_space - added_lengths
    return patterns


class _SimplexSolver:
    """Revised simplex solver whose basis has one pattern per length."""

    def __init__(self, lengths: np.ndarray, counts: np.ndarray, capacity: int):
        # Perturb the demand slightly to prevent cycling between degenerate bases.
        self._demand = counts + np.random.default_rng(0).uniform(0, 1e-4, len(counts))
        heuristics = _fill_longest_first, _most_plentiful_first
        initial_bases = [
            _greedy_patterns(lengths, self._demand, capacity, fill_fn)
            for fill_fn in heuristics
        ]
        _, self.patterns = min(initial_bases, key=lambda basis: basis[0])
        self.invert()

    @property
    def cost(self) -> float:
        """The objective value: the fractional number of sequences used."""
        return self.usage.sum()

    def invert(self) -> None:
        """Reinvert the basis and recompute usage and prices to clear accumulated rounding error."""
        # Launching Spark forks this process, which shuts down OpenBLAS's threads. Restart them with
        # a large matrix multiplication, because restarting them during an inversion can deadlock.
        np.ones((512, 512)) @ np.ones((512, 512))
        self._inverse = np.linalg.inv(self.patterns.T)
        self.usage = (self._inverse @ self._demand).clip(0)
        self.prices = self._inverse.sum(axis=0)

    def improve(self, candidates: np.ndarray) -> bool:
        """Pivot in candidates with negative reduced cost and return whether the basis changed."""
        for num_pivots in range(_PIVOTS_PER_PRICING):
            gains = candidates @ self.prices - 1
            entering = gains.argmax()
            if gains[entering] < _EPSILON:
                return num_pivots > 0
            self._pivot(candidates[entering], gains[entering])
        return True

    def _pivot(self, pattern: np.ndarray, gain: float) -> None:
        (support,) = pattern.nonzero()
        direction = self._inverse[:, support] @ pattern[support]
        (eligible_rows,) = (direction > 1e-7).nonzero()
        leaving = eligible_rows[
            (self.usage[eligible_rows] / direction[eligible_rows]).argmin()
        ]
        step_size = self.usage[leaving] / direction[leaving]
        pivot_row = self._inverse[leaving] / direction[leaving]
        (changed_rows,) = (abs(direction) > _EPSILON).nonzero()
        self._inverse[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
        self.usage = (self.usage - step_size * direction).clip(0)
        self.prices -= gain * pivot_row
        self._inverse[leaving], self.usage[leaving], self.patterns[leaving] = (
            pivot_row,
            step_size,
            pattern,
        )


def _greedy_patterns(
    lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    fill_fn: Callable[[np.ndarray], list[int]],
) -> tuple[float, np.ndarray]:
    """Return an initial ``(cost, basis)``, repeating each pattern until a length is exhausted."""
    patterns = np.zeros((len(lengths), capacity + 1), int)
    remaining = np.zeros(capacity + 1)
    cost = 0
    remaining[lengths] = demand
    for pattern in patterns:
        used_lengths, copies = np.unique_counts(fill_fn(remaining))
        pattern[used_lengths], repeats = copies, remaining[used_lengths] / copies
        remaining[used_lengths] = (
            remaining[used_lengths] - repeats.min() * copies
        ).clip(_EPSILON)
        remaining[used_lengths[repeats.argmin()]] = 0
        cost += repeats.min()
    return cost, patterns[:, lengths]


def _fill_longest_first(left: np.ndarray) -> list[int]:
    """Pack the longest items that fit. ``left`` is the unmet demand per length, up to capacity."""
    items, space = [], len(left) - 1
    while len(feasible_lengths := np.flatnonzero(left[: space + 1])):
        copies, space = divmod(space, feasible_lengths[-1])
        items += [feasible_lengths[-1]] * copies
    return items


def _most_plentiful_first(left: np.ndarray) -> list[int]:
    """Pack the longest item, then lengths with the most tokens left, preferring an exact fit."""
    tokens = np.append(np.inf, left[1:] * np.arange(1, len(left)))

    def score_pairs(space: int) -> np.ndarray:
        return np.minimum(tokens[: space + 1], tokens[space::-1])

    items = [np.flatnonzero(left)[-1]]
    while left[: (space := len(left) - 1 - sum(items)) + 1].any():
        best_length, pair_length = (
            1 + tokens[1 : space + 1].argmax(),
            score_pairs(space).argmax(),
        )
        if (
            0
            < score_pairs(space)[pair_length]
            >= min(tokens[best_length], score_pairs(space - best_length).max())
        ):
            return items + [
                length for length in (pair_length, space - pair_length) if length
            ]
        items.append(best_length)
    return items


def _round_to_integer_plan(
    patterns: np.ndarray,
    usage: np.ndarray,
    lengths: np.ndarray,
    counts: np.ndarray,
    capacity: int,
) -> dict[Pattern, int]:
    """Round pattern usage to integers and pack the remaining items using best fit."""
    plan, remaining = Counter(), counts.copy()
    rounded_down = zip(patterns, usage.astype(np.int64))
    rounded_up = (
        (patterns[row], 1) for row in np.argsort(-(usage % 1)) if usage[row] % 1 >= 0.5
    )
    for pattern, target_repeats in (*rounded_down, *rounded_up):
        (support,) = pattern.nonzero()
        if repeats := int(
            min(target_repeats, (remaining[support] // pattern[support]).min())
        ):
            plan[tuple(np.repeat(lengths, pattern).tolist())] += repeats
            remaining -= repeats * pattern

    by_free_space = sorted((capacity - sum(pattern), pattern) for pattern in plan)
    for length in np.repeat(lengths, remaining).tolist():
        space, items = capacity, ()
        if (best_fit := bisect_left(by_free_space, (length,))) < len(by_free_space):
            space, items = by_free_space[best_fit]
            plan[items] -= 1
            if not plan[items]:
                del plan[items], by_free_space[best_fit]
        new_pattern = (*items, length)
        if new_pattern not in plan:
            insort(by_free_space, (space - length, new_pattern))
        plan[new_pattern] += 1
    return dict(sorted(plan.items(), reverse=True))
