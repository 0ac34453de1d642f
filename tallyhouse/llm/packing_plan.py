"""Bin packing of pieces into sequences, using only the histogram of piece lengths.

A *pattern* is a multiset of lengths that fit in one sequence. The configuration linear program
(Gilmore and Gomory, 1961) minimizes the number of pattern copies needed to meet the demand for each
length. It is solved approximately by multiplicative weights and then rounded. Time and memory
depend on the capacity, not on the number of pieces.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

type Pattern = tuple[int, ...]

# Maximum fraction of any length's demand covered in one step.
STEP_FRACTION = 0.5
# Covering a length's full demand multiplies its price by exp(-LEARNING_RATE).
LEARNING_RATE = 0.02
# A pattern is accepted if its value is within this relative tolerance of the best value.
TOLERANCE = 0.01
# Initial prices scale with the length to this power, since long pieces are harder to place.
INITIAL_EXPONENT = 1.02


def plan_sequences(demand: Mapping[int, int], capacity: int) -> dict[Pattern, int]:
    """Return the number of sequences per pattern, meeting each length's demand exactly."""
    if any(not 0 < length <= capacity for length in demand):
        raise ValueError(f"Lengths must be from 1 to {capacity}")
    remaining = Counter(demand)
    plan = Counter()
    for pattern, amount in solve_fractional_plan(demand, capacity).most_common():
        counts = Counter(pattern)
        copies = min(
            int(amount + 0.5), *(remaining[length] // n for length, n in counts.items())
        )
        plan[pattern] = copies
        remaining.subtract({length: n * copies for length, n in counts.items()})
    return best_fit_decreasing(+plan, +remaining, capacity)


def solve_fractional_plan(demand: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return fractional pattern counts that meet the demand.

    Each length has a price that decays multiplicatively as its demand is covered. One knapsack
    table gives the highest-value pattern containing each length. All such patterns that are still
    near-optimal at the current prices are accepted before the table is recomputed.
    """
    remaining = {
        length: float(count) for length, count in sorted(demand.items()) if count
    }
    prices = {length: (length / capacity) ** INITIAL_EXPONENT for length in remaining}
    plan = Counter()
    while remaining:
        values, choices = _solve_knapsack(
            {length: prices[length] for length in remaining}, capacity
        )
        for required_length in sorted(
            remaining, key=lambda length: -prices[length] - values[capacity - length]
        ):
            pattern = _complete_pattern(required_length, choices, capacity)
            counts = Counter(pattern)
            value = sum(prices[length] * n for length, n in counts.items())
            if (
                value < (1 - TOLERANCE) * values[capacity]
                or not counts.keys() <= remaining.keys()
            ):
                continue
            step_limits = (
                max(1, demand[length] * STEP_FRACTION / n)
                for length, n in counts.items()
            )
            amount = min(
                *step_limits, *(remaining[length] / n for length, n in counts.items())
            )
            plan[pattern] += amount
            for length, n in counts.items():
                prices[length] *= np.exp(-LEARNING_RATE * n * amount / demand[length])
                remaining[length] -= n * amount
                if remaining[length] <= 1e-9 * demand[length]:
                    del remaining[length]
    return plan


def best_fit_decreasing(
    plan: Mapping[Pattern, int], remaining: Mapping[int, int], capacity: int
) -> Counter:
    """Add each remaining piece, longest first, to the fullest sequence it fits or to a new one."""
    by_free_space = defaultdict(list)
    for pattern, copies in plan.items():
        by_free_space[capacity - sum(pattern)].append((pattern, copies))

    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            free_space = next(
                (size for size in range(length, capacity) if by_free_space[size]),
                capacity,
            )
            pattern, copies = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else ((), count)
            )
            per_sequence = min(free_space // length, count)
            filled = min(copies, count // per_sequence)
            by_free_space[free_space - per_sequence * length].append(
                (pattern + (length,) * per_sequence, filled)
            )
            if pattern and filled < copies:
                by_free_space[free_space].append((pattern, copies - filled))
            count -= per_sequence * filled

    merged = Counter()
    for sequences in by_free_space.values():
        for pattern, copies in sequences:
            merged[tuple(sorted(pattern, reverse=True))] += copies
    return merged


def _solve_knapsack(
    prices: Mapping[int, float], capacity: int
) -> tuple[list[float], list[int]]:
    """Return the optimal value and one length in its solution for each size up to ``capacity``."""
    lengths = np.array(list(prices))
    item_values = np.array(list(prices.values()))
    fit_counts = np.searchsorted(
        lengths, np.arange(capacity + 1), side="right"
    ).tolist()
    values = np.zeros(capacity + 1)
    choices = np.zeros(capacity + 1, int)
    for size in range(lengths[0], capacity + 1):
        candidates = (
            item_values[: fit_counts[size]] + values[size - lengths[: fit_counts[size]]]
        )
        best = candidates.argmax()
        values[size], choices[size] = candidates[best], lengths[best]
    return values.tolist(), choices.tolist()


def _complete_pattern(
    required_length: int, choices: list[int], capacity: int
) -> Pattern:
    """Return the highest-value pattern that contains ``required_length``."""
    lengths = [required_length]
    free_space = capacity - required_length
    while choices[free_space]:
        lengths.append(choices[free_space])
        free_space -= choices[free_space]
    return tuple(sorted(lengths, reverse=True))
