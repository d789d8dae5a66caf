"""Compute sequence packing patterns and their repeat counts from a length histogram.

Uses non-negative least-squares histogram packing: Krell et al., "Efficient Sequence
Packing without Cross-contamination", 2021. The cost depends only on the sequence length, not on
the number of documents.
"""

import bisect
import math
from collections import Counter
from typing import NamedTuple

import numpy as np

# All exact-fit patterns are used for sequences of up to about 1,500 tokens. Longer sequences use an evenly
# spaced sample of the three-piece patterns, which may add padding but never drops a piece.
_MAX_PATTERNS = 200_000

_SOLVER_STEPS = 400
_MAX_ROUNDS = 12


class PackingPattern(NamedTuple):
    """An ordered tuple of piece lengths shared by `repeats` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(histogram: np.ndarray) -> list[PackingPattern]:
    """Return packing patterns with exactly one slot per piece. `histogram[n]` counts the pieces of n tokens.

    The histogram's last index is the sequence length. Each iteration fits repeat counts to the
    remaining pieces and rounds them. An iteration is accepted unless it increases the total sequence
    count. Leftover pieces are packed with best-fit decreasing.
    """
    remaining = histogram.astype(np.int64)
    fitted_plan = []
    residual_plan = best_fit_decreasing(remaining)
    for _ in range(_MAX_ROUNDS):
        patterns = find_exact_fit_patterns(remaining)
        if not len(patterns):
            break
        selected, next_remaining = _round_repeats(
            patterns, fit_repeats(patterns, remaining), remaining
        )
        next_residual_plan = best_fit_decreasing(next_remaining)
        if not selected or sequence_count(
            selected + next_residual_plan
        ) > sequence_count(residual_plan):
            break
        fitted_plan = fitted_plan + selected
        residual_plan = next_residual_plan
        remaining = next_remaining
    return fitted_plan + residual_plan


def sequence_count(plan: list[PackingPattern]) -> int:
    return sum(pattern.repeats for pattern in plan)


def find_exact_fit_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return combinations of up to three observed lengths that fill a sequence, as descending, zero-padded rows."""
    capacity = len(histogram) - 1
    usable = histogram > 0
    usable[0] = True
    lengths = np.flatnonzero(usable)
    stride = math.ceil(len(lengths) ** 2 / 12 / _MAX_PATTERNS)
    patterns = [np.empty((0, 3), np.int64)]
    for first in lengths[lengths * 3 >= capacity]:
        free_space = capacity - first
        third = lengths[(lengths * 2 <= free_space) & (free_space - lengths <= first)]
        third = third[
            usable[free_space - third]
            & ((third == 0) | ((first + third) % stride == 0))
        ]
        patterns.append(
            np.column_stack([np.full_like(third, first), free_space - third, third])
        )
    return np.concatenate(patterns)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts that best approximate the length histogram.

    Uses accelerated projected gradient descent. Each pattern's step size is the inverse of its row
    sum in the normal matrix, which prevents overshooting.
    """
    slots = np.ascontiguousarray(patterns.T)
    non_padding_mask = np.arange(len(histogram)) > 0

    def predict_histogram(repeats: np.ndarray) -> np.ndarray:
        return sum(np.bincount(slot, repeats, len(histogram)) for slot in slots)

    def sum_by_pattern(values_by_length: np.ndarray) -> np.ndarray:
        return (values_by_length * non_padding_mask)[slots].sum(axis=0)

    step = 1 / sum_by_pattern(predict_histogram(np.ones(len(patterns))))
    repeats = lookahead = np.zeros(len(patterns))
    for i in range(_SOLVER_STEPS):
        previous, repeats = repeats, np.maximum(
            lookahead + step * sum_by_pattern(histogram - predict_histogram(lookahead)),
            0,
        )
        lookahead = repeats + i / (i + 3) * (repeats - previous)
    return repeats


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[PackingPattern], np.ndarray]:
    """Return patterns with integer repeat counts capped by the available pieces, and the remaining histogram.

    Rounding error carries over to the next pattern so that small fractional counts accumulate.
    """
    rounded = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(np.int64)
    descending_order = np.argsort(-repeats, kind="stable")
    remaining, selected = histogram.tolist(), []
    for index in descending_order[rounded[descending_order] > 0]:
        lengths = tuple(length for length in patterns[index].tolist() if length)
        count = min(
            int(rounded[index]),
            *(
                remaining[length] // copies
                for length, copies in Counter(lengths).items()
            ),
        )
        if count:
            selected.append(PackingPattern(lengths, count))
            for length in lengths:
                remaining[length] -= count
    return selected, np.array(remaining)


def best_fit_decreasing(histogram: np.ndarray) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, updating identical sequences in bulk rather than per piece."""
    capacity = len(histogram) - 1
    by_free_space = {capacity: [PackingPattern((), int(histogram.sum()) + 1)]}
    free_spaces = [capacity]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = free_spaces[bisect.bisect_left(free_spaces, length)]
            pattern = by_free_space[free_space].pop()
            copies = min(free_space // length, remaining)
            repeats = min(pattern.repeats, remaining // copies)
            remaining -= copies * repeats
            if repeats < pattern.repeats:
                by_free_space[free_space].append(
                    PackingPattern(pattern.lengths, pattern.repeats - repeats)
                )
            if not by_free_space[free_space]:
                free_spaces.remove(free_space)
            free_space -= copies * length
            if not by_free_space.setdefault(free_space, []):
                bisect.insort(free_spaces, free_space)
            by_free_space[free_space].append(
                PackingPattern(pattern.lengths + (length,) * copies, repeats)
            )
    return [
        pattern
        for free_space in free_spaces
        for pattern in by_free_space[free_space]
        if pattern.lengths
    ]
