"""Bin packing based on a histogram of item sizes (Krell et al., 2021).

A pattern is the tuple of item sizes in one bin. All patterns of up to three items that fill a bin
exactly are enumerated, and non-negative least squares (NNLS) fits their repeat counts to the
histogram. The counts are rounded, and the remaining items are packed with best-fit decreasing. The
cost depends only on the capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

_TOLERANCE = 1e-7
_STEPS_PER_SIZE = 6


def plan_bins(histogram: np.ndarray) -> Counter[Pattern]:
    """Return bin counts per pattern that pack exactly ``histogram[size]`` items of each size.

    The capacity is the histogram's last index. Three-item patterns consume the small items that
    best fit needs to fill gaps, so several roundings of their counts are tried and the plan with
    the fewest bins is returned.
    """
    patterns = full_patterns(len(histogram) - 1)
    patterns = patterns[np.append(True, histogram[1:] > 0)[patterns].all(axis=1)]
    repeats = fit_repeats(patterns, histogram)
    is_triple = patterns[:, 2] > 0
    roundings = (np.rint(repeats - offset * is_triple) for offset in (0, 0.499, 1.499))
    return min(
        (_complete_packing(patterns, counts, histogram) for counts in roundings),
        key=Counter.total,
    )


def _complete_packing(
    patterns: np.ndarray, counts: np.ndarray, histogram: np.ndarray
) -> Counter[Pattern]:
    """Apply the pattern counts, capped by the available items, and pack the rest with best fit."""
    remaining = histogram.astype(np.int64)
    plan = Counter()
    for pattern_idx in np.flatnonzero(counts > 0):
        pattern = tuple(size for size in patterns[pattern_idx].tolist() if size)
        max_repeats = min(remaining[size] // pattern.count(size) for size in pattern)
        plan[pattern] = int(min(counts[pattern_idx], max_repeats))
        np.subtract.at(remaining, list(pattern), plan[pattern])
    return plan + pack_best_fit(remaining)


def full_patterns(capacity: int) -> np.ndarray:
    """Return all descending size triples that sum to ``capacity``; 0 marks an empty slot."""
    second, third = np.indices((capacity // 2 + 1, capacity // 3 + 1)).reshape(2, -1)
    first = capacity - second - third
    patterns = np.column_stack([first, second, third])[
        (first >= second) & (second >= third)
    ]
    return patterns[np.argsort(-patterns[:, 0], kind="stable")]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts to the histogram with the Lawson-Hanson NNLS algorithm.

    The solution uses at most one pattern per size, which makes it sparse enough to round.
    """
    target = np.append(0, histogram[1:]).astype(np.float64)
    basis = _Basis(patterns, len(target))
    repeats = np.zeros(0)
    first, second, third = np.ascontiguousarray(patterns.T)
    min_gain = _TOLERANCE * max(1, target[:-1].max())
    for _ in range(_STEPS_PER_SIZE * len(target)):
        residual = target - basis.items(repeats)
        gains = residual[first] + residual[second] + residual[third]
        if gains.max(initial=0) <= min_gain or not basis.add(gains.argmax()):
            break
        repeats = np.append(repeats, 0)
        solution = basis.solve(target)
        while (solution < 0).any():
            # Step towards the unconstrained solution until a count reaches 0, then drop its pattern.
            negative_idx = np.flatnonzero(solution < 0)
            step_sizes = repeats[negative_idx] / (
                repeats[negative_idx] - solution[negative_idx]
            )
            repeats = np.maximum(repeats + step_sizes.min() * (solution - repeats), 0)
            repeats = repeats[basis.drop(negative_idx[step_sizes.argmin()])]
            solution = basis.solve(target)
        repeats = solution
    return np.bincount(basis.chosen, repeats, len(patterns))


class _Basis:
    """The selected patterns and the incrementally updated inverse of their Gram matrix."""

    def __init__(self, patterns: np.ndarray, num_sizes: int):
        self._patterns, self._sizes = patterns, num_sizes
        self._room = np.zeros((num_sizes, num_sizes))
        self.chosen = np.zeros(0, np.intp)

    def items(self, repeats: np.ndarray) -> np.ndarray:
        """Return the size histogram of the selected patterns for the given repeat counts."""
        sizes = self._patterns[self.chosen].ravel()
        return np.append(0, np.bincount(sizes, np.repeat(repeats, 3), self._sizes)[1:])

    def solve(self, target: np.ndarray) -> np.ndarray:
        """Return the unconstrained least-squares repeat counts for the target histogram."""
        return self._inverse @ target[self._patterns[self.chosen]].sum(axis=1)

    def add(self, pattern_idx: int) -> bool:
        """Add a pattern if it is linearly independent of the basis; return whether it was added."""
        column = np.append(
            0.0, np.bincount(self._patterns[pattern_idx], minlength=self._sizes)[1:]
        )
        coefficients = self.solve(column)
        squared_residual = np.square(column - self.items(coefficients)).sum()
        if squared_residual <= _TOLERANCE:
            return False
        self._room[len(coefficients)] = self._room[:, len(coefficients)] = 0
        self.chosen = np.append(self.chosen, pattern_idx)
        self._add_outer(np.append(coefficients, -1), 1 / squared_residual)
        return True

    def drop(self, index: int) -> np.ndarray:
        """Swap-remove the pattern at ``index`` and return the remaining patterns' old indices."""
        inverse = self._inverse
        old_indices = np.arange(len(self.chosen))
        self._add_outer(inverse[index].copy(), -1 / inverse[index, index])
        inverse[index], old_indices[index] = inverse[-1], old_indices[-1]
        inverse[:, index] = inverse[:, -1]
        self.chosen = self.chosen[old_indices[:-1]]
        return old_indices[:-1]

    @property
    def _inverse(self) -> np.ndarray:
        return self._room[: len(self.chosen), : len(self.chosen)]

    def _add_outer(self, vector: np.ndarray, scale: float) -> None:
        inverse = self._inverse
        for row in np.flatnonzero(np.abs(vector) > _TOLERANCE**2):
            inverse[row] += scale * vector[row] * vector


def pack_best_fit(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack items with best-fit decreasing, updating identical bins in bulk."""
    capacity = len(histogram) - 1
    bins_by_space: list[list[tuple[Pattern, int]]] = [[] for _ in histogram]
    for size in np.flatnonzero(histogram[1:])[::-1].tolist():
        size, remaining = size + 1, int(histogram[size + 1])
        while remaining:
            space = next(
                (space for space in range(size, capacity) if bins_by_space[space]),
                capacity,
            )
            pattern, num_bins = (
                bins_by_space[space].pop() if space < capacity else ((), remaining)
            )
            per_bin = min(space // size, remaining)
            num_filled = min(num_bins, remaining // per_bin)
            bins_by_space[space - per_bin * size].append(
                (pattern + per_bin * (size,), num_filled)
            )
            if pattern and num_bins > num_filled:
                bins_by_space[space].append((pattern, num_bins - num_filled))
            remaining -= per_bin * num_filled
    plan = Counter()
    for groups in bins_by_space:
        for pattern, num_bins in groups:
            plan[pattern] += num_bins
    return plan
