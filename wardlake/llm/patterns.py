"""Plan sequence packing from a length histogram alone (Krell et al. 2021).

A pattern is up to three lengths that fill a sequence exactly. Non-negative least squares finds the
repeat count of each pattern that best matches the histogram. The counts are rounded, and the
residual pieces are packed with best-fit decreasing. The cost depends on the sequence length but
not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Longer sequences are fitted with multi-token length bins. Residual pieces fill the unused space.
_MAX_STEPS = 1024

# A pattern that would improve the fit by less than this many pieces would be lost in rounding.
_MIN_GAIN = 0.25

# Pruning thresholds to try: short pieces from patterns with at most this many repeats may fit
# alongside long residual pieces.
_RARE_REPEATS = (0, 1, 2, 4)


class PackingPattern(NamedTuple):
    """The piece lengths in a sequence, longest first, and the number of such sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_packing(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that together hold exactly `histogram[n]` pieces of each length n.

    The sequence capacity is the last index of `histogram`.
    """
    capacity = len(histogram) - 1
    bin_width = -(-capacity // _MAX_STEPS)
    max_bin = capacity // bin_width
    binned = np.bincount(-(-np.arange(capacity + 1) // bin_width), histogram)[
        : max_bin + 1
    ]

    candidates = enumerate_exact_patterns(binned > 0)
    repeats = fit_pattern_counts(candidates, binned)
    remaining, rounded_plan = histogram.tolist(), []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        rounded_plan += _fill_slots(
            candidates[index] * bin_width, bin_width, round(repeats[index]), remaining
        )
    plans = (
        pack_residuals(*_prune_rare_patterns(rounded_plan, remaining, threshold))
        for threshold in _RARE_REPEATS
    )
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))


def enumerate_exact_patterns(is_present: np.ndarray) -> np.ndarray:
    """Return all descending triples of present lengths that sum to the last index.

    A length of 0 marks an empty slot.
    """
    capacity = len(is_present) - 1
    first, second = np.tril_indices(capacity + 1)
    triples = np.stack([first, second, capacity - first - second], axis=1)
    triples = triples[(triples[:, 2] >= 0) & (triples[:, 2] <= second)]
    return triples[(is_present[triples] | (triples == 0)).all(axis=1)]


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the patterns' repeat counts with Lawson-Hanson non-negative least squares.

    The solution uses no more patterns than there are lengths, so the rounding error is small.
    """
    active = _ActiveSet(histogram)
    repeats = np.empty(0)
    slots = np.ascontiguousarray(patterns.T)
    for _ in range(10 * len(histogram) if len(patterns) else 0):
        residual = active.residual(repeats)
        gain = residual[slots[0]] + residual[slots[1]] + residual[slots[2]]
        if gain[best := int(gain.argmax())] < _MIN_GAIN or not active.add(
            best, patterns[best]
        ):
            break
        repeats = np.append(repeats, 0.0)
        while ((target := active.solve()) < 0).any():
            # Step towards the unconstrained solution until a pattern's count reaches zero.
            (negative,) = np.nonzero(target < 0)
            step_sizes = repeats[negative] / (repeats[negative] - target[negative])
            drop_index = negative[step_sizes.argmin()]
            repeats = repeats + step_sizes.min() * (target - repeats)
            active.replace_by_last(drop_index)
            repeats[drop_index] = repeats[-1]
            repeats = repeats[:-1]
        repeats = target

    fitted = np.zeros(len(patterns))
    fitted[active.indices] = repeats
    return fitted


class _ActiveSet:
    """The active patterns and their inverse Gram matrix, maintained by rank-one updates."""

    def __init__(self, histogram: np.ndarray):
        self.histogram = histogram.astype(float)
        self.indices: list[int] = []
        self._patterns = np.zeros((len(histogram), 3), np.intp)
        self._inverse = np.zeros((len(histogram), len(histogram)))

    def residual(self, repeats: np.ndarray) -> np.ndarray:
        slots = self._patterns[: len(repeats)].ravel()
        residual = self.histogram - np.bincount(
            slots, repeats.repeat(3), len(self.histogram)
        )
        residual[0] = 0
        return residual

    def solve(self) -> np.ndarray:
        """Return the least-squares repeats, refined once to correct accumulated update error."""
        repeats = self._project(self.histogram)
        return repeats + self._project(self.residual(repeats))

    def add(self, index: int, pattern: np.ndarray) -> bool:
        """Add a pattern, or return False if it is linearly dependent on the active ones."""
        n = len(self.indices)
        column = np.bincount(pattern, minlength=len(self.histogram))
        column[0] = 0
        coefficients = self._project(column)
        schur_complement = (
            column @ column - column[self._patterns[:n]].sum(axis=1) @ coefficients
        )
        if schur_complement < 1e-9:
            return False
        border = np.append(-coefficients, 1.0)
        self._inverse[n, : n + 1] = self._inverse[: n + 1, n] = 0
        self._inverse[: n + 1, : n + 1] += np.outer(border, border / schur_complement)
        self._patterns[n] = pattern
        self.indices.append(index)
        return True

    def replace_by_last(self, position: int) -> None:
        last = len(self.indices) - 1
        inverse = self._inverse[: last + 1, : last + 1]
        inverse -= np.outer(
            inverse[position], inverse[position] / inverse[position, position]
        )
        inverse[position] = inverse[last]
        inverse[:, position] = inverse[:, last]
        self._patterns[position], self.indices[position] = (
            self._patterns[last],
            self.indices[last],
        )
        self.indices.pop()

    def _project(self, counts: np.ndarray) -> np.ndarray:
        n = len(self.indices)
        return np.einsum(
            "ij,j", self._inverse[:n, :n], counts[self._patterns[:n]].sum(1, float)
        )


def _fill_slots(
    slots: np.ndarray, bin_width: int, repeats: int, remaining: list[int]
) -> Iterator[PackingPattern]:
    """Fill `slots` up to `repeats` times with available pieces, updating `remaining` in place."""
    while repeats:
        selected: Counter[int] = Counter()
        for slot in slots[slots > 0].tolist():
            available = (
                n
                for n in range(slot, slot - bin_width, -1)
                if remaining[n] > selected[n]
            )
            if (length := next(available, None)) is None:
                return
            selected[length] += 1
        num_sequences = min(
            repeats, *(remaining[length] // count for length, count in selected.items())
        )
        for length, count in selected.items():
            remaining[length] -= num_sequences * count
        repeats -= num_sequences
        yield PackingPattern(tuple(selected.elements()), num_sequences)


def _prune_rare_patterns(
    plan: list[PackingPattern], remaining: list[int], threshold: int
) -> tuple[list[PackingPattern], list[int]]:
    """Drop triples with at most `threshold` repeats and count their pieces as remaining.

    Exact pairs are kept because they never make the packing worse.
    """
    pruned_plan, remaining = [], remaining.copy()
    for pattern in plan:
        if len(pattern.lengths) < 3 or pattern.repeats > threshold:
            pruned_plan.append(pattern)
        else:
            for length in pattern.lengths:
                remaining[length] += pattern.repeats
    return pruned_plan, remaining


def pack_residuals(
    plan: list[PackingPattern], remaining: list[int]
) -> list[PackingPattern]:
    """Add `remaining[n]` pieces of each length n to the plan using best-fit decreasing."""
    capacity = len(remaining) - 1

    def free_space(pattern: PackingPattern) -> int:
        return capacity - sum(pattern.lengths)

    plan = sorted(plan, key=free_space)
    for length in range(capacity, 0, -1):
        num_pieces = remaining[length]
        while num_pieces:
            index = bisect_left(plan, length, key=free_space)
            best = (
                plan.pop(index) if index < len(plan) else PackingPattern((), num_pieces)
            )
            per_sequence = min(free_space(best) // length, num_pieces)
            num_sequences = min(best.repeats, num_pieces // per_sequence)
            lengths = tuple(
                sorted(best.lengths + (length,) * per_sequence, reverse=True)
            )
            insort(plan, PackingPattern(lengths, num_sequences), key=free_space)
            if best.lengths and num_sequences < best.repeats:
                insort(
                    plan,
                    PackingPattern(best.lengths, best.repeats - num_sequences),
                    key=free_space,
                )
            num_pieces -= num_sequences * per_sequence
    return plan
