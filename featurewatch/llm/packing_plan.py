"""Bin packing on a histogram of lengths.

Pieces of equal length are interchangeable, as are sequences with the same layout. Planning on runs of them
gives the same result as placing one piece at a time, with time and space complexity that depend only on the
capacity: each length splits at most one run into three and opens at most two new runs.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class Slot(NamedTuple):
    """Placement for pieces of one length with a rank in ``[first_rank, end_rank)``.

    They fill consecutive sequences starting at ``first_sequence``, with ``per_sequence`` in each from ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    size: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Slot]:
    """Assign every piece to a slot, given a histogram of piece lengths.

    At most two pieces longer than a third of the capacity fit in a sequence, so these are paired first: the longest
    remaining piece is matched with the longest one that fits, which maximizes the number of pairs. Smaller pieces
    are then placed using best-fit decreasing.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must have between 1 and {capacity} tokens")
    plan = _PackingPlan(histogram, capacity)
    lengths = sorted(histogram, reverse=True)
    large_lengths = [length for length in lengths if 3 * length > capacity]
    for length in large_lengths:
        plan.match(
            length,
            [
                other
                for other in large_lengths
                if other <= min(length, capacity - length)
            ],
        )
    for length in lengths[len(large_lengths) :]:
        plan.best_fit(length)
    return plan.slots


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.histogram = histogram
        self.capacity = capacity
        self.left = Counter(histogram)
        self.slots: list[Slot] = []
        self.runs: list[_SequenceRun] = []
        self.sequences = 0

    def match(self, length: int, candidate_lengths: list[int]) -> None:
        for candidate in candidate_lengths:
            n_pairs = (
                self.left[length] // 2
                if candidate == length
                else min(self.left[length], self.left[candidate])
            )
            if n_pairs:
                self._keep(
                    self._put(self._put(self._open(n_pairs), length, 1), candidate, 1)
                )
        if self.left[length]:
            self._keep(self._put(self._open(self.left[length]), length, 1))

    def best_fit(self, length: int) -> None:
        while remaining := self.left[length]:
            best_fit_idx = bisect.bisect_left(self.runs, (length,))
            if best_fit_idx < len(self.runs):
                run = self.runs.pop(best_fit_idx)
            else:
                run = self._open(max(1, remaining // (self.capacity // length)))
            # A sequence remains the best fit until it has no room for another piece of this length.
            per_sequence = min(run.gap // length, remaining)
            n_sequences = min(run.size, remaining // per_sequence)
            self._keep(self._put(run._replace(size=n_sequences), length, per_sequence))
            self._keep(
                _SequenceRun(run.gap, run.first + n_sequences, run.size - n_sequences)
            )

    def _open(self, n_sequences: int) -> _SequenceRun:
        self.sequences += n_sequences
        return _SequenceRun(self.capacity, self.sequences - n_sequences, n_sequences)

    def _put(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        rank = self.histogram[length] - self.left[length]
        n_placed = run.size * per_sequence
        self.slots.append(
            Slot(
                length,
                rank,
                rank + n_placed,
                run.first,
                per_sequence,
                self.capacity - run.gap,
            )
        )
        self.left[length] -= n_placed
        return run._replace(gap=run.gap - per_sequence * length)

    def _keep(self, run: _SequenceRun) -> None:
        if run.gap and run.size:
            bisect.insort(self.runs, run)
