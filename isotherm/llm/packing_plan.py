"""Bin packing for any number of items, planned from a histogram of their lengths.

Implements the linear grouping scheme of Fernandez de la Vega and Lueker (1981). Large items are sorted into groups
of equal cardinality and rounded up to the group's maximum length, leaving few distinct sizes. The optimal bin
configurations for these sizes are filled with the actual lengths, and small items are placed using best fit.

Sequences with the same layout are run-length encoded, so the plan's size depends on the capacity rather than the
number of items.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from isotherm.llm.cutting_stock import solve_cutting_stock_lp


class Placement(NamedTuple):
    """An assignment of items of one ``length``, with ranks in [``first_rank``, ``end_rank``), to consecutive sequences
    starting at ``first_sequence``. Each sequence holds ``per_sequence`` of them, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    sequences: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, groups: int, small_share: float
) -> list[Placement]:
    """Plan placements for all items in a histogram. Items up to ``small_share`` of the capacity count as small."""
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    layout = _PackingLayout(capacity)
    large_items = {
        length: count
        for length, count in histogram.items()
        if small_share * capacity < length < capacity
    }
    if groups_by_size := build_linear_groups(large_items, groups):
        sizes = np.array(list(groups_by_size))
        size_groups = list(groups_by_size.values())
        demands = np.array([group.total() for group in size_groups], dtype=float)
        for configuration, num_bins in solve_cutting_stock_lp(sizes, demands, capacity):
            slots = [
                (group, int(count))
                for group, count in zip(size_groups, configuration)
                if count
            ]
            layout.substitute(
                slots,
                min(
                    math.floor(num_bins + 1e-6),
                    *(group.total() // count for group, count in slots),
                ),
            )
    # Place the small items, the full-length items and the few left over from rounding down fractional bin counts.
    for length in sorted(histogram, reverse=True):
        layout.best_fit(length, histogram[length] - layout.placed[length])
    return layout.placements


def build_linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, Counter]:
    """Map each rounded size to the counts of its actual lengths. Groups that round to the same size are merged."""
    cardinality = -(-sum(histogram.values()) // groups)
    groups_by_size = defaultdict(Counter)
    size = 0
    free_slots = 0
    for length in sorted(histogram, reverse=True):
        num_added = min(histogram[length], free_slots)
        if num_added:
            groups_by_size[size][length], free_slots = num_added, free_slots - num_added
        if remaining := histogram[length] - num_added:
            groups_by_size[length][length], size, free_slots = (
                remaining,
                length,
                -remaining % cardinality,
            )
    return dict(groups_by_size)


class _PackingLayout:
    def __init__(self, capacity: int) -> None:
        self.placements: list[Placement] = []
        self.placed = Counter()
        self._capacity = capacity
        self._sequences = 0
        self._runs_by_room: list[_SequenceRun] = []

    def substitute(self, slots: list[tuple[Counter, int]], num_sequences: int) -> None:
        """Fill each new sequence with the given number of actual items from each size group, longest first."""
        runs = [self._new_run(num_sequences)]
        for group in (group for group, count in slots for _ in range(count)):
            pending_runs, runs = runs, []
            for run in pending_runs:
                while run.sequences:
                    length = max(+group)
                    filled, run = self._place(
                        run, length, min(group[length], run.sequences), per_sequence=1
                    )
                    group[length] -= filled.sequences
                    runs.append(filled)
        self._keep(*runs)

    def best_fit(self, length: int, num_items: int) -> None:
        """Place each item in the fullest sequence that can hold it, opening a new sequence if none can."""
        while num_items:
            index = bisect_left(self._runs_by_room, (length,))
            if index < len(self._runs_by_room):
                run = self._runs_by_room.pop(index)
            else:
                run = self._new_run(-(-num_items // (self._capacity // length)))
            per_sequence = min(run.room // length, num_items)
            filled, remainder = self._place(
                run, length, min(num_items // per_sequence, run.sequences), per_sequence
            )
            num_items -= filled.sequences * per_sequence
            self._keep(filled, remainder)

    def _new_run(self, num_sequences: int) -> _SequenceRun:
        self._sequences += num_sequences
        return _SequenceRun(
            self._capacity, self._sequences - num_sequences, num_sequences
        )

    def _place(
        self, run: _SequenceRun, length: int, num_sequences: int, per_sequence: int
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Add items to the first ``num_sequences`` of a run, and return the filled part and the remainder."""
        rank = self.placed[length]
        self.placed[length] += num_sequences * per_sequence
        offset = self._capacity - run.room
        self.placements.append(
            Placement(
                length, rank, self.placed[length], run.first, per_sequence, offset
            )
        )
        filled = _SequenceRun(
            run.room - per_sequence * length, run.first, num_sequences
        )
        return filled, _SequenceRun(
            run.room, run.first + num_sequences, run.sequences - num_sequences
        )

    def _keep(self, *runs: _SequenceRun) -> None:
        for run in runs:
            if run.room and run.sequences:
                insort(self._runs_by_room, run)
