"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), planned from the length histogram alone.

1. Sort large pieces by length, split them into equal-sized groups, and round each up to its group's maximum length.
2. Find the best mix of bin configurations for this small set of rounded sizes.
3. Replace the rounded pieces with the actual ones, which are never longer.
4. Place all remaining pieces with best-fit decreasing.

Sequences with identical layouts are processed together, so runtime and plan size depend on capacity, not corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ordermill.llm.configurations import choose_configurations
from ordermill.validation import require


@dataclass(frozen=True)
class GroupingConfig:
    """Linear grouping settings: pieces longer than `large_share` of a sequence are split into `groups` groups.

    Lowering `large_share` helps when the corpus has few short documents to fill gaps; otherwise it only adds rounding loss.
    """

    large_share: float = 1 / 3
    groups: int = 256

    def __post_init__(self):
        require(
            0 < self.large_share < 1 and self.groups >= 1,
            "need 0 < large_share < 1 and at least one group",
        )


class Placement(NamedTuple):
    """An assignment of `count` equal-length pieces to consecutive sequences, `per_sequence` each, starting at `offset`.

    Pieces are indexed from 0 in length order; this placement covers the indices starting at `first_piece`.
    """

    length: int
    first_piece: int
    count: int
    first_sequence: int
    per_sequence: int
    offset: int


class _Alike(NamedTuple):
    """A run of consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int

    def without_first(self, count: int) -> "_Alike":
        return _Alike(self.room, self.first + count, self.count - count)


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    config: GroupingConfig = GroupingConfig(),
) -> list[Placement]:
    """Return placements covering every piece. `histogram` maps each length (1 to `capacity`) to its piece count."""
    builder = _PackingPlanBuilder(histogram, capacity)
    large_counts = {
        length: histogram[length]
        for length in histogram
        if config.large_share * capacity < length < capacity
    }
    if large_counts:
        groups = round_up_in_groups(large_counts, config.groups)
        sizes, demand = np.array(
            [(size, group.total()) for size, group in groups.items()]
        ).T
        for configuration, count in choose_configurations(sizes, demand, capacity):
            builder.substitute(
                [groups[size] for size in np.repeat(sizes, configuration)], count
            )
    for length in sorted(histogram, reverse=True):
        builder.best_fit(length)
    return builder.placements


def round_up_in_groups(
    histogram: Mapping[int, int], group_count: int
) -> dict[int, Counter]:
    """Map each rounded size to the counts of its actual lengths. Groups that round to the same size are merged."""
    group_size = -(-sum(histogram.values()) // group_count)
    groups, free_slots = {}, 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if not free_slots:
                group = groups.setdefault(length, Counter())
                free_slots = group_size
            assigned = min(remaining, free_slots)
            group[length] += assigned
            remaining = remaining - assigned
            free_slots = free_slots - assigned
    return groups


class _PackingPlanBuilder:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._capacity, self._sequence_count = capacity, 0
        self._unplaced = dict(histogram)
        lengths = sorted(histogram)
        self._numbers_end = dict(
            zip(lengths, np.cumsum([histogram[length] for length in lengths]).tolist())
        )
        self._by_room: list[_Alike] = []

    def substitute(self, slots: list[Counter], count: int) -> None:
        """Open `count` sequences and fill each of their slots with an actual piece from that slot's group."""
        filled = [self._open(count)]
        for group in slots:
            pending, filled = filled[::-1], []
            while pending:
                sequences, length = pending.pop(), max(+group)
                num_sequences = min(sequences.count, group[length])
                group[length] -= num_sequences
                filled.append(self._put(length, 1, sequences, num_sequences))
                if num_sequences < sequences.count:
                    pending.append(sequences.without_first(num_sequences))
        for sequences in filled:
            insort(self._by_room, sequences)

    def best_fit(self, length: int) -> None:
        """Place the remaining pieces of one length. The best-fit sequence stays the best fit until no more pieces fit."""
        while remaining := self._unplaced[length]:
            best_index = bisect_left(self._by_room, (length,))
            if best_index < len(self._by_room):
                sequences = self._by_room.pop(best_index)
            else:
                sequences = self._open(-(-remaining // (self._capacity // length)))
            per_sequence = min(sequences.room // length, remaining)
            num_sequences = min(sequences.count, remaining // per_sequence)
            insort(
                self._by_room, self._put(length, per_sequence, sequences, num_sequences)
            )
            if num_sequences < sequences.count:
                insort(self._by_room, sequences.without_first(num_sequences))

    def _open(self, count: int) -> _Alike:
        self._sequence_count += count
        return _Alike(self._capacity, self._sequence_count - count, count)

    def _put(
        self, length: int, per_sequence: int, sequences: _Alike, num_sequences: int
    ) -> _Alike:
        """Add pieces to the first `num_sequences` sequences and return those with their updated capacity."""
        first_piece = self._numbers_end[length] - self._unplaced[length]
        count = per_sequence * num_sequences
        offset = self._capacity - sequences.room
        self.placements.append(
            Placement(length, first_piece, count, sequences.first, per_sequence, offset)
        )
        self._unplaced[length] -= count
        return _Alike(
            sequences.room - per_sequence * length, sequences.first, num_sequences
        )
